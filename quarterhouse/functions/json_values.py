"""Column expressions for reading JSON values stored as variants, without losing their JSON type."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    lit,
    regexp_extract_all,
    rint,
    schema_of_variant,
    substring_index,
    to_json,
    when,
)

_NUMBER_OR_QUOTED_INTEGER = r'\A(?:" *(?=[+-]?\d+ *"\z))?([+-]?\d[^ "]*)'


def is_json_string(value: Column) -> Column:
    """Check whether a value is a JSON string."""
    return schema_of_variant(value) == "STRING"


def is_json_count(value: Column) -> Column:
    """Check whether a value is a non-negative whole JSON number, in any notation."""
    # Spark serializes a number without trailing zeros, unless the input had an exponent or very many digits.
    number = value.try_cast("double")
    is_whole_double = (
        (schema_of_variant(value) == "DOUBLE")
        & (number >= 0)
        & (number == rint(number))
    )
    return to_json(value).rlike(r"\A\d+\z") | is_whole_double


def json_integer(value: Column) -> Column:
    """Cast a JSON number with no decimal point or exponent to bigint. Any other value returns null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def extract_number_text(value: Column) -> Column:
    """Extract the text of a JSON number or a quoted integer. Any other value returns null."""
    return get(regexp_extract_all(to_json(value), lit(_NUMBER_OR_QUOTED_INTEGER), 1), 0)


def truncate_to_bigint(number_text: Column) -> Column:
    """Cast the output of :func:`extract_number_text` to bigint, truncating toward zero. Returns null on overflow."""
    via_double = number_text.try_cast("double").try_cast("bigint")
    return when(number_text.contains("E"), via_double).otherwise(
        substring_index(number_text, ".", 1).try_cast("bigint")
    )
