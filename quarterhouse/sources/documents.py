"""Population documents: JSON objects with a ``page`` object and a ``data`` array of records.

Each record is parsed into its own variant, which preserves every value's JSON type. A bad field therefore never
invalidates its record, nor a bad record its document, and a document may exceed the size limit of a single variant.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    concat,
    from_json,
    get,
    lit,
    lower,
    map_filter,
    map_keys,
    map_values,
    posexplode_outer,
    transform,
    when,
    xxhash64,
)

from quarterhouse.functions.text import with_underscores

# Schema of a population record.
RECORD_TYPE = (
    "struct<`Nation ID`: variant, Nation: variant, Year: variant, Population: variant>"
)
# Schema of a record with arbitrary keys.
ANY_RECORD_TYPE = "map<string, variant>"

_WRAPPER_SCHEMA = "array<struct<page: variant, data: array<variant>, hash: variant>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_parsed_document(df: DataFrame, element_type: str = RECORD_TYPE) -> DataFrame:
    """Add ``is_document`` (whether ``body`` is exactly one JSON object) and the parsed ``page`` and ``data``.

    ``data`` is null unless it is an array, and its elements are null unless they can be cast to ``element_type``.
    Duplicate keys are accepted only if the session allows them; see :func:`~quarterhouse.session.parses_documents`.
    """
    parsed_df = df.withColumn(
        "framed", from_json(_wrap_body(), _WRAPPER_SCHEMA, _STRICT_JSON_OPTIONS)
    )

    def extract_field(index: int, key: str, data_type: str) -> Column:
        return get("framed", index)[key].try_cast(data_type)

    is_document = extract_field(1, "hash", "bigint").eqNullSafe(xxhash64("body"))
    return parsed_df.select(
        *df.columns,
        is_document.alias("is_document"),
        when(is_document, extract_field(0, "page", "variant")).alias("page"),
        when(is_document, extract_field(0, "data", f"array<{element_type}>")).alias(
            "data"
        ),
    )


def records(df: DataFrame, element_type: str = RECORD_TYPE) -> DataFrame:
    """Explode the data array of each ``body`` into ``record_no`` and ``record``, keeping the other columns."""
    other_columns = [name for name in df.columns if name != "body"]
    # With a non-outer explode, Spark would add an empty-array filter that parses every body a second time.
    elements = posexplode_outer("data").alias("record_no", "record")
    return (
        with_parsed_document(df, element_type)
        .select(*other_columns, elements)
        .where(col("record_no").isNotNull())
    )


def sanitized_record_keys() -> Column:
    """Return the keys of a map-typed ``record`` as sanitized column names."""
    return transform(map_keys("record"), with_underscores)


def get_field_as_text(name: str) -> Column:
    """Return as a string the first non-null ``record`` map value whose sanitized key is ``name``, ignoring case."""
    matching_entries = map_filter(
        "record", lambda key, _: lower(with_underscores(key)) == lower(lit(name))
    )
    return get(array_compact(map_values(matching_entries).cast("array<string>")), 0)


def _wrap_body() -> Column:
    """Wrap the body and a sentinel object holding its ``hash`` in a JSON array; null unless it starts with ``{``.

    Spark's parsers stop after the first value and ignore trailing content. The sentinel is the second element
    only if the body has no trailing content.
    """
    body = col("body")
    digest = xxhash64("body").cast("string")
    return when(
        body.rlike(r"\A\s*+\{"),
        concat(lit("["), body, lit(',{"hash":'), digest, lit("}]")),
    )
