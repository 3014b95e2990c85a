"""Column expressions for parsing numbers from source text without failing the job on malformed input.

Spark's casts are too permissive (they accept '1d' and control characters) and behave differently
with and without ANSI mode, so values are validated with a regex and casts are used only for conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, when

# An optionally signed integer with optional surrounding spaces, as found in an HTTP header or a JSON string.
PADDED_INTEGER = r"\A *+[+-]?[0-9]++ *\z"

_INTEGER = r"\A\s*[+-]?\d+\s*\z"
_DECIMAL = r"\A\s*(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN|-?Infinity)\s*\z"


def is_int(text: Column) -> Column:
    """Check whether a string is a valid 32-bit integer. Never null."""
    number = text.try_cast("int")
    # Fast path for typical years: four bytes that cast to a four-digit number must all be digits, so skip the regex.
    is_four_digit = (octet_length(text) == 4) & (number >= 1000)
    return is_four_digit.eqNullSafe(True) | (number.isNotNull() & text.rlike(_INTEGER))


def is_double(text: Column) -> Column:
    """Check whether a string is a decimal number, NaN or an infinity. Never null."""
    return text.isNotNull() & text.rlike(_DECIMAL)


def read_int(text: Column) -> Column:
    """Parse a string as a 32-bit integer, returning null if it is invalid."""
    return when(text.rlike(_INTEGER), text.try_cast("int"))


def read_double(text: Column) -> Column:
    """Parse a string as a double, returning null if it is invalid."""
    return when(text.rlike(_DECIMAL), text.try_cast("double"))


def is_finite(number: Column | str) -> Column:
    """Check whether a number is finite. Spark orders NaN above infinity, so the comparison also excludes NaN."""
    return F.abs(number) < float("inf")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(number), number)


def round_to_six_decimals(number: Column | str) -> Column:
    """Round to six decimal places so that comparisons do not depend on floating-point summation order."""
    return F.round(number, 6)


def exceeds_percent(count: Column, total: Column, threshold_pct: float) -> Column:
    """Check whether ``count`` exceeds ``threshold_pct`` percent of ``total``, avoiding division rounding error."""
    return count * 100 > total * threshold_pct
