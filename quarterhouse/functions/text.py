"""Helpers for cleaning strings and sanitizing column names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    length,
    lit,
    nullif,
    octet_length,
    replace,
    split,
    translate,
    trim,
    when,
)

# Characters that table formats do not allow in column names.
INVALID_COLUMN_NAME_CHARS = " ,;{}()\n\t="

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def named(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col(quoted(name))


def quoted(name: str) -> str:
    """Quote a name for use as a single SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def strip_white_space(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    # trim is much cheaper per character, so run it first and leave btrim only the two ends to check.
    return btrim(trim(text), lit(WHITE_SPACE))


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def split_lines(text: Column) -> Column:
    """Split a string on LF, CRLF and CR. Normalizing line endings first is twice as fast as a regex for all three."""
    for line_ending in ("\r\n", "\r"):
        text = replace(text, lit(line_ending), lit("\n"))
    return split(text, "\n")


def unquoted(field: Column) -> Column:
    """Remove one pair of enclosing double quotes."""
    return when(field.like('"%"'), field.substr(lit(2), length(field) - 2)).otherwise(
        field
    )


def storable_name(name: Column) -> Column:
    """Sanitize a header name by trimming whitespace and replacing invalid characters with underscores."""
    return with_underscores(strip_white_space(name))


def with_underscores(name: Column) -> Column:
    """Replace each character that is invalid in a column name with an underscore."""
    return translate(
        name, INVALID_COLUMN_NAME_CHARS, "_" * len(INVALID_COLUMN_NAME_CHARS)
    )


def byte_size(text: Column | str) -> Column:
    """Return the size of a string in UTF-8 bytes, as a bigint."""
    return octet_length(text).cast("bigint")
