"""Column expressions for parsing file paths and URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract,
    rtrim,
    substring_index,
)


def folder_of(path: Column | str) -> Column:
    """Return the parent directory of a path, or an empty string if it has no slash."""
    return left(path, length(path) - length(name_of(path)) - 1)


def name_of(path: Column | str) -> Column:
    """Return the file name after the last slash, or the whole path if it has no slash."""
    return substring_index(path, "/", -1)


def kind_of(path: Column | str) -> Column:
    """Return the suffix after the last dot in a path, or an empty string if it has no dot."""
    return regexp_extract(path, r"\.([^.]*+)\z", 1)


def last_segment(address: Column) -> Column:
    """Return the last non-empty slash-separated segment of a URL, or an empty string if there is none."""
    return name_of(rtrim(address, lit("/")))


def sibling_url(url: Column | str, name: Column | str) -> Column:
    """Build the URL of ``name`` in the same directory as ``url``."""
    return concat(regexp_extract(url, r"(?s)\A.*/", 0), name)


def site_of(url: Column | str) -> Column:
    """Return the scheme and host of a URL (everything before the third slash)."""
    return substring_index(url, "/", 3)
