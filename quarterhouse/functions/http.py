"""Column expressions for classifying logged HTTP responses."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from quarterhouse.functions.numbers import PADDED_INTEGER

# Status codes returned by servers that reject a size probe but would allow the download.
PROBE_REFUSED_STATUSES = (403, 405)
TOO_MANY_REQUESTS = 429
# Status codes for transient errors that are worth retrying.
TRANSIENT_ERROR_STATUSES = (429, 500, 502, 503, 504)

_POSITIVE_INTEGER = r"\A *+\+?0*+[1-9][0-9]*+ *\z"
_MAX_CONTENT_LENGTH = 2**63 - 1


def is_success(status: Column) -> Column:
    """Check whether a response was received with a status below 400. Never null."""
    return status.isNotNull() & (status < 400)


def is_success_with_content(status_col: str, content_col: str) -> Column:
    """Check whether a request succeeded and returned non-null content. Never null."""
    return is_success(col(status_col)) & col(content_col).isNotNull()


def is_html_page(body: Column) -> Column:
    """Check whether a response body is HTML, such as an error page served instead of the requested file."""
    return body.rlike(r"(?i)\A\s*+<(?:!doctype html|html)")


def is_garbled_length(content_length: Column) -> Column:
    """Check whether Content-Length is present but not a valid integer. Never null."""
    return content_length.isNotNull() & ~content_length.rlike(PADDED_INTEGER)


def declared_size(content_length: Column) -> Column:
    """Parse Content-Length as a size in bytes, returning null if it is missing, malformed, zero or negative."""
    size = coalesce(content_length.try_cast("bigint"), lit(_MAX_CONTENT_LENGTH))
    return when(content_length.rlike(_POSITIVE_INTEGER), size)
