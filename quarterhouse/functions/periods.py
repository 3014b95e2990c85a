"""Publisher period codes and date arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    lit,
    pmod,
    shiftright,
    substring,
    trunc,
)

# Period codes: the four quarters in calendar order, and the publisher's annual average.
QUARTERS = ("Q01", "Q02", "Q03", "Q04")
ANNUAL_AVERAGE = "Q05"
FIRST_QUARTER = QUARTERS[0]

# Column name for each quarter in a table pivoted to one row per series and year.
QUARTER_COLUMNS = {"Q01": "q1", "Q02": "q2", "Q03": "q3", "Q04": "q4"}


def is_quarter(period_col: str = "period") -> Column:
    """Check whether a period code is one of the four quarters."""
    return col(period_col).isin(*QUARTERS)


def quarter_index(year_col: str = "year", period_col: str = "period") -> Column:
    """Return an index that numbers quarters consecutively across years."""
    return (
        col(year_col).cast("bigint") * 4
        + substring(period_col, 2, 2).try_cast("int")
        - 1
    )


def year_of_index(index: Column) -> Column:
    """Return the year for a :func:`quarter_index` value."""
    return shiftright(index, 2).cast("int")


def period_of_index(index: Column) -> Column:
    """Return the period code for a :func:`quarter_index` value."""
    return lit(list(QUARTERS))[pmod(index, 4).cast("int")]


def year_start(year: int) -> Column:
    """Return the start of a calendar year as a ``timestamp_ntz``."""
    return lit(f"{year:04d}-01-01").cast("timestamp_ntz")


def month_of(timestamp_col: str) -> Column:
    """Truncate a timestamp to the first day of its month, which is cheaper to group by than a formatted label."""
    return trunc(col(timestamp_col).cast("date"), "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``, e.g. 2021-03."""
    return date_format(date_col, "yyyy-MM")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast("decimal(20,6)").cast("double")
