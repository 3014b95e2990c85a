"""Repairs for unparseable years and values that have an unambiguous fix."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_replace

from quarterhouse.functions.text import strip_white_space
from quarterhouse.layers import silver

# Regex patterns and their replacements, applied in order.
YEAR_REPAIRS = {"O": "0"}
VALUE_REPAIRS = {
    "\N{MINUS SIGN}": "-",
    # Strip a trailing footnote marker, as in 2.5(r).
    r"\([a-z]\)\z": "",
    # Strip thousands separators only before a decimal point. Without one, 1,204 could be using a decimal comma.
    r"(?<=[0-9]),(?=[0-9]{3}(?:,[0-9]{3})*+\.)": "",
}


def repair_observations(raw_df: DataFrame) -> DataFrame:
    """Return cleaned rows that pass the hard rules only after repair, with ``line_id`` and the raw year and value."""
    invalid_df = raw_df.where(~silver.passes_rules(silver.observation_rules()))
    repaired_df = invalid_df.withColumnsRenamed(
        {"year": "raw_year", "value": "raw_value"}
    ).withColumns(
        {
            "year": _apply_repairs("raw_year", YEAR_REPAIRS),
            "value": _apply_repairs("raw_value", VALUE_REPAIRS),
        }
    )
    return silver.observations(repaired_df, "line_id", "raw_year", "raw_value")


def _apply_repairs(col_name: str, repairs: Mapping[str, str]) -> Column:
    text = strip_white_space(col(col_name))
    for pattern, replacement in repairs.items():
        text = regexp_replace(text, pattern, replacement)
    return text
