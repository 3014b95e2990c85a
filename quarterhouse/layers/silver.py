"""Silver layer: trimmed, typed rows that pass the hard validation rules. Duplicates and revisions are retained.

Trimming removes spaces only. Each rule set maps a rule name to a non-null predicate that is true for
valid bronze rows. The quarantine and the metrics use the same rule sets.
"""

from collections.abc import Callable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, trim

from quarterhouse.functions.numbers import (
    is_double,
    is_finite,
    is_int,
    read_double,
    read_int,
)
from quarterhouse.functions.text import empty_as_null, strip_white_space
from quarterhouse.layers import bronze
from quarterhouse.operators.columns import (
    rename_by_position,
    with_columns_evaluated_once,
    trim_strings,
)

Rules = Mapping[str, Column]


def observation_rules() -> Rules:
    """Return the observation rules: a non-null id (blank is allowed) and a parseable year and value."""
    return {
        "null_series_id": col("series_id").isNotNull(),
        "bad_year": is_int(col("year")),
        "bad_value": is_double(col("value")),
    }


def series_rules() -> Rules:
    """Return the series rules: a non-null id."""
    return {"null_series_id": col("series_id").isNotNull()}


def population_rules() -> Rules:
    """Return the population rules: a year and a count that are valid for their data types."""
    return {
        "bad_year": col("Year").try_cast("int").isNotNull(),
        "bad_population": col("Population_exact").isNotNull(),
    }


def passes_rules(rules: Rules) -> Column:
    """Return a predicate that is true when a row passes every rule."""
    return reduce(and_, rules.values())


def observations(rows: DataFrame, *keep: str) -> DataFrame:
    """Validate, trim and cast observations, appending the passthrough columns in ``keep``."""
    return typed(rows.where(passes_rules(observation_rules())), *keep)


def typed(rows: DataFrame, *keep: str) -> DataFrame:
    """Trim and cast observations without validating them."""
    return rows.select(
        trim("series_id").alias("series_id"),
        col("year").try_cast("int"),
        trim("period").alias("period"),
        col("value").try_cast("double"),
        trim("footnote_codes").alias("footnote_codes"),
        *keep,
    )


def filter_raw_by_series(rows: DataFrame, series_id: str) -> DataFrame:
    """Filter raw rows to one series to avoid cleaning the rest. ``contains`` allows Parquet predicate pushdown."""
    return rows.where(
        col("series_id").contains(series_id) & (trim("series_id") == series_id)
    )


def filter_raw_since_year(rows: DataFrame, start_year: int) -> DataFrame:
    """Filter raw rows to ``start_year`` and later to avoid cleaning the rest."""
    return rows.where(col("year").try_cast("int") >= start_year)


def clean_observations_strict(rows: DataFrame, *keep: str) -> DataFrame:
    """Clean observations by stripping all whitespace, converting blanks to null and keeping only finite values."""

    def parse_number(column: Column, parser: Callable[[Column], Column]) -> Column:
        # Nearly all numbers parse as is, so only strip whitespace as a fallback.
        return coalesce(parser(column), parser(strip_white_space(column)))

    stripped_columns = {
        name: strip_white_space(col(name))
        for name in ("series_id", "period", "footnote_codes")
    }
    return (
        with_columns_evaluated_once(
            rows,
            year=parse_number(col("year"), read_int),
            value=parse_number(col("value"), read_double),
            **stripped_columns,
        )
        .withColumns({name: empty_as_null(col(name)) for name in stripped_columns})
        .dropna(subset=["series_id", "year"])
        .where(is_finite("value"))
        .select(*bronze.DATA_COLUMNS, *keep)
    )


def series(rows: DataFrame, *keep: str) -> DataFrame:
    """Trim and validate series metadata without assuming a fixed schema. Columns in ``keep`` are unchanged."""
    return trim_strings(rows, keep).where(passes_rules(series_rules()))


def sectors(rows: DataFrame, *keep: str) -> DataFrame:
    """Trim the first two columns as sector code and name. ``keep`` names the passthrough columns after them."""
    return trim_strings(
        rename_by_position(rows, "sector_code", "sector_name", *keep), keep
    )


def measures(rows: DataFrame, *keep: str) -> DataFrame:
    """Trim the first two columns as measure code and text. ``keep`` names the passthrough columns after them."""
    return trim_strings(
        rename_by_position(rows, "measure_code", "measure_text", *keep), keep
    )


def population(rows: DataFrame, keep: tuple[str, ...] = ("file_path",)) -> DataFrame:
    """Clean bronze population records, prepending the passthrough columns in ``keep``."""
    return rows.where(passes_rules(population_rules())).select(
        *keep,
        trim("Nation_ID").alias("nation_id"),
        trim("Nation").alias("nation"),
        col("Year").try_cast("int").alias("year"),
        col("Population_exact").alias("population"),
    )


def clean_population_documents(
    documents_df: DataFrame, keep: tuple[str, ...] = ("file_path",)
) -> DataFrame:
    """Parse and clean population records directly from JSON document bodies."""
    return population(bronze.parse_population_documents(documents_df, keep), keep)
