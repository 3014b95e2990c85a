"""Multi-column operators for DataFrames whose schema is not known in advance."""

from collections import Counter
from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode_outer,
    inline_outer,
    lit,
    struct,
    trim,
)
from pyspark.sql.types import StringType

from quarterhouse.functions.text import INVALID_COLUMN_NAME_CHARS, WHITE_SPACE, named

_MAX_COLUMNS = 10_000


def collect_column_names(df: DataFrame, names: Column) -> list[str]:
    """Return the sorted, distinct, non-empty column names in the array column ``names``.

    Raises ``ValueError`` rather than truncating if there are more than ``_MAX_COLUMNS``.
    """
    names_df = (
        df.select(explode_outer(names).alias("name"))
        .where(col("name") != "")
        .distinct()
    )
    column_names = sorted(row.name for row in names_df.take(_MAX_COLUMNS + 1))
    if len(column_names) > _MAX_COLUMNS:
        raise ValueError(
            f"More than {_MAX_COLUMNS} different column names arrive, such as {column_names[:3]}."
        )
    return column_names


def sanitize_column_names(df: DataFrame) -> DataFrame:
    """Strip surrounding whitespace from column names and replace invalid characters with underscores.

    Raises ``ValueError`` if the resulting names collide (ignoring case), rather than failing later on write.
    """
    translation_table = str.maketrans(dict.fromkeys(INVALID_COLUMN_NAME_CHARS, "_"))
    names = [
        name.strip(WHITE_SPACE).translate(translation_table) for name in df.columns
    ]
    if duplicates := [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]:
        raise ValueError(
            f"Several of the columns {df.columns} would be stored as {duplicates}."
        )
    return df.toDF(*names)


def trim_strings(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Trim spaces from every string column not in ``exclude``. The trimmed columns come first in the result."""
    string_cols = [
        field.name
        for field in df.drop(*exclude).schema
        if isinstance(field.dataType, StringType)
    ]
    other_cols = [named(name) for name in df.columns if name not in string_cols]
    return df.select(
        *[trim(named(name)).alias(name) for name in string_cols], *other_cols
    )


def rename_by_position(df: DataFrame, *names: str) -> DataFrame:
    """Select the first ``len(names)`` columns and rename them by position."""
    return df.select(*map(named, df.columns[: len(names)])).toDF(*names)


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that each is evaluated once per row.

    Spark inlines a column's expression into every downstream filter that references it, but not across a
    generator. This generator yields exactly one row; filters on other columns can still be pushed down.
    """
    values = struct(*[value.alias(name) for name, value in columns.items()])
    return df.select(
        *[named(name) for name in df.columns if name not in columns],
        inline_outer(array(values)),
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def tagged_union(tag_col: str, **dfs: DataFrame) -> DataFrame:
    """Union all DataFrames, prepending a ``tag_col`` column that identifies each row's source."""
    return union_all(df.select(lit(tag).alias(tag_col), "*") for tag, df in dfs.items())
