"""Dimension tables for series labels, successor chains and the sector hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trim, when

from quarterhouse.functions.text import empty_as_null
from quarterhouse.layers import current, gold
from quarterhouse.operators.graphs import resolve_chain_ends, transitive_closure
from quarterhouse.operators.skew import lookup_join


def labels(raw_series: DataFrame, sectors: DataFrame, measures: DataFrame) -> DataFrame:
    """Return one labelled row per series. If a code has several labels, use the minimum and set ``ambiguous``."""
    series_df = current.entries(raw_series, "sector_code", "measure_code")
    for lookup_df, label_col in ((sectors, "industry"), (measures, "measure")):
        code_col, text_col = lookup_df.columns
        deduped_df = lookup_df.groupBy(code_col).agg(
            F.min(text_col).alias(label_col), F.max(text_col).alias(f"last_{label_col}")
        )
        series_df = lookup_join(series_df, deduped_df, [code_col])
    is_unambiguous = col("industry").eqNullSafe(col("last_industry")) & col(
        "measure"
    ).eqNullSafe(col("last_measure"))
    return series_df.select(
        "series_id",
        "sector_code",
        "measure_code",
        "industry",
        "measure",
        gold.series_title().alias("series_title"),
        (~is_unambiguous).alias("ambiguous"),
    )


def resolve_final_successors(raw_series: DataFrame) -> DataFrame:
    """Follow each series' successor chain and return its final ID, hop count and outcome."""
    series_df = current.entries(raw_series, "successor_id")
    edges = series_df.select("series_id", empty_as_null(col("successor_id"))).toDF(
        "source", "target"
    )
    outcome = (
        when(col("end").isNull(), "LOOP")
        .when(col("dangling"), "UNKNOWN")
        .when(col("hops") == 0, "CURRENT")
        .otherwise("REPLACED")
    )
    resolved_df = resolve_chain_ends(edges).select(
        "source", "end", col("hops").cast("int"), outcome
    )
    return resolved_df.toDF("series_id", "final_id", "hops", "outcome")


def get_sector_ancestors(raw_sectors: DataFrame) -> DataFrame:
    """Map each ``sector_code`` with a parent to itself and its distinct ancestors, as ``covering_code``."""
    edges = raw_sectors.select(
        trim("sector_code").alias("source"), trim("parent_code").alias("target")
    ).dropna()
    closure_df = transitive_closure(edges.union(edges.select("source", "source")))
    return closure_df.toDF("sector_code", "covering_code")
