"""Violation reporting for hard rules, and soft rules that flag rows without dropping them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    shiftright,
    try_divide,
    when,
    year,
)

from quarterhouse.functions.numbers import exceeds_percent, is_finite
from quarterhouse.functions.periods import ANNUAL_AVERAGE, QUARTERS, seconds_between
from quarterhouse.layers import silver
from quarterhouse.layers.silver import Rules
from quarterhouse.operators.skew import lookup_join

SOFT_RULES = (
    "blank_series_id",
    "odd_period",
    "odd_year",
    "non_finite_value",
    "unknown_series",
)
EARLIEST_PLAUSIBLE_YEAR = 1900


def rule_violations(rules: Rules) -> list[Column]:
    """Return one column per rule, in order: the rule name if the row violates it, otherwise null."""
    return [when(~condition, name) for name, condition in rules.items()]


def get_invalid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return rows that violate any rule, adding a ``reasons`` column that lists all violated rules."""
    return df.where(~silver.passes_rules(rules)).withColumn(
        "reasons", concat_ws(",", *rule_violations(rules))
    )


def with_failure_rate(
    counts_df: DataFrame, failed_col: str, total_col: str, alert_percent: float
) -> DataFrame:
    """Add ``failure_rate`` and an ``alert`` flag that is true only when the rate is strictly above the threshold."""
    alert = exceeds_percent(col(failed_col), col(total_col), alert_percent)
    return counts_df.withColumns(
        {"failure_rate": try_divide(failed_col, total_col), "alert": alert}
    )


def compute_rule_metrics(
    df: DataFrame, rules: Rules, alert_percent: float = 1
) -> DataFrame:
    """Return one row per rule with its failure count and rate, evaluating all rules in a single pass."""
    counts_df = df.agg(
        count("*").alias("checked_rows"),
        *[count_if(~condition).alias(name) for name, condition in rules.items()]
    )
    metrics_df = counts_df.unpivot("checked_rows", list(rules), "rule", "failed_rows")
    metrics_df = metrics_df.select("rule", "checked_rows", "failed_rows")
    return with_failure_rate(metrics_df, "failed_rows", "checked_rows", alert_percent)


def compute_delivery_metrics(raw_df: DataFrame, alert_percent: float = 5) -> DataFrame:
    """Return one row per delivery with its delay, volume, replayed row count and failure rate.

    Lines are pre-aggregated into buckets of 64 consecutive ids, each with a bitmap of the ids present. This gives an
    exact distinct count, shuffles one row per bucket instead of per line, and spreads large deliveries across tasks.
    """
    buckets_df = raw_df.groupBy("delivery_id", shiftright("line_id", 6)).agg(
        bit_or(expr("shiftleft(1L, int(line_id & 63))")).alias("ids"),
        F.min("released_at").alias("first_release"),
        F.max("landed_at").alias("last_landing"),
        count("*").alias("read"),
        count_if(silver.passes_rules(silver.observation_rules())).alias("kept"),
    )
    total_count = F.sum("read")
    valid_count = F.sum("kept")
    landed_at = F.max("last_landing")
    metrics_df = buckets_df.groupBy("delivery_id").agg(
        landed_at.alias("landed_at"),
        seconds_between(F.min("first_release"), landed_at).alias("delay_seconds"),
        total_count.alias("rows_read"),
        (total_count - F.sum(bit_count("ids"))).alias("replayed_rows"),
        valid_count.alias("rows_kept"),
        (total_count - valid_count).alias("rows_dropped"),
    )
    return with_failure_rate(metrics_df, "rows_dropped", "rows_read", alert_percent)


def flag_soft_rule_violations(raw_df: DataFrame, raw_series_df: DataFrame) -> DataFrame:
    """Return all cleaned observations with a non-null flag for each of the :data:`SOFT_RULES`."""
    known_series_df = (
        silver.series(raw_series_df)
        .select("series_id", lit(True).alias("known"))
        .distinct()
    )
    joined_df = lookup_join(
        silver.observations(raw_df, "line_id", "released_at"),
        known_series_df,
        ["series_id"],
    )
    period = col("period")
    return joined_df.select(
        "line_id",
        "series_id",
        "year",
        "period",
        "value",
        (col("series_id") == "").alias("blank_series_id"),
        (period.isNull() | ~period.isin(*QUARTERS, ANNUAL_AVERAGE)).alias("odd_period"),
        (~col("year").between(EARLIEST_PLAUSIBLE_YEAR, year("released_at"))).alias(
            "odd_year"
        ),
        (~is_finite("value")).alias("non_finite_value"),
        col("known").isNull().alias("unknown_series"),
    )
