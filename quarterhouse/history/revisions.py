"""Version histories, revision statistics and point-in-time results derived from observation releases."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    nullifzero,
    stack,
    struct,
    when,
    zeroifnull,
)

from quarterhouse.functions.numbers import is_finite
from quarterhouse.functions.periods import QUARTERS, year_start
from quarterhouse.layers import current, gold, silver
from quarterhouse.layers.current import OBSERVATION_KEY, RELEASE_ORDER
from quarterhouse.operators.timeline import Timeline, running_max
from quarterhouse.operators.versions import versions
from quarterhouse.session import get_shuffle_partitions

_ARRIVAL_ORDER = ("landed_at", "line_id")


def build_revision_history(raw: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of published values, with one row per observation and validity interval."""
    releases = current.get_releases(raw).drop("footnote_codes")
    return versions(
        Timeline.of(releases, OBSERVATION_KEY, RELEASE_ORDER, silver.typed(raw)),
        ["value"],
    )


def find_outdated_arrivals(raw: DataFrame) -> DataFrame:
    """Find deliveries with rows that landed after a newer release of the same observation, and count those rows."""
    releases = current.get_releases(raw, "landed_at", "delivery_id")
    released_at = col("released_at")
    arrivals = Timeline.of(
        releases.drop("value", "footnote_codes"),
        OBSERVATION_KEY,
        _ARRIVAL_ORDER,
        silver.typed(raw),
    )
    by_delivery = (
        arrivals.scan(newest=running_max(released_at)).rows().groupBy("delivery_id")
    )
    outdated_rows = count_if(released_at < col("newest")).alias("outdated_rows")
    return by_delivery.agg(count("*").alias("clean_rows"), outdated_rows).where(
        col("outdated_rows") > 0
    )


def get_first_and_last_values(raw: DataFrame) -> DataFrame:
    """Return each quarter's first and last finite values, with the ``footnote_codes`` of the first."""
    first = F.min(struct(*RELEASE_ORDER, "value", "footnote_codes"))
    last = F.max(struct(*RELEASE_ORDER, "value"))
    by_quarter = (
        current.get_releases(raw, periods=QUARTERS)
        .where(is_finite("value"))
        .groupBy(*OBSERVATION_KEY)
    )
    return by_quarter.agg(
        first.value.alias("first_value"),
        first.footnote_codes.alias("footnote_codes"),
        last.value.alias("last_value"),
    )


def summarize_revisions_by_measure(raw: DataFrame, raw_series: DataFrame) -> DataFrame:
    """Aggregate the count and magnitude of net revisions to initial quarterly estimates, per measure and year."""
    quarters = current.join_series_codes(
        get_first_and_last_values(raw), raw_series, "measure_code"
    )
    revision = nullifzero(col("last_value") - col("first_value"))
    return quarters.groupBy("measure_code", "year").agg(
        count("*").alias("quarter_count"),
        count(revision).alias("revised_count"),
        avg(revision).alias("mean_revision"),
        avg(F.abs(revision)).alias("mean_abs_revision"),
        F.max(F.abs(revision)).alias("max_abs_revision"),
    )


def get_best_years_as_of(raw: DataFrame, vintages: Sequence[int]) -> DataFrame:
    """Return each series' best year per vintage, using only values that landed before the vintage year began.

    All vintages come from one aggregation per series and year, so the observations are read and shuffled once. Each
    release is shuffled only with the earliest vintage that includes it and is reused by later vintages.
    """
    vintages = sorted(set(vintages))
    landed_at = col("landed_at")
    period = col("period")
    first_vintage = coalesce(
        *[when(landed_at < year_start(vintage), vintage) for vintage in vintages]
    )

    agg_exprs, stack_args = [], []
    for vintage in vintages:
        masks = [
            col("first_vintage") == candidate
            for candidate in vintages
            if candidate <= vintage
        ]
        values = [
            current.latest_finite_value(*[(period == quarter) & mask for mask in masks])
            for quarter in QUARTERS
        ]
        total_col = f"total_value_{vintage}"
        count_col = f"quarter_count_{vintage}"
        agg_exprs.append(sum(map(zeroifnull, values)).alias(total_col))
        agg_exprs.append(
            sum(value.isNotNull().cast("int") for value in values).alias(count_col)
        )
        stack_args += [lit(vintage), total_col, count_col]

    releases = current.get_releases(
        raw.where(landed_at < year_start(max(vintages))), "landed_at", periods=QUARTERS
    )
    wide_df = (
        releases.withColumn("first_vintage", first_vintage)
        .groupBy("series_id", "year")
        .agg(*agg_exprs)
    )
    unpivot = stack(lit(len(vintages)), *stack_args).alias(
        "vintage", "total_value", "quarter_count"
    )
    # Rows fan out after this shuffle, so set the partition count to keep AQE from coalescing small partitions.
    totals = wide_df.repartition(
        get_shuffle_partitions(raw.sparkSession), "series_id"
    ).select("series_id", "year", unpivot)
    best_years = gold.best_years(totals.where(col("quarter_count") > 0), ["vintage"])
    return best_years.select(
        "vintage", "series_id", "year", "total_value", "quarter_count"
    )


def diff_best_years(before: DataFrame, after: DataFrame) -> DataFrame:
    """Classify each series' change between two snapshots of :class:`~quarterhouse.history.stores.BestYears`."""
    baseline = before.select("series_id", "year", "total_value", "series_values")
    change = (
        when(col("old_year").isNull(), "NEW")
        .when(col("old_year") != col("year"), "MOVED")
        .when(col("old_values") != col("series_values"), "TOUCHED")
        .otherwise("UNTOUCHED")
    )
    joined = after.join(
        baseline.toDF("series_id", "old_year", "old_total", "old_values"),
        "series_id",
        "left",
    )
    return joined.select(
        "series_id",
        "old_year",
        "old_total",
        "year",
        "total_value",
        change.alias("change"),
    )
