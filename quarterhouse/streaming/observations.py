"""Streaming queries over raw observations. Each stores its tables and checkpoint under ``state_folder``."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    expr,
    floor,
    lit,
    sequence,
)

from quarterhouse.functions.periods import month_label, month_of
from quarterhouse.history.stores import BestYears
from quarterhouse.layers import current, silver
from quarterhouse.operators.ranking import latest_per_group
from quarterhouse.operators.skew import build_hot_key_filter, lookup_join
from quarterhouse.quality.rules import rule_violations, with_failure_rate
from quarterhouse.session import checkpoint_rows, run_concurrently
from quarterhouse.sinks.alerts import log_alerts
from quarterhouse.sinks.tables import KeyedTable, Table
from quarterhouse.streaming.runner import process_available_batches

KEPT = "kept"
UNKNOWN_INDUSTRY = "(unknown)"
# Adjacent lines in a delivery share most field values, so they compress well in the same shuffle partition.
_LINE_IDS_PER_BLOCK = 1024


def split_by_hard_rules(
    raw: DataFrame, state_folder: str
) -> tuple[DataFrame, DataFrame]:
    """Append each row exactly once to silver or quarantine, and return both tables.

    Quarantined rows keep their raw values, with ``outcome`` set to the first rule they violate.
    """
    spark = raw.sparkSession
    rules = silver.observation_rules()

    def select_valid(rows: DataFrame) -> DataFrame:
        return silver.observations(rows, "line_id", "landed_at")

    def select_invalid(rows: DataFrame) -> DataFrame:
        return rows.where(~silver.passes_rules(rules)).withColumn(
            "outcome", coalesce(*rule_violations(rules))
        )

    silver_table = Table(
        spark, f"{state_folder}/silver_observations", select_valid(raw).schema
    )
    quarantine_table = Table(
        spark, f"{state_folder}/quarantine_observations", select_invalid(raw).schema
    )

    def write_batch(rows: DataFrame, batch: str) -> None:
        outputs = {
            silver_table: select_valid(rows),
            quarantine_table: select_invalid(rows),
        }
        run_concurrently(
            spark,
            {
                table: partial(_append_batch, table, df, batch)
                for table, df in outputs.items()
            },
        )

    process_available_batches(raw, state_folder, write_batch)
    return silver_table.read(), quarantine_table.read()


def count_outcomes_by_month(valid_df: DataFrame, quarantine_df: DataFrame) -> DataFrame:
    """Count the valid and quarantined rows from :func:`split_by_hard_rules` by landing month and outcome."""
    outcomes = quarantine_df.select("landed_at", "outcome").union(
        valid_df.select("landed_at", lit(KEPT))
    )
    counts = outcomes.groupBy(month_of("landed_at").alias("month"), "outcome").agg(
        count("*").alias("row_count")
    )
    return counts.select(
        month_label("month").alias("landed_month"), "outcome", "row_count"
    )


def deduplicate_stream(raw: DataFrame, state_folder: str) -> DataFrame:
    """Append each ``line_id`` exactly once, no matter how late a duplicate arrives.

    Batches are deduplicated against the target table, so no separate state accumulates. Only stored ids within the
    batch's range are read. They are ranked together with the batch, using a single shuffle followed by a sort.
    """
    table = Table(
        raw.sparkSession,
        f"{state_folder}/unique_lines",
        raw.schema,
        sorted_by=["line_id"],
    )

    def write_batch(rows: DataFrame, batch: str) -> None:
        candidates = _deduplicate_hot_keys(rows).withColumn("is_stored", lit(False))
        if table.writes():
            existing_ids = table.read(
                matching=rows.select("line_id").distinct()
            ).select("line_id")
            candidates = candidates.unionByName(
                existing_ids.withColumn("is_stored", lit(True)),
                allowMissingColumns=True,
            )
        partitioned = candidates.withColumn(
            "block", floor(col("line_id") / _LINE_IDS_PER_BLOCK)
        ).repartition("block")
        deduplicated = latest_per_group(
            partitioned, ["line_id", "block"], ["is_stored", "landed_at"]
        )
        _append_batch(
            table, deduplicated.where(~col("is_stored")).select(*rows.columns), batch
        )

    process_available_batches(raw, state_folder, write_batch)
    return table.read()


def best_years(raw: DataFrame, state_folder: str) -> DataFrame:
    """Maintain each series' best year based on the latest values.

    A stateful aggregation tracks the latest release of each quarter and emits the years updated by each batch.
    """
    store = BestYears(raw.sparkSession, state_folder)
    totals = current.pivot_latest_by_year(raw).withColumnRenamed(
        "quarter_count", "value_count"
    )
    process_available_batches(
        totals, state_folder, lambda updates, _: store.set_totals(updates)
    )
    quarter_count = col("value_count").cast("int").alias("quarter_count")
    return store.read().select("series_id", "year", "total_value", quarter_count)


def track_windowed_failure_rates(
    raw: DataFrame, state_folder: str, window_days: int = 7, alert_percent: float = 2
) -> DataFrame:
    """Track the hard-rule failure rate over sliding windows of ``window_days`` days, starting every midnight.

    The streaming state counts each row once, by release date. Window totals are summed from those daily counts.
    """
    is_invalid = ~silver.passes_rules(silver.observation_rules())
    daily_counts = raw.groupBy(col("released_at").cast("date").alias("day")).agg(
        count("*").alias("row_count"), count_if(is_invalid).alias("failed_rows")
    )

    def aggregate_windows(counts: DataFrame) -> DataFrame:
        exploded = counts.withColumn(
            "start", explode(sequence(date_sub("day", window_days - 1), "day"))
        )
        window_totals = exploded.groupBy(
            col("start").cast("timestamp_ntz").alias("window_start"),
            date_add("start", window_days).cast("timestamp_ntz").alias("window_end"),
        ).agg(
            F.sum("row_count").alias("row_count"),
            F.sum("failed_rows").alias("failed_rows"),
        )
        return with_failure_rate(
            window_totals, "failed_rows", "row_count", alert_percent
        )

    audit_table = Table(
        raw.sparkSession,
        f"{state_folder}/audit_failure_windows",
        aggregate_windows(daily_counts).schema,
    )

    def write_batch(counts: DataFrame, batch: str) -> None:
        failure_rates = audit_table.rows_of(
            audit_table.replace(aggregate_windows(counts), batch)
        )
        log_alerts(failure_rates.where("alert"), audit_table.location)

    process_available_batches(
        daily_counts, state_folder, write_batch, output_mode="complete"
    )
    return audit_table.read()


def sector_activity(
    raw: DataFrame, raw_series: DataFrame, sectors: DataFrame, state_folder: str
) -> DataFrame:
    """Maintain total and late (over 24 hours) row counts per release month and industry.

    Each batch is pre-aggregated by series and month before the lookup join to avoid skew from hot series.
    """
    key_cols = ["released_month", "industry"]
    schema = (
        "released_month string, industry string, row_count bigint, late_rows bigint"
    )
    table = KeyedTable(
        raw.sparkSession, f"{state_folder}/sector_activity", schema, key_cols
    )
    sector_names = sectors.groupBy("sector_code").agg(
        F.min("sector_name").alias("industry")
    )
    industries = lookup_join(
        current.entries(raw_series, "sector_code"),
        sector_names,
        ["sector_code"],
        "inner",
    )
    industries = checkpoint_rows(industries.select("series_id", "industry"))

    def sum_counts(counts: DataFrame, *keys: str) -> DataFrame:
        return counts.groupBy(*keys).agg(
            F.sum("row_count").alias("row_count"), F.sum("late_rows").alias("late_rows")
        )

    def write_batch(rows: DataFrame, batch: str) -> None:
        enriched = sum_counts(rows, "series_id", "month").join(
            industries, "series_id", "left"
        )
        counts = sum_counts(
            enriched.fillna(UNKNOWN_INDUSTRY, ["industry"]), "month", "industry"
        )
        counts = counts.withColumn("released_month", month_label("month")).drop("month")
        table.merge(
            counts, lambda new, old: sum_counts(new.unionByName(old), *key_cols), batch
        )

    is_late = col("landed_at") - col("released_at") > expr("INTERVAL 24 HOURS")
    events = silver.observations(raw, "released_at", "landed_at").select(
        "series_id",
        month_of("released_at").alias("month"),
        lit(1).alias("row_count"),
        is_late.cast("int").alias("late_rows"),
    )
    process_available_batches(events, state_folder, write_batch)
    return table.read()


def _deduplicate_hot_keys(rows: DataFrame) -> DataFrame:
    """Deduplicate hot ``line_id`` keys before the main shuffle, so their duplicates cannot overload one task."""
    is_hot = build_hot_key_filter(rows, ["line_id"])
    return (
        rows
        if is_hot is None
        else rows.where(~is_hot).unionByName(
            latest_per_group(rows.where(is_hot), ["line_id"], ["landed_at"])
        )
    )


def _append_batch(table: Table, rows: DataFrame, batch: str) -> None:
    table.append(rows, batch)
    table.compact_if_due()
