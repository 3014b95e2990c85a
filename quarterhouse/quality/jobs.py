"""Data quality jobs. Each takes a Spark session and the directory containing the input tables."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, when

from quarterhouse.config import Settings
from quarterhouse.layers import bronze, current, silver, tables
from quarterhouse.operators.columns import tagged_union, union_all
from quarterhouse.plans import from_raw_tables
from quarterhouse.quality import (
    audits,
    file_schemas,
    gold_checks,
    payloads,
    profiles,
    repairs,
    rules,
)
from quarterhouse.session import checkpoint_rows, parses_documents
from quarterhouse.sinks.alerts import log_alerts
from quarterhouse.sinks.warehouse import TableSpec, Warehouse
from quarterhouse.sources.flat_files import DATA, FlatFiles
from quarterhouse.sources.inputs import (
    read_for_current_values,
    read_for_grouping,
    read_for_parsing,
    read_table,
    read_tables,
    size_session_for_table,
)

log = logging.getLogger(__name__)

QUARANTINED_OBSERVATIONS = TableSpec(
    "quarantine_observations", "Raw observations that break hard rules, and which."
)
QUARANTINED_RECORDS = TableSpec(
    "quarantine_population", "Population records that break hard rules, and which."
)
QUARANTINED_LINES = TableSpec(
    "quarantine_lines", "Lines of landed files that are not as wide as their header."
)
QUARANTINED_FILES = TableSpec(
    "quarantine_files", "Landed files whose header matches no known schema version."
)
ACCEPTED_RESPONSES = TableSpec(
    "accepted_population_answers", "Population answers that may go on to bronze."
)
FLAGGED_OBSERVATIONS = TableSpec(
    "silver_observation_flags", "Clean observations with a flag per soft rule."
)
REPAIRED_OBSERVATIONS = TableSpec(
    "silver_observation_repairs", "Quarantined observations that could be mended."
)
RULE_METRICS = TableSpec(
    "audit_rule_metrics", "The failure rate of every hard rule, for every run."
)
DELIVERY_METRICS = TableSpec(
    "audit_deliveries", "Volume, delay and failure rate of each delivered file."
)
SERIES_SKETCHES = TableSpec(
    "audit_series_sketches", "Row count and mergeable sketch of series ids per month."
)


def observation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid observations to silver and invalid ones to quarantine, and return the quarantined rows.

    Quarantined rows keep their raw values, and ``reasons`` lists every hard rule they violate.
    """
    raw_df = read_table(spark, data_dir, "raw_observations")
    invalid_df = rules.get_invalid_rows(
        raw_df.select("line_id", "delivery_id", *bronze.DATA_COLUMNS),
        silver.observation_rules(),
    )
    outputs = {
        tables.SILVER_OBSERVATIONS: silver.observations(raw_df),
        QUARANTINED_OBSERVATIONS: invalid_df,
    }
    return Warehouse(spark).replace_all(outputs)[QUARANTINED_OBSERVATIONS]


def observation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover quarantined observations whose year or value can be repaired unambiguously.

    Repaired rows are published with their raw values for review; the silver observations table is not modified.
    """
    repaired_df = repairs.repair_observations(
        read_table(spark, data_dir, "raw_observations")
    )
    return Warehouse(spark).replace(REPAIRED_OBSERVATIONS, repaired_df)


@parses_documents
def population_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the population records that silver drops, with their source location and failure reasons."""
    location_cols = "file_path", "record_no"
    records_df = bronze.parse_population_documents(
        read_for_parsing(spark, data_dir, "population_documents"), location_cols
    )
    invalid_df = rules.get_invalid_rows(records_df, silver.population_rules())
    return Warehouse(spark).replace(
        QUARANTINED_RECORDS,
        invalid_df.select(*location_cols, *bronze.POPULATION_COLUMNS, "reasons"),
    )


def soft_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag suspect observations without dropping them, and log the violation count for each soft rule.

    The flags mark a blank id, a period that is neither a quarter nor the annual average, a year before 1900 or
    after the release, a non-finite value, and a series without metadata.
    """
    flagged_df = rules.flag_soft_rule_violations(
        *read_tables(spark, data_dir, "raw_observations", "raw_series")
    )
    flag_counts = Observation()
    observed_df = flagged_df.observe(
        flag_counts, *[count_if(rule).alias(rule) for rule in rules.SOFT_RULES]
    )
    stored_df = Warehouse(spark).replace(FLAGGED_OBSERVATIONS, observed_df)
    for rule, count in flag_counts.get.items():
        log.log(
            logging.WARNING if count else logging.INFO,
            "Soft rule %s flagged %d rows",
            rule,
            count,
        )
    return stored_df


@parses_documents
def hard_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hard rule's failure rate, alert above 1 percent, and append the run to the audit table.

    Returns one row per dataset and rule. An input row counts toward every rule it violates.
    """
    raw_df, series_df, documents_df = read_tables(
        spark, data_dir, "raw_observations", "raw_series", "population_documents"
    )
    metrics_df = tagged_union(
        "dataset",
        observations=rules.compute_rule_metrics(raw_df, silver.observation_rules()),
        series=rules.compute_rule_metrics(series_df, silver.series_rules()),
        population=rules.compute_rule_metrics(
            bronze.parse_population_documents(documents_df), silver.population_rules()
        ),
    )
    stored_df = Warehouse(spark).append_run(RULE_METRICS, metrics_df)
    log_alerts(stored_df.where("alert"), RULE_METRICS.name)
    return stored_df


def delivery_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one audit row per delivered file, and alert if over 5 percent of its rows fail validation.

    Each row also records the delay from release to landing and the number of lines replayed by a restarted loader.
    A rerun updates a delivery's row instead of inserting a duplicate.
    """
    metrics_df = rules.compute_delivery_metrics(
        read_table(spark, data_dir, "raw_observations")
    )
    stored_df = Warehouse(spark).merge(DELIVERY_METRICS, metrics_df, ["delivery_id"])
    log_alerts(stored_df.where("alert"), DELIVERY_METRICS.name)
    return stored_df


def header_name_sanitizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sanitized column name for every header field in the landed files, and flag collisions.

    If two names collide, bronze loads only the first.
    """
    return file_schemas.header_names(_read_flat_files(spark, data_dir))


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that a permissive read would silently pad with nulls or truncate.

    A line is SHORT or LONG if it has fewer or more fields than its header. ``line_no`` matches the line number shown
    in a text editor.
    """
    return Warehouse(spark).replace(
        QUARANTINED_LINES,
        file_schemas.find_ragged_lines(_read_flat_files(spark, data_dir)),
    )


def incomplete_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find folders whose data, series, sector or measure file is missing, empty or a saved error page.

    These explain most gold rows with missing labels. Header-only files are also reported.
    """
    return file_schemas.find_missing_file_kinds(
        read_table(spark, data_dir, "landed_files")
    )


def file_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and added columns in landed files relative to the latest expected schema.

    Returns one row per file kind and column name, with the number of files with and without the column. Column order,
    case and padding are ignored.
    """
    return file_schemas.detect_header_drift(
        _read_flat_files(spark, data_dir),
        read_table(spark, data_dir, "expected_columns"),
    )


def bronze_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the values of unexpected columns to a side table to avoid data loss in bronze.

    A column is unexpected if no schema version defines it. Each of its non-empty fields becomes a row.
    """
    extra_fields_df = file_schemas.extract_extra_fields(
        _read_flat_files(spark, data_dir),
        read_table(spark, data_dir, "expected_columns"),
    )
    return Warehouse(spark).replace(file_schemas.EXTRA_COLUMNS, extra_fields_df)


def bronze_schema_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files with a known header into bronze, quarantine the rest, and return each file's validation result.

    If ``spark.quarterhouse.strictSchemaGate`` is set, any rejected file raises ``UnknownSchemaError`` after
    the quarantine is written and before bronze is modified.
    """
    warehouse = Warehouse(spark)
    files = file_schemas.validate_headers(
        _read_flat_files(spark, data_dir),
        read_table(spark, data_dir, "expected_columns"),
    )
    is_accepted = col("verdict") == file_schemas.ACCEPTED
    # Accepted data files hold nearly all the bytes. Omit their content and checkpoint the rest, which five outputs reuse.
    is_accepted_data = is_accepted & (col("file_kind") == DATA)
    checkpointed_files = FlatFiles(
        checkpoint_rows(
            files.pieces.withColumn("content", when(~is_accepted_data, col("content")))
        )
    )
    rejected_df = checkpointed_files.where(~is_accepted).pieces.select(
        "file_path", "file_kind", "missing_required", "content"
    )
    rejected_df = warehouse.replace(QUARANTINED_FILES, rejected_df)
    if Settings(spark).strict_schema_gate and (count := rejected_df.count()):
        raise file_schemas.UnknownSchemaError(
            f"{count} files match no known schema; see {QUARANTINED_FILES.name}."
        )
    data_files = files.where(is_accepted_data).with_large_ones_spread()
    other_files = checkpointed_files.where(is_accepted).with_large_ones_spread()
    warehouse.replace_all(
        {
            **bronze.build_flat_file_tables(other_files),
            tables.BRONZE_DATA_FILES: bronze.parse_data_files(data_files),
        }
    )
    return checkpointed_files.headers().select(
        "file_path", "file_kind", "matched_version", "verdict", "missing_required"
    )


@parses_documents
def payload_contract_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept population responses that meet the API contract, quarantine the rest, and return all results.

    The ``verdict`` is NO_ANSWER, NOT_JSON, NO_DATA, EMPTY, BAD_RECORDS or OK. In a valid record, the nation id and
    name are strings, and the year and population are non-negative integers.
    """
    validated_df = checkpoint_rows(
        payloads.validate_responses(
            read_for_parsing(spark, data_dir, "population_responses")
        )
    )
    is_ok = col("verdict") == payloads.OK
    outputs = {
        ACCEPTED_RESPONSES: validated_df.where(is_ok),
        payloads.QUARANTINED_RESPONSES: validated_df.where(~is_ok),
    }
    stored_df = union_all(Warehouse(spark).replace_all(outputs).values())
    return stored_df.select(
        "response_id", "file_path", "verdict", "record_count", "bad_records"
    )


@parses_documents
def payload_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the record keys that the population source has added or stopped sending.

    Returns one row per key, with the number of records with and without it and the time it was first seen.
    """
    responses_df = read_for_parsing(spark, data_dir, "population_responses")
    return payloads.detect_key_drift(
        responses_df, read_table(spark, data_dir, "expected_columns")
    )


@parses_documents
def population_page_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the landed pages of each paginated response cover its declared record total.

    The documents in a folder are the pages of one response. A record on two pages counts twice as received but
    once as covered.
    """
    return payloads.check_page_coverage(
        read_for_parsing(spark, data_dir, "population_documents")
    )


@parses_documents
def key_uniqueness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys in each silver table, since they inflate totals and cause join fan-out in gold.

    Returns one row per table. A duplicate key is conflicting if its rows also have different values.
    """
    spark = size_session_for_table(spark, data_dir, "raw_observations")
    observations_df, series_df, sectors_df, measures_df = _build_silver_series_tables(
        spark, data_dir
    )
    population_df = silver.clean_population_documents(
        read_for_parsing(spark, data_dir, "population_documents")
    )
    return tagged_union(
        "dataset",
        observations=audits.count_duplicate_keys(
            observations_df, current.OBSERVATION_KEY, ["value"]
        ),
        series=audits.count_duplicate_keys(
            series_df, ["series_id"], ["sector_code", "measure_code"]
        ),
        sectors=audits.count_duplicate_keys(
            sectors_df, ["sector_code"], ["sector_name"]
        ),
        measures=audits.count_duplicate_keys(
            measures_df, ["measure_code"], ["measure_text"]
        ),
        population=audits.count_duplicate_keys(
            population_df, ["nation_id", "year"], ["population"]
        ),
    )


def orphan_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unmatched ids and codes, which leave gold rows without labels.

    The ``finding`` is UNKNOWN_SERIES for observations without metadata, UNUSED_SERIES for the reverse, and
    UNKNOWN_SECTOR or UNKNOWN_MEASURE for a code missing from its lookup table.
    """
    return audits.find_orphan_keys(*_build_silver_series_tables(spark, data_dir))


def series_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' declared year range with the years that were delivered.

    The ``status`` is NO_DATA, UNDECLARED if the range cannot be parsed, OUTSIDE if a year is out of range, INCOMPLETE
    if a year in the range is missing, or COMPLETE.
    """
    raw_df, series_df = read_tables(spark, data_dir, "raw_observations", "raw_series")
    return audits.audit_year_coverage(silver.observations(raw_df), series_df)


def annual_average_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each published annual average with the mean of its four quarters.

    Using the latest values, a year is a MATCH if the two are within 0.05, a MISMATCH if not, and INCOMPLETE if any
    quarter is missing.
    """
    return audits.reconcile_annual_averages(read_for_current_values(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of missing quarters within each series, which cause yearly totals to be understated.

    Each row gives the quarters on either side of a gap and the number missing between them.
    """
    return audits.find_gaps(
        silver.observations(read_table(spark, data_dir, "raw_observations"))
    )


def value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers in each series, such as unit errors that would distort the best year.

    The ``score`` is the distance from the series median in scaled median absolute deviations (MAD), which is robust
    to outliers. A value is flagged if its score exceeds 3.5 and its series has at least twelve current values.
    """
    return audits.find_outliers(
        current.pivot_latest_by_year(read_for_current_values(spark, data_dir))
    )


def best_year_distortion(spark: SparkSession, data_dir: str) -> DataFrame:
    """List series whose best year in gold is distorted by duplicates, superseded values or NaN."""
    return gold_checks.find_distorted_best_years(
        read_for_grouping(spark, data_dir, "raw_observations")
    )


@parses_documents
def gold_form_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the DataFrame and SQL implementations of each gold table, and count the differences.

    Published tables are not modified.
    """
    gold_dfs = from_raw_tables.build_unpublished_gold(spark, data_dir)
    table_pairs = [
        (
            tables.GOLD_POPULATION_STATS,
            tables.GOLD_POPULATION_STATS_SQL,
            ("mean_population", "stddev_population"),
        ),
        (tables.GOLD_BEST_YEAR, tables.GOLD_BEST_YEAR_SQL, ("total_value",)),
        (tables.GOLD_TARGET_Q1, tables.GOLD_TARGET_Q1_SQL, ()),
    ]
    comparisons = {
        spec.name: gold_checks.compare_tables(
            gold_dfs[spec], gold_dfs[sql_spec], approx_cols
        )
        for spec, sql_spec, approx_cols in table_pairs
    }
    return tagged_union("table_name", **comparisons).toDF(
        "table_name", "dataframe_rows", "sql_rows", "differences"
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw string columns by landing month to detect changes in nulls, padding and length.

    Returns one row per month and column. All counts are exact.
    """
    return profiles.profile_columns(read_table(spark, data_dir, "raw_observations"))


def frequent_bad_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent raw strings that fail to parse as a year or value.

    A string is reported if it accounts for at least 2 percent of its column's unparseable rows. These are candidates
    for new cleaning rules.
    """
    return profiles.find_frequent_invalid_values(
        read_table(spark, data_dir, "raw_observations")
    )


def approx_series_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly sketches of series ids, and estimate distinct series per month, per year and overall.

    Example ``span`` values are 2021-03, 2021 and all. Row counts are exact; series counts have about 1 percent error.
    """
    sketches_df = profiles.build_monthly_series_sketches(
        read_table(spark, data_dir, "raw_observations")
    )
    return profiles.estimate_series_counts(
        Warehouse(spark).replace(SERIES_SKETCHES, sketches_df)
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the value distribution for each measure and unit.

    Returns the 1st, 25th, 50th, 75th and 99th percentiles of finite quarterly values as a basis for plausibility rules.
    """
    raw_df, series_df = read_tables(spark, data_dir, "raw_observations", "raw_series")
    return profiles.estimate_value_quantiles(silver.observations(raw_df), series_df)


def _read_flat_files(spark: SparkSession, data_dir: str) -> FlatFiles:
    return FlatFiles.of(read_table(spark, data_dir, "landed_files"))


def _build_silver_series_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    transforms = {
        "raw_observations": silver.observations,
        "raw_series": silver.series,
        "raw_sectors": silver.sectors,
        "raw_measures": silver.measures,
    }
    return [
        transform(read_table(spark, data_dir, name))
        for name, transform in transforms.items()
    ]
