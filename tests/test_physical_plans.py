"""Physical plan checks for performance problems that run times on small inputs would not reveal."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from quarterhouse.analytics import jobs as analytics
from quarterhouse.history import jobs as history
from quarterhouse.history.file_changes import compute_row_changes
from quarterhouse.history.stores import CurrentObservations
from quarterhouse.ingestion import changes
from quarterhouse.layers import current, gold, gold_statements, silver
from quarterhouse.quality import jobs as quality
from quarterhouse.sinks.tables import Table
from quarterhouse.sinks.warehouse import Warehouse
from quarterhouse.sources.inputs import read_table, read_tables
from quarterhouse.streaming import jobs as streaming
from tests.inputs import (
    HEADLINE_SERIES_ID,
    NATIONAL_PATH,
    full_year_observations,
    landed,
    listing,
    file_response,
    schema_version,
    series,
)
from tests.support import configure, make_df, get_physical_plan, rows_of


def get_shuffled_columns(plan: str) -> set[str]:
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert exchange_inputs
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute the DataFrame and return its total uncompressed shuffle bytes. AQE must be disabled."""
    df.collect()
    total_bytes = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            total_bytes += node.metrics().apply("dataSize").value()
    return total_bytes


def test_yearly_totals_prunes_columns_and_aggregates_before_shuffle(spark, odd_dir):
    plan = get_physical_plan(
        gold.yearly_totals(
            silver.observations(read_table(spark, odd_dir, "raw_observations"))
        )
    )
    assert (
        "ReadSchema: struct<series_id:string,year:string,period:string,value:string>"
        in plan
    )
    assert get_shuffled_columns(plan) == {"series_id", "year", "sum"}


def test_pivot_latest_by_year_shuffles_partial_aggregates_once(spark, odd_dir):
    plan = get_physical_plan(
        current.pivot_latest_by_year(read_table(spark, odd_dir, "raw_observations"))
    )
    assert plan.count(") Exchange") == 1
    assert "value" not in get_shuffled_columns(plan)


def test_additional_vintages_do_not_reshuffle_releases(spark, inputs):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    inputs.add(
        raw_observations=full_year_observations(
            "A", 2000, [1, 2, 3, 4], landed="2021-05-01"
        )
    )
    one_vintage_bytes = measure_shuffle_bytes(
        history.best_year_vintages(spark, inputs.path, range(2019, 2023))
    )
    all_vintages_bytes = measure_shuffle_bytes(
        history.best_year_vintages(spark, inputs.path, range(2022, 2026))
    )
    assert all_vintages_bytes == one_vintage_bytes > 0


@pytest.mark.parametrize("job", [analytics.index_rebase, analytics.seasonal_adjustment])
def test_restated_series_is_deduplicated_before_metadata_join(spark, inputs, job):
    releases = [
        row
        for series_id in "AB"
        for value in range(1, 51)
        for row in full_year_observations(series_id, 2017, [value] * 4)
    ]
    series_rows = [
        *[series(series_id, duration_code="3", seasonal="U") for series_id in "AAB"],
        series("B"),
    ]
    result_df = job(
        spark, inputs.add(raw_observations=releases, raw_series=series_rows)
    )
    assert re.findall(
        r"\n\(\d+\) \w*(Aggregate|Join)", get_physical_plan(result_df)
    ) == ["Aggregate", "Aggregate", "Join"]
    assert rows_of(result_df, "series_id", "value") == [("A", 50.0)] * 4


def test_headline_series_and_national_document_filters_are_pushed_down(spark, odd_dir):
    raw_df, documents_df = read_tables(
        spark, odd_dir, "raw_observations", "population_documents"
    )
    headline_df = silver.observations(
        silver.filter_raw_by_series(raw_df, HEADLINE_SERIES_ID)
    )
    assert f"StringContains(series_id,{HEADLINE_SERIES_ID})" in get_physical_plan(
        headline_df
    )
    national_df = gold.get_national_population(
        silver.clean_population_documents(documents_df), NATIONAL_PATH
    )
    assert f"EqualTo(file_path,{NATIONAL_PATH})" in get_physical_plan(national_df)


def test_json_document_is_parsed_once(spark, odd_dir):
    plan = get_physical_plan(
        silver.clean_population_documents(
            read_table(spark, odd_dir, "population_documents")
        )
    )
    assert plan.count("from_json") == 1


def test_download_decisions_do_not_shuffle_file_contents(spark, odd_dir):
    pages_df, file_responses_df, files_df, population_responses_df = read_tables(
        spark,
        odd_dir,
        "listing_pages",
        "file_responses",
        "landed_files",
        "population_responses",
    )
    manifest_df = changes.manifest(files_df)
    for decisions_df in (
        changes.decide_by_size(pages_df, file_responses_df, manifest_df),
        changes.classify_population_responses(population_responses_df, manifest_df),
    ):
        assert get_shuffled_columns(get_physical_plan(decisions_df)).isdisjoint(
            {"body", "content"}
        )


def test_rank_limit_is_applied_before_shuffle(spark, odd_dir):
    assert re.search(
        r"row_number\(\), 5, Partial",
        get_physical_plan(analytics.top_series_per_sector(spark, odd_dir)),
    )


@pytest.mark.parametrize(
    "job",
    [
        analytics.all_series_q1_population,
        analytics.correlation_with_target,
        analytics.population_gap_fill,
        analytics.seasonal_adjustment,
        analytics.sector_measure_summary,
    ],
)
def test_analytics_jobs_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, odd_dir, job
):
    assert not re.search(
        "Python|Cartesian|NestedLoop|SinglePartition",
        get_physical_plan(job(spark, odd_dir)),
    )


def test_merge_pushes_down_series_range_per_year(spark, odd_dir, tmp_path):
    store = CurrentObservations(spark, str(tmp_path))
    store.merge(read_table(spark, odd_dir, "raw_observations"))
    keys_df = make_df(
        spark, "year int, series_id string", [(1995, "H"), (2024, "A"), (2024, "Z")]
    )
    (pushed_filters,) = re.findall(
        "PushedFilters: .*", get_physical_plan(store.table.read(matching=keys_df))
    )
    assert (
        "LessThanOrEqual(year,1995)),And(GreaterThanOrEqual(series_id,H),LessThanOrEqual(series_id,H))"
        in pushed_filters
    )


@pytest.mark.parametrize(
    ("job", "table", "pushed"),
    [
        (
            streaming.stream_best_year,
            "yearly_totals",
            "GreaterThanOrEqual(series_id,S2)",
        ),
        (streaming.stream_size_sync, "manifest", "GreaterThanOrEqual(file_path,f2)"),
        (
            streaming.stream_listing_response_match,
            "requests",
            "GreaterThanOrEqual(listing_id,2)",
        ),
    ],
)
def test_micro_batch_pushes_down_key_range_to_table_scan(
    spark, inputs, monkeypatch, job, table, pushed
):
    original_restricted, plans = Table._restricted, {}

    def capture_plan(stored_table, *args):
        df = original_restricted(stored_table, *args)
        plans[stored_table.location.rpartition("/")[2]] = get_physical_plan(df)
        return df

    monkeypatch.setattr(Table, "_restricted", capture_plan)
    for i in (1, 2):
        logs = {
            "listing_pages": [listing(i, "pr", "")],
            "file_responses": [file_response(i, f"f{i}", "x")],
        }
        job(
            spark,
            inputs.add(
                raw_observations=full_year_observations(f"S{i}", 2000, [1]), **logs
            ),
        )
    assert pushed in plans[table]


def test_sql_variant_does_not_shuffle_headline_series(spark, odd_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    raw_df, documents_df = read_tables(
        spark, odd_dir, "raw_observations", "population_documents"
    )
    silver_dfs = silver.observations(raw_df), silver.clean_population_documents(
        documents_df
    )
    assert ") Exchange" not in get_physical_plan(
        gold_statements.first_quarters_with_population(
            *silver_dfs, HEADLINE_SERIES_ID, NATIONAL_PATH
        )
    )


def test_sql_variant_keeps_skewed_series_metadata_evenly_partitioned(spark, inputs):
    configure(spark, hotKeyRows=10)
    inputs.add(
        raw_observations=full_year_observations("A", 2000, [1]),
        raw_series=[series("A")] * 400,
    )
    raw_df, series_df = read_tables(
        spark, inputs.path, "raw_observations", "raw_series"
    )
    lookup_dfs = read_tables(spark, inputs.path, "raw_sectors", "raw_measures")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    label_dfs = [
        clean(df).hint("broadcast")
        for clean, df in zip((silver.sectors, silver.measures), lookup_dfs)
    ]
    labelled_df = gold_statements.labelled_best_years(
        silver.observations(raw_df), series_df.repartition(4), *label_dfs
    )
    assert (
        sorted(
            row["count"]
            for row in labelled_df.groupBy(spark_partition_id()).count().collect()
        )
        == [100] * 4
    )


def test_row_changes_shuffle_file_contents_once(spark, odd_dir):
    plan = get_physical_plan(
        compute_row_changes(
            *read_tables(spark, odd_dir, "landed_files", "file_responses")
        )
    )
    assert len(re.findall(r"\) Exchange\nInput .*(?:content|body)#", plan)) == 1


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (quality.malformed_lines, "quarantine_lines"),
        (quality.bronze_schema_gate, "bronze_data_files"),
    ],
)
def test_large_file_lines_are_written_by_multiple_tasks(spark, inputs, job, table):
    configure(spark, wholeFileBytes=640)
    large_file = landed("a.AllData", "value" + "\n1\tsurplus" * 500)
    job(
        spark,
        inputs.add(
            landed_files=[large_file],
            expected_columns=schema_version("AllData", 1, "value"),
        ),
    )
    rows_per_file_df = (
        spark.table(f"{Warehouse(spark).namespace}.{table}")
        .groupBy("_metadata.file_path")
        .count()
    )
    assert rows_per_file_df.agg(F.sum("count"), F.max("count") < 250).first() == (
        500,
        True,
    )
