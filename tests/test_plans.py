"""End-to-end refresh tests covering published tables, failure handling and resuming."""

import os
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from quarterhouse.layers import tables
from quarterhouse.plans import from_checked_files, from_landed_files, jobs
from quarterhouse.plans.from_changed_folders import FolderBestYears
from quarterhouse.plans.refresh import Refresh, RefreshError
from quarterhouse.quality import file_schemas, payloads
from quarterhouse.sinks.warehouse import TableSpec, Warehouse
from quarterhouse.sources.landing import LandingArea
from tests import worked_example
from tests.inputs import (
    DATA_HEADER,
    HEADLINE_SERIES_ID,
    NATIONAL_PATH,
    population_response,
    document,
    landed,
    listing,
    file_response,
    directory_page,
    record,
    schema_version,
)
from tests.odd_inputs import ERROR_PAGE
from tests.support import rows_of

FIRST, SECOND, THIRD = (
    TableSpec(name, "A table of the test.")
    for name in ("bronze_a", "silver_b", "silver_c")
)


def assert_gold_matches_example(
    warehouse: Warehouse, best_years_spec: TableSpec, first_quarters_spec: TableSpec
) -> None:
    assert (
        rows_of(warehouse.read(best_years_spec).drop("folder"))
        == worked_example.EXPECTED_BEST_YEARS
    )
    assert (
        rows_of(warehouse.read(first_quarters_spec), "year", "value", "population")
        == worked_example.EXPECTED_Q1_POPULATION
    )
    assert rows_of(warehouse.read(tables.GOLD_POPULATION_STATS)) == [
        worked_example.EXPECTED_POPULATION_STATS
    ]


def test_full_refresh_publishes_all_tables_with_comments_and_is_idempotent(
    spark, inputs
):
    input_dir = inputs.add(**worked_example.tables())
    first_report, second_report = (
        rows_of(jobs.full_refresh(spark, input_dir)) for _ in range(2)
    )
    warehouse = Warehouse(spark)
    comments = {
        table.name: table.description
        for table in spark.catalog.listTables(warehouse.namespace)
    }
    assert first_report == second_report
    assert len(first_report) == 16
    for name, _, row_count in first_report:
        assert comments[name]
        assert spark.table(f"{warehouse.namespace}.{name}").count() == row_count
    assert_gold_matches_example(
        warehouse, tables.GOLD_BEST_YEAR_SQL, tables.GOLD_TARGET_Q1_SQL
    )


def test_publication_refresh_builds_expected_gold_tables(spark, tmp_path):
    for path, content in worked_example.files().items():
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_text(content)
    assert jobs.publication_refresh(spark, str(tmp_path)).count() == 16
    assert Warehouse(spark).read(tables.BRONZE_SECTORS).columns == [
        "sector_code",
        "sector_text",
        "display_level",
    ]
    assert_gold_matches_example(
        Warehouse(spark), tables.GOLD_BEST_YEAR, tables.GOLD_TARGET_Q1
    )


def test_sync_and_refresh_uses_downloads_and_keeps_landed_file_on_failure(
    spark, inputs
):
    files = worked_example.files()
    national_content = files.pop(NATIONAL_PATH)
    sectors_content = files.pop("pr/pr.sector")
    input_dir = inputs.add(
        landed_files=[
            landed("pr/pr.data.1.AllData", f"{DATA_HEADER}\nOLD\t1990\tQ01\t1"),
            landed("pr/pr.sector", sectors_content),
        ],
        listing_pages=[listing(1, "pr", directory_page(*files, "pr.sector"))],
        file_responses=[
            *(file_response(1, *file) for file in files.items()),
            file_response(1, "pr/pr.sector", "", get_status=500),
        ],
        population_responses=[population_response(NATIONAL_PATH, national_content)],
    )
    assert rows_of(jobs.sync_and_refresh(spark, input_dir)) == [
        ("pr", *row) for row in worked_example.EXPECTED_BEST_YEARS
    ]
    assert_gold_matches_example(
        Warehouse(spark),
        from_landed_files.GOLD_BEST_YEAR,
        from_landed_files.GOLD_TARGET_Q1,
    )


def test_guarded_refresh_keeps_gold_unchanged_on_bad_input_and_stores_extra_columns(
    spark, inputs
):
    inputs.add(
        expected_columns=schema_version(
            "AllData", 1, "series_id!", "year!", "period!", "value!", "footnote_codes"
        ),
        landed_files=[
            landed(
                "pr/a.AllData",
                f"unit\tvalue\tperiod\tyear\tseries_id\nhours\t7\tQ01\t2015\t{HEADLINE_SERIES_ID}",
            ),
            landed(
                "pr/b.AllData",
                f"series_id\tyear\tvalue\n{HEADLINE_SERIES_ID}\t2016\t99",
            ),
            landed("pr/c.AllData", ""),
        ],
        population_documents=[landed(NATIONAL_PATH, document(record(2015, 300)))],
    )
    columns = (
        "gold_table",
        "year",
        "total_value",
        "value",
        "population",
        "mean_population",
    )
    expected_gold = [
        ("best_year", 2015, 7.0, None, None, None),
        ("population_stats", None, None, None, None, 300.0),
        ("target_q1", 2015, None, 7.0, 300, None),
    ]
    assert rows_of(jobs.guarded_refresh(spark, inputs.path), *columns) == expected_gold

    inputs.add(
        listing_pages=[listing(1, "pr", directory_page("a.AllData"))],
        file_responses=[file_response(1, "pr/a.AllData", ERROR_PAGE)],
        population_responses=[
            population_response(NATIONAL_PATH, document(record(2015, -1)))
        ],
    )
    assert rows_of(jobs.guarded_refresh(spark, inputs.path), *columns) == expected_gold
    read_table = Warehouse(spark).read
    quarantined_downloads = rows_of(
        read_table(from_checked_files.QUARANTINED_DOWNLOADS), "file_path", "verdict"
    )
    assert quarantined_downloads == [("pr/a.AllData", "HTML_PAGE")]
    assert rows_of(
        read_table(payloads.QUARANTINED_RESPONSES), "file_path", "verdict"
    ) == [(NATIONAL_PATH, "BAD_RECORDS")]
    assert rows_of(
        read_table(from_checked_files.QUARANTINED_INCOMPLETE_FILES),
        "file_path",
        "missing_required",
    ) == [
        ("pr/b.AllData", "period"),
        ("pr/c.AllData", "period,series_id,value,year"),
    ]
    assert rows_of(read_table(file_schemas.EXTRA_COLUMNS)) == [
        ("pr/a.AllData", 2, 1, "unit", "hours")
    ]


def test_schema_evolution_stores_columns_and_json_keys_with_arbitrary_names(
    spark, inputs
):
    files = {
        "pr/a.series": "Series_ID \t_source\tunit (x.y)\t\tseries_id\n A \t1\t u\t?\tB\n\t2\tu",
        "ec/a.series": "file_path\tseries_id\tunit_(x.y)\np\tA\tu ",
        "pr/a.sector": "header_only",
    }
    inputs.add(
        landed_files=[landed(*file) for file in files.items()],
        population_documents=[
            landed(
                NATIONAL_PATH,
                document({" Year": 1, "Tags": []}, {"tags": None}, "no record"),
            )
        ],
    )
    assert rows_of(jobs.evolving_schema_refresh(spark, inputs.path)) == [
        ("bronze_population", "_year", 3, 1, None),
        ("bronze_population", "tags", 3, 1, None),
        ("bronze_sectors", "header_only", 0, 0, 0),
        ("bronze_series", "_source", 3, 2, 2),
        ("bronze_series", "file_path", 3, 1, 1),
        ("bronze_series", "series_id", 3, 2, 2),
        ("bronze_series", "unit__x.y_", 3, 3, 3),
        ("silver_series", "_source", 2, 1, 1),
        ("silver_series", "file_path", 2, 1, 1),
        ("silver_series", "series_id", 2, 2, 1),
        ("silver_series", "unit__x.y_", 2, 2, 1),
    ]
    assert rows_of(
        Warehouse(spark).read(tables.SILVER_SERIES), "file_path", "unit__x.y_"
    ) == [(None, "u"), ("p", "u")]


def test_publication_refresh_drops_only_malformed_records(spark, tmp_path):
    malformed_records = [
        "no record",
        record(2015, "1.234.567"),
        record(2016, "7.5 million"),
        record("2017.0", 5),
    ]
    national_content = document(
        record(2013, 100), *malformed_records, record("2014", 200.9)
    )
    for path, content in (
        worked_example.files() | {NATIONAL_PATH: national_content}
    ).items():
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_text(content)
    jobs.publication_refresh(spark, str(tmp_path))
    assert rows_of(
        Warehouse(spark).read(tables.SILVER_POPULATION), "year", "population"
    ) == [(2013, 100), (2014, 200)]


def test_incremental_update_rereads_only_changed_folders(spark, tmp_path):
    def write_data_file(folder: str, year: int) -> Path:
        file = tmp_path / "area" / folder / "x.AllData"
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(f"{DATA_HEADER}\nA\t{year}\tQ01\t1")
        return file

    files = {
        folder: write_data_file(folder, 2000)
        for folder in ("edited", "quiet", "removed")
    }
    store = FolderBestYears(LandingArea(spark, f"{tmp_path}/area"), f"{tmp_path}/store")
    assert store.update().count() == 3

    # Preserve the size and mtime, so this edit only shows up if the file is reread.
    original_stat = files["quiet"].stat()
    os.utime(
        write_data_file("quiet", 1999),
        ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns),
    )
    write_data_file("edited", 2001)
    files["removed"].unlink()
    assert rows_of(store.update(), "folder", "year", "rebuilt") == [
        ("edited", 2001, True),
        ("quiet", 2000, False),
    ]


def build_small_refresh(
    spark, row_count: int, broken: bool = False, source: str = "numbers"
) -> Refresh:
    """Build a refresh of three tables with ``row_count`` rows each. If ``broken``, the third fails on its last row."""
    id_col = when(
        lit(broken) & (col("id") == row_count - 1), raise_error("lost")
    ).otherwise(col("id"))
    layers = [
        lambda _: {FIRST: spark.range(row_count)},
        lambda upstream: {
            SECOND: upstream[FIRST],
            THIRD: upstream[FIRST].select(id_col.alias("id")),
        },
    ]
    return Refresh(Warehouse(spark), source, layers)


def get_refresh_states(refresh: Refresh) -> list[tuple]:
    return [
        row[1:] for row in rows_of(refresh.history(), "recorded_at", "attempt", "state")
    ]


def test_failed_refresh_raises_and_resumes_without_rebuilding_completed_tables(spark):
    with pytest.raises(RefreshError):
        build_small_refresh(spark, 20, broken=True).run()
    refresh = build_small_refresh(spark, 99)
    report_df = refresh.run(resume=True).report()
    assert rows_of(report_df.drop("layer")) == [
        ("bronze_a", 20, 1),
        ("silver_b", 20, 1),
        ("silver_c", 20, 2),
    ]
    assert get_refresh_states(refresh) == [
        (1, "STARTED"),
        (1, "FAILED"),
        (2, "STARTED"),
        (2, "COMPLETED"),
    ]
    assert Warehouse(spark).superseded_folders() == []


def test_stopped_refresh_is_not_reported_as_completed(spark):
    refresh = build_small_refresh(spark, 2)
    assert list(refresh.run(stop_after=[FIRST]).tables) == [FIRST]
    assert get_refresh_states(refresh) == [(1, "STARTED"), (1, "STOPPED")]


def test_completed_refresh_is_not_resumed(spark):
    build_small_refresh(spark, 2).run()
    assert (
        rows_of(
            build_small_refresh(spark, 3).run(resume=True).report(),
            "row_count",
            "attempt",
        )
        == [(3, 1)] * 3
    )


def test_rebuilding_upstream_table_rebuilds_downstream_tables(spark):
    build_small_refresh(spark, 2).run(stop_after=[FIRST, SECOND])
    build_small_refresh(spark, 5, source="other numbers").run(stop_after=[FIRST])
    assert (
        rows_of(
            build_small_refresh(spark, 3).run(resume=True).report(),
            "row_count",
            "attempt",
        )
        == [(3, 2)] * 3
    )
