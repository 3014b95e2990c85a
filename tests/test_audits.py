"""Test data quality audits on small inputs against hand-computed results. Malformed inputs are synthetic."""

from quarterhouse.quality import jobs
from quarterhouse.sinks.warehouse import Warehouse
from tests import worked_example
from tests.inputs import (
    NATIONAL_PATH,
    population_response,
    at,
    document,
    full_year_observations,
    landed,
    measure,
    observation,
    record,
    schema_version,
    sector,
    series,
)
from tests.odd_inputs import ERROR_PAGE
from tests.support import assert_rows


def test_directory_without_flat_files_reports_all_four_kinds_absent(spark, inputs):
    files = {
        "aa/notes.txt": "x",
        "aa/aa.footnote": "a\nb",
        "bb/x.AllData": "a\n1",
        "bb/x.series": " \n",
    }
    files |= {"bb/x.sector": ERROR_PAGE, "bb/x.measure": "code\n\n"}
    result_df = jobs.incomplete_publications(
        spark, inputs.add(landed_files=[landed(*file) for file in files.items()])
    )
    absent = [
        ("aa", kind, "ABSENT") for kind in ("AllData", "series", "sector", "measure")
    ]
    invalid = [
        ("bb", "series", "EMPTY"),
        ("bb", "sector", "ERROR_PAGE"),
        ("bb", "measure", "HEADER_ONLY"),
    ]
    assert_rows(result_df, absent + invalid)


def test_reports_sanitized_headers_malformed_lines_extra_columns_and_schema_drift(
    spark, inputs
):
    drifted_content = '\n"Code "\ta b\tA(b\r\n1\tx\n \t\n2\t\t"y"\tsurplus'
    inputs.add(
        landed_files=[landed("a.sector", drifted_content), landed("b.sector", "")],
        expected_columns=schema_version("sector", 1, "old")
        + schema_version("sector", 2, "code!", "label"),
    )
    expected_headers = [
        (1, "Code ", "Code", False),
        (2, "a b", "a_b", True),
        (3, "A(b", "A_b", True),
    ]
    assert_rows(
        jobs.header_name_sanitizing(spark, inputs.path).drop("file_path"),
        expected_headers,
    )
    expected_lines = [
        (3, 3, 2, "SHORT", "1\tx"),
        (5, 3, 4, "LONG", '2\t\t"y"\tsurplus'),
    ]
    assert_rows(
        jobs.malformed_lines(spark, inputs.path).drop("file_path"), expected_lines
    )
    expected_extras = [(3, 2, "a_b", "x"), (5, 3, "A_b", "y")]
    assert_rows(
        jobs.bronze_extra_columns(spark, inputs.path).drop("file_path"), expected_extras
    )
    expected_drift = [
        ("a_b", 1, 1, "UNEXPECTED"),
        ("code", 1, 1, "MISSING"),
        ("label", 0, 2, "MISSING"),
    ]
    assert_rows(
        jobs.file_schema_drift(spark, inputs.path).drop("file_kind"), expected_drift
    )


def test_payload_validation_is_independent_of_body_size_and_session_conf(spark, inputs):
    conf_key = "spark.sql.variant.allowDuplicateKeys"
    valid_record = '{"Nation ID":"a","Nation":"b","Year":1,"Population":2}'
    verdicts = {
        f'"data":[{valid_record}]': "OK",
        f'"data":5,"data":[{valid_record}]': "OK",
        f'"data":[{valid_record}],"data":5': "OK",
        f'"data":[{valid_record[:-1]},"Year":3}}]': "OK",
        f'"data":[{valid_record},"text"]': "BAD_RECORDS",
        '"data":[]': "EMPTY",
        '"data":{}': "NO_DATA",
        '"data":[]}{': "NOT_JSON",
    }
    paddings = ["", "x" * 5_000_000]
    inputs.add(
        population_responses=[
            population_response(fragment, f'{{"pad":"{pad}",{fragment}}}')
            for fragment in verdicts
            for pad in paddings
        ]
    )
    spark.conf.set(conf_key, "false")
    result_df = jobs.payload_contract_validation(spark, inputs.path)
    assert spark.conf.get(conf_key) == "false"
    assert_rows(result_df.select("file_path", "verdict"), [*verdicts.items()] * 2)


def test_key_drift_counts_null_valued_keys_as_present(spark, inputs):
    bodies = {
        5: document({"Year": None, "New": 1}, "no record"),
        2: document({"Year": 1}),
    }
    inputs.add(
        population_responses=[
            population_response(NATIONAL_PATH, body, minute)
            for minute, body in bodies.items()
        ],
        expected_columns=schema_version("json", 1, "Year", "Nation"),
    )
    expected = [
        ("Nation", 0, 2, None, "MISSING"),
        ("New", 1, 1, at(5), "UNEXPECTED"),
        ("Year", 2, 0, at(2), "OK"),
    ]
    assert_rows(jobs.payload_key_drift(spark, inputs.path), expected)


def test_overlapping_pages_count_each_offset_once(spark, inputs):
    pages = {
        "a/1": (0, 3),
        "a/2": (1, 3),
        "b/1": (0, 5),
        "b/2": (4, 5),
        "c/1": (0.0, 2),
    }
    files = [
        landed(path, document(1, 2, offset=offset, total=total))
        for path, (offset, total) in pages.items()
    ]
    expected = [
        ("a", 2, 2, 3, 4, 3, True),
        ("b", 2, 2, 5, 4, 3, False),
        ("c", 1, 0, None, 0, 0, False),
    ]
    assert_rows(
        jobs.population_page_check(spark, inputs.add(population_documents=files)),
        expected,
    )


def test_quarantine_reports_record_index_and_all_reasons(spark, inputs):
    inputs.add(
        population_documents=[
            landed(
                NATIONAL_PATH, document(record(2**31 - 1, 1), record(2**31, 1), None)
            )
        ]
    )
    result_df = jobs.population_quarantine(spark, inputs.path).select(
        "record_no", "reasons"
    )
    assert_rows(result_df, [(1, "bad_year"), (2, "bad_year,bad_population")])


def test_detects_duplicate_keys_and_orphan_codes(spark, inputs):
    duplicate_rows = full_year_observations(
        "A", 2000, ["NaN", 1]
    ) + full_year_observations("A ", 2000, ["NaN", 2])
    inputs.add(
        raw_observations=duplicate_rows + full_year_observations("a", 2000, [1]),
        raw_series=[series("A", "1", "3"), series("B", "2"), series("B", "2")],
        raw_sectors=[sector("1", None)],
        raw_measures=[measure("03", "Hours")],
    )
    key_stats = [
        ("observations", 5, 3, 2, 1, 2),
        ("series", 3, 2, 1, 0, 2),
        ("population", 0, 0, 0, 0, 0),
    ]
    key_stats += [("sectors", 1, 1, 0, 0, 1), ("measures", 1, 1, 0, 0, 1)]
    assert_rows(jobs.key_uniqueness_audit(spark, inputs.path), key_stats)
    unknown_codes = [
        ("UNKNOWN_MEASURE", "3", 1),
        ("UNKNOWN_SECTOR", "2", 2),
        ("UNKNOWN_SERIES", "a", 1),
    ]
    assert_rows(
        jobs.orphan_code_audit(spark, inputs.path),
        [*unknown_codes, ("UNUSED_SERIES", "B", 2)],
    )


def test_coverage_audit_reports_each_status(spark, inputs):
    year_ranges = {
        "A": ("2000", "2001"),
        "B": ("2000", "2002"),
        "C": ("2001", "2001"),
        "D": ("2000", "-"),
        "E": ("1", "2"),
    }
    inputs.add(
        raw_observations=[
            observation(series_id, year, "Q05", 1)
            for series_id in "ABCD"
            for year in (2000, 2001)
        ],
        raw_series=[
            series(series_id, begin_year=begin, end_year=end)
            for series_id, (begin, end) in year_ranges.items()
        ],
    )
    assert_rows(
        jobs.series_coverage_audit(spark, inputs.path),
        [
            ("A", 2000, 2001, 2000, 2001, 2, "COMPLETE"),
            ("B", 2000, 2002, 2000, 2001, 2, "INCOMPLETE"),
            ("C", 2001, 2001, 2000, 2001, 2, "OUTSIDE"),
            ("D", 2000, None, 2000, 2001, 2, "UNDECLARED"),
            ("E", 1, 2, None, None, 0, "NO_DATA"),
        ],
    )


def test_annual_average_tolerance_is_inclusive(spark, inputs):
    values_by_year = {
        2000: [1, 2, 3, 4, 2.55],
        2001: [1, 2, 3, 4, 2.449],
        2002: [1, 2, 3, None, 2],
        2003: [1, 2, 3, 4],
    }
    inputs.add(
        raw_observations=[
            row
            for entry in values_by_year.items()
            for row in full_year_observations("A", *entry)
        ]
    )
    expected = [
        (2000, 2.55, 4, 2.5, 0.05, "MATCH"),
        (2001, 2.449, 4, 2.5, -0.051, "MISMATCH"),
    ]
    result_df = jobs.annual_average_reconciliation(spark, inputs.path).drop("series_id")
    assert_rows(result_df, [*expected, (2002, 2, 3, None, None, "INCOMPLETE")])


def test_year_boundary_is_not_reported_as_gap(spark, inputs):
    rows = (
        full_year_observations("A", 2000, [None, 1, None, "NaN"])
        + full_year_observations("A", 2001, [1])
        + full_year_observations("A", 2002, [None, 1])
    )
    result_df = jobs.series_gaps(spark, inputs.add(raw_observations=rows))
    assert_rows(
        result_df,
        [("A", 2000, "Q02", 2000, "Q04", 1), ("A", 2001, "Q01", 2002, "Q02", 4)],
    )


def test_outliers_require_twelve_values_and_score_above_threshold(spark, inputs):
    values_by_year = {
        2000: [9, 9, 9, 9],
        2001: [10, 10, 10, 11],
        2002: [11, 11, 15.2, 4.9],
    }
    rows = [
        row
        for series_id in "AB"
        for entry in values_by_year.items()
        for row in full_year_observations(series_id, *entry)
    ]
    result_df = jobs.value_outliers(spark, inputs.add(raw_observations=rows[:-1]))
    assert_rows(result_df, [("A", 2002, "Q03", 15.2, 10, 1, 3.5074)])


def test_restated_year_ranks_first_only_in_gold(spark, inputs):
    rows = (
        full_year_observations("A", 2000, [3]) * 2
        + full_year_observations("A", 2001, [4])
        + full_year_observations("B", 2000, [1]) * 2
    )
    assert_rows(
        jobs.best_year_distortion(spark, inputs.add(raw_observations=rows)),
        [("A", 2000, 6, 2001, 4)],
    )


def test_compares_gold_implementations_without_publishing_tables(spark, inputs):
    row_counts = {
        "gold_best_year_per_series": 4,
        "gold_population_stats": 1,
        "gold_target_q1_population": 3,
    }
    result_df = jobs.gold_form_agreement(spark, inputs.add(**worked_example.tables()))
    assert_rows(
        result_df, [(name, count, count, 0) for name, count in row_counts.items()]
    )
    assert spark.catalog.listTables(Warehouse(spark).namespace) == []


def test_profiles_columns_and_reports_frequent_invalid_values(spark, inputs):
    inputs.add(
        raw_observations=[
            observation("A", 2000, "Q01", value)
            for value in [None, "  ", " -", "-", "😀", "1"]
        ]
    )
    profile_df = jobs.bronze_column_profile(spark, inputs.path).where(
        "column_name IN ('value', 'footnote_codes')"
    )
    assert_rows(
        profile_df,
        [
            ("2021-01", "footnote_codes", 6, 6, 0, 0, 0, None),
            ("2021-01", "value", 6, 1, 1, 1, 5, 2),
        ],
    )
    invalid_values = [("value", "", 1, 4), ("value", "-", 2, 4), ("value", "😀", 1, 4)]
    assert_rows(jobs.frequent_bad_texts(spark, inputs.path), invalid_values)
