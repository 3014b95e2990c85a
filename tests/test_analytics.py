"""Test each analytics job on small inputs against hand-computed results."""

from quarterhouse.analytics import jobs
from tests.inputs import (
    HEADLINE_SERIES_ID,
    NATIONAL_PATH,
    document,
    full_year_observations,
    landed,
    measure,
    record,
    sector,
    series,
)
from tests.support import assert_rows


def quarterly_observations(series_id: str, first_year: int, values: list) -> list[dict]:
    yearly_values = [values[start : start + 4] for start in range(0, len(values), 4)]
    return [
        row
        for i, quarters in enumerate(yearly_values)
        for row in full_year_observations(series_id, first_year + i, quarters)
    ]


def national_population_files(populations: list[tuple]) -> list[dict]:
    return [landed(NATIONAL_PATH, document(*[record(*row) for row in populations]))]


def test_label_dimension_uses_latest_series_record_and_min_label(spark, inputs):
    inputs.add(
        raw_series=[
            series("A", "9", "9"),
            series("A ", "1", "03"),
            series("B", None, "3"),
        ],
        raw_sectors=[
            sector("1", "mining"),
            sector(" 1", "Steel"),
            sector(None, "No code"),
        ],
        raw_measures=[measure("03", "Hours"), measure("03", None)],
    )
    expected = [
        ("A", "1", "03", "Steel", "Hours", "Steel - Hours", True),
        ("B", None, "3", None, None, "", False),
    ]
    assert_rows(jobs.series_label_dimension(spark, inputs.path), expected)


def test_successor_chains_resolve_to_current_unknown_or_cycle(spark, inputs):
    successors = {"A": "B", "B": "C", "C": " ", "D": "gone", "E": "F", "F": "F"}
    inputs.add(
        raw_series=[
            series(series_id, successor_id=successor)
            for series_id, successor in successors.items()
        ]
    )
    assert_rows(
        jobs.series_successor_chains(spark, inputs.path),
        [
            ("A", "C", 2, "REPLACED"),
            ("B", "C", 1, "REPLACED"),
            ("C", "C", 0, "CURRENT"),
            ("D", "gone", 1, "UNKNOWN"),
        ]
        + [("E", None, None, "LOOP"), ("F", None, None, "LOOP")],
    )


def test_quarterly_pivot_sums_duplicates_and_excludes_annual_value(spark, inputs):
    inputs.add(
        raw_observations=full_year_observations("A", 2000, [1, None, 3, 4, 99])
        + full_year_observations("A", 2000, [1])
    )
    assert_rows(
        jobs.yearly_totals_by_quarter(spark, inputs.path),
        [("A", 2000, 2, None, 3, 4, 9, 4)],
    )


def test_top_years_exclude_incomplete_years_and_break_ties_by_earliest_year(
    spark, inputs
):
    values = (
        [1, 1, 1, 1]
        + [1, 1, 1, 1.0000001]
        + [9, 9, 9, "NaN"]
        + [2, 2, 2, 2]
        + [0, 0, 0, 0]
    )
    result_df = jobs.top_complete_years(
        spark, inputs.add(raw_observations=quarterly_observations("A", 2000, values))
    )
    assert_rows(
        result_df, [("A", 1, 2003, 8), ("A", 2, 2000, 4), ("A", 3, 2001, 4.0000001)]
    )


def test_ranks_top_five_series_per_unit_and_breaks_ties_by_id(spark, inputs):
    q1_values = {"F": 2, "A": 1, "B": 1, "C": 1, "D": 1, "E": 1, "G": 9}
    inputs.add(
        raw_observations=[
            row
            for series_id, value in q1_values.items()
            for row in full_year_observations(series_id, 2000, [value, 0, 0, 0])
        ],
        raw_series=[
            series(series_id, "1", duration_code="3" if series_id == "G" else "1")
            for series_id in q1_values
        ],
    )
    expected = [
        ("1", "1", 2000, rank, series_id, q1_values[series_id])
        for rank, series_id in enumerate("FABCD", 1)
    ]
    assert_rows(
        jobs.top_series_per_sector(spark, inputs.path),
        [*expected, ("1", "3", 2000, 1, "G", 9)],
    )


def test_all_four_grouping_sets_aggregate_the_same_values(spark, inputs):
    inputs.add(
        raw_observations=full_year_observations("A", 2000, [1, 3])
        + full_year_observations("B", 2000, [8])
        + full_year_observations("C", 2000, [99]),
        raw_series=[
            series(*codes, duration_code="1")
            for codes in [("A", "s", "m"), ("B", "s", "n"), ("C", "s")]
        ],
    )
    a_stats = (1, 2, 2, 1, 3)
    b_stats = (1, 1, 8, 8, 8)
    combined_stats = (2, 3, 4, 1, 8)
    expected = [
        ("all", "ALL", "ALL", *combined_stats),
        ("sector", "s", "ALL", *combined_stats),
    ]
    expected += [("measure", "ALL", "m", *a_stats), ("measure", "ALL", "n", *b_stats)]
    expected += [
        ("sector_measure", "s", "m", *a_stats),
        ("sector_measure", "s", "n", *b_stats),
    ]
    assert_rows(
        jobs.sector_measure_summary(spark, inputs.path),
        [("1", 2000, *row) for row in expected],
    )


def test_sector_rollup_counts_series_once_per_ancestor_despite_cycle(spark, inputs):
    inputs.add(
        raw_observations=full_year_observations("A", 2000, [1, 2])
        + full_year_observations("B", 2000, [10]),
        raw_series=[
            series("A", "leaf", duration_code="1"),
            series("B", "top", duration_code="1"),
        ],
        raw_sectors=[
            sector(child, "", parent)
            for child, parent in [("leaf", "mid"), ("mid", "top"), ("top", "mid")]
        ],
    )
    expected = [
        ("leaf", "1", 2000, 1, 2, 3),
        ("mid", "1", 2000, 2, 3, 13),
        ("top", "1", 2000, 2, 3, 13),
    ]
    assert_rows(jobs.sector_tree_totals(spark, inputs.path), expected)


def test_growth_requires_exact_calendar_quarters(spark, inputs):
    inputs.add(
        raw_observations=quarterly_observations("A", 2000, [-4, 0, 2, 6, 2, 5, None, 9])
    )
    assert_rows(
        jobs.quarterly_growth(spark, inputs.path).drop("series_id"),
        [
            (2000, "Q01", -4, None, None, None, None),
            (2000, "Q02", 0, 4, None, None, None),
            (2000, "Q03", 2, 2, None, None, None),
            (2000, "Q04", 6, 4, None, None, 1),
            (2001, "Q01", 2, -4, 6, 150, 2.5),
            (2001, "Q02", 5, 3, 5, None, 3.75),
            (2001, "Q04", 9, None, 3, 50, None),
        ],
    )


def test_rebases_only_index_series_with_complete_positive_base_year(spark, inputs):
    base_values = {
        "A": [1, 2, 2, 3],
        "B": [1, 2, 2, None],
        "C": [0, 0, 0, 0],
        "D": [1, 1, 1, 1],
    }
    inputs.add(
        raw_observations=[
            row
            for series_id, values in base_values.items()
            for row in quarterly_observations(series_id, 2017, [*values, 5])
        ],
        raw_series=[
            series(series_id, duration_code="1" if series_id == "D" else "3")
            for series_id in base_values
        ],
    )
    result_df = (
        jobs.index_rebase(spark, inputs.path)
        .where("year = 2018")
        .drop("year", "period")
    )
    assert_rows(result_df, [("A", 5, 2, 250), ("B", 5, None, None), ("C", 5, 0, None)])


def test_seasonal_adjustment_removes_seasonality_and_leaves_short_series_unadjusted(
    spark, inputs
):
    inputs.add(
        raw_observations=quarterly_observations("A", 2000, [13, 9, 10, 8] * 2)
        + quarterly_observations("B", 2000, [1])
        + quarterly_observations("C", 2000, [1]),
        raw_series=[
            series("A", seasonal="U"),
            series("B", seasonal="U"),
            series("C", seasonal="S"),
        ],
    )
    expected = zip(
        "A" * 8,
        [13, 9, 10, 8] * 2,
        [None, None, 10, 10, 10, 10, None, None],
        [3, -1, 0, -2] * 2,
        [10] * 8,
    )
    result_df = jobs.seasonal_adjustment(spark, inputs.path).drop("year", "period")
    assert_rows(result_df, [*expected, ("B", 1, None, None, None)])


def test_population_stats_include_boundary_years_and_every_nation(spark, inputs):
    populations = [
        (2012, 999),
        (2013, 100),
        (2018, 110),
        (2018, 120),
        (2019, 999),
        (2015, 7, "N2"),
        (2020, 1, "N3"),
    ]
    result_df = jobs.population_stats_by_nation(
        spark, inputs.add(population_documents=national_population_files(populations))
    )
    assert_rows(
        result_df,
        [("N1", 3, 2, 110, 10), ("N2", 1, 1, 7, None), ("N3", 0, 0, None, None)],
    )


def test_interpolates_gaps_of_at_most_three_years(spark, inputs):
    populations = [(2000, 100), (2000, 90), (2002, -1), (2004, 500), (2009, 600)]
    result_df = jobs.population_gap_fill(
        spark, inputs.add(population_documents=national_population_files(populations))
    ).drop("nation_id")
    interpolated = [
        (2001, 200, True, 100),
        (2002, 300, True, 50),
        (2003, 400, True, 100 / 3),
    ]
    assert_rows(
        result_df,
        [
            (2000, 100, False, None),
            *interpolated,
            (2004, 500, False, 25),
            (2009, 600, False, None),
        ],
    )


def test_population_is_forward_filled_but_not_backfilled(spark, inputs):
    inputs.add(
        raw_observations=[
            full_year_observations("A", year, [6])[0]
            for year in (1999, 2000, 2005, 2006)
        ],
        population_documents=national_population_files(
            [(2000, 1_000_000), (2000, 2_000_000), (2006, 0)]
        ),
    )
    expected = [
        (1999, 6, None, None, None),
        (2000, 6, 2000, 2e6, 3),
        (2005, 6, 2000, 2e6, 3),
        (2006, 6, 2006, 0, None),
    ]
    assert_rows(
        jobs.all_series_q1_population(spark, inputs.path).drop("series_id"), expected
    )


def test_population_regression_requires_five_pairs(spark, inputs):
    values = {"A": [1, 3, 2, 5, 4], "B": [7] * 5, "C": [1, 2, 3, 4]}
    inputs.add(
        raw_observations=[
            full_year_observations(series_id, year, [y])[0]
            for series_id in values
            for year, y in enumerate(values[series_id], 2001)
        ],
        population_documents=national_population_files(
            [(2000 + i, i * 10**6) for i in range(1, 6)]
        ),
    )
    assert_rows(
        jobs.series_population_regression(spark, inputs.path),
        [("A", 5, 0.8, 0.6, 0.64), ("B", 5, 0, 7, None)],
    )


def test_trend_fit_requires_eight_values(spark, inputs):
    rows = (
        quarterly_observations("A", 2016, [*range(8)])
        + quarterly_observations("B", 2016, [3] * 8)
        + quarterly_observations("C", 2016, [*range(7)])
    )
    result_df = jobs.series_trend_fit(spark, inputs.add(raw_observations=rows))
    assert_rows(result_df, [("A", 8, 4, 4, 1), ("B", 8, 0, 3, None)])


def test_correlation_requires_eight_pairs_and_nonzero_variance(spark, inputs):
    values = {
        HEADLINE_SERIES_ID: [*range(8)],
        "A": [*range(16, 0, -2)],
        "B": [3] * 8,
        "C": [*range(7)],
        "D": [None] * 8 + [1],
    }
    inputs.add(
        raw_observations=[
            row
            for series_id in values
            for row in quarterly_observations(series_id, 2000, values[series_id])
        ]
    )
    expected = [("A", 8, -1), ("B", 8, None), ("C", 7, None), ("D", 0, None)]
    assert_rows(jobs.correlation_with_target(spark, inputs.path), expected)
