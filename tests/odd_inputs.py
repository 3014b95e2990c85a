"""Small synthetic input tables covering nulls, duplicates, whitespace padding, ties and malformed data."""

import random

from tests.inputs import (
    DATA_HEADER,
    HEADLINE_SERIES_ID,
    NATIONAL_PATH,
    BASE_URL,
    population_response,
    document,
    full_year_observations,
    landed,
    listing,
    measure,
    observation,
    file_response,
    directory_page,
    record,
    schema_version,
    sector,
    series,
)

ERROR_PAGE = " \n<!DOCTYPE html>\n<html><body>Slow down</body></html>\n"
DATA_FILE = (
    f"{DATA_HEADER}\n{HEADLINE_SERIES_ID}      \t2013\tQ01\t   1.5\t\nA\t2013\tQ01\t2\tP\nA\t2013\tQ01\t2\tP\n"
    "A\t2014\tQ01\tNaN\t\nB\t2014\tQ02\t-\t\nB\t2014\t\t7\t\n \t \nB\t2015\nB\t2015\tQ03\t4\tR\tsurplus\n"
)
MALFORMED_BODIES = (
    "",
    ERROR_PAGE,
    document(record(2015, 1))[:-5],
    document(record(2015, 2)) + " trailing",
    document(record(2015, 3)) + "," + document(record(2015, 4)),
    f"[{document(record(2015, 5))}]",
    "{'data': [{'Year': 2015, 'Population': 6}]}",
    '{"data": null, "hash": "own"}',
    '{"data": {"Year": 2015, "Population": 7}, "page": {"offset": 0, "total": 1}}',
    '{"data": "text"}',
    '{"Data": [{"Year": 2015, "Population": 8}]}',
    document(offset=0, total=0),
)
EDGE_CASE_RECORDS = (
    record(2014.9, 5.0e9, " N2 ", "Sürland "),
    record(" 2015 ", "+12", "N2"),
    record("2016.0", 13, "N2"),
    record(2016, "1,300", "N2"),
    record(2017, -3.7, "N2"),
    record(2018, None, "N2"),
    record(2018, 2**53 + 1, None, None),
    record(2**31, 1, "N2"),
    record(2019, 1e30, "N2"),
    record(True, [1], "N2"),
    {"year": 2015, "population": 9, "Source": None},
    None,
    7,
    [],
)


def tables() -> dict[str, list[dict]]:
    """Return the rows of every input table, keyed by table name."""
    return {
        "raw_observations": _observations(),
        "raw_series": _series(),
        "raw_sectors": _sectors(),
        "raw_measures": [
            *(
                measure("01", "Hours "),
                measure("03", "Output"),
                measure("03", "Ütput"),
                measure("3", "Wages"),
            ),
            *(measure("04", None), measure("05", " "), measure(None, "Nothing")),
        ],
        "expected_columns": [
            *schema_version("AllData", 1, "series_id!", "year!", "period!", "value!"),
            *schema_version(
                "AllData",
                2,
                "series_id!",
                "year!",
                "period!",
                "value!",
                "footnote_codes",
            ),
            *schema_version("series", 1, "series_id!", "Sector_Code!", "measure_code"),
            *schema_version("sector", 3, "sector_code!", "sector_name"),
            *schema_version("json", 1, "Nation", "Year!"),
            *schema_version(
                "json", 2, "Nation ID", "Nation", "Year!", "Population!", "Region"
            ),
        ],
        "landed_files": _landed_files(),
        "listing_pages": _listings(),
        "file_responses": _file_responses(),
        "population_documents": _documents(),
        "population_responses": _population_responses(),
    }


def _observations() -> list[dict]:
    rng, rows = random.Random(7), []
    for series_id in (f"{HEADLINE_SERIES_ID:17}", "A", " B ", "C"):
        for year in range(2011, 2025):
            release_date = f"{max(year + 1, 2021)}-02-01"
            values = [
                100 + year % 7 + 3 * quarter + rng.randrange(-16, 16) / 8
                for quarter in range(4)
            ]
            values = [
                None if series_id == "C" and rng.random() < 0.3 else value
                for value in values
            ]
            rows += full_year_observations(
                series_id,
                year,
                values,
                released=release_date,
                delivery_id=year,
                footnote_codes=" P",
            )
    for month in range(1, 13):
        timestamps = {
            "released": f"2022-{month:02}-01",
            "landed": f"{2024 - month % 3}-12-31T23:59:59.5",
        }
        rows += full_year_observations(
            HEADLINE_SERIES_ID,
            2013,
            [month // 3 % 2, 5, None, month],
            delivery_id=month,
            **timestamps,
        )
    for year in range(2012, 2019):
        rows += full_year_observations(
            "CONSTANT", year, [0.1] * 4
        ) + full_year_observations("ZERO", year, [0, "-0.0", 0, 0])
    rows += (
        full_year_observations("TIE", 2001, [0.1, 0.2])
        + full_year_observations("TIE", 2000, [0.3])
        + full_year_observations("TIE", 1999, [None, 0.25])
    )
    rows += [
        observation("A", 2016, "Q02", 10_400, released="2023-06-01"),
        observation("A", 2016, "Q03", -20_000, released="2024-01-01"),
        observation("A", 2019, "Q01", "NaN", released="2022-01-01"),
        observation("A", 2019, "Q01", "NaN", released="2022-03-01"),
        observation(" B", 2015, "Q01", 1, released="2020-01-01", landed="2024-05-01"),
        observation("CONSTANT", 2012, "Q05", 0.15),
        observation("CONSTANT", 2013, " Q05 ", 0.2),
        observation("C", 1990, "Q05", 3),
        observation("LATE", 2024, "Q01", 1, released="2024-06-01", landed="2024-05-31"),
        *full_year_observations("INFINITE", 2020, ["Infinity", "-Infinity"]),
        *full_year_observations("INFINITE", 2021, ["Infinity"]),
        *[
            observation(raw_id, 2015, "Q01", 2)
            for raw_id in (None, "", "   ", "a", "A\t", "\xa0A", "É")
        ],
        *[
            observation("D", raw_year, "Q04", 2)
            for raw_year in (None, "", "20x4", "2015.0", " 2015\t", "+216", -4, "2\xa0")
        ],
        *[
            observation("D", raw_year, "Q02", 2)
            for raw_year in (2**31 - 1, 2**31, "1e3", "٢٠١٥")
        ],
        *[
            observation("D", 2017, raw_period, 2)
            for raw_period in (None, "", "q01", "M01", "Q01\t")
        ],
        *[
            observation("E", 2018, "Q01", raw_value)
            for raw_value in (None, " ", "-", "(NA)", "1,204.5", ".", "1e", "\xa03")
        ],
        *[
            observation("E", 2019, "Q01", raw_value)
            for raw_value in ("1.5e2", "\t.5 ", "+3.", "-1E-2")
        ],
    ]
    return rows + rows[:3] * 4 + rows[-9:]


def _series() -> list[dict]:
    year_range = {"begin_year": "2011", "end_year": " 2024"}
    return [
        series(
            f"{HEADLINE_SERIES_ID:17}",
            "30",
            "03",
            duration_code="2",
            seasonal="S",
            **year_range,
        ),
        series("A", "31", "01", duration_code="1"),
        series("A ", " 31 ", "01", landed="2021-06-01"),
        series("A", "32", None, landed="2022-01-01"),
        series(
            "A",
            "30",
            "01",
            landed="2021-03-01",
            duration_code=" 3",
            seasonal="U ",
            successor_id="B",
            **year_range,
        ),
        series(
            "B",
            "40",
            "04",
            duration_code="3",
            seasonal="U",
            successor_id=" ",
            begin_year="2012",
            end_year="2024",
        ),
        series(
            "C",
            "41",
            "3",
            duration_code="3",
            seasonal="U",
            successor_id="A",
            begin_year="1980",
            end_year="2030",
        ),
        series(
            "CONSTANT",
            "50",
            "05",
            duration_code="3",
            successor_id="GONE",
            begin_year="n/a",
            end_year="2018",
        ),
        series(
            "ZERO",
            "99",
            "09",
            landed="2023-01-01",
            duration_code="3",
            successor_id="ZERO",
        ),
        series("TIE", None, None, successor_id="UNUSED"),
        series("UNUSED", "", "01", successor_id="TIE"),
        series("D", "30", "01", duration_code="1", successor_id="TIE"),
        series("  ", "30", "01"),
        series(None, "30", "77"),
    ]


def _sectors() -> list[dict]:
    return [
        sector("10", "All", None),
        sector("30", "Making", " 10"),
        sector("30", "Making", "20"),
        sector("20", "Goods", "10"),
        sector(" 31", "Tools", "30"),
        sector("31", "Machines", "30"),
        sector("40", None, "41"),
        sector("41", "Trade", "40"),
        sector("50", "", "60"),
        sector(None, "Nowhere", "10"),
    ]


def _landed_files() -> list[dict]:
    files = {
        "pr/pr.data.1.AllData": DATA_FILE,
        "pr/pr.series": f"series_id\tsector_code\tmeasure_code\r\n{HEADLINE_SERIES_ID}\t30\t01\r\nA \t30\t\r\nA\t31\t01\r\n",
        "pr/pr.sector": '\n\t\nsector_code\tsector_name\n30\t"Making, all"\n30\tMaking\n\t""\n31',
        "pr/pr.measure": "measure_code\n01\tHours",
        "pr/notes.txt": "é\n",
        "pr/retired.txt": "old",
        "ip/ip.data.1.AllData": "VALUE\tYear\xa0\tperiod\t series id\tunit (x)\tUnit_(x)\r3\t2014\tQ01\tA\tkg\t t\r",
        "ip/ip.series": "sector_code\tseries_id\tseries_id\n30\tA\tB",
        "ip/ip.sector": "",
        "ip/ip.measure": ERROR_PAGE,
        "ip/ip.alldata": DATA_FILE,
        "ip/deep er/_50% [a]+{b}:~.AllData": "series_id\tyear\tperiod\tvalue\nA\t2015\tQ01\t1",
        "ip/../.AllData": f"{DATA_HEADER}\nA\t2016\tQ02\t2\t",
        "top.AllData": f"{DATA_HEADER}\nA\t2017\tQ03\t3\t",
        "cx/only_header.AllData": DATA_HEADER,
        "AllData": DATA_FILE,
    }
    return [landed(path, content) for path, content in files.items()]


def _listings() -> list[dict]:
    root = "/pub/time.series/"
    file_names = [
        "pr.data.1.AllData",
        "pr.series",
        "pr.sector",
        "pr.measure",
        "notes.txt",
        "a&amp;b",
        "unasked",
        "garbled",
    ]
    navigation = f'<a href="/up/"><i>[To Parent Directory]</i></a><!-- <a href="old">x</a> -->{directory_page("?C=N", root)}'
    return [
        listing(1, "pr", directory_page("pr.series", "retired.txt")),
        listing(2, "pr", ERROR_PAGE, when=100, status=503),
        listing(3, "pr", directory_page(), when=200),
        listing(
            4,
            "pr",
            navigation
            + directory_page(*file_names, f"{root}pr/pr.series", f"{root}ip/"),
            when=200,
        ),
        listing(
            5,
            "ip",
            directory_page(
                "ip.data.1.AllData",
                "ip.series",
                "ip.sector",
                "new.AllData",
                f"{root}cx/",
            ),
            when=50,
        ),
        listing(6, "ip", directory_page("ip.measure"), when=10),
        listing(7, "cx", directory_page("only_header.AllData", f"{root}pr/")),
        listing(8, "cx", None, when=300, status=None),
        listing(
            9,
            "root",
            directory_page(f"{root}pr/", f"{root}ip/", f"{root}unlogged/"),
            url=BASE_URL + root,
        ),
        listing(
            10, "alone", directory_page(root), url=f"https://other.example{root}alone/"
        ),
    ]


def _file_responses() -> list[dict]:
    new_data = (
        DATA_FILE.replace("1.5", "11.5").replace("B\t2015\tQ03", "C\t2015\tQ03")
        + "A\t2013\tQ01\t2.0\tR"
    )
    return [
        file_response(1, "pr/pr.series", "series_id\n", when=10),
        file_response(1, "pr/retired.txt", "new", when=10.01),
        file_response(
            4, "pr/pr.data.1.AllData", None, when=201, head_status=429, get_status=429
        ),
        file_response(
            4, "pr/pr.data.1.AllData", new_data, when=201.001, head_status=405
        ),
        file_response(
            4, "pr/pr.series", ERROR_PAGE, when=202, head_status=403, get_status=500
        ),
        file_response(
            4,
            "pr/pr.sector",
            "sector_code\tsector_name\n30\tMak",
            when=199,
            content_length=" +900 ",
        ),
        file_response(
            4, "pr/pr.measure", "measure_code\n01\tWages", when=203, get_status=503
        ),
        file_response(4, "pr/notes.txt", "è\n", when=203),
        file_response(4, "pr/a&b", "", when=204),
        file_response(4, "pr/garbled", "text", when=205, content_length="4 bytes"),
        file_response(4, "pr/ip", ERROR_PAGE, when=206, content_length="9" * 30),
        file_response(5, "ip/ip.data.1.AllData", ERROR_PAGE, when=51, head_status=None),
        file_response(
            5,
            "ip/ip.series",
            "sector_code\tseries_id\tseries_id\n30\tA\tB",
            when=52,
            content_length=None,
        ),
        file_response(5, "ip/ip.sector", "", when=53, content_length="-1"),
        file_response(5, "ip/new.AllData", DATA_FILE, when=54),
        file_response(99, "ip/new.AllData", DATA_FILE, when=54),
    ]


def _documents() -> list[dict]:
    populations = {
        2012: 0,
        2013: 310,
        2014: 312,
        2015: 315,
        2016: 317,
        2018: 321,
        2021: 330,
    }
    national_records = [
        record(year, millions * 10**6) for year, millions in populations.items()
    ] + [record(2013, 5, "N3")]
    pages = [
        document(record(2001, 10, "N3"), record(2005, 30, "N3"), offset=0, total=4),
        document(record(2005, 31, "N3"), record(2010, 40, "N3"), offset=1, total=3),
        document(record(2011, 41, "N3"), record(2012, 0, "N3"), offset=3, total=4),
        document(record(2013, 43, "N3"), offset=9.0, total=10),
        document(offset=-1, total="20"),
    ]
    return [
        landed(NATIONAL_PATH, document(*national_records, indent=2, offset=0, total=9)),
        landed(
            "odd.json", document(*EDGE_CASE_RECORDS, offset=2**31 - 1, total=2**31 - 1)
        ),
        *[landed(f"population/n3/page_{i}.json", page) for i, page in enumerate(pages)],
        *[
            landed(f"population/broken/{i}.json", body)
            for i, body in enumerate(MALFORMED_BODIES)
        ],
    ]


def _population_responses() -> list[dict]:
    stored_body = _documents()[0]["body"]
    revised_body = document(record(2013, 311), record(2013.0, 309), record(2014, 3e2))
    return [
        population_response(NATIONAL_PATH, stored_body, when=3),
        population_response(NATIONAL_PATH, stored_body, when=0),
        population_response(NATIONAL_PATH, revised_body, when=1),
        population_response(NATIONAL_PATH, revised_body, when=1),
        population_response("population/other.json", revised_body, when=3),
        *[
            population_response(NATIONAL_PATH, revised_body, when=2, status=status)
            for status in (None, 400, 503)
        ],
        *[
            population_response("population/never.json", None, when=minute)
            for minute in range(4)
        ],
        population_response("odd.json", document(*EDGE_CASE_RECORDS)),
        *[
            population_response("population/broken/0.json", body, when=i)
            for i, body in enumerate(MALFORMED_BODIES)
        ],
    ]
