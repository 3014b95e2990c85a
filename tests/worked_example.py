"""A synthetic dataset, available as raw tables or source files, with hand-calculated gold-layer results."""

from tests.inputs import (
    DATA_HEADER,
    HEADLINE_SERIES_ID,
    NATIONAL_PATH,
    document,
    landed,
    measure,
    observation,
    record,
    sector,
    series,
)

OBSERVATIONS = [
    ("PRS30006011", "1995", "Q01", "2.5"),
    ("PRS30006011", "1995", "Q02", "2.25"),
    ("PRS30006011", "1996", "Q05", "9.5"),
    ("PRS30006011", "1996", "Q01", "3.0"),
    ("PRS30006011", "1996", "Q02", "-"),
    ("PRS30006012", "1996", "Q01", "1.0"),
    ("PRS30006012", "1995", "Q01", "1.0"),
    (HEADLINE_SERIES_ID, "2012", "Q01", "0.5"),
    (HEADLINE_SERIES_ID, "2013", "Q01", "0.75"),
    (HEADLINE_SERIES_ID, "2014", "Q01", "-0.5"),
    (HEADLINE_SERIES_ID, "2014", "Q02", "1.5"),
    (HEADLINE_SERIES_ID, "20x4", "Q01", "1.0"),
    ("", "1996", "Q01", "1.5"),
]
SERIES = [
    ("PRS30006011", "3000", "01"),
    ("PRS30006012", "9999", "01"),
    (HEADLINE_SERIES_ID, "3000", "03"),
]
POPULATION_BY_YEAR = {2013: 100, 2014: 110, 2015: None, 2018: 120, 2019: 999}

EXPECTED_BEST_YEARS = [
    ("", 1996, 1.5, None, None, None),
    ("PRS30006011", 1995, 4.75, "Labor", "Manufacturing", "Manufacturing - Labor"),
    ("PRS30006012", 1995, 1.0, "Labor", None, "Labor"),
    (HEADLINE_SERIES_ID, 2014, 1.0, None, "Manufacturing", "Manufacturing"),
]
EXPECTED_POPULATION_STATS = (110.0, 10.0)
EXPECTED_Q1_POPULATION = [(2012, 0.5, None), (2013, 0.75, 100), (2014, -0.5, 110)]

_PADDED_OBSERVATIONS = [
    (f"{series_id:17}", year, period, f"{value:>12}")
    for series_id, year, period, value in OBSERVATIONS
]
_POPULATION_DOCUMENT = document(
    *[record(year, population) for year, population in POPULATION_BY_YEAR.items()],
    indent=2,
)


def tables() -> dict[str, list[dict]]:
    """Return the dataset as raw table rows, keyed by table name."""
    return {
        "raw_observations": [observation(*fields) for fields in _PADDED_OBSERVATIONS],
        "raw_series": [series(*fields) for fields in SERIES],
        "raw_sectors": [sector("3000", "Manufacturing")],
        "raw_measures": [measure("01", "Labor")],
        "population_documents": [landed(NATIONAL_PATH, _POPULATION_DOCUMENT)],
    }


def files() -> dict[str, str]:
    """Return the dataset as source file contents, keyed by path."""
    return {
        "pr/pr.data.1.AllData": "\n".join(
            [DATA_HEADER, *map("\t".join, _PADDED_OBSERVATIONS)]
        ),
        "pr/pr.series": "\r\n".join(
            ["series_id   \tsector_code\tmeasure_code", *map("\t".join, SERIES)]
        ),
        "pr/pr.sector": "sector_code\tsector_text\tdisplay level\n3000\tManufacturing\t0\n",
        "pr/pr.measure": "measure_code\tmeasure_name\n01\tLabor\n",
        NATIONAL_PATH: _POPULATION_DOCUMENT,
    }
