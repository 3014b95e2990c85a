"""Tests for reading flat files, JSON documents and the landing area. Malformed inputs are synthetic."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from quarterhouse.layers import bronze
from quarterhouse.plans.from_one_publication import parse_population_with_all_keys
from quarterhouse.sources import as_published, landing_tasks
from quarterhouse.sources.flat_files import DATA, FILE_KINDS, FlatFiles
from quarterhouse.sources.landing import LandingArea
from tests.inputs import DATA_HEADER, document, record
from tests.support import configure, make_df, sort_rows, get_physical_plan, rows_of

FILES_SCHEMA = "file_path string, content string"


def generate_random_flat_file(rng: random.Random) -> str:
    column_names = rng.sample(
        [
            " series_id ",
            '"YEAR"',
            "period\xa0",
            "value",
            "value",
            "footnote codes",
            "unit",
        ],
        5,
    )
    fields = ["", " 1 ", "é", '"quoted"', '"', "Q01"]
    lines = [
        "\t".join(rng.choices(fields, k=rng.randrange(8)))
        for _ in range(rng.randrange(300))
    ]
    return "".join(
        line + rng.choice(["\n", "\r\n", "\r"])
        for line in [" \t"] * 40 + ["\t".join(column_names), *lines]
    )


def parse_flat_file_in_python(path: str, content: str) -> list[tuple]:
    lines = [
        (line_no, line)
        for line_no, line in enumerate(re.split(r"\r\n|\n|\r", content), 1)
        if line.strip(" \t")
    ]
    (_, header), *rows = [
        (line_no, [re.sub(r'^"(.*)"$', r"\1", field) for field in line.split("\t")])
        for line_no, line in lines
    ]
    column_names = [name.strip().lower().replace(" ", "_") for name in header]
    records = [
        (
            line_no,
            dict(reversed(list(zip(column_names, fields + [""] * len(column_names))))),
        )
        for line_no, fields in rows
    ]
    return [
        (path, line_no, *[fields.get(name) or None for name in bronze.DATA_COLUMNS])
        for line_no, fields in records
    ]


@pytest.mark.parametrize("whole_file_bytes", [10**6, 1500, 101, 1])
def test_whole_file_and_chunked_reads_return_same_rows(
    spark, tmp_path, whole_file_bytes
):
    configure(spark, wholeFileBytes=whole_file_bytes)
    rng = random.Random(8)
    files = {f"f+{i} é/%41.AllData": generate_random_flat_file(rng) for i in range(4)}
    landing_area = LandingArea(spark, f"{tmp_path}/land ing[1]").restore(
        make_df(spark, FILES_SCHEMA, files.items())
    )
    expected = sort_rows(
        row for file in files.items() for row in parse_flat_file_in_python(*file)
    )
    assert (
        rows_of(
            bronze.parse_data_files(
                landing_area.flat_files(DATA, numbered=True), "line_no"
            )
        )
        == expected
    )
    assert (
        rows_of(
            bronze.parse_data_files(
                FlatFiles.of(make_df(spark, FILES_SCHEMA, files.items())).spread(),
                "line_no",
            )
        )
        == expected
    )
    assert rows_of(
        bronze.parse_data_files(landing_area.flat_files(*FILE_KINDS))
    ) == sort_rows((path, *rest) for path, _, *rest in expected)
    assert rows_of(landing_area.flat_files(*FILE_KINDS).headers(), "file_path") == list(
        zip(files)
    )


def test_lines_longer_than_chunk_size_are_not_split(spark, tmp_path):
    configure(spark, wholeFileBytes=2**16)
    values = ["x" * length for length in (2**17 - 7, 5, 2**16 - 3, 300_000)]
    files = [
        ("long.AllData", "\r\n".join(["value", *values])),
        ("blank.AllData", " \n" * 70_000),
    ]
    landing_area = LandingArea(spark, str(tmp_path)).restore(
        make_df(spark, FILES_SCHEMA, files)
    )
    parsed_df = bronze.parse_data_files(
        landing_area.flat_files(DATA, numbered=True), "line_no"
    )
    assert rows_of(parsed_df, "line_no", "value") == list(enumerate(values, 2))


def test_only_files_of_requested_kind_are_opened(spark, tmp_path):
    configure(spark, wholeFileBytes=10)
    files = [
        ("small.series", "a\n1"),
        ("large.series", "a\n1" * 9),
        ("kept.AllData", "value\n1"),
    ]
    flat_files = (
        LandingArea(spark, str(tmp_path))
        .restore(make_df(spark, FILES_SCHEMA, files))
        .flat_files(*FILE_KINDS)
    )
    for name, _ in files[:2]:
        (tmp_path / name).unlink()
    assert rows_of(bronze.parse_data_files(flat_files), "value") == [("1",)]


def test_empty_and_header_only_files_have_no_lines(spark):
    files = FlatFiles.of(
        make_df(
            spark,
            FILES_SCHEMA,
            [("a.AllData", ""), ("b.AllData", " \n"), ("c.AllData", DATA_HEADER)],
        )
    )
    assert files.lines().isEmpty()
    assert rows_of(files.headers(), "header") == [(None,), (None,), (DATA_HEADER,)]


def test_arbitrary_paths_stay_inside_landing_area_and_round_trip(spark, tmp_path):
    paths = ["a/b", "a/b/c", "../up", "/top", "x//y/", "_hidden/.dot"]
    paths += ["c:d\\e", "~7E%20+", "f._COPYING_", "g.gz", "é\n"]
    files = [(path, f"content of {path}\r\n") for path in paths]
    landing_area = LandingArea(spark, f"{tmp_path}/area")
    for file in files[:2]:
        assert landing_area.store(make_df(spark, FILES_SCHEMA, [file])) is None
    assert landing_area.store(make_df(spark, FILES_SCHEMA, files)) is None
    assert rows_of(landing_area.documents()) == sorted(files)
    assert [entry.name for entry in tmp_path.iterdir()] == ["area"]


def test_tasks_list_files_recursively_and_skip_hidden_and_empty_files(spark, tmp_path):
    files = {"sub/" * depth + "file": f"depth {depth}" for depth in range(8)}
    ignored_files = {
        "empty": "",
        ".draft.part": "x",
        "_notes/file": "x",
        "sub/" * 6 + "file._COPYING_": "x",
    }
    for path, content in (files | ignored_files).items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(content)
    documents_df = LandingArea(spark, str(tmp_path)).documents()
    assert rows_of(documents_df) == sorted(files.items())
    assert documents_df.inputFiles() == []
    assert "Broadcast" not in get_physical_plan(
        documents_df.join(documents_df.select("file_path"), "file_path")
    )


def test_read_files_batches_whole_files_by_size(tmp_path):
    files = {name: name.encode() * 3 * 2**20 for name in "abcde"}
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    batches = list(
        landing_tasks.read_files(
            tmp_path.as_uri(), [pa.record_batch({"stored_path": [*files]})]
        )
    )
    assert [batch.num_rows for batch in batches] == [2, 2, 1]
    assert dict(rows_of(pa.Table.from_batches(batches))) == files


def test_restore_does_not_overwrite_existing_files(spark, tmp_path):
    landing_area = LandingArea(spark, str(tmp_path))
    landing_area.store(make_df(spark, FILES_SCHEMA, [("a", "newer")]))
    landing_area.restore(
        make_df(spark, FILES_SCHEMA, [("a", "older"), ("b", "missing")])
    )
    assert rows_of(landing_area.documents()) == [("a", "newer"), ("b", "missing")]


def test_failed_write_does_not_block_other_files(spark, tmp_path):
    landing_area = LandingArea(spark, str(tmp_path))
    failed_df = landing_area.store(
        make_df(spark, FILES_SCHEMA, [("x" * 300, "name too long"), ("fine", "é")])
    )
    assert rows_of(failed_df, "file_path") == [("x" * 300,)]
    assert rows_of(landing_area.manifest()) == [
        ("fine", 2, "66ddcd97cfdeabb2f6fb8a999b4bc76f")
    ]


def test_large_document_preserves_all_records(spark):
    body = document(*[record(2000 + i % 20, i) for i in range(80_000)], "no record")
    records_df = bronze.parse_population_documents(
        make_df(spark, "file_path string, body string", [("large.json", body)])
    )
    assert records_df.agg(count("*"), F.sum("Population_exact")).first() == (
        80_001,
        sum(range(80_000)),
    )


def test_published_tsv_columns_are_read_as_strings(spark, tmp_path):
    (tmp_path / "file").write_text(
        "series_id   \t unit (x)\nA  \t 01\nshort\nB\t2\tsurplus\n"
    )
    df = as_published.read_tsv(spark, f"{tmp_path}/file")
    assert df.dtypes == [("series_id", "string"), ("unit__x_", "string")]
    assert rows_of(df) == [("A  ", " 01"), ("B", "2"), ("short", None)]


def parse_population_response(spark, folder, body):
    (folder / "file").write_text(body)
    documents_df = as_published.read_documents(spark, f"{folder}/file")
    return parse_population_with_all_keys(
        documents_df.withColumn("file_path", lit("file"))
    ).drop("file_path", "Population_exact")


def test_published_document_preserves_all_json_keys(spark, tmp_path):
    (row,) = parse_population_response(
        spark, tmp_path, document(record(2013, 5) | {"Slug Nation": "n"}, indent=2)
    ).collect()
    assert row.asDict() == {
        "Nation": "Northland",
        "Nation_ID": "N1",
        "Population": 5,
        "Slug_Nation": "n",
        "Year": 2013,
    }


@pytest.mark.parametrize("body", [document(), "{}", "<html>"])
def test_published_document_without_records_yields_empty_dataframe(
    spark, tmp_path, body
):
    df = parse_population_response(spark, tmp_path, body)
    assert (tuple(df.columns), df.count()) == (bronze.POPULATION_COLUMNS, 0)
