"""Tests for column expressions on individual values. The edge-case strings and malformed pages are synthetic."""

import html
import math
import random
from html.parser import HTMLParser

import pyarrow as pa
import pytest
import regex
from pyspark.sql.functions import array_size, col, lit, parse_json, struct, transform

from quarterhouse.functions import (
    http,
    json_values,
    markup,
    numbers,
    paths,
    periods,
    text,
)


@pytest.fixture
def evaluate(spark):
    """Return a function that applies a column expression to strings and maps each input to its result."""

    def evaluate_expression(expression, strings) -> dict:
        df = spark.createDataFrame(
            pa.table({"text": pa.array(list(strings), pa.string())})
        )
        return dict(df.select("text", expression(col("text"))).collect())

    return evaluate_expression


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_read_int_accepts_only_ascii_integers_in_range(spark, evaluate, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    expected = {"2015": 2015, " \t2015\n": 2015, "+07": 7, "-2147483648": -(2**31)}
    expected |= dict.fromkeys(
        [
            "2147483648",
            "2015.0",
            "3.7",
            "1e2",
            "0x10",
            "",
            "20 15",
            "\x012015",
            "\xa01",
            "٢",
            None,
        ]
    )
    assert evaluate(numbers.read_int, expected) == expected
    assert evaluate(numbers.is_int, expected) == {
        raw: parsed is not None for raw, parsed in expected.items()
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_read_double_accepts_only_decimals_infinity_and_nan(spark, evaluate, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    expected = {
        "   2.5": 2.5,
        "\t.5\r": 0.5,
        "+3.": 3.0,
        "-1E-2": -0.01,
        "Infinity": math.inf,
        "-Infinity": -math.inf,
    }
    expected |= dict.fromkeys(
        ["-", "(NA)", "1,204.5", "", " ", ".", "1e", "1d", "0x1p3", "1_000", None]
    )
    assert evaluate(numbers.read_double, expected) == expected
    assert math.isnan(evaluate(numbers.read_double, [" NaN"])[" NaN"])


def test_is_finite_rejects_nan_and_infinity(evaluate):
    expected = {
        "-1e308": True,
        "0": True,
        "NaN": False,
        "Infinity": False,
        "-Infinity": False,
    }
    assert (
        evaluate(lambda value: numbers.is_finite(value.cast("double")), expected)
        == expected
    )


def test_exceeds_percent_is_false_at_threshold(evaluate):
    expected = {"34": False, "35": False, "36": True}
    assert (
        evaluate(
            lambda count: numbers.exceeds_percent(count.cast("int"), lit(700), 5),
            expected,
        )
        == expected
    )


def test_whitespace_matches_unicode_property():
    assert set(text.WHITE_SPACE) == set(
        regex.findall(r"\p{White_Space}", "".join(map(chr, range(0x110000))))
    )


def test_column_names_are_sanitized_idempotently(evaluate):
    expected = {
        "\xa0 Nation ID\t": "Nation_ID",
        "a,b;{c}(d)=e\nf": "a_b__c__d__e_f",
        "Ünit.x`y": "Ünit.x`y",
        " ": "",
    }
    assert evaluate(text.storable_name, expected) == expected
    assert evaluate(text.storable_name, expected.values()) == {
        name: name for name in expected.values()
    }


def test_only_enclosing_quotes_are_removed(evaluate):
    expected = {
        '"a b"': "a b",
        '""': "",
        '"': '"',
        '"a': '"a',
        ' "a"': ' "a"',
        '""a""': '"a"',
    }
    assert evaluate(text.unquoted, expected) == expected


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (paths.folder_of, {"a/b/c.x": "a/b", "c": "", "/c": "", "é/": "é"}),
        (paths.name_of, {"a/b/c.x": "c.x", "c": "c", "a/": ""}),
        (paths.kind_of, {"pr/pr.data.1.AllData": "AllData", "series": "", "a.": ""}),
        (paths.last_segment, {"/a/b//": "b", "b": "b", "/": "", "a/ b%20": " b%20"}),
        (
            paths.site_of,
            {
                "https://x.example/a/b": "https://x.example",
                "https://x.example": "https://x.example",
            },
        ),
        (
            lambda url: paths.sibling_url(url, lit("n")),
            {"https://x.example/a/i": "https://x.example/a/n", "i": "n"},
        ),
    ],
)
def test_extracts_path_components(evaluate, function, expected):
    assert evaluate(function, expected) == expected


def test_parses_content_length_and_flags_malformed_values(evaluate):
    expected = {" +012 ": 12, "9" * 30: 2**63 - 1} | dict.fromkeys(
        ["0", "-5", "5.0", "\t5", "", None]
    )
    assert evaluate(http.declared_size, expected) == expected
    is_malformed = evaluate(http.is_garbled_length, expected)
    assert {length for length in expected if is_malformed[length]} == {"5.0", "\t5", ""}


def test_json_values_are_parsed_as_bigint(evaluate):
    expected = {
        "7": 7,
        "-7.9": -7,
        "1.5e3": 1500,
        '" +7 "': 7,
        "9007199254740993": 2**53 + 1,
    }
    expected |= dict.fromkeys(
        ['"7.0"', '"1e3"', '""', "true", "null", "[7]", "9223372036854775808", "1e30"]
    )
    assert (
        evaluate(
            lambda value: json_values.truncate_to_bigint(
                json_values.extract_number_text(parse_json(value))
            ),
            expected,
        )
        == expected
    )


def test_quarter_index_rolls_over_to_next_year(evaluate):
    def get_quarter_after_year_end(year):
        index = year.cast("bigint") * 4 + 4
        return struct(periods.year_of_index(index), periods.period_of_index(index))

    assert evaluate(get_quarter_after_year_end, ["2015", "-3"]) == {
        "2015": (2016, "Q01"),
        "-3": (-2, "Q01"),
    }


def test_html_entities_are_decoded_once(evaluate):
    encoded_strings = [
        "a&amp;b",
        "&amp;amp;",
        "&#233;&#xE9;&eacute;",
        "&#128;",
        "&#x1F600;",
        "&#0;",
        "&#99999999999;",
        "a & b&",
    ]
    assert evaluate(markup.decode_entities, encoded_strings) == {
        encoded: html.unescape(encoded) for encoded in encoded_strings
    }


def test_query_parameter_is_not_decoded_as_html_entity(evaluate):
    assert evaluate(markup.decode_entities, ["?a=1&copy=2"]) == {
        "?a=1&copy=2": "?a=1&copy=2"
    }


class AnchorCollector(HTMLParser):
    """Collect a page's links using the standard library HTML parser."""

    def __init__(self, page: str):
        super().__init__()
        self.links, self.inside = [], False
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.links.append((dict(attrs).get("href") or "", ""))
            self.inside = True

    def handle_endtag(self, tag):
        self.inside &= tag != "a"

    def handle_data(self, data):
        if self.inside:
            self.links[-1] = (self.links[-1][0], self.links[-1][1] + data)


HTML_FRAGMENTS = (
    '<a href="/a/b">plain</a>',
    "<A class=x HREF='it \"is\"'>upper</A>",
    "<a href=bare/>slash</a>",
    '<a data-href="no"\n href = "a&amp;b"><b title=">">nested</b> &lt;text</a >',
    '<a title="href=no >" href="late">x<!-- hidden --></a>',
    "<a name=top></a>",
    '<abbr title="<a href=no>">not an anchor</abbr>',
    '<!-- <a href="comment">x</a> -->',
    "<script>write('<a href=\"script\">x</a>')</script>",
    '<STYLE media=all>a:after { content: "<a href=style>" }</STYLE>',
    "1 < 2 ",
    "<br/>\n",
)


def test_link_extraction_matches_stdlib_html_parser(evaluate):
    rng = random.Random(1)
    pages = [
        "".join(rng.choices(HTML_FRAGMENTS, k=rng.randrange(12))) for _ in range(300)
    ]
    actual = evaluate(lambda page: transform(markup.links(page), markup.decoded), pages)
    assert actual == {page: AnchorCollector(page).links for page in pages}


def test_link_extraction_handles_large_and_malformed_pages(evaluate):
    link = '<a href="x">x</a>'
    expected_counts = dict.fromkeys(
        ["<p>text</p>" * 100_000 + link, "< " * 100_000 + link, link + "<!--" * 9999], 1
    )
    expected_counts[link * 20_000] = 20_000
    assert (
        evaluate(lambda page: array_size(markup.links(page)), expected_counts)
        == expected_counts
    )
