"""Test URL filtering against brute-force rule matching. All URLs are synthetic."""

import random

import pytest

from quarterhouse.llm.jobs import URL_RULES
from quarterhouse.llm.url_filter import apply_url_rules
from tests.llm.corpus import with_clashing_columns
from tests.support import make_df, sort_rows, rows_of

RULE_SCHEMA = "host string, path string, verdict string"
RESULT_COLUMNS = ("url", "host", "path", "rule", "verdict")


def run_url_filter(spark, urls, rules, **options) -> list[tuple]:
    pages_df = with_clashing_columns(
        make_df(spark, "url string, host int", [(url, 0) for url in urls])
    )
    return rows_of(
        apply_url_rules(pages_df, make_df(spark, RULE_SCHEMA, rules), **options),
        *RESULT_COLUMNS,
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = [
        (
            "https://WWW.Example.ORG/en/12?x=/es/#y",
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        (
            "http://É.com/de/\n\U0010ffff",
            "É.com",
            "/de/\n\U0010ffff",
            "com/de/",
            "block",
        ),
        (
            "http://com/de/" + "x" * 50_000,
            "com",
            "/de/" + "x" * 50_000,
            "com/de/",
            "block",
        ),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        ("a://b.net/c://d.com/de/", "b.net", "/c://d.com/de/", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    assert run_url_filter(spark, [row[0] for row in expected], URL_RULES) == sort_rows(
        expected
    )


@pytest.mark.parametrize("tasks", [1, 23])
def test_deeply_nested_rules_and_skewed_urls_match_brute_force(spark, tasks):
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    rng = random.Random(7)

    def generate_host_and_path() -> tuple[str, str]:
        labels = rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, 4))
        return ".".join(labels), "".join(
            ["/", *rng.choices("/xy", k=5)][: rng.randrange(7)]
        )

    rules = {
        generate_host_and_path(): rng.choice(["allow", "block"]) for _ in range(150)
    }
    expected = []
    for host, path in [generate_host_and_path() for _ in range(400)] + [
        ("ab.a", "/xy")
    ] * 200:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected.append(
            (
                f"x://{host}{path}",
                host,
                path,
                best_rule and "".join(best_rule),
                rules.get(best_rule, "block"),
            )
        )
    rule_rows = [(*rule, verdict) for rule, verdict in rules.items()]
    assert run_url_filter(
        spark, [row[0] for row in expected], rule_rows, default="block"
    ) == sort_rows(expected)


def test_conflicting_rules_block_and_invalid_rules_are_ignored(spark):
    rules = [
        ("A.net", None, "allow"),
        ("a.net", "", "block"),
        (None, "/", "allow"),
        ("a.net", "/x", "perhaps"),
    ]
    assert run_url_filter(spark, ["x://a.net/x"], rules) == [
        ("x://a.net/x", "a.net", "/x", "a.net", "block")
    ]


def test_handles_empty_pages_or_rules(spark):
    assert run_url_filter(spark, [], URL_RULES) == []
    assert run_url_filter(spark, ["x://a/b"], []) == [
        ("x://a/b", "a", "/b", None, "allow")
    ]
