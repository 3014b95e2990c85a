"""Allow or block URLs against any number of host and path rules, using only built-in Spark functions.

Reversing a host's labels turns domain matching into prefix matching: ``org.example.www.`` starts with ``org.example.``
and ``org.``. One sorted sweep therefore finds the stack of rule domains matching each host. Paths nest independently of
hosts, so a second sweep finds the stack of rule paths matching the URL's path within each of those domains.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    reverse,
    size,
    split,
    struct,
    translate,
)

from quarterhouse.functions.text import named
from quarterhouse.llm.frames import pack_rows, unpack_rows
from quarterhouse.llm.prefix_sweep import with_prefix_stack
from quarterhouse.session import checkpoint_rows

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, *, url: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add or replace ``host``, ``path``, the ``rule`` that decides (such as ``example.org/es/``) and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains if the URL's path starts
    with the rule's; a null path is empty. The longest rule wins, then the longer host; a rule given both ways blocks.
    Rules without a host or with another verdict are ignored. If none fits, ``rule`` is null and ``default`` holds.

    The host follows the first ``://`` and has A-Z in lower case. A null URL, or one without ``://``, has an empty host
    and path. Every row comes back once, repeated ones too. All columns pass the shuffles, so leave page bodies out.
    """
    host, path = [
        coalesce(regexp_extract(named(url), _HOST_AND_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    ]
    urls = checkpoint_rows(
        pack_rows(
            pages,
            host=_ascii_lower(host),
            path=path,
            row_no=monotonically_increasing_id(),
        )
    )
    rules = checkpoint_rows(_normalise_rules(rules))
    tiebreaker = col("row_no")

    domain_prefixes = rules.select(
        col("domain").alias("prefix"), col("domain").alias("value")
    ).distinct()
    domain_matches = with_prefix_stack(
        urls.drop("row"), _reverse_host(col("host")), tiebreaker, domain_prefixes
    )
    domain_matches = checkpoint_rows(
        domain_matches.select("row_no", "path", explode("stack").alias("domain"))
    )
    path_key = concat_ws("/", "domain", "path")
    path_prefixes = rules.select(path_key.alias("prefix"), col("ranked").alias("value"))
    path_matches = with_prefix_stack(
        domain_matches, path_key, tiebreaker, path_prefixes
    ).where(size("stack") > 0)
    best_matches = path_matches.groupBy("row_no").agg(
        F.max(element_at("stack", -1)).alias("winner")
    )
    return unpack_rows(
        urls.join(best_matches, "row_no", "left"),
        host=col("host"),
        path=col("path"),
        rule=col("winner.rule"),
        verdict=coalesce("winner.verdict", lit(default)),
    )


def _normalise_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate valid rules by ``domain`` and ``path``, packing each in a ``ranked`` struct that sorts by precedence."""
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    valid_rules = rules.where(host.rlike("^[^/]+$") & col("verdict").isin(ALLOW, BLOCK))
    distinct_rules = valid_rules.groupBy(host.alias("host"), path.alias("path")).agg(
        F.max("verdict").alias("verdict")
    )
    rule = concat("host", "path")
    ranked = struct(length(rule), length("host"), rule.alias("rule"), "verdict")
    return distinct_rules.select(
        _reverse_host(col("host")).alias("domain"), "path", ranked.alias("ranked")
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _reverse_host(host: Column) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))
