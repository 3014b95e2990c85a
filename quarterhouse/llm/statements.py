"""DuckDB SQL equivalents of the corpus job results that can be expressed in plain SQL."""

URL_VERDICTS = """
WITH rules (domain, prefix, ruling) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
),
parsed AS (
    SELECT
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(ruling, 'allow') AS verdict
FROM parsed
LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""

WORD_AND_LINE_COUNTS = r"""
WITH split AS (
    SELECT
        doc_id,
        coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
repeated_windows AS (
    SELECT doc_id, start
    FROM (
        SELECT doc_id, unnest(starts) AS start, unnest([words[n:n + 4] FOR n IN starts]) AS five
        FROM (SELECT doc_id, words, range(1, len(words) - 3) AS starts FROM split)
    )
    QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
),
repeats AS (
    SELECT doc_id, count(DISTINCT position) AS covered
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS position FROM repeated_windows)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split
LEFT JOIN repeats USING (doc_id)
"""

# Water-filling allocation: sources reach their cap in order of size / weight. The correct number of capped sources
# is the one that maximises the remaining budget per unit of weight.
SOURCE_TARGETS = r"""
WITH sizes AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size, (rank() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sizes
    GROUP BY source
),
trials AS (
    SELECT
        (sum(source_size) OVER () - 3 * (sum(source_size) OVER filling - source_size))
            / (sum(weight) OVER () - sum(weight) OVER filling + weight) AS per_weight
    FROM sources
    WINDOW filling AS (ORDER BY source_size / weight, source)
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(per_weight) FROM trials)) AS target
FROM sizes
JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source
"""
