-- uses: silver_population
WITH recorded AS (
    SELECT nation_id, year::BIGINT AS year, max(population)::DOUBLE AS population
    FROM silver_population
    WHERE population > 0 AND nation_id IS NOT NULL
    GROUP BY ALL
),
gaps AS (
    SELECT a.*, (b.population - a.population) / (b.year - a.year) AS slope, unnest(range(1, b.year - a.year)) AS step
    FROM recorded AS a
    ASOF JOIN recorded AS b ON a.nation_id = b.nation_id AND a.year < b.year
    WHERE b.year - a.year <= 4
),
completed AS (
    SELECT *, false AS filled FROM recorded
    UNION ALL
    SELECT nation_id, year + step, population + slope * step, true FROM gaps
)
SELECT
    c.nation_id, c.year::INTEGER AS year, c.population, c.filled, 100 * (c.population / p.population - 1) AS growth_pct
FROM completed AS c
LEFT JOIN completed AS p ON p.nation_id = c.nation_id AND p.year = c.year - 1
