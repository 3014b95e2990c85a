"""Analytics beyond the three gold tables: rankings, growth rates, rollups, population statistics and regressions."""
