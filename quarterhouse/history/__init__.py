"""Change tracking: upserts, version histories, vintages, incremental gold refreshes and backfills."""
