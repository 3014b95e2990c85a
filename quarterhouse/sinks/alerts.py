"""Alerting through the ``quarterhouse.alerts`` logger."""

import logging

from pyspark.sql import DataFrame

log = logging.getLogger("quarterhouse.alerts")


def log_alerts(alerts_df: DataFrame, table_name: str) -> None:
    """Log a single warning with the row count and table name if there are any stored alert rows."""
    if count := alerts_df.count():
        log.warning("Alerts in %s: %d", table_name, count)
