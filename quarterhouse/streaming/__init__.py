"""Streaming queries that incrementally update stored tables.

Each query processes the data available since its checkpoint and then stops, unless configured to keep
running. No watermarks are set, because data can arrive months late and no row may be dropped. All sinks are
idempotent under micro-batch replay, so results do not depend on batch boundaries, arrival order or restarts.
"""
