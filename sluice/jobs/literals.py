"""SQL literals for the reference statements that sit beside the jobs."""

from __future__ import annotations


def local_ts(instant) -> str:
    """A zone-less instant as a SQL TIMESTAMP literal."""
    return f"TIMESTAMP '{instant.isoformat(sep=' ')}'"


def utc_ts(instant) -> str:
    """A naive instant, taken as UTC, as a SQL TIMESTAMPTZ literal."""
    return f"TIMESTAMPTZ '{instant.isoformat(sep=' ')}+00'"
