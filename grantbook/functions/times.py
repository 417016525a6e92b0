"""``TIMESTAMP_NTZ`` expressions that are independent of the session time zone.

``date_trunc`` and ``timestampdiff`` convert to time-zone-aware timestamps, which shifts values that
fall in a daylight saving time gap.
"""

from __future__ import annotations

from datetime import datetime


def timestamp(value: datetime) -> str:
    """Format ``value`` as a ``TIMESTAMP_NTZ`` SQL literal."""
    return f"TIMESTAMP_NTZ '{value.isoformat()}'"


def descending_time_key(ts: str) -> str:
    """Build a sort key whose ascending order is equivalent to ``ts DESC NULLS FIRST``."""
    return f"({timestamp(datetime(1970, 1, 1))} - {ts})"


def hour_start(ts: str) -> str:
    return f"make_timestamp_ntz(year({ts}), month({ts}), day({ts}), hour({ts}), 0, 0)"


def full_days_between(start: str, end: str) -> str:
    """Build an expression counting complete 24-hour days from ``start`` to a later ``end``."""
    return f"CAST(extract(DAY FROM {end} - {start}) AS bigint)"
