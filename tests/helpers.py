"""Small builders for made-up test rows."""

from __future__ import annotations

import datetime as dt

UTC = dt.timezone.utc


def at(epoch_seconds: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(epoch_seconds, tz=UTC)


def epoch(value: dt.datetime) -> float:
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return value.timestamp()
