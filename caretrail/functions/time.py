"""Run timestamps.

A job takes one run timestamp (UTC) from which every audit time, batch id and
"last n days" window derives, so a rerun with the same value is reproducible.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_utc_naive(ts: datetime) -> datetime:
    """A naive UTC datetime; aware values are converted to UTC first."""
    if ts.tzinfo is not None:
        ts = ts.astimezone(timezone.utc).replace(tzinfo=None)
    return ts


def now_utc() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def run_timestamp(run_ts: datetime) -> Column:
    """The run time as a TimestampType literal (an instant, whatever the zone)."""
    delta = as_utc_naive(run_ts) - datetime(1970, 1, 1)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def day_literal(day: date) -> Column:
    return F.lit(day.isoformat()).cast("date")
