"""Bronze layer: audit columns, column checks and the keyed upsert."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.functions.time import run_timestamp
from caretrail.operators.dedup import distinct_unkeyed_rows, latest_keyed_versions, latest_versions


class MissingColumnsError(ValueError):
    """A delivery lacks columns the ingest needs."""


def require_columns(df: DataFrame, required: Sequence[str]) -> None:
    """Raise when any required column is absent (names are case-sensitive)."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"delivery lacks required columns: {missing}")


def add_audit_columns(df: DataFrame, run_ts: datetime, flag: str = "raw") -> DataFrame:
    """ingestion_timestamp, ingestion_date, data_quality_flag,
    ingestion_batch_id (yyyyMMdd_HHmmss) and year, month, day of the run."""
    ts = run_timestamp(run_ts)
    return (
        df.withColumn("ingestion_timestamp", ts)
        .withColumn("ingestion_date", ts.cast("date"))
        .withColumn("data_quality_flag", F.lit(flag))
        .withColumn("ingestion_batch_id", F.date_format(ts, "yyyyMMdd_HHmmss"))
        .withColumn("year", F.year(ts))
        .withColumn("month", F.month(ts))
        .withColumn("day", F.dayofmonth(ts))
    )


def _stored_and_incoming(target: DataFrame | None, source: DataFrame) -> DataFrame:
    incoming = source.withColumn("_incoming", F.lit(1))
    if target is None:
        return incoming
    return target.select(*source.columns).withColumn("_incoming", F.lit(0)).unionByName(incoming)


def upsert_parts(
    target: DataFrame | None,
    source: DataFrame,
    key: str,
    raw_columns: Sequence[str],
    time_col: str = "received_at",
) -> tuple[DataFrame, DataFrame]:
    """The upsert result as (rows with a key, rows without one); the first
    part stays hash partitioned on the key."""
    both = _stored_and_incoming(target, source)
    stored_first = [F.col("_incoming").asc()]
    keyed = latest_keyed_versions(both, key, raw_columns, time_col, stored_first)
    unkeyed = distinct_unkeyed_rows(both, key, raw_columns, stored_first)
    return keyed.drop("_incoming"), unkeyed.drop("_incoming")


def upsert(
    target: DataFrame | None,
    source: DataFrame,
    key: str,
    raw_columns: Sequence[str],
    time_col: str = "received_at",
) -> DataFrame:
    """Keyed upsert: per key the greatest version among stored and incoming
    rows (arrival time, then the other raw columns descending, nulls last).

    A stored row only yields to a strictly greater incoming version, so
    applying the same batch twice changes nothing, and batches commute.
    Incoming rows should already carry their audit columns.  Null-key rows
    are kept once per distinct raw row, the stored copy winning.
    """
    # Stored rows win exact ties so their audit columns survive a rerun.
    both = _stored_and_incoming(target, source)
    return latest_versions(both, key, raw_columns, time_col, [F.col("_incoming").asc()]).drop("_incoming")
