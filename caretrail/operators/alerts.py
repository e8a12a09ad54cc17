"""Alert limits compared with run metrics."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.functions.numeric import pct_half_up
from caretrail.functions.time import as_utc_naive
from caretrail.operators.checks import PATIENT_LOOKUP_MARKER

# Configured alert limits.
PASS_RATE_MIN_PCT = 95.0
QUARANTINE_RATE_MAX_PCT = 5.0
QUERY_LATENCY_MAX_SEC = 30.0


def _row(name: str, value_frame: DataFrame, limit: float, passes) -> DataFrame:
    v = F.col("value")
    return value_frame.select(
        F.lit(name).alias("metric_name"),
        v.cast("double").alias("value"),
        F.lit(float(limit)).alias("limit_value"),
        F.when(v.isNotNull(), passes(v, F.lit(float(limit)))).alias("passed"),
    )


def threshold_alerts(
    quality_summary: DataFrame,
    quarantined: DataFrame,
    bronze: DataFrame,
    query_logs: DataFrame,
    run_ts: datetime,
    pass_rate_min: float = PASS_RATE_MIN_PCT,
    quarantine_max: float = QUARANTINE_RATE_MAX_PCT,
    latency_max_sec: float = QUERY_LATENCY_MAX_SEC,
) -> DataFrame:
    """Three rows (metric_name, value, limit_value, passed); a null value
    gives a null ``passed``."""
    pass_rate = quality_summary.select(F.col("pass_rate_pct").alias("value"))
    q = quarantined.agg(F.count(F.lit(1)).alias("_q"))
    bronze_rows = bronze.agg(F.count(F.lit(1))).scalar()
    q_rate = q.select(pct_half_up("_q", bronze_rows).alias("value"))
    since = (as_utc_naive(run_ts).date() - timedelta(days=1)).isoformat()
    latency = query_logs.filter(
        F.col("query_text").contains(PATIENT_LOOKUP_MARKER)
        & (F.col("execution_date") > F.lit(since).cast("date"))
    ).agg((F.max("query_time_ms") / 1000).alias("value"))
    return (
        _row("quality_pass_rate", pass_rate, pass_rate_min, lambda v, lim: v >= lim)
        .unionByName(_row("quarantine_rate", q_rate, quarantine_max, lambda v, lim: v < lim))
        .unionByName(_row("query_latency_sec", latency, latency_max_sec, lambda v, lim: v <= lim))
    )
