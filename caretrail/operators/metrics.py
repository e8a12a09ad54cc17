"""Gold metrics and reports over clean and scored stays.

All are single aggregations with partial (map-side) aggregation; grouping
keys compare text exactly and a null key forms its own group.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretrail.functions.numeric import pct_half_up
from caretrail.functions.time import run_timestamp


def _stamp(df: DataFrame, run_ts: datetime) -> DataFrame:
    ts = run_timestamp(run_ts)
    return df.withColumn("metric_timestamp", ts).withColumn("metric_date", ts.cast("date"))


def _readmission_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_encounters"),
        F.sum("readmitted_30d").cast("long").alias("readmissions_30d"),
        F.sum("readmitted_90d").cast("long").alias("readmissions_90d"),
        F.avg("length_of_stay").alias("avg_los"),
        F.avg("base_risk_score").alias("avg_risk_score"),
    ]


def readmission_metrics(scored: DataFrame, keys: Sequence[str], run_ts: datetime) -> DataFrame:
    """Stays, readmissions, mean stay length and risk, and the 30-day rate
    per group; a readmission counts in the group of the earlier stay."""
    agg = scored.groupBy(*keys).agg(*_readmission_measures())
    return _stamp(agg, run_ts).withColumn(
        "readmission_rate_30d", pct_half_up("readmissions_30d", "total_encounters")
    )


def patient_metrics(scored: DataFrame, run_ts: datetime) -> DataFrame:
    return readmission_metrics(scored, ["patient_mrn", "hospital"], run_ts)


def hospital_metrics(scored: DataFrame, run_ts: datetime) -> DataFrame:
    return readmission_metrics(scored, ["hospital"], run_ts)


def diagnosis_metrics(silver: DataFrame, run_ts: datetime) -> DataFrame:
    agg = silver.groupBy("diagnosis", "hospital").agg(
        F.count(F.lit(1)).alias("num_encounters"),
        F.avg("length_of_stay").alias("avg_los"),
        F.min("length_of_stay").alias("min_los"),
        F.max("length_of_stay").alias("max_los"),
    )
    return _stamp(agg, run_ts)


def top_by_rate(metrics: DataFrame, k: int, key: str = "hospital") -> DataFrame:
    """First k groups by 30-day rate, ties by key ascending with null last."""
    return metrics.orderBy(
        F.col("readmission_rate_30d").desc_nulls_last(), F.col(key).asc_nulls_last()
    ).limit(k)


def top_hospitals(hospital: DataFrame, k: int = 5) -> DataFrame:
    return top_by_rate(hospital, k).select(
        "hospital", "total_encounters", "readmissions_30d", "readmission_rate_30d", "avg_los"
    )


def overall_readmission_rates(scored: DataFrame) -> DataFrame:
    """One row: stays, readmissions, and their share to one decimal."""
    agg = scored.agg(
        F.count(F.lit(1)).alias("total_stays"),
        F.sum("readmitted_30d").cast("long").alias("readmissions_30d"),
        F.sum("readmitted_90d").cast("long").alias("readmissions_90d"),
    )
    return agg.withColumn(
        "readmission_rate_30d_pct", pct_half_up("readmissions_30d", "total_stays", 1)
    ).withColumn("readmission_rate_90d_pct", pct_half_up("readmissions_90d", "total_stays", 1))


def _with_share(counts: DataFrame, count_col: str, name: str, scale: int) -> DataFrame:
    """Adds count / total x 100; the total is an uncorrelated scalar subquery,
    computed once and read by every row."""
    total = counts.agg(F.sum(count_col)).scalar()
    return counts.withColumn(name, pct_half_up(count_col, total, scale))


def risk_distribution(scored: DataFrame) -> DataFrame:
    counts = scored.groupBy("risk_category").agg(F.count(F.lit(1)).alias("stay_count"))
    return _with_share(counts, "stay_count", "percentage", 1)


def los_distribution(silver: DataFrame) -> DataFrame:
    return silver.groupBy("los_category").agg(F.count(F.lit(1)).alias("stay_count"))


def diagnosis_readmissions(scored: DataFrame) -> DataFrame:
    agg = scored.groupBy("diagnosis").agg(
        F.count(F.lit(1)).alias("total_encounters"),
        F.count_distinct("patient_mrn").alias("unique_patients"),
        F.sum("readmitted_30d").cast("long").alias("readmissions_30d"),
        F.sum("readmitted_90d").cast("long").alias("readmissions_90d"),
    )
    return agg.withColumn(
        "readmission_rate_30d", pct_half_up("readmissions_30d", "total_encounters")
    ).withColumn("readmission_rate_90d", pct_half_up("readmissions_90d", "total_encounters"))


def monthly_hospital_readmissions(scored: DataFrame) -> DataFrame:
    agg = scored.groupBy(
        "hospital", F.trunc("admission_date", "month").alias("admission_month_start")
    ).agg(
        F.count(F.lit(1)).alias("total_encounters"),
        F.sum("readmitted_30d").cast("long").alias("readmissions_30d"),
    )
    return agg.withColumn(
        "readmission_rate_30d", pct_half_up("readmissions_30d", "total_encounters")
    )


def risk_category_outcomes(scored: DataFrame) -> DataFrame:
    agg = scored.groupBy("risk_category").agg(
        F.count(F.lit(1)).alias("total_encounters"),
        F.sum("readmitted_30d").cast("long").alias("readmissions_30d"),
        F.sum("readmitted_90d").cast("long").alias("readmissions_90d"),
    )
    return agg.withColumn(
        "readmission_rate_30d", pct_half_up("readmissions_30d", "total_encounters")
    ).withColumn("readmission_rate_90d", pct_half_up("readmissions_90d", "total_encounters"))


def weekend_admission_outcomes(scored: DataFrame) -> DataFrame:
    """Stay length and 30-day readmission for weekend versus weekday admissions."""
    weekend = F.coalesce(F.dayofweek("admission_date").isin(1, 7), F.lit(False))
    agg = scored.groupBy(weekend.alias("is_weekend_admission")).agg(
        F.count(F.lit(1)).alias("total_encounters"),
        F.avg("length_of_stay").alias("avg_los"),
        F.sum("readmitted_30d").cast("long").alias("readmissions_30d"),
    )
    return agg.withColumn(
        "readmission_rate_30d", pct_half_up("readmissions_30d", "total_encounters")
    )


def patient_summary(scored: DataFrame) -> DataFrame:
    """One row per patient across hospitals.  The distinct hospital count is
    planned as an expand plus partial aggregation, so a patient with very
    many stays is combined on the map side."""
    return scored.groupBy("patient_mrn").agg(
        F.count(F.lit(1)).alias("stays"),
        F.count_distinct("hospital").alias("hospitals"),
        F.min("admission_date").alias("first_admission"),
        F.max("admission_date").alias("last_admission"),
        F.sum("length_of_stay").cast("long").alias("total_los"),
        F.sum("readmitted_30d").cast("long").alias("readmissions_30d"),
        F.max("base_risk_score").alias("max_risk_score"),
    )


def readmission_pairs(scored_with_next: DataFrame) -> DataFrame:
    """Each 90-day readmission as (index stay, following stay).

    Expects scored stays carrying ``next_encounter_id`` and ``next_hospital``
    (see ``score_stays(extra_next=...)``)."""
    s = scored_with_next.filter(F.col("readmitted_90d") == 1)
    same = F.coalesce(F.col("hospital") == F.col("next_hospital"), F.lit(False))
    return s.select(
        F.col("encounter_id").alias("index_encounter_id"),
        F.col("next_encounter_id").alias("readmit_encounter_id"),
        "patient_mrn",
        F.col("hospital").alias("index_hospital"),
        F.col("next_hospital").alias("readmit_hospital"),
        F.col("days_to_next_admission").alias("gap_days"),
        (F.col("days_to_next_admission") <= 30).alias("within_30d"),
        same.alias("same_hospital"),
    )


def provider_readmissions(scored_with_provider: DataFrame) -> DataFrame:
    """30- and 90-day readmissions per attending provider, charged to the
    provider of the earlier stay; provider text compared exactly, a missing
    provider forming its own group."""
    agg = scored_with_provider.groupBy("primary_provider").agg(
        F.count(F.lit(1)).alias("total_encounters"),
        F.count_distinct("patient_mrn").alias("unique_patients"),
        F.sum("readmitted_30d").cast("long").alias("readmissions_30d"),
        F.sum("readmitted_90d").cast("long").alias("readmissions_90d"),
    )
    return agg.withColumn(
        "readmission_rate_30d", pct_half_up("readmissions_30d", "total_encounters")
    ).withColumn("readmission_rate_90d", pct_half_up("readmissions_90d", "total_encounters"))
