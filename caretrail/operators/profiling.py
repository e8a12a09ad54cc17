"""Profiles and accounting reports over the layers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail import schemas
from caretrail.functions.numeric import pct_half_up
from caretrail.operators.dedup import earliest_versions
from caretrail.operators.validation import INVALID_DATE_LOGIC, MISSING_REQUIRED_FIELDS


def null_profile(df: DataFrame) -> DataFrame:
    """Null count per column, listing only columns with at least one null.

    One pass: a single aggregate of per-column null counts, unpivoted."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in df.columns])
    stacked = counts.unpivot([], df.columns, "column_name", "null_count")
    return stacked.filter(F.col("null_count") > 0)


def measure_summary(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min and max of stay length (silver) and
    of patient mean risk score (gold)."""

    def stats(df: DataFrame, col: str) -> DataFrame:
        v = F.col(col).cast("double")
        return df.agg(
            F.count(v).alias("n"),
            F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("stddev"),
            F.min(v).alias("min_value"),
            F.max(v).alias("max_value"),
        ).select(F.lit(col).alias("measure"), "*")

    return stats(silver, "length_of_stay").unionByName(stats(gold, "avg_risk_score"))


def quality_summary(
    delivered: DataFrame, bronze: DataFrame, tagged: DataFrame
) -> DataFrame:
    """Accounts for every delivered row: duplicates removed by ingest, rows
    quarantined per reason, clean rows and the pass rate."""
    reason = F.col("quarantine_reason")
    t = tagged.agg(
        F.count_if(reason == MISSING_REQUIRED_FIELDS).cast("long").alias("missing_required_fields"),
        F.count_if(reason == INVALID_DATE_LOGIC).cast("long").alias("invalid_date_logic"),
        F.count_if(reason.isNull()).cast("long").alias("clean_records"),
    )
    # The other two counts are scalar subqueries, each computed once.
    return (
        t.withColumn("initial_records", delivered.agg(F.count(F.lit(1))).scalar())
        .withColumn("bronze_records", bronze.agg(F.count(F.lit(1))).scalar())
        .select(
            "initial_records",
            "bronze_records",
            (F.col("initial_records") - F.col("bronze_records")).alias("duplicates_removed"),
            "missing_required_fields",
            "invalid_date_logic",
            "clean_records",
            pct_half_up("clean_records", "initial_records").alias("pass_rate_pct"),
        )
    )


def quarantine_by_hospital(tagged: DataFrame) -> DataFrame:
    """Validation outcome per hospital."""
    reason = F.col("quarantine_reason")
    agg = tagged.groupBy("hospital").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(reason == MISSING_REQUIRED_FIELDS).cast("long").alias("missing_required_fields"),
        F.count_if(reason == INVALID_DATE_LOGIC).cast("long").alias("invalid_date_logic"),
        F.count_if(reason.isNull()).cast("long").alias("clean_rows"),
    )
    return agg.withColumn("pass_rate_pct", pct_half_up("clean_rows", "total_rows"))


def arrival_latency(encounters: DataFrame, late_after_days: int = 7) -> DataFrame:
    """How late first deliveries arrive after discharge, per hospital.

    The delay counts from discharge, or from admission when discharge is
    missing or before admission; ``corrections`` counts ids delivered more
    than once with differing content."""
    raw = schemas.ENCOUNTER_COLUMNS
    first = earliest_versions(encounters, "encounter_id", raw)
    anchor = F.when(
        F.col("discharge_date").isNull() | (F.col("discharge_date") < F.col("admission_date")),
        F.col("admission_date"),
    ).otherwise(F.col("discharge_date"))
    delayed = first.withColumn("delay_days", F.datediff(F.to_date("received_at"), anchor)).filter(
        F.col("delay_days").isNotNull()
    )
    content = [c for c in raw if c not in ("encounter_id", "received_at", "source_file")]
    versions = (
        encounters.filter(F.col("encounter_id").isNotNull())
        .groupBy("encounter_id")
        .agg(F.count_distinct(F.struct(*content)).alias("_contents"))
    )
    corrected = versions.filter(F.col("_contents") > 1).select("encounter_id", F.lit(1).alias("_corrected"))
    per_stay = delayed.join(corrected, "encounter_id", "left")
    agg = per_stay.groupBy("hospital").agg(
        F.count(F.lit(1)).alias("first_deliveries"),
        F.count_if(F.col("delay_days") > late_after_days).cast("long").alias("late_deliveries"),
        F.max("delay_days").alias("max_delay_days"),
        F.count(F.col("_corrected")).alias("corrections"),
    )
    return agg.select(
        "hospital",
        "first_deliveries",
        "late_deliveries",
        pct_half_up("late_deliveries", "first_deliveries").alias("late_pct"),
        "max_delay_days",
        "corrections",
    )


def layer_summary(tables: Mapping[str, DataFrame], column_counts: Mapping[str, int] | None = None) -> DataFrame:
    """Row and column count of each named layer table (an empty table gives
    row_count 0)."""
    rows = None
    for name, df in tables.items():
        ncols = (column_counts or {}).get(name, len(df.columns))
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(ncols).cast("int").alias("column_count")
        )
        rows = one if rows is None else rows.unionByName(one)
    return rows
