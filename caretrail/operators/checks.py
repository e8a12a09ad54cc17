"""Data-quality checks over the layer tables.

Each check maps its inputs to a small report whose first column is a
constant label (``check_id``).  Checks report and never assert.  One-row
checks are single global aggregations (partial aggregation on every
partition, one tiny final merge); when a check needs a total from another
table, it reads it as an uncorrelated scalar subquery, computed once.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretrail.functions.numeric import pct_half_up, ratio_half_up, round_double_half_up
from caretrail.functions.time import as_utc_naive, run_timestamp

# Tables whose layout statistics the file-layout check reports.
OPTIMIZED_TABLES = ("silver.encounters", "gold.readmission_metrics", "gold.hospital_metrics")

# Classifications that mark personal, health or sensitive columns.
SENSITIVE_CLASSES = ("PII", "PHI", "SENSITIVE")

# Query text that marks a single-patient lookup in the query log.
PATIENT_LOOKUP_MARKER = "WHERE patient_mrn"

# Percentiles the latency check reports.
LATENCY_PERCENTILES = (0.5, 0.95, 0.99)


def _label(check_id: str, name: str = "check_id") -> Column:
    return F.lit(check_id).alias(name)


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("long")


def _row_count(df: DataFrame) -> Column:
    """The number of rows of ``df`` as a scalar subquery."""
    return df.agg(F.count(F.lit(1))).scalar()


def check_duplicates(encounters: DataFrame, limit: int = 100) -> DataFrame:
    """Encounter ids delivered more than once, most repeated first."""
    counts = encounters.groupBy("encounter_id").agg(F.count(F.lit(1)).alias("duplicate_count"))
    return (
        counts.filter(F.col("duplicate_count") > 1)
        .orderBy(F.col("duplicate_count").desc(), F.col("encounter_id").asc_nulls_last())
        .limit(limit)
        .select(_label("DUPLICATE_ENCOUNTERS"), "encounter_id", "duplicate_count")
    )


def check_required_nulls(bronze: DataFrame) -> DataFrame:
    return bronze.agg(
        _count_if(F.col("patient_mrn").isNull()).alias("null_patient_mrn"),
        _count_if(F.col("encounter_id").isNull()).alias("null_encounter_id"),
        _count_if(F.col("admission_date").isNull()).alias("null_admission_date"),
        _count_if(F.col("hospital").isNull()).alias("null_hospital"),
    ).select(_label("NULL_REQUIRED_FIELDS"), "*")


def check_volume(bronze: DataFrame) -> DataFrame:
    return bronze.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("patient_mrn").alias("unique_patients"),
        F.count_distinct("hospital").alias("unique_hospitals"),
        F.min("admission_date").alias("earliest_admission"),
        F.max("admission_date").alias("latest_admission"),
    ).select(_label("VOLUME_CHECK"), "*")


def approx_volume(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """The volume check for very large tables: exact totals and date range,
    distinct patients and hospitals estimated with HyperLogLog++ (relative
    standard deviation ``rsd``), so no distinct set is ever shuffled."""
    return bronze.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.approx_count_distinct("patient_mrn", rsd).alias("unique_patients"),
        F.approx_count_distinct("hospital", rsd).alias("unique_hospitals"),
        F.min("admission_date").alias("earliest_admission"),
        F.max("admission_date").alias("latest_admission"),
    ).select(_label("VOLUME_CHECK"), "*")


def check_date_logic(table: DataFrame) -> DataFrame:
    """Rows discharged before admission (null dates are not counted)."""
    return table.agg(
        _count_if(F.col("discharge_date") < F.col("admission_date")).alias("invalid_records")
    ).select(_label("INVALID_DATE_LOGIC"), "*")


def check_completeness(silver: DataFrame, bronze: DataFrame) -> DataFrame:
    s = silver.agg(
        F.count(F.lit(1)).alias("total_records"),
        _count_if(F.col("length_of_stay").isNull()).alias("null_los"),
        _count_if(F.col("admission_date").isNull()).alias("null_admission_date"),
    )
    return s.select(
        _label("DATA_COMPLETENESS"),
        "total_records",
        pct_half_up("total_records", _row_count(bronze)).alias("pass_rate_pct"),
        "null_los",
        "null_admission_date",
    )


def check_features(featured: DataFrame) -> DataFrame:
    """Validity of stay features over rows carrying them."""
    return featured.agg(
        F.count(F.lit(1)).alias("total_records"),
        _count_if(F.col("length_of_stay") >= 0).alias("valid_los"),
        _count_if(F.col("is_weekend_admission").isNotNull()).alias("valid_weekend_flag"),
        _count_if(F.col("los_category").isin("short", "medium", "long")).alias("valid_category"),
        F.min("length_of_stay").alias("min_los"),
        F.max("length_of_stay").alias("max_los"),
    ).select(_label("FEATURE_VALIDATION"), "*")


def check_quarantine(quarantine: DataFrame, bronze: DataFrame) -> DataFrame:
    per_reason = quarantine.groupBy("quarantine_reason").agg(
        F.count(F.lit(1)).alias("quarantine_count"),
        F.min("quarantine_timestamp").alias("first_quarantine"),
        F.max("quarantine_timestamp").alias("last_quarantine"),
    )
    return per_reason.select(
        _label("QUARANTINE_SUMMARY"),
        "quarantine_reason",
        "quarantine_count",
        pct_half_up("quarantine_count", _row_count(bronze)).alias("quarantine_rate_pct"),
        "first_quarantine",
        "last_quarantine",
    )


def check_scd2(history: DataFrame) -> DataFrame:
    return history.agg(
        F.count(F.lit(1)).alias("total_patient_records"),
        _count_if(F.col("is_current")).alias("current_records"),
        _count_if(~F.col("is_current")).alias("historical_records"),
        F.count_distinct("patient_mrn").alias("unique_patients"),
        _count_if(F.col("is_current") & F.col("end_date").isNotNull()).alias("data_quality_issues"),
    ).select(_label("SCD_TYPE2_VALIDATION"), "*")


def check_readmission_totals(gold: DataFrame) -> DataFrame:
    agg = gold.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.sum("readmissions_30d").cast("long").alias("total_30d_readmissions"),
        F.sum("readmissions_90d").cast("long").alias("total_90d_readmissions"),
        F.avg("avg_los").alias("_los"),
        F.avg("avg_risk_score").alias("_risk"),
    )
    return agg.select(
        _label("READMISSION_METRICS"),
        "total_records",
        "total_30d_readmissions",
        "total_90d_readmissions",
        pct_half_up("total_30d_readmissions", "total_records").alias("readmission_rate_30d_pct"),
        pct_half_up("total_90d_readmissions", "total_records").alias("readmission_rate_90d_pct"),
        round_double_half_up("_los").alias("avg_length_of_stay"),
        round_double_half_up("_risk").alias("avg_risk_score"),
    )


def check_hospital_metrics(hospital_metrics: DataFrame, k: int = 10) -> DataFrame:
    top = hospital_metrics.orderBy(
        F.col("readmission_rate_30d").desc_nulls_last(), F.col("hospital").asc_nulls_last()
    ).limit(k)
    return top.select(
        _label("HOSPITAL_METRICS_CHECK"),
        "hospital",
        "total_encounters",
        "readmissions_30d",
        "readmissions_90d",
        F.col("readmission_rate_30d").alias("readmission_rate_pct"),
        round_double_half_up("avg_los").alias("avg_los"),
        round_double_half_up("avg_risk_score").alias("avg_risk_score"),
    )


def check_risk_distribution(gold: DataFrame) -> DataFrame:
    band = (
        F.when(F.col("avg_risk_score") < 20, "LOW")
        .when(F.col("avg_risk_score") < 40, "MEDIUM")
        .otherwise("HIGH")
    )
    per_band = gold.groupBy(band.alias("risk_category")).agg(
        F.count(F.lit(1)).alias("patient_count"),
        F.avg("avg_risk_score").alias("_avg"),
        F.min("avg_risk_score").alias("min_score"),
        F.max("avg_risk_score").alias("max_score"),
    )
    return (
        per_band.select(
            _label("RISK_SCORE_DISTRIBUTION"),
            "risk_category",
            "patient_count",
            pct_half_up("patient_count", _row_count(gold)).alias("percentage"),
            round_double_half_up("_avg").alias("avg_score"),
            "min_score",
            "max_score",
        )
        .orderBy(F.col("avg_score").desc())
    )


def check_aggregate_consistency(gold: DataFrame) -> DataFrame:
    return gold.agg(
        F.count(F.lit(1)).alias("gold_records"),
        F.count_distinct("patient_mrn").alias("unique_patients"),
        _count_if(F.col("total_encounters") == 0).alias("zero_encounters"),
        _count_if(F.col("readmissions_30d") > F.col("total_encounters")).alias(
            "data_integrity_issues"
        ),
    ).select(_label("AGGREGATE_CONSISTENCY"), "*")


def check_file_layout(table_statistics: DataFrame, tables: Sequence[str] = OPTIMIZED_TABLES) -> DataFrame:
    return (
        table_statistics.filter(F.col("table_name").isin(*tables))
        .select(
            _label("OPTIMIZATION_METRICS"),
            "table_name",
            "file_count",
            "avg_file_size_mb",
            "total_size_gb",
            "optimization_timestamp",
        )
        .orderBy(F.col("optimization_timestamp").desc())
    )


def check_patient_refs(silver: DataFrame, history: DataFrame) -> DataFrame:
    """Distinct patients with clean stays but no current history row."""
    current = history.filter(F.col("is_current")).select("patient_mrn")
    # Distinct patients first: partial aggregation collapses a patient with
    # very many stays before the join shuffles anything.
    patients = silver.select("patient_mrn").filter(F.col("patient_mrn").isNotNull()).distinct()
    missing = patients.join(current, "patient_mrn", "left_anti")
    return missing.agg(
        F.count(F.lit(1)).alias("encounters_with_missing_patients")
    ).select(_label("MISSING_PATIENT_REFS"), "*")


def check_encounter_refs(gold: DataFrame, silver: DataFrame) -> DataFrame:
    """Gold rows whose patient has no clean stay (anti join, so a gold row
    counts once however many stays match)."""
    patients = silver.select("patient_mrn").filter(F.col("patient_mrn").isNotNull()).distinct()
    orphans = gold.select("patient_mrn").join(patients, "patient_mrn", "left_anti")
    return orphans.agg(
        F.count(F.lit(1)).alias("gold_records_missing_encounters")
    ).select(_label("MISSING_ENCOUNTER_REFS"), "*")


def _size_row(table: DataFrame, table_name: str, partition_col: str) -> DataFrame:
    agg = table.agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_distinct(partition_col).alias("partition_count"),
    )
    return agg.filter(F.col("record_count") > 0).select(
        _label("TABLE_SIZE_ANALYSIS"),
        F.lit(table_name).alias("table_name"),
        "record_count",
        "partition_count",
        ratio_half_up("record_count", "partition_count", 0).alias("records_per_partition"),
    )


def check_partition_sizes(
    silver: DataFrame,
    gold: DataFrame,
    silver_partition_col: str = "ingestion_date",
    gold_partition_col: str = "metric_date",
) -> DataFrame:
    return _size_row(silver, "silver.encounters", silver_partition_col).unionByName(
        _size_row(gold, "gold.readmission_metrics", gold_partition_col)
    )


def check_query_latency(
    query_logs: DataFrame,
    run_ts: datetime,
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate latency percentiles of recent patient lookups.

    ``percentile_approx`` keeps a bounded sketch per partition and merges
    them, so no list of times is ever gathered in one place; its rank error
    is at most n / ``accuracy``.
    """
    since = (as_utc_naive(run_ts).date() - timedelta(days=1)).isoformat()
    selected = query_logs.filter(
        F.col("query_text").contains(PATIENT_LOOKUP_MARKER)
        & (F.col("execution_date") > F.lit(since).cast("date"))
    )
    pcts = F.percentile_approx(
        "query_time_ms", F.array(*[F.lit(p) for p in LATENCY_PERCENTILES]), accuracy
    )
    agg = selected.agg(F.count(F.lit(1)).alias("result_count"), pcts.alias("_p"))
    return agg.select(
        _label("QUERY_PERFORMANCE"),
        F.lit("patient_lookup").alias("query_type"),
        "result_count",
        F.col("_p")[0].alias("median_time_ms"),
        F.col("_p")[1].alias("p95_time_ms"),
        F.col("_p")[2].alias("p99_time_ms"),
    )


def check_sensitive_tags(column_metadata: DataFrame, classes: Sequence[str] = SENSITIVE_CLASSES) -> DataFrame:
    return (
        column_metadata.filter(F.col("data_classification").isin(*classes))
        .groupBy("table_name", "column_name", "data_classification")
        .agg(F.count(F.lit(1)).alias("records_with_classification"))
        .select(_label("PII_TAGGING_VALIDATION"), "*")
    )


def check_access_audit(audit_logs: DataFrame, run_ts: datetime, days: int = 7, prefix: str = "gold.") -> DataFrame:
    since = run_timestamp(as_utc_naive(run_ts) - timedelta(days=days))
    selected = audit_logs.filter(
        (F.col("access_timestamp") > since) & F.col("accessed_table").startswith(prefix)
    )
    return (
        selected.groupBy("accessed_table", "user_name", "access_type")
        .agg(
            F.count(F.lit(1)).alias("access_count"),
            F.min("access_timestamp").alias("first_access"),
            F.max("access_timestamp").alias("last_access"),
        )
        .select(_label("DATA_ACCESS_AUDIT"), "*")
        .orderBy(F.col("access_count").desc())
    )


def health_summary(bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    b = bronze.agg(
        F.count(F.lit(1)).alias("bronze_records"),
        F.count_distinct("patient_mrn").alias("bronze_patients"),
    )
    s = silver.agg(F.count_distinct("patient_mrn")).scalar()
    return b.select(
        "*",
        _row_count(silver).alias("silver_records"),
        s.alias("silver_patients"),
        _row_count(gold).alias("gold_records"),
        gold.agg(F.avg("readmission_rate_30d")).scalar().alias("_mean_rate"),
    ).select(
        _label("PIPELINE_HEALTH_SUMMARY", "metric"),
        "bronze_records",
        "bronze_patients",
        "silver_records",
        "silver_patients",
        pct_half_up("silver_records", "bronze_records").alias("silver_pass_rate_pct"),
        "gold_records",
        round_double_half_up("_mean_rate").alias("gold_readmission_rate_pct"),
    )
