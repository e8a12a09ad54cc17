"""Stay features and lab enrichment of clean stays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.functions import stays as S


def add_stay_features(df: DataFrame) -> DataFrame:
    """length_of_stay, is_weekend_admission, admission_month, los_category."""
    return (
        df.withColumn("length_of_stay", S.length_of_stay())
        .withColumn("is_weekend_admission", S.is_weekend_admission())
        .withColumn("admission_month", F.month("admission_date"))
        .withColumn("los_category", S.los_category())
    )


def lab_counts(labs: DataFrame, key: str = "encounter_id") -> DataFrame:
    """Rows per non-null encounter id.  Partial aggregation before the shuffle
    keeps a stay with a huge number of results from loading one task."""
    return labs.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("lab_count"))


def with_lab_count(stays: DataFrame, labs: DataFrame | None) -> DataFrame:
    """Adds ``lab_count`` (0 for a stay without labs).  Without labs the
    column is omitted, as there is nothing to count."""
    if labs is None:
        return stays
    counts = lab_counts(labs)
    return stays.join(counts, "encounter_id", "left").withColumn(
        "lab_count", F.coalesce(F.col("lab_count"), F.lit(0).cast("long"))
    )
