"""Readmission flags and risk scores on clean stays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.functions import stays as S
from caretrail.operators.ordered import with_following
from caretrail.schemas import SCORED_STAY_COLUMNS

# Order of a patient's stays: admission, then discharge, then id.
STAY_ORDER = ("admission_date", "discharge_date", "encounter_id")


def with_next_stay(
    stays: DataFrame,
    carry: tuple[str, ...] = ("admission_date",),
) -> DataFrame:
    """Adds ``next_<col>`` for each carried column of the patient's following
    stay (across hospitals), null on the patient's last stay."""
    return with_following(stays, "patient_mrn", STAY_ORDER, carry)


def score_stays(
    silver: DataFrame,
    extra_next: tuple[str, ...] = (),
    keep: tuple[str, ...] = (),
    min_gap_days: int | None = None,
) -> DataFrame:
    """Scored stays: next admission, gap in days (negative for overlaps),
    30- and 90-day readmission flags on the earlier stay, base risk score and
    risk category.  ``extra_next`` carries more columns of the next stay;
    ``keep`` carries more columns of the stay itself (appended last).
    Overlapping stays count as readmissions unless ``min_gap_days`` sets a
    smallest gap."""
    base = silver.select(
        "encounter_id",
        "patient_mrn",
        "hospital",
        "diagnosis",
        "admission_date",
        "discharge_date",
        "length_of_stay",
        *keep,
    )
    carry = ("admission_date",) + tuple(c for c in extra_next if c != "admission_date")
    extras = [f"next_{c}" for c in carry if c != "admission_date"]
    followed = with_next_stay(base, carry=carry)
    return score_followed(followed, min_gap_days).select(*SCORED_STAY_COLUMNS, *extras, *keep)


def score_followed(stays: DataFrame, min_gap_days: int | None = None) -> DataFrame:
    """Adds gap, readmission flags, risk score and category to stays that have
    their ``next_admission_date``."""
    return (
        stays.withColumn(
            "days_to_next_admission",
            F.datediff(F.col("next_admission_date"), F.col("discharge_date")),
        )
        .withColumn(
            "readmitted_30d", S.readmitted_within("days_to_next_admission", 30, min_gap_days)
        )
        .withColumn(
            "readmitted_90d", S.readmitted_within("days_to_next_admission", 90, min_gap_days)
        )
        .withColumn("base_risk_score", S.base_risk_score())
        .withColumn("risk_category", S.risk_category())
    )


def add_age_risk(scored: DataFrame, patients: DataFrame) -> DataFrame:
    """Risk score with the age rule: more points above the age threshold at
    admission.  Age is null when the patient is unregistered or undated."""
    births = patients.select("patient_mrn", "date_of_birth").filter(
        F.col("patient_mrn").isNotNull()
    )
    joined = scored.select(
        "encounter_id", "patient_mrn", "admission_date", F.col("base_risk_score").alias("_score")
    ).join(births, "patient_mrn", "left")
    age = S.completed_years("date_of_birth", "admission_date")
    return (
        joined.withColumn("age_at_admission", age)
        .withColumn(
            "base_risk_score",
            (
                F.col("_score")
                + F.when(F.col("age_at_admission") > S.AGE_THRESHOLD_YEARS, S.AGE_POINTS).otherwise(0)
            ).cast("int"),
        )
        .withColumn("risk_category", S.risk_category())
        .select("encounter_id", "patient_mrn", "age_at_admission", "base_risk_score", "risk_category")
    )
