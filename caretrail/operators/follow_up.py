"""Patients to call after discharge, as known on a given day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.functions.time import day_literal

CALL_WITHIN_DAYS = 30


def follow_up_worklist(scored: DataFrame, bronze: DataFrame, day: date) -> DataFrame:
    """Patients whose last stay ended in the 30 days up to ``day`` at medium or
    high risk, unless an open stay shows them back in hospital.  ``scored`` (with
    ``primary_provider``) and ``bronze`` hold what had arrived by that day.

    Both inputs are reduced per patient by aggregates that combine before the
    shuffle, so no task sorts a patient's stays."""
    today, discharged = day_literal(day), F.col("discharge_date")
    shown = ["encounter_id", "hospital", "primary_provider", "discharge_date", "base_risk_score", "risk_category"]
    patients = scored.groupBy("patient_mrn").agg(
        F.max_by(F.struct(*shown), F.struct("admission_date", "discharge_date", "encounter_id")).alias("last"),
        F.count_if(discharged.between(F.date_sub(today, 365), today)).cast("long").alias("stays_past_year"))
    due = patients.select("patient_mrn", "last.*", "stays_past_year").where(
        discharged.between(F.date_sub(today, CALL_WITHIN_DAYS), today) & F.col("risk_category").isin("medium", "high"))
    open_stays = bronze.where("patient_mrn is not null and discharge_date is null").groupBy("patient_mrn").agg(
        F.max("admission_date").alias("admitted"))
    return due.join(open_stays, "patient_mrn", "left").where(
        ~F.coalesce(F.col("admitted") >= discharged, F.lit(False))
    ).select(
        "patient_mrn", "encounter_id", "hospital", "primary_provider", "discharge_date",
        F.datediff(today, discharged).alias("days_since_discharge"), "base_risk_score", "risk_category", "stays_past_year")
