"""A research extract: stays without identifiers or dates."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretrail.functions.stays import completed_years

# A diagnosis of fewer patients than this is withheld, and so is an age above this.
SMALLEST_GROUP = 10
HIGHEST_AGE = 90
OTHER_DIAGNOSIS = "Other"


def keyed_hash(value: Column, secret: str) -> Column:
    """HMAC-SHA256 of a text in hexadecimal digits.  What is derived from the
    secret stands in the query plan, so keep plans and event logs as safe."""
    raw = secret.encode()
    block = (hashlib.sha256(raw).digest() if len(raw) > 64 else raw).ljust(64, b"\0")
    pad = lambda byte: F.lit(bytearray(b ^ byte for b in block))
    inner = F.unhex(F.sha2(F.concat(pad(0x36), value.cast("binary")), 256))
    return F.sha2(F.concat(pad(0x5C), inner), 256)


def deidentified_stays(scored: DataFrame, patients: DataFrame, secret: str) -> DataFrame:
    """Scored stays under a key per patient, numbered and dated from the patient's
    first stay.  What concerns a patient is worked out over one row per admission
    day, so a patient with very many stays does not fill a task."""
    in_order = Window.partitionBy("patient_mrn").orderBy("admission_date")
    before = F.sum("stays").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    births = patients.where("patient_mrn is not null").groupBy("patient_mrn").agg(F.max("date_of_birth").alias("born"))
    age = completed_years("born", "admission_date")
    days = (
        scored.groupBy("patient_mrn", "admission_date").agg(F.count(F.lit(1)).alias("stays"))
        .withColumn("earlier", F.coalesce(before, F.lit(0)))
        .withColumn("first_day", F.min("admission_date").over(in_order))
        .join(births, "patient_mrn", "left")
        .select(
            "patient_mrn", "admission_date", "earlier", keyed_hash(F.col("patient_mrn"), secret).alias("patient_key"),
            F.datediff("admission_date", "first_day").alias("days_since_first"),
            F.when(age >= 0, F.least(age, F.lit(HIGHEST_AGE))).alias("age_at_admission"))
    )
    common = (
        scored.select("diagnosis", "patient_mrn").distinct().groupBy("diagnosis").agg(F.count(F.lit(1)).alias("patients"))
        .where(F.col("patients") >= SMALLEST_GROUP).select("diagnosis", F.lit(True).alias("common"))
    )
    of_day = Window.partitionBy("patient_mrn", "admission_date").orderBy("discharge_date", "encounter_id")
    return (
        scored.withColumn("place", F.row_number().over(of_day))
        .join(days, ["patient_mrn", "admission_date"]).join(common, "diagnosis", "left")
        .select(
            "patient_key", (F.col("earlier") + F.col("place")).cast("int").alias("stay_number"), "days_since_first",
            "age_at_admission", F.when(F.col("common"), F.col("diagnosis")).otherwise(OTHER_DIAGNOSIS).alias("diagnosis"),
            "length_of_stay", "days_to_next_admission", "readmitted_30d", "base_risk_score")
    )
