"""One stay table from two admission feeds: delivered files and JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caretrail import schemas
from caretrail.functions.stays import readmitted_within
from caretrail.operators.dedup import distinct_unkeyed_rows, latest_keyed_versions
from caretrail.operators.readmission import with_next_stay
from caretrail.operators.referential import tag_known
from caretrail.operators.validation import tag_quarantine_reason

FILES, MESSAGES = "files", "messages"
UNKNOWN_PATIENT = "unknown_patient"

_SHARED = ["encounter_id", "patient_mrn", "admission_date", "discharge_date", "diagnosis", "hospital",
           "primary_provider", "received_at"]


def combined_versions(encounters: DataFrame, messages: DataFrame) -> DataFrame:
    """The version of each encounter that counts over both feeds, with ``feed``:
    the latest to arrive, files before messages at equal times.  Each feed is
    first reduced by its own rule.  Rows without an encounter id are kept, each
    distinct delivered row and every message once."""
    files = latest_keyed_versions(encounters, "encounter_id", schemas.ENCOUNTER_COLUMNS)
    newest = Window.partitionBy("encounter_id").orderBy(F.col("received_at").desc(), F.col("message_id").desc())
    parsed = messages.where("encounter_id is not null").withColumn("_rank", F.row_number().over(newest)).where("_rank = 1")
    of_feed = lambda df, feed: df.select(*_SHARED, F.lit(feed).alias("feed"))
    # "files" sorts before "messages".
    latest = Window.partitionBy("encounter_id").orderBy(F.col("received_at").desc(), "feed")
    keyed = (
        of_feed(files, FILES).unionByName(of_feed(parsed, MESSAGES))
        .withColumn("_rank", F.row_number().over(latest)).where("_rank = 1").drop("_rank")
    )
    unkeyed = distinct_unkeyed_rows(encounters, "encounter_id", schemas.ENCOUNTER_COLUMNS)
    return keyed.unionByName(of_feed(unkeyed, FILES)).unionByName(
        of_feed(messages.where("encounter_id is null"), MESSAGES))


def tag_combined(versions: DataFrame, patients: DataFrame) -> DataFrame:
    """Adds ``quarantine_reason``, null for a valid stay of a registered patient."""
    known = tag_known(tag_quarantine_reason(versions), patients, "patient_mrn", "_known")
    reason = F.coalesce(F.col("quarantine_reason"), F.when(~F.col("_known"), UNKNOWN_PATIENT))
    return known.withColumn("quarantine_reason", reason).drop("_known")


def readmissions_across_feeds(stays: DataFrame) -> DataFrame:
    """Each stay with the patient's following one, whichever feed reported it."""
    gap = F.datediff("next_admission_date", "discharge_date")
    return (
        with_next_stay(stays, carry=("admission_date", "encounter_id", "feed"))
        .withColumn("days_to_next_admission", gap)
        .withColumn("readmitted_30d", readmitted_within("days_to_next_admission", 30))
        .withColumn("readmitted_90d", readmitted_within("days_to_next_admission", 90))
        .select("encounter_id", "feed", "patient_mrn", "hospital", "diagnosis", "admission_date", "discharge_date",
                "next_encounter_id", "next_feed", "days_to_next_admission", "readmitted_30d", "readmitted_90d")
    )
