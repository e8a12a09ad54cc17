"""Readmission alerts on arriving encounter records.

One stream finds the first delivery of every encounter.  Its state is a running
maximum per encounter, kept by Spark's own aggregation.  Each micro-batch joins its
new encounters with the discharges that arrived before them and writes its alerts to
a folder of its own.  A replayed batch replaces that folder, so a restart neither
loses nor repeats an alert, and the result doesn't depend on how the stream is cut
into batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caretrail import schemas
from caretrail.operators.dedup import version_order

# An admission this many days after a discharge, or fewer, raises an alert.
ALERT_DAYS = 30

_ALERT = """encounter_id string, patient_mrn string, hospital string, admission_date date,
    received_at timestamp, previous_discharge_date date, days_since_discharge int"""


def first_deliveries(encounters: DataFrame) -> DataFrame:
    """A stream (update mode) of the first delivery of each encounter that a batch
    touches; ``is_new`` is true in the batch that brings it.  Records without an
    encounter id are left out."""
    ties = version_order(schemas.ENCOUNTER_COLUMNS, "encounter_id")[1:]
    # Of records that arrived together, the greatest comes first.  All rows of a
    # batch carry its time, which a replay of the batch repeats.
    order = F.struct((-F.unix_micros("received_at")).alias("age"), *ties, "received_at", "batch_time")
    return (
        encounters.where("encounter_id is not null").withColumn("batch_time", F.current_timestamp())
        .groupBy("encounter_id").agg(F.max(order).alias("first"), F.max("batch_time").alias("latest"))
        .select("encounter_id", "first.*", (F.col("first.batch_time") == F.col("latest")).alias("is_new"))
    )


def readmission_alerts(new: DataFrame, encounters: DataFrame, keep_days: int | None = None) -> DataFrame:
    """Alerts for first deliveries, given the records that have arrived.

    An encounter raises an alert when a record received before it shows the same
    patient discharged on its admission day or up to 30 days earlier.  With
    ``keep_days``, discharges older than that on arrival of the encounter don't
    count.
    """
    # Both sides meet by patient and stretch of days, so that a patient with very
    # many stays is no single group, and each day is matched once.
    stretch = lambda day: F.floor(F.unix_date(day) / (ALERT_DAYS + 1))
    known = (
        encounters.where("encounter_id is not null and patient_mrn is not null and admission_date <= discharge_date")
        .groupBy("patient_mrn", F.col("discharge_date").alias("previous"))
        .agg(F.min("received_at").alias("known_since")).withColumn("stretch", stretch("previous"))
    )
    earliest = F.date_sub("admission_date", ALERT_DAYS)
    if keep_days is not None:
        earliest = F.greatest(earliest, F.date_sub(F.to_date("received_at"), keep_days))
    columns = ["encounter_id", "patient_mrn", "hospital", "admission_date", "received_at"]
    reach = F.array_distinct(F.array(stretch(F.date_sub("admission_date", ALERT_DAYS)), stretch("admission_date")))
    admitted = new.where("admission_date is not null").select(
        *columns, earliest.alias("earliest"), F.explode(reach).alias("stretch"))
    return (
        admitted.join(known, ["patient_mrn", "stretch"])
        .where("known_since < received_at and previous between earliest and admission_date")
        .groupBy(*columns).agg(F.max("previous").alias("previous_discharge_date"))
        .withColumn("days_since_discharge", F.date_diff("admission_date", "previous_discharge_date"))
    )


def _alert_writer(source_path: str, root: str, keep_days: int | None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes the alerts of each micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.where("is_new").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            low, high = new.agg(F.min("admission_date"), F.max("admission_date")).first()
            # Files whose discharges are all out of reach are skipped by their statistics.
            within = F.col("discharge_date").between(F.date_sub(F.lit(low).cast("date"), ALERT_DAYS), F.lit(high).cast("date"))
            arrived = spark.read.schema(schemas.ENCOUNTER_RAW).parquet(source_path).where(within)
            readmission_alerts(new, arrived, keep_days).write.mode("overwrite").parquet(f"{root}/alerts/batch_id={batch_id}")
        finally:
            new.unpersist()

    return write


def start_alerts(
    spark: SparkSession, source_path: str, root: str, available_now: bool = False, keep_days: int | None = None
) -> StreamingQuery:
    """Watch the folder ``source_path`` for encounter files and write alerts to
    ``root``/alerts.  Files must arrive in order of ``received_at``, records with
    equal times together, and stay for as long as their discharges may count."""
    first = first_deliveries(spark.readStream.schema(schemas.ENCOUNTER_RAW).parquet(source_path))
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (
        first.writeStream.outputMode("update").foreachBatch(_alert_writer(source_path, root, keep_days))
        .option("checkpointLocation", f"{root}/checkpoints/alerts").trigger(**trigger).start()
    )


def catch_up(spark: SparkSession, source_path: str, root: str, keep_days: int | None = None) -> DataFrame:
    """Process what has arrived so far, then stop; returns all alerts.  The next
    call, or a continuous run, goes on from there."""
    start_alerts(spark, source_path, root, available_now=True, keep_days=keep_days).awaitTermination()
    return spark.read.schema(_ALERT).parquet(f"{root}/alerts").select(*(c.split()[0] for c in _ALERT.split(",")))
