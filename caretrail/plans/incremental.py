"""Bringing the stored layers up to date from new deliveries alone.

What new rows touch is followed from table to table, and only those buckets are
read and rewritten: bronze rows by encounter and lab id; from the stays that
changed to all stays of their patients, as a new stay changes the readmission
flags of the one before; from there to the patients' history and metrics, and to
the partial sums behind the hospital and diagnosis metrics.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail import schemas
from caretrail.functions.numeric import pct_half_up
from caretrail.functions.time import run_timestamp
from caretrail.operators import metrics as M
from caretrail.operators.features import add_stay_features, lab_counts
from caretrail.operators.history import patient_history
from caretrail.operators.readmission import STAY_ORDER, score_followed, with_next_stay
from caretrail.plans import layers as L
from caretrail.session import configure, new_work_folder
from caretrail.sources.versions import VersionedTables
from caretrail.sources.writers import write_table

# What a stay's state consists of, besides its id.
STATE_COLUMNS = [
    "patient_mrn", "hospital", "diagnosis", "admission_date", "discharge_date",
    "lab_count", "readmitted_30d", "readmitted_90d", "base_risk_score",
]

_AUDIT = """ingestion_timestamp timestamp, ingestion_date date, data_quality_flag string,
    ingestion_batch_id string, year int, month int, day int"""
_BRONZE = f"{schemas.ddl(schemas.ENCOUNTER_RAW)}, {_AUDIT}"
_METRICS = """total_encounters bigint, readmissions_30d bigint, readmissions_90d bigint,
    avg_los double, avg_risk_score double, metric_timestamp timestamp, metric_date date, readmission_rate_30d double"""

TABLES = {
    "bronze_encounters": _BRONZE,
    "bronze_labs": f"{schemas.ddl(schemas.LAB_RAW)}, {_AUDIT}",
    "lab_counts": "encounter_id string, lab_count bigint",
    "quarantine": f"{_BRONZE}, quarantine_reason string, quarantine_timestamp timestamp",
    # Clean stays with their features, lab count, readmission flags and score.
    "silver_encounters": f"""{_BRONZE}, length_of_stay int, is_weekend_admission boolean, admission_month int,
        los_category string, lab_count bigint, next_admission_date date, days_to_next_admission int,
        readmitted_30d int, readmitted_90d int, base_risk_score int, risk_category string""",
    "patient_history": """patient_mrn string, hospital string, ingestion_date date, effective_date date,
        end_date date, is_current boolean""",
    "patient_metrics": f"patient_mrn string, hospital string, {_METRICS}",
    # Partial sums per bucket of patients.
    "group_sums": """hospital string, diagnosis string, patients_bucket int, stays bigint, readmissions_30d bigint,
        readmissions_90d bigint, days bigint, risk bigint, min_los int, max_los int, summed_at timestamp""",
    "changed_stays": """encounter_id string, change_type string, patient_mrn string, hospital string,
        diagnosis string, admission_date date, discharge_date date, lab_count bigint, readmitted_30d int,
        readmitted_90d int, base_risk_score int""",
}


def _row_key(key: str, raw_columns: list[str]) -> list[Column]:
    """The key, or the whole row where it is null, so that rows without one
    spread over all buckets."""
    return [F.col(key), F.when(F.col(key).isNull(), F.xxhash64(*raw_columns))]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def open_layers(spark: SparkSession, root: str, buckets: int = 64) -> VersionedTables:
    configure(spark)
    return VersionedTables(spark, root, buckets)


def read_layer(layers: VersionedTables, table: str) -> DataFrame:
    """One of :data:`TABLES` as of the newest version."""
    return layers.read(table, TABLES[table])


def _split_resent(
    layers: VersionedTables, old: DataFrame, incoming: DataFrame, key: str
) -> tuple[DataFrame, list[DataFrame]]:
    """Stored rows that incoming ones can replace, and the others, which are copied
    without a shuffle.  Rows without a key are compared as a whole, so they all
    count as replaceable.  The keys are written first: from their size Spark
    knows whether it can send them to the stored rows."""
    if not layers.version:
        return old, []
    path = new_work_folder(layers.spark, "resent")
    write_table(old.select(key).join(incoming.select(key).distinct(), key, "left_semi").distinct(), path)
    resent = layers.spark.read.parquet(path)
    keyless = F.col(key).isNull()
    return (
        old.join(resent, key, "left_semi").unionByName(old.where(keyless)),
        [old.where(~keyless).join(resent, key, "left_anti").select(*old.columns)],
    )


def _update_labs(layers: VersionedTables, labs: DataFrame, run_ts: datetime) -> tuple[list[dict], DataFrame]:
    """Upsert lab results.  Returns the staged tables and the new lab counts of
    the stays whose count changed."""
    key = _row_key("lab_id", schemas.LAB_COLUMNS)
    touched = layers.buckets_of(labs, *key)
    old = layers.read("bronze_labs", TABLES["bronze_labs"], touched)
    resent, kept = _split_resent(layers, old, labs, "lab_id")
    merged = L.bronze_labs(labs, run_ts, resent).select(*schemas.BRONZE_LAB_COLUMNS)
    bronze = layers.stage("bronze_labs", _union([merged, *kept]), layers.bucket(*key), touched)
    written = _staged(layers, bronze, "bronze_labs", touched)
    # A corrected result can move to another stay, which then loses one.
    change = lab_counts(written).unionByName(
        lab_counts(old).withColumn("lab_count", -F.col("lab_count"))
    ).groupBy("encounter_id").agg(F.sum("lab_count").alias("change")).where("change <> 0").checkpoint()
    buckets = layers.buckets_of(change, "encounter_id")
    counts = layers.read("lab_counts", TABLES["lab_counts"], buckets).join(change, "encounter_id", "full").select(
        "encounter_id", (F.coalesce("lab_count", F.lit(0)) + F.coalesce("change", F.lit(0))).alias("lab_count"))
    return [bronze, layers.stage("lab_counts", counts, layers.bucket("encounter_id"), buckets)], change


def _staged(layers: VersionedTables, staged: dict, table: str, buckets: list[int] | None = None) -> DataFrame:
    """Read back staged buckets before they are published."""
    folders = staged[table]
    wanted = [folders[str(b)] for b in buckets if str(b) in folders] if buckets is not None else list(folders.values())
    reader = layers.spark.read.schema(TABLES[table])
    return reader.parquet(*wanted) if wanted else layers.spark.createDataFrame([], TABLES[table])


def _update_bronze(layers: VersionedTables, encounters: DataFrame, run_ts: datetime) -> tuple[list[dict], DataFrame, DataFrame]:
    """Upsert encounters and redo the quarantine of the same buckets.  Returns
    the staged tables, the clean stays that arrived, and (encounter_id,
    patient_mrn) of what they and new rejects replace."""
    encounters = L.raw_encounters(encounters)
    key = _row_key("encounter_id", schemas.ENCOUNTER_COLUMNS)
    touched = layers.buckets_of(encounters, *key)
    old = layers.read("bronze_encounters", TABLES["bronze_encounters"], touched)
    resent, kept = _split_resent(layers, old, encounters, "encounter_id")
    merged = L.bronze_encounters(encounters, run_ts, resent).select(*schemas.BRONZE_ENCOUNTER_COLUMNS)
    bronze = layers.stage("bronze_encounters", _union([merged, *kept]), layers.bucket(*key), touched)
    tagged = L.tagged_bronze(_staged(layers, bronze, "bronze_encounters", touched), deduplicate=False)
    # A row is set aside when it arrives; later runs don't change that time.
    rejected = tagged.where("quarantine_reason is not null").withColumn("quarantine_timestamp", F.col("ingestion_timestamp"))
    quarantine = layers.stage("quarantine", rejected, layers.bucket(*key), touched)
    arrived = tagged.where(F.col("encounter_id").isNotNull() & (F.col("ingestion_timestamp") == run_timestamp(run_ts)))
    replaced = old.join(arrived.select("encounter_id"), "encounter_id", "left_semi").select("encounter_id", "patient_mrn")
    clean = arrived.where("quarantine_reason is null").drop("quarantine_reason").withColumn("data_quality_flag", F.lit("clean"))
    gone = arrived.select("encounter_id", "patient_mrn").unionByName(replaced)
    return [bronze, quarantine], clean, gone


def _group_sums(stays: DataFrame, bucket: Column, run_ts: datetime) -> DataFrame:
    return stays.groupBy("hospital", "diagnosis", bucket.alias("patients_bucket")).agg(
        F.count(F.lit(1)).alias("stays"), F.sum("readmitted_30d").alias("readmissions_30d"),
        F.sum("readmitted_90d").alias("readmissions_90d"), F.sum("length_of_stay").alias("days"),
        F.sum("base_risk_score").cast("long").alias("risk"), F.min("length_of_stay").alias("min_los"),
        F.max("length_of_stay").alias("max_los"), run_timestamp(run_ts).alias("summed_at"))


def hospital_metrics(layers: VersionedTables) -> DataFrame:
    """Hospital metrics from the stored partial sums; the timestamp is that of
    the last refresh that touched the hospital."""
    return read_layer(layers, "group_sums").groupBy("hospital").agg(
        F.sum("stays").alias("total_encounters"), F.sum("readmissions_30d").alias("readmissions_30d"),
        F.sum("readmissions_90d").alias("readmissions_90d"), (F.sum("days") / F.sum("stays")).alias("avg_los"),
        (F.sum("risk") / F.sum("stays")).alias("avg_risk_score"), F.max("summed_at").alias("metric_timestamp"),
        F.to_date(F.max("summed_at")).alias("metric_date"),
    ).withColumn("readmission_rate_30d", pct_half_up("readmissions_30d", "total_encounters"))


def diagnosis_metrics(layers: VersionedTables) -> DataFrame:
    """Diagnosis metrics from the stored partial sums."""
    return read_layer(layers, "group_sums").groupBy("diagnosis", "hospital").agg(
        F.sum("stays").alias("num_encounters"), (F.sum("days") / F.sum("stays")).alias("avg_los"),
        F.min("min_los").alias("min_los"), F.max("max_los").alias("max_los"),
        F.max("summed_at").alias("metric_timestamp"), F.to_date(F.max("summed_at")).alias("metric_date"))


def _differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Stays whose state differs, each with how."""
    side = lambda df, name: df.select("encounter_id", F.struct(*STATE_COLUMNS).alias(name))
    both = side(old, "before").join(side(new, "after"), "encounter_id", "full")
    kind = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("before").eqNullSafe(F.col("after"))).select(
        "encounter_id", kind.alias("change_type"), F.coalesce("after", "before").alias("state")
    ).select("encounter_id", "change_type", "state.*")


def refresh_layers(layers: VersionedTables, encounters: DataFrame, labs: DataFrame, run_ts: datetime) -> DataFrame:
    """Apply newly delivered encounters and lab results to the stored layers.

    All tables switch to their new contents in one step at the end.  Applying the
    same deliveries again changes nothing.  On empty layers this is the first
    load.  Returns the stays whose state changed (``changed_stays``).
    """
    encounter_tables, clean, gone = _update_bronze(layers, encounters, run_ts)
    lab_tables, lab_changes = _update_labs(layers, labs, run_ts)

    schema = TABLES["silver_encounters"]
    patients = gone.where("patient_mrn is not null").select("patient_mrn")
    # A result for a known stay changes the stay: two columns find its patient.
    recounted = layers.read("silver_encounters", schema).select("encounter_id", "patient_mrn").join(
        lab_changes.select("encounter_id"), "encounter_id", "left_semi").select("patient_mrn")
    touched = layers.buckets_of(patients.unionByName(recounted), "patient_mrn")
    old = layers.read("silver_encounters", schema, touched)
    counts = _staged(layers, lab_tables[1], "lab_counts")
    raw = old.select(*schemas.BRONZE_ENCOUNTER_COLUMNS).join(gone.select("encounter_id"), "encounter_id", "left_anti")
    parts = [raw, clean.select(*raw.columns)]
    # Following stays are found on the few columns that order them.  Whole rows are
    # dealt out once, by encounter, for all joins.
    following = with_next_stay(_union([p.select("patient_mrn", *STAY_ORDER) for p in parts])).select(
        "encounter_id", "next_admission_date")
    scored = _union([
        score_followed(
            add_stay_features(p).join(counts, "encounter_id", "left").join(following, "encounter_id", "left")
            .withColumn("lab_count", F.coalesce("lab_count", F.lit(0).cast("long")))
        ).select(*old.columns)
        for p in parts
    ])
    by_patient = layers.bucket("patient_mrn")
    silver = layers.stage("silver_encounters", scored, by_patient, touched)
    new = _staged(layers, silver, "silver_encounters", touched)

    layers.publish(
        *encounter_tables, *lab_tables, silver,
        layers.stage("patient_history", patient_history(new), by_patient, touched),
        layers.stage("patient_metrics", M.patient_metrics(new, run_ts), by_patient, touched),
        layers.stage("group_sums", _group_sums(new, by_patient, run_ts), F.col("patients_bucket"), touched),
        layers.stage("changed_stays", _differences(old, new), by_patient),
    )
    return read_layer(layers, "changed_stays")
