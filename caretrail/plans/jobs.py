"""Jobs that read deliveries or layer tables and write layer tables.

Every job takes one run timestamp and explicit paths, and applies the
session settings of :func:`caretrail.session.configure` (UTC, adaptive
execution).  Outputs go to new locations (plain Parquet cannot be
overwritten while it is read); counts for the reports are collected with
``observe`` during the writes, so no extra pass over the data is made just
to count.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from caretrail import schemas
from caretrail.functions.time import as_utc_naive, day_literal, run_timestamp
from caretrail.operators import feeds as FD
from caretrail.operators import metrics as M
from caretrail.operators import names as N
from caretrail.operators import risk_model as RM
from caretrail.operators.history import batch_for_day, merge_history, patient_history
from caretrail.operators.readmission import score_stays
from caretrail.operators.dedup import latest_keyed_versions
from caretrail.operators.validation import (
    INVALID_DATE_LOGIC,
    MISSING_REQUIRED_FIELDS,
    tag_quarantine_reason,
)
from caretrail.plans import layers as L
from caretrail.session import configure
from caretrail.sources.messages import parse_messages, rejected_messages
from caretrail.sources.writers import ensure_new_location, replace_run, write_table


@dataclass(frozen=True)
class LayerPaths:
    """Where one pipeline run keeps its layer tables."""

    root: str

    @property
    def bronze_encounters(self) -> str:
        return f"{self.root}/bronze/encounters"

    @property
    def bronze_labs(self) -> str:
        return f"{self.root}/bronze/labs"

    @property
    def silver_encounters(self) -> str:
        return f"{self.root}/silver/encounters"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine/encounters"

    @property
    def patient_history(self) -> str:
        return f"{self.root}/silver/patients"

    @property
    def patient_metrics(self) -> str:
        return f"{self.root}/gold/readmission_metrics"

    @property
    def hospital_metrics(self) -> str:
        return f"{self.root}/gold/hospital_metrics"

    @property
    def diagnosis_metrics(self) -> str:
        return f"{self.root}/gold/by_diagnosis"

    @property
    def risk_scores(self) -> str:
        return f"{self.root}/gold/risk_scores"


def ingest_encounters(
    spark: SparkSession,
    raw: DataFrame,
    target: str,
    run_ts: datetime,
    existing: str | None = None,
    partition_by: tuple[str, ...] = (),
) -> dict:
    """Load delivered encounters into bronze.

    Fails before writing anything when a required raw column is missing.
    Upserts into the stored bronze at ``existing`` (if given) and writes the
    result to ``target``; reports the row count and admission range."""
    configure(spark)
    stored = spark.read.parquet(existing) if existing else None
    if existing:
        ensure_new_location(target, [existing])
    bronze = L.bronze_encounters(raw, run_ts, stored).select(*schemas.BRONZE_ENCOUNTER_COLUMNS)
    obs = Observation("bronze_encounters")
    observed = bronze.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.min("admission_date").alias("earliest_admission"),
        F.max("admission_date").alias("latest_admission"),
    )
    write_table(observed, target, partition_by=partition_by)
    return dict(obs.get)


def ingest_labs(
    spark: SparkSession,
    raw: DataFrame,
    target: str,
    run_ts: datetime,
    existing: str | None = None,
) -> dict:
    """Load delivered lab results into bronze labs (upsert on lab_id)."""
    configure(spark)
    stored = spark.read.parquet(existing) if existing else None
    if existing:
        ensure_new_location(target, [existing])
    bronze = L.bronze_labs(raw, run_ts, stored).select(*schemas.BRONZE_LAB_COLUMNS)
    obs = Observation("bronze_labs")
    write_table(bronze.observe(obs, F.count(F.lit(1)).alias("rows")), target)
    return dict(obs.get)


def build_silver(
    spark: SparkSession,
    bronze_path: str,
    labs_path: str | None,
    silver_path: str,
    quarantine_path: str,
    run_ts: datetime,
) -> dict:
    """Validate bronze encounters into clean stays and quarantine.

    Silver is written partitioned by admission date.  Rejects are written to
    the quarantine table partitioned by run time; a rerun with the same run
    time replaces only its own partition.  The tagged rows are persisted so
    both writes share one deduplication."""
    configure(spark)
    ensure_new_location(silver_path, [bronze_path] + ([labs_path] if labs_path else []))
    bronze = spark.read.parquet(bronze_path)
    labs = spark.read.parquet(labs_path) if labs_path else None
    # Rows with an id stay partitioned on it (the lab join reuses that);
    # rows without one can only be rejects.
    keyed = latest_keyed_versions(bronze, "encounter_id", schemas.ENCOUNTER_COLUMNS)
    tagged_keyed = tag_quarantine_reason(keyed).persist(StorageLevel.MEMORY_AND_DISK)
    unkeyed = bronze.filter(F.col("encounter_id").isNull())
    tagged = tagged_keyed.unionByName(tag_quarantine_reason(unkeyed))
    try:
        counts = Observation("silver_input")
        reason = F.col("quarantine_reason")
        tagged_obs = tagged.observe(
            counts,
            F.count(F.lit(1)).alias("initial"),
            F.count_if(reason.isNull()).alias("clean"),
            F.count_if(reason == MISSING_REQUIRED_FIELDS).alias(MISSING_REQUIRED_FIELDS),
            F.count_if(reason == INVALID_DATE_LOGIC).alias(INVALID_DATE_LOGIC),
        )
        replace_run(
            L.quarantined_rows(tagged_obs, run_ts), quarantine_path, "quarantine_timestamp", as_utc_naive(run_ts)
        )
        write_table(
            L.clean_stays(tagged_keyed, labs, run_ts), silver_path, partition_by=["admission_date"]
        )
        return dict(counts.get)
    finally:
        tagged_keyed.unpersist()


def build_gold(
    spark: SparkSession, silver_path: str, paths: LayerPaths, run_ts: datetime
) -> dict:
    """Score clean stays and write patient, hospital and diagnosis metrics
    (partitioned by metric date) and the risk score table.  Returns the
    overall rates and the risk distribution."""
    configure(spark)
    silver = spark.read.parquet(silver_path)
    scored = score_stays(silver)
    write_table(scored, paths.risk_scores)
    scored = spark.read.parquet(paths.risk_scores)
    patient = M.patient_metrics(scored, run_ts).select(*schemas.PATIENT_METRIC_COLUMNS)
    write_table(patient, paths.patient_metrics, partition_by=["metric_date"])
    hospital = M.hospital_metrics(scored, run_ts).select(*schemas.HOSPITAL_METRIC_COLUMNS)
    write_table(hospital, paths.hospital_metrics, partition_by=["metric_date"])
    diagnosis = M.diagnosis_metrics(silver, run_ts).select(*schemas.DIAGNOSIS_METRIC_COLUMNS)
    write_table(diagnosis, paths.diagnosis_metrics, partition_by=["metric_date"])
    overall = M.overall_readmission_rates(scored).first().asDict()
    risk = [r.asDict() for r in M.risk_distribution(scored).collect()]
    return {"overall": overall, "risk_distribution": risk}


def write_patient_history(spark: SparkSession, silver_path: str, target: str) -> None:
    write_table(patient_history(spark.read.parquet(silver_path)), target)


def merge_patient_history(
    spark: SparkSession, history_path: str, silver: DataFrame, target: str, day: date
) -> None:
    """Merge what arrived on ``day`` into the stored patient history.

    The merged history goes to the new location ``target``; the stored one is
    only read, so it stays whole when the job fails."""
    configure(spark)
    ensure_new_location(target, [history_path])
    merged = merge_history(spark.read.parquet(history_path), batch_for_day(silver, day), day)
    write_table(merged, target, mode="errorifexists")


def quarantine_messages(spark: SparkSession, messages: DataFrame, path: str, run_ts: datetime) -> None:
    """Write the messages that cannot be parsed or typed to the run's
    partition of the message quarantine at ``path``."""
    configure(spark)
    replace_run(rejected_messages(messages, run_ts), path, "quarantine_timestamp", as_utc_naive(run_ts))


def learn_readmission_risk(scored: DataFrame, root: str, split: date) -> DataFrame:
    """Learn readmission risk from the stays before ``split``, store the model
    under ``root``/model, and score the stays discharged since, to
    ``root``/scores.  ``root``/report compares the result with the rule-based
    score.  Returns the written scores."""
    spark = configure(scored.sparkSession)
    write_table(RM.with_features(scored), f"{root}/features")
    stays = spark.read.parquet(f"{root}/features")
    write_table(RM.learn(stays, split), f"{root}/model")
    later = stays.where(F.col("discharge_date") >= day_literal(split))
    write_table(
        RM.score(later, RM.read_model(spark, f"{root}/model")).select(
            "encounter_id", "patient_mrn", "discharge_date", "base_risk_score", "readmitted_30d",
            "readmission_probability"),
        f"{root}/scores")
    scores = spark.read.parquet(f"{root}/scores")
    known = stays.where(F.col("discharge_date") < day_literal(split - timedelta(days=RM.OUTCOME_DAYS)))
    write_table(RM.quality_report(scores, known.agg(F.avg("readmitted_30d")).first()[0]), f"{root}/report")
    return scores


def combine_admission_feeds(
    encounters: DataFrame, messages: DataFrame, patients: DataFrame, root: str, run_ts: datetime
) -> DataFrame:
    """Bring delivered encounters and feed messages into one table of valid stays,
    ``root``/silver/combined_stays.  Rejected messages and rejected stays go to
    quarantine with their reason.  Returns the written stays."""
    spark = configure(encounters.sparkSession)
    quarantine_messages(spark, messages, f"{root}/quarantine/messages", run_ts)
    versions = FD.tag_combined(FD.combined_versions(encounters, parse_messages(messages)), patients)
    write_table(versions, f"{root}/bronze/combined_versions")
    stored = spark.read.parquet(f"{root}/bronze/combined_versions")
    rejected = stored.where("quarantine_reason is not null").withColumn("quarantine_timestamp", run_timestamp(run_ts))
    replace_run(rejected, f"{root}/quarantine/stays", "quarantine_timestamp", as_utc_naive(run_ts))
    clean = stored.where("quarantine_reason is null")
    write_table(FD.readmissions_across_feeds(clean), f"{root}/silver/combined_stays")
    return spark.read.parquet(f"{root}/silver/combined_stays")


def standardise_names(bronze: DataFrame, silver: DataFrame, root: str) -> DataFrame:
    """Write the table of standard hospital and diagnosis names, and silver stays
    with those names.  Returns the name table."""
    spark = configure(bronze.sparkSession)
    write_table(N.standard_names(bronze), f"{root}/names")
    names = spark.read.parquet(f"{root}/names")
    write_table(N.with_standard_names(silver, names), f"{root}/silver/encounters")
    return names


def arrived_by(df: DataFrame, run_date: date) -> DataFrame:
    """Rows received before the end of ``run_date`` (UTC)."""
    cutoff = day_literal(run_date + timedelta(days=1)).cast("timestamp")
    return df.filter(F.col("received_at") < cutoff)


def daily_refresh(
    spark: SparkSession,
    encounters: DataFrame,
    labs: DataFrame,
    root: str,
    run_date: date,
    run_ts: datetime,
) -> dict:
    """Run ingest, silver and gold for everything received up to ``run_date``
    under ``root``, all with one run time.  Returns the reports."""
    configure(spark)
    paths = LayerPaths(root)
    run_ts = as_utc_naive(run_ts)
    report = {
        "bronze_encounters": ingest_encounters(
            spark, arrived_by(encounters, run_date), paths.bronze_encounters, run_ts
        ),
        "bronze_labs": ingest_labs(spark, arrived_by(labs, run_date), paths.bronze_labs, run_ts),
    }
    report["silver"] = build_silver(
        spark,
        paths.bronze_encounters,
        paths.bronze_labs,
        paths.silver_encounters,
        paths.quarantine,
        run_ts,
    )
    write_patient_history(spark, paths.silver_encounters, paths.patient_history)
    report["gold"] = build_gold(spark, paths.silver_encounters, paths, run_ts)
    return report


def apply_quality_rules(
    spark: SparkSession,
    bronze_path: str,
    rules,
    quarantine_path: str | None,
    run_ts: datetime,
) -> DataFrame:
    """Evaluate ordered named rules on deduplicated bronze; when
    ``quarantine_path`` is given, rows failing any rule are written there
    with their first failing rule as the reason.  Returns the rule report."""
    from caretrail.operators.validation import apply_rules

    configure(spark)
    rows = L.deduplicated_bronze(spark.read.parquet(bronze_path))
    report = apply_rules(rows, rules)
    if quarantine_path is not None:
        rejects = report.filter(~F.col("passed")).withColumn(
            "quarantine_reason", F.col("failed_rule")
        ).withColumn("quarantine_timestamp", run_timestamp(run_ts))
        replace_run(
            rejects.select(*schemas.BRONZE_ENCOUNTER_COLUMNS, "failed_rules", "quarantine_reason", "quarantine_timestamp"),
            quarantine_path,
            "quarantine_timestamp",
            as_utc_naive(run_ts),
        )
    return report.select(
        "encounter_id", "patient_mrn", "received_at", "failed_rules", "failed_rule", "passed"
    )
