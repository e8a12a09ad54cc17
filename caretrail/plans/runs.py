"""Standard runs: every job and report over a folder of delivered tables.

Each function takes ``(spark, folder)``, where the folder holds one
``<table>.parquet`` per delivered table, and returns the report or layer as
a DataFrame.  All runs use one fixed run time, :data:`STANDARD_RUN_TS`, so
their results are reproducible; the jobs themselves take it as a parameter.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from caretrail import schemas
from caretrail.operators import checks as C
from caretrail.operators import episodes as EP
from caretrail.operators import follow_up as FU
from caretrail.operators import history as H
from caretrail.operators import labs as LB
from caretrail.operators import layout as LY
from caretrail.operators import metrics as M
from caretrail.operators import profiling as P
from caretrail.operators import referential as RI
from caretrail.operators import research as RS
from caretrail.operators import validation as V
from caretrail.operators.alerts import threshold_alerts as alerts
from caretrail.operators.features import add_stay_features
from caretrail.operators.readmission import add_age_risk
from caretrail.plans import incremental as I
from caretrail.plans import jobs as J
from caretrail.plans import layers as L
from caretrail.plans import resume as R
from caretrail.session import configure, is_folder, new_work_folder
from caretrail.sources.writers import write_table
from caretrail.sources import messages as MSG
from caretrail.sources.tables import read_delivered_encounters, read_table, table_path
from caretrail.streaming import ingest as S

# Run time of the standard runs (UTC): the end of the first quarter of 2025,
# after all admissions and within the period the logs cover.
STANDARD_RUN_TS = datetime(2025, 3, 31, 23, 59, 59)

# Day whose observations the history merge runs apply to a stored history.
HISTORY_MERGE_DAY = date(2024, 7, 1)


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, folder, name)


def _bronze(spark: SparkSession, folder: str) -> DataFrame:
    return L.bronze_encounters(_read(spark, folder, "encounters"), STANDARD_RUN_TS)


def _bronze_labs(spark: SparkSession, folder: str) -> DataFrame:
    return L.bronze_labs(_read(spark, folder, "labs"), STANDARD_RUN_TS)


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    return L.silver_from_raw(
        _read(spark, folder, "encounters"), _read(spark, folder, "labs"), STANDARD_RUN_TS
    )


def _scored(
    spark: SparkSession, folder: str, extra_next: tuple[str, ...] = (), keep: tuple[str, ...] = ()
) -> DataFrame:
    return L.scored_from_silver(_silver(spark, folder), extra_next=extra_next, keep=keep)


def bronze_encounter_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze encounters: one latest version per encounter with audit columns."""
    return _bronze(spark, folder).select(*schemas.BRONZE_ENCOUNTER_COLUMNS)


def bronze_lab_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze labs: one latest version per lab id with audit columns."""
    return _bronze_labs(spark, folder).select(*schemas.BRONZE_LAB_COLUMNS)


def silver_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Clean stays with features and lab counts."""
    return _silver(spark, folder)


def quarantined_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated bronze rows that fail validation, with the first reason."""
    return L.quarantined_rows(L.tagged_bronze(_bronze(spark, folder), deduplicate=False), STANDARD_RUN_TS)


def scored_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Clean stays with next admission, readmission flags and risk score."""
    return _scored(spark, folder)


def hospital_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Readmission counts and rates, mean stay and risk per hospital."""
    return M.hospital_metrics(_scored(spark, folder), STANDARD_RUN_TS).select(
        *schemas.HOSPITAL_METRIC_COLUMNS
    )


def patient_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Readmission metrics per patient and hospital (the gold patient table)."""
    return M.patient_metrics(_scored(spark, folder), STANDARD_RUN_TS).select(
        *schemas.PATIENT_METRIC_COLUMNS
    )


def diagnosis_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Stay counts and stay-length statistics per diagnosis and hospital."""
    return M.diagnosis_metrics(_silver(spark, folder), STANDARD_RUN_TS).select(
        *schemas.DIAGNOSIS_METRIC_COLUMNS
    )


def top_hospitals(spark: SparkSession, folder: str) -> DataFrame:
    """The five hospitals with the highest 30-day readmission rate."""
    return M.top_hospitals(hospital_metrics(spark, folder), 5)


def overall_readmission_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Overall 30- and 90-day readmissions and their share of clean stays."""
    return M.overall_readmission_rates(_scored(spark, folder))


def risk_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Clean stays and their share per risk category."""
    return M.risk_distribution(_scored(spark, folder))


def los_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Clean stays per length-of-stay category."""
    return M.los_distribution(_silver(spark, folder))


def diagnosis_readmissions(spark: SparkSession, folder: str) -> DataFrame:
    """Readmissions, rates and distinct patients per diagnosis."""
    return M.diagnosis_readmissions(_scored(spark, folder))


def monthly_hospital_readmissions(spark: SparkSession, folder: str) -> DataFrame:
    """30-day readmissions per hospital and admission month."""
    return M.monthly_hospital_readmissions(_scored(spark, folder))


def risk_category_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Observed readmission per risk category."""
    return M.risk_category_outcomes(_scored(spark, folder))


def weekend_admission_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Stay length and 30-day readmission, weekend versus weekday admissions."""
    return M.weekend_admission_outcomes(_scored(spark, folder))


def patient_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per patient across all hospitals."""
    return M.patient_summary(_scored(spark, folder))


def readmission_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each 90-day readmission as a pair of index and following stay."""
    scored = _scored(spark, folder, extra_next=("encounter_id", "hospital"))
    return M.readmission_pairs(scored)


def risk_score_with_age(spark: SparkSession, folder: str) -> DataFrame:
    """Risk score per clean stay with the age rule added."""
    return add_age_risk(_scored(spark, folder), _read(spark, folder, "patients"))


# ---------------------------------------------------------------- episodes


def care_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Write the episodes of care of every patient; return the written table."""
    path = f"{_work(spark, 'episodes').root}/gold/care_episodes"
    write_table(EP.care_episodes(_scored(spark, folder)), path)
    return spark.read.parquet(path)


def excess_readmissions(spark: SparkSession, folder: str) -> DataFrame:
    """Observed against expected 30-day readmissions per hospital."""
    return EP.excess_readmissions(care_episodes(spark, folder))


def time_to_readmission(spark: SparkSession, folder: str) -> DataFrame:
    """Chance of readmission by days since discharge, per risk score."""
    return EP.time_to_readmission(care_episodes(spark, folder))


# Day that splits the stays the risk model learns from and those it scores.
RISK_SPLIT_DAY = date(2024, 7, 1)


def learn_readmission_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Learn readmission risk from past stays; return the later ones scored."""
    return J.learn_readmission_risk(_scored(spark, folder), _work(spark, "risk-model").root, RISK_SPLIT_DAY)


# ------------------------------------------------- feeds, names and extracts


def combine_admission_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Valid stays of both admission feeds with readmissions between them."""
    tables = (_read(spark, folder, name) for name in ("encounters", "encounter_messages", "patients"))
    return J.combine_admission_feeds(*tables, _work(spark, "feeds").root, STANDARD_RUN_TS)


def standard_names(spark: SparkSession, folder: str) -> DataFrame:
    """Standard spelling of every hospital and diagnosis text in bronze."""
    return J.standardise_names(_bronze(spark, folder), _silver(spark, folder), _work(spark, "names").root)


def deidentified_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Write the research extract of scored stays; return it.

    The secret behind the patient keys comes from ``spark.caretrail.researchSecret``.
    Without it a random one is drawn and forgotten, so that no later extract can
    be linked to this one."""
    secret = spark.conf.get("spark.caretrail.researchSecret", None) or token_hex(32)
    path = f"{_work(spark, 'research').root}/stays"
    write_table(RS.deidentified_stays(_scored(spark, folder), _read(spark, folder, "patients"), secret), path)
    return spark.read.parquet(path)


# Day of the standard follow-up worklist.
FOLLOW_UP_DAY = date(2024, 7, 1)


def follow_up_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Patients to call on the follow-up day, from what had arrived by then."""
    encounters = J.arrived_by(_read(spark, folder, "encounters"), FOLLOW_UP_DAY)
    scored = L.scored_from_silver(L.silver_from_raw(encounters, None, STANDARD_RUN_TS), keep=("primary_provider",))
    return FU.follow_up_worklist(scored, L.bronze_encounters(encounters, STANDARD_RUN_TS), FOLLOW_UP_DAY)


# ---------------------------------------------------------------- profiles


def _tagged(spark: SparkSession, folder: str) -> DataFrame:
    return L.tagged_bronze(_bronze(spark, folder), deduplicate=False)


def _gold(spark: SparkSession, folder: str) -> DataFrame:
    return patient_metrics(spark, folder)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts of the bronze encounter columns that have nulls."""
    return P.null_profile(bronze_encounter_rows(spark, folder))


def measure_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of stay length and of patient mean risk score."""
    return P.measure_summary(_silver(spark, folder), _gold(spark, folder))


def quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Accounting of every delivered encounter row through the layers."""
    delivered = _read(spark, folder, "encounters")
    bronze = _bronze(spark, folder)
    return P.quality_summary(delivered, bronze, L.tagged_bronze(bronze, deduplicate=False))


def quarantine_by_hospital(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and quarantined rows per hospital, with the pass rate."""
    return P.quarantine_by_hospital(_tagged(spark, folder))


def arrival_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Delay from discharge to first delivery, per hospital."""
    return P.arrival_latency(_read(spark, folder, "encounters"))


def layer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column count of every layer table."""
    tables = {
        "bronze_encounters": bronze_encounter_rows(spark, folder),
        "bronze_labs": bronze_lab_rows(spark, folder),
        "quarantine": quarantined_encounters(spark, folder),
        "silver_encounters": _silver(spark, folder),
        "patient_history": patient_history(spark, folder),
        "patient_metrics": _gold(spark, folder),
        "hospital_metrics": hospital_metrics(spark, folder),
        "diagnosis_metrics": diagnosis_metrics(spark, folder),
    }
    return P.layer_summary(tables)


# ------------------------------------------------------------------- checks


def check_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Encounter ids delivered more than once (at most 100)."""
    return C.check_duplicates(_read(spark, folder, "encounters"))


def check_required_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls in required bronze fields."""
    return C.check_required_nulls(_bronze(spark, folder))


def check_types(spark: SparkSession, folder: str) -> DataFrame:
    """Patient ids and admission dates of the JSON feed that are not typed."""
    return MSG.check_types(_read(spark, folder, "encounter_messages"))


def check_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze volume, distinct patients and hospitals, admission range."""
    return C.check_volume(_bronze(spark, folder))


def volume_check_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The volume check with approximate distinct counts for huge tables."""
    return C.approx_volume(_bronze(spark, folder))


def check_date_logic(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze stays discharged before admission."""
    return C.check_date_logic(_bronze(spark, folder))


def check_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Silver size, pass rate against bronze and nulls in key fields."""
    return C.check_completeness(_silver(spark, folder), _bronze(spark, folder))


def check_features(spark: SparkSession, folder: str) -> DataFrame:
    """Validity of stay features computed on every deduplicated bronze row."""
    return C.check_features(add_stay_features(_bronze(spark, folder)))


def check_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined rows per reason and their share of bronze."""
    return C.check_quarantine(quarantined_encounters(spark, folder), _bronze(spark, folder))


def check_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Current and historical patient versions, and wrongly closed rows."""
    return C.check_scd2(patient_history(spark, folder))


def check_readmission_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals and row-level rates over patient metrics."""
    return C.check_readmission_totals(_gold(spark, folder))


def check_hospital_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Ten hospitals with the highest 30-day rate, rounded."""
    return C.check_hospital_metrics(hospital_metrics(spark, folder))


def check_risk_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Patient metric rows banded by mean risk score."""
    return C.check_risk_distribution(_gold(spark, folder))


def check_aggregate_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Internal consistency of patient metrics."""
    return C.check_aggregate_consistency(_gold(spark, folder))


def check_file_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded file statistics of the optimised tables, newest first."""
    return C.check_file_layout(_read(spark, folder, "table_statistics"))


def check_patient_refs(spark: SparkSession, folder: str) -> DataFrame:
    """Patients with clean stays but no current history row."""
    return C.check_patient_refs(_silver(spark, folder), patient_history(spark, folder))


def check_encounter_refs(spark: SparkSession, folder: str) -> DataFrame:
    """Patient metric rows whose patient has no clean stay."""
    return C.check_encounter_refs(_gold(spark, folder), _silver(spark, folder))


def check_partition_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, partitions and rows per partition of silver and gold."""
    return C.check_partition_sizes(_silver(spark, folder), _gold(spark, folder))


def check_query_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate latency percentiles of recent patient lookups."""
    return C.check_query_latency(_read(spark, folder, "query_logs"), STANDARD_RUN_TS)


def check_sensitive_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Columns tagged as personal, health or sensitive data."""
    return C.check_sensitive_tags(_read(spark, folder, "column_metadata"))


def check_access_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Access to gold tables in the last seven days."""
    return C.check_access_audit(_read(spark, folder, "audit_logs"), STANDARD_RUN_TS)


def health_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row summary across bronze, silver and gold."""
    return C.health_summary(_bronze(spark, folder), _silver(spark, folder), _gold(spark, folder))


# ------------------------------------------------------------ patient history


def patient_history(spark: SparkSession, folder: str) -> DataFrame:
    """Hospital history of every patient as type 2 versions."""
    return H.patient_history(_silver(spark, folder))


def patient_history_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Store the history before the merge day, merge that day's observations
    into it and return the merged table."""
    root = new_work_folder(spark, "history-merge")
    silver = _silver(spark, folder)
    write_table(H.patient_history(silver, before=HISTORY_MERGE_DAY), f"{root}/stored")
    J.merge_patient_history(spark, f"{root}/stored", silver, f"{root}/merged", HISTORY_MERGE_DAY)
    return spark.read.parquet(f"{root}/merged")


def patient_history_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Versions the merge day's observations would open."""
    silver = _silver(spark, folder)
    stored = H.patient_history(silver, before=HISTORY_MERGE_DAY)
    return H.history_changes(stored, H.batch_for_day(silver, HISTORY_MERGE_DAY), HISTORY_MERGE_DAY)


def history_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each patient's hospital version in force on the merge day."""
    return H.history_as_of(H.patient_history(_silver(spark, folder)), HISTORY_MERGE_DAY)


def patient_history_multi(spark: SparkSession, folder: str) -> DataFrame:
    """History tracking hospital and provider, with a stable surrogate key."""
    return H.multi_attribute_history(_silver(spark, folder))


# -------------------------------------------------------------------- labs


def abnormal_labs_per_stay(spark: SparkSession, folder: str) -> DataFrame:
    """Per encounter, lab results outside their reference range."""
    return LB.abnormal_labs_per_stay(_bronze_labs(spark, folder))


def abnormal_rate_by_test(spark: SparkSession, folder: str) -> DataFrame:
    """Share of results outside their reference range per test."""
    return LB.abnormal_rate_by_test(_bronze_labs(spark, folder))


def orphan_labs(spark: SparkSession, folder: str) -> DataFrame:
    """Lab results that belong to no known encounter."""
    # Bronze keeps every non-null encounter id delivered, so the delivered
    # ids are the known ones; reading them skips the bronze deduplication.
    return LB.orphan_labs(_bronze_labs(spark, folder), _read(spark, folder, "encounters"))


def lab_trend_per_stay(spark: SparkSession, folder: str) -> DataFrame:
    """First, last and extreme values of each test within each stay."""
    return LB.lab_trend_per_stay(_bronze_labs(spark, folder))


def readmission_by_provider(spark: SparkSession, folder: str) -> DataFrame:
    """30- and 90-day readmissions per attending provider of the earlier stay."""
    return M.provider_readmissions(_scored(spark, folder, keep=("primary_provider",)))


def lab_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of lab values per test."""
    return LB.lab_value_quantiles(_bronze_labs(spark, folder))


# ---------------------------------------------------------- JSON feed, rules


def parse_encounter_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed JSON encounter messages as typed rows."""
    return MSG.parse_messages(_read(spark, folder, "encounter_messages"))


def quarantine_encounter_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the JSON encounter messages that cannot be parsed or typed to a
    quarantine table; return it."""
    path = f"{new_work_folder(spark, 'message-quarantine')}/messages"
    J.quarantine_messages(spark, _read(spark, folder, "encounter_messages"), path, STANDARD_RUN_TS)
    return _read_back(spark, path, [
        "message_id", "received_at", "source_system", "payload", "reject_reason", "quarantine_timestamp"])


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the default rules each deduplicated bronze row fails."""
    rows = _bronze(spark, folder)
    return V.apply_rules(rows).select(
        "encounter_id", "patient_mrn", "received_at", "failed_rules", "failed_rule", "passed"
    )


def split_unknown_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Clean stays marked by whether their patient is registered (a
    referential check of stays against the patient registry).

    Registered and unregistered stays are written as two partitions of one
    table, which is returned."""
    stays = _silver(spark, folder).select("encounter_id", "patient_mrn")
    tagged = RI.tag_known(stays, _read(spark, folder, "patients"), "patient_mrn", "registered")
    path = f"{_work(spark, 'registered').root}/stays"
    write_table(tagged, path, partition_by=["registered"])
    stored = spark.read.schema(tagged.select("encounter_id", "patient_mrn", "registered").schema)
    return stored.parquet(path)


# ------------------------------------------------- jobs that write the layers


def _work(spark: SparkSession, label: str) -> J.LayerPaths:
    return J.LayerPaths(new_work_folder(spark, label))


# Types of the columns the writing jobs use as partition folders.
_PARTITION_TYPES = {
    "admission_date": "date",
    "metric_date": "date",
    "quarantine_timestamp": "timestamp",
    "year": "int",
    "month": "int",
    "day": "int",
}


def _read_back(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a written table in ``columns`` order; partition folder values get
    their column types back."""
    df = spark.read.parquet(path)
    return df.select(
        *[
            F.col(c).cast(_PARTITION_TYPES[c]).alias(c) if c in _PARTITION_TYPES else F.col(c)
            for c in columns
        ]
    )


def ingest_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Run the bronze encounter ingest into a fresh folder; return bronze."""
    paths = _work(spark, "ingest-encounters")
    J.ingest_encounters(spark, read_delivered_encounters(configure(spark), folder), paths.bronze_encounters, STANDARD_RUN_TS)
    return _read_back(spark, paths.bronze_encounters, schemas.BRONZE_ENCOUNTER_COLUMNS)


def ingest_encounters_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze ingest stored in year/month/day folders; return bronze."""
    paths = _work(spark, "ingest-by-day")
    J.ingest_encounters(
        spark,
        read_delivered_encounters(configure(spark), folder),
        paths.bronze_encounters,
        STANDARD_RUN_TS,
        partition_by=("year", "month", "day"),
    )
    return _read_back(spark, paths.bronze_encounters, schemas.BRONZE_ENCOUNTER_COLUMNS)


def ingest_labs(spark: SparkSession, folder: str) -> DataFrame:
    """Run the bronze lab ingest into a fresh folder; return bronze labs."""
    paths = _work(spark, "ingest-labs")
    J.ingest_labs(spark, _read(spark, folder, "labs"), paths.bronze_labs, STANDARD_RUN_TS)
    return _read_back(spark, paths.bronze_labs, schemas.BRONZE_LAB_COLUMNS)


def _silver_layers(spark: SparkSession, folder: str, label: str) -> J.LayerPaths:
    """Ingest and silver build, written into a fresh folder."""
    paths = _work(spark, label)
    J.ingest_encounters(spark, _read(spark, folder, "encounters"), paths.bronze_encounters, STANDARD_RUN_TS)
    J.ingest_labs(spark, _read(spark, folder, "labs"), paths.bronze_labs, STANDARD_RUN_TS)
    J.build_silver(
        spark,
        paths.bronze_encounters,
        paths.bronze_labs,
        paths.silver_encounters,
        paths.quarantine,
        STANDARD_RUN_TS,
    )
    return paths


def build_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Run ingest and the silver build; return the written clean stays."""
    paths = _silver_layers(spark, folder, "build-silver")
    return _read_back(spark, paths.silver_encounters, schemas.SILVER_ENCOUNTER_COLUMNS)


def quarantined_encounters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run ingest and the silver build; return the written quarantine rows."""
    paths = _silver_layers(spark, folder, "quarantine")
    return _read_back(spark, paths.quarantine, schemas.QUARANTINE_COLUMNS)


def build_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Run ingest, silver and gold; return the written patient metrics."""
    paths = _silver_layers(spark, folder, "build-gold")
    J.build_gold(spark, paths.silver_encounters, paths, STANDARD_RUN_TS)
    return _read_back(spark, paths.patient_metrics, schemas.PATIENT_METRIC_COLUMNS)


# Day the standard daily refresh runs for: mid-way through the admissions, so
# later corrections and late arrivals are left out.
REFRESH_DAY = date(2024, 6, 30)
REFRESH_TS = datetime(2024, 6, 30, 23, 59, 59)


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole pipeline on what arrived by the refresh day; return the
    written hospital metrics."""
    paths = _work(spark, "daily-refresh")
    J.daily_refresh(
        spark,
        _read(spark, folder, "encounters"),
        _read(spark, folder, "labs"),
        paths.root,
        REFRESH_DAY,
        REFRESH_TS,
    )
    return _read_back(spark, paths.hospital_metrics, schemas.HOSPITAL_METRIC_COLUMNS)


# Period whose deliveries the incremental refresh applies, and the number of
# buckets it stores the layers in.
INCREMENT_FROM, INCREMENT_TO = datetime(2024, 7, 1), datetime(2024, 8, 1)
LAYER_BUCKETS = 16


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Store layers from everything received before the period, then apply the
    period's deliveries alone; return the stays whose state changed."""
    layers = I.open_layers(spark, new_work_folder(spark, "incremental"), LAYER_BUCKETS)
    encounters, labs = _read(spark, folder, "encounters"), _read(spark, folder, "labs")
    start, end = L.run_timestamp(INCREMENT_FROM), L.run_timestamp(INCREMENT_TO)
    before, within = F.col("received_at") < start, (F.col("received_at") >= start) & (F.col("received_at") < end)
    I.refresh_layers(layers, encounters.where(before), labs.where(before), INCREMENT_FROM)
    return I.refresh_layers(layers, encounters.where(within), labs.where(within), INCREMENT_TO)


def threshold_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Run metrics against the configured alert limits."""
    bronze = _bronze(spark, folder)
    return alerts(
        quality_summary(spark, folder),
        quarantined_encounters(spark, folder),
        bronze,
        _read(spark, folder, "query_logs"),
        STANDARD_RUN_TS,
    )


# ------------------------------------------------------- streams and resume


def _stream_source(spark: SparkSession, folder: str, name: str) -> tuple[str, str | None]:
    """The folder to watch for one table and a file name pattern: the table's own
    folder, or the one that holds its single file."""
    path = table_path(folder, name)
    return (path, None) if is_folder(spark, path) else (folder.rstrip("/"), f"{name}.parquet")


def stream_encounter_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the delivered encounters into a bronze log until caught up;
    return the bronze view (latest version per encounter)."""
    paths = _work(spark, "stream-encounters")
    source, pattern = _stream_source(configure(spark), folder, "encounters")
    query = S.start_encounter_stream(
        spark,
        source,
        f"{paths.root}/bronze_log",
        f"{paths.root}/_checkpoint",
        available_now=True,
        file_glob=pattern,
    )
    query.awaitTermination()
    return S.bronze_encounters_view(spark, f"{paths.root}/bronze_log").select(
        *schemas.ENCOUNTER_COLUMNS, "ingestion_timestamp"
    )


def stream_lab_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the delivered lab results into a bronze log until caught up;
    return the bronze labs view."""
    paths = _work(spark, "stream-labs")
    source, pattern = _stream_source(configure(spark), folder, "labs")
    query = S.start_lab_stream(
        spark,
        source,
        f"{paths.root}/bronze_log",
        f"{paths.root}/_checkpoint",
        available_now=True,
        file_glob=pattern,
    )
    query.awaitTermination()
    return S.bronze_labs_view(spark, f"{paths.root}/bronze_log").select(
        *schemas.LAB_COLUMNS, "ingestion_timestamp"
    )


def stream_encounter_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the JSON feed: parse, quarantine bad messages, keep the latest
    message per encounter; return that latest view."""
    paths = _work(spark, "stream-messages")
    source, pattern = _stream_source(configure(spark), folder, "encounter_messages")
    query = S.start_message_stream(
        spark,
        source,
        f"{paths.root}/bronze_log",
        f"{paths.root}/quarantine",
        f"{paths.root}/_checkpoint",
        available_now=True,
        file_glob=pattern,
    )
    query.awaitTermination()
    return S.latest_messages(spark, f"{paths.root}/bronze_log").select(
        "encounter_id", "patient_mrn", "admission_date", "discharge_date", "diagnosis",
        "hospital", "primary_provider", "message_id", "received_at",
    )


# Files applied per batch by the standard resumable ingest run.
RESUME_FILES_PER_BATCH = 1000


def resume_encounter_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the delivered files, stopping after the first write and resuming; return bronze with the applied file of each row."""
    paths = _work(spark, "resume")
    deliveries = _read(spark, folder, "encounters")
    R.resume_ingest(spark, deliveries, paths.root, RESUME_FILES_PER_BATCH, max_batches=1)
    R.resume_ingest(spark, deliveries, paths.root, RESUME_FILES_PER_BATCH)
    return R.resumed_bronze(spark, paths.root).select(
        *schemas.ENCOUNTER_COLUMNS, "ingestion_timestamp"
    )


# ------------------------------------------------------------ table layout

# Patient looked up by the standard lookup run: the placeholder identifier
# used for unidentified patients.
LOOKUP_PATIENT = "MRN0000000000"


def _built_layers(spark: SparkSession, folder: str, label: str) -> J.LayerPaths:
    paths = _silver_layers(spark, folder, label)
    J.build_gold(spark, paths.silver_encounters, paths, STANDARD_RUN_TS)
    return paths


def _report_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        rows,
        "table_name string, rows_before bigint, rows_after bigint, files_before bigint, "
        "files_after bigint, file_reduction_pct double",
    )


def optimize_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Build the layers, then rewrite silver and gold clustered into larger
    files in new locations; one before/after row per table.

    One task writes each large file, which leaves most cores idle, so silver is
    rewritten while gold is built and rewritten."""
    paths = _silver_layers(spark, folder, "optimize")

    def rewrite(name: str, source: str, cols: list[str]) -> dict:
        result = LY.cluster_table(spark, source, f"{paths.root}/optimized/{name}", cols)
        return LY.layout_report(name, result)

    with ThreadPoolExecutor(max_workers=1) as pool:
        silver = pool.submit(
            inheritable_thread_target(spark)(rewrite),
            "silver_encounters", paths.silver_encounters, ["patient_mrn", "admission_date"])
        J.build_gold(spark, paths.silver_encounters, paths, STANDARD_RUN_TS)
        gold = [
            rewrite("patient_metrics", paths.patient_metrics, ["patient_mrn"]),
            rewrite("hospital_metrics", paths.hospital_metrics, ["hospital"]),
        ]
        return _report_frame(spark, [silver.result(), *gold])


def compact_labs(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest labs, then rewrite bronze labs into files of about 128 MB."""
    paths = _work(spark, "compact-labs")
    J.ingest_labs(spark, _read(spark, folder, "labs"), paths.bronze_labs, STANDARD_RUN_TS)
    result = LY.compact_table(spark, paths.bronze_labs, f"{paths.root}/compacted/labs")
    return spark.createDataFrame(
        [{"table_name": "bronze_labs", **result}],
        "table_name string, rows_before bigint, rows_after bigint, files_before bigint, files_after bigint",
    )


def _rearranged_stays(spark: SparkSession, folder: str, method: str) -> DataFrame:
    paths = _silver_layers(spark, folder, method)
    target = f"{paths.root}/{method}/silver_encounters"
    result = LY.cluster_table(
        spark, paths.silver_encounters, target, ["patient_mrn", "admission_date"], method=method)
    before = LY.files_holding(spark.read.parquet(paths.silver_encounters), "patient_mrn", LOOKUP_PATIENT)
    after = LY.files_holding(spark.read.parquet(target), "patient_mrn", LOOKUP_PATIENT)
    row = {**LY.layout_report("silver_encounters", result), "lookup_files_before": before, "lookup_files_after": after}
    return spark.createDataFrame(
        [row],
        "table_name string, rows_before bigint, rows_after bigint, files_before bigint, "
        "files_after bigint, file_reduction_pct double, lookup_files_before bigint, "
        "lookup_files_after bigint",
    )


def cluster_by_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster silver stays on patient and admission date; report rows and
    files, and how many files hold the looked-up patient before and after."""
    return _rearranged_stays(spark, folder, "range")


def zorder_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite silver stays in z-order of patient and admission date, so that
    filters on either skip files; the report of ``cluster_by_patient``."""
    return _rearranged_stays(spark, folder, "zorder")


def patient_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Write silver stays and patient metrics clustered on the patient, then
    count the stored rows of one patient in each (the lookup the clustering
    serves: Parquet statistics let the scan skip other files)."""
    root = new_work_folder(spark, "lookup")
    silver_path, gold_path = f"{root}/silver_encounters", f"{root}/patient_metrics"
    LY.write_clustered(_silver(spark, folder), silver_path, ["patient_mrn", "admission_date"])
    LY.write_clustered(patient_metrics(spark, folder), gold_path, ["patient_mrn"])
    silver = LY.point_lookup_count(spark.read.parquet(silver_path), "patient_mrn", LOOKUP_PATIENT)
    gold = LY.point_lookup_count(spark.read.parquet(gold_path), "patient_mrn", LOOKUP_PATIENT)
    return silver.select(F.lit("silver_encounters").alias("table_name"), "row_count").unionByName(
        gold.select(F.lit("patient_metrics").alias("table_name"), "row_count")
    )


def table_size_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Build every layer, then report rows, data files and stored bytes of
    each written table."""
    paths = _built_layers(spark, folder, "sizes")
    tables = {
        "bronze_encounters": paths.bronze_encounters,
        "bronze_labs": paths.bronze_labs,
        "quarantine": paths.quarantine,
        "silver_encounters": paths.silver_encounters,
        "patient_metrics": paths.patient_metrics,
        "hospital_metrics": paths.hospital_metrics,
        "diagnosis_metrics": paths.diagnosis_metrics,
    }
    frames = [
        LY.file_statistics(spark.read.parquet(p)).select(
            F.lit(name).alias("table_name"),
            F.col("rows").alias("row_count"),
            F.col("files").alias("file_count"),
            F.col("bytes").alias("size_bytes"),
        )
        for name, p in tables.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
