"""Layer transformations as lazy DataFrames: raw -> bronze -> silver -> gold.

The jobs in this package write these frames; reports and checks compose
them directly, letting Catalyst plan the whole chain at once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail import schemas
from caretrail.functions.time import run_timestamp
from caretrail.operators.bronze import add_audit_columns, require_columns, upsert, upsert_parts
from caretrail.operators.dedup import latest_versions
from caretrail.operators.features import add_stay_features, with_lab_count
from caretrail.operators.readmission import score_stays
from caretrail.operators.validation import tag_quarantine_reason


def raw_encounters(raw: DataFrame) -> DataFrame:
    """Delivered encounters with the raw columns and types alone; the provider
    is null where a delivery has none."""
    require_columns(raw, schemas.ENCOUNTER_REQUIRED_ON_INGEST)
    cols = []
    for f in schemas.ENCOUNTER_RAW.fields:
        if f.name in raw.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:  # only the optional provider can be absent after the check
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def bronze_encounters(
    raw: DataFrame, run_ts: datetime, target: DataFrame | None = None
) -> DataFrame:
    """Bronze encounters: the delivery checked for required columns, audit
    columns added, upserted on encounter_id into ``target`` (or empty)."""
    src = add_audit_columns(raw_encounters(raw), run_ts)
    return upsert(target, src, "encounter_id", schemas.ENCOUNTER_COLUMNS)


def bronze_encounter_parts(
    raw: DataFrame, run_ts: datetime, target: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Bronze encounters split into (rows with an id, rows without one); the
    first part stays hash partitioned on encounter_id."""
    src = add_audit_columns(raw_encounters(raw), run_ts)
    return upsert_parts(target, src, "encounter_id", schemas.ENCOUNTER_COLUMNS)


def bronze_labs(raw: DataFrame, run_ts: datetime, target: DataFrame | None = None) -> DataFrame:
    """Bronze labs: audit columns added, upserted on lab_id (no column check)."""
    src = add_audit_columns(raw.select(*schemas.LAB_COLUMNS), run_ts)
    return upsert(target, src, "lab_id", schemas.LAB_COLUMNS)


def deduplicated_bronze(bronze: DataFrame) -> DataFrame:
    """Latest version per encounter id, as the silver build sees bronze."""
    return latest_versions(bronze, "encounter_id", schemas.ENCOUNTER_COLUMNS)


def tagged_bronze(bronze: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Deduplicated bronze rows with ``quarantine_reason`` (null when clean).

    ``deduplicate=False`` skips the latest-version pass for a frame that is
    already one row per encounter (the direct output of the bronze upsert),
    saving a shuffle of the whole table."""
    rows = deduplicated_bronze(bronze) if deduplicate else bronze
    return tag_quarantine_reason(rows)


def clean_stays(tagged: DataFrame, bronze_labs_df: DataFrame | None, run_ts: datetime) -> DataFrame:
    """Silver encounters from tagged rows: passing rows, flagged 'clean',
    with stay features, lab count and the processing time."""
    clean = (
        tagged.filter(F.col("quarantine_reason").isNull())
        .drop("quarantine_reason")
        .withColumn("data_quality_flag", F.lit("clean"))
    )
    enriched = with_lab_count(add_stay_features(clean), bronze_labs_df)
    out = enriched.withColumn("silver_processing_timestamp", run_timestamp(run_ts))
    cols = [c for c in schemas.SILVER_ENCOUNTER_COLUMNS if c in out.columns]
    return out.select(*cols)


def quarantined_rows(tagged: DataFrame, run_ts: datetime) -> DataFrame:
    """Rejected rows with their first failing reason and the run time."""
    return (
        tagged.filter(F.col("quarantine_reason").isNotNull())
        .withColumn("quarantine_timestamp", run_timestamp(run_ts))
        .select(*schemas.QUARANTINE_COLUMNS)
    )


def silver_from_raw(
    raw_encounters: DataFrame, raw_labs: DataFrame | None, run_ts: datetime
) -> DataFrame:
    """Clean stays straight from deliveries (bronze and silver in one plan).

    Clean stays always carry an id, so only the keyed part of bronze is
    used; it is already one version per encounter and stays partitioned on
    the id for the lab join."""
    keyed, _ = bronze_encounter_parts(raw_encounters, run_ts)
    labs = bronze_labs(raw_labs, run_ts) if raw_labs is not None else None
    return clean_stays(tagged_bronze(keyed, deduplicate=False), labs, run_ts)


def scored_from_silver(
    silver: DataFrame, extra_next: tuple[str, ...] = (), keep: tuple[str, ...] = ()
) -> DataFrame:
    return score_stays(silver, extra_next=extra_next, keep=keep)
