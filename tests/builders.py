"""Small hand-built inputs for boundary tests."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from caretrail import schemas

RECEIVED = datetime(2024, 1, 1, 8, 0, 0)


def d(text: str | None) -> date | None:
    return date.fromisoformat(text) if text else None


def encounters(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (encounter_id, patient, admission, discharge, diagnosis[,
    hospital[, provider[, received_at]]]) as raw encounters."""
    full = []
    for r in rows:
        eid, mrn, adm, dis, diag = r[:5]
        hospital = r[5] if len(r) > 5 else "H1"
        provider = r[6] if len(r) > 6 else "Dr. A"
        received = r[7] if len(r) > 7 else RECEIVED
        full.append((eid, mrn, d(adm), d(dis), diag, hospital, provider, "enc_test.csv", received))
    return spark.createDataFrame(full, schemas.ENCOUNTER_RAW)


def labs(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (lab_id, encounter_id, test, value, range[, received_at])."""
    full = []
    for r in rows:
        lid, eid, test, value, rng = r[:5]
        received = r[5] if len(r) > 5 else RECEIVED
        full.append((lid, eid, test, value, rng, date(2024, 1, 1), received))
    return spark.createDataFrame(full, schemas.LAB_RAW)
