"""Hand-written boundary cases for validation, features, readmission, risk,
upsert and patient history."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from caretrail.operators import history as H
from caretrail.operators.bronze import upsert
from caretrail.operators.readmission import score_stays
from caretrail.plans import layers as L
from caretrail import schemas
from tests.builders import encounters, labs

RUN_TS = datetime(2024, 2, 1, 0, 0, 0)

# (id, patient, admission, discharge, diagnosis)
STAYS = [
    ("E01", "P1", "2023-01-01", "2023-01-04", "Pneumonia"),
    ("E02", "P1", "2023-02-03", "2023-02-07", "Sepsis"),
    ("E03", "P1", "2023-03-10", "2023-03-17", "Cellulitis"),
    ("E04", "P1", "2023-06-15", "2023-06-23", "Stroke"),
    ("E05", "P1", "2023-09-22", "2023-09-22", "sepsis"),
    ("E06", "P2", "2023-04-01", "2023-04-11", "Dehydration"),
    ("E07", "P2", "2023-04-01", "2023-04-03", "Pneumonia"),
    ("E08", "P2", "2023-04-20", None, "Stroke"),
    ("E09", "P3", "2023-05-10", "2023-05-08", "Sepsis"),
    ("E10", None, "2023-05-10", "2023-05-08", "Sepsis"),
    ("E11", "P3", "2023-06-01", "2023-06-02", None),
]

# id -> (stay, category, weekend, gap, 30d, 90d, score)
EXPECTED = {
    "E01": (3, "short", True, 30, 1, 1, 0),
    "E02": (4, "medium", False, 31, 0, 1, 25),
    "E03": (7, "medium", False, 90, 0, 1, 0),
    "E04": (8, "long", False, 91, 0, 0, 45),
    "E05": (0, "short", False, None, 0, 0, 0),
    "E06": (10, "long", True, None, 0, 0, 20),
    "E07": (2, "short", True, -2, 1, 1, 0),
}


def _silver(spark, rows=STAYS, lab_rows=None):
    raw = encounters(spark, rows)
    lab_df = labs(spark, lab_rows) if lab_rows is not None else None
    bronze = L.bronze_encounters(raw, RUN_TS)
    bronze_labs = L.bronze_labs(lab_df, RUN_TS) if lab_df is not None else None
    return L.clean_stays(L.tagged_bronze(bronze), bronze_labs, RUN_TS), bronze


def test_validation_outcomes(spark):
    bronze = L.bronze_encounters(encounters(spark, STAYS), RUN_TS)
    reasons = {r.encounter_id: r.quarantine_reason for r in L.tagged_bronze(bronze).collect()}
    assert reasons["E08"] == "invalid_date_logic"  # open stay
    assert reasons["E09"] == "invalid_date_logic"
    assert reasons["E10"] == "missing_required_fields"  # fails both, first reason wins
    assert reasons["E11"] == "missing_required_fields"
    assert all(reasons[e] is None for e in EXPECTED)


def test_features_readmission_and_risk(spark):
    silver, _ = _silver(spark)
    scored = {r.encounter_id: r for r in L.scored_from_silver(silver).collect()}
    assert set(scored) == set(EXPECTED)
    for eid, (los, cat, weekend, gap, r30, r90, score) in EXPECTED.items():
        row = scored[eid]
        assert row.length_of_stay == los, eid
        assert row.days_to_next_admission == gap, eid
        assert (row.readmitted_30d, row.readmitted_90d) == (r30, r90), eid
        assert row.base_risk_score == score, eid
    feats = {r.encounter_id: r for r in silver.collect()}
    for eid, (los, cat, weekend, *_rest) in EXPECTED.items():
        assert feats[eid].los_category == cat, eid
        assert feats[eid].is_weekend_admission is weekend, eid


def test_lab_counts_zero_without_labs(spark):
    silver, _ = _silver(
        spark,
        lab_rows=[
            ("L1", "E01", "INR", 1.0, "0.8-1.2"),
            ("L2", "E01", "INR", 1.5, "0.8-1.2"),
            ("L3", "E99", "INR", 1.0, "0.8-1.2"),
        ],
    )
    counts = {r.encounter_id: r.lab_count for r in silver.collect()}
    assert counts["E01"] == 2
    assert counts["E02"] == 0


def test_latest_version_wins_and_null_ids_kept_once(spark):
    early = datetime(2024, 1, 1)
    late = datetime(2024, 1, 5)
    rows = [
        ("E1", "P1", "2023-01-01", "2023-01-03", "Sepsis", "H1", "Dr. A", early),
        ("E1", "P1", "2023-01-01", "2023-01-02", "Sepsis", "H1", "Dr. B", late),
        (None, "P2", "2023-01-01", "2023-01-02", "Sepsis", "H1", "Dr. A", early),
        (None, "P2", "2023-01-01", "2023-01-02", "Sepsis", "H1", "Dr. A", early),
        (None, "P3", "2023-01-01", "2023-01-02", "Sepsis", "H1", "Dr. A", early),
    ]
    bronze = L.bronze_encounters(encounters(spark, rows), RUN_TS).collect()
    assert len(bronze) == 3
    e1 = [r for r in bronze if r.encounter_id == "E1"][0]
    assert e1.primary_provider == "Dr. B"


def test_missing_required_column_fails_before_writing(spark):
    import pytest

    from caretrail.operators.bronze import MissingColumnsError

    raw = encounters(spark, STAYS[:1]).drop("hospital")
    with pytest.raises(MissingColumnsError):
        L.bronze_encounters(raw, RUN_TS)
    # The provider is optional.
    ok = encounters(spark, STAYS[:1]).drop("primary_provider")
    assert L.bronze_encounters(ok, RUN_TS).count() == 1


def test_upsert_source_null_overwrites_and_repeat_changes_nothing(spark):
    t0, t1 = datetime(2024, 1, 1), datetime(2024, 1, 2)
    cols = ["k", "v", "received_at"]
    target = spark.createDataFrame([("A", 1, t0), ("B", 1, t0)], "k string, v int, received_at timestamp")
    source = spark.createDataFrame([("B", None, t1), ("C", 2, t1)], "k string, v int, received_at timestamp")
    once = upsert(target, source, "k", cols)
    assert sorted(tuple(r) for r in once.collect()) == [("A", 1, t0), ("B", None, t1), ("C", 2, t1)]
    twice = upsert(once, source, "k", cols)
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())


def _obs(spark, rows):
    return spark.createDataFrame(
        [(p, h, date.fromisoformat(day)) for p, h, day in rows],
        "patient_mrn string, hospital string, day date",
    )


def test_history_versions_and_merge(spark):
    first = [("P1", "H1", "2024-01-01"), ("P2", "H1", "2024-01-01"), ("P3", None, "2024-01-01"), ("P4", "H1", "2024-01-01")]
    second = [("P1", "H2", "2024-02-01"), ("P2", "H1", "2024-02-01"), ("P3", "H1", "2024-02-01"), ("P5", "H2", "2024-02-01")]
    expected = {
        ("P1", "H1", date(2024, 1, 1), date(2024, 2, 1), False),
        ("P1", "H2", date(2024, 2, 1), None, True),
        ("P2", "H1", date(2024, 1, 1), None, True),
        ("P3", None, date(2024, 1, 1), date(2024, 2, 1), False),
        ("P3", "H1", date(2024, 2, 1), None, True),
        ("P4", "H1", date(2024, 1, 1), None, True),
        ("P5", "H2", date(2024, 2, 1), None, True),
    }
    rebuilt = H.versions_from_observations(_obs(spark, first + second))
    got = {(r.patient_mrn, r.hospital, r.effective_date, r.end_date, r.is_current) for r in rebuilt.collect()}
    assert got == expected

    stored = (
        H.versions_from_observations(_obs(spark, first))
        .withColumn("ingestion_date", F.col("effective_date"))
        .select(*schemas.HISTORY_COLUMNS)
    )
    batch = _obs(spark, second)
    merged = H.merge_history(stored, batch, date(2024, 2, 1))
    got = {(r.patient_mrn, r.hospital, r.effective_date, r.end_date, r.is_current) for r in merged.collect()}
    assert got == expected
    again = H.merge_history(merged, batch, date(2024, 2, 1))
    assert {tuple(r) for r in again.collect()} == {tuple(r) for r in merged.collect()}
    changes = {(r.patient_mrn, r.change_type) for r in H.history_changes(stored, batch, date(2024, 2, 1)).collect()}
    assert changes == {("P1", "changed"), ("P3", "changed"), ("P5", "new")}


def test_history_merge_same_day_replaces_instead_of_duplicating(spark):
    first = [("P1", "H1", "2024-01-01")]
    stored = (
        H.versions_from_observations(_obs(spark, first + [("P1", "H2", "2024-02-01")]))
        .withColumn("ingestion_date", F.col("effective_date"))
        .select(*schemas.HISTORY_COLUMNS)
    )
    # A corrected batch for the same day names another hospital.
    merged = H.merge_history(stored, _obs(spark, [("P1", "H3", "2024-02-01")]), date(2024, 2, 1))
    got = sorted((r.hospital, r.effective_date, r.end_date, r.is_current) for r in merged.collect())
    assert got == [
        ("H1", date(2024, 1, 1), date(2024, 2, 1), False),
        ("H3", date(2024, 2, 1), None, True),
    ]


def test_min_gap_leaves_out_overlapping_stays(spark):
    silver, _ = _silver(spark)
    scored = {r.encounter_id: r for r in score_stays(silver, min_gap_days=0).collect()}
    assert (scored["E07"].readmitted_30d, scored["E07"].readmitted_90d) == (0, 0)  # gap -2
    assert scored["E01"].readmitted_30d == 1  # gap 30
