"""Combined feeds, standard names, the research extract and the follow-up list.
Patients and stays are made up for the tests."""

from __future__ import annotations

import hashlib
import hmac
import json
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from caretrail import schemas
from caretrail.operators.names import fold_name
from caretrail.operators.research import deidentified_stays
from caretrail.plans import jobs as J
from caretrail.plans import layers as L
from caretrail.plans import runs
from caretrail.plans import runs_sql as Q
from caretrail.sources import messages as MSG
from tests import builders as B
from tests.compare import assert_same
from tests.conftest import data_root, scale_folder


@pytest.mark.parametrize("folder", [scale_folder("sf0.01"), f"{data_root()}/odd"])
@pytest.mark.parametrize("run, sql", [
    (runs.combine_admission_feeds, Q.COMBINE_ADMISSION_FEEDS_SQL),
    (runs.follow_up_worklist, Q.FOLLOW_UP_WORKLIST_SQL),
])
def test_reports_match_sql(spark, folder, run, sql):
    assert_same(run(spark, folder), folder, sql)


def messages(spark, rows):
    """Rows of (message_id, received_at, encounter_id, patient, admission, discharge)."""
    payload = lambda r: json.dumps({"encounter_id": r[2], "patient_mrn": r[3], "admission_date": r[4],
                                    "discharge_date": r[5], "diagnosis": "Flu", "hospital": "H"})
    return spark.createDataFrame([(r[0], r[1], "s", payload(r)) for r in rows], schemas.ENCOUNTER_MESSAGES)


def test_every_encounter_is_returned_or_quarantined(spark, scratch_dir):
    early, late = datetime(2024, 1, 1), datetime(2024, 2, 1)
    files = B.encounters(spark, [
        ("E1", "P1", "2024-01-01", "2024-01-03", "Flu", "H", None, early),
        ("E2", "P1", "2024-01-20", "2024-01-22", "Flu", "H", None, late),
        ("E3", "P9", "2024-01-20", "2024-01-22", "Flu", "H", None, late),
        (None, "P1", "2024-01-20", "2024-01-22", "Flu", "H", None, late)])
    feed = messages(spark, [
        (1, late, "E1", "P1", "2024-01-05", "2024-01-06"), (2, late, "E2", "P1", "2020-01-01", "2020-01-02"),
        (3, late, "E4", "P1", "2024-01-10", "2024-01-01"), (4, late, "E5", "P1", "2024-01-08", "2024-01-09"),
        (5, late, "E5", "P1", "2024-01-10", "2024-01-11"), (6, late, None, "P1", "2024-01-10", "2024-01-11")])
    patients = spark.createDataFrame([("P1", None, None, early)], schemas.PATIENTS)
    stays = J.combine_admission_feeds(files, feed, patients, scratch_dir, late)
    got = {r.encounter_id: (r.feed, str(r.admission_date), r.next_encounter_id, r.next_feed, r.readmitted_30d) for r in stays.collect()}
    assert got == {
        "E1": ("messages", "2024-01-05", "E5", "messages", 1),
        "E5": ("messages", "2024-01-10", "E2", "files", 1), "E2": ("files", "2024-01-20", None, None, 0)}
    rejected = Counter((r.encounter_id, r.quarantine_reason) for r in spark.read.parquet(f"{scratch_dir}/quarantine/stays").collect())
    assert rejected == {("E3", "unknown_patient"): 1, ("E4", "invalid_date_logic"): 1, (None, "missing_required_fields"): 2}


def test_text_after_a_message_is_refused(spark):
    good = '{"encounter_id":"E1"}'
    payloads = [good, good + " ", good + "x", good + ',"end of message"] junk', good + "," + good, good + "]", good + ',"']
    rows = [(k, datetime(2024, 1, 1), "s", p) for k, p in enumerate(payloads)]
    parsed = MSG.parse_messages(spark.createDataFrame(rows, schemas.ENCOUNTER_MESSAGES)).collect()
    assert {r.message_id for r in parsed} == {0, 1}


def test_names_fold_accents_case_and_spaces():
    assert fold_name(" 　Hôpital  \tSt.  ÉLOI\x85") == "hopital st. eloi"
    assert fold_name("a\x1fb") == "a\x1fb" and fold_name("Ctr") != fold_name("Center")


def test_standard_names(spark, scratch_dir):
    hospitals = ["North", "north", "NORTH ", "NORTH ", "Süd", "Sud", None, "Sud", "sud", "sud"]
    bronze = L.bronze_encounters(B.encounters(spark, [
        (f"E{k}", "P1", "2024-01-01", "2024-01-02", "Flu", h) for k, h in enumerate(hospitals)]), B.RECEIVED)
    silver = L.clean_stays(L.tagged_bronze(bronze), None, B.RECEIVED)
    names = {r.raw_value: (r.standard_value, r.row_count) for r in J.standardise_names(bronze, silver, scratch_dir).where(
        "field_name = 'hospital'").collect()}
    assert names == {"North": ("NORTH ", 1), "north": ("NORTH ", 1), "NORTH ": ("NORTH ", 2), "Süd": ("Sud", 1),
                     "Sud": ("Sud", 2), "sud": ("Sud", 2)}
    stored = spark.read.parquet(f"{scratch_dir}/silver/encounters")
    assert Counter(r.hospital for r in stored.collect()) == {"NORTH ": 4, "Sud": 5, None: 1}
    assert stored.columns == silver.columns


def test_extract_keeps_courses_and_no_identifiers(spark):
    rng = random.Random(3)
    rows, births = [], {"P0": date(1920, 5, 1), "P1": date(2000, 2, 29), "P2": date(2030, 1, 1), "P3": None}
    for i in range(400):
        start = date(2023, 1, 1) + timedelta(days=rng.randrange(500))
        rows.append((f"E{i:03d}", f"P{0 if i % 3 == 0 else rng.randrange(15)}", str(start), str(start + timedelta(days=rng.randrange(4))),
                     rng.choice(["Flu", "Flu", "Sepsis", f"rare {rng.randrange(5)}"]), "Secret Hospital"))
    scored = L.scored_from_silver(L.silver_from_raw(B.encounters(spark, rows), None, B.RECEIVED))
    patients = spark.createDataFrame([(p, b, "F", B.RECEIVED) for p, b in births.items()], schemas.PATIENTS)
    got = deidentified_stays(scored, patients, "a made-up secret").collect()

    holders, courses = defaultdict(set), defaultdict(list)
    for r in rows:
        holders[r[4]].add(r[1])
        courses[r[1]].append(r)
    want = set()
    for mrn, stays in courses.items():
        stays.sort(key=lambda r: (r[2], r[3], r[0]))
        key = hmac.new(b"a made-up secret", mrn.encode(), hashlib.sha256).hexdigest()
        for n, r in enumerate(stays, 1):
            day, born = date.fromisoformat(r[2]), births.get(mrn)
            age = born and day.year - born.year - ((day.month, day.day) < (born.month, born.day))
            want.add((key, n, (day - date.fromisoformat(stays[0][2])).days,
                      min(age, 90) if age is not None and age >= 0 else None, r[4] if len(holders[r[4]]) >= 10 else "Other"))
    assert {tuple(r)[:5] for r in got} == want and len(got) == 400
    assert not any(word in repr(got) for word in ("P1'", "E00", "Hospital", "date"))
