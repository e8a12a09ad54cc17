"""Episodes of care against plain Python and reference SQL."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest

from caretrail.operators.episodes import care_episodes, excess_readmissions, time_to_readmission
from caretrail.plans import layers as L
from caretrail.plans import runs
from caretrail.plans import runs_sql as Q
from tests import builders as B
from tests.compare import assert_same
from tests.conftest import data_root, scale_folder


@pytest.mark.parametrize("folder", [scale_folder("sf0.01"), f"{data_root()}/odd"])
@pytest.mark.parametrize("run, sql", [
    (runs.care_episodes, Q.CARE_EPISODES_SQL),
    (runs.excess_readmissions, Q.EXCESS_READMISSIONS_SQL),
    (runs.time_to_readmission, Q.TIME_TO_READMISSION_SQL),
])
def test_reports_match_sql(spark, folder, run, sql):
    assert_same(run(spark, folder), folder, sql)


def scored(spark, rows):
    silver = L.silver_from_raw(B.encounters(spark, rows), None, B.RECEIVED)
    return L.scored_from_silver(silver)


def test_one_patient_with_most_stays(spark):
    """Half of all stays belong to one patient, many on the same day."""
    rng = random.Random(4)
    rows = []
    for i in range(1200):
        start = date(2023, 1, 1) + timedelta(days=rng.randrange(0, 700, 3))
        rows.append((f"E{i}", "P0" if i % 2 else f"P{rng.randrange(90)}", str(start),
                     str(start + timedelta(days=rng.choice([0, 0, 1, 2]))), "Flu", f"H{rng.randrange(4)}"))
    expected = {}
    for _, mrn, start, end, _, hospital in sorted(rows, key=lambda r: (r[1], r[2], r[3], r[0])):
        found = expected.setdefault(mrn, [])
        if found and start <= found[-1][1]:
            found[-1] = (found[-1][0], max(end, found[-1][1]), found[-1][2] + 1, found[-1][3] | {hospital})
        else:
            found.append((start, end, 1, {hospital}))
    got = {}
    for r in care_episodes(scored(spark, rows)).orderBy("patient_mrn", "episode_start").collect():
        got.setdefault(r.patient_mrn, []).append((str(r.episode_start), str(r.episode_end), r.stays, r.hospitals))
    assert got == {mrn: [(a, b, n, len(h)) for a, b, n, h in es] for mrn, es in expected.items()}


def test_transfers_are_no_readmissions(spark):
    episodes = care_episodes(scored(spark, [
        ("E1", "P1", "2024-01-01", "2024-01-05", "Flu", "North"),
        ("E2", "P1", "2024-01-05", "2024-01-20", "Sepsis", "South"),
        ("E3", "P2", "2024-01-01", "2024-01-02", "Flu", "North"),
        ("E4", "P2", "2024-01-30", "2024-02-02", "Flu", None),
    ]))
    rows = {r.discharge_hospital: r for r in excess_readmissions(episodes).collect()}
    assert (rows["South"].readmissions_30d, rows["South"].excess_ratio) == (0, None)
    assert (rows["North"].readmissions_30d, rows["North"].expected_30d) == (1, 0.5)
    # The first patient cannot be followed for 30 days: data ends on 30 January.
    last = {r.max_risk_score: r for r in time_to_readmission(episodes).orderBy("day").collect()}
    assert last[0].day == 28 and last[0].readmission_probability == 1.0
    assert last[45].day == 10 and last[45].readmission_probability == 0.0


def test_no_stays(spark):
    episodes = care_episodes(scored(spark, []))
    assert episodes.collect() == excess_readmissions(episodes).collect() == time_to_readmission(episodes).collect() == []
