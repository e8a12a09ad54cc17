"""Streaming readmission alerts on made-up arrivals against plain Python."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest

from caretrail import schemas
from caretrail.streaming.alerts import catch_up, first_deliveries, readmission_alerts
from tests import builders as B


def arrivals():
    """Made-up records in order of arrival: corrections, repeats, ties, nulls."""
    rng, rows, now = random.Random(6), [], datetime(2024, 1, 1)
    for _ in range(150):
        now += timedelta(hours=rng.choice([0, 5, 30]))
        admission = date(2024, 1, 1) + timedelta(days=rng.randrange(90))
        discharge = rng.choice([None, admission + timedelta(days=rng.randrange(-1, 6))])
        rows.append((rng.choice([None, *(f"E{rng.randrange(70)}" for _ in range(9))]), rng.choice([None, "P1", "P1", "P2", "P3"]),
                     str(admission), discharge and str(discharge), rng.choice(["Flu", "Stroke"]), "H", None, now))
    return rows + rows[-1:]


def expected(rows):
    day = lambda text: text and date.fromisoformat(text)
    descending = lambda r: tuple((v is None, [-ord(c) for c in v or ""]) for v in r[1:6])
    first = {}
    for r in sorted(rows, key=lambda r: (r[7], descending(r))):
        first.setdefault(r[0], r)
    out = set()
    for e in first.values():
        before = [
            day(r[3]) for r in rows
            if e[0] and r[0] and e[1] and r[1] == e[1] and r[7] < e[7] and r[3] and r[2] <= r[3]
            and 0 <= (day(e[2]) - day(r[3])).days <= 30]
        if before:
            out.add((e[0], e[1], day(e[2]), e[7], max(before), (day(e[2]) - max(before)).days))
    return out


@pytest.mark.parametrize("parts", [1, 4])
def test_alerts_do_not_depend_on_batches_or_restarts(spark, scratch_dir, parts):
    rows = arrivals()
    times = sorted({r[7] for r in rows})
    cuts = [times[len(times) * k // parts] for k in range(parts)] + [datetime(2100, 1, 1)]
    for low, high in zip(cuts, cuts[1:]):
        batch = B.encounters(spark, [r for r in rows if low <= r[7] < high])
        batch.repartition(2).write.mode("append").parquet(f"{scratch_dir}/arrived")
        alerts = catch_up(spark, f"{scratch_dir}/arrived", f"{scratch_dir}/stream")
    got = [(r.encounter_id, r.patient_mrn, r.admission_date, r.received_at, r.previous_discharge_date,
            r.days_since_discharge) for r in alerts.collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows)


def test_old_discharges_can_be_dropped(spark, scratch_dir):
    stay = lambda eid, start, end, received: (eid, "P1", start, end, "Flu", "H", None, received)
    for rows in ([stay("E1", "2024-01-01", "2024-01-05", datetime(2024, 1, 6))],
                 [stay("E2", "2024-03-01", "2024-03-02", datetime(2024, 3, 3))],
                 # Reported two months late.
                 [stay("E3", "2024-01-10", "2024-01-11", datetime(2024, 3, 10)),
                  stay("E4", "2024-03-09", None, datetime(2024, 3, 10))]):
        B.encounters(spark, rows).write.mode("append").parquet(f"{scratch_dir}/arrived")
        alerts = catch_up(spark, f"{scratch_dir}/arrived", f"{scratch_dir}/stream", keep_days=40)
    assert [r.encounter_id for r in alerts.collect()] == ["E4"]
    assert alerts.columns[0] == schemas.ENCOUNTER_COLUMNS[0]


def test_no_python_step_for_each_encounter(spark):
    """A call for each encounter and patient takes minutes for some thousand of them."""
    rows = B.encounters(spark, arrivals())
    plan = readmission_alerts(first_deliveries(rows).where("is_new"), rows)._jdf.queryExecution().toString()
    assert "Aggregate" in plan and "Pandas" not in plan and "Python" not in plan
