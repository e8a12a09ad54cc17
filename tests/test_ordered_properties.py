"""Properties of the skew-safe ordered operators against brute force."""

from __future__ import annotations

from datetime import date, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from caretrail.operators.ordered import with_following, with_global_rank

# Few patients, so groups are large and dates repeat; one patient
# takes most rows, like a placeholder identifier would.
ROWS = st.lists(
    st.tuples(
        st.sampled_from(["P0", "P0", "P0", "P1", "P2", None]),
        st.integers(min_value=0, max_value=60),
        st.integers(min_value=0, max_value=5),
    ),
    min_size=0,
    max_size=60,
)


def _frame(spark, rows):
    base = date(2024, 1, 1)
    data = [
        (f"E{i:03d}", p, base + timedelta(days=a), base + timedelta(days=a + s))
        for i, (p, a, s) in enumerate(rows)
    ]
    return spark.createDataFrame(
        data, "encounter_id string, patient_mrn string, admission_date date, discharge_date date"
    )


def _brute_next(rows):
    base = date(2024, 1, 1)
    stays = [
        (p, base + timedelta(days=a), base + timedelta(days=a + s), f"E{i:03d}")
        for i, (p, a, s) in enumerate(rows)
    ]
    out = {}
    for p, adm, dis, eid in stays:
        if p is None:
            out[eid] = None
            continue
        later = sorted(
            (x for x in stays if x[0] == p and (x[1], x[2], x[3]) > (adm, dis, eid)),
            key=lambda x: (x[1], x[2], x[3]),
        )
        out[eid] = later[0][3] if later else None
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_following_matches_brute_force(spark, rows):
    df = _frame(spark, rows)
    out = with_following(
        df, "patient_mrn", ["admission_date", "discharge_date", "encounter_id"], ["encounter_id"],
    )
    got = {r.encounter_id: r.next_encounter_id for r in out.collect()}
    assert got == _brute_next(rows)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, ranges=st.integers(min_value=1, max_value=7))
def test_global_rank_is_dense_and_ordered(spark, rows, ranges):
    df = _frame(spark, rows).fillna({"patient_mrn": "~"})
    out = with_global_rank(df, ["patient_mrn", "admission_date", "encounter_id"], "pos", num_ranges=ranges)
    got = sorted((r.pos, r.patient_mrn, r.admission_date, r.encounter_id) for r in out.collect())
    assert [g[0] for g in got] == list(range(1, len(rows) + 1))
    keys = [g[1:] for g in got]
    assert keys == sorted(keys)
