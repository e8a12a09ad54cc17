"""Metrics and reports on small hand-built stays."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from caretrail.functions.numeric import pct_half_up, ratio_half_up, round_double_half_up
from caretrail.operators import checks as C
from caretrail.operators import metrics as M
from caretrail.plans import layers as L
from tests.builders import encounters, labs

RUN_TS = datetime(2024, 2, 1)


@pytest.mark.parametrize(
    "num, den, scale, expected",
    [
        (2469, 20000, 2, 12.35),  # exactly 12.345: half goes up
        (1, 3, 2, 33.33),
        (2, 3, 2, 66.67),
        (1, 8, 1, 12.5),
        (1, 16, 1, 6.3),  # exactly 6.25
        (0, 5, 2, 0.0),
        (5, 0, 2, None),
        (None, 5, 2, None),
    ],
)
def test_percentages_round_half_up_from_the_exact_quotient(spark, num, den, scale, expected):
    df = spark.createDataFrame([(num, den)], "n long, d long")
    assert df.select(pct_half_up("n", "d", scale)).first()[0] == expected


def test_ratio_and_double_rounding(spark):
    df = spark.createDataFrame([(7, 2, 1.005, 2.675)], "n long, d long, x double, y double")
    row = df.select(
        ratio_half_up("n", "d", 0), round_double_half_up("x"), round_double_half_up("y")
    ).first()
    assert tuple(row) == (4.0, 1.01, 2.68)


STAYS = [
    # id, patient, admission, discharge, diagnosis, hospital
    ("A1", "P1", "2023-01-01", "2023-01-03", "Sepsis", "North"),
    ("A2", "P1", "2023-01-20", "2023-01-30", "sepsis", None),
    ("A3", "P1", "2023-03-01", "2023-03-02", "Stroke", "north"),
    ("A4", "P2", "2023-01-05", "2023-01-06", "Sepsis", "North"),
    ("A5", "P2", "2023-01-05", "2023-01-05", "Sepsis ", None),
]


def _scored(spark):
    bronze = L.bronze_encounters(encounters(spark, STAYS), RUN_TS)
    silver = L.clean_stays(L.tagged_bronze(bronze), None, RUN_TS)
    return silver, L.scored_from_silver(silver)


def test_hospital_groups_are_exact_text_and_null_is_a_group(spark):
    _, scored = _scored(spark)
    rows = {r.hospital: r for r in M.hospital_metrics(scored, RUN_TS).collect()}
    assert set(rows) == {"North", "north", None}
    # A1 -> A2 (gap 17) and A2 -> A3 (gap 30) are readmissions; A5 -> A4 (gap 0) too.
    assert rows["North"].total_encounters == 2 and rows["North"].readmissions_30d == 1
    assert rows[None].total_encounters == 2 and rows[None].readmissions_30d == 2
    assert rows["North"].readmission_rate_30d == 50.0
    assert sum(r.total_encounters for r in rows.values()) == 5
    assert rows["North"].metric_date == date(2024, 2, 1)


def test_diagnosis_text_is_compared_exactly(spark):
    silver, scored = _scored(spark)
    diags = {r.diagnosis for r in M.diagnosis_readmissions(scored).collect()}
    assert diags == {"Sepsis", "sepsis", "Sepsis ", "Stroke"}
    high = {r.encounter_id: r.base_risk_score for r in scored.collect()}
    assert high["A1"] == 25 and high["A2"] == 20 and high["A5"] == 0


def test_top_hospitals_orders_ties_by_name_with_null_last(spark):
    df = spark.createDataFrame(
        [("B", 10, 1, 10.0, 2.0), (None, 10, 1, 10.0, 2.0), ("A", 10, 1, 10.0, 2.0), ("C", 5, 2, 40.0, 1.0)],
        "hospital string, total_encounters long, readmissions_30d long, readmission_rate_30d double, avg_los double",
    )
    got = [r.hospital for r in M.top_hospitals(df, 3).collect()]
    assert got == ["C", "A", "B"]


def test_checks_on_empty_input(spark):
    empty = spark.createDataFrame([], "patient_mrn string, hospital string, total_encounters long, "
                                       "readmissions_30d long, readmissions_90d long, avg_los double, "
                                       "avg_risk_score double, metric_date date, readmission_rate_30d double")
    row = C.check_readmission_totals(empty).first()
    assert row.total_records == 0 and row.readmission_rate_30d_pct is None
    assert C.check_partition_sizes(empty, empty, silver_partition_col="metric_date").count() == 0
    row = C.check_aggregate_consistency(empty).first()
    assert (row.gold_records, row.zero_encounters, row.data_integrity_issues) == (0, 0, 0)
