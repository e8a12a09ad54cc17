"""Physical plans: no Python evaluation, filters and columns pushed to scans."""

from __future__ import annotations

import re

import pytest

from caretrail.operators.layout import point_lookup_count
from caretrail.plans import runs
from tests.conftest import scale_folder

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["hospital_metrics", "patient_history", "parse_encounter_messages", "abnormal_labs_per_stay",
     "check_volume", "orphan_labs", "arrival_latency"],
)
def test_no_python_in_query_plans(spark, name):
    plan = _plan(getattr(runs, name)(spark, scale_folder("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_lookup_filter_reaches_the_scan(spark):
    df = spark.read.parquet(scale_folder("sf0.001") + "/encounters.parquet")
    plan = _plan(point_lookup_count(df, "patient_mrn", "MRN0000000000"))
    assert "PushedFilters: [IsNotNull(patient_mrn), EqualTo(patient_mrn,MRN0000000000)]" in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(runs.check_sensitive_tags(spark, scale_folder("sf0.001")))
    assert "ReadSchema: struct<table_name:string,column_name:string,data_classification:string>" in plan
    plan = _plan(runs.orphan_labs(spark, scale_folder("sf0.001")))
    # Only the id column of encounters is read for the anti join.
    assert "ReadSchema: struct<encounter_id:string>" in plan


def test_next_stay_is_lazy_and_never_gathers_a_patient(spark):
    """Stays are dealt by patient and date from the table scans on; a patient
    with very many stays never fills one task."""
    plan = _plan(runs.scored_stays(spark, scale_folder("sf0.001")))
    assert "Scan ExistingRDD" not in plan and "rangepartitioning" not in plan
    keys = re.findall(r"hashpartitioning\((.*?), \d+\)", plan)
    by_patient = [k for k in keys if "patient_mrn" in k]
    assert by_patient and all("," in k for k in by_patient), keys


def test_bronze_scans_the_delivery_once(spark):
    plan = _plan(runs.check_volume(spark, scale_folder("sf0.001")))
    assert plan.count("FileScan parquet") == 1, plan
