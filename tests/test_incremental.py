"""Refreshing stored layers from new deliveries alone."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from caretrail.operators import metrics as M
from caretrail.operators.history import patient_history
from caretrail.plans import incremental as I
from caretrail.plans import layers as L
from caretrail.plans import runs
from caretrail.plans import runs_sql as Q
from caretrail.sources.tables import read_table
from tests.compare import assert_same
from tests.conftest import data_root, scale_folder

T1, T2, T3 = datetime(2024, 4, 1), datetime(2024, 8, 1), datetime(2024, 8, 2)


def rows(df, without=()):
    return sorted(map(repr, df.select(*[c for c in sorted(df.columns) if c not in without]).collect()))


@pytest.mark.parametrize("folder", [scale_folder("sf0.01"), f"{data_root()}/odd"])
def test_changed_stays_match_two_full_builds(spark, folder):
    assert_same(runs.incremental_refresh(spark, folder), folder, Q.INCREMENTAL_REFRESH_SQL)


@pytest.fixture(scope="module")
def deliveries(spark):
    folder = scale_folder("sf0.001")
    return read_table(spark, folder, "encounters"), read_table(spark, folder, "labs")


def part(df, start, end):
    return df.where((F.col("received_at") >= L.run_timestamp(start)) & (F.col("received_at") < L.run_timestamp(end)))


def test_refreshed_layers_equal_a_full_build(spark, deliveries, scratch_dir):
    encounters, labs = deliveries
    start = datetime(2000, 1, 1)
    layers = I.open_layers(spark, f"{scratch_dir}/layers", 8)
    I.refresh_layers(layers, part(encounters, start, T1), part(labs, start, T1), T1)
    I.refresh_layers(layers, part(encounters, T1, T2), part(labs, T1, T2), T2)
    silver = L.silver_from_raw(part(encounters, start, T2), part(labs, start, T2), T2)
    scored = L.scored_from_silver(silver)
    times = {"metric_timestamp", "metric_date"}
    stored = I.read_layer(layers, "silver_encounters")
    assert rows(stored.select(*scored.columns, "lab_count")) == rows(scored.join(silver.select("encounter_id", "lab_count"), "encounter_id"))
    assert rows(I.read_layer(layers, "patient_history")) == rows(patient_history(silver))
    assert rows(I.read_layer(layers, "patient_metrics"), times) == rows(M.patient_metrics(scored, T2), times)
    assert rows(I.hospital_metrics(layers), times) == rows(M.hospital_metrics(scored, T2), times)
    assert rows(I.diagnosis_metrics(layers), times) == rows(M.diagnosis_metrics(silver, T2), times)
    rejected = L.quarantined_rows(L.tagged_bronze(L.bronze_encounters(part(encounters, start, T2), T2)), T2)
    own = ["encounter_id", "source_file", "received_at", "quarantine_reason"]
    assert rows(I.read_layer(layers, "quarantine").select(own)) == rows(rejected.select(own))

    # The same period again, then nothing at all.
    before = {t: rows(I.read_layer(layers, t)) for t in I.TABLES if t != "changed_stays"}
    for a, b, ts in [(T1, T2, T2), (T2, T2, T3)]:
        assert I.refresh_layers(layers, part(encounters, a, b), part(labs, a, b), ts).count() == 0
        assert before == {t: rows(I.read_layer(layers, t)) for t in before}


def test_failure_leaves_the_layers_as_they_were(spark, deliveries, scratch_dir, monkeypatch):
    encounters, labs = deliveries
    start = datetime(2000, 1, 1)
    layers = I.open_layers(spark, f"{scratch_dir}/layers", 4)
    I.refresh_layers(layers, part(encounters, start, T1), part(labs, start, T1), T1)
    before = {t: rows(I.read_layer(layers, t)) for t in I.TABLES}
    other = I.open_layers(spark, f"{scratch_dir}/layers")
    with monkeypatch.context() as m:
        m.setattr(I, "_differences", lambda old, new: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            I.refresh_layers(layers, part(encounters, T1, T2), part(labs, T1, T2), T2)
    again = I.open_layers(spark, f"{scratch_dir}/layers")
    assert before == {t: rows(I.read_layer(again, t)) for t in I.TABLES}
    # Two jobs that started from the same version cannot both win.
    I.refresh_layers(again, part(encounters, T1, T2), part(labs, T1, T2), T2)
    with pytest.raises(RuntimeError, match="published by another job"):
        I.refresh_layers(other, part(encounters, T1, T2), part(labs, T1, T2), T2)


def test_rows_are_stored_where_they_are(spark, scratch_dir):
    """Storing buckets does not shuffle the rows again: each task writes its own."""
    layers = I.open_layers(spark, f"{scratch_dir}/layers", 2)
    rows = spark.range(0, 400, 1, 4).withColumn("task", F.spark_partition_id())
    layers.publish(layers.stage("numbers", rows, layers.bucket("id")))
    stored = layers.read("numbers", "id long, task int")
    assert stored.count() == 400
    files = stored.groupBy(F.col("_metadata.file_path")).agg(F.count_distinct("task").alias("tasks"))
    assert [r.tasks for r in files.collect()] == [1] * 8
