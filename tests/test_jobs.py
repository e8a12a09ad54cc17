"""Jobs that write tables: reruns, restarts and layout rewrites keep rows."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timedelta
from threading import Event

import pytest
from pyspark.sql import functions as F

from caretrail import schemas
from caretrail.operators import layout as LY
from caretrail.operators.history import patient_history
from caretrail.plans import jobs as J
from caretrail.plans import resume as R
from caretrail.plans import runs
from caretrail.sources.csv import read_lab_csv, write_delivery_csv
from caretrail.sources.tables import read_table
from caretrail.sources.writers import ensure_new_location, replace_run
from caretrail.streaming import ingest as S
from tests import builders as B
from tests.conftest import scale_folder

RUN_TS = datetime(2025, 3, 31, 23, 59, 59)


def _rows(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_ingest_rerun_changes_nothing(spark, scratch_dir):
    folder = scale_folder("sf0.001")
    raw = read_table(spark, folder, "encounters")
    first = f"{scratch_dir}/bronze_v1"
    second = f"{scratch_dir}/bronze_v2"
    report = J.ingest_encounters(spark, raw, first, RUN_TS)
    J.ingest_encounters(spark, raw, second, datetime(2025, 4, 1), existing=first)
    a, b = spark.read.parquet(first), spark.read.parquet(second)
    assert report["rows"] == a.count()
    assert _rows(a) == _rows(b.select(*a.columns))


def test_output_may_not_overlap_input():
    with pytest.raises(ValueError):
        ensure_new_location("/lake/bronze", ["/lake/bronze"])
    with pytest.raises(ValueError):
        ensure_new_location("/lake/bronze/v2", ["/lake/bronze"])
    ensure_new_location("/lake/bronze_v2", ["/lake/bronze"])


def test_silver_rerun_replaces_its_own_quarantine_rows(spark, scratch_dir):
    folder = scale_folder("sf0.001")
    paths = J.LayerPaths(scratch_dir)
    J.ingest_encounters(spark, read_table(spark, folder, "encounters"), paths.bronze_encounters, RUN_TS)
    J.ingest_labs(spark, read_table(spark, folder, "labs"), paths.bronze_labs, RUN_TS)
    counts = J.build_silver(
        spark, paths.bronze_encounters, paths.bronze_labs, paths.silver_encounters, paths.quarantine, RUN_TS
    )
    q1 = spark.read.parquet(paths.quarantine).count()
    J.build_silver(
        spark, paths.bronze_encounters, paths.bronze_labs, f"{scratch_dir}/silver2", paths.quarantine, RUN_TS
    )
    assert spark.read.parquet(paths.quarantine).count() == q1
    silver = spark.read.parquet(paths.silver_encounters).count()
    assert counts["initial"] == counts["clean"] + q1
    assert counts["clean"] == silver
    # A later run adds its own partition.
    J.build_silver(
        spark, paths.bronze_encounters, paths.bronze_labs, f"{scratch_dir}/silver3", paths.quarantine,
        datetime(2025, 4, 1),
    )
    assert spark.read.parquet(paths.quarantine).count() == 2 * q1


def test_resume_after_stop_equals_full_ingest(spark, scratch_dir):
    folder = scale_folder("sf0.001")
    deliveries = read_table(spark, folder, "encounters")
    root = f"{scratch_dir}/resume"
    assert R.resume_ingest(spark, deliveries, root, files_per_batch=100, max_batches=2) == 2
    applied = R.resume_ingest(spark, deliveries, root, files_per_batch=100)
    assert applied > 0
    assert R.resume_ingest(spark, deliveries, root, files_per_batch=100) == 0
    full = f"{scratch_dir}/full"
    J.ingest_encounters(spark, deliveries, full, RUN_TS)
    cols = schemas.ENCOUNTER_COLUMNS
    assert _rows(R.resumed_bronze(spark, root), cols) == _rows(spark.read.parquet(full), cols)


def test_files_delivered_between_two_calls_are_applied(spark, scratch_dir):
    deliveries = read_table(spark, scale_folder("sf0.001"), "encounters")
    root, full = f"{scratch_dir}/late", f"{scratch_dir}/full"
    early = deliveries.filter("crc32(source_file) % 2 = 0")
    R.resume_ingest(spark, early, root, files_per_batch=200)
    assert R.resume_ingest(spark, deliveries, root, files_per_batch=200) > 0
    J.ingest_encounters(spark, deliveries, full, RUN_TS)
    cols = schemas.ENCOUNTER_COLUMNS
    assert _rows(R.resumed_bronze(spark, root), cols) == _rows(spark.read.parquet(full), cols)


def test_missing_column_stops_the_ingest(spark, scratch_dir):
    raw = read_table(spark, scale_folder("sf0.001"), "encounters")
    raw.drop("hospital").write.parquet(f"{scratch_dir}/a/encounters.parquet")
    raw.drop("primary_provider").write.parquet(f"{scratch_dir}/b/encounters.parquet")
    with pytest.raises(ValueError):
        runs.ingest_encounters(spark, f"{scratch_dir}/a")
    assert runs.ingest_encounters(spark, f"{scratch_dir}/b").count() > 0


def test_rerun_without_rejects_clears_its_own_quarantine(spark, scratch_dir):
    path = f"{scratch_dir}/quarantine"
    rows = spark.createDataFrame([(1,), (2,)], "id long")
    stamped = lambda ts, df: df.withColumn("at", F.lit(ts))
    earlier = RUN_TS - timedelta(days=1)
    for ts, df in ((earlier, rows), (RUN_TS, rows), (RUN_TS, rows.filter("id > 5"))):
        replace_run(stamped(ts, df), path, "at", ts)
    left = spark.read.parquet(path).collect()
    assert sorted((r.id, r["at"]) for r in left) == [(1, earlier), (2, earlier)]


def test_stream_restart_is_exactly_once(spark, scratch_dir):
    folder = scale_folder("sf0.001")
    src = f"{scratch_dir}/arrivals"
    labs = read_table(spark, folder, "labs")
    halves = labs.randomSplit([0.5, 0.5], seed=7)
    halves[0].write.parquet(f"{src}/part=1")
    log, ckpt = f"{scratch_dir}/log", f"{scratch_dir}/ckpt"
    q = S.start_lab_stream(spark, src, log, ckpt, available_now=True)
    q.awaitTermination()
    halves[1].write.parquet(f"{src}/part=2")
    q = S.start_lab_stream(spark, src, log, ckpt, available_now=True)
    q.awaitTermination()
    # A third start finds nothing new.
    q = S.start_lab_stream(spark, src, log, ckpt, available_now=True)
    q.awaitTermination()
    view = S.bronze_labs_view(spark, log)
    # The batch ingest of all rows is the reference.
    full = f"{scratch_dir}/full"
    J.ingest_labs(spark, labs, full, RUN_TS)
    cols = schemas.LAB_COLUMNS
    assert _rows(view, cols) == _rows(spark.read.parquet(full), cols)


def test_compaction_and_clustering_keep_rows(spark, scratch_dir):
    folder = scale_folder("sf0.001")
    src = f"{scratch_dir}/labs"
    read_table(spark, folder, "labs").repartition(12).write.parquet(src)
    result = LY.compact_table(spark, src, f"{scratch_dir}/compact")
    assert result["rows_before"] == result["rows_after"]
    assert result["files_after"] <= result["files_before"]
    assert _rows(spark.read.parquet(src)) == _rows(spark.read.parquet(f"{scratch_dir}/compact"))
    for method in ("range", "zorder"):
        out = f"{scratch_dir}/cluster_{method}"
        res = LY.cluster_table(spark, src, out, ["encounter_id", "test_date"], method=method,
                               target_file_bytes=20_000)
        assert res["rows_after"] == res["rows_before"]
        assert _rows(spark.read.parquet(src)) == _rows(spark.read.parquet(out))


def test_silver_is_rewritten_while_gold_is_built(spark, scratch_dir, monkeypatch):
    stays = [(f"E{i}", f"P{i % 3}", f"2024-01-0{i + 1}", f"2024-01-0{i + 2}", "Flu") for i in range(6)]
    B.encounters(spark, stays).write.parquet(f"{scratch_dir}/encounters.parquet")
    B.labs(spark, [("L1", "E1", "Sodium", 140.0, "135-145")]).write.parquet(f"{scratch_dir}/labs.parquet")
    begun, cluster, build = Event(), LY.cluster_table, J.build_gold

    def cluster_table(*args):
        begun.set()
        return cluster(*args)

    def build_gold(*args):
        assert begun.wait(timeout=60)
        return build(*args)

    monkeypatch.setattr(LY, "cluster_table", cluster_table)
    monkeypatch.setattr(J, "build_gold", build_gold)
    report = runs.optimize_layers(spark, scratch_dir).collect()
    assert [(r.table_name, r.rows_before, r.rows_after) for r in report] == [
        ("silver_encounters", 6, 6), ("patient_metrics", 3, 3), ("hospital_metrics", 1, 1)]


def test_clustering_narrows_the_files_a_lookup_touches(spark, scratch_dir):
    folder = scale_folder("sf0.01")
    src = f"{scratch_dir}/labs"
    read_table(spark, folder, "labs").repartition(16).write.parquet(src)
    out = f"{scratch_dir}/clustered"
    LY.cluster_table(spark, src, out, ["encounter_id"], target_file_bytes=50_000)
    key = spark.read.parquet(src).select("encounter_id").filter(F.col("encounter_id").isNotNull()).first()[0]
    before = LY.files_holding(spark.read.parquet(src), "encounter_id", key)
    after = LY.files_holding(spark.read.parquet(out), "encounter_id", key)
    assert after <= before
    assert after <= 2


def test_zorder_lets_a_filter_on_the_second_column_skip_files(spark, scratch_dir):
    src, out = f"{scratch_dir}/stays", f"{scratch_dir}/zorder"
    read_table(spark, scale_folder("sf0.01"), "encounters").repartition(16).write.parquet(src)
    size = LY.file_statistics(spark.read.parquet(src)).first()["bytes"] // 16
    LY.cluster_table(spark, src, out, ["patient_mrn", "admission_date"], size, method="zorder")
    before, after = spark.read.parquet(src), spark.read.parquet(out)
    assert _rows(before) == _rows(after)
    day = before.filter("admission_date is not null").groupBy("admission_date").count().orderBy(
        F.desc("count"), "admission_date").first()["admission_date"].isoformat()
    assert LY.files_holding(after, "admission_date", day) < LY.files_holding(before, "admission_date", day)


def test_order_buckets_are_found_without_trying_every_boundary(spark):
    rows = spark.range(1000).select(
        F.when(F.col("id") > 0, F.format_string("P%04d", "id")).alias("name"), (F.col("id") % 10).alias("digit"))
    found = LY.z_value(rows, ["name", "digit"], bits=2)
    assert "lambda" not in found._jdf.queryExecution().optimizedPlan().toString()
    # Quartiles of the names end at the 250th, 500th and 750th, those of the digits at 2, 4 and 7.
    for r in found.collect():
        place = int(r.name[1:]) if r.name else 0
        a, b = sum(place > q for q in (250, 500, 750)), sum(r.digit > q for q in (2, 4, 7))
        assert r._zvalue == (a & 1) | (b & 1) << 1 | (a >> 1) << 2 | (b >> 1) << 3


def test_writing_two_partitions_needs_no_sort(spark):
    spark.sql("create table split_stays (id long, registered boolean) using parquet partitioned by (registered)")
    plan = spark.sql("explain insert into split_stays select id, id % 2 = 0 from range(9)").first()[0]
    assert "Insert" in plan and "Sort" not in plan


def test_stored_history_merge(spark, scratch_dir):
    """The merge equals a history built at once, and a refused or failed one
    leaves the stored table as it was."""
    folder, day = scale_folder("sf0.001"), runs.HISTORY_MERGE_DAY
    silver = runs.silver_stays(spark, folder).persist()
    stored, merged = f"{scratch_dir}/stored", f"{scratch_dir}/merged"
    patient_history(silver, before=day).write.parquet(stored)
    rows = _rows(spark.read.parquet(stored))
    J.merge_patient_history(spark, stored, silver, merged, day)
    whole = patient_history(silver, before=day + timedelta(days=1))
    assert _rows(spark.read.parquet(merged), whole.columns) == _rows(whole)
    J.merge_patient_history(spark, merged, silver, f"{scratch_dir}/again", day)
    assert _rows(spark.read.parquet(f"{scratch_dir}/again")) == _rows(spark.read.parquet(merged))
    for target in (stored, merged):
        with pytest.raises(Exception):
            J.merge_patient_history(spark, stored, silver, target, day)
    assert _rows(spark.read.parquet(stored)) == rows


def test_csv_round_trip_and_header_check(spark, scratch_dir):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    folder = odd if os.path.isdir(odd) else scale_folder("sf0.001")
    labs = read_table(spark, folder, "labs")
    out = f"{scratch_dir}/csv"
    write_delivery_csv(labs.repartition(3), out)
    back = read_lab_csv(spark, out)
    assert _rows(back) == _rows(labs)
    bad = f"{scratch_dir}/bad.csv"
    with open(bad, "w") as fh:
        # A made-up delivery whose header renames a column.
        fh.write("lab_id,encounter,test_name,result_value,reference_range,test_date,received_at\n")
        fh.write("L1,E1,INR,1.0,0.8-1.2,2024-01-01,2024-01-01T00:00:00.000000Z\n")
    with pytest.raises(Exception):
        read_lab_csv(spark, bad).collect()
