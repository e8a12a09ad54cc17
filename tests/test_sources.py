"""Schema enforcement, JSON deliveries, quarantine appends and SQL views."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from caretrail import schemas
from caretrail.functions.time import run_timestamp
from caretrail.operators.validation import DEFAULT_RULES, Rule
from caretrail.plans import jobs as J
from caretrail.session import configure
from caretrail.sources.csv import read_lab_csv, write_delivery_csv
from caretrail.sources.tables import read_table, register_views
from caretrail.sources.typing import enforce_schema, read_delivery_json
from caretrail.sources.writers import write_quarantine
from tests.conftest import scale_folder


def test_enforce_schema_tags_text_that_does_not_convert(spark):
    # Made-up delivery rows read as text.
    raw = spark.createDataFrame(
        [
            ("E1", "M1", "2024-01-02", "2024-01-05", "Sepsis", "H", "Dr", "f.csv", "2024-01-05T10:00:00.000000Z"),
            ("E2", "M2", "not-a-date", None, "Sepsis", "H", "Dr", "f.csv", "2024-01-05T10:00:00.000000Z"),
            ("E3", "M3", "2023-02-30", "", "Sepsis", "H", "Dr", "f.csv", "garbage"),
        ],
        ", ".join(f"{c} string" for c in schemas.ENCOUNTER_COLUMNS),
    )
    typed = {r.encounter_id: r for r in enforce_schema(raw, schemas.ENCOUNTER_RAW).collect()}
    assert typed["E1"].type_errors == []
    assert typed["E1"].admission_date.isoformat() == "2024-01-02"
    assert typed["E2"].type_errors == ["admission_date"]
    assert sorted(typed["E3"].type_errors) == ["admission_date", "discharge_date", "received_at"]


def test_json_deliveries_keep_malformed_lines(spark, scratch_dir):
    path = f"{scratch_dir}/labs.json"
    with open(path, "w") as fh:
        # Made-up lab deliveries, the second line truncated.
        fh.write('{"lab_id": "L1", "encounter_id": "E1", "test_name": "INR", "result_value": 1.1, '
                 '"reference_range": "0.8-1.2", "test_date": "2024-01-01", '
                 '"received_at": "2024-01-01T08:00:00.000000Z"}\n')
        fh.write('{"lab_id": "L2", "encounter_id": "E1"\n')
    rows = read_delivery_json(spark, path, schemas.LAB_RAW).collect()
    good = [r for r in rows if r._corrupt_record is None]
    assert len(rows) == 2 and len(good) == 1
    assert good[0].received_at == datetime(2024, 1, 1, 8, 0, 0)


def test_write_quarantine_counts_and_replaces_own_run(spark, scratch_dir):
    rows = read_table(spark, scale_folder("sf0.001"), "encounters").filter(F.col("patient_mrn").isNull())
    n = rows.count()
    path = f"{scratch_dir}/q"
    ts = run_timestamp(datetime(2025, 1, 1))
    assert write_quarantine(rows, path, "missing_required_fields", ts) == n
    assert write_quarantine(rows, path, "missing_required_fields", ts) == n
    assert spark.read.parquet(path).count() == n
    assert write_quarantine(rows.limit(0), path, "missing_required_fields", ts) == 0


def test_rules_job_switch_and_views(spark, scratch_dir):
    folder = scale_folder("sf0.001")
    paths = J.LayerPaths(scratch_dir)
    run_ts = datetime(2025, 3, 31)
    J.ingest_encounters(spark, read_table(spark, folder, "encounters"), paths.bronze_encounters, run_ts)
    rules = list(DEFAULT_RULES) + [Rule("known_hospital", condition="hospital IS NOT NULL")]
    report = J.apply_quality_rules(spark, paths.bronze_encounters, rules, None, run_ts)
    failed = report.filter(~F.col("passed")).count()
    assert failed > 0
    J.apply_quality_rules(spark, paths.bronze_encounters, rules, paths.quarantine, run_ts)
    assert spark.read.parquet(paths.quarantine).count() == failed
    register_views(spark, {"rule_report": report})
    assert spark.sql("SELECT count(*) FROM rule_report WHERE NOT passed").first()[0] == failed


def test_delivered_csv_files_stay_small(spark, scratch_dir):
    """One task reads a file, so a partition with many rows becomes several files."""
    rows = spark.range(0, 10, 1, 1).selectExpr(
        "string(id) lab_id", "'E1' encounter_id", "'a\nb' test_name", "double(id) result_value",
        "'1-2' reference_range", "date'2024-01-01' test_date", "timestamp'2024-01-01 10:00:00' received_at")
    write_delivery_csv(rows, f"{scratch_dir}/labs", max_records=4)
    files = read_lab_csv(spark, f"{scratch_dir}/labs").groupBy(F.input_file_name()).count().collect()
    assert sorted(r["count"] for r in files) == [2, 4, 4]


def test_tasks_sort_small_partitions(spark):
    size = configure(spark).conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size) <= 32 << 20
