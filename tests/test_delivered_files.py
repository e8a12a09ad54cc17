"""Deliveries of many files.  All records are made up for the tests."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest

from caretrail import schemas
from caretrail.operators.bronze import MissingColumnsError
from caretrail.plans import runs
from caretrail.sources.csv import write_delivery_csv
from caretrail.sources.files import read_mixed_files
from caretrail.sources.typing import write_delivery_json

RECEIVED = datetime(2024, 1, 1, 8, 0, 0, 123456)
TEXTS = ["plain", "", None, " spaces ", 'a "quoted", text', "two\nlines", "two\r\nlines", "back\\slash\\", "日本 é", '""', "'", "null", ","]


def records(spark):
    rows = [(f"E{k}", text, date(2024, 1, 1), None, text, "H", text, "f", RECEIVED) for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, schemas.ENCOUNTER_RAW)


def read(spark, path):
    return read_mixed_files(spark, path, schemas.ENCOUNTER_RAW, schemas.ENCOUNTER_REQUIRED_ON_INGEST)


def test_values_survive_whatever_the_format_and_order(spark, scratch_dir):
    rows = records(spark)
    want = sorted(map(tuple, rows.collect()))
    write_delivery_csv(rows.repartition(3), f"{scratch_dir}/d/csv")
    assert sorted(map(tuple, read(spark, f"{scratch_dir}/d").collect())) == want
    write_delivery_json(rows.repartition(2), f"{scratch_dir}/d/json")
    write_delivery_csv(rows.select(*reversed(rows.columns)), f"{scratch_dir}/d/reversed")
    assert sorted(map(tuple, read(spark, f"{scratch_dir}/d").collect())) == sorted(want * 3)


def test_only_the_provider_may_be_absent(spark, scratch_dir):
    rows = records(spark)
    write_delivery_csv(rows.drop("primary_provider"), f"{scratch_dir}/d/csv")
    write_delivery_json(rows.drop("primary_provider"), f"{scratch_dir}/d/json")
    assert {r.primary_provider for r in read(spark, f"{scratch_dir}/d").collect()} == {None}
    write_delivery_json(rows.withColumnRenamed("hospital", "Hospital"), f"{scratch_dir}/d/json2")
    with pytest.raises(MissingColumnsError, match="hospital"):
        read(spark, f"{scratch_dir}/d")


@pytest.mark.parametrize("run", [runs.ingest_encounters, runs.ingest_encounters_by_day])
def test_one_file_without_a_required_column_stops_the_ingest(spark, scratch_dir, run, monkeypatch):
    rows = records(spark).coalesce(1)
    path = f"{scratch_dir}/encounters.parquet"
    rows.write.parquet(path)
    rows.drop("primary_provider").write.mode("append").parquet(path)
    assert run(spark, scratch_dir).count() == len(TEXTS)
    rows.drop("hospital").write.mode("append").parquet(path)
    monkeypatch.setattr(runs, "new_work_folder", lambda spark, label: f"{scratch_dir}/work")
    with pytest.raises(MissingColumnsError, match="hospital"):
        run(spark, scratch_dir)
    assert not os.path.exists(f"{scratch_dir}/work")
