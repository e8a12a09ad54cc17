"""The command line runs a refresh, a report and a layout rewrite."""

from __future__ import annotations

import json

from caretrail.__main__ import main
from caretrail.sources.csv import TIMESTAMP_FORMAT, write_delivery_csv
from caretrail.sources.tables import read_table
from tests.conftest import scale_folder


def test_report_and_compact(spark, scratch_dir, capsys):
    main(["report", "top_hospitals", "--tables", scale_folder("sf0.001"), "--show", "5"])
    assert "readmission_rate_30d" in capsys.readouterr().out
    src = f"{scratch_dir}/labs"
    read_table(spark, scale_folder("sf0.001"), "labs").repartition(4).write.parquet(src)
    main(["compact", "--source", src, "--target", f"{scratch_dir}/compact"])
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert report["rows_before"] == report["rows_after"]
    assert report["files_after"] <= report["files_before"]


def test_refresh_reads_csv_and_json_deliveries(spark, scratch_dir):
    bronze = {}
    for kind in ("parquet", "csv", "json"):
        paths = {name: f"{scratch_dir}/{kind}/{name}" for name in ("encounters", "labs")}
        for name, path in paths.items():
            table = read_table(spark, scale_folder("sf0.001"), name)
            if kind == "csv":
                write_delivery_csv(table, path)
            else:
                table.write.option("timestampFormat", TIMESTAMP_FORMAT).format(kind).save(path)
        root = f"{scratch_dir}/{kind}/layers"
        main(["refresh", "--encounters", paths["encounters"], "--labs", paths["labs"], "--format", kind,
              "--root", root, "--run-date", "2024-06-30"])
        bronze[kind] = sorted(map(str, spark.read.parquet(f"{root}/bronze/encounters").collect()))
    assert bronze["parquet"] and bronze["parquet"] == bronze["csv"] == bronze["json"]
