"""Streams read a table alike from one file and from a folder of parts."""

from __future__ import annotations

import pytest

from caretrail.plans import runs
from caretrail.sources.tables import read_table
from tests.conftest import scale_folder


@pytest.mark.parametrize("run, name, key", [
    (runs.stream_encounter_ingest, "encounters", "encounter_id"),
    (runs.stream_lab_ingest, "labs", "lab_id"),
    (runs.stream_encounter_messages, "encounter_messages", "message_id"),
])
def test_folder_of_parts(spark, scratch_dir, run, name, key):
    folder = scale_folder("sf0.001")
    read_table(spark, folder, name).repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    rows = lambda df: sorted(repr(r) for r in df.drop("ingestion_timestamp").collect())
    one = rows(run(spark, folder))
    assert one and one == rows(run(spark, scratch_dir))
