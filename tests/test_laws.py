"""Laws the layers obey on the delivered test tables."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from caretrail.operators import history as H
from caretrail.operators import metrics as M
from caretrail.plans import layers as L
from caretrail.plans import runs
from caretrail.sources.tables import read_table
from tests.conftest import scale_folder

FOLDER = "sf0.01"
RUN_TS = datetime(2025, 3, 31, 23, 59, 59)


def test_every_delivered_row_is_accounted_for(spark):
    row = runs.quality_summary(spark, scale_folder(FOLDER)).first()
    assert row.bronze_records == row.missing_required_fields + row.invalid_date_logic + row.clean_records
    assert row.duplicates_removed == row.initial_records - row.bronze_records >= 0
    silver = runs.silver_stays(spark, scale_folder(FOLDER)).count()
    quarantined = runs.quarantined_encounters(spark, scale_folder(FOLDER)).count()
    assert silver == row.clean_records
    assert quarantined == row.missing_required_fields + row.invalid_date_logic


def test_scored_stay_laws(spark):
    scored = runs.scored_stays(spark, scale_folder(FOLDER))
    bad = scored.filter(
        (F.col("readmitted_30d") > F.col("readmitted_90d"))
        | ~F.col("base_risk_score").isin(0, 20, 25, 45)
    ).count()
    assert bad == 0
    hospital = runs.hospital_metrics(spark, scale_folder(FOLDER))
    assert hospital.agg(F.sum("total_encounters")).first()[0] == scored.count()
    pairs = runs.readmission_pairs(spark, scale_folder(FOLDER)).count()
    assert pairs == scored.agg(F.sum("readmitted_90d")).first()[0]


def test_history_laws(spark):
    history = runs.patient_history(spark, scale_folder(FOLDER))
    per_patient = history.groupBy("patient_mrn").agg(F.count_if(F.col("is_current")).alias("current"))
    assert per_patient.filter(F.col("current") != 1).count() == 0
    w = Window.partitionBy("patient_mrn").orderBy("effective_date")
    ordered = history.withColumn("_prev_end", F.lag("end_date").over(w)).withColumn(
        "_prev_hospital", F.lag("hospital").over(w)
    )
    gaps = ordered.filter(
        F.col("_prev_end").isNotNull() & (F.col("_prev_end") != F.col("effective_date"))
    ).count()
    same = ordered.filter(
        F.col("_prev_end").isNotNull() & F.col("hospital").eqNullSafe(F.col("_prev_hospital"))
    ).count()
    assert gaps == 0 and same == 0


def test_history_merge_equals_rebuild_and_is_idempotent(spark):
    silver = runs.silver_stays(spark, scale_folder(FOLDER))
    day = runs.HISTORY_MERGE_DAY
    stored = H.patient_history(silver, before=day)
    batch = H.batch_for_day(silver, day)
    merged = H.merge_history(stored, batch, day)
    rebuilt = H.patient_history(silver.filter(F.to_date("received_at") <= F.lit(day)))
    cols = ["patient_mrn", "hospital", "effective_date", "end_date", "is_current"]
    def rows(df):
        return Counter(map(tuple, df.select(cols).collect()))

    assert rows(merged) == rows(rebuilt)
    again = H.merge_history(merged, batch, day)
    assert rows(again) == rows(merged)


def test_repartitioning_the_input_changes_no_result(spark):
    folder = scale_folder(FOLDER)
    raw = read_table(spark, folder, "encounters")
    labs = read_table(spark, folder, "labs")

    def metrics(enc, lab):
        silver = L.silver_from_raw(enc, lab, RUN_TS)
        return sorted(map(tuple, M.hospital_metrics(L.scored_from_silver(silver), RUN_TS).collect()),
                      key=lambda r: (r[0] is None, r[0] or ""))

    shuffled = metrics(raw.repartition(13, "source_file"), labs.repartition(5))
    assert metrics(raw, labs) == shuffled
