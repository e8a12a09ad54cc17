"""The learned readmission risk: quality on later stays, cut-off dates, storage."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from caretrail.operators import risk_model as RM
from caretrail.plans import jobs as J
from caretrail.plans import layers as L
from caretrail.sources.tables import read_table
from tests import builders as B
from tests.conftest import scale_folder

SPLIT = date(2024, 7, 1)


@pytest.fixture(scope="module")
def scored(spark):
    folder = scale_folder("sf0.01")
    silver = L.silver_from_raw(read_table(spark, folder, "encounters"), None, B.RECEIVED)
    return L.scored_from_silver(silver).checkpoint()


def pair_share(rows, score):
    yes = [score(r) for r in rows if r.readmitted_30d]
    no = [score(r) for r in rows if not r.readmitted_30d]
    return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))


def test_later_stays_are_ranked_and_calibrated(spark, scored, scratch_dir):
    scores = J.learn_readmission_risk(scored, scratch_dir, SPLIT)
    rows = scores.collect()
    assert len(rows) == scored.where(F.col("discharge_date") >= SPLIT).count()
    report = {r.measure: r.value for r in spark.read.parquet(f"{scratch_dir}/report").collect()}
    assert report["pair_share"] == pytest.approx(pair_share(rows, lambda r: r.readmission_probability))
    assert report["pair_share_base_risk_score"] == pytest.approx(pair_share(rows, lambda r: r.base_risk_score))
    assert report["pair_share"] > 0.7 > report["pair_share_base_risk_score"]
    errors = [(r.readmission_probability - r.readmitted_30d) ** 2 for r in rows]
    assert report["squared_error"] == pytest.approx(sum(errors) / len(errors))
    assert report["squared_error"] < report["squared_error_of_mean_rate"]
    stored = RM.score(RM.with_features(scored), RM.read_model(spark, f"{scratch_dir}/model"))
    assert scores.join(stored, ["encounter_id", "readmission_probability"]).count() == len(rows)


def test_probabilities_rest_on_nothing_after_discharge(spark, scored):
    """Without any later stay, a stay keeps its probability."""
    model = RM.learn(RM.with_features(scored), SPLIT)
    day = F.lit("2024-08-15").cast("date")
    probabilities = lambda df: {
        r.encounter_id: r.readmission_probability
        for r in RM.score(RM.with_features(df), model).where(F.col("discharge_date") <= day).collect()}
    assert probabilities(scored) == probabilities(scored.where(F.col("admission_date") <= day))


def test_no_past_stays(spark, scored, scratch_dir):
    few = J.learn_readmission_risk(scored.where(F.col("discharge_date") > SPLIT), f"{scratch_dir}/a", SPLIT)
    assert {r[0] for r in few.select("readmission_probability").distinct().collect()} == {0.5}
    assert J.learn_readmission_risk(scored.limit(0), f"{scratch_dir}/b", SPLIT).collect() == []
