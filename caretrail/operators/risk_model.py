"""Learned 30-day readmission risk, an alternative to the rule-based score.

The model is a logistic regression on a few banded features of a stay, all known
at its discharge.  Spark counts stays and readmissions for each combination of
bands; those counts hold everything the regression needs, and there are at most
a few hundred, however many stays there are.  So all past stays are learned from,
and the same stays always give the same model.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretrail.functions.time import day_literal

# Lower ends of the bands of each feature.
BANDS = {
    "earlier_stays": (0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 50),
    "days_since_last": (0, 11, 31, 61, 91, 181),
    "length_of_stay": (0, 4, 8),
    "base_risk_score": (0, 20, 25, 45),
}
# Follow-up after discharge that an outcome needs.
OUTCOME_DAYS = 30
# Weight of the penalty on squared coefficients.
RIDGE = 1.0

MODEL_SCHEMA = "feature string, band int, weight double"


def _band(value: Column, lower_ends: tuple[int, ...]) -> Column:
    """Number of the band that holds a value; null and smaller values are -1."""
    passed = [F.when(value >= end, 1).otherwise(0) for end in lower_ends]
    return sum(passed[1:], passed[0]) - 1


def with_features(scored: DataFrame) -> DataFrame:
    """Scored stays with the band of each feature.  A patient's earlier stays are
    those admitted on an earlier day; they are counted over one row per day, so a
    patient with very many stays does not fill a task."""
    days = scored.groupBy("patient_mrn", "admission_date").agg(F.count(F.lit(1)).alias("_stays"))
    in_order = Window.partitionBy("patient_mrn").orderBy("admission_date")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    past = days.select(
        "patient_mrn", "admission_date", F.coalesce(F.sum("_stays").over(before), F.lit(0)).alias("earlier_stays"),
        F.datediff("admission_date", F.lag("admission_date").over(in_order)).alias("days_since_last"))
    return scored.join(past, ["patient_mrn", "admission_date"]).select(
        *scored.columns, *(_band(F.col(c), ends).alias(f"{c}_band") for c, ends in BANDS.items()))


def _fit(cells: np.ndarray, stays: np.ndarray, readmitted: np.ndarray) -> np.ndarray:
    """Coefficients of a ridge-penalised logistic regression by Newton steps."""
    penalty = np.full(cells.shape[1], RIDGE)
    penalty[0] = 1e-9  # The intercept is free.
    weights = np.zeros(cells.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(cells @ weights, -30, 30)))
        gradient = cells.T @ (readmitted - stays * p) - penalty * weights
        step = np.linalg.solve((cells * (stays * p * (1 - p))[:, None]).T @ cells + np.diag(penalty + 1e-9), gradient)
        weights += step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-10:
            break
    return weights


def learn(stays: DataFrame, split: date) -> DataFrame:
    """The model, (feature, band, weight), learned from all ``stays`` (see
    :func:`with_features`) discharged more than 30 days before ``split``.
    Without any such stay every probability is one half."""
    bands = [f"{c}_band" for c in BANDS]
    known = stays.where(F.col("discharge_date") < day_literal(split - timedelta(days=OUTCOME_DAYS)))
    counts = known.groupBy(*bands).agg(F.count(F.lit(1)), F.sum("readmitted_30d"))
    rows = sorted(tuple(r) for r in counts.collect())  # At most one per combination of bands.
    columns = [("intercept", 0)] + [(c, b) for k, c in enumerate(BANDS) for b in sorted({r[k] for r in rows})]
    cells = np.array([[1.0] + [float(r[list(BANDS).index(c)] == b) for c, b in columns[1:]] for r in rows])
    weights = _fit(cells, np.array([float(r[-2]) for r in rows]), np.array([float(r[-1]) for r in rows])) if rows else [0.0]
    model = [(c, b, float(w)) for (c, b), w in zip(columns, weights)]
    return stays.sparkSession.createDataFrame(model, MODEL_SCHEMA)


def score(stays: DataFrame, model: DataFrame) -> DataFrame:
    """``stays`` with ``readmission_probability``; bands the model has not seen
    add nothing."""
    weights = {(r.feature, r.band): r.weight for r in model.collect()}  # One per band.
    total = F.lit(weights.get(("intercept", 0), 0.0))
    for c in BANDS:
        of_band = F.lit(0.0)
        for (feature, band), weight in sorted(weights.items()):
            if feature == c:
                of_band = F.when(F.col(f"{c}_band") == band, weight).otherwise(of_band)
        total = total + of_band
    return stays.withColumn("readmission_probability", 1 / (1 + F.exp(-total)))


def pair_share(scored: DataFrame, score_column: str) -> DataFrame:
    """One row, ``share``: how often a readmitted stay has the higher score, over
    all pairs of a readmitted and another stay; ties count half.  Counted per
    distinct score, so meant for scores with few different values."""
    below = Window.orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    per_score = scored.groupBy(F.col(score_column).alias("s")).agg(
        F.sum("readmitted_30d").cast("double").alias("yes"), F.sum(1 - F.col("readmitted_30d")).cast("double").alias("no"))
    return per_score.withColumn("lower", F.coalesce(F.sum("no").over(below), F.lit(0.0))).agg(
        F.try_divide(F.sum(F.col("yes") * (F.col("lower") + F.col("no") / 2)), F.sum("yes") * F.sum("no")).alias("share"))


def quality_report(scored: DataFrame, learned_rate: float | None) -> DataFrame:
    """(measure, value): the pair share of the learned and of the rule-based
    score, and the mean squared error of the probabilities and of ``learned_rate``
    given to every stay."""
    error = lambda p: F.avg(F.pow(p - F.col("readmitted_30d"), 2))
    errors = scored.agg(error(F.col("readmission_probability")).alias("model"), error(F.lit(learned_rate).cast("double")).alias("rate"))
    named = lambda df, column, name: df.select(F.lit(name).alias("measure"), F.col(column).alias("value"))
    return (
        named(pair_share(scored, "readmission_probability"), "share", "pair_share")
        .unionByName(named(pair_share(scored, "base_risk_score"), "share", "pair_share_base_risk_score"))
        .unionByName(named(errors, "model", "squared_error"))
        .unionByName(named(errors, "rate", "squared_error_of_mean_rate"))
    )


def read_model(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MODEL_SCHEMA).parquet(path)
