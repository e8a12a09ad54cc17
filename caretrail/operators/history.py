"""Patient history as slowly changing dimension (type 2) versions.

An observation is (patient, tracked attributes, day): the day a clean stay
arrived.  Observations are first reduced to one per patient and day, so the
per-patient windows below hold at most one row per calendar day, however
many stays a patient has; a patient with a huge share of all stays cannot
overload one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretrail.functions.time import day_literal
from caretrail.operators.ordered import with_global_rank
from caretrail.schemas import HISTORY_COLUMNS


def _changed(tracked: Sequence[str], prev_prefix: str) -> Column:
    """True when any tracked attribute differs null-safely from the previous."""
    diffs = [~F.col(c).eqNullSafe(F.col(prev_prefix + c)) for c in tracked]
    out = diffs[0]
    for d in diffs[1:]:
        out = out | d
    return out


def daily_observations(
    silver: DataFrame,
    tracked: Sequence[str] = ("hospital",),
    key: str = "patient_mrn",
    day_col: str = "received_at",
) -> DataFrame:
    """One observation per patient and arrival day (UTC): the attributes of
    the stay with the latest admission, then the greatest encounter id.

    ``max_by`` aggregates partially on the map side, so repeat visits of one
    patient on one day are combined before the shuffle.
    """
    pick = F.struct(*[F.col(c).alias(c) for c in tracked])
    order = F.struct("admission_date", "encounter_id")
    return (
        silver.filter(F.col(key).isNotNull())
        .withColumn("day", F.to_date(day_col))
        .groupBy(key, "day")
        .agg(F.max_by(pick, order).alias("_obs"))
        .select(key, "day", *[F.col(f"_obs.{c}").alias(c) for c in tracked])
    )


def versions_from_observations(
    observations: DataFrame,
    tracked: Sequence[str] = ("hospital",),
    key: str = "patient_mrn",
) -> DataFrame:
    """Type 2 versions: a patient's first day opens a version, a later day one
    only when a tracked attribute changed (null-safe).  end_date is the next
    version's effective date; is_current marks the open version."""
    by_day = Window.partitionBy(key).orderBy("day")
    prev = observations
    for c in tracked:
        prev = prev.withColumn("_prev_" + c, F.lag(c).over(by_day))
    prev = prev.withColumn("_day_pos", F.row_number().over(by_day))
    opened = prev.filter((F.col("_day_pos") == 1) | _changed(tracked, "_prev_")).select(
        key, *tracked, F.col("day").alias("effective_date")
    )
    by_version = Window.partitionBy(key).orderBy("effective_date")
    return (
        opened.withColumn("end_date", F.lead("effective_date").over(by_version))
        .withColumn("is_current", F.col("end_date").isNull())
    )


def patient_history(silver: DataFrame, before: date | None = None) -> DataFrame:
    """Hospital history per patient from all clean observations (or those
    arriving before ``before``)."""
    obs = daily_observations(silver)
    if before is not None:
        obs = obs.filter(F.col("day") < day_literal(before))
    versions = versions_from_observations(obs)
    return versions.withColumn("ingestion_date", F.col("effective_date")).select(*HISTORY_COLUMNS)


def batch_for_day(silver: DataFrame, day: date) -> DataFrame:
    """The observations of one arrival day, one hospital per patient."""
    return daily_observations(silver).filter(F.col("day") == day_literal(day))


def history_changes(history: DataFrame, batch: DataFrame, day: date) -> DataFrame:
    """Versions a batch would open: patients whose batch hospital differs
    (null-safe) from their current stored one, or who have no stored row."""
    current = history.filter(F.col("is_current")).select(
        "patient_mrn", F.col("hospital").alias("_stored_hospital")
    )
    known = history.select("patient_mrn").distinct().withColumn("_known", F.lit(True))
    joined = batch.join(current, "patient_mrn", "left").join(known, "patient_mrn", "left")
    changed = joined.filter(~F.col("hospital").eqNullSafe(F.col("_stored_hospital")) | F.col("_known").isNull())
    return changed.select(
        "patient_mrn",
        "hospital",
        day_literal(day).alias("effective_date"),
        F.when(F.col("_known").isNull(), "new").otherwise("changed").alias("change_type"),
    )


def merge_history(history: DataFrame, batch: DataFrame, day: date) -> DataFrame:
    """Merge one day's batch: a changed patient's current version is closed
    at ``day`` and a new current version opens; new patients get a version;
    unchanged or absent patients keep their rows.  Merging the same batch
    again changes nothing.  A current version that already starts on ``day``
    is replaced by the incoming one, so there is never more than one version
    per patient and effective date."""
    changes = history_changes(history, batch, day).select("patient_mrn", "hospital")
    changed_keys = changes.select("patient_mrn").withColumn("_changed", F.lit(True))
    d = day_literal(day)
    marked = history.join(changed_keys, "patient_mrn", "left")
    replaced = F.col("is_current") & F.col("_changed").isNotNull()
    marked = marked.filter(~(replaced & (F.col("effective_date") == d)))
    close = replaced
    kept = marked.select(
        "patient_mrn",
        "hospital",
        "ingestion_date",
        "effective_date",
        F.when(close, d).otherwise(F.col("end_date")).alias("end_date"),
        F.when(close, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
    )
    opened = changes.select(
        "patient_mrn",
        "hospital",
        d.alias("ingestion_date"),
        d.alias("effective_date"),
        F.lit(None).cast("date").alias("end_date"),
        F.lit(True).alias("is_current"),
    )
    return kept.unionByName(opened)


def multi_attribute_history(
    silver: DataFrame, tracked: Sequence[str] = ("hospital", "primary_provider")
) -> DataFrame:
    """History tracking several attributes together, with ``history_key``: a
    bigint unique per (patient, effective date) and stable across rebuilds
    from the same input (the version's position in patient, date order)."""
    versions = versions_from_observations(daily_observations(silver, tracked), tracked)
    keyed = with_global_rank(versions, ["patient_mrn", "effective_date"], "history_key")
    return keyed.select(
        "history_key", "patient_mrn", *tracked, "effective_date", "end_date", "is_current"
    )


def history_as_of(history: DataFrame, day: date) -> DataFrame:
    """The version of each patient in force on ``day``: effective on or
    before it and not yet ended (a point-in-time view of the history)."""
    d = day_literal(day)
    in_force = (F.col("effective_date") <= d) & (
        F.col("end_date").isNull() | (F.col("end_date") > d)
    )
    return history.filter(in_force).select("patient_mrn", "hospital", "effective_date", "end_date")
