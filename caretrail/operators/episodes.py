"""Episodes of care: stays that overlap or follow on the same day, as one.

A transfer ends one stay and begins another.  Counted stay by stay it looks like
a readmission; counted by episode it does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caretrail.functions.stays import readmitted_within

# Days after discharge that the time to readmission is followed.
FOLLOW_UP_DAYS = 90


def care_episodes(scored: DataFrame) -> DataFrame:
    """One row per patient and episode, from scored stays.

    A stay admitted on or before the latest discharge so far joins the episode.
    Stays are first reduced to one row per patient and admission day: stays of a
    day always share an episode, and the windows below hold at most one row per
    calendar day, however many stays a patient has."""
    days = scored.groupBy("patient_mrn", "admission_date").agg(
        F.count(F.lit(1)).alias("stays"),
        F.collect_set("hospital").alias("hospitals"),
        F.max("base_risk_score").alias("risk"),
        F.max(F.struct("discharge_date", "admission_date", "encounter_id", "hospital")).alias("last"),
    )
    in_order = Window.partitionBy("patient_mrn").orderBy("admission_date")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    opens = F.coalesce(F.col("admission_date") > F.max("last.discharge_date").over(earlier), F.lit(True))
    episodes = (
        days.withColumn("opens", opens.cast("int"))
        .withColumn("episode", F.sum("opens").over(in_order))
        .groupBy("patient_mrn", "episode").agg(
            F.min("admission_date").alias("episode_start"), F.max("last").alias("last"),
            F.sum("stays").alias("stays"),
            F.size(F.array_distinct(F.flatten(F.collect_list("hospitals")))).cast("long").alias("hospitals"),
            F.max("risk").alias("max_risk_score"))
    )
    following = F.lead("episode_start").over(Window.partitionBy("patient_mrn").orderBy("episode_start"))
    return episodes.select(
        "patient_mrn", "episode_start", F.col("last.discharge_date").alias("episode_end"), "stays", "hospitals",
        F.col("last.hospital").alias("discharge_hospital"), "max_risk_score",
        F.datediff(following, F.col("last.discharge_date")).alias("days_to_next_episode"),
    ).withColumn("readmitted_30d", readmitted_within("days_to_next_episode", 30)).withColumn(
        "readmitted_90d", readmitted_within("days_to_next_episode", 90))


def excess_readmissions(episodes: DataFrame) -> DataFrame:
    """Observed against expected 30-day readmissions per discharging hospital.

    The expected number follows from the hospital's mix of risk scores and the
    readmission share of each score over all hospitals (indirect
    standardisation); a ratio above 1 means more readmissions than expected."""
    strata = episodes.groupBy("discharge_hospital", "max_risk_score").agg(
        F.count(F.lit(1)).alias("episodes"), F.sum("readmitted_30d").alias("readmissions_30d"))
    # One row per risk score.
    overall = episodes.groupBy("max_risk_score").agg(F.avg("readmitted_30d").alias("chance"))
    return strata.join(F.broadcast(overall), "max_risk_score").groupBy("discharge_hospital").agg(
        F.sum("episodes").alias("episodes"), F.sum("readmissions_30d").alias("readmissions_30d"),
        F.sum(F.col("episodes") * F.col("chance")).alias("expected_30d"),
    ).withColumn("excess_ratio", F.try_divide("readmissions_30d", "expected_30d"))


def time_to_readmission(episodes: DataFrame, follow_up_days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """Chance of readmission within 1, 2, ... days of discharge, per risk score.

    Patients discharged shortly before the data ends count only for as long as
    they could be followed (the Kaplan-Meier estimate)."""
    end = episodes.select(F.max("episode_start")).scalar()
    next_after = F.col("days_to_next_episode")
    followed = F.coalesce(next_after, F.datediff(end, F.col("episode_end")))
    beyond = follow_up_days + 1
    # A histogram of at most follow_up_days + 2 rows per score.
    counts = (
        episodes.select("max_risk_score", F.greatest(F.lit(0), F.least(followed, F.lit(beyond))).alias("day"),
                        next_after.isNotNull().alias("back"))
        .groupBy("max_risk_score", "day").agg(F.count(F.lit(1)).alias("ended"), F.count_if("back").alias("readmitted"))
    )
    days = episodes.select("max_risk_score").distinct().select(
        "max_risk_score", F.explode(F.sequence(F.lit(0), F.lit(beyond))).alias("day"))
    by_day = Window.partitionBy("max_risk_score").orderBy("day")
    at_risk = F.sum(F.coalesce("ended", F.lit(0))).over(by_day.rowsBetween(0, Window.unboundedFollowing))
    return (
        days.join(counts, ["max_risk_score", "day"], "left")
        .select("max_risk_score", "day", at_risk.alias("at_risk"), F.coalesce("readmitted", F.lit(0)).cast("long").alias("readmitted"))
        .where((F.col("day") >= 1) & (F.col("day") <= follow_up_days) & (F.col("at_risk") > 0))
        .withColumn("readmission_probability", 1 - F.product(1 - F.col("readmitted") / F.col("at_risk")).over(by_day))
    )
