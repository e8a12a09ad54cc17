"""Interleaving sources at target weights by proportionate-fair scheduling.

Documents of a source are cut into blocks of equal size.  Block j of a source
with weight w may not be placed before slot (j-1)/w and must be placed before
slot j/w; each slot takes the waiting block with the earliest deadline.  At
every prefix each source is then less than one block away from its target.

Weights are whole shares of a period, and the schedule repeats with it, so it
is worked out for one period only.  Every block of the corpus finds its slot
from its number, whatever the size of the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Groups into which each source is dealt to number its documents.
_GROUPS = 4096


def period_schedule(shares: DataFrame) -> DataFrame:
    """``shares`` (source, share >= 1) -> (source, share, turn, slot, period):
    the slot of each turn of a source within one period of sum(share) slots."""
    one = shares.agg(
        F.array_sort(F.collect_list(F.struct("source", F.col("share").cast("long").alias("share")))).alias("all"),
        F.sum("share").cast("long").alias("period"),
    )
    start = F.struct(
        F.transform("all", lambda s: F.lit(0).cast("long")).alias("given"),
        F.array().cast("array<struct<at:int,turn:bigint>>").alias("slots"),
    )

    def place(state, slot):
        # Waiting blocks as (deadline, source); done = turns already placed.
        waiting = F.filter(
            F.transform("all", lambda s, i: F.struct(
                F.ceil((F.get(state["given"], i) + 1) * F.col("period") / s["share"]).alias("deadline"),
                i.alias("at"),
                (F.get(state["given"], i) * F.col("period") <= slot * s["share"]).alias("released"),
            )),
            lambda x: x["released"],
        )
        chosen = F.array_min(waiting)["at"]
        return F.struct(
            F.transform(state["given"], lambda n, i: n + F.when(i == chosen, 1).otherwise(0)).alias("given"),
            F.concat(state["slots"], F.array(F.struct(
                chosen.alias("at"), F.get(state["given"], chosen).alias("turn")))).alias("slots"),
        )

    slots = F.aggregate(F.sequence(F.lit(0).cast("long"), F.col("period") - 1), start, place,
                        lambda state: state["slots"])
    return (
        one.where("period > 0").select("all", "period", F.posexplode(slots).alias("slot", "s"))
        .select(F.get("all", F.col("s.at"))["source"].alias("source"),
                F.get("all", F.col("s.at"))["share"].alias("share"),
                F.col("s.turn").alias("turn"), F.col("slot").cast("long").alias("slot"), "period")
    )


def mix_sources(
    documents: DataFrame, weights: dict[str, float] | None = None,
    block_size: int = 16, resolution: int = 1000, flatten: float = 0.5, may_run_out: float = 0.05,
) -> DataFrame:
    """Place every document in a mix of its sources.

    Returns (doc_id, source, block, slot, position, in_mix, source_end), one row
    per document row.  Reading in order of ``position`` meets the sources at their
    target weights, each within one block of ``block_size`` documents at any
    point.  A source that runs out, at slot ``source_end``, leaves the mix, and the
    others go on in the same relative weights.  ``in_mix`` is true until sources
    with more than ``may_run_out`` of the weight have left.  No document is lost.

    ``weights`` gives target weights by source (others get none of the mix and
    follow at the end); without it, weights are the sources' sizes raised to
    ``flatten``.  They are rounded to about 1/``resolution``.  Within a source
    the order is a fixed shuffle.  A null source is a source of its own; the
    schedule is one row, so sources may number some thousands.
    """
    rows = documents.select(
        "doc_id", "source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"),
        F.xxhash64(F.lit("mix"), "doc_id").alias("shuffled"),
    ).withColumn("part", F.pmod("shuffled", F.lit(_GROUPS)))
    groups = rows.groupBy("key", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = groups.select("key", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    sizes = groups.groupBy("key").agg(F.sum("n").alias("n"))
    if weights is None:
        weighted = sizes.withColumn("w", F.pow("n", F.lit(float(flatten))))
    else:
        pairs = [F.struct(F.lit("=" + s).alias("key"), F.lit(float(w)).alias("w")) for s, w in weights.items()]
        given = F.aggregate(F.array(*pairs), F.lit(0.0),
                            lambda a, p: a + F.when(p["key"] == F.col("key"), p["w"]).otherwise(0.0))
        weighted = sizes.withColumn("w", given)
    total = weighted.agg(F.sum("w")).scalar()
    shares = weighted.where("w > 0").select(
        F.col("key").alias("source"),
        F.greatest(F.lit(1), F.round(F.col("w") / total * resolution)).cast("long").alias("share"))
    schedule = period_schedule(shares).withColumnRenamed("source", "key")

    number = F.row_number().over(Window.partitionBy("key", "part").orderBy("shuffled", "doc_id"))
    numbered = rows.select("*", number.alias("number")).join(offsets, ["key", "part"]).select(
        "doc_id", "source", "key", (F.col("number") - 1 + F.col("before")).alias("rank")
    ).withColumn("block", F.floor(F.col("rank") / block_size))

    # The first slot that each source can no longer fill; one row per source.
    share = schedule.groupBy("key").agg(F.max("share").alias("share"))
    ends = (
        sizes.join(share, "key")
        .select("key", "share", F.floor(F.col("n") / block_size).alias("block"))
        .withColumn("turn", F.col("block") % F.col("share"))
        .join(schedule.drop("share"), ["key", "turn"])
        .select("key", "share", "period",
                (F.floor(F.col("block") / F.col("share")) * F.col("period") + F.col("slot")).alias("source_end"))
    )
    gone = F.sum("share").over(Window.orderBy("source_end"))
    end = ends.withColumn("gone", gone).where(F.col("gone") > may_run_out * F.col("period")).agg(F.min("source_end")).scalar()
    placed = (
        numbered.join(ends.select("key", "share", "source_end"), "key", "left")
        .withColumn("turn", F.col("block") % F.col("share"))
        .join(schedule.drop("share"), ["key", "turn"], "left")
    )
    slot = F.coalesce(
        F.floor(F.col("block") / F.col("share")) * F.col("period") + F.col("slot"),
        F.lit(1 << 40) + F.col("block"))
    return placed.select(
        "doc_id", "source", F.col("block").cast("long").alias("block"), slot.cast("long").alias("slot"),
        (slot * block_size + F.col("rank") % block_size).cast("long").alias("position"),
        F.coalesce(slot < end, F.lit(False)).alias("in_mix"), F.col("source_end").cast("long").alias("source_end"),
    )
