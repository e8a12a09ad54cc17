"""Order-dependent operators that stay balanced when one group is huge.

A window partitioned by a group key sends each group to one task; a single
patient holding a large share of all stays would then be sorted and scanned
by one core.  These operators split a group by its ordering columns as well
and settle the edges of the parts through a much smaller set of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caretrail.session import ensure_checkpoint_dir

_RANGE = "_range_id"


def _num_ranges(df: DataFrame, num_ranges: int | None) -> int:
    """Explicit count, else ``spark.sql.shuffle.partitions``: the setting a
    deployment sizes to its data so each shuffle partition fits one task."""
    if num_ranges:
        return int(num_ranges)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _ranged(df: DataFrame, sort_cols: Sequence[str], num_ranges: int | None) -> DataFrame:
    n = _num_ranges(df, num_ranges)
    order = [F.col(c).asc_nulls_first() for c in sort_cols]
    return df.repartitionByRange(n, *order).withColumn(_RANGE, F.spark_partition_id())


def _materialize(df: DataFrame) -> DataFrame:
    """Write the range-numbered rows once to the checkpoint folder.

    Range boundaries come from a sample, so two evaluations of the same
    range shuffle may draw different boundaries.  Every consumer of the
    range ids must therefore read one materialization; a reliable checkpoint
    also cuts the lineage, so a lost executor does not force a re-plan.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Persisting first lets the checkpoint write reuse the computed rows
    # instead of recomputing the window stage.
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def with_following(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    carry_cols: Sequence[str],
    prefix: str = "next_",
) -> DataFrame:
    """For each row, the ``carry_cols`` of the following row of the same
    ``group_col`` value in ``order_cols`` order, as ``prefix + name``; null on
    a group's last row and where the group is null.  ``order_cols`` must order
    rows within a group totally.

    A group is split by its first order column, a date for instance.  One
    window finds the following row with the same date; a second one links the
    last row of each date to the first row of the next.  Only those edge rows
    of a group meet in one task, two per date at most, however large the group
    is.  The result is lazy, so unused columns are never read.
    """
    first, order = F.col(order_cols[0]), [F.col(c).asc_nulls_first() for c in order_cols]
    row = F.struct(*[F.col(c).alias(c) for c in carry_cols])
    same_date = Window.partitionBy(group_col, order_cols[0]).orderBy(*order)
    edges = Window.partitionBy(group_col, "_inner").orderBy(*order)
    is_edge = (F.col("_place") == 1) | F.col("_follow").isNull()
    linked = (
        df.withColumn("_follow", F.lead(row).over(same_date))
        .withColumn("_place", F.row_number().over(same_date))
        .withColumn("_inner", F.when(~is_edge, first))
        .withColumn("_follow", F.coalesce("_follow", F.lead(row).over(edges)))
    )
    known = F.col(group_col).isNotNull()
    return linked.select(
        *df.columns, *[F.when(known, F.col("_follow")[c]).alias(prefix + c) for c in carry_cols]
    )


def with_global_rank(
    df: DataFrame,
    order_cols: Sequence[str],
    name: str,
    num_ranges: int | None = None,
) -> DataFrame:
    """Adds ``name``: the 1-based position of each row in ``order_cols`` order
    over the whole frame (a dense, deterministic id when the order is total).

    Each range numbers its rows locally; a per-range offset table (one row
    per range) turns local positions into global ones.
    """
    ranged = _ranged(df, order_cols, num_ranges)
    within = Window.partitionBy(_RANGE).orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    local = _materialize(ranged.withColumn("_local_pos", F.row_number().over(within)))
    sizes = local.groupBy(_RANGE).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_RANGE, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        local.join(F.broadcast(offsets), _RANGE, "left")
        .withColumn(name, (F.col("_offset") + F.col("_local_pos")).cast("long"))
        .drop("_offset", "_local_pos", _RANGE)
    )
