"""Keeping the latest version of each record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def version_order(
    raw_columns: Sequence[str], key: str, time_col: str = "received_at"
) -> list[str]:
    """Columns that rank two versions of a key: arrival time first, then the
    remaining raw columns in table order."""
    return [time_col] + [c for c in raw_columns if c not in (key, time_col)]


def latest_keyed_versions(
    df: DataFrame,
    key: str,
    raw_columns: Sequence[str],
    time_col: str = "received_at",
    tie_breakers: Sequence[Column] = (),
) -> DataFrame:
    """One row per non-null ``key``: the greatest version.

    Versions are ranked by ``time_col``, then by the other raw columns in
    table order, each descending with nulls last; ``tie_breakers`` (sort
    expressions) settle rows whose raw columns are all equal.

    The window is partitioned by the key alone, so the result stays hash
    partitioned on the key and a later join or grouping on it needs no
    second shuffle.  ``row_number() == 1`` lets Spark plan a partial group
    limit before the shuffle, so repeated copies of a hot key are reduced on
    the map side.
    """
    k = F.col(key)
    order = [F.col(c).desc_nulls_last() for c in version_order(raw_columns, key, time_col)]
    by_key = Window.partitionBy(k).orderBy(*order, *tie_breakers)
    return (
        df.filter(k.isNotNull())
        .withColumn("_version_rank", F.row_number().over(by_key))
        .filter(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def distinct_unkeyed_rows(
    df: DataFrame,
    key: str,
    raw_columns: Sequence[str],
    tie_breakers: Sequence[Column] = (),
) -> DataFrame:
    """Rows with a null ``key``, once per distinct raw row (``tie_breakers``
    choose among copies).  Partitioned by the whole raw row, so null keys
    never pile onto one task; the Parquet filter on the null key skips every
    row group without nulls."""
    k = F.col(key)
    by_row = Window.partitionBy(*[F.col(c) for c in raw_columns]).orderBy(
        *(list(tie_breakers) or [F.lit(1)])
    )
    return (
        df.filter(k.isNull())
        .withColumn("_version_rank", F.row_number().over(by_row))
        .filter(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def latest_versions(
    df: DataFrame,
    key: str,
    raw_columns: Sequence[str],
    time_col: str = "received_at",
    tie_breakers: Sequence[Column] = (),
) -> DataFrame:
    """The latest version of every non-null key plus each distinct null-key
    raw row once, in one pass over ``df``.

    Same rows as :func:`latest_keyed_versions` and
    :func:`distinct_unkeyed_rows` together.  A row without a key is dealt by
    its whole content, so null keys spread over all tasks."""
    k = F.col(key)
    order = [F.col(c).desc_nulls_last() for c in version_order(raw_columns, key, time_col)]
    whole_row = F.when(k.isNull(), F.struct(*raw_columns))
    versions = Window.partitionBy(k, whole_row).orderBy(*order, *tie_breakers)
    return (
        df.withColumn("_version_rank", F.row_number().over(versions))
        .filter(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def earliest_versions(
    df: DataFrame, key: str, raw_columns: Sequence[str], time_col: str = "received_at"
) -> DataFrame:
    """One row per non-null ``key``: the first delivery (smallest ``time_col``;
    ties by the other raw columns descending, nulls last).  Null keys dropped."""
    others = [c for c in raw_columns if c not in (key, time_col)]
    order = [F.col(time_col).asc_nulls_last()] + [F.col(c).desc_nulls_last() for c in others]
    w = Window.partitionBy(key).orderBy(*order)
    return (
        df.filter(F.col(key).isNotNull())
        .withColumn("_delivery_rank", F.row_number().over(w))
        .filter(F.col("_delivery_rank") == 1)
        .drop("_delivery_rank")
    )
