"""Referential integrity: splitting rows by whether their parent exists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tag_known(child: DataFrame, parent: DataFrame, key: str, name: str = "is_known") -> DataFrame:
    """Adds ``name``: true when ``key`` matches a parent row (exact text).

    The parent is reduced to distinct non-null keys before a left join, so
    child rows are never multiplied."""
    keys = (
        parent.select(key)
        .filter(F.col(key).isNotNull())
        .distinct()
        .withColumn(name, F.lit(True))
    )
    return child.join(keys, key, "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def split_referential(child: DataFrame, parent: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(rows whose key has a parent, rows without): a semi and an anti join."""
    keys = parent.select(key).filter(F.col(key).isNotNull())
    return child.join(keys, key, "left_semi"), child.join(keys, key, "left_anti")
