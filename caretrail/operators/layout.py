"""Table layout jobs on plain Parquet: file statistics, compaction, clustering.

Each rewrite reads a table and writes the same rows, better arranged, to a
new location; nothing is modified in place.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caretrail.operators.ordered import with_global_rank
from caretrail.sources.writers import ensure_new_location

TARGET_FILE_BYTES = 128 * 1024 * 1024


def file_statistics(df: DataFrame) -> DataFrame:
    """One row: rows, data files and bytes behind a file-based frame, read
    from the per-file metadata Spark exposes (no data columns are scanned)."""
    per_file = df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").alias("file_size"),
    ).groupBy("file_path", "file_size").agg(F.count(F.lit(1)).alias("rows"))
    return per_file.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("file_size"), F.lit(0)).cast("long").alias("bytes"),
    )


def _stats(spark: SparkSession, path: str) -> dict:
    row = file_statistics(spark.read.parquet(path)).first()
    return {"rows": row["rows"], "files": row["files"], "bytes": row["bytes"]}


def _file_count(total_bytes: int, target_bytes: int) -> int:
    return max(1, math.ceil(total_bytes / max(1, target_bytes)))


def compact_table(
    spark: SparkSession,
    source: str,
    target: str,
    target_file_bytes: int = TARGET_FILE_BYTES,
    partition_by: Sequence[str] = (),
) -> dict:
    """Rewrite a table into files of about ``target_file_bytes``.

    The file count comes from the stored size of the input, which is a good
    proxy for the compressed size of the output.  Rows are spread round
    robin, so a key holding a large share of the rows is split over many
    files, and ``maxRecordsPerFile`` caps any single file."""
    ensure_new_location(target, [source])
    before = _stats(spark, source)
    n = _file_count(before["bytes"], target_file_bytes)
    df = spark.read.parquet(source)
    per_file = max(1, math.ceil(before["rows"] / n * 1.25))
    writer = df.repartition(n).write.mode("errorifexists").option("maxRecordsPerFile", per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    after = _stats(spark, target)
    return {
        "rows_before": before["rows"],
        "rows_after": after["rows"],
        "files_before": before["files"],
        "files_after": after["files"],
    }


def _bucketed(df: DataFrame, value: Column, bounds: Sequence[float], name: str) -> DataFrame:
    """Adds ``name``: how many of the ``bounds`` lie below ``value`` (0 for null),
    found by binary search."""
    if not bounds:
        return df.withColumn(name, F.lit(0).cast("long"))
    # Bucketizer counts bounds up to and including the value, so both are negated.
    splits = [-math.inf, *sorted(-b for b in bounds), math.inf]
    search = Bucketizer(splits=splits, inputCol="_negated", outputCol="_above", handleInvalid="keep")
    found = search.transform(df.withColumn("_negated", -value))
    below = F.when(F.col("_negated").isNotNull(), len(bounds) - F.col("_above")).otherwise(0)
    return found.withColumn(name, below.cast("long")).drop("_negated", "_above")


def _with_quantile_bucket(df: DataFrame, source: DataFrame, col: str, bits: int, name: str) -> DataFrame:
    """Adds ``name``, a bucket number in [0, 2^bits) that preserves the order of
    ``col``, to ``df``, which holds the rows of ``source``.

    Numeric and date columns use approximate quantile boundaries (a bounded
    list of 2^bits - 1 values).  Text columns are first replaced by the rank
    of their distinct values, computed without gathering them anywhere; their
    bucket is found once per distinct value."""
    dtype = source.schema[col].dataType
    values, ranks = source.select(col), None
    if isinstance(dtype, T.StringType):
        ranks = with_global_rank(values.filter(F.col(col).isNotNull()).distinct(), [col], "_rank")
        values = values.join(ranks, col)
        value = F.col("_rank").cast("double")
    elif isinstance(dtype, (T.DateType, T.TimestampType)):
        value = F.unix_date(F.col(col).cast("date")).cast("double")
    else:
        value = F.col(col).cast("double")
    n = 2**bits
    probs = [i / n for i in range(1, n)]
    found = values.agg(F.percentile_approx(value, F.array(*[F.lit(p) for p in probs]), 10000)).first()[0]
    bounds = sorted({b for b in found or [] if b is not None})
    if ranks is None:
        return _bucketed(df, value, bounds, name)
    buckets = _bucketed(ranks, value, bounds, name).select(col, name)
    return df.join(buckets, col, "left").withColumn(name, F.coalesce(name, F.lit(0).cast("long")))


def z_value(df: DataFrame, cols: Sequence[str], bits: int = 8) -> DataFrame:
    """Adds ``_zvalue``: the interleaved bits of each column's order bucket."""
    source, names = df, [f"_order_{c}" for c in cols]
    for c, name in zip(cols, names):
        df = _with_quantile_bucket(df, source, c, bits, name)
    z = F.lit(0).cast("long")
    for i in range(bits):
        for j, name in enumerate(names):
            bit = F.shiftright(name, i).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(bit, i * len(cols) + j))
    return df.withColumn("_zvalue", z).drop(*names)


def cluster_table(
    spark: SparkSession,
    source: str,
    target: str,
    cols: Sequence[str],
    target_file_bytes: int = TARGET_FILE_BYTES,
    method: str = "range",
) -> dict:
    """Rewrite a table clustered on ``cols`` in files of about the target size.

    ``range`` sorts on the columns in order (best when filters name the first
    column, as patient lookups do); ``zorder`` interleaves order buckets of
    every column so filters on any of them skip files.  Either way each file
    holds a narrow slice of values, so Parquet min/max statistics let a
    lookup skip the other files and row groups."""
    ensure_new_location(target, [source])
    before = _stats(spark, source)
    n = _file_count(before["bytes"], target_file_bytes)
    df = spark.read.parquet(source)
    columns = df.columns
    if method == "zorder" and len(cols) > 1:
        keyed = z_value(df, cols)
        arranged = keyed.repartitionByRange(n, "_zvalue", *cols).sortWithinPartitions(
            "_zvalue", *cols
        ).select(*columns)
        arranged.write.mode("errorifexists").parquet(target)
    else:
        write_clustered(df, target, cols, n)
    after = _stats(spark, target)
    return {
        "rows_before": before["rows"],
        "rows_after": after["rows"],
        "files_before": before["files"],
        "files_after": after["files"],
    }


def write_clustered(df: DataFrame, target: str, cols: Sequence[str], files: int | None = None) -> None:
    """Write a frame range partitioned and sorted on ``cols``, so each file and
    row group covers a narrow slice of values.  Without ``files``, adaptive
    execution joins neighbouring ranges into files of its advisory size."""
    ranges = df.repartitionByRange(files, *cols) if files else df.repartitionByRange(*cols)
    ranges.sortWithinPartitions(*cols).write.mode("errorifexists").parquet(target)


def layout_report(name: str, result: dict) -> dict:
    """A before/after row with the percentage of files saved."""
    fb, fa = result["files_before"], result["files_after"]
    pct = round((fb - fa) / fb * 100, 2) if fb else None
    return {"table_name": name, **result, "file_reduction_pct": pct}


def files_holding(df: DataFrame, column: str, value: str) -> int:
    """Number of data files holding at least one row with ``column = value``."""
    return (
        df.filter(F.col(column) == F.lit(value))
        .select(F.col("_metadata.file_path").alias("_file"))
        .distinct()
        .count()
    )


def point_lookup_count(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` equals ``value`` (a filter pushed to the Parquet
    scan, so files and row groups whose min/max exclude it are skipped)."""
    return df.filter(F.col(column) == F.lit(value)).agg(F.count(F.lit(1)).alias("row_count"))
