"""Writing layer tables to Parquet.

Plain Parquet has no transactions: overwriting a path while reading it
destroys the input.  Every rewrite therefore goes to a new location, and a
job refuses an output path that overlaps any of its inputs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _norm(path: str) -> str:
    return path.rstrip("/") + "/"


def ensure_new_location(output: str, inputs: Sequence[str]) -> None:
    """Refuse an output that equals, contains or lies inside an input path."""
    out = _norm(output)
    for src in inputs:
        s = _norm(src)
        if out.startswith(s) or s.startswith(out):
            raise ValueError(f"output {output!r} overlaps input {src!r}")


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    max_records_per_file: int | None = None,
) -> None:
    """Write a table; partitioned writes are rebalanced on the partition
    columns so each folder gets few files of about the advisory partition
    size, while adaptive execution splits a hot partition value over
    several tasks instead of one."""
    out = df
    if partition_by:
        out = out.hint("rebalance", *partition_by)
    writer = out.write.mode(mode)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_run(df: DataFrame, path: str, column: str, run_ts: datetime) -> None:
    """Write one run's rows into its partition of the table at ``path``.

    ``column`` holds ``run_ts`` in every row.  What an earlier run with the
    same time wrote there is replaced, also when ``df`` is empty; partitions of
    other runs stay."""
    value = run_ts.strftime("%Y-%m-%d %H%%3A%M%%3A%S")
    if run_ts.microsecond:
        value += f".{run_ts.microsecond:06d}".rstrip("0")
    df.drop(column).hint("rebalance").write.mode("overwrite").parquet(f"{path}/{column}={value}")


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df``; other partitions of
    the table stay.  Used so a rerun replaces its own run's rows."""
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_quarantine(
    rejected: DataFrame, path: str, reason: str, run_ts_col
) -> int:
    """Append rejected rows with ``quarantine_reason`` and
    ``quarantine_timestamp``, partitioned by the timestamp; a rerun with the
    same run time replaces its own partition.  Returns the number of rows
    written (counted during the write); empty input writes nothing."""
    from pyspark.sql import Observation

    obs = Observation("quarantine")
    tagged = rejected.withColumn("quarantine_reason", F.lit(reason)).withColumn(
        "quarantine_timestamp", run_ts_col
    )
    replace_partitions(
        tagged.observe(obs, F.count(F.lit(1)).alias("rows")), path, ["quarantine_timestamp"]
    )
    return int(obs.get["rows"])
