"""File-by-file encounter ingest that resumes after a stop.

A ledger records every applied file.  Each call looks up which delivered files
it lacks, also those delivered since, and applies them in order of their
earliest arrival, then name.  Each write covers some files: their rows go to a
folder of the bronze log and into the next version of the bronze table, and
then each file is recorded.  After a stop between those steps the files are
still unrecorded and the same folders are written again, so nothing is lost or
applied twice.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail import schemas
from caretrail.functions.time import now_utc
from caretrail.operators.bronze import add_audit_columns, require_columns, upsert
from caretrail.operators.ordered import with_global_rank
from caretrail.session import path_exists


def pending_files(deliveries: DataFrame, applied: DataFrame | None, files_per_write: int) -> DataFrame:
    """(source_file, first_received, step) of the delivered files that are not
    ``applied``; ``step`` counts the writes from 0."""
    files = deliveries.groupBy("source_file").agg(F.min("received_at").alias("first_received"))
    if applied is not None:
        files = files.join(applied.select("source_file"), "source_file", "left_anti")
    ranked = with_global_rank(files, ["first_received", "source_file"], "_order")
    return ranked.select(
        "source_file", "first_received",
        F.floor((F.col("_order") - 1) / F.lit(files_per_write)).cast("long").alias("step"),
    )


def resume_ingest(
    spark: SparkSession,
    deliveries: DataFrame,
    root: str,
    files_per_batch: int = 1,
    max_batches: int | None = None,
    clock: Callable[[], datetime] = now_utc,
) -> int:
    """Apply the delivered files not yet recorded in ``root``'s ledger,
    ``files_per_batch`` to a write.

    ``max_batches`` stops after that many writes (a controlled stop).
    Returns the number of writes of this call."""
    require_columns(deliveries, schemas.ENCOUNTER_REQUIRED_ON_INGEST)
    ledger_path = f"{root}/ledger"
    applied = spark.read.parquet(ledger_path) if path_exists(spark, ledger_path) else None
    last = applied.agg(F.max("batch_seq")).first()[0] if applied is not None else None
    first = 0 if last is None else int(last) + 1
    pending = pending_files(deliveries, applied, files_per_batch)
    steps = pending.agg(F.max("step")).first()[0]
    steps = 0 if steps is None else int(steps) + 1
    steps = steps if max_batches is None else min(steps, max_batches)
    for step in range(steps):
        seq = first + step
        files = pending.filter(F.col("step") == step).drop("step")
        rows = deliveries.select(*schemas.ENCOUNTER_COLUMNS).join(files, "source_file", "left_semi")
        log = f"{root}/log/batch_seq={seq}"
        add_audit_columns(rows.select(*schemas.ENCOUNTER_COLUMNS), clock()).write.mode("overwrite").parquet(log)
        stored = spark.read.parquet(_bronze(root, seq - 1)) if seq else None
        bronze = upsert(stored, spark.read.parquet(log), "encounter_id", schemas.ENCOUNTER_COLUMNS)
        bronze.write.mode("overwrite").parquet(_bronze(root, seq))
        files.withColumn("applied_at", F.current_timestamp()).write.mode("overwrite").parquet(
            f"{ledger_path}/batch_seq={seq}")
    return steps


def _bronze(root: str, seq: int) -> str:
    return f"{root}/bronze/version={seq}"


def resumed_bronze(spark: SparkSession, root: str) -> DataFrame:
    """The bronze table after the last recorded write."""
    last = spark.read.parquet(f"{root}/ledger").agg(F.max("batch_seq")).first()[0]
    return spark.read.parquet(_bronze(root, int(last)))
