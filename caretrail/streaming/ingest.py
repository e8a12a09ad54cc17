"""Streaming ingest: arriving records upserted into bronze, restartable.

Bronze is kept as an append-only log of micro-batches plus a
latest-version view.  Each micro-batch writes its rows (with audit columns)
into its own ``batch_id=<n>`` folder, replacing that folder if the batch is
replayed after a failure, so the sink is idempotent and the stream's
checkpoint gives exactly-once results.  Reading bronze resolves the latest
version per key, which is the same upsert rule the batch ingest applies;
because that rule is order-independent, the log can be compacted at any time
without changing the view.  A micro-batch costs work proportional to its
own size, never to the size of bronze.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from caretrail import schemas
from caretrail.functions.time import now_utc
from caretrail.operators.bronze import add_audit_columns
from caretrail.operators.dedup import latest_versions
from caretrail.sources import messages as MSG


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def log_writer(
    log_root: str,
    columns: Sequence[str],
    clock: Callable[[], datetime] = now_utc,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each micro-batch to the log."""

    def write(batch: DataFrame, batch_id: int) -> None:
        stamped = add_audit_columns(batch.select(*columns), clock())
        stamped.write.mode("overwrite").parquet(_batch_folder(log_root, batch_id))

    return write


def read_latest(
    spark: SparkSession,
    log_root: str,
    key: str,
    raw_columns: Sequence[str],
    schema: StructType | None = None,
) -> DataFrame:
    """The bronze view of a log: the latest version of each key."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    log = reader.parquet(log_root)
    if "batch_id" in log.columns:
        log = log.drop("batch_id")
    return latest_versions(log, key, raw_columns)


def _stream(
    spark: SparkSession,
    source_path: str,
    schema: StructType,
    checkpoint: str,
    handler: Callable[[DataFrame, int], None],
    available_now: bool,
    max_files_per_trigger: int | None,
    file_glob: str | None = None,
) -> StreamingQuery:
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source_path).writeStream.foreachBatch(handler).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_encounter_stream(
    spark: SparkSession,
    source_path: str,
    bronze_log: str,
    checkpoint: str,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> StreamingQuery:
    """Upsert encounter files arriving in the folder ``source_path`` (those
    matching ``file_glob``, if given) into bronze."""
    handler = log_writer(bronze_log, schemas.ENCOUNTER_COLUMNS)
    return _stream(
        spark, source_path, schemas.ENCOUNTER_RAW, checkpoint, handler, available_now, max_files_per_trigger, file_glob
    )


def start_lab_stream(
    spark: SparkSession,
    source_path: str,
    bronze_log: str,
    checkpoint: str,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> StreamingQuery:
    """Upsert lab result files arriving under ``source_path`` into bronze labs."""
    handler = log_writer(bronze_log, schemas.LAB_COLUMNS)
    return _stream(
        spark, source_path, schemas.LAB_RAW, checkpoint, handler, available_now, max_files_per_trigger, file_glob
    )


def bronze_encounters_view(spark: SparkSession, bronze_log: str) -> DataFrame:
    return read_latest(spark, bronze_log, "encounter_id", schemas.ENCOUNTER_COLUMNS).select(
        *schemas.BRONZE_ENCOUNTER_COLUMNS
    )


def bronze_labs_view(spark: SparkSession, bronze_log: str) -> DataFrame:
    return read_latest(spark, bronze_log, "lab_id", schemas.LAB_COLUMNS).select(
        *schemas.BRONZE_LAB_COLUMNS
    )


# Columns of a parsed feed message kept in the bronze log.
MESSAGE_LOG_COLUMNS = MSG.PARSED_COLUMNS


def message_writer(
    log_root: str, quarantine_root: str, clock: Callable[[], datetime] = now_utc
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that parses a batch of feed messages once,
    sends rejects to quarantine and appends typed rows to the log."""

    def write(batch: DataFrame, batch_id: int) -> None:
        run_ts = clock()
        tagged = MSG.tag_messages(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rejected = tagged.filter(F.col("reject_reason").isNotNull())
            MSG.rejected_messages(rejected.drop("_doc", "reject_reason"), run_ts).write.mode(
                "overwrite"
            ).parquet(_batch_folder(quarantine_root, batch_id))
            good = tagged.filter(F.col("reject_reason").isNull()).drop("_doc", "reject_reason")
            add_audit_columns(MSG.parse_messages(good), run_ts).write.mode("overwrite").parquet(
                _batch_folder(log_root, batch_id)
            )
        finally:
            tagged.unpersist()

    return write


def start_message_stream(
    spark: SparkSession,
    source_path: str,
    bronze_log: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> StreamingQuery:
    """Stream the JSON encounter feed into bronze and quarantine."""
    handler = message_writer(bronze_log, quarantine)
    return _stream(
        spark, source_path, schemas.ENCOUNTER_MESSAGES, checkpoint, handler, available_now, max_files_per_trigger, file_glob
    )


def latest_messages(spark: SparkSession, bronze_log: str) -> DataFrame:
    """The latest parsed message per encounter id (greatest arrival, then
    greatest message id); messages without an id are all kept."""
    log = spark.read.parquet(bronze_log)
    if "batch_id" in log.columns:
        log = log.drop("batch_id")
    k = F.col("encounter_id")
    w = Window.partitionBy(k, F.when(k.isNull(), F.col("message_id"))).orderBy(
        F.col("received_at").desc_nulls_last(), F.col("message_id").desc()
    )
    return (
        log.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
        .select(*MESSAGE_LOG_COLUMNS)
    )
