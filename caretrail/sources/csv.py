"""Delivered CSV files: read with an explicit schema, header checked by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caretrail import schemas

# Text layout of dates and timestamps in delivered files (UTC, microseconds).
DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_NULL_MARKER = "\u0000"


def read_delivery_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    timestamp_format: str = TIMESTAMP_FORMAT,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files with a header line using ``schema``.

    The header of every file must name the schema's columns in order
    (``enforceSchema`` off), so a file with other columns is refused instead
    of being read by position.  An unquoted empty field is null; a quoted
    empty field ("") is the empty string.  Malformed rows fail the read.

    With ``multi_line`` fields may hold line breaks, and each file is read by
    one task; turn it off for very large files without such fields, which
    are then split.
    """
    # The CSV parser turns an unquoted empty field into ``nullValue`` and a
    # quoted one into ``emptyValue``; Spark then maps ``nullValue`` to null.
    # A marker that cannot occur in text keeps the two apart.
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("nullValue", _NULL_MARKER)
        .option("emptyValue", "")
        .option("dateFormat", DATE_FORMAT)
        .option("timestampFormat", timestamp_format)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_delivery_csv(df: DataFrame, path: str, max_records: int = 250_000) -> None:
    """Write rows as delivered CSV, in files of at most ``max_records`` rows, as
    one task may have to read a whole file: header line, nulls
    as unquoted empty fields, empty strings as "", text untrimmed, timestamps
    with microseconds."""
    (
        df.write.option("header", True)
        .option("maxRecordsPerFile", max_records)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("dateFormat", DATE_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("escape", '"')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .mode("errorifexists")
        .csv(path)
    )


def read_lab_csv(spark: SparkSession, path: str) -> DataFrame:
    """Lab deliveries as CSV with the raw lab schema."""
    return read_delivery_csv(spark, path, schemas.LAB_RAW)
