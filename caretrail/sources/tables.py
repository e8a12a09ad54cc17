"""Delivered tables: Parquet tables in a folder, and files in other formats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caretrail import schemas
from caretrail.sources.csv import read_delivery_csv
from caretrail.sources.files import read_checked_parquet
from caretrail.sources.typing import read_delivery_json

DELIVERY_FORMATS = ("parquet", "csv", "json")

_SCHEMAS = {
    "encounters": schemas.ENCOUNTER_RAW,
    "labs": schemas.LAB_RAW,
    "patients": schemas.PATIENTS,
    "encounter_messages": schemas.ENCOUNTER_MESSAGES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one delivered table; known tables are read with their explicit
    schema so a drifted file fails instead of changing types silently.  A
    table that lacks a column is returned as stored, for its reader to judge:
    the schema would fill the column with nulls."""
    path = table_path(folder, name)
    schema = _SCHEMAS.get(name)
    if schema is not None:
        stored = spark.read.parquet(path)
        if set(schema.names) - set(stored.columns):
            return stored
        return spark.read.schema(schema).parquet(path)
    return spark.read.parquet(path)


def read_delivered_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """The encounters table for an ingest: fails when any of its files lacks a
    required column."""
    path = table_path(folder, "encounters")
    return read_checked_parquet(spark, path, schemas.ENCOUNTER_RAW, schemas.ENCOUNTER_REQUIRED_ON_INGEST)


def read_delivery(
    spark: SparkSession, path: str, schema: StructType, file_format: str, required: Sequence[str] = ()
) -> DataFrame:
    """Delivered files of one table.  CSV files and JSON lines are read with
    ``schema``, and a line that does not fit it stops the read.  Every Parquet
    file must have the ``required`` columns."""
    if file_format == "csv":
        return read_delivery_csv(spark, path, schema)
    if file_format == "json":
        return read_delivery_json(spark, path, schema, keep_malformed=False)
    return read_checked_parquet(spark, path, schema, required)


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Expose frames to SQL text as temporary views, e.g. layer tables under
    names such as ``silver_encounters``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
