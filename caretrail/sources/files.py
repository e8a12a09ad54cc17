"""Deliveries that consist of many files, each with columns of its own.

Spark gives a folder one schema and fills what a file lacks with nulls.  A file
without a required column would pass unnoticed, so the files are asked one by one
before anything is read.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from caretrail.operators.bronze import MissingColumnsError
from caretrail.sources.csv import read_delivery_csv
from caretrail.sources.typing import read_delivery_json

# Files asked at the same time.
_AT_ONCE = 16


def file_columns(spark: SparkSession, files: Sequence[str], file_format: str) -> dict[str, list[str]]:
    """The columns each file holds itself, in its order.  Only the start or the
    footer of a file is read.  JSON files hold one object per line with nulls
    written out, so the first line names all columns.  Empty text files, which
    hold no rows, are left out."""

    def ask(file: str) -> list[str] | None:
        if file_format == "parquet":
            return spark.read.parquet(file).columns
        line = spark.read.text(file).first()
        if line is None:
            return None
        if file_format == "json":
            return list(json.loads(line[0]))
        return spark.read.option("header", True).option("escape", '"').csv(file).columns

    with ThreadPoolExecutor(_AT_ONCE) as pool:
        found = dict(zip(files, pool.map(ask, files)))
    return {file: columns for file, columns in found.items() if columns is not None}


def require_columns_in_files(columns: dict[str, list[str]], required: Sequence[str]) -> None:
    """Raise when any file lacks a required column (names are case-sensitive)."""
    lacking = {file: missing for file, has in columns.items() if (missing := [c for c in required if c not in has])}
    if lacking:
        file, missing = min(lacking.items())
        raise MissingColumnsError(f"{len(lacking)} delivered files lack required columns, such as {file}: {missing}")


def read_checked_parquet(spark: SparkSession, path: str, schema: T.StructType, required: Sequence[str]) -> DataFrame:
    """Parquet files read with ``schema`` once every file has the required columns."""
    delivered = spark.read.schema(schema).parquet(path)
    require_columns_in_files(file_columns(spark, delivered.inputFiles(), "parquet"), required)
    return delivered


def read_mixed_files(spark: SparkSession, path: str, schema: T.StructType, required: Sequence[str]) -> DataFrame:
    """CSV files with a header line and JSON-lines files below one folder as one
    delivery.  Values go by column name, whatever a file's order; further columns
    are ignored and optional ones may be absent.  Fails when any file lacks a
    required column."""
    files = spark.read.option("recursiveFileLookup", True).text(path).inputFiles()
    of_format = {name: [f for f in files if f.endswith(f".{name}")] for name in ("csv", "json")}
    columns = {name: file_columns(spark, of_format[name], name) for name in of_format}
    require_columns_in_files(columns["csv"] | columns["json"], required)
    types = {f.name: f for f in schema.fields}
    # Files with the same header are read together.
    by_header = defaultdict(list)
    for file, header in columns["csv"].items():
        by_header[tuple(header)].append(file)
    out = read_delivery_json(spark, list(columns["json"]), schema, keep_malformed=False) if columns["json"] else (
        spark.createDataFrame([], schema))
    for header, same in sorted(by_header.items()):
        layout = T.StructType([types.get(c, T.StructField(c, T.StringType())) for c in header])
        part = read_delivery_csv(spark, same, layout).select(*(c for c in schema.names if c in header))
        out = out.unionByName(part, allowMissingColumns=True)
    return out
