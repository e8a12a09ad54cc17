"""Typed schema enforcement for deliveries read as text, and JSON deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caretrail.sources.csv import DATE_FORMAT, TIMESTAMP_FORMAT


def _typed(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.DateType):
        return F.try_to_date(text, DATE_FORMAT)
    if isinstance(dtype, T.TimestampType):
        return F.coalesce(
            F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT)), F.try_to_timestamp(text)
        )
    return text.try_cast(dtype)


def enforce_schema(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast text columns to ``schema``'s types without failing the job.

    Adds ``type_errors``: the names of the columns whose non-null text did
    not convert (empty when the row is fully typed), so bad rows can be
    quarantined instead of silently becoming nulls."""
    typed = [_typed(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields]
    errors = F.filter(
        F.array(
            *[
                F.when(F.col(f.name).isNotNull() & _typed(F.col(f.name), f.dataType).isNull(), F.lit(f.name))
                for f in schema.fields
            ]
        ),
        lambda x: x.isNotNull(),
    )
    return raw.select(*typed, errors.alias("type_errors"))


def read_delivery_json(
    spark: SparkSession, path: str | list[str], schema: T.StructType, keep_malformed: bool = True
) -> DataFrame:
    """Read JSON-lines deliveries with an explicit schema.  Malformed lines
    are kept with null fields and their text in ``_corrupt_record``, or fail
    the read when ``keep_malformed`` is off."""
    corrupt = [T.StructField("_corrupt_record", T.StringType())] if keep_malformed else []
    return (
        spark.read.schema(T.StructType(schema.fields + corrupt))
        .option("mode", "PERMISSIVE" if keep_malformed else "FAILFAST")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("dateFormat", DATE_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .json(path)
    )


def write_delivery_json(df: DataFrame, path: str) -> None:
    """Write rows as delivered JSON lines, nulls written out."""
    (
        df.write.option("ignoreNullFields", False)
        .option("dateFormat", DATE_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .mode("errorifexists")
        .json(path)
    )
