"""One standard spelling for each hospital and diagnosis name."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

NAME_FIELDS = ("hospital", "diagnosis")

# The characters with Unicode's White_Space property.
_SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def fold_name(text: str) -> str:
    """The text without accents, in lower case, with single inner spaces."""
    plain = "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn")
    return _SPACES.sub(" ", plain.lower()).strip(" ")


@F.pandas_udf(StringType())
def _folded(texts: pd.Series) -> pd.Series:
    return texts.map(fold_name)


def standard_names(rows: DataFrame, fields: tuple[str, ...] = NAME_FIELDS) -> DataFrame:
    """(field_name, raw_value, standard_value, row_count) for every distinct text
    of the fields.  Texts that fold alike are one name; its most frequent spelling
    is the standard, ties going to the smallest.  Only distinct texts are folded."""
    texts = rows.select(F.inline(F.array(*(
        F.struct(F.lit(f).alias("field_name"), F.col(f).alias("raw_value")) for f in fields))))
    counts = texts.where("raw_value is not null").groupBy("field_name", "raw_value").agg(
        F.count(F.lit(1)).alias("row_count"))
    spellings = Window.partitionBy("field_name", "name").orderBy(F.col("row_count").desc(), "raw_value")
    return counts.withColumn("name", _folded("raw_value")).select(
        "field_name", "raw_value", F.first("raw_value").over(spellings).alias("standard_value"), "row_count")


def with_standard_names(stays: DataFrame, names: DataFrame, fields: tuple[str, ...] = NAME_FIELDS) -> DataFrame:
    """``stays`` with the standard spelling in each field; texts that ``names``
    does not list stay."""
    out = stays
    for field in fields:
        of_field = names.where(F.col("field_name") == field).select(
            F.col("raw_value").alias(field), F.col("standard_value").alias("_standard"))
        out = out.join(of_field, field, "left").withColumn(field, F.coalesce("_standard", field)).drop("_standard")
    return out.select(*stays.columns)
