"""From raw documents to a training mix, in five stages.

Every stage takes (spark, docs, sf_dir), where ``docs`` has the columns of the
``documents`` table, and returns what it keeps.  Stages are written as Parquet
and read again, so a lost executor repeats one stage at most and each stage
starts from a plain scan.  Documents without an id go in the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretrail.llm.decontaminate import decontaminate
from caretrail.llm.lines import drop_repeated_lines
from caretrail.llm.mixture import mix_sources
from caretrail.llm.ngram_join import near_duplicates
from caretrail.llm.quality import MIN_WORDS, clean_documents
from caretrail.session import new_work_folder


def _same_columns(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs``, with ``n_chars`` counted again."""
    return changed.select(*(
        F.char_length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in docs.columns))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject poor documents and remove boilerplate lines from the others."""
    return _same_columns(docs, clean_documents(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep a repeated line in the first document that holds it.  A document that
    loses lines and has fewer words left than the quality rules ask for goes:
    it was a copy, and what remains is a scrap."""
    rest = drop_repeated_lines(docs)
    n_words = F.size(F.filter(F.split("text", r"[\x20\x09-\x0D]+", -1), lambda word: word != ""))
    scrap = F.when(F.col("n_lines_dropped") > 0, n_words < MIN_WORDS)
    return _same_columns(docs, rest.where(~F.coalesce(scrap, F.lit(False))))


def ngram_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    later = near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def source_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's ``position`` in the mix of sources, and ``in_mix``."""
    # Repeated rows have a place each.
    copy = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.lit(1)))
    places = mix_sources(docs).select("doc_id", "position", "in_mix").withColumn("_copy", copy)
    return docs.withColumn("_copy", copy).join(places, ["doc_id", "_copy"]).select(*docs.columns, "position", "in_mix")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("n-gram join", ngram_join),
    ("decontamination", decontamination),
    ("source mixture", source_mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
