"""Standard runs of the corpus operators over a folder of tables.

Each function takes (spark, folder), reads whole tables and returns one
digest row per document or page.
"""

from __future__ import annotations

import secrets as secrets_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import decontaminate, divergence, language, lines, mixture, ngram_join, pseudonyms, quality, repeats
from . import secrets, toxicity, urls

# Host and path prefixes with their verdicts.
URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return ngram_join.near_duplicates(_table(spark, folder, "documents"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps when lines repeated across documents go."""
    documents = _table(spark, folder, "documents").select(
        "doc_id", "text",
        F.size(F.split(F.coalesce("text", F.lit("")), "\n", -1)).cast("long").alias("n_lines"))
    return lines.drop_repeated_lines(documents).select(
        "doc_id", "n_lines", F.col("n_lines_dropped").alias("n_dropped"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in a mix of the sources."""
    return mixture.mix_sources(_table(spark, folder, "documents"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures and verdict of every document."""
    return quality.quality_report(_table(spark, folder, "documents"))


def pseudonymised_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every text with personal data replaced by pseudonyms.

    The key comes from ``spark.caretrail.pseudonymKey``.  Without it a random one
    is drawn and forgotten: pseudonyms then link documents of this run alone.
    """
    key = spark.conf.get("spark.caretrail.pseudonymKey", None) or secrets_module.token_hex(32)
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(documents, key)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for the url of every page."""
    return urls.judge_urls(_table(spark, folder, "pages"), URL_RULES).drop("purity")


def _hash_part(parts: int):
    """Remainder of the CRC-32 of the document id, for fixed data splits."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontaminate.benchmark_passages(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    documents = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").select("doc_id", "toxic").where(_hash_part(5) != 0)
    model = toxicity.train(documents, labels)
    return toxicity.score_documents(documents, model).select(
        "doc_id", (_hash_part(5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps when all repeated 400-byte strings go."""
    kept = repeats.remove_repeats(_table(spark, folder, "documents"), 400, keep_first=False)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    documents = _table(spark, folder, "documents")
    model = language.train(documents.where(_hash_part(4) != 2))
    return language.identify(documents, model).select(
        "doc_id", (_hash_part(4) == 2).alias("held_out"), "lang_pred", "score")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the vocabularies of the sources of each language differ."""
    return divergence.source_divergence(_table(spark, folder, "documents"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords and keys in every document.  A source is taken for an owner and
    each of its documents for a repository."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    of_kind = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(of_kind(k).alias(f"n_{name}") for k, name in enumerate(secrets.BASE_KINDS)),
        F.sha2(secrets.spans_text(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        secrets.spans_text(F.array_sort(F.concat("base", "added"))).alias("spans"), "n_copied")
