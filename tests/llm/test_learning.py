"""What the classifiers may learn from, and how well they judge the rest."""

from __future__ import annotations

import random
import zlib

import pytest

from caretrail.llm import language, runs, toxicity
from caretrail.llm.text import sampled


def prose(rng, letters, n):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def in_part(doc_id, parts, part):
    return zlib.crc32(str(doc_id).encode()) % parts == part


@pytest.fixture()
def folder(spark, scratch_dir):
    """Invented documents.  In the held-out parts the labels and languages are
    all wrong, so a model that had seen them would be confused."""
    rng = random.Random(8)
    docs, labels = [], []
    for i in range(900):
        lang, toxic = rng.choice(["xx", "yy"]), int(rng.random() < 0.3)
        # What tells the classes apart comes late in a long text.
        text = prose(rng, "mnop", 900 if i % 50 == 0 else 5) + " " + prose(rng, {"xx": "abcd", "yy": "defg"}[lang], 40)
        text += " zork quux" * toxic
        docs.append((i, text, lang if not in_part(i, 4, 2) else "wrong", lang, "s"))
        labels.append((i, toxic if not in_part(i, 5, 0) else 1 - toxic, toxic))
    spark.createDataFrame(docs, "doc_id long, text string, lang string, truth string, source string").write.parquet(
        f"{scratch_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int, truth int").write.parquet(f"{scratch_dir}/labels.parquet")
    return scratch_dir


def test_languages_of_held_out_documents(spark, folder):
    truth = {r.doc_id: r.truth for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = runs.document_languages(spark, folder)
    assert got.columns == ["doc_id", "held_out", "lang_pred", "score"]
    rows = [r for r in got.collect() if r.held_out]
    assert {r.doc_id for r in rows} == {i for i in truth if in_part(i, 4, 2)}
    assert sum(r.lang_pred == truth[r.doc_id] for r in rows) >= 0.98 * len(rows)


def test_toxicity_of_held_out_documents(spark, folder):
    truth = {r.doc_id: r.truth for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    got = runs.toxicity_scores(spark, folder)
    assert got.columns == ["doc_id", "held_out", "score", "predicted"]
    rows = [r for r in got.collect() if r.held_out]
    assert {r.doc_id for r in rows} == {i for i in truth if in_part(i, 5, 0)}
    assert sum(r.predicted == truth[r.doc_id] for r in rows) >= 0.98 * len(rows)


def test_samples_are_bounded_and_fixed(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    chosen = {r.doc_id for r in sampled(docs, 300).collect()}
    assert 230 <= len(chosen) <= 370
    assert chosen == {r.doc_id for r in sampled(docs.repartition(7), 300).collect()}
    assert sampled(docs, 900).count() == 900
    for plan in (language.train(docs, 100), toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"), 100)):
        assert plan is not None
