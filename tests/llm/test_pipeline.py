"""The stages of the corpus pipeline, each on what its predecessor kept."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.conftest import scale_folder


def test_stages_keep_columns_and_add_no_documents(spark, scratch_dir):
    folder = scale_folder("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{scratch_dir}/{number}")
        docs = spark.read.parquet(f"{scratch_dir}/{number}")
        kept = [r.doc_id for r in docs.select("doc_id").collect()]
        assert docs.columns[: len(columns)] == columns
        assert set(kept) <= ids and len(kept) == len(set(kept)) and len(kept) > 100
        ids = set(kept)
    assert docs.columns == [*columns, "position", "in_mix"]


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def test_stages_remove_what_they_should(spark, scratch_dir):
    """Invented documents: near copies, a benchmark item, poor texts, odd rows."""
    rng = random.Random(1)
    original, item = [prose(rng, 9) for _ in range(12)], prose(rng, 40)
    rows = [(i, prose(rng, 150), "en", f"s{i % 3}") for i in range(100)]
    for i in range(30):
        k = rng.randrange(1, 12)
        rows.append((200 + i, "\n".join([*original[:k], original[k] + " edited", *original[k + 1 :]]), "en", "s1"))
    whole = prose(rng, 200).split()
    rows += [(400 + i, " ".join([*whole[: 6 * i], "edited", *whole[6 * i + 1 :]]), "en", "s2") for i in range(30)]
    rows += [(300, f"{prose(rng, 60)} {item} {prose(rng, 60)}", "en", None), (301, None, None, None), (302, "", "en", "s2"),
             (303, "too short", "en", "s2"), rows[5], rows[5], (None, prose(rng, 100), "en", "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    got = corpus_pipeline.run(spark, scratch_dir).collect()
    ids = [r.doc_id for r in got]
    assert set(ids) >= set(range(100))
    assert len([i for i in ids if 200 <= i < 230]) == len([i for i in ids if 400 <= i < 430]) == 1
    assert not {300, 301, 302, 303, None} & set(ids)
    assert len({r.position for r in got}) == len(got) <= 104


def test_stages_take_empty_tables(spark, scratch_dir):
    schema = "doc_id long, text string, lang string, source string"
    spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).collect() == []


def test_texts_are_cut_once_though_scraps_are_filtered(spark):
    docs = spark.createDataFrame(
        [(k, f"a line that both documents hold\nand one of its own {k}", "web", "en", 50) for k in range(2)],
        "doc_id long, text string, source string, lang string, n_chars long")
    plan = corpus_pipeline.line_dedup(spark, docs, "")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("_rest_of_text(") == 1
