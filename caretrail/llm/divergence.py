"""How the vocabulary of each source differs from that of the others.

Tasks count terms with Arrow kernels alone: lower-case, split, dictionary-encode
and hash-group whole batches of texts.  Spark adds the partial counts up and
deals the terms of each language into shards.  Within a shard, the frequencies
of all sources form one matrix, whose column differences are summed over shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .text import CHUNK_BYTES, prepare_session, text_chunks

# Everything in ASCII that is no letter separates terms.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
_IS_SEPARATOR = np.zeros(256, dtype=bool)
_IS_SEPARATOR[:128] = [not chr(c).isalpha() for c in range(128)]

# Frequencies are whole numbers of this part of one.
SCALE = 10**9

# Partial counts a task holds before it adds them up, and before it passes them on.
_MERGE_ROWS = 400_000
_PASS_ON_ROWS = 200_000
_MATRIX_CELLS = 4_000_000

# Terms in a shard; every shard gives a row for each pair of sources.
_SHARD_TERMS = 20_000


def _pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets that also cut long texts between terms, and each piece's text."""
    cuts = [offsets]
    for lo, hi in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        at = lo + CHUNK_BYTES
        while at < hi:
            gap = np.flatnonzero(_IS_SEPARATOR[data[at : at + CHUNK_BYTES]])
            if len(gap):
                cuts.append(np.array([at + gap[0]]))
                at += int(gap[0])
            at += CHUNK_BYTES
    if len(cuts) == 1:
        return offsets, np.arange(len(offsets) - 1)
    # Stable, so that an empty text keeps its two equal offsets.
    every = np.sort(np.concatenate(cuts), kind="stable")
    return every, np.searchsorted(offsets, every[:-1], side="right") - 1


def _terms_per_text(data: np.ndarray, offsets: np.ndarray) -> pa.Table:
    """(row, term, n): how often each text of a chunk has each of its terms."""
    bounds, owner = _pieces(data, offsets)
    parts, first = [], 0
    while first < len(owner):
        last = int(np.searchsorted(bounds, bounds[first] + 2 * CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(owner))
        lo, hi = bounds[first], bounds[last]
        texts = pa.StringArray.from_buffers(
            last - first, pa.py_buffer((bounds[first : last + 1] - lo).astype(np.int32)),
            pa.py_buffer(np.ascontiguousarray(data[lo:hi])))
        lists = pc.split_pattern_regex(pc.ascii_lower(texts), pattern=SEPARATORS)
        row = pa.array(owner[first:last]).take(pc.list_parent_indices(lists))
        words = pc.list_flatten(lists).dictionary_encode()
        found = pa.table({"row": row, "code": words.indices, "one": pa.repeat(pa.scalar(1), len(row))})
        counts = found.group_by(["row", "code"], use_threads=False).aggregate([("one", "sum")])
        term = words.dictionary.take(counts["code"].combine_chunks())
        parts.append(pa.table({"row": counts["row"], "term": term, "n": counts["one_sum"]}))
        first = last
    whole = pa.concat_tables(parts)
    if len(parts) > 1:
        whole = whole.group_by(["row", "term"], use_threads=False).aggregate([("n", "sum")]).rename_columns(
            ["row", "term", "n"])
    return whole.filter(pc.not_equal(whole["term"], ""))


def _merged(tables: list[pa.Table]) -> pa.Table:
    names = ["lang", "source", "term", "n", "docs"]
    sums = pa.concat_tables(tables).group_by(names[:3], use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
    return sums.select([*names[:3], "n_sum", "docs_sum"]).rename_columns(names)


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, occurrences, documents) over a task's texts; a term
    may come more than once when the vocabulary outgrows the task's memory."""
    held, rows = [], 0
    for batch in batches:
        for part, data, offsets in text_chunks(batch):
            terms = _terms_per_text(data, offsets)
            group = pa.table({"lang": batch.column(0)[part], "source": batch.column(1)[part]}).take(
                terms["row"].combine_chunks())
            held.append(_merged([pa.table({
                "lang": group["lang"], "source": group["source"], "term": terms["term"], "n": terms["n"],
                "docs": pa.repeat(pa.scalar(1), len(terms))})]))
            rows += held[-1].num_rows
            if rows > _MERGE_ROWS:
                held = [_merged(held)]
                rows = held[0].num_rows
                if rows > _PASS_ON_ROWS:
                    yield from held[0].to_batches(max_chunksize=1 << 16)
                    held, rows = [], 0
    if held:
        yield from _merged(held).to_batches(max_chunksize=1 << 16)


def _frequency(counts: np.ndarray, total: np.ndarray, n_terms: int, smoothing: int) -> np.ndarray:
    """1 + floor(SCALE * (count + smoothing) / (total + smoothing * n_terms)),
    by long division, as the product can exceed 64 bits."""
    below = total + smoothing * n_terms
    out, rest = np.divmod(counts + smoothing, below)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, below)
        out = out * 1000 + digit
    return out + 1


def _shard_values(smoothing: int, top: int):
    """Differences within one shard of a language's terms."""

    def run(terms: pa.Table, groups: pa.Table) -> pa.Table:
        order = pc.sort_indices(groups["source"])
        lang, sources = groups["lang"][0].as_py(), groups["source"].take(order).combine_chunks()
        totals, n_terms = groups["total"].take(order).to_numpy(), groups["n_terms"][0].as_py()
        pairs = np.zeros((len(sources), len(sources)), np.int64)
        out = []
        terms = terms.take(pc.sort_indices(terms["term"])) if len(terms) else terms
        step = max(_MATRIX_CELLS // len(sources), 1)
        for first in range(0, len(terms), step):
            part = terms.slice(first, step).combine_chunks()
            lists = part["counts"].combine_chunks()
            cells = lists.flatten()
            counts = np.zeros((len(part), len(sources)), np.int64)
            counts[pc.list_parent_indices(lists).to_numpy(),
                   pc.index_in(cells.field("source"), value_set=sources).to_numpy()] = cells.field("n").to_numpy()
            p = _frequency(counts, totals, n_terms, smoothing)
            whole = _frequency(counts.sum(axis=1), totals.sum(), n_terms, smoothing)
            for k in range(len(sources)):
                pairs[k] += np.abs(p - p[:, k : k + 1]).sum(axis=0)
                more = np.flatnonzero((counts[:, k] > 0) & (p[:, k] > whole))
                value = p[more, k] - whole[more]
                # Terms are in order, so a stable sort settles ties.
                best = np.argsort(-value, kind="stable")[:top]
                out.append(pa.table({
                    "source": pa.repeat(sources[k], len(best)), "part": pa.repeat("term", len(best)),
                    "item": part["term"].take(pa.array(more[best])).combine_chunks(), "value": pa.array(value[best])}))
        if len(terms) or groups["shard"][0].as_py() == 0:
            a, b = np.nonzero(~np.eye(len(sources), dtype=bool))
            out.append(pa.table({
                "source": sources.take(pa.array(a)), "part": pa.repeat("pair", len(a)),
                "item": sources.take(pa.array(b)), "value": pa.array(pairs[a, b])}))
        if not out:
            return pa.table({c: pa.array([], t) for c, t in [
                ("lang", pa.string()), ("source", pa.string()), ("part", pa.string()), ("item", pa.string()),
                ("value", pa.int64())]})
        found = pa.concat_tables(out)
        return found.add_column(0, "lang", pa.repeat(pa.scalar(lang, pa.string()), len(found)))

    return run


def term_counts(documents: DataFrame, min_documents: int) -> DataFrame:
    """(lang, term, counts) of every term that at least ``min_documents``
    documents of its language hold; ``counts`` lists (source, n)."""
    prepare_session(documents.sparkSession)
    texts = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    partial = texts.mapInArrow(_partial_counts, "lang string, source string, term string, n long, docs long")
    # Dealt once by language and term; both sums reuse it.
    return (
        partial.repartition("lang", "term")
        .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .groupBy("lang", "term").agg(
            F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
        .where(F.col("docs") >= min_documents).select("lang", "term", "counts")
    )


def source_divergence(
    documents: DataFrame, min_documents: int = 30, smoothing: int = 5, top_terms: int = 50
) -> DataFrame:
    """Compare the sources of each language by the frequency of its terms.

    Terms are runs of letters (every character outside ASCII counts as one)
    with A-Z lower-cased; a language keeps those that ``min_documents`` of its
    documents hold.  Frequencies are smoothed by ``smoothing`` occurrences and
    exact whole numbers of a billionth.  Rows are (lang, source, part, item,
    value, rank): ``pair`` ranks every other source of the language by the sum
    of frequency differences, ``term`` the ``top_terms`` terms that the source
    uses more often than its language does.

    Null languages, sources and texts count as empty; a source without any kept
    term is still compared; repeated rows count as often as they stand there.
    The result has a row for each pair of sources, so their number per language
    should be in the thousands at most.
    """
    kept = term_counts(documents, min_documents).checkpoint()
    groups = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")))
    totals = kept.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"))
    shards = 1 + kept.count() // _SHARD_TERMS
    zero = F.lit(0).cast("long")
    spread = (
        groups.distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
        .select("lang", "source", F.coalesce("total", zero).alias("total"), F.coalesce("n_terms", zero).alias("n_terms"),
                F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    )
    dealt = kept.withColumn("shard", F.pmod(F.xxhash64("term"), F.lit(shards)).cast("int"))
    values = dealt.groupBy("lang", "shard").cogroup(spread.groupBy("lang", "shard")).applyInArrow(
        _shard_values(smoothing, top_terms), "lang string, source string, part string, item string, value long")
    ranked = values.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")).withColumn(
        "rank", F.row_number().over(
            Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), F.col("item").asc())))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top_terms))
