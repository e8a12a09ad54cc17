"""Removing long byte strings that occur more than once in a corpus.

The work is that of a suffix array with longest-previous-factor values: in
suffix order, texts that begin alike stand together, and the neighbours of a
position tell whether its next ``length`` bytes occur earlier or later.  A
suffix array of a whole corpus fits no machine, so it is cut into parts that
hold everything that can match:

* Every string of ``length`` bytes has an anchor, its smallest hashed k-gram.
  Equal strings have equal anchors.  Consecutive strings with one anchor form
  a stretch of text; stretches are grouped by the hash of their anchor.
* Stretches that are equal as a whole need one copy.  Those that share an
  anchor with a different stretch are put in suffix order together.
* An anchor with more different stretches than a task should hold has its
  strings grouped one by one, through their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .joins import small_side
from .text import _BYTE_VALUES, mix, powers, prepare_session, text_chunks

_ANCHOR_BYTES = 64
_BASES = (0x9E3779B97F4A7C15 | 5, 0xC2B2AE3D27D4EB4F & ~7 | 3)
# Positions of a k-gram within a chunk take this many low bits.
_PLACE_BITS = 24
# Different stretches that one anchor may have in suffix order.
MAX_STRETCHES = 2000
# Bytes of text put in suffix order at once.
_ORDER_BYTES = 1 << 21


def _rolling(data: np.ndarray, base: int) -> np.ndarray:
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(base, len(data)), out=total[1:])
    return total


def _hashes(total: np.ndarray, starts, ends, base: int) -> np.ndarray:
    return mix((total[ends] - total[starts]) * powers(pow(base, -1, 1 << 64), len(total))[starts])


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def stretches(data: np.ndarray, offsets: np.ndarray, length: int):
    """Stretches of a chunk: (row, anchor, content, start in row, strings)."""
    n = len(data) - length + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.uint64, np.int64, np.int64))
    k = min(_ANCHOR_BYTES, length)
    total = _rolling(data, _BASES[0])
    at = np.arange(len(data) - k + 1)
    grams = _hashes(total, at, at + k, _BASES[0])
    low = np.uint64((1 << _PLACE_BITS) - 1)
    smallest = _window_minimum((grams & ~low) | at.astype(np.uint64), length - k + 1) & low
    row = np.searchsorted(offsets, np.arange(n), side="right") - 1
    inside = np.arange(n) + length <= offsets[row + 1]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | (smallest[1:] != smallest[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(begins)
    if not len(first):
        return tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.uint64, np.int64, np.int64))
    strings = np.add.reduceat(inside.astype(np.int64), first)
    second = _rolling(data, _BASES[1])
    content = _hashes(second, first, first + strings + length - 1, _BASES[1]) + strings.astype(np.uint64)
    return row[first], grams[smallest[first].astype(np.int64)], content, first - offsets[row[first]], strings


def _pieces(data: np.ndarray, offsets: np.ndarray, length: int):
    """Chunks small enough for the low bits; a longer document comes in parts
    that overlap by ``length`` - 1 bytes: (row shift, start shift, data, offsets)."""
    limit = (1 << _PLACE_BITS) - 1
    if len(data) <= limit:
        yield 0, data, offsets
        return
    for first in range(0, len(data), limit - length + 1):  # a chunk of one document
        part = data[first : first + limit]
        yield first, part, np.array([0, len(part)])


def _find_stretches(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for rows, data, offsets in text_chunks(batch):
                for shift, part, bounds in _pieces(data, offsets, length):
                    row, anchor, content, start, strings = stretches(part, bounds, length)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)),
                         pa.array(ids[rows][row]), pa.array(start + shift), pa.array(strings.astype(np.int32))],
                        names=["anchor", "content", "doc_id", "start", "strings"])

    return run


def previous_and_next(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each byte position of ``texts`` end to end: whether the ``length``
    bytes from there also begin at an earlier position, and at a later one.

    Suffixes are ordered by prefix doubling up to ``length`` bytes; equal ones
    stand together in order of position, so the previous and next smaller
    positions are their neighbours.
    """
    data = np.frombuffer(b"".join(texts) + bytes(8), np.uint8)
    n = len(data) - 8
    sizes = np.array([len(t) for t in texts])
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(n)
    earlier, later = np.zeros(n, bool), np.zeros(n, bool)
    rank = np.zeros(n, np.uint64)
    depth = min(8, length)
    for i in range(depth):
        rank = rank << np.uint64(8) | data[i : n + i]
    # A rank is the place of the first suffix of its class in suffix order.
    order = np.argsort(rank, kind="stable")
    ranks = np.full(n + length, -1, np.int64)
    ranks[order] = _class_starts(rank[order])
    while depth < length:
        # Suffixes alone in their class keep their place.
        moving = np.flatnonzero(np.bincount(ranks[:n], minlength=n)[ranks[:n]] > 1)
        step = min(depth, length - depth)
        old = ranks[moving]
        key = old * np.int64(n + 1) + ranks[moving + step] + 1
        order = np.argsort(key, kind="stable")
        old = old[order]
        ranks[moving[order]] = old + _class_starts(key[order]) - _class_starts(old)
        depth += step
    whole = np.flatnonzero(left >= length)
    order = whole[np.argsort(ranks[whole], kind="stable")]
    same = ranks[order[1:]] == ranks[order[:-1]]
    earlier[order[1:][same]] = True
    later[order[:-1][same]] = True
    return earlier, later


def _class_starts(ordered: np.ndarray) -> np.ndarray:
    """For sorted values, the place where each value's run begins."""
    new = np.ones(len(ordered), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    return np.flatnonzero(new)[np.cumsum(new) - 1] if len(ordered) else np.zeros(0, np.int64)


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))
    return edges[::2], edges[1::2]


def _in_suffix_order(length: int, keep_first: bool):
    """Rows (anchor, doc_id, start, copied, piece), sorted -> repeated spans."""

    def spans(held):
        docs, starts, copied, texts = zip(*held)
        earlier, later = previous_and_next(texts, length)
        edge = 0
        out = ([], [], [])
        for doc, start, copy, text in zip(docs, starts, copied, texts):
            found = earlier[edge : edge + len(text)]
            if not keep_first:
                found = found | later[edge : edge + len(text)] | copy
            first, last = _runs(found[: len(text) - length + 1])
            out[0].append(np.full(len(first), doc))
            out[1].append(start + first)
            out[2].append(start + last + length - 1)
            edge += len(text)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(x).astype(np.int64)) for x in out], names=["doc_id", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            for anchor, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if anchor != last and size >= _ORDER_BYTES:
                    yield spans(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[-1])
                last = anchor
        if held:
            yield spans(held)

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, text, wanted stretches) -> the text of each stretch."""
    for batch in batches:
        for rows, data, offsets in text_chunks(batch):
            ids = batch.column(0)[rows].to_pylist()
            out = []
            for k, wanted in enumerate(batch.column(2)[rows].to_pylist()):
                text = data[offsets[k] : offsets[k + 1]].tobytes()
                out += [(w["anchor"], ids[k], w["start"], w["copied"], text[w["start"] : w["end"]]) for w in wanted]
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in zip(*out)], names=["anchor", "doc_id", "start", "copied", "piece"])


def _string_hashes(length: int):
    """Each string of a piece by its hashes: (high, low, doc_id, start, copied)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, ids, starts, copied, pieces = (column.to_pylist() for column in batch.columns)
            for doc, start, copy, piece in zip(ids, starts, copied, pieces):
                data = np.frombuffer(piece, np.uint8)
                at = np.arange(len(data) - length + 1)
                pair = [_hashes(_rolling(data, b), at, at + length, b).view(np.int64) for b in _BASES]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pair[0]), pa.array(pair[1]), pa.array(np.full(len(at), doc)),
                     pa.array(at + start), pa.array(np.full(len(at), copy))],
                    names=["high", "low", "doc_id", "start", "copied"])

    return run


def repeated_spans(documents: DataFrame, length: int = 400, keep_first: bool = True) -> DataFrame:
    """Spans (doc_id, start, end) of bytes covered by repeated strings.

    A string of ``length`` bytes is repeated when it also begins elsewhere, in
    the same document or another; with ``keep_first`` the first place, by
    document id and position, stays.  Spans may overlap.  Strings never cross
    documents and are judged on the input.  Null texts count as empty, null
    ids are ignored and repeated rows are one document.
    """
    prepare_session(documents.sparkSession)
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    place = F.struct("doc_id", "start", "strings")
    found = texts.mapInArrow(
        _find_stretches(length), "anchor long, content long, doc_id long, start long, strings int").checkpoint()
    # Most anchors stand in one place only; nothing there can be repeated.
    # Counting before joining keeps an anchor of very many texts out of one task.
    place_hash = F.xxhash64("doc_id", "start", "strings")
    repeated = found.groupBy("anchor").agg(F.min(place_hash).alias("low"), F.max(place_hash).alias("high")).where(
        "low <> high").select("anchor").checkpoint()
    found = found.join(small_side(repeated), "anchor", "left_semi").checkpoint()
    contents = found.groupBy("anchor", "content").agg(
        F.min(place).alias("first"), (F.min(place) != F.max(place)).alias("copied"))
    copies = found.join(contents.where("copied"), ["anchor", "content"]).where(
        (F.col("doc_id") != F.col("first.doc_id")) | (F.col("start") != F.col("first.start"))
        | F.lit(not keep_first))
    spans = copies.select("doc_id", "start", (F.col("start") + F.col("strings") + length - 1).alias("end"))

    shared = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").checkpoint()
    mixed = contents.join(shared, "anchor").select(
        F.col("first.doc_id").alias("doc_id"), "kinds", F.struct(
            "anchor", F.col("first.start").alias("start"),
            (F.col("first.start") + F.col("first.strings") + length - 1).alias("end"), "copied").alias("stretch"))

    def pieces(stretches: DataFrame) -> DataFrame:
        wanted = stretches.groupBy("doc_id").agg(F.collect_list("stretch").alias("wanted")).checkpoint()
        size = wanted.agg(F.sum(F.size("wanted"))).first()[0] or 0
        return texts.join(small_side(wanted, size), "doc_id").select("doc_id", "text", "wanted").mapInArrow(
            _cut, "anchor long, doc_id long, start long, copied boolean, piece binary")

    few = pieces(mixed.where(F.col("kinds") <= MAX_STRETCHES))
    spans = spans.union(
        few.repartition("anchor").dropDuplicates(["anchor", "doc_id", "start"])
        .sortWithinPartitions("anchor", "doc_id", "start")
        .mapInArrow(_in_suffix_order(length, keep_first), "doc_id long, start long, end long"))
    if not shared.where(F.col("kinds") > MAX_STRETCHES).isEmpty():
        strings = pieces(mixed.where(F.col("kinds") > MAX_STRETCHES)).mapInArrow(
            _string_hashes(length), "high long, low long, doc_id long, start long, copied boolean").checkpoint()
        at = F.struct("doc_id", "start")
        repeated = strings.groupBy("high", "low").agg(
            F.min(at).alias("first"), (F.max("copied") | (F.min(at) != F.max(at))).alias("again")).where("again")
        spans = spans.union(
            strings.join(repeated, ["high", "low"])
            .where((at != F.col("first")) | F.lit(not keep_first))
            .select("doc_id", "start", (F.col("start") + length).alias("end")))
    return spans


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in text_chunks(batch):
            kept, sizes, removed, runs = [], np.diff(offsets), [], []
            for k, spans in enumerate(batch.column(2)[rows]):
                text = data[offsets[k] : offsets[k + 1]]
                if not spans.is_valid:
                    kept.append(text.tobytes())
                    removed.append(0)
                    runs.append(0)
                    continue
                starts, ends = (x.to_numpy() for x in spans.values.flatten())
                depth = np.bincount(starts, minlength=len(text) + 1) - np.bincount(ends, minlength=len(text) + 1)
                gone = np.cumsum(depth[:-1]) > 0
                kept.append(text[~gone].tobytes())
                removed.append(int(gone.sum()))
                runs.append(len(_runs(gone)[0]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[rows], pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])


def remove_repeats(documents: DataFrame, length: int = 400, keep_first: bool = True) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans) for every row: the UTF-8
    bytes that remain after ``repeated_spans`` go, which may cut characters,
    and how many bytes and runs of bytes went."""
    spans = repeated_spans(documents, length, keep_first).groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_list(F.struct("start", "end")).alias("spans")).checkpoint()
    size = spans.agg(F.sum(F.size("spans"))).first()[0] or 0
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return texts.join(small_side(spans, size), F.col("doc_id") == F.col("_id"), "left").select("doc_id", "text", "spans").mapInArrow(
        _without, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
