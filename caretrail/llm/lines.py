"""Removing lines that repeat across documents.

Line keys are range-partitioned by (hash, document), so even a line found in
every document is spread over many tasks, and sorted by hash, document and
position.  Each task then streams over its range: the first document of a run
of equal hashes keeps its lines, later ones lose them.  A run that began in an
earlier range belongs to a document there.  What comes back is a compressed
keep bitmap per document that loses lines, never text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .text import prepare_session, text_chunks

_BLANKS = b" \t\n\x0b\x0c\r"


def _line_keys(min_chars: int):
    """Rows (high, low, doc_id, line): 128-bit hashes of normalised lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for rows, data, offsets in text_chunks(batch):
                raw = data.tobytes()
                digests, docs, lines = [], [], []
                for doc, lo, hi in zip(ids[rows].tolist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                    # lower() and strip() on bytes touch ASCII only.
                    for n, line in enumerate(raw[lo:hi].lower().split(b"\n")):
                        key = line.strip(_BLANKS)
                        if len(key) < min_chars:
                            continue
                        if len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars:
                            continue
                        digests.append(blake2b(key, digest_size=16).digest())
                        docs.append(doc)
                        lines.append(n)
                hashes = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[:, 0].copy()), pa.array(hashes[:, 1].copy()),
                     pa.array(docs, pa.int64()), pa.array(lines, pa.int32())],
                    names=["high", "low", "doc_id", "line"],
                )

    return run


def _later_occurrences(continued: frozenset[int]):
    """Stream one sorted range; rows (doc_id, line) of lines whose key an
    earlier document holds.  ``continued`` names the ranges whose first run
    began in an earlier range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, owner = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            part, high, low, doc, line = (batch.column(k).to_numpy() for k in range(5))
            if key is None and int(part[0]) in continued:
                key, owner = (high[0], low[0]), None
            begins = np.ones(len(doc), dtype=bool)
            begins[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
            begins[0] = (high[0], low[0]) != key
            first = np.maximum.accumulate(np.where(begins, np.arange(len(doc)), -1))
            dropped = doc != doc[np.maximum(first, 0)]
            carried = first < 0
            dropped[carried] = True if owner is None else doc[carried] != owner
            key = (high[-1], low[-1])
            if first[-1] >= 0:
                owner = doc[first[-1]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[dropped]), pa.array(line[dropped])], names=["doc_id", "line"]
            )

    return run


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Dropped line numbers -> compressed bitmap with a 1 per kept line; it
    ends with the byte of the last dropped line, all later lines are kept."""
    for batch in batches:
        ids, lists = batch.column(0), batch.column(1)
        maps, counts = [], []
        for k in range(len(lists)):
            dropped = np.unique(lists[k].values.to_numpy())
            keep = np.ones((int(dropped[-1]) // 8 + 1) * 8, np.uint8)
            keep[dropped] = 0
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
            counts.append(len(dropped))
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(maps, pa.binary()), pa.array(counts, pa.int64())],
            names=["doc_id", "keep", "n_dropped"],
        )


def repeated_lines(documents: DataFrame, min_chars: int = 10) -> DataFrame:
    """Keep bitmaps of the documents that lose lines: (doc_id, keep, n_dropped).

    Lines are split at line feeds.  A line's key is the line without ASCII
    white space at its ends and with A-Z lower-cased.  A key of at least
    ``min_chars`` characters found in two or more documents keeps its lines
    only in the smallest ``doc_id`` that holds it (all of them there).  Null
    texts and null ids take no part; repeated rows lose the same lines.
    """
    spark = documents.sparkSession
    prepare_session(spark)
    keys = documents.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long"), "text"
    ).mapInArrow(_line_keys(min_chars), "high long, low long, doc_id long, line int")
    # The checkpoint fixes the ranges, so that both reads see the same ones.
    ranges = (
        keys.repartitionByRange("high", "low", "doc_id")
        .sortWithinPartitions("high", "low", "doc_id", "line").checkpoint()
        .select(F.spark_partition_id().alias("part"), "high", "low", "doc_id", "line")
    )
    ends = ranges.groupBy("part").agg(
        F.min(F.struct("high", "low")).alias("first"), F.max(F.struct("high", "low")).alias("last")
    ).orderBy("part").collect()  # one row per range
    continued = frozenset(b.part for a, b in zip(ends, ends[1:]) if a.last == b.first)
    return (
        ranges.mapInArrow(_later_occurrences(continued), "doc_id long, line int")
        .groupBy("doc_id").agg(F.collect_set("line").alias("lines"))
        .mapInArrow(_bitmaps, "doc_id long, keep binary, n_dropped long")
    )


@F.pandas_udf(StringType())
def _rest_of_text(text: pd.Series, keep: pd.Series) -> pd.Series:
    out = text.copy()
    for k in np.flatnonzero(keep.notna().to_numpy() & text.notna().to_numpy()):
        lines = text.iat[k].split("\n")
        flags = np.unpackbits(np.frombuffer(zlib.decompress(keep.iat[k]), np.uint8))[: len(lines)]
        out.iat[k] = "\n".join(
            [x for x, flag in zip(lines, flags.tolist()) if flag] + lines[len(flags):]
        )
    return out


# Otherwise a filter on the new text would cut every text a second time.
_kept_lines = _rest_of_text.asNondeterministic()


def drop_repeated_lines(documents: DataFrame, min_chars: int = 10) -> DataFrame:
    """``documents`` with all columns, ``text`` without the lines that
    ``repeated_lines`` finds, and ``n_lines_dropped`` (long).  A document that
    loses every line has the empty text; null texts stay null."""
    keep = repeated_lines(documents, min_chars).select(
        F.col("doc_id").alias("_doc_id"), F.col("keep").alias("_keep"), F.col("n_dropped").alias("_n"))
    joined = documents.join(keep, F.col("doc_id") == F.col("_doc_id"), "left")
    return joined.select(
        *(_kept_lines("text", "_keep").alias("text") if c == "text" else documents[c]
          for c in documents.columns),
        F.coalesce("_n", F.lit(0).cast("long")).alias("n_lines_dropped"),
    )
