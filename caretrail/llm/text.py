"""Vectorised text work on Arrow batches, shared by the corpus operators.

Tasks see documents as UTF-8 bytes.  A chunk of documents is one byte array
with document offsets, so hashing words costs a few numpy passes over the
bytes instead of a Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

# Bytes of text handled at once; a longer document is a chunk of its own.
CHUNK_BYTES = 1 << 20
# Bytes in one Arrow batch; a longer document is a batch of its own.
BATCH_BYTES = 4 << 20

# Word separators: space, tab, line feed, vertical tab, form feed, return.
_SPACES = [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[_SPACES] = False

# Letters and digits (all bytes above 127 count), the strict idea of a word.
_IS_ALNUM = np.zeros(256, dtype=bool)
for _first, _last in ("09", "az", "AZ", "\x80\xff"):
    _IS_ALNUM[ord(_first) : ord(_last) + 1] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

# Rolling-hash base (odd, so it has an inverse modulo 2**64) and byte values.
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240630)).integers(
    1, 1 << 63, size=256, dtype=np.uint64
)
_BYTE_VALUES_LOWER = _BYTE_VALUES[_LOWER]

_powers: dict[int, np.ndarray] = {}


def prepare_session(spark: SparkSession) -> None:
    """Give checkpoints a shared folder and limit Arrow batches by size: the
    usual limit counts rows only, and texts can be long."""
    ensure_checkpoint_dir(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def sampled(rows: DataFrame, max_rows: int) -> DataFrame:
    """``rows`` when there are at most ``max_rows``; else about as many of them,
    chosen by a hash of ``doc_id`` where they lie, without a sort or shuffle."""
    count = rows.count()
    if count <= max_rows:
        return rows
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int((1 << 30) * max_rows / count))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64 (kept between calls)."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if n <= 4 * CHUNK_BYTES:
            _powers[base] = table
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def text_chunks(
    batch: pa.RecordBatch, column: str = "text", max_bytes: int = CHUNK_BYTES, max_rows: int = 4096
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Runs of rows of about ``max_bytes`` of text as (rows, bytes, offsets).

    Null texts count as empty.
    """
    array = batch.column(batch.schema.get_field_index(column))
    if array.null_count:
        array = array.fill_null("")
    width = np.int64 if pa.types.is_large_string(array.type) else np.int32
    n = len(array)
    if n == 0:
        return
    _, offset_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=width)[array.offset : array.offset + n + 1]
    offsets = offsets.astype(np.int64)
    data = (
        np.frombuffer(data_buffer, dtype=np.uint8)
        if data_buffer is not None and data_buffer.size
        else np.zeros(0, dtype=np.uint8)
    )
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), first + max_rows, n)
        lo, hi = offsets[first], offsets[last]
        yield slice(first, last), data[lo:hi], offsets[first : last + 1] - lo
        first = last


def word_spans(
    data: np.ndarray, offsets: np.ndarray, alphanumeric: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of each word; words never cross documents.

    Words are runs without ASCII white space, or with ``alphanumeric`` runs of
    letters and digits."""
    inside = (_IS_ALNUM if alphanumeric else _IS_WORD)[data]
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each span of bytes, given in order of their starts.

    With ``lower``, A-Z count as a-z.  Long documents are hashed in pieces
    that end between spans, so temporary arrays stay small.
    """
    values = _BYTE_VALUES_LOWER if lower else _BYTE_VALUES
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        last = int(np.searchsorted(ends, starts[first] + CHUNK_BYTES, side="right"))
        last = max(last, first + 1)
        lo, hi = starts[first], ends[last - 1]
        total = np.zeros(hi - lo + 1, dtype=np.uint64)
        np.cumsum(values[data[lo:hi]] * powers(_BASE, hi - lo), out=total[1:])
        s, e = starts[first:last] - lo, ends[first:last] - lo
        out[first:last] = (total[e] - total[s]) * powers(_INVERSE, hi - lo + 1)[s]
        first = last
    return mix(out)


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, alphanumeric: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word and, per document, where its words begin."""
    starts, ends = word_spans(data, offsets, alphanumeric)
    return hash_spans(data, starts, ends), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` consecutive words of one word array."""
    if len(words) < n:
        return np.zeros(0, dtype=np.uint64)
    m = len(words) - n + 1
    total = np.zeros(m, dtype=np.uint64)
    for i in range(n):
        total *= np.uint64(0xD6E8FEB86659FD93)
        total += words[i : i + m]
    return mix(total)


def shingle_sets(
    data: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Each document's set of ``n``-word shingles, as sorted distinct hashes.

    Returns all sets end to end and where each document's set begins.  A
    document with fewer than ``n`` words has its whole word sequence as its
    one shingle; a document without words has the empty set.
    """
    words, bounds = word_hashes(data, offsets)
    counts = np.diff(bounds)
    shingles = shingle_hashes(words, n)
    kept = np.zeros(len(words), dtype=np.uint64)
    kept[: len(shingles)] = shingles
    valid = np.zeros(len(words), dtype=bool)
    for first, last, count in zip(bounds[:-1].tolist(), bounds[1:].tolist(), counts.tolist()):
        if count >= n:
            kept[first : last - n + 1].sort()
            valid[first : last - n + 1] = True
        elif count:
            kept[first] = shingle_hashes(words[first:last] + np.uint64(count), count)[0]
            valid[first] = True
    same = np.zeros(len(words), dtype=bool)
    same[1:] = kept[1:] == kept[:-1]
    same[bounds[:-1][counts > 0]] = False
    valid &= ~same
    ends = np.concatenate([[0], np.cumsum(valid)])
    return kept[valid], ends[bounds]

