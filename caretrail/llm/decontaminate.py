"""Finding benchmark items inside documents.

Every document is read through windows as long as the items.  Windows and items
have 128-bit SimHash fingerprints of their word shingles, so similar ones differ
in few bits.  A fingerprint within the radius of an item's has a block of 16 bits
that differs in three at most: a table of such block values finds all of them
without comparing each window with each item.  What is found is then verified by
the weighted Jaccard similarity of the shingles, each weighing as often as it
occurs.

At the least similarity that counts, 0.8, about 20 bits differ, with a standard
deviation of 4, so the radius leaves out very few similar windows; unrelated
windows, which differ in 64 bits, hardly ever come within it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import mix, prepare_session, shingle_hashes, text_chunks, word_hashes

# Bits in which the fingerprints of similar windows may differ: with eight
# blocks and three bits of tolerance each, the tables find all up to 31.
RADIUS = 31
_BLOCKS = 8
_VALUES = np.arange(1 << 16, dtype=np.uint16)
_TOLERATED = _VALUES[np.bitwise_count(_VALUES) <= RADIUS // _BLOCKS]
# Items that share a block table; with more of them a table would hold most values.
_ITEMS_PER_TABLE = 64
# Items held by each task at once; larger benchmarks take several passes.
ITEMS_PER_PASS = 10_000
# Shingles whose running bit counts are held at once.
_PIECE = 1 << 14


class ItemIndex:
    """Items with their shingles and fingerprints.  Block tables are listed by
    shingle width and count; items shorter than ``n_words`` are one shingle."""

    def __init__(self, items: list[tuple[int, str]], n_words: int):
        self.ids, self.lengths, self.weights = [], [], []
        prints, by_size = [], {}
        for item_id, text in items:
            raw = np.frombuffer((text or "").encode(), np.uint8)
            words, _ = word_hashes(raw, np.array([0, len(raw)]), alphanumeric=True)
            if len(words):
                width = min(n_words, len(words))
                shingles = shingle_hashes(words, width)
                by_size.setdefault(width, {}).setdefault(len(shingles), []).append(len(self.ids))
                self.ids.append(item_id)
                self.lengths.append(len(words))
                self.weights.append(_weights(shingles))
                prints.append(_fingerprint(shingles))
        self.prints = np.array(prints, np.uint64).reshape(-1, 2)
        self.tables = {
            width: {
                n: [self._table(members[k : k + _ITEMS_PER_TABLE]) for k in range(0, len(members), _ITEMS_PER_TABLE)]
                for n, members in sizes.items()
            }
            for width, sizes in by_size.items()
        }

    def _table(self, members: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the items, and per block the values near one of theirs."""
        near = np.zeros((_BLOCKS, 1 << 16), bool)
        for block, values in enumerate(self.prints[members].view(np.uint16).T):
            near[block, (values[:, None] ^ _TOLERATED).ravel()] = True
        return np.array(members), near


def _bits(shingles: np.ndarray) -> np.ndarray:
    """128 bits for each shingle, a row of zeros and ones."""
    return np.unpackbits(np.stack([shingles, mix(~shingles)], axis=1).view(np.uint8), axis=1)


def _majority(counts: np.ndarray, n: int) -> np.ndarray:
    """Fingerprints, as two numbers each, from how many of ``n`` shingles have each bit."""
    return np.packbits((counts > n // 2).ravel()).view(np.uint64).reshape(-1, 2)


def _fingerprint(shingles: np.ndarray) -> np.ndarray:
    return _majority(_bits(shingles).sum(axis=0, dtype=np.int64)[None], len(shingles))[0]


def _weights(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(shingles, return_counts=True)


def _similarity(a, b) -> float:
    _, at_a, at_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][at_a], b[1][at_b]).sum()
    return float(shared / (a[1].sum() + b[1].sum() - shared))


def _best_window(shingles: np.ndarray, n: int, item, min_similarity: float) -> tuple[float, int] | None:
    """Similarity and start of the window of ``n`` shingles most like ``item``,
    the first of equals, or None when none is similar enough."""
    at = np.minimum(np.searchsorted(item[0], shingles), len(item[0]) - 1)
    total = np.concatenate([[0], np.cumsum(item[0][at] == shingles)])
    # What a window shares at most: repeated shingles may count too often.
    shared = np.minimum(total[n:] - total[:-n], item[1].sum())
    limit = shared / (n + item[1].sum() - shared)
    starts = np.flatnonzero(limit >= min_similarity)
    best = None
    for start in starts[np.argsort(-limit[starts], kind="stable")].tolist():
        if best and (limit[start], -start) <= (best[0], -best[1]):
            break
        alike = _similarity(_weights(shingles[start : start + n]), item)
        if alike >= min_similarity and (not best or (alike, -start) > (best[0], -best[1])):
            best = alike, start
    return best


def _near(prints: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether each of ``prints`` lies within the radius of each of ``others``."""
    apart = np.bitwise_count(prints[:, None, 0] ^ others[:, 0]) + np.bitwise_count(prints[:, None, 1] ^ others[:, 1])
    return apart <= RADIUS


def _similar_windows(
    shingles: np.ndarray, sizes: dict[int, list], index: ItemIndex
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """First shingles and items of windows with fingerprints near an item's.

    Long windows start every few shingles: the next one is at most a tenth of
    its length away from any other.
    """
    longest = max(sizes)
    kind = np.uint8 if longest < 256 else np.uint32
    for first in range(0, len(shingles), _PIECE):
        starts = min(_PIECE, len(shingles) - first)
        # Running counts per bit, several to a 64-bit number: differences of
        # at most ``longest`` do not run into the neighbouring count.
        bits = np.zeros((starts + longest, 128), kind)
        piece = shingles[first : first + starts + longest - 1]
        bits[1 : len(piece) + 1] = _bits(piece)
        total = np.cumsum(bits.view(np.uint64), axis=0)
        for n, tables in sizes.items():
            step = n // 10 * 2 + 1
            counts = total[n : n + starts : step] - total[:starts:step]
            prints = _majority(counts.view(kind), n)
            blocks = prints.view(np.uint16).T.astype(np.intp)
            for members, near in tables:
                hit = near[0].take(blocks[0], mode="clip")
                for block in range(1, _BLOCKS):
                    hit |= near[block].take(blocks[block], mode="clip")
                at = np.flatnonzero(hit)
                window, item = np.nonzero(_near(prints[at], index.prints[members]))
                yield first + at[window] * step, members[item]


def _find(words: np.ndarray, bounds: np.ndarray, index: ItemIndex, min_similarity: float) -> Iterator[tuple]:
    """(document row, item, first word, window words, similarity) of the best
    window around each run of windows with similar fingerprints."""
    lengths = np.array(index.lengths)
    for width, sizes in index.tables.items():
        shingles = shingle_hashes(words, width)
        if not len(shingles):
            continue
        pairs = []
        for at, item in _similar_windows(shingles, sizes, index):
            # Windows may begin or end a little outside their document.
            middle = at + (lengths[item] - 1) // 2
            pairs.append((np.searchsorted(bounds, middle, side="right") - 1, item, at))
        # A document shorter than an item is one window.
        n_words = np.diff(bounds)
        for doc in np.flatnonzero((n_words >= width) & (n_words < max(sizes) + width - 1)).tolist():
            own = _fingerprint(shingles[bounds[doc] : bounds[doc + 1] - width + 1])
            item = np.flatnonzero(_near(own[None], index.prints)[0] & (lengths > n_words[doc]))
            pairs.append((np.full(len(item), doc), item, np.full(len(item), bounds[doc])))
        doc, item, at = (np.concatenate(x) for x in zip(*pairs))
        order = np.lexsort((at, doc, item))
        order = order[doc[order] < len(n_words)]
        doc, item, at = doc[order], item[order], at[order]
        apart = (np.diff(item) != 0) | (np.diff(doc) != 0) | (np.diff(at) >= lengths[item][1:])
        cuts = np.concatenate([[0], np.flatnonzero(apart) + 1, [len(at)]]) if len(at) else [0]
        for lo, hi in zip(cuts[:-1], cuts[1:]):
            begin, end = int(bounds[doc[lo]]), int(bounds[doc[lo] + 1])
            size = min(int(lengths[item[lo]]), end - begin)
            n = size - width + 1
            if n < 1:
                continue
            start = max(begin, min(int(at[lo]) - n, end - size))
            stop = min(int(at[hi - 1]) + n, end - size)
            best = _best_window(shingles[start : stop + n], n, index.weights[item[lo]], min_similarity)
            if best:
                yield int(doc[lo]), int(item[lo]), start + best[1] - begin, size, best[0]


def _search(index: ItemIndex, min_similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for rows, data, offsets in text_chunks(batch):
                words, bounds = word_hashes(data, offsets, alphanumeric=True)
                out = [
                    (int(ids[rows][doc]), index.ids[item], *found)
                    for doc, item, *found in _find(words, bounds, index, min_similarity)
                ]
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in zip(*out)],
                        names=["doc_id", "item_id", "first_word", "n_words", "similarity"])

    return run


def benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, n_words: int = 5, min_similarity: float = 0.8
) -> DataFrame:
    """Benchmark items found in documents, one row per document and item.

    Returns (doc_id, item_id, first_word, n_words, similarity) of the most
    similar window.  Words are runs of letters and digits, A-Z lower-cased, so
    changed punctuation hides nothing.  Null or wordless texts and items match
    nothing; items shorter than ``n_words`` are one shingle.  Documents with
    null ids are ignored; repeated rows count once.
    """
    prepare_session(documents.sparkSession)
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    items = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("long"), "text").distinct()
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    schema = "doc_id long, item_id long, first_word long, n_words long, similarity double"
    found = documents.sparkSession.createDataFrame([], schema)
    for k in range(passes):
        share = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).orderBy("item_id")
        index = ItemIndex([tuple(r) for r in share.collect()], n_words)
        if index.ids:
            found = found.union(texts.mapInArrow(_search(index, min_similarity), schema))
    best = F.max_by(F.struct("first_word", "n_words"), F.struct("similarity", -F.col("first_word")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("w"), F.max("similarity").alias("similarity")).select(
        "doc_id", "item_id", "w.first_word", "w.n_words", "similarity")


def decontaminate(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents in which no benchmark item is found."""
    leaks = benchmark_passages(documents, benchmark, **options).select("doc_id").distinct()
    return documents.join(leaks, "doc_id", "left_anti").select(documents.columns)
