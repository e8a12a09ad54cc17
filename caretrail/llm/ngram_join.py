"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Candidates come from parity sketches.  Every shingle is XOR-hashed into one
lane of its document's sketch, so two sketches differ in at most as many
lanes as the shingle sets have elements that are not shared.  Sets similar
enough to link differ in fewer elements than a sketch of their size band has
lanes; by the pigeonhole principle at least one lane agrees, and equal lanes
are found with a join.  No link is missed and nothing is sampled.

Sharing a lane puts documents into the cluster of the smallest document id
with that lane.  Members are first compared with that leader.  Those that do
not link to it are compared with the other members through bit sketches whose
Hamming distance never exceeds the number of unshared shingles; exact set
comparison decides whatever the bit sketches let through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .components import connected_components
from .joins import small_side
from .text import mix, prepare_session, shingle_sets, text_chunks

# Shingles on each side of one block of a cluster comparison.
BLOCK_SHINGLES = 1 << 21


def size_bands(largest: int, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Size bands up to ``largest`` shingles: first size, largest size that a
    partner can have, unshared shingles that linked sets can have, lanes."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(starts[-1] * 8 // 5 + 1)
    top = np.array(starts[1:], dtype=np.int64) - 1
    first = np.array(starts[:-1], dtype=np.int64)
    partner = top * 100 // percent
    unshared = (top + partner) * (100 - percent) // (100 + percent)
    # A few more lanes than needed: most sketches then have a lane to agree on
    # that is not empty.
    lanes = np.maximum(unshared + 1, top * 3 // 10 + 2)
    return first, partner, unshared, lanes


def _lane_keys(values: np.ndarray, bounds: np.ndarray, percent: int):
    """Join keys of all sketches of a chunk: (key, document row)."""
    sizes = np.diff(bounds)
    if not len(values):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first, partner, unshared, lanes = size_bands(int(sizes.max()), percent)
    own = np.searchsorted(first, sizes, side="right") - 1
    keys, rows = [], []
    for shift in (0, 1):
        band = own - shift
        use = (sizes > 0) & (band >= 0)
        use[use] &= sizes[use] <= partner[band[use]]
        row = np.repeat(np.arange(len(sizes)), sizes)
        picked = use[row]
        row, value = row[picked], values[picked]
        if not len(row):
            continue
        n_lanes = lanes[np.maximum(band, 0)][row].astype(np.uint64)
        # Sets are sorted, so the lanes of a document come in order.
        lane = ((value >> np.uint64(32)) * n_lanes >> np.uint64(32)).astype(np.int64)
        start = np.ones(len(row), dtype=bool)
        start[1:] = (row[1:] != row[:-1]) | (lane[1:] != lane[:-1])
        at = np.flatnonzero(start)
        parity = np.bitwise_xor.reduceat(value, at)
        row, lane = row[at], lane[at]
        filled = np.bincount(row, minlength=len(sizes))
        # Too few filled lanes: a partner may agree on empty lanes alone.
        for doc in np.flatnonzero(use & (filled <= unshared[np.maximum(band, 0)])):
            empty = np.setdiff1d(np.arange(lanes[band[doc]]), lane[row == doc])
            row = np.concatenate([row, np.full(len(empty), doc)])
            lane = np.concatenate([lane, empty])
            parity = np.concatenate([parity, np.zeros(len(empty), np.uint64)])
        place = (band[row] << 40).astype(np.uint64) + lane.astype(np.uint64)
        keys.append(mix(parity + mix(place + np.uint64(1))))
        rows.append(row)
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(keys), np.concatenate(rows)


def _ids(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)


def _fingerprints(n_words: int):
    """Rows (doc_id, n_shingles, two 64-bit sums that identify the set, bit
    sketch)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = _ids(batch)
            for rows, data, offsets in text_chunks(batch):
                values, bounds = shingle_sets(data, offsets, n_words)
                sums = []
                for seed in (0x51, 0xA7):
                    total = np.zeros(len(values) + 1, np.uint64)
                    np.cumsum(mix(values + np.uint64(seed)), out=total[1:])
                    sums.append((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64))
                sketches = [
                    bit_sketch(values[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())
                ]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(x) for x in (ids[rows], np.diff(bounds).astype(np.int64), *sums)),
                     pa.array(sketches, pa.binary())],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "sketch"],
                )

    return run


def _sketch_keys(n_words: int, percent: int):
    """Rows (lane, doc_id)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = _ids(batch)
            for rows, data, offsets in text_chunks(batch):
                keys, row = _lane_keys(*shingle_sets(data, offsets, n_words), percent)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(ids[rows][row])],
                    names=["lane", "doc_id"],
                )

    return run


def bit_sketch(values: np.ndarray) -> bytes:
    """One parity bit per hash position, two to four positions per shingle;
    the length is a power of two so that sketches can be folded together."""
    bits = max(64, 1 << (2 * len(values)).bit_length())
    flips = np.bincount((values & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flips.astype(np.uint8)).tobytes()


def _sets(n_words: int):
    """Rows (doc_id, shingles)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = _ids(batch)
            for rows, data, offsets in text_chunks(batch):
                values, bounds = shingle_sets(data, offsets, n_words)
                shingles = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(ids[rows]), shingles], names=["doc_id", "shingles"])

    return run


def _fold(sketch: bytes, length: int) -> np.ndarray:
    """A sketch reduced to ``length`` bytes by XOR of its parts."""
    return np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint8).reshape(-1, length), axis=0)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each block, which follow one another with equal first three
    columns."""
    held, parts = None, []
    for batch in batches:
        keys = np.stack([batch.column(k).to_numpy() for k in range(3)])
        change = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        cuts = [0, *change.tolist(), batch.num_rows]
        for lo, hi in zip(cuts[:-1], cuts[1:]):
            if lo == hi:
                continue
            block = tuple(keys[:, lo].tolist())
            if block != held and parts:
                yield pa.Table.from_batches(parts)
                parts = []
            held = block
            parts.append(batch.slice(lo, hi - lo))
    if parts:
        yield pa.Table.from_batches(parts)


def _possible_partners(ids, sizes, outlier, sketches, percent: int):
    """Each outlier's row and the rows of members that its bit sketch allows to
    link with it, closest first."""
    if not outlier.any() or outlier.all():
        return
    length = min(map(len, sketches))
    folded = np.stack([_fold(s, length) for s in sketches]).view(np.uint64)
    members = np.flatnonzero(~outlier)
    for row in np.flatnonzero(outlier).tolist():
        size, other = sizes[row], sizes[members]
        near = members[
            (ids[members] != ids[row]) & (100 * np.minimum(size, other) >= percent * np.maximum(size, other))
        ]
        unshared = np.bitwise_count(folded[near] ^ folded[row]).sum(axis=1, dtype=np.int64)
        possible = (100 + percent) * unshared <= (100 - percent) * (size + sizes[near])
        if possible.any():
            yield row, near[possible][np.argsort(unshared[possible], kind="stable")]


def _with_partners(percent: int):
    """The rows (a, i, j, b, outlier, linked) of each block that have a possible
    partner in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            ids, sizes, outlier = (block[c].to_numpy() for c in ("b", "size_b", "outlier"))
            wanted = np.zeros(len(ids), dtype=bool)
            for row, near in _possible_partners(ids, sizes, outlier, block["sketch"].to_pylist(), percent):
                wanted[row] = wanted[near] = True
            if wanted.any():
                yield from block.select(["a", "i", "j", "b", "outlier", "linked"]).filter(
                    pa.array(wanted)).to_batches()

    return run


def _similar(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Whether two sorted shingle sets link."""
    at = np.minimum(np.searchsorted(other, one), len(other) - 1)
    shared = int((other[at] == one).sum())
    return 100 * shared >= percent * (len(one) + len(other) - shared)


def _joining_links(percent: int):
    """Links (a, b) that join all documents of a block which links connect.
    Documents already connected are not compared again, so a block gives fewer
    links than it has rows, however many of its documents are alike."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            ids, outlier, linked = (block[c].to_numpy() for c in ("b", "outlier", "linked"))
            sets = [np.asarray(s.values).view(np.uint64) for s in block["shingles"]]
            sizes = np.array([len(s) for s in sets], np.int64)
            group = np.unique(ids, return_inverse=True)[1]
            group[linked] = -1
            pairs = []
            for row, near in _possible_partners(ids, sizes, outlier, [bit_sketch(s) for s in sets], percent):
                near = near[group[near] != group[row]]
                while len(near):
                    if _similar(sets[row], sets[near[0]], percent):
                        pairs.append(sorted((int(ids[row]), int(ids[near[0]]))))
                        group[group == group[row]] = group[near[0]]
                        near = near[group[near] != group[row]]
                    else:
                        near = near[1:]
            if pairs:
                a, b = zip(*pairs)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return run


def _may_link(percent: int):
    """Rows (a, b, size_a, size_b, sketch_a, sketch_b) -> whether sizes and
    sketches allow a link, with what later comparisons need of ``b``: it may
    link to other members whether or not it can link to ``a``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one_size, other_size = batch.column(2).to_numpy(), batch.column(3).to_numpy()
            sizes = one_size + other_size
            unshared = []
            for one, other in zip(batch.column(4).to_pylist(), batch.column(5).to_pylist()):
                length = min(len(one), len(other))
                apart = (_fold(one, length) ^ _fold(other, length)).view(np.uint64)
                unshared.append(int(np.bitwise_count(apart).sum()))
            possible = (100 + percent) * np.array(unshared, np.int64) <= (100 - percent) * sizes
            possible &= 100 * np.minimum(one_size, other_size) >= percent * np.maximum(one_size, other_size)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(3), batch.column(5), pa.array(possible)],
                names=["a", "b", "size_b", "sketch", "possible"])

    return run


def _stored_sets(ids: DataFrame, texts: DataFrame, n_words: int) -> DataFrame:
    """(doc_id, shingles) of the documents in ``ids``."""
    wanted = ids.distinct().checkpoint()
    return (
        texts.join(small_side(wanted), "doc_id", "left_semi")
        .mapInArrow(_sets(n_words), "doc_id long, shingles array<long>")
        .dropDuplicates(["doc_id"]).checkpoint()
    )


def _linked(pairs: DataFrame, texts: DataFrame, n_words: int, percent: int) -> DataFrame:
    """The stored ``pairs`` (a, b) whose shingle sets are similar enough."""
    sets = _stored_sets(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")), texts, n_words)
    side = lambda c: sets.select(F.col("doc_id").alias(c), F.col("shingles").alias(f"set_{c}"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - shared
    return pairs.join(side("a"), "a").join(side("b"), "b").where(
        100 * shared >= percent * union).select("a", "b").checkpoint()


def near_duplicates(documents: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicate documents.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.
    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased.  Two documents link when 100 * |shared shingles| >=
    ``percent`` * |all their shingles|.  Returns one row per document:
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that
    links reach.  Null or wordless texts have no shingles and stay alone;
    texts shorter than ``n_words`` count as one shingle.  Rows with a null id
    are ignored, repeated rows count once.
    """
    spark = documents.sparkSession
    prepare_session(spark)
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    described = (
        texts.mapInArrow(_fingerprints(n_words), "doc_id long, n_shingles long, set_a long, set_b long, sketch binary")
        .dropDuplicates(["doc_id"])
        .checkpoint()
    )
    # Equal sets need no comparison: the smallest id stands for all of them.
    same = described.where("n_shingles > 0").groupBy("n_shingles", "set_a", "set_b").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    copies = (
        described.join(same.where("copies > 1"), ["n_shingles", "set_a", "set_b"])
        .where("doc_id <> first_id").select("doc_id", "first_id").checkpoint()
    )

    lanes = texts.mapInArrow(_sketch_keys(n_words, percent), "lane long, doc_id long")
    leader = F.min("doc_id").over(Window.partitionBy("lane"))
    stars = lanes.select("doc_id", leader.alias("leader")).where("doc_id <> leader").distinct()
    first = lambda c: copies.select(F.col("doc_id").alias(c), F.col("first_id").alias(f"first_{c}"))
    stars = (
        stars.join(first("leader"), "leader", "left").join(first("doc_id"), "doc_id", "left")
        .select(F.coalesce("first_leader", "leader").alias("a"),
                F.coalesce("first_doc_id", "doc_id").alias("b"))
        .where("a <> b").distinct().checkpoint()
    )
    side = lambda c: described.select(
        F.col("doc_id").alias(c), F.col("n_shingles").alias(f"size_{c}"), F.col("sketch").alias(f"sketch_{c}"))
    compared = (
        stars.join(side("a"), "a").join(side("b"), "b")
        .select("a", "b", "size_a", "size_b", "sketch_a", "sketch_b")
        .mapInArrow(_may_link(percent), "a long, b long, size_b long, sketch binary, possible boolean").checkpoint()
    )
    links = _linked(compared.where("possible").select("a", "b"), texts, n_words, percent)
    compared = compared.join(links.withColumn("linked", F.lit(True)), ["a", "b"], "left").withColumn(
        "linked", F.coalesce("linked", F.lit(False)))
    more = _links_among_members(compared, texts, n_words, percent)
    groups = connected_components(
        links.union(more).union(copies.select("first_id", "doc_id"))
    )
    described = described.select("doc_id", "n_shingles")
    return described.join(groups, described["doc_id"] == groups["id"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _links_among_members(compared: DataFrame, texts: DataFrame, n_words: int, percent: int) -> DataFrame:
    """Links that connect the members of a cluster which are not linked to its
    leader, to each other and to the rest.  Large clusters are compared block
    by block: first the bit sketches, then the shingle sets of those documents
    that have a possible partner."""
    sizes = (
        compared.groupBy("a")
        .agg(F.sum(F.when(~F.col("linked"), F.col("size_b"))).alias("outside"),
             F.sum("size_b").alias("whole"), F.count(F.lit(1)).alias("members"))
        .where("members > 1 and outside > 0")
        .select("a", F.ceil(F.col("outside") / BLOCK_SHINGLES).cast("int").alias("n_i"),
                F.ceil(F.col("whole") / BLOCK_SHINGLES).cast("int").alias("n_j"))
    )
    rows = compared.join(sizes, "a")
    part = lambda n: F.pmod(F.xxhash64("b"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ("b", "size_b", "outlier", "linked", "sketch")
    outliers = rows.where("not linked").withColumn("i", part("n_i")).withColumn("j", every("n_j"))
    members = rows.withColumn("j", part("n_j")).withColumn("i", every("n_i"))
    blocks = outliers.withColumn("outlier", F.lit(True)).select("a", "i", "j", *columns).union(
        members.withColumn("outlier", F.lit(False)).select("a", "i", "j", *columns))
    by_block = lambda df: df.repartition("a", "i", "j").sortWithinPartitions("a", "i", "j")
    close = by_block(blocks).mapInArrow(
        _with_partners(percent), "a long, i int, j int, b long, outlier boolean, linked boolean").checkpoint()
    sets = _stored_sets(close.select(F.col("b").alias("doc_id")), texts, n_words)
    with_sets = close.join(sets.withColumnRenamed("doc_id", "b"), "b").select(
        "a", "i", "j", "b", "outlier", "linked", "shingles")
    return by_block(with_sets).mapInArrow(_joining_links(percent), "a long, b long").distinct().checkpoint()
