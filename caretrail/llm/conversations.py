"""Repair of conversations whose turns were lost, repeated, cut or mislabelled.

A conversation should read ``(s?(ua)+)?``: pairs of user and assistant turns,
perhaps after a system turn.  A generalised LR parser reads what is there and
also tries to delete, rerole and insert turns.  Its stacks form a graph: stacks
with equal tops have equal futures, so of those only the cheapest stays, ties
going to the least list of edits.  At most five stacks remain, and as soon as all
of them share their past, the turns up to there are settled and leave memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .text import prepare_session

# Costs of the edits.  A turn that ends in mid-sentence costs more if it stays.
REROLE, DELETE, INSERT, KEEP_TRUNCATED = 3, 4, 3, 3

ROLES = {"s": "system", "u": "user", "a": "assistant"}
LEGAL_PAIRS = ("su", "ua", "au")

# The automaton of: conversation -> nothing | head T;  head -> nothing | s;
# T -> u a | T u a.  (top state, role initial) -> next top state.  An assistant
# turn completes a pair, which is reduced to T at once.
NEXT = {
    ("start", "s"): "head", ("start", "u"): "user", ("head", "u"): "user",
    ("user", "a"): "pairs", ("pairs", "u"): "later user", ("later user", "a"): "pairs",
}
ACCEPTING = ("start", "pairs")

# A stack can take over what any other one still has to read for at most two
# insertions and a deletion, so one that costs more than that on top is lost.
_SLACK = 2 * INSERT + DELETE

# Turns read before looking for a past that all stacks share.
_SETTLE_AFTER = 256


def _insertions(top: str) -> Iterator[tuple[str, str, int]]:
    """The top after inserting 0, 1, 2, ... turns, with the edits and cost."""
    edits, cost = "", 0
    while cost <= _SLACK:
        yield top, edits, cost
        top = next(NEXT[top, r] for r in "ua" if (top, r) in NEXT)
        edits, cost = edits + "I", cost + INSERT


@lru_cache(maxsize=100_000)
def _read(tops: tuple[tuple[str, int], ...], initial: str, fault: str) -> tuple[tuple, tuple, int]:
    """Read one turn.  ``tops`` are (state, cost above the cheapest) in order
    of their edits so far.  Returns the new ones, for each the old one it came
    from with the edits added, and by how much the cheapest cost rose.

    Edits of different stacks never begin alike with one ending there, as each
    has read the same turns; so their order is that of the old stacks first.
    """
    best: dict[str, tuple[int, int, str]] = {}

    def offer(state: str, cost: int, old: int, edits: str) -> None:
        if state not in best or (cost, old, edits) < best[state]:
            best[state] = (cost, old, edits)

    stays = KEEP_TRUNCATED if fault == "truncated" else 0
    for old, (top, above) in enumerate(tops):
        for state, inserted, cost in _insertions(top):
            cost += above
            offer(state, cost + DELETE, old, inserted + "D")
            if fault in ("blank", "duplicate"):
                continue
            if (state, initial) in NEXT:
                offer(NEXT[state, initial], cost + stays, old, inserted + "K")
            for role in "ua":
                if (state, role) in NEXT:
                    offer(NEXT[state, role], cost + REROLE + stays, old, inserted + "R")
    least = min(cost for cost, *_ in best.values())
    kept = sorted((old, edits, cost, state) for state, (cost, old, edits) in best.items() if cost <= least + _SLACK)
    return (
        tuple((state, cost - least) for _, _, cost, state in kept),
        tuple((old, edits) for old, edits, _, _ in kept), least,
    )


class ConversationParser:
    """Reads the turns of one conversation and settles their edits in order."""

    def __init__(self):
        self.tops, self.cost = (("start", 0),), 0
        self.settled = "start"  # State after the settled turns.
        self._turns: list[tuple[str, str]] = []
        self._steps: list[tuple] = []

    def read(self, role: str, text: str, fault: str) -> Iterator[tuple[str, str, str]]:
        """Read a turn; yields the (edit, role, text) that are settled by now.
        Deleted turns have the edit ``D`` and keep their role and text."""
        self.tops, step, rise = _read(self.tops, role[:1], fault)
        self.cost += rise
        self._turns.append((role, text))
        self._steps.append(step)
        if len(self._steps) % _SETTLE_AFTER == 0:
            yield from self._settle(set(range(len(self.tops))))

    def finish(self) -> Iterator[tuple[str, str, str]]:
        """The edits of the remaining turns; ``cost`` is final afterwards."""
        above, _, last, inserted = min(
            (above + cost, old, old, edits) for old, (top, above) in enumerate(self.tops)
            for state, edits, cost in _insertions(top) if state in ACCEPTING)
        self.cost += above
        yield from self._settle({last})
        yield from self._edited(inserted, None)

    def _settle(self, live: set[int]) -> Iterator[tuple[str, str, str]]:
        n = len(self._steps)
        while n and len(live) > 1:
            n -= 1
            live = {self._steps[n][k][0] for k in live}
        if not n:
            return
        (at,), edits = live, []
        for step in reversed(self._steps[:n]):
            at, letters = step[at]
            edits.append(letters)
        for turn, letters in zip(self._turns[:n], reversed(edits)):
            yield from self._edited(letters, turn)
        del self._turns[:n], self._steps[:n]
        # What is left starts from the one stack that everything came from.
        if self._steps:
            self._steps[0] = tuple((0, letters) for _, letters in self._steps[0])

    def _edited(self, letters: str, turn: tuple[str, str] | None) -> Iterator[tuple[str, str, str]]:
        for edit in letters:
            role, text = turn if edit != "I" else ("", "")
            if edit in "RI":
                role = next(ROLES[r] for r in "ua" if (self.settled, r) in NEXT)
            if edit != "D":
                self.settled = NEXT[self.settled, role[:1]]
            yield edit, role, text


def marked_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, fault) with the first fault of each turn:
    ``blank``, ``duplicate`` (role and text came earlier), ``truncated`` (no
    full stop, exclamation or question mark at the end), or an empty string.
    All turns of a conversation are in one partition, in order."""
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    # One shuffle: copies within a conversation are found where it already is.
    seen = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated").otherwise("")
    )
    return (
        rows.repartition("conv_id").withColumn("copy", F.row_number().over(seen)).withColumn("fault", fault)
        .drop("copy").sortWithinPartitions("conv_id", "turn", "role", "text", F.col("fault") == "duplicate")
    )


_REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """(conv_id, its turns) for each run of equal ids, read as a stream."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    row = next(rows, None)

    def run(conv_id):
        nonlocal row
        while row is not None and row[0] == conv_id:
            yield row[1:]
            row = next(rows, None)

    while row is not None:
        conv_id = row[0]
        yield conv_id, run(conv_id)


def _repaired(turns: Iterator[tuple], report: dict) -> Iterator[tuple[str, str, str]]:
    """(edit, role, text) of one conversation; fills ``report`` on the way."""
    parser = ConversationParser()
    report.update(dict.fromkeys(_REPORT, 0))
    first = last = before = None
    distinct = 0
    for turn, role, text, fault in turns:
        if turn is not None:
            first = turn if first is None else first
            distinct += turn != last
            last = turn
        if fault:
            report[fault] += 1
        if before is not None and before + role[:1] not in LEGAL_PAIRS:
            report["illegal"] += 1
        before = role[:1]
        yield from parser.read(role, text, fault)
    yield from parser.finish()
    report["cost"] = parser.cost
    report["gaps"] = last - first + 1 - distinct if first is not None else 0


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of every repaired conversation: (conv_id, place, role, text,
    edit), where ``edit`` tells whether the turn was kept (K), given another
    role (R) or inserted without text (I).  ``place`` counts from 1.

    The edits are the cheapest ones.  Turns are read by ``turn``, nulls first,
    then role and text.  Null and empty roles fit nothing, null texts are blank; rows
    without a conversation id form one conversation.  A conversation is read by
    one task as a stream, so its length does not matter for memory.
    """
    prepare_session(turns.sparkSession)
    marked = marked_turns(turns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = [], 0
        for conv_id, rows in _conversations(batches):
            place = 0
            for edit, role, text in _repaired(rows, {}):
                if edit == "D":
                    continue
                place += 1
                out.append((conv_id, place, role, text, edit))
                size += len(text) + 64
                if size > 1 << 22:
                    yield _batch(out, schema)
                    out, size = [], 0
        yield _batch(out, schema)

    schema = marked.select("conv_id", F.lit(0).cast("long").alias("place"), "role", "text", F.lit("").alias("edit")).schema
    return marked.mapInArrow(run, schema)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: missing turn numbers (``gaps``), turns per
    first fault (``blank``, ``duplicate``, ``truncated``), neighbours whose
    roles do not follow each other (``illegal``), the ``cost`` of the repair,
    its edits in order (``audit``: K kept, D deleted, R reroled, I inserted) and
    ``repaired_sha256``, a fingerprint of the repaired ``role:text`` lines.

    ``conversations`` (conv_id) adds those that have no turns left.  Input is
    read as by :func:`repaired_turns`.
    """
    prepare_session(turns.sparkSession)
    marked = marked_turns(turns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for conv_id, rows in _conversations(batches):
            report, digest, audit, between = {}, hashlib.sha256(), [], ""
            for edit, role, text in _repaired(rows, report):
                audit.append(edit)
                if edit != "D":
                    digest.update(f"{between}{role}:{text}".encode())
                    between = "\n"
            out.append((conv_id, *(report[c] for c in _REPORT), "".join(audit), digest.hexdigest()))
            if len(out) >= 10_000:
                yield _batch(out, schema)
                out = []
        yield _batch(out, schema)

    schema = marked.select(
        "conv_id", *(F.lit(0).cast("long").alias(c) for c in _REPORT), F.lit("").alias("audit"),
        F.lit("").alias("repaired_sha256")).schema
    found = marked.mapInArrow(run, schema)
    if conversations is None:
        return found
    every = conversations.select(F.col("conv_id").alias("_id")).distinct()
    return every.join(found, F.col("_id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("_id").alias("conv_id"), *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in _REPORT),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))


def _batch(rows: list[tuple], schema) -> pa.RecordBatch:
    from pyspark.sql.pandas.types import to_arrow_schema

    columns = list(zip(*rows)) if rows else [[]] * len(schema)
    arrow = to_arrow_schema(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], names=arrow.names)
