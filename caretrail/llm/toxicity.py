"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight per term, the model has a vector per term, and the product of
two vectors weighs their meeting in one text: an insult next to the mention of
a group counts for more than both alone.  Terms are words and the first letters
of words, so inflected forms share what was learned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import hash_spans, prepare_session, sampled, text_chunks, word_spans

TERM_BITS = 20
_STEM_BYTES = 5
_ROWS = 1024


def _document_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed terms of a chunk: (document row, term)."""
    starts, ends = word_spans(data, offsets, alphanumeric=True)
    row = np.searchsorted(offsets, starts, side="right") - 1
    stems = np.minimum(ends, starts + _STEM_BYTES)
    shift = np.uint64(64 - TERM_BITS)
    words = hash_spans(data, starts, ends) >> shift
    heads = (hash_spans(data, starts, stems) * np.uint64(0x9E3779B97F4A7C15)) >> shift
    return np.concatenate([row, row]), np.concatenate([words, heads]).astype(np.int64)


def _term_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, label, distinct terms) of labelled texts."""
    for batch in batches:
        ids, labels = (batch.column(batch.schema.get_field_index(c)) for c in ("doc_id", "toxic"))
        for rows, data, offsets in text_chunks(batch, max_rows=_ROWS):
            row, term = _document_terms(data, offsets)
            keys = np.unique((row << TERM_BITS) | term)
            bounds = np.searchsorted(keys >> TERM_BITS, np.arange(len(offsets)))
            terms = pa.ListArray.from_arrays(
                pa.array(bounds.astype(np.int32)), pa.array((keys & ((1 << TERM_BITS) - 1)).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([ids[rows], labels[rows], terms], names=["doc_id", "toxic", "terms"])


class FactorizationMachine:
    """score = sigmoid(bias + sum of weights + sum over pairs of v_i . v_j)."""

    def __init__(self, n_terms: int = 2048, n_factors: int = 8, epochs: int = 12, seed: int = 7):
        self.n_terms, self.n_factors, self.epochs, self.seed = n_terms, n_factors, epochs, seed

    def fit(self, labels: np.ndarray, terms: list[np.ndarray]) -> "FactorizationMachine":
        labels = np.asarray(labels, np.float32)
        row = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
        flat = np.concatenate(terms) if len(terms) else np.zeros(0, np.int64)
        # Keep the terms whose frequency differs most between the classes.
        n_yes, n_no = max(labels.sum(), 1), max((1 - labels).sum(), 1)
        yes = np.bincount(flat, weights=labels[row], minlength=1 << TERM_BITS)
        every = np.bincount(flat, minlength=1 << TERM_BITS)
        rate = (every + 1) / (n_yes + n_no + 2)
        z = (yes / n_yes - (every - yes) / n_no) / np.sqrt(rate * (1 - rate) * (1 / n_yes + 1 / n_no))
        z[every < 2] = 0
        chosen = np.argsort(-np.abs(z), kind="stable")[: self.n_terms]
        chosen = chosen[np.abs(z[chosen]) > 3]
        self.column = np.full(1 << TERM_BITS, -1, np.int16)
        self.column[chosen] = np.arange(len(chosen))
        rng = np.random.default_rng(self.seed)
        n, k = len(chosen), self.n_factors
        self.bias = np.float32(np.log(n_yes / n_no))
        theta = np.concatenate([np.zeros((n, 1)), rng.normal(0, 0.05, (n, k))], axis=1).astype(np.float32)
        at = self.column[flat]
        row, at = row[at >= 0], at[at >= 0].astype(np.int64)
        bounds = np.searchsorted(row, np.arange(len(terms) + 1))
        m, v, step, size = np.zeros_like(theta), np.zeros_like(theta), 0, 128
        for _ in range(self.epochs if n else 0):
            order = rng.permutation(len(terms))
            for first in range(0, len(order), size):
                docs = order[first : first + size]
                x = np.zeros((len(docs), n), np.float32)
                for r, d in enumerate(docs):
                    x[r, at[bounds[d] : bounds[d + 1]]] = 1
                self.theta = theta
                error = (self._sigmoid(x) - labels[docs])[:, None] / len(docs)
                sums = x @ theta[:, 1:]
                grad = np.empty_like(theta)
                grad[:, :1] = x.T @ error
                grad[:, 1:] = x.T @ (error * sums) - theta[:, 1:] * grad[:, :1]
                grad += 1e-5 * theta
                step += 1
                m += 0.1 * (grad - m)
                v += 0.001 * (grad * grad - v)
                theta -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        self.theta = theta
        return self

    def _sigmoid(self, x: np.ndarray) -> np.ndarray:
        factors = self.theta[:, 1:]
        pairs = ((x @ factors) ** 2 - x @ (factors**2)).sum(axis=1) / 2
        return 1 / (1 + np.exp(-np.clip(self.bias + x @ self.theta[:, 0] + pairs, -30, 30)))

    def score(self, row: np.ndarray, term: np.ndarray, n_rows: int) -> np.ndarray:
        at = self.column[term]
        x = np.zeros((n_rows, len(self.theta)), np.float32)
        x[row[at >= 0], at[at >= 0]] = 1
        return self._sigmoid(x).astype(np.float64)


def train(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> FactorizationMachine:
    """Fit on the ``documents`` (doc_id, text) that ``labels`` (doc_id, toxic)
    marks with 0 or 1.  Of more than ``max_rows`` labels about that many are
    used; whole texts are read, where they lie.  Null texts count as empty."""
    prepare_session(documents.sparkSession)
    chosen = sampled(labels.where("doc_id is not null and toxic is not null"), max_rows)
    # Ids and labels alone, and never many more than max_rows.
    labelled = documents.select("doc_id", "text").join(
        F.broadcast(chosen.select("doc_id", F.col("toxic").cast("int").alias("toxic"))), "doc_id")
    rows = labelled.select(F.col("doc_id").cast("long"), "text", "toxic").mapInArrow(
        _term_lists, "doc_id long, toxic int, terms array<int>").toArrow().sort_by("doc_id")
    lists = rows.column("terms").combine_chunks()
    terms = [np.asarray(x.values, np.int64) for x in lists] if rows.num_rows else []
    return FactorizationMachine().fit(np.asarray(rows.column("toxic"), np.float32), terms)


def score_documents(documents: DataFrame, model: FactorizationMachine) -> DataFrame:
    """(doc_id, score) for every row; the score looks at the text alone, and
    null or empty texts get the score of a text without known terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_chunks(batch, max_rows=_ROWS):
                row, term = _document_terms(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows], pa.array(model.score(row, term, len(offsets) - 1))],
                    names=["doc_id", "score"])

    prepare_session(documents.sparkSession)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
