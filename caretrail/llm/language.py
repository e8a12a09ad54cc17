"""Language identification with a string kernel.

Two texts are alike to the extent that they contain the same byte n-grams: the
blended-spectrum presence kernel is the cosine of their n-gram sets.  A text is
described by its kernel values with a few landmark texts (Nystroem), and one
ridge regression per language scores those.  Scoring a batch of texts is two
matrix products.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import prepare_session, sampled, text_chunks

UNKNOWN = "und"
_ROWS = 512
_LONGEST = 3

# Letters as they are compared: A-Z as a-z, other ASCII characters as a space.
_FOLDED = np.full(256, 32, np.uint8)
_FOLDED[97:123] = np.arange(97, 123)
_FOLDED[65:91] = np.arange(97, 123)
_FOLDED[128:] = np.arange(128, 256)


def _grams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(document row, n-gram code) for n = 1, 2, 3; codes of one length never
    equal those of another, and no n-gram crosses documents."""
    codes = _FOLDED[data].astype(np.int32)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    gram = codes
    for n in range(1, _LONGEST + 1):
        if n > 1:
            gram = (gram[:-1] << 8) | codes[n - 1 :]
            whole = row[: len(gram)] == row[n - 1 :]
            yield row[: len(gram)][whole], gram[whole]
        else:
            yield row, gram


class StringKernelClassifier:
    """One-versus-rest kernel ridge regression on landmark texts."""

    def __init__(self, n_grams: int = 6000, n_landmarks: int = 160, ridge: float = 1e-2, seed: int = 11):
        self.n_grams, self.n_landmarks, self.ridge, self.seed = n_grams, n_landmarks, ridge, seed

    def fit(self, gram_sets: list[np.ndarray], languages: list[str]) -> "StringKernelClassifier":
        """Learn from the distinct n-grams of each text and its language."""
        self.languages = sorted(set(languages))
        if not self.languages:
            return self
        n = len(gram_sets)
        seen = np.bincount(np.concatenate(gram_sets), minlength=1 << (8 * _LONGEST))
        # The n-grams found in most texts, except those in nearly all of them.
        seen[seen > 0.98 * n] = 0
        common = np.argsort(-seen, kind="stable")[: self.n_grams]
        self.vocabulary = np.sort(common[seen[common] > 0]).astype(np.int32)
        x = np.concatenate([
            self._presence([(np.repeat(np.arange(len(part)), [len(g) for g in part]), np.concatenate(part))], len(part))
            for a in range(0, n, _ROWS) for part in [gram_sets[a : a + _ROWS]]
        ])
        rng, label = np.random.default_rng(self.seed), np.array([self.languages.index(y) for y in languages])
        order = rng.permutation(n)
        per_language = -(-self.n_landmarks // len(self.languages))
        chosen = np.concatenate([order[label[order] == k][:per_language] for k in range(len(self.languages))])
        self.landmarks = x[chosen]
        values, vectors = np.linalg.eigh((self.landmarks @ self.landmarks.T).astype(np.float64))
        keep = values > 1e-6 * values.max(initial=0)
        root = vectors[:, keep] / np.sqrt(values[keep])
        z = np.hstack([(x @ self.landmarks.T) @ root, np.ones((len(x), 1))])
        target = (label[:, None] == np.arange(len(self.languages))).astype(np.float64)
        # Languages weigh alike, however many texts they have.
        weight = 1 / np.bincount(label)[label]
        gram = (z * weight[:, None]).T @ z + self.ridge * np.eye(z.shape[1]) / len(self.languages)
        solved = np.linalg.solve(gram, (z * weight[:, None]).T @ target)
        self.coefficients = (root @ solved[:-1]).astype(np.float32)
        self.intercept = solved[-1]
        return self

    def _presence(self, grams: Iterable[tuple[np.ndarray, np.ndarray]], n_texts: int) -> np.ndarray:
        """Unit vectors of the known n-grams that each text contains."""
        column = getattr(self, "_column", None)
        if column is None:
            column = np.full(1 << (8 * _LONGEST), -1, np.int16)
            column[self.vocabulary] = np.arange(len(self.vocabulary))
            self._column = column
        x = np.zeros((n_texts, len(self.vocabulary)), np.float32)
        for row, gram in grams:
            at = column[gram]
            x[row[at >= 0], at[at >= 0]] = 1
        return x / np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1))

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the best language and its score from 0 to 1."""
        x = self._presence(_grams(data, offsets), len(offsets) - 1)
        scores = (x @ self.landmarks.T) @ self.coefficients + self.intercept
        best = scores.argmax(axis=1)
        return best, np.clip(scores[np.arange(len(best)), best], 0, 1).astype(np.float64)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "_column"}


def _gram_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, lang, distinct n-grams) of whole texts."""
    for batch in batches:
        for rows, data, offsets in text_chunks(batch, max_rows=_ROWS):
            sets = [np.unique(np.concatenate([gram for _, gram in _grams(data[a:b], np.array([0, b - a]))]))
                    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            bounds = np.concatenate([[0], np.cumsum([len(g) for g in sets])]).astype(np.int32)
            grams = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(sets).astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[rows], batch.column(1)[rows], grams], names=["doc_id", "lang", "grams"])


def train(documents: DataFrame, max_rows: int = 4000) -> StringKernelClassifier:
    """Fit on ``documents`` (doc_id, text, lang) with a known language.  Of more
    than ``max_rows`` about that many are used, chosen by a hash of their id;
    their whole texts become sets of n-grams where they lie."""
    prepare_session(documents.sparkSession)
    known = sampled(documents.where("lang is not null").select("doc_id", "text", "lang"), max_rows)
    rows = known.where("text is not null").select(F.col("doc_id").cast("long"), "lang", "text").mapInArrow(
        _gram_sets, "doc_id long, lang string, grams array<int>").toArrow().sort_by("doc_id")
    sets = [np.asarray(g.values, np.int64) for g in rows.column("grams").combine_chunks()] if rows.num_rows else []
    return StringKernelClassifier().fit(sets, rows.column("lang").to_pylist())


def _has_letter(raw: np.ndarray) -> bool:
    if ((_FOLDED[raw] > 32) & (raw < 128)).any():
        return True
    return any(c.isalpha() for c in raw[raw > 127].tobytes().decode("utf-8", "replace"))


def identify(documents: DataFrame, model: StringKernelClassifier) -> DataFrame:
    """(doc_id, lang_pred, score) for every row, from the whole text alone.
    Null texts and texts without a letter get ``und`` with score 0."""
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_chunks(batch, max_rows=_ROWS):
                letters = np.array([
                    _has_letter(data[a:b][:200]) or _has_letter(data[a:b])
                    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())])
                best, score = np.full(len(letters), len(names) - 1), np.zeros(len(letters))
                if len(names) > 1:
                    best, score = model.predict(data, offsets)
                    best[~letters], score[~letters] = len(names) - 1, 0
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows], pa.array(names[best], pa.string()), pa.array(score)],
                    names=["doc_id", "lang_pred", "score"])

    prepare_session(documents.sparkSession)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double")
