"""Quality of texts by ordinal regression on graded ratings.

One weight for each hashed text feature gives a text a single worth; ordered thresholds between the
grades turn it into the probability to reach each of them. So a few ratings of rare grades still
profit from all others, and a text can be picked by its expected grade or by how sure it is to reach
one.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.llm.common import WordCache, add_columns, pieces

SLOTS = 1 << 15
_SHAPE = [(re.compile(r"[^\W\d_]+"), "a"), (re.compile(r"\d+"), "0")]


def _slot(feature: str) -> int:
    return zlib.crc32(feature.encode("utf-8", "surrogatepass")) % SLOTS


def word_slots(word: str) -> tuple[int, int]:
    """Slots of the word in lower case and of its shape: capitals, digits and signs."""
    shape = "A" if word.isupper() and len(word) > 1 else "Aa" if word[0].isupper() else ""
    rest = word
    for pattern, sign in _SHAPE:
        rest = pattern.sub(sign, rest)
    return _slot(word.lower()), _slot(f"shape {shape} {rest[:12]}")


def _variety_slot(distinct: int, words: int) -> int:
    """Slot of how much a text repeats its words, seen against its length."""
    return _slot(f"variety {round(10 * distinct / max(1, words))} {min(words, 1 << 16).bit_length()}")


@dataclass
class GradeModel:
    """P(grade > grades[k]) = sigmoid(worth - thresholds[k])."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def reach(self, worth: np.ndarray) -> np.ndarray:
        """For each text the probabilities to reach the second grade, the third, and so on."""
        return 1 / (1 + np.exp(-np.clip(np.asarray(worth)[:, None] - self.thresholds, -30, 30)))


def fit_grades(texts: list[str], grades: list[float], steps: int = 400, rate: float = 0.3,
               decay: float = 1e-4) -> GradeModel:
    """Full-batch Adam on the likelihood of the grades; the gaps between thresholds stay positive."""
    known, grade = np.unique(grades, return_inverse=True)
    rows, slots, shares = [], [], []
    cache = WordCache(word_slots)
    for i, text in enumerate(texts):
        words = text.split()
        found = Counter(s for w in words for s in cache[w])
        rows.append(np.full(len(found) + 1, i))
        slots.append(np.array([*found, _variety_slot(len(set(words)), len(words))]))
        shares.append(np.array([*found.values(), max(1, len(words))]) / max(1, len(words)))
    row, slot, share = map(np.concatenate, (rows, slots, shares))
    n, cuts = len(texts), len(known) - 1
    # parameters: weights, the first threshold, logs of the gaps to the next ones
    p = np.zeros(SLOTS + cuts)
    mean, square = np.zeros_like(p), np.zeros_like(p)
    for step in range(1, steps + 1):
        gaps = np.exp(p[SLOTS + 1:])
        thresholds = p[SLOTS] + np.concatenate([[0], np.cumsum(gaps)])
        worth = np.bincount(row, p[slot] * share, n)
        above = 1 / (1 + np.exp(-np.clip(worth[:, None] - thresholds, -30, 30)))
        edge = np.column_stack([np.ones(n), above, np.zeros(n)])  # P(grade >= k) for each k
        mine = np.maximum(edge[np.arange(n), grade] - edge[np.arange(n), grade + 1], 1e-9)
        slope = np.column_stack([np.zeros(n), above * (1 - above), np.zeros(n)])
        lower, upper = slope[np.arange(n), grade] / mine, slope[np.arange(n), grade + 1] / mine
        by_worth = -(lower - upper) / n
        by_cut = np.zeros((n, cuts + 2))
        by_cut[np.arange(n), grade] += lower / n
        by_cut[np.arange(n), grade + 1] -= upper / n
        by_cut = by_cut.sum(axis=0)[1:-1]
        tail = np.cumsum(by_cut[::-1])[::-1]
        g = np.concatenate([np.bincount(slot, by_worth[row] * share, SLOTS) + decay * p[:SLOTS],
                            tail[:1], tail[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        p -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return GradeModel(known, p[:SLOTS], p[SLOTS] + np.concatenate([[0], np.cumsum(np.exp(p[SLOTS + 1:]))]))


def fit_quality_model(docs: DataFrame, ratings: DataFrame, grade_col: str, most_texts: int = 6000,
                      text_col: str = "text", id_col: str = "doc_id", seed: int = 3) -> GradeModel:
    """Learn from at most ``most_texts`` rated texts, chosen by a hash of their ids.

    Rows without id, grade or text are left out. Of several ratings of one document the lowest
    counts. If there are fewer than two grades, the model knows only that one, or none.
    """
    rated = (ratings.where(F.col(id_col).isNotNull() & F.col(grade_col).isNotNull())
             .groupBy(F.col(id_col).alias("rated")).agg(F.min(grade_col).cast("double").alias("grade"))
             .orderBy(F.xxhash64(F.lit(seed), "rated"), "rated").limit(most_texts))
    found = (docs.select(F.col(id_col).alias("rated"), F.col(text_col).alias("text"))
             .where("text is not null").join(F.broadcast(rated), "rated")
             .orderBy("rated", "text").limit(most_texts).collect())
    grades = np.unique([r["grade"] for r in found])
    if len(grades) < 2:
        return GradeModel(grades, np.zeros(SLOTS), np.zeros(0))
    return fit_grades([r["text"] for r in found], [r["grade"] for r in found])


def grade_texts(docs: DataFrame, model: GradeModel, reach: float, keep_from: float = 0.5,
                text_col: str = "text") -> DataFrame:
    """``docs`` with ``expected_grade``, ``reach_probability`` and ``kept``.

    ``reach_probability`` is that of the grade ``reach`` or a better one, and a text is kept where it
    is at least ``keep_from``. A null or empty text gets the lowest grade and isn't kept. A model that knows a
    single grade gives it to every text; one that knows none gives null, and keeps nothing.
    """
    if not len(model.thresholds):
        known = float(model.grades[0]) if len(model.grades) else None
        reached = (F.coalesce(F.col(text_col), F.lit("")).rlike(r"\S") & F.lit(known is not None and known >= reach)).cast("double")
        return docs.withColumns({"expected_grade": F.lit(known).cast("double"), "reach_probability": reached,
                                 "kept": reached >= max(keep_from, 1e-9)})
    sent = docs.sparkSession.sparkContext.broadcast(model)
    at = int(np.searchsorted(model.grades, reach)) - 1
    if not 0 <= at < len(model.thresholds):
        raise ValueError(f"{reach} must lie above the lowest of the grades {model.grades.tolist()}")

    def grade(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = sent.value
        weights = known.weights.tolist()
        cache = WordCache(lambda word: sum(weights[s] for s in word_slots(word)))
        for texts in batches:
            worth, empty = [], []
            for text in texts:
                total, count, seen = 0.0, 0, set()
                for piece in pieces(text or ""):
                    words = piece.split()
                    total += sum(map(cache.__getitem__, words))
                    count += len(words)
                    seen.update(words)
                    cache.trim()
                worth.append(total / max(1, count) + weights[_variety_slot(len(seen), count)])
                empty.append(not count)
            reached = np.where(np.array(empty, bool)[:, None], 0, known.reach(np.array(worth)))
            yield pd.DataFrame({"expected_grade": known.grades[0] + reached @ np.diff(known.grades),
                                "reach_probability": reached[:, at], "kept": reached[:, at] >= keep_from})

    return add_columns(docs, grade, "expected_grade double, reach_probability double, kept boolean",
                       text_col)
