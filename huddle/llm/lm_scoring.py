"""Fluency of texts by masked pseudo-likelihood.

A small network looks at the words on both sides of a gap and predicts the one in it. Summed over all
gaps of a text, the log probabilities of its own words say how much it reads like the corpus. Thousands
of words are symbols of their own, and the rarer ones share some symbols; how likely a word is among
those of its symbol follows from counts over the whole corpus. The symbols are the leaves of a binary
tree. The network decides at each node on the way to a leaf, so a probability costs few steps.

Training runs where the data are: each task improves the weights on its own texts, and the mean of
those weights, by words seen, starts the next round. Every round takes another part of all texts.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.llm.common import WordCache, add_columns, pieces, prepare_python, stored

DEPTH, SHARED = 14, 256
FREQUENT = (1 << DEPTH) - SHARED
EDGE = FREQUENT + SHARED  # stands before the first and after the last word
SYMBOLS = EDGE + 1
SIDE = 2  # words seen on each side of a gap
WIDTH, HIDDEN = 12, 32
_SHAPES = [(SYMBOLS, WIDTH), (2 * SIDE * WIDTH, HIDDEN), (HIDDEN,), (1 << DEPTH, HIDDEN + 1)]
_LEVELS = np.arange(DEPTH)
BLOCK = 1 << 15  # weights sent in one row
_CUTS = np.cumsum([math.prod(s) for s in _SHAPES])


def shared_symbol(word: str) -> int:
    """The symbol of a word that has none of its own, from its ending and length."""
    return FREQUENT + zlib.crc32(f"{word[-2:]}{min(len(word), 12) // 4}".encode("utf-8", "replace")) % SHARED


@dataclass
class Vocabulary:
    """Symbols of frequent words, log probabilities of words within their symbol, and those of the rest."""

    symbols: dict[str, int]
    within: dict[str, float]
    rest: list[float]

    def lookup(self, word: str) -> tuple[int, float]:
        if word in self.symbols:
            return self.symbols[word], 0.0
        symbol = shared_symbol(word)
        return symbol, self.within.get(word, self.rest[symbol - FREQUENT])


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often all texts have each word, in lower case: word, symbol, times.

    Each task adds up its own words first. The symbol is the one the word shares if it is not frequent.
    """
    prepare_python(docs.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def told() -> pd.DataFrame:
            return pd.DataFrame({"word": list(found), "symbol": list(map(shared_symbol, found)),
                                 "times": list(found.values())})

        found = Counter()
        for batch in batches:
            for text in batch["text"]:
                for piece in pieces(text or ""):
                    found.update(piece.lower().split())
                if len(found) > 300_000:
                    yield told()
                    found = Counter()
        if found:
            yield told()

    counted = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "word string, symbol int, times long")
    return counted.groupBy("word", "symbol").agg(F.sum("times").alias("times"))


def build_vocabulary(counts: DataFrame, known_words: int = 50_000) -> Vocabulary:
    """Use the counts of all words; the ``known_words`` most frequent ones keep a probability of their own."""
    counts = stored(counts, "word-counts")
    top = [(r["word"], r["times"]) for r in
           counts.orderBy(F.desc("times"), "word").limit(known_words).collect()]
    symbols = {w: i for i, (w, _) in enumerate(top[:FREQUENT])}
    least = top[-1] if top else ("", 0)
    rare = counts.where((F.col("times") < least[1]) | ((F.col("times") == least[1]) & (F.col("word") > least[0])))
    words, times = np.zeros(SHARED), np.zeros(SHARED)
    for r in (rare.groupBy("symbol")
              .agg(F.count("*").alias("words"), F.sum("times").alias("times")).collect()):
        words[r["symbol"] - FREQUENT], times[r["symbol"] - FREQUENT] = r["words"], r["times"]
    own = [(w, n, shared_symbol(w) - FREQUENT) for w, n in top[FREQUENT:]]
    whole = times + 1 + np.bincount([s for *_, s in own], [n for _, n, _ in own], SHARED)
    return Vocabulary(symbols, {w: math.log(n / whole[s]) for w, n, s in own},
                      np.log((times + 1) / whole / (words + 1)).tolist())


def _split(weights: np.ndarray) -> list[np.ndarray]:
    return [w.reshape(s) for w, s in zip(np.split(weights, _CUTS[:-1]), _SHAPES)]


def first_weights(seed: int = 19) -> np.ndarray:
    rng = np.random.default_rng(seed)
    scale = [0.3, 1 / math.sqrt(2 * SIDE * WIDTH), 0, 0.1]
    return np.concatenate([rng.standard_normal(math.prod(s)) * x for s, x in zip(_SHAPES, scale)]).astype(np.float32)


def windows(symbols: np.ndarray) -> np.ndarray:
    """The symbols on both sides of each word of one text."""
    padded = np.concatenate([np.full(SIDE, EDGE), symbols, np.full(SIDE, EDGE)])
    return np.stack([padded[i:i + len(symbols)] for i in range(2 * SIDE + 1) if i != SIDE], axis=1)


def _forward(weights: list[np.ndarray], around: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, ...]:
    """What the network sees, its hidden layer and a constant, the nodes on the way to each symbol,
    their weights, the turns taken there (1 or -1) and how strongly the network is for them."""
    table, w1, b1, nodes = weights
    seen = table[around].reshape(len(around), -1)
    hidden = np.ones((len(around), HIDDEN + 1), np.float32)
    hidden[:, :-1] = np.tanh(seen @ w1 + b1)
    path = (1 << _LEVELS) + (symbols[:, None] >> (DEPTH - _LEVELS))
    turns = ((symbols[:, None] >> (DEPTH - 1 - _LEVELS) & 1) * 2 - 1).astype(np.float32)
    met = nodes[path]
    return seen, hidden, path, met, turns, np.clip((met @ hidden[:, :, None])[:, :, 0] * turns, -60, 60)


def log_probabilities(weights: np.ndarray, around: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """That of each symbol, given those around it."""
    parts = _split(weights)
    return np.concatenate([np.zeros(0, np.float32)] + [
        -np.log(1 + np.exp(-_forward(parts, around[i:i + 1024], symbols[i:i + 1024])[-1])).sum(axis=1)
        for i in range(0, len(symbols), 1024)])


def _step(weights: np.ndarray, square: np.ndarray, slope: np.ndarray, rate: float, at=slice(None)) -> None:
    """Move the rows ``at`` against their slope, scaled by its recent size."""
    now = square[at] = 0.95 * square[at] + 0.05 * slope * slope
    weights[at] -= rate * slope / np.sqrt(now + 1e-8)


def _summed(rows: np.ndarray, slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sum of the slopes of each row, and the rows that have any."""
    order = np.argsort(rows.astype(np.uint16), kind="stable")
    rows = rows[order]
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    return np.add.reduceat(slopes[order], starts), rows[starts]


def train(weights: np.ndarray, around: np.ndarray, symbols: np.ndarray, rate: float = 0.01,
          batch: int = 512) -> np.ndarray:
    """One pass of RMS-scaled gradient steps over shuffled gaps."""
    weights = weights.copy()
    parts, squares = _split(weights), _split(np.full_like(weights, 1e-6))
    w1 = parts[1]
    order = np.random.default_rng(len(symbols)).permutation(len(symbols))
    for at in range(0, len(order), batch):
        i = order[at:at + batch]
        seen, hidden, path, met, turns, sure = _forward(parts, around[i], symbols[i])
        error = -turns / (1 + np.exp(sure)) / len(i)
        below = (error[:, None] @ met)[:, 0, :-1] * (1 - hidden[:, :-1] ** 2)
        by_table, words = _summed(around[i].ravel(), (below @ w1.T).reshape(-1, WIDTH))
        by_node, nodes = _summed(path.ravel(), (error[:, :, None] * hidden[:, None]).reshape(-1, HIDDEN + 1))
        now = rate / math.sqrt(1 + at / batch / 50)
        for k, slope, rows in ((0, by_table, words), (1, seen.T @ below, slice(None)),
                               (2, below.sum(axis=0), slice(None)), (3, by_node, nodes)):
            _step(parts[k], squares[k], slope, now, rows)
    return weights


def _read(vocabulary: Vocabulary) -> WordCache:
    return WordCache(vocabulary.lookup)


def _symbols(cache: WordCache, text: str | None) -> tuple[np.ndarray, float]:
    """A text's symbols, and the summed log probability of its words within them."""
    found = []
    for piece in pieces(text or ""):
        found += map(cache.__getitem__, piece.lower().split())
        cache.trim()
    if not found:
        return np.zeros(0, np.int64), 0.0
    symbols, within = zip(*found)
    return np.array(symbols), sum(within)


def fit_network(docs: DataFrame, vocabulary: Vocabulary, rounds: int | None = None, part: int = 3,
                text_col: str = "text", seed: int = 19) -> np.ndarray:
    """Weights trained in ``rounds`` rounds, each on another one of ``part`` parts of all texts.

    A hash of the text chooses its part. Unless ``rounds`` is given, there is one for each part, so
    every text is learned from once.
    """
    rounds = part if rounds is None else rounds
    spark = docs.sparkSession
    weights = first_weights(seed)
    sent = spark.sparkContext.broadcast(vocabulary)
    texts = docs.select(F.col(text_col).alias("text")).where("text is not null")

    def mean(block: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"at": block["at"].iloc[:1],
                             "weights": [np.average(np.stack(block["weights"]), axis=0, weights=block["words"])]})

    for i in range(rounds):
        def improve(batches: Iterator[pd.DataFrame], start: np.ndarray = weights) -> Iterator[pd.DataFrame]:
            cache, own, seen = _read(sent.value), start, 0
            for batch in batches:
                found = [s for t in batch["text"] if len(s := _symbols(cache, t)[0])]
                for at in range(0, len(found), 2000):
                    some = found[at:at + 2000]
                    own = train(own, np.concatenate(list(map(windows, some))), np.concatenate(some))
                    seen += sum(map(len, some))
            if seen:
                starts = range(0, len(own), BLOCK)
                yield pd.DataFrame({"at": starts, "words": seen, "weights": [own[x:x + BLOCK] for x in starts]})

        mine = texts.where(F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(part)) == i % part)
        found = (mine.coalesce(2 * spark.sparkContext.defaultParallelism)
                 .mapInPandas(improve, "at int, words long, weights array<float>")
                 .groupBy("at").applyInPandas(mean, "at int, weights array<float>").collect())
        weights = weights.copy()
        for r in found:
            weights[r["at"]:r["at"] + BLOCK] = r["weights"]
    return weights


def score_fluency(docs: DataFrame, vocabulary: Vocabulary, weights: np.ndarray,
                  text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``log_likelihood`` and ``mean_log_probability``.

    The sum runs over all words of the whole text. A null or empty text has no words, the sum 0 and a
    null mean.
    """
    sent = docs.sparkSession.sparkContext.broadcast((vocabulary, weights))

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known, network = sent.value
        cache = _read(known)
        for texts in batches:
            out = []
            for at in range(0, len(texts), 500):
                read = [_symbols(cache, t) for t in texts.iloc[at:at + 500]]
                sizes = np.array([len(s) for s, _ in read])
                logs = log_probabilities(network, np.concatenate([windows(s) for s, _ in read]),
                                         np.concatenate([s for s, _ in read]))
                sums = np.bincount(np.repeat(np.arange(len(read)), sizes), logs, len(read))
                sums += [w for _, w in read]
                out.append(pd.DataFrame({"n_words": sizes, "log_likelihood": sums,
                                         "mean_log_probability": np.where(sizes > 0, sums / np.maximum(1, sizes), np.nan)}))
            yield pd.concat(out)

    scored = add_columns(docs, score, "n_words long, log_likelihood double, mean_log_probability double", text_col)
    return scored.withColumn("mean_log_probability", F.nanvl("mean_log_probability", F.lit(None)))
