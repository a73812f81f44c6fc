"""Collocations: word sequences that a language uses far more often than their parts would make likely.

Phrases grow by a word at a time. The frequent ones found so far form a trie in two flat arrays, which every
task gets. Numpy moves all positions of a text through it at once, level by level. A position whose
phrase is frequent, as is the one that starts a word later, is the only kind where a longer frequent phrase can
stand; there the state and the next word name the longer phrase. Each task counts these names, Spark adds the
counts up, and those that are frequent are the trie's next level.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huddle.llm.common import prepare_python, stored

FOUND = "lang string, phrase string, a long, l long, r long, n long, score long"

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_MARK_BREAKS = bytes.maketrans(_BREAKS, b"." * len(_BREAKS))
#: Bits of a word's number that one step through the trie takes.
DIGIT = 6
_WIDTH = 1 << DIGIT


def words_and_breaks(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8, A-Z lower-cased, with b"." for each sign that no phrase goes across.

    These signs are stops, commas, semicolons, colons, exclamation and question marks and line ends.
    Only spaces and tabs stand between words.
    """
    data = (text or "").encode("utf-8", "surrogatepass").lower().translate(_MARK_BREAKS)
    return data.replace(b".", b" . ").split()


class PhraseTrie:
    """A double-array trie over phrases of numbered words, each number read as digits of 6 bits.

    The child of state s by digit d is base[s] + d, if check has s there. State 0 is none, 1 the root.
    """

    def __init__(self, words: int):
        """words: the highest number of a word; numbers start at 1."""
        self.shifts = range((max(1, int(words).bit_length() - 1) // DIGIT) * DIGIT, -1, -DIGIT)
        # bases start behind the first states, so that base 0, which leaves have, leads nowhere
        self.base, self.check = np.zeros(2 * _WIDTH, np.int32), np.full(2 * _WIDTH, -1, np.int32)
        self.free = np.random.default_rng(1)
        self.first = self.add(np.ones(words, np.int64), np.arange(1, words + 1))
        self.first = np.concatenate([[0], self.first]).astype(np.int32)

    def add(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """New states that follow ``states`` by ``words``; all that follow a state are added in one call."""
        for shift in self.shifts:
            digits = words >> shift & _WIDTH - 1
            self._place(np.unique(states.astype(np.int64) << DIGIT | digits))
            states = self.base[states] + digits
        return states

    def _place(self, edges: np.ndarray) -> None:
        parents, starts, sizes = np.unique(edges >> DIGIT, return_index=True, return_counts=True)
        digits = edges & _WIDTH - 1
        # a state with many children gets a stretch of its own, the others share what is three times their size
        wide = sizes > 8
        bases = np.zeros(len(parents), np.int64)
        end = len(self.base)
        bases[wide] = end + _WIDTH * np.arange(wide.sum())
        shared = end + _WIDTH * int(wide.sum())
        size = shared + 3 * int(sizes[~wide].sum()) + 2 * _WIDTH
        self.base = np.concatenate([self.base, np.zeros(size - end, np.int32)])
        self.check = np.concatenate([self.check, np.full(size - end, -1, np.int32)])
        owner = np.repeat(np.arange(len(parents)), sizes)
        at = bases[owner] + digits
        self.check[at[wide[owner]]] = parents[owner[wide[owner]]]
        open_ = np.flatnonzero(~wide[owner])
        while len(open_):
            bases[~wide & (bases == 0)] = self.free.integers(shared, size - _WIDTH, int((~wide & (bases == 0)).sum()))
            at = bases[owner[open_]] + digits[open_]
            claimed = np.zeros(len(open_), bool)
            claimed[np.unique(at, return_index=True)[1]] = True
            lost = np.unique(owner[open_][~claimed | (self.check[at] != -1)])
            won = ~np.isin(owner[open_], lost)
            self.check[at[won]] = parents[owner[open_][won]]
            bases[lost] = 0
            open_ = open_[~won]
        self.base[parents] = bases

    def follow(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The states that follow ``states`` by ``words``; 0 where the trie has none."""
        states = states.copy()
        live = np.flatnonzero((states > 0) & (words > 0))
        states[(states > 0) & (words <= 0)] = 0
        for shift in self.shifts:
            now = states[live]
            after = self.base[now] + (words[live] >> shift & _WIDTH - 1)
            known = self.check[after] == now
            states[live[~known]] = 0
            live = live[known]
            states[live] = after[known]
        return states

    def walk(self, phrases: np.ndarray) -> np.ndarray:
        """The states of phrases of one length, a row of numbers each."""
        states = self.first[phrases[:, 0]]
        for words in phrases.T[1:]:
            states = self.follow(states, words)
        return states


def count_words(docs: DataFrame, most_words: int = 1 << 20) -> DataFrame:
    """How often each language uses each word: lang, word, a."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, Counter] = defaultdict(Counter)

        def told() -> pd.DataFrame:
            rows = [(lang, word, n) for lang, words in found.items() for word, n in words.items() if word != b"."]
            found.clear()
            return pd.DataFrame(rows, columns=["lang", "word", "a"])

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                found[lang].update(words_and_breaks(text))
            if sum(map(len, found.values())) > most_words:
                yield told()
        yield told()

    return docs.mapInPandas(count, "lang string, word binary, a long").groupBy("lang", "word").agg(F.sum("a").alias("a"))


def number_words(docs: DataFrame, numbers: dict[str, dict[bytes, int]]) -> DataFrame:
    """The texts as numbers of their frequent words, with 0 for what ends a phrase."""
    sent = docs.sparkSession.sparkContext.broadcast(numbers)

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for lang, text in zip(batch["lang"], batch["text"]):
                known = sent.value.get(lang, {})
                out.append(np.array([known.get(w, 0) for w in words_and_breaks(text)] + [0], np.int32).tobytes())
            yield pd.DataFrame({"words": out})

    return docs.mapInPandas(number, "words binary")


def count_longer(numbered: DataFrame, trie: PhraseTrie, length: int, least: int,
                 most_names: int = 1 << 22) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The frequent phrases of ``length`` words, of which the trie has all shorter ones: state, last word, count."""
    sent = numbered.sparkSession.sparkContext.broadcast(trie)

    def add_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        names, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        counts = np.zeros(len(names), np.int64)
        np.add.at(counts, at, np.concatenate([p[1] for p in parts]))
        return names, counts

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, size = [], 0
        for batch in batches:
            words = np.frombuffer(b"".join(batch["words"]), np.int32)
            if len(words) < length:
                continue
            states = sent.value.first[words]
            for i in range(1, length - 1):
                states = sent.value.follow(states[:-1], words[i:])
            both = np.flatnonzero((states[:-1] > 0) & (states[1:] > 0))
            found.append(np.unique(states[both].astype(np.int64) << 32 | words[both + length - 1], return_counts=True))
            size += len(found[-1][0])
            if size > most_names:
                yield pd.DataFrame(dict(zip(("name", "a"), add_up(found))))
                found, size = [], 0
        if found:
            yield pd.DataFrame(dict(zip(("name", "a"), add_up(found))))

    frequent = (numbered.mapInPandas(count, "name long, a long").groupBy("name").agg(F.sum("a").alias("a"))
                .where(F.col("a") >= least).toPandas())
    names = frequent["name"].to_numpy(np.int64)
    return names >> 32, names & 0xFFFFFFFF, frequent["a"].to_numpy(np.int64)


def score_phrases(spark: SparkSession, trie: PhraseTrie, times: np.ndarray, phrases: dict[int, np.ndarray],
                  names: list[bytes], langs: list[str], sizes: dict[str, int]) -> DataFrame:
    """Each phrase with its lowest-scoring cut (see collocations), in whole numbers of any size.

    times: how often the phrase of each state occurs. names, langs: those of each numbered word. sizes: words in
    each language.
    """
    sent = spark.sparkContext.broadcast((trie, times, names, langs, sizes))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie, times, names, langs, sizes = sent.value
        for batch in batches:
            for length, same in batch.groupby(batch["words"].str.len() // 8):
                words = np.frombuffer(b"".join(same["words"]), np.int64).reshape(-1, length)
                a = times[trie.walk(words)].tolist()
                cuts = [(times[trie.walk(words[:, :k])].tolist(), times[trie.walk(words[:, k:])].tolist())
                        for k in range(1, length)]
                out = []
                for i, row in enumerate(words.tolist()):
                    lang = langs[row[0] - 1]
                    n = sizes[lang]
                    score, k = min((1000 * a[i] * n // (l[i] * r[i]), k) for k, (l, r) in enumerate(cuts))
                    phrase = b" ".join([names[w - 1] for w in row]).decode("utf-8", "replace")
                    out.append((lang, phrase, a[i], cuts[k][0][i], cuts[k][1][i], n, score))
                yield pd.DataFrame(out, columns=["lang", "phrase", "a", "l", "r", "n", "score"])

    rows = [row.tobytes() for same in phrases.values() for row in same.astype(np.int64)]
    return spark.createDataFrame(pd.DataFrame({"words": rows}), "words binary").mapInPandas(score, FOUND)


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, within: int = 100, top: int = 2000,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by score: lang, rank, phrase, a, l, r, n, score.

    A phrase has 2 to ``longest`` words and occurs at least ``least`` times (``a``), overlaps counted. Cut in two, its
    parts occur ``l`` and ``r`` times, and with ``n`` words in the language the score is 1000 * a * n / (l * r),
    rounded down; the cut with the lowest score counts, the first of equal ones. A phrase is left out if a longer
    one with it inside has ``within`` per cent of its occurrences. Ties in score go by ``a``, then by the phrase's
    bytes. Texts without a language are one of their own, ``und``. Null and empty texts have no words, and
    repeated rows count again.

    Words and phrases that reach the driver and go to every task are those that occur ``least`` times, so at most
    a word in ``least`` of all has an entry.
    """
    prepare_python(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text_col).alias("text"))
    counted = stored(count_words(texts), "words")
    sizes = {r["lang"]: r["n"] for r in counted.groupBy("lang").agg(F.sum("a").alias("n")).collect()}
    frequent = counted.where(F.col("a") >= least).orderBy("lang", F.desc("a"), "word").toPandas()
    names = [bytes(w) for w in frequent["word"]]
    numbers: dict[str, dict[bytes, int]] = defaultdict(dict)
    for i, (lang, word) in enumerate(zip(frequent["lang"], names)):
        numbers[lang][word] = i + 1

    trie = PhraseTrie(len(names))
    numbered = stored(number_words(texts, dict(numbers)), "numbered")
    counts = {1: frequent["a"].to_numpy(np.int64)}
    states, words = {1: trie.first[1:]}, {1: np.arange(1, len(names) + 1)[:, None]}
    for length in range(2, longest + 1):
        before, last, counts[length] = count_longer(numbered, trie, length, least)
        order = np.argsort(states[length - 1])
        parent = order[np.searchsorted(states[length - 1], before, sorter=order)] if len(before) else before
        words[length] = np.column_stack([words[length - 1][parent], last])
        states[length] = trie.add(before, last) if len(before) else before

    times = np.zeros(len(trie.base), np.int64)
    for length in states:
        times[states[length]] = counts[length]
    inside = np.zeros(len(trie.base), np.int64)  # of each phrase, how often one that is a word longer occurs
    for length in range(3, longest + 1):
        for part in (words[length][:, :-1], words[length][:, 1:]):
            np.maximum.at(inside, trie.walk(part), counts[length])
    chosen = {length: words[length][100 * inside[states[length]] < within * counts[length]]
              for length in range(2, longest + 1)}
    scored = score_phrases(docs.sparkSession, trie, times, chosen, names, frequent["lang"].tolist(), sizes)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
