"""Language identification from word frequencies, with character n-grams for unseen words.

A word that any language knows scores its log frequency in each of them. Any other word is cut into
character n-grams, from the longest length down to single characters, and scores the mean log
frequency of the n-grams of the first length at which some are known. A text has the language with
the best mean over its words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huddle.llm.common import add_columns, kept, pieces, stored

UNKNOWN = "und"
_RUNS = re.compile(r"[^\W\d_]+")


def _words(chunk: str) -> list[str]:
    """The runs of letters; a few number signs count as word characters but aren't letters."""
    return [w for w in _RUNS.findall(chunk) if w.isalpha() or any(map(str.isalpha, w))]


class LanguageModel:
    """Log frequencies of words and character n-grams in each language, a row of ``logs`` for each."""

    def __init__(self, counts: dict[str, Counter], longest: int = 5):
        """counts: how often each language has each word."""
        self.languages, self.longest = sorted(counts), longest
        self.logs = np.zeros((0, len(counts)), np.float32)
        self.words, self.grams = self._add(counts, 1), [None]
        for n in range(1, longest + 1):
            grams = {lang: Counter() for lang in counts}
            for lang, words in counts.items():
                for word, times in words.items():
                    for gram in self._grams(word, n):
                        grams[lang][gram] += times
            self.grams.append(self._add(grams, 3))

    @staticmethod
    def _grams(word: str, n: int) -> list[str]:
        word = f" {word} " if n > 1 else word
        return [word[i:i + n] for i in range(len(word) - n + 1)]

    def _add(self, counts: dict[str, Counter], least: int) -> dict[str, int]:
        """Add a row for each key that some language has ``least`` times: the row of each key.

        What a language lacks has the same share in all of them, half an occurrence in the largest,
        so that knowing few words is no advantage.
        """
        total = [max(1, sum(counts[x].values())) for x in self.languages]
        lacking = 0.5 / max(total, default=1)
        known = sorted({k for c in counts.values() for k, n in c.items() if n >= least})
        logs = np.empty((len(known), len(self.languages)), np.float32)
        for i, (lang, of_all) in enumerate(zip(self.languages, total)):
            times = np.fromiter((counts[lang].get(k, 0) for k in known), np.float64, len(known))
            logs[:, i] = np.log(np.maximum(times / of_all, lacking))
        start = len(self.logs)
        self.logs = np.concatenate([self.logs, logs])
        return dict(zip(known, range(start, start + len(known))))

    def rows(self, word: str) -> list[int]:
        """The rows whose mean is the word's score; none if not even a character is known."""
        if (row := self.words.get(word)) is not None:
            return [row]
        for n in range(self.longest, 0, -1):
            known = self.grams[n]
            if found := [row for x in self._grams(word, n) if (row := known.get(x)) is not None]:
                return found
        return []

    def scores(self, chunks: list[str]) -> np.ndarray:
        """For each chunk the summed scores of its words by language, then its number of words."""
        rows, sizes, owners, counts = [], [], [], []
        for i, chunk in enumerate(chunks):
            words = [chunk] if chunk.isalpha() else _words(chunk)
            counts.append(len(words))
            for found in map(self.rows, words):
                rows += found
                sizes.append(len(found))
                owners.append(i)
        sizes = np.array(sizes, np.int64)
        owner = np.repeat(np.array(owners, np.int64), sizes)
        logs = self.logs[np.array(rows, np.int64)] / np.repeat(sizes, sizes)[:, None]
        return np.column_stack([np.bincount(owner, x, len(chunks)) for x in logs.T] + [np.array(counts, float)])


class ChunkScores:
    """Adds up the scores of the chunks of a text, remembering those of the chunks it has met."""

    def __init__(self, model: LanguageModel, most_chars: int = 1 << 21):
        self.model, self.most_chars = model, most_chars
        self.forget()

    def forget(self) -> None:
        self.rows, self.chars = {}, 0
        self.table = np.zeros((1024, len(self.model.languages) + 1))

    def __call__(self, text: str | None) -> np.ndarray:
        total = np.zeros(self.table.shape[1])
        for piece in pieces(text or ""):
            chunks = piece.lower().split()
            if new := list(set(chunks).difference(self.rows)):
                start, end = len(self.rows), len(self.rows) + len(new)
                if end > len(self.table):
                    self.table = np.concatenate([self.table, np.zeros((end, self.table.shape[1]))])
                self.table[start:end] = self.model.scores(new)
                self.rows.update(zip(new, range(start, end)))
                self.chars += sum(map(len, new))
            total += self.table[np.fromiter(map(self.rows.__getitem__, chunks), np.int64, len(chunks))].sum(axis=0)
            if self.chars > self.most_chars:
                self.forget()
        return total


def fit_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       words_per_language: int = 40_000) -> LanguageModel:
    """Learn from all texts of each language, each distinct one counted once.

    Of their words, the ``words_per_language`` most frequent are kept, which bounds the model; rarer words are
    told by their n-grams. Rows without text or language
    are left out, and a language whose texts have no words is not known.
    """
    texts = (labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
             .where("text is not null and lang is not null").distinct())
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word")
    counted = stored(texts.select("lang", word).groupBy("lang", "word").count(), "language-words")
    counts = {}
    best = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    for r in counted.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= words_per_language).collect():
        counts.setdefault(r["lang"], Counter())[r["word"]] = r["count"]
    return LanguageModel(counts)


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, its share of belief from 0 to 1.

    A null, empty or letterless text has the language ``und`` and the score 0, as has any text if
    the model knows no language. Ties go to the first language by name.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = sent.value
        read = kept(ChunkScores, known)
        for texts in batches:
            out = []
            for total in map(read, texts):
                if not total[-1] or not known.languages:
                    out.append((UNKNOWN, 0.0))
                    continue
                belief = total[:-1] / total[-1]
                belief = np.exp(belief - belief.max())
                out.append((known.languages[int(belief.argmax())], float(belief.max() / belief.sum())))
            yield pd.DataFrame(out, columns=["lang_pred", "score"])

    return add_columns(docs, predict, "lang_pred string, score double", text_col)
