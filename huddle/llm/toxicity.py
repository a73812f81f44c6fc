"""Toxicity by a weighted grammar of clauses.

A first transducer turns the words of a text into a short string of signs: insult, threat, target,
negation, reported speech and the end of a clause; all other words vanish. Five small transducers
read those signs, each watching for one thing, and run as one composed machine. The state in which it
ends a clause is the clause's pattern, such as an insult with a target or one that is denied, and each
pattern has a weight. So a text is scored by what its clauses say, not by single words.

Insults are learned: words and word stems that labelled toxic texts hold far more often than chance.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.llm.common import WordCache, add_columns, pieces, stored

INSULT, THREAT, TARGET, NEGATION, REPORT, END = "ITYNR."

#: Words with a fixed part in the grammar, in English, German, French and Spanish.
SIGNS = {
    THREAT: "kill hurt beat destroy burn shoot stab strangle töten schlagen vernichten tuer frapper "
            "détruire matar golpear destruir",
    TARGET: "you your yours yourself he she they them him her people du dich dir ihr euch sie tu toi "
            "vous votre ils elles tú usted ustedes ellos ellas",
    NEGATION: "not no never isn't aren't don't doesn't won't nicht kein keine nie pas jamais aucun "
              "nunca jamás ningún",
    REPORT: "said says called wrote quoted claimed allegedly sagte schrieb nannte dit écrit appelé "
            "dijo escribió llamó",
}
_STEM = range(4, 8)
_WORD = re.compile(r"[^\W_]+(?:'[^\W_]+)?")
_CLAUSE_END = re.compile(r"[.!?;:\n]")


def _watch(start: str, moves: dict[tuple[str, str], str]) -> tuple[str, Callable[[str, str], str]]:
    """A transducer's first state and its step; signs without a move leave the state as it is."""
    return start, lambda state, sign: moves.get((state, sign), state)


#: What each transducer reports of a clause is the state it ends in.
WATCHERS = (
    _watch("", {("", INSULT): "insult", ("insult", INSULT): "insults"}),
    _watch("", {("", THREAT): "threat"}),
    _watch("", {("", TARGET): "target"}),
    # a negation denies what follows it; once something is asserted, the clause is not a denial
    _watch("", {("", NEGATION): "not", ("not", INSULT): "denied", ("not", THREAT): "denied",
                ("", INSULT): "asserted", ("", THREAT): "asserted"}),
    _watch("", {("", REPORT): "reported"}),
)


def compose() -> dict[tuple[tuple[str, ...], str], tuple[str, ...]]:
    """The moves of one machine that runs all watchers side by side."""
    moves, open_ = {}, [tuple(start for start, _ in WATCHERS)]
    while open_:
        state = open_.pop()
        for sign in (INSULT, THREAT, TARGET, NEGATION, REPORT):
            if (state, sign) not in moves:
                moves[state, sign] = tuple(step(s, sign) for s, (_, step) in zip(state, WATCHERS))
                open_.append(moves[state, sign])
    return moves


def _pattern(state: tuple[str, ...]) -> str:
    """The clause's name in the grammar, empty if it says nothing hostile."""
    insult, threat, target, denied, reported = state
    if not insult and not threat:
        return ""
    return " ".join(filter(None, (insult, threat, target, denied if denied == "denied" else "", reported)))


MOVES = compose()
PATTERNS = sorted({_pattern(s) for s in MOVES.values()} - {""})


def prior_weight(pattern: str) -> float:
    """What a clause counts before labels say more: denied and reported hostility is weaker."""
    parts = pattern.split()
    weight = sum({"insult": 1.5, "insults": 2.5, "threat": 0.5, "target": 0.5}.get(p, 0) for p in parts)
    weight += 1.5 * ("threat" in parts and "target" in parts)
    return weight * (0.4 if "denied" in parts else 1) * (0.5 if "reported" in parts else 1)


def clause_patterns(signs: str) -> Counter:
    """How many clauses of each pattern a string of signs has."""
    found, start = Counter(), tuple(s for s, _ in WATCHERS)
    for clause in signs.split(END):
        if clause:
            state = start
            for sign in clause:
                state = MOVES[state, sign]
            found[_pattern(state)] += 1
    del found[""]
    return found


class Lexicon:
    """Turns the words of a text into signs."""

    def __init__(self, insults: set[str]):
        """insults: stems, and whole words with a trailing space."""
        self.signs = {w: sign for sign, words in SIGNS.items() for w in words.split()}
        self.insults = insults
        self.cache = WordCache(self._signs)

    def _signs(self, chunk: str) -> str:
        out = []
        for word in _WORD.findall(chunk):
            if f"{word} " in self.insults or any(word[:n] in self.insults for n in _STEM if n < len(word)):
                out.append(INSULT)
            else:
                out.append(self.signs.get(word, ""))
        return "".join(out) + END * bool(_CLAUSE_END.search(chunk))

    def __call__(self, text: str | None) -> str:
        out = []
        for piece in pieces(text or ""):
            out += map(self.cache.__getitem__, piece.lower().replace("\n", " . ").split())
            self.cache.trim()
        return "".join(out)


@dataclass
class ToxicityModel:
    insults: set[str]
    weights: dict[str, float]
    bias: float

    def score(self, patterns: Counter) -> float:
        worth = self.bias + sum(self.weights[p] * math.log1p(n) for p, n in patterns.items())
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, worth))))


def learn_insults(texts: DataFrame, most: int = 5000) -> set[str]:
    """Words and stems that toxic texts hold far too often for chance, given how many were tried.

    Keys in fewer than 3 texts can't pass that test in practice and aren't tried. Of those that pass, the ``most``
    telling ones are kept, which bounds the model.

    texts: text and toxic (0 or 1). The measure is the likelihood ratio of a key's share of toxic texts.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}]+)")))
    keys = texts.select("toxic", F.explode(F.array_distinct(F.flatten(F.transform(words, lambda w: F.concat(
        F.array(F.concat(w, F.lit(" "))),
        F.transform(F.filter(F.array(*map(F.lit, _STEM)), lambda n: n < F.length(w)),
                    lambda n: F.substring(w, F.lit(1), n))))))).alias("key"))
    counted = stored(keys.groupBy("key").agg(F.sum("toxic").alias("bad"), F.count("*").alias("all"))
                     .where("all >= 3"), "key-counts")
    n = texts.agg(F.count("*").alias("all"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("bad")).first()
    if not n["bad"] or n["bad"] == n["all"]:
        return set()
    share = n["bad"] / n["all"]
    good = F.col("all") - F.col("bad")
    part = lambda count, usual: F.when(count > 0, count * F.log(count / F.col("all") / usual)).otherwise(0)
    ratio = 2 * (part(F.col("bad"), share) + part(good, 1 - share))
    tried = counted.count()
    found = (counted.where((F.col("bad") > 4 * share * F.col("all")) | (F.col("bad") == F.col("all")))
             .where(ratio > 2 * math.log(tried + 1) + 6).orderBy(F.desc(ratio), "key").limit(most))
    return {r["key"] for r in found.collect()}


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_texts: int = 12_000, text_col: str = "text",
                 id_col: str = "doc_id", label_col: str = "toxic", seed: int = 13) -> ToxicityModel:
    """Learn insults and pattern weights from at most ``most_texts`` labelled texts, chosen by a hash.

    Rows without id, label or text are left out; of several labels of one document the highest counts.
    Without labels of both kinds the weights are those of ``prior_weight`` and no insult is known.
    """
    marked = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .groupBy(F.col(id_col).alias("marked")).agg(F.max(label_col).cast("int").alias("toxic"))
              .orderBy(F.xxhash64(F.lit(seed), "marked"), "marked").limit(most_texts))
    texts = (docs.select(F.col(id_col).alias("marked"), F.col(text_col).alias("text"))
             .where("text is not null").join(F.broadcast(marked), "marked").select("text", "toxic"))
    insults = learn_insults(texts)
    signed = add_signs(texts, insults).select("signs", "toxic").collect()
    x = np.zeros((len(signed), len(PATTERNS)))
    for i, row in enumerate(signed):
        for pattern, n in clause_patterns(row["signs"]).items():
            x[i, PATTERNS.index(pattern)] = math.log1p(n)
    y = np.array([r["toxic"] for r in signed], float)
    prior = np.array([prior_weight(p) for p in PATTERNS])
    weights, bias = prior.copy(), -2.0
    if 0 < y.sum() < len(y):
        for _ in range(30):  # Newton's method; the weights are drawn towards the prior ones
            p = 1 / (1 + np.exp(-np.clip(x @ weights + bias, -30, 30)))
            z = np.column_stack([x, np.ones(len(x))])
            pull = np.append(np.full(len(prior), 1.0), 1e-3)
            slope = z.T @ (p - y) + pull * np.append(weights - prior, 0)
            step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + np.diag(pull), slope)
            weights, bias = weights - step[:-1], bias - step[-1]
    return ToxicityModel(insults, dict(zip(PATTERNS, weights.tolist())), float(bias))


def add_signs(docs: DataFrame, insults: set[str], text_col: str = "text") -> DataFrame:
    """``docs`` with ``signs``, the part of each text that the grammar reads."""
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        lexicon = Lexicon(insults)
        for texts in batches:
            yield pd.DataFrame({"signs": [lexicon(t) for t in texts]})

    return add_columns(docs, read, "signs string", text_col)


def score_toxicity(docs: DataFrame, model: ToxicityModel, toxic_from: float = 0.7,
                   text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, and ``predicted``, 1 from ``toxic_from`` on, else 0.

    A null or empty text has the score of one without hostile clauses.
    """
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        lexicon = Lexicon(model.insults)
        for texts in batches:
            scores = np.array([model.score(clause_patterns(lexicon(t))) for t in texts])
            yield pd.DataFrame({"score": scores, "predicted": (scores >= toxic_from).astype(np.int32)})

    return add_columns(docs, score, "score double, predicted int", text_col)
