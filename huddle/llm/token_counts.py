"""Token counts of byte-level BPE, merging many words at once in numpy arrays.

The distinct pre-tokens of a batch lie end to end in one array of symbols. In each step every
pre-token applies its own lowest-ranked pair wherever it has it, until no known pair is left; the
surviving symbols are its tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

from huddle.llm.common import add_columns, kept, pieces

#: How byte-level BPE cuts a text before merging: contractions, letters, numbers, signs, white space.
PRE_TOKENS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class MergeTable:
    """Ranks of the pairs of symbols that a vocabulary merges, and the symbols they become."""

    def __init__(self, definition: str):
        """definition: the JSON of a byte-level BPE tokenizer."""
        whole = json.loads(definition)
        ids = whole["model"]["vocab"]
        self.special = [t["content"] for t in whole["added_tokens"]]
        self.base = np.array([ids[c] for c in _byte_letters()], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in whole["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        self.made = np.array([ids[a + b] for a, b in pairs], np.int64)
        self.none = len(keys)
        # open addressing: a slot holds a pair's key, and its rank lies in the same place
        self.bits = int(4 * len(keys)).bit_length()
        self.keys, self.ranks = np.full(1 << self.bits, -1, np.int64), np.full(1 << self.bits, self.none)
        self.reach, waiting, at = 0, np.arange(len(keys)), self._slots(keys)
        while len(waiting):
            free = self.keys[at] < 0
            self.keys[at[free]] = keys[waiting[free]]
            placed = self.keys[at] == keys[waiting]
            self.ranks[at[placed]] = waiting[placed]
            waiting, at = waiting[~placed], (at[~placed] + 1) & ((1 << self.bits) - 1)
            self.reach += 1

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, ``none`` if it isn't merged."""
        keys = left << 32 | right
        at = self._slots(keys)
        ranks = np.where(self.keys[at] == keys, self.ranks[at], self.none)
        open_ = np.flatnonzero((self.keys[at] != keys) & (self.keys[at] >= 0))
        for step in range(1, self.reach):
            if not len(open_):
                break
            slot = (at[open_] + step) & ((1 << self.bits) - 1)
            hit = self.keys[slot] == keys[open_]
            ranks[open_[hit]] = self.ranks[slot[hit]]
            open_ = open_[~hit & (self.keys[slot] >= 0)]
        return ranks

    def counts(self, words: list[bytes]) -> np.ndarray:
        """Tokens of each word; words must not be empty."""
        out = np.zeros(len(words), np.int64)
        symbols = self.base[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        while len(symbols):
            last = np.append(owner[1:] != owner[:-1], True)
            ranks = np.full(len(symbols), self.none)
            inner = np.flatnonzero(~last)
            ranks[inner] = self.rank(symbols[inner], symbols[inner + 1])
            starts = np.flatnonzero(np.append(True, last[:-1]))
            lengths = np.diff(np.append(starts, len(symbols)))
            lowest = np.minimum.reduceat(ranks, starts)
            done = lowest == self.none
            out[owner[starts[done]]] = lengths[done]
            merge = (ranks == np.repeat(lowest, lengths)) & (ranks < self.none)
            # in a run such as "aaa" pairs overlap: every second one of a run counts
            at = np.flatnonzero(merge)
            first = np.append(True, np.diff(at) > 1)[:len(at)]
            place = np.arange(len(at)) - np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))
            at = at[place % 2 == 0]
            symbols[at] = self.made[ranks[at]]
            stays = np.repeat(~done, lengths)
            stays[at + 1] = False
            symbols, owner = symbols[stays], owner[stays]
        return out


class TokenCounter:
    """Counts the tokens of texts, remembering the pre-tokens it has met."""

    def __init__(self, definition: str, most_chars: int = 1 << 23):
        self.table, self.find = MergeTable(definition), regex.compile(PRE_TOKENS).findall
        self.special = regex.compile("|".join(map(regex.escape, self.table.special)) or r"(?!)")
        self.most_chars, self.chars, self.known = most_chars, 0, {}

    def __call__(self, texts: list[str], batch_chars: int = 1 << 21) -> list[int]:
        """Special tokens that a text spells out count as one token each, as tokenizers read them."""
        totals, waiting, chars = [0] * len(texts), [], 0
        for i, text in enumerate(texts):
            for piece in pieces(text):
                parts = self.special.split(piece)
                totals[i] += len(parts) - 1
                waiting.append((i, [w for part in parts for w in self.find(part)]))
                chars += len(piece)
                if chars > batch_chars:
                    self._add(waiting, totals)
                    waiting, chars = [], 0
        self._add(waiting, totals)
        return totals

    def _add(self, waiting: list[tuple[int, list[str]]], totals: list[int]) -> None:
        if new := list({w for _, words in waiting for w in words}.difference(self.known)):
            found = self.table.counts([w.encode("utf-8", "replace") for w in new])
            self.known.update(zip(new, found.tolist()))
            self.chars += sum(map(len, new))
        for i, words in waiting:
            totals[i] += sum(map(self.known.__getitem__, words))
        if self.chars > self.most_chars:
            self.known, self.chars = {}, 0


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes`` in UTF-8, ``n_tokens`` and ``over_limit``, whether those exceed ``limit``.

    tokenizer: the definition of a byte-level BPE tokenizer. A null text is empty and has 0 of both.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = kept(TokenCounter, sent.value)
        for texts in batches:
            texts = [t or "" for t in texts]
            tokens = np.array(counter(texts), np.int64)
            yield pd.DataFrame({"n_bytes": [len(t.encode("utf-8", "replace")) for t in texts],
                                "n_tokens": tokens, "over_limit": tokens > limit})

    return add_columns(docs, count, "n_bytes long, n_tokens long, over_limit boolean", text_col)
