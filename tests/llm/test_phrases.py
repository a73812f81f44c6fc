from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from huddle.llm.phrases import PhraseTrie, collocations


def all_phrases(rows, least, within, top, longest=5):
    """The wanted rows from plain counts of every word sequence."""
    found, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for k in range(1, longest + 1):
                found[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in found.items():
        good = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in good.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        inside[p[i:j]] = max(inside[p[i:j]], a)
        rows = []
        for p, a in good.items():
            if inside[p] and 100 * inside[p] >= within * a:
                continue
            score, k = min((1000 * a * sizes[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, sizes[lang], -s)
                for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top])]
    return sorted(out)


@pytest.mark.parametrize("least,within,top", [(100, 100, 2000), (5, 100, 300), (20, 60, 50)])
def test_same_phrases_as_plain_counts(docs, least, within, top):
    found = collocations(docs, least=least, within=within, top=top).collect()
    expected = all_phrases([(r["lang"], r["text"]) for r in docs.collect()], least, within, top)
    assert expected and sorted(map(tuple, found)) == expected


def test_repeated_words_and_signs(spark):
    """Made-up texts with overlaps, capital letters, control characters and other spaces."""
    rows = [("en", "Na na na na na. na"), ("en", "na\x00 na\x1c na \tNA,na na"), (None, "Éa éA b b b b"), ("und", "b b b"),
            ("x", None), (None, "")]
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(map(tuple, collocations(docs, least=2).collect())) == all_phrases(rows, 2, 100, 2000)


def test_trie_finds_what_was_added_and_nothing_else():
    rng = np.random.default_rng(2)
    trie = PhraseTrie(5000)
    pairs = np.unique(np.column_stack([rng.integers(1, 200, 20_000), rng.integers(1, 5001, 20_000)]), axis=0)
    states = trie.add(trie.first[pairs[:, 0]], pairs[:, 1])
    assert len(set(states.tolist())) == len(pairs) and (trie.walk(pairs) == states).all()
    asked = np.column_stack([rng.integers(0, 5001, 50_000), rng.integers(0, 5001, 50_000)])
    known = set(map(tuple, pairs.tolist()))
    assert [s > 0 for s in trie.walk(asked)] == [tuple(p) in known for p in asked.tolist()]


def test_odd_rows(odd_docs, no_docs):
    assert collocations(no_docs).count() == 0
    found = {r["phrase"]: r["a"] for r in collocations(odd_docs).collect()}
    assert found == {" ".join(["wort"] * k): 60_001 - k for k in range(2, 6)}
    assert collocations(odd_docs, least=10**6).count() == 0
