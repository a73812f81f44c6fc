from __future__ import annotations

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from huddle.llm.mixing import draw_shares, fit_budget, mix_sources, source_targets, take_mix


@given(st.lists(st.integers(0, 1000), min_size=1, max_size=8))
def test_targets_share_all_words_by_weight_below_the_limit(sizes):
    sizes = {f"s{i}": n for i, n in enumerate(sizes)}
    targets = source_targets(sizes, (5, 2, 1))
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert all(targets[s] <= 3 * sizes[s] + 1e-6 for s in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes))}
    free = [targets[s] / weight[s] for s in sizes if targets[s] < 3 * sizes[s] - 1e-6]
    assert not free or max(free) == pytest.approx(min(free))
    if free:  # who stopped at the limit would have got more
        assert all(3 * sizes[s] / weight[s] <= free[0] + 1e-6 for s in sizes if targets[s] >= 3 * sizes[s] - 1e-6)


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 3), min_size=1, max_size=5), st.integers(0, 200))
def test_budget_is_met_as_well_as_any_choice_could(documents, budget):
    lengths, counts = np.array(list(documents)), np.array(list(documents.values()))
    taken = fit_budget(lengths, counts, budget)
    assert ((taken >= 0) & (taken <= counts)).all() and lengths @ taken <= budget
    base = counts if budget >= lengths @ counts else draw_shares(lengths, counts, budget, np.random.default_rng(11))
    assert ((base >= 0) & (base <= counts)).all()
    sums = {int(lengths @ base)}
    for length, free in zip(lengths, counts - base):
        sums = {s + int(length) * k for s in sums for k in range(free + 1)}
    assert lengths @ taken >= max(s for s in sums if s <= budget or base is counts)


def test_large_budget_keeps_the_shares_of_lengths():
    lengths, counts = np.arange(1, 3000), np.full(2999, 40)
    budget = int(lengths @ counts) // 3
    taken = fit_budget(lengths, counts, budget)
    assert lengths @ taken == budget
    assert abs(taken[:1500].mean() - taken[1500:].mean()) < 2


@pytest.mark.parametrize("share", [0.03, 1 / 3, 0.9])
def test_short_and_long_documents_are_taken_alike(share):
    """Made-up lengths, each of a single document."""
    lengths = np.unique(np.random.default_rng(1).lognormal(6.5, 1, 6000).astype(int) + 1)
    budget, parts = int(lengths.sum() * share), []
    for seed in range(30):
        taken = fit_budget(lengths, np.ones_like(lengths), budget, seed)
        assert lengths @ taken == budget
        parts.append([half.mean() for half in np.array_split(taken, 4)])
    assert np.abs(np.mean(parts, axis=0) - share).max() < 0.02
    assert (fit_budget(lengths, np.ones_like(lengths), budget, 1) != taken).sum() > 0.3 * min(taken.sum(), (1 - taken).sum())


def test_each_source_comes_near_its_target(docs):
    rows = mix_sources(docs).collect()
    texts = {r["doc_id"]: r for r in docs.collect()}
    assert len(rows) == len(texts)
    taken, target = {}, {}
    for r in rows:
        doc = texts[r["doc_id"]]
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", doc["text"] or ""))
        assert r["taken"] <= 3 * r["size"] and (not r["size"] or r["taken"] % r["size"] == 0)
        taken[doc["source"]] = taken.get(doc["source"], 0) + r["taken"]
        target[doc["source"]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 3 for s in taken)  # a word or two may not be met by whole texts
    again = mix_sources(docs.repartition(5)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_odd_rows(odd_docs, no_docs):
    rows = mix_sources(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all(r["taken"] == 0 for r in rows if not r["size"])
    assert sum({r["source_size"] for r in rows}) == sum(r["size"] for r in rows)
    assert mix_sources(no_docs).count() == 0
    mixed = take_mix(odd_docs)
    assert mixed.columns == odd_docs.columns
    size = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    assert sum(size(r["text"]) for r in mixed.collect()) == sum(r["taken"] for r in rows)
