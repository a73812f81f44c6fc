from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from huddle.llm.near_duplicates import Shingler, choose_bands, deal_blocks, drop_near_duplicates, near_duplicates


def brute_force(rows):
    """Links of each row, and the rows each is connected with, from all pairs."""
    shingler = Shingler(5)
    sets = [set(shingler(r["text"]).tolist()) for r in rows]
    holders = defaultdict(list)
    for i, s in enumerate(sets):
        for x in s:
            holders[x].append(i)
    links = [set() for _ in rows]
    for i, s in enumerate(sets):
        common = defaultdict(int)
        for x in s:
            for j in holders[x]:
                common[j] += 1
        links[i] = {j for j, n in common.items() if j != i and n >= 0.8 * (len(s) + len(sets[j]) - n) - 1e-9}
    classes = [None] * len(rows)
    for i in range(len(rows)):
        open_ = [i] if classes[i] is None else []
        while open_:
            j = open_.pop()
            if classes[j] is None:
                classes[j] = i
                open_ += links[j]
    return links, classes


def check(docs, **options):
    rows = docs.collect()
    links, classes = brute_force(rows)
    found = {r["doc_id"]: r for r in near_duplicates(docs, **options).collect()}
    ids = defaultdict(list)
    for i, c in enumerate(classes):
        ids[c].append(rows[i]["doc_id"])
    for i, r in enumerate(rows):
        told = found[r["doc_id"]]
        assert told["links"] == len(links[i])
        assert told["class_id"] == min(ids[classes[i]]) and told["class_size"] == len(ids[classes[i]])
        assert told["kept"] == (told["class_id"] == r["doc_id"])
    return len(ids)


def test_same_links_as_all_pairs(docs):
    classes = check(docs)
    assert classes < docs.count()
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns and left.count() == classes


def test_large_class_over_many_blocks(spark):
    """Made-up copies of one text with a few other words each."""
    rng = np.random.default_rng(3)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(150):
        words = list(base)
        for j in rng.integers(0, 120, rng.integers(0, 4)):
            words[j] = f"x{rng.integers(1000)}"
        rows.append((i, " ".join(words)))
    rows += [(1000 + i, " ".join(f"y{j}" for j in rng.integers(0, 999, 50))) for i in range(50)]
    check(spark.createDataFrame(rows, "doc_id long, text string"), block_shingles=2000)


def test_long_chain_has_all_its_links(spark):
    """Made-up texts that each share nearly all words with the next one, and are also linked with the one after."""
    rows = [(i, " ".join(f"w{j}" for j in range(4 * i, 4 * i + 90))) for i in range(400)]
    assert check(spark.createDataFrame(rows, "doc_id long, text string"), block_shingles=2000) == 1


def test_texts_of_a_chain_meet_few_blocks(spark):
    """Each node is in a bucket with the one before and in another with the one after."""
    for nodes in (500, 5000):
        clusters = spark.range(nodes).selectExpr("id AS node", f"{nodes // 50} AS blocks", f"int(id % {nodes // 50}) AS block")
        members = clusters.selectExpr("node", "explode(array(node, node + 1)) AS bucket")
        dealt = deal_blocks(clusters, members).selectExpr("avg(size(others))", "min(array_contains(others, block))").first()
        assert dealt[0] <= 5 and dealt[1]


def test_bands_reach_the_wanted_recall():
    bands, rows = choose_bands(0.8, 0.995)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.995 and bands * rows <= 256
    with pytest.raises(ValueError):
        choose_bands(0.1, 0.999999, 16)


def test_odd_rows(odd_docs, no_docs):
    found = near_duplicates(odd_docs).collect()
    assert len(found) == odd_docs.count()
    by_id = defaultdict(list)
    for r in found:
        by_id[r["doc_id"]].append((r["class_id"], r["class_size"], r["links"], r["kept"]))
    assert sorted(by_id[1]) == [(1, 3, 2, False), (1, 3, 2, True)] and by_id[6] == [(1, 3, 2, False)]
    assert by_id[2] == [(2, 1, 0, True)] and by_id[3] == [(3, 1, 0, True)] and by_id[None] == [(None, 1, 0, True)]
    assert near_duplicates(no_docs).count() == 0
