"""Connected nodes: long chains in few rounds, and any graph against a plain search."""

from __future__ import annotations

import random

from huddle.operators import graphs


def plain_roots(edges):
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    roots = {}
    for start in sorted(near):
        open_ = [start]
        while open_:
            node = open_.pop()
            if node not in roots:
                roots[node] = start
                open_ += near[node]
    return roots


def test_long_chain_takes_few_rounds(spark, monkeypatch):
    nodes = [f"id{i}" for i in range(1000)]
    random.Random(1).shuffle(nodes)
    written, store = [], graphs.stored
    monkeypatch.setattr(graphs, "stored", lambda df, label: written.append(label) or store(df, label))
    found = graphs.connected(spark.createDataFrame(list(zip(nodes, nodes[1:])), "a string, b string")).collect()
    assert {r["root"] for r in found} == {"id0"} and len(found) == 1000
    assert written.count("roots") - 1 < 20


def test_same_groups_as_a_plain_search(spark):
    draw = random.Random(7)
    edges = [(draw.randrange(400), draw.randrange(400)) for _ in range(260)] + [(900, 900)]
    found = graphs.connected(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in found} == plain_roots(edges)
    assert graphs.connected(spark.createDataFrame([], "a long, b long")).count() == 0
