from __future__ import annotations

import numpy as np

from huddle.llm.neighbours import nearest_neighbours


def brute_force(rows, query, k):
    vectors = {i: np.array(v, float) for i, v in rows}
    scores = sorted((-float(v @ vectors[query]), i) for i, v in vectors.items() if i != query)
    return [i for _, i in scores[:k]]


def recall(spark, rows, k=20, **options):
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in rows], "vec_id long, embedding array<float>")
    rows = [(r["vec_id"], r["embedding"]) for r in table.collect()]
    found = {}
    for r in nearest_neighbours(table, table.where("vec_id % 20 = 0"), k, **options).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    hits = []
    vectors = {i: np.array(v, float) for i, v in rows}
    for query, near in found.items():
        near.sort()
        assert [x[0] for x in near] == list(range(1, k + 1)) and query not in [x[1] for x in near]
        assert [x[1] for x in near] == [x[1] for x in sorted(near, key=lambda x: (-x[2], x[1]))]
        assert all(abs(vectors[i] @ vectors[query] - s) < 1e-9 for _, i, s in near)
        hits.append(len({x[1] for x in near} & set(brute_force(rows, query, k))) / k)
    assert len(found) == sum(i % 20 == 0 for i, _ in rows)
    return np.mean(hits)


def test_vectors_without_structure(spark):
    rng = np.random.default_rng(1)
    rows = list(enumerate(rng.standard_normal((6000, 64))))
    rows = [(i, v / np.linalg.norm(v)) for i, v in rows]
    assert recall(spark, rows, shard_rows=3000, query_rows=100) > 0.93


def test_clusters_and_different_lengths(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((50, 32))
    rows = [(i, (centres[i % 50] + 0.3 * rng.standard_normal(32)) * rng.uniform(0.5, 3)) for i in range(4000)]
    assert recall(spark, rows) > 0.93


def test_table_of_embeddings(spark, mid_dir):
    table = spark.read.parquet(f"{mid_dir}/embeddings.parquet")
    assert recall(spark, [(r["vec_id"], r["embedding"]) for r in table.collect()]) > 0.93


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, None), (3, [0.0, 0.0]), (4, [nan, 1.0]),
            (5, [inf, 1.0]), (6, [None, 1.0]), (None, [1.0, 1.0]), (7, [0.5, -0.5]), (8, [-1.0, 0.0])]
    rows += [(100 + i, [0.9, 0.1]) for i in range(60)]  # many equal vectors
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, table.where("vec_id in (0, 2, 3, 4, 110)"), 5).collect()
    by_query = {q: [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] for q in (0, 110)}
    assert by_query == {0: [100, 101, 102, 103, 104], 110: [0, 100, 101, 102, 103]}
    assert len(found) == 10
    few = table.where("vec_id < 2")
    assert [r["vec_id"] for r in nearest_neighbours(few, few.where("vec_id = 1"), 5).collect()] == [0]
    none = table.where("vec_id < 0")
    assert nearest_neighbours(none, none).count() == 0
