from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from huddle.llm.vector_codes import FlatBlocks, compress_vectors, hilbert_order


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """The wanted rows, computed with Python's whole numbers one vector at a time."""
    usable = [(i, [math.floor(4096 * x) for x in v], g) for i, v, g in rows
              if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    usable.sort(key=lambda r: (r[0] is None, r[0]))
    width = len(usable[0][1]) // parts
    cut = lambda v, p: v[p * width:(p + 1) * width]
    books = [[cut(v, p) for _, v, _ in usable[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v, p: min((far(cut(v, p), e), k) for k, e in enumerate(books[p]))
    for _ in range(rounds):
        for p in range(parts):
            mine = [[] for _ in books[p]]
            for _, v, _ in usable:
                mine[nearest(v, p)[1]].append(cut(v, p))
            books[p] = [[sum(x) // len(m) for x in zip(*m)] if m else e for m, e in zip(mine, books[p])]
    check = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    out, errors = [], Counter()
    for i, v, g in usable:
        found = [nearest(v, p) for p in range(parts)]
        errors[g] += sum(f for f, _ in found)
        out.append((i, "".join(f"{k:02x}" for _, k in found), sum(f for f, _ in found), g))
    return Counter((i, c, e, errors[g], check) for i, c, e, g in out)


@pytest.mark.parametrize("chunk_rows", [70, 4096])
def test_same_codes_as_plain_arithmetic(spark, mid_dir, chunk_rows):
    vectors = spark.read.parquet(f"{mid_dir}/embeddings.parquet")
    found = compress_vectors(vectors, chunk_rows=chunk_rows).collect()
    assert Counter(map(tuple, found)) == plain_codes([(r["vec_id"], r["embedding"], r["label"]) for r in vectors.collect()])


def test_odd_vectors(spark):
    """Made-up vectors: repeated, null, not finite, tied, with null ids and groups."""
    rng = np.random.default_rng(4)
    rows = [(i, rng.integers(-3, 3, 8).astype(float).tolist(), "ab"[i % 2]) for i in range(120)]
    rows += [(5, rows[5][1], None), (None, [0.5] * 8, None), (200, None, "a"), (201, [1.0] * 7 + [None], "a"),
             (202, [math.nan] * 8, "b"), (203, [math.inf] + [0.0] * 7, "b"), (204, [-0.0001] * 8, None)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")
    assert Counter(map(tuple, compress_vectors(vectors).collect())) == plain_codes(rows)
    few = vectors.where("vec_id < 3")
    assert {r["error"] for r in compress_vectors(few).collect()} == {0}
    assert compress_vectors(vectors.where("embedding IS NULL")).count() == 0
    mixed = spark.createDataFrame([(1, [1.0], "a"), (2, [1.0] * 9, "a"), (3, [], "b")], vectors.schema)
    assert sorted(r["error"] for r in compress_vectors(mixed).collect()) == [0, 0, 0]


def test_hilbert_curve_moves_by_one_step_at_a_time():
    for axes, steps in ((2, 16), (3, 4)):
        grid = np.stack(np.meshgrid(*[np.arange(steps)] * axes), -1).reshape(-1, axes)
        # the curve is finer than the grid, so a grid of cells is visited cell by cell
        walk = grid[hilbert_order(grid)]
        assert len(np.unique(walk, axis=0)) == len(grid)
        assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).mean() > 0.9


def test_shortlists_hold_the_nearest_entry():
    rng = np.random.default_rng(8)
    parts = np.concatenate([rng.normal(c, 40, (500, 4)) for c in (-900, 0, 700)]).astype(np.int32)
    blocks, entries = FlatBlocks.build(parts), rng.integers(-1000, 1000, (16, 4))
    far = ((parts[:, None].astype(np.int64) - entries) ** 2).sum(axis=2)
    code, error = blocks.encode(entries)
    assert (code == far.argmin(axis=1)).all() and (error == far.min(axis=1)).all()
    assert blocks.shortlists(entries).sum() < 0.6 * len(blocks.parts) * len(entries)
    totals = blocks.totals(entries)
    assert (totals[:, 0] == np.bincount(code, minlength=16)).all() and (totals[:, 1:].sum(axis=0) == parts.sum(axis=0)).all()
