"""Nearest neighbours by inner product, with a forest of sorted hash strings.

Every tree hashes a vector to a string of bits, one for each of its random planes, and keeps the
strings of a shard as a sorted array. A query descends in each tree to the strings that share a long
prefix with its own, and then ascends in all trees together, one bit at a time, which widens the range of
each. Queries with the same prefix meet the vectors of its range in one matrix product. A query stops once
a vector as near as the worst one still kept would, with the wanted probability, have shared a prefix in some
tree. So close neighbours cost a few candidates, while vectors without structure cost many, and recall holds
in both cases.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huddle.llm.common import stored
from huddle.session import ship_package

_FOUND = "query_id long, vec_id long, score double"


class HashForest:
    """Sorted hash strings of a shard's vectors in every tree."""

    def __init__(self, vectors: np.ndarray, longest: float, trees: int = 64, bits: int = 24, seed: int = 5):
        """longest: the length of the longest vector there is, which makes angles follow inner products."""
        self.vectors, self.longest, self.trees, self.bits = vectors, longest, trees, bits
        self.rough = vectors.astype(np.float32)
        rng = np.random.default_rng(seed)
        self.planes = rng.standard_normal((vectors.shape[1] + 1, trees * bits)).astype(np.float32)
        gap = np.sqrt(np.maximum(0, longest ** 2 - np.einsum("ij,ij->i", vectors, vectors)))
        codes = self._codes(np.column_stack([vectors, gap]))
        self.order = np.argsort(codes, axis=0).T.astype(np.int32)
        self.sorted = np.take_along_axis(codes.T, self.order, axis=1)

    def _codes(self, vectors: np.ndarray) -> np.ndarray:
        power = (1 << np.arange(self.bits - 1, -1, -1)).astype(np.float32)
        # up to 24 bits, float32 adds up powers of two exactly, and much faster than whole numbers
        out = [(((v @ self.planes) > 0).astype(np.float32).reshape(len(v), self.trees, self.bits) @ power).astype(np.int32)
               for v in np.array_split(vectors.astype(np.float32), len(vectors) // 1024 + 1)]
        return np.concatenate(out)

    def search(self, queries: np.ndarray, k: int, recall: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query the positions of the k nearest vectors found, ties included, and their inner products."""
        for some in np.array_split(queries, math.ceil(len(queries) / 4096) or 1):
            owner, at = self._candidates(some, k, recall)
            ends = np.searchsorted(owner, np.arange(len(some) + 1))
            for query, low, high in zip(some, ends, ends[1:]):
                best = at[low:high]
                exact = self.vectors[best] @ query
                if len(best) > k:
                    kept = exact >= np.partition(exact, -k)[-k]
                    best, exact = best[kept], exact[kept]
                yield best, exact

    def _candidates(self, queries: np.ndarray, k: int, recall: float, together: int = 8) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a vector: the nearest ones found in single precision, by query."""
        codes = self._codes(np.column_stack([queries, np.zeros(len(queries))]))
        rough, norms = queries.astype(np.float32), np.linalg.norm(queries, axis=1) * self.longest
        owner, at, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32)
        worst, open_, missed = np.full(len(queries), -np.inf), np.arange(len(queries)), 1.0
        top = min(self.bits, max(0, len(self.vectors) // 64).bit_length())  # ranges of some 64 strings
        for level in range(top, -1, -1):
            for done in range(0, self.trees, together):
                met = [(owner, at, score)]
                for t in range(done, min(done + together, self.trees)):
                    met += self._meet(t, level, open_, codes[open_, t], rough, worst)
                owner, at, score, worst = self._nearest(*map(np.concatenate, zip(*met)), k, worst, norms)
                # would a vector as near as the worst one kept have shared a prefix in some tree by now?
                same = 1 - np.arccos(np.clip(worst[open_] / norms[open_], -1, 1)) / math.pi
                now = min(done + together, self.trees)
                missed = (1 - same ** level) ** now * ((1 - same ** (level + 1)) ** (self.trees - now) if level < top else 1)
                open_ = open_[(missed > 1 - recall) | np.isinf(worst[open_])]
                if not len(open_):
                    return owner, at
        return owner, at

    def _meet(self, t: int, level: int, asked: np.ndarray, codes: np.ndarray, rough: np.ndarray,
              worst: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Of one tree, the vectors that share ``level`` bits with a query and are no worse than those it has."""
        shift = self.bits - level
        order = np.argsort(codes)
        prefixes, starts = np.unique(codes[order] >> shift, return_index=True)
        low, high = (np.searchsorted(self.sorted[t], (prefixes + x).astype(np.int64) << shift) for x in (0, 1))
        for i in np.flatnonzero(high > low):
            mine = asked[order[starts[i]:starts[i + 1] if i + 1 < len(starts) else None]]
            at = self.order[t, low[i]:high[i]]
            scores = rough[mine] @ self.rough[at].T
            q, v = np.nonzero(scores >= worst[mine, None])
            yield mine[q], at[v], scores[q, v]

    def _nearest(self, owner: np.ndarray, at: np.ndarray, score: np.ndarray, k: int, worst: np.ndarray,
                 norms: np.ndarray) -> tuple[np.ndarray, ...]:
        """Each pair once, cut to the k best of each query and those that rounding may have put behind them."""
        _, once = np.unique(owner * len(self.vectors) + at, return_index=True)
        owner, at, score = owner[once], at[once], score[once]
        order = np.lexsort((-score, owner))
        owner, at, score = owner[order], at[order], score[order]
        starts = np.searchsorted(owner, np.arange(len(worst) + 1))
        full = np.flatnonzero(np.diff(starts) >= k)
        worst = worst.copy()
        worst[full] = score[starts[full] + k - 1] - 1e-5 * norms[full]
        kept = score >= worst[owner]
        return owner[kept], at[kept], score[kept], worst


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.97,
                       shard_rows: int = 1 << 15, query_rows: int = 1 << 16, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The k nearest vectors found for each query: query_id, rank, vec_id, score.

    Nearest is the largest inner product in double precision; ties go to the smaller id. A vector is
    never its own neighbour: rows with the query's id are left out. Null and zero vectors and those
    with a null or non-finite component take no part, nor do rows without an id; a repeated id counts
    once for each different vector. All vectors must have one length. ``recall`` is the wanted
    probability to meet each of a query's neighbours.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def usable(table: DataFrame) -> DataFrame:
        whole = F.col(vector_col).cast("array<double>")
        bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
        return table.select(F.col(id_col).alias("id"), whole.alias("vector")).where(
            F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", bad)
            & F.exists("vector", lambda x: x != 0))

    # of equal vectors only the k + 1 smallest ids can be among the nearest
    equal = Window.partitionBy("vector").orderBy("id")
    rows = stored(usable(vectors).distinct().withColumn("place", F.row_number().over(equal))
                  .where(F.col("place") <= k + 1).drop("place"), "vectors")
    asked = stored(usable(queries).distinct(), "queries")
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    size = rows.agg(F.count("*").alias("rows"), F.sqrt(F.max(square)).alias("longest")).first()
    shards = math.ceil(size["rows"] / shard_rows)
    # as many pairs of a shard and a block as keep all cores busy, and more only for large tables
    questions = asked.count()
    busy = math.ceil(spark.sparkContext.defaultParallelism / max(1, shards))
    blocks = max(math.ceil(questions / query_rows), min(busy, math.ceil(questions / 256)))
    longest = size["longest"]

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or block.empty:
            return pd.DataFrame(columns=["query_id", "vec_id", "score"])
        ids = shard["id"].to_numpy()
        forest = HashForest(np.stack(shard["vector"]), longest)
        out = []
        for query, (at, score) in zip(block["id"], forest.search(np.stack(block["vector"]), k + 1, recall)):
            other = ids[at] != query
            near, score = ids[at][other], score[other]
            best = np.lexsort((near, -score))[:k]
            out.append(pd.DataFrame({"query_id": query, "vec_id": near[best], "score": score[best]}))
        return pd.concat(out)

    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(max(1, n)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(1, n) - 1)))
    left = rows.withColumn("shard", deal(shards).cast("int")).withColumn("block", every(blocks))
    right = asked.withColumn("block", deal(blocks).cast("int")).withColumn("shard", every(shards))
    found = (left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block"))
             .applyInPandas(search, _FOUND))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
