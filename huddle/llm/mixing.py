"""Mixing sources to target weights, by fitting whole documents into each source's word budget.

A source whose target exceeds its own size gives every document once or twice over. What is then
left of its budget is filled with single documents: the documents of each exact length are counted,
and of every length an even share is taken, rounded up or down by a seeded draw. A bounded knapsack
over the lengths spends the last words. Which documents of a length are taken is drawn by a seeded hash.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huddle.llm.common import ROW, numbered, stored
from huddle.session import ship_package

#: No document is taken more often than this.
MOST_COPIES = 3
#: Documents of one source and length are dealt by their hash over so many bins, so that none is hot.
BINS = 1024
#: The knapsack spends about so many words of a budget at most; documents drawn before spend what is above.
KNAPSACK = 1 << 15


def source_targets(sizes: dict[str | None, int], weights: Sequence[float]) -> dict[str | None, float]:
    """Words each source shall give, which together are all words there are.

    Sources by code point, null last, have the weights in turn. A target above MOST_COPIES times
    the source's size stops there, and the other sources share the rest by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, left = {}, float(sum(sizes.values()))
    open_ = sorted(order, key=lambda s: MOST_COPIES * sizes[s] / weight[s])
    while open_:
        source, share = open_[0], left / sum(weight[s] for s in open_)
        if share * weight[source] <= MOST_COPIES * sizes[source]:
            return targets | {s: share * weight[s] for s in open_}
        targets[source] = float(MOST_COPIES * sizes[source])
        left -= targets[source]
        open_ = open_[1:]
    return targets


def draw_shares(lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator,
                spare: int = 2) -> np.ndarray:
    """An even share of the documents of each length, with less than ``budget`` words by about ``spare`` long texts.

    Lengths with few documents are drawn as whole ones. A draw walks through the lengths in order, but for
    neighbours that change places, so short and long documents get their share alike.
    """
    goal = max(0, budget - spare * int(lengths.max()))
    share = counts * (goal / int(lengths @ counts))
    taken = share.astype(np.int64)
    order = np.argsort(lengths)
    order = order[np.argsort(np.arange(len(order)) // 16 + rng.random(len(order)))]
    steps = np.floor(np.cumsum((share - taken)[order]) + rng.random()).astype(np.int64)
    taken[order] = np.minimum(counts[order], taken[order] + np.diff(steps, prepend=0))
    for i in order[taken[order] > 0]:
        if lengths @ taken <= budget:
            break
        taken[i] -= 1
    return taken


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 11) -> np.ndarray:
    """How many documents of each length to take so that their words come to ``budget``, or just below.

    lengths: distinct and above 0. Where few documents are left to choose from, a draw may miss the budget. Then
    others follow, which leave more and more of it to the knapsack, and the nearest one counts.
    """
    if budget >= int(lengths @ counts):
        return counts.copy()
    rng, best = np.random.default_rng(seed), None
    for spare in (2, 2, 3, 4, 6, 8, 12, 16):
        taken = _fill(lengths, counts, draw_shares(lengths, counts, budget, rng, spare), budget, rng)
        if best is None or lengths @ taken > lengths @ best:
            best = taken
        if lengths @ best == budget:
            break
    return best


def _fill(lengths: np.ndarray, counts: np.ndarray, taken: np.ndarray, budget: int,
          rng: np.random.Generator) -> np.ndarray:
    """``taken`` and more documents, as many words as the budget has room for."""
    left = budget - int(lengths @ taken)
    order = rng.permutation(len(lengths))
    for i in order:
        if left <= KNAPSACK:
            break
        more = min(int(counts[i] - taken[i]), (left - KNAPSACK) // int(lengths[i]))
        taken[i] += more
        left -= more * int(lengths[i])
    # made_by[w]: the item that first made the sum w; an item stands for 1, 2, 4, ... documents
    made_by = np.full(left + 1, -1, np.int32)
    reached = np.zeros(left + 1, bool)
    reached[0] = True
    items: list[tuple[int, int]] = []
    for i in order:
        free, times = int(counts[i] - taken[i]), 1
        while free > 0 and not reached[left]:
            times = min(times, free)
            words = times * int(lengths[i])
            if words > left:
                break
            new = np.zeros_like(reached)
            new[words:] = reached[:-words]
            new &= ~reached
            made_by[new] = len(items)
            reached |= new
            items.append((int(i), times))
            free, times = free - times, times * 2
    at = int(np.flatnonzero(reached)[-1])
    while at:
        i, times = items[made_by[at]]
        taken[i] += times
        at -= times * int(lengths[i])
    return taken


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), seed: int = 11,
                text_col: str = "text", source_col: str = "source",
                id_col: str = "doc_id") -> DataFrame:
    """How much of each document a mix takes: id, size, source_size, target and taken, in words.

    A document's words are its runs of other than ASCII white space. ``taken`` is the size times
    the copies taken, from 0 to MOST_COPIES. A null text has no words; a source without words has
    the target 0; null is a source like any other. Repeated rows are documents of their own.
    The table of sources must fit the driver; nothing else passes there. Numbers of rows, if ``docs``
    has them (see ``numbered``), are returned too.
    """
    spark = docs.sparkSession
    ship_package(spark)
    carried = [ROW] if ROW in docs.columns else []
    text = F.coalesce(F.col(text_col), F.lit(""))
    drawn = F.xxhash64(F.lit(seed), id_col, text)
    sizes = stored(docs.select(
        *carried, F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("size"),
        drawn.alias("drawn"), F.pmod(drawn, F.lit(BINS)).alias("bin")), "mix-sizes")
    whole = {r["source"]: r["words"] for r in
             sizes.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    targets = source_targets(whole, weights)

    def plan(lengths: pd.DataFrame) -> pd.DataFrame:
        source = lengths["source"].iloc[0]
        source = None if pd.isna(source) else source
        lengths = lengths[lengths["size"] > 0].sort_values("size")
        copies = min(MOST_COPIES, int(targets[source] // max(1, whole[source])))
        once_more = fit_budget(lengths["size"].to_numpy(), lengths["docs"].to_numpy(),
                               round(targets[source] - copies * whole[source]), seed)
        return lengths[["source", "size"]].assign(source_size=whole[source], target=targets[source],
                                                  copies=copies, once_more=once_more)

    bins = sizes.groupBy("source", "size", "bin").agg(F.count("*").alias("docs"))
    by_length = bins.groupBy("source", "size").agg(F.sum("docs").alias("docs"))
    planned = by_length.groupBy("source").applyInPandas(
        plan, "source string, size long, source_size long, target double, copies long, once_more long")
    earlier = Window.partitionBy("source", "size").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    before = bins.withColumn("before", F.coalesce(F.sum("docs").over(earlier), F.lit(0)))
    same = lambda a, b, *cols: [a[c].eqNullSafe(b[c]) for c in cols]
    places = stored(before.join(planned, same(before, planned, "source", "size")).select(
        before["source"], before["size"], "bin", "before", "copies", "once_more"), "mix-places")
    in_bin = Window.partitionBy("source", "size", "bin").orderBy("drawn", "id")
    ranked = sizes.withColumn("rank", F.row_number().over(in_bin))
    taken = F.col("copies") + (F.col("before") + F.col("rank") <= F.col("once_more")).cast("long")
    # a source's size and target are looked up in a table with a row a source
    per_source = spark.createDataFrame(pa.table({
        "of": pa.array(list(whole), pa.string()), "source_size": pa.array(list(whole.values()), pa.int64()),
        "target": pa.array([targets[s] for s in whole], pa.float64())}))
    joined = ranked.join(places, same(ranked, places, "source", "size", "bin"), "left").select(
        *carried, "id", ranked["source"].alias("source"), ranked["size"].alias("size"),
        F.coalesce(ranked["size"] * taken, F.lit(0)).alias("taken"))
    return joined.join(per_source, F.col("source").eqNullSafe(F.col("of")), "left").select(
        F.col("id").alias(id_col), "size", "source_size", "target", "taken", *carried)


def take_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), text_col: str = "text",
             **options) -> DataFrame:
    """The rows of ``docs``, each as often as ``mix_sources`` takes it."""
    docs = numbered(docs)
    taken = mix_sources(docs, weights, text_col=text_col, **options).where("taken > 0")
    copies = stored(taken.select(ROW, (F.col("taken") / F.col("size")).cast("int").alias("__copies")), "mix")
    columns = [F.col(f"`{c}`") for c in docs.columns if c != ROW]
    return (docs.join(copies, ROW).select(*columns, F.explode(F.sequence(F.lit(1), "__copies")).alias("__copy"))
            .drop("__copy"))
