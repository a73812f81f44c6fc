"""Near duplicates: a join of texts whose word n-grams overlap by a wanted Jaccard similarity.

MinHash signatures are cut into bands, and texts that agree in a whole band share a bucket. Rows and
bands follow from the similarity and the wanted recall. Texts connected by buckets form a candidate
cluster; each cluster compares the full n-gram sets of its texts, and only that decides on a link.
Texts with one n-gram set count as one throughout. A large cluster is dealt over blocks, and only blocks
with texts in one bucket are compared, so no task has to hold a cluster and no list of pairs is ever made.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.llm.common import ROW, WordCache, add_columns, drop_rows, kept, numbered, pieces, prepare_python
from huddle.operators.graphs import connected
from huddle.session import stored

_MIX = np.uint64(0x9E3779B97F4A7C15)


def choose_bands(similarity: float, recall: float, most_hashes: int = 256) -> tuple[int, int]:
    """(bands, rows): the most rows a band for which bands enough for ``recall`` fit the signature."""
    for rows in range(16, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))
        if bands * rows <= most_hashes:
            return bands, rows
    raise ValueError("the signature is too short for this recall")


class Shingler:
    """The set of hashed word n-grams of a text, as a sorted array.

    Words are runs of characters between white space, in lower case and without signs. A text of
    fewer than ``n`` words has one n-gram of them all; one without words has none.
    """

    def __init__(self, n: int):
        self.n = n
        self.cache = WordCache(self._hash, 1 << 20)

    @staticmethod
    def _hash(chunk: str) -> int:
        word = "".join(filter(str.isalnum, chunk))
        if not word:
            return 0
        data = word.encode("utf-8", "surrogatepass")
        return (zlib.crc32(data) << 32 | zlib.adler32(data)) or 1

    def __call__(self, text: str | None) -> np.ndarray:
        words = []
        for piece in pieces(text or ""):
            words += map(self.cache.__getitem__, piece.lower().split())
            self.cache.trim()
        words = np.array(words, np.uint64)
        words = words[words != 0]
        n = min(self.n, len(words))
        if not n:
            return words
        out = np.zeros(len(words) - n + 1, np.uint64)
        for i in range(n):
            out = (out ^ words[i:len(out) + i]) * _MIX
            out ^= out >> np.uint64(29)
        return np.unique(out)


def sign(shingles: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set of n-grams."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for part in np.array_split(low, len(low) // 4096 + 1):
        hashed = (part ^ offsets[:, None]) * factors[:, None]
        hashed ^= hashed >> np.uint32(15)
        hashed *= np.uint32(0x2C1B3C6D)
        np.minimum(out, hashed.min(axis=1), out=out)
    return out


def deal_blocks(clusters: DataFrame, members: DataFrame, steps: int = 2) -> DataFrame:
    """``clusters`` with ``others``: the blocks whose texts each text has to be compared with.

    clusters: node, block and blocks, the number of blocks in the node's cluster. members: the buckets of
    each node. These are the blocks that ``steps`` steps from text to text through common buckets lead to, the
    node's own among them. So in a long chain of buckets a text meets only those around it, and similar texts
    without a common bucket still meet if they have a neighbour in common.
    """
    split = members.join(clusters.where("blocks > 1").select("node", F.array("block").alias("others")), "node")
    places = split.select("node", "bucket")
    for _ in range(steps):
        met = split.select("bucket", F.explode("others").alias("other")).groupBy("bucket").agg(
            F.collect_set("other").alias("met"))
        others = places.join(met, "bucket").groupBy("node").agg(
            F.array_distinct(F.flatten(F.collect_list("met"))).alias("others"))
        split = places.join(others, "node")
    return clusters.join(others, "node", "left").withColumn("others", F.coalesce("others", F.array("block")))


def links_between(left: list[np.ndarray], right: list[np.ndarray] | None,
                  similarity: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each set of ``left`` the sets of ``right`` that are similar; without ``right``, later ones of ``left``."""
    others = left if right is None else right
    known, at = np.unique(np.concatenate(others), return_inverse=True)
    sizes = np.array([len(s) for s in others])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    for i, mine in enumerate(left):
        first = i + 1 if right is None else 0
        if first == len(others):
            return
        place = np.minimum(np.searchsorted(known, mine), len(known) - 1)
        has = np.zeros(len(known), np.int32)
        has[place[known[place] == mine]] = 1
        common = np.add.reduceat(has[at[starts[first]:]], starts[first:-1] - starts[first])
        alike = common >= similarity * (len(mine) + sizes[first:] - common) - 1e-9
        yield i, np.flatnonzero(alike) + first


def near_duplicates(docs: DataFrame, similarity: float = 0.8, n: int = 5, recall: float = 0.995,
                    block_shingles: int = 1 << 19, text_col: str = "text", id_col: str = "doc_id",
                    seed: int = 17) -> DataFrame:
    """A row for each document: id, class_id, class_size, links, kept and the row's number.

    Texts are linked when their sets of word n-grams (see Shingler) have at least this Jaccard
    similarity; texts with the same set always are. A class holds what links connect, ``links`` is the
    number of other documents a document is linked with, and ``class_id`` the smallest id in the class,
    whose first row is the one kept. Null ids are larger than others. A text without words has no
    links and is a class of its own. ``recall`` is the least probability to compare a pair that is
    just similar enough.
    """
    spark = docs.sparkSession
    prepare_python(spark)
    docs = numbered(docs)
    bands, rows = choose_bands(similarity, recall)
    rng = np.random.default_rng(seed)
    factors = rng.integers(0, 1 << 31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    offsets = rng.integers(0, 1 << 32, bands * rows, dtype=np.uint32)

    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        shingler = kept(Shingler, n)
        order = np.arange(1, rows + 1, dtype=np.uint64) * _MIX | np.uint64(1)
        for texts in batches:
            out = []
            for text in texts:
                shingles = shingler(text)
                if not len(shingles):
                    out.append((None, 0, []))
                    continue
                signature = sign(shingles, factors, offsets).reshape(bands, rows).astype(np.uint64)
                buckets = ((signature + np.uint64(1)) * order).sum(axis=1) * _MIX + np.arange(bands, dtype=np.uint64)
                out.append((hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(), len(shingles),
                            buckets.view(np.int64)))
            yield pd.DataFrame(out, columns=["content", "shingles", "buckets"])

    described = stored(add_columns(docs.select(ROW, F.col(id_col).alias("id"), F.col(text_col).alias("text")),
                                   describe, "content binary, shingles long, buckets array<long>", "text")
                       .drop("text"), "signatures")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", ROW))
    nodes = stored(described.where("content is not null").groupBy("content").agg(
        first.alias("first"), F.count("*").alias("copies"), F.first("shingles").alias("shingles"),
        F.first("buckets").alias("buckets")).withColumn("node", F.monotonically_increasing_id()), "nodes")

    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    leaders = members.groupBy("bucket").agg(F.min("node").alias("leader"), F.count("*").alias("n")).where("n > 1")
    near = members.join(leaders, "bucket").select(F.col("node").alias("a"), F.col("leader").alias("b"))
    clusters = connected(near.where("a != b"))
    size = clusters.join(nodes, "node").groupBy("root").agg(F.sum("shingles").alias("all"))
    blocks = F.ceil(F.col("all") / block_shingles).cast("int")
    placed = clusters.join(size.select("root", blocks.alias("blocks")), "root").join(
        nodes.select("node", "copies", F.col(f"first.{ROW}").alias(ROW)), "node")
    placed = placed.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    placed = stored(deal_blocks(placed, members), "placed")

    def shingle(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        shingler = kept(Shingler, n)
        for texts in batches:
            yield pd.DataFrame({"set": [shingler(t).tobytes() for t in texts]})

    # this list alone is often small enough for Spark to filter the texts where they are read
    texts = docs.select(ROW, F.col(text_col).alias("text")).join(
        stored(placed.select(ROW), "wanted"), ROW, "left_semi")
    sets = add_columns(texts.join(placed, ROW), shingle, "set binary", "text")
    dealt = sets.select("root", "node", "copies", "block", "set", F.explode("others").alias("other")).select(
        "root", "node", "copies", "block", "set", F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["block", "node"], ignore_index=True)
        sets = [np.frombuffer(s, np.uint64) for s in group["set"]]
        copies = group["copies"].to_numpy()
        links, head = np.zeros(len(sets), np.int64), np.arange(len(sets))
        split = 0
        if group["low"][0] == group["high"][0]:
            found = links_between(sets, None, similarity)
        else:
            split = int((group["block"] == group["low"]).sum())
            found = links_between(sets[:split], sets[split:], similarity) if 0 < split < len(sets) else []
        for i, near in found:
            near = near + split
            links[i] += copies[near].sum()
            links[near] += copies[i]
            heads = np.unique(np.append(head[near], head[i]))
            if len(heads) > 1:
                head[np.isin(head, heads)] = heads[0]
        return pd.DataFrame({"node": group["node"], "links": links, "head": group["node"].to_numpy()[head]})

    compared = stored(dealt.groupBy("root", "low", "high").applyInPandas(
        compare, "node long, links long, head long"), "links")
    linked = compared.groupBy("node").agg(F.sum("links").alias("links")).where("links > 0")
    classes = connected(compared.select(F.col("node").alias("a"), F.col("head").alias("b")).where("a != b"))
    told = (nodes.select("node", "content", "first", "copies").join(linked, "node", "left").join(classes, "node", "left")
            .withColumn("root", F.coalesce("root", "node")))
    whole = told.groupBy("root").agg(F.min("first").alias("head"), F.sum("copies").alias("class_size"))
    told = told.join(whole, "root").select(
        "content", "head", "class_size", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return described.select(ROW, "id", "content").join(told, "content", "left").select(
        F.col("id").alias(id_col), F.when(F.col("head").isNull(), F.col("id")).otherwise(F.col("head.id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"), F.coalesce("links", F.lit(0)).alias("links"),
        F.coalesce(F.col(f"head.{ROW}") == F.col(ROW), F.lit(True)).alias("kept"), ROW)


def drop_near_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                         **options) -> DataFrame:
    """One row of each class of ``near_duplicates``, whose ``options`` may follow."""
    docs = numbered(docs)
    return drop_rows(docs, near_duplicates(docs, text_col=text_col, id_col=id_col, **options).where("not kept"))
