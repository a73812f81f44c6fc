"""Short codes for vectors: product quantisation with codebooks learned in whole numbers.

A vector is cut into parts, and each part is replaced by the number of the nearest entry in the codebook
of its position. To find that entry quickly, the parts of many vectors are sorted along a Hilbert curve and
laid into flat blocks, so that a block holds parts that are close together. Each block keeps the smallest box
around its parts and their sum. In each round the distances from the box to the entries leave a short list that
holds the nearest entry of every part in the block. Only those distances are computed; a block with a single entry on
its list gives that entry its sum as a whole. All arithmetic is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.llm.common import stored
from huddle.session import ship_package

#: Parts in a block.
BLOCK = 64
#: Components of this size or more are no vectors' own: squared distances of larger ones wouldn't fit 64 bits.
LARGEST = float(1 << 15)


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """The order in which a Hilbert curve visits the rows of ``points``.

    Each axis is cut into as many steps as let a position on the curve fit 64 bits; with over 62 axes
    the first 62 count.
    """
    axes = points[:, :62].T.astype(np.float64)
    bits = max(1, 62 // len(axes))
    low = axes.min(axis=1, keepdims=True)
    span = np.maximum(axes.max(axis=1, keepdims=True) - low, 1)
    x = ((axes - low) / span * ((1 << bits) - 1)).astype(np.int64)
    # from the highest bit down, undo the turns and mirrorings of the cells around
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i in range(len(x)):
            set_ = (x[i] >> bit & 1).astype(bool)
            swapped = np.where(set_, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(set_, below, swapped)
            x[i] ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turned
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | axis >> bit & 1
    return np.argsort(place, kind="stable")


class FlatBlocks:
    """Parts of one position, sorted along a Hilbert curve, in blocks with their boxes and sums."""

    def __init__(self, order: np.ndarray, parts: np.ndarray, low: np.ndarray, high: np.ndarray, sums: np.ndarray):
        """order: the vectors that the sorted ``parts`` are of; the last block is filled up with its last part."""
        self.order, self.parts, self.low, self.high, self.sums = order, parts, low, high, sums

    @classmethod
    def build(cls, parts: np.ndarray) -> FlatBlocks:
        order = hilbert_order(parts)
        filled = np.concatenate([order, np.repeat(order[-1:], -len(order) % BLOCK)])
        blocks = parts[filled].reshape(-1, BLOCK, parts.shape[1])
        sums = blocks.sum(axis=1, dtype=np.int64)
        sums[-1] -= (len(filled) - len(order)) * parts[order[-1]].astype(np.int64)
        return cls(order, blocks, blocks.min(axis=1), blocks.max(axis=1), sums)

    def shortlists(self, entries: np.ndarray) -> np.ndarray:
        """Which entries can be the nearest of some part in each block."""
        under = self.low[:, None].astype(np.int64) - entries
        over = entries - self.high[:, None].astype(np.int64)
        least = (np.maximum(0, np.maximum(under, over)) ** 2).sum(axis=2)
        most = (np.maximum(np.abs(under), np.abs(over)) ** 2).sum(axis=2)
        return least <= most.min(axis=1, keepdims=True)

    def assign(self, entries: np.ndarray, listed: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part in ``blocks``, ties to the lower number, and its squared distance."""
        best = np.full((len(blocks), BLOCK), np.iinfo(np.int64).max)
        code = np.zeros((len(blocks), BLOCK), np.int64)
        for e, entry in enumerate(entries):
            at = np.flatnonzero(listed[blocks, e])
            apart = self.parts[blocks[at]] - entry
            far = np.einsum("bpi,bpi->bp", apart, apart)
            nearer = far < best[at]
            best[at] = np.where(nearer, far, best[at])
            code[at] = np.where(nearer, e, code[at])
        return code, best

    def totals(self, entries: np.ndarray) -> np.ndarray:
        """For each entry the number of parts nearest to it and their sum, in a row."""
        out = np.zeros((len(entries), 1 + entries.shape[1]), np.int64)
        listed = self.shortlists(entries)
        sizes = np.full(len(self.parts), BLOCK)
        sizes[-1] -= sizes.sum() - len(self.order)
        single = listed.sum(axis=1) == 1
        np.add.at(out, listed[single].argmax(axis=1), np.column_stack([sizes, self.sums])[single])
        mixed = np.flatnonzero(~single)
        code, _ = self.assign(entries, listed, mixed)
        real = np.arange(BLOCK) < sizes[mixed, None]
        for e in range(len(entries)):
            mine = self.parts[mixed][(code == e) & real]
            out[e] += np.concatenate([[len(mine)], mine.sum(axis=0, dtype=np.int64)])
        return out

    def encode(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry and its squared distance for each vector, in the order of the vectors."""
        found = self.assign(entries, self.shortlists(entries), np.arange(len(self.parts)))
        out = np.zeros((2, len(self.order)), np.int64)
        for row, values in zip(out, found):
            row[self.order] = values.reshape(-1)[:len(self.order)]
        return out[0], out[1]


_BLOCKS = "parts array<struct<order:binary,parts:binary,low:binary,high:binary,sums:binary>>"


def lay_blocks(vectors: DataFrame, width: int, parts: int, scale: int, chunk_rows: int) -> DataFrame:
    """The vectors (id, group, vector) in whole numbers: ``chunk_rows`` a row, with the blocks of each part."""
    ids, groups = (vectors.schema[c].dataType.simpleString() for c in ("id", "group"))

    def lay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), chunk_rows):
                chunk = batch[start:start + chunk_rows]
                whole = np.zeros((len(chunk), width), np.int32)
                for row, vector in zip(whole, chunk["vector"]):
                    row[:len(vector)] = np.floor(np.asarray(vector, np.float64) * scale)
                laid = [FlatBlocks.build(part) for part in np.split(whole, parts, axis=1)]
                yield pd.DataFrame({"ids": [chunk["id"].tolist()], "groups": [chunk["group"].tolist()], "parts": [[
                    {"order": b.order.astype(np.int32).tobytes(), "parts": b.parts.tobytes(), "low": b.low.tobytes(),
                     "high": b.high.tobytes(), "sums": b.sums.tobytes()} for b in laid]]})

    return vectors.mapInPandas(lay, f"ids array<{ids}>, groups array<{groups}>, {_BLOCKS}")


def _read_blocks(kept: dict, width: int) -> FlatBlocks:
    read = lambda name, kind, *shape: np.frombuffer(kept[name], kind).reshape(*shape)
    return FlatBlocks(read("order", np.int32, -1), read("parts", np.int32, -1, BLOCK, width),
                      read("low", np.int32, -1, width), read("high", np.int32, -1, width),
                      read("sums", np.int64, -1, width))


def learn_codebooks(blocks: DataFrame, codebooks: np.ndarray, rounds: int) -> np.ndarray:
    """``codebooks`` (part, entry, component) after so many rounds of moving each entry to the mean of its parts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, entries, width = codebooks.shape
        total = np.zeros((parts, entries, 1 + width), np.int64)
        for batch in batches:
            for chunk in batch["parts"]:
                for i, part in enumerate(chunk):
                    total[i] += _read_blocks(part, width).totals(codebooks[i])
        yield pd.DataFrame({"place": np.arange(total.size), "total": total.reshape(-1)})

    for _ in range(rounds):
        counted = blocks.select("parts").mapInPandas(count, "place long, total long")
        total = np.zeros(codebooks.shape[:2] + (1 + codebooks.shape[2],), np.int64)
        for r in counted.groupBy("place").agg(F.sum("total").alias("total")).collect():
            total.flat[r["place"]] = r["total"]
        used = total[..., 0] > 0
        codebooks = codebooks.copy()
        codebooks[used] = total[used][:, 1:] // total[used][:, :1]
    return codebooks


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
                     chunk_rows: int = 4096, id_col: str = "vec_id", vector_col: str = "embedding",
                     group_col: str = "label") -> DataFrame:
    """A code for each vector: id, code, error, <group>_error, codebooks_sha256.

    Components become whole numbers, ``scale`` times as large and rounded down. The codebook of each part starts with
    that part of the vectors with the smallest ids. ``code`` holds the entries of the parts in order, two hex digits
    each. ``error`` is the squared distance between the vector and its entries, and ``<group>_error`` its sum over
    rows with the same group, nulls together. The checksum is that of all entries' components, joined by commas.

    Null vectors, and those with components that are null, not finite or of LARGEST or more, are left out. Shorter
    vectors than the longest are filled up with zeros, as are all to a multiple of ``parts``. Repeated rows and ids
    get a code each; null ids are larger than others. Without vectors the result is empty. The driver gets the
    codebooks and their sums, which don't grow with the table.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    if not 0 < entries <= 256:
        raise ValueError("two hex digits name at most 256 entries")
    fits = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    usable = vectors.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{group_col}`").alias("group"),
                            F.col(f"`{vector_col}`").cast("array<double>").alias("vector")).where(fits)
    longest = usable.agg(F.max(F.size("vector")).alias("n")).first()["n"] or 0
    width = max(1, -(-longest // parts)) * parts
    first = np.zeros((entries, width), np.int64)
    chosen = usable.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    for row, r in zip(first, chosen):
        row[:len(r["vector"])] = np.floor(np.array(r["vector"]) * scale)
    codebooks = np.stack(np.split(first[:len(chosen)], parts, axis=1))

    blocks = stored(lay_blocks(usable, width, parts, scale, chunk_rows), "vector-blocks")
    codebooks = learn_codebooks(blocks, codebooks, rounds if chosen else 0)
    checksum = hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, groups, chunk in zip(batch["ids"], batch["groups"], batch["parts"]):
                found = [_read_blocks(part, width // parts).encode(codebooks[i]) for i, part in enumerate(chunk)]
                codes = np.column_stack([code for code, _ in found]).astype(np.uint8)
                yield pd.DataFrame({"id": pd.Series(ids, dtype=object), "group": pd.Series(groups, dtype=object),
                                    "code": [c.tobytes().hex() for c in codes], "error": sum(far for _, far in found)})

    kinds = ", ".join(f"`{c}` {usable.schema[c].dataType.simpleString()}" for c in ("id", "group"))
    coded = stored(blocks.mapInPandas(encode, f"{kinds}, code string, error long"), "vector-codes")
    errors = coded.groupBy(F.col("group").alias("of")).agg(F.sum("error").alias("group_error"))
    return coded.join(errors, F.col("group").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_col), "code", "error", F.col("group_error").alias(f"{group_col}_error"),
        F.lit(checksum).alias("codebooks_sha256"))
