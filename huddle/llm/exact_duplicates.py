"""Exact duplicates, by radix tries that own each distinct text.

Every task first inserts its texts into a compressed trie, so that of many copies only one goes on.
Those are dealt by length and content hash, and tries over whole texts merge them: a text's last node
holds its owner and the number of copies. A trie that grows too large gives up subtrees.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.llm.common import ROW, drop_rows, free_kept, numbered, prepare_python

_PART = "length long, hash long, text binary, owner string, owner_row long, copies long"
_OWNED = "text_sha256 string, owner string, owner_row long, group_size long"


def _shared(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (mid, high) if a[low:mid] == b[low:mid] else (low, mid - 1)
    return low


class Node:
    """An edge's bytes, the nodes below by their first byte, and what is known of the text ending here."""

    __slots__ = ("label", "below", "owner", "copies")

    def __init__(self, label: bytes):
        self.label, self.below, self.owner, self.copies = label, {}, None, 0


class RadixTrie:
    """Distinct byte strings, each with its greatest owner and its number of copies."""

    def __init__(self):
        self.root, self.bytes = Node(b""), 0

    def add(self, text: bytes, owner: tuple, copies: int = 1) -> None:
        node, at = self.root, 0
        while at < len(text):
            below = node.below.get(text[at])
            if below is None:
                below = node.below[text[at]] = Node(text[at:])
                self.bytes += len(below.label) + 200
                node = below
                break
            if not text.startswith(below.label, at):
                same = _shared(below.label, text[at:at + len(below.label)])
                upper = node.below[text[at]] = Node(below.label[:same])
                below.label = below.label[same:]
                upper.below[below.label[0]] = below
                self.bytes += 200
                below = upper
            node, at = below, at + len(below.label)
        node.copies += copies
        node.owner = owner if node.owner is None else max(node.owner, owner)

    def drain(self, leave: int = 0) -> Iterator[tuple[bytes, tuple, int]]:
        """Remove subtrees and give their texts, until at most ``leave`` bytes are held."""
        if not leave and self.root.copies:
            yield b"", self.root.owner, self.root.copies
            self.root.copies, self.root.owner = 0, None
        while self.root.below and (self.bytes > leave or not leave):
            open_ = [(b"", self.root.below.popitem()[1])]
            while open_:
                before, node = open_.pop()
                text = before + node.label
                self.bytes -= len(node.label) + 200
                if node.copies:
                    yield text, node.owner, node.copies
                open_ += [(text, n) for n in node.below.values()]


def _order(owner: str | None, row: int) -> tuple:
    """Greatest for the largest id; a null id comes last, and of equal ids the first row wins."""
    return (owner is not None, int(owner) if owner is not None else 0, -row)


def exact_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                     trie_bytes: int = 1 << 25) -> DataFrame:
    """A row for each document: id, keep_id, group_size, kept, text_sha256 and the row's number.

    Texts are equal when they are the same bytes after A-Z are put in lower case; null counts as
    empty. Of equal texts the row with the largest id is kept, of rows with that id the first one, so
    that exactly one stays; a null id is smaller than any other. Ids must be whole numbers.
    """
    prepare_python(docs.sparkSession)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    rows = numbered(docs).select(ROW, F.col(id_col).alias("id"), F.encode(F.translate(F.coalesce(
        F.col(text_col), F.lit("")), upper, lower), "UTF-8").alias("text"))

    def parts(found) -> pd.DataFrame:
        return pd.DataFrame([(len(t), int.from_bytes(hashlib.blake2b(t, digest_size=8).digest(), "little",
                                                     signed=True), t, str(o[1]) if o[0] else None, -o[2], n)
                             for t, o, n in found], columns=[c.split()[0] for c in _PART.split(", ")])

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free_kept()
        trie = RadixTrie()
        for batch in batches:
            for row, owner, text in zip(batch[ROW], batch["id"], batch["text"]):
                trie.add(text, _order(owner, row))
            if trie.bytes > trie_bytes:
                yield parts(trie.drain(trie_bytes // 2))
        yield parts(trie.drain())

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def owned(found) -> pd.DataFrame:
            return pd.DataFrame([(hashlib.sha256(t).hexdigest(), str(o[1]) if o[0] else None, -o[2], n)
                                 for t, o, n in found], columns=[c.split()[0] for c in _OWNED.split(", ")])

        trie, last = RadixTrie(), None
        for batch in batches:
            for length, hash_, text, owner, row, copies in batch.itertuples(index=False):
                # rows come in the order of their key, so what is held can't occur again
                if trie.bytes > trie_bytes and (length, hash_) != last:
                    yield owned(trie.drain())
                trie.add(text, _order(owner, row), copies)
                last = length, hash_
        yield owned(trie.drain())

    named = rows.withColumn("id", F.col("id").cast("string"))
    owners = (named.mapInPandas(collect, _PART).repartition("length", "hash")
              .sortWithinPartitions("length", "hash").mapInPandas(merge, _OWNED))
    hashed = rows.select(ROW, "id", F.sha2("text", 256).alias("text_sha256"))
    return hashed.join(owners, "text_sha256").select(
        F.col("id").alias(id_col), F.col("owner").cast(docs.schema[id_col].dataType).alias("keep_id"),
        "group_size", (F.col(ROW) == F.col("owner_row")).alias("kept"), "text_sha256", ROW)


def drop_exact_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row of each distinct text, as ``exact_duplicates`` picks it."""
    docs = numbered(docs)
    return drop_rows(docs, exact_duplicates(docs, text_col, id_col).where("not kept"))
