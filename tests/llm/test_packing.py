from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from huddle.llm import packing
from huddle.llm.common import stored, tokenizer_text
from huddle.llm.packing import Bm25Index, WordTokenizer, pack_documents, pack_shard

DEFINITION = tokenizer_text("word_bpe_49k.json")
TOKENIZER, WORDS = Tokenizer.from_str(DEFINITION), WordTokenizer(DEFINITION)


def check_ids(texts):
    for text, ids in zip(texts, WORDS(texts)):
        assert ids.tolist() == TOKENIZER.encode(text, add_special_tokens=False).ids, text


@settings(deadline=None, max_examples=400)
@given(st.lists(st.one_of(st.text(max_size=12), st.text("ÀÿßµªİĞıſK'’.,!s t", max_size=12), st.sampled_from(
    ["VERGİ.", "don't", "it's,", "a\tb", "x\u0301.", "123,45", "<|endoftext|>", "word***", "'ll", "½²", "\u2028"])), max_size=12))
def test_ids_of_any_text(parts):
    check_ids([" ".join(parts), "".join(parts), ""])


def test_ids_after_letters_of_all_scripts():
    letters = [c for c in map(chr, range(0x30000)) if c.isalpha()][::7]
    check_ids(["".join(f"{c}. x{c}, {c}!\n" for c in letters[at:at + 200]) for at in range(0, len(letters), 200)])


def check_round_trip(rows, texts):
    """Every id of every text lies in one piece, and sequences have no gaps and no padding."""
    tokenizer = Tokenizer.from_str(DEFINITION)
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert documents.keys() == texts.keys()
    for doc, pieces in documents.items():
        ids = np.array(tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids + [1], "<u4")
        at = 0
        for r in sorted(pieces, key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids)
            assert r["ids_crc32"] == zlib.crc32(ids[at:at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at and length > 0
            at += length
        assert at <= 2048 and at & (at - 1) == 0


def test_round_trip(docs):
    check_round_trip(pack_documents(docs, DEFINITION, shard_tokens=100_000).collect(),
                     {r["doc_id"]: r["text"] for r in docs.collect()})


def test_odd_rows(odd_docs, no_docs):
    rows = odd_docs.dropDuplicates(["doc_id"])
    check_round_trip(pack_documents(rows, DEFINITION).collect(), {r["doc_id"]: r["text"] for r in rows.collect()})
    packed = pack_documents(odd_docs, DEFINITION)
    assert packed.where("start = 0").count() == odd_docs.count()
    assert pack_documents(no_docs, DEFINITION).count() == 0


def test_tokens_are_stored_in_as_few_bytes_as_their_ids_need(odd_docs, monkeypatch):
    tables = []
    monkeypatch.setattr(packing, "stored", lambda df, label: tables.append(stored(df, label)) or tables[-1])
    for end_id, size in ((1, 2), (70_000, 4)):
        rows = pack_documents(odd_docs, DEFINITION, end_id=end_id).collect()
        assert tables.pop().selectExpr("sum(length(tokens))").first()[0] == size * sum(r["length"] for r in rows)
        empty = np.array([end_id], "<u4").tobytes()
        assert {r["ids_crc32"] for r in rows if r["doc_id"] in (2, 3)} == {zlib.crc32(empty)}


def test_window_is_filled_with_the_documents_most_alike():
    rng = np.random.default_rng(0)
    topics = [rng.integers(100 * t + 10, 100 * t + 100, (8, 64)).astype("<u4") for t in range(5)]
    docs = [topics[i % 5][i // 5] for i in range(40)]
    index = Bm25Index(docs)
    assert {i % 5 for i in index.neighbours(3, np.ones(40, bool), 7).tolist()} == {3}
    for sequence in pack_shard(docs, 512):
        assert len({i % 5 for i, *_ in sequence}) == 1


def test_search_goes_on_past_terms_that_find_nothing():
    own, shared = np.arange(100, 140), np.arange(200, 240)
    docs = [np.concatenate(x).astype("<u4") for x in ((own, shared, [5]), (shared, [7]), ([5, 8],), ([5, 9],), ([6],))]
    index, unused = Bm25Index(docs), np.ones(5, bool)
    assert index.neighbours(0, unused, 3).tolist() == [1]
    unused[1] = False
    assert index.neighbours(0, unused, 3).tolist() == [2, 3]


def test_documents_alike_meet_wherever_they_are_stored(spark):
    """Made-up texts of 8 topics; each partition has one text of each topic."""
    rng = np.random.default_rng(1)
    words = [f"{a}{b}" for a in ("river", "stone", "cloud", "green", "table", "horse", "glass", "paper")
             for b in ("man", "land", "way", "side", "work", "house", "light", "field")]
    texts = [(i, " ".join(rng.choice(words[i % 8 * 8:i % 8 * 8 + 8], 100))) for i in range(64)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(texts, 8), "doc_id long, text string")
    topics = defaultdict(set)
    for r in pack_documents(docs, DEFINITION, window=1024).collect():
        topics[r["sequence_id"]].add(r["doc_id"] % 8)
    assert sum(len(t) for t in topics.values()) < 2 * len(topics), topics
