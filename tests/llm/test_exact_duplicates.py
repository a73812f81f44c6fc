from __future__ import annotations

import hashlib
from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st

from huddle.llm.exact_duplicates import RadixTrie, drop_exact_duplicates, exact_duplicates


@given(st.lists(st.tuples(st.text("ab", max_size=6), st.integers(0, 9))), st.integers(0, 500))
def test_trie_owns_each_text_once(rows, leave):
    trie, owners, copies = RadixTrie(), {}, defaultdict(int)
    for text, owner in rows:
        trie.add(text.encode(), (owner,))
        owners[text] = max(owners.get(text, (owner,)), (owner,))
        copies[text] += 1
    found = list(trie.drain(leave)) + list(trie.drain())
    assert sorted(found) == sorted((t.encode(), owners[t], copies[t]) for t in owners)
    assert trie.bytes == 0 and not trie.root.below


def normal(text):
    return (text or "").encode().lower()  # lowers A-Z only


def check(docs, **options):
    rows = docs.collect()
    groups = defaultdict(list)
    for r in rows:
        groups[hashlib.sha256(normal(r["text"])).hexdigest()].append(r["doc_id"])
    found = exact_duplicates(docs, **options).collect()
    assert len(found) == len(rows)
    kept = defaultdict(int)
    for r in found:
        ids = groups[r["text_sha256"]]
        assert r["doc_id"] in ids and r["group_size"] == len(ids)
        assert r["keep_id"] == max((i for i in ids if i is not None), default=None)
        assert not r["kept"] or r["doc_id"] == r["keep_id"]
        kept[r["text_sha256"]] += r["kept"]
    assert kept == dict.fromkeys(groups, 1)
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(groups)


def test_documents(docs):
    check(docs)
    check(docs, trie_bytes=20_000)


def test_odd_rows(odd_docs, no_docs):
    check(odd_docs)
    assert exact_duplicates(no_docs).count() == 0
