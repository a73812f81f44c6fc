from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from huddle.llm.common import tokenizer_text
from huddle.llm.token_counts import TokenCounter, count_tokens

DEFINITION = tokenizer_text("byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_str(DEFINITION)
COUNTER = TokenCounter(DEFINITION)


def expected(text):
    return len(TOKENIZER.encode(text or "", add_special_tokens=False).ids)


def test_whole_documents(docs):
    rows = count_tokens(docs, DEFINITION).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert (r["n_tokens"], r["n_bytes"]) == (expected(r["text"]), len(r["text"].encode()))
        assert r["over_limit"] == (r["n_tokens"] > 512)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.one_of(st.text(max_size=20), st.sampled_from(
    ["aaaaaaaa", "  ", "\n\n \t", "<|endoftext|>", "don't", "ththththe", " ", " 12 345", "\x1c", "ab" * 9]))))
def test_any_text(parts):
    text = "".join(parts)
    assert COUNTER([text, "", text]) == [expected(text), 0, expected(text)]


def test_odd_rows(odd_docs, no_docs):
    rows = count_tokens(odd_docs, DEFINITION).collect()
    assert all(r["n_tokens"] == expected(r["text"]) for r in rows if r["doc_id"] != 8)
    assert count_tokens(no_docs, DEFINITION).count() == 0
