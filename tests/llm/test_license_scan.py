from __future__ import annotations

import math
import re

import numpy as np

from huddle.llm.license_scan import NOTICES, PHRASES, Template, TemplateIndex, scan_licenses, summarise_licenses, words_of

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def all_blocks(text, templates):
    """Every matching block (template, start, containment), found by comparing all of them."""
    words, out = plain_words(text), set()
    for i, t in enumerate(templates):
        wanted = plain_words(t.text)
        length = min(len(wanted), len(words))
        for at in range(len(words) - length + 1 if words else 0):
            block = words[at:at + length]
            common = len(set(block) & set(wanted))
            if common >= math.ceil(t.containment * len(set(wanted)) - 1e-9) and (not t.in_order or block == wanted):
                out.add((i, at, common / len(set(wanted))))
    return out


def spread(hits):
    return {(t, at, c) for t, first, last, c in hits for at in range(first, last + 1)}


def test_finds_the_same_blocks_as_comparing_all():
    """Made-up texts over few words, so that templates often match in part."""
    rng = np.random.default_rng(5)
    templates = [Template("a", "a b c d e", 0.6), Template("b", "a b a c", 1.0), Template("c", "b c", in_order=True),
                 Template("d", "e d e d f", 0.5), Template("e", "a b c d e f g h", 0.75)]
    for held in ({}, {b"a": 9, b"b": 1, b"c": 5, b"d": 2}):
        index = TemplateIndex(templates, held)
        for _ in range(600):
            text = " ".join(rng.choice(list("abcdefghijkl"), rng.integers(0, 40)))
            assert spread(index.find(words_of(text))) == all_blocks(text, templates), text


def test_same_hits_in_documents(docs):
    templates = PHRASES + NOTICES
    told = scan_licenses(docs).collect()
    assert len(told) == docs.count() and any(r["hits"] for r in told)
    for r in told:
        assert r["n_words"] == len(plain_words(r["text"]))
        assert spread(r["hits"]) == all_blocks(r["text"], templates)


def test_summary_by_hand(spark):
    """Texts made up for the test."""
    rows = [(1, "Licensed under CC BY-NC 4.0. All rights reserved! ALL RIGHTS RESERVED"), (2, "Released under the MIT License."),
            (3, "gnu General\nPublic-License"), (4, "rights reserved, all"), (5, None), (6, "")]
    found = {r["doc_id"]: r[3:] for r in summarise_licenses(
        spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "text", "1 AS hits")).select(
        "doc_id", "text", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score").collect()}
    assert found[1] == (3, 2, 10, "cc-by,reserved", "cc-by,cc-by-nc,reserved", 1.0)
    assert found[2] == (0, None, None, "", "mit", 1.0)
    assert found[3] == (1, 1, 1, "gpl", "gpl", 1.0)
    assert found[4] == found[5] == found[6] == (0, None, None, "", "", 0.0)


def test_changed_notice_is_found(spark):
    notice = ("Permission is hereby granted, free of cost, to any person obtaining a copy of this program and its "
              "associated documentation files, to deal in the software without restriction")
    row = summarise_licenses(spark.createDataFrame([(notice,)], "text string")).first()
    assert row["labels"] == "mit" and 0.8 <= row["score"] < 1 and row["n_base"] == 0


def test_odd_rows(odd_docs, no_docs):
    assert summarise_licenses(odd_docs).count() == odd_docs.count()
    assert summarise_licenses(no_docs).count() == 0
