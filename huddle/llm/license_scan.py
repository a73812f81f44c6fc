"""License notices in texts: an exact join of text blocks with license templates by shared words.

A block is any run of as many consecutive words as a template has, and matches it if it holds a
wanted share of the template's distinct words (its containment). The words of all templates are ordered
by how often the whole corpus uses them. Three filters then leave few blocks to compare, and lose none:

* prefix: a matching block holds one of the template's rarest words, so only these are looked up;
* length: a text with fewer words than a match needs has none;
* position: words further from such a rare word than the template is long can't be in its block.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.llm.common import add_columns, prepare_python


class Template(NamedTuple):
    """Words that tell of a license.

    containment: the least share of the distinct words that a block must hold. in_order: the words
    must also stand there one after another, which takes a containment of 1.
    """

    label: str
    text: str
    containment: float = 1.0
    in_order: bool = False


#: Phrases that count only word for word.
PHRASES = (
    Template("cc-by", "cc by", in_order=True),
    Template("gpl", "general public license", in_order=True),
    Template("reserved", "all rights reserved", in_order=True),
)

#: Names and usual notices of public licenses. Short ones must be there whole.
NOTICES = (
    Template("mit", "mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
                    "and associated documentation files to deal in the software without restriction", 0.8),
    Template("apache", "apache license"),
    Template("apache", "you may not use this file except in compliance with the license you may obtain a copy of the "
                       "license at", 0.8),
    Template("bsd", "bsd license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                    "provided that the following conditions are met", 0.8),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                    "general public license as published by the free software foundation", 0.8),
    Template("cc-by-nc", "cc by nc"),
    Template("cc-by-sa", "cc by sa"),
    Template("cc-by", "this work is licensed under a creative commons attribution international license", 0.9),
    Template("mpl", "mozilla public license"),
    Template("public-domain", "dedicated to the public domain"),
)

HITS = "n_words long, hits array<struct<template:int,first:long,last:long,containment:double>>"

# letters in lower case, digits and all that is not ASCII make words; the rest stands between them
_WORD_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in bytes(range(256)).lower())


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8: runs of a-z, 0-9 and characters beyond ASCII, A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class TemplateIndex:
    """Templates by their rarest words, of which every matching block holds one."""

    def __init__(self, templates: Sequence[Template], held: dict[bytes, int]):
        """held: how often the corpus uses each word of a template; 0 if left out."""
        self.templates = [words_of(t.text) for t in templates]
        self.exact = [t.in_order for t in templates]
        self.distinct, self.need = [set(w) for w in self.templates], []
        self.rare: dict[bytes, list[int]] = {}
        for i, (template, words) in enumerate(zip(templates, self.distinct)):
            if not words or not 0 < template.containment <= 1 or (template.in_order and template.containment < 1):
                raise ValueError(f"not a usable template: {template}")
            self.need.append(math.ceil(template.containment * len(words) - 1e-9))
            rarest = sorted(words, key=lambda w: (held.get(w, 0), w))
            for word in rarest[:len(words) - self.need[i] + 1]:
                self.rare.setdefault(word, []).append(i)

    def find(self, words: list[bytes]) -> list[tuple[int, int, int, float]]:
        """(template, first, last, containment): all blocks that start at words first..last match alike."""
        if self.rare.keys().isdisjoint(words):
            return []
        spots: dict[int, list[int]] = {}
        for at, word in enumerate(words):
            if word in self.rare:
                for i in self.rare[word]:
                    spots.setdefault(i, []).append(at)
        hits = []
        for i, found in sorted(spots.items()):
            length = min(len(self.templates[i]), len(words))
            if length < self.need[i]:
                continue
            start = 0
            while start < len(found):  # blocks around spots that are close together are compared in one go
                end = start + 1
                while end < len(found) and found[end] - found[end - 1] < length:
                    end += 1
                first, last = max(0, found[start] - length + 1), min(found[end - 1], len(words) - length)
                hits += self._compare(i, words, first, last, length)
                start = end
        return hits

    def _compare(self, i: int, words: list[bytes], first: int, last: int, length: int) -> Iterator[tuple]:
        wanted, need = self.distinct[i], self.need[i]
        if len(wanted.intersection(words[first:last + length])) < need:
            return
        inside = Counter(w for w in words[first:first + length - 1] if w in wanted)
        run = None
        for at in range(first, last + 1):
            if (new := words[at + length - 1]) in wanted:
                inside[new] += 1
            common = len(inside)
            good = common >= need and (not self.exact[i] or words[at:at + length] == self.templates[i])
            if run and (not good or common != run[1]):
                yield i, run[0], at - 1, run[1] / len(wanted)
                run = None
            if good and not run:
                run = at, common
            if (old := words[at]) in wanted:
                inside[old] -= 1
                if not inside[old]:
                    del inside[old]
        if run:
            yield i, run[0], last, run[1] / len(wanted)


def count_template_words(docs: DataFrame, templates: Sequence[Template], text_col: str = "text") -> dict[bytes, int]:
    """How often all texts together use each word of the templates."""
    prepare_python(docs.sparkSession)
    wanted = sorted({w for t in templates for w in words_of(t.text)})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, known = Counter(), set(wanted)
        for batch in batches:
            for text in batch["text"]:
                found.update(filter(known.__contains__, words_of(text)))
        yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    counted = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "word binary, n long")
    return {bytes(r["word"]): r["n"] for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def scan_licenses(docs: DataFrame, templates: Sequence[Template] = PHRASES + NOTICES,
                  text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and ``hits`` added: all blocks that match a template.

    A hit has the template's place in ``templates``, the containment, and the words (from 0) at which the first
    and the last of a run of blocks with this containment start. A text shorter than the template is one
    block. Null and empty texts have no words and no hits. Every row is scanned on its own, so repeated
    rows and ids do no harm. The templates go to every task; they are the caller's list, which does not
    grow with the texts.
    """
    index = TemplateIndex(templates, count_template_words(docs, templates, text_col))

    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = []
            for text in texts:
                words = words_of(text)
                out.append((len(words), [dict(zip(("template", "first", "last", "containment"), hit))
                                         for hit in index.find(words)]))
            yield pd.DataFrame(out, columns=["n_words", "hits"])

    return add_columns(docs, scan, HITS, text_col)


def summarise_licenses(docs: DataFrame, phrases: Sequence[Template] = PHRASES, notices: Sequence[Template] = NOTICES,
                       text_col: str = "text") -> DataFrame:
    """``docs`` with the licenses of each text in place of its hits.

    Added are ``n_words``; ``n_base``, ``first_word`` and ``last_word``: the places of ``phrases``, and the smallest
    and largest word at which one starts (null without any); ``base_labels`` of the phrases and ``labels`` of phrases
    and notices, each once, sorted and joined by commas; ``score``, the largest containment found, else 0.
    """
    every = list(phrases) + list(notices)
    scanned = scan_licenses(docs, every, text_col)
    names = F.array(*[F.lit(t.label) for t in every])
    of = lambda hits: F.array_join(F.array_sort(F.array_distinct(
        F.transform(hits, lambda h: F.get(names, h["template"])))), ",")
    base = F.filter("hits", lambda h: h["template"] < len(phrases))
    places = F.aggregate(base, F.lit(0).cast("long"), lambda n, h: n + h["last"] - h["first"] + 1)
    new = {
        "n_base": places,
        "first_word": F.array_min(F.transform(base, lambda h: h["first"])),
        "last_word": F.array_max(F.transform(base, lambda h: h["last"])),
        "base_labels": of(base),
        "labels": of(F.col("hits")),
        "score": F.coalesce(F.array_max(F.transform("hits", lambda h: h["containment"])), F.lit(0.0)),
    }
    return scanned.withColumns(new).drop("hits")
