from __future__ import annotations

import numpy as np

from huddle.llm import queries
from huddle.llm.toxicity import Lexicon, clause_patterns, fit_toxicity, prior_weight, score_toxicity


def patterns(text, insults=frozenset({"idiot ", "stup"})):
    return dict(clause_patterns(Lexicon(set(insults))(text)))


def test_clauses_and_not_single_words_are_matched():
    # made-up sentences
    assert patterns("You are an idiot. The sky is blue.") == {"insult target": 1}
    assert patterns("you are not an idiot") == {"insult target denied": 1}
    assert patterns("She said he is an idiot!") == {"insult target reported": 1}
    assert patterns("I will kill you") == {"threat target": 1}
    assert patterns("They kill time? Stupidly so; an idiot, a stupid idiot") == {
        "threat target": 1, "insult": 1, "insults": 1}
    assert patterns("Not you.\nidiotic") == {}
    assert prior_weight("insult target") > prior_weight("insult target reported") > 0
    assert prior_weight("insult target") > prior_weight("insult target denied")


def test_held_out_documents(spark, mid_dir):
    scored = queries.document_toxicity(spark, mid_dir).where("held_out")
    rows = scored.join(spark.read.parquet(f"{mid_dir}/labels.parquet"), "doc_id").collect()
    bad, good = ([r["score"] for r in rows if r["toxic"] == t] for t in (1, 0))
    above = np.mean([(b > g) + 0.5 * (b == g) for b in bad for g in good])
    assert len(bad) > 5 and above > 0.8
    assert all(r["predicted"] == int(r["score"] >= 0.7) for r in rows)


def test_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 0), (1, 1), (7, 0), (None, 1), (9, None)], "doc_id long, toxic int")
    for model in (fit_toxicity(odd_docs, labels), fit_toxicity(no_docs, labels)):
        rows = score_toxicity(odd_docs, model).collect()
        assert len(rows) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in rows)
        assert score_toxicity(no_docs, model).count() == 0
