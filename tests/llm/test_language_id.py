from __future__ import annotations

from collections import Counter

import numpy as np

from huddle.llm import queries
from huddle.llm.language_id import LanguageModel, fit_language_model, identify_language


def test_held_out_documents_get_their_language(spark, mid_dir, docs):
    told = queries.document_languages(spark, mid_dir).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    rows = told.collect()
    assert len(rows) > 200
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.98


def test_unseen_words_fall_back_to_shorter_ngrams():
    model = LanguageModel({"aa": Counter({"schule": 9, "schnee": 9}), "bb": Counter({"rouge": 9, "route": 9})})
    for word, best in (("schulen", 0), ("rou", 1), ("schx", 0), ("zs", 0)):
        assert word not in model.words
        assert int(model.scores([word])[0, :-1].argmax()) == best
    assert not model.scores(["中"])[0, :-1].any()


def test_languages_with_few_distinct_texts_take_no_others(spark, docs):
    """Made-up labels: one language has a single short text, another only copies of one text."""
    few = [("ein kleiner satz in einer seltenen mundart", "tiny")] + [("salve munde bone", "copies")] * 5000
    known = docs.select("text", "lang")
    model = fit_language_model(known.union(spark.createDataFrame(few, known.schema)))
    assert {"tiny", "copies"} < set(model.languages)
    told = identify_language(known, model).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in told]) > 0.98
    told = identify_language(spark.createDataFrame(few[:2], known.schema), model).collect()
    assert all(r["lang"] == r["lang_pred"] for r in told)


def test_odd_rows(odd_docs, no_docs):
    model = fit_language_model(odd_docs)
    told = identify_language(odd_docs, model)
    assert told.columns == ["doc_id", "text", "lang", "source", "lang_pred", "score"]
    rows = {r["doc_id"]: r for r in told.collect()}
    assert told.count() == odd_docs.count()
    assert all(rows[i]["lang_pred"] == "und" and rows[i]["score"] == 0 for i in (2, 3, 4, 5))
    assert rows[7]["lang_pred"] == "de" and 0 < rows[7]["score"] <= 1
    assert identify_language(no_docs, model).count() == 0
    unlearned = identify_language(odd_docs, fit_language_model(no_docs))
    assert {r["lang_pred"] for r in unlearned.collect()} == {"und"}
