from __future__ import annotations

import numpy as np
import pytest

from huddle.llm import queries
from huddle.llm.quality import fit_grades, fit_quality_model, grade_texts


def planted(rng, grade):
    """Made-up text whose share of good words rises with its grade."""
    good = rng.random(rng.integers(30, 80)) < 0.2 + 0.2 * grade
    return " ".join(f"{'clear' if g else 'vague'}{rng.integers(20)}" for g in good)


def test_expected_grade_follows_the_ratings():
    rng = np.random.default_rng(4)
    grades = rng.choice(4, 1500, p=[0.4, 0.3, 0.25, 0.05]).tolist()
    model = fit_grades([planted(rng, g) for g in grades[:1000]], grades[:1000])
    assert (np.diff(model.thresholds) > 0).all()
    from huddle.llm.quality import _variety_slot, word_slots
    worth = []
    for g in grades[1000:]:
        words = planted(rng, g).split()
        worth.append(np.mean([model.weights[s] for w in words for s in word_slots(w)]) * 2
                     + model.weights[_variety_slot(len(set(words)), len(words))])
    reach = model.reach(np.array(worth))
    assert (np.diff(reach, axis=1) <= 0).all()
    assert np.corrcoef(reach.sum(axis=1), grades[1000:])[0, 1] > 0.75
    for k in range(3):  # probabilities mean what they say
        assert abs(reach[:, k].mean() - np.mean(np.array(grades[1000:]) > k)) < 0.06


def test_documents_are_graded_as_labelled(spark, mid_dir):
    graded = queries.document_quality(spark, mid_dir)
    rows = graded.join(spark.read.parquet(f"{mid_dir}/labels.parquet"), "doc_id").collect()
    assert np.mean([r["kept"] == (r["quality"] == 1) for r in rows]) > 0.95
    assert graded.count() == spark.read.parquet(f"{mid_dir}/documents.parquet").count()


def test_odd_rows(spark, odd_docs, no_docs):
    ratings = spark.createDataFrame([(1, 2), (1, 1), (6, 0), (7, 0), (None, 1), (9, None)], "doc_id long, grade int")
    model = fit_quality_model(odd_docs, ratings, "grade")
    rows = {r["doc_id"]: r for r in grade_texts(odd_docs, model, 1).collect()}
    assert all(rows[i]["expected_grade"] == 0 and not rows[i]["kept"] for i in (2, 3, 4))
    assert rows[1]["expected_grade"] > rows[6]["expected_grade"]
    assert grade_texts(no_docs, model, 1).count() == 0
    none = grade_texts(odd_docs, fit_quality_model(no_docs, ratings, "grade"), 1).collect()
    assert len(none) == odd_docs.count() and {(r["expected_grade"], r["kept"]) for r in none} == {(None, False)}
    alike = grade_texts(odd_docs, fit_quality_model(odd_docs, ratings.where("grade = 0"), "grade"), 0).collect()
    assert {(r["expected_grade"], r["kept"]) for r in alike} == {(0, True), (0, False)}
    with pytest.raises(ValueError):
        grade_texts(odd_docs, model, 0)
