from __future__ import annotations

import numpy as np

from huddle.llm import lm_scoring as lm


def test_gradient_steps_learn_from_both_sides():
    """Made-up text where each word follows from the ones on its left and right together."""
    rng = np.random.default_rng(0)
    left, right = rng.integers(0, 5, (2, 20_000))
    symbols = np.stack([left, 10 + (left + right) % 5, 20 + right], axis=1).ravel()
    around = lm.windows(symbols)
    weights = lm.first_weights()
    before = lm.log_probabilities(weights, around, symbols)[1::3].mean()
    for _ in range(4):
        weights = lm.train(weights, around[:45_000], symbols[:45_000])
    after = lm.log_probabilities(weights, around[45_000:], symbols[45_000:])[1::3].mean()
    assert before < -3 and after > -0.4  # one side alone leaves log(1/5) = -1.6


def test_corpus_text_beats_shuffled_text(spark, docs):
    counts = lm.count_words(docs)
    words = [w for r in docs.collect() for w in r["text"].lower().split()]
    assert counts.count() == len(set(words))
    assert counts.agg({"times": "sum"}).first()[0] == len(words)
    vocabulary = lm.build_vocabulary(counts, known_words=2000)
    weights = lm.fit_network(docs, vocabulary, part=3)
    untrained = lm.score_fluency(docs, vocabulary, lm.first_weights()).agg({"log_likelihood": "sum"}).first()[0]
    assert lm.score_fluency(docs, vocabulary, weights).agg({"log_likelihood": "sum"}).first()[0] > untrained
    # probabilities of all words that share a symbol add up to at most one
    share = np.zeros(lm.SHARED)
    for word, log in vocabulary.within.items():
        share[lm.shared_symbol(word) - lm.FREQUENT] += np.exp(log)
    assert (share <= 1).all()


def test_every_text_is_learned_from(spark):
    """Made-up texts, each with a word of its own that only its training can move."""
    texts = spark.createDataFrame([(f"w{i} w{i}",) for i in range(40)], "text string").coalesce(1)
    vocabulary = lm.Vocabulary({f"w{i}": i for i in range(40)}, {}, [0.0] * lm.SHARED)
    moved = lm._split(lm.fit_network(texts, vocabulary))[0] != lm._split(lm.first_weights())[0]
    assert moved[:40].any(axis=1).all()


def test_rare_words_are_told_apart_by_their_context(spark):
    """Made-up texts of 150 pairs of words alike in ending and length, none more frequent than others."""
    rng = np.random.default_rng(3)
    pairs = [(f"{i}xaa", f"{i}yaa") for i in range(100, 250)]
    texts = [(" ".join(w for i in rng.integers(0, 150, 30) for w in pairs[i]),) for _ in range(3000)]
    docs = spark.createDataFrame(texts, "text string").coalesce(2)
    vocabulary = lm.build_vocabulary(lm.count_words(docs))
    weights = lm.fit_network(docs, vocabulary)
    tried = [(" ".join(pairs[i]), " ".join((pairs[i][0], pairs[i - 1][1]))) for i in range(150)]
    rows = [(i, k, t[k]) for i, t in enumerate(tried) for k in (0, 1)]
    scored = lm.score_fluency(spark.createDataFrame(rows, "pair int, wrong int, text string"), vocabulary, weights)
    scores = {(r["pair"], r["wrong"]): r["log_likelihood"] for r in scored.collect()}
    better = np.mean([scores[i, 0] > scores[i, 1] for i in range(150)])
    assert better > 0.95


def test_odd_rows(odd_docs, no_docs):
    for source in (odd_docs, no_docs):
        vocabulary = lm.build_vocabulary(lm.count_words(source))
        weights = lm.fit_network(source, vocabulary, rounds=1, part=1)
        assert np.isfinite(weights).all()
        rows = lm.score_fluency(odd_docs, vocabulary, weights).collect()
        assert len(rows) == odd_docs.count()
        for r in rows:
            n = len((r["text"] or "").split())
            assert r["n_words"] == n and (r["mean_log_probability"] is None) == (n == 0)
            assert (r["log_likelihood"] < 0) == (n > 0)
        assert lm.score_fluency(no_docs, vocabulary, weights).count() == 0
