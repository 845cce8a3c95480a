from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from agrolake.llm import attention_scoring as scoring
from tests.llm.rows import documents


def made_up_counts():
    """Counts of made-up pairs, with every fourth subword closing its word."""
    rng = np.random.default_rng(1)
    state = np.arange(scoring.VOCABULARY)
    state[:-3:4] = scoring.AFTER_LETTERS
    before = rng.choice([0, 41, 42, scoring.AFTER_SIGNS, scoring.AFTER_LETTERS, scoring.END], 4000)
    after = rng.integers(0, scoring.VOCABULARY, 4000)
    after[:40] = scoring.END
    after[before < 43] -= after[before < 43] == scoring.END
    pairs = np.unique(before * scoring.VOCABULARY + after)
    return scoring.Counts(pairs, rng.integers(0, 90, (len(pairs), scoring.KINDS)).astype(float), state)


def test_gradient_matches_differences():
    rng = np.random.default_rng(0)
    table = rng.standard_normal((50, scoring.KINDS)).astype(np.float32) * 0.3
    model = scoring.Attention(scoring.Attention.fresh(), table)
    model.flat += rng.standard_normal(model.flat.size).astype(np.float32) * 0.1
    inputs = rng.integers(0, 50, (8, scoring.WINDOW))
    chances = rng.random((*inputs.shape, scoring.KINDS)).astype(np.float32)
    once = np.ones(inputs.shape, np.float32)
    loss = lambda: -float(model.log_chance(inputs, chances).astype(float).mean())
    slope = model.gradient(inputs, chances, once)
    for i in np.argsort(-np.abs(slope))[[0, 5, 20, 60, 100]]:
        before, step = model.flat[i], 0.004
        model.flat[i] = before + step
        up = loss()
        model.flat[i] = before - step
        down = loss()
        model.flat[i] = before
        assert (up - down) / (2 * step) == pytest.approx(slope[i], rel=0.05, abs=2e-4)


def test_chances_of_the_next_subword_sum_to_one():
    counts = made_up_counts()
    ids = np.arange(scoring.VOCABULARY)
    for state in (0, 7, 41, scoring.AFTER_SIGNS, scoring.AFTER_LETTERS, scoring.END):
        total = counts.chances(np.full(len(ids), state), ids).sum(axis=0, dtype=float)
        assert total == pytest.approx(np.ones(scoring.KINDS), abs=1e-3)


def test_every_subword_is_scored_once():
    sizes = (1, 2, 63, 64, 65, 103, 104, 105, 500)
    texts = [np.r_[np.arange(n - 1), scoring.END] for n in sizes]
    scored = np.zeros(len(sizes))
    for text, _, _, once in made_up_counts().windows(texts, 5):
        scored += np.bincount(text, once.sum(axis=1), len(sizes))
    assert scored.tolist() == list(sizes)


def test_model_beats_word_counts_on_unseen_texts(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    rows = scoring.score_texts(docs, F.col("doc_id") % 7 != 2).filter("id % 7 = 2").toPandas()
    assert rows["score"].sum() > rows["base_score"].sum()


def test_word_scores_match_brute_force(spark, sf0001):
    docs = documents(spark).select("doc_id", "text")
    train = F.coalesce(F.col("doc_id") % 3 != 0, F.lit(True))
    rows = docs.collect()
    seen, end = Counter(), 0
    for r in rows:
        if r.doc_id is None or r.doc_id % 3:
            seen.update((r.text or "").encode().lower().split())
            end += 1
    total, kinds = seen.total() + end, len(seen) + 1
    want = {}
    for r in rows:
        words = (r.text or "").encode().lower().split()
        base = sum(log10((seen[w] + 1) / (total + kinds + 1)) for w in words) + log10((end + 1) / (total + kinds + 1))
        want[r.doc_id] = (len(words) + 1, sum(seen[w] > 0 for w in words) + 1, total, pytest.approx(base))
    got = scoring.score_texts(docs, train).collect()
    assert len(got) == len(rows)
    for r in got:
        assert np.isfinite(r.score) and r.score < 0
        if r.id is not None:
            assert (r.n_tokens, r.n_known, r.train_tokens, r.base_score) == want[r.id]
    assert scoring.score_texts(docs.limit(0), train).count() == 0


def test_rare_pairs_count_like_frequent_ones(spark, sf0001, monkeypatch):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(60)
    monkeypatch.setattr(scoring, "train", lambda *_: scoring.Attention.fresh())
    scores = []
    for most in (1_000_000, 50):
        monkeypatch.setattr(scoring, "FREQUENT_PAIRS", most)
        scores.append({r.id: r.score for r in scoring.score_texts(docs, F.col("doc_id") % 7 != 2).collect()})
    assert scores[1] == pytest.approx(scores[0], rel=1e-5)


def test_pairs_are_rare_only_beyond_the_limit(spark):
    counts = ", ".join(f"{n} long" for n in scoring.KIND_COUNTS)
    often, once = [50_000_000] * scoring.KINDS, [1] + [0] * (scoring.KINDS - 1)
    words = spark.createDataFrame([(b"harvesting", *often), (b"zyxwvutsrq", *once)], f"word binary, {counts}")
    _, rare = scoring.subword_counts(words, scoring.tokenizer_json())
    assert rare.count() == 0


def test_training_reads_texts_from_start_to_end(spark):
    counts = made_up_counts()
    usual = np.random.default_rng(2).choice(counts.pairs % scoring.VOCABULARY, 1000)
    other_start, other_end = usual.copy(), usual.copy()
    other_start[:50], other_end[-50:] = usual[500:550], usual[500:550]
    counted = spark.sparkContext.broadcast(counts)
    fields = "id long, ids binary, known array<struct<pair: long, " + ", ".join(
        f"{n}: long" for n in scoring.KIND_COUNTS) + ">>"
    weights = [scoring.train(spark.createDataFrame([(1, ids.astype("<u2").tobytes(), None)], fields), counted)
               for ids in (usual, other_start, other_end)]
    assert not np.allclose(weights[0], weights[1], atol=1e-6)
    assert not np.allclose(weights[0], weights[2], atol=1e-6)


def test_gaps_and_case_have_chances_of_their_own(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").limit(60)
    texts = ["hello!", "hello !", "a1b", "a 1 b", "a 1b", "12", "1 2", "É", "é", "a b", "a\xa0b", "Hello!", "hello!\n"]
    more = spark.createDataFrame([(-i - 1, t) for i, t in enumerate(texts)], "doc_id long, text string")
    scored = scoring.score_texts(docs.unionByName(more), F.col("doc_id") >= 0).filter("id < 0").collect()
    score = {texts[-r.id - 1]: r.score for r in scored}
    assert score["Hello!"] == score["hello!\n"] == score["hello!"]
    assert len({round(s, 6) for s in score.values()}) == len(texts) - 2
    assert score["hello!"] > score["hello !"]


def test_answers_to_each_question_share_one_chance():
    from agrolake.llm import layout
    seen = layout.answers("One, two ,3 4 56 É é\xa0e (x)")
    # letter-sign: "One," "two ,", "(x)"; sign-letter: ", two", "(x"; sign-number ",3"; numbers "3 4", "4 5", "56".
    pairs = {(a, b): tuple(seen[(3 * a + b) * 2:][:2]) for a in range(3) for b in range(3)}
    assert pairs == {(0, 0): (0, 0), (0, 1): (0, 0), (0, 2): (2, 2), (1, 0): (0, 1), (1, 1): (1, 2), (1, 2): (0, 0),
                     (2, 0): (1, 1), (2, 1): (1, 0), (2, 2): (0, 0)}
    assert tuple(seen[18:]) == (1, 1, 8 - 1, 1)
    chances = 10 ** layout.log10_chances(seen).reshape(-1, 2)
    assert np.allclose(chances.sum(axis=1), 1)
