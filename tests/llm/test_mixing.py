from collections import defaultdict

import pytest

from agrolake.llm.mixing import mix, mixed_documents
from tests.llm.rows import documents


def targets(sizes, weights=(5, 2, 1), ratio=1.5, cap=2.0):
    """Share by weight, stop at the caps and share the excess again until none is over."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, out, free = ratio * sum(sizes.values()), {}, set(names)
    while free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > cap * sizes[s]}
        if not over:
            return out | share
        for s in over:
            out[s] = cap * sizes[s]
            left -= out[s]
        free -= over
    return out


def test_sources_reach_their_targets(spark):
    extra = [(1000 + i, " ".join(["w"] * (1 + i * 7 % 90)), f"s{i % 5}", None, None, None) for i in range(600)]
    docs = documents(spark, extra)
    got = mix(docs).collect()
    size, taken = defaultdict(int), defaultdict(int)
    for r in docs.collect():
        size[r.source] += len((r.text or "").encode().split())
    want = targets(size)
    for r in got:
        assert r.size == len((r.row.text or "").encode().split())
        assert r.source_size == size[r.row.source]
        assert r.target == pytest.approx(want[r.row.source])
        assert 0 <= r.copies <= 2
        taken[r.row.source] += r.copies * r.size
    for s in ("s0", "s1", "s2", "s3", "s4", "hot"):
        assert abs(taken[s] - want[s]) <= 3, s
    again = {(r.row.doc_id, r.row.text, r.copies) for r in mix(docs.repartition(7)).collect()}
    assert again == {(r.row.doc_id, r.row.text, r.copies) for r in got}


def test_mixed_documents_repeat_rows(spark):
    docs = documents(spark)
    copies = sum(r.copies for r in mix(docs).collect())
    out = mixed_documents(docs)
    assert out.columns == docs.columns and out.count() == copies
    assert mix(docs.limit(0)).count() == 0


def test_small_sources_miss_by_less_than_the_smallest_document_left(spark):
    rows = [(i, " ".join(["w"] * (20 + i * i * 37 % 900)), f"s{i % 30}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken, want, left = defaultdict(int), {}, defaultdict(list)
    for r in mix(docs, total_ratio=0.5, max_ratio=1.0).collect():
        taken[r.row.source] += r.copies * r.size
        want[r.row.source] = r.target
        if not r.copies:
            left[r.row.source].append(r.size)
    for source, sizes in left.items():
        assert want[source] - taken[source] < min(sizes), source


def test_longer_documents_are_likelier_and_words_stay_on_target(spark):
    rows = [(i, " ".join(["w"] * (10 if i % 2 else 400)), "s") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken, words = defaultdict(int), 0
    for r in mix(docs, total_ratio=0.5, max_ratio=1.0).collect():
        taken[r.size] += r.copies
        words += r.size * r.copies
    length = {n: n * 1000 // (n + 256) / 1000 for n in (10, 400)}
    mean = (10 * length[10] + 400 * length[400]) / 410
    for n in (10, 400):
        assert taken[n] / 3000 == pytest.approx(0.5 * (1 + 0.5 * (length[n] - mean)), abs=0.03)
    assert abs(words - 3000 * 410 / 2) < 10
