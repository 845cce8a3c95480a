import random
from collections import Counter

import pytest

from agrolake.llm import repeats
from agrolake.llm.repeats import remove_repeats
from tests.llm.rows import documents


def plain(texts, length):
    """Count all strings of the length, and cut the bytes that any repeated one covers."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = sum(1 for i in range(len(d)) if gone[i] and not (i and gone[i - 1]))
        out.append((bytes(b for b, g in zip(d, gone) if not g), len(d), sum(gone), spans))
    return out


@pytest.mark.parametrize("large_group", [1 << 22, 4000])
def test_matches_brute_force(spark, monkeypatch, large_group):
    monkeypatch.setattr(repeats, "LARGE_GROUP", large_group)
    rng = random.Random(4)
    words = lambda n: " ".join(rng.choice("abcdefgh") * rng.randint(1, 3) + "é" * (rng.random() < .1) for _ in range(n))
    passage, texts = words(70), []
    for i in range(60):
        at = rng.randint(0, 60)
        texts.append(words(rng.randint(5, 90)) + passage[at:at + rng.randint(60, 140)] + words(rng.randint(5, 90)))
    texts += [texts[3], texts[3], texts[4] + "x", "a" * 500, "ab" * 200, "na " * 90 + texts[5], texts[6][10:]]
    docs = documents(spark, [(1000 + i, t, None, None, None, None) for i, t in enumerate(texts)])
    docs = docs.filter("doc_id <> 7 OR doc_id IS NULL")
    rows = docs.collect()
    want = sorted(zip([r.doc_id or -1 for r in rows], plain([r.text for r in rows], 100)))
    got = sorted((r.id or -1, (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans))
                 for r in remove_repeats(docs, length=100).collect())
    assert got == want
    assert remove_repeats(docs.limit(0), length=100).count() == 0


def test_text_of_several_segments_matches_brute_force(spark):
    rng = random.Random(9)
    long_text = "".join(rng.choices("abcdefgh ", k=(1 << repeats.SEGMENT_BITS) + 90_000))
    edge = 1 << repeats.SEGMENT_BITS
    # Repeats across the segments' border, from one segment in the other, and in another text.
    long_text += long_text[edge - 250:edge + 150] + "é" + long_text[1000:1130]
    texts = [long_text, "x" + long_text[edge - 60:edge + 80], long_text[5000:5099]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted((r.id, (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans)) for r in remove_repeats(docs, length=100).collect())
    want = list(enumerate(plain(texts, 100)))
    assert [w[1][2:] for w in want] != [(0, 0)] * 3 and got == want
