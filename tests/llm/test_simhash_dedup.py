import random

import pytest
from xxhash import xxh64_intdigest

from agrolake.llm import simhash_dedup
from agrolake.llm.simhash_dedup import drop_near_duplicates, mark_near_duplicates, near_groups
from tests.llm.rows import documents


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(prints, max_bits=3):
    """The smallest id reachable over links, found by comparing all pairs."""
    label = dict(prints)
    low = {f: min(i for i, g in prints if g == f) for f in set(label.values())}
    changed = True
    while changed:
        changed = False
        for f in low:
            best = min(low[g] for g in low if (f ^ g).bit_count() <= max_bits)
            changed |= best < low[f]
            low[f] = best
    return {i: low[f] for i, f in prints}


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def test_documents_match_brute_force(spark):
    docs = documents(spark).filter("doc_id IS NOT NULL")
    prints = [(r.doc_id, plain_fingerprint(r.text)) for r in docs.collect()]
    want = plain_groups(prints)
    got = mark_near_duplicates(docs).collect()
    assert sorted((r.id, r.fingerprint) for r in got) == sorted((i, signed(f)) for i, f in prints)
    assert all(r.component_id == want[r.id] for r in got)
    assert drop_near_duplicates(documents(spark)).columns == docs.columns
    kept = [r.doc_id for r in drop_near_duplicates(docs).collect()]
    assert set(kept) == set(want.values())
    assert mark_near_duplicates(docs.limit(0)).count() == 0


def test_very_long_texts_count_all_shingles(spark):
    rng = random.Random(8)
    start = " ".join(str(rng.randrange(50)) for _ in range(70_000))
    texts = [f"{start} {' '.join(rng.choice('xyz') for _ in range(90_000))}" for _ in range(2)] + [start]
    got = mark_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.id: r.fingerprint for r in got} == {i: signed(plain_fingerprint(t)) for i, t in enumerate(texts)}


@pytest.mark.parametrize("large_group", [4096, 8])
def test_chains_and_dense_groups_lose_no_link(spark, monkeypatch, large_group):
    monkeypatch.setattr(simhash_dedup, "LARGE_GROUP", large_group)
    rng, prints = random.Random(5), []
    for _ in range(40):
        f = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 5, 40])):
            prints.append((len(prints), f))
            for bit in rng.sample(range(64), rng.choice([0, 1, 2, 3, 4])):
                f ^= 1 << bit
    centre = rng.getrandbits(64)
    prints += [(len(prints) + i, centre ^ (1 << i) ^ (1 << (i * 7 % 64))) for i in range(60)]
    rows = spark.createDataFrame([(i, signed(f)) for i, f in prints], "id long, fingerprint long")
    want = plain_groups(prints)
    assert {r.id: r.component_id for r in near_groups(rows).collect()} == want


def test_one_row_of_each_group_stays_whatever_the_identifiers(spark):
    near, clean = "the same few words in every copy", "nothing like the others at all here"
    rows = [(1, near), (None, near), (None, clean), (2, near), (2, "an unrelated text under a repeated number"),
            (None, "only rows without a number say this"), (None, "only rows without a number say this")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted((r.text, r.doc_id) for r in drop_near_duplicates(docs).collect())
    assert kept == sorted([(near, 1), (clean, None), rows[4][::-1], rows[5][::-1]])
