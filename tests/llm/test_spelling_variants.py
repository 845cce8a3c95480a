import random
import re
from collections import Counter

import pytest

from agrolake.llm.spelling_variants import group_variants
from tests.llm.rows import documents, lower


def near(a, b):
    """One inserted, deleted or replaced letter apart."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same:] == b[same + 1:] if len(a) < len(b) else a[same + 1:] == b[same + 1:])


def plain(texts, ratio=5):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = Counter()
    for word, count in counts.items():
        n[lower(word)] += count
    n = {w: c for w, c in n.items() if len(w) >= 6 and c >= 5}
    around = {w: [x for x in n if abs(len(x) - len(w)) < 2 and near(w, x)] for w in n}
    form = {}
    for w, others in around.items():
        best = min(others, key=lambda x: (-n[x], x), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None
    rows = []
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, n[w], len(around[w]), form[w], n.get(form[w]), root))
    return sorted(rows)


def variants(rng, letters):
    """Made-up words, some a few errors apart in a chain."""
    word = "".join(rng.choice(letters) for _ in range(rng.randint(5, 12)))
    for _ in range(rng.randint(1, 6)):
        yield word
        at, sort = rng.randrange(len(word)), rng.randrange(3)
        word = word[:at] + rng.choice(letters) * (sort > 0) + word[at + (sort < 2):]


@pytest.mark.parametrize("index_words", [6000, 40])
def test_matches_comparing_all_words(spark, index_words):
    rng, texts = random.Random(6), []
    for i in range(300):
        for word in variants(rng, "abcdé" if i % 2 else "abÀÿ"):
            texts.append(" ".join([word, word.upper() if word.isascii() else word][:2] * rng.choice([2, 3, 3, 9, 60])))
    texts += ["samepart" + "".join(rng.choice("xyz") for _ in range(4)) + ", " for _ in range(900)]
    texts += ["Sembrdio "] * 6 + ["sembradio "] * 40 + ["sembradios "] * 250
    rng.shuffle(texts)
    docs = documents(spark, [(1000 + i, "-".join(texts[i::50]), None, None, None, None) for i in range(50)])
    got = sorted(tuple(r[c] for c in ("word", "n", "n_near", "form", "form_n", "root"))
                 for r in group_variants(docs, index_words=index_words).collect())
    want = plain([r.text for r in docs.collect()])
    assert len(want) > 300 and any(r[3] and r[3] != r[5] for r in want)
    assert got == want


def test_no_words(spark):
    assert group_variants(documents(spark).limit(0)).count() == 0
