import random
import re

from agrolake.llm import personal_data as P
from tests.llm.rows import documents

# All values below are made up for the tests.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m.group() if c in "0123456789"]
            if kind == "ip" and any(int(p) > 255 for p in m.group().split(".")):
                continue
            if kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            if kind == "card":
                checked = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(digits[::-1]))
                if not 13 <= len(digits) <= 19 or checked % 10:
                    continue
            out.append((kind, *m.span()))
    return out


def ruled(text):
    return [(k, *s) for k, spans in zip(P.KINDS, P.rule_spans(text)) for s in spans]


def test_rules_match_the_plain_patterns():
    rng = random.Random(3)
    parts = ["a@b.c", "@d.e", ".x", "x@y", "+1 (857) 555-3818", "1.2.3.4", ".5", "300.1.1.1", "4111 1111 1111 1111",
             "4111111111111112", "-", " ", "+", "0", "é", "@", "++54 11", "001.2.3.4", "\n"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 12)))
        assert ruled(text) == plain_spans(text), text


def test_long_runs_take_linear_time():
    for text in ("1" * 400_000, "a." * 200_000, "1 " * 200_000, "+1" * 200_000, "@a" * 200_000, "1." * 200_000):
        assert [s[:3] for s in P.find(text, P.prior()) if s[3]] == ruled(text)


def test_loose_values_follow_full_forms_elsewhere():
    rng = random.Random(8)
    number = lambda: f"+{rng.randint(1, 99)} ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    weights = P.train([f"call {number()} or write to u{i}@mail{i}.example.com" for i in range(100)])
    filler = " and so on" * 20
    text = f"call +1 (857) 555-3818{filler} 18575553818{filler} order 18575559999{filler} 857 555 3818"
    assert [text[s:e] for _, s, e, full in P.find(text, weights) if not full] == ["18575553818", "857 555 3818"]
    assert P.find(text[25:], weights) == []
    assert len(P.find(f"+1 (857) 555-3818{filler} 123456789", weights)) == 1
    text = f"ana.diaz@farm.example{filler} ana.diaz (at) farm.example{filler} meet at farm.example"
    assert [text[s:e] for _, s, e, full in P.find(text, weights) if not full] == ["ana.diaz (at) farm.example"]


def test_messages_give_exact_chances_on_a_tree():
    import itertools
    import numpy as np
    rng = np.random.default_rng(1)
    own, links, pair = rng.normal(size=(4, 3)), np.array([[0, 1, 0], [1, 2, 0], [1, 3, 0]]), rng.normal(size=(3, 3, 3))
    exact = np.zeros((4, 3))
    for labels in itertools.product(range(3), repeat=4):
        weight = np.exp(sum(own[i, k] for i, k in enumerate(labels))
                        + sum(pair[n, labels[a], labels[b]] for n, (a, b, _) in enumerate(links)))
        exact[range(4), labels] += weight
    assert np.allclose(P.beliefs(own, links, pair)[0], exact / exact.sum(1, keepdims=True), atol=1e-2)


def test_odd_rows(spark):
    docs = documents(spark, [(70, "x a@b.example y", "a", 1, None, None)])
    rows = docs.select("doc_id", "text", P.spans(docs.text, P.fit(docs)).alias("spans")).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert [(s.kind, s.start, s.end) for s in r.spans] == plain_spans(r.text or "")
    assert docs.limit(0).select(P.spans(docs.text, P.fit(docs.limit(0)))).count() == 0
