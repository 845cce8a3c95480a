import random

import pytest

from agrolake.llm.line_dedup import drop_repeated_lines
from tests.llm.rows import documents


def gone_lines(docs, length, over_words=-1):
    """Walk all windows of lines in order; lines of later copies go unless a first copy needs them."""
    seen, windows = {}, []
    for key, text in sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0)):
        lines = text.split("\n")
        for i in range(len(lines) - length + 1):
            run = tuple(lines[i:i + length])
            if sum(len(line.split()) for line in run) > over_words:
                windows.append((key, i, run, run in seen))
                seen[run] = seen.get(run, 0) + 1
    gone, stay = set(), set()
    for key, i, run, later in windows:
        if seen[run] > 1:
            (gone if later else stay).update((key, j) for j in range(i, i + length))
    return gone - stay


def plain(docs, length, long_words=None):
    gone = gone_lines(docs, length)
    for shorter in range(1, length if long_words is not None else 1):
        gone |= gone_lines(docs, shorter, long_words)
    return {key: "\n".join(x for j, x in enumerate(text.split("\n")) if (key, j) not in gone) for key, text in docs}


@pytest.mark.parametrize("min_lines", [1, 2, 3, 5, 8])
def test_matches_brute_force(spark, min_lines):
    rng = random.Random(min_lines)
    block = [f"line {i}" for i in range(12)]
    texts = []
    for _ in range(40):
        at = rng.randint(0, 8)
        texts.append("\n".join([rng.choice("abc") for _ in range(rng.randint(0, 5))] + block[at:at + rng.randint(1, 12)]
                               + [str(rng.random())] * rng.choice([1, 1, 9])))
    docs = documents(spark, [(1000 + i, t, None, None, None, None) for i, t in enumerate(texts)])
    docs = docs.filter("doc_id IS NOT NULL")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    want = plain(list({(k, t) for k, t in rows if t is not None}), min_lines)
    got = drop_repeated_lines(docs, min_lines=min_lines).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.kept_text == want.get(r.row.doc_id), r.row.doc_id
        assert r.n_lines == len((r.row.text or "").split("\n")) * (r.row.text is not None)
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_null_identifiers_take_part(spark):
    assert drop_repeated_lines(documents(spark)).count() == documents(spark).count()


def test_long_runs_of_few_lines_go(spark):
    long, half = " ".join(f"w{i}" for i in range(51)), [" ".join(f"{c}{i}" for i in range(30)) for c in "ab"]
    rows = [(1, f"start\n{long}\nend"), (2, long), (3, f"{long}\nown line"), (4, "\n".join(half)),
            (5, "\n".join(["before", *half, "after"])), (6, half[0]), (7, "short"), (8, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.row.doc_id: r.kept_text for r in drop_repeated_lines(docs, min_lines=3, long_words=50).collect()}
    assert got == dict(rows) | {2: "", 3: "own line", 5: "before\nafter"}


def test_runs_of_any_length_match_brute_force(spark):
    rng = random.Random(4)
    block = [" ".join(f"w{i}" for i in range(at, at + rng.randint(0, 9))) for at in range(0, 150, 10)]
    rows = []
    for i in range(60):
        at = rng.randint(0, 12)
        rows.append((i, "\n".join([rng.choice("ab"), *block[at:at + rng.randint(1, 4)], str(rng.random())][rng.randint(0, 1):])))
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_lines=3, long_words=6).collect()
    want = plain(rows, 3, 6)
    assert {r.row.doc_id: r.kept_text for r in got} == want != plain(rows, 3)
