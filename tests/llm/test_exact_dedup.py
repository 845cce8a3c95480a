from collections import defaultdict
from hashlib import sha256

import pytest

from agrolake.llm import exact_dedup
from agrolake.llm.exact_dedup import drop_duplicates, mark_duplicates
from tests.llm.rows import documents, lower


@pytest.mark.parametrize("keep,slice_rows,small", [("largest", 1000, True), ("largest", 7, True), ("smallest", 7, False)])
def test_groups_match_brute_force(spark, monkeypatch, keep, slice_rows, small):
    if not small:  # as if there were too many large groups to broadcast
        monkeypatch.setattr(exact_dedup, "broadcast_if_small", lambda df: df)
    docs = documents(spark)
    groups = defaultdict(list)
    for r in docs.collect():
        groups[sha256(lower(r.text).encode()).hexdigest()].append(r.doc_id)
    kept = defaultdict(int)
    got = mark_duplicates(docs, keep=keep, slice_rows=slice_rows).collect()
    assert len(got) == docs.count()
    for r in got:
        ids = groups[r.text_sha256]
        known = [i for i in ids if i is not None]
        assert r.group_size == len(ids)
        assert r.keep_id == ((max if keep == "largest" else min)(known) if known else None)
        kept[r.text_sha256] += r.kept
        assert not r.kept or r.row.doc_id == r.keep_id
    assert set(kept) == set(groups) and set(kept.values()) == {1}


def test_kept_rows_have_the_input_columns(spark):
    docs = documents(spark)
    out = drop_duplicates(docs)
    assert out.columns == docs.columns
    assert out.count() == len({lower(r.text) for r in docs.collect()})
    assert drop_duplicates(docs.limit(0)).count() == 0
