from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from agrolake.llm import merkle
from tests.llm.rows import documents

FIELDS = ["doc_id", "source", "text", "h"]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves, arity):
    """The root of the leaves, and each leaf's siblings as (left, right) texts by level."""
    proofs, owners, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], list(leaves)
    while len(nodes) > 1:
        runs = [range(i, min(i + arity, len(nodes))) for i in range(0, len(nodes), arity)]
        for run in runs:
            for n in run:
                step = "".join(nodes[run[0]:n]), "".join(nodes[n + 1:run[-1] + 1])
                for leaf in owners[n]:
                    proofs[leaf].append(step)
        owners = [[leaf for n in run for leaf in owners[n]] for run in runs]
        nodes = [digest(*[nodes[n] for n in run]) for run in runs]
    return nodes[0], proofs


def expected(rows, arity):
    groups = {}
    for r in rows:
        values = [None if r[f] is None else str(r[f]) for f in FIELDS]
        leaf = digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])
        groups.setdefault(r.source, []).append((r.doc_id is not None, r.doc_id or 0, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subs = [tree([leaf for *_, leaf in sorted(groups[g])], arity) for g in names]
    root, tops = tree([s for s, _ in subs], arity)
    return sorted((doc if known else -1, leaf, sub, root, str(proof + top))
                  for g, (sub, proofs), top in zip(names, subs, tops)
                  for (known, doc, leaf), proof in zip(sorted(groups[g]), proofs))


@pytest.mark.parametrize("arity", [2, 8])
def test_matches_a_tree_built_node_by_node(spark, arity):
    more = [(i, f"text {i}", "hot" if i % 3 else f"s{i % 40}", i % 5, None, None) for i in range(500, 1200)]
    docs = documents(spark, more)
    manifest = merkle.build_manifest(docs, FIELDS, group_col="source", arity=arity)
    got = sorted((-1 if r.id is None else r.id, r.leaf, r.subroot, r.root,
                  str([(bytes(s.left).hex(), bytes(s.right).hex()) for s in r.proof])) for r in manifest.collect())
    assert got == expected(docs.collect(), arity)


def test_only_changed_rows_fail(spark):
    docs = documents(spark).withColumn("copy", F.when(F.col("doc_id") % 4 == 0, F.upper("text")).otherwise(F.col("text")))
    other = merkle.leaf_hash(*[F.col("copy" if f == "text" else f) for f in FIELDS])
    checked = (merkle.build_manifest(docs.withColumn("other", other), FIELDS, group_col="source",
                                     keep=["other", "text", "copy"])
               .select((merkle.fold(F.col("kept.other"), F.col("proof")) == F.col("root")).alias("same"), "kept.*"))
    rows = checked.collect()
    assert len(rows) == docs.count()
    assert all(r.same == (r.text == r.copy) for r in rows) and not all(r.same for r in rows)


def test_one_row_and_no_rows(spark):
    one = merkle.build_manifest(documents(spark).filter("doc_id = 1"), FIELDS, group_col="source").first()
    assert one.leaf == one.subroot == one.root and one.proof == []
    assert merkle.build_manifest(documents(spark).limit(0), FIELDS, group_col="source").count() == 0
