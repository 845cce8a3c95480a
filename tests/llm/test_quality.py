import os

from agrolake.llm.quality import LABELLERS, drop_low_quality, label_model, score, train
from tests.llm.rows import documents


def test_held_out_labels_agree(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf01, "labels.parquet"))
    judged = docs.select("doc_id", (score(docs, train(docs)) < 0.5).alias("kept")).join(labels, "doc_id").collect()
    good = [r.kept for r in judged if r.quality == 1]
    low = [r.kept for r in judged if r.quality == 0]
    assert sum(good) / len(good) > 0.995
    assert sum(low) / len(low) < 0.05


def test_reliable_labellers_outweigh_a_noisy_one():
    n = len(LABELLERS)
    code = lambda low: sum((0 if j in low else 1) * 3 ** (n - 1 - j) for j in range(n))
    posterior, _ = label_model({code(()): 9000, code((0, 1)): 900, code((0, 1, 2)): 100, code((5,)): 1500,
                                code((0, 1, 5)): 100})
    assert posterior[code(())] == 0 and posterior[code((0, 1))] > 0.9 and posterior[code((5,))] < 0.5


def test_odd_rows(spark):
    docs = documents(spark)
    out = drop_low_quality(docs)
    assert out.columns == docs.columns
    assert {5, 6, 7, None} <= {r.doc_id for r in out.collect()}
    assert drop_low_quality(docs.limit(0)).count() == 0
