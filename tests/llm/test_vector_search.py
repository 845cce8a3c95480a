import math
import random

from pyspark.sql import functions as F

from agrolake.llm.vector_search import top_k


def test_matches_brute_force(spark):
    rng = random.Random(2)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(6)], "x") for i in range(1500)]
    rows += [(2000 + i, [0.25] * 6, None) for i in range(40)]  # ties
    rows += [(3000, None, None), (3001, [0.1, None] * 3, None), (3002, [math.nan] * 6, None),
             (3003, [math.inf] * 6, None), (None, [0.1] * 6, None), (3050, [], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, id string")
    kept = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in table.collect()
            if r.vec_id is not None and r.vec_id < 3000}
    want = {}
    for q in (i for i in kept if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(kept[q], v)), i) for i, v in kept.items() if i != q)
        want |= {(q, rank + 1): (i, -s) for rank, (s, i) in enumerate(scores[:5])}
    got = top_k(table, F.col("id") % 50 == 0, shard_rows=300).collect()
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in got} == want
    assert top_k(table.limit(0), F.col("id") % 50 == 0).count() == 0
    assert top_k(table.filter("vec_id < 3"), F.col("id") % 50 == 0).count() == 2
