from collections import defaultdict

from agrolake.llm.sharding import assign_shards, plan_ring
from tests.llm.rows import documents


def test_shards_are_even_and_slots_gapless(spark):
    docs = documents(spark, [(1000 + i, "t", "s", None, None, None) for i in range(500)])
    slots = defaultdict(list)
    for r in assign_shards(docs, 7).collect():
        slots[r.shard].append(r.slot)
    assert sum(map(len, slots.values())) == docs.count()
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert assign_shards(docs.limit(0), 7).count() == 0


def test_few_keys_move_when_a_shard_is_added(spark):
    docs = spark.range(20_000).withColumnRenamed("id", "doc_id")
    before = {r.row.doc_id: r.shard for r in assign_shards(docs, 10, slack=0.2).collect()}
    after = {r.row.doc_id: r.shard for r in assign_shards(docs, 11, slack=0.2).collect()}
    assert sum(before[k] != after[k] for k in before) < 0.25 * len(before)


def test_a_full_shard_passes_keys_on_clockwise():
    plan = plan_ring({0: 5000}, shards=4, virtual_nodes=2)
    assert sorted((end - first) for _, first, end, _, _ in plan) == [1250] * 4
