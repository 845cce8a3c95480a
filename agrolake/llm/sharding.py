"""Place rows in shards by a consistent-hash ring with virtual nodes and bounded loads.

The ring is cut into a fixed number of cells. Every shard owns the cells after its
virtual nodes. A shard that is full passes the rest of its keys on clockwise, so the
load is bounded while most keys stay at their first shard when shards are added.

Only the row count of each cell reaches the driver, which plans the ring once. Rows
find their place by joining that plan.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agrolake.llm.common import whole_row

CELL_BITS = 16


def _ring(shards: int, virtual_nodes: int) -> list[int]:
    """Return the owners of the virtual nodes in clockwise order, as (cell, shard) pairs."""
    nodes = {}
    for shard in range(shards):
        for replica in range(virtual_nodes):
            digest = hashlib.blake2b(f"{shard}/{replica}".encode(), digest_size=8).digest()
            nodes.setdefault(int.from_bytes(digest, "big") >> (64 - CELL_BITS), shard)
    return sorted(nodes.items())


def plan_ring(cell_rows: dict[int, int], shards: int, virtual_nodes: int = 64,
              slack: float = 0.0) -> list[tuple[int, int, int, int, int]]:
    """Return (cell, first, end, shard, slot): rows first..end-1 of a cell go to ``shard`` from ``slot``.

    A shard holds at most (1 + slack) times its even share of the rows. With no slack
    the shards' row counts differ by one at most.
    """
    total = sum(cell_rows.values())
    share = [total // shards + (s < total % shards) for s in range(shards)]
    room = [int(n * (1 + slack)) for n in share]
    filled = [0] * shards
    nodes = _ring(shards, virtual_nodes)
    at, pending = 0, []
    for cell in sorted(cell_rows):
        while at < len(nodes) and nodes[at][0] <= cell:
            at += 1
        pending.append((cell, 0, cell_rows[cell], at - 1))
    plan = []
    while pending:
        overflow = []
        for cell, first, end, node in pending:
            shard = nodes[node % len(nodes)][1]
            taken = min(end - first, room[shard] - filled[shard])
            if taken:
                plan.append((cell, first, first + taken, shard, filled[shard]))
                filled[shard] += taken
            if first + taken < end:
                overflow.append((cell, first + taken, end, node + 1))
        pending = overflow
    return plan


def assign_shards(docs: DataFrame, shards: int, key_col: str = "doc_id", virtual_nodes: int = 64,
                  slack: float = 0.0) -> DataFrame:
    """Return ``row`` (all columns of ``docs``), ``shard`` (from 0) and ``slot`` (gapless from 0).

    The key is hashed as text. NULL keys and repeated rows get places like any others;
    rows with equal keys stay in one cell. An empty table gives no rows.
    """
    spark = docs.sparkSession
    key = F.xxhash64(F.coalesce(F.col(f"`{key_col}`").cast("string"), F.lit("")))
    cell = F.shiftrightunsigned(key, 64 - CELL_BITS)
    counts = {r["cell"]: r["count"] for r in docs.groupBy(cell.alias("cell")).count().collect()}
    plan = spark.createDataFrame(plan_ring(counts, shards, virtual_nodes, slack),
                                 "cell long, first long, end long, shard int, start long")
    within = Window.partitionBy("cell").orderBy("key", F.xxhash64("row"))
    placed = (docs.select(whole_row(docs).alias("row"), key.alias("key"), cell.alias("cell"))
              .withColumn("nth", F.row_number().over(within) - 1))
    # The plan has about one row per cell, 65,536 of them at any input size.
    return (placed.join(F.broadcast(plan), "cell")
            .filter((F.col("nth") >= F.col("first")) & (F.col("nth") < F.col("end")))
            .select("row", "shard", (F.col("start") + F.col("nth") - F.col("first")).alias("slot")))
