"""Exact search for the largest inner products, with a KD-tree in every shard.

Each shard's vectors are split at medians of their widest dimension down to small leaves
with tight bounding boxes. A query visits leaves from the highest bound on its score
downwards and stops when no bound reaches its k-th best score.

Every query first searches one shard. Its k-th score there goes along to all others, so
most of their boxes are ruled out at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agrolake.llm.common import settled

LEAF = 128


class KdTree:
    """Leaves of a median-split tree over integer-valued vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.leaves, todo = [], [np.argsort(ids, kind="stable")]
        while todo:
            rows = todo.pop()
            if len(rows) > LEAF:
                axis = np.argmax(np.ptp(vectors[rows], axis=0))
                order = rows[np.argsort(vectors[rows, axis], kind="stable")]
                todo += [order[:len(order) // 2], order[len(order) // 2:]]
            elif len(rows):
                self.leaves.append((ids[rows], vectors[rows]))
        self.low = np.array([v.min(axis=0) for _, v in self.leaves])
        self.high = np.array([v.max(axis=0) for _, v in self.leaves])

    def search(self, ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int):
        """Return (scores, ids) of the k best per query that are not under its ``floor``."""
        best = np.full((len(ids), k), -np.inf)
        found = np.full((len(ids), k), np.iinfo(np.int64).max)
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        order = np.argsort(-bounds, axis=1)
        for turn in range(len(self.leaves)):
            leaf = order[:, turn]
            reach = bounds[np.arange(len(ids)), leaf] >= np.maximum(best[:, -1], floor)
            if not reach.any():
                break
            for at in np.unique(leaf[reach]):
                who = np.flatnonzero(reach & (leaf == at))
                near, vectors = self.leaves[at]
                scores = queries[who] @ vectors.T
                scores[near == ids[who, None]] = -np.inf
                better = (scores >= np.maximum(best[who, -1], floor[who])[:, None]).any(axis=1)
                who, scores = who[better], scores[better]
                all_scores = np.hstack([best[who], scores])
                all_ids = np.hstack([found[who], np.broadcast_to(near, scores.shape)])
                top = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
                best[who] = np.take_along_axis(all_scores, top, axis=1)
                found[who] = np.take_along_axis(all_ids, top, axis=1)
        return best, found


def _search_shards(k: int):
    """Rows come sorted by shard, its vectors before its queries, which pass through in blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, tree = None, [], None
        for batch in batches:
            shards, is_query, ids, floor = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            cuts = np.flatnonzero(np.r_[True, (shards[1:] != shards[:-1]) | (is_query[1:] != is_query[:-1])])
            for begin, end in zip(cuts, np.r_[cuts[1:], len(shards)]):
                if shards[begin] != shard:
                    shard, parts, tree = shards[begin], [], None
                part = batch.column(4).slice(begin, end - begin)
                rows = np.asarray(part.flatten(), float).reshape(end - begin, -1)
                if not is_query[begin]:
                    parts.append((ids[begin:end], rows))
                    continue
                if tree is None and parts:
                    tree, parts = KdTree(*map(np.concatenate, zip(*parts))), []
                if tree is None:
                    continue
                scores, found = tree.search(ids[begin:end], rows, floor[begin:end], k)
                query, place = np.nonzero(scores >= np.maximum(floor[begin:end, None], -1e300))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[begin:end][query]), pa.array(found[query, place]),
                     pa.array(scores[query, place].astype(np.int64))], ["query_id", "vec_id", "score"])
    return run


def quantised(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id`` and ``v`` with components floor(scale * x); unusable vectors are left out."""
    x = F.col(f"`{vector_col}`")
    fine = F.forall(x, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    return (vectors.filter(F.col(f"`{id_col}`").isNotNull() & x.isNotNull() & (F.size(x) > 0) & fine)
            .select(F.col(f"`{id_col}`").cast("long").alias("id"),
                    F.transform(x, lambda c: F.floor(c.cast("double") * scale).cast("double")).alias("v")))


def top_k(vectors: DataFrame, is_query, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
          scale: int = 256, shard_rows: int = 8_000) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id``, ``score`` of each query's k best inner products.

    ``is_query`` is a condition on ``id``. A query never finds its own identifier. Ties go
    to the smaller one. Vectors that are NULL, empty, or hold NULL or non-finite components
    take no part, nor do NULL identifiers; vectors of other lengths do not meet. Repeated
    query rows count once. An empty table gives no rows.
    """
    rows = settled(quantised(vectors, id_col, vector_col, scale))
    shards = max(1, math.ceil(rows.count() / shard_rows))
    place = F.size("v") * F.lit(1 << 32)
    home = F.pmod(F.xxhash64("id"), F.lit(shards))
    stored = rows.select((place + home).alias("shard"), F.lit(False).alias("query"), "id",
                         F.lit(0.0).alias("floor"), "v")
    queries = rows.filter(is_query).distinct().withColumn("home", home)

    def search(asked: DataFrame) -> DataFrame:
        return (stored.unionByName(asked.select((place + F.col("at")).alias("shard"), F.lit(True).alias("query"),
                                                "id", "floor", "v"))
                .repartition("shard").sortWithinPartitions("shard", "query")
                .mapInArrow(_search_shards(k), "query_id long, vec_id long, score long"))

    first = settled(search(queries.withColumns({"at": F.col("home"), "floor": F.lit(float("-inf"))})))
    kth = (first.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("kth"))
           .filter(F.col("n") == k).select(F.col("query_id").alias("id"), F.col("kth").cast("double")))
    others = (queries.join(kth, "id", "left")
              .withColumn("floor", F.coalesce("kth", F.lit(float("-inf"))))
              .withColumn("at", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
              .filter(F.col("at") != F.col("home")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (first.unionByName(search(others)).withColumn("rank", F.row_number().over(best))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
