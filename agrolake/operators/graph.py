"""Graph traversals over edge tables, as iterated DataFrame joins.

Edges are pre-aggregated to distinct pairs (or pairs and times) first, so each
iteration scans a table bounded by the number of connections, not by the
number of events. Each iteration's state is checkpointed to the session's
shared checkpoint folder: the lineage stays short and a lost executor only
costs the current iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolake.session import checkpoint_dir


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) with component = the smallest node reachable through edges.

    Edges are treated as undirected. Each round links every node's larger neighbours, then
    its smaller ones, to the smallest node around it. That keeps the components and turns
    each into a star around its smallest node, in about log(diameter) rounds.
    """
    checkpoint_dir(edges.sparkSession)
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter("a IS NOT NULL AND b IS NOT NULL")
    alone = pairs.filter("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    links = _distinct_links(pairs).checkpoint()
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        around = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = _distinct_links(both.filter("b > a").join(around, "a")
                                 .select(F.col("b").alias("a"), F.col("low").alias("b")))
        below = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(below, "a")
        links = _distinct_links(smaller.select(F.col("b").alias("a"), F.col("low").alias("b"))
                                .unionByName(below.select("a", F.col("low").alias("b")))).checkpoint()
        # The same links as before: every component is a star.
        last, state = state, links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")))
                    .unionByName(alone.join(links.select(F.explode(F.array("a", "b")).alias("node")), "node",
                                            "left_anti")).distinct())


def _distinct_links(pairs: DataFrame) -> DataFrame:
    return (pairs.filter("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def earliest_arrival(links: DataFrame, source: str, start, src: str = "src", dst: str = "dst",
                     ts: str = "ts") -> DataFrame:
    """(node, arrival): earliest time each node is reached from ``source`` at ``start``.

    A link src -> dst usable at ``ts`` carries a node reached at time a to dst at
    ``ts`` whenever ``ts >= a`` (time-respecting paths). Only nodes whose arrival
    improved in the last round relax their links in the next, so each round
    joins the link table with a frontier no larger than the node set.
    """
    spark = links.sparkSession
    checkpoint_dir(spark)
    timed = links.select(F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(ts).alias("ts")) \
        .filter(F.col("src").isNotNull() & F.col("dst").isNotNull() & F.col("ts").isNotNull()) \
        .groupBy("src", "dst", "ts").count().drop("count").checkpoint()
    start_col = F.lit(start).cast("timestamp")
    reached = spark.range(1).select(F.lit(source).alias("node"), start_col.alias("arrival")).checkpoint()
    frontier = reached
    while True:
        offered = timed.join(frontier.withColumnRenamed("node", "src"), "src") \
            .filter(F.col("ts") >= F.col("arrival")) \
            .groupBy("dst").agg(F.min("ts").alias("arrival")).withColumnRenamed("dst", "node")
        improved = offered.alias("o").join(reached.alias("r"), "node", "left") \
            .filter(F.col("r.arrival").isNull() | (F.col("o.arrival") < F.col("r.arrival"))) \
            .select("node", F.col("o.arrival").alias("arrival")).checkpoint()
        if improved.limit(1).count() == 0:
            return reached
        reached = reached.join(improved.select("node"), "node", "left_anti").unionByName(improved) \
            .checkpoint()
        frontier = improved
