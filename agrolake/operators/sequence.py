"""Per-key time-sequence operators that stay balanced when one key is hot.

A plain ``Window.partitionBy(key).orderBy(ts)`` sends every row of a key to one
task; a key holding a third of all rows would then run on a single core. These
operators first range-partition the rows by (key, time). Spark's range
partitioner samples the data and cuts it into slices of about equal size, so
a hot key is split into many consecutive time slices while small keys share
one. They then work in two levels:

1. a window over (key, slice) answers everything that can be answered inside
   the slice;
2. one summary row per (key, slice) carries the slice's boundary value, and a
   window over those summary rows (one per slice the key spans, at most the
   number of slices) hands each slice what it needs from the earlier or later
   slices of the same key.

The results equal the single-window versions exactly.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrolake.session import checkpoint_dir


def _same_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def _sliced(df: DataFrame, keys: Sequence[str], ts: str, slices: int | None) -> DataFrame:
    """Rows range-partitioned by (keys, ts), tagged with their slice number ``__b``.

    Both levels must see the same slice of every row, but each branch of a plan
    that uses the slicing twice would sample its own range bounds. The tagged
    rows are therefore checkpointed once to the session's checkpoint folder and
    both levels read that copy.
    """
    checkpoint_dir(df.sparkSession)
    n = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *keys, ts).withColumn("__b", F.spark_partition_id()).checkpoint()


def next_time(df: DataFrame, keys: Sequence[str], ts: str, out: str,
              slices: int | None = None) -> DataFrame:
    """Add ``out`` = the next later ``ts`` of the same key (NULL for the last).

    Rows are expected to have distinct ``ts`` per key (deduplicate first).
    """
    keys = list(keys)
    b = _sliced(df, keys, ts, slices)
    within = b.withColumn("__next", F.lead(ts).over(Window.partitionBy(*keys, "__b").orderBy(ts)))
    firsts = b.groupBy(*keys, "__b").agg(F.min(ts).alias("__first"))
    carry = firsts.select(
        *keys, "__b",
        F.lead("__first").over(Window.partitionBy(*keys).orderBy("__b")).alias("__next_first"))
    w, c = within.alias("w"), carry.alias("c")
    joined = w.join(c, _same_keys(w, c, keys + ["__b"]), "left")
    cols = [F.col(f"w.{col}") for col in df.columns]
    return joined.select(*cols, F.coalesce(F.col("w.__next"), F.col("c.__next_first")).alias(out))


def next_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str], out: str,
              slices: int | None = None) -> DataFrame:
    """Add ``out`` = a struct of ``order`` and ``values`` from the key's next row by ``order`` (NULL for the last).

    Rows that tie on ``order`` follow each other by ``values``.
    """
    keys, order = list(keys), list(order)
    b = _sliced(df, keys + order[:-1], order[-1], slices)
    row = F.struct(*order, *values)
    within = b.withColumn("__next", F.lead(row).over(Window.partitionBy(*keys, "__b").orderBy(*order, *values)))
    carry = (b.groupBy(*keys, "__b").agg(F.min(row).alias("__first"))
             .select(*keys, "__b", F.lead("__first").over(Window.partitionBy(*keys).orderBy("__b")).alias("__later")))
    w, c = within.alias("w"), carry.alias("c")
    return (w.join(c, _same_keys(w, c, keys + ["__b"]))
            .select(*[F.col(f"w.{col}") for col in df.columns], F.coalesce("w.__next", "c.__later").alias(out)))


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
                   slices: int | None = None) -> DataFrame:
    """Replace each of ``values`` by its sum over the key's rows up to and including this one, by ``order``.

    Rows that tie on ``order`` come in any order, so it must tell apart all rows whose values count.
    """
    keys, order = list(keys), list(order)
    b = _sliced(df, keys + order[:-1], order[-1], slices)
    upto = Window.partitionBy(*keys, "__b").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = b.withColumns({f"__in_{v}": F.sum(v).over(upto) for v in values})
    earlier = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carry = (b.groupBy(*keys, "__b").agg(*[F.sum(v).alias(v) for v in values])
             .select(*keys, "__b", *[F.sum(v).over(earlier).alias(f"__before_{v}") for v in values]))
    w, c = within.alias("w"), carry.alias("c")
    total = {v: (F.col(f"w.__in_{v}") + F.coalesce(F.col(f"c.__before_{v}"), F.lit(0))).alias(v) for v in values}
    return (w.join(c, _same_keys(w, c, keys + ["__b"]))
            .select(*[total.get(col, F.col(f"w.{col}")) for col in df.columns]))


def asof_latest(probes: DataFrame, events: DataFrame, keys: Sequence[str], probe_ts: str,
                event_ts: str, event_order: Sequence[str], values: Sequence[str],
                out: str = "asof", slices: int | None = None) -> DataFrame:
    """For each probe row, the latest event of its key at or before the probe's time.

    ``out`` is a struct of (event_ts, *event_order, *values), NULL when the key
    has no event at or before the probe. Among events at the same time the one
    with the greatest ``event_order`` tuple wins. Every probe row is kept.
    """
    keys = list(keys)
    ev = F.struct(F.col(event_ts).alias("ts"), *[F.col(c) for c in event_order],
                  *[F.col(c) for c in values])
    probe_cols = probes.columns
    ev_type = events.select(ev).schema[0].dataType
    probe_type = probes.select(F.struct(*probe_cols)).schema[0].dataType
    # As in an equi-join, a NULL key matches nothing: such events are dropped and
    # probes with a NULL key come back with no match.
    events = events.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    ev_side = events.select(*keys, F.col(event_ts).alias("__t"), F.lit(0).alias("__kind"),
                            ev.alias("__ev"), F.lit(None).cast(probe_type).alias("__p"))
    pr_side = probes.select(*[F.col(k) for k in keys], F.col(probe_ts).alias("__t"), F.lit(1).alias("__kind"),
                            F.lit(None).cast(ev_type).alias("__ev"), F.struct(*probe_cols).alias("__p"))
    # Events sort before probes at the same time, so "at or before" includes ties.
    both = _sliced(ev_side.unionByName(pr_side), keys + ["__t"], "__kind", slices)
    run = Window.partitionBy(*keys, "__b").orderBy("__t", "__kind") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = both.withColumn("__run", F.max("__ev").over(run)).filter(F.col("__kind") == 1)
    # One summary row per (key, slice); a probe's slice may hold no event at all
    # and still needs the carry from the key's earlier slices.
    last = both.groupBy(*keys, "__b").agg(F.max("__ev").alias("__last"))
    before = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carry = last.select(*keys, "__b", F.max("__last").over(before).alias("__carry"))
    w, c = within.alias("w"), carry.alias("c")
    joined = w.join(c, _same_keys(w, c, keys + ["__b"]), "left")
    best = F.greatest(F.col("w.__run"), F.col("c.__carry"))
    return joined.select(*[F.col(f"w.__p.{p}").alias(p) for p in probe_cols], best.alias(out))
