"""Deduplication operators.

``latest_per_key`` keeps one row per key: the row whose ordering tuple is the
greatest. It is an aggregate (``max`` over a struct that leads with the
ordering columns), not a window: Spark aggregates partially inside each map
task before the shuffle, so a key that holds a third of all rows is reduced to
one row per task before it moves, and no task ever holds the whole group.
NULL sorts lowest inside a struct, so a NULL ordering value loses.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                   payload: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the greatest by ``order`` (a tuple compared left to right).

    ``order`` entries are columns or column names; ties on all of them keep an
    arbitrary one of the tied rows, so callers end the tuple with enough
    columns to make it total. ``payload`` defaults to every non-key column.
    Each column travels once in the packed row: a payload column that is also
    an ordering column is read back from its ordering slot.
    """
    if payload is None:
        payload = [c for c in df.columns if c not in keys]
    slots, fields = {}, []
    for i, o in enumerate(order):
        name = f"__o{i}"
        fields.append((F.col(o) if isinstance(o, str) else o).alias(name))
        if isinstance(o, str) and o not in slots:
            slots[o] = name
    for p in payload:
        if p not in slots:
            slots[p] = p
            fields.append(F.col(p).alias(p))
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.{slots[p]}").alias(p) for p in payload])


def distinct_ignoring(df: DataFrame, ignore: Sequence[str]) -> DataFrame:
    """Rows equal in every column except ``ignore`` count once.

    Used where a redelivered batch repeats an event: the redelivery differs only
    in its batch label. The dropped columns do not appear in the result.
    """
    keep = [c for c in df.columns if c not in ignore]
    return df.select(*keep).distinct()
