"""KPI aggregation.

A KPI table is a definition: an optional row filter, grouping keys, named
measures, an optional HAVING filter and an optional order. ``compute`` turns it
into one ``groupBy().agg()``; Spark aggregates partially in every map task and
shuffles only the partial rows, so small enums and skewed keys cost one row per
task each. Batch-scoped tables add ``execution_date`` as the leading key so all
batches are computed in one pass and a single batch is a filter that prunes the
scan.

Measures are given as functions that build their column on demand, so
definitions can live at module level before any session exists.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnFn = Callable[[], Column]

BATCH_KEY = "execution_date"


@dataclass(frozen=True)
class Kpi:
    """Definition of one KPI table."""

    table: str
    keys: tuple[str, ...]
    measures: tuple[tuple[str, ColumnFn], ...]
    where: ColumnFn | None = None
    having: ColumnFn | None = None
    order: tuple[ColumnFn, ...] = field(default_factory=tuple)


def count_rows() -> Column:
    return F.count(F.lit(1))


def compute(df: DataFrame, kpi: Kpi, per_batch: bool = True) -> DataFrame:
    """Evaluate a KPI definition; per_batch groups by execution_date first.

    Without keys and without per_batch the result is one row even on empty
    input (a global aggregate), which is what whole-history totals promise.
    """
    if kpi.where is not None:
        df = df.filter(kpi.where())
    keys = ([BATCH_KEY] if per_batch else []) + list(kpi.keys)
    aggs = [fn().alias(name) for name, fn in kpi.measures]
    out = df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
    if kpi.having is not None:
        out = out.filter(kpi.having())
    if kpi.order:
        lead = [F.col(BATCH_KEY).asc()] if per_batch else []
        out = out.orderBy(*lead, *[o() for o in kpi.order])
    return out


def compute_all(df: DataFrame, kpis: Sequence[Kpi], per_batch: bool = True) -> dict[str, DataFrame]:
    return {k.table: compute(df, k, per_batch) for k in kpis}
