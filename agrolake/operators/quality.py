"""Table-level checks and row-count audits.

Checks on column names start no Spark job. Emptiness uses ``isEmpty()``, which
stops at the first row instead of counting the table. Audit counts are
DataFrames (one aggregate pass, ``count`` plus ``count_if``), so they can be
stored and tested like any other table.
"""

from __future__ import annotations

import logging
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


class MissingColumnsError(ValueError):
    """A required column is absent from the input."""


class EmptyBatchError(RuntimeError):
    """A batch that must hold rows is empty."""


FAIL = "fail"
WARN = "warn"
IGNORE = "ignore"


def check_required_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Fail when any of the names is not a column of df; checks names, not types."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise MissingColumnsError(f"missing required columns: {missing}")
    return df


def check_not_empty(df: DataFrame, policy: str, what: str) -> bool:
    """Apply an empty-table policy; returns True when df holds rows.

    ``fail`` raises before anything is written, so earlier output survives;
    ``warn`` logs and lets the caller write an empty batch; ``ignore`` does
    nothing.
    """
    if policy == IGNORE:
        return True
    has_rows = not df.isEmpty()
    if not has_rows:
        if policy == FAIL:
            raise EmptyBatchError(f"{what} is empty")
        log.warning("%s is empty; writing an empty batch", what)
    return has_rows


def audit_valid_counts(df: DataFrame, valid: Column, keys: Sequence[str]) -> DataFrame:
    """Rows read, kept and rejected per key, in one aggregate pass."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(valid).alias("valid_rows"),
    ).withColumn("rejected_rows", F.col("total_rows") - F.col("valid_rows"))

