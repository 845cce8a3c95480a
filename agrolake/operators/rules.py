"""Named row rules.

A rule is a name plus a boolean column that is TRUE when a row passes. A row is
valid only when every rule is TRUE, so a NULL outcome rejects, as SQL ``WHERE``
does. The same rule list drives three things without re-stating any predicate:
the bronze filter, the kept/rejected audit counts and the quarantine column
that names every rule a row breaks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrolake.functions.parsing import is_valid_time


@dataclass(frozen=True)
class Rule:
    name: str
    passes: Column

    def holds(self) -> Column:
        """TRUE when the row passes; FALSE for a failed or unknown outcome."""
        return F.coalesce(self.passes, F.lit(False))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def not_null(column: str, name: str | None = None, text: bool = True) -> Rule:
    """Requires a value; for text, empty text counts as missing, as a CSV cell would.

    Written on the bare column so that Spark can push it to the Parquet scan.
    """
    c = F.col(column)
    return Rule(name or f"{column}_null", (c.isNotNull() & (c != F.lit(""))) if text else c.isNotNull())


def not_empty(column: str, name: str | None = None) -> Rule:
    """Rejects NULL and the empty string; a blank of spaces passes."""
    c = F.col(column)
    return Rule(name or f"{column}_empty", c.isNotNull() & (c != F.lit("")))


def in_set(column: str, values: Iterable[str], name: str | None = None) -> Rule:
    """Exact membership: case, padding and accents matter."""
    return Rule(name or column, F.col(column).isin(list(values)))


def positive(column: Column | str, name: str | None = None) -> Rule:
    label = name or (column if isinstance(column, str) else "positive")
    return Rule(label, _col(column) > F.lit(0))


def equals(column: str, value: str, name: str | None = None) -> Rule:
    return Rule(name or column, F.col(column) == F.lit(value))


def valid_time(column: str, name: str | None = None) -> Rule:
    return Rule(name or f"{column}_invalid", is_valid_time(column))


def all_pass(rules: Sequence[Rule]) -> Column:
    """One boolean column: TRUE when every rule holds."""
    if not rules:
        return F.lit(True)
    return reduce(lambda a, b: a & b, [r.holds() for r in rules])


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Keep the rows that pass every rule, in one filter Catalyst can push down."""
    if not rules:
        return df
    return df.filter(reduce(lambda a, b: a & b, [r.passes for r in rules]))


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Array of the names of the broken rules, in rule order (empty when valid)."""
    flagged = F.array(*[F.when(~r.holds(), F.lit(r.name)) for r in rules])
    return F.filter(flagged, lambda x: x.isNotNull())
