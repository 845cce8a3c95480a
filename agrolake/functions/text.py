"""Text normalization rules.

Each domain normalizes differently, and the differences are part of what each
domain's data means: supplies lower-case after trimming spaces (tabs stay), seed lots
upper-case after trimming spaces, grain and cattle compare the text exactly.
Accents are never folded, and Unicode case mapping applies (``maíz`` becomes
``MAÍZ``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_trimmed(c: Column | str) -> Column:
    """Strip leading and trailing spaces (not tabs) and lower-case."""
    return F.lower(F.trim(_col(c)))


def upper_trimmed(c: Column | str) -> Column:
    """Strip leading and trailing spaces (not tabs) and upper-case."""
    return F.upper(F.trim(_col(c)))


def normalize_plate(c: Column | str) -> Column:
    """Licence plate upper-cased with every space removed; NULL stays NULL."""
    return F.upper(F.regexp_replace(_col(c), " ", ""))
