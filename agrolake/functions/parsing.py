"""Strict parsing of landed text.

Raw cells arrive as text exactly as a CSV producer wrote them. Spark's own casts
are lenient (``'2026'`` becomes a timestamp, ``' 5'`` an integer, Arabic-Indic
digits a number), so each parser first checks the text against a narrow
pattern and only then casts with ``try_cast``; anything else becomes NULL.
All of it stays inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The patterns end in \z: a value followed by a line break is malformed.
# Plain decimal notation: optional sign, ASCII digits, optional point and digits.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# The same notation restricted to whole values: a fraction may only hold zeros.
WHOLE_PATTERN = r"^[+-]?[0-9]+(\.0+)?\z"
# ISO-8601 date, or date-time with a T or a space, optional fraction, optional Z.
VALID_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?)?\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Empty text becomes NULL, as a CSV reader yields it; blanks of spaces stay."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def parse_whole_int(c: Column | str) -> Column:
    """Text to a 32-bit int: plain decimal notation with a whole value, else NULL.

    ``"28500.0"`` gives 28500; ``"28500.5"``, ``"1e3"``, ``"12,5"``, words and
    values outside the int range give NULL.
    """
    c = _col(c)
    integer_part = F.regexp_extract(c, r"^([+-]?[0-9]+)", 1)
    return F.when(c.rlike(WHOLE_PATTERN), integer_part.try_cast("int"))


def parse_decimal_double(c: Column | str) -> Column:
    """Text to double from plain decimal notation with a point; else NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def is_valid_time(c: Column | str) -> Column:
    """TRUE when the text is an ISO-8601 date or date-time with a real calendar date."""
    return parse_event_time(c).isNotNull()


def parse_event_time(c: Column | str) -> Column:
    """Text to a timestamp read as UTC, or NULL when the text is not a valid time.

    ``2026-02-30T10:00:00`` and ``0000-00-00T00:00:00`` fail the calendar check,
    ``31/12/2025 10:00`` and ``not-a-time`` fail the pattern.
    """
    c = _col(c)
    return F.when(c.rlike(VALID_TIME_PATTERN), c.try_cast("timestamp"))
