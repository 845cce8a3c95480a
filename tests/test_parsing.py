"""Strict parsers against plain-Python statements of the same rules, on generated text."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from agrolake.functions import parse_decimal_double, parse_event_time, parse_whole_int

DIGITS = st.text(alphabet="0123456789", min_size=1, max_size=12)
MEASURES = st.one_of(
    st.builds(lambda s, a, b: f"{s}{a}{b}", st.sampled_from(["", "+", "-"]), DIGITS,
              st.sampled_from(["", ".0", ".00", ".5", ".50", ".", ",5"])),
    st.sampled_from(["", " 12", "12 ", "1e3", "twelve", "0x10", "١٢", "2147483647", "2147483648",
                     "-2147483648", "-2147483649", "28500.0", "28500.5"]),
)


def whole_int(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
        return None
    whole, _, frac = text.partition(".")
    if frac and set(frac) != {"0"}:
        return None
    value = int(whole)
    return value if -2 ** 31 <= value <= 2 ** 31 - 1 else None


def decimal(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
        return None
    return float(text)


@settings(max_examples=4, deadline=None)
@given(st.lists(MEASURES, min_size=50, max_size=200))
def test_measures_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select("s", parse_whole_int("s").alias("i"), parse_decimal_double("s").alias("d")).collect()
    for r in got:
        assert r.i == whole_int(r.s), r.s
        want = decimal(r.s)
        assert (r.d is None and want is None) or abs(r.d - want) <= 1e-9 * max(1.0, abs(want)), r.s


TIMES = st.one_of(
    st.builds(lambda y, m, d, sep, h, mi, s, frac, z: f"{y:04d}-{m:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}{z}",
              st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32), st.sampled_from(["T", " ", "t", "_"]),
              st.integers(0, 25), st.integers(0, 61), st.integers(0, 61), st.sampled_from(["", ".5", ".123456"]),
              st.sampled_from(["", "Z", "+01:00"])),
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32)),
    st.sampled_from(["", "not-a-time", "31/12/2025 10:00", "2026-02-30T10:00:00", "0000-00-00T00:00:00", "2026",
                     "2026-1-1", "ayer", "Z"]),
)


def event_time(text):
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?Z?)?", text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        value = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0))
    except ValueError:
        return None
    if frac:
        value += dt.timedelta(microseconds=int((frac[1:] + "000000")[:6]))
    return value


@settings(max_examples=4, deadline=None)
@given(st.lists(TIMES, min_size=50, max_size=200))
def test_times_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    for r in df.select("s", parse_event_time("s").alias("t")).collect():
        assert r.t == event_time(r.s), r.s


def test_blank_to_null_keeps_spaces(spark):
    from agrolake.functions import blank_to_null
    rows = spark.createDataFrame([("",), (" ",), ("\t",), (None,), ("x",)], "s string") \
        .select(blank_to_null("s").alias("v")).collect()
    assert [r.v for r in rows] == [None, " ", "\t", None, "x"]


def test_a_line_break_after_a_value_is_malformed(spark):
    from agrolake.functions.parsing import parse_decimal_double, parse_event_time, parse_whole_int
    row = spark.createDataFrame([("5\n", "2025-01-01\n", "5", "2025-01-01")], "n string, t string, m string, u string")
    got = row.select(parse_whole_int(row.n), parse_decimal_double(row.n), parse_event_time(row.t),
                     parse_whole_int(row.m), parse_event_time(row.u).isNotNull()).first()
    assert list(got) == [None, None, None, 5, True]
