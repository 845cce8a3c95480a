"""Remove every passage of a minimum length that occurs more than once in the corpus.

All windows of the minimum length are judged, without sorting the corpus as a whole:

1. Each window names an anchor, the gram in it with the smallest hash. Equal windows have
   equal anchors, so only texts around anchors that occur twice can hold repeats.
2. If the whole stretch around an anchor occurs twice, all its windows do.
3. The other stretches, at the edges of repeats, are compared byte by byte. They are sorted
   by suffix, and backward extension on their Burrows-Wheeler transform finds the common
   prefixes by increasing length, up to the minimum length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolake.llm.common import settled, stored

GRAM = 128
SEGMENT_BITS = 20
# Bytes sorted at once, and the size from which one anchor's stretches are not gathered.
SORTED_BYTES, LARGE_GROUP = 1 << 19, 1 << 22


class Anchors:
    """Rolling hashes modulo 2**64 of all grams of a text, and the smallest in each window."""

    def __init__(self, length: int):
        self.gram = min(GRAM, length // 2)
        size = (1 << SEGMENT_BITS) + length + 1
        base = 0x9E3779B97F4A7C15 | 1
        self.length = length
        self.up = np.cumprod(np.r_[np.uint64(1), np.full(size, base, np.uint64)])
        self.down = np.cumprod(np.r_[np.uint64(1), np.full(size, pow(base, -1, 1 << 64), np.uint64)])
        self.signs = np.random.default_rng(11).integers(1, 1 << 63, 256).astype(np.uint64)

    def stretches(self, text: bytes):
        """Yield (start, windows, anchor hash, stretch hash) arrays for the text's segments."""
        step = 1 << SEGMENT_BITS
        for at in range(0, max(0, len(text) - self.length + 1), step):
            start, *rest = self._segment(np.frombuffer(text[at:at + step + self.length - 1], np.uint8))
            yield start + at, *rest

    def _segment(self, text: np.ndarray):
        n, width = len(text), self.length - self.gram + 1
        sums = np.concatenate([[np.uint64(0)], np.cumsum(self.signs[text] * self.up[:n])])
        grams = (sums[self.gram:] - sums[:-self.gram]) * self.down[:n - self.gram + 1]
        grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        # The place in the low bits makes values differ, and the first of equal grams win.
        low = np.uint64((2 << SEGMENT_BITS) - 1)
        values = np.full(-(-len(grams) // width) * width, np.uint64(0xFFFFFFFFFFFFFFFF))
        values[:len(grams)] = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
        blocks = values.reshape(-1, width)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        windows = n - self.length + 1
        anchor = (np.minimum(behind[:windows], ahead[width - 1:width - 1 + windows]) & low).astype(np.int64)
        start = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        count = np.diff(np.r_[start, windows])
        anchor = anchor[start]
        stretch = (sums[start + count - 1 + self.length] - sums[start]) * self.down[start]
        place = ((anchor - start) << 32 | count).astype(np.uint64)
        stretch = (stretch ^ (stretch >> np.uint64(31))) * np.uint64(0x94D049BB133111EB) + place * self.up[1]
        return start, count, grams[anchor].view(np.int64), stretch.view(np.int64)


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, mark the places where a ``length``-byte string starts that starts anywhere else too."""
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes + 1) - 1
    # Of up to seven signs to a number, as many as double to the longest prefix under ``length``.
    packed = max(range(1, min(8, length)), key=lambda p: p << ((length - 1) // p).bit_length() - 1)
    signs = np.full(ends[-1] + 1 + packed, 256, np.int64)  # 256 ends every text
    inside = np.ones(ends[-1] + 1, bool)
    inside[ends] = False
    signs[:len(inside)][inside] = np.frombuffer(b"".join(texts), np.uint8)

    # Suffixes in order of their first ``length`` signs at least: ``packed`` signs in one
    # number, then by doubling.
    n, span = len(inside), packed
    key = np.zeros(n, np.int64)
    for at in range(packed):
        key = key << 9 | signs[at:at + n]
    order = np.argsort(key)
    first = np.r_[True, np.diff(key[order]) != 0]  # the first of each run of equal prefixes
    rank = np.zeros(n + 1, np.int64)  # 0 stands behind the end
    rank[order] = np.cumsum(first)
    rank[order] = np.flatnonzero(first)[rank[order] - 1] + 1
    known, prefix = rank[:n].copy(), span
    while span < length:
        known, prefix = rank[:n].copy(), span
        tied = np.flatnonzero(~(first & np.r_[first[1:], True]))
        rows = order[tied]
        key = rank[rows] << 32 | rank[np.minimum(rows + span, n)]
        by_key = np.argsort(key)
        rows = order[tied] = rows[by_key]
        first[tied] = new = np.r_[True, np.diff(key[by_key]) != 0][:len(tied)]
        rank[rows] = tied[new][np.cumsum(new) - 1] + 1
        span *= 2
    place = np.empty(n, np.int32)
    place[order] = np.arange(n, dtype=np.int32)
    following = place[np.minimum(order + 1, n - 1)]  # where the suffix without its first sign stands

    # Intervals of equal prefixes, first as long as the last doubling under ``length`` knows
    # them, then one sign longer each turn. Only places still inside an interval stay.
    border = np.r_[True, np.diff(known[order]) != 0]
    common = np.flatnonzero(~border)
    before, after = following[common - 1], following[common]
    for _ in range(length - prefix):
        if not common.size:
            break
        interval = np.cumsum(border, dtype=np.int32)
        same = interval[after] == interval[before]
        if not same.all():
            border[common[~same]] = True
            common, before, after = common[same], before[same], after[same]
    found = np.zeros(n, bool)
    found[order[common]] = found[order[common - 1]] = True
    return [found[e - s:e] & (np.arange(s) <= s - length) for e, s in zip(ends, sizes)]


def _runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.r_[False, marks, False].astype(np.int8)))
    return edges[::2], edges[1::2] - edges[::2]


def _compare(length: int):
    """Rows (anchor, id, text_hash, start, bytes) come sorted by anchor; repeated window runs go out."""
    names = ["id", "text_hash", "start", "windows", "digest"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(rows):
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        def settle(rows):
            found = []
            for (_, ident, text, start, _), marks in zip(rows, repeated_starts([r[4] for r in rows], length)):
                found += [(ident, text, start + int(s), int(c), None) for s, c in zip(*_runs(marks))]
            return [out(found)] if found else []

        def each_window(rows):
            for _, ident, text, start, data in rows:
                yield out([(ident, text, start + i, 1, hashlib.blake2b(data[i:i + length], digest_size=16).digest())
                           for i in range(len(data) - length + 1)])

        done, group, large = [], [], False  # whole groups, and the one that may go on
        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                if group and row[0] != group[0][0]:
                    if large:
                        yield from each_window(group)
                    else:
                        done += group
                    group, large = [], False
                    if len(done) * length * 1.4 > SORTED_BYTES:
                        yield from settle(done)
                        done = []
                group.append(row)
                if len(group) * length > LARGE_GROUP or large and len(group) > 1000:
                    yield from each_window(group[:-1])
                    group, large = group[-1:], True
        if large:
            yield from each_window(group)
        else:
            done += group
        if done:
            yield from settle(done)
    return run


def _join_uneven(rows: DataFrame, counted: DataFrame, on: list[str], total: int) -> DataFrame:
    """Join ``rows`` with ``counted``, one row per key and its ``copies``, however uneven the keys are.

    Fewer than 10,000 keys can hold more than a 10,000th of all rows each. Those are broadcast.
    """
    often = F.col("copies") > total // 10_000
    hot = F.broadcast(counted.filter(often))
    return rows.join(hot, on).unionByName(
        rows.join(hot.select(on), on, "left_anti").join(counted.filter(~often), on))


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """Return ``id``, ``text_hash``, ``start``, ``windows``: runs of starts of repeated windows.

    ``docs`` has ``id``, ``text_hash`` and ``data`` (binary).
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = Anchors(length)
        for batch in batches:
            parts = []
            for ident, text, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                for start, *rest in anchors.stretches(data.as_py()):
                    parts.append((np.full(len(start), ident or 0), np.full(len(start), ident is None),
                                  np.full(len(start), text), start, *rest))
            if parts:
                ident, none, *rest = map(np.concatenate, zip(*parts))
                yield pa.RecordBatch.from_arrays([pa.array(ident, mask=none), *map(pa.array, rest)],
                                                 ["id", "text_hash", "start", "windows", "anchor", "stretch"])

    every = stored(docs.mapInArrow(
        find, "id long, text_hash long, start long, windows long, anchor long, stretch long"))
    # Most anchors occur once, and their stretches go no further.
    again = every.groupBy("anchor").agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    total = every.count()
    found = stored(_join_uneven(every, again, ["anchor"], total).drop("copies"))
    kinds = found.groupBy("anchor", "stretch").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("id", "text_hash", "start")).alias("sample"))
    shared = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"))
    # One copy of each kind is enough to compare.
    near = settled(_join_uneven(found, kinds.join(shared, "anchor"), ["anchor", "stretch"], total).select(
        "anchor", "id", "text_hash", "start", "windows", (F.col("copies") > 1).alias("whole"),
        ((F.col("kinds") > 1) & F.struct("id", "text_hash", "start").eqNullSafe(F.col("sample"))).alias("compare")))

    wanted = (near.filter("compare").groupBy("id", "text_hash")
              .agg(F.collect_list(F.struct("anchor", "start", "windows")).alias("wanted")))
    same_text = (docs.id.eqNullSafe(wanted.id)) & (docs.text_hash == wanted.text_hash)
    stretches = docs.join(wanted, same_text).select(
        docs.id, docs.text_hash, "data", F.explode("wanted").alias("w")).select(
        "w.anchor", "id", "text_hash", "w.start",
        F.substring("data", (F.col("w.start") + 1).cast("int"),
                    (F.col("w.windows") + length - 1).cast("int")).alias("bytes"))
    compared = settled(stretches.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _compare(length), "id long, text_hash long, start long, windows long, digest binary"))

    single = compared.filter("digest IS NOT NULL")
    twice = single.groupBy("digest").count().filter("count > 1").select("digest")
    columns = ["id", "text_hash", "start", "windows"]
    return (near.filter("whole").select(columns)
            .unionByName(compared.filter("digest IS NULL").select(columns))
            .unionByName(single.join(twice, "digest").select(columns)))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """Return ``id``, ``kept`` (bytes), ``n_bytes``, ``n_removed``, ``n_spans`` for every row of ``docs``.

    A byte goes if any ``length``-byte string over it also starts anywhere else in the
    corpus, in the same text too; all copies go, and strings are judged on the input. NULL
    text counts as empty. Repeated rows are copies of each other. An empty table gives no
    rows. What is kept may cut a character in two, so it is returned as bytes.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    source = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.xxhash64(text).alias("text_hash"),
                         text.cast("binary").alias("data"))
    runs = (repeated_windows(source, length).groupBy("id", "text_hash")
            .agg(F.collect_list(F.struct("start", "windows")).alias("runs")))

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(data: pd.Series, starts: pd.Series, windows: pd.Series) -> pd.DataFrame:
        rows = []
        for text, start, count in zip(data, starts, windows):
            if start is None:
                rows.append((text, len(text), 0, 0))
                continue
            change = np.zeros(len(text) + 1, np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, np.asarray(start) + count + length - 1, -1)
            gone = np.cumsum(change[:-1]) > 0
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            rows.append((kept, len(text), int(gone.sum()), len(_runs(gone)[0])))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    same_text = source.id.eqNullSafe(runs.id) & (source.text_hash == runs.text_hash)
    return (source.join(runs, same_text, "left")
            .select(source.id, cut("data", "runs.start", "runs.windows").alias("cut")).select("id", "cut.*"))
