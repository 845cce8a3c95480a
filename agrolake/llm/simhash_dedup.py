"""Near-duplicate groups by SimHash fingerprints that differ in at most three bits.

Fingerprints are cut into two halves. If two of them differ in three bits at most, one
half differs in one bit at most, so both have a variant of that half in common with one
bit blanked out. All 64 variants are indexed, equal ones meet, and every link is
checked on the whole fingerprints.

Only fingerprints that differ from each other are indexed. Within a variant's group the
check reports a spanning set of links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrolake.llm.common import broadcast_if_small, settled, stored, whole_row
from agrolake.operators.graph import connected_components


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the text's word shingles as a signed 64-bit number; 0 without words.

    A-Z are lower-cased. A bit is set if it is set in over half of the shingles' XXH64
    hashes (seed 42), repeats included.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    grams = zip(*[words[i:] for i in range(shingle)]) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, grams), repeat(42)), np.uint64)
    set_in = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        octets = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        set_in += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(set_in * 2 > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


# A fingerprint's variants at each level: the bit runs that are cut in two, and the runs'
# common width. Below the last level a group has at most 2,048 different fingerprints.
LEVELS = (64, 32, 16)
LARGE_GROUP = 4096


def _variants(level: int):
    """Add each fingerprint's one-wildcard variants of either half of its still free bits."""
    half = LEVELS[level] // 2

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, low = np.uint64(1), np.uint64((1 << half) - 1)
        for batch in batches:
            group, prints, free = (batch.column(i).to_numpy().view(np.uint64) for i in range(3))
            for part in range(2):
                # ``free`` is the position of the run of bits that no earlier level has fixed.
                at = free + np.uint64(part * half)
                other = free + np.uint64((1 - part) * half)
                run = (prints >> at) & low
                for bit in range(half):
                    value = run & ~(one << np.uint64(bit))
                    key = _mixed(group, value | np.uint64((part * half + bit) << 40))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x.view(np.int64)) for x in (key, prints, other)], ["key", "print", "free"])
    return index


def _mixed(group: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Hash a group and a variant to one 64-bit key; a rare clash only adds pairs to check."""
    x = (group ^ value) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _links_in(prints: np.ndarray, max_bits: int) -> tuple[list, list]:
    """Spanning links of one group: search outward from each fingerprint among those left."""
    sources, targets, left = [], [], prints
    while left.size:
        queue, left = [left[0]], left[1:]
        while queue and left.size:
            here = queue.pop()
            near = np.bitwise_count(left ^ here) <= max_bits
            found = left[near]
            if found.size:
                sources.append(np.full(found.size, here))
                targets.append(found)
                queue.extend(found)
                left = left[~near]
    return sources, targets


def _check_groups(max_bits: int):
    """Check rows sorted by key. Groups over LARGE_GROUP come out again for a finer cut."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, large = np.empty((0, 3), np.uint64), None
        for batch in batches:
            rows = np.column_stack([batch.column(i).to_numpy().view(np.uint64) for i in range(3)])
            rows = np.concatenate([held, rows])
            if large is not None:
                more = np.searchsorted(rows[:, 0] != large, True)
                yield _batch(rows[:more])
                rows = rows[more:]
            if not len(rows):
                held = rows
                continue
            large, cut = None, len(rows) - np.argmax(rows[::-1, 0] != rows[-1, 0])
            cut = 0 if rows[0, 0] == rows[-1, 0] else cut
            yield from _check_whole(rows[:cut], max_bits)
            held = rows[cut:]
            if len(held) > LARGE_GROUP:
                yield _batch(held)
                held, large = held[:0], held[0, 0]
        yield from _check_whole(held, max_bits)
    return check


def _check_whole(rows: np.ndarray, max_bits: int) -> Iterator[pa.RecordBatch]:
    if not len(rows):
        return
    begin = np.flatnonzero(np.r_[True, rows[1:, 0] != rows[:-1, 0]])
    size = np.diff(np.r_[begin, len(rows)])
    pairs = begin[size == 2]
    a, b = rows[pairs, 1], rows[pairs + 1, 1]
    near = np.bitwise_count(a ^ b) <= max_bits
    sources, targets = [a[near]], [b[near]]
    for at, n in zip(begin[size > 2], size[size > 2]):
        if n > LARGE_GROUP:
            yield _batch(rows[at:at + n])
            continue
        s, t = _links_in(rows[at:at + n, 1], max_bits)
        sources += s
        targets += t
    links = np.unique(np.column_stack([np.concatenate(sources), np.concatenate(targets)]), axis=0)
    yield _batch(np.column_stack([np.zeros(len(links), np.uint64), links]), link=True)


def _batch(rows: np.ndarray, link: bool = False) -> pa.RecordBatch:
    columns = [pa.array(np.ascontiguousarray(rows[:, i]).view(np.int64)) for i in range(3)]
    return pa.RecordBatch.from_arrays([*columns, pa.array(np.full(len(rows), link))], ["key", "a", "b", "link"])


def near_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Return links ``a``, ``b`` that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has one column of different fingerprints. Of the links inside a group only a
    spanning set is returned, so groups are as connected as with all of them.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves leave at most one differing bit only up to three bits")
    rows = prints.toDF("print").select(F.lit(0).cast("long").alias("key"), "print",
                                       F.lit(0).cast("long").alias("free"))
    links = None
    for level in range(len(LEVELS)):
        found = settled(rows.mapInArrow(_variants(level), "key long, print long, free long")
                        .repartition("key").sortWithinPartitions("key")
                        .mapInArrow(_check_groups(max_bits), "key long, a long, b long, link boolean"))
        new = found.filter("link").select("a", "b")
        links = new if links is None else links.unionByName(new)
        rows = found.filter("NOT link").select("key", F.col("a").alias("print"), F.col("b").alias("free"))
        if rows.isEmpty():
            break
    return links.distinct()


def near_groups(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Return ``row``, ``fingerprint`` and ``component_id``, the smallest ``id`` reachable by links.

    ``prints`` has ``id`` and ``fingerprint``; all its rows come back with ``component_id``.
    """
    own = settled(prints.groupBy("fingerprint").agg(F.min("id").alias("low")))
    parts = connected_components(near_links(own.select("fingerprint"), max_bits), "a", "b")
    parts = settled(own.join(parts, own.fingerprint == parts.node, "left")
                    .select("fingerprint", "low", F.coalesce("component", "fingerprint").alias("component")))
    smallest = parts.groupBy("component").agg(F.min("low").alias("component_id"))
    return prints.join(parts.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint")


def mark_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Return ``id``, ``fingerprint`` (long) and ``component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest identifier reachable by links. Documents without words
    have fingerprint 0 and link like any others. NULL identifiers take part but never
    become a ``component_id`` beside others. An empty table gives no rows.
    """
    return _near_groups_of(docs, F.col(f"`{id_col}`"), F.col(f"`{text_col}`"), shingle, max_bits)


def _near_groups_of(docs: DataFrame, ident: Column, text: Column, shingle: int, max_bits: int) -> DataFrame:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return near_groups(settled(docs.select(ident.alias("id"), fingerprints(text).alias("fingerprint"))), max_bits)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep exactly one row of each near-duplicate group, that with the smallest identifier.

    Columns stay unchanged. NULL identifiers come last. Rows are told apart by a number of
    their own, so rows that share an identifier, or have none, do not share their fate.
    """
    rows = stored(docs.select(whole_row(docs).alias("row")).withColumn("number", F.monotonically_increasing_id()))
    ident = F.col(f"row.`{id_col}`")
    groups = _near_groups_of(rows, F.struct(ident.isNull().alias("unnamed"), ident.alias("id"), "number"),
                             F.col(f"row.`{text_col}`"), shingle, max_bits)
    dropped = settled(groups.filter("id.number != component_id.number").select("id.number"))
    return rows.join(broadcast_if_small(dropped, 1_000_000), "number", "left_anti").select("row.*")
