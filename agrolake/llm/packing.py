"""Pack tokenized documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum of
squared lengths). Pieces go in by falling length. Each one takes, of all open
sequences where it fits under every capacity, the one with the smallest weighted
residual norm afterwards, or with the largest weighted dot product.

Pieces are dealt by hash to groups of bounded size that pack on their own, so a group
wastes at most the room of its last open sequences.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolake.llm.common import settled
from agrolake.llm.subwords import SubwordIds, tokenizer_json

PIECES = "id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_tokens: int = 2048,
                 end_id: int = 0, tokenizer_file: str | None = None, with_ids: bool = False) -> DataFrame:
    """Tokenize whole texts, add ``end_id`` to each, and cut only those over ``max_tokens``.

    Returns ``id``, ``piece`` (from 0), ``start``, ``length``, ``ids_crc32`` and, if asked
    for, ``ids`` (little-endian unsigned 32-bit). NULL text gives just the end token.
    """
    tokenizer = tokenizer_json(tokenizer_file)
    end, step = end_id.to_bytes(4, "little"), 4 * max_tokens
    fields = PIECES + (", ids binary" if with_ids else "")
    names = [f.split()[0] for f in fields.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SubwordIds(tokenizer)
        for batch in batches:
            rows = []
            for ident, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.text(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at:at + step]
                    rows.append((ident, piece, at // 4, len(part) // 4, zlib.crc32(part), part)[:len(names)])
            columns = zip(*rows) if rows else [[] for _ in names]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return (docs.select(F.col(f"`{id_col}`").cast("long"), F.col(f"`{text_col}`"))
            .mapInArrow(cut, fields))


def best_fit(lengths: np.ndarray, capacity: Sequence[float], weights: Sequence[float],
             rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's sequence and its place there; ``lengths`` must fall.

    ``capacity`` bounds tokens, documents and attention cost. Sequences too full for the
    shortest piece leave the search.
    """
    capacity = np.asarray(capacity, float)
    scale = np.asarray(weights, float) / capacity ** 2
    bins = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    room = np.empty((len(lengths), 3))
    number = np.empty(len(lengths), np.int64)
    n_open = n_bins = 0
    for i, length in enumerate(lengths.tolist()):
        need = np.array([length, 1.0, float(length) ** 2])
        left = room[:n_open] - need
        fits = np.flatnonzero((left >= 0).all(axis=1))
        if fits.size:
            if rule == "norm":
                best = fits[np.argmin((left[fits] ** 2) @ scale)]
            else:
                best = fits[np.argmax(room[fits] @ (need * scale))]
        else:
            best, n_open = n_open, n_open + 1
            room[best], number[best] = capacity, n_bins
            n_bins += 1
        bins[i], offsets[i] = number[best], capacity[0] - room[best, 0]
        room[best] -= need
        if (room[best] < [lengths[-1], 1, float(lengths[-1]) ** 2]).any():
            n_open -= 1
            room[best], number[best] = room[n_open], number[n_open]
    return bins, offsets


def pack(pieces: DataFrame, max_tokens: int = 2048, max_documents: int | None = None,
         max_attention: float | None = None, weights: Sequence[float] = (1.0, 0.1, 0.1),
         rule: str = "norm", group_rows: int = 20_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces; every row of ``pieces`` gets a place.

    Without a limit on documents or attention cost, the largest value that the token limit
    allows holds. A piece that alone breaks a limit raises an error. Repeated rows are
    pieces like any others; an empty table gives no rows.
    """
    capacity = (max_tokens, max_documents or max_tokens, max_attention or float(max_tokens) ** 2)
    groups = max(1, math.ceil(pieces.count() / group_rows))

    def pack_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "id", "piece"], ascending=[False, True, True], ignore_index=True)
        lengths = rows["length"].to_numpy()
        if lengths[0] > capacity[0] or float(lengths[0]) ** 2 > capacity[2]:
            raise ValueError(f"a piece of {lengths[0]} tokens is over a sequence's limits")
        bins, rows["offset"] = best_fit(lengths, capacity, weights, rule)
        rows["sequence_id"] = (int(key[0]) << 32) + bins
        return rows.drop(columns="part")

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (pieces.withColumn("part", F.pmod(F.xxhash64("id", "piece"), F.lit(groups)))
            .groupBy("part").applyInPandas(pack_group, f"{schema}, offset long, sequence_id long"))


def packed_documents(docs: DataFrame, max_tokens: int = 2048, max_documents: int | None = None,
                     max_attention: float | None = None, weights: Sequence[float] = (1.0, 0.1, 0.1),
                     rule: str = "norm", **options) -> DataFrame:
    """Tokenize ``docs`` and pack the pieces; see ``token_pieces`` for ``options``, and ``pack``."""
    return pack(settled(token_pieces(docs, max_tokens=max_tokens, **options)), max_tokens, max_documents,
                max_attention, weights, rule)
