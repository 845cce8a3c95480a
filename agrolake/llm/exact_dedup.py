"""Exact deduplication by sorting the corpus on its content.

Sampled splitters range-partition the rows by the start of their normalised text,
each partition is sorted externally, and equal texts end up next to each other. The
window then compares neighbouring texts in full.

A text with more than ``slice_rows`` copies is cut into slices by identifier, so no
task holds an unbounded group. One row per slice then settles the group as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agrolake.llm.common import ascii_lower, broadcast_if_small, settled, whole_row

# Splitters are sampled to the driver, so they hold only this many leading characters;
# a hash of the whole text spreads texts that share a longer start.
SPLITTER_CHARS = 24


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    keep: str = "smallest", slice_rows: int = 2_000) -> DataFrame:
    """Return ``row`` (all columns of ``docs``), ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when identical after lower-casing A-Z. In every group exactly one
    row is kept: that with the smallest (or largest) identifier. NULL text counts as
    empty. Rows with a NULL identifier are kept only if no other row of their group has
    one. Fully repeated rows are copies like any other. An empty table gives no rows.
    """
    largest = keep == "largest"
    order = F.col("id").desc_nulls_last() if largest else F.col("id").asc_nulls_last()
    text = ascii_lower(F.coalesce(F.col(f"row.`{text_col}`"), F.lit("")))
    ident = F.col(f"row.`{id_col}`")
    rows = docs.select(whole_row(docs).alias("row"))

    large = settled(rows.groupBy(F.xxhash64(text).alias("h")).count()
                    .filter(F.col("count") > slice_rows)
                    .select("h", F.ceil(F.col("count") / slice_rows).alias("slices")))
    sliced = rows.withColumn("h", F.xxhash64(text)).join(broadcast_if_small(large), "h", "left")

    # The window's keys contain the range keys, so its sort reuses the range partitions.
    equal = Window.partitionBy("start", "h", "slice", "norm").orderBy(order)
    group = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    compared = (
        sliced.select("row", "h", F.substring(text, 1, SPLITTER_CHARS).alias("start"),
                      F.coalesce(F.pmod(F.xxhash64(ident), F.col("slices")), F.lit(-1)).alias("slice"))
        .repartitionByRange("start", "h", "slice")
        .withColumns({"norm": text, "id": ident})
        .select("row", "id", F.sha2("norm", 256).alias("text_sha256"),
                F.first("id").over(group).alias("slice_keep"),
                F.count(F.lit(1)).over(group).alias("slice_size"),
                F.row_number().over(equal).alias("place")))

    # Totals of the sliced groups, one row for each, counted before any shuffle.
    totals = settled(
        sliced.filter(F.col("slices").isNotNull()).groupBy(text.alias("norm"))
        .agg((F.max if largest else F.min)(ident).alias("all_keep"), F.count(F.lit(1)).alias("all_size"))
        .select(F.sha2("norm", 256).alias("text_sha256"), "all_keep", "all_size"))
    keep_id = F.when(F.col("all_size").isNotNull(), F.col("all_keep")).otherwise(F.col("slice_keep"))
    return (compared.join(broadcast_if_small(totals), "text_sha256", "left")
            .select("row", keep_id.alias("keep_id"),
                    F.coalesce("all_size", "slice_size").alias("group_size"),
                    ((F.col("place") == 1) & F.col("id").eqNullSafe(keep_id)).alias("kept"),
                    "text_sha256"))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    keep: str = "smallest", slice_rows: int = 2_000) -> DataFrame:
    """Return the rows of ``docs`` that ``mark_duplicates`` keeps, columns unchanged."""
    return mark_duplicates(docs, id_col, text_col, keep, slice_rows).filter("kept").select("row.*")
