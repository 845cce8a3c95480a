"""Delete later copies of line runs, found with a suffix array over line identifiers.

Every document is a sequence of line hashes. Prefix doubling ranks the suffixes by their
first 1, 2, 4, ... lines, up to the minimum run length. Suffixes of equal rank then form an
interval whose common prefix is at least that long, and overlapping starts join into
maximal repeated runs.

A rank is given to each different pair of ranks, not to each line, so a very frequent line
reaches the sort as one row per task.

Long passages can fill fewer lines than the minimum. Such shorter runs count too if they
hold many words.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrolake.llm.common import settled, word_count

DOC = ["id", "text_hash"]


def _pairs(suffixes: DataFrame, span: int) -> DataFrame:
    """Add ``next``, the rank of the suffix ``span`` lines further on in the document."""
    return suffixes.withColumn("next", F.lead("rank", span).over(Window.partitionBy(*DOC).orderBy("line")))


def _look_up(pairs: DataFrame, found: DataFrame, column: str) -> DataFrame:
    """Left join on (rank, next). Rows without a pair skip the join, where they would all meet."""
    whole = F.col("rank").isNotNull() & F.col("next").isNotNull()
    joined = pairs.filter(whole).join(found, ["rank", "next"], "left")
    rest = pairs.filter(~whole).withColumn(column, F.lit(None).cast(found.schema[column].dataType))
    kept = [c for c in pairs.columns if c not in ("rank", "next")]
    return joined.select(*kept, column).unionByName(rest.select(*kept, column))


def repeated_runs(lines: DataFrame, min_lines: int, over_words: int | None = None) -> DataFrame:
    """Add ``first`` and ``later`` to the lines: does a repeated run's first or later copy start here?

    ``lines`` is a stored table of ``id``, ``text_hash``, ``line`` and ``rank`` (the line's
    hash). With ``over_words``, it also has ``words``, and only runs of more words count.
    """
    suffixes, length = lines, 1
    while length * 2 < min_lines:
        pairs = _pairs(suffixes, length)
        # Ids rise with the pair's place in the sorted order. Pairs that occur once drop out.
        ranks = (pairs.filter("next IS NOT NULL").groupBy("rank", "next").count().filter("count > 1")
                 .repartitionByRange("rank", "next").sortWithinPartitions("rank", "next")
                 .select("rank", "next", F.monotonically_increasing_id().alias("new")))
        suffixes = settled(_look_up(pairs, settled(ranks), "new").withColumnRenamed("new", "rank"))
        length *= 2
    # Two overlapping prefixes make up one of exactly min_lines lines.
    pairs = _pairs(suffixes, min_lines - length) if min_lines > length else suffixes.withColumn("next", F.col("rank"))
    if over_words is not None:
        run = Window.partitionBy(*DOC).orderBy("line").rowsBetween(0, min_lines - 1)
        words = F.sum("words").over(run) if min_lines > 1 else F.col("words")
        pairs = pairs.withColumn("next", F.when(words > over_words, F.col("next")))
    here = F.struct(*DOC, "line")
    intervals = (pairs.filter("rank IS NOT NULL AND next IS NOT NULL").groupBy("rank", "next")
                 .agg(F.count(F.lit(1)).alias("copies"), F.min(here).alias("origin")).filter("copies > 1"))
    is_first = here.eqNullSafe(F.col("origin"))
    repeated = F.col("origin").isNotNull()
    return _look_up(pairs, intervals, "origin").select(
        *DOC, "line", (repeated & is_first).alias("first"), (repeated & ~is_first).alias("later"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_lines: int = 3, long_words: int | None = None) -> DataFrame:
    """Return ``row`` (all columns of ``docs``), ``kept_text``, ``n_lines`` and ``n_removed``.

    A line goes if it lies in a run of ``min_lines`` or more lines that occurs earlier, by
    identifier and line number, in any document. Lines of a run's first copy stay. With
    ``long_words``, it also goes if it lies in such a run of fewer lines but more words than
    that; each length is judged on its own, and every line's first copy stays. Blank
    lines count like others. NULL text stays NULL and has no lines. Rows equal in identifier
    and text count as one document and come back alike. An empty table gives no rows.
    """
    key = [F.col(f"`{id_col}`").cast("long").alias("id"), F.xxhash64(F.col(f"`{text_col}`")).alias("text_hash")]
    text = F.col(f"`{text_col}`")
    lines = settled(
        docs.filter(text.isNotNull()).select(*key, text.alias("text"))
        .select(*DOC, F.posexplode(F.split("text", "\n")).alias("line", "rank"))
        .select(*DOC, "line", F.xxhash64("rank").alias("rank"),
                *([] if long_words is None else [word_count(F.col("rank")).cast("int").alias("words")]))
        .dropDuplicates([*DOC, "line"]))
    runs = repeated_runs(lines, min_lines).withColumn("length", F.lit(min_lines))
    lengths = [min_lines] if long_words is None else range(1, min_lines + 1)
    for length in lengths[:-1]:
        short = repeated_runs(lines, length, long_words).filter("first OR later")
        runs = runs.unionByName(short.withColumn("length", F.lit(length)))
    starts = (runs.repartition(*DOC).groupBy(*DOC, "line")
              .agg(*[F.max(F.when(F.col("length") == n, F.col(which))).alias(f"{which}_{n}")
                     for n in lengths for which in ("first", "later")]))

    def covered(which: str, length: int) -> Column:
        over_line = Window.partitionBy(*DOC).orderBy("line").rowsBetween(1 - length, 0)
        return F.coalesce(F.max(f"{which}_{length}").over(over_line), F.lit(False))

    gone = reduce(or_, [covered("later", n) & ~covered("first", n) for n in lengths])
    removed = (starts.select(*DOC, "line", gone.alias("gone"))
               .groupBy(*DOC).agg(F.array_sort(F.collect_list(F.struct("line", "gone"))).alias("marks"))
               .filter(F.exists("marks", lambda m: m["gone"]))
               .select(F.col("id").alias("marked_id"), F.col("text_hash").alias("marked_hash"),
                       F.col("marks.gone").alias("gone")))

    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *key)
    all_lines = F.split(F.col(f"row.`{text_col}`"), "\n")
    kept = F.filter(all_lines, lambda _, i: ~F.get("gone", i))
    n_lines = F.coalesce(F.size(all_lines), F.lit(0))
    n_lines = F.when(F.col(f"row.`{text_col}`").isNull(), 0).otherwise(n_lines)
    return (packed.join(removed, F.col("id").eqNullSafe(F.col("marked_id"))
                        & (F.col("text_hash") == F.col("marked_hash")), "left")
            .select("row", F.when(F.col("gone").isNull(), F.col(f"row.`{text_col}`"))
                    .otherwise(F.array_join(kept, "\n")).alias("kept_text"), n_lines.alias("n_lines"),
                    F.when(F.col("gone").isNull(), 0).otherwise(F.size(F.filter("gone", lambda g: g)))
                    .alias("n_removed")))
