"""Mix sources to target weights by Pareto order sampling.

Every source gets a target number of words. Its documents first get the whole copies
that the target covers. For the rest, each document has a random number u and an
inclusion probability p, and documents are taken by rising odds(u) / odds(p) until the
source's remaining words are used up. Longer documents have a higher p, because they hold
more context.

Everything per row is one comparison with its source's threshold. The thresholds come
from a histogram over the ranks, so no source is ever sorted as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrolake.llm.common import broadcast_if_small, settled, whole_row, word_count

RANK_CELLS = 1 << 14
HALF_LENGTH = 256  # words of a document halfway between the least and the most likely ones


def source_targets(sizes: DataFrame, weights: Sequence[float], total_ratio: float,
                   max_ratio: float) -> DataFrame:
    """Return ``source``, ``source_size``, ``target`` and ``mean_length`` for every source of ``sizes``.

    Sources take the weights in turn, by code point with NULL last, and share
    ``total_ratio`` of all words. A target stops at ``max_ratio`` times its source's
    words; what is over goes to the others by weight. That fixed point is a water level:
    each target is the smaller of its cap and its weight times one common level.
    """
    # Whole numbers add up to the same sum in any order, so reruns agree.
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * _length()).alias("lengths"))
              .withColumn("mean_length", F.coalesce(F.try_divide("lengths", "source_size"), F.lit(0.0))))
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    everyone = Window.partitionBy(F.lit(0))
    by_fill = everyone.orderBy(F.col("cap") / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    filled = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everyone) * total_ratio
              - F.coalesce(F.sum("cap").over(filled), F.lit(0.0))) / F.sum("weight").over(rest))
    return (totals.withColumns({"weight": weight, "cap": F.col("source_size") * float(max_ratio)})
            .withColumn("level", level)
            .select("source", "source_size", "mean_length",
                    F.least("cap", F.col("weight") * F.max("level").over(everyone)).alias("target")))


def _length() -> Column:
    """A document's length on a scale from 0 to 1000."""
    return F.floor(F.col("size") * 1000 / (F.col("size") + HALF_LENGTH))


def inclusion_chance() -> Column:
    """A document's inclusion probability, between r * r and r * (2 - r) for its source's ``chance`` r.

    Weighted by words, the probabilities of a source average to r, so its sample has the
    expected number of words.
    """
    r = F.col("chance")
    return r * (1 + (1 - r) * (_length() - F.col("mean_length")) / 1000)


def _rank(seed: int) -> Column:
    """odds(u) / odds(p), squeezed from (0, infinity) to (0, 1) with the order kept."""
    u = (F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    p = F.greatest(inclusion_chance(), F.lit(1e-9))
    odds = u / (1 - u) / (p / (1 - p))
    return odds / (1 + odds)


def plan_copies(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), total_ratio: float = 1.5,
                max_ratio: float = 2.0, seed: int = 7) -> DataFrame:
    """Return one row per source that says which documents to take and how often.

    ``sizes`` has ``id``, ``source``, ``size``. A document is taken ``whole`` times, and
    once more if its (rank, id) is not above (``rank_to``, ``id_to``), if it is one of the
    later documents that still fit (``filled``), or if it is the one ``closing`` document
    whose size best fills the words still missing.
    """
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    plan = settled(source_targets(sizes, weights, total_ratio, max_ratio)
                   .withColumn("whole", F.floor(ratio))
                   .withColumn("chance", F.least(ratio - F.col("whole"), F.lit(1 - 1e-9)))
                   .withColumn("words", F.col("target") - F.col("whole") * F.col("source_size")))

    # The cell of ranks in which each source's words run out.
    up_to = Window.partitionBy("source").orderBy("cell")
    edge = (_ranked(sizes, plan, seed).groupBy("source", "cell")
            .agg(F.sum("size").alias("n"), F.first("words").alias("words"))
            .withColumn("before", F.sum("n").over(up_to) - F.col("n"))
            .filter(F.col("before") <= F.col("words"))
            .groupBy("source").agg(F.max(F.struct("cell", "before")).alias("edge")))
    plan = settled(_by_source(plan, edge))

    # Inside that cell, the last document that still fits.
    in_cell = Window.partitionBy("source").orderBy("rank", "id")
    last = (_ranked(sizes, plan, seed).filter(F.col("cell") == F.col("edge.cell"))
            .withColumn("upto", F.col("edge.before") + F.sum("size").over(in_cell))
            .filter(F.col("upto") <= F.col("words"))
            .groupBy("source").agg(F.max(F.struct("rank", "id", "upto")).alias("last")))
    plan = settled(_by_source(plan, last)
                   .withColumn("rank_to", F.coalesce("last.rank", F.col("edge.cell") / RANK_CELLS))
                   .withColumn("id_to", F.col("last.id"))
                   .withColumn("missing", F.col("words") - F.coalesce("last.upto", "edge.before", F.lit(0))))

    plan = settled(_by_source(plan, _filling(_ranked(sizes, plan, seed)))
                   .withColumn("missing", F.coalesce("fill.missing", "missing"))
                   .withColumn("filled", F.col("fill.taken")))

    # One more document closes the gap that whole documents leave.
    off = F.abs(F.col("size") - F.col("missing"))
    closing = (_ranked(sizes, plan, seed).filter(~_in_sample() & ~_is_filled() & (off < F.col("missing")))
               .groupBy("source").agg(F.min(F.struct(off.alias("off"), "rank", "id", "size")).alias("closing")))
    return settled(_by_source(plan, closing).select(
        "source", "source_size", "target", "mean_length", "whole", "chance", "rank_to", "id_to", "filled", "closing"))


def _filling(ranked: DataFrame) -> DataFrame:
    """Per source, go on by rank past documents that do not fit and take those that do.

    Returns ``fill``: the words still ``missing``, and the documents ``taken``. Of one size,
    at most missing / size documents fit, so few candidates are left to go through.
    """
    fits = (ranked.filter(~_in_sample() & (F.col("size") <= F.col("missing")) & F.col("id").isNotNull())
            .groupBy("source", "missing", "size", "rank", "id").agg(F.sum("size").alias("words"))
            .withColumn("part", F.pmod(F.xxhash64("id"), F.lit(64))))
    for keys in (["source", "words", "part"], ["source", "words"]):
        nth = F.row_number().over(Window.partitionBy(*keys).orderBy("rank", "id"))
        fits = fits.withColumn("nth", nth).filter(F.col("nth") * F.col("words") <= F.col("missing"))
    fits = (fits.groupBy("source").agg(F.first("missing").alias("gap"),
                                       F.array_sort(F.collect_list(F.struct("rank", "id", "size", "words"))).alias("fits")))

    def take(so_far: Column, doc: Column) -> Column:
        more = F.struct((so_far["missing"] - doc["words"]).alias("missing"),
                        F.concat(so_far["taken"], F.array(doc)).alias("taken"))
        return F.when(doc["words"] <= so_far["missing"], more).otherwise(so_far)

    start = F.struct(F.col("gap").cast("double").alias("missing"), F.filter("fits", lambda _: F.lit(False)).alias("taken"))
    return fits.select("source", F.aggregate("fits", start, take).alias("fill"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: Sequence[float] = (5, 2, 1), total_ratio: float = 1.5, max_ratio: float = 2.0,
        seed: int = 7) -> DataFrame:
    """Return ``row`` (all columns of ``docs``), ``size``, ``source_size``, ``target``, ``copies``.

    ``copies`` is how often the mix takes the document, 0 included, and never over
    ``max_ratio`` rounded up. Whole documents are taken, so a source misses its target
    by less than the smallest document left. The same input and seed give the same
    mix. NULL text has size 0; NULL is a source of its own; rows that repeat an
    identifier are ranked together. An empty table gives no rows.
    """
    def sized(text_row):
        return docs.select(text_row.alias("row"), F.col(f"`{id_col}`").alias("id"),
                           F.col(f"`{source_col}`").alias("source"),
                           word_count(F.col(f"`{text_col}`")).alias("size"))

    plan = plan_copies(settled(sized(F.lit(None)).drop("row")), weights, total_ratio, max_ratio, seed)
    extra = _in_sample() | _is_filled() | F.coalesce((F.col("closing.id") == F.col("id"))
                                      & (F.col("closing.size") == F.col("size")), F.lit(False))
    return (_by_source(sized(whole_row(docs)), broadcast_if_small(plan))
            .withColumn("rank", _rank(seed))
            .select("row", "size", "source_size", "target",
                    F.when(F.col("size") == 0, F.lit(0))
                    .otherwise(F.col("whole") + (extra & (F.col("chance") > 0)).cast("int"))
                    .cast("int").alias("copies")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """Return the mix itself: the rows of ``docs``, each as often as ``mix`` takes it."""
    return (mix(docs, **options).filter(F.col("copies") > 0)
            .select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*"))


def _ranked(sizes: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    return (_by_source(sizes, broadcast_if_small(plan))
            .filter((F.col("chance") > 0) & (F.col("size") > 0))
            .withColumn("rank", _rank(seed))
            .withColumn("cell", F.floor(F.col("rank") * RANK_CELLS)))


def _in_sample() -> Column:
    return F.coalesce((F.col("rank") < F.col("rank_to"))
                      | ((F.col("rank") == F.col("rank_to")) & (F.col("id") <= F.col("id_to"))), F.lit(False))


def _is_filled() -> Column:
    return F.coalesce(F.exists("filled", lambda d: (d["id"] == F.col("id")) & (d["size"] == F.col("size"))), F.lit(False))


def _by_source(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Left join on ``source``, where NULL matches NULL."""
    plan = plan.withColumnRenamed("source", "plan_source")
    return rows.join(plan, F.col("source").eqNullSafe(F.col("plan_source")), "left").drop("plan_source")
