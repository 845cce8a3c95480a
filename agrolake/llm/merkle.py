"""A Merkle manifest of a dataset: one digest for all of it, and a short proof for every row.

Every row is a leaf. Leaves of one group (a language, say) form a tree, and the groups' roots
form the tree above. At each level a node computes the places of its siblings, an equijoin of
the level with itself brings their digests, and the first node of each run emits the parent.
A row's proof holds the siblings met on its way up, so a copy of the row can be checked
against the root without the other rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrolake.llm.common import settled

NO_STEPS = "array<struct<left: binary, right: binary>>"


def leaf_hash(*fields: Column) -> Column:
    """Digest of a row's values: ``-`` for NULL, else the value's byte count, a colon and the value."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _text(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the siblings of its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(
        F.concat(_text(step["left"]), node, _text(step["right"])), 256))


def proof_hash(proof: Column) -> Column:
    """Digest of all siblings of a proof, level by level from the leaf, left to right."""
    return F.sha2(F.aggregate(proof, F.lit(""), lambda text, step: F.concat(
        text, _text(step["left"]), _text(step["right"]))), 256)


def _numbered(rows: DataFrame, tree: Column, order: Sequence[str]) -> DataFrame:
    """Add ``tree``, ``place`` (from 0 within the tree, by ``order``) and ``size`` of the tree.

    Rows are cut into ranges, so one large tree spreads over many tasks; equal rows too.
    """
    keys = ["tree", *order, "tie"]
    sorted_rows = settled(
        rows.withColumns({"tree": tree, "tie": F.monotonically_increasing_id()})
        .repartitionByRange(*keys).sortWithinPartitions(*keys).drop("tie")
        .withColumn("line", F.monotonically_increasing_id()))
    part = F.shiftright("line", 33).alias("part")
    parts = sorted_rows.groupBy("tree", part).agg(F.min("line").alias("first"), F.count(F.lit(1)).alias("rows"))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("tree", "part", F.sum("rows").over(whole).alias("size"),
                          (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return (sorted_rows.withColumn("part", part).join(starts, ["tree", "part"])
            .withColumn("place", F.col("line") + F.col("shift")).drop("part", "line", "shift"))


def _climb(nodes: DataFrame, arity: int) -> tuple[DataFrame, DataFrame]:
    """Hash trees up to their roots.

    ``nodes`` has ``tree``, ``place``, ``size`` and ``digest`` (binary). Returns the roots
    (``tree``, ``digest``) and the proofs (``tree``, ``place``, ``proof``); a lone node has none.
    """
    largest = nodes.agg(F.max("size")).first()[0] or 0
    roots, levels = nodes.filter("size = 1").select("tree", "digest"), []
    nodes = nodes.filter("size > 1")
    while largest > 1:
        run = F.floor(F.col("place") / arity)
        # Offset 0 finds the node itself. Places after the last node find nothing.
        offsets = F.explode(F.sequence(F.lit(0), F.lit(arity - 1)))
        asking = nodes.select("tree", "place", "size", offsets.alias("offset")).withColumn(
            "sibling", run * arity + (F.col("place") + F.col("offset")) % arity)
        found = (asking.join(nodes.select("tree", F.col("place").alias("sibling"), "digest"), ["tree", "sibling"])
                 .groupBy("tree", "place", "size")
                 .agg(F.sort_array(F.collect_list(F.struct("sibling", "digest"))).alias("run")))

        def joined(part):
            return F.aggregate(part, F.lit("").cast("binary"), lambda text, node: F.concat(text, node["digest"]))

        level = settled(found.select(
            "tree", "place", "size",
            joined(F.filter("run", lambda n: n["sibling"] < F.col("place"))).alias("left"),
            joined(F.filter("run", lambda n: n["sibling"] > F.col("place"))).alias("right"),
            F.when(F.col("place") % arity == 0, F.unhex(F.sha2(_text(joined(F.col("run"))), 256))).alias("parent")))
        levels.append(level)
        above = level.filter("parent IS NOT NULL").select(
            "tree", run.alias("place"), F.ceil(F.col("size") / arity).alias("size"), F.col("parent").alias("digest"))
        roots = roots.unionByName(above.filter("size = 1").select("tree", "digest"))
        nodes, largest = above.filter("size > 1"), -(-largest // arity)

    proofs = nodes.select("tree", "place", F.array().cast(NO_STEPS).alias("proof"))
    for level in reversed(levels):
        upper = proofs.select("tree", F.col("place").alias("run"), F.col("proof").alias("upper"))
        proofs = (level.withColumn("run", F.floor(F.col("place") / arity)).join(upper, ["tree", "run"], "left")
                  .select("tree", "place", F.concat(F.array(F.struct("left", "right")),
                                                    F.coalesce("upper", F.array().cast(NO_STEPS))).alias("proof")))
    return roots, proofs


def build_manifest(docs: DataFrame, fields: Sequence[str], id_col: str = "doc_id", group_col: str = "lang",
                   keep: Sequence[str] = (), arity: int = 8) -> DataFrame:
    """Return ``id``, ``kept`` (a struct of the ``keep`` columns), ``leaf``, ``subroot``, ``root``, ``proof``.

    ``fields`` are the columns that a leaf covers. Within a group, leaves ascend by identifier
    (NULL first), then by digest, so the order of the input does not matter. Groups ascend by
    value, NULL first and a group of its own. Runs of ``arity`` nodes make a parent. Repeated
    rows are leaves of their own. NULL and empty text differ. An empty table gives no rows.

    To check a copy of the rows later, join it to the manifest by identifier and compare
    ``fold(leaf_hash(...), proof)`` with ``root``.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in keep]) if keep else F.lit(None).cast("string")
    leaves = settled(docs.select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{group_col}`").alias("group"), kept.alias("kept"),
        F.unhex(leaf_hash(*[F.col(f"`{c}`") for c in fields])).alias("digest")))
    groups = (_numbered(leaves.select("group").distinct(), F.lit(0), ["group"])
              .select("group", F.col("place").alias("group_place"), F.col("size").alias("groups")))
    same = leaves["group"].eqNullSafe(groups["group"])
    placed = settled(_numbered(leaves.join(groups, same).select("id", "kept", "digest", "group_place", "groups"),
                               F.col("group_place"), ["id", "digest"]))

    subroots, proofs = _climb(placed.select("tree", "place", "size", "digest"), arity)
    tops = settled(subroots.join(groups.select(F.col("group_place").alias("tree"), "groups"), "tree"))
    roots, top_proofs = _climb(tops.select(F.lit(0).alias("tree"), F.col("tree").alias("place"),
                                           F.col("groups").alias("size"), "digest"), arity)
    root, none = roots.first(), F.array().cast(NO_STEPS)
    per_group = (tops.join(top_proofs.select(F.col("place").alias("tree"), F.col("proof").alias("top")), "tree", "left")
                 .select("tree", _text("digest").alias("subroot"), F.coalesce("top", none).alias("top")))
    return (placed.join(proofs, ["tree", "place"], "left").join(per_group, "tree")
            .select("id", "kept", _text("digest").alias("leaf"), "subroot",
                    F.lit(bytes(root["digest"]).hex() if root else None).cast("string").alias("root"),
                    F.concat(F.coalesce("proof", none), "top").alias("proof")))
