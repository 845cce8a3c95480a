"""A keyed table in buckets, with immutable versions and numbered pointers, the last being current.

A version is a small list of the folder that holds each bucket. An upsert reads and rewrites
only the buckets that its keys fall into, in a folder of its own, and then adds a pointer to the
new list by renaming a complete file. A reader always sees a complete version, and a job stopped
at any moment leaves the previous one current. Used where a table is updated batch by batch
(streaming upserts).

A merged history, whose content follows from all rows ever added, is kept in layers instead:
``add`` writes a batch beside the older ones and settles them only now and then.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce
from typing import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from agrolake.sources.storage import file_names, folder_size, read_batch, read_text, rename_new, write_text

POINTERS = "_versions"
BUCKET = "__bucket"
UNSETTLED = 4  # how many times the lowest layer's size the layers above it may reach


def _last_pointer(spark: SparkSession, table_dir: str) -> int:
    names = file_names(spark, f"{table_dir.rstrip('/')}/{POINTERS}")
    return max((int(n) for n in names if n.isdigit()), default=0)


def _version(spark: SparkSession, table_dir: str, pointer: int) -> dict:
    """``schema`` of the table and ``folders``: the folder of each bucket."""
    if not pointer:
        return {"schema": None, "folders": {}}
    return json.loads(read_text(spark, f"{table_dir.rstrip('/')}/{POINTERS}/{pointer}"))


def _read(spark: SparkSession, table_dir: str, version: dict, folders: Sequence[str]) -> DataFrame:
    schema = StructType.fromJson(version["schema"])
    if not folders:
        return spark.createDataFrame([], schema)
    return read_batch(spark, [f"{table_dir.rstrip('/')}/{f}" for f in folders], schema)


def bucket_folders(spark: SparkSession, table_dir: str) -> dict[str, str]:
    """The folder that currently holds each bucket."""
    return _version(spark, table_dir, _last_pointer(spark, table_dir))["folders"]


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    version = _version(spark, table_dir, _last_pointer(spark, table_dir))
    return _read(spark, table_dir, version, sorted(version["folders"].values())) if version["schema"] else None


def hashed(keys: Sequence[str], buckets: int) -> Column:
    """Even buckets by the hash of the keys; NULL is a value like any other."""
    return F.pmod(F.hash(*keys), F.lit(buckets)).cast("string")


def month(column: str) -> Column:
    """A bucket for each calendar month, for tables whose updates concern recent times."""
    return F.coalesce(F.date_format(column, "yyyy-MM"), F.lit("none"))


def _publish(spark: SparkSession, root: str, last: int, folder: str, version: dict) -> None:
    pointer = f"{root}/{POINTERS}/{folder}.new"
    write_text(spark, pointer, json.dumps(version))
    rename_new(spark, pointer, f"{root}/{POINTERS}/{last + 1}")


def add(spark: SparkSession, table_dir: str, rows: DataFrame, settle: Callable[[DataFrame], DataFrame]) -> None:
    """Add rows to a table whose content is ``settle`` of all rows ever added; readers apply it too.

    ``settle`` must give the same for any order of rows, for repeated rows and for its own output.
    The rows become a layer of their own. Once the upper layers reach ``UNSETTLED`` times the
    lowest, the next call settles all of them into one. So what is written grows with the rows
    added and not with the table's size at each call. Raises an error if another job published a
    version in the meantime.
    """
    root, last = table_dir.rstrip("/"), _last_pointer(spark, table_dir)
    current, folder = _version(spark, table_dir, last), f"v={uuid.uuid4().hex}"
    layers, sizes = list(current["folders"].values()), current.get("sizes", [])
    if sum(sizes[1:]) >= UNSETTLED * sum(sizes[:1]):
        rows = settle(_read(spark, root, current, layers).unionByName(rows) if layers else rows)
        layers, sizes = [], []
    rows.write.option("compression", "zstd").parquet(f"{root}/{folder}")
    _publish(spark, root, last, folder, {
        "schema": rows.schema.jsonValue(), "folders": {str(i): f for i, f in enumerate([*layers, folder])},
        "sizes": [*sizes, folder_size(spark, f"{root}/{folder}")]})


def upsert(spark: SparkSession, table_dir: str, rows: DataFrame, keys: Sequence[str],
           bucket: Column | None = None, buckets: int = 16) -> None:
    """Replace the rows whose keys appear in ``rows`` and add the new keys (NULL keys match NULL).

    ``bucket`` must depend on the keys alone and stay the same for the table's life. Raises an
    error if another job published a version in the meantime.
    """
    bucket = hashed(keys, buckets) if bucket is None else bucket
    root, last = table_dir.rstrip("/"), _last_pointer(spark, table_dir)
    current, folder = _version(spark, table_dir, last), f"v={uuid.uuid4().hex}"
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        touched = {r[0] for r in rows.select(bucket).distinct().collect()}  # at most the number of buckets
        old = _read(spark, root, {"schema": current["schema"] or rows.schema.jsonValue()},
                    [f for b, f in current["folders"].items() if b in touched])
        same = reduce(lambda a, b: a & b, [old[k].eqNullSafe(rows[k]) for k in keys])
        content = old.join(rows, same, "left_anti").unionByName(rows)
        # Rebalancing gathers each bucket in few files and splits one too large for a task.
        (content.withColumn(BUCKET, bucket).hint("rebalance", F.col(BUCKET))
         .write.partitionBy(BUCKET).parquet(f"{root}/{folder}"))
    finally:
        rows.unpersist()
    prefix = f"{BUCKET}="
    written = {n.removeprefix(prefix): f"{folder}/{n}" for n in file_names(spark, f"{root}/{folder}") if n.startswith(prefix)}
    kept = {b: f for b, f in current["folders"].items() if b not in touched}
    _publish(spark, root, last, folder, {"schema": content.schema.jsonValue(), "folders": kept | written})
