"""Session helpers.

The jobs never create a session on their own; the caller owns it. ``build_session``
is a convenience for command-line runs and tests: it pins the session time zone
to UTC (raw times have no zone and are read as UTC) and turns on adaptive query
execution so shuffle partition counts, skewed joins and broadcast decisions are
re-planned from runtime sizes.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from typing import Callable, Sequence, TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "agrolake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings every job relies on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names.

    Iterative jobs cut their lineage with ``DataFrame.checkpoint()``, which writes to this
    folder. It must be on storage that every executor can reach: ``spark.checkpoint.dir``,
    or else a folder in the session's warehouse.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints")
    return sc.getCheckpointDir()


def env_root(name: str, default: str) -> str:
    """Return a layer root from the environment (RAW_BASE, BRONZE_BASE, ...)."""
    return os.environ.get(name, default)


def in_parallel(tasks: Sequence[Callable[[], T]], workers: int = 4) -> list[T]:
    """Run independent driver-side steps (each submitting its own Spark jobs) concurrently.

    One session serves many threads, so independent writes or per-domain runs
    overlap their scheduling and use idle executor slots. Results come back in
    task order; the first failure is raised after every task has finished.
    """
    if workers <= 1 or len(tasks) <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = [pool.submit(task) for task in tasks]
    return [f.result() for f in futures]
