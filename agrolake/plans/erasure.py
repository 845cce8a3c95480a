"""Erase producers who ask for it from the stored layers of supply and seed data.

Rows stay, so every total stays; only the name goes. A batch is rewritten only if it holds a
name. Erased batches are first stored in full beside the layer and then put in place of the old
ones. A job stopped at any moment can run again: it first completes what is stored there.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.operators.kpis import compute
from agrolake.plans import seed, supplies
from agrolake.plans.pipeline import CSV_OPTIONS, read_silver, read_silver_history
from agrolake.session import in_parallel
from agrolake.sources.landing import raw_schema
from agrolake.sources.manifests import read_manifest, write_manifest
from agrolake.sources.storage import Layout, file_names, path_exists, write_kpi_tables, write_text

ERASED = "BORRADO"
DOMAINS = ("insumos", "semillero")
LAYERS = ("raw", "bronze", "silver")
READY = "_ready"


def names_producer(column: str, names: Sequence[str]) -> Column:
    """Whether the text is one of ``names``, or starts with one that a space follows. Text is compared exactly."""
    text = F.col(column)
    return F.coalesce(reduce(lambda a, b: a | b, [text.startswith(f"{n} ") for n in names], text.isin(list(names))), F.lit(False))


def _batches(spark: SparkSession, folder: str) -> list[str]:
    return sorted(n.removeprefix("date=") for n in file_names(spark, folder) if n.startswith("date="))


def _read(spark: SparkSession, folder: str, domain: str, raw: bool) -> DataFrame:
    if raw:
        return spark.read.schema(f"{raw_schema(domain)}, `date` string").options(**CSV_OPTIONS).csv(folder)
    return spark.read.parquet(folder).withColumn("date", F.col("date").cast("string"))


def _write(rows: DataFrame, folder: str, raw: bool, replace: str) -> None:
    """Write batches; ``replace`` is ``static`` for the whole folder or ``dynamic`` for the batches in ``rows``."""
    out = rows.write.mode("overwrite").option("partitionOverwriteMode", replace).partitionBy("date")
    out.options(**CSV_OPTIONS).csv(folder) if raw else out.parquet(folder)


def _put_in_place(spark: SparkSession, folder: str, staged: str, domain: str, raw: bool) -> None:
    """Replace batches by those that are complete in ``staged``, then empty it. Doing it again changes nothing."""
    if not path_exists(spark, f"{staged}/{READY}"):
        return
    _write(_read(spark, staged, domain, raw), folder, raw, "dynamic")
    if raw:
        for date in _batches(spark, staged):
            write_manifest(spark, f"{folder}/date={date}", read_manifest(spark, f"{staged}/date={date}"))
    spark.createDataFrame([], "date string").write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(staged)


def erase_in_layer(spark: SparkSession, folder: str, staged: str, domain: str, names: Sequence[str],
                   raw: bool = False) -> list[tuple[str, int, int]]:
    """Erase ``names`` from all batches in ``folder``; returns date, rows and replaced rows of each batch with rows."""
    _put_in_place(spark, folder, staged, domain, raw)
    if not _batches(spark, folder):
        return []
    named = names_producer("destino", names)

    def counted() -> dict[str, tuple[int, int]]:  # one small row for each batch
        return {r["date"]: (r["n"], r["named"]) for r in _read(spark, folder, domain, raw).groupBy("date").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(named).alias("named")).collect()}

    before = counted()
    touched = [date for date, (_, n) in before.items() if n]
    if touched:
        rows = _read(spark, folder, domain, raw).filter(F.col("date").isin(touched))
        _write(rows.withColumn("destino", F.when(named, ERASED).otherwise(F.col("destino"))), staged, raw, "static")
        if raw:
            for date in touched:
                write_manifest(spark, f"{staged}/date={date}", read_manifest(spark, f"{folder}/date={date}"))
        write_text(spark, f"{staged}/{READY}", "")
        _put_in_place(spark, folder, staged, domain, raw)
        if counted() != {date: (n, 0) for date, (n, _) in before.items()}:
            raise RuntimeError(f"{folder} does not hold the same rows without the erased names")
    return [(date, n, replaced) for date, (n, replaced) in before.items()]


def rebuild_gold(spark: SparkSession, layout: Layout, names: Sequence[str]) -> None:
    """Rebuild the KPI tables that list destinations, where they hold a name or were left unfinished."""
    table = supplies.BY_DESTINATION.table
    folders = {d: layout.gold_table_dir("insumos", table, d) for d in _batches(spark, layout.domain_dir("silver", "insumos"))}
    done = {d: f for d, f in folders.items() if path_exists(spark, f"{f}/_SUCCESS")}
    named = set()
    if done:
        date = F.regexp_extract(F.input_file_name(), "/date=([0-9-]+)/", 1)
        named = {r[0] for r in spark.read.schema("destino string").parquet(*done.values())
                 .filter(names_producer("destino", names)).select(date).distinct().collect()}

    def rebuild(date):
        rows = compute(read_silver(spark, layout, "insumos", date), supplies.BY_DESTINATION).drop("execution_date")
        write_kpi_tables({table: rows}, layout, "insumos", date)
    in_parallel([lambda d=d: rebuild(d) for d in folders if d in named or d not in done])

    if _batches(spark, layout.domain_dir("silver", "semillero")):
        folder = layout.gold_table_dir("semillero", seed.BY_BRANCH.table, None)
        if not path_exists(spark, f"{folder}/_SUCCESS") or not spark.read.parquet(folder).filter(
                names_producer("sucursal", names)).isEmpty():
            tables = seed.history_kpis(read_silver_history(spark, layout, "semillero"))
            write_kpi_tables({seed.BY_BRANCH.table: tables[seed.BY_BRANCH.table]}, layout, "semillero", None)


def erase_producers(spark: SparkSession, layout: Layout, names: Sequence[str]) -> DataFrame:
    """Replace the destinations that name one of ``names`` by ``BORRADO`` in every layer, rejected rows included.

    Returns one row per domain, layer and batch that has rows: ``filas``, as many as before, and
    ``borradas``, those replaced by this run. A second run replaces nothing.
    """
    rows = []
    for domain in DOMAINS:
        stores = [(layer, domain) for layer in LAYERS] + [("bronze", f"{domain}_quarantine")]
        done = in_parallel([lambda s=s: erase_in_layer(
            spark, layout.domain_dir(*s), layout.domain_dir(s[0], f"{s[1]}_erasure"), domain, names, s[0] == "raw") for s in stores])
        rows += [(domain, layer, *batch) for (layer, _), batches in zip(stores[:-1], done) for batch in batches]
    rebuild_gold(spark, layout, names)
    return spark.createDataFrame(rows, "domain string, capa string, execution_date string, filas bigint, borradas bigint")
