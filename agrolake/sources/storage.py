"""Batch layout and sinks.

Layers live under four roots (raw, bronze, silver, gold), each
``<root>/<domain>/date=<execution_date>``. A batch is the unit of work and of
replacement: writing one overwrites that batch folder only, so reruns are
idempotent and neighbouring batches are never touched. Gold tables go one
folder per table under the batch, so jobs that share a batch folder never
replace each other's tables. Paths go through Hadoop's FileSystem API, so the
same code works on local disk, HDFS or an object store.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from agrolake.session import env_root, in_parallel

_DOMAIN_NAME = re.compile(r"^[a-z][a-z0-9_]*$")
_ISO_DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def validate_date(execution_date: str) -> str:
    """Return the date if it is a real ISO calendar date, else raise ValueError.

    Runs before any path is built, so text such as ``../x`` never reaches storage.
    """
    if not isinstance(execution_date, str) or not _ISO_DATE.match(execution_date):
        raise ValueError(f"execution date must be YYYY-MM-DD, got {execution_date!r}")
    dt.date.fromisoformat(execution_date)
    return execution_date


def validate_domain(domain: str) -> str:
    if not isinstance(domain, str) or not _DOMAIN_NAME.match(domain):
        raise ValueError(f"invalid domain name {domain!r}")
    return domain


@dataclass(frozen=True)
class Layout:
    """Roots of the four layers."""

    raw: str
    bronze: str
    silver: str
    gold: str

    @classmethod
    def under(cls, base: str) -> "Layout":
        base = base.rstrip("/")
        return cls(f"{base}/raw", f"{base}/bronze", f"{base}/silver", f"{base}/gold")

    @classmethod
    def from_env(cls, base: str) -> "Layout":
        """Roots from RAW_BASE, BRONZE_BASE, SILVER_BASE, GOLD_BASE, defaulting under base."""
        d = cls.under(base)
        return cls(env_root("RAW_BASE", d.raw), env_root("BRONZE_BASE", d.bronze),
                   env_root("SILVER_BASE", d.silver), env_root("GOLD_BASE", d.gold))

    def domain_dir(self, layer: str, domain: str) -> str:
        return f"{getattr(self, layer).rstrip('/')}/{validate_domain(domain)}"

    def batch_dir(self, layer: str, domain: str, execution_date: str) -> str:
        return f"{self.domain_dir(layer, domain)}/date={validate_date(execution_date)}"

    def gold_table_dir(self, domain: str, table: str, execution_date: str | None) -> str:
        if execution_date is None:
            return f"{self.domain_dir('gold', domain)}/{table}"
        return f"{self.batch_dir('gold', domain, execution_date)}/{table}"


def write_batch(df: DataFrame, path: str) -> None:
    """Replace one batch folder with df as Parquet (an empty df leaves an empty, readable batch)."""
    df.write.mode("overwrite").parquet(path)


def write_batches(rows: DataFrame, folder: str) -> None:
    """Replace the batch of every ``execution_date`` in ``rows`` in one write; other batches stay."""
    (rows.withColumnRenamed("execution_date", "date").write.mode("overwrite").option("compression", "zstd")
     .option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(folder))


def read_batch(spark: SparkSession, path: str | list[str], schema=None) -> DataFrame:
    """Read one Parquet batch (or several), optionally through an expected schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*([path] if isinstance(path, str) else path))


def read_history(spark: SparkSession, domain_dir: str) -> DataFrame:
    """Every batch of a domain; partition discovery adds the ``date`` column."""
    return (spark.read.option("basePath", domain_dir)
            .option("recursiveFileLookup", "false").parquet(f"{domain_dir}/date=*"))


def write_kpi_tables(tables: dict[str, DataFrame], layout: Layout, domain: str,
                     execution_date: str | None, parallel: int = 4) -> None:
    """Replace each named KPI table (dated or undated).

    The tables are independent, so their writes are submitted as concurrent
    Spark jobs from a small thread pool; each job still replaces only its own
    table folder. Replacement is per table, not atomic across tables, and the
    first failure is raised after the other writes finish.
    """
    jobs = [lambda name=name, table=table: table.write.mode("overwrite").parquet(
        layout.gold_table_dir(domain, name, execution_date)) for name, table in tables.items()]
    in_parallel(jobs, parallel)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a small folder; none if it does not exist."""
    fs, hpath = _fs(spark, folder)
    return [f.getPath().getName() for f in fs.listStatus(hpath)] if fs.exists(hpath) else []


def folder_size(spark: SparkSession, folder: str) -> int:
    """Bytes of all files in a folder."""
    fs, hpath = _fs(spark, folder)
    return int(fs.getContentSummary(hpath).getLength())


def data_files(spark: SparkSession, folder: str) -> list[str]:
    """Full paths of a folder's data files; names that start with ``_`` or a dot are no data."""
    fs, hpath = _fs(spark, folder)
    return [f.getPath().toString() for f in fs.listStatus(hpath)
            if f.isFile() and not f.getPath().getName().startswith(("_", "."))]


def first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a text file, without reading the rest; None if the file is empty."""
    fs, hpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()


def rename_new(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder to a name that must still be free."""
    fs, hpath = _fs(spark, path)
    target = _fs(spark, new_path)[1]
    if fs.exists(target) or not fs.rename(hpath, target):
        raise FileExistsError(f"{new_path} was written by another job")


def place_tables(spark: SparkSession, staged: str, place: Callable[[str], str]) -> set[str]:
    """Move each ``date=`` folder in ``staged`` to ``place(date)``, which must still be free; returns the dates."""
    dates = {n.removeprefix("date=") for n in file_names(spark, staged) if n.startswith("date=")}
    for date in dates:
        write_text(spark, f"{staged}/date={date}/_SUCCESS", "")
        fs, target = _fs(spark, place(date))
        fs.mkdirs(target.getParent())
        rename_new(spark, f"{staged}/date={date}", place(date))
    return dates


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a manifest) through the Hadoop FileSystem API."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file (a manifest) through the Hadoop FileSystem API."""
    fs, hpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
