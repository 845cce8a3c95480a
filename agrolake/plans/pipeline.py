"""Layered batch runs on storage: land raw, bronze, silver, gold.

Each step reads one batch (a ``date=`` folder), applies the same DataFrame
transforms as the query functions of the domain modules, checks the batch
against its empty-table policy *before* writing (so a failed check leaves the
previous output intact) and replaces only that batch folder. Running a step
again gives the same folder, and other batches are never touched.

Where these runs write is the caller's choice: a ``Layout`` of four roots, for
example on the cluster's shared storage.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from functools import lru_cache
from typing import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from agrolake.operators import rules as R
from agrolake.operators.kpis import compute
from agrolake.operators.quality import FAIL, IGNORE, WARN, EmptyBatchError, check_not_empty
from agrolake.plans import cattle, grain, seed, supplies, swine, trucks, vet
from agrolake.plans.domains import plan
from agrolake.session import checkpoint_dir, in_parallel
from agrolake.sources import manifests as M
from agrolake.sources import versioned
from agrolake.sources.landing import DOMAINS, LANDING_COLUMNS, landing_schema, raw_columns, raw_schema
from agrolake.sources.storage import (
    Layout, file_names, place_tables, read_batch, read_history, validate_date, validate_domain, write_batch, write_batches,
    write_kpi_tables,
)

log = logging.getLogger(__name__)

# Text must survive landing exactly: the writer trims padding unless told not to.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# Times keep their microseconds, and an instant says that it is in UTC.
FILE_OPTIONS = {"csv": CSV_OPTIONS, "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}}

# Empty-table policy of each domain: (bronze input, silver input, silver output, gold input).
EMPTY_POLICY = {
    "cerdos": (FAIL, IGNORE, FAIL, FAIL),
    "camiones": (WARN, IGNORE, FAIL, FAIL),
    "cereales": (WARN, FAIL, FAIL, FAIL),
    "ganaderia": (WARN, FAIL, FAIL, FAIL),
    "insumos": (WARN, FAIL, FAIL, FAIL),
    "semillero": (IGNORE, IGNORE, IGNORE, IGNORE),
    "veterinaria": (IGNORE, IGNORE, IGNORE, IGNORE),
}


def work_layout(spark: SparkSession) -> Layout:
    """A fresh layout under the session's shared work or checkpoint folder."""
    base = spark.conf.get("agrolake.work.dir", None) or f"{checkpoint_dir(spark).rstrip('/')}/agrolake-work"
    return Layout.under(f"{base}/{uuid.uuid4().hex}")


def _text_schema(columns) -> str:
    return ", ".join(f"`{c}` string" for c in columns)


# ---------------------------------------------------------------- raw landing

def land_raw_batches(raw: DataFrame, layout: Layout, domain: str, producer: str,
                     fmt: str = "csv", schema_version: str = "v1", empty_dates=()) -> DataFrame:
    """Write every execution date of ``raw`` as a batch folder, then its manifest.

    Data goes out in one distributed write partitioned by date (only the dates
    present are replaced); the rows of each written batch are then counted by
    reading the files back, and each manifest is written last with that count.
    Returns the manifests as rows.

    ``empty_dates`` are batches to land even when ``raw`` holds no row for them:
    a partitioned write cannot replace a partition it has no rows for, so each
    is written as its own empty folder (header only for CSV) with a manifest of
    zero rows.
    """
    if fmt not in M.READABLE_FORMATS:
        raise ValueError(f"cannot land format {fmt!r}; use one of {list(M.READABLE_FORMATS)}")
    spark = raw.sparkSession
    columns = raw_columns(validate_domain(domain))
    root = layout.domain_dir("raw", domain)
    out = raw.select(*columns, F.col("execution_date").alias("date"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date")
     .options(**FILE_OPTIONS[fmt]).format(fmt).save(root))
    for date in empty_dates:
        (spark.createDataFrame([], raw_schema(domain)).coalesce(1).write.mode("overwrite")
         .options(**FILE_OPTIONS[fmt]).format(fmt).save(layout.batch_dir("raw", domain, date)))
    # Count only the batches written now: the date filter prunes every other
    # batch folder of the domain, so landing never re-reads the raw history.
    dates = sorted({r[0] for r in out.select("date").distinct().collect()} | set(empty_dates))
    written = (spark.read.schema(f"{raw_schema(domain)}, `date` string").options(**FILE_OPTIONS[fmt])
               .format(fmt).load(root).filter(F.col("date").isin(dates)))
    counts = written.groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
    generated_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat()
    landed = raw.select(F.col("execution_date").alias("date")).unionByName(
        spark.createDataFrame([(d,) for d in empty_dates], "date string")).distinct()
    manifest_rows = landed.join(counts, "date", "left").select(
        F.lit(domain).alias("domain"), F.col("date").alias("execution_date"),
        F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"), F.lit(producer).alias("generator"),
        F.lit(generated_at).alias("generated_at"), F.lit(schema_version).alias("schema_version"),
        F.lit(fmt).alias("format"))
    # One small row per batch: the manifests themselves are written from the driver.
    for m in manifest_rows.collect():
        M.write_manifest(spark, layout.batch_dir("raw", domain, m["execution_date"]), m.asDict())
    return manifest_rows


def read_raw_batch(spark: SparkSession, layout: Layout, domain: str, execution_date: str,
                   formats=("csv",)) -> tuple[DataFrame, dict]:
    """A raw batch in the format its manifest names, with its columns checked.

    Fails before anything is read when the manifest is missing, lacks a key or
    names a format outside ``formats``. CSV headers are checked against the
    expected columns, so swapped columns fail the read instead of shifting.
    """
    batch_dir = layout.batch_dir("raw", domain, execution_date)
    manifest = M.validate_manifest(M.read_manifest(spark, batch_dir), formats)
    columns = LANDING_COLUMNS[domain]
    reader = spark.read.schema(_text_schema(columns))
    if manifest["format"] == "csv":
        df = reader.options(**CSV_OPTIONS).option("enforceSchema", "false").csv(batch_dir)
    else:
        df = reader.json(batch_dir)
    return df.withColumn("execution_date", F.lit(execution_date)), manifest


# ---------------------------------------------------------------- layers

def _bronze_and_quarantine(typed: DataFrame, domain: str) -> dict[str, DataFrame]:
    """Rows of the two bronze folders of a domain, from typed rows marked ``__valid``."""
    columns, rules = plan(domain).BRONZE_COLUMNS, plan(domain).bronze_rules()
    parts = {domain: typed.filter("__valid").select(*columns)}
    if rules:
        parts[f"{domain}_quarantine"] = typed.filter(~F.col("__valid")).select(*columns, R.failed_rules(rules).alias("failed_rules"))
    return parts


def run_bronze(spark: SparkSession, layout: Layout, domain: str, execution_date: str) -> dict:
    """Validate one raw batch: replace its bronze batch and its quarantine; returns the counts.

    The typed batch is persisted once; both writes and the counts read that
    copy instead of scanning the raw files three times. Rejected rows keep
    their raw values plus the names of the rules they break.
    """
    validate_date(execution_date)
    module = plan(domain)
    raw, _ = read_raw_batch(spark, layout, domain, execution_date)
    policy = EMPTY_POLICY[domain][0]
    check_not_empty(raw, FAIL if policy == FAIL else IGNORE, f"raw {domain} {execution_date}")
    rules = module.bronze_rules()
    typed = module.bronze_typed(raw).withColumn("__valid", R.all_pass(rules)) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        row = typed.agg(F.count(F.lit(1)).alias("total_rows"),
                        F.count_if("__valid").alias("valid_rows")).first()
        counts = {"total_rows": row["total_rows"], "valid_rows": row["valid_rows"],
                  "rejected_rows": row["total_rows"] - row["valid_rows"]}
        in_parallel([lambda f=folder, r=rows: write_batch(r.drop("execution_date"), layout.batch_dir("bronze", f, execution_date))
                     for folder, rows in _bronze_and_quarantine(typed, domain).items()], 2)
    finally:
        typed.unpersist()
    if counts["valid_rows"] == 0 and policy == WARN:
        log.warning("bronze %s %s: no valid rows; wrote an empty batch", domain, execution_date)
    log.info("bronze %s %s: %s", domain, execution_date, counts)
    return counts


def read_quarantine(spark: SparkSession, layout: Layout, domain: str, execution_date: str) -> DataFrame:
    return read_batch(spark, layout.batch_dir("bronze", f"{domain}_quarantine", execution_date)) \
        .withColumn("execution_date", F.lit(execution_date))


@lru_cache
def bronze_schema(domain: str) -> StructType:
    """Columns and types of a domain's bronze batches: what its bronze job makes of landed text."""
    landed = SparkSession.active().createDataFrame([], landing_schema(domain))
    columns = [c for c in plan(domain).BRONZE_COLUMNS if c != "execution_date"]
    return plan(domain).bronze_typed(landed).select(*columns).schema


def read_bronze(spark: SparkSession, layout: Layout, domain: str, execution_date: str) -> DataFrame:
    """One bronze batch through its declared schema, so extra columns and empty batches read alike."""
    path = layout.batch_dir("bronze", domain, execution_date)
    return read_batch(spark, path, bronze_schema(domain)).withColumn("execution_date", F.lit(execution_date))


def run_silver(spark: SparkSession, layout: Layout, domain: str, execution_date: str) -> dict:
    """Clean one bronze batch and replace its silver batch; checks run before the write.

    The silver rows are computed once: persisted, counted (which also counts
    the bronze rows read, through an observation), checked, then written from
    the persisted copy.
    """
    validate_date(execution_date)
    module = plan(domain)
    _, in_policy, out_policy, _ = EMPTY_POLICY[domain]
    bronze = read_bronze(spark, layout, domain, execution_date)
    check_not_empty(bronze, in_policy, f"bronze {domain} {execution_date}")
    seen = Observation(f"bronze_in_{uuid.uuid4().hex[:8]}")
    silver = module.silver_rows(bronze.observe(seen, F.count(F.lit(1)).alias("n"))) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        silver_rows = silver.count()
        if silver_rows == 0 and out_policy == FAIL:
            raise EmptyBatchError(f"silver {domain} {execution_date} is empty")
        write_batch(silver.drop("execution_date"), layout.batch_dir("silver", domain, execution_date))
    finally:
        silver.unpersist()
    return {"bronze_rows": seen.get["n"], "silver_rows": silver_rows}


def read_silver(spark: SparkSession, layout: Layout, domain: str, execution_date: str) -> DataFrame:
    return read_batch(spark, layout.batch_dir("silver", domain, execution_date)) \
        .withColumn("execution_date", F.lit(execution_date))


def read_silver_history(spark: SparkSession, layout: Layout, domain: str) -> DataFrame:
    """Every silver batch of a domain, with ``execution_date`` from the folder name."""
    df = read_history(spark, layout.domain_dir("silver", domain))
    return df.withColumn("execution_date", F.col("date").cast("string")).drop("date")


GOLD_DEFINITIONS = {
    "cerdos": swine.GOLD_TABLES,
    "camiones": trucks.GOLD_TABLES,
    "cereales": grain.GOLD_TABLES,
    "ganaderia": cattle.GOLD_TABLES,
    "insumos": supplies.GOLD_TABLES,
    "veterinaria": (vet.TOTALS, vet.BY_MEDICINE),
}


# Gold tables that must have rows.
REQUIRED_GOLD = {"cerdos": (swine.FEED_CONVERSION.table, swine.MORTALITY.table, swine.CYCLE_BY_LOT.table)}


def gold_tables(silver: DataFrame, domain: str) -> dict[str, DataFrame]:
    """Every dated KPI table of a domain, for all batches in ``silver``."""
    tables = {k.table: compute(silver, k, per_batch=domain != "veterinaria") for k in GOLD_DEFINITIONS[domain]}
    if domain == "insumos":
        tables[supplies.DAILY_TABLE] = supplies.daily_rows(silver)
    if domain == "cerdos":
        cycle = swine.cycle_by_lot_rows(silver)
        tables[swine.CYCLE_BY_LOT.table] = cycle
        tables[swine.CYCLE_SUMMARY.table] = compute(cycle, swine.CYCLE_SUMMARY)
    return tables


def run_gold(spark: SparkSession, layout: Layout, domain: str, execution_date: str) -> list[str]:
    """Write every KPI table of the domain for one batch (seed KPIs: whole history, undated).

    The swine feed, health and cycle tables must have rows. An empty one keeps its old
    content, and the run fails after the other tables are written. Totals of an empty
    veterinary batch are one row with a count of zero.
    """
    validate_date(execution_date)
    if domain == "semillero":
        tables = seed.history_kpis(read_silver_history(spark, layout, domain))
        write_kpi_tables(tables, layout, domain, None)
        return sorted(tables)
    # Every KPI table of the batch reads the same silver rows: scan them once.
    silver = read_silver(spark, layout, domain, execution_date).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        check_not_empty(silver, EMPTY_POLICY[domain][3], f"silver {domain} {execution_date}")
        tables = gold_tables(silver, domain)
        empty = []
        if domain == "cerdos":
            feed, health = silver.agg(F.count_if(swine.FEED_CONVERSION.where()),
                                      F.count_if(swine.MORTALITY.where())).first()
            empty += [] if feed else [swine.FEED_CONVERSION.table]
            empty += [] if health else [swine.MORTALITY.table]
            empty += [swine.CYCLE_BY_LOT.table, swine.CYCLE_SUMMARY.table] if tables[swine.CYCLE_BY_LOT.table].isEmpty() else []
        write_kpi_tables({name: table.drop("execution_date") for name, table in tables.items() if name not in empty},
                         layout, domain, execution_date)
        if empty:
            raise EmptyBatchError(f"gold {domain} {execution_date}: no rows for {', '.join(empty)}")
    finally:
        silver.unpersist()
    return sorted(tables)


def run_domain(spark: SparkSession, layout: Layout, domain: str, execution_date: str) -> dict:
    """Raw batch to gold for one domain and date, in one session."""
    validate_domain(domain)
    validate_date(execution_date)
    return {
        "bronze": run_bronze(spark, layout, domain, execution_date),
        "silver": run_silver(spark, layout, domain, execution_date),
        "gold": run_gold(spark, layout, domain, execution_date),
    }


def backfill(spark: SparkSession, layout: Layout, domain: str, dates) -> dict[str, dict]:
    """Run a domain for several batches in date order; each date is validated first.

    Every batch is replaced on its own, so a failure stops the backfill with the
    earlier dates done and the failed date's previous output intact.
    """
    checked = sorted(validate_date(d) for d in dates)
    return {d: run_domain(spark, layout, domain, d) for d in checked}


def _bronze_batches(spark: SparkSession, layout: Layout, domain: str, dates: list[str]) -> dict[str, int]:
    """Bronze and quarantine of several raw batches, each in one write; returns the valid rows of each batch done."""
    root, columns = layout.domain_dir("raw", domain), LANDING_COLUMNS[domain]
    raw = (spark.read.schema(_text_schema([*columns, "date"])).options(**CSV_OPTIONS).option("enforceSchema", "false")
           .option("basePath", root).csv([layout.batch_dir("raw", domain, d) for d in dates])
           .withColumnRenamed("date", "execution_date"))
    typed = plan(domain).bronze_typed(raw).withColumn("__valid", R.all_pass(plan(domain).bronze_rules())) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = {r["execution_date"]: r for r in typed.groupBy("execution_date").agg(
            F.count_if("__valid").alias(domain), F.count_if(~F.col("__valid")).alias(f"{domain}_quarantine")).collect()}
        done = [d for d in dates if d in counts or EMPTY_POLICY[domain][0] != FAIL]
        parts = _bronze_and_quarantine(typed, domain)
        in_parallel([lambda f=folder, r=rows: write_batches(r, layout.domain_dir("bronze", f)) for folder, rows in parts.items()], 2)
        # A partitioned write leaves out batches without rows.
        in_parallel([lambda f=folder, r=rows, d=d: write_batch(r.drop("execution_date").limit(0), layout.batch_dir("bronze", f, d))
                     for folder, rows in parts.items() for d in done if d not in counts or not counts[d][folder]])
    finally:
        typed.unpersist()
    return {d: counts[d][domain] if d in counts else 0 for d in done}


def _gold_batches(spark: SparkSession, layout: Layout, domain: str, silver: DataFrame, dates: list[str]) -> set[str]:
    """Every gold table of batches that have none yet, one write for each table; returns the batches that lack a required one."""
    staged = f"{layout.gold.rstrip('/')}/_staged/{uuid.uuid4().hex}"
    ordered = {k.table for k in GOLD_DEFINITIONS[domain] if k.order} | {supplies.DAILY_TABLE}

    def write(name: str, table: DataFrame) -> set[str]:
        write_batches(table if name in ordered else table.hint("rebalance", F.col("execution_date")), f"{staged}/{name}")
        return place_tables(spark, f"{staged}/{name}", lambda date: layout.gold_table_dir(domain, name, date))

    tables = gold_tables(silver.filter(F.col("execution_date").isin(dates)), domain)
    written = dict(zip(tables, in_parallel([lambda n=n, t=t: write(n, t) for n, t in tables.items()])))
    return {d for d in dates for name in REQUIRED_GOLD.get(domain, ()) if d not in written[name]}


def _replace_gold(spark: SparkSession, layout: Layout, domain: str, date: str) -> set[str]:
    """Gold of one batch; returns the batch if it lacks a required table."""
    try:
        run_gold(spark, layout, domain, date)
    except EmptyBatchError:
        return {date}
    return set()


def _run_together(spark: SparkSession, layout: Layout, domain: str, dates: list[str]) -> dict[str, dict]:
    """Run batches of one domain from raw to gold with as many Spark jobs as for one batch; returns outcomes by date."""
    outcomes = {d: {"domain": domain, "execution_date": d, "bronze_rows": 0, "silver_rows": 0, "state": "manifest"} for d in dates}
    readable = []
    for date in dates:
        try:
            M.validate_manifest(M.read_manifest(spark, layout.batch_dir("raw", domain, date)), ("csv",))
            readable.append(date)
        except M.ManifestError as refused:
            log.warning("%s %s stopped: %s", domain, date, refused)
    bronze = _bronze_batches(spark, layout, domain, readable) if readable else {}
    for date, rows in bronze.items():
        outcomes[date].update(bronze_rows=rows, state="silver")
    if not bronze:
        return outcomes

    root = layout.domain_dir("bronze", domain)
    stored = (spark.read.schema(StructType([*bronze_schema(domain), StructField("date", StringType())])).option("basePath", root)
              .parquet(*[layout.batch_dir("bronze", domain, d) for d in bronze]).withColumnRenamed("date", "execution_date"))
    silver = plan(domain).silver_rows(stored).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = {r["execution_date"]: r["count"] for r in silver.groupBy("execution_date").count().collect()}
        # The search for the newest truck rows spreads each batch over all tasks; other domains' rows still lie batch by batch.
        gathered = silver.hint("rebalance", F.col("execution_date")) if domain == "camiones" else silver
        write_batches(gathered, layout.domain_dir("silver", domain))
        for date, rows in counts.items():
            outcomes[date].update(silver_rows=rows, state="ok")
        if EMPTY_POLICY[domain][2] != FAIL:
            for date in bronze.keys() - counts.keys():
                write_batch(silver.drop("execution_date").limit(0), layout.batch_dir("silver", domain, date))
                outcomes[date]["state"] = "ok"
        if domain != "semillero":
            present = set(file_names(spark, layout.domain_dir("gold", domain)))
            old, new = ([d for d in counts if (f"date={d}" in present) == known] for known in (True, False))
            refused = _gold_batches(spark, layout, domain, silver, new) if new else set()
            refused.update(*in_parallel([lambda d=d: _replace_gold(spark, layout, domain, d) for d in old]))
            for date in refused:
                log.warning("%s %s stopped: a gold table has no rows", domain, date)
                outcomes[date]["state"] = "gold"
    finally:
        silver.unpersist()
    return outcomes


def run_batches(spark: SparkSession, layout: Layout, batches: Iterable[tuple[str, str]],
                workers: int = 6) -> list[dict]:
    """Run landed batches (domain, date) from raw to gold, past those that fail; returns each one's outcome.

    ``state`` is ``ok``, or the first layer that refused the batch: ``manifest``, ``silver`` or
    ``gold``. It is ``error`` if a step broke for another reason, which is logged. Rows that a
    layer did not write count as 0. The batches of a domain go through each layer together, so a
    long history takes few Spark jobs. If that breaks, for example on one unreadable file, they
    run one by one, so no batch changes another's outcome. Only the folders of these batches are
    replaced, and a layer that fails keeps its earlier output. Gold tables that exist already are
    replaced batch by batch. Seed KPIs cover the whole history, so they are written once, after
    all batches.
    """
    def one(domain: str, date: str) -> dict:
        outcome, step = {"domain": domain, "execution_date": date, "bronze_rows": 0, "silver_rows": 0}, "manifest"
        try:
            outcome["bronze_rows"] = run_bronze(spark, layout, domain, date)["valid_rows"]
            step = "silver"
            outcome["silver_rows"] = run_silver(spark, layout, domain, date)["silver_rows"]
            step = "gold"
            if domain != "semillero":
                run_gold(spark, layout, domain, date)
            step = "ok"
        except (M.ManifestError, EmptyBatchError) as refused:
            log.warning("%s %s stopped: %s", domain, date, refused)
        except Exception:
            log.exception("%s %s broke after %s", domain, date, outcome)
            step = "error"
        return outcome | {"state": step}

    def together(domain: str, dates: list[str]) -> dict[str, dict]:
        try:
            return _run_together(spark, layout, domain, dates)
        except Exception:
            log.exception("%s: the batches broke together and now run one by one", domain)
            return dict(zip(dates, in_parallel([lambda d=d: one(domain, d) for d in dates], workers)))

    batches = [(validate_domain(domain), validate_date(date)) for domain, date in batches]
    dates = {domain: sorted({d for name, d in batches if name == domain}) for domain, _ in batches}
    done = dict(zip(dates, in_parallel([lambda n=n, d=d: together(n, d) for n, d in dates.items()], workers)))
    outcomes = [done[domain][date] for domain, date in batches]
    seeds = [o["execution_date"] for o in outcomes if o["domain"] == "semillero" and o["state"] == "ok"]
    if seeds:
        run_gold(spark, layout, "semillero", max(seeds))
    return outcomes


# ---------------------------------------------------------------- generic ingest

LINEAGE = ("source_domain", "ingestion_date", "source_file", "schema_version")


def ingest_generic(spark: SparkSession, layout: Layout, domain: str, execution_date: str,
                   target_dir: str) -> dict:
    """Any domain's batch in its manifest's format, with lineage added.

    Types are inferred, except for domains whose raw files carry declared ones.

    Fails before writing on a missing or invalid manifest, writes to the named
    target, then reconciles the written row count with the manifest and warns on
    a mismatch.
    """
    validate_domain(domain)
    validate_date(execution_date)
    batch_dir = layout.batch_dir("raw", domain, execution_date)
    manifest = M.validate_manifest(M.read_manifest(spark, batch_dir))
    reader = spark.read.options(**FILE_OPTIONS[manifest["format"]]).format(manifest["format"])
    typed = domain not in DOMAINS
    df = (reader.schema(raw_schema(domain)) if typed else reader.option("inferSchema", "true")).load(batch_dir)
    with_lineage = df.withColumns({
        "source_domain": F.lit(domain),
        "ingestion_date": F.lit(execution_date),
        "source_file": F.input_file_name(),
        "schema_version": F.lit(str(manifest["schema_version"])),
    })
    write_batch(with_lineage, target_dir)
    written = read_batch(spark, target_dir).count()
    expected = int(manifest["rows"])
    if written != expected:
        log.warning("generic ingest %s %s: manifest says %d rows, wrote %d",
                    domain, execution_date, expected, written)
    return {"expected_rows": expected, "actual_rows": written, "matches": written == expected}


def ingest_declared(raw: DataFrame, manifests: DataFrame, layout: Layout, domain: str, target_dir: str) -> DataFrame:
    """Land and ingest all batches of ``raw`` that have a valid manifest, and return what was written.

    Each batch is landed and read in the format its own manifest names, in one write and one
    scan per format however many batches there are. Values keep their text. Batches are told
    apart by ``batch_id``, so several may share a date. Counts that differ from the manifest's
    are logged.
    """
    spark, columns = raw.sparkSession, LANDING_COLUMNS[validate_domain(domain)]
    valid = F.col("format").isin(*M.READABLE_FORMATS)
    for key in M.REQUIRED_KEYS:
        valid = valid & F.col(key).isNotNull()
    declared = manifests.filter(valid).groupBy("batch_id").agg(
        F.max(F.struct("format", "schema_version", "rows")).alias("manifest"))
    accepted = raw.join(declared, "batch_id").select(
        *columns, F.col("execution_date").alias("date"), "batch_id", "manifest.schema_version", "manifest.format")
    parts = []
    for fmt in M.READABLE_FORMATS:
        folder = f"{layout.domain_dir('raw', domain)}/declared/{fmt}"
        options = CSV_OPTIONS if fmt == "csv" else {}
        (accepted.filter(F.col("format") == fmt).drop("format").write.mode("errorifexists")
         .partitionBy("date", "batch_id", "schema_version").options(**options).format(fmt).save(folder))
        schema = _text_schema([*columns, "date", "batch_id", "schema_version"])
        parts.append(spark.read.schema(schema).options(**options).format(fmt).load(folder)
                     .withColumn("source_file", F.input_file_name()))
    rows = parts[0].unionByName(parts[1]).withColumnRenamed("date", "ingestion_date")
    write_batch(rows.withColumn("source_domain", F.lit(domain)), target_dir)
    written = read_batch(spark, target_dir)
    counts = written.groupBy("batch_id").agg(F.count(F.lit(1)).alias("written")).join(declared, "batch_id")
    for r in counts.filter("written <> manifest.rows").collect():  # one small row per batch
        log.warning("generic ingest %s %s: manifest says %d rows, wrote %d",
                    domain, r["batch_id"], r["manifest"]["rows"], r["written"])
    return written


# ---------------------------------------------------------------- merged truck history

def read_merged_history(spark: SparkSession, table_dir: str) -> DataFrame | None:
    layers = versioned.read_current(spark, table_dir)
    return None if layers is None else trucks.merged_history_rows(layers)


def merge_trucks_batch(spark: SparkSession, table_dir: str, silver_batch: DataFrame) -> None:
    """Upsert one silver batch into the merged truck history: the newest record per trip, milestone and time.

    Late and mistyped times spread a batch over many months, so the batch becomes a layer of its
    own instead of rewriting what it touches. Merging a batch again changes no content.
    """
    versioned.add(spark, table_dir, silver_batch.select(*trucks.MERGE_COLUMNS), trucks.merged_history_rows)


# ---------------------------------------------------------------- cattle ranch history (SCD2)

def _history_points(rows: DataFrame) -> DataFrame:
    return cattle.history_points(rows).select(*cattle.HISTORY_POINT_COLUMNS)


def upsert_cattle_history(spark: SparkSession, table_dir: str, silver_batch: DataFrame) -> None:
    """Upsert one silver cattle batch into the ranch-history table.

    The table stores movement points (one per animal and time is kept). Intervals are derived when
    the table is read, so a new movement closes the interval before it without touching it.
    """
    versioned.add(spark, table_dir, silver_batch.select(*cattle.HISTORY_POINT_COLUMNS), _history_points)


def read_cattle_history(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The ranch history as validity intervals, from the stored movement points."""
    layers = versioned.read_current(spark, table_dir)
    return None if layers is None else cattle.intervals_from_points(_history_points(layers))
