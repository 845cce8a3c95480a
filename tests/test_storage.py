import datetime as dt
import glob
import hashlib
import os
import uuid

import pytest
from pyspark.sql import functions as F

from agrolake.operators.quality import EmptyBatchError
from agrolake.plans import batch_runs, pipeline as P, swine, trucks
from agrolake.sources import manifests as M
from agrolake.sources.landing import read_landing
from agrolake.sources.storage import Layout, validate_date
from tests.sqlcheck import rows_of_spark


@pytest.fixture()
def layout(scratch):
    return Layout.under(os.path.join(scratch, "lake-" + uuid.uuid4().hex))


def _digest(folder):
    h = hashlib.sha256()
    for path in sorted(glob.glob(os.path.join(folder, "**", "*"), recursive=True)):
        if os.path.isfile(path):
            h.update(path.encode())
            with open(path, "rb") as fh:
                h.update(fh.read())
    return h.hexdigest()


def _two_batches(spark, tables):
    """The truck landing rows split into two invented batch labels by the trip id's last digit."""
    raw = read_landing(spark, tables, "camiones")
    even = F.substring("trip_id", -1, 1).isin("0", "2", "4", "6", "8", "a", "c", "e")
    label = F.when(even, "2026-01-01").otherwise("2026-02-01")
    return raw.withColumn("execution_date", label)


def test_dates_are_checked_before_any_path(layout):
    for bad in ["../x", "2026-02-30", "2026-1-1", "", None]:
        with pytest.raises(ValueError):
            layout.batch_dir("bronze", "camiones", bad)
    assert validate_date("2026-08-31") == "2026-08-31"


def test_layered_run_matches_query_path(spark, sf001, layout):
    raw = read_landing(spark, sf001, "camiones")
    P.land_raw_batches(raw, layout, "camiones", "test")
    date = "2026-08-31"
    bronze_counts = P.run_bronze(spark, layout, "camiones", date)
    silver_counts = P.run_silver(spark, layout, "camiones", date)
    stored = P.read_silver(spark, layout, "camiones", date).select(*trucks.SILVER_COLUMNS)
    assert rows_of_spark(stored) == rows_of_spark(trucks.silver_trucks(spark, sf001))
    assert bronze_counts["total_rows"] == raw.count()
    assert bronze_counts["valid_rows"] == silver_counts["bronze_rows"] == trucks.bronze_trucks(spark, sf001).count()
    assert silver_counts["silver_rows"] == stored.count()


def test_land_round_trip_and_manifest(spark, sf001, layout):
    raw = read_landing(spark, sf001, "insumos")
    manifests = {r["execution_date"]: r for r in
                 P.land_raw_batches(raw, layout, "insumos", "test").collect()}
    for date, m in manifests.items():
        back, manifest = P.read_raw_batch(spark, layout, "insumos", date)
        assert manifest["rows"] == m["rows"] == back.count()
        want = raw.filter(F.col("execution_date") == date).drop("batch_id")
        assert rows_of_spark(back.select(*want.columns)) == rows_of_spark(want)
    with pytest.raises(ValueError):
        P.land_raw_batches(raw, layout, "insumos", "test", fmt="xml")


def test_rerun_is_idempotent_and_leaves_neighbours(spark, sf001, layout):
    raw = _two_batches(spark, sf001)
    P.land_raw_batches(raw, layout, "camiones", "test")
    for date in ("2026-01-01", "2026-02-01"):
        P.run_bronze(spark, layout, "camiones", date)
        P.run_silver(spark, layout, "camiones", date)
    neighbour = _digest(layout.batch_dir("silver", "camiones", "2026-01-01"))
    first = rows_of_spark(P.read_silver(spark, layout, "camiones", "2026-02-01"))
    P.run_bronze(spark, layout, "camiones", "2026-02-01")
    P.run_silver(spark, layout, "camiones", "2026-02-01")
    assert rows_of_spark(P.read_silver(spark, layout, "camiones", "2026-02-01")) == first
    assert _digest(layout.batch_dir("silver", "camiones", "2026-01-01")) == neighbour


def test_failed_check_keeps_previous_output(spark, sf001, layout):
    raw = read_landing(spark, sf001, "cerdos")
    P.land_raw_batches(raw, layout, "cerdos", "test")
    P.run_bronze(spark, layout, "cerdos", "2026-08-31")
    before = P.read_bronze(spark, layout, "cerdos", "2026-08-31").count()
    P.land_raw_batches(raw.limit(0), layout, "cerdos", "test", empty_dates=["2026-08-31"])
    assert P.read_raw_batch(spark, layout, "cerdos", "2026-08-31")[0].count() == 0
    with pytest.raises(EmptyBatchError):
        P.run_bronze(spark, layout, "cerdos", "2026-08-31")
    assert P.read_bronze(spark, layout, "cerdos", "2026-08-31").count() == before


def test_all_invalid_batch_replaces_with_empty_batch(spark, sf001, layout):
    raw = read_landing(spark, sf001, "camiones")
    P.land_raw_batches(raw, layout, "camiones", "test")
    P.run_bronze(spark, layout, "camiones", "2026-08-31")
    assert P.read_bronze(spark, layout, "camiones", "2026-08-31").count() > 0
    # Made-up rejection: every milestone renamed to an unknown type.
    bad = raw.withColumn("evento", F.lit("EN_RUTA"))
    P.land_raw_batches(bad, layout, "camiones", "test")
    counts = P.run_bronze(spark, layout, "camiones", "2026-08-31")
    assert counts["valid_rows"] == 0 and counts["rejected_rows"] == counts["total_rows"]
    empty = P.read_bronze(spark, layout, "camiones", "2026-08-31")
    assert empty.count() == 0 and "peso_kg" in empty.columns


def test_manifest_rules(spark, sf001, layout):
    raw = read_landing(spark, sf001, "cereales")
    P.land_raw_batches(raw, layout, "cereales", "test", fmt="json")
    with pytest.raises(M.ManifestError):
        P.read_raw_batch(spark, layout, "cereales", "2026-08-31")          # domain jobs take csv only
    df, manifest = P.read_raw_batch(spark, layout, "cereales", "2026-08-31", formats=("csv", "json"))
    assert manifest["format"] == "json" and df.count() == manifest["rows"]
    with pytest.raises(M.ManifestError):
        P.read_raw_batch(spark, layout, "cereales", "2026-01-01")          # no batch, no manifest
    with pytest.raises(M.ManifestError):
        M.validate_manifest({"domain": "cereales", "execution_date": "2026-08-31", "rows": 1,
                             "format": "xml", "schema_version": "v1"})
    with pytest.raises(M.ManifestError):
        M.validate_manifest({"domain": "cereales", "rows": 1, "format": "csv", "schema_version": "v1"})


def test_swapped_header_fails_the_read(spark, sf001, layout):
    raw = read_landing(spark, sf001, "cereales")
    P.land_raw_batches(raw, layout, "cereales", "test")
    batch = layout.batch_dir("raw", "cereales", "2026-08-31")
    # Made-up damage: rewrite one data file with two header names swapped.
    for path in glob.glob(os.path.join(batch, "*.csv")):
        with open(path, encoding="utf-8") as fh:
            text = fh.read()
        head, _, rest = text.partition("\n")
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(head.replace("origen,destino", "destino,origen") + "\n" + rest)
    df, _ = P.read_raw_batch(spark, layout, "cereales", "2026-08-31")
    with pytest.raises(Exception):
        df.collect()


def test_merge_is_order_free_and_repeat_free(spark, sf001, layout):
    raw = _two_batches(spark, sf001)
    P.land_raw_batches(raw, layout, "camiones", "test")
    table = os.path.join(layout.silver, "history")
    batches = {}
    for date in ("2026-01-01", "2026-02-01"):
        P.run_bronze(spark, layout, "camiones", date)
        P.run_silver(spark, layout, "camiones", date)
        batches[date] = P.read_silver(spark, layout, "camiones", date)
    P.merge_trucks_batch(spark, table, batches["2026-02-01"])
    P.merge_trucks_batch(spark, table, batches["2026-01-01"])
    once = rows_of_spark(P.read_merged_history(spark, table))
    P.merge_trucks_batch(spark, table, batches["2026-01-01"])
    assert rows_of_spark(P.read_merged_history(spark, table)) == once
    direct = trucks.merged_history_rows(batches["2026-01-01"].unionByName(batches["2026-02-01"]))
    assert rows_of_spark(direct) == once


def test_generic_ingest_keeps_every_row(spark, sf001):
    out = batch_runs.bronze_generic(spark, sf001)
    raw = read_landing(spark, sf001, "insumos")
    assert out.count() == raw.count()
    assert set(r[0] for r in out.select("source_domain").distinct().collect()) == {"insumos"}
    assert out.filter(F.col("source_file").isNull()).count() == 0


def test_swine_gold_run_writes_every_table(spark, sf001, layout):
    raw = read_landing(spark, sf001, "cerdos")
    P.land_raw_batches(raw, layout, "cerdos", "test")
    result = P.run_domain(spark, layout, "cerdos", "2026-08-31")
    assert result["bronze"]["total_rows"] == raw.count()
    totals = spark.read.parquet(layout.gold_table_dir("cerdos", swine.TOTALS.table, "2026-08-31"))
    query = swine.swine_totals(spark, sf001).drop("execution_date")
    assert rows_of_spark(totals) == rows_of_spark(query)


def test_cattle_history_upserts_equal_full_history(spark, odd, layout):
    from agrolake.plans import cattle
    silver = cattle.silver_cattle(spark, odd)
    first, second = _split_animals(silver)
    table = os.path.join(layout.silver, "cattle_history")
    P.upsert_cattle_history(spark, table, first)
    P.upsert_cattle_history(spark, table, second)
    P.upsert_cattle_history(spark, table, second)          # a repeated batch changes nothing
    got = P.read_cattle_history(spark, table)
    assert rows_of_spark(got) == rows_of_spark(cattle.history_scd2_rows(silver))
    assert got.filter("is_current").groupBy("animal_id").count().filter("count <> 1").count() == 0


def _split_animals(silver):
    """Two invented batches: rows split by event id, so most animals appear in both."""
    even = F.substring("event_id", -1, 1).isin("0", "2", "4", "6", "8", "a", "c", "e")
    return silver.filter(even), silver.filter(~even)


def test_bronze_run_writes_the_quarantine_beside_the_batch(spark, odd, layout):
    raw = read_landing(spark, odd, "insumos")
    P.land_raw_batches(raw, layout, "insumos", "test")
    counts = P.run_bronze(spark, layout, "insumos", "2026-08-31")
    quarantined = P.read_quarantine(spark, layout, "insumos", "2026-08-31")
    assert quarantined.count() == counts["rejected_rows"] > 0
    assert counts["valid_rows"] + counts["rejected_rows"] == raw.count()
    from agrolake.plans import supplies
    want = supplies.supplies_quarantine(spark, odd).select("event_id", "failed_rules")
    assert rows_of_spark(quarantined.select("event_id", "failed_rules")) == rows_of_spark(want)


def test_declared_ingest_takes_permitted_batches_in_their_format(spark, sf001, layout):
    """Made-up batches: csv, json and xml ones, and two on one date of which one is undeclared."""
    from agrolake.sources.landing import LANDING_COLUMNS

    batches = [("a", "2026-01-01"), ("b", "2026-01-02"), ("c", "2026-01-03"), ("d", "2026-01-01")]
    columns = LANDING_COLUMNS["insumos"]
    raw = spark.createDataFrame(
        [tuple({"event_id": f"{b}{i}", "cantidad": "0288", "event_timestamp": "2026-03-25T10:19:49",
                "insumo": ' "ñ",\n x '}.get(c) for c in columns) + (date, b) for b, date in batches for i in range(3)],
        ", ".join(f"{c} string" for c in [*columns, "execution_date", "batch_id"]))
    manifests = spark.createDataFrame(
        [(b, "insumos", date, 3, fmt, "v1") for (b, date), fmt in zip(batches, ["csv", "json", "xml"])],
        "batch_id string, domain string, execution_date string, rows long, format string, schema_version string")
    got = P.ingest_declared(raw, manifests, layout, "insumos", f"{layout.bronze}/declared")
    want = raw.filter(F.col("batch_id").isin("a", "b")).select(*columns, "batch_id")
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)
    assert {(r[0], r[1]) for r in got.select("batch_id", "ingestion_date").collect()} == set(batches[:2])


def test_gold_run_fails_on_empty_feed_table_after_writing_the_others(spark, sf001, layout):
    raw = read_landing(spark, sf001, "cerdos").filter("evento <> 'ALIMENTACION'")
    P.land_raw_batches(raw, layout, "cerdos", "test")
    with pytest.raises(EmptyBatchError, match="feed_conversion"):
        P.run_domain(spark, layout, "cerdos", "2026-08-31")
    assert spark.read.parquet(layout.gold_table_dir("cerdos", swine.MORTALITY.table, "2026-08-31")).count() > 0
    assert not os.path.exists(layout.gold_table_dir("cerdos", swine.FEED_CONVERSION.table, "2026-08-31"))


def test_gold_run_writes_daily_supplies_and_veterinary_tables(spark, sf001, layout):
    from agrolake.plans import supplies, vet
    from agrolake.sources.storage import write_batch

    date = "2026-08-31"
    P.land_raw_batches(read_landing(spark, sf001, "insumos"), layout, "insumos", "test")
    P.run_domain(spark, layout, "insumos", date)
    write_batch(vet.read_treatments(spark, sf001).drop("execution_date"), layout.batch_dir("silver", "veterinaria", date))
    P.run_gold(spark, layout, "veterinaria", date)
    for domain, table, want in [("insumos", "kpi_diario", supplies.supplies_daily(spark, sf001).drop("execution_date")),
                                ("veterinaria", "resumen_general", vet.vet_totals(spark, sf001)),
                                ("veterinaria", "por_entidad", vet.vet_by_medicine(spark, sf001))]:
        assert rows_of_spark(spark.read.parquet(layout.gold_table_dir(domain, table, date))) == rows_of_spark(want)


def test_rerun_rejects_a_malformed_date_first(spark, layout):
    with pytest.raises(ValueError):
        batch_runs.rerun_trucks_batch(spark, "no such folder", "../x")


def test_bronze_reads_alike_with_an_extra_column_and_when_empty(spark, sf001, layout):
    P.land_raw_batches(read_landing(spark, sf001, "camiones").filter("execution_date = '2026-08-31'"), layout, "camiones", "t")
    P.run_bronze(spark, layout, "camiones", "2026-08-31")
    batch, folder = P.read_bronze(spark, layout, "camiones", "2026-08-31"), lambda d: layout.batch_dir("bronze", "camiones", d)
    batch.drop("execution_date").withColumn("added", F.lit(1)).write.parquet(folder("2026-09-01"))
    batch.drop("execution_date", "destino").limit(0).write.parquet(folder("2026-09-02"))
    wider, empty = (P.read_bronze(spark, layout, "camiones", d) for d in ("2026-09-01", "2026-09-02"))
    assert wider.dtypes == empty.dtypes == batch.dtypes and dict(batch.dtypes)["peso_kg"] == "int"
    assert wider.count() == batch.count() and empty.count() == 0


def test_backfill_goes_on_past_failed_batches(spark, sf001, layout):
    raw = read_landing(spark, sf001, "cereales").filter("execution_date = '2026-08-31'").limit(200)
    days = ["2026-01-01", "2026-01-02", "2026-01-03"]
    for day in days:
        bad = raw.withColumn("peso_kg", F.lit("0")) if day == days[1] else raw  # made-up weights that silver refuses
        P.land_raw_batches(bad.withColumn("execution_date", F.lit(day)), layout, "cereales", "t")
    outcomes = P.run_batches(spark, layout, [("cereales", d) for d in [*days, "2026-01-04"]])
    assert [o["state"] for o in outcomes] == ["ok", "silver", "ok", "manifest"]
    assert outcomes[0]["silver_rows"] == outcomes[2]["silver_rows"] > 0 == outcomes[1]["silver_rows"]
    kept = _digest(layout.batch_dir("silver", "cereales", days[0]))
    P.land_raw_batches(raw.withColumn("peso_kg", F.lit("0")).withColumn("execution_date", F.lit(days[0])), layout, "cereales", "t")
    assert P.run_batches(spark, layout, [("cereales", days[0])])[0]["state"] == "silver"
    assert _digest(layout.batch_dir("silver", "cereales", days[0])) == kept


def _land_days(spark, tables, layout, domain, days, rows=150):
    """The same few landing rows under made-up batch labels."""
    raw = read_landing(spark, tables, domain).limit(rows).drop("execution_date")
    labels = spark.createDataFrame([(d,) for d in days], "execution_date string")
    P.land_raw_batches(raw.crossJoin(F.broadcast(labels)), layout, domain, "t")


def test_a_long_backfill_takes_few_more_jobs_than_a_short_one(spark, sf001, layout):
    last_job = lambda: max(spark.sparkContext.statusTracker().getJobIdsForGroup())
    taken = []
    for month, days in (("01", 2), ("02", 12)):
        dates = [f"2026-{month}-{d + 1:02}" for d in range(days)]
        _land_days(spark, sf001, layout, "cereales", dates)
        before = last_job()
        assert {o["state"] for o in P.run_batches(spark, layout, [("cereales", d) for d in dates])} == {"ok"}
        taken.append(last_job() - before)
    assert taken[1] < 2 * taken[0]


@pytest.mark.parametrize("domain", ["cerdos", "insumos", "camiones"])
def test_batches_run_together_store_what_single_runs_store(spark, odd, layout, domain):
    P.land_raw_batches(read_landing(spark, odd, domain), layout, domain, "t")
    dates = [r[0] for r in read_landing(spark, odd, domain).select("execution_date").distinct().collect()]
    single = Layout(layout.raw, f"{layout.bronze}_1", f"{layout.silver}_1", f"{layout.gold}_1")
    outcomes = P.run_batches(spark, layout, [(domain, d) for d in dates])
    for date, outcome in zip(dates, outcomes):
        counts = P.run_bronze(spark, single, domain, date), P.run_silver(spark, single, domain, date)
        assert (outcome["bronze_rows"], outcome["silver_rows"]) == (counts[0]["valid_rows"], counts[1]["silver_rows"])
        folders = [(P.Layout.batch_dir, "bronze", domain, date), (P.Layout.batch_dir, "silver", domain, date)]
        if domain != "cerdos":
            folders.append((P.Layout.batch_dir, "bronze", f"{domain}_quarantine", date))
        try:
            P.run_gold(spark, single, domain, date)
            assert outcome["state"] == "ok"
        except EmptyBatchError:
            assert outcome["state"] == "gold"
        tables = [t for t in P.gold_tables(P.read_silver(spark, single, domain, date), domain)
                  if os.path.exists(single.gold_table_dir(domain, t, date))]
        assert tables
        folders += [(P.Layout.gold_table_dir, domain, t, date) for t in tables]
        for place, *names in folders:
            got, want = (spark.read.parquet(place(where, *names)) for where in (layout, single))
            assert got.dtypes == want.dtypes and rows_of_spark(got) == rows_of_spark(want), names
        if domain == "insumos":  # largest first, in the stored file too
            largest = [spark.read.parquet(where.gold_table_dir(domain, "kpi_sucursal", date)).collect() for where in (layout, single)]
            assert largest[0] == largest[1]


def test_an_unreadable_batch_leaves_the_others_alone(spark, sf001, layout):
    days = ["2026-01-01", "2026-01-02", "2026-01-03"]
    _land_days(spark, sf001, layout, "cereales", days)
    for path in glob.glob(os.path.join(layout.batch_dir("raw", "cereales", days[1]), "*.csv")):
        with open(path) as f:
            text = f.read()
        os.remove(os.path.join(os.path.dirname(path), f".{os.path.basename(path)}.crc"))
        with open(path, "w") as f:  # a header whose first two columns are swapped on purpose
            f.write(text.replace("event_id,event_timestamp", "event_timestamp,event_id", 1))
    assert [o["state"] for o in P.run_batches(spark, layout, [("cereales", d) for d in days])] == ["ok", "error", "ok"]


def test_treatments_come_back_unchanged(spark, layout):
    from agrolake.plans.batch_runs import ingest_treatments
    # Made-up values that are easily lost on the way through a text format.
    rows = [(2**63 - 1, dt.datetime(2026, 1, 31, 23, 59, 59, 999999), "", ' "Ñ\n\t, \\ ', 0.1 + 0.2),
            (-5, dt.datetime(2026, 2, 1), None, None, None), (7, dt.datetime(1969, 12, 31, 1, 2, 3, 4), "null", "\r\n", 5e-324),
            (8, dt.datetime(2026, 1, 1), "a", "NaN", float("inf")), (9, dt.datetime(2026, 1, 1), "a", "é", -1.0)]
    schema = "treatment_id long, event_ts timestamp, animal_id string, medicine string, dose_ml double"
    got = ingest_treatments(spark, layout, spark.createDataFrame(rows, schema)).collect()
    assert sorted(tuple(r)[:5] for r in got) == sorted(rows)
    assert {(r.treatment_id, r.ingestion_date) for r in got} >= {(-5, "2026-02-01"), (7, "1969-12-01"), (8, "2026-01-01")}
    assert {(r.source_domain, r.schema_version) for r in got} == {("veterinaria", "v1")}
    assert ingest_treatments(spark, layout, spark.createDataFrame([], schema)).count() == 0


def test_files_with_other_columns_load_without_shifting_values(spark, layout):
    columns = trucks.RAW_COLUMNS
    orders = [columns, columns[::-1], ("remito", *columns[2:])]  # the last lacks event_id and trip_id
    for day in ("2026-01-01", "2026-01-02"):
        for n, header in enumerate(orders):
            # Made-up values that name their column.
            row = [f"{n}.0" if c == "peso_kg" else "" if c == "origen" else f'{c}, "{n}"\n' for c in header]
            spark.createDataFrame([row], [*header]).write.mode("append").options(**P.CSV_OPTIONS).csv(
                layout.batch_dir("raw", "camiones", day))
    rows = batch_runs.load_truck_files(spark, layout, ["2026-01-01"]).collect()
    assert len(rows) == 3 and {r.execution_date for r in rows} == {"2026-01-01"}
    for r in rows:
        header = orders[r.peso_kg]
        assert all(r[c] == (f'{c}, "{r.peso_kg}"\n' if c in header and c != "origen" else None)
                   for c in (*columns, "remito") if c != "peso_kg")


def test_generic_ingest_infers_types(spark, sf0001):
    types = {(r.domain, r.columna): r.tipo for r in batch_runs.inferred_column_types(spark, sf0001).collect()}
    assert types[("cerdos", "granja")] == "string" and len({d for d, _ in types}) == 6
