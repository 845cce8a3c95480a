import pytest

from agrolake.plans import cattle
from tests.sqlcheck import assert_same, duck, rows_of_sql

CASES = [
    (cattle.bronze_cattle, cattle.BRONZE_CATTLE_SQL),
    (cattle.silver_cattle, cattle.SILVER_CATTLE_SQL),
    (cattle.cattle_totals, cattle.CATTLE_TOTALS_SQL),
    (cattle.cattle_by_movement, cattle.CATTLE_BY_MOVEMENT_SQL),
    (cattle.cattle_by_category, cattle.CATTLE_BY_CATEGORY_SQL),
    (cattle.cattle_by_origin, cattle.CATTLE_BY_ORIGIN_SQL),
    (cattle.cattle_by_destination, cattle.CATTLE_BY_DESTINATION_SQL),
    (cattle.cattle_by_ranch, cattle.CATTLE_BY_RANCH_SQL),
    (cattle.cattle_distinct_animals_by_ranch, cattle.CATTLE_DISTINCT_ANIMALS_BY_RANCH_SQL),
    (cattle.cattle_current_location, cattle.CATTLE_CURRENT_LOCATION_SQL),
    (cattle.cattle_weight_gain, cattle.CATTLE_WEIGHT_GAIN_SQL),
    (cattle.cattle_history_scd2, cattle.CATTLE_HISTORY_SCD2_SQL),
    (cattle.cattle_transfer_components, cattle.CATTLE_TRANSFER_COMPONENTS_SQL),
    (cattle.cattle_ranch_inventory, cattle.CATTLE_RANCH_INVENTORY_SQL),
    (cattle.cattle_movement_anomalies, cattle.CATTLE_MOVEMENT_ANOMALIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), duck(tables), sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_distinct_within_five_percent(spark, request, folder):
    tables = request.getfixturevalue(folder)
    exact = {r[0]: r[1] for r in rows_of_sql(duck(tables), cattle.CATTLE_DISTINCT_ANIMALS_BY_RANCH_SQL)}
    approx = {r[0]: r[1] for r in cattle.approx_distinct_animals_by_ranch(spark, tables).collect()}
    assert set(exact) == set(approx)
    for ranch, n in exact.items():
        assert abs(approx[ranch] - n) <= 0.05 * n


def _brute_force_trace(links, source, start):
    reached = {source: start}
    changed = True
    while changed:
        changed = False
        for src, dst, ts in links:
            if src in reached and ts >= reached[src] and (dst not in reached or ts < reached[dst]):
                reached[dst] = ts
                changed = True
    return reached


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_outbreak_trace_matches_brute_force(spark, request, folder):
    import datetime as dt

    tables = request.getfixturevalue(folder)
    silver = cattle.silver_cattle(spark, tables)
    links = [(r.origen, r.destino, r.event_ts) for r in silver.filter(
        "tipo_movimiento = 'TRASLADO' AND origen IS NOT NULL AND destino IS NOT NULL").collect()]
    start = dt.datetime(2025, 7, 1)
    want = _brute_force_trace(links, cattle.OUTBREAK_RANCH, start)
    got = {r.establecimiento: r.primer_contacto for r in cattle.cattle_outbreak_trace(spark, tables).collect()}
    assert got == want


def test_movement_anomalies_on_built_rows(spark):
    import datetime as dt

    t = dt.datetime(2026, 1, 1)
    # Made-up movements: AR-1 is born twice, AR-2 moves after its death, AR-3's birth is redelivered
    # in a second batch (counts once), AR-4 is a normal life.
    rows = [
        ("e1", "AR-1", t, "NACIMIENTO", "2026-01-31"), ("e2", "AR-1", t + dt.timedelta(days=3), "NACIMIENTO", "2026-01-31"),
        ("e3", "AR-2", t, "NACIMIENTO", "2026-01-31"), ("e4", "AR-2", t + dt.timedelta(days=9), "MUERTE", "2026-01-31"),
        ("e5", "AR-2", t + dt.timedelta(days=20), "TRASLADO", "2026-02-28"),
        ("e6", "AR-3", t, "NACIMIENTO", "2026-01-31"), ("e6", "AR-3", t, "NACIMIENTO", "2026-02-28"),
        ("e7", "AR-4", t, "NACIMIENTO", "2026-01-31"), ("e8", "AR-4", t + dt.timedelta(days=40), "VENTA", "2026-02-28"),
    ]
    silver = spark.createDataFrame(
        rows, "event_id string, animal_id string, event_ts timestamp, tipo_movimiento string, execution_date string")
    got = {r.animal_id: (r.nacimientos, r.movimientos_tras_salida)
           for r in cattle.movement_anomaly_rows(silver).collect()}
    assert got == {"AR-1": (2, 0), "AR-2": (1, 1)}
