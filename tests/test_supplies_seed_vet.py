import pytest

from agrolake.plans import seed, supplies, vet
from tests.sqlcheck import assert_same, duck, rows_of_sql

CASES = [
    (supplies.bronze_supplies, supplies.BRONZE_SUPPLIES_SQL),
    (supplies.silver_supplies, supplies.SILVER_SUPPLIES_SQL),
    (supplies.supplies_quarantine, supplies.SUPPLIES_QUARANTINE_SQL),
    (supplies.supplies_totals, supplies.SUPPLIES_TOTALS_SQL),
    (supplies.supplies_by_category, supplies.SUPPLIES_BY_CATEGORY_SQL),
    (supplies.supplies_by_item, supplies.SUPPLIES_BY_ITEM_SQL),
    (supplies.supplies_by_movement, supplies.SUPPLIES_BY_MOVEMENT_SQL),
    (supplies.supplies_by_branch, supplies.SUPPLIES_BY_BRANCH_SQL),
    (supplies.supplies_by_origin, supplies.SUPPLIES_BY_ORIGIN_SQL),
    (supplies.supplies_by_destination, supplies.SUPPLIES_BY_DESTINATION_SQL),
    (supplies.supplies_daily, supplies.SUPPLIES_DAILY_SQL),
    (supplies.supplies_branch_stock, supplies.SUPPLIES_BRANCH_STOCK_SQL),
    (supplies.supplies_running_balance, supplies.SUPPLIES_RUNNING_BALANCE_SQL),
    (supplies.supplies_branch_movement_pivot, supplies.SUPPLIES_BRANCH_MOVEMENT_PIVOT_SQL),
    (supplies.supplies_stock_alerts, supplies.SUPPLIES_STOCK_ALERTS_SQL),
    (supplies.supplies_by_province, supplies.SUPPLIES_BY_PROVINCE_SQL),
    (supplies.top_items_per_branch, supplies.TOP_ITEMS_PER_BRANCH_SQL),
    (seed.bronze_seed, seed.BRONZE_SEED_SQL),
    (seed.silver_seed, seed.SILVER_SEED_SQL),
    (seed.seed_totals, seed.SEED_TOTALS_SQL),
    (seed.seed_by_event, seed.SEED_BY_EVENT_SQL),
    (seed.seed_by_crop, seed.SEED_BY_CROP_SQL),
    (seed.seed_by_branch, seed.SEED_BY_BRANCH_SQL),
    (seed.seed_monthly, seed.SEED_MONTHLY_SQL),
    (seed.seed_totals_dedup, seed.SEED_TOTALS_DEDUP_SQL),
    (seed.seed_lot_balance, seed.SEED_LOT_BALANCE_SQL),
    (vet.vet_totals, vet.VET_TOTALS_SQL),
    (vet.vet_by_medicine, vet.VET_BY_MEDICINE_SQL),
    (vet.vet_dose_percentiles, vet.VET_DOSE_PERCENTILES_SQL),
    (vet.vet_treatments_by_ranch, vet.VET_TREATMENTS_BY_RANCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), duck(tables), sql)


@pytest.mark.parametrize("job,sql", [
    (supplies.supplies_by_category, supplies.SUPPLIES_BY_CATEGORY_SQL),
    (supplies.supplies_by_item, supplies.SUPPLIES_BY_ITEM_SQL),
    (supplies.supplies_by_branch, supplies.SUPPLIES_BY_BRANCH_SQL),
    (supplies.supplies_daily, supplies.SUPPLIES_DAILY_SQL),
])
def test_sorted_tables_keep_their_order(spark, sf001, job, sql):
    got = [tuple(r) for r in job(spark, sf001).collect()]
    want = [tuple(r) for r in duck(sf001).execute(sql).fetchall()]
    assert [g[:2] for g in got] == [w[:2] for w in want]


def test_quarantine_plus_bronze_equals_raw(spark, odd):
    raw = {r[0]: r[1] for r in duck(odd).execute(
        "SELECT execution_date, count(*) FROM insumos_movimientos GROUP BY 1").fetchall()}
    kept = {r[0]: r[1] for r in supplies.bronze_supplies(spark, odd).groupBy("execution_date").count().collect()}
    bad = {r[0]: r[1] for r in supplies.supplies_quarantine(spark, odd).groupBy("execution_date").count().collect()}
    assert {d: kept.get(d, 0) + bad.get(d, 0) for d in raw} == raw


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_distinct_buyers_within_five_percent(spark, request, folder):
    tables = request.getfixturevalue(folder)
    sql = supplies._sql.with_silver("insumos", """
        SELECT sucursal, count(DISTINCT destino) FROM s
        WHERE tipo_movimiento = 'VENTA' AND destino IS NOT NULL GROUP BY sucursal""")
    exact = {r[0]: r[1] for r in rows_of_sql(duck(tables), sql)}
    approx = {r[0]: r[1] for r in supplies.approx_distinct_buyers_by_branch(spark, tables).collect()}
    assert set(exact) == set(approx)
    for branch, n in exact.items():
        assert abs(approx[branch] - n) <= 0.05 * n


def test_seed_totals_one_row_on_empty_history(spark, sf001):
    empty = seed.silver_seed(spark, sf001).limit(0)
    rows = seed.history_kpis(empty)["kpi_general"].collect()
    assert len(rows) == 1 and rows[0]["eventos_totales"] == 0 and rows[0]["bolsas_totales"] is None
