import pytest

from agrolake.plans import grain
from tests.sqlcheck import assert_same, duck

CASES = [
    (grain.bronze_grain, grain.BRONZE_GRAIN_SQL),
    (grain.silver_grain, grain.SILVER_GRAIN_SQL),
    (grain.grain_totals, grain.GRAIN_TOTALS_SQL),
    (grain.grain_by_cereal, grain.GRAIN_BY_CEREAL_SQL),
    (grain.grain_by_movement, grain.GRAIN_BY_MOVEMENT_SQL),
    (grain.grain_plant_balance, grain.GRAIN_PLANT_BALANCE_SQL),
    (grain.grain_cube, grain.GRAIN_CUBE_SQL),
    (grain.grain_by_province, grain.GRAIN_BY_PROVINCE_SQL),
    (grain.grain_plant_running_stock, grain.GRAIN_PLANT_RUNNING_STOCK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), duck(tables), sql)


def test_cube_levels_add_up(spark, odd):
    cube = grain.grain_cube(spark, odd)
    totals = {r["nivel"]: r["n"] for r in cube.groupBy("nivel").agg({"movimientos": "sum"})
              .withColumnRenamed("sum(movimientos)", "n").collect()}
    assert set(totals) == {0, 1, 2, 3}
    assert len(set(totals.values())) == 1
