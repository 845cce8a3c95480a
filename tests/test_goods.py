"""The star schema against SQL on the given tables, and its ids over several loads."""

import datetime as dt

import pytest

from agrolake.plans import goods
from agrolake.sources import versioned
from tests.sqlcheck import assert_same, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    star = goods.goods_star_schema(spark, tables).persist()
    assert tuple(star.columns) == goods.STAR_COLUMNS
    assert_same(star.drop("sitio_id", "producto_id"), duck(tables), goods.GOODS_STAR_SCHEMA_SQL)
    kind = (star.domain == "cereales").alias("plant")
    for ident, member in (("sitio_id", [kind, "sitio"]), ("producto_id", ["producto"])):
        members = star.select(*member).distinct().count()
        assert star.select(ident).distinct().count() == star.select(ident, *member).distinct().count() == members
        assert star.filter(star[ident].isNull()).isEmpty()
    star.unpersist()


def silver(spark, rows):
    day = dt.datetime(2026, 1, 31, 23)
    supplies = spark.createDataFrame(
        [(e, day, "VENTA", item, "semilla", 5, "kg", "o", d, site, batch) for e, item, site, d, batch in rows],
        "event_id string, event_ts timestamp, tipo_movimiento string, insumo string, categoria string, cantidad int, "
        "unidad_medida string, origen string, destino string, sucursal string, execution_date string")
    grain = spark.createDataFrame(
        [("g", day, "INGRESO", "Soja", 9, "o", "d", "Azul", "1")], "event_id string, event_ts timestamp, tipo_movimiento string, "
        "cereal string, peso_kg int, origen string, destino string, planta_acopio string, execution_date string")
    seed = spark.createDataFrame(
        [("s", None, "VENTA", "SOJA", 3, " azul", "d", "l", "1")], "event_id string, event_ts timestamp, evento string, cultivo string, "
        "cantidad_bolsas int, origen string, destino string, lote_id string, execution_date string")
    return goods.movement_rows(supplies, grain, seed)


def test_ids_stay_when_more_batches_come(spark, tmp_path):
    branches = spark.createDataFrame([("b2", "Azul", "Y"), ("b1", "AZUL ", "X")], "branch_id string, city string, province string")
    plants = spark.createDataFrame([("p1", "Azul", "Z")], "facility_id string, city string, province string")
    provinces, star = goods.site_provinces(branches, plants), str(tmp_path / "star")
    load = lambda rows: [r.asDict() for r in goods.load_star(spark, star, silver(spark, rows), provinces).collect()]
    # The same sale delivered twice counts once; two sales that differ in the buyer alone are two facts.
    old = [("a", "urea", "Azul", "d", "1"), ("a", "urea", "Azul", "d", "2"), ("a", "urea", "Azul", "e", "1"), ("b", None, None, "d", "1")]
    first = load(old)
    assert sorted((r["domain"], r["event_id"], r["sitio"], r["province"], r["producto"], r["cantidad"]) for r in first if r["sitio"]) == [
        ("cereales", "g", "AZUL", "Z", "SOJA", 9), ("insumos", "a", "AZUL", "X", "UREA", 5), ("insumos", "a", "AZUL", "X", "UREA", 5),
        ("semillero", "s", "AZUL", "X", "SOJA", 3)]
    second = load([*old[1:], ("c", "Abono", "Tigre", "d", "3"), ("d", " UREA", "tigre ", "d", "3")])
    key = lambda r: tuple(map(str, r.values()))
    assert sorted((r for r in second if r["event_id"] not in "cd"), key=key) == sorted(first, key=key)
    assert len(second) == len(first) + 2 and len({r["sitio_id"] for r in second}) == 4
    facts = versioned.read_current(spark, f"{star}/{goods.FACTS}")
    assert not {"sitio", "producto", "province"} & set(facts.columns)
    versioned.upsert(spark, f"{star}/{goods.FACTS}", facts.limit(1).selectExpr("* EXCEPT (sitio_id)", "-1L AS sitio_id").select(
        *facts.columns), ["hecho_id", "fecha"], versioned.month("fecha"))
    with pytest.raises(ValueError, match="sitio_id"):
        goods.read_star(spark, star)
