"""Bronze, silver and gold of every domain on a few made-up rows, with results worked out by hand."""

import datetime as dt

import pytest

from agrolake.plans import cattle, grain, seed, supplies, swine, trucks
from agrolake.sources.landing import LANDING_TABLES, landing_schema

DAY = "2026-01-05"
USUAL = {
    "cerdos": dict(event_id="e", lote_id="L1", event_timestamp=f"{DAY}T10:00:00", evento="VENTA", granja="G1",
                   cantidad_animales="10", peso_promedio_kg="100.5", destino="F"),
    "camiones": dict(event_id="e", trip_id="T1", event_timestamp=f"{DAY}T10:00:00", evento="CARGA", patente="AB1", origen="O",
                     destino="D", peso_kg="28500.0", created_at="2026-01-05T11:00:00"),
    "cereales": dict(event_id="e", event_timestamp=f"{DAY}T10:00:00", tipo_movimiento="INGRESO", cereal="Soja", peso_kg="30000",
                     origen="O", destino="D", planta_acopio="P"),
    "ganaderia": dict(event_id="e", event_timestamp=f"{DAY}T10:00:00", tipo_movimiento="TRASLADO", animal_id="A1", categoria="Vaca",
                      peso_kg="400", origen="R1", destino="R2", establecimiento="R2"),
    "insumos": dict(event_id="e", event_timestamp=f"{DAY}T10:00:00", unidad_negocio="insumos", tipo_evento="insumo_movement",
                    tipo_movimiento="Compra", insumo="Urea", categoria="Fertilizante", cantidad="7", unidad_medida="KG", origen="O",
                    destino="S", sucursal="S", created_at=f"{DAY}T11:00:00.5"),
    "semillero": dict(event_id="e", lote_id="L1", event_timestamp=f"{DAY}T10:00:00", evento="venta", cultivo="soja",
                      cantidad_bolsas="80", origen="O", destino=None),
}


@pytest.fixture()
def land(spark, tmp_path):
    """Write rows of a domain's raw table; each is the usual row with some values changed."""
    def write(domain, *changes):
        schema = landing_schema(domain)
        names = [c.split("`")[1] for c in schema.split(", ")]
        rows = [USUAL[domain] | dict(event_id=f"e{i}", batch_id=1, execution_date="2026-01-31") | c for i, c in enumerate(changes)]
        spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema).write.parquet(
            str(tmp_path / f"{LANDING_TABLES[domain]}.parquet"))
        return str(tmp_path)
    return write


def ids(df):
    return sorted(r.event_id for r in df.collect())


def values(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.select(*columns).collect())


def test_swine(spark, land):
    tables = land("cerdos", {}, dict(cantidad_animales="0"), dict(peso_promedio_kg="12,5"), dict(event_timestamp="31/12/2025 10:00"),
                  dict(evento="NACIMIENTO", event_timestamp="2025-12-31"), dict(cantidad_animales="3.5"))
    assert len(ids(swine.bronze_swine(spark, tables))) == 6
    assert ids(swine.silver_swine(spark, tables)) == ["e0", "e3", "e4"]
    assert values(swine.swine_by_farm(spark, tables), "granja", "animales") == [("G1", 30)]
    # From 31 December to 5 January.
    assert values(swine.swine_cycle_by_lot(spark, tables), "lote_id", "dias_ciclo") == [("L1", 5)]


def test_trucks(spark, land):
    tables = land("camiones", {}, dict(created_at="2026-01-05T12:00:00", peso_kg="29000"), dict(evento="carga"), dict(patente=""),
                  dict(event_timestamp="2026-02-30T10:00:00"), dict(evento="DESCARGA", peso_kg="1e3"), dict(execution_date="2026-02-28"))
    assert ids(trucks.bronze_trucks(spark, tables)) == ["e0", "e1", "e5", "e6"]
    assert values(trucks.silver_trucks(spark, tables), "event_id", "peso_kg") == [("e1", 29000), ("e5", None), ("e6", 28500)]
    assert values(trucks.trucks_totals(spark, tables), "execution_date", "total_eventos", "peso_total_kg_transportado") == [
        ("2026-01-31", 2, 29000), ("2026-02-28", 1, 28500)]


def test_grain(spark, land):
    tables = land("cereales", {}, dict(cereal="Maiz"), dict(cereal="Maíz", tipo_movimiento="EGRESO", peso_kg="1000"), dict(peso_kg="-5"),
                  dict(tipo_movimiento="ingreso"), dict(planta_acopio=None), dict(peso_kg="99999999999"))
    assert ids(grain.bronze_grain(spark, tables)) == ["e0", "e2", "e3"]
    assert ids(grain.silver_grain(spark, tables)) == ["e0", "e2"]
    assert values(grain.grain_totals(spark, tables), "total_movimientos", "toneladas_totales") == [(2, 31.0)]
    assert values(grain.grain_by_cereal(spark, tables), "cereal", "toneladas_totales") == [("Maíz", 1.0), ("Soja", 30.0)]


def test_cattle(spark, land):
    tables = land("ganaderia", {}, dict(animal_id=""), dict(animal_id=" "), dict(categoria="Buey"), dict(peso_kg="0"),
                  dict(tipo_movimiento="VENTA", peso_kg="500", event_timestamp=f"{DAY} 12:00:00Z"))
    assert ids(cattle.silver_cattle(spark, tables)) == ["e0", "e2", "e5"]
    assert values(cattle.cattle_by_ranch(spark, tables), "establecimiento", "animales", "toneladas_totales") == [("R2", 3, 1.3)]
    assert values(cattle.cattle_current_location(spark, tables), "animal_id", "event_ts", "activo") == [
        (" ", dt.datetime(2026, 1, 5, 10), True), ("A1", dt.datetime(2026, 1, 5, 12), False)]


def test_supplies(spark, land):
    tables = land("insumos", {}, dict(tipo_movimiento=" venta ", cantidad="2"), dict(tipo_movimiento="Venta\t"), dict(unidad_medida="tn"),
                  dict(created_at="not-a-time", categoria="agroquimico"), dict(unidad_negocio="Insumos"))
    assert values(supplies.silver_supplies(spark, tables), "event_id", "tipo_movimiento", "unidad_medida") == [
        ("e0", "COMPRA", "kg"), ("e1", "VENTA", "kg")]
    assert values(supplies.supplies_quarantine(spark, tables), "event_id", "failed_rules") == [
        ("e2", ["tipo_movimiento"]), ("e3", ["unidad_medida"]), ("e4", ["created_at_invalid", "categoria"]), ("e5", ["unidad_negocio"])]
    assert values(supplies.supplies_branch_stock(spark, tables), "sucursal", "entradas", "salidas", "saldo") == [("S", 7, 2, 5)]


def test_seed(spark, land):
    tables = land("semillero", {}, dict(evento="PESAJE"), dict(cultivo=" maíz ", cantidad_bolsas="20", destino="B"), dict(cultivo="maiz"),
                  dict(lote_id=None), dict(event_id="e0", execution_date="2026-02-28"))
    assert values(seed.silver_seed(spark, tables), "event_id", "evento", "cultivo") == [
        ("e0", "VENTA", "SOJA"), ("e0", "VENTA", "SOJA"), ("e2", "VENTA", "MAÍZ")]
    # Totals count the redelivered row again; the deduplicated ones don't.
    assert [tuple(r) for r in seed.seed_totals(spark, tables).collect()] == [(3, 180)]
    assert values(seed.seed_totals_dedup(spark, tables), *seed.seed_totals_dedup(spark, tables).columns)[0][1:] == (2, 100)
