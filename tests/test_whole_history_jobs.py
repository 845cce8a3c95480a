"""Jobs over the whole history: against SQL on the given tables, and worked examples on small made-up ones."""

import datetime as dt
import random

import pytest

from agrolake.plans import grain, producers, supplies, swine, trucks, vet


def day(n, hour=0):
    return dt.datetime(2026, 1, 1) + dt.timedelta(days=n, hours=hour)


def test_double_booked_counts_every_overlap(spark):
    rng = random.Random(2)
    trips = [(f"t{i}", rng.choice(["AB 1", "ab1", "C2", " ", None]), day(0, s := rng.randint(0, 90)),
              day(0, s + rng.randint(-1, 12))) for i in range(300)] + [("u", "AB1", None, day(1)), ("v", "AB1", day(1), None)]
    plate = lambda p: (p or "").replace(" ", "").upper()
    valid = [t for t in trips if plate(t[1]) and t[2] and t[3] and t[3] > t[2]]
    want = {a[0]: n for a in valid if (n := sum(
        plate(a[1]) == plate(b[1]) and a is not b and a[2] < b[3] and b[2] < a[3] for b in valid))}
    summary = spark.createDataFrame(trips, "trip_id string, patente string, inicio timestamp, fin timestamp")
    rows = trucks.double_booked_rows(summary).collect()
    assert {r.trip_id: r.viajes_solapados for r in rows} == want and len(rows) == len(want)


def test_stock_age_takes_the_latest_additions(spark):
    flows = [("e1", day(0), "COMPRA", 100, "X"), ("e2", day(10), "COMPRA", 50, "X"), ("e2", day(10), "COMPRA", 50, "X"),
             ("e3", day(12), "VENTA", 70, "X"), ("e4", day(20), "CONSUMO", 5, "Y"), ("e5", day(3), "COMPRA", 5, "Y"),
             ("e6", None, "COMPRA", 900, "X")]
    rows = [(i, ts, kind, "urea", "fertilizante", n, "kg", "s", "d", place, str(k))
            for k, (i, ts, kind, n, place) in enumerate(flows)]
    schema = ("event_id string, event_ts timestamp, tipo_movimiento string, insumo string, categoria string, cantidad int, "
              "unidad_medida string, origen string, destino string, sucursal string, execution_date string")
    got = supplies.stock_age_rows(spark.createDataFrame(rows, schema)).collect()
    # 80 left: the 50 of day 10, and 30 of day 0. The last movement is on day 20.
    assert [tuple(r) for r in got] == [("X", "urea", "kg", 80, day(0).date(), (50 * 10 + 30 * 20) / 80)]


def test_withdrawal_period_is_open_at_its_start(spark):
    treated = [(1, day(2), "a", "M1", 1.0), (2, day(3), "a", None, 1.0), (3, day(30), "a", "M3", 0.0), (4, day(30), "a", "M4", 1.0),
               (5, day(31), "a", "late", 1.0), (6, day(30), None, "herd", 1.0), (7, day(2), "b", "M7", 1.0)]
    moves = [("a", day(30), "VENTA", "x"), ("a", day(30), "VENTA", "again"), ("a", day(30), "TRASLADO", "x"),
             ("b", day(30), "FAENA", "x"), ("c", day(30), "FAENA", "x")]
    got = vet.withdrawal_check_rows(
        spark.createDataFrame(treated, "treatment_id long, event_ts timestamp, animal_id string, medicine string, dose_ml double"),
        spark.createDataFrame(moves, "animal_id string, event_ts timestamp, tipo_movimiento string, event_id string"))
    # Day 2 is exactly 28 days before the exit, so it does not count.
    assert [tuple(r) for r in got.collect()] == [("a", day(30), "VENTA", 3, day(30), "M4")]


def test_capacity_is_not_multiplied(spark):
    moves = [("e1", day(0), "INGRESO", 3000, " rosario "), ("e1", day(0), "INGRESO", 3000, " rosario "),
             ("e2", day(1), "EGRESO", 5000, "ROSARIO"), ("e3", day(1), "INGRESO", 1000, "Azul")]
    rows = [(i, ts, kind, "Soja", kg, "o", "d", plant, str(k)) for k, (i, ts, kind, kg, plant) in enumerate(moves)]
    silver = spark.createDataFrame(rows, "event_id string, event_ts timestamp, tipo_movimiento string, cereal string, "
                                         "peso_kg int, origen string, destino string, planta_acopio string, execution_date string")
    plants = spark.createDataFrame([("p1", "Rosario"), ("p2", "Rosario "), ("p3", "Azul")], "facility_id string, city string")
    silos = spark.createDataFrame([(1, "p1", 2), (2, "p1", 5), (3, "p2", 3), (4, "p2", None), (5, "p3", None)],
                                  "silo_id long, facility_id string, capacidad_toneladas long")
    got = sorted(tuple(r) for r in grain.capacity_use_rows(silver, plants, silos).collect())
    assert got == [("AZUL", day(1).date(), 1000, 1000, None, None), ("ROSARIO", day(0).date(), 3000, 3000, 10, 0.3),
                   ("ROSARIO", day(1).date(), -5000, -2000, 10, -0.2)]


def test_mortality_is_the_drop_in_head_count(spark):
    rows = [("a", day(0), 100), ("a", day(0), 90), ("a", day(5), 1), ("a", day(9), 80), ("a", day(9), 85), ("b", day(1), 7),
            ("c", day(1), 7), ("c", day(2), 9), (None, day(1), 5), ("d", None, 5)]
    got = swine.mortality_rate_rows(spark.createDataFrame(rows, "lote_id string, event_ts timestamp, cantidad_animales int"))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("a", 100, 85, 15, 0.15), ("b", 7, 7, 0, 0.0), ("c", 7, 9, 0, 0.0)]


def test_empty_runs_follow_each_truck(spark):
    trips = [("t2", "AB 1", day(2), "Y", "Z"), ("t1", "ab1", day(1), "X", "Y"), ("t3", "AB1", day(3), "X", "Y"),
             ("t4", "AB1", day(3), "Z", "X"), ("u1", "C", day(1), "Q", "Z"), ("u2", "C", day(2), "X", "Y"), ("v", "C", None, "A", "B"),
             ("w1", "D", day(1), "Z", "X"), ("w2", None, day(2), "Q", "Z")]
    summary = spark.createDataFrame(trips, "trip_id string, patente string, inicio timestamp, origen string, destino string")
    # AB1 goes X-Y, Y-Z, then empty Z-X, X-Y, and empty Y-Z. C goes Q-Z, empty Z-X, X-Y.
    assert sorted(tuple(r) for r in trucks.empty_run_rows(summary).collect()) == [("Y", "Z", 1, 1, 1), ("Z", "X", 2, 2, 2)]


def test_producer_accounts_add_both_kinds_of_sales(spark):
    sold = [("e1", day(0), "VENTA", "P1", "S"), ("e1", day(0), "VENTA", "P1", "S"), ("e2", day(3), "VENTA", "P1", "R"),
            ("e3", day(9), "COMPRA", "P1", "R"), ("e4", day(5), "VENTA", None, "R"), ("e5", day(1), "VENTA", "P2", None)]
    seeds = [("s1", day(4), "VENTA", "P1", "R", 30), ("s2", day(4), "TRANSFERENCIA", "P1", "R", 50)]
    rows = producers.account_rows(
        spark.createDataFrame([(*r, str(i)) for i, r in enumerate(sold)], "event_id string, event_ts timestamp, "
                              "tipo_movimiento string, destino string, sucursal string, execution_date string"),
        spark.createDataFrame([(*r, "x") for r in seeds], "event_id string, event_ts timestamp, evento string, destino string, "
                              "origen string, cantidad_bolsas int, execution_date string"))
    assert sorted(tuple(r) for r in rows.collect()) == [
        ("P1", 2, 1, 30, day(0).date(), day(4).date(), 0, "R"), ("P2", 1, 0, 0, day(1).date(), day(1).date(), 3, None)]
