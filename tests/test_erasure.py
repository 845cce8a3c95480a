"""Producers leave every stored layer, also when the job stops midway. All names are made up for the test."""

import glob

import pytest

from agrolake.plans import erasure, pipeline
from agrolake.sources.storage import Layout
from agrolake.sources.landing import landing_schema

NAMES = ["Productor 7", "Productor 30"]


def supply(event, place, date, movement="Venta"):
    return (event, "2026-01-05T10:00:00", "insumos", "insumo_movement", movement, "urea", "fertilizante", "5", "kg", "S", place, "S",
            "2026-01-05T10:00:00.000001", 1, date)


def seed_lot(event, place, date):
    return (event, "l1", "2026-01-05T10:00:00", "semillero", "x", "VENTA", "Soja", "5", "S", place, "2026-01-05T10:00:00", 1, date)


@pytest.fixture
def layout(spark, tmp_path):
    layout = Layout.under(str(tmp_path))
    rows = {"insumos": [supply("e1", "Productor 7", "2026-02-01"), supply("e1", "Productor 7", "2026-02-01"),
                        supply("e2", "Productor 7 , Sur", "2026-02-01"), supply("e3", "Productor 71", "2026-02-01"),
                        supply("e4", "Productor 30", "2026-02-01", "unknown"), supply("e5", " padded, \"quoted\"", "2026-02-01"),
                        supply("e6", "productor 7", "2026-02-08"), supply("e7", None, "2026-02-08")],
            "semillero": [seed_lot("s1", "Productor 30", "2026-02-01"), seed_lot("s2", "Productor 3", "2026-02-08")]}
    for domain, landed in rows.items():
        raw = spark.createDataFrame(landed, landing_schema(domain))
        pipeline.land_raw_batches(raw, layout, domain, "test")
        for date in ("2026-02-01", "2026-02-08"):
            pipeline.run_domain(spark, layout, domain, date)
    return layout


def stored_places(spark, layout):
    """Every destination in any file of the four layers, and those in the KPI tables by branch."""
    out = set()
    for layer in ("bronze", "silver", "gold"):
        for file in glob.glob(f"{getattr(layout, layer)}/**/*.parquet", recursive=True):
            rows = spark.read.parquet(file)
            out |= {r[0] for c in {"destino", "sucursal"} & set(rows.columns) for r in rows.select(c).collect()}
    texts = [open(f, encoding="utf-8").read() for f in glob.glob(f"{layout.raw}/**/*.csv", recursive=True)]
    return out, "".join(texts)


def check_erased(spark, layout):
    places, text = stored_places(spark, layout)
    assert places == {"BORRADO", "Productor 71", " padded, \"quoted\"", "productor 7", None, "Productor 3", "S"}
    assert "Productor 7," not in text and "Productor 30" not in text and "Productor 71" in text
    raw, manifest = pipeline.read_raw_batch(spark, layout, "insumos", "2026-02-01")
    assert manifest["rows"] == raw.count() == 6
    assert sorted(r.destino for r in raw.collect()) == [" padded, \"quoted\"", *["BORRADO"] * 4, "Productor 71"]


def test_names_leave_every_layer(spark, layout):
    untouched = glob.glob(f"{layout.silver}/insumos/date=2026-02-08/*.parquet")
    got = {tuple(r) for r in erasure.erase_producers(spark, layout, NAMES).collect()}
    want = {("insumos", "raw", 6, 4), ("insumos", "bronze", 5, 3), ("insumos", "silver", 5, 3)} | {
        ("semillero", layer, 1, 1) for layer in erasure.LAYERS}
    assert got == {(d, layer, "2026-02-01", n, m) for d, layer, n, m in want} | {
        (d, layer, "2026-02-08", 2 if d == "insumos" else 1, 0) for d, layer, _, _ in want}
    check_erased(spark, layout)
    assert untouched == glob.glob(f"{layout.silver}/insumos/date=2026-02-08/*.parquet")
    again = {tuple(r) for r in erasure.erase_producers(spark, layout, NAMES).collect()}
    assert again == {(*r[:4], 0) for r in got}


@pytest.mark.parametrize("stop_at", ["_put_in_place", "write_manifest", "rebuild_gold"])
def test_a_stopped_run_can_be_completed(spark, layout, monkeypatch, stop_at):
    calls, step = [], getattr(erasure, stop_at)

    def stop(*args):
        calls.append(args)
        if stop_at == "rebuild_gold" or len(calls) > 5:
            raise KeyboardInterrupt
        return step(*args)

    if stop_at == "write_manifest":  # after the batch's files were replaced, before its manifest is
        def stop(spark_, folder, manifest):
            if "_erasure" not in folder:
                raise KeyboardInterrupt
            return step(spark_, folder, manifest)
    monkeypatch.setattr(erasure, stop_at, stop)
    with pytest.raises(KeyboardInterrupt):
        erasure.erase_producers(spark, layout, NAMES)
    monkeypatch.undo()
    erasure.erase_producers(spark, layout, NAMES)
    check_erased(spark, layout)
