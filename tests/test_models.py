import datetime as dt

from pyspark.sql import functions as F

from agrolake.plans import models, supplies, swine


def test_sale_weight_model_beats_the_mean_on_held_out_lots(spark, sf001):
    features = models.lot_features(swine.silver_swine(spark, sf001))
    sold = features.filter(F.col("peso_venta_kg").isNotNull()
                           & F.coalesce(*[F.col(c) for c in models._feature_columns()]).isNotNull())
    # Held-out split on a hash of the lot id, so it does not depend on partitioning.
    held = F.abs(F.hash("lote_id")) % 5 == 0
    train, test = sold.filter(~held), sold.filter(held)
    model = models.sale_weight_pipeline().fit(train)
    mean = train.agg(F.avg("peso_venta_kg")).first()[0]
    scored = model.transform(test)
    err = scored.agg(F.avg(F.abs(F.col("prediction") - F.col("peso_venta_kg")))).first()[0]
    base = test.agg(F.avg(F.abs(F.lit(mean) - F.col("peso_venta_kg")))).first()[0]
    assert test.count() > 20
    assert err <= base


def test_sale_weight_job_scores_unsold_lots(spark, sf001):
    out = models.swine_sale_weight_model(spark, sf001)
    assert out.filter(~F.col("vendido")).count() > 0
    assert out.filter(F.col("peso_venta_predicho_kg").isNull()).count() == 0


def test_forecast_shape_and_held_out_error(spark, sf001):
    """Held-out last 14 days. Daily demand is intermittent, so the forecast targets the
    expected quantity: it is measured by squared error, on days and on each series' 14-day
    total, against forecasting no demand at all."""
    demand = models.daily_demand(supplies.silver_supplies(spark, sf001))
    end = demand.agg(F.max("fecha")).first()[0]
    cut = end - dt.timedelta(days=14)
    history = demand.filter(F.col("fecha") <= F.lit(cut))
    actual = demand.filter(F.col("fecha") > F.lit(cut))
    forecast = models.forecast_rows(history)
    n_series = history.select(*models.SERIES).distinct().count()
    assert forecast.count() == 14 * n_series
    assert forecast.filter(F.col("cantidad_prevista") < 0).count() == 0
    joined = forecast.join(actual, [*models.SERIES, "fecha"], "inner")
    sq = joined.agg(F.avg((F.col("cantidad_prevista") - F.col("cantidad")) ** 2),
                    F.avg(F.col("cantidad") ** 2)).first()
    assert sq[0] <= sq[1]
    totals = joined.groupBy(*models.SERIES).agg(F.sum("cantidad_prevista").alias("f"),
                                                F.sum("cantidad").alias("a"))
    tot = totals.agg(F.avg((F.col("f") - F.col("a")) ** 2), F.avg(F.col("a") ** 2)).first()
    assert tot[0] <= tot[1]


def test_demand_calendar_has_no_gaps(spark, odd):
    demand = models.daily_demand(supplies.silver_supplies(spark, odd))
    spans = demand.groupBy(*models.SERIES).agg(
        F.count(F.lit(1)).alias("n"), F.datediff(F.max("fecha"), F.min("fecha")).alias("d"))
    assert spans.filter(F.col("n") != F.col("d") + 1).count() == 0


def test_forecast_same_from_sparse_or_filled_days(spark, sf001):
    silver = supplies.silver_supplies(spark, sf001)
    sparse = models.forecast_rows(models.daily_totals(silver))
    filled = models.forecast_rows(models.daily_demand(silver))
    a = {(r[0], r[1], r[2], r[3]): r[4] for r in sparse.collect()}
    b = {(r[0], r[1], r[2], r[3]): r[4] for r in filled.collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k] - b[k]) <= 1e-9 * max(1.0, abs(b[k])) for k in a)
