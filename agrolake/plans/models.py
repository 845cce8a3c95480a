"""Predictive jobs: swine sale weight and supplies demand.

Both build their features with aggregates (one row per lot, or per series and
day), so the data that reaches the learner is bounded by lots or by series
times days, not by raw events, and nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.plans import supplies, swine

# Stages before the sale whose average weight and head count describe a lot.
EARLY_STAGES = ("NACIMIENTO", "ALIMENTACION", "SANIDAD", "TRASLADO")


def lot_features(silver_all: DataFrame) -> DataFrame:
    """One row per lot: farm, average weight and head count per early stage, and the sale weight.

    Redelivered rows (equal except the batch label) count once.
    """
    rows = silver_all.filter(F.col("lote_id").isNotNull()).drop("execution_date").distinct()
    aggs = []
    for stage in EARLY_STAGES:
        on = F.col("evento") == stage
        aggs.append(F.avg(F.when(on, F.col("peso_promedio_kg"))).alias(f"kg_{stage.lower()}"))
        aggs.append(F.avg(F.when(on, F.col("cantidad_animales"))).alias(f"n_{stage.lower()}"))
    sale = F.col("evento") == "VENTA"
    return rows.groupBy("lote_id").agg(
        F.max("granja").alias("granja"), *aggs,
        F.avg(F.when(sale, F.col("peso_promedio_kg"))).alias("peso_venta_kg"))


def _feature_columns():
    return [f"{p}_{s.lower()}" for s in EARLY_STAGES for p in ("kg", "n")]


def sale_weight_pipeline() -> Pipeline:
    numeric = _feature_columns()
    imputed = [f"{c}_i" for c in numeric]
    return Pipeline(stages=[
        Imputer(inputCols=numeric, outputCols=imputed, strategy="mean"),
        StringIndexer(inputCol="granja", outputCol="granja_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["granja_idx"], outputCols=["granja_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=imputed + ["granja_vec"], outputCol="features", handleInvalid="keep"),
        LinearRegression(featuresCol="features", labelCol="peso_venta_kg", regParam=0.1,
                         elasticNetParam=0.0),
    ])


def sale_weight_rows(silver_all: DataFrame) -> DataFrame:
    """Fit on sold lots, then predict every lot's sale weight.

    Returns lote_id, granja, vendido (has a sale), peso_venta_kg (actual, NULL
    when unsold) and peso_venta_predicho_kg. A lot without early stages is
    scored from its farm and the mean of the other lots' stages.
    """
    features = lot_features(silver_all)
    # Fitting makes several passes (imputer means, farm index, solver iterations):
    # they read one persisted copy of the per-lot features, not the raw events.
    train = features.filter(F.col("peso_venta_kg").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = sale_weight_pipeline().fit(train)
    finally:
        train.unpersist()
    scored = model.transform(features)
    return scored.select("lote_id", "granja", F.col("peso_venta_kg").isNotNull().alias("vendido"),
                         "peso_venta_kg", F.col("prediction").alias("peso_venta_predicho_kg"))


def swine_sale_weight_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_weight_rows(swine.silver_swine(spark, tables_dir))


# ---------------------------------------------------------------- demand forecast

SERIES = ("sucursal", "insumo", "unidad_medida")
# Outbound movements that make up demand at a branch.
DEMAND_MOVEMENTS = ("VENTA", "CONSUMO")


def _last_day(df: DataFrame):
    """The last day of the history, as one scalar."""
    return df.agg(F.max("fecha")).first()[0]


def daily_totals(silver_all: DataFrame) -> DataFrame:
    """Demand per series and UTC day, for days with demand only."""
    rows = (silver_all.filter(F.col("tipo_movimiento").isin(*DEMAND_MOVEMENTS)
                              & F.col("event_ts").isNotNull() & F.col("sucursal").isNotNull())
            .withColumn("fecha", F.to_date("event_ts")))
    return rows.groupBy(*SERIES, "fecha").agg(F.sum("cantidad").cast("double").alias("cantidad"))


def daily_demand(silver_all: DataFrame) -> DataFrame:
    """Demand per series and UTC day, with days without demand filled with zero.

    Each series runs from its first demand day to the last day of the whole
    history, so the filled table has series times days rows; the forecast does
    not need it (see ``forecast_rows``), it is for inspection and plotting.
    """
    daily = daily_totals(silver_all)
    end = _last_day(daily)
    if end is None:
        return daily
    calendar = daily.groupBy(*SERIES).agg(F.min("fecha").alias("start")).select(
        *SERIES, F.explode(F.sequence("start", F.lit(end))).alias("fecha"))
    return (calendar.join(daily, [*SERIES, "fecha"], "left")
            .withColumn("cantidad", F.coalesce(F.col("cantidad"), F.lit(0.0))))


def forecast_rows(daily: DataFrame, horizon_days: int = 14, half_life_days: int = 28) -> DataFrame:
    """Weighted mean of each series' daily demand, repeated over the next ``horizon_days``.

    A day counts half as much as one ``half_life_days`` later. Supply demand is
    intermittent (most days have none), so a per-weekday split would be mostly
    noise. The days without demand need no rows: the weights of all days since
    the series' first one have a closed sum, so the work is one row per series.
    ``daily`` may hold only days with demand, or be zero-filled; both give the
    same forecast.
    """
    end = _last_day(daily)
    if end is None:
        return daily.select(*SERIES, "fecha", F.col("cantidad").alias("cantidad_prevista")).limit(0)
    fade = 0.5 ** (1 / half_life_days)
    weight = F.pow(F.lit(fade), F.datediff(F.lit(end), "fecha"))
    per_series = daily.groupBy(*SERIES).agg(
        F.min("fecha").alias("first_day"), F.sum(weight * F.col("cantidad")).alias("weighted"))
    days = F.datediff(F.lit(end), "first_day") + 1
    weights = (1 - F.pow(F.lit(fade), days)) / (1 - fade)
    level = per_series.select(*SERIES, (F.col("weighted") / weights).alias("cantidad_prevista"))
    horizon = F.sequence(F.date_add(F.lit(end), 1), F.date_add(F.lit(end), horizon_days))
    return level.select(*SERIES, F.explode(horizon).alias("fecha"), "cantidad_prevista")


def supplies_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_rows(daily_totals(supplies.silver_supplies(spark, tables_dir)))
