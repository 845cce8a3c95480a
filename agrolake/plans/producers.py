"""Producers as customers, across farm supplies and seed lots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.operators.dedup import distinct_ignoring
from agrolake.plans import seed, supplies
from agrolake.plans import sqlparts as _sql


def account_rows(supplies_silver: DataFrame, seed_silver: DataFrame) -> DataFrame:
    """What each producer bought, where, and for how long they have bought nothing.

    Redelivered sales count once. Sales are summed per producer and branch first, which also
    gives the main branch: that with most sales, ties to the first by code point.
    """
    def sales(silver: DataFrame, movement: str, branch: str, kind: str, bags) -> DataFrame:
        sold = silver.filter((F.col(movement) == "VENTA") & F.col("destino").isNotNull())
        return distinct_ignoring(sold, ["execution_date"]).select(
            F.col("destino").alias("productor"), F.col(branch).alias("branch"), "event_ts", F.lit(kind).alias("kind"),
            bags.cast("bigint").alias("bolsas"))

    every = sales(supplies_silver, "tipo_movimiento", "sucursal", "insumos", F.lit(0)).unionByName(
        sales(seed_silver, "evento", "origen", "semilla", F.col("cantidad_bolsas")))
    per_branch = every.groupBy("productor", "branch").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("kind") == "insumos").alias("insumos"), F.sum("bolsas").alias("bolsas"),
        F.min("event_ts").alias("first"), F.max("event_ts").alias("last"))
    today = every.agg(F.to_date(F.max("event_ts"))).scalar()
    main = F.min(F.when(F.col("branch").isNotNull(), F.struct(-F.col("n"), "branch")))
    return (per_branch.groupBy("productor")
            .agg(F.sum("insumos").alias("ventas_insumos"), F.sum(F.col("n") - F.col("insumos")).alias("ventas_semilla"),
                 F.sum("bolsas").alias("bolsas"), F.to_date(F.min("first")).alias("primera_compra"),
                 F.to_date(F.max("last")).alias("ultima_compra"), main.getField("branch").alias("sucursal_principal"))
            .select("productor", "ventas_insumos", "ventas_semilla", "bolsas", "primera_compra", "ultima_compra",
                    F.datediff(today, "ultima_compra").alias("dias_sin_comprar"), "sucursal_principal"))


def producer_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return account_rows(supplies.silver_supplies(spark, tables_dir), seed.silver_seed(spark, tables_dir))


# ---------------------------------------------------------------- the same result in DuckDB SQL

PRODUCER_ACCOUNTS_SQL = f"""
WITH i AS (SELECT DISTINCT * EXCLUDE (execution_date) FROM ({_sql.silver('insumos')}) x
           WHERE tipo_movimiento = 'VENTA' AND destino IS NOT NULL)
, s AS (SELECT DISTINCT * EXCLUDE (execution_date) FROM ({_sql.silver('semillero')}) x WHERE evento = 'VENTA' AND destino IS NOT NULL)
, v AS (SELECT destino AS productor, sucursal AS b, event_ts AS t, 1 AS i, 0 AS s, 0 AS q FROM i
        UNION ALL SELECT destino, origen, event_ts, 0, 1, cantidad_bolsas FROM s)
, b AS (SELECT productor, b, row_number() OVER (PARTITION BY productor ORDER BY count(*) DESC, b) AS k
        FROM v WHERE b IS NOT NULL GROUP BY productor, b)
SELECT v.productor, CAST(sum(i) AS BIGINT) AS ventas_insumos, CAST(sum(s) AS BIGINT) AS ventas_semilla, CAST(sum(q) AS BIGINT) AS bolsas,
       CAST(min(t) AS DATE) AS primera_compra, CAST(max(t) AS DATE) AS ultima_compra,
       CAST((SELECT max(t) FROM v) AS DATE) - CAST(max(t) AS DATE) AS dias_sin_comprar, any_value(b.b) AS sucursal_principal
FROM v LEFT JOIN b ON b.productor = v.productor AND b.k = 1 GROUP BY v.productor"""
