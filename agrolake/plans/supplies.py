"""Farm supplies (insumos): stock movements of products between branches.

COMPRA (supplier to branch), TRANSFERENCIA (branch to branch), VENTA (branch to
producer) and CONSUMO (branch to own use). Bronze trims spaces and lower-cases
the movement, category and unit before validating; silver upper-cases the
movement only. Per-batch KPIs add quantities across units and directions as
the business reports them; the stock views net them per branch, product and
unit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrolake.functions import lower_trimmed, parse_event_time, parse_whole_int
from agrolake.operators import rules as R
from agrolake.operators.dedup import distinct_ignoring
from agrolake.operators.kpis import Kpi, compute, count_rows
from agrolake.plans import sqlparts as _sql
from agrolake.sources.landing import BRANCHES, blanks_to_null, read_landing, read_lookup

DOMAIN = "insumos"
RAW_COLUMNS = ("event_id", "event_timestamp", "unidad_negocio", "tipo_evento", "tipo_movimiento",
               "insumo", "categoria", "cantidad", "unidad_medida", "origen", "destino", "sucursal",
               "created_at")
# Normalized (lower-case) movement types, categories and units accepted by bronze.
MOVEMENTS = ("compra", "transferencia", "venta", "consumo")
CATEGORIES = ("fertilizante", "agroquímico", "semilla")
UNITS = ("kg", "lt", "bolsas")
BUSINESS_UNIT = "insumos"
EVENT_TYPE = "insumo_movement"
BRONZE_COLUMNS = RAW_COLUMNS + ("event_ts", "created_at_ts", "execution_date")
SILVER_COLUMNS = ("event_id", "event_ts", "tipo_movimiento", "insumo", "categoria", "cantidad",
                  "unidad_medida", "origen", "destino", "sucursal", "execution_date")


def bronze_rules() -> list[R.Rule]:
    """Bronze rules in reporting order; the names label quarantined rows."""
    return [
        R.not_null("event_id", "event_id_null"),
        R.Rule("event_ts_invalid", F.col("event_ts").isNotNull()),
        R.Rule("created_at_invalid", F.col("created_at_ts").isNotNull()),
        R.equals("unidad_negocio", BUSINESS_UNIT, "unidad_negocio"),
        R.equals("tipo_evento", EVENT_TYPE, "tipo_evento"),
        R.in_set("tipo_movimiento", MOVEMENTS, "tipo_movimiento"),
        R.in_set("categoria", CATEGORIES, "categoria"),
        R.in_set("unidad_medida", UNITS, "unidad_medida"),
        R.positive("cantidad", "cantidad"),
    ]


def bronze_typed(raw: DataFrame) -> DataFrame:
    """Normalized enums, int quantity and both parsed times, before any rule."""
    return raw.withColumns({
        "tipo_movimiento": lower_trimmed("tipo_movimiento"),
        "categoria": lower_trimmed("categoria"),
        "unidad_medida": lower_trimmed("unidad_medida"),
        "cantidad": parse_whole_int("cantidad"),
        "event_ts": parse_event_time("event_timestamp"),
        "created_at_ts": parse_event_time("created_at"),
    })


def bronze_rows(raw: DataFrame) -> DataFrame:
    return blanks_to_null(R.apply_rules(bronze_typed(raw), bronze_rules()).select(*BRONZE_COLUMNS))


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Every raw row bronze rejects, with the names of all the rules it breaks."""
    typed = bronze_typed(raw)
    rules = bronze_rules()
    return (typed.filter(~R.all_pass(rules))
            .select(F.expr("NULLIF(event_id, '')").alias("event_id"), "batch_id", "execution_date",
                    R.failed_rules(rules).alias("failed_rules")))


def silver_rows(bronze: DataFrame) -> DataFrame:
    """Known movement and positive quantity, movement upper-cased, time parsed again."""
    kept = bronze.filter(F.col("event_id").isNotNull() & F.col("tipo_movimiento").isin(*MOVEMENTS)
                         & (F.col("cantidad") > 0))
    return kept.select(
        "event_id", parse_event_time("event_timestamp").alias("event_ts"),
        F.upper("tipo_movimiento").alias("tipo_movimiento"), "insumo", "categoria", "cantidad",
        "unidad_medida", "origen", "destino", "sucursal", "execution_date")


def _qty():
    return F.sum("cantidad")


def _largest_first(*keys):
    return (lambda: F.col("cantidad_total").desc(),) + tuple((lambda k=k: F.col(k).asc()) for k in keys)


TOTALS = Kpi("kpi_general", (), (
    ("total_eventos", count_rows),
    ("insumos_distintos", lambda: F.count_distinct("insumo")),
    ("cantidad_total", _qty),
))
_EVENTS_QTY = (("eventos", count_rows), ("cantidad_total", _qty))
BY_CATEGORY = Kpi("kpi_categoria", ("categoria",), _EVENTS_QTY, order=_largest_first("categoria"))
BY_ITEM = Kpi("kpi_insumo", ("insumo", "unidad_medida"), _EVENTS_QTY,
              order=_largest_first("insumo", "unidad_medida"))
BY_MOVEMENT = Kpi("kpi_movimiento", ("tipo_movimiento",), _EVENTS_QTY)
BY_BRANCH = Kpi("kpi_sucursal", ("sucursal",), _EVENTS_QTY, order=_largest_first("sucursal"))
BY_ORIGIN = Kpi("kpi_origen", ("origen",), _EVENTS_QTY)
BY_DESTINATION = Kpi("kpi_destino", ("destino",), _EVENTS_QTY)


DAILY_TABLE = "kpi_diario"


def daily_rows(silver: DataFrame) -> DataFrame:
    """Per batch and UTC day of the event, oldest first with a NULL day first."""
    return (silver.withColumn("fecha", F.to_date("event_ts"))
            .groupBy("execution_date", "fecha")
            .agg(count_rows().alias("eventos"), _qty().alias("cantidad_total"))
            .orderBy(F.col("execution_date").asc(), F.col("fecha").asc_nulls_first()))


def flows(silver_all: DataFrame) -> DataFrame:
    """Signed stock flows: one row per (branch, product, unit, movement side).

    COMPRA and TRANSFERENCIA add to ``sucursal``; VENTA and CONSUMO subtract from
    it; a TRANSFERENCIA also subtracts from the branch named in ``origen``.
    Redelivered rows (equal except the batch label) count once.
    """
    rows = distinct_ignoring(silver_all, ["execution_date"])
    mv = F.col("tipo_movimiento")
    at_branch = rows.select(
        F.col("sucursal").alias("branch"), "insumo", "unidad_medida", "event_ts",
        F.when(mv.isin("COMPRA", "TRANSFERENCIA"), F.col("cantidad").cast("bigint")).alias("entrada"),
        F.when(mv.isin("VENTA", "CONSUMO"), F.col("cantidad").cast("bigint")).alias("salida"),
    ).filter(F.col("entrada").isNotNull() | F.col("salida").isNotNull())
    out_of_origin = rows.filter(mv == "TRANSFERENCIA").select(
        F.col("origen").alias("branch"), "insumo", "unidad_medida", "event_ts",
        F.lit(None).cast("bigint").alias("entrada"), F.col("cantidad").cast("bigint").alias("salida"))
    return at_branch.unionByName(out_of_origin)


def branch_stock_rows(silver_all: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("bigint")
    return (flows(silver_all).groupBy("branch", "insumo", "unidad_medida")
            .agg(F.coalesce(F.sum("entrada"), zero).alias("entradas"),
                 F.coalesce(F.sum("salida"), zero).alias("salidas"))
            .select(F.col("branch").alias("sucursal"), "insumo", "unidad_medida", "entradas", "salidas",
                    (F.col("entradas") - F.col("salidas")).alias("saldo")))


def running_balance_rows(silver_all: DataFrame) -> DataFrame:
    """Daily net flow and running stock per branch, product and unit.

    Flows are summed per day first, so the running-sum window sees at most one
    row per day of each series, however many movements a branch has.
    """
    zero = F.lit(0).cast("bigint")
    daily = (flows(silver_all).filter(F.col("event_ts").isNotNull())
             .withColumn("fecha", F.to_date("event_ts"))
             .groupBy("branch", "insumo", "unidad_medida", "fecha")
             .agg((F.coalesce(F.sum("entrada"), zero) - F.coalesce(F.sum("salida"), zero)).alias("neto_dia")))
    upto = Window.partitionBy("branch", "insumo", "unidad_medida").orderBy("fecha") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(F.col("branch").alias("sucursal"), "insumo", "unidad_medida", "fecha", "neto_dia",
                        F.sum("neto_dia").over(upto).alias("saldo_acumulado"))


def stock_age_rows(silver_all: DataFrame) -> DataFrame:
    """Age of the stock on hand per branch, product and unit, when the oldest goods leave first.

    What is left then comes from the latest additions, so each day's additions count only as
    far as later ones fall short of the balance. Ages run to the latest day of any movement.
    Flows are summed per day first, so the windows see one row per day of each series.
    """
    series = ["branch", "insumo", "unidad_medida"]
    zero = F.lit(0).cast("bigint")
    daily = (flows(silver_all).filter(F.col("event_ts").isNotNull()).withColumn("fecha", F.to_date("event_ts"))
             .groupBy(*series, "fecha")
             .agg(F.coalesce(F.sum("entrada"), zero).alias("entrada"), F.coalesce(F.sum("salida"), zero).alias("salida")))
    today = daily.agg(F.max("fecha")).scalar()
    later = Window.partitionBy(*series).orderBy(F.col("fecha").desc()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("saldo") - F.coalesce(F.sum("entrada").over(later), zero)
    taken = (daily.withColumn("saldo", F.sum(F.col("entrada") - F.col("salida")).over(Window.partitionBy(*series)))
             .withColumn("taken", F.least("entrada", left)).filter("taken > 0")
             .withColumn("age", F.datediff(today, "fecha")))
    return (taken.groupBy(*series)
            .agg(F.max("saldo").alias("saldo"), F.min("fecha").alias("fecha_mas_antigua"),
                 (F.sum(F.col("taken") * F.col("age")) / F.sum("taken")).alias("edad_media_dias"))
            .withColumnRenamed("branch", "sucursal"))


def stock_alert_rows(silver_all: DataFrame) -> DataFrame:
    """Days on which a branch's running stock of a product is below zero.

    More sold, consumed or transferred out than ever received points at missing
    purchase records or wrong units; each such day is reported with its running
    balance.
    """
    return running_balance_rows(silver_all).filter(F.col("saldo_acumulado") < 0) \
        .select("sucursal", "insumo", "unidad_medida", "fecha", "neto_dia", "saldo_acumulado")


PIVOT_MOVEMENTS = ("COMPRA", "TRANSFERENCIA", "VENTA", "CONSUMO")


def branch_movement_pivot_rows(silver_all: DataFrame) -> DataFrame:
    """Quantity per branch with one column per movement type (0 when none)."""
    zero = F.lit(0).cast("bigint")
    return silver_all.groupBy("sucursal").agg(*[
        F.coalesce(F.sum(F.when(F.col("tipo_movimiento") == m, F.col("cantidad"))), zero).alias(m.lower())
        for m in PIVOT_MOVEMENTS])


def by_province_rows(silver_all: DataFrame, branches: DataFrame) -> DataFrame:
    """Events and quantity per province of the branch and category.

    Rows are summed per (branch, category) before the lookup join, so the join
    input is bounded by branches times categories.
    """
    per_branch = silver_all.groupBy("sucursal", "categoria").agg(
        count_rows().alias("n"), _qty().alias("q"))
    cities = branches.select(F.col("city").alias("sucursal"), "province")
    return (per_branch.join(cities, "sucursal", "left").groupBy("province", "categoria")
            .agg(F.sum("n").alias("eventos"), F.sum("q").alias("cantidad_total")))


def top_items_per_branch_rows(silver_all: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` products by quantity per branch, ties kept (rank = 1 + strictly larger groups)."""
    per_item = (silver_all.filter(F.col("sucursal").isNotNull())
                .groupBy("sucursal", "insumo", "unidad_medida").agg(_qty().alias("cantidad_total")))
    rank = F.rank().over(Window.partitionBy("sucursal").orderBy(F.col("cantidad_total").desc_nulls_last()))
    return per_item.withColumn("puesto", rank.cast("int")).filter(F.col("puesto") <= top)


def approx_distinct_buyers_rows(silver_all: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per branch on sales."""
    sales = silver_all.filter((F.col("tipo_movimiento") == "VENTA") & F.col("destino").isNotNull())
    return sales.groupBy("sucursal").agg(
        F.approx_count_distinct("destino", rsd).cast("double").alias("compradores_aprox"))


# ---------------------------------------------------------------- jobs

def bronze_supplies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze_rows(read_landing(spark, tables_dir, DOMAIN, blanks_as_null=False))


def silver_supplies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_rows(bronze_supplies(spark, tables_dir))


def supplies_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantine_rows(read_landing(spark, tables_dir, DOMAIN, blanks_as_null=False))


def supplies_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compute(silver_supplies(spark, tables_dir), TOTALS)


def supplies_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compute(silver_supplies(spark, tables_dir), BY_CATEGORY)


def supplies_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compute(silver_supplies(spark, tables_dir), BY_ITEM)


def supplies_by_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compute(silver_supplies(spark, tables_dir), BY_MOVEMENT)


def supplies_by_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compute(silver_supplies(spark, tables_dir), BY_BRANCH)


def supplies_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compute(silver_supplies(spark, tables_dir), BY_ORIGIN)


def supplies_by_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compute(silver_supplies(spark, tables_dir), BY_DESTINATION)


def supplies_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_rows(silver_supplies(spark, tables_dir))


def supplies_branch_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return branch_stock_rows(silver_supplies(spark, tables_dir))


def supplies_running_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_balance_rows(silver_supplies(spark, tables_dir))


def supplies_stock_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock_age_rows(silver_supplies(spark, tables_dir))


def supplies_stock_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock_alert_rows(silver_supplies(spark, tables_dir))


def supplies_branch_movement_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return branch_movement_pivot_rows(silver_supplies(spark, tables_dir))


def supplies_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    return by_province_rows(silver_supplies(spark, tables_dir), read_lookup(spark, tables_dir, BRANCHES))


def top_items_per_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_items_per_branch_rows(silver_supplies(spark, tables_dir))


def approx_distinct_buyers_by_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_buyers_rows(silver_supplies(spark, tables_dir))


GOLD_TABLES = (TOTALS, BY_CATEGORY, BY_ITEM, BY_MOVEMENT, BY_BRANCH, BY_ORIGIN, BY_DESTINATION)

# ---------------------------------------------------------------- the same results in DuckDB SQL

BRONZE_SUPPLIES_SQL = f"SELECT {', '.join(BRONZE_COLUMNS)} FROM ({_sql.bronze('insumos')}) b"
SILVER_SUPPLIES_SQL = _sql.silver("insumos")
SUPPLIES_QUARANTINE_SQL = f"""
SELECT event_id, batch_id, execution_date, list_filter([
    CASE WHEN event_id IS NULL THEN 'event_id_null' END,
    CASE WHEN event_ts IS NULL THEN 'event_ts_invalid' END,
    CASE WHEN created_at_ts IS NULL THEN 'created_at_invalid' END,
    CASE WHEN NOT coalesce(unidad_negocio = 'insumos', FALSE) THEN 'unidad_negocio' END,
    CASE WHEN NOT coalesce(tipo_evento = 'insumo_movement', FALSE) THEN 'tipo_evento' END,
    CASE WHEN NOT coalesce(tipo_movimiento IN ('compra','transferencia','venta','consumo'), FALSE) THEN 'tipo_movimiento' END,
    CASE WHEN NOT coalesce(categoria IN ('fertilizante','agroquímico','semilla'), FALSE) THEN 'categoria' END,
    CASE WHEN NOT coalesce(unidad_medida IN ('kg','lt','bolsas'), FALSE) THEN 'unidad_medida' END,
    CASE WHEN NOT coalesce(cantidad > 0, FALSE) THEN 'cantidad' END], lambda x: x IS NOT NULL) AS failed_rules
FROM ({_sql.bronze_flagged('insumos')}) b WHERE NOT is_valid"""


def _per_batch(keys: str, order: bool) -> str:
    tail = f" ORDER BY execution_date, cantidad_total DESC, {keys}" if order else ""
    return _sql.with_silver("insumos", f"""
SELECT execution_date, {keys}, count(*) AS eventos, CAST(sum(cantidad) AS BIGINT) AS cantidad_total
FROM s GROUP BY execution_date, {keys}{tail}""")


SUPPLIES_TOTALS_SQL = _sql.with_silver("insumos", """
SELECT execution_date, count(*) AS total_eventos, count(DISTINCT insumo) AS insumos_distintos,
       CAST(sum(cantidad) AS BIGINT) AS cantidad_total FROM s GROUP BY execution_date""")
SUPPLIES_BY_CATEGORY_SQL = _per_batch("categoria", True)
SUPPLIES_BY_ITEM_SQL = _per_batch("insumo, unidad_medida", True)
SUPPLIES_BY_MOVEMENT_SQL = _per_batch("tipo_movimiento", False)
SUPPLIES_BY_BRANCH_SQL = _per_batch("sucursal", True)
SUPPLIES_BY_ORIGIN_SQL = _per_batch("origen", False)
SUPPLIES_BY_DESTINATION_SQL = _per_batch("destino", False)
SUPPLIES_DAILY_SQL = _sql.with_silver("insumos", """
SELECT execution_date, CAST(event_ts AS DATE) AS fecha, count(*) AS eventos,
       CAST(sum(cantidad) AS BIGINT) AS cantidad_total
FROM s GROUP BY 1, 2 ORDER BY execution_date, fecha NULLS FIRST""")
_FLOWS = """
, d AS (SELECT DISTINCT event_id, event_ts, tipo_movimiento, insumo, categoria, cantidad, unidad_medida,
                        origen, destino, sucursal FROM s)
, f AS (SELECT sucursal AS branch, insumo, unidad_medida, event_ts,
               CASE WHEN tipo_movimiento IN ('COMPRA','TRANSFERENCIA') THEN cantidad END AS entrada,
               CASE WHEN tipo_movimiento IN ('VENTA','CONSUMO') THEN cantidad END AS salida FROM d
        UNION ALL
        SELECT origen, insumo, unidad_medida, event_ts, NULL, cantidad FROM d
        WHERE tipo_movimiento = 'TRANSFERENCIA')
"""
SUPPLIES_BRANCH_STOCK_SQL = _sql.with_silver("insumos", _FLOWS + """
SELECT branch AS sucursal, insumo, unidad_medida, CAST(coalesce(sum(entrada), 0) AS BIGINT) AS entradas,
       CAST(coalesce(sum(salida), 0) AS BIGINT) AS salidas,
       CAST(coalesce(sum(entrada), 0) - coalesce(sum(salida), 0) AS BIGINT) AS saldo
FROM f WHERE entrada IS NOT NULL OR salida IS NOT NULL GROUP BY branch, insumo, unidad_medida""")
SUPPLIES_RUNNING_BALANCE_SQL = _sql.with_silver("insumos", _FLOWS + """
, g AS (SELECT branch, insumo, unidad_medida, CAST(event_ts AS DATE) AS fecha,
               coalesce(sum(entrada), 0) - coalesce(sum(salida), 0) AS neto_dia
        FROM f WHERE (entrada IS NOT NULL OR salida IS NOT NULL) AND event_ts IS NOT NULL
        GROUP BY 1, 2, 3, 4)
SELECT branch AS sucursal, insumo, unidad_medida, fecha, CAST(neto_dia AS BIGINT) AS neto_dia,
       CAST(sum(neto_dia) OVER (PARTITION BY branch, insumo, unidad_medida ORDER BY fecha) AS BIGINT)
         AS saldo_acumulado
FROM g""")
SUPPLIES_STOCK_AGE_SQL = _sql.with_silver("insumos", _FLOWS + """
, g AS (SELECT branch, insumo, unidad_medida, CAST(event_ts AS DATE) AS fecha,
               coalesce(sum(entrada), 0) AS entrada, coalesce(sum(salida), 0) AS salida
        FROM f WHERE (entrada IS NOT NULL OR salida IS NOT NULL) AND event_ts IS NOT NULL GROUP BY 1, 2, 3, 4)
, b AS (SELECT branch, insumo, unidad_medida, sum(entrada) - sum(salida) AS saldo FROM g GROUP BY 1, 2, 3)
, t AS (SELECT b.*, g.fecha, greatest(0, least(g.entrada, b.saldo - coalesce((SELECT sum(l.entrada) FROM g l
                 WHERE l.branch IS NOT DISTINCT FROM g.branch AND l.insumo IS NOT DISTINCT FROM g.insumo
                   AND l.unidad_medida = g.unidad_medida AND l.fecha > g.fecha), 0))) AS q
        FROM g JOIN b ON b.branch IS NOT DISTINCT FROM g.branch AND b.insumo IS NOT DISTINCT FROM g.insumo
                     AND b.unidad_medida = g.unidad_medida)
SELECT branch AS sucursal, insumo, unidad_medida, CAST(saldo AS BIGINT) AS saldo, min(fecha) AS fecha_mas_antigua,
       sum(q * ((SELECT max(fecha) FROM g) - fecha)) / sum(q) AS edad_media_dias
FROM t WHERE q > 0 GROUP BY branch, insumo, unidad_medida, saldo""")
SUPPLIES_STOCK_ALERTS_SQL = (
    "SELECT sucursal, insumo, unidad_medida, fecha, neto_dia, saldo_acumulado FROM ("
    + SUPPLIES_RUNNING_BALANCE_SQL + ") b WHERE saldo_acumulado < 0")
SUPPLIES_BRANCH_MOVEMENT_PIVOT_SQL = _sql.with_silver("insumos", """
SELECT sucursal,
  CAST(coalesce(sum(CASE WHEN tipo_movimiento = 'COMPRA' THEN cantidad END), 0) AS BIGINT) AS compra,
  CAST(coalesce(sum(CASE WHEN tipo_movimiento = 'TRANSFERENCIA' THEN cantidad END), 0) AS BIGINT) AS transferencia,
  CAST(coalesce(sum(CASE WHEN tipo_movimiento = 'VENTA' THEN cantidad END), 0) AS BIGINT) AS venta,
  CAST(coalesce(sum(CASE WHEN tipo_movimiento = 'CONSUMO' THEN cantidad END), 0) AS BIGINT) AS consumo
FROM s GROUP BY sucursal""")
SUPPLIES_BY_PROVINCE_SQL = _sql.with_silver("insumos", """
SELECT b.province, s.categoria, count(*) AS eventos, CAST(sum(s.cantidad) AS BIGINT) AS cantidad_total
FROM s LEFT JOIN sucursales b ON s.sucursal = b.city GROUP BY b.province, s.categoria""")
TOP_ITEMS_PER_BRANCH_SQL = _sql.with_silver("insumos", """
, g AS (SELECT sucursal, insumo, unidad_medida, CAST(sum(cantidad) AS BIGINT) AS cantidad_total
        FROM s WHERE sucursal IS NOT NULL GROUP BY 1, 2, 3)
SELECT * FROM (SELECT *, CAST(1 + (SELECT count(*) FROM g g2 WHERE g2.sucursal = g.sucursal
                                   AND g2.cantidad_total > g.cantidad_total) AS INTEGER) AS puesto FROM g) r
WHERE puesto <= 3""")
