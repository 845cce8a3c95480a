"""One star schema of supply, grain and seed movements for BI tools.

The fact table holds ids and measures only. Sites and products have a dimension each, shared by
the three domains. A member keeps its id for good, so later batches add rows without changing
what earlier reports refer to.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.functions import upper_trimmed
from agrolake.operators.dedup import distinct_ignoring
from agrolake.plans import grain, seed, supplies
from agrolake.plans import sqlparts as _sql
from agrolake.plans.pipeline import work_layout
from agrolake.session import checkpoint_dir
from agrolake.sources import versioned
from agrolake.sources.landing import read_lookup

BRANCH, PLANT = "sucursal", "planta"
SITE_KEYS, PRODUCT_KEYS = ("tipo_sitio", "sitio"), ("producto",)
FACTS, SITES, PRODUCTS = "hechos", "dim_sitio", "dim_producto"
STAR_COLUMNS = ("domain", "event_id", "movimiento", "fecha", "sitio_id", "sitio", "province", "producto_id", "producto",
                "cantidad", "unidad")


def movement_rows(supplies_silver: DataFrame, grain_silver: DataFrame, seed_silver: DataFrame) -> DataFrame:
    """Goods movements of the three domains in common columns; redeliveries count once.

    ``hecho_id`` is a digest of the whole silver row, so the same movement has the same id in every run.
    """
    def movements(domain, silver, movement, kind, site, product, amount, unit):
        rows = distinct_ignoring(silver, ["execution_date"])
        content = F.to_json(F.struct(F.lit(domain).alias("domain"), *[F.col(c).cast("string") for c in rows.columns]))
        return rows.select(
            F.md5(content).alias("hecho_id"), F.lit(domain).alias("domain"), "event_id", F.col(movement).alias("movimiento"),
            F.to_date("event_ts").alias("fecha"), F.lit(kind).alias("tipo_sitio"), upper_trimmed(site).alias("sitio"),
            upper_trimmed(product).alias("producto"), F.col(amount).cast("bigint").alias("cantidad"), unit.alias("unidad"))

    return reduce(DataFrame.unionByName, [
        movements("insumos", supplies_silver, "tipo_movimiento", BRANCH, "sucursal", "insumo", "cantidad", F.col("unidad_medida")),
        movements("cereales", grain_silver, "tipo_movimiento", PLANT, "planta_acopio", "cereal", "peso_kg", F.lit("kg")),
        movements("semillero", seed_silver, "evento", BRANCH, "origen", "cultivo", "cantidad_bolsas", F.lit("bolsas")),
    ])


def site_provinces(branches: DataFrame, plants: DataFrame) -> DataFrame:
    """Province per kind of site and city; of several sites in a city, that of the smallest id."""
    def located(lookup, kind, ident):
        return lookup.select(F.lit(kind).alias("tipo_sitio"), upper_trimmed("city").alias("sitio"),
                             F.struct(F.col(ident).alias("id"), "province").alias("site"))
    return (located(branches, BRANCH, "branch_id").unionByName(located(plants, PLANT, "facility_id"))
            .groupBy(*SITE_KEYS).agg(F.min("site").getField("province").alias("province")))


def _same(a: DataFrame, b: DataFrame, keys: Sequence[str]):
    return reduce(lambda x, y: x & y, [a[k].eqNullSafe(b[k]) for k in keys])


def add_members(spark: SparkSession, table_dir: str, members: DataFrame, keys: Sequence[str], id_column: str) -> DataFrame:
    """Add the distinct ``members`` to a dimension and return all of it.

    Known members keep their id and take over new attributes. NULL is a member like any other.
    """
    known, first = versioned.read_current(spark, table_dir), 0
    if known is None:
        numbered = members.withColumn(id_column, F.lit(None).cast("bigint"))
    else:
        first = 1 + (known.agg(F.max(id_column)).first()[0] or 0)
        numbered = members.join(known.select(*keys, id_column), _same(members, known, keys), "left").select(
            *[members[c] for c in members.columns], known[id_column])
    checkpoint_dir(spark)
    # New ids depend on how rows lie in tasks, so they are stored before anything uses them.
    numbered = numbered.withColumn(id_column, F.coalesce(id_column, F.lit(first) + F.monotonically_increasing_id())).checkpoint()
    versioned.upsert(spark, table_dir, numbered, keys, buckets=4)
    return versioned.read_current(spark, table_dir)


def load_star(spark: SparkSession, star_dir: str, movements: DataFrame, provinces: DataFrame) -> DataFrame:
    """Add ``movements`` to the star schema in ``star_dir`` and return all facts with their dimension values.

    Dimensions are written before the facts that refer to them, so a job stopped midway leaves no
    fact without its site or product, and running it again completes the work. Movements that the
    table already holds are not added twice. The facts have a bucket for each month, and only the
    months of ``movements`` are rewritten. Raises ValueError if a fact's id is in no dimension.
    """
    movements = movements.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sites = movements.select(*SITE_KEYS).distinct()
        sites = sites.join(provinces, [*SITE_KEYS], "left")
        sites = add_members(spark, f"{star_dir}/{SITES}", sites, SITE_KEYS, "sitio_id")
        products = add_members(spark, f"{star_dir}/{PRODUCTS}", movements.select(*PRODUCT_KEYS).distinct(), PRODUCT_KEYS, "producto_id")
        facts = (movements.join(sites, _same(movements, sites, SITE_KEYS), "left")
                 .join(products, _same(movements, products, PRODUCT_KEYS), "left")
                 .select("hecho_id", "domain", "event_id", "movimiento", "fecha", "sitio_id", "producto_id", "cantidad", "unidad"))
        versioned.upsert(spark, f"{star_dir}/{FACTS}", facts, ["hecho_id", "fecha"], versioned.month("fecha"))
    finally:
        movements.unpersist()
    return read_star(spark, star_dir)


def read_star(spark: SparkSession, star_dir: str) -> DataFrame:
    """All facts with their dimension values, after a check that every id is in its dimension."""
    facts, sites, products = (versioned.read_current(spark, f"{star_dir}/{t}") for t in (FACTS, SITES, PRODUCTS))
    for dimension, ident in ((sites, "sitio_id"), (products, "producto_id")):
        unknown = facts.select(ident).distinct().join(dimension, ident, "left_anti").count()
        if unknown:
            raise ValueError(f"{unknown} values of {ident} are in no dimension")
    return facts.join(sites, "sitio_id").join(products, "producto_id").select(*STAR_COLUMNS)


def goods_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    movements = movement_rows(supplies.silver_supplies(spark, tables_dir), grain.silver_grain(spark, tables_dir),
                              seed.silver_seed(spark, tables_dir))
    provinces = site_provinces(read_lookup(spark, tables_dir, "sucursales"), read_lookup(spark, tables_dir, "plantas_acopio"))
    return load_star(spark, f"{work_layout(spark).gold}/mercaderias", movements, provinces)


# ---------------------------------------------------------------- the same result in DuckDB SQL

# All columns but the ids, whose values are free.
GOODS_STAR_SCHEMA_SQL = f"""
WITH i AS (SELECT DISTINCT * EXCLUDE (execution_date) FROM ({_sql.silver('insumos')}) x)
, c AS (SELECT DISTINCT * EXCLUDE (execution_date) FROM ({_sql.silver('cereales')}) x)
, s AS (SELECT DISTINCT * EXCLUDE (execution_date) FROM ({_sql.silver('semillero')}) x)
, m AS (SELECT 'insumos' AS domain, event_id, tipo_movimiento AS movimiento, CAST(event_ts AS DATE) AS fecha,
               upper(trim(sucursal)) AS sitio, upper(trim(insumo)) AS producto, cantidad, unidad_medida AS unidad FROM i
        UNION ALL SELECT 'cereales', event_id, tipo_movimiento, CAST(event_ts AS DATE), upper(trim(planta_acopio)),
                         upper(trim(cereal)), peso_kg, 'kg' FROM c
        UNION ALL SELECT 'semillero', event_id, evento, CAST(event_ts AS DATE), upper(trim(origen)), upper(trim(cultivo)),
                         cantidad_bolsas, 'bolsas' FROM s)
, p AS (SELECT TRUE AS plant, upper(trim(city)) AS city, arg_min(province, facility_id) AS province
        FROM plantas_acopio GROUP BY 2
        UNION ALL SELECT FALSE, upper(trim(city)), arg_min(province, branch_id) FROM sucursales GROUP BY 2)
SELECT domain, event_id, movimiento, fecha, sitio, province, producto, CAST(cantidad AS BIGINT) AS cantidad, unidad
FROM m LEFT JOIN p ON p.city = m.sitio AND p.plant = (m.domain = 'cereales')"""
