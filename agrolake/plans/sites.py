"""One name per site across all its recorded spellings.

Farms, ranches, grain plants and branches are typed by hand, so one site appears in several
cases, with and without accents, and with stray spaces. Reports that group by the text split it.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.sources.landing import read_landing

# Column that names the site, for each domain that has one.
SITE_COLUMNS = {"cerdos": "granja", "ganaderia": "establecimiento", "cereales": "planta_acopio", "insumos": "sucursal"}


def site_key(name: str) -> str | None:
    """Text without case, accents (in one character or added to it) and white space; None if it is all white space."""
    letters = "".join(name.split())
    plain = "".join(c for c in unicodedata.normalize("NFD", letters) if not unicodedata.category(c).startswith("M"))
    return unicodedata.normalize("NFD", plain.casefold()) if letters else None


def name_map_rows(names: DataFrame) -> DataFrame:
    """Map each spelling (``grafia``) of a ``domain`` to the most frequent one of the same site.

    ``names`` has one row per use. Uses are counted first, so Python sees each spelling once.
    Ties go to the first spelling by code point. NULL, empty and all-white-space names are left out.
    """
    @F.pandas_udf("string")
    def keys(spellings: pd.Series) -> pd.Series:
        return spellings.map(site_key)

    counted = (names.filter(F.col("grafia") != "").groupBy("domain", "grafia").agg(F.count(F.lit(1)).alias("filas"))
               .withColumn("site", keys("grafia")).filter(F.col("site").isNotNull()))
    best = counted.groupBy("domain", "site").agg(F.min(F.struct(-F.col("filas"), "grafia")).alias("best"))
    return (counted.join(best, ["domain", "site"])
            .select("domain", "grafia", F.col("best.grafia").alias("nombre"), "filas"))


def site_name_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return name_map_rows(reduce(DataFrame.unionByName, [
        read_landing(spark, tables_dir, domain).select(F.lit(domain).alias("domain"), F.col(column).alias("grafia"))
        for domain, column in SITE_COLUMNS.items()]))


# ---------------------------------------------------------------- the same result in DuckDB SQL

SITE_NAME_MAP_SQL = """
WITH u AS (SELECT 'cerdos' AS domain, granja AS grafia FROM cerdos_eventos
           UNION ALL SELECT 'ganaderia', establecimiento FROM ganaderia_eventos
           UNION ALL SELECT 'cereales', planta_acopio FROM cereales_movimientos
           UNION ALL SELECT 'insumos', sucursal FROM insumos_movimientos)
, c AS (SELECT domain, grafia, count(*) AS filas,
               lower(strip_accents(regexp_replace(grafia, '[\\s\\p{Z}]+', '', 'g'))) AS site FROM u GROUP BY 1, 2)
SELECT domain, grafia, first(grafia) OVER (PARTITION BY domain, site ORDER BY filas DESC, grafia) AS nombre, filas
FROM c WHERE site <> ''"""
