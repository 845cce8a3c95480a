"""Veterinary treatments (veterinaria).

Treatments arrive already in silver shape: id, UTC time, ear tag (NULL for
herd treatments), medicine name as recorded and dose in millilitres. Doses of
zero, negative or absurd size count as they are in the totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.functions import lower_trimmed
from agrolake.operators.kpis import Kpi, compute, count_rows
from agrolake.operators.sequence import asof_latest, running_totals
from agrolake.plans import cattle
from agrolake.plans import sqlparts as _sql
from agrolake.sources.landing import VET_TREATMENTS, read_table

TOTALS = Kpi("resumen_general", (), (
    ("tratamientos_totales", count_rows),
    ("dosis_promedio_ml", lambda: F.avg("dose_ml")),
))
BY_MEDICINE = Kpi("por_entidad", ("medicine",), (("count", count_rows),))


def dose_percentile_rows(treatments: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of dose per normalized medicine name.

    ``percentile`` interpolates linearly between closest ranks; its partial
    state is a value-to-count map merged across tasks, so it grows with the
    number of distinct doses, not with the number of treatments.
    """
    rows = treatments.filter(F.col("dose_ml").isNotNull()) \
        .withColumn("medicine_key", lower_trimmed("medicine"))
    q = F.percentile("dose_ml", F.array(F.lit(0.5), F.lit(0.9)))
    return (rows.groupBy("medicine_key").agg(count_rows().alias("n"), q.alias("q"))
            .select("medicine_key", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def treatments_by_ranch_rows(treatments: DataFrame, cattle_silver_all: DataFrame) -> DataFrame:
    """Treatments per ranch where the animal stood at treatment time.

    The ranch is that of the animal's latest movement at or before the
    treatment (ties: greatest event id), found with a bucketed as-of lookup
    instead of pairing every treatment with every movement of its animal.
    """
    probes = treatments.filter(F.col("animal_id").isNotNull()) \
        .select("treatment_id", "animal_id", "event_ts", "dose_ml")
    moves = cattle_silver_all.select("animal_id", "event_ts", "event_id", "establecimiento")
    located = asof_latest(probes, moves, ["animal_id"], "event_ts", "event_ts", ["event_id"],
                          ["establecimiento"], out="mv")
    return (located.withColumn("establecimiento", F.col("mv.establecimiento"))
            .groupBy("establecimiento")
            .agg(count_rows().alias("tratamientos"), F.count_distinct("animal_id").alias("animales"),
                 F.sum("dose_ml").alias("dosis_total_ml")))


def withdrawal_check_rows(treatments: DataFrame, cattle_silver_all: DataFrame, hours: int = 28 * 24) -> DataFrame:
    """Sales and slaughters less than ``hours`` after a treatment of the same animal.

    Each treatment carries its number within the animal. The last one by the exit and the last
    one by the start of the period then give the number between, so no pairs of treatments
    and exits are formed, however many an ear tag has.
    """
    known = treatments.filter(F.col("animal_id").isNotNull()) \
        .select("animal_id", "event_ts", "treatment_id", "medicine", F.lit(1).alias("number"))
    numbered = running_totals(known, ["animal_id"], ["event_ts", "treatment_id"], ["number"])
    exits = (cattle_silver_all.filter(F.col("tipo_movimiento").isin("VENTA", "FAENA"))
             .select("animal_id", "event_ts", "tipo_movimiento").distinct())
    start = F.col("event_ts") - F.make_dt_interval(hours=F.lit(hours))
    probes = exits.withColumn("probe", F.explode(F.array(
        F.struct(F.col("event_ts").alias("ts"), F.lit(True).alias("at_exit")),
        F.struct(start.alias("ts"), F.lit(False).alias("at_exit"))))).select("*", "probe.*").drop("probe")
    found = asof_latest(probes, numbered, ["animal_id"], "ts", "event_ts", ["treatment_id"],
                        ["number", "medicine"], out="last")
    both = found.groupBy(*exits.columns).agg(
        F.max(F.when(F.col("at_exit"), F.col("last"))).alias("last"),
        F.max(F.when(~F.col("at_exit"), F.col("last.number"))).alias("before"))
    count = F.col("last.number") - F.coalesce("before", F.lit(0))
    return both.filter(count > 0).select(*exits.columns, count.alias("tratamientos"),
                                         F.col("last.ts").alias("ultimo_tratamiento"), "last.medicine")


def read_treatments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, VET_TREATMENTS)


def vet_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compute(read_treatments(spark, tables_dir), TOTALS, per_batch=False)


def vet_by_medicine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compute(read_treatments(spark, tables_dir), BY_MEDICINE, per_batch=False)


def vet_dose_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dose_percentile_rows(read_treatments(spark, tables_dir))


def vet_treatments_by_ranch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return treatments_by_ranch_rows(read_treatments(spark, tables_dir),
                                    cattle.silver_cattle(spark, tables_dir))


def cattle_withdrawal_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return withdrawal_check_rows(read_treatments(spark, tables_dir), cattle.silver_cattle(spark, tables_dir))


# ---------------------------------------------------------------- the same results in DuckDB SQL

VET_TOTALS_SQL = """
SELECT count(*) AS tratamientos_totales, avg(dose_ml) AS dosis_promedio_ml FROM veterinaria_tratamientos"""
VET_BY_MEDICINE_SQL = """
SELECT medicine, count(*) AS count FROM veterinaria_tratamientos GROUP BY medicine"""
VET_DOSE_PERCENTILES_SQL = """
SELECT lower(trim(medicine)) AS medicine_key, count(*) AS n,
       quantile_cont(dose_ml, 0.5) AS p50, quantile_cont(dose_ml, 0.9) AS p90
FROM veterinaria_tratamientos WHERE dose_ml IS NOT NULL GROUP BY 1"""
VET_TREATMENTS_BY_RANCH_SQL = _sql.with_silver("ganaderia", """
, t AS (SELECT treatment_id, animal_id, CAST(event_ts AS TIMESTAMP) AS ts, dose_ml
        FROM veterinaria_tratamientos WHERE animal_id IS NOT NULL)
, m AS (SELECT treatment_id, establecimiento FROM (
          SELECT t.treatment_id, s.establecimiento, row_number() OVER (PARTITION BY t.treatment_id
                 ORDER BY s.event_ts DESC, s.event_id DESC) AS rn
          FROM t JOIN s ON s.animal_id = t.animal_id AND s.event_ts <= t.ts) x WHERE rn = 1)
SELECT m.establecimiento, count(*) AS tratamientos, count(DISTINCT t.animal_id) AS animales,
       sum(t.dose_ml) AS dosis_total_ml
FROM t LEFT JOIN m USING (treatment_id) GROUP BY m.establecimiento""")
CATTLE_WITHDRAWAL_CHECK_SQL = _sql.with_silver("ganaderia", """
, x AS (SELECT DISTINCT animal_id, event_ts, tipo_movimiento FROM s WHERE tipo_movimiento IN ('VENTA', 'FAENA'))
, t AS (SELECT treatment_id, animal_id, CAST(event_ts AS TIMESTAMP) AS ts, medicine FROM veterinaria_tratamientos)
SELECT x.animal_id, x.event_ts, x.tipo_movimiento, count(*) AS tratamientos, max(t.ts) AS ultimo_tratamiento,
       first(t.medicine ORDER BY t.ts DESC, t.treatment_id DESC) AS medicine
FROM x JOIN t ON t.animal_id = x.animal_id AND t.ts <= x.event_ts AND x.event_ts - t.ts < INTERVAL 28 DAYS
GROUP BY x.animal_id, x.event_ts, x.tipo_movimiento""")
