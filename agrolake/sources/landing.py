"""Landing tables.

Each event domain lands as one table whose columns are the raw CSV cells as
text plus ``batch_id`` (the landed batch) and ``execution_date`` (the batch
label). Reading one normalizes empty text to NULL, which is what a CSV reader
yields for an empty cell; every other value, padding and case included, stays
exactly as landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

# Landing table of each domain, keyed by the domain's name.
LANDING_TABLES = {
    "cerdos": "cerdos_eventos",
    "camiones": "camiones_eventos",
    "cereales": "cereales_movimientos",
    "ganaderia": "ganaderia_eventos",
    "insumos": "insumos_movimientos",
    "semillero": "semillero_eventos",
}
DOMAINS = tuple(LANDING_TABLES)

MANIFESTS = "manifiestos"
VET_TREATMENTS = "veterinaria_tratamientos"
BRANCHES = "sucursales"
GRAIN_PLANTS = "plantas_acopio"
GRAIN_SILOS = "silos_acopio"


# Raw text columns of each domain, in file order; every landing table ends
# with batch_id (bigint) and execution_date (text).
LANDING_COLUMNS = {
    "cerdos": ("event_id", "lote_id", "event_timestamp", "unidad_negocio", "tipo_evento", "evento",
               "granja", "cantidad_animales", "peso_promedio_kg", "destino", "created_at"),
    "camiones": ("event_id", "trip_id", "event_timestamp", "unidad_negocio", "tipo_evento", "evento",
                 "patente", "origen", "destino", "peso_kg", "created_at"),
    "cereales": ("event_id", "event_timestamp", "unidad_negocio", "tipo_evento", "tipo_movimiento",
                 "cereal", "peso_kg", "origen", "destino", "planta_acopio", "created_at"),
    "ganaderia": ("event_id", "event_timestamp", "unidad_negocio", "tipo_evento", "tipo_movimiento",
                  "animal_id", "categoria", "peso_kg", "origen", "destino", "establecimiento",
                  "created_at"),
    "insumos": ("event_id", "event_timestamp", "unidad_negocio", "tipo_evento", "tipo_movimiento",
                "insumo", "categoria", "cantidad", "unidad_medida", "origen", "destino", "sucursal",
                "created_at"),
    "semillero": ("event_id", "lote_id", "event_timestamp", "unidad_negocio", "tipo_evento", "evento",
                  "cultivo", "cantidad_bolsas", "origen", "destino", "created_at"),
}


# Raw columns of domains whose files carry types.
TYPED_COLUMNS = {
    "veterinaria": {"treatment_id": "bigint", "event_ts": "timestamp", "animal_id": "string", "medicine": "string",
                    "dose_ml": "double"},
}


def raw_columns(domain: str) -> tuple[str, ...]:
    return LANDING_COLUMNS[domain] if domain in LANDING_COLUMNS else tuple(TYPED_COLUMNS[domain])


def raw_schema(domain: str) -> str:
    """DDL schema of a domain's raw files; the event domains land as text."""
    types = TYPED_COLUMNS.get(domain, {})
    return ", ".join(f"`{c}` {types.get(c, 'string')}" for c in raw_columns(domain))


def landing_schema(domain: str) -> str:
    """DDL schema of a landing table: raw text columns plus the two batch columns."""
    return f"{raw_schema(domain)}, `batch_id` bigint, `execution_date` string"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def use_utc(spark: SparkSession) -> None:
    """Raw times carry no zone and are defined as UTC; parsing and calendar dates
    follow the session time zone, so every job pins it to UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the tables folder as it is."""
    use_utc(spark)
    return spark.read.parquet(table_path(base_dir, name))


# Batch columns are never NULL or empty; leaving them bare keeps a filter on a
# batch pushable to the Parquet scan, where row-group statistics skip the other
# batches (landing tables are written batch after batch).
BATCH_COLUMNS = ("batch_id", "execution_date")


def blanks_to_null(df: DataFrame, keep: tuple[str, ...] = BATCH_COLUMNS) -> DataFrame:
    """Turn empty text into NULL in every string column but ``keep`` (one projection)."""
    return df.selectExpr(*[
        f"NULLIF(`{f.name}`, '') AS `{f.name}`"
        if isinstance(f.dataType, StringType) and f.name not in keep else f"`{f.name}`"
        for f in df.schema.fields
    ])


def read_landing(spark: SparkSession, base_dir: str, domain: str, blanks_as_null: bool = True) -> DataFrame:
    """Raw rows of one domain, every batch, empty text as NULL.

    The table is read through its declared schema, so no file footer is read
    to infer it and columns bind by name, never by position. Bronze jobs pass
    ``blanks_as_null=False``: their rules treat empty text as missing on the
    bare columns, which lets Spark push them to the scan, and they turn empty
    text into NULL in their output.
    """
    if domain not in LANDING_TABLES:
        raise ValueError(f"unknown domain {domain!r}")
    use_utc(spark)
    raw = spark.read.schema(landing_schema(domain)).parquet(table_path(base_dir, LANDING_TABLES[domain]))
    return blanks_to_null(raw) if blanks_as_null else raw


def read_lookup(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A small fixed list (branches, grain plants) as landed."""
    return read_table(spark, base_dir, name)
