"""Declared schemas and readers of the raw tables.

Tables are Parquet files ``<folder>/<name>.parquet``.  Every reader declares
its schema, so columns bind by name and types never depend on inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliotrope import config

_D = T.DoubleType()
_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampNTZType()

READINGS_SCHEMA = T.StructType(
    [T.StructField("install_id", _L), T.StructField("site_id", _L), T.StructField("ts", _TS)]
    + [T.StructField(c, _D) for c in config.RAW_MEASURES]
    + [
        T.StructField("hail_accumulation", _D),
        T.StructField("inverter_state", _S),
        T.StructField("received_at", _TS),
        T.StructField("source_file", _S),
    ]
)

FORECASTS_SCHEMA = T.StructType(
    [
        T.StructField("forecast_id", _L),
        T.StructField("install_id", _L),
        T.StructField("variable", _S),
        T.StructField("horizon_steps", T.IntegerType()),
        T.StructField("issued_at", _TS),
        T.StructField("target_ts", _TS),
        T.StructField("predicted", _D),
        T.StructField("model_version", _S),
        T.StructField("scored_at", _TS),
    ]
)

EPOCH_LOGS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", _L),
        T.StructField("model_name", _S),
        T.StructField("epoch", T.IntegerType()),
        T.StructField("loss", _D),
        T.StructField("mae", _D),
        T.StructField("val_loss", _D),
        T.StructField("val_mae", _D),
        T.StructField("logged_at", _TS),
    ]
)

LOGGER_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", _S),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", _S),
    ]
)

INSTALLATIONS_SCHEMA = T.StructType(
    [
        T.StructField("install_id", _L),
        T.StructField("site_id", _L),
        T.StructField("install_code", _S),
        T.StructField("technology", _S),
        T.StructField("mount", _S),
        T.StructField("capacity_kw", _D),
    ]
)

SITES_SCHEMA = T.StructType(
    [
        T.StructField("site_id", _L),
        T.StructField("utc_offset_min", T.IntegerType()),
    ]
)

SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "forecasts": FORECASTS_SCHEMA,
    "epoch_logs": EPOCH_LOGS_SCHEMA,
    "logger_lines": LOGGER_LINES_SCHEMA,
    "installations": INSTALLATIONS_SCHEMA,
    "sites": SITES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(folder, name))


def read_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readings")


def nan_to_null(df: DataFrame, cols) -> DataFrame:
    """Turn NaN into NULL, so that NaN never compares above a limit."""
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in cols})
