"""Live ingest of logger rows: lateness cut-off, first-received dedupe, repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliotrope import config
from heliotrope.operators import cleaning as ops
from heliotrope.operators.sequence import time_bucket
from heliotrope.sources.tables import READINGS_SCHEMA, nan_to_null

STATUS = "_status"
# Arrival time given to carried rows that came before anything still to come.
LONG_AGO = "0001-01-01 00:00:00"


def _greatest_earlier(rows: DataFrame, keys) -> DataFrame:
    """Per series and arrival time, the greatest ``ts`` of rows received earlier.

    Rows are first reduced to one per arrival time, then running maxima are
    taken inside 30-day buckets and over the buckets, so that neither a long
    series nor a bulk delivery ends up in one task.
    """
    arrivals = rows.groupBy(*keys, "received_at").agg(F.max("ts").alias("_top")).withColumn(
        "_tb", time_bucket("received_at"))
    inside = Window.partitionBy(*keys, "_tb").orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)
    over = Window.partitionBy(*keys).orderBy("_tb").rowsBetween(Window.unboundedPreceding, -1)
    buckets = arrivals.groupBy(*keys, "_tb").agg(F.max("_top").alias("_bucket_top")).select(
        *keys, "_tb", F.max("_bucket_top").over(over).alias("_incoming"))
    return (
        arrivals.withColumn("_local", F.max("_top").over(inside))
        .join(buckets, [*keys, "_tb"])
        .select(*keys, "received_at", F.greatest("_local", "_incoming").alias("_before"))
    )


def gate_rows(batch: DataFrame, carried: DataFrame | None = None, lateness_seconds: int = 7200,
              keys=config.KEYS) -> DataFrame:
    """Tag the rows of a micro-batch ``kept``, ``late`` or ``duplicate``.

    A row is late when its ``ts`` lies more than the lateness before the
    greatest ``ts`` of rows received earlier.  Of the others that share a
    ``ts``, only the first received is kept (ties: least ``source_file``).
    ``carried`` is what ``rows_to_carry`` gave for the batch before; its rows
    come back tagged ``carried``.
    """
    keys = list(keys)
    rows = batch.withColumn(STATUS, F.lit(None).cast("string"))
    if carried is not None:
        rows = rows.unionByName(carried.withColumn(STATUS, F.lit("carried")), allowMissingColumns=True)
    # Rows that tie on arrival and file can still differ; their hash makes reruns agree.
    first = Window.partitionBy(*keys, "ts").orderBy(
        F.col(STATUS).isNull(), "received_at", "source_file", F.xxhash64(*batch.columns))
    late = F.col("ts") < F.timestamp_add("SECOND", F.lit(-int(lateness_seconds)), F.col("_before"))
    return (
        rows.join(_greatest_earlier(rows, keys), [*keys, "received_at"])
        .withColumn("_copy", F.row_number().over(first))
        .withColumn(STATUS, F.coalesce(
            STATUS, F.when(late, "late").when(F.col("_copy") > 1, "duplicate").otherwise("kept")))
        .drop("_copy")
    )


def rows_to_carry(gated: DataFrame, lateness_seconds: int = 7200, keys=config.KEYS) -> DataFrame:
    """The rows that the next micro-batch must know: times it could repeat without
    being late, with them the greatest ``ts`` so far, and the one row before them,
    so that every new row finds its neighbours.

    Later rows may tie with the last arrival, and only what came before that
    makes them late.  So the cut lies the lateness before the greatest ``ts``
    received before the last arrival, and all older arrivals count as one.
    """
    keys = list(keys)
    ends = gated.groupBy(*keys).agg(
        F.max("received_at").alias("_last"), F.max_by("_before", "received_at").alias("_floor"))
    cut = F.timestamp_add("SECOND", F.lit(-int(lateness_seconds)), F.col("_floor"))
    rows = (gated.filter(F.col(STATUS).isin("kept", "carried")).select(*keys, "ts", "received_at")
            .join(ends.withColumn("_cut", cut), keys))
    # Null where no row lies before the cut: then all rows are carried.
    edge = rows.filter(F.col("ts") < F.col("_cut")).groupBy(*keys).agg(F.max("ts").alias("_edge"))
    arrival = F.when(F.col("received_at") < F.col("_last"), F.lit(LONG_AGO).cast("timestamp_ntz"))
    return (
        rows.join(edge, keys, "left")
        .filter(F.col("_edge").isNull() | (F.col("ts") >= F.col("_edge")))
        .select(*keys, "ts", F.coalesce(arrival, "received_at").alias("received_at"))
    )


def gate_batch(batch: DataFrame, batch_id: int, folder: str, lateness_seconds: int = 7200,
               keys=config.KEYS) -> DataFrame:
    """``gate_rows`` for one micro-batch of a stream, persisted for the caller to use and release.

    What the next batch must know goes to one of two folders in turn.  A batch
    that is replayed after a stop thus still finds what its predecessor left.
    """
    state = T.StructType([READINGS_SCHEMA[c] for c in (*keys, "ts", "received_at")])
    carried = None
    if batch_id > 0:
        carried = batch.sparkSession.read.schema(state).parquet(f"{folder}/{(batch_id - 1) % 2}")
    gated = gate_rows(batch, carried, lateness_seconds, keys).persist()
    rows_to_carry(gated, lateness_seconds, keys).write.mode("overwrite").parquet(f"{folder}/{batch_id % 2}")
    return gated


LIVE_COLUMNS = ["install_id", "ts", *config.SENSORS, "active_power", "panel_temp", "received_at"]


def repair_live(df: DataFrame) -> DataFrame:
    """NaN as null, outlier replacement, negative rainfall to 0, probe mean."""
    df = nan_to_null(df, config.RAW_MEASURES)
    df = ops.clamp_below(ops.replace_outliers(df), "rainfall", 0.0)
    return ops.average_probes(df).select(*LIVE_COLUMNS)
