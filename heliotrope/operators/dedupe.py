"""Keep one row per key with an explicit tie-break."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliotrope import config
from heliotrope.sources.tables import nan_to_null


def latest_per_key(df: DataFrame, keys, order: list[Column]) -> DataFrame:
    """One row per ``keys``: the first row in ``order``.

    ``row_number() == 1`` lets Spark put a partial group limit before the
    shuffle, so a key with many copies is cut down on the map side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )


def latest_delivery(measures=config.RAW_MEASURES) -> list[Column]:
    """Order that puts the latest delivery of a row first.

    Rows tied on delivery are normally identical; if they are not, the
    greatest measures (in column order) win, so the choice is deterministic.
    """
    return [F.col("received_at").desc(), F.col("source_file").desc()] + [
        F.col(c).desc() for c in measures]


def dedupe_timestamps(readings: DataFrame, keys=config.KEYS, ts: str = "ts",
                      order: list[Column] | None = None,
                      measures=config.RAW_MEASURES) -> DataFrame:
    """One reading per series and timestamp, NaN measures as null.

    The default tie-break keeps the latest delivery: the greatest
    ``received_at``, then the greatest ``source_file``.
    """
    order = order if order is not None else latest_delivery()
    df = latest_per_key(readings, [*keys, ts], order)
    return nan_to_null(df, measures)
