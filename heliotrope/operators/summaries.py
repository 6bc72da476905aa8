"""Summaries and chart tables: monthly means, daily profiles, first looks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliotrope import config


def monthly_means(df: DataFrame, cols=config.MEASURES, keys=config.KEYS) -> DataFrame:
    """Mean of each column per series, year and month, with the month name.

    One aggregate over all columns (partial aggregation on the map side).
    """
    return (
        df.groupBy(*keys, "year", "month")
        .agg(*[F.avg(c).alias(c) for c in cols])
        .withColumn(
            "month_name",
            F.date_format(F.make_date(F.col("year"), F.col("month"), F.lit(1)), "MMMM"),
        )
        .select(*keys, "year", "month", "month_name", *cols)
    )


def daily_profiles(df: DataFrame, cols=config.MEASURES, keys=config.KEYS) -> DataFrame:
    """Long form ``(keys, measure, day, hour_of_day, value)``, not aggregated."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
                  for c in cols])
    )
    return df.select(*keys, "day", "hour_of_day", stacked.alias("_m")).select(
        *keys, F.col("_m.measure").alias("measure"), "day", "hour_of_day",
        F.col("_m.value").alias("value"))


def table_shape(df: DataFrame) -> DataFrame:
    """One row: row count, column count and column names."""
    names = df.columns
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows",
        F.lit(len(names)).cast("int").alias("n_columns"),
        F.array(*[F.lit(n) for n in names]).alias("column_names"),
    )


def distinct_years(df: DataFrame, ts: str = "ts") -> DataFrame:
    return df.select(F.year(ts).cast("int").alias("year")).distinct()


def preview(df: DataFrame, order, n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-k: each task keeps ``n``)."""
    return df.orderBy(*order).limit(n)
