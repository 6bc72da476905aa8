"""Positions of rows in a total order, without a task that sees all of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliotrope.session import bounded_broadcast, write_table

_ROW_BITS = 33  # monotonically_increasing_id: the partition stands above these bits, the row in it below


def number_rows(rows: DataFrame, order: list[Column], path: str, by: tuple[str, ...] = (),
                weight: str | None = None) -> DataFrame:
    """``rows`` with ``place``: their position from 0 in ``order``, within each value of the columns ``by``.

    ``order`` starts with the columns ``by``, which hold no nulls.  With ``weight``, a column of whole numbers,
    ``before`` is the sum of the weights of all earlier rows.  Rows are dealt out by ranges of ``order``, sorted
    and written to ``path``, so positions stay as they are when an executor is lost.  Only a count for each
    partition and value of ``by`` is gathered.  Equal rows get positions of their own.
    """
    by = list(by)
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    placed = write_table(placed, path).withColumn("_part", F.shiftright("_at", _ROW_BITS))
    totals = [F.min("_at").alias("_first"), F.count("*").alias("_rows")] + ([F.sum(weight).alias("_weight")] if weight else [])
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = placed.groupBy(*by, "_part").agg(*totals).withColumn("_skip", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    if weight:
        runs = runs.withColumn("_carry", F.coalesce(F.sum("_weight").over(earlier), F.lit(0)))
    out = placed.join(bounded_broadcast(runs.drop("_rows", "_weight")), [*by, "_part"]).withColumn(
        "place", F.col("_skip") + F.col("_at") - F.col("_first"))
    if weight:
        inside = Window.partitionBy(*by, "_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
        out = out.withColumn("before", F.col("_carry") + F.coalesce(F.sum(weight).over(inside), F.lit(0))).drop("_carry")
    return out.drop("_at", "_part", "_first", "_skip")
