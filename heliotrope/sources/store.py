"""Keyed tables kept current by merging batches of rows.

A store is a Parquet table partitioned by a coarse column (the month of the
row's time).  A merge rewrites only the partitions a batch touches: it
reads them, keeps the winning row per key among old and new rows, writes
the result to a staging folder and swaps those partitions in with a
dynamic partition overwrite.  Merging the same batch twice changes nothing.

A swap counts from the moment its staging folder is complete.  If a job stops
while partitions are being replaced, the next one to open the store replaces
them again from that folder, so no partition is lost or half new.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliotrope.operators.dedupe import latest_per_key
from heliotrope.session import drop_tables

PART = "ts_month"


def _file_system(spark: SparkSession, path: str) -> tuple:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def table_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _file_system(spark, path)
    return fs.exists(p)


def write_once(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path`` unless a complete earlier write is there.

    For per-batch files of a stream: a replayed batch has the same input,
    so it reuses what its first attempt wrote instead of replacing files
    that frames of the same batch may already list.
    """
    if not table_exists(spark, f"{path}/_SUCCESS"):
        df.write.mode("overwrite").parquet(path)


SERIES_PART = "series_part"


def series_part(keys, n_parts: int) -> Column:
    """Hash bucket of a series key: the partition column of stores whose
    rows are replaced a whole series at a time."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_parts)).cast("int")


def merge_latest(spark: SparkSession, store: str, batch: DataFrame, keys, order: list[Column],
                 ts: str = "ts", part: str = PART) -> None:
    """Merge ``batch`` into ``store``: per key, the first row in ``order``.

    The store is partitioned by ``part``: the month of ``ts`` by default,
    or a column the batch already carries (such as ``SERIES_PART``).
    """
    if part == PART:
        batch = batch.withColumn(PART, F.date_format(F.col(ts), "yyyy-MM"))
    values = [r[0] for r in batch.select(part).distinct().collect()]
    if not values:
        return
    finish_swaps(spark, store)
    if table_exists(spark, store):
        existing = spark.read.schema(batch.schema).parquet(store).filter(F.col(part).isin(values))
        rows = existing.unionByName(batch.select(*existing.columns))
    else:
        rows = batch
    _swap_partitions(spark, store, latest_per_key(rows, keys, order), part, values)


def replace_series(spark: SparkSession, store: str, fresh: DataFrame, touched: DataFrame,
                   keys, part: str = SERIES_PART) -> None:
    """Replace every row of the series in ``touched`` by ``fresh``.

    ``fresh`` holds the recomputed rows of exactly those series, ``touched``
    their keys; both carry ``part``.  Only the partitions of the touched
    series are read and rewritten; partitions left without rows are emptied.
    """
    keys = list(keys)
    values = [r[0] for r in touched.select(part).distinct().collect()]
    if not values:
        return
    finish_swaps(spark, store)
    if table_exists(spark, store):
        old = (spark.read.schema(fresh.schema).parquet(store).filter(F.col(part).isin(values))
               .join(touched.select(*keys).distinct(), keys, "left_anti"))
        rows = old.unionByName(fresh.select(*old.columns))
    else:
        rows = fresh
    _swap_partitions(spark, store, rows, part, values)


def _swap_partitions(spark: SparkSession, store: str, rows: DataFrame, part: str, values) -> None:
    """Write ``rows`` to a staging folder, swap their partitions into
    ``store`` and empty the partitions in ``values`` that got no rows."""
    swap = f"{store}_staging/{uuid.uuid4().hex}"
    plan = (part, [str(v) for v in values], rows.schema.json())
    spark.createDataFrame([plan], "part string, parts array<string>, shape string").coalesce(1).write.parquet(f"{swap}/plan")
    rows.write.partitionBy(part).parquet(f"{swap}/rows")
    _apply_swap(spark, store, swap)
    # Rows go first: while any of them remain, the mark says that they are no longer needed.
    drop_tables(spark, f"{swap}/rows")
    drop_tables(spark, swap)


def _apply_swap(spark: SparkSession, store: str, swap: str) -> None:
    """Replace the partitions of a complete staging folder; doing so twice changes nothing."""
    part, parts, shape = spark.read.parquet(f"{swap}/plan").first()
    written = spark.read.schema(T.StructType.fromJson(json.loads(shape))).parquet(f"{swap}/rows")
    (
        written.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(part).parquet(store)
    )
    emptied = set(parts) - {str(r[0]) for r in written.select(part).distinct().collect()}
    for path in (f"{store}/{part}={v}" for v in emptied):
        if table_exists(spark, path):
            written.drop(part).limit(0).write.mode("overwrite").parquet(path)
    done, fs = _file_system(spark, f"{swap}/done")
    fs.create(done, True).close()


def finish_swaps(spark: SparkSession, store: str) -> None:
    """Complete the swap that a stopped job left half done, if any."""
    folder, fs = _file_system(spark, f"{store}_staging")
    if not fs.exists(folder):
        return
    for swap in [status.getPath().toString() for status in fs.listStatus(folder)]:
        if table_exists(spark, f"{swap}/rows/_SUCCESS") and not table_exists(spark, f"{swap}/done"):
            _apply_swap(spark, store, swap)


def append_new(spark: SparkSession, store: str, rows: DataFrame, keys, part: str | None = None) -> None:
    """Append rows whose key is not yet in ``store`` (rerun-safe appends).

    With ``part``, a column of ``rows`` that follows from the key and has few
    values, the store is partitioned by it and only the partitions that
    ``rows`` touch are read.
    """
    if table_exists(spark, store):
        have = spark.read.schema(rows.schema).parquet(store)
        if part:
            have = have.filter(F.col(part).isin([r[0] for r in rows.select(part).distinct().collect()]))
        rows = rows.join(have.select(*keys), list(keys), "left_anti")
    writer = rows.write.mode("append")
    (writer.partitionBy(part) if part else writer).parquet(store)


def read_store(spark: SparkSession, store: str, like: DataFrame | None = None,
               part: str = PART) -> DataFrame:
    """The store's rows; ``like`` gives the schema when the store may be empty."""
    finish_swaps(spark, store)
    reader = spark.read
    if like is not None:
        reader = reader.schema(like.withColumn(part, F.lit("")).schema)
    return reader.parquet(store).drop(part)


def replace_keys(spark: SparkSession, store: str, fresh: DataFrame, affected: DataFrame, keys,
                 ts: str) -> None:
    """Replace the rows of ``store`` whose ``keys`` appear in ``affected``
    by ``fresh`` (recomputed rows for those keys).

    ``affected`` holds ``keys`` (which include ``ts``); only the months they
    and ``fresh`` touch are read and rewritten.
    """
    keys = list(keys)
    fresh = fresh.withColumn(PART, F.date_format(F.col(ts), "yyyy-MM"))
    affected = affected.select(*keys).withColumn(PART, F.date_format(F.col(ts), "yyyy-MM"))
    months = [r[0] for r in affected.select(PART).union(fresh.select(PART)).distinct().collect()]
    if not months:
        return
    finish_swaps(spark, store)
    if table_exists(spark, store):
        old = (spark.read.schema(fresh.schema).parquet(store).filter(F.col(PART).isin(months))
               .join(affected.drop(PART), keys, "left_anti"))
        rows = old.unionByName(fresh.select(*old.columns))
    else:
        rows = fresh
    _swap_partitions(spark, store, rows, PART, months)


def replace_from(spark: SparkSession, store: str, fresh: DataFrame, starts: DataFrame, keys,
                 ts: str = "ts") -> None:
    """Replace each series' rows from a time onward by ``fresh``.

    ``starts`` holds ``keys`` and ``_from`` per touched series (null: the
    whole series); ``fresh`` holds exactly the recomputed rows at or after
    ``_from``.  The store is partitioned by the month of ``ts``; only months
    from the earliest ``_from`` on are read, and months left without rows
    are emptied.
    """
    keys = list(keys)
    fresh = fresh.withColumn(PART, F.date_format(F.col(ts), "yyyy-MM"))
    starts = starts.select(*keys, "_from")
    lows = starts.agg(F.min("_from").alias("lo"), F.count_if(F.col("_from").isNull()).alias("whole")).first()
    if lows is None or (lows["lo"] is None and not lows["whole"]):
        return
    finish_swaps(spark, store)
    if table_exists(spark, store):
        old = spark.read.schema(fresh.schema).parquet(store)
        if not lows["whole"]:
            old = old.filter(F.col(PART) >= F.lit(lows["lo"].strftime("%Y-%m")))
        # A row is stale when its series is touched (has a match in
        # ``starts``) and it lies in the replaced range.
        hit = old.join(starts.withColumn("_t", F.lit(True)), keys, "left")
        touched = F.col("_t").isNotNull()
        stale = F.col("_from").isNull() | (F.col(ts) >= F.col("_from"))
        months = [r[0] for r in hit.filter(touched & stale).select(PART).union(fresh.select(PART))
                  .distinct().collect()]
        if not months:
            return
        rows = (hit.filter(F.col(PART).isin(months)).filter(~(touched & stale))
                .select(*fresh.columns).unionByName(fresh))
    else:
        months = [r[0] for r in fresh.select(PART).distinct().collect()]
        if not months:
            return
        rows = fresh
    _swap_partitions(spark, store, rows, PART, months)
