"""Shards of rows that lie close together in several columns at once.

Each column is cut into cells that hold about as many rows each.  The cells of a
row are a point of a grid, and a Hilbert curve through that grid puts neighbouring
points next to each other.  Sorted by the curve and cut into runs, every shard
covers a small box, so a reader that filters by any of the columns can skip most
files by their minima and maxima.

Only built-in DataFrame functions are used.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliotrope.llm.row_numbers import number_rows
from heliotrope.session import run_dir, write_table

CELL_BITS = 8
_PREFIX_BYTES = 7  # of a string, what fits into a long


def _turn(bits: int, by: int, width: int) -> int:
    """``bits`` rotated to the left within ``width`` bits."""
    by %= width
    return (bits << by | bits >> (width - by)) & ((1 << width) - 1)


def curve_steps(columns: int) -> tuple[list[int], list[int]]:
    """The Hilbert curve as a machine that reads one bit of every column at a time, highest first.

    A state is the corner at which the curve enters a cube and the axis along which it leaves it.  For each state and
    each half-sized cube: the cube's number along the curve, and the state inside it."""
    cubes = 1 << columns
    digits, states = [], []
    for corner in range(cubes):
        for axis in range(columns):
            for cube in range(cubes):
                gray = _turn(cube ^ corner, -(axis + 1), columns)
                digit = 0
                while gray:
                    digit, gray = digit ^ gray, gray >> 1
                low = max(0, (digit - 1) // 2 * 2)
                trailing = digit if digit % 2 else max(0, digit - 1)
                ones = (~trailing & (trailing + 1)).bit_length() - 1
                digits.append(digit)
                states.append((corner ^ _turn(low ^ low >> 1, axis + 1, columns)) * columns + (axis + ones + 1) % columns)
    return digits, states


def curve_index(cells: list[Column], bits: int = CELL_BITS) -> Column:
    """Position along the Hilbert curve of a point with ``bits`` bits in each column."""
    digits, states = (F.lit(table) for table in curve_steps(len(cells)))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).alias("state"))

    def walk(point: Column) -> Column:
        def step(s: Column, bit: Column) -> Column:
            cube = sum((F.call_function("shiftright", point[i], bit).bitwiseAND(1) * (1 << i) for i in range(len(cells))), F.lit(0))
            entry = s["state"] * (1 << len(cells)) + cube
            return F.struct((s["at"] * (1 << len(cells)) + F.get(digits, entry)).cast("long").alias("at"), F.get(states, entry).alias("state"))

        return F.aggregate(F.lit(list(range(bits))[::-1]), start, step)["at"]

    return F.transform(F.array(F.array(*cells)), walk)[0]  # as an element, the point is worked out once


def cells_of(rows: DataFrame, columns: list[str], bits: int = CELL_BITS) -> list[Column]:
    """For each of ``columns``, the cell of a value: how many of 2^``bits`` - 1 quantiles lie below it; null is in the first.

    A string counts by the bytes that follow what all strings have in common."""
    kinds = dict(rows.dtypes)
    texts = [c for c in columns if kinds[c] == "string"]
    ends = rows.agg(F.lit(0), *[f(F.col(f"`{c}`")) for c in texts for f in (F.min, F.max)]).first()[1:]
    values = []
    for c in columns:
        value = F.col(f"`{c}`")
        if c in texts:
            low, high = ((ends[2 * texts.index(c) + i] or "").encode() for i in (0, 1))
            part = F.substring(F.encode(value, "UTF-8"), len(os.path.commonprefix([low, high])) + 1, _PREFIX_BYTES)
            value = F.conv(F.rpad(F.hex(part), 2 * _PREFIX_BYTES, "0"), 16, 10).cast("long")
        values.append(value.cast("double"))
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    quantiles = rows.agg(*[F.percentile_approx(v, shares, 100 << bits) for v in values]).first()
    halves = F.lit([1 << i for i in range(bits)][::-1])

    def cell(value: Column, bounds: list[float]) -> Column:
        bounds = F.lit(bounds)
        return F.aggregate(halves, F.lit(0), lambda at, half: at + F.when(F.get(bounds, at + half - 1) < value, half).otherwise(0))

    return [cell(v, q) if q else F.lit(0) for v, q in zip(values, quantiles)]


def shard_rows(rows: DataFrame, columns: list[str], shards: int, weight: str | None = None, bits: int = CELL_BITS) -> DataFrame:
    """``rows`` with ``shard``, from 0, and ``slot``, the position in the shard from 0.

    ``columns`` (numbers or strings) are what readers filter by.  Shards hold equally many rows, give or take one, or
    with ``weight``, a column of whole numbers, about equal sums of it: each ends at the row nearest to its share.
    Rows in the same cells are spread by a hash, so no group of them has to fit into one shard or task.  Nulls count
    as the lowest value, repeated rows are rows of their own, and columns called ``shard`` or ``slot`` are replaced.
    An empty table gives an empty one.
    """
    folder = run_dir(rows.sparkSession, "curve-shards")
    names = [c for c in rows.columns if c not in ("shard", "slot")]
    simple = [F.col(f"`{c}`") for c, kind in rows.dtypes if c in names and "map" not in kind and kind != "variant"]
    kept = rows.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.xxhash64(*simple).alias("spread"),
                       curve_index(cells_of(rows, columns, bits), bits).alias("curve"),
                       (F.coalesce(F.col(f"`{weight}`").cast("long"), F.lit(0)) if weight else F.lit(1).cast("long")).alias("weight"))
    placed = number_rows(kept, [F.col("curve"), F.col("spread")], f"{folder}/ordered", weight="weight" if weight else None)
    total = placed.agg(F.sum("weight")).first()[0] or 1
    middle = 2 * (F.col("before") if weight else F.col("place")) + F.col("weight")
    share = F.floor(middle.cast("decimal(38,0)") * shards / F.lit(2 * total).cast("decimal(38,0)"))
    placed = placed.withColumn("shard", F.least(share, F.lit(shards - 1)).cast("int"))
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(  # one row for each shard
        *[F.col("row")[c].alias(c) for c in names], "shard", (F.col("place") - F.col("first")).alias("slot"))


def write_shards(rows: DataFrame, path: str, columns: list[str], shards: int, weight: str | None = None) -> None:
    """Write ``rows`` as Parquet with one folder ``shard=N`` for each shard, in order of the curve."""
    dealt = shard_rows(rows, columns, shards, weight)
    dealt.repartitionByRange(F.col("shard"), F.col("slot")).sortWithinPartitions("shard", "slot").drop("slot").write.partitionBy(
        "shard").parquet(path)
