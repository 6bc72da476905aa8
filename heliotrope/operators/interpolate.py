"""Linear gap filling along a regular grid, limited from each side."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliotrope import config


def _anchors(valid: np.ndarray, pos: np.ndarray, values: np.ndarray, beyond: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row, whether a valid cell lies at or before it, that cell's position and its value.

    ``beyond`` is the nearest valid cell (position, value) before the first row, or (None, None)."""
    last = np.maximum.accumulate(np.where(valid, np.arange(1, len(pos) + 1), 0))
    known = beyond[0] is not None
    return (last > 0) | known, np.r_[beyond[0] if known else 0, pos][last], np.r_[beyond[1] if known else 0.0, values][last]


def _fill(cols: list[str], pos: str, limit: int):
    def run(rows: pa.Table, beyond: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return rows
        rows, beyond = rows.sort_by(pos), beyond.to_pylist()[0]
        at = rows[pos].to_numpy()
        for i, c in enumerate(cols):
            valid = rows[c].is_valid().to_numpy()
            if valid.all():
                continue
            values = rows[c].fill_null(0.0).to_numpy()
            before, p, pv = _anchors(valid, at, values, (beyond[f"_ipp_{i}"], beyond[f"_ipv_{i}"]))
            after, n, nv = (a[::-1] for a in _anchors(valid[::-1], at[::-1], values[::-1], (beyond[f"_inp_{i}"], beyond[f"_inv_{i}"])))
            near_before, near_after = before & (at - p <= limit), after & (n - at <= limit)
            between = pv + (nv - pv) * (at - p) / np.where(n == p, 1, n - p)
            filled = np.where(valid, values, np.where(before & after, between, np.where(before, pv, nv)))
            rows = rows.set_column(rows.column_names.index(c), c, pa.array(filled, mask=~(valid | near_before | near_after)))
        return rows
    return run


def interpolate_linear(df: DataFrame, cols=config.MEASURES, keys=config.KEYS,
                       pos: str = "pos", bucket: str = "gb",
                       limit: int = config.FILL_LIMIT) -> DataFrame:
    """Fill nulls linearly by grid position, separately per column.

    A null at ``i`` with nearest valid cells ``p < i`` and ``n > i`` gets
    ``v[p] + (v[n] - v[p]) * (i - p) / (n - p)`` when ``i - p <= limit`` or
    ``n - i <= limit``, however far the other anchor is.  Before the first
    or after the last valid cell that cell's value is copied for up to
    ``limit`` positions.  Other nulls stay null.

    Works on ``(keys, bucket)`` groups: anchors inside a bucket come from its
    own rows, anchors beyond it from a summary with one row per bucket.
    """
    keys, cols = list(keys), list(cols)
    group = [*keys, bucket]
    double = {c: F.col(c).cast("double") for c in cols}
    df = df.withColumns(double | {pos: F.col(pos).cast("long")}).dropna(subset=[*group, pos])
    valid_pos = [F.when(F.col(c).isNotNull(), F.col(pos)) for c in cols]
    summary = df.groupBy(*group).agg(*[
        cell for i, (c, at) in enumerate(zip(cols, valid_pos)) for cell in (
            F.max(at).alias(f"_lp_{i}"), F.max_by(c, at).alias(f"_lv_{i}"),
            F.min(at).alias(f"_fp_{i}"), F.min_by(c, at).alias(f"_fv_{i}"))])
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*keys).orderBy(F.col(bucket).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    incoming = summary.select(
        *[F.col(k).alias(k) for k in group],  # columns of their own, to tell both sides apart
        *[F.last(f"_lp_{i}", True).over(before).alias(f"_ipp_{i}") for i in range(len(cols))],
        *[F.last(f"_lv_{i}", True).over(before).alias(f"_ipv_{i}") for i in range(len(cols))],
        *[F.last(f"_fp_{i}", True).over(after).alias(f"_inp_{i}") for i in range(len(cols))],
        *[F.last(f"_fv_{i}", True).over(after).alias(f"_inv_{i}") for i in range(len(cols))],
    )
    return df.groupBy(*group).cogroup(incoming.groupBy(*group)).applyInArrow(_fill(cols, pos, limit), df.schema)
