"""Min-max scaling with fitted statistics.

Statistics hold one row per column, a size bounded by the number of model
columns, so they are collected once and applied as literal expressions:
no join, and the scaling stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliotrope import config

MAX_STAT_ROWS = 100_000


def minmax_fit(df: DataFrame, cols, by=()) -> DataFrame:
    """Minimum and maximum of each column: (by..., column, min_value, max_value)."""
    cols = list(cols)
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}")]
    wide = df.groupBy(*by).agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"_min_{c}").cast("double").alias("min_value"),
                 F.col(f"_max_{c}").cast("double").alias("max_value"))
        for c in cols]))
    return wide.select(*by, stacked.alias("_s")).select(*by, "_s.column", "_s.min_value", "_s.max_value")


def collect_stats(stats: DataFrame) -> dict[str, tuple[float, float]]:
    """Statistics as {column: (min, max)}; refuses an unbounded table."""
    rows = stats.limit(MAX_STAT_ROWS + 1).collect()
    if len(rows) > MAX_STAT_ROWS:
        raise ValueError("scaler statistics must hold one row per column")
    return {r["column"]: (r["min_value"], r["max_value"]) for r in rows}


def scale_expr(x, lo: float, hi: float) -> Column:
    """(x - min) / (max - min), or 0 when max equals min; no clipping."""
    x = F.col(x) if isinstance(x, str) else x
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(lo)) / F.lit(hi - lo)


def unscale_expr(x, lo: float, hi: float) -> Column:
    """Inverse of ``scale_expr``: v * (max - min) + min."""
    x = F.col(x) if isinstance(x, str) else x
    return x * F.lit(hi - lo) + F.lit(lo)


def minmax_transform(df: DataFrame, stats: dict, cols) -> DataFrame:
    """Scale the listed scalar columns in place."""
    return df.withColumns({c: scale_expr(c, *stats[c]) for c in cols})


def scaled_feature_array(stats: dict, features=config.FEATURES, out: str = "features") -> Column:
    """The feature columns, scaled, packed in order into one array."""
    return F.array(*[scale_expr(c, *stats[c]) for c in features]).alias(out)


def scale_array(arr: str, stats: dict, features=config.FEATURES) -> Column:
    """Scale an already assembled feature array element by element."""
    lo = F.array(*[F.lit(float(stats[c][0])) for c in features])
    span = F.array(*[F.lit(float(stats[c][1] - stats[c][0])) for c in features])
    return F.transform(
        F.col(arr),
        lambda x, i: F.when(span[i] == 0, F.when(x.isNotNull(), F.lit(0.0))).otherwise((x - lo[i]) / span[i]),
    )


def scaled_history(stats: dict, features=config.FEATURES, stored=config.FEATURES, history: str = "history") -> Column:
    """A history of unscaled rows in the order ``stored``, with ``features`` scaled and in their own order."""
    at = {c: i for i, c in enumerate(stored)}
    return F.transform(history, lambda row: F.array(*[scale_expr(row[at[c]], *stats[c]) for c in features]))
