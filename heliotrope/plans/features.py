"""From cleaned readings to the 40 model features per installation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from heliotrope import config
from heliotrope.operators.features import cyclical_encode, drop_warmup, row_features
from heliotrope.operators.sequence import row_index

FEATURE_TABLE_COLUMNS = (
    list(config.KEYS) + ["ts"] + list(config.FEATURES)
    + ["wind_direction", "active_power", "panel_temp"]
)


def with_all_features(clean: DataFrame, keys=config.KEYS) -> DataFrame:
    """Cleaned rows (with grid ``pos`` and bucket ``gb``) plus every feature.

    Rows are numbered per series (``row_idx``) from bucket offsets, and the
    rolling and difference windows run on row buckets with a halo, so no
    task holds a whole series.  Nothing is dropped.
    """
    indexed = row_index(clean, keys, "pos", "gb", "row_idx")
    encoded = cyclical_encode(indexed)
    return row_features(encoded, keys, "ts", index="row_idx")


def build_features(clean: DataFrame, keys=config.KEYS, keep_inserted: bool = False,
                   keep_index: bool = False) -> DataFrame:
    """Feature rows: the 40 features in model order, wind direction and both
    targets.  Rows with an incomplete look-back are dropped and, unless
    ``keep_inserted``, so is every grid-inserted row.

    With ``keep_inserted`` the surviving rows keep a contiguous ``row_idx``
    (only each series' first rows go), which ``keep_index`` returns for the
    sample windows.
    """
    feats = drop_warmup(with_all_features(clean, keys), config.FEATURES, keep_inserted)
    extra = ["is_inserted"] + (["row_idx"] if keep_index else [])
    return feats.select(*FEATURE_TABLE_COLUMNS, *extra)
