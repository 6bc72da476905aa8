"""Samples kept as runs of feature rows.

Neighbouring histories share all rows but one.  A run holds every feature row of a stretch of a series once, in
``rows``, and in ``samples`` the position of each sample's label row with its time and labels.  Sums of products and
linear predictions follow from the rows themselves, so both the room and the work stay in proportion to them, not to the
length of a history.  ``with_histories`` gives the samples in their long form.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliotrope import config
from heliotrope.operators import ridge
from heliotrope.operators.scaling import scale_expr
from heliotrope.operators.sequence import with_halo

_HISTORIES_AT_ONCE = 1024


def is_runs(samples: DataFrame) -> bool:
    return "rows" in samples.columns


def _matrix(rows: pa.Scalar, features: int) -> np.ndarray:
    """The rows of a run as columns."""
    return np.frombuffer(rows.as_buffer(), np.float64).reshape(features, -1)


def _pack(keys: list[str], names: list[str], horizons: tuple[int, ...], lookback: int, step: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("row_idx")
        ts, own = table["ts"].cast(pa.int64()).to_numpy(), table["_own"].to_numpy()
        target = table["_target"].to_numpy()
        at = np.arange(lookback, len(ts))
        at = at[own[at] & (ts[at] - ts[at - lookback] == lookback * step)]
        for h in horizons:
            if h:
                at = at[at + h < len(ts)]
                at = at[(ts[at + h] - ts[at] == h * step) & ~np.isnan(target[at + h])]
        rows = np.stack([table[c].to_numpy()[:at.max(initial=0) + 1] for c in names])
        fields = {"at": pa.array(at, pa.int32()), "ts": pa.array(ts[at]).cast(pa.timestamp("us"))} | {
            f"label_{h}": pa.array(target[at + h], from_pandas=True) for h in horizons}
        samples = pa.ListArray.from_arrays(pa.array([0, len(at)], pa.int32()), pa.StructArray.from_arrays(list(fields.values()), list(fields)))
        return pa.table({k: table[k][:1] for k in keys} | {"rows": pa.array([rows.tobytes()], pa.binary()), "samples": samples}).slice(0, int(len(at) > 0))
    return run


def cut_runs(df: DataFrame, names, keys=config.KEYS, lookback: int = config.LOOKBACK, horizons=(0,),
             step_seconds: int = config.STEP_SECONDS, rows_per_run: int = config.ROWS_PER_BUCKET) -> DataFrame:
    """(keys, rows, samples) from rows with ``ts``, a contiguous ``row_idx``, the features ``names`` and ``_target``.

    The samples are those that ``window_columns`` and ``keep_samples`` find."""
    keys, names, horizons = list(keys), list(names), tuple(horizons)
    h = with_halo(df.select(*keys, "ts", "row_idx", *names, "_target"), "row_idx", before=lookback, after=max(horizons), rows_per_bucket=rows_per_run)
    types = ", ".join(f"{k} {df.schema[k].dataType.simpleString()}" for k in keys)
    labels = "".join(f", label_{h}: double" for h in horizons)
    return h.groupBy(*keys, "_rb").applyInArrow(
        _pack(keys, names, horizons, lookback, step_seconds * 1_000_000),
        f"{types}, rows binary, samples array<struct<at: int, ts: timestamp_ntz{labels}>>")


def of_splits(samples: DataFrame, *splits: str) -> DataFrame:
    """The samples of some splits, as runs or in their long form."""
    if not is_runs(samples):
        return samples.filter(F.col("split").isin(*splits))
    return samples.withColumn("samples", F.filter("samples", lambda s: s["split"].isin(*splits))).filter(F.size("samples") > 0)


def sample_rows(runs: DataFrame) -> DataFrame:
    """One row for each sample: keys, ts, labels and what else is known of it, without its history."""
    keys = [c for c in runs.columns if c not in ("rows", "samples")]
    return runs.select(*keys, F.inline("samples")).drop("at")


def _histories(rows: np.ndarray, at: np.ndarray, lookback: int) -> np.ndarray:
    """The history of each position, flattened, oldest row first."""
    return rows[:, at[:, None] + np.arange(-lookback, 0)].transpose(1, 2, 0).reshape(len(at), -1)


def with_histories(runs: DataFrame, features: int = len(config.FEATURES), lookback: int = config.LOOKBACK) -> DataFrame:
    """The samples in their long form, each with its ``history``."""
    keys = [c for c in runs.columns if c not in ("rows", "samples")]
    fields = runs.schema["samples"].dataType.elementType.fields

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows, samples = _matrix(batch["rows"][i], features), batch["samples"][i].values
                for lo in range(0, len(samples), _HISTORIES_AT_ONCE):
                    some = samples.slice(lo, _HISTORIES_AT_ONCE)
                    flat = _histories(rows, some.field("at").to_numpy(), lookback).ravel()
                    steps = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, features), pa.int32()), pa.array(flat))
                    history = pa.ListArray.from_arrays(pa.array(np.arange(0, len(steps) + 1, lookback), pa.int32()), steps)
                    yield pa.RecordBatch.from_arrays([*[pa.repeat(batch[k][i], len(some)) for k in keys], *[some.field(f.name) for f in fields], history],
                                                     names=[*keys, *[f.name for f in fields], "history"])

    types = [f"{k} {runs.schema[k].dataType.simpleString()}" for k in keys] + [f"{f.name} {f.dataType.simpleString()}" for f in fields]
    return runs.mapInArrow(run, ", ".join([*types, "history array<array<double>>"])).drop("at")


class _Sums:
    """Sums of products of the vectors [history..., 1, labels...] of samples, for histories that overlap.

    The product of two steps of a history depends on the steps' distance alone, but for the first and last samples of an
    unbroken sequence.  So only products with the oldest step are added up over all samples, and those of all steps only
    where a sequence begins and ends."""

    def __init__(self, features: int, lookback: int, labels: int):
        self.lookback = lookback
        self.oldest = np.zeros((features, lookback * features))
        self.ends = np.zeros((lookback * features, lookback * features))
        self.side = np.zeros((lookback * features, 1 + labels))
        self.rest = np.zeros((1 + labels, 1 + labels))

    def add(self, rows: np.ndarray, at: np.ndarray, labels: np.ndarray) -> None:
        k, n = len(rows), rows.shape[1] - self.lookback
        known = np.zeros((1 + labels.shape[1], n))
        known[:, at - self.lookback] = np.vstack([np.ones(len(at)), labels.T])
        oldest = rows[:, :n] * known[0]
        for step in range(self.lookback):
            these = rows[:, step:step + n]
            self.oldest[:, step * k:(step + 1) * k] += oldest @ these.T
            self.side[step * k:(step + 1) * k] += these @ known.T
        self.rest += known @ known.T
        cut = np.diff(at) != 1
        first, after = _histories(rows, at[np.r_[True, cut]], self.lookback), _histories(rows, at[np.r_[cut, True]] + 1, self.lookback)
        self.ends += after.T @ after - first.T @ first

    def total(self) -> np.ndarray:
        k, size = len(self.oldest), len(self.ends)
        out = np.zeros((size + len(self.rest),) * 2)
        out[:k, :size] = self.oldest
        for lo in range(k, size, k):
            before = slice(lo - k, lo), slice(lo - k, size - k)
            out[lo:lo + k, lo:size] = out[before] + self.ends[before]
        out[:size, size:], out[size:, size:] = self.side, self.rest
        return np.triu(out) + np.triu(out, 1).T


def _partial_sums(labels: list[str], features: int, lookback: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, _Sums] = {}
        for batch in batches:
            for rows, samples in zip(batch["rows"], batch["samples"]):
                samples = samples.values
                at, y = samples.field("at").to_numpy(), np.column_stack([samples.field(c).to_numpy(zero_copy_only=False) for c in labels])
                splits, known = np.array(samples.field("split").to_pylist()), ~np.isnan(y).any(1)
                for split in np.unique(splits[known]):
                    use = known & (splits == split)
                    sums.setdefault(str(split), _Sums(features, lookback, len(labels))).add(_matrix(rows, features), at[use], y[use])
        for split, part in sums.items():
            yield from ridge._blocks({split: part.total()})
    return run


def split_sums(samples: DataFrame, labels: list[str], features: int = len(config.FEATURES), lookback: int = config.LOOKBACK) -> dict[str, np.ndarray]:
    """Sums of products of the samples by split, as ``ridge.vector_sums`` gives them."""
    if not is_runs(samples):
        return ridge.vector_sums(samples, F.col("split"), labels)
    return ridge.joined_blocks(ridge.added_blocks(samples.mapInArrow(_partial_sums(list(labels), features, lookback), ridge.BLOCKS)).collect())


def predicted(model: ridge.RidgeModel, features: int, lookback: int) -> Column:
    """The predictions for the samples of a run, in their order."""
    weights, intercept = np.array(model.weights).reshape(lookback, features), float(model.intercept)

    @F.arrow_udf("array<double>")
    def run(runs: pa.Array, at: pa.Array) -> pa.Array:
        found = []
        for rows, places in zip(runs, at):
            parts = weights @ _matrix(rows, features)  # of every row as every step of a history
            places = places.values.to_numpy() - lookback
            found.append(sum((parts[step, places + step] for step in range(lookback)), np.full(len(places), intercept)))
        return pa.array(found, pa.list_(pa.float64()))

    return run("rows", F.transform("samples", lambda s: s["at"]))


def with_predictions(runs: DataFrame, models: dict[str, ridge.RidgeModel], features: int, lookback: int) -> DataFrame:
    """``sample_rows`` with ``prediction_<label>`` for every label."""
    out = runs.withColumns({f"_{label}": predicted(model, features, lookback) for label, model in models.items()}).drop("rows")

    def beside(label: str):
        return lambda sample, value: sample.withField(f"prediction_{label}", value)

    for label in models:
        out = out.withColumn("samples", F.zip_with("samples", f"_{label}", beside(label)))
    return sample_rows(out.drop(*[f"_{label}" for label in models]))


def scaled_runs(runs: DataFrame, stats: dict, target: str, labels, names=config.FEATURES, stored=config.FEATURES) -> DataFrame:
    """Runs of unscaled rows in the order ``stored``, with labels and the features ``names`` scaled, these in their own order."""
    order = [list(stored).index(c) for c in names]
    low, high = np.array([stats[c] for c in names], float).T[:, :, None]
    flat, span = high == low, np.where(high == low, 1.0, high - low)

    @F.arrow_udf("binary")
    def scaled(rows: pa.Array) -> pa.Array:
        return pa.array([np.where(flat, 0.0, (_matrix(r, len(stored))[order] - low) / span).tobytes() for r in rows], pa.binary())

    def with_labels(s: Column) -> Column:
        for label in labels:
            s = s.withField(label, scale_expr(s[label], *stats[target]))
        return s

    return runs.withColumns({"rows": scaled("rows"), "samples": F.transform("samples", with_labels)})
