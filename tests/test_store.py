"""Keyed stores keep all rows whenever a merge is stopped."""

import shutil

import pytest
from pyspark.sql import functions as F

from heliotrope.sources import store


class Stop(Exception):
    pass


def _rows(spark, *rows):
    return spark.createDataFrame(rows, "k long, t string, v int").withColumn("ts", F.col("t").cast("timestamp_ntz")).drop("t")


def _merge(spark, path, *rows):
    store.merge_latest(spark, path, _rows(spark, *rows), ["k", "ts"], [F.col("v").desc()])


def _values(spark, path):
    return sorted(r.v for r in store.read_store(spark, path).collect())


def test_stop_while_partitions_are_replaced(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "s")
    _merge(spark, path, (1, "2020-01-05", 1), (1, "2020-02-05", 2), (1, "2020-03-05", 3))
    assert not list((tmp_path / "s_staging").iterdir())

    def torn(spark, at, swap):
        shutil.rmtree(f"{at}/ts_month=2020-02")
        raise Stop

    for later in (lambda: None, lambda: _merge(spark, path, (5, "2020-02-07", 50))):
        with monkeypatch.context() as m:
            m.setattr(store, "_apply_swap", torn)
            with pytest.raises(Stop):
                _merge(spark, path, (2, "2020-02-06", 20))
        later()
        assert [v for v in _values(spark, path) if v != 50] == [1, 2, 3, 20]
    assert _values(spark, path) == [1, 2, 3, 20, 50]


def test_stop_before_staging_is_complete(spark, tmp_path):
    path = str(tmp_path / "s")
    _merge(spark, path, (1, "2020-01-05", 1))
    bad = _rows(spark, (1, "2020-01-06", 4)).withColumn("v", F.when(F.col("v") == 4, F.raise_error(F.lit("made-up fault")).cast("int")).otherwise(F.col("v")))
    with pytest.raises(Exception, match="made-up fault"):
        store.merge_latest(spark, path, bad, ["k", "ts"], [F.col("v").desc()])
    assert _values(spark, path) == [1]


def test_stop_while_a_partition_is_emptied(spark, tmp_path, monkeypatch):
    """The span from February on is replaced by nothing."""
    path = str(tmp_path / "s")
    _merge(spark, path, (1, "2020-01-05", 1), (1, "2020-02-05", 2))
    starts = _rows(spark, (1, "2020-02-01", 0)).select("k", F.col("ts").alias("_from"))
    with monkeypatch.context() as m:
        m.setattr(store, "_apply_swap", lambda *a: (_ for _ in ()).throw(Stop()))
        with pytest.raises(Stop):
            store.replace_from(spark, path, _rows(spark, (1, "2020-02-05", 2)).filter("false"), starts, ["k"])
    assert _values(spark, path) == [1]
