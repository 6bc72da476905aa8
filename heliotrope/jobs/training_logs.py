"""Jobs over logged training histories (``epoch_logs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliotrope.operators.training import early_stop as early_stop_op
from heliotrope.session import run_dir
from heliotrope.sources.tables import read_table

LOG_COLUMNS = ["epoch", "loss", "mae", "val_loss", "val_mae"]


def early_stop(spark: SparkSession, data_dir: str, patience: int = 7) -> DataFrame:
    """Per logged run, the epoch where early stopping with patience 7 ends
    it and the epoch it restores."""
    return early_stop_op(read_table(spark, data_dir, "epoch_logs"), patience)


def write_training_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One CSV per run (header, one line per distinct epoch in order), the
    files behind the loss curves; returns the files read back."""
    logs = read_table(spark, data_dir, "epoch_logs").dropDuplicates(["run_id", "epoch"])
    folder = f"{run_dir(spark, 'training_logs')}/logs"
    (
        logs.select("run_id", *LOG_COLUMNS)
        .repartition("run_id")
        .sortWithinPartitions("run_id", "epoch")
        .write.mode("overwrite").option("header", True).partitionBy("run_id").csv(folder)
    )
    schema = "epoch int, loss double, mae double, val_loss double, val_mae double, run_id bigint"
    back = spark.read.option("header", True).schema(schema).csv(folder)
    names = logs.select("run_id", "model_name").dropDuplicates(["run_id"])
    return back.join(names, "run_id").select("run_id", "model_name", *LOG_COLUMNS)
