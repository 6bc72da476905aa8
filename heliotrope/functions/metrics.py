"""Aggregate expressions for forecast error metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def error_metrics(actual: str = "actual", predicted: str = "predicted") -> list[Column]:
    """n, mae, mse, rmse, bias and r2 of ``predicted`` against ``actual``.

    r2 is 1 - SSE/SST with SST around the mean actual (may be negative);
    null under two pairs; for constant actuals 1 on a perfect fit, else 0.
    SST comes from ``var_pop`` (a numerically stable merge of partial
    moments), so one aggregation pass suffices.
    """
    a, p = F.col(actual), F.col(predicted)
    e = a - p
    n = F.count(F.lit(1))
    sse = F.sum(e * e)
    sst = F.var_pop(a) * n
    r2 = (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - sse / sst)
    )
    return [
        n.alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(p - a).alias("bias"),
        r2.alias("r2"),
    ]
