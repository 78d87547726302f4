"""Regression error measures computed in one aggregate pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def error_measures(actual: str = "actual", predicted: str = "prediction") -> list[Column]:
    """Aggregates over rows with both values: n, mae, mse, rmse, r2, rmsle and mape.

    r2 = 1 - SSE/SST is null when all actuals are equal.  rmsle compares
    ln(1 + |prediction|) with ln(1 + actual).  mape is the mean relative error,
    as a fraction, over rows with a positive actual value.
    """
    both = F.col(actual).isNotNull() & F.col(predicted).isNotNull()
    y, p = (F.when(both, F.col(c).cast("double")) for c in (actual, predicted))
    err = y - p
    sst = F.var_pop(y) * F.count(y)
    return [
        F.count(y).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.when(sst > 0, F.lit(1.0) - F.sum(err * err) / sst).alias("r2"),
        F.sqrt(F.avg((F.log1p(F.abs(p)) - F.log1p(y)) ** 2)).alias("rmsle"),
        F.avg(F.when(y > 0, F.abs(err) / y)).alias("mape"),
    ]


def regression_metrics(pairs: DataFrame, actual: str = "actual", predicted: str = "prediction") -> DataFrame:
    """One row: n, mse, rmse, mae and r2 of the pairs."""
    return pairs.agg(*error_measures(actual, predicted)).select("n", "mse", "rmse", "mae", "r2")
