"""Backtest evaluation: holdout errors, the model comparison rule and naive baselines.

Prediction tables are ``(K, model, ds, y, yhat)``; every metric is an aggregate
keyed by the series and model, so it is one partial-and-final aggregate however
many series there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daycast.operators.prepare import series_window

TREES = "gbt"
SARIMA = "sarima"
# Tie-break order of the comparison rule: on equal MAE the trees win.
MODEL_PRIORITY = {TREES: 0, SARIMA: 1}


def forecast_errors(preds: DataFrame, keys: Sequence[str] = (), model_col: str = "model") -> DataFrame:
    """``n``, ``mae`` and ``rmse`` per series and model over rows with both values."""
    err = F.col("y") - F.col("yhat")
    return (
        preds.where(F.col("y").isNotNull() & F.col("yhat").isNotNull())
        .groupBy(*keys, model_col)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(F.abs(err)).alias("mae"),
            F.sqrt(F.avg(err * err)).alias("rmse"),
        )
    )


def winner_flags(metrics: DataFrame, keys: Sequence[str] = (), model_col: str = "model") -> DataFrame:
    """Adds ``is_winner``: lowest MAE wins, equal MAE goes to the trees, RMSE never
    decides; rows with NULL MAE never win.  Exactly one winner per series when any
    model has a MAE."""
    prio = F.coalesce(
        F.element_at(F.create_map(*[x for kv in MODEL_PRIORITY.items() for x in (F.lit(kv[0]), F.lit(kv[1]))]), F.col(model_col)),
        F.lit(len(MODEL_PRIORITY)),
    )
    w = (Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))).orderBy(
        F.col("mae").asc_nulls_last(), prio, F.col(model_col)
    )
    return metrics.withColumn("is_winner", (F.row_number().over(w) == 1) & F.col("mae").isNotNull())


def model_comparison(preds: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    metrics = forecast_errors(preds, keys)
    return winner_flags(metrics, keys).select(*keys, "model", "mae", "rmse", "is_winner")


def holdout_frame(series: DataFrame, keys: Sequence[str] = (), test_days: int = 90, min_days: int = 121) -> DataFrame:
    """Series rows with ``_rn_desc`` (1 = last day) and ``_n`` (series length),
    limited to series of at least ``min_days`` days."""
    k = list(keys)
    w = series_window(k)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    out = series.withColumn("_n", F.count(F.lit(1)).over(whole)).withColumn("_rn", F.row_number().over(w))
    out = out.withColumn("_rn_desc", F.col("_n") - F.col("_rn") + 1)
    return out.where(F.col("_n") >= min_days)


def stand_in_predictions(series: DataFrame, keys: Sequence[str] = (), test_days: int = 90, min_days: int = 121) -> DataFrame:
    """Two simple predictions of every holdout day, for exercising the evaluation
    operators: 'sarima' = the value 7 rows earlier, 'gbt' = the mean of the 7 rows
    before.  Series shorter than ``min_days`` are left out."""
    k = list(keys)
    w = series_window(k)
    frame = w.rowsBetween(-7, -1)
    base = series.select(
        *k,
        "ds",
        "y",
        F.lag("y", 7).over(w).alias("_seasonal"),
        F.when(F.count("y").over(frame) == 7, F.avg("y").over(frame)).alias("_mean7"),
        F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_n"),
        F.row_number().over(w).alias("_rn"),
    )
    test = base.where((F.col("_n") >= min_days) & (F.col("_rn") > F.col("_n") - test_days))
    models = F.array(
        F.struct(F.lit(SARIMA).alias("model"), F.col("_seasonal").alias("yhat")),
        F.struct(F.lit(TREES).alias("model"), F.col("_mean7").alias("yhat")),
    )
    out = test.select(*k, "ds", "y", F.explode(models).alias("_m"))
    return out.select(*k, F.col("_m.model").alias("model"), "ds", "y", F.col("_m.yhat").cast("double").alias("yhat")).where(
        F.col("yhat").isNotNull() & F.col("y").isNotNull()
    )


def naive_baselines(series: DataFrame, keys: Sequence[str] = (), test_days: int = 90, min_days: int = 121) -> DataFrame:
    """MAE and RMSE of three forecasts made from the end of train: the train mean,
    the last train value and the latest train value of the same weekday."""
    k = list(keys)
    base = holdout_frame(series, k, test_days, min_days).withColumn("_test", F.col("_rn_desc") <= test_days)
    whole = (Window.partitionBy(*k) if k else Window.partitionBy(F.lit(0)))
    base = base.withColumn("_wd", F.weekday("ds"))
    base = base.withColumn("_train_mean", F.avg(F.when(~F.col("_test"), F.col("y"))).over(whole))
    base = base.withColumn("_last", F.max_by(F.when(~F.col("_test"), F.col("y")), F.when(~F.col("_test"), F.col("ds"))).over(whole))
    by_wd = Window.partitionBy(*k, "_wd")
    base = base.withColumn(
        "_same_wd", F.max_by(F.when(~F.col("_test"), F.col("y")), F.when(~F.col("_test"), F.col("ds"))).over(by_wd)
    )
    test = base.where("_test")
    kinds = F.array(
        F.struct(F.lit("train_mean").alias("baseline"), F.col("_train_mean").alias("yhat")),
        F.struct(F.lit("last_value").alias("baseline"), F.col("_last").alias("yhat")),
        F.struct(F.lit("seasonal_naive").alias("baseline"), F.col("_same_wd").alias("yhat")),
    )
    rows = test.select(*k, "ds", "y", F.explode(kinds).alias("_b")).select(
        *k, F.col("_b.baseline").alias("baseline"), "ds", "y", F.col("_b.yhat").alias("yhat")
    )
    return forecast_errors(rows, k, "baseline").select(*k, "baseline", "mae", "rmse")
