"""Holdout backtests of the two forecasting models over many series at once.

A backtest keeps each series' last ``test_days`` days as the holdout.  Every
series first gets a status from one keyed aggregate: 'too_short' below
``min_days`` days, 'constant' when its train values never change, else 'ok'.
Only 'ok' series reach the models:

* 'sarima' is fitted per series inside a grouped pandas function, so series are
  spread over executors and a group holds one row per day of one series;
* 'gbt' is one pooled tree model trained on the train rows of every 'ok'
  series and scored on their test rows, so training is distributed over rows.

A seasonal fit that fails marks its series 'failed' and never fails the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daycast.functions.keys import join_on_keys
from daycast.models import gbt, sarima
from daycast.operators.evaluate import SARIMA, TREES, forecast_errors, winner_flags
from daycast.operators.features import labelled_feature_matrix
from daycast.operators.prepare import series_window, whole_series
from daycast.session import write_table

TEST_DAYS = 90
MIN_DAYS = 121
MODELS = (SARIMA, TREES)


def series_status(series: DataFrame, keys: Sequence[str] = (), test_days: int = TEST_DAYS, min_days: int = MIN_DAYS) -> DataFrame:
    """Per series: ``n_days`` and ``status`` ('too_short', 'constant' or 'ok')."""
    k = list(keys)
    w = series_window(k)
    ranked = series.select(*k, "y", (F.count(F.lit(1)).over(whole_series(k)) - F.row_number().over(w) + 1).alias("_rn_desc"))
    train_y = F.when(F.col("_rn_desc") > test_days, F.col("y"))
    agg = ranked.groupBy(*k).agg(
        F.count(F.lit(1)).cast("int").alias("n_days"), F.min(train_y).alias("_lo"), F.max(train_y).alias("_hi")
    )
    status = (
        F.when(F.col("n_days") < min_days, "too_short")
        .when(F.col("_lo").isNull() | (F.col("_lo") == F.col("_hi")), "constant")
        .otherwise("ok")
    )
    return agg.select(*k, "n_days", status.alias("status"))


def readiness_status(series: DataFrame, keys: Sequence[str] = (), min_days: int = MIN_DAYS) -> DataFrame:
    """Per series: ``n_days`` and ``status``: 'too_short' below ``min_days`` days,
    'constant' when ``y`` takes one value over all its days, else 'ok'."""
    agg = series.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("n_days"), F.min("y").alias("_lo"), F.max("y").alias("_hi"))
    status = (
        F.when(F.col("n_days") < min_days, "too_short")
        .when(F.col("_lo").isNull() | (F.col("_lo") == F.col("_hi")), "constant")
        .otherwise("ok")
    )
    return agg.select(*keys, "n_days", status.alias("status"))


def ok_series(series: DataFrame, status: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Rows of the series whose status is 'ok' (a semi join on the keys)."""
    k = list(keys)
    ok = status.where(F.col("status") == "ok").select(*k)
    return join_on_keys(series, ok, k, "left_semi") if k else series


def sarima_predictions(series: DataFrame, keys: Sequence[str] = (), test_days: int = TEST_DAYS) -> DataFrame:
    """``(K, ds, y, yhat, coefficients, status)``: the seasonal model's holdout forecast from one
    origin per series; a failed fit gives one row with status 'failed'."""
    return sarima.sarima_backtest(series, keys, test_days)


def train_trees(features: DataFrame, keys: Sequence[str] = (), **params) -> gbt.TreeModel:
    """The pooled tree model fitted on the 'train' rows of a labelled feature matrix."""
    return gbt.fit(features.where(F.col("split") == "train"), keys, **params)


def tree_predictions(model: gbt.TreeModel, features: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``(K, ds, y, yhat)`` for the 'test' rows, one step ahead from actual lags, unfloored."""
    test = features.where(F.col("split") == "test")
    return gbt.predict(model, test).select(*keys, "ds", F.col("y").cast("double").alias("y"), F.col("yhat").cast("double").alias("yhat"))


def backtest_metrics(
    status: DataFrame,
    sarima_preds: DataFrame,
    tree_preds: DataFrame | None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """One row per series and model: status, ``n_test``, ``mae``, ``rmse`` and
    ``is_winner`` (NULL unless both models are 'ok')."""
    k = list(keys)
    s_ok = sarima_preds.where(F.col("status") == "ok").select(*k, F.lit(SARIMA).alias("model"), "ds", "y", "yhat")
    s_failed = sarima_preds.where(F.col("status") != "ok").select(*k, F.lit(SARIMA).alias("model")).distinct()
    preds = s_ok
    if tree_preds is not None:
        preds = preds.unionByName(tree_preds.select(*k, F.lit(TREES).alias("model"), "ds", "y", "yhat"))
    errors = forecast_errors(preds, k).select(*k, "model", F.col("n").cast("int").alias("n_test"), "mae", "rmse")

    models = F.explode(F.array(*[F.lit(m) for m in MODELS])).alias("model")
    grid = status.select(*k, "status", models)
    out = join_on_keys(grid, errors, k + ["model"], "left")
    out = join_on_keys(out, s_failed.withColumn("_failed", F.lit(True)), k + ["model"], "left")
    model_status = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(F.col("_failed") | F.col("mae").isNull(), "failed")
        .otherwise("ok")
    )
    out = out.withColumn("status", model_status)
    ok = F.col("status") == "ok"
    out = out.select(
        *k,
        "model",
        "status",
        F.when(ok, F.col("n_test")).alias("n_test"),
        F.when(ok, F.col("mae")).alias("mae"),
        F.when(ok, F.col("rmse")).alias("rmse"),
    )
    flagged = winner_flags(out, k)
    both_ok = F.count(F.when(ok, 1)).over(whole_series(k)) == len(MODELS)
    return flagged.withColumn("is_winner", F.when(both_ok, F.col("is_winner")))


def backtest(
    series: DataFrame,
    keys: Sequence[str] = (),
    test_days: int = TEST_DAYS,
    min_days: int = MIN_DAYS,
    seasonal_test_days: int | None = None,
    **tree_params,
):
    """Run both models over every series: ``(metrics, predictions, model)``.

    ``predictions`` is ``(K, model, ds, y, yhat, coefficients)`` for the 'ok' fits,
    with coefficients for the seasonal model only, which may have a holdout of its
    own length (``seasonal_test_days``).  ``model`` is the pooled tree model (``None`` when no series is 'ok').  An error
    of the tree fit is an error of the job, not a failed series.
    """
    k = list(keys)
    status = series_status(series, k, test_days, min_days)
    ready = ok_series(series.select(*k, "ds", "y"), status, k)
    # Both are read more than once below; writing them keeps each fit to one run.
    s_preds = write_table(sarima_predictions(ready, k, seasonal_test_days or test_days), "sarima_predictions")
    features = write_table(labelled_feature_matrix(ready, k, test_days), "backtest_features")
    model, t_preds = None, None
    if features.where(F.col("split") == "train").limit(1).count() > 0:
        model = train_trees(features, k, **tree_params)
        t_preds = write_table(tree_predictions(model, features, k), "tree_predictions")
    metrics = backtest_metrics(status, s_preds, t_preds, k)
    preds = s_preds.where(F.col("status") == "ok").select(*k, F.lit(SARIMA).alias("model"), "ds", "y", "yhat", "coefficients")
    if t_preds is not None:
        preds = preds.unionByName(t_preds.select(*k, F.lit(TREES).alias("model"), "ds", "y", "yhat"), allowMissingColumns=True)
    return metrics, preds, model
