"""Model jobs: seasonal ARIMA and tree backtests, recursive forecasts and the
headline KPI rows, for the single sales series and for every store at once.

A backtest is the expensive step (one seasonal fit per series, one pooled tree
fit with 500 trees), so each run writes its metrics and predictions as tables
and keeps the fitted tree model; later jobs of the same session over the same
tables reuse that run instead of fitting again.  Replaced input files start a new run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daycast.functions.keys import join_on_keys
from daycast.models import gbt, sarima
from daycast.operators import backtest as bt
from daycast.operators import diagnostics as diag
from daycast.operators import features as feat
from daycast.operators import profiles as prof
from daycast.operators.evaluate import SARIMA, TREES
from daycast.operators.prepare import series_window, whole_series
from daycast.operators.reports import kpi_labels
from daycast.plans import sales, stores
from daycast.session import write_table

STORE = stores.STORE
SEGMENT_REGION = sales.SEGMENT_REGION
TEST_DAYS = bt.TEST_DAYS
HORIZON = 30
# Fixed coefficients (phi, theta, seasonal phi, seasonal theta) for checking the
# seasonal forecast recursion apart from the fit.
FIXED_SARIMA = (0.5, 0.3, 0.3, -0.6)
# Fixed linear predictor for checking the recursive forecast apart from the trees:
# p = 0.4 lag_1 + 0.4 lag_7 + 0.2 rolling_30 + day_of_week - 3.
STAND_IN_WEIGHTS = {"lag_1": 0.4, "lag_7": 0.4, "rolling_30": 0.2, "day_of_week": 1.0}
STAND_IN_INTERCEPT = -3.0


@dataclass
class BacktestRun:
    series: DataFrame
    metrics: DataFrame
    predictions: DataFrame
    model: gbt.TreeModel | None
    keys: tuple[str, ...]


_RUNS: dict[tuple[str, str, str, int], BacktestRun] = {}


def input_mark(spark: SparkSession, data_dir: str, table: str) -> int:
    """A number that changes when a table's files do."""
    files = spark.read.parquet(f"{data_dir}/{table}.parquet").select("_metadata").select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    return files.distinct().agg(F.bit_xor(F.xxhash64("file_path", "file_size", "file_modification_time"))).first()[0]


def run_backtest(spark: SparkSession, data_dir: str, kind: str) -> BacktestRun:
    """The backtest of one kind of series ('sales', 'segment_region' or 'store'),
    run once per session and tables."""
    table = "till_reports" if kind == "store" else "order_lines"
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), kind, input_mark(spark, data_dir, table))
    if key in _RUNS:
        return _RUNS[key]
    if kind == "store":
        keys: tuple[str, ...] = STORE
        series = stores.store_daily_series(spark, data_dir)
    elif kind == "segment_region":
        keys = SEGMENT_REGION
        series = write_table(sales.sales_series(spark, data_dir, SEGMENT_REGION), "segment_region_series")
    else:
        keys = ()
        series = write_table(sales.sales_series(spark, data_dir), "daily_sales")
    series = series.select(*keys, "ds", "y")
    metrics, preds, model = bt.backtest(series, keys)
    preds = write_table(preds, f"{kind}_backtest_predictions")
    metrics = write_table(metrics, f"{kind}_backtest_metrics")
    run = BacktestRun(series, metrics, preds, model, keys)
    _RUNS[key] = run
    return run


def _test_split(series: DataFrame, keys, test_days: int = TEST_DAYS) -> DataFrame:
    """Series rows with ``_train``: false for each series' last ``test_days`` rows."""
    k = list(keys)
    rn_desc = F.count(F.lit(1)).over(whole_series(k)) - F.row_number().over(series_window(k)) + 1
    return series.withColumn("_train", rn_desc > test_days)


# ---- seasonal ARIMA over store series -------------------------------------------------


def sarima_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal ARIMA (1,1,1)(1,1,1) period 7 coefficients per store, fitted on
    all but the last 90 days, with a fit status per store."""
    split = _test_split(stores.store_series(spark, data_dir), STORE)
    fitted = sarima.sarima_fit(split.where("_train").select("store_id", "ds", "y"), STORE)
    every = split.groupBy("store_id").agg(F.sum(F.col("_train").cast("int")).alias("_n"))
    fits = every.join(fitted, "store_id", "left").drop("_n")
    return fits.withColumn("status", F.coalesce("status", F.lit("failed"))).select(*fitted.columns)


def sarima_forecast_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 90-day holdout forecast of every store with fixed coefficients; stores
    with fewer than 30 train days are skipped."""
    preds = sarima.sarima_backtest(stores.store_series(spark, data_dir), STORE, TEST_DAYS, fixed=FIXED_SARIMA, min_train=30)
    return preds.where(F.col("status") == "ok").select("store_id", "ds", "y", "yhat")


def sarima_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted seasonal model's 90-day holdout forecast for every ready store;
    stores whose fit fails give no rows."""
    series = stores.store_daily_series(spark, data_dir)
    ready = series.join(stores.readiness(series).where(F.col("status") == "ok").select("store_id"), "store_id", "left_semi")
    preds = sarima.sarima_backtest(ready.select("store_id", "ds", "y"), STORE, TEST_DAYS)
    preds = write_table(preds, "store_sarima_predictions")
    return preds.where(F.col("status") == "ok").select("store_id", "ds", "y", "yhat")


# ---- boosted trees over store series --------------------------------------------------


def gbt_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the pooled tree model trained on every store's train rows: its
    settings, the rows it saw and its error on them."""
    run = run_backtest(spark, data_dir, "store")
    features = feat.labelled_feature_matrix(bt.ok_series(run.series, bt.series_status(run.series, STORE), STORE), STORE)
    train = features.where(F.col("split") == "train")
    if run.model is None:
        schema = "n_trees INT, learning_rate DOUBLE, max_depth INT, n_train BIGINT, n_series BIGINT, train_mae DOUBLE, train_rmse DOUBLE"
        return spark.createDataFrame([], schema)
    scored = gbt.predict(run.model, train)
    err = F.col("y") - F.col("yhat")
    return scored.agg(
        F.lit(run.model.n_trees).alias("n_trees"),
        F.lit(run.model.learning_rate).alias("learning_rate"),
        F.lit(run.model.max_depth).alias("max_depth"),
        F.count(F.lit(1)).alias("n_train"),
        F.count_distinct("store_id").alias("n_series"),
        F.avg(F.abs(err)).alias("train_mae"),
        F.sqrt(F.avg(err * err)).alias("train_rmse"),
    )


def gbt_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pooled trees' one-step prediction of every holdout row, from actual lags."""
    run = run_backtest(spark, data_dir, "store")
    return run.predictions.where(F.col("model") == TREES).select("store_id", "ds", "y", "yhat")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve features ranked by the pooled trees' importance, with their family."""
    run = run_backtest(spark, data_dir, "store")
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("importance", T.DoubleType())])
    rows = gbt.importances(run.model) if run.model is not None else [(f, None) for f in feat.FEATURES]
    out = spark.createDataFrame(rows, schema)
    family = F.when(F.col("feature").startswith("lag_"), "lag").when(F.col("feature").startswith("rolling_"), "rolling").otherwise("date")
    return out.select("feature", "importance", family.alias("family")).orderBy("importance", "feature")


def last_feature_rows(features: DataFrame, keys) -> DataFrame:
    k = list(keys)
    w = (Window.partitionBy(*k) if k else Window.partitionBy(F.lit(0))).orderBy(F.col("ds").desc())
    return features.withColumn("_last", F.row_number().over(w)).where(F.col("_last") == 1).drop("_last")


def recursive_forecast_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30-day recursive forecast rule per store, driven by a fixed linear
    predictor: lags shift in the predictions, the calendar trails one day and the
    trailing means stay frozen."""
    features = feat.labelled_feature_matrix(stores.store_series(spark, data_dir), STORE)
    predictor = gbt.linear_predictor(STAND_IN_WEIGHTS, STAND_IN_INTERCEPT)
    out = gbt.recursive_forecast(last_feature_rows(features, STORE), STORE, predictor, HORIZON)
    return out.select("store_id", "step", "ds", "yhat")


def recursive_forecast_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recursive forecast per store where every step rebuilds all twelve
    features for its own day, driven by the fixed linear predictor."""
    predictor = gbt.linear_expression(STAND_IN_WEIGHTS, STAND_IN_INTERCEPT)
    out = gbt.aligned_recursive_forecast(stores.store_series(spark, data_dir), STORE, predictor, HORIZON)
    return out.select("store_id", "step", "ds", "yhat")


# ---- store backtest, forecast and reports --------------------------------------------


def store_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both models backtested over every store's 90-day holdout, with a status per
    store and model and one winner per store when both are 'ok'."""
    run = run_backtest(spark, data_dir, "store")
    return run.metrics.select("store_id", "model", "status", "mae", "rmse", "is_winner")


def tree_forecast(run: BacktestRun, horizon: int = HORIZON) -> DataFrame:
    k = list(run.keys)
    spark = run.series.sparkSession
    schema_cols = [*k, "step", "ds", "yhat"]
    if run.model is None:
        fields = [f for f in run.series.schema.fields if f.name in k]
        schema = T.StructType(fields + [T.StructField("step", T.IntegerType()), T.StructField("ds", T.DateType()), T.StructField("yhat", T.DoubleType())])
        return spark.createDataFrame([], schema)
    ok = run.metrics.where((F.col("model") == TREES) & (F.col("status") == "ok")).select(*k)
    if k:
        series = join_on_keys(run.series, ok, k, "left_semi")
    else:
        # One series: its metrics table has one row per model.
        series = run.series if ok.count() > 0 else run.series.limit(0)
    features = feat.labelled_feature_matrix(series, k)
    out = gbt.forecast(run.model, last_feature_rows(features, k), k, horizon)
    return out.select(*schema_cols)


def store_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30-day recursive tree forecast of every store whose tree model is 'ok',
    written as a table."""
    run = run_backtest(spark, data_dir, "store")
    return write_table(tree_forecast(run), "store_forecast")


def kpi_rows(series: DataFrame, keys, metrics: DataFrame, forecast: DataFrame) -> DataFrame:
    k = list(keys)
    totals = prof.sales_kpis(series, k).select(*k, "total_sales", "avg_daily")
    peak = prof.peak_month(series, k).select(*k, F.col("month").cast("int").alias("peak_month"))
    mae = metrics.where((F.col("model") == SARIMA) & (F.col("status") == "ok")).select(*k, F.col("mae").alias("sarima_mae"))
    fc = forecast.groupBy(*k).agg(F.sum("yhat").alias("forecast_total"))
    if k:
        out = totals
        for part in (peak, mae, fc):
            out = join_on_keys(out, part, k, "left")
    else:
        out = totals.crossJoin(peak).join(mae, how="left").join(fc, how="left")
    return kpi_labels(out.select(*k, "total_sales", "avg_daily", "peak_month", "sarima_mae", "forecast_total"))


def store_full_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline KPI row with labels for every store."""
    run = run_backtest(spark, data_dir, "store")
    fc = write_table(tree_forecast(run), "store_forecast")
    return kpi_rows(run.series, STORE, run.metrics, fc)


def store_model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and model: stores where it is 'ok', stores it wins and its mean MAE."""
    run = run_backtest(spark, data_dir, "store")
    regions = stores.store_region(spark, data_dir).select("store_id", "region")
    joined = run.metrics.join(regions, "store_id", "left")
    ok = F.col("status") == "ok"
    return joined.groupBy("region", "model").agg(
        F.count(F.when(ok, 1)).alias("n_ok"),
        F.count(F.when(F.col("is_winner"), 1)).alias("n_wins"),
        F.avg(F.when(ok, F.col("mae"))).alias("mean_mae"),
    )


# ---- the single sales series and its segment-region variant ---------------------------


def sales_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both models over the prepared series' 90-day holdout, winner by MAE."""
    run = run_backtest(spark, data_dir, "sales")
    return run.metrics.select("model", "n_test", "mae", "rmse", "is_winner")


def future_sales_forecast(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    """The next ``horizon`` days (7 to 60) of the prepared series from the
    backtest's tree model, each prediction fed back as a lag; written as a table."""
    if not 7 <= horizon <= 60:
        raise ValueError("horizon must be between 7 and 60 days")
    run = run_backtest(spark, data_dir, "sales")
    return write_table(tree_forecast(run, horizon).select("step", "ds", "yhat"), "sales_forecast")


def full_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One KPI row with labels for the prepared series, written as a table with
    the backtest metrics and the forecast beside it."""
    run = run_backtest(spark, data_dir, "sales")
    fc = future_sales_forecast(spark, data_dir)
    return write_table(kpi_rows(run.series, (), run.metrics, fc), "sales_kpis")


def segment_region_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both models for every segment-region series, with a status per series and
    model and one winner per series when both are 'ok'."""
    run = run_backtest(spark, data_dir, "segment_region")
    return run.metrics.select("segment", "region", "model", "status", "mae", "rmse", "is_winner")


# ---- pooled tree forecasts for catalogue and product series ---------------------------


def _pooled_tree_forecast(series: DataFrame, keys, status: DataFrame, name: str, horizon: int = HORIZON):
    """Fit one tree model on the train rows of every 'ok' series, score their
    holdout rows and run the recursive forecast from each one's last day:
    ``(model, holdout predictions, forecast)``; ``model`` is ``None`` without any
    'ok' series."""
    k = list(keys)
    features = write_table(feat.labelled_feature_matrix(bt.ok_series(series, status, k), k), f"{name}_features")
    if features.where(F.col("split") == "train").limit(1).count() == 0:
        return None, None, None
    model = bt.train_trees(features, k)
    preds = bt.tree_predictions(model, features, k)
    fc = gbt.forecast(model, last_feature_rows(features, k), k, horizon)
    return model, preds, fc


def subcategory_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30-day recursive tree forecast per catalogue sub-category series that is
    ready (at least 121 days, not constant), written as a table."""
    keys = sales.CATALOGUE_GROUP
    series = write_table(sales.catalogue_series(spark, data_dir), "catalogue_series")
    status = bt.readiness_status(series, keys)
    _, _, fc = _pooled_tree_forecast(series, keys, status, "catalogue")
    if fc is None:
        schema = "category STRING, sub_category STRING, step INT, ds DATE, yhat DOUBLE"
        return spark.createDataFrame([], schema)
    return write_table(fc.select(*keys, "step", "ds", "yhat"), "catalogue_forecast")


def product_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout MAE and the 30-day recursive tree forecast of every product series
    with enough history; other products get one row with their status.  Written
    as a table."""
    keys = sales.PRODUCT
    series = write_table(sales.sales_series(spark, data_dir, keys), "product_series")
    status = write_table(bt.readiness_status(series, keys), "product_status")
    _, preds, fc = _pooled_tree_forecast(series, keys, status, "product")
    if fc is None:
        rows = status.select("product_id", "status")
        out = rows.select(
            "product_id", "status", F.lit(None).cast("int").alias("step"), F.lit(None).cast("date").alias("ds"),
            F.lit(None).cast("double").alias("yhat"), F.lit(None).cast("double").alias("mae"),
        )
        return write_table(out, "product_forecast")
    mae = preds.groupBy("product_id").agg(F.avg(F.abs(F.col("y") - F.col("yhat"))).alias("mae"))
    ok_rows = fc.join(mae, "product_id", "left").select("product_id", F.lit("ok").alias("status"), "step", "ds", "yhat", "mae")
    others = status.where(F.col("status") != "ok").select(
        "product_id", "status", F.lit(None).cast("int").alias("step"), F.lit(None).cast("date").alias("ds"),
        F.lit(None).cast("double").alias("yhat"), F.lit(None).cast("double").alias("mae"),
    )
    return write_table(ok_rows.unionByName(others), "product_forecast")


# ---- diagnostics and sensitivity of the single sales series -------------------------


def differenced_adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stationarity test of the prepared series as it is ('level') and after
    first differencing ('diff_1')."""
    series = sales.sales_series(spark, data_dir)
    w = series_window(())
    both = series.select(F.lit("level").alias("series"), "ds", "y").unionByName(
        series.select(F.lit("diff_1").alias("series"), "ds", (F.col("y") - F.lag("y").over(w)).alias("y")).where(F.col("y").isNotNull())
    )
    return diag.adf_test(both, ("series",))


HOLDOUTS = (30, 60, 90, 180)


def holdout_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seasonal model's holdout MAE and RMSE for holdouts of 30, 60, 90 and 180
    days, each fitted on all days before its holdout."""
    series = write_table(sales.sales_series(spark, data_dir), "daily_sales")
    runs = [
        sarima.sarima_backtest(series.select("ds", "y"), (), days).where(F.col("status") == "ok").withColumn("test_days", F.lit(days))
        for days in HOLDOUTS
    ]
    preds = runs[0]
    for r in runs[1:]:
        preds = preds.unionByName(r)
    err = F.col("y") - F.col("yhat")
    return preds.groupBy("test_days").agg(
        F.count(F.lit(1)).cast("int").alias("n_test"), F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse")
    ).select(F.col("test_days").cast("int").alias("test_days"), "n_test", "mae", "rmse")


def sales_tree_model(spark: SparkSession, data_dir: str) -> gbt.TreeModel | None:
    """The tree model of the sales backtest (fitted on train days only)."""
    return run_backtest(spark, data_dir, "sales").model
