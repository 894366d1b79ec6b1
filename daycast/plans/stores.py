"""Jobs over end-of-day till reports: one series per store, thousands at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daycast.operators import diagnostics as diag
from daycast.operators import evaluate as ev
from daycast.operators import features as feat
from daycast.operators import prepare as prep
from daycast.operators import profiles as prof
from daycast.operators import reports as rep
from daycast.operators import tills
from daycast.session import write_table
from daycast.sources.tables import read_stores, read_till_reports, table_path

STORE = ("store_id",)


def till_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_till_reports(
        spark, table_path(data_dir, "till_reports"), ("report_id", "store_id", "till_no", "business_date", "net_sales", "txn_count", "closed_at")
    )


def store_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return tills.store_series(till_reports(spark, data_dir))


def store_daily_series(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Capped daily net sales per store, written as a table."""
    return write_table(store_series(spark, data_dir), "store_series", out_dir)


def till_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return tills.till_report_audit(till_reports(spark, data_dir))


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    days = till_reports(spark, data_dir).select("store_id", F.col("business_date").alias("ds"))
    return prep.date_spine(days, STORE)


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.cap_outliers(tills.store_series_uncapped(till_reports(spark, data_dir)).select("store_id", "ds", "y"), STORE)


def series_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    return readiness(store_series(spark, data_dir), STORE)


def readiness(series: DataFrame, keys=STORE, lag_rows: int = 30, test_days: int = 90) -> DataFrame:
    """Per series: days, complete feature rows, train rows and a status
    ('too_short' without a train row, 'constant' when y takes one value, else 'ok')."""
    agg = series.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("n_days"), F.min("y").alias("_lo"), F.max("y").alias("_hi")
    )
    n_feat = F.greatest(F.col("n_days") - lag_rows, F.lit(0))
    n_train = F.greatest(n_feat - test_days, F.lit(0))
    status = F.when(n_train == 0, "too_short").when(F.col("_lo") == F.col("_hi"), "constant").otherwise("ok")
    return agg.select(*keys, "n_days", n_feat.cast("int").alias("n_feature_rows"), n_train.cast("int").alias("n_train"), status.alias("status"))


def sorted_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.sort_series(store_series(spark, data_dir), STORE)


def recent_history(spark: SparkSession, data_dir: str, n: int = 90) -> DataFrame:
    return feat.recent_history(store_series(spark, data_dir), STORE, n)


def holdout_split(spark: SparkSession, data_dir: str, test_days: int = 90) -> DataFrame:
    return feat.holdout_split(store_series(spark, data_dir), STORE, test_days)


def future_dates(spark: SparkSession, data_dir: str, horizon: int = 30) -> DataFrame:
    return feat.future_dates(store_series(spark, data_dir), STORE, horizon)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.lag_features(store_series(spark, data_dir), STORE)


def rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.rolling_means(store_series(spark, data_dir), STORE)


def difference(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.difference(store_series(spark, data_dir), STORE)


def store_feature_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Twelve features per store and day with the train/test label, written as a table."""
    return write_table(feat.labelled_feature_matrix(store_series(spark, data_dir), STORE), "store_features", out_dir)


def decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    return diag.decompose(store_series(spark, data_dir), STORE)


def acf(spark: SparkSession, data_dir: str) -> DataFrame:
    return diag.acf(store_series(spark, data_dir), STORE)


def pacf(spark: SparkSession, data_dir: str) -> DataFrame:
    return diag.pacf(store_series(spark, data_dir), STORE)


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return diag.adf_test(store_series(spark, data_dir), STORE)


def store_seasonality_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag-7 autocorrelation and its significance, peak weekday and weekday/weekend ratio."""
    series = store_series(spark, data_dir)
    a7 = diag.acf(series, STORE, 7).where(F.col("lag") == 7).select("store_id", "acf")
    wd = series.groupBy("store_id", F.weekday("ds").alias("_wd")).agg(F.avg("y").alias("_m"), F.count(F.lit(1)).alias("_c"))
    per_store = wd.groupBy("store_id").agg(
        F.max_by("_wd", F.struct(F.col("_m"), -F.col("_wd"))).cast("int").alias("peak_weekday"),
        (F.sum(F.when(F.col("_wd") < 5, F.col("_m") * F.col("_c"))) / F.sum(F.when(F.col("_wd") < 5, F.col("_c")))).alias("_in"),
        (F.sum(F.when(F.col("_wd") >= 5, F.col("_m") * F.col("_c"))) / F.sum(F.when(F.col("_wd") >= 5, F.col("_c")))).alias("_out"),
        F.sum("_c").alias("_n"),
    )
    out = per_store.join(a7, "store_id", "left")
    return out.select(
        "store_id",
        F.col("acf").alias("acf_7"),
        (F.abs(F.col("acf")) > diag.Z_95 / F.sqrt(F.col("_n"))).alias("significant"),
        "peak_weekday",
        F.when(F.col("_out") != 0, F.col("_in") / F.col("_out")).cast("double").alias("weekday_ratio"),
    )


def store_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stores(spark, table_path(data_dir, "stores"), ("store_id", "region", "format"))


def region_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly capped sales per region and store format.  Store-months are formed
    first, so the dimension join sees one row per store and month."""
    series = store_series(spark, data_dir)
    per_store = series.groupBy("store_id", F.last_day("ds").alias("month_end")).agg(F.sum("y").alias("_t"))
    joined = per_store.join(store_region(spark, data_dir), "store_id", "left")
    return joined.groupBy("region", "format", "month_end").agg(
        F.sum("_t").alias("total"), F.countDistinct("store_id").alias("n_stores")
    )


def store_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    growth = prof.yoy_growth(store_series(spark, data_dir), STORE)
    regions = store_region(spark, data_dir).select("store_id", "region")
    return growth.join(regions, "store_id", "left").select("store_id", "region", "year", "total", "n_days", "growth")


def stand_in_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.stand_in_forecast(store_series(spark, data_dir), STORE)


def floor_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return stand_in_forecast(spark, data_dir).select("store_id", "step", "ds", "raw", "yhat")


def forecast_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.forecast_extremes(stand_in_forecast(spark, data_dir), STORE)


def forecast_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.forecast_range(stand_in_forecast(spark, data_dir), STORE)


def forecast_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    series = store_series(spark, data_dir)
    return rep.forecast_timeline(series, rep.stand_in_forecast(series, STORE), STORE)


def forecast_table(spark: SparkSession, data_dir: str, symbol: str = "$") -> DataFrame:
    return rep.forecast_table(stand_in_forecast(spark, data_dir), STORE, symbol)


def forecast_summary(spark: SparkSession, data_dir: str, symbol: str = "$") -> DataFrame:
    return rep.forecast_summary(stand_in_forecast(spark, data_dir), STORE, symbol)


def stand_in_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.stand_in_predictions(store_series(spark, data_dir), STORE)


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    return stand_in_predictions(spark, data_dir).select("store_id", "model", "ds", "y", "yhat")


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.forecast_errors(stand_in_predictions(spark, data_dir), STORE).select("store_id", "model", "n", "mae", "rmse")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.model_comparison(stand_in_predictions(spark, data_dir), STORE)


def naive_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.naive_baselines(store_series(spark, data_dir), STORE)


