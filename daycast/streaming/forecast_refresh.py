"""Refresh the 30-day forecast as feed batches land, without refitting.

The stream keeps the live feed's daily totals current in the same stored tables
as the other feed totals.  After each
trigger the sink merges those totals with the stored daily totals of the order
history, fills and caps the combined series again, rebuilds the features and
runs the recursive forecast with the tree model fitted once beforehand.  Only
the forecast is recomputed per trigger; the model is not.  Each trigger writes
a new version of the forecast table under its batch id, so a replayed trigger
does nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daycast.models import gbt
from daycast.operators import features as feat
from daycast.operators import prepare as prep
from daycast.operators.feed import live_daily_sales
from daycast.session import write_table
from daycast.sources.tables import ORDER_FEED_SCHEMA
from daycast.sources.versions import new_version_path, written_versions
from daycast.streaming.jobs import _run, _stream, line_events, line_totals

HORIZON = 30


class ForecastRefreshSink:
    """``foreachBatch`` sink: upsert the feed's daily totals, then write a fresh
    forecast of the combined series."""

    def __init__(self, history_daily: DataFrame, model: gbt.TreeModel, out_dir: str, horizon: int = HORIZON):
        self.history_daily = history_daily.select("ds", F.col("y").cast("double").alias("y"))
        self.model = model
        self.out_dir = out_dir.rstrip("/")
        self.horizon = horizon
        self.totals = line_totals(f"{self.out_dir}/feed_daily", live_daily_sales)

    @property
    def forecast_dir(self) -> str:
        return f"{self.out_dir}/forecast"

    def series(self, spark: SparkSession) -> DataFrame:
        """The combined daily series as it stands: history plus live feed days,
        zero-filled over the whole span and capped again."""
        raw = self.history_daily.unionByName(self.totals.read(spark, "ds date, y double"))
        merged = raw.groupBy("ds").agg(F.sum("y").alias("y"))
        return prep.cap_outliers(prep.fill_gaps(merged).select("ds", "y")).select("ds", "y")

    def forecast(self, spark: SparkSession) -> DataFrame:
        fm = feat.labelled_feature_matrix(self.series(spark))
        last = fm.withColumn("_r", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("ds").desc())))
        last = last.where(F.col("_r") == 1).drop("_r")
        out = gbt.forecast(self.model, last, (), self.horizon)
        return out.select("step", "ds", "yhat")

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        spark = events.sparkSession
        self.totals(events, batch_id)
        done = written_versions(spark, self.forecast_dir)
        if done and done[-1][0] >= batch_id:
            return
        forecast = self.forecast(spark).withColumn("batch_id", F.lit(batch_id).cast("long"))
        forecast.write.parquet(new_version_path(self.forecast_dir, batch_id))


def stream_forecast_refresh(
    spark: SparkSession,
    landing_dir: str,
    history_daily: DataFrame,
    model: gbt.TreeModel,
    out_dir: str,
    checkpoint_dir: str,
    horizon: int = HORIZON,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Run the refresh over every feed file present now and return every
    forecast version written so far, ``(batch_id, step, ds, yhat)``.

    ``history_daily``: raw daily totals ``(ds, y)`` of the order history, before
    filling and capping.  They are stored once, so that no trigger sums up the
    history's order lines again.
    """
    history_daily = write_table(history_daily.select("ds", "y"), "history_daily_totals")
    events = _stream(spark, landing_dir, ORDER_FEED_SCHEMA, max_files_per_trigger)
    sink = ForecastRefreshSink(history_daily, model, out_dir, horizon)
    _run(line_events(events), sink, checkpoint_dir, "forecast_refresh")
    versions = written_versions(spark, sink.forecast_dir)
    if not versions:
        return spark.createDataFrame([], "batch_id BIGINT, step INT, ds DATE, yhat DOUBLE")
    return spark.read.parquet(*[path for _, path in versions]).select("batch_id", "step", "ds", "yhat")
