"""Jobs over the live order feed in batch: current lines, load-batch quality,
daily totals of live lines and the merge of feed days into the sales series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daycast.operators import feed as fd
from daycast.operators import prepare as prep
from daycast.plans import sales
from daycast.session import new_table_path, write_table
from daycast.sources.day_table import DayTable, merge_newest, refresh
from daycast.sources.tables import read_order_feed, table_path

FEED_COLUMNS = ("event_id", "batch_id", "loaded_at", "op", "line_key", "version", "order_ts", "region", "segment", "product_id", "sales")


def order_feed(spark: SparkSession, data_dir: str, columns=FEED_COLUMNS) -> DataFrame:
    return read_order_feed(spark, table_path(data_dir, "order_feed"), columns)


def merge_feed_lines(spark: SparkSession, feed: DataFrame, lines_dir: str) -> DayTable:
    """Merge change events into the stored table of order lines, one row per ``line_key``.

    Cancelled lines stay in the table as their delete event, so that an earlier version that comes
    late does not bring them back.
    """
    table = DayTable(spark, lines_dir)
    changes = feed.select("line_key", *fd.LINE_FIELDS, F.to_date("order_ts").alias("ds"))
    merge_newest(table, changes, ["line_key"], ["version", "event_id"])
    return table


def feed_latest_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current state of every live order line, after merging the feed into the table of current lines.

    The table lies in ``out_dir``; only the days that the feed changes are written again.  Without
    ``out_dir`` a new table is made.  Cancelled lines are left out of the result.
    """
    table = merge_feed_lines(spark, order_feed(spark, data_dir), f"{out_dir or new_table_path(spark, 'feed')}/current_lines")
    rows = table.read()
    return fd.live_lines(order_feed(spark, data_dir)) if rows is None else rows.where("op <> 'D'").select(*fd.LIVE_FIELDS)


def feed_quality_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.batch_quality(order_feed(spark, data_dir, ("event_id", "batch_id", "loaded_at", "op", "order_ts")))


def feed_daily_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales and live lines per region of the whole feed at once."""
    lines = fd.live_lines(order_feed(spark, data_dir, ("event_id", "line_key", "version", "op", "order_ts", "region", "segment", "product_id", "sales")))
    return fd.live_totals(lines, "region")


def feed_daily_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales and live lines per product of the whole feed at once."""
    lines = fd.live_lines(order_feed(spark, data_dir, ("event_id", "line_key", "version", "op", "order_ts", "region", "segment", "product_id", "sales")))
    return fd.live_totals(lines, "product_id")


def feed_watermarked_region_totals(spark: SparkSession, data_dir: str, delay_days: int = 3) -> DataFrame:
    """Daily region totals over the events the 3-day lateness limit accepts."""
    marked = fd.watermark_accepted(order_feed(spark, data_dir), delay_days)
    return fd.live_totals(fd.live_lines(marked.where("accepted")), "region")


def merge_feed_into_series(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The prepared daily series extended with the live feed days.

    A stored table keeps for each day the total of the order history, summed when the table is made,
    and that of the live feed lines.  The feed is merged into the current lines; only days whose lines
    changed get a new total.  Both totals of a day add up; the series is then zero-filled over its
    whole span and capped again over all its days.  Merging the same feed again changes nothing.
    """
    root = out_dir or new_table_path(spark, "feed")
    series = DayTable(spark, f"{root}/daily_sales", unit="year")
    if not series.version:
        history = prep.daily_totals(prep.dated_lines(sales.order_lines(spark, data_dir)), "sales")
        history = write_table(history.select("ds", F.col("y").alias("ordered"), F.lit(None).cast("double").alias("live")), "history_days")
        series.replace(history, {row["ds"] for row in history.select("ds").collect()})

    lines = merge_feed_lines(spark, order_feed(spark, data_dir), f"{root}/current_lines")
    stored = series.read()
    ordered = spark.createDataFrame([], "ds date, ordered double") if stored is None else stored.select("ds", "ordered")

    def with_history(changed: DataFrame) -> DataFrame:
        live = fd.live_daily_sales(changed.where("op <> 'D'")).withColumnRenamed("y", "live")
        days = changed.select("ds").distinct()
        return days.join(ordered, "ds", "left").join(live, "ds", "left").where("ordered is not null or live is not null")

    refresh(series, lines, with_history)
    days = series.read()
    raw = ordered.limit(0).withColumnRenamed("ordered", "y")
    if days is not None:
        raw = days.select("ds", (F.coalesce("ordered", F.lit(0.0)) + F.coalesce("live", F.lit(0.0))).alias("y"))
    return write_table(prep.cap_outliers(prep.fill_gaps(raw).select("ds", "y")).select("ds", "y"), "merged_daily_sales", out_dir)
