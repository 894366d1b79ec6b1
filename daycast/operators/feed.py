"""Batch operators over the order feed: change events of live order lines.

The feed repeats events (producer retries carry the same ``event_id`` and the
same fields) and sends later versions of a line: corrected amounts or a delete
('D') that cancels it.  A line's current event is the one with the highest
version, ties to the larger event id.  Because a retried event is identical,
picking the greatest ``(version, event_id)`` per line already counts each event
once, so the current state is one keyed aggregate with a map-side partial step:
a single shuffle on ``line_key`` however many retries there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daycast.functions.dates import wall_clock_micros
from daycast.functions.money import money_sum

LINE_FIELDS = ("event_id", "version", "op", "order_ts", "region", "segment", "product_id", "sales")
LIVE_FIELDS = ("line_key", "event_id", "version", "order_ts", "region", "segment", "product_id", "sales")
# A load more than this long after the order counts as late.
LATE_AFTER_SECONDS = 24 * 3600


def current_events(feed: DataFrame) -> DataFrame:
    """One row per ``line_key`` with the fields of its current event (deletes included)."""
    best = F.max_by(F.struct(*[F.col(c) for c in LINE_FIELDS]), F.struct(F.col("version"), F.col("event_id")))
    return feed.groupBy("line_key").agg(best.alias("_e")).select("line_key", *[F.col(f"_e.{c}").alias(c) for c in LINE_FIELDS])


def live_lines(feed: DataFrame) -> DataFrame:
    """Current state of every live order line: its current event unless that is a delete."""
    cur = current_events(feed)
    return cur.where(F.col("op") != "D").select(*LIVE_FIELDS)


def delay_seconds(loaded_at: Column, order_ts: Column) -> Column:
    """Seconds between order and load, with microseconds kept."""
    return (wall_clock_micros(loaded_at) - wall_clock_micros(order_ts)) / F.lit(1e6)


def batch_quality(feed: DataFrame) -> DataFrame:
    """Per load batch: rows, distinct events, retries, late events, deletes and the
    largest load delay in hours.

    Rows are first reduced to one per ``(batch_id, event_id)`` with their row count
    (retries are identical), so every distinct count becomes a plain count in the
    second aggregate instead of one expansion of the rows per distinct measure.
    """
    delay = delay_seconds(F.col("loaded_at"), F.col("order_ts"))
    events = feed.groupBy("batch_id", "event_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(delay).alias("_delay"),
        F.max((F.col("op") == "D").cast("int")).alias("_delete"),
    )
    return events.groupBy("batch_id").agg(
        F.sum("_rows").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_events"),
        (F.sum("_rows") - F.count(F.lit(1))).cast("long").alias("n_retries"),
        F.count(F.when(F.col("_delay") > LATE_AFTER_SECONDS, 1)).alias("n_late"),
        F.count(F.when(F.col("_delete") == 1, 1)).alias("n_deletes"),
        (F.max("_delay") / F.lit(3600.0)).alias("max_delay_hours"),
    )


def live_totals(lines: DataFrame, group: str) -> DataFrame:
    """Sales and live line count per order day and ``group`` column of live lines."""
    return lines.groupBy(F.to_date("order_ts").alias("ds"), F.col(group)).agg(
        money_sum(F.col("sales")).alias("sales"), F.count(F.lit(1)).alias("n_lines")
    )


def live_daily_sales(lines: DataFrame) -> DataFrame:
    """Raw daily sales of live lines by order day: ``(ds, y)``."""
    return lines.groupBy(F.to_date("order_ts").alias("ds")).agg(money_sum(F.col("sales")).alias("y"))


def watermark_accepted(feed: DataFrame, delay_days: int = 3) -> DataFrame:
    """Events with ``accepted``: a batch's watermark is the latest order time over all
    earlier batches minus ``delay_days``; the first batch has none.  An event is
    accepted when there is no watermark or its order time is at or after it.

    The watermark depends only on per-batch maxima, one row per load batch, so it
    is computed over that small table and joined back by batch id.
    """
    per_batch = feed.groupBy("batch_id").agg(F.max("order_ts").alias("_max_ts"))
    before = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select("batch_id", (F.max("_max_ts").over(before) - F.expr(f"INTERVAL {int(delay_days)} DAYS")).alias("watermark"))
    out = feed.join(marks, "batch_id", "left")
    return out.withColumn("accepted", F.col("watermark").isNull() | (F.col("order_ts") >= F.col("watermark")))
