"""Structured Streaming jobs over the live order feed and the till reports.

Each job reads a landing folder of parquet files as a stream and merges it into
stored tables with a ``foreachBatch`` sink: the current version of every record,
and the totals of the days that changed (see ``current_state``).  The
checkpoint folder makes a stopped job resume where it stopped: started again
with the same checkpoint and output folders, it reads only files it has not
seen and never applies an event twice.

Files are taken in arrival order, ``max_files_per_trigger`` at a time; the
totals do not depend on how the files are grouped into triggers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daycast.functions.money import money_sum
from daycast.operators.feed import LINE_FIELDS, live_totals
from daycast.sources.tables import ORDER_FEED_SCHEMA, TILL_REPORTS_SCHEMA
from daycast.sources.versions import new_version_path, written_versions
from daycast.streaming.current_state import CurrentTotals

LATE_DELAY_DAYS = 3


def _stream(spark: SparkSession, landing_dir: str, schema: T.StructType, max_files_per_trigger: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", int(max_files_per_trigger)).parquet(landing_dir)


def _run(query_df: DataFrame, sink, checkpoint_dir: str, name: str) -> None:
    """Run the stream over every file present now, then stop; a later call with
    the same checkpoint picks up files that arrived since."""
    q = (
        query_df.writeStream.queryName(name)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def line_totals(out_dir: str, summarise: Callable[[DataFrame], DataFrame]) -> CurrentTotals:
    """A sink for feed events: an order line's current event is its highest version, ties to the larger
    event id; ``summarise`` gets the lines that this event does not cancel."""
    return CurrentTotals(out_dir, ["line_key"], ["version", "event_id"], lambda lines: summarise(lines.where("op <> 'D'")))


def line_events(events: DataFrame) -> DataFrame:
    """Feed events with the fields of an order line and the day of the order."""
    return events.select("line_key", *LINE_FIELDS, F.to_date("order_ts").alias("ds"))


def stream_feed_totals(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    group: str = "region",
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Daily sales and live lines per ``group`` ('region' or 'product_id') kept
    current from the feed; returns the totals table as it stands."""
    events = _stream(spark, landing_dir, ORDER_FEED_SCHEMA, max_files_per_trigger)
    sink = line_totals(out_dir, lambda lines: live_totals(lines, group))
    _run(line_events(events), sink, checkpoint_dir, f"feed_{group}_totals")
    return sink.read(spark, f"ds date, {group} string, sales double, n_lines long")


class LatenessSplitSink:
    """``foreachBatch`` sink that applies the lateness limit per load batch.

    A load batch's watermark is the latest order time of all earlier load
    batches minus the delay.  The latest order time of every load batch is
    carried in a small versioned table (at four batches an hour, 35,000 rows a
    year), so neither several load batches in one trigger nor one that is split
    over triggers change what is late.  Accepted events are appended to
    ``accepted/`` for the totals stream; late ones to ``late/``.  A replayed
    trigger may append its events again: the totals ignore repeated events, and
    the late table is read with repeats removed.
    """

    def __init__(self, out_dir: str, delay_days: int = LATE_DELAY_DAYS):
        self.out_dir = out_dir.rstrip("/")
        self.delay_days = int(delay_days)

    @property
    def marks_dir(self) -> str:
        return f"{self.out_dir}/marks"

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        spark = events.sparkSession
        versions = written_versions(spark, self.marks_dir)
        if versions and versions[-1][0] >= batch_id:
            return
        latest = events.groupBy("batch_id").agg(F.max("order_ts").alias("max_ts"))
        if versions:
            latest = latest.unionByName(spark.read.parquet(versions[-1][1])).groupBy("batch_id").agg(F.max("max_ts").alias("max_ts"))
        # The window runs over one row per load batch.
        before = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
        limit = F.max("max_ts").over(before) - F.expr(f"INTERVAL {self.delay_days} DAYS")
        marked = events.join(latest.select("batch_id", limit.alias("watermark")), "batch_id", "left")
        accepted = F.col("watermark").isNull() | (F.col("order_ts") >= F.col("watermark"))
        marked = marked.withColumn("_accepted", accepted).persist()
        try:
            cols = [f.name for f in ORDER_FEED_SCHEMA.fields]
            marked.where("_accepted").select(*cols).write.mode("append").parquet(f"{self.out_dir}/accepted")
            marked.where(~F.col("_accepted")).select(*cols, "watermark").write.mode("append").parquet(f"{self.out_dir}/late")
            latest.coalesce(1).write.parquet(new_version_path(self.marks_dir, batch_id))
        finally:
            marked.unpersist()


def stream_watermarked_totals(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    delay_days: int = LATE_DELAY_DAYS,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Daily region totals over the events within the lateness limit; events that
    arrive too late go to the ``late`` side table.  Two chained streams: the
    lateness split, then the totals over the accepted events."""
    out = out_dir.rstrip("/")
    split = LatenessSplitSink(out, delay_days)
    raw = _stream(spark, landing_dir, ORDER_FEED_SCHEMA, max_files_per_trigger)
    _run(raw, split, f"{checkpoint_dir.rstrip('/')}/split", "feed_lateness_split")
    fs_path = f"{out}/accepted"
    sink = line_totals(out, lambda lines: live_totals(lines, "region"))
    if written_versions(spark, split.marks_dir):
        accepted = _stream(spark, fs_path, ORDER_FEED_SCHEMA, 1_000_000)
        _run(line_events(accepted), sink, f"{checkpoint_dir.rstrip('/')}/totals", "feed_watermarked_totals")
    return sink.read(spark, "ds date, region string, sales double, n_lines long")


def late_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """The side table of events set aside as too late, each event once."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/late").dropDuplicates(["event_id"])


def till_totals(reports: DataFrame) -> DataFrame:
    """Net sales and tills per store and business day of the reports that count."""
    return reports.groupBy("store_id", "business_date").agg(money_sum(F.col("net_sales")).alias("net_sales"), F.count(F.lit(1)).alias("n_tills"))


def stream_till_totals(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 1
) -> DataFrame:
    """Net sales and counted tills per store and business day, kept current while
    till reports stream in.  Of a till's reports for a day the latest closed one
    counts, ties to the larger report id."""
    reports = _stream(spark, landing_dir, TILL_REPORTS_SCHEMA, max_files_per_trigger)
    sink = CurrentTotals(out_dir, ["store_id", "till_no", "business_date"], ["closed_at", "report_id"], till_totals, "business_date", unit="month")
    _run(reports, sink, checkpoint_dir, "till_totals")
    return sink.read(spark, "store_id long, business_date date, net_sales double, n_tills long")
