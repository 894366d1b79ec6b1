"""End-of-day till reports to store series, and their audit.

A report may be resent (same ``report_id``) and a till may re-issue its report
for a day (later ``closed_at``, new ``report_id``).  The report that counts for
``(store_id, till_no, business_date)`` is the one with the latest ``closed_at``,
ties to the larger ``report_id``; resends are identical rows, so a ``max_by``
over that ordering drops both at once, inside one partial-and-final aggregate.

Raw rows are never partitioned by the store alone: one store may hold a large
share of all reports.  The first aggregate is keyed by store, till and day (or
report), combined map-side before its shuffle, so a busy store spreads over many
tasks.  Only the reduced rows, one per till and day, reach the later steps keyed
by the store, and a store holds at most its tills times its calendar days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daycast.functions.money import from_millionths, to_millionths
from daycast.operators.prepare import CAP_QUANTILE, capped, fill_gaps, with_cap

REPORT_ORDER = ("closed_at", "report_id")


def counting_reports(reports: DataFrame) -> DataFrame:
    """One row per ``(store_id, till_no, business_date)``: the counting report."""
    latest = reports.groupBy("store_id", "till_no", "business_date").agg(
        F.max_by(F.struct("report_id", "net_sales", "txn_count", "closed_at"), F.struct(*REPORT_ORDER)).alias("r")
    )
    return latest.select(
        "store_id",
        "till_no",
        "business_date",
        F.col("r.report_id").alias("report_id"),
        F.col("r.net_sales").alias("net_sales"),
        F.col("r.txn_count").alias("txn_count"),
        F.col("r.closed_at").alias("closed_at"),
    )


def store_day_totals(reports: DataFrame) -> DataFrame:
    """Per store and business day: net sales over the counting reports (NULL as 0)
    and the number of tills counted."""
    latest = counting_reports(reports)
    return latest.groupBy("store_id", F.col("business_date").alias("ds")).agg(
        from_millionths(F.sum(to_millionths(F.col("net_sales")))).alias("y"),
        F.count(F.lit(1)).alias("n_tills"),
    )


def store_series_uncapped(reports: DataFrame) -> DataFrame:
    """Zero-filled daily net sales per store over its own first to last day."""
    return fill_gaps(store_day_totals(reports).select("store_id", "ds", "y"), ("store_id",))


def store_series(reports: DataFrame, q: float | None = CAP_QUANTILE) -> DataFrame:
    """``(store_id, ds, y)``: cleaned, zero-filled and capped at each store's own quantile."""
    filled = store_series_uncapped(reports)
    return with_cap(filled, ("store_id",), q).select("store_id", "ds", capped(F.col("y"), F.col("cap")).alias("y"))


def till_report_audit(reports: DataFrame) -> DataFrame:
    """Per store: input rows, resends, superseded re-issues, failed totals, late
    submissions (on or after business day + 2 at 00:00) and the reported span."""
    per_report = reports.groupBy("store_id", "till_no", "business_date", "report_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("closed_at").alias("closed_at"),
        F.max(F.col("net_sales").isNull().cast("int")).alias("is_null"),
    )
    late_from = F.to_timestamp_ntz(F.date_add("business_date", 2))
    flagged = per_report.withColumn(
        "is_latest",
        F.struct("closed_at", "report_id")
        == F.max(F.struct("closed_at", "report_id")).over(
            Window.partitionBy("store_id", "till_no", "business_date")
        ),
    )
    return flagged.groupBy("store_id").agg(
        F.sum("copies").cast("long").alias("n_rows"),
        F.sum(F.col("copies") - 1).cast("long").alias("n_resent"),
        F.sum((~F.col("is_latest")).cast("int")).cast("long").alias("n_superseded"),
        F.sum("is_null").cast("long").alias("n_null"),
        F.sum((F.col("closed_at") >= late_from).cast("int")).cast("long").alias("n_late"),
        F.min("business_date").alias("first_day"),
        F.max("business_date").alias("last_day"),
    )
