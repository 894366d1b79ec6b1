"""From transactions to gap-free, outlier-capped daily series.

Plan shape, for any key columns ``K``:

1. ``daily_totals``: a partial and final hash aggregate on ``(K, ds)``.  The
   map-side partial aggregate collapses a hot key (one product on a tenth of all
   lines) to one row per day and task before anything is shuffled.
2. ``fill_gaps`` and ``cap_outliers``: windows partitioned by ``K`` over the
   reduced daily rows.  A series holds at most one row per calendar day, so a
   window partition is bounded by the calendar, never by the transaction count.
   Gap days are generated from each day's distance to the next one, so filling
   needs no join and no separate calendar aggregate; the cap is a window
   aggregate over the same partitioning, so capping needs no join either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daycast.functions.dates import is_blank, parse_dates, reject_reason
from daycast.functions.money import money_sum

CAP_QUANTILE = 0.99


def _keys(keys: Sequence[str]) -> list[str]:
    return list(keys)


def series_window(keys: Sequence[str]) -> Window:
    """Rows of one series in ascending day order."""
    return Window.partitionBy(*keys).orderBy("ds") if keys else Window.orderBy("ds")


def whole_series(keys: Sequence[str]) -> Window:
    """All rows of one series, unordered."""
    return Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))


def parse_order_dates(lines: DataFrame, date_col: str = "order_date", formats: Sequence[str] = (), on_error: str = "mark") -> DataFrame:
    """Adds ``ds`` (NULL when blank or unreadable) and ``valid`` (false only for
    present but unreadable text).

    ``formats`` names the caller's own date patterns in the order to try them.  With
    ``on_error`` 'fail' the first unreadable date ends the job; with 'mark' such rows
    stay and can be set aside by ``valid``.
    """
    if on_error not in ("mark", "fail"):
        raise ValueError("on_error must be 'mark' or 'fail'")
    text = F.col(date_col)
    ds = parse_dates(text, formats)
    if on_error == "fail":
        unreadable = F.raise_error(F.concat(F.lit("unreadable date: "), text)).cast("date")
        ds = F.coalesce(ds, F.when(~is_blank(text), unreadable))
    return lines.withColumn("ds", ds).withColumn("valid", is_blank(text) | F.col("ds").isNotNull())


def dated_lines(lines: DataFrame, date_col: str = "order_date", formats: Sequence[str] = ()) -> DataFrame:
    """Lines with a readable date, with ``ds`` added; blank and rejected dates are left out."""
    return lines.withColumn("ds", parse_dates(F.col(date_col), formats)).where(F.col("ds").isNotNull())


def rejected_lines(lines: DataFrame, date_col: str = "order_date", formats: Sequence[str] = ()) -> DataFrame:
    """Lines whose date text is present but unreadable, with a ``reason``."""
    return lines.withColumn("reason", reject_reason(F.col(date_col), formats)).where(F.col("reason").isNotNull())


def daily_totals(
    df: DataFrame,
    value_col: str = "sales",
    keys: Sequence[str] = (),
    date_col: str = "ds",
) -> DataFrame:
    """One row per key and day present: ``y`` = sum of the values with NULL and NaN
    as 0, ``n_lines`` = rows.  ``date_col`` must already be a DATE."""
    k = _keys(keys)
    return df.groupBy(*k, F.col(date_col).alias("ds")).agg(
        money_sum(F.col(value_col)).alias("y"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def date_spine(df: DataFrame, keys: Sequence[str] = (), date_col: str = "ds") -> DataFrame:
    """Every calendar day from each key's first to last day, both included."""
    k = _keys(keys)
    bounds = df.groupBy(*k).agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    return bounds.select(*k, F.explode(F.sequence("_lo", "_hi")).alias("ds"))


def fill_gaps(daily: DataFrame, keys: Sequence[str] = (), value: float = 0.0) -> DataFrame:
    """One row per day of each series' own span; absent days get ``value`` and
    ``filled`` = true.  No interpolation.

    Each present day emits itself and the absent days up to the next present
    day, so the spine comes out of one ordered window pass.
    """
    k = _keys(keys)
    w = series_window(k)
    with_next = daily.select(*k, "ds", "y", F.lead("ds").over(w).alias("_next"))
    last_covered = F.coalesce(F.date_sub(F.col("_next"), 1), F.col("ds"))
    expanded = with_next.select(
        *k, F.col("ds").alias("_present"), "y", F.explode(F.sequence(F.col("ds"), last_covered)).alias("ds")
    )
    filled = F.col("ds") != F.col("_present")
    return expanded.select(
        *k,
        "ds",
        F.when(filled, F.lit(value)).otherwise(F.col("y")).cast("double").alias("y"),
        filled.alias("filled"),
    )


def quantile_threshold(series: DataFrame, keys: Sequence[str] = (), q: float = CAP_QUANTILE) -> DataFrame:
    """Exact per-series quantile, linear between the two nearest ranks at position
    ``q * (n - 1)``; every day counts, filled zeros included."""
    k = _keys(keys)
    return series.groupBy(*k).agg(
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.percentile(F.col("y"), F.lit(q)).alias("cap"),
    )


def approx_cap_thresholds(series: DataFrame, keys: Sequence[str] = (), q: float = CAP_QUANTILE, accuracy: int = 1000) -> DataFrame:
    """Approximate per-series quantile from a mergeable sketch: a value of the
    series whose rank lies within ``n / accuracy`` of ``q * n``.  Partial
    aggregation keeps the shuffle to one sketch per series and task."""
    k = _keys(keys)
    return series.groupBy(*k).agg(
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.percentile_approx(F.col("y"), F.lit(q), F.lit(accuracy)).alias("cap_approx"),
    )


def with_cap(series: DataFrame, keys: Sequence[str] = (), q: float | None = CAP_QUANTILE) -> DataFrame:
    """Adds each series' own cap as a column (a window aggregate, no join)."""
    if q is None:
        return series.withColumn("cap", F.lit(None).cast("double"))
    return series.withColumn("cap", F.percentile(F.col("y"), F.lit(q)).over(whole_series(_keys(keys))))


def capped(value: Column, cap: Column) -> Column:
    """One-sided winsorising; a NULL cap leaves the value alone."""
    return F.when(cap.isNotNull() & (value > cap), cap).otherwise(value)


def cap_outliers(series: DataFrame, keys: Sequence[str] = (), q: float | None = CAP_QUANTILE) -> DataFrame:
    """``y_raw`` kept, ``y`` capped at the series' own quantile, ``capped`` flags
    changed days.  No row is dropped."""
    k = _keys(keys)
    out = with_cap(series, k, q)
    return out.select(
        *k,
        "ds",
        F.col("y").alias("y_raw"),
        capped(F.col("y"), F.col("cap")).alias("y"),
        (F.col("cap").isNotNull() & (F.col("y") > F.col("cap"))).alias("capped"),
    )


def prepare_series(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str] = (),
    date_col: str = "ds",
    q: float | None = CAP_QUANTILE,
) -> DataFrame:
    """Transactions with a DATE column to ``(K, ds, y)``: daily sums, zero-filled
    over each series' own span, capped at each series' own quantile."""
    k = _keys(keys)
    daily = daily_totals(df, value_col, k, date_col)
    filled = fill_gaps(daily, k)
    return with_cap(filled, k, q).select(*k, "ds", capped(F.col("y"), F.col("cap")).alias("y"))


def prepare_uncapped(
    df: DataFrame, value_col: str, keys: Sequence[str] = (), date_col: str = "ds"
) -> DataFrame:
    """Daily sums zero-filled over each series' span, before capping (``y``, ``filled``)."""
    k = _keys(keys)
    return fill_gaps(daily_totals(df, value_col, k, date_col), k)


def prepare_order_series(lines: DataFrame, keys: Sequence[str] = (), q: float | None = CAP_QUANTILE) -> DataFrame:
    """Order lines to capped daily sales series: the date text is read day first,
    blank and unreadable dates are left out, sales with NULL and NaN as 0."""
    return prepare_series(dated_lines(lines), "sales", keys, "ds", q)
