"""Rules that plain data does not show: fine amounts, odd dates, constant and null-key series, clocks.
All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from daycast.functions.dates import parse_day_first
from daycast.operators import backtest as bt
from daycast.operators import diagnostics, features, feed, prepare
from daycast.sources.order_export import read_order_export

START = dt.date(2021, 1, 1)


def test_amounts_below_a_cent_are_summed_exactly(spark):
    rows = spark.createDataFrame([(START, v) for v in (0.005, 0.005, 0.005, float("nan"), None)], "ds date, sales double")
    assert prepare.daily_totals(rows).first()["y"] == 0.015


def test_a_final_line_break_is_white_space(spark):
    rows = spark.createDataFrame([("08-11-2021\n",), ("2021-11-08\n",), ("8/11/2021 10:30\n",), ("08-11-2021\nx",)], "t string")
    assert [row[0] for row in rows.select(parse_day_first(F.col("t"))).collect()] == [dt.date(2021, 11, 8)] * 3 + [None]


def test_a_constant_series_has_no_autocorrelation(spark):
    rows = spark.createDataFrame([(1, START + dt.timedelta(days=i), 123.45) for i in range(200)], "k int, ds date, y double")
    assert {row["acf"] for row in diagnostics.acf(rows, ["k"]).collect()} == {None}
    assert {row["pacf"] for row in diagnostics.pacf(rows, ["k"]).collect()} == {None}


def test_partial_autocorrelation_solves_the_yule_walker_equations(spark):
    y = np.cumsum(np.random.default_rng(1).normal(size=120))
    rows = spark.createDataFrame([(1, START + dt.timedelta(days=i), float(v)) for i, v in enumerate(y)], "k int, ds date, y double")
    z = y - y.mean()
    r = np.array([1.0] + [float(z[j:] @ z[:-j] / (z @ z)) for j in range(1, 11)])
    wanted = [np.linalg.solve(r[np.abs(np.subtract.outer(range(j), range(j)))], r[1 : j + 1])[-1] for j in range(1, 11)]
    found = [row["pacf"] for row in diagnostics.pacf(rows, ["k"], 10).orderBy("lag").collect()]
    assert found == pytest.approx(wanted, abs=1e-9)


def test_a_series_with_a_null_key_is_backtested(spark):
    rng = np.random.default_rng(3)
    rows = [(k, START + dt.timedelta(days=i), 500.0 + 50 * (i % 7) + float(rng.normal())) for k in (None, "Trade") for i in range(200)]
    metrics, _, _ = bt.backtest(spark.createDataFrame(rows, "segment string, ds date, y double"), ["segment"], n_trees=3)
    assert {(row["segment"], row["model"]): row["status"] for row in metrics.collect()} == {(k, m): "ok" for k in (None, "Trade") for m in bt.MODELS}


def test_load_delay_follows_the_wall_clock(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.sql("select timestamp_ntz'2023-03-12 12:00:00.5' as loaded, timestamp_ntz'2023-03-12 00:00:00' as ordered")
        assert rows.select(feed.delay_seconds(F.col("loaded"), F.col("ordered"))).first()[0] == 12 * 3600 + 0.5
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_export_files_with_columns_in_different_orders(spark, tmp_path):
    (tmp_path / "a.csv").write_text("order_date,segment,region,sales\n01-02-2021,Trade,Lakeshore,1.5\n")
    assert read_order_export(spark, str(tmp_path)).first()["region"] == "Lakeshore"
    (tmp_path / "b.csv").write_text("order_date,region,segment,sales\n01-02-2021,Lakeshore,Trade,1.5\n")
    rows = read_order_export(spark, str(tmp_path)).collect()
    assert [(row["segment"], row["region"], row["sales"]) for row in rows] == [("Trade", "Lakeshore", 1.5)] * 2


def _numbered(spark, y):
    return spark.createDataFrame([(1, START + dt.timedelta(days=i), float(v)) for i, v in enumerate(y)], "k int, ds date, y double")


def test_differences_of_any_order_are_repeated_subtractions(spark):
    y = np.random.default_rng(4).normal(size=40).cumsum()
    for d, seasonal, period in ((0, 0, 7), (2, 1, 7), (3, 2, 5), (2, 1, 2)):
        wanted = y
        for lag in [1] * d + [period] * seasonal:
            wanted = wanted[lag:] - wanted[:-lag]
        column = features.difference_column(["k"], d, seasonal, period).alias("w")
        found = [row["w"] for row in _numbered(spark, y).select("ds", column).orderBy("ds").collect()]
        missing = len(y) - len(wanted)
        assert found[:missing] == [None] * missing and found[missing:] == pytest.approx(wanted, abs=1e-9)


@pytest.mark.parametrize("period", [4, 7, 12])
def test_decomposition_of_any_period_matches_a_hand_calculation(spark, period):
    y = np.random.default_rng(5).normal(size=41) + np.arange(41)
    half = period // 2
    weights = np.ones(2 * half + 1)
    if period % 2 == 0:
        weights[[0, -1]] = 0.5
    trend = {i: float(weights @ y[i - half : i + half + 1]) / period for i in range(half, 41 - half)}
    phases = [np.mean([y[i] - trend[i] for i in trend if i % period == phase]) for phase in range(period)]
    rows = diagnostics.decompose(_numbered(spark, y), ["k"], period).orderBy("ds").collect()
    for i, row in enumerate(rows):
        seasonal = phases[i % period] - np.mean(phases)
        assert row["seasonal"] == pytest.approx(seasonal)
        assert row["trend"] == (pytest.approx(trend[i]) if i in trend else None)
        assert row["residual"] == (pytest.approx(y[i] - trend[i] - seasonal) if i in trend else None)


def test_dates_are_read_by_the_callers_formats_in_order(spark):
    rows = spark.createDataFrame([("5-3-21",), (" 2021/12/31 ",), ("12/31/2021",), ("",), (None,)], "order_date string")
    parsed = prepare.parse_order_dates(rows, formats=["d-M-yy", "yyyy/MM/dd"]).collect()
    assert [row["ds"] for row in parsed] == [dt.date(2021, 3, 5), dt.date(2021, 12, 31), None, None, None]
    assert [row["valid"] for row in parsed] == [True, True, False, True, True]
    assert [row["reason"] for row in prepare.rejected_lines(rows, formats=["d-M-yy", "yyyy/MM/dd"]).collect()] == ["bad_format"]
    readable = rows.limit(2)
    assert prepare.parse_order_dates(readable, formats=["d-M-yy", "yyyy/MM/dd"], on_error="fail").count() == 2
    with pytest.raises(Exception, match="unreadable date: 12/31/2021"):
        prepare.parse_order_dates(rows, on_error="fail", formats=["d-M-yy", "yyyy/MM/dd"]).collect()


def test_stationarity_statistic_of_known_regressions():
    # Without lags, the t-ratio of a regression of the change on a constant and the level.
    y = np.array([3.0, 4.0, 2.0, 5.0, 4.5, 3.5, 6.0, 5.5, 4.0, 5.0, 6.5, 6.0])
    level, change = y[:-1], np.diff(y)
    z = level - level.mean()
    slope = z @ change / (z @ z)
    rest = change - change.mean() - slope * z
    statistic, p_value, lag, rows = diagnostics.adf_statistic(y, 0)
    assert statistic == pytest.approx(slope / np.sqrt(rest @ rest / 9 / (z @ z))) and (lag, rows) == (0, 11)
    # The asymptotic critical values for 1, 5 and 10 percent.
    assert [diagnostics.mackinnon_p(t) for t in (-3.43, -2.86, -2.57)] == pytest.approx([0.01, 0.05, 0.10], abs=0.002)
    rng = np.random.default_rng(6)
    for n in (10, 14, 17):
        found = diagnostics.adf_statistic(rng.normal(size=n))
        assert found is not None and found[2] <= n // 2 - 2
    assert diagnostics.adf_statistic(rng.normal(size=9)) is None and diagnostics.adf_statistic(np.ones(50)) is None


def test_sorted_series_come_in_key_and_day_order(spark):
    rows = [(k, START + dt.timedelta(days=(7 * i) % 20), float(i)) for i in range(20) for k in (3, 1, 2)]
    found = [tuple(row) for row in features.sort_series(spark.createDataFrame(rows, "k int, ds date, y double"), ["k"]).collect()]
    assert found == sorted(rows) and found != rows
