"""Model jobs checked against plain-Python versions of their rules, and the laws
the backtest must keep.  Series here are built in the test; they are made up."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from daycast.models import sarima
from daycast.operators import backtest as bt
from daycast.operators import features as feat

START = dt.date(2022, 1, 1)


def _series(spark, values_by_key: dict[int, list[float]]):
    rows = [(k, START + dt.timedelta(days=i), float(v)) for k, vals in values_by_key.items() for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "store_id BIGINT, ds DATE, y DOUBLE")


def _weekly(n: int, seed: int, slope: float = 2.0, noise: float = 30.0) -> list[float]:
    rng = np.random.default_rng(seed)
    pattern = [100, 140, 90, 300, 120, 500, 80]
    return [1000 + slope * t + pattern[t % 7] + noise * rng.standard_normal() for t in range(n)]


def _plain_sarima_forecast(y: list[float], params, steps: int) -> list[float]:
    """The (1,1,1)(1,1,1,7) forecast written straight from its equations."""
    phi, theta, sphi, stheta = params
    n = len(y)
    w = {t: y[t] - y[t - 1] - y[t - 7] + y[t - 8] for t in range(8, n)}
    e = {}

    def wv(t):
        return w.get(t, 0.0)

    def ev(t):
        return e.get(t, 0.0)

    for t in range(8, n):
        e[t] = (
            wv(t) - phi * wv(t - 1) - sphi * wv(t - 7) + phi * sphi * wv(t - 8)
            - theta * ev(t - 1) - stheta * ev(t - 7) - theta * stheta * ev(t - 8)
        )
    ys = list(y)
    out = []
    for t in range(n, n + steps):
        w[t] = (
            phi * wv(t - 1) + sphi * wv(t - 7) - phi * sphi * wv(t - 8)
            + theta * ev(t - 1) + stheta * ev(t - 7) + theta * stheta * ev(t - 8)
        )
        e[t] = 0.0
        ys.append(w[t] + ys[t - 1] + ys[t - 7] - ys[t - 8])
        out.append(ys[t])
    return out


def test_fixed_seasonal_forecast_follows_the_recursion(spark):
    values = {1: _weekly(160, 1), 2: _weekly(150, 2, slope=-1.0)}
    params = (0.5, 0.3, 0.3, -0.6)
    got = sarima.sarima_backtest(_series(spark, values), ("store_id",), 30, fixed=params, min_train=30)
    got = {(r.store_id, r.ds): r.yhat for r in got.collect()}
    for key, vals in values.items():
        expected = _plain_sarima_forecast(vals[:-30], params, 30)
        for h, exp in enumerate(expected):
            day = START + dt.timedelta(days=len(vals) - 30 + h)
            assert got[(key, day)] == pytest.approx(exp, rel=1e-9, abs=1e-6)


def test_seasonal_fit_continues_trend_plus_weekly_pattern(spark):
    vals = _weekly(200, 3, slope=5.0, noise=0.0)
    got = sarima.sarima_backtest(_series(spark, {7: vals}), ("store_id",), 30).collect()
    assert len(got) == 30 and all(r.status == "ok" for r in got)
    for r in got:
        assert r.yhat == pytest.approx(r.y, rel=1e-9, abs=1e-6)


def _direct_deviance(w: np.ndarray, ar: dict[int, float], ma: dict[int, float]) -> float:
    """-2 ln L from the full covariance matrix of the series, at the best variance."""
    weights = np.zeros(4000)
    for i in range(len(weights)):
        weights[i] = ma.get(i, 0.0) + sum(share * weights[i - lag] for lag, share in ar.items() if i >= lag)
    n = len(w)
    by_lag = np.array([weights[: len(weights) - lag] @ weights[lag:] for lag in range(n)])
    covariance = by_lag[np.abs(np.subtract.outer(np.arange(n), np.arange(n)))]
    square = w @ np.linalg.solve(covariance, w)
    return n * (np.log(2 * np.pi * square / n) + 1) + np.linalg.slogdet(covariance)[1]


@pytest.mark.parametrize("params", [(0, 0, 0, 0), (0.5, 0.3, 0.3, -0.6), (-0.7, 0.9, 0.8, -1.0), (0.2, -1.0, 0.1, -1.0)])
def test_likelihood_is_that_of_the_full_covariance(params):
    phi, theta, sphi, stheta = params
    w = np.random.default_rng(8).normal(size=40)
    direct = _direct_deviance(w, {1: phi, 7: sphi, 8: -phi * sphi}, {0: 1.0, 1: theta, 7: stheta, 8: theta * stheta})
    assert sarima.likelihood(w, params, stationary=True).deviance == pytest.approx(direct, abs=1e-6)


def test_longer_orders_have_the_likelihood_of_the_full_covariance():
    order = sarima.Order(2, 1, 0, 0, 1, 1, 7)
    y = np.random.default_rng(8).normal(size=48)
    w = sarima.differenced(y, order)
    assert w == pytest.approx([y[t] - y[t - 1] - y[t - 7] + y[t - 8] for t in range(8, 48)])
    direct = _direct_deviance(w, {1: 0.4, 2: -0.3}, {0: 1.0, 7: -0.6})
    assert sarima.likelihood(w, (0.4, -0.3, -0.6), order, stationary=True).deviance == pytest.approx(direct, abs=1e-6)
    # With nothing assumed before the third value, what is left is a moving average.
    moved = w[2:] - 0.4 * w[1:-1] + 0.3 * w[:-2]
    free = _direct_deviance(moved, {}, {0: 1.0, 7: -0.6})
    assert sarima.likelihood(w, (0.4, -0.3, -0.6), order).deviance == pytest.approx(free, abs=1e-6)
    two = _direct_deviance(w, {}, {0: 1.0, 1: 0.5, 2: 0.4})
    assert sarima.likelihood(w, (0.5, 0.4), sarima.Order(0, 1, 2, 0, 1, 0)).deviance == pytest.approx(two, abs=1e-6)


def test_seasonal_fit_recovers_known_coefficients():
    phi, theta, sphi, stheta = params = (0.6, 0.3, 0.3, -0.8)
    e = np.random.default_rng(9).normal(size=3500)
    w, y = np.zeros(3500), np.full(3500, 1000.0)
    for t in range(8, 3500):
        w[t] = phi * w[t - 1] + sphi * w[t - 7] - phi * sphi * w[t - 8]
        w[t] += e[t] + theta * e[t - 1] + stheta * e[t - 7] + theta * stheta * e[t - 8]
        y[t] = w[t] + y[t - 1] + y[t - 7] - y[t - 8]
    for stationary in (False, True):
        found, best = sarima.fit(y[500:], stationary=stationary)
        assert found == pytest.approx(params, abs=0.08) and best.sigma2 == pytest.approx(1, abs=0.1)


def test_the_search_for_coefficients_looks_at_many_at_once(monkeypatch):
    asked, compute = [], sarima._likelihoods
    monkeypatch.setattr(sarima, "_likelihoods", lambda w, params, *rest: asked.append(len(params)) or compute(w, params, *rest))
    y = np.array(_weekly(400, 12))
    params, best = sarima.fit(y)
    assert len(asked) < 70 and sum(asked) > 625
    # No place nearby is more likely.
    for step in np.vstack([np.eye(4), -np.eye(4)]) * 0.01:
        assert sarima.likelihood(sarima.differenced(y), np.clip(params + step, -1, 1)).deviance >= best.deviance - 1e-6


def test_explosive_series_give_their_coefficient_back():
    rng, order = np.random.default_rng(10), sarima.Order(1, 0, 0, 0, 0, 0)
    y = np.ones(150)
    for t in range(1, 150):
        y[t] = 1.05 * y[t - 1] + 0.1 * rng.normal()
    assert sarima.fit(y, order)[0] == pytest.approx([1.05], abs=0.005)
    assert sarima.fit(y, order, stationary=True)[0][0] < 1
    assert sarima.forecast(y, [1.05], 3, order) == pytest.approx([y[-1] * 1.05**step for step in (1, 2, 3)])


def test_each_coefficient_of_a_longer_order_has_a_column(spark):
    order = sarima.Order(2, 1, 1, 0, 1, 1)
    row = sarima.sarima_fit(_series(spark, {2: _weekly(150, 4)}), ("store_id",), order).first()
    assert row.status == "ok" and set(row.asDict()) == {"store_id", "phi_1", "phi_2", "theta", "seasonal_theta", "sigma2", "n_train", "status"}
    ahead = sarima.sarima_backtest(_series(spark, {2: _weekly(150, 4)}), ("store_id",), 30, order=order).collect()
    assert len(ahead) == 30 and max(abs(day.yhat - day.y) for day in ahead) < 250


def test_failed_fit_never_fails_the_job(spark):
    got = sarima.sarima_fit(_series(spark, {1: [1.0, 2.0, 3.0], 2: _weekly(120, 4)}), ("store_id",))
    status = {r.store_id: r.status for r in got.collect()}
    assert status == {1: "failed", 2: "ok"}


def _plain_cascade(vals: list[float], weights, intercept, horizon=30):
    """The recursive rule from one series' last day T: lags shift in the
    unfloored predictions, the calendar moves to T+h after step h, the trailing
    means stay as at T."""
    t = len(vals) - 1
    day = START + dt.timedelta(days=t)
    state = {f"lag_{k}": vals[t - k] for k in feat.LAGS}
    state["rolling_7"] = sum(vals[t - 7 : t]) / 7
    state["rolling_30"] = sum(vals[t - 30 : t]) / 30
    state["day_of_week"] = day.weekday()
    out = []
    for h in range(1, horizon + 1):
        p = intercept + sum(w * state[k] for k, w in weights.items())
        out.append(max(p, 0.0))
        lags = list(feat.LAGS)
        for i in range(len(lags) - 1, 0, -1):
            state[f"lag_{lags[i]}"] = state[f"lag_{lags[i - 1]}"]
        state["lag_1"] = p
        state["day_of_week"] = (day + dt.timedelta(days=h)).weekday()
    return out


def _plain_aligned(vals: list[float], weights, intercept, horizon=30):
    """Every step rebuilds its features for its own day from the extended series."""
    x = list(vals)
    t = len(vals) - 1
    out = []
    for h in range(1, horizon + 1):
        d = t + h
        f = {f"lag_{k}": x[d - k] for k in feat.LAGS}
        f["rolling_7"] = sum(x[d - 7 : d]) / 7
        f["rolling_30"] = sum(x[d - 30 : d]) / 30
        f["day_of_week"] = (START + dt.timedelta(days=d)).weekday()
        p = intercept + sum(w * f[k] for k, w in weights.items())
        x.append(p)
        out.append(max(p, 0.0))
    return out


WEIGHTS = {"lag_1": 0.4, "lag_7": 0.4, "rolling_30": 0.2, "day_of_week": 1.0}


def test_trees_beat_the_training_mean_on_weekly_data(spark):
    values = {k: _weekly(400, 20 + k, noise=10.0) for k in range(1, 4)}
    series = _series(spark, values)
    fm = feat.labelled_feature_matrix(series, ("store_id",))
    model = bt.train_trees(fm, n_trees=40)
    preds = bt.tree_predictions(model, fm, ("store_id",))
    mae_trees = preds.agg(F.avg(F.abs(F.col("y") - F.col("yhat")))).first()[0]
    train_mean = fm.where("split = 'train'").groupBy("store_id").agg(F.avg("y").alias("m"))
    mae_mean = (
        fm.where("split = 'test'").join(train_mean, "store_id").agg(F.avg(F.abs(F.col("y") - F.col("m")))).first()[0]
    )
    assert mae_trees < mae_mean


def _last_rows(matrix):
    latest = F.row_number().over(Window.partitionBy("store_id").orderBy(F.col("ds").desc()))
    return matrix.withColumn("_latest", latest).where("_latest = 1").drop("_latest")
