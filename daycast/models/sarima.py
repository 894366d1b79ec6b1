"""Seasonal ARIMA of any order, one model per series; (1,1,1)(1,1,1) with period 7 unless said otherwise.

With ``w = (1-B)(1-B^7) y`` that model is

    (1 - phi B)(1 - Phi B^7) w[t] = (1 + theta B)(1 + Theta B^7) e[t]

with no constant; longer orders have more powers of ``B`` in each factor.  Each series is fitted inside a grouped pandas function (one
group per series, rows sorted by day inside the group): the residual recursion
is sequential in time, but series are independent, so Spark spreads them over
executors and a group holds one row per day of one series.

The fit maximises the exact Gaussian likelihood.  By default nothing is assumed of where the process
comes from, so autoregressive terms may pass 1; it can also be taken as stationary.  What shocks from
before the start add is estimated, not taken as 0.  A moving-average term beyond 1 is as likely as its
reciprocal, so terms within 1 cover every model.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daycast.models.series import each_series, key_fields

#: Coefficients from which the search for the most likely ones may start, and how many starts it follows.
START_GRID, STARTS = (-0.9, -0.4, 0.0, 0.4, 0.9), 3
#: Places tried for more than four coefficients, for which the whole grid would be too large.
SMALL_GRID = (-0.4, 0.4)
#: Starts looked at together.
TOGETHER = 25


@dataclass(frozen=True)
class Order:
    """The order ``(ar, differences, ma)(seasonal_ar, seasonal_differences, seasonal_ma, period)``."""

    ar: int = 1
    differences: int = 1
    ma: int = 1
    seasonal_ar: int = 1
    seasonal_differences: int = 1
    seasonal_ma: int = 1
    period: int = 7

    @property
    def counts(self) -> tuple[int, int, int, int]:
        """Coefficients of each kind, in the order in which they are listed."""
        return self.ar, self.ma, self.seasonal_ar, self.seasonal_ma

    @property
    def names(self) -> list[str]:
        kinds = zip(("phi", "theta", "seasonal_phi", "seasonal_theta"), self.counts)
        return [kind if count == 1 else f"{kind}_{i + 1}" for kind, count in kinds for i in range(count)]

    def split(self, values: Sequence[float]) -> list[np.ndarray]:
        """Values in one array for each kind of coefficient; like all below, also for many models at once,
        with one row each."""
        return np.split(np.asarray(values, dtype=float), np.cumsum(self.counts)[:-1], axis=-1)

    def regressive(self, params: Sequence[float]) -> np.ndarray:
        """``(1 - phi_1 B - ...)(1 - Phi_1 B^s - ...)`` multiplied out, by power of B."""
        phi, _, sphi, _ = self.split(params)
        return _product(_polynomial(-sphi, self.period), _polynomial(-phi, 1))

    def average(self, params: Sequence[float]) -> np.ndarray:
        """``(1 + theta_1 B + ...)(1 + Theta_1 B^s + ...)`` multiplied out, by power of B."""
        _, theta, _, stheta = self.split(params)
        return _product(_polynomial(stheta, self.period), _polynomial(theta, 1))

    def difference(self) -> np.ndarray:
        """``(1 - B)^d (1 - B^s)^D`` multiplied out, by power of B."""
        steps = [_polynomial(np.array([-1.0]), 1)] * self.differences
        steps += [_polynomial(np.array([-1.0]), self.period)] * self.seasonal_differences
        return reduce(np.convolve, steps, np.ones(1))


def _polynomial(coefficients: np.ndarray, lag: int) -> np.ndarray:
    out = np.zeros((*coefficients.shape[:-1], lag * coefficients.shape[-1] + 1))
    out[..., 0] = 1.0
    if coefficients.shape[-1]:
        out[..., lag::lag] = coefficients
    return out


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``np.convolve`` along the last axis."""
    n = a.shape[-1]
    out = np.zeros((*np.broadcast_shapes(a.shape[:-1], b.shape[:-1]), n + b.shape[-1] - 1))
    for i in range(b.shape[-1]):
        if b[..., i].any():
            out[..., i : i + n] += a * b[..., i, None]
    return out


WEEKLY = Order()


def differenced(y: np.ndarray, order: Order = WEEKLY) -> np.ndarray:
    """The differences ``w`` of a series, as many fewer as they reach back."""
    steps = order.difference()
    return np.convolve(np.asarray(y, dtype=float), steps, "valid") if len(y) >= len(steps) else np.zeros(0)


def _undo_moving_average(x: np.ndarray, coefficients: np.ndarray, lag: int) -> np.ndarray:
    """``e`` with ``(1 + c_1 B^lag + c_2 B^2lag + ...) e = x`` and nothing before its start.

    Both sides are multiplied by the polynomial with every other sign turned.  That leaves only even
    powers, so the lag doubles until it passes the end.
    """
    factor, n = _polynomial(coefficients, 1), x.shape[-1]
    if coefficients.shape[-1] == 1:
        while lag < n and np.abs(coefficients).max(initial=0.0) > 1e-18:
            out = x.copy()
            out[..., lag:] -= coefficients * x[..., :-lag]
            x, coefficients, lag = out, -coefficients * coefficients, 2 * lag
        return x
    while lag < n and np.abs(factor[..., 1:]).max(initial=0.0) > 1e-18:
        turned = factor * (-1.0) ** np.arange(factor.shape[-1])
        out = x.copy()
        for i in range(1, factor.shape[-1]):
            out[..., i * lag :] += turned[..., i, None] * x[..., : max(n - i * lag, 0)]
        x, factor, lag = out, _product(factor, turned)[..., ::2], 2 * lag
    return x


def _shocks(x: np.ndarray, params: np.ndarray, order: Order) -> np.ndarray:
    _, theta, _, stheta = order.split(params)
    return _undo_moving_average(_undo_moving_average(x, theta, 1), stheta, order.period)


def _stationary_start(ar: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Covariance, for shocks of variance 1, of what an endless past adds to the first values."""
    reach = max(ar.shape[-1], ma.shape[-1]) - 1
    move = np.tile(np.eye(reach + 1, k=1), (len(ar), 1, 1))
    move[:, : ar.shape[-1] - 1, 0] -= ar[:, 1:]
    shock = np.zeros((len(ar), reach + 1))
    shock[:, : ma.shape[-1]] = ma
    # The sum of all past shocks' effects, twice as many with each pass.
    total, power = shock[:, :, None] * shock[:, None], move
    for _ in range(60):
        total = total + power @ total @ power.swapaxes(1, 2)
        power = power @ power
        if np.abs(power).max() < 1e-10:
            break
    return (move @ total @ move.swapaxes(1, 2))[:, :-1, :-1]


def _free_start(ma: np.ndarray) -> np.ndarray:
    """The same if only the shocks just before the start add something, not the values."""
    reach = ma.shape[-1] - 1
    ahead = np.arange(reach)[:, None] + np.arange(reach) + 1
    effect = np.where(ahead <= reach, ma[:, np.minimum(ahead, reach)], 0.0)
    return effect @ effect.swapaxes(1, 2)


@dataclass
class Likelihood:
    """``deviance`` is -2 ln L at the best shock variance ``sigma2``; ``shocks`` are the estimated ones."""

    deviance: float
    sigma2: float
    shocks: np.ndarray


def likelihood(w: np.ndarray, params: Sequence[float], order: Order = WEEKLY, stationary: bool = False) -> Likelihood:
    """The exact Gaussian likelihood of the differences ``w`` under the given coefficients.

    A ``stationary`` process has an endless past of the same kind, so its autoregressive terms must
    stay below 1.  Otherwise the first values, as many as these terms reach back, are taken as they
    are: nothing is assumed of where the process comes from, and it may grow without end.
    """
    found = _likelihoods(_Lagged.of(w, order, stationary), np.asarray(params, dtype=float)[None], order, stationary)
    shocks = found.zero_start[0].copy()
    if np.isfinite(found.deviance[0]):
        for i, value in enumerate(found.start[0]):
            shocks[i:] -= value * found.response[0, : len(shocks) - i]
    return Likelihood(float(found.deviance[0]), float(found.sigma2[0]), shocks)


@dataclass
class _Lagged:
    """The differences at each lag that autoregressive terms use, as ``spectra`` over ``width`` places,
    of which the first ``count`` matter.  They serve all coefficients of an order."""

    lags: np.ndarray
    spectra: np.ndarray
    width: int
    count: int

    @classmethod
    def of(cls, w: np.ndarray, order: Order, stationary: bool) -> _Lagged:
        terms = order.regressive(np.ones(sum(order.counts)))
        lags, reach = np.flatnonzero(order.regressive(-np.ones(sum(order.counts)))), len(terms) - 1
        before = np.concatenate([np.zeros(reach), w]) if stationary else np.asarray(w, dtype=float)
        count = max(len(before) - reach, 0)
        # Room for two series one after the other, so that nothing comes round to the start.
        width = min(k * 2 ** max(int(np.ceil(np.log2(max(2 * count, 2) / k))), 1) for k in (1, 3, 5))
        shifted = np.stack([before[reach - lag : reach - lag + count] for lag in lags])
        return cls(lags, np.fft.rfft(shifted, width), width, count)


@dataclass
class _Likelihoods:
    """One entry for each row of coefficients: ``zero_start`` are the shocks with nothing before the
    series, ``start`` is what came before, and ``response`` how a value there goes on."""

    deviance: np.ndarray
    sigma2: np.ndarray
    zero_start: np.ndarray
    start: np.ndarray
    response: np.ndarray


def _likelihoods(lagged: _Lagged, params: np.ndarray, order: Order, stationary: bool) -> _Likelihoods:
    """The likelihood for each row of coefficients; rows with equal moving averages share most of the work."""
    ar, ma = order.regressive(params), order.average(params)
    covariance = _stationary_start(ar, ma) if stationary else _free_start(ma)
    n, known = lagged.count, covariance.shape[-1]
    places: dict[bytes, int] = {}
    same = [places.setdefault(row.tobytes(), len(places)) for row in ma]
    first = [same.index(i) for i in range(len(places))]
    pulse = np.zeros((len(first), n))
    pulse[:, :1] = 1.0
    response = _shocks(pulse, params[first], order)
    # Products of the response with itself, shifted by up to ``known`` places; one place more drops one term.
    products, last = np.zeros((len(first), known, known)), response[:, ::-1]
    for i in range(min(known, n)):
        products[:, 0, i] = np.einsum("ij,ij->i", response[:, : n - i], response[:, i:])
    for i in range(1, min(known, n)):
        reach = min(known, n)
        products[:, i, i:reach] = products[:, i - 1, i - 1 : reach - 1] - last[:, i - 1, None] * last[:, i - 1 : reach - 1]
    products = np.triu(products) + np.triu(products, 1).swapaxes(1, 2)

    spectrum = np.fft.rfft(response, lagged.width)[same] * (ar[:, lagged.lags] @ lagged.spectra)
    zero_start, response = np.fft.irfft(spectrum, lagged.width)[:, :n], response[same]
    met = np.zeros((len(params), known, 1))
    for i in range(min(known, n)):
        met[:, i, 0] = np.einsum("ij,ij->i", response[:, : n - i], zero_start[:, i:])
    spread = np.eye(known) + covariance @ products[same]
    start = np.linalg.solve(spread, covariance @ met)
    square = np.einsum("ij,ij->i", zero_start, zero_start) - np.sum(met * start, axis=(1, 2))
    sign, log_det = np.linalg.slogdet(spread)
    valid = (sign > 0) & (square > 0) & np.isfinite(square)
    sigma2 = np.where(valid, square, np.nan) / n
    deviance = np.where(valid, n * (np.log(2 * np.pi * sigma2) + 1) + log_det, np.inf)
    return _Likelihoods(deviance, sigma2, zero_start, start[..., 0], response)


def _descent(x: np.ndarray, curvature: float) -> Generator[np.ndarray, np.ndarray, tuple[np.ndarray, float, bool]]:
    """Quasi-Newton descent from ``x``: the place found, its value and whether the descent came to an end.

    It asks for the values at places, one a row.
    """
    around = np.concatenate([np.zeros((1, len(x))), np.eye(len(x)) * 1e-5, np.eye(len(x)) * -1e-5])

    def look(at: np.ndarray) -> Generator[np.ndarray, np.ndarray, tuple[float, np.ndarray]]:
        """The value and the slope."""
        values = yield at + around
        return float(values[0]), (values[1 : len(x) + 1] - values[len(x) + 1 :]) / 2e-5

    (value, grad), inverse = (yield from look(x)), np.eye(len(x)) / curvature
    for _ in range(300):
        step = -inverse @ grad
        if not step @ grad < 0:
            inverse = np.eye(len(x)) / curvature
            step = -inverse @ grad
        step /= max(1.0, float(np.abs(step).max()))
        while not (ahead := (yield from look(x + step)))[0] <= value + 1e-4 * (step @ grad):
            step = step / 2
            if np.abs(step).max() < 1e-9:
                return x, value, bool(np.isfinite(value))
        x, before, last = x + step, value, grad
        value, grad = ahead
        change = grad - last
        if step @ change > 0:
            keep = np.eye(len(x)) - np.outer(step, change) / (step @ change)
            inverse = keep @ inverse @ keep.T + np.outer(step, step) / (step @ change)
        if before - value < 1e-7:
            return x, value, True
    return x, value, False


def _minimise(f: Callable[[np.ndarray], np.ndarray], starts: np.ndarray, curvature: float) -> list[tuple[np.ndarray, float, bool]]:
    """The descents from all ``starts``, side by side: ``f`` takes many places in little more time than one."""
    descents = [_descent(x, curvature) for x in starts]
    asked, ends = {i: next(descent) for i, descent in enumerate(descents)}, {}
    while asked:
        values = f(np.concatenate(list(asked.values())))
        answers = np.split(values, np.cumsum([len(places) for places in asked.values()])[:-1])
        for i, answer in zip(list(asked), answers):
            try:
                asked[i] = descents[i].send(answer)
            except StopIteration as end:
                del asked[i]
                ends[i] = end.value
    return [ends[i] for i in range(len(descents))]


def _from_partial(partial: np.ndarray) -> np.ndarray:
    """Autoregressive coefficients from partial autocorrelations; stationary if these lie within 1."""
    out = partial[..., :0]
    for i in range(partial.shape[-1]):
        value = partial[..., i : i + 1]
        out = np.concatenate([out - value * out[..., ::-1], value], axis=-1)
    return out


def fit(y: np.ndarray, order: Order = WEEKLY, stationary: bool = False) -> tuple[np.ndarray, Likelihood]:
    """The most likely coefficients, those of each kind one after the other, and their likelihood.

    Raises ``ValueError`` when the series is too short or the search does not settle.  A series whose
    differences are all 0 gets coefficients of 0 and a variance of 0.
    """
    w = differenced(y, order)
    count = sum(order.counts)
    reach = max(len(order.regressive(np.ones(count))), len(order.average(np.ones(count)))) - 1
    if len(w) < 2 * reach + 2:
        raise ValueError("the series is too short")
    scale = float(np.sqrt(np.mean(w * w)))
    # A trend with an exact weekly pattern leaves nothing but rounding.
    if scale <= 1e-12 * float(np.abs(y).max()):
        return np.zeros(count), Likelihood(-np.inf, 0.0, np.zeros(len(w)))

    def coefficients(x: np.ndarray) -> np.ndarray:
        phi, theta, sphi, stheta = order.split(x)
        if stationary:
            phi, sphi = _from_partial(np.tanh(phi)), _from_partial(np.tanh(sphi))
        return np.concatenate([phi, -_from_partial(-np.sin(theta)), sphi, -_from_partial(-np.sin(stheta))], axis=-1)

    def start(partial: np.ndarray) -> np.ndarray:
        phi, theta, sphi, stheta = order.split(partial)
        place = np.arctanh if stationary else _from_partial
        return np.concatenate([place(phi), np.arcsin(theta), place(sphi), np.arcsin(stheta)], axis=-1)

    lagged = _Lagged.of(w / scale, order, stationary)

    def deviance(x: np.ndarray) -> np.ndarray:
        return _likelihoods(lagged, coefficients(x), order, stationary).deviance

    best = np.zeros(0)
    if count:
        starts = start(np.array(list(product(START_GRID if count <= 4 else SMALL_GRID, repeat=count))))
        found = [deviance(starts[at : at + TOGETHER]) for at in range(0, len(starts), TOGETHER)]
        first = np.argsort(np.concatenate(found), kind="stable")[:STARTS]
        ends = [end for end in _minimise(deviance, starts[first], len(w)) if end[2]]
        if not ends:
            raise ValueError("the search for coefficients did not settle")
        best = min(ends, key=lambda end: end[1])[0]
    return coefficients(best), likelihood(w, coefficients(best), order, stationary)


def forecast(
    y: np.ndarray, params: Sequence[float], steps: int, order: Order = WEEKLY, stationary: bool = False, zero_start: bool = False
) -> np.ndarray:
    """Point forecasts for ``steps`` days after the end of ``y`` from one origin;
    future shocks are 0 and forecasts feed later steps.  Past shocks are estimated
    with what came before the series, which ``zero_start`` takes as 0."""
    y, w = np.asarray(y, dtype=float), differenced(y, order)
    ar, ma, difference = order.regressive(params), order.average(params), order.difference()
    if zero_start or not np.any(w != 0):
        shocks = _shocks(np.convolve(w, ar)[: len(w)], params, order)
    else:
        shocks = likelihood(w, params, order, stationary).shocks
    reach = max(len(ar), len(ma), len(difference))
    before = lambda values: [0.0] * max(reach - len(values), 0) + list(values[-reach:])
    w, e, values = before(w), before(shocks), before(y)
    back = lambda past, weights: float(np.dot(past[: -len(weights) : -1], weights[1:])) if len(weights) > 1 else 0.0
    for _ in range(steps):
        w.append(back(e, ma) - back(w, ar))
        e.append(0.0)
        values.append(w[-1] - back(values, difference))
    return np.asarray(values[len(values) - steps :])


def sarima_fit(train: DataFrame, keys: Sequence[str] = (), order: Order = WEEKLY) -> DataFrame:
    """One row per series of ``(K, ds, y)`` train rows: a column for each coefficient, ``sigma2``,
    ``n_train`` and a status ('ok' or 'failed'); a failed fit never fails the job."""
    k = list(keys)
    figures = [T.StructField(name, T.DoubleType()) for name in [*order.names, "sigma2"]]
    figures += [T.StructField("n_train", T.IntegerType()), T.StructField("status", T.StringType())]
    schema = T.StructType(key_fields(train, k) + figures)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        row = {c: pdf[c].iloc[0] for c in k} | {"n_train": len(pdf), "status": "ok"}
        try:
            params, found = fit(pdf["y"].to_numpy(dtype=float), order)
            row |= dict(zip(order.names, params.tolist())) | {"sigma2": found.sigma2}
        except (ValueError, np.linalg.LinAlgError):
            row["status"] = "failed"
        return pd.DataFrame([row], columns=[f.name for f in schema.fields])

    return each_series(train.select(*k, "ds", "y"), k, run, schema)


PRED_FIELDS = [
    T.StructField("ds", T.DateType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("yhat", T.DoubleType()),
    T.StructField("coefficients", T.ArrayType(T.DoubleType())),
]


def sarima_backtest(
    series: DataFrame,
    keys: Sequence[str] = (),
    test_days: int = 90,
    fixed: Sequence[float] | None = None,
    min_train: int = 1,
    order: Order = WEEKLY,
) -> DataFrame:
    """Per series: fit on all but the last ``test_days`` rows (or use ``fixed``
    coefficients), forecast every test day from the end of train with no test
    value used, unfloored.  Returns ``(K, ds, y, yhat, coefficients, status)``; a
    series whose fit fails gets one row with status 'failed' and NULL day.  With
    ``fixed`` coefficients, what came before the series is taken as 0."""
    k = list(keys)
    schema = T.StructType(key_fields(series, k) + PRED_FIELDS + [T.StructField("status", T.StringType())])
    cols = [f.name for f in schema.fields]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        base = {c: pdf[c].iloc[0] for c in k}
        y = pdf["y"].to_numpy(dtype=float)
        n_train = len(y) - test_days
        if n_train < min_train or n_train < 1:
            return pd.DataFrame([], columns=cols)
        train, test = y[:n_train], pdf.iloc[n_train:]
        try:
            params = np.asarray(fixed, dtype=float) if fixed is not None else fit(train, order)[0]
            yhat = forecast(train, params, len(test), order, zero_start=fixed is not None)
            if not np.all(np.isfinite(yhat)):
                raise ValueError("the forecast diverged")
        except (ValueError, np.linalg.LinAlgError):
            return pd.DataFrame([{**base, "status": "failed"}], columns=cols)
        out = pd.DataFrame({"ds": test["ds"].to_numpy(), "y": test["y"].to_numpy(dtype=float), "yhat": yhat})
        for c in k:
            out[c] = base[c]
        out["coefficients"] = [params.tolist()] * len(out)
        out["status"] = "ok"
        return out[cols]

    return each_series(series.select(*k, "ds", "y"), k, run, schema)


def continue_series(series: DataFrame, keys: Sequence[str], steps: int, order: Order = WEEKLY) -> DataFrame:
    """``(K, ds, yhat)``: the ``steps`` days after each series of ``(K, ds, y, coefficients)`` rows,
    with the coefficients it carries and no new fit."""
    k = list(keys)
    schema = T.StructType(key_fields(series, k) + [f for f in PRED_FIELDS if f.name in ("ds", "yhat")])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        yhat = forecast(pdf["y"].to_numpy(dtype=float), pdf["coefficients"].iloc[0], steps, order)
        days = [pdf["ds"].iloc[-1] + timedelta(days=step) for step in range(1, steps + 1)]
        return pd.DataFrame({c: pdf[c].iloc[0] for c in k} | {"ds": days, "yhat": yhat})[[f.name for f in schema.fields]]

    return each_series(series.select(*k, "ds", "y", "coefficients"), k, run, schema)


def order_search(series: DataFrame, keys: Sequence[str], test_days: int) -> DataFrame:
    """``(K, ar, ma, seasonal_ar, seasonal_ma, aic, mae)`` for all 16 choices of terms per series.

    Each choice is fitted as a stationary process, so that all are scored over the same values, on all
    but the last ``test_days`` days and scored on those.  A fit that fails has no ``aic`` and no ``mae``.
    """
    terms = ["ar", "ma", "seasonal_ar", "seasonal_ma"]
    fields = [T.StructField(term, T.IntegerType()) for term in terms]
    fields += [T.StructField("aic", T.DoubleType()), T.StructField("mae", T.DoubleType())]
    schema = T.StructType(key_fields(series, keys) + fields)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        y = pdf["y"].to_numpy(dtype=float)
        train, test = y[:-test_days], y[-test_days:]
        rows = []
        for ar, ma, seasonal_ar, seasonal_ma in product((0, 1), repeat=4):
            order = Order(ar, 1, ma, seasonal_ar, 1, seasonal_ma)
            row = {c: pdf[c].iloc[0] for c in keys} | dict(zip(terms, order.counts))
            try:
                params, found = fit(train, order, stationary=True)
                if np.isfinite(found.deviance):
                    row["aic"] = found.deviance + 2 * (sum(order.counts) + 1)
                    row["mae"] = float(np.mean(np.abs(test - forecast(train, params, len(test), order, stationary=True))))
            except (ValueError, np.linalg.LinAlgError):
                pass
            rows.append(row)
        return pd.DataFrame(rows, columns=schema.names)

    return each_series(series.select(*keys, "ds", "y"), keys, run, schema)
