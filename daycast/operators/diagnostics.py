"""Series diagnostics: autocorrelation, partial autocorrelation, the augmented
Dickey-Fuller test and classical additive decomposition.

ACF, PACF and decomposition are window and aggregate plans (JVM-side); the ADF
regression runs per series in a grouped pandas function, since choosing the lag
count fits up to ~30 least-squares models per series.  A series is one row per
day, so each group is bounded by the calendar.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daycast.operators.prepare import series_window, whole_series
from daycast.session import ship_package

MAX_LAG = 40
Z_95 = 1.96


def _acf_rows(series: DataFrame, k: list[str], max_lag: int) -> DataFrame:
    """ACF rows ``(K, _n, lag, acf)``: one exchange on the key, one window pass
    for all lags, one aggregate."""
    w = series_window(k)
    centred = series.withColumn("_z", F.col("y") - F.avg("y").over(whole_series(k)))
    lagged = centred.select(*k, "y", "_z", *[(F.col("_z") * F.lag("_z", j).over(w)).alias(f"_p{j}") for j in range(1, max_lag + 1)])
    sums = lagged.groupBy(*k).agg(
        F.count(F.lit(1)).alias("_n"),
        # Rounding leaves small deviations in a constant series; its values tell.
        F.when(F.min("y") < F.max("y"), F.sum(F.col("_z") * F.col("_z"))).alias("_ss"),
        F.array(*[F.coalesce(F.sum(f"_p{j}"), F.lit(0.0)) for j in range(1, max_lag + 1)]).alias("_num"),
    )
    rows = sums.select(*k, "_n", "_ss", F.posexplode("_num").alias("_i", "_s")).where(F.col("_i") + 1 <= F.col("_n") - 1)
    value = F.when(F.col("_ss") > 0, F.col("_s") / F.col("_ss"))
    return rows.select(*k, "_n", (F.col("_i") + 1).cast("int").alias("lag"), value.cast("double").alias("acf"))


def acf(series: DataFrame, keys: Sequence[str] = (), max_lag: int = MAX_LAG) -> DataFrame:
    """``acf[k] = sum_{t>k} z[t] z[t-k] / sum_t z[t]^2`` with ``z = y - mean(y)``,
    for ``k = 1..min(max_lag, n-1)``, and the white-noise band ``1.96 / sqrt(n)``.
    A constant series gives NULL values."""
    k = list(keys)
    rows = _acf_rows(series, k, max_lag)
    return rows.select(
        *k, "lag", "acf", (F.abs(F.col("acf")) > Z_95 / F.sqrt(F.col("_n"))).alias("significant")
    )


# Durbin-Levinson over an ACF array r (1-based): the k-th partial autocorrelation
# is the last coefficient of the order-k Yule-Walker solution.
_DURBIN_LEVINSON = """
aggregate(
  filter(sequence(2, greatest(size(r), 2)), k -> k <= size(r)),
  named_struct('phi', array(element_at(r, 1)), 'out', array(element_at(r, 1))),
  (acc, k) -> named_struct(
    'phi', concat(
      transform(sequence(1, k - 1), j -> element_at(acc.phi, j) - try_divide(
        element_at(r, k) - aggregate(sequence(1, k - 1), 0D, (s, i) -> s + element_at(acc.phi, i) * element_at(r, k - i)),
        1 - aggregate(sequence(1, k - 1), 0D, (s, i) -> s + element_at(acc.phi, i) * element_at(r, i))
      ) * element_at(acc.phi, k - j)),
      array(try_divide(
        element_at(r, k) - aggregate(sequence(1, k - 1), 0D, (s, i) -> s + element_at(acc.phi, i) * element_at(r, k - i)),
        1 - aggregate(sequence(1, k - 1), 0D, (s, i) -> s + element_at(acc.phi, i) * element_at(r, i))
      ))
    ),
    'out', concat(acc.out, array(try_divide(
        element_at(r, k) - aggregate(sequence(1, k - 1), 0D, (s, i) -> s + element_at(acc.phi, i) * element_at(r, k - i)),
        1 - aggregate(sequence(1, k - 1), 0D, (s, i) -> s + element_at(acc.phi, i) * element_at(r, i))
    )))
  ),
  acc -> acc.out
)
"""


def pacf(series: DataFrame, keys: Sequence[str] = (), max_lag: int = MAX_LAG) -> DataFrame:
    """Partial autocorrelation by the Durbin-Levinson recursion on each series'
    ACF values (at most ``max_lag`` of them, so the array is bounded)."""
    k = list(keys)
    a = _acf_rows(series, k, max_lag)
    arr = a.groupBy(*k).agg(F.first("_n").alias("_n"), F.sort_array(F.collect_list(F.struct("lag", "acf"))).alias("_r"))
    arr = arr.select(*k, "_n", F.transform("_r", lambda x: x["acf"]).alias("r"))
    solved = arr.select(*k, "_n", F.expr(_DURBIN_LEVINSON).alias("_p"))
    rows = solved.select(*k, "_n", F.posexplode("_p").alias("_i", "pacf"))
    return rows.select(
        *k,
        (F.col("_i") + 1).cast("int").alias("lag"),
        F.col("pacf").cast("double").alias("pacf"),
        (F.abs(F.col("pacf")) > Z_95 / F.sqrt(F.col("_n"))).alias("significant"),
    )


def decompose(series: DataFrame, keys: Sequence[str] = (), period: int = 7) -> DataFrame:
    """Classical additive decomposition with a centred moving-average trend (NULL
    at the edges) and a seasonal part for each of ``period`` phases, centred on zero.

    An even period has no middle day, so its mean takes one day more and counts both
    ends half.  A day's phase is its number modulo the period; with a period of 7 that
    is its weekday.  Both the mean of a phase and its centring are windows on the
    series key, so the plan needs one exchange and no join.
    """
    k = list(keys)
    half = period // 2
    w = series_window(k)
    frame = w.rowsBetween(-half, half)
    total = F.sum("y").over(frame)
    if period % 2 == 0:
        total = total - (F.lag("y", half).over(w) + F.lead("y", half).over(w)) / 2
    n = F.count(F.lit(1)).over(whole_series(k))
    trend = F.when((F.count("y").over(frame) == 2 * half + 1) & (n >= 2 * period), total / period)
    base = series.select(*k, "ds", "y", trend.alias("trend"), F.pmod(F.unix_date("ds"), F.lit(period)).alias("_phase"))
    by_phase = Window.partitionBy(*k, "_phase")
    s = F.avg(F.col("y") - F.col("trend")).over(by_phase)
    base = base.withColumn("_s", s).withColumn("_nw", F.count(F.lit(1)).over(by_phase))
    # Each phase contributes its mean once: sum of s / n_w over its rows.
    centre = F.sum(F.col("_s") / F.col("_nw")).over(whole_series(k)) / F.lit(float(period))
    seasonal = F.when(F.col("_has_trend"), F.col("_s") - centre)
    out = base.withColumn("_has_trend", F.max(F.col("trend").isNotNull().cast("int")).over(whole_series(k)) == 1)
    out = out.withColumn("seasonal", seasonal.cast("double"))
    return out.select(
        *k,
        "ds",
        "y",
        F.col("trend").cast("double").alias("trend"),
        "seasonal",
        (F.col("y") - F.col("trend") - F.col("seasonal")).cast("double").alias("residual"),
    )


# MacKinnon (1994) response surface for the Dickey-Fuller tau statistic with a
# constant and one series: p = Phi(g0 + g1*t + g2*t^2) up to TAU_STAR, and
# Phi(g0 + g1*t + g2*t^2 + g3*t^3) above it; p is 1 above TAU_MAX, 0 below TAU_MIN.
TAU_MAX = 2.74
TAU_MIN = -18.83
TAU_STAR = -1.61
TAU_SMALL_P = (2.1659, 1.4412, 0.038269)
TAU_LARGE_P = (1.7339, 0.93202, -0.12745, -0.010368)


def _norm_cdf(x: float) -> float:
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def mackinnon_p(stat: float) -> float:
    """Approximate p-value of an ADF statistic (constant, no trend)."""
    if stat > TAU_MAX:
        return 1.0
    if stat < TAU_MIN:
        return 0.0
    coef = TAU_SMALL_P if stat <= TAU_STAR else TAU_LARGE_P
    return _norm_cdf(sum(c * stat**i for i, c in enumerate(coef)))


def _ols(yv: np.ndarray, x: np.ndarray):
    beta, _, rank, _ = np.linalg.lstsq(x, yv, rcond=None)
    resid = yv - x @ beta
    ssr = float(resid @ resid)
    return beta, ssr, rank


def adf_statistic(y: np.ndarray, lags: int | None = None) -> tuple[float, float, int, int] | None:
    """ADF test with a constant: ``(statistic, p_value, used_lag, n_obs)`` or None
    for a constant series or one below 10 days.  With ``lags`` None the lag count
    minimises AIC on a common sample, up to ``12 (n/100)^0.25`` and to what leaves
    the largest model more rows than coefficients."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    if n < 10 or np.all(y == y[0]):
        return None
    dy = np.diff(y)
    maxlag = min(int(math.floor(12.0 * (n / 100.0) ** 0.25)), n // 2 - 2) if lags is None else int(lags)
    if n - 1 - maxlag <= maxlag + 2:
        return None

    def design(p: int, start: int):
        rows = np.arange(start, len(dy))
        cols = [np.ones(len(rows)), y[rows]]
        cols += [dy[rows - j] for j in range(1, p + 1)]
        return dy[rows], np.column_stack(cols)

    if lags is None:
        best = None
        for p in range(0, maxlag + 1):
            target, x = design(p, maxlag)
            _, ssr, _ = _ols(target, x)
            m = len(target)
            if ssr <= 0:
                aic = -np.inf
            else:
                aic = m * (math.log(2 * math.pi) + math.log(ssr / m) + 1) + 2 * x.shape[1]
            if best is None or aic < best[0]:
                best = (aic, p)
        p = best[1]
    else:
        p = maxlag
    target, x = design(p, p)
    m, kcols = x.shape
    if m <= kcols:
        return None
    beta, ssr, rank = _ols(target, x)
    if rank < kcols:
        return None
    sigma2 = ssr / (m - kcols)
    cov = sigma2 * np.linalg.inv(x.T @ x)
    se = math.sqrt(cov[1, 1]) if cov[1, 1] > 0 else float("nan")
    if not np.isfinite(se) or se == 0:
        return None
    stat = float(beta[1] / se)
    return stat, mackinnon_p(stat), p, m


ADF_FIELDS = [
    T.StructField("statistic", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()),
    T.StructField("used_lag", T.IntegerType()),
    T.StructField("n_obs", T.IntegerType()),
    T.StructField("is_stationary", T.BooleanType()),
]


def adf_test(series: DataFrame, keys: Sequence[str] = (), lags: int | None = None, value: str = "y") -> DataFrame:
    """Augmented Dickey-Fuller test per series (grouped pandas function, one
    series per call, rows sorted by day inside it)."""
    k = list(keys)
    fields = [f for f in series.schema.fields if f.name in k]
    schema = T.StructType(fields + ADF_FIELDS)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        res = adf_statistic(pdf[value].to_numpy(dtype=float), lags)
        row = {c: pdf[c].iloc[0] for c in k}
        if res is None:
            row.update(statistic=None, p_value=None, used_lag=None, n_obs=None, is_stationary=None)
        else:
            stat, p, used, nobs = res
            row.update(statistic=stat, p_value=p, used_lag=used, n_obs=nobs, is_stationary=bool(p < 0.05))
        return pd.DataFrame([row], columns=[f.name for f in schema.fields])

    ship_package(series.sparkSession)
    src = series.select(*k, "ds", value)
    if not k:
        src = src.withColumn("_all", F.lit(0))
        out = src.groupBy("_all").applyInPandas(lambda p: run(p.drop(columns=["_all"])), schema)
        return out
    return src.groupBy(*k).applyInPandas(run, schema)
