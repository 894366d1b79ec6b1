"""Model features over daily series: lags, trailing means, calendar parts, the
holdout split, the forecast calendar and differences.

All positional features of a series come from one window specification
(partitioned by the key, ordered by day), so Catalyst plans them as a single
exchange, a single sort and a single ``Window`` operator.  Rows equal days
because the series are gap-free.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import comb
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daycast.operators.prepare import series_window

LAGS = (1, 2, 3, 7, 14, 30)
WIDTHS = (7, 30)
CALENDAR = ("day_of_week", "month", "quarter", "day_of_month")


@dataclass(frozen=True)
class FeatureSet:
    """Which features describe a day: values so many days before it, the calendar, and means of so many
    days before it.  A model keeps the set it was fitted on, and its recursion follows it."""

    lags: tuple[int, ...] = LAGS
    widths: tuple[int, ...] = WIDTHS

    @property
    def values(self) -> tuple[str, ...]:
        """Features in the unit of the series itself."""
        return tuple(f"lag_{n}" for n in self.lags) + tuple(f"rolling_{n}" for n in self.widths)

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(f"lag_{n}" for n in self.lags) + CALENDAR + tuple(f"rolling_{n}" for n in self.widths)

    @property
    def reach(self) -> int:
        """Days before a day that its features look back."""
        return max(self.lags + self.widths)


DAILY = FeatureSet()
FEATURES = DAILY.names
TEST_DAYS = 90
HORIZON = 30


def calendar_parts(ds: Column) -> dict[str, Column]:
    """Monday = 0 .. Sunday = 6, month, quarter and day of month, as integers."""
    return {
        "day_of_week": F.weekday(ds).cast("int"),
        "month": F.month(ds).cast("int"),
        "quarter": F.quarter(ds).cast("int"),
        "day_of_month": F.dayofmonth(ds).cast("int"),
    }


def calendar_columns(ds: Column) -> list[Column]:
    return [c.alias(name) for name, c in calendar_parts(ds).items()]


def lag_columns(keys: Sequence[str], lags: Sequence[int] = LAGS, value: str = "y") -> list[Column]:
    w = series_window(keys)
    return [F.lag(F.col(value), n).over(w).cast("double").alias(f"lag_{n}") for n in lags]


def rolling_columns(keys: Sequence[str], widths: Sequence[int] = WIDTHS, value: str = "y") -> list[Column]:
    """Mean of the ``n`` rows before each row, today excluded; NULL until all ``n`` exist."""
    w = series_window(keys)
    out = []
    for n in widths:
        frame = w.rowsBetween(-n, -1)
        out.append(
            F.when(F.count(F.col(value)).over(frame) == n, F.avg(F.col(value)).over(frame)).cast("double").alias(f"rolling_{n}")
        )
    return out


def calendar_features(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return series.select(*keys, "ds", "y", *calendar_columns(F.col("ds")))


def lag_features(series: DataFrame, keys: Sequence[str] = (), lags: Sequence[int] = LAGS) -> DataFrame:
    return series.select(*keys, "ds", "y", *lag_columns(keys, lags))


def rolling_means(series: DataFrame, keys: Sequence[str] = (), widths: Sequence[int] = WIDTHS) -> DataFrame:
    return series.select(*keys, "ds", "y", *rolling_columns(keys, widths))


def all_features(series: DataFrame, keys: Sequence[str] = (), features: FeatureSet = DAILY) -> DataFrame:
    """Series plus the features, warm-up rows kept (features NULL there)."""
    lags, means = lag_columns(keys, features.lags), rolling_columns(keys, features.widths)
    return series.select(*keys, "ds", "y", *lags, *calendar_columns(F.col("ds")), *means)


def feature_matrix(series: DataFrame, keys: Sequence[str] = (), features: FeatureSet = DAILY) -> DataFrame:
    """The feature table, by default of six lags, four calendar parts and two trailing
    means; rows with any feature missing (the first 30 of a series) dropped."""
    return all_features(series, keys, features).dropna(subset=list(features.names))


def holdout_split(df: DataFrame, keys: Sequence[str] = (), test_days: int = TEST_DAYS) -> DataFrame:
    """Adds ``split``: 'test' for each series' ``test_days`` latest rows, else 'train'."""
    wd = Window.partitionBy(*keys).orderBy(F.col("ds").desc()) if keys else Window.orderBy(F.col("ds").desc())
    return df.withColumn("split", F.when(F.row_number().over(wd) <= test_days, "test").otherwise("train"))


def labelled_feature_matrix(
    series: DataFrame, keys: Sequence[str] = (), test_days: int = TEST_DAYS, features: FeatureSet = DAILY
) -> DataFrame:
    """Feature matrix with ``split``: the last ``test_days`` complete rows are 'test'.

    Counting complete rows from the front and over the whole series uses the
    same ordering as the features, so features and split share one sort.
    """
    w = series_window(keys)
    base = all_features(series, keys, features)
    complete = F.lit(True)
    for f in features.names:
        complete = complete & F.col(f).isNotNull()
    base = base.withColumn("_complete", complete)
    n_complete = F.count(F.when(F.col("_complete"), 1)).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    seen = F.count(F.when(F.col("_complete"), 1)).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        base.withColumn("split", F.when(seen > n_complete - test_days, "test").otherwise("train"))
        .where("_complete")
        .drop("_complete")
    )


def future_dates(series: DataFrame, keys: Sequence[str] = (), horizon: int = HORIZON) -> DataFrame:
    """The ``horizon`` days after each series' last observed day."""
    last = series.groupBy(*keys).agg(F.max("ds").alias("_t"))
    return last.select(*keys, F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"), "_t").select(
        *keys, F.col("step").cast("int").alias("step"), F.date_add("_t", F.col("step")).alias("ds")
    )


def difference_column(keys: Sequence[str], d: int, seasonal_d: int = 0, period: int = 7, value: str = "y") -> Column:
    """``value`` differenced ``d`` times from day to day and ``seasonal_d`` times over ``period`` days.

    The repeated subtractions are one weighted sum of lags: the weights are those of
    ``(1 - B)^d (1 - B^period)^seasonal_d``.  NULL until all lags exist.
    """
    weights: dict[int, int] = {}
    for i in range(d + 1):
        for j in range(seasonal_d + 1):
            lag = i + j * period
            weights[lag] = weights.get(lag, 0) + (-1) ** (i + j) * comb(d, i) * comb(seasonal_d, j)
    w = series_window(keys)
    past = lambda lag: F.lag(value, lag).over(w) if lag else F.col(value)
    # The longest lag always has a weight, so the sum is NULL wherever it reaches before the start.
    return reduce(add, (past(lag) * weight for lag, weight in sorted(weights.items()) if weight)).cast("double")


def difference(series: DataFrame, keys: Sequence[str] = (), period: int = 7) -> DataFrame:
    """``diff_1``, ``diff_7`` and ``diff_1_7`` (the seasonal model's differencing)."""
    orders = {"diff_1": (1, 0), "diff_7": (0, 1), "diff_1_7": (1, 1)}
    return series.select(*keys, "ds", "y", *[difference_column(keys, *order, period).alias(name) for name, order in orders.items()])


def recent_history(series: DataFrame, keys: Sequence[str] = (), n: int = 90) -> DataFrame:
    """Each series' latest ``n`` rows (a window group limit, not a global sort)."""
    wd = Window.partitionBy(*keys).orderBy(F.col("ds").desc()) if keys else Window.orderBy(F.col("ds").desc())
    return series.withColumn("_rn", F.row_number().over(wd)).where(F.col("_rn") <= n).drop("_rn")


def preview(series: DataFrame, keys: Sequence[str] = (), n: int = 10) -> DataFrame:
    """Each series' earliest ``n`` rows."""
    if not keys:
        return series.orderBy("ds").limit(n)
    w = series_window(keys)
    return series.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def sort_series(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Ascending key then day order, for output."""
    return series.orderBy(*keys, "ds")
