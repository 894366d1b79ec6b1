"""Reference SQL (DuckDB dialect) stating what the till-report jobs return."""

from __future__ import annotations

from daycast.plans.sales_sql import FEATURE_COLUMNS, MONTH_NAMES, NOT_NULL_FEATURES, _lags_and_means, with_ctes

STORE_SERIES_CTE = """
counting AS (
  SELECT store_id, till_no, business_date, net_sales FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, till_no, business_date ORDER BY closed_at DESC, report_id DESC) AS pick
    FROM till_reports
  ) WHERE pick = 1
),
store_daily AS (
  SELECT store_id, business_date AS ds,
    sum(CASE WHEN net_sales IS NULL OR isnan(net_sales) THEN 0 ELSE round(net_sales * 1000000)::BIGINT END) / 1000000.0 AS y
  FROM counting GROUP BY 1, 2
),
store_bounds AS (SELECT store_id, min(ds) AS lo, max(ds) AS hi FROM store_daily GROUP BY 1),
store_spine AS (SELECT store_id, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS ds FROM store_bounds),
store_raw AS (
  SELECT s.store_id, s.ds, coalesce(d.y, 0)::DOUBLE AS y
  FROM store_spine s LEFT JOIN store_daily d ON d.store_id = s.store_id AND d.ds = s.ds
),
store_capped AS (SELECT *, quantile_cont(y, 0.99) OVER (PARTITION BY store_id) AS cap FROM store_raw),
series AS (SELECT store_id, ds, CASE WHEN y > cap THEN cap ELSE y END AS y FROM store_capped),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY ds) AS rn,
    count(*) OVER (PARTITION BY store_id) AS n FROM series
)"""


def _q(query: str, *extra: str) -> str:
    return with_ctes(STORE_SERIES_CTE, *extra, query=query)


STORE_SERIES_SQL = _q("SELECT store_id, ds, y FROM series")

TILL_AUDIT_SQL = """
WITH per_report AS (
  SELECT store_id, till_no, business_date, report_id, count(*) AS copies, max(closed_at) AS closed_at,
    bool_or(net_sales IS NULL) AS is_null
  FROM till_reports GROUP BY 1, 2, 3, 4
),
flagged AS (
  SELECT *, row_number() OVER (PARTITION BY store_id, till_no, business_date ORDER BY closed_at DESC, report_id DESC) = 1 AS is_latest
  FROM per_report
)
SELECT store_id, sum(copies)::BIGINT AS n_rows, sum(copies - 1)::BIGINT AS n_resent,
  count(*) FILTER (WHERE NOT is_latest) AS n_superseded, count(*) FILTER (WHERE is_null) AS n_null,
  count(*) FILTER (WHERE closed_at >= (business_date + 2)::TIMESTAMP) AS n_late,
  min(business_date) AS first_day, max(business_date) AS last_day
FROM flagged GROUP BY store_id"""

STORE_DATE_SPINE_SQL = """
WITH b AS (SELECT store_id, min(business_date) AS lo, max(business_date) AS hi FROM till_reports GROUP BY 1)
SELECT store_id, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS ds FROM b"""

STORE_CAPPED_SQL = _q("SELECT store_id, ds, y AS y_raw, CASE WHEN y > cap THEN cap ELSE y END AS y, y > cap AS capped FROM store_capped")

STORE_READINESS_SQL = _q(
    """SELECT store_id, count(*)::INTEGER AS n_days, greatest(count(*) - 30, 0)::INTEGER AS n_feature_rows,
  greatest(count(*) - 120, 0)::INTEGER AS n_train,
  CASE WHEN count(*) < 121 THEN 'too_short' WHEN min(y) = max(y) THEN 'constant' ELSE 'ok' END AS status
FROM series GROUP BY store_id"""
)

SORTED_STORE_SERIES_SQL = _q("SELECT store_id, ds, y FROM series ORDER BY store_id, ds")

STORE_RECENT_HISTORY_SQL = _q("SELECT store_id, ds, y FROM numbered WHERE rn > n - 90")

STORE_HOLDOUT_SPLIT_SQL = _q("SELECT store_id, ds, y, CASE WHEN rn > n - 90 THEN 'test' ELSE 'train' END AS split FROM numbered")

STORE_FUTURE_DATES_SQL = _q(
    """SELECT store_id, step::INTEGER AS step, (t + step::INTEGER) AS ds
FROM (SELECT store_id, max(ds) AS t FROM series GROUP BY 1), range(1, 31) r(step)"""
)

STORE_LAGS_SQL = _q(
    """SELECT store_id, ds, y, lag(y, 1) OVER w AS lag_1, lag(y, 2) OVER w AS lag_2, lag(y, 3) OVER w AS lag_3,
  lag(y, 7) OVER w AS lag_7, lag(y, 14) OVER w AS lag_14, lag(y, 30) OVER w AS lag_30
FROM series WINDOW w AS (PARTITION BY store_id ORDER BY ds)"""
)

STORE_ROLLING_MEANS_SQL = _q(
    """SELECT store_id, ds, y,
  CASE WHEN count(y) OVER w7 = 7 THEN avg(y) OVER w7 END AS rolling_7,
  CASE WHEN count(y) OVER w30 = 30 THEN avg(y) OVER w30 END AS rolling_30
FROM series WINDOW w7 AS (PARTITION BY store_id ORDER BY ds ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
  w30 AS (PARTITION BY store_id ORDER BY ds ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)"""
)

STORE_DIFFERENCES_SQL = _q(
    """SELECT store_id, ds, y, y - lag(y, 1) OVER w AS diff_1, y - lag(y, 7) OVER w AS diff_7,
  (y - lag(y, 1) OVER w) - (lag(y, 7) OVER w - lag(y, 8) OVER w) AS diff_1_7
FROM series WINDOW w AS (PARTITION BY store_id ORDER BY ds)"""
)

STORE_FEATURE_MATRIX_SQL = _q(
    f"""SELECT store_id, ds, y, {FEATURE_COLUMNS},
  CASE WHEN row_number() OVER (PARTITION BY store_id ORDER BY ds DESC) <= 90 THEN 'test' ELSE 'train' END AS split
FROM feats WHERE {NOT_NULL_FEATURES}""",
    f"feats AS ({_lags_and_means(('store_id',))})",
)

STORE_DECOMPOSITION_SQL = _q(
    """SELECT store_id, ds, y, trend, seasonal, y - trend - seasonal AS residual FROM (
  SELECT t.*, CASE WHEN has_trend THEN s - avg(s) OVER (PARTITION BY store_id) END AS seasonal_pre,
    CASE WHEN has_trend THEN p.s - p.centre END AS seasonal
  FROM tr t JOIN phase p USING (store_id, wd)
)""",
    """tr AS (
  SELECT store_id, ds, y, isodow(ds) AS wd,
    CASE WHEN count(*) OVER (PARTITION BY store_id) >= 14 AND rn > 3 AND rn <= n - 3
      THEN avg(y) OVER (PARTITION BY store_id ORDER BY ds ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) END AS trend,
    count(*) OVER (PARTITION BY store_id) >= 14 AS has_trend
  FROM numbered
)""",
    """phase0 AS (SELECT store_id, wd, avg(y - trend) AS s FROM tr GROUP BY 1, 2)""",
    """phase AS (SELECT store_id, wd, s, avg(s) OVER (PARTITION BY store_id) AS centre FROM phase0)""",
)

STORE_ACF_SQL = _q(
    """SELECT c.store_id, k.lag::INTEGER AS lag,
  CASE WHEN c.ss > 0 THEN sum(a.z * b.z) / c.ss END AS acf,
  CASE WHEN c.ss > 0 THEN abs(sum(a.z * b.z) / c.ss) > 1.96 / sqrt(c.n) END AS significant
FROM centred_stats c
JOIN range(1, 41) k(lag) ON k.lag <= c.n - 1
JOIN centred a ON a.store_id = c.store_id
JOIN centred b ON b.store_id = a.store_id AND b.rn = a.rn - k.lag
GROUP BY c.store_id, k.lag, c.ss, c.n""",
    "centred AS (SELECT store_id, rn, y - avg(y) OVER (PARTITION BY store_id) AS z FROM numbered)",
    "centred_stats AS (SELECT store_id, count(*) AS n, sum(z * z) AS ss FROM centred GROUP BY 1)",
)

STORE_SEASONALITY_SCREEN_SQL = _q(
    """SELECT w.store_id,
  CASE WHEN c.ss > 0 AND c.n > 7 THEN a.s / c.ss END AS acf_7,
  CASE WHEN c.ss > 0 AND c.n > 7 THEN abs(a.s / c.ss) > 1.96 / sqrt(c.n) END AS significant,
  w.peak_weekday,
  CASE WHEN w.m_out <> 0 THEN w.m_in / w.m_out END AS weekday_ratio
FROM wk w JOIN centred_stats c USING (store_id) LEFT JOIN lag7 a USING (store_id)""",
    "centred AS (SELECT store_id, rn, y - avg(y) OVER (PARTITION BY store_id) AS z FROM numbered)",
    "centred_stats AS (SELECT store_id, count(*) AS n, sum(z * z) AS ss FROM centred GROUP BY 1)",
    "lag7 AS (SELECT a.store_id, sum(a.z * b.z) AS s FROM centred a JOIN centred b ON b.store_id = a.store_id AND b.rn = a.rn - 7 GROUP BY 1)",
    """wd AS (SELECT store_id, (isodow(ds) - 1)::INTEGER AS d, avg(y) AS m FROM series GROUP BY 1, 2)""",
    """wk AS (SELECT s.store_id,
    (SELECT d FROM wd x WHERE x.store_id = s.store_id ORDER BY m DESC, d LIMIT 1) AS peak_weekday,
    avg(y) FILTER (WHERE isodow(ds) <= 5) AS m_in, avg(y) FILTER (WHERE isodow(ds) >= 6) AS m_out
  FROM series s GROUP BY s.store_id)""",
)

REGION_MONTHLY_SALES_SQL = _q(
    """SELECT st.region, st.format, last_day(s.ds) AS month_end, sum(s.y) AS total, count(DISTINCT s.store_id) AS n_stores
FROM series s LEFT JOIN stores st ON st.store_id = s.store_id GROUP BY 1, 2, 3"""
)

STORE_YEARLY_GROWTH_SQL = _q(
    """SELECT a.store_id, st.region, a.year, a.total, a.n_days,
  CASE WHEN b.total <> 0 THEN a.total / b.total - 1 END AS growth
FROM yr a LEFT JOIN yr b ON b.store_id = a.store_id AND b.year = a.year - 1
LEFT JOIN stores st ON st.store_id = a.store_id""",
    "yr AS (SELECT store_id, year(ds)::INTEGER AS year, sum(y) AS total, count(*)::INTEGER AS n_days FROM series GROUP BY 1, 2)",
)

STAND_IN_FORECAST_CTE = """
tail AS (SELECT * FROM numbered WHERE rn > n - 28 AND n >= 28),
tail_stats AS (SELECT store_id, max(ds) AS t, avg(y) AS m28 FROM tail GROUP BY 1),
fc_raw AS (
  SELECT s.store_id, r.step::INTEGER AS step, s.t + r.step::INTEGER AS ds,
    (SELECT y FROM tail x WHERE x.store_id = s.store_id AND x.ds = s.t - 6 + ((r.step - 1) % 7)::INTEGER) - 0.5 * s.m28 AS raw
  FROM tail_stats s, range(1, 31) r(step)
),
fc AS (SELECT *, CASE WHEN raw < 0 THEN 0.0 ELSE raw END AS yhat FROM fc_raw)"""


def _fc(query: str, *extra: str) -> str:
    return with_ctes(STORE_SERIES_CTE, STAND_IN_FORECAST_CTE, *extra, query=query)


FLOORED_FORECAST_SQL = _fc("SELECT store_id, step, ds, raw, yhat FROM fc")

FORECAST_EXTREME_DAYS_SQL = _fc(
    """SELECT store_id, arg_min(ds, (-yhat, ds)) AS peak_day, arg_min(ds, (yhat, ds)) AS lowest_day FROM fc GROUP BY 1"""
)

FORECAST_RANGE_SQL = _fc("SELECT store_id, min(yhat) AS low, max(yhat) AS high FROM fc GROUP BY 1")

FORECAST_TIMELINE_SQL = _fc(
    """SELECT store_id, ds, value, kind, max(CASE WHEN kind = 'actual' THEN ds END) OVER (PARTITION BY store_id) AS origin
FROM (
  SELECT store_id, ds, y AS value, 'actual' AS kind FROM numbered WHERE rn > n - 90
  UNION ALL SELECT store_id, ds, yhat, 'forecast' FROM fc
)"""
)

FORECAST_TABLE_SQL = _fc(
    """SELECT store_id, step, strftime(ds, '%Y-%m-%d') AS date, dayname(ds) AS day,
  '$' || printf('%.2f', yhat) AS amount FROM fc"""
)

FORECAST_SUMMARY_SQL = _fc(
    f"""SELECT store_id, total, daily_avg, '$' || printf('%,.0f', total) AS total_label,
  '$' || printf('%,.0f', daily_avg) AS avg_label,
  {MONTH_NAMES}[month(peak)] || ' ' || strftime(peak, '%d') AS peak_label,
  {MONTH_NAMES}[month(low)] || ' ' || strftime(low, '%d') AS low_label
FROM (SELECT store_id, sum(yhat) AS total, avg(yhat) AS daily_avg, arg_min(ds, (-yhat, ds)) AS peak,
  arg_min(ds, (yhat, ds)) AS low FROM fc GROUP BY 1)"""
)

STAND_IN_PREDICTIONS_CTE = """
preds AS (
  SELECT store_id, model, ds, y, yhat FROM (
    SELECT store_id, ds, y, rn, n, lag(y, 7) OVER w AS seasonal,
      CASE WHEN count(y) OVER w7 = 7 THEN avg(y) OVER w7 END AS mean7
    FROM numbered WINDOW w AS (PARTITION BY store_id ORDER BY ds),
      w7 AS (PARTITION BY store_id ORDER BY ds ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
  ) x, LATERAL (SELECT 'sarima' AS model, seasonal AS yhat UNION ALL SELECT 'gbt', mean7)
  WHERE n >= 121 AND rn > n - 90 AND yhat IS NOT NULL
),
errs AS (
  SELECT store_id, model, count(*) AS n, avg(abs(y - yhat)) AS mae, sqrt(avg((y - yhat) * (y - yhat))) AS rmse
  FROM preds GROUP BY 1, 2
)"""


def _pr(query: str) -> str:
    return with_ctes(STORE_SERIES_CTE, STAND_IN_PREDICTIONS_CTE, query=query)


ACTUAL_VS_PREDICTED_SQL = _pr("SELECT store_id, model, ds, y, yhat FROM preds")

FORECAST_ERRORS_SQL = _pr("SELECT store_id, model, n, mae, rmse FROM errs")

MODEL_COMPARISON_SQL = _pr(
    """SELECT store_id, model, mae, rmse,
  row_number() OVER (PARTITION BY store_id ORDER BY mae, CASE WHEN model = 'gbt' THEN 0 ELSE 1 END) = 1 AS is_winner
FROM errs"""
)

NAIVE_BASELINES_SQL = _q(
    """SELECT store_id, baseline, avg(abs(y - yhat)) AS mae, sqrt(avg((y - yhat) * (y - yhat))) AS rmse
FROM (
  SELECT t.store_id, t.y, b.baseline, b.yhat FROM test t
  JOIN tr_stats s USING (store_id)
  LEFT JOIN same_wd w ON w.store_id = t.store_id AND w.wd = isodow(t.ds),
  LATERAL (SELECT 'train_mean' AS baseline, s.m AS yhat UNION ALL SELECT 'last_value', s.last
           UNION ALL SELECT 'seasonal_naive', w.v) b
) GROUP BY 1, 2""",
    "train AS (SELECT * FROM numbered WHERE n >= 121 AND rn <= n - 90)",
    "test AS (SELECT * FROM numbered WHERE n >= 121 AND rn > n - 90)",
    "tr_stats AS (SELECT store_id, avg(y) AS m, arg_max(y, ds) AS last FROM train GROUP BY 1)",
    "same_wd AS (SELECT store_id, isodow(ds) AS wd, arg_max(y, ds) AS v FROM train GROUP BY 1, 2)",
)
