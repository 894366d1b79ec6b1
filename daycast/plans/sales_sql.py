"""Reference SQL (DuckDB dialect) stating what the order-line jobs return.

The tests run each statement over the same parquet tables, registered as views
under their table names, and compare it with the job's DataFrame.
"""

from __future__ import annotations

TIME = r"(?: \d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?"
DASH = r"^(\d{1,2})-(\d{1,2})-(\d{4})" + TIME + "$"
SLASH = r"^(\d{1,2})/(\d{1,2})/(\d{4})" + TIME + "$"
ISO = r"^(\d{4})-(\d{2})-(\d{2})" + TIME + "$"


def _ymd(pattern: str, y: int, m: int, d: int) -> str:
    def group(i: int) -> str:
        return f"try_cast(regexp_extract(t, '{pattern}', {i}) AS INTEGER)"

    return f"try_cast(printf('%04d-%02d-%02d', {group(y)}, {group(m)}, {group(d)}) AS DATE)"


PARSED_LINES_CTE = f"""
trimmed_lines AS (
  SELECT *, regexp_replace(order_date, '^\\s+|\\s+$', '', 'g') AS t FROM order_lines
),
parsed_lines AS (
  SELECT *,
    CASE
      WHEN regexp_matches(t, '{DASH}') THEN {_ymd(DASH, 3, 2, 1)}
      WHEN regexp_matches(t, '{SLASH}') THEN {_ymd(SLASH, 3, 2, 1)}
      WHEN regexp_matches(t, '{ISO}') THEN {_ymd(ISO, 1, 2, 3)}
    END AS ds,
    regexp_matches(t, '{DASH}') OR regexp_matches(t, '{SLASH}') OR regexp_matches(t, '{ISO}') AS shaped,
    order_date IS NULL OR t = '' AS blank,
    CASE WHEN sales IS NULL OR isnan(sales) THEN 0 ELSE round(sales * 1000000)::BIGINT END AS millionths
  FROM trimmed_lines
),
dated_lines AS (SELECT * FROM parsed_lines WHERE ds IS NOT NULL)"""


def _on(keys: tuple[str, ...], a: str, b: str) -> str:
    return " AND ".join([f"{a}.{k} IS NOT DISTINCT FROM {b}.{k}" for k in keys] + [f"{a}.ds = {b}.ds"])


def series_cte(keys: tuple[str, ...] = (), source: str = "dated_lines", value: str = "millionths", name: str = "series") -> str:
    """Daily sums of ``value`` millionths per key, zero-filled over each key's span,
    capped at the key's linear 0.99 quantile: ``{name}_raw`` (uncapped) and ``{name}``."""
    k = ", ".join(keys)
    kc = k + ", " if keys else ""
    part = f"PARTITION BY {k}" if keys else ""
    return f"""
{name}_daily AS (SELECT {kc}ds, sum({value}) / 1000000.0 AS y FROM {source} GROUP BY {kc}ds),
{name}_bounds AS (SELECT {kc}min(ds) AS lo, max(ds) AS hi FROM {name}_daily {"GROUP BY " + k if keys else ""}),
{name}_spine AS (
  SELECT {kc}unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS ds FROM {name}_bounds WHERE lo IS NOT NULL
),
{name}_raw AS (
  SELECT {", ".join("s." + c for c in keys) + ", " if keys else ""}s.ds, coalesce(d.y, 0)::DOUBLE AS y, d.y IS NULL AS filled
  FROM {name}_spine s LEFT JOIN {name}_daily d ON {_on(keys, "s", "d")}
),
{name}_capped AS (SELECT *, quantile_cont(y, 0.99) OVER ({part}) AS cap FROM {name}_raw),
{name} AS (SELECT {kc}ds, CASE WHEN y > cap THEN cap ELSE y END AS y FROM {name}_capped)"""


def with_ctes(*ctes: str, query: str) -> str:
    return "WITH " + ",".join(ctes) + "\n" + query


SALES = series_cte()
SEGMENT_REGION = series_cte(("segment", "region"))
PRODUCT = series_cte(("product_id",))

PARSE_ORDER_DATES_SQL = with_ctes(
    PARSED_LINES_CTE, query="SELECT row_id, order_date, ds, (blank OR ds IS NOT NULL) AS valid FROM parsed_lines"
)

REJECTED_ORDER_DATES_SQL = with_ctes(
    PARSED_LINES_CTE,
    query="""SELECT row_id, order_date, CASE WHEN shaped THEN 'invalid_date' ELSE 'bad_format' END AS reason
FROM parsed_lines WHERE NOT blank AND ds IS NULL""",
)

DAILY_TOTALS_SQL = with_ctes(
    PARSED_LINES_CTE, query="SELECT ds, sum(millionths) / 1000000.0 AS y, count(*) AS n_lines FROM dated_lines GROUP BY ds"
)

FILLED_DAILY_SALES_SQL = with_ctes(PARSED_LINES_CTE, SALES, query="SELECT ds, y, filled FROM series_raw")

DAILY_SALES_SQL = with_ctes(PARSED_LINES_CTE, SALES, query="SELECT ds, y FROM series")

SALES_PREVIEW_SQL = with_ctes(PARSED_LINES_CTE, SALES, query="SELECT ds, y FROM series ORDER BY ds LIMIT 10")

CALENDAR_FEATURES_SQL = with_ctes(
    PARSED_LINES_CTE,
    SALES,
    query="""SELECT ds, y, (isodow(ds) - 1)::INTEGER AS day_of_week, month(ds)::INTEGER AS month,
  quarter(ds)::INTEGER AS quarter, day(ds)::INTEGER AS day_of_month FROM series""",
)


def _lags_and_means(keys: tuple[str, ...], source: str = "series") -> str:
    part = f"PARTITION BY {', '.join(keys)} " if keys else ""
    w = f"({part}ORDER BY ds)"
    lags = ",\n  ".join(f"lag(y, {n}) OVER {w} AS lag_{n}" for n in (1, 2, 3, 7, 14, 30))
    means = ",\n  ".join(
        f"CASE WHEN count(y) OVER ({part}ORDER BY ds ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) = {n} "
        f"THEN avg(y) OVER ({part}ORDER BY ds ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) END AS rolling_{n}"
        for n in (7, 30)
    )
    kc = ", ".join(keys) + ", " if keys else ""
    return f"""SELECT {kc}ds, y,
  {lags},
  (isodow(ds) - 1)::INTEGER AS day_of_week, month(ds)::INTEGER AS month, quarter(ds)::INTEGER AS quarter,
  day(ds)::INTEGER AS day_of_month,
  {means}
FROM {source}"""


FEATURE_COLUMNS = "lag_1, lag_2, lag_3, lag_7, lag_14, lag_30, day_of_week, month, quarter, day_of_month, rolling_7, rolling_30"
NOT_NULL_FEATURES = " AND ".join(f"{c.strip()} IS NOT NULL" for c in FEATURE_COLUMNS.split(","))

SALES_FEATURE_MATRIX_SQL = with_ctes(
    PARSED_LINES_CTE,
    SALES,
    f"feats AS ({_lags_and_means(())})",
    query=f"SELECT ds, y, {FEATURE_COLUMNS} FROM feats WHERE {NOT_NULL_FEATURES}",
)

MONTHLY_SALES_SQL = with_ctes(
    PARSED_LINES_CTE, SALES, query="SELECT last_day(ds) AS month_end, sum(y) AS total FROM series GROUP BY 1"
)

MONTH_NAMES = "['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']"

MONTH_PROFILE_SQL = with_ctes(
    PARSED_LINES_CTE,
    SALES,
    f"prof AS (SELECT month(ds)::INTEGER AS month, avg(y) AS avg_sales FROM series GROUP BY 1)",
    query=f"""SELECT month, {MONTH_NAMES}[month] AS month_name, avg_sales,
  avg_sales = max(avg_sales) OVER () AS is_peak FROM prof""",
)

WEEKDAY_PROFILE_SQL = with_ctes(
    PARSED_LINES_CTE,
    SALES,
    "prof AS (SELECT (isodow(ds) - 1)::INTEGER AS day_of_week, dayname(min(ds)) AS day_name, avg(y) AS avg_sales FROM series GROUP BY 1)",
    query="SELECT day_of_week, day_name, avg_sales, avg_sales = max(avg_sales) OVER () AS is_peak FROM prof",
)

YEARLY_SALES_GROWTH_SQL = with_ctes(
    PARSED_LINES_CTE,
    SALES,
    "yr AS (SELECT year(ds)::INTEGER AS year, sum(y) AS total, count(*)::INTEGER AS n_days FROM series GROUP BY 1)",
    query="""SELECT a.year, a.total, a.n_days,
  CASE WHEN b.total <> 0 THEN a.total / b.total - 1 END AS growth
FROM yr a LEFT JOIN yr b ON b.year = a.year - 1""",
)

SEGMENT_REGION_SERIES_SQL = with_ctes(PARSED_LINES_CTE, SEGMENT_REGION, query="SELECT segment, region, ds, y FROM series")

PRODUCT_SERIES_SQL = with_ctes(PARSED_LINES_CTE, PRODUCT, query="SELECT product_id, ds, y FROM series")

SEGMENT_REGION_COVERAGE_SQL = with_ctes(
    PARSED_LINES_CTE,
    query="""SELECT segment, region, count(*) AS n_rows, min(ds) AS first_day, max(ds) AS last_day,
  (max(ds) - min(ds) + 1)::INTEGER AS n_days, ((max(ds) - min(ds) + 1) - count(DISTINCT ds))::INTEGER AS n_missing
FROM dated_lines GROUP BY segment, region""",
)

SEGMENT_REGION_KPIS_SQL = with_ctes(
    PARSED_LINES_CTE,
    SEGMENT_REGION,
    query="SELECT segment, region, sum(y) AS total_sales, avg(y) AS avg_daily, count(*)::INTEGER AS n_days FROM series GROUP BY 1, 2",
)

SEGMENT_REGION_PEAK_MONTH_SQL = with_ctes(
    PARSED_LINES_CTE,
    SEGMENT_REGION,
    "prof AS (SELECT segment, region, month(ds)::INTEGER AS month, avg(y) AS a FROM series GROUP BY 1, 2, 3)",
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY segment, region ORDER BY a DESC, month) AS rn FROM prof)",
    query=f"SELECT segment, region, month, {MONTH_NAMES}[month] AS month_name FROM ranked WHERE rn = 1",
)


def _uplift(condition: str) -> str:
    return with_ctes(
        PARSED_LINES_CTE,
        SEGMENT_REGION,
        f"""u AS (SELECT segment, region, avg(CASE WHEN {condition} THEN y END) AS avg_in,
  avg(CASE WHEN NOT ({condition}) THEN y END) AS avg_out FROM series GROUP BY 1, 2)""",
        query="SELECT segment, region, avg_in, avg_out, CASE WHEN avg_out <> 0 THEN avg_in / avg_out - 1 END AS uplift FROM u",
    )


WEEKEND_UPLIFT_SQL = _uplift("isodow(ds) >= 6")
HOLIDAY_SEASON_UPLIFT_SQL = _uplift("month(ds) IN (11, 12)")

PRODUCT_CAPS_SQL = with_ctes(
    PARSED_LINES_CTE,
    PRODUCT,
    query="SELECT product_id, count(*)::INTEGER AS n_days, quantile_cont(y, 0.99) AS cap FROM series_raw GROUP BY 1",
)

PRODUCT_SPARSITY_SQL = with_ctes(
    PARSED_LINES_CTE,
    PRODUCT,
    """s AS (SELECT product_id, count(*)::INTEGER AS n_days, count(*) FILTER (WHERE y <> 0)::INTEGER AS active_days,
  quantile_cont(y, 0.99) AS cap, max(y) > 0 AS any_positive FROM series_raw GROUP BY 1)""",
    query="""SELECT product_id, n_days, active_days, 1 - active_days / n_days AS zero_share, cap,
  cap = 0 AND any_positive AS wiped FROM s""",
)

CATEGORY_MONTHLY_SALES_SQL = with_ctes(
    PARSED_LINES_CTE,
    query="""SELECT p.category, p.sub_category, last_day(l.ds) AS month_end, sum(l.millionths) / 1000000.0 AS total,
  count(*) AS n_lines
FROM dated_lines l LEFT JOIN products p ON p.product_id = l.product_id GROUP BY 1, 2, 3""",
)
