"""Reference SQL (DuckDB dialect) stating what the feed jobs return.

The tests run each statement over the same parquet tables, registered as views
under their table names, and compare it with the job's DataFrame.
"""

from __future__ import annotations

from daycast.plans.sales_sql import PARSED_LINES_CTE, series_cte, with_ctes

LIVE_LINES_CTE = """
feed_events AS (SELECT DISTINCT * FROM order_feed),
ranked_events AS (
  SELECT *, row_number() OVER (PARTITION BY line_key ORDER BY version DESC, event_id DESC) AS rk FROM feed_events
),
live AS (SELECT * FROM ranked_events WHERE rk = 1 AND op <> 'D')"""

CURRENT_LINES_SQL = with_ctes(
    LIVE_LINES_CTE,
    query="SELECT line_key, event_id, version, order_ts, region, segment, product_id, sales FROM live",
)

FEED_BATCH_QUALITY_SQL = """
SELECT batch_id,
  count(*) AS n_rows,
  count(DISTINCT event_id) AS n_events,
  count(*) - count(DISTINCT event_id) AS n_retries,
  count(DISTINCT CASE WHEN loaded_at > order_ts + INTERVAL 1 DAY THEN event_id END) AS n_late,
  count(DISTINCT CASE WHEN op = 'D' THEN event_id END) AS n_deletes,
  max(date_diff('microsecond', order_ts, loaded_at)) / 3600e6 AS max_delay_hours
FROM order_feed GROUP BY batch_id"""


def _live_totals(group: str, source: str = "live") -> str:
    return f"""SELECT CAST(order_ts AS DATE) AS ds, {group},
  sum(CASE WHEN sales IS NULL OR isnan(sales) THEN 0 ELSE round(sales * 1000000)::BIGINT END) / 1000000.0 AS sales,
  count(*) AS n_lines
FROM {source} GROUP BY 1, 2"""


FEED_REGION_TOTALS_SQL = with_ctes(LIVE_LINES_CTE, query=_live_totals("region"))
FEED_PRODUCT_TOTALS_SQL = with_ctes(LIVE_LINES_CTE, query=_live_totals("product_id"))

WATERMARKED_REGION_TOTALS_SQL = """
WITH batch_max AS (SELECT batch_id, max(order_ts) AS max_ts FROM order_feed GROUP BY batch_id),
marks AS (
  SELECT batch_id, max(max_ts) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    - INTERVAL 3 DAY AS watermark
  FROM batch_max
),
accepted AS (
  SELECT DISTINCT f.* FROM order_feed f JOIN marks m USING (batch_id)
  WHERE m.watermark IS NULL OR f.order_ts >= m.watermark
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY line_key ORDER BY version DESC, event_id DESC) AS rk FROM accepted
),
live AS (SELECT * FROM ranked WHERE rk = 1 AND op <> 'D')
""" + _live_totals("region")

MERGED_SERIES_SQL = with_ctes(
    PARSED_LINES_CTE,
    LIVE_LINES_CTE,
    """
merged_amounts AS (
  SELECT ds, millionths FROM dated_lines
  UNION ALL
  SELECT CAST(order_ts AS DATE) AS ds,
    CASE WHEN sales IS NULL OR isnan(sales) THEN 0 ELSE round(sales * 1000000)::BIGINT END AS millionths
  FROM live
)""",
    series_cte(source="merged_amounts", name="merged"),
    query="SELECT ds, y FROM merged",
)
