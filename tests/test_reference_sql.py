"""Every job that has a reference SQL statement matches it on the small and odd tables.

The statements state each job's result over the raw parquet tables in plain
SQL; DuckDB runs them and the rows are compared with the Spark result, order
ignored, doubles to a relative 1e-8.
"""

from __future__ import annotations

import pytest

from compare import assert_same
from conftest import data_dir
from daycast.plans import feed, feed_sql, sales, sales_sql, stores, stores_sql

CASES = [
    ("prepare_daily_sales", sales.prepare_daily_sales, sales_sql.DAILY_SALES_SQL),
    ("parse_order_dates", sales.parse_order_dates, sales_sql.PARSE_ORDER_DATES_SQL),
    ("reject_bad_order_dates", sales.reject_bad_order_dates, sales_sql.REJECTED_ORDER_DATES_SQL),
    ("daily_totals", sales.daily_totals, sales_sql.DAILY_TOTALS_SQL),
    ("fill_gaps", sales.fill_gaps, sales_sql.FILLED_DAILY_SALES_SQL),
    ("upload_preview", sales.upload_preview, sales_sql.SALES_PREVIEW_SQL),
    ("calendar_features", sales.calendar_features, sales_sql.CALENDAR_FEATURES_SQL),
    ("feature_matrix", sales.feature_matrix, sales_sql.SALES_FEATURE_MATRIX_SQL),
    ("monthly_totals", sales.monthly_totals, sales_sql.MONTHLY_SALES_SQL),
    ("month_profile", sales.month_profile, sales_sql.MONTH_PROFILE_SQL),
    ("weekday_profile", sales.weekday_profile, sales_sql.WEEKDAY_PROFILE_SQL),
    ("yoy_growth", sales.yoy_growth, sales_sql.YEARLY_SALES_GROWTH_SQL),
    ("prepare_series_by_segment_region", sales.prepare_series_by_segment_region, sales_sql.SEGMENT_REGION_SERIES_SQL),
    ("prepare_series_by_product", sales.prepare_series_by_product, sales_sql.PRODUCT_SERIES_SQL),
    ("series_coverage", sales.series_coverage, sales_sql.SEGMENT_REGION_COVERAGE_SQL),
    ("sales_kpis", sales.sales_kpis, sales_sql.SEGMENT_REGION_KPIS_SQL),
    ("peak_month", sales.peak_month, sales_sql.SEGMENT_REGION_PEAK_MONTH_SQL),
    ("weekend_uplift", sales.weekend_uplift, sales_sql.WEEKEND_UPLIFT_SQL),
    ("holiday_season_uplift", sales.holiday_season_uplift, sales_sql.HOLIDAY_SEASON_UPLIFT_SQL),
    ("quantile_threshold", sales.quantile_threshold, sales_sql.PRODUCT_CAPS_SQL),
    ("product_sparsity", sales.product_sparsity, sales_sql.PRODUCT_SPARSITY_SQL),
    ("category_monthly_totals", sales.category_monthly_totals, sales_sql.CATEGORY_MONTHLY_SALES_SQL),
    ("store_daily_series", stores.store_daily_series, stores_sql.STORE_SERIES_SQL),
    ("till_report_audit", stores.till_report_audit, stores_sql.TILL_AUDIT_SQL),
    ("date_spine", stores.date_spine, stores_sql.STORE_DATE_SPINE_SQL),
    ("cap_outliers", stores.cap_outliers, stores_sql.STORE_CAPPED_SQL),
    ("series_readiness", stores.series_readiness, stores_sql.STORE_READINESS_SQL),
    ("sorted_series", stores.sorted_series, stores_sql.SORTED_STORE_SERIES_SQL),
    ("recent_history", stores.recent_history, stores_sql.STORE_RECENT_HISTORY_SQL),
    ("holdout_split", stores.holdout_split, stores_sql.STORE_HOLDOUT_SPLIT_SQL),
    ("future_dates", stores.future_dates, stores_sql.STORE_FUTURE_DATES_SQL),
    ("lag_features", stores.lag_features, stores_sql.STORE_LAGS_SQL),
    ("rolling_means", stores.rolling_means, stores_sql.STORE_ROLLING_MEANS_SQL),
    ("difference", stores.difference, stores_sql.STORE_DIFFERENCES_SQL),
    ("store_feature_matrix", stores.store_feature_matrix, stores_sql.STORE_FEATURE_MATRIX_SQL),
    ("decompose", stores.decompose, stores_sql.STORE_DECOMPOSITION_SQL),
    ("acf", stores.acf, stores_sql.STORE_ACF_SQL),
    ("store_seasonality_screen", stores.store_seasonality_screen, stores_sql.STORE_SEASONALITY_SCREEN_SQL),
    ("region_monthly_totals", stores.region_monthly_totals, stores_sql.REGION_MONTHLY_SALES_SQL),
    ("store_yoy_growth", stores.store_yoy_growth, stores_sql.STORE_YEARLY_GROWTH_SQL),
    ("floor_forecast", stores.floor_forecast, stores_sql.FLOORED_FORECAST_SQL),
    ("forecast_extremes", stores.forecast_extremes, stores_sql.FORECAST_EXTREME_DAYS_SQL),
    ("forecast_range", stores.forecast_range, stores_sql.FORECAST_RANGE_SQL),
    ("forecast_timeline", stores.forecast_timeline, stores_sql.FORECAST_TIMELINE_SQL),
    ("forecast_table", stores.forecast_table, stores_sql.FORECAST_TABLE_SQL),
    ("forecast_summary", stores.forecast_summary, stores_sql.FORECAST_SUMMARY_SQL),
    ("actual_vs_predicted", stores.actual_vs_predicted, stores_sql.ACTUAL_VS_PREDICTED_SQL),
    ("forecast_errors", stores.forecast_errors, stores_sql.FORECAST_ERRORS_SQL),
    ("model_comparison", stores.model_comparison, stores_sql.MODEL_COMPARISON_SQL),
    ("naive_baselines", stores.naive_baselines, stores_sql.NAIVE_BASELINES_SQL),
    ("feed_latest_lines", feed.feed_latest_lines, feed_sql.CURRENT_LINES_SQL),
    ("feed_quality_by_batch", feed.feed_quality_by_batch, feed_sql.FEED_BATCH_QUALITY_SQL),
    ("merge_feed_into_series", feed.merge_feed_into_series, feed_sql.MERGED_SERIES_SQL),
    ("feed_daily_region_totals", feed.feed_daily_region_totals, feed_sql.FEED_REGION_TOTALS_SQL),
    ("feed_daily_product_totals", feed.feed_daily_product_totals, feed_sql.FEED_PRODUCT_TOTALS_SQL),
    ("feed_watermarked_region_totals", feed.feed_watermarked_region_totals, feed_sql.WATERMARKED_REGION_TOTALS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize(("name", "job", "sql"), CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    path = data_dir(folder)
    assert_same(job(spark, path), sql, path)
