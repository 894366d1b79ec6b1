"""Jobs over the order-line export: the single prepared sales series and its
keyed variants (per segment and region, per product, per catalogue group)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daycast.functions.money import from_millionths, to_millionths
from daycast.operators import features as feat
from daycast.operators import prepare as prep
from daycast.operators import profiles as prof
from daycast.session import write_table
from daycast.sources.tables import read_order_lines, read_products, table_path

SEGMENT_REGION = ("segment", "region")
PRODUCT = ("product_id",)
CATALOGUE_GROUP = ("category", "sub_category")


def order_lines(spark: SparkSession, data_dir: str, columns=("order_date", "sales")) -> DataFrame:
    return read_order_lines(spark, table_path(data_dir, "order_lines"), columns)


def sales_series(spark: SparkSession, data_dir: str, keys=(), q=prep.CAP_QUANTILE) -> DataFrame:
    """Capped daily sales series of the order lines, per ``keys``."""
    lines = order_lines(spark, data_dir, ("order_date", "sales", *keys))
    return prep.prepare_order_series(lines, keys, q)


def prepare_daily_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The gap-free, capped daily sales series, written as a table; rejected lines
    are written to a quarantine table beside it."""
    reject_bad_order_dates(spark, data_dir, out_dir)
    return write_table(sales_series(spark, data_dir), "daily_sales", out_dir)


def parse_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = order_lines(spark, data_dir, ("row_id", "order_date"))
    return prep.parse_order_dates(lines).select("row_id", "order_date", "ds", "valid")


def reject_bad_order_dates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    lines = order_lines(spark, data_dir, ("row_id", "order_date"))
    rejects = prep.rejected_lines(lines).select("row_id", "order_date", "reason")
    return write_table(rejects, "order_date_rejects", out_dir)


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.daily_totals(prep.dated_lines(order_lines(spark, data_dir)), "sales")


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.fill_gaps(prep.daily_totals(prep.dated_lines(order_lines(spark, data_dir)), "sales").select("ds", "y"))


def upload_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return feat.preview(sales_series(spark, data_dir), (), n)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.calendar_features(sales_series(spark, data_dir))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.feature_matrix(sales_series(spark, data_dir))


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.monthly_totals(sales_series(spark, data_dir))


def month_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.month_profile(sales_series(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.weekday_profile(sales_series(spark, data_dir))


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.yoy_growth(sales_series(spark, data_dir))


def prepare_series_by_segment_region(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return write_table(sales_series(spark, data_dir, SEGMENT_REGION), "series_by_segment_region", out_dir)


def prepare_series_by_product(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return write_table(sales_series(spark, data_dir, PRODUCT), "series_by_product", out_dir)


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = order_lines(spark, data_dir, ("order_date", *SEGMENT_REGION))
    return prof.series_coverage(prep.dated_lines(lines), SEGMENT_REGION)


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.sales_kpis(sales_series(spark, data_dir, SEGMENT_REGION), SEGMENT_REGION)


def peak_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.peak_month(sales_series(spark, data_dir, SEGMENT_REGION), SEGMENT_REGION)


def weekend_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.calendar_uplift(sales_series(spark, data_dir, SEGMENT_REGION), prof.weekend(), SEGMENT_REGION)


def holiday_season_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.calendar_uplift(sales_series(spark, data_dir, SEGMENT_REGION), prof.holiday_season(), SEGMENT_REGION)


def product_uncapped(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = order_lines(spark, data_dir, ("order_date", "sales", "product_id"))
    return prep.prepare_uncapped(prep.dated_lines(lines), "sales", PRODUCT)


def quantile_threshold(spark: SparkSession, data_dir: str, q: float = prep.CAP_QUANTILE) -> DataFrame:
    return prep.quantile_threshold(product_uncapped(spark, data_dir), PRODUCT, q)


def approx_cap_thresholds(spark: SparkSession, data_dir: str, q: float = prep.CAP_QUANTILE) -> DataFrame:
    return prep.approx_cap_thresholds(product_uncapped(spark, data_dir), PRODUCT, q)


def product_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.series_sparsity(prep.with_cap(product_uncapped(spark, data_dir), PRODUCT), PRODUCT)


def category_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = order_lines(spark, data_dir, ("order_date", "sales", "product_id"))
    products = read_products(spark, table_path(data_dir, "products"), ("product_id", "category", "sub_category"))
    return prof.category_monthly_totals(lines, products)


def catalogue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capped daily series per (category, sub_category) of the catalogue; lines
    whose product is not in the catalogue form the NULL group."""
    lines = prep.dated_lines(order_lines(spark, data_dir, ("order_date", "sales", "product_id")))
    products = read_products(spark, table_path(data_dir, "products"), ("product_id", *CATALOGUE_GROUP))
    per_product = lines.groupBy("product_id", "ds").agg(F.sum(to_millionths(F.col("sales"))).alias("_amount"))
    grouped = (
        per_product.join(products, "product_id", "left")
        .groupBy(*CATALOGUE_GROUP, "ds")
        .agg(from_millionths(F.sum("_amount")).alias("y"))
    )
    filled = prep.fill_gaps(grouped, CATALOGUE_GROUP)
    return prep.with_cap(filled, CATALOGUE_GROUP).select(*CATALOGUE_GROUP, "ds", prep.capped(F.col("y"), F.col("cap")).alias("y"))
