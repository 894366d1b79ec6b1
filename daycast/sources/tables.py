"""Parquet readers with explicit schemas.

Parquet binds an explicit schema by column name, so each reader names exactly
the columns the jobs use: the scan reads only those columns, and a missing or
retyped column fails at the read instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDER_LINES_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("ship_date", T.StringType()),
        T.StructField("ship_mode", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("sales", T.DoubleType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("profit", T.DoubleType()),
    ]
)

TILL_REPORTS_SCHEMA = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("till_no", T.IntegerType()),
        T.StructField("business_date", T.DateType()),
        T.StructField("net_sales", T.DoubleType()),
        T.StructField("txn_count", T.IntegerType()),
        T.StructField("closed_at", T.TimestampNTZType()),
    ]
)

ORDER_FEED_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("op", T.StringType()),
        T.StructField("line_key", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("order_ts", T.TimestampNTZType()),
        T.StructField("region", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("sales", T.DoubleType()),
    ]
)

STORES_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("store_code", T.StringType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("open_date", T.DateType()),
        T.StructField("close_date", T.DateType()),
    ]
)

PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("list_price", T.DoubleType()),
        T.StructField("launch_date", T.DateType()),
        T.StructField("is_active", T.BooleanType()),
    ]
)


def _subset(schema: T.StructType, columns: tuple[str, ...] | None) -> T.StructType:
    if not columns:
        return schema
    by_name = {f.name: f for f in schema.fields}
    return T.StructType([by_name[c] for c in columns])


def _read(spark: SparkSession, path: str, schema: T.StructType, columns) -> DataFrame:
    return spark.read.schema(_subset(schema, columns)).parquet(path)


def read_order_lines(spark: SparkSession, path: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    return _read(spark, path, ORDER_LINES_SCHEMA, columns)


def read_till_reports(spark: SparkSession, path: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    return _read(spark, path, TILL_REPORTS_SCHEMA, columns)


def read_order_feed(spark: SparkSession, path: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    return _read(spark, path, ORDER_FEED_SCHEMA, columns)


def read_stores(spark: SparkSession, path: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    return _read(spark, path, STORES_SCHEMA, columns)


def read_products(spark: SparkSession, path: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    return _read(spark, path, PRODUCTS_SCHEMA, columns)


def table_path(data_dir: str, name: str) -> str:
    """Path of a named parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
