"""The order export as it arrives: a Latin-1 CSV with a header row.

Columns are bound by the names in the header, not by position, so the files of an
export may have their columns in different orders, or extra columns.  One pass
over the text finds each file's header; files with the same header are then read
together with an explicit schema (known columns typed, others kept as text), and
no schema is inferred from the data.  Quoted fields may hold commas, doubled
quotes and line breaks; a header may not hold line breaks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daycast.sources.tables import ORDER_LINES_SCHEMA

EXPORT_COLUMNS = ("row_id", "order_date", "segment", "region", "product_id", "product_name", "sales")
REQUIRED_COLUMNS = ("order_date", "sales")
ENCODING = "ISO-8859-1"


def _options(encoding: str) -> dict[str, str]:
    return {"header": "true", "encoding": encoding, "multiLine": "true", "quote": '"', "escape": '"', "mode": "FAILFAST"}


def _files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files under ``path``, those with the same header line together."""
    lines = spark.read.text(path).select(
        "value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("place")
    )
    headers = lines.where("file_block_start = 0").groupBy("file_path").agg(F.min_by("value", "place").alias("header"))
    alike = headers.groupBy("header").agg(F.collect_list("file_path").alias("files")).collect()
    return [[unquote(file) for file in row["files"]] for row in alike]


def _read_named(
    spark: SparkSession, path: str, columns: dict[str, T.DataType], required: Sequence[str], encoding: str
) -> DataFrame:
    """``columns`` of all files under ``path``; NULL where a file lacks one that is not ``required``."""
    parts = []
    for files in _files_by_header(spark, path):
        reader = spark.read.options(**_options(encoding))
        header = reader.csv(files).columns
        missing = [c for c in required if c not in header]
        if missing:
            raise ValueError(f"{files[0]} lacks required column(s) {', '.join(missing)}; its header has {', '.join(header)}")
        rows = reader.schema(T.StructType([T.StructField(name, columns.get(name, T.StringType())) for name in header])).csv(files)
        out = []
        for name, kind in columns.items():
            value = rows[f"`{name}`"] if name in header else F.lit(None).cast(kind)
            out.append((F.when(value != "", value) if isinstance(kind, T.StringType) else value).alias(name))
        parts.append(rows.select(*out))
    if not parts:
        raise ValueError(f"no file under {path} has a header")
    return reduce(DataFrame.unionByName, parts)


def read_order_export(
    spark: SparkSession, path: str, columns: tuple[str, ...] = EXPORT_COLUMNS, encoding: str = ENCODING
) -> DataFrame:
    """Rows of the export with ``columns`` typed as in the order-line table; empty
    fields read as NULL.  Fails when a file's header lacks a required column."""
    types = {f.name: f.dataType for f in ORDER_LINES_SCHEMA.fields}
    return _read_named(spark, path, {name: types.get(name, T.StringType()) for name in columns}, REQUIRED_COLUMNS, encoding)


def read_sales_export(spark: SparkSession, path: str, date_col: str, value_col: str, encoding: str = ENCODING) -> DataFrame:
    """The date text and the amounts of an export with column names of the user's own.  Fails when a
    file lacks either."""
    return _read_named(spark, path, {date_col: T.StringType(), value_col: T.DoubleType()}, (date_col, value_col), encoding)
