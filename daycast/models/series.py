"""Models of single series: pandas functions over one series at a time, spread over the executors."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daycast.session import ship_package


def key_fields(df: DataFrame, keys: Sequence[str]) -> list[T.StructField]:
    return [df.schema[name] for name in keys]


def _spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows dealt by series.  A fit takes long for its few bytes, so small tables are spread as well."""
    spark = df.sparkSession
    parts = max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(parts, *keys)


def _single(df: DataFrame) -> DataFrame:
    """A single series: one group holds one row per day of it."""
    return df.withColumn("_series", F.lit(0))


def each_series(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType) -> DataFrame:
    """``fn`` of the rows of each series."""
    ship_package(df.sparkSession)
    if keys:
        return _spread(df, keys).groupBy(*keys).applyInPandas(fn, schema)
    return _single(df).groupBy("_series").applyInPandas(lambda p: fn(p.drop(columns=["_series"])), schema)


def each_series_with(
    df: DataFrame, other: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: T.StructType
) -> DataFrame:
    """``fn`` of the rows that each series has in both tables."""
    ship_package(df.sparkSession)
    if keys:
        pairs = _spread(df, keys).groupBy(*keys).cogroup(_spread(other, keys).groupBy(*keys))
        return pairs.applyInPandas(fn, schema)
    drop = lambda p: p.drop(columns=["_series"])
    pairs = _single(df).groupBy("_series").cogroup(_single(other).groupBy("_series"))
    return pairs.applyInPandas(lambda p, q: fn(drop(p), drop(q)), schema)
