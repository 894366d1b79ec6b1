"""Joins on series keys where a NULL key is a series of its own."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def join_on_keys(left: DataFrame, right: DataFrame, keys: tuple[str, ...] | list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` with NULL equal to NULL; the key columns appear once."""
    keys = list(keys)
    if not keys:
        raise ValueError("join_on_keys needs at least one key column")
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys])
    joined = left.join(renamed, cond, how)
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        from pyspark.sql import functions as F

        for k in keys:
            joined = joined.withColumn(k, F.coalesce(F.col(k), F.col(f"__r_{k}")))
    return joined.drop(*[f"__r_{k}" for k in keys])
