"""Helpers for work on groups of rows: whole groups per batch, size-checked joins, components."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daycast.session import write_table

#: Rows of at most three numbers that may be broadcast: about 50 MB.
BROADCAST_ROWS = 1_000_000
#: Rows of one group that a task compares with each other, half from either block.
BLOCK = 5_000


def join_counted(rows: DataFrame, few: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Join, broadcasting ``few`` (a stored table of a few numbers a row) only if it is small."""
    return rows.join(F.broadcast(few) if few.count() <= BROADCAST_ROWS else few, on, how)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups from batches sorted by ``key``, with the bounds of each group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        if held and held[-1][key][-1].as_py() == keys[-1]:
            held.append(batch)
            continue
        last = int(np.searchsorted(keys, keys[-1]))
        held.append(batch.slice(0, last))
        yield from _bounded(held, key)
        held = [batch.slice(last)]
    yield from _bounded(held, key)


def _bounded(parts: list[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    parts = [part for part in parts if part.num_rows]
    if parts:
        table = pa.Table.from_batches(parts).combine_chunks()
        keys = table[key].to_numpy()
        yield table, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def release_memory() -> None:
    """Give what a worker has freed back to the machine; the worker lives on for other jobs."""
    pa.default_memory_pool().release_unused()
    # Only the GNU C library keeps freed memory that it can be asked for.
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def in_blocks(rows: DataFrame, group: Column, members: Column, row: str) -> DataFrame:
    """Rows with a ``cell`` to group by, such that every two rows of a group meet in one.

    A group of up to ``BLOCK`` rows is a cell.  A larger one is cut into blocks by a hash of ``row``,
    and each pair of blocks becomes a cell, so that many tasks share its pairs.
    """
    blocks = F.when(members <= BLOCK, 1).otherwise(F.ceil(members * 2 / BLOCK)).cast("int")
    rows = rows.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64(row, F.lit(1)), "blocks").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cell = F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other"))
    return rows.withColumn("cell", cell).drop("blocks", "block", "other")


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges (a, b)``; the component is its smallest node.

    Alternates two rounds until nothing changes: every node tells its larger neighbours, then its
    smaller ones, about the smallest node it knows.  The number of rounds grows with the logarithm
    of the longest chain.  Each round is a stored table, so a lost executor costs one round.
    """
    stars = write_table(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = _mark(stars)
    while True:
        # A node that is its own smallest keeps its larger neighbours; others hand theirs on.
        told = _with_lowest(stars.union(stars.select("b", "a"))).filter("b > a")
        large = write_table(told.select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct(), "links")
        handed = _with_lowest(large)
        small = handed.select("a", F.col("low").alias("b")).union(handed.select(F.col("b").alias("a"), F.col("low").alias("b")))
        stars = write_table(small.filter("a <> b").distinct(), "links")
        before, mark = mark, _mark(stars)
        if mark == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )


def _with_lowest(links: DataFrame) -> DataFrame:
    """Links with the smallest neighbour of ``a`` as ``low``.

    The smallest neighbours are stored first.  The join then reads nothing but plain exchanges, and
    adaptive execution can split the links of a node that has very many.
    """
    return links.join(write_table(links.groupBy("a").agg(F.min("b").alias("low")), "lowest"), "a")


def _mark(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
