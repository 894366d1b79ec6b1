"""Stored tables that are kept current by key and rewrite only the days that change.

A ``DayTable`` is a folder of Parquet files, one part for each day (or month, or year).  A commit writes
the rows of the days that changed and then a small index that says where each part's rows now lie.
Readers follow the newest complete index, so a commit that fails half way changes nothing and can be
repeated.  Nothing is overwritten; files that no index names any more are left for the owner to clear.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daycast.session import write_table
from daycast.sources.versions import new_version_path, written_versions

#: Characters of an ISO date that name the part a day lies in.
PART_LENGTH = {"day": 10, "month": 7, "year": 4}
INDEX_SCHEMA = "day date, folder string, changed long, covers long"


class DayTable:
    """A stored table with a date column ``day``, in parts of a ``unit`` each."""

    def __init__(self, spark: SparkSession, root: str, day: str = "ds", unit: str = "day") -> None:
        self.spark, self.root, self.day, self.length = spark, root.rstrip("/"), day, PART_LENGTH[unit]
        self._read_index: tuple[str, list] = ("", [])

    def _part(self, day: date | None) -> str:
        return str(day)[: self.length]

    def _commits(self) -> list[tuple[int, str]]:
        return written_versions(self.spark, f"{self.root}/index")

    def index(self) -> list:
        """A row for each day ever stored: the folder of its rows, if it has any, and the commit that changed it."""
        commits = self._commits()
        # An index never changes, so it is read once.
        if commits and commits[-1][1] != self._read_index[0]:
            path = commits[-1][1]
            self._read_index = path, self.spark.read.schema(INDEX_SCHEMA).parquet(path).collect()
        return self._read_index[1]

    @property
    def version(self) -> int:
        """The number of the last commit, 0 for a table without any."""
        return max((number for number, _ in self._commits()), default=0)

    @property
    def covers(self) -> int:
        """The version of its source that the table reflects, as told at the last commit."""
        return max((row["covers"] for row in self.index()), default=0)

    def days_after(self, version: int) -> set[date | None]:
        """Days that commits after ``version`` changed, those left without rows included."""
        return {row["day"] for row in self.index() if row["changed"] > version}

    def read(self, days: Collection[date | None] | None = None) -> DataFrame | None:
        """The stored rows, of all days or of some; None if nothing is stored for them."""
        index = [row for row in self.index() if row["folder"] and (days is None or row["day"] in days)]
        paths = sorted({f"{self.root}/rows/{row['folder']}/part={self._part(row['day'])}" for row in index})
        if not paths:
            return None
        rows = self.spark.read.parquet(*paths)
        return rows if days is None else rows.filter(self._among(days))

    def _among(self, days: Collection[date | None]) -> Column:
        found = F.coalesce(F.col(self.day).isin([day for day in days if day is not None]), F.lit(False))
        return found | F.col(self.day).isNull() if None in days else found

    def replace(self, rows: DataFrame, days: Collection[date | None], covers: int = 0) -> None:
        """Put ``rows`` in place of all stored rows of ``days``; other days stay as they are."""
        index = self.index()
        parts = {self._part(day) for day in days}
        beside = {row["day"] for row in index if self._part(row["day"]) in parts} - set(days)
        kept = self.read(beside) if beside else None
        rows = rows if kept is None else rows.unionByName(kept)
        folder = uuid.uuid4().hex
        part = F.coalesce(F.substring(F.col(self.day).cast("string"), 1, self.length), F.lit(self._part(None)))
        # Large parts are split over several files, small ones share a task.
        rows.withColumn("part", part).hint("rebalance", "part").write.partitionBy("part").parquet(f"{self.root}/rows/{folder}")
        written = self.spark.read.schema(rows.select(self.day).schema).parquet(f"{self.root}/rows/{folder}")
        filled = {row[0] for row in written.distinct().collect()}
        number = self.version + 1
        covers = max([covers, *(row["covers"] for row in index)])
        changed = {row["day"]: row["changed"] for row in index}
        entries = [(row["day"], row["folder"], row["changed"], covers) for row in index if self._part(row["day"]) not in parts]
        entries += [(day, folder if day in filled else None, changed[day], covers) for day in beside]
        entries += [(day, folder if day in filled else None, number, covers) for day in days]
        self.spark.createDataFrame(entries, INDEX_SCHEMA).coalesce(1).write.parquet(new_version_path(f"{self.root}/index", number))


def newest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row of each key, the one that is greatest in ``order``."""
    best = F.max_by(F.struct(*rows.columns), F.struct(*order))
    return rows.groupBy(*keys).agg(best.alias("_best")).select("_best.*")


def merge_newest(table: DayTable, changes: DataFrame, keys: Sequence[str], order: Sequence[str]) -> None:
    """Bring ``table``, which holds one row of each key, up to date with ``changes``.

    A change counts if it is greater in ``order`` than the stored row of its key.  So the result
    depends neither on how changes are dealt over merges nor on repeats.  Deletes must be stored as
    rows of their own, or an older change that arrives later would bring the record back.  A record
    may move to another day, unless the day belongs to its key; then only the days at hand are read.
    """
    at_hand = {row[0] for row in changes.select(table.day).distinct().collect()} if table.day in keys else None
    changes, stored = newest(changes, keys, order), table.read(at_hand)
    if stored is not None:
        known = stored.select(*[F.col(key).alias(f"_{key}") for key in keys], F.struct(*order).alias("_order"), F.col(table.day).alias("_day"))
        same = reduce(and_, (F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys))
        changes = changes.join(known, same, "left").filter(F.col("_order").isNull() | (F.struct(*order) > F.col("_order")))
        changes = changes.select(*stored.columns, "_day", F.col("_order").isNotNull().alias("_moved"))
    else:
        changes = changes.withColumns({"_day": F.lit(None).cast("date"), "_moved": F.lit(False)})
    changes = write_table(changes, "newer_rows")
    both = changes.select(table.day).union(changes.filter("_moved").select("_day")).distinct()
    days = {row[0] for row in both.collect()}
    if not days:
        return
    changes, before = changes.drop("_day", "_moved"), table.read(days)
    table.replace(changes if before is None else newest(before.unionByName(changes), keys, order), days)


def refresh(target: DayTable, source: DayTable, summarise: Callable[[DataFrame], DataFrame]) -> None:
    """Sum up again the days of ``source`` that changed since ``target`` was last refreshed.

    ``target`` remembers how far it has come, so a refresh that was interrupted is made up for.
    """
    days = source.days_after(target.covers)
    if days:
        rows = source.read(days)
        target.replace(summarise(source.read().limit(0) if rows is None else rows), days, covers=source.version)
