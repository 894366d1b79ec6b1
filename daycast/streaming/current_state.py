"""Totals kept current from a stream of record versions.

Each trigger merges its events into a stored table with the current version of every record, and then
sums up again only the days that changed.  Both steps are plain DataFrame work, and both may be
repeated: an event that was merged before changes nothing, and the totals remember how far they have
come.  So a stop or a replayed trigger neither loses nor repeats an event.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from daycast.sources.day_table import DayTable, merge_newest, refresh


class CurrentTotals:
    """``foreachBatch`` sink: the current ``records`` and the ``totals`` that ``summarise`` makes of them.

    A record is known by ``keys``; its version greatest in ``order`` is current.  Both tables have the
    date column ``day``; ``unit`` (day, month or year) is what a part of the records spans.
    """

    def __init__(self, out_dir: str, keys: Sequence[str], order: Sequence[str], summarise: Callable[[DataFrame], DataFrame], day: str = "ds", unit: str = "day") -> None:
        self.out_dir, self.keys, self.order, self.summarise, self.day, self.unit = out_dir.rstrip("/"), keys, order, summarise, day, unit

    def records(self, spark: SparkSession) -> DayTable:
        return DayTable(spark, f"{self.out_dir}/records", self.day, self.unit)

    def totals(self, spark: SparkSession) -> DayTable:
        return DayTable(spark, f"{self.out_dir}/totals", self.day, unit="month")

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        records = self.records(events.sparkSession)
        merge_newest(records, events, self.keys, self.order)
        refresh(self.totals(events.sparkSession), records, self.summarise)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """The totals as they stand; ``schema`` is for the case that there are none."""
        rows = self.totals(spark).read()
        return spark.createDataFrame([], schema) if rows is None else rows
