"""The table that is kept current by key, on made-up changes."""

from __future__ import annotations

import random
import uuid
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from daycast.session import output_root
from daycast.sources.day_table import DayTable, merge_newest, refresh

SCHEMA = "id long, version int, ds date, amount long"


def made_up_changes(rng: random.Random) -> list[tuple]:
    """Versions of 60 records over 20 days; some records move to another day, some days are null."""
    rows = []
    for record in range(60):
        day = date(2023, 1, 25) + timedelta(days=rng.randrange(20))
        for version in range(1, rng.randint(2, 5)):
            day = None if rng.random() < 0.05 else day if day and rng.random() < 0.9 else date(2023, 2, 1)
            rows.append((record, version, day, rng.choice([None, 5, 7])))
    return rows + rng.sample(rows, 20)


@pytest.mark.parametrize("unit", ["day", "month"])
def test_any_order_of_changes_gives_the_newest_rows_and_their_sums(spark, unit):
    rng = random.Random(6)
    rows = made_up_changes(rng)
    newest = {}
    for row in sorted(rows, key=lambda row: row[1]):
        newest[row[0]] = row
    sums: dict = {}
    for _, _, day, amount in newest.values():
        if amount is not None:
            sums[day] = sums.get(day, 0) + amount
    rng.shuffle(rows)
    root = f"{output_root(spark)}/{uuid.uuid4().hex}"
    table, totals = DayTable(spark, f"{root}/rows", unit=unit), DayTable(spark, f"{root}/totals", unit="year")
    add_up = lambda rows: rows.filter("amount is not null").groupBy("ds").agg(F.sum("amount").alias("amount"))
    for part, refreshed in ((rows[:50], True), (rows[50:90], False), (rows[90:], True), (rows[:50], False)):
        merge_newest(table, spark.createDataFrame(part, SCHEMA), ["id"], ["version"])
        if refreshed:
            refresh(totals, table, add_up)
    assert {row["id"]: tuple(row) for row in table.read().collect()} == newest
    assert {row["ds"]: row["amount"] for row in totals.read().collect()} == sums
    before = table.version, totals.version
    merge_newest(table, spark.createDataFrame(rows, SCHEMA), ["id"], ["version"])
    refresh(totals, table, add_up)
    assert (table.version, totals.version) == before


def test_only_changed_days_are_written_again(spark):
    table = DayTable(spark, f"{output_root(spark)}/{uuid.uuid4().hex}")
    days = [date(2023, 1, 1), date(2023, 1, 2), date(2023, 1, 3)]
    merge_newest(table, spark.createDataFrame([(i, 1, day, 1) for i, day in enumerate(days)], SCHEMA), ["id"], ["version"])
    first = {row["day"]: row["folder"] for row in table.index()}
    merge_newest(table, spark.createDataFrame([(1, 2, days[2], 4), (0, 0, days[0], 9)], SCHEMA), ["id"], ["version"])
    second = {row["day"]: row["folder"] for row in table.index()}
    assert second[days[0]] == first[days[0]] and second[days[1]] is None and second[days[2]] != first[days[2]]
    assert table.days_after(1) == {days[1], days[2]}
    assert sorted(tuple(row) for row in table.read(days[1:]).collect()) == [(1, 2, days[2], 4), (2, 1, days[2], 1)]


def test_an_unfinished_commit_is_not_read(spark):
    table = DayTable(spark, f"{output_root(spark)}/{uuid.uuid4().hex}")
    assert table.read() is None and table.version == 0
    rows = spark.createDataFrame([(1, 1, date(2023, 1, 1), 1)], SCHEMA)
    rows.withColumn("part", F.lit("2023-01-01")).write.partitionBy("part").parquet(f"{table.root}/rows/unfinished")
    assert table.read() is None
    table.replace(rows, [date(2023, 1, 1)])
    assert table.read().count() == 1
