"""The feed merged into stored tables, in one go, in halves and as a stream."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from conftest import data_dir
from daycast.operators.feed import live_lines, live_totals, watermark_accepted
from daycast.plans import feed, feed_sql
from daycast.session import output_root
from daycast.sources.tables import read_order_feed, table_path
from daycast.streaming import jobs


def new_folder(spark) -> str:
    return f"{output_root(spark)}/{uuid.uuid4().hex}"


def as_set(rows) -> set:
    return {tuple(row) for row in rows.collect()}


@pytest.fixture(scope="module")
def changes(spark):
    return read_order_feed(spark, table_path(data_dir("odd"), "order_feed"))


def test_halves_in_either_order_equal_the_whole(spark, changes):
    expected = as_set(live_lines(changes))
    early = F.col("batch_id") < changes.agg(F.percentile("batch_id", 0.5)).first()[0]
    for halves in ([early, ~early], [~early, early, ~early]):
        folder = new_folder(spark)
        for half in halves:
            table = feed.merge_feed_lines(spark, changes.filter(half), folder)
        rows = table.read().where("op <> 'D'").select(*live_lines(changes).columns)
        assert as_set(rows) == expected and rows.count() == len(expected)


def test_merging_again_changes_nothing(spark):
    folder, path = new_folder(spark), data_dir("odd")
    for _ in range(2):
        assert_same(feed.merge_feed_into_series(spark, path, folder), feed_sql.MERGED_SERIES_SQL, path)
        assert_same(feed.feed_latest_lines(spark, path, folder), feed_sql.CURRENT_LINES_SQL, path)


def land(rows, folder: str, parts: list) -> None:
    for part in parts:
        rows.filter(part).coalesce(1).write.mode("append").parquet(folder)


def test_a_stopped_stream_resumes_to_the_same_totals(spark, changes):
    landing, out, checkpoint = (new_folder(spark) for _ in range(3))
    part = F.pmod(F.xxhash64("event_id"), F.lit(3))
    land(changes, landing, [part == 0])
    jobs.stream_feed_totals(spark, landing, out, checkpoint)
    land(changes, landing, [part == 1, part == 2])
    totals = jobs.stream_feed_totals(spark, landing, out, checkpoint)
    assert as_set(totals.select("ds", "region", "sales", "n_lines")) == as_set(live_totals(live_lines(changes), "region").select("ds", "region", "sales", "n_lines"))


def test_a_load_batch_split_over_triggers_has_one_limit(spark, changes):
    landing, out, checkpoint = (new_folder(spark) for _ in range(3))
    middle = changes.agg(F.percentile("batch_id", 0.5)).first()[0] // 1
    cut = F.pmod(F.xxhash64("event_id"), F.lit(2)) == 0
    # The middle load batch arrives in two files, its second part with the later batches.
    land(changes, landing, [(F.col("batch_id") < middle) | ((F.col("batch_id") == middle) & cut)])
    jobs.stream_watermarked_totals(spark, landing, out, checkpoint)
    land(changes, landing, [(F.col("batch_id") > middle) | ((F.col("batch_id") == middle) & ~cut)])
    jobs.stream_watermarked_totals(spark, landing, out, checkpoint)
    late = watermark_accepted(changes).where("not accepted").select("event_id").distinct()
    assert as_set(jobs.late_events(spark, out).select("event_id")) == as_set(late)


def test_made_up_batch_cut_in_two_is_judged_by_earlier_batches(spark):
    columns = "event_id long, batch_id long, order_ts string"
    rows = [(1, 1, "2023-01-01 00:00:00"), (2, 2, "2023-01-09 00:00:00"), (3, 2, "2023-01-02 00:00:00"), (4, 3, "2023-01-02 00:00:00")]
    made = spark.createDataFrame(rows, columns).withColumn("order_ts", F.to_timestamp_ntz("order_ts"))
    for field in jobs.ORDER_FEED_SCHEMA.fields:
        if field.name not in made.columns:
            made = made.withColumn(field.name, F.lit(None).cast(field.dataType))
    out = new_folder(spark)
    sink = jobs.LatenessSplitSink(out)
    for trigger, ids in enumerate([[1, 2], [3, 4]]):
        sink(made.filter(F.col("event_id").isin(ids)), trigger)
    assert as_set(jobs.late_events(spark, out).select("event_id")) == {(4,)}
