"""Shards of near-equal size, from sampled splitters.

Rows are ordered by a hash of their text, so equal texts stay together.  Splitters come from a
sample in which a row's chance follows its size.  Each range's exact size is then summed, a range
that is overfull because of single heavy texts is subdivided, and ranges go to shards, the largest
first, always to the shard with the fewest bytes.  A text whose copies outweigh a share of a shard
is the only one spread over shards.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daycast.session import write_table

#: Key ranges per shard and sampled rows per range.  The splitters and the ranges' sums, the only
#: rows that reach the driver, number ``shards * RANGES`` and a few times that, whatever the input.
RANGES = 256
SAMPLES = 16
#: A range is overfull above this many times the mean range.
OVERFULL = 3


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes plus one, so that empty rows count too."""
    return F.octet_length(F.coalesce(text, F.lit(""))).cast("long") + 1


def assign_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row.

    ``slot`` counts from 0 without gaps inside a shard.  Null text counts as empty.  Rows that repeat
    an id each get a slot of their own.  An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = write_table(
        docs.select(
            F.col(id_col).alias("doc_id"),
            text_bytes(F.col(text_col)).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
        ),
        "shard_keys",
    )
    spark = docs.sparkSession
    total = rows.agg(F.sum("size")).first()[0] or 0
    units = shards * RANGES
    mean = max(total / units, 1)

    chance = F.least(F.lit(1.0), F.col("size") * SAMPLES / mean)
    sample = rows.filter(F.rand(11) < chance)
    shares = [i / units for i in range(1, units)]
    bounds = sample.agg(F.percentile_approx("key", shares, 100 * units)).first()[0] or []
    bounds = sorted(set(bounds))

    # A key's top bits name a cell; a cell holds the few splitters that fall into it.
    bits = max(1, units.bit_length())
    cell = lambda key: (key >> (64 - bits)) + (1 << (bits - 1))
    inside: dict[int, list[int]] = {}
    for bound in bounds:
        inside.setdefault(cell(bound), []).append(bound)
    below, cells = 0, []
    for i in range(1 << bits):
        cells.append((i, below, inside.get(i, [])))
        below += len(inside.get(i, []))
    cell_table = F.broadcast(spark.createDataFrame(cells, "cell int, below int, bounds array<long>"))
    in_cell = F.shiftright("key", 64 - bits).cast("int") + (1 << (bits - 1))
    passed = F.size(F.filter("bounds", lambda bound: bound < F.col("key")))
    ranged = rows.withColumn("cell", in_cell).join(cell_table, "cell")
    ranged = ranged.select("doc_id", "size", "text_crc32", "key", (F.col("below") + passed).alias("range"))

    sums = ranged.groupBy("range").agg(F.sum("size").alias("bytes"))
    overfull = [row[0] for row in sums.filter(F.col("bytes") > OVERFULL * mean).collect()]
    in_overfull = ranged.join(F.broadcast(spark.createDataFrame([(r,) for r in overfull], "range int")), "range")
    heavy = in_overfull.groupBy("key").agg(F.sum("size").alias("bytes")).filter(F.col("bytes") > mean).collect()
    # A heavy text's rows are dealt by id over parts of a mean range, so that no task numbers them all.
    share = max(total // shards, 1)
    sizes = dict(enumerate(size for _, size in heavy))
    split = [(key, i, int(-(-size // mean))) for i, (key, size) in enumerate(heavy)]
    heavy_table = F.broadcast(spark.createDataFrame(split, "key long, heavy int, parts long"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    unit = F.when(F.col("heavy").isNull(), F.struct(F.lit(-1).alias("heavy"), F.col("range").alias("part")))
    unit = unit.otherwise(F.struct(F.col("heavy"), part.alias("part")))
    placed = ranged.join(heavy_table, "key", "left").select("doc_id", "size", "text_crc32", unit.alias("unit"))

    filled = placed.groupBy("unit").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")).collect()
    # Parts of one text go to one shard, unless its copies outweigh a shard.
    bundles: dict[tuple[int, int], list] = {}
    for row in filled:
        text = row["unit"]["heavy"]
        bundles.setdefault((text, -1) if sizes.get(text, share + 1) <= share else tuple(row["unit"]), []).append(row)
    loads = [(0, shard, 0) for shard in range(shards)]
    plan = []
    for key, bundle in sorted(bundles.items(), key=lambda item: (-sum(row["bytes"] for row in item[1]), item[0])):
        load, shard, count = loads[0]
        for row in bundle:
            plan.append((row["unit"], shard, count))
            load, count = load + row["bytes"], count + row["n"]
        heapq.heapreplace(loads, (load, shard, count))
    plan_table = spark.createDataFrame(plan, "unit struct<heavy: int, part: int>, shard int, first long")
    in_unit = F.row_number().over(Window.partitionBy("unit").orderBy("doc_id", "text_crc32")) - 1
    numbered = placed.withColumn("place", in_unit).join(F.broadcast(plan_table), "unit")
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("place")).alias("slot"))
