"""Exact copies: find equal texts by sorting all documents by content.

Spark samples splitters and range-partitions the rows by the first characters and the digest of the
normalised text, then sorts each range on disk if need be.  Equal texts lie next to each other, and
neighbours are compared in full.  Texts so frequent that they would overfill a range are found in a
sample first; their rows are told apart by digest and stay where they are, only their counts move.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows sampled to find very frequent texts, and how often such a text turns up in the sample: one in
#: 10,000 rows.  So at most 10,000 texts count as frequent, however large the table is.
SAMPLE_ROWS = 500_000
FREQUENT = 50


def mark_exact_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalise: Callable[[Column], Column] = lambda text: text,
    keep: str = "smallest",
) -> DataFrame:
    """Every row as struct ``row``, with ``keep_id, group_size, kept, text_sha256``.

    Null text counts as empty.  Of the rows with equal normalised text, the one with the smallest
    (or largest) id is kept; of rows that repeat that id too, exactly one.  A null id is kept only
    if its group has no other.
    """
    pick, order = (F.min, F.asc_nulls_last) if keep == "smallest" else (F.max, F.desc_nulls_last)
    text = normalise(F.coalesce(F.col("row")[text_col], F.lit("")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    rows = rows.select("row", F.col("row")[id_col].alias("id"), F.sha2(text.cast("binary"), 256).alias("text_sha256"))

    sample = rows.select("text_sha256").sample(min(1.0, SAMPLE_ROWS / max(docs.count(), 1)), seed=7)
    frequent = sample.groupBy("text_sha256").count().filter(F.col("count") >= FREQUENT)
    digests = [digest for digest, _ in frequent.collect()]
    hot = F.broadcast(docs.sparkSession.createDataFrame([(d,) for d in digests], "text_sha256 string"))

    by_text = Window.partitionBy("start", "text_sha256", text)
    ranges = rows.join(hot, "text_sha256", "left_anti").withColumn("start", F.substring(text, 1, 16))
    marked = ranges.repartitionByRange("start", "text_sha256").select(
        "row",
        pick("id").over(by_text).alias("keep_id"),
        F.count(F.lit(1)).over(by_text).alias("group_size"),
        (F.row_number().over(by_text.orderBy(order("id"))) == 1).alias("kept"),
        "text_sha256",
    )
    if not digests:
        return marked

    copies = rows.join(hot, "text_sha256")
    groups = copies.groupBy("text_sha256").agg(pick("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    copies = copies.join(F.broadcast(groups), "text_sha256")
    is_best = F.col("id").eqNullSafe(F.col("keep_id"))
    once = F.row_number().over(Window.partitionBy("text_sha256").orderBy("id")) == 1
    parts = [copies.filter(is_best).withColumn("kept", once), copies.filter(~is_best).withColumn("kept", F.lit(False))]
    for part in parts:
        marked = marked.unionByName(part.select(*marked.columns))
    return marked


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """The rows of ``docs`` that stay, with its columns."""
    return mark_exact_copies(docs, id_col, text_col, keep=keep).filter("kept").select("row.*")
