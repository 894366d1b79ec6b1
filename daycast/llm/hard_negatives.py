"""Hard negatives: rows of other labels that score nearly as high as an anchor's own positives.

All vectors are stored in blocks along a Hilbert curve, label by label, with a zone map: the least and
greatest value of every component.  From these alone, interval arithmetic bounds the inner products of
an anchor with all rows of a block.  Blocks whose bounds miss all of an anchor's score windows, or lie
below rows that a window is sure to hold, are not read.

The anchors are a stated set of rows.  They are searched for in groups, and the blocks that a group
needs are dealt over ``SLICES`` tasks; each keeps only the best few rows of every window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daycast.llm.groups import release_memory
from daycast.session import ship_package, write_table

#: Rows of a block, and bits of each component that place a vector on the curve.
BLOCK_ROWS = 1024
CURVE_BITS = 3
#: Anchors searched for together, on average, and tasks that share the blocks of one such group.
GROUP = 2048
SLICES = 16
#: Beyond any score.
FAR = 1 << 62


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on a Hilbert curve, as rows of bytes, of grid cells with ``bits`` bits a dimension."""
    axes = cells.T.astype(np.int64).copy()
    step = 1 << (bits - 1)
    while step > 1:
        low = step - 1
        for axis in axes:
            flip = (axis & step) > 0
            swap = np.where(flip, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(flip, low, swap)
            axis ^= swap
        step >>= 1
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turn, step = np.zeros(axes.shape[1], np.int64), 1 << (bits - 1)
    while step > 1:
        turn ^= np.where(axes[-1] & step, step - 1, 0)
        step >>= 1
    axes ^= turn
    planes = [(axes >> bit & 1).T for bit in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes, axis=1).astype(bool), axis=1)


def _matrix(vectors: pa.Array, width: int, kind: type = np.int64) -> np.ndarray:
    """List values as rows of a matrix, short ones filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width), kind)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def _lists(matrix: np.ndarray) -> pa.ListArray:
    bounds = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(matrix.ravel()))


def _on_curve(rows: DataFrame, width: int, extent: int) -> DataFrame:
    """``id, label, vector, block``: rows in curve order, label by label, cut into blocks."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = (_matrix(batch["vector"], width) + extent) * (1 << CURVE_BITS) // (2 * extent + 1)
            keys = [key.tobytes() for key in hilbert_keys(cells, CURVE_BITS)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())], names=[*batch.schema.names, "curve"])

    placed = write_table(rows.mapInArrow(place, "id long, label long, vector array<long>, curve binary"), "placed_vectors")
    ordered = placed.repartitionByRange("label", "curve", "id").sortWithinPartitions("label", "curve", "id").drop("curve")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, seen = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            blocks = first + (seen + np.arange(batch.num_rows)) // BLOCK_ROWS
            seen += batch.num_rows
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(blocks)], names=[*batch.schema.names, "block"])

    return write_table(ordered.mapInArrow(cut, "id long, label long, vector array<long>, block long"), "vector_blocks")


def _zone_maps(blocks: DataFrame, width: int) -> DataFrame:
    """``block, members, label_low, label_high, low, high`` of each stored run of a block's rows."""

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            block, label = batch["block"].to_numpy(), batch["label"].to_numpy()
            starts = np.concatenate([[0], np.flatnonzero(np.diff(block)) + 1])
            values = _matrix(batch["vector"], width)
            low, high = np.minimum.reduceat(values, starts), np.maximum.reduceat(values, starts)
            labels = [pa.array(np.minimum.reduceat(label, starts)), pa.array(np.maximum.reduceat(label, starts))]
            members = pa.array(np.diff(np.append(starts, len(block))))
            columns = [pa.array(block[starts]), members, *labels, _lists(low), _lists(high)]
            yield pa.RecordBatch.from_arrays(columns, names=["block", "members", "label_low", "label_high", "low", "high"])

    return blocks.mapInArrow(sum_up, "block long, members long, label_low long, label_high long, low array<long>, high array<long>")


class _Anchors:
    """One group's anchors, and what every window already holds for sure: scores of at least ``floor``."""

    def __init__(self, rows: pa.Table, width: int, kind: type) -> None:
        self.ids, self.labels = (rows[name].to_numpy()[:, None] for name in ("id", "label"))
        self.vectors = _matrix(rows["vector"].combine_chunks(), width, kind)
        windows = len(rows["lows"][0])
        self.floor = _matrix(rows["lows"].combine_chunks(), windows)
        self.high = _matrix(rows["highs"].combine_chunks(), windows)


def _needed(anchors: _Anchors, zones: pa.RecordBatch, width: int, same: bool, wanted: int) -> np.ndarray:
    """Which blocks may hold rows that a window wants; raises the windows' floors where bounds allow."""
    low, high = _matrix(zones["low"], width, anchors.vectors.dtype), _matrix(zones["high"], width, anchors.vectors.dtype)
    up, down = np.maximum(anchors.vectors, 0), np.minimum(anchors.vectors, 0)
    most, least = up @ high.T + down @ low.T, up @ low.T + down @ high.T
    label_low, label_high = zones["label_low"].to_numpy(), zones["label_high"].to_numpy()
    inside = (label_low <= anchors.labels) & (anchors.labels <= label_high)
    alone = inside & (label_low == label_high)
    some, every = (inside, alone) if same else (~alone, ~inside)
    # A block of more eligible rows than wanted, all inside the window, sets a floor; one may be the anchor.
    every = every & (zones["members"].to_numpy() > wanted)
    needed = np.zeros(zones.num_rows, bool)
    for window in range(anchors.floor.shape[1]):
        floor, roof = anchors.floor[:, window], anchors.high[:, window, None]
        sure = every & (least >= floor[:, None]) & (most <= roof)
        np.maximum(floor, np.where(sure, least, -FAR).max(1).astype(np.int64), out=floor)
        needed |= (some & (most >= floor[:, None]) & (least <= roof)).any(0)
    return needed


class _Found:
    """The best few rows of every window so far: highest scores first, then smallest ids."""

    def __init__(self, anchors: _Anchors, same: bool, wanted: int) -> None:
        self.anchors, self.same, self.wanted = anchors, same, wanted
        self.window, self.score, self.id = (np.empty(0, np.int64) for _ in range(3))

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        anchors = self.anchors
        scores = anchors.vectors @ vectors.T
        fits = ((labels == anchors.labels) == self.same) & (ids != anchors.ids)
        windows = anchors.floor.shape[1]
        found = [(self.window, self.score, self.id)]
        for window in range(windows):
            hit = fits & (scores >= anchors.floor[:, window, None]) & (scores <= anchors.high[:, window, None])
            anchor, row = np.nonzero(hit)
            found.append((anchor * windows + window, scores[anchor, row].astype(np.int64), ids[row]))
        window, score, id_ = (np.concatenate(parts) for parts in zip(*found))
        order = np.lexsort((id_, -score, window))
        window, score, id_ = window[order], score[order], id_[order]
        first = np.searchsorted(window, window)
        place = np.arange(len(window)) - first
        full = place == self.wanted - 1
        anchors.floor.reshape(-1)[window[full]] = score[full]
        kept = place < self.wanted
        self.window, self.score, self.id = window[kept], score[kept], id_[kept]

    def rows(self) -> pa.RecordBatch:
        anchor, window = np.divmod(self.window, self.anchors.floor.shape[1])
        columns = [self.anchors.ids[anchor, 0], window, self.id, self.score]
        return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=["anchor_id", "window", "id", "score"])


def _after_anchors(batches: Iterator[pa.RecordBatch], width: int, kind: type) -> Iterator[tuple[_Anchors, pa.RecordBatch]]:
    """The other rows of each cell, with its anchors; these come first in a cell."""
    cell, heads, anchors = None, [], None
    for batch in batches:
        keys, is_anchor = batch["cell"].to_numpy(), batch["is_anchor"].to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((np.diff(keys) != 0) | (np.diff(is_anchor.astype(np.int8)) != 0)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            if start == end:
                continue
            part = batch.slice(start, end - start)
            if keys[start] != cell:
                cell, heads, anchors = keys[start], [], None
            if is_anchor[start]:
                heads.append(part)
                continue
            if anchors is None and heads:
                anchors = _Anchors(pa.Table.from_batches(heads), width, kind)
            if anchors is not None:
                yield anchors, part


def _search(anchors: DataFrame, blocks: DataFrame, zones: DataFrame, groups: int, width: int, kind: type, same: bool, wanted: int) -> DataFrame:
    """``anchor_id, window, id, score, rank``: the first rows of every window of every anchor.

    ``anchors`` has ``id, label, vector, lows, highs, group``; a window lies between a low and a high.
    """
    slices = F.sequence(F.lit(0), F.lit(SLICES - 1))
    heads = anchors.withColumn("slice", F.explode(slices)).withColumn("is_anchor", F.lit(True))
    slice_ = F.pmod(F.xxhash64("block"), F.lit(SLICES)).cast("int").alias("slice")

    def in_cells(others: DataFrame) -> DataFrame:
        rows = heads.unionByName(others.withColumn("is_anchor", F.lit(False)), allowMissingColumns=True)
        rows = rows.withColumn("cell", F.col("group") * SLICES + F.col("slice")).repartition("cell")
        return rows.sortWithinPartitions("cell", F.desc("is_anchor")).drop("slice")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, part in _after_anchors(batches, width, kind):
            needed = pa.array(np.flatnonzero(_needed(group, part, width, same, wanted)))
            yield pa.RecordBatch.from_arrays([part["group"].take(needed), part["block"].take(needed)], names=["group", "block"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for group, part in _after_anchors(batches, width, kind):
            if found is None or found.anchors is not group:
                if found is not None:
                    yield found.rows()
                found = _Found(group, same, wanted)
            for start in range(0, part.num_rows, BLOCK_ROWS):
                rows = part.slice(start, BLOCK_ROWS)
                found.add(rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"], width, kind))
        if found is not None:
            yield found.rows()
        release_memory()

    everywhere = F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group")
    chosen = in_cells(zones.select("*", slice_, everywhere)).mapInArrow(choose, "group int, block long").distinct()
    rows = blocks.join(write_table(chosen, "chosen_blocks"), "block").select("id", "label", "vector", "group", slice_)
    found = in_cells(rows).mapInArrow(read, "anchor_id long, window long, id long, score long")
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= wanted)


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Callable[[Column], Column],
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 5,
    low: int = 80,
    high: int = 100,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components are rounded down to whole multiples of ``1 / scale``; a score is the integer inner
    product, higher ones come first, then smaller ids.  An anchor's positives are its first
    ``positives`` rows of the same (integer) label.  For each, the first ``negatives`` rows of other
    labels follow that score from ``low`` to ``high`` percent of the positive's.  ``is_anchor``
    makes a condition of the id.

    Rows with a null id, label, vector or component, or one that is not finite, take no part.  Of
    rows that repeat an id, the one with the smallest label and vector counts.  Short vectors are
    filled up with zeros.  Scores must stay below 2**62.
    """
    ship_package(rows.sparkSession)
    vector = F.transform(F.col(f"`{vector_col}`"), lambda x: F.floor(x.cast("double") * scale).cast("long"))
    finite = F.forall(F.col(f"`{vector_col}`"), lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    ids = F.col(f"`{id_col}`").cast("long")
    used = rows.filter(ids.isNotNull() & F.col(f"`{label_col}`").isNotNull() & finite)
    used = used.select(ids.alias("id"), F.struct(F.col(f"`{label_col}`").cast("long").alias("label"), vector.alias("vector")).alias("row"))
    used = used.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.label", "row.vector")
    largest = F.max(F.coalesce(F.array_max(F.transform("vector", F.abs)), F.lit(0)))
    used = write_table(used, "whole_vectors")
    width, extent, count = used.agg(F.max(F.size("vector")), largest, F.count(F.when(is_anchor(F.col("id")), 1))).first()
    width, extent, groups = max(width or 0, 1), extent or 0, max(-(-count // GROUP), 1)
    # Doubles hold all sums exactly up to 2**53 and multiply much faster.
    kind = np.float64 if width * extent**2 < 1 << 53 else np.int64

    blocks = _on_curve(used, width, extent)
    zones = write_table(_zone_maps(blocks, width), "zone_maps")
    group = F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("group")
    anchors = write_table(used.filter(is_anchor(F.col("id"))).select("*", group), "anchors")

    whole = anchors.withColumns({"lows": F.array(F.lit(-FAR)), "highs": F.array(F.lit(FAR))})
    near = _search(whole, blocks, zones, groups, width, kind, True, positives)
    near = write_table(near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), "rank"), "positives")

    ends = near.filter("positive_score >= 0").selectExpr(
        "anchor_id", "rank", f"(positive_score * {low} + 99) div 100 as low", f"positive_score * {high} div 100 as high"
    )
    ends = ends.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("rank", F.struct("low", "high")))).alias("ends"))
    # No score fits the window from 1 to 0 of a missing or negative positive.
    places = F.sequence(F.lit(1), F.lit(positives))
    windows = anchors.join(ends.withColumnRenamed("anchor_id", "id"), "id").withColumns({
        "lows": F.transform(places, lambda place: F.coalesce(F.col("ends")[place]["low"], F.lit(1))),
        "highs": F.transform(places, lambda place: F.coalesce(F.col("ends")[place]["high"], F.lit(0))),
    }).drop("ends")
    far = _search(windows, blocks, zones, groups, width, kind, False, negatives)
    far = far.select("anchor_id", (F.col("window") + 1).alias("place"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    pairs = near.withColumnRenamed("rank", "place").join(far, ["anchor_id", "place"])
    return pairs.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
