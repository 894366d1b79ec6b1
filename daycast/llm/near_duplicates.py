"""Near duplicates by word shingles: min-hash signatures joined through an inverted index.

1. Each document becomes its set of distinct shingles and a signature, one min-hash per coordinate.
   Documents with equal sets are one from here on.
2. Every signature coordinate with its value is a posting list.  Documents that agree on fewer than
   ``least`` lists with anyone cannot have a partner and go.  The others are posted only under the
   rarest of their lists: two documents that agree on ``least`` coordinates still meet there.
3. Inside a list, documents with ``least`` equal coordinates are joined to families.  Only documents
   that no family has reached yet are compared, so a list of copies takes few comparisons.
4. Inside a family the full shingle sets are compared, again only with those not yet reached.

Oversized lists and families are cut into blocks, and every pair of blocks becomes a task's group.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from daycast.llm.groups import components, in_blocks, join_counted, release_memory, whole_groups
from daycast.session import ship_package, write_table

#: Coordinates of a signature.
COORDINATES = 32
#: Chance to miss a pair that is exactly at the threshold.
MISS = 1e-7


def least_matches(similarity: float, coordinates: int = COORDINATES, miss: float = MISS) -> int:
    """The most coordinates that pairs of this similarity agree on but for a chance of ``miss``."""
    chance, least = 0.0, 0
    while True:
        chance += comb(coordinates, least) * similarity**least * (1 - similarity) ** (coordinates - least)
        if chance > miss:
            return max(least, 1)
        least += 1


def shingle_sets(texts: list[str | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of all texts, each text's sorted, and the size of each set.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A text with fewer
    words than a shingle has is one shingle; a null text or one without words has none.
    """
    split = [(text or "").encode().lower().split() for text in texts]
    counts = np.array([len(s) for s in split], np.int64)
    hashes = np.fromiter((xxh3_64_intdigest(word) for s in split for word in s), np.uint64, int(counts.sum()))
    rolled = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
    for i in range(words):
        rolled = (rolled ^ hashes[i : i + len(rolled)]) * np.uint64(0x9E3779B97F4A7C15)
        rolled ^= rolled >> np.uint64(32)
    sets, begin = [], 0
    for s, count in zip(split, counts.tolist()):
        if count >= words:
            sets.append(np.unique(rolled[begin : begin + count - words + 1]))
        else:
            sets.append(np.array([xxh3_64_intdigest(b" ".join(s))] if count else [], np.uint64))
        begin += count
    return np.concatenate([*sets, np.empty(0, np.uint64)]), np.array([len(s) for s in sets], np.int64)


def signatures(hashes: np.ndarray, sizes: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """The min-hash of each non-empty set under each coordinate's hash function."""
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    factors = np.random.default_rng(5).integers(1, 2**63, coordinates, np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.empty((len(starts), coordinates), np.int64)
    for i, factor in enumerate(factors):
        out[:, i] = np.minimum.reduceat((hashes * factor) >> np.uint64(32), starts) if len(starts) else 0
    return out


def _signed(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, set_key, lists`` per row; a list is its coordinate and value in one number."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        high = np.arange(COORDINATES, dtype=np.int64) << 32
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                hashes, sizes = shingle_sets(batch.column(1).to_pylist(), words)
                ends = np.cumsum(sizes)
                keys = [xxh3_128_digest(hashes[e - n : e].tobytes()) if n else None for e, n in zip(ends, sizes)]
                flat = (signatures(hashes, sizes) + high).ravel()
                offsets = np.concatenate([[0], np.cumsum(np.where(sizes > 0, COORDINATES, 0))]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))
                columns = [batch.column(0), pa.array(sizes), pa.array(keys, pa.binary()), lists]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_key", "lists"])
        release_memory()

    return docs.mapInArrow(sign, "doc_id long, n_shingles long, set_key binary, lists array<long>")


def _reach(size: int, near: callable) -> Iterator[tuple[int, np.ndarray]]:
    """Links that join each connected part of ``size`` rows; ``near(i, rest)`` says who is near i."""
    rest = np.arange(size)
    while len(rest):
        queue, rest = [int(rest[0])], rest[1:]
        while queue and len(rest):
            i = queue.pop()
            found = near(i, rest)
            if found.any():
                yield i, rest[found]
                queue.extend(rest[found].tolist())
                rest = rest[~found]


class SharedShare:
    """Tells which of the ``rest`` of a group's sets are similar enough to set ``i``.

    The sets still asked about are gathered anew whenever half of them have gone.
    """

    def __init__(self, hashes: np.ndarray, sizes: np.ndarray, percent: int) -> None:
        self.codes = np.unique(hashes, return_inverse=True)[1]
        self.sizes, self.ends, self.percent = sizes, np.cumsum(sizes), percent
        self.wanted = np.zeros(int(self.codes.max(initial=0)) + 1, bool)
        self._gather(np.arange(len(sizes)))

    def _own(self, i: int) -> np.ndarray:
        return self.codes[self.ends[i] - self.sizes[i] : self.ends[i]]

    def _gather(self, rows: np.ndarray) -> None:
        self.rows, self.held = rows, np.concatenate([self._own(i) for i in rows.tolist()])
        self.held_ends = np.cumsum(self.sizes[rows])

    def __call__(self, i: int, rest: np.ndarray) -> np.ndarray:
        if 2 * len(rest) < len(self.rows):
            self._gather(rest)
        self.wanted[:] = False
        self.wanted[self._own(i)] = True
        upto = np.concatenate([[0], np.cumsum(self.wanted[self.held])])
        at = np.searchsorted(self.rows, rest)
        both = upto[self.held_ends[at]] - upto[self.held_ends[at] - self.sizes[rest]]
        return 100 * both >= self.percent * (self.sizes[rest] + self.sizes[i] - both)


def _edges(ids: np.ndarray, links: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
    """Links found in groups (group start, row, rows) as pairs of ids."""
    a = np.concatenate([np.full(len(found), ids[start + i]) for start, i, found in links] or [np.empty(0, np.int64)])
    b = np.concatenate([ids[start + found] for start, _, found in links] or [np.empty(0, np.int64)])
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _families(signed: DataFrame, least: int) -> DataFrame:
    """``a, b`` links between documents that agree on at least ``least`` coordinates."""
    posted = signed.select("doc_id", F.explode("lists").alias("list"))
    shared = posted.groupBy("list").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    own = posted.join(shared, "list").groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("members", "list"))).alias("own"))
    own = own.filter(F.size("own") >= least)
    # Lists with one member come first in rarity and find nobody; they count towards the prefix.
    rarest = F.slice("own", F.lit(1), F.size("own") - least + 1)
    rows = own.select("doc_id", F.col("own.list").alias("lists"), F.explode(rarest).alias("at"))
    cells = in_blocks(rows, F.col("at.list"), F.col("at.members"), "doc_id").select("cell", "doc_id", "lists")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "cell"):
            lists = table["lists"].combine_chunks()
            values, row = lists.flatten().to_numpy(), np.repeat(np.arange(len(table)), lists.value_lengths().to_numpy())
            grid = np.zeros((len(table), COORDINATES), np.int64)
            grid[row, values >> 32] = (values & 0xFFFFFFFF) + 1
            links = []
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                if end - start > 1:
                    own = grid[start:end]
                    near = lambda i, rest, own=own: ((own[rest] == own[i]) & (own[i] > 0)).sum(1) >= least
                    links += [(start, i, found) for i, found in _reach(end - start, near)]
            yield _edges(table["doc_id"].to_numpy(), links)

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(join, "a long, b long")


def _confirmed(docs: DataFrame, families: DataFrame, words: int, percent: int) -> DataFrame:
    """``a, b`` links between family members whose full sets are similar enough."""
    sizes = families.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    members = write_table(families.join(sizes, "component").withColumnRenamed("node", "doc_id"), "family_members")
    texts = join_counted(docs, members, "doc_id").select("doc_id", "text", "component", "members")
    cells = in_blocks(texts, F.col("component"), F.col("members"), "doc_id").select("cell", "doc_id", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "cell"):
            links = []
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                if end - start < 2:
                    continue
                hashes, sizes = shingle_sets(table["text"].slice(start, end - start).to_pylist(), words)
                near = SharedShare(hashes, sizes, percent)
                links += [(start, i, found) for i, found in _reach(end - start, near)]
            yield _edges(table["doc_id"].to_numpy(), links)

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row.

    Two documents are linked when their sets of ``words``-word shingles have ``percent`` of their
    union in common; ``component_id`` is the smallest id that links reach, and that row is kept.
    Texts without words, null texts and rows with a null id are linked with nothing and kept.  Rows
    that repeat an id share its fate.
    """
    ship_package(docs.sparkSession)
    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = write_table(_signed(narrow, words), "signatures")
    linkable = signed.filter("n_shingles > 0 and doc_id is not null")
    firsts = linkable.groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.min_by("lists", "doc_id").alias("lists"))
    firsts = write_table(firsts, "distinct_sets")

    distinct = firsts.select(F.col("first_id").alias("doc_id"), "lists")
    families = components(_families(distinct, least_matches(percent / 100)))
    linked = components(_confirmed(narrow, families, words, percent))
    found = firsts.select("set_key", "first_id").join(linked.withColumnRenamed("node", "first_id"), "first_id", "left")
    classes = found.select("set_key", F.coalesce("component", "first_id").alias("component_id"))
    rows = signed.drop("lists").join(classes, "set_key", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    rows = rows.select("doc_id", "n_shingles", component.alias("component_id"))
    return rows.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, one of each group, with its columns."""
    dropped = near_duplicates(docs, words, percent, id_col, text_col).filter("not kept").select(F.col("doc_id").alias(id_col))
    return join_counted(docs, write_table(dropped.distinct(), "near_copies"), id_col, "left_anti").select(docs.columns)
