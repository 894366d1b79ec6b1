"""Passages that stand in several documents, also with small changes.

A passage is represented by the smallest hash among its shingles.  All passages of a document whose
smallest hash sits at the same place form one compact window, and the windows of a text follow from
the Cartesian tree over its hashes; only those long enough for a passage are kept.  A document and
the first document with the same smallest hash are compared where their windows, laid over each
other, leave room for a passage and enough hash functions say so.  A frequent phrase can hold the
smallest hash of many unrelated passages, so a document is also compared with the first one that has
the same words further on: half a passage before or after the phrase.  The texts then decide.

An earlier document may hold most of a passage, but too little of it, and so stand in front of others
that hold it all.  Where three documents or more have the same words and the text was not found,
every stretch as long as a passage is therefore looked up as a whole, and so is every run of words
that a passage keeps whatever its changes: the runs that the earlier document lacks lead to the others.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from daycast.llm.groups import join_counted
from daycast.session import ship_package, write_table

#: Words of a shingle, least words of a passage, and least share of its shingles that must agree.
SHINGLE, PASSAGE, SHARE = 5, 50, 0.8
#: Hash functions, and how many of them must place the passage in both documents.
FUNCTIONS, AGREE = 4, 2
#: Shingles in a row that two passages share at least: a change takes away four or more, and a fifth may go.
RUN = 12
#: Places from a window's centre to the words that tell its passage from others; one of both sides
#: lies inside every passage.
ASIDE = (PASSAGE - SHINGLE) // 2


def shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all texts' shingles in order, and how many each text has.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    """
    split = [(text or "").encode().lower().split() for text in texts]
    counts = np.array([len(words) for words in split], np.int64)
    words = np.fromiter((xxh3_64_intdigest(word) for own in split for word in own), np.uint64, int(counts.sum()))
    rolled = np.zeros(max(len(words) - SHINGLE + 1, 0), np.uint64)
    for i in range(SHINGLE):
        rolled = (rolled ^ words[i : i + len(rolled)]) * np.uint64(0x9E3779B97F4A7C15)
        rolled ^= rolled >> np.uint64(32)
    sizes = np.maximum(counts - SHINGLE + 1, 0)
    starts = np.cumsum(counts) - counts
    inside = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    return rolled[inside], sizes


def _slid(values: np.ndarray, width: int, of: np.ufunc) -> np.ndarray:
    """The smallest or largest of every ``width`` successive values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = of(values[:-step], values[step:])
        span += step
    return values


def compact_windows(hashes: np.ndarray, least: int, sizes: Sequence[int] | None = None) -> list[tuple[int, int, int]]:
    """``(left, centre, right)`` of each node of the Cartesian tree that spans ``least`` places.

    Every stretch inside ``left..right`` that holds ``centre`` has its smallest hash there; of equal
    hashes, the first counts.  With ``sizes``, the hashes are those of several texts, each with its own tree.
    """
    ends = np.cumsum([len(hashes)] if sizes is None else sizes)
    # A centre is the smallest of ``least`` successive places; the upper halves of the hashes rule out most others.
    upper = (hashes >> np.uint64(32)).astype(np.uint32)
    smallest = np.zeros(len(hashes) + least - 1, np.uint32)
    smallest[least - 1 : len(hashes)] = _slid(upper, least, np.minimum)
    for end in ends[:-1].tolist():
        smallest[end : end + least - 1] = 0  # these reach into the next text
    centres = np.flatnonzero(_slid(smallest, least, np.maximum) == upper)
    text = np.searchsorted(ends, centres, side="right")
    # What bounds a window spans more than it does, so it is among the centres too.
    left, right = np.concatenate([[0], ends])[text].tolist(), (ends[text] - 1).tolist()
    places, values, begin, open_windows = centres.tolist(), hashes[centres].tolist(), -1, []
    for i, value in enumerate(values):
        if left[i] != begin:
            begin, open_windows = left[i], []
        while open_windows and values[open_windows[-1]] > value:
            right[open_windows.pop()] = places[i] - 1
        if open_windows:
            left[i] = places[open_windows[-1]] + 1
        open_windows.append(i)
    return [window for window in zip(left, places, right) if window[2] - window[0] + 1 >= least]


def _windows(docs: DataFrame) -> DataFrame:
    """``doc_id, key, function, centre, before, after``: compact windows under each hash function.

    The first function's windows also have ``earlier`` and ``later``, hashes of the words aside.
    """
    factors = np.random.default_rng(9).integers(1, 2**63, FUNCTIONS, np.uint64) * np.uint64(2) + np.uint64(1)
    least = PASSAGE - SHINGLE + 1
    kinds = [pa.int64(), pa.int64(), pa.int8(), *[pa.int32()] * 5]
    names = ["doc_id", "key", "function", "centre", "before", "after", "earlier", "later"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                hashes, sizes = shingles(batch.column(1).to_pylist())
                ids, rows = batch.column(0).to_numpy(zero_copy_only=False), []
                ends = np.cumsum(sizes)
                for number, factor in enumerate(factors):
                    mixed = hashes * factor
                    mixed ^= mixed >> np.uint64(29)
                    own = np.array(compact_windows(mixed, least, sizes), np.int64).reshape(-1, 3)
                    left, centre, right = own.T
                    row = np.searchsorted(ends, centre, side="right")
                    place = centre - (ends - sizes)[row]
                    rows.append(np.stack([row, centre, np.full(len(own), number), place, centre - left, right - centre], axis=1))
                table = np.concatenate(rows)
                if len(table):
                    keys = (hashes[table[:, 1]] * np.uint64(2 * FUNCTIONS + 1) + table[:, 2].astype(np.uint64)).view(np.int64)
                    columns = [pa.array(c) for c in (ids[table[:, 0]], keys, *(table[:, k] for k in range(2, 6)))]
                    for step, room in ((-ASIDE, table[:, 4]), (ASIDE, table[:, 5])):
                        place = np.clip(table[:, 1] + step, 0, len(hashes) - 1)
                        unknown = (table[:, 2] > 0) | (room < ASIDE)
                        columns.append(pa.array((hashes[place] >> np.uint64(33)).astype(np.int64), mask=unknown))
                    yield pa.RecordBatch.from_arrays([c.cast(kind) for c, kind in zip(columns, kinds)], names=names)

    return docs.mapInArrow(cut, "doc_id long, key long, function byte, centre int, before int, after int, earlier int, later int")


def agreeing_spans(found: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of shingles of which ``SHARE`` were found, long enough for a passage."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], found.astype(np.int8), [0]])))
    spans: list[list[int]] = []  # start, end, found
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        spans.append([start, end, end - start])
        while len(spans) > 1 and spans[-2][2] + spans[-1][2] >= SHARE * (spans[-1][1] - spans[-2][0]):
            _, last, more = spans.pop()
            spans[-1][1:] = last, spans[-1][2] + more
    return [(start, end) for start, end, _ in spans if end - start >= PASSAGE - SHINGLE + 1]


def _verified(pairs: DataFrame) -> DataFrame:
    """Passages of ``pairs (doc_id, source_id, start, end, source_start, source_end, text, source_text)``."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                batch, rows = whole.slice(at, 200), []
                own, sizes = shingles(batch["text"].to_pylist())
                theirs, source_sizes = shingles(batch["source_text"].to_pylist())
                ends, source_ends = np.cumsum(sizes), np.cumsum(source_sizes)
                places = zip(*(batch[name].to_pylist() for name in ("doc_id", "source_id", "start", "end", "source_start", "source_end")))
                for i, (doc_id, source_id, start, end, source_start, source_end) in enumerate(places):
                    mine = own[ends[i] - sizes[i] :][start : end + 1]
                    there = theirs[source_ends[i] - source_sizes[i] :][source_start : source_end + 1]
                    order = np.argsort(there, kind="stable")
                    at_there = np.minimum(np.searchsorted(there[order], mine), len(there) - 1)
                    found = there[order][at_there] == mine
                    for a, b in agreeing_spans(found):
                        rows.append((doc_id, start + a, b - a + SHINGLE - 1, source_id, source_start + int(order[at_there[a]])))
                columns = list(zip(*rows)) or [()] * 5
                names = ["doc_id", "start", "words", "source_id", "source_start"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    return pairs.mapInArrow(verify, "doc_id long, start long, words long, source_id long, source_start long")


def _candidates(windows: DataFrame) -> DataFrame:
    """Stretches of ``doc_id`` and ``source_id`` that may hold a passage of both, where enough agrees.

    Each window is laid over that of the first document with the same key, and over that of the first
    with the same words aside too.  Rows without a source have ``low`` and ``high`` instead: where
    passages may start that stand behind a document with the same key.  Only windows count whose key
    three rows or more have; with two, the comparison is complete.

    All windows with a key meet after one shuffle, so they need not be stored or dealt out again.
    """
    place, reach = F.struct("doc_id", "centre", "before", "after"), PASSAGE - SHINGLE
    same = Window.partitionBy("key")
    shared = windows.select("*", F.min("doc_id").over(same).alias("first"), F.max("doc_id").over(same).alias("last")).filter("first < last")
    shared = shared.select("*", F.min(place).over(same).alias("there"), F.count("key").over(same).alias("rows"))
    for side in ("earlier", "later"):
        shared = shared.withColumn(f"{side}_there", F.min(place).over(Window.partitionBy("key", side)))

    low, high = F.greatest(F.col("centre") - F.least("before", F.lit(reach)), F.lit(0)), F.col("centre") + F.least(F.col("after") - reach, F.lit(0))
    names = ["source_id", "low", "high", "start", "end", "source_start", "source_end", "functions", "sure"]
    row = lambda *values: F.struct(*[F.lit(value).cast("long").alias(name) if value is None else value.cast("long").alias(name) for name, value in zip(names, values)])

    def laid(there: str, sure: int) -> Column:
        """The window over ``there``, where a passage fits."""
        before, after = F.least("before", f"{there}.before"), F.least("after", f"{there}.after")
        own, source = F.col("centre"), F.col(f"{there}.centre")
        both = row(F.col(f"{there}.doc_id"), None, None, own - before, own + after, source - before, source + after, F.expr("shiftleft(1, function)"), F.lit(sure))
        return F.when((F.col("doc_id") > F.col(f"{there}.doc_id")) & (before + after + 1 >= reach + 1), both)

    behind = (F.col("doc_id") > F.col("first")) & (F.col("rows") > 2)
    found = [laid("there", 0), F.when(behind, row(None, low, high, *[None] * 6))]
    found += [F.when(F.col(side).isNotNull(), laid(f"{side}_there", 1)) for side in ("earlier", "later")]
    rows = shared.select("doc_id", F.inline(F.array_compact(F.array(*found))))
    pairs = rows.groupBy("doc_id", "source_id", "low", "high").agg(
        F.min("start").alias("start"), F.max("end").alias("end"),
        F.min("source_start").alias("source_start"), F.max("source_end").alias("source_end"),
        F.bit_count(F.bit_or("functions")).alias("functions"), F.max("sure").alias("sure"),
    )
    return pairs.filter((F.col("functions") >= AGREE) | (F.col("sure") > 0) | F.col("source_id").isNull()).drop("functions", "sure")


def _compared(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Passages that the texts of stored ``pairs`` of documents have in common."""
    texts = join_counted(docs, pairs, "doc_id")
    sources = write_table(pairs.select(F.col("source_id").alias("doc_id")).distinct(), "passage_sources")
    source_texts = join_counted(docs, sources, "doc_id").select(F.col("doc_id").alias("source_id"), F.col("text").alias("source_text"))
    return _verified(texts.join(source_texts, "source_id")).distinct()


def _unfound_places(behind: DataFrame, found: DataFrame) -> DataFrame:
    """``doc_id, places``: those of the places ``behind`` other documents that no found passage covers."""
    places = behind.groupBy("doc_id").agg(F.collect_set(F.struct("low", "high")).alias("places"))
    spans = found.groupBy("doc_id").agg(F.collect_set(F.struct("start", (F.col("start") + F.col("words") - PASSAGE).alias("last"))).alias("spans"))
    inside = lambda place: F.exists("spans", lambda span: (span["start"] <= place["low"]) & (place["high"] <= span["last"]))
    left = F.filter("places", lambda place: ~F.coalesce(inside(place), F.lit(False)))
    return places.join(spans, "doc_id", "left").select("doc_id", left.alias("places")).filter(F.size("places") > 0)


def stretch_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` successive hashes, in linear time."""
    factor = 0x9E3779B97F4A7C15
    powers = lambda base: np.multiply.accumulate(np.full(len(hashes) + 1, base, np.uint64))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes * powers(factor)[:-1], dtype=np.uint64)])
    return (sums[length:] - sums[:-length]) * powers(pow(factor, -1, 2**64))[: max(len(hashes) - length + 1, 0)]


def _whole_stretches(texts: DataFrame) -> DataFrame:
    """``doc_id, start, length, key``: a hash of each stretch as long as a passage that starts in ``places``,
    and of each run inside those stretches."""
    length = PASSAGE - SHINGLE + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                batch = whole.slice(at, 200)
                hashes, sizes = shingles(batch["text"].to_pylist())
                begins, ids = np.cumsum(sizes) - sizes, batch["doc_id"].to_numpy()
                for long in (length, RUN):
                    wanted = np.zeros(max(len(hashes) - long + 1, 0), bool)
                    for places, begin, size in zip(batch["places"].to_pylist(), begins.tolist(), sizes.tolist()):
                        for place in places:
                            wanted[begin + place["low"] : begin + min(place["high"] + 1 + length - long, size - long + 1)] = True
                    starts = np.flatnonzero(wanted)
                    keys = stretch_hashes(hashes, long)[starts].view(np.int64)
                    row = np.repeat(np.arange(len(sizes)), sizes)[starts]
                    columns = [ids[row], starts - begins[row], np.full(len(starts), long), keys]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "start", "length", "key"])

    return texts.select("doc_id", "text", "places").mapInArrow(cut, "doc_id long, start long, length long, key long")


def _same_stretches(stretches: DataFrame) -> DataFrame:
    """Each document with the first one that has the same stretch or run, and where both may have a passage."""
    alike = Window.partitionBy("key", "length")
    same = stretches.withColumn("there", F.min(F.struct("doc_id", "start")).over(alike)).filter("doc_id > there.doc_id")
    # A passage may reach beyond a run on both sides; whole stretches follow each other.
    aside = F.when(F.col("length") == RUN, PASSAGE).otherwise(0)
    pairs = same.groupBy("doc_id", F.col("there.doc_id").alias("source_id"), "length").agg(
        F.greatest(F.min(F.col("start") - aside), F.lit(0)).alias("start"), F.max(F.col("start") + F.col("length") - 1 + aside).alias("end"),
        F.greatest(F.min(F.col("there.start") - aside), F.lit(0)).alias("source_start"),
        F.max(F.col("there.start") + F.col("length") - 1 + aside).alias("source_end"),
    )
    return pairs.drop("length")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, start, words, source_id, source_start``: passages that an earlier document has too.

    ``start`` counts words from 0.  The source is a document with a smaller id; it is where the
    passage may stay when its repeats are cut.  Texts shorter than a passage, null texts and rows
    with a null id have none, and a passage repeated inside one document only is not reported.
    """
    ship_package(docs.sparkSession)
    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).dropna()
    candidates = write_table(_candidates(_windows(narrow)), "passage_candidates")
    pairs = candidates.filter("source_id is not null").drop("low", "high")
    found = write_table(_compared(narrow, pairs), "passages")
    behind = candidates.filter("source_id is null")
    places = write_table(_unfound_places(behind, found), "unfound_places")
    stretches = write_table(_whole_stretches(narrow.join(places, "doc_id")), "whole_stretches")
    behind = write_table(_same_stretches(stretches), "passage_candidates")
    return found.union(_compared(narrow, behind)).distinct()
