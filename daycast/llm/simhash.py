"""Near duplicates by 64-bit fingerprints that differ in few bits.

A fingerprint has the bits that most hashes of a text's word shingles have.  Texts are linked when
their fingerprints differ in at most ``radius`` bits.  Cut into two parts more than that, two such
fingerprints agree on at least two parts; so distinct fingerprints meet in a cell for each pair of
parts, and no others are compared.

Inside a cell the fingerprints are stored as bit planes: one machine word holds the same bit of 64 of
them.  One comparison updates 64 distances, kept in binary counters whose carry marks a distance
beyond the radius; words in which all 64 are beyond it are left before the last plane.  Overfull cells
are dealt over tasks as pairs of blocks.  A cell returns a link from each fingerprint to one of its
group, never all pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from daycast.llm import groups
from daycast.llm.groups import components, in_blocks, release_memory, whole_groups
from daycast.session import ship_package, write_table

BITS = 64
#: Bytes of a text read at once, and pairs of fingerprint and word compared at once.
PIECE = 1 << 20
PAIRS = 1 << 16
#: Bit planes compared before words without a near fingerprint are left.
PLANES = 8


def _word_runs(text: str, words: int) -> Iterator[list[bytes]]:
    """The words of a text in pieces that overlap by one word less than a shingle has."""
    data, at, last = text.encode().lower(), 0, []
    while at < len(data):
        space = re.compile(rb"[\t-\r ]").search(data, at + PIECE)
        end = space.start() if space else len(data)
        run = last + data[at:end].split()
        yield run
        last, at = run[len(run) - words + 1 :] if len(run) >= words else run, end


def fingerprint(text: str | None, words: int = 3) -> int:
    """The fingerprint of a text; 0 for one without words."""
    ones, total, rest = np.zeros(BITS, np.int64), 0, []
    for run in _word_runs(text or "", words):
        rest = run
        shingles = [b" ".join(part) for part in zip(*(run[i:] for i in range(words)))]
        hashes = np.fromiter((xxh64_intdigest(shingle, 42) for shingle in shingles), "<u8", len(shingles))
        for start in range(0, len(hashes), PAIRS):
            bits = np.unpackbits(hashes[start : start + PAIRS].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(0, dtype=np.int64)
        total += len(hashes)
    if not total:
        return xxh64_intdigest(b" ".join(rest), 42) if rest else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def near_words(planes: np.ndarray, own: np.ndarray, query: np.ndarray, word: np.ndarray, radius: int) -> tuple[np.ndarray, ...]:
    """Of pairs of a fingerprint and a word of 64 others, those with a near one, and which are near.

    ``planes[b]`` has bit b of all words, ``own[b]`` all ones where a fingerprint has bit b.
    """
    digits = radius.bit_length()
    # Counters start so high that they overflow just beyond the radius.
    start = (1 << digits) - 1 - radius
    full = np.uint64(2**64 - 1)
    counters = [np.full(len(query), full if start >> i & 1 else 0, np.uint64) for i in range(digits)]
    beyond = np.zeros(len(query), np.uint64)
    for bit in range(BITS):
        carry = planes[bit][word] ^ own[bit][query]
        for counter in counters:
            carry, counter[:] = counter & carry, counter ^ carry
        beyond |= carry
        if bit % PLANES == PLANES - 1:
            open_ = np.flatnonzero(beyond != full)
            if len(open_) < len(query):
                query, word, beyond = query[open_], word[open_], beyond[open_]
                counters = [counter[open_] for counter in counters]
    return query, word, ~beyond


def nearest_groups(prints: np.ndarray, bounds: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the first one that links reach inside its cell; cells lie between ``bounds``."""
    sizes = np.diff(bounds)
    words = -(-sizes // BITS)
    first_word = np.cumsum(words) - words
    cell = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(prints)) - bounds[cell]
    word_of = first_word[cell] + place // BITS

    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(bool)
    spread = np.zeros((int(words.sum()) * BITS, BITS), bool)
    slot = word_of * BITS + place % BITS
    spread[slot] = bits
    planes = np.packbits(np.ascontiguousarray(spread.T), axis=1, bitorder="little").view("<u8")
    own = np.where(bits.T, np.uint64(2**64 - 1), np.uint64(0))
    row_at = np.full(len(spread), -1)
    row_at[slot] = np.arange(len(prints))

    label = np.arange(len(prints))
    # Each fingerprint looks at its own word and the later ones of its cell.
    looks = first_word[cell] + words[cell] - word_of
    done = np.concatenate([[0], np.cumsum(looks)])
    start = 0
    while start < len(prints):
        end = max(start + 1, int(np.searchsorted(done, done[start] + PAIRS, "right")) - 1)
        query = np.repeat(np.arange(start, end), looks[start:end])
        word = word_of[query] + np.arange(len(query)) - (done[query] - done[start])
        query, word, near = near_words(planes, own, query, word, radius)
        found, bit = np.nonzero(np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        a, b = query[found], row_at[word[found] * BITS + bit]
        _join_labels(label, a[b > a], b[b > a])
        start = end
    return label


def _join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked rows, and all that had their labels, the smallest label among them."""
    while True:
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
        if not len(a):
            return
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label[:] = label[label]


def _cells(prints: DataFrame, radius: int) -> DataFrame:
    """Distinct fingerprints in a ``cell`` for each pair of their parts."""
    parts = radius + 2
    cuts = [BITS * i // parts for i in range(parts + 1)]
    cut = lambda i: F.shiftrightunsigned("print", cuts[i]).bitwiseAND((1 << (cuts[i + 1] - cuts[i])) - 1)
    keys: list[Column] = [F.xxhash64(F.lit(n), cut(i), cut(j)) for n, (i, j) in enumerate(combinations(range(parts), 2))]
    return prints.select("print", F.explode(F.array(*keys)).alias("key"))


def simhash_groups(docs: DataFrame, words: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row; the fingerprint has 16 hexadecimal digits.

    ``component_id`` is the smallest id that links reach, the row's own included.  A text with fewer
    words than a shingle is one shingle; null texts and texts without words have the fingerprint 0,
    linked like any other.  Rows that repeat an id are linked by their own texts.  Null ids have a
    fingerprint and take the id of their group, null if it has none.
    """
    ship_package(docs.sparkSession)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(text, words) for text in batch.column(1).to_pylist()), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["doc_id", "print"])
        release_memory()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "cell"):
            prints = table["print"].to_numpy()
            label = nearest_groups(prints.view(np.uint64), bounds, radius)
            linked = np.flatnonzero(label != np.arange(len(label)))
            columns = [pa.array(prints[linked]), pa.array(prints[label[linked]])]
            yield pa.RecordBatch.from_arrays(columns, names=["a", "b"])
        release_memory()

    narrow = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    signed = write_table(narrow.mapInArrow(sign, "doc_id long, print long"), "fingerprints")
    distinct = write_table(signed.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")

    keyed = _cells(distinct, radius)
    large = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("members")).filter(F.col("members") > groups.BLOCK)
    keyed = keyed.join(write_table(large, "large_cells"), "key", "left")
    cells = in_blocks(keyed, F.col("key"), F.coalesce("members", F.lit(1)), "print").select("cell", "print")
    links = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long")
    linked = components(links).withColumnRenamed("node", "print")
    grouped = distinct.join(linked, "print", "left").withColumn("component", F.coalesce("component", "print"))
    lowest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = write_table(grouped.join(lowest, "component").select("print", "component_id"), "fingerprint_groups")
    digits = F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint")
    return signed.join(classes, "print").select("doc_id", digits, "component_id")
