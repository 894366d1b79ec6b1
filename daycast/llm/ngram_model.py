"""An n-gram language model over all training texts, and the scores it gives.

The model is a trie in levels.  Level 1 holds the words with their counts; each further level holds
contexts and, relative to their context, the words that follow.  All keys are hashes in Elias-Fano
code, and smoothed probabilities take one byte.  A level is cut into shards by context, one file
each.  Tasks write the files to the session's shared folder, and scoring tasks map them into memory,
so a worker loads only what its texts touch and the model may exceed the memory of any machine.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from daycast.llm import elias_fano
from daycast.llm.groups import release_memory
from daycast.session import new_table_path, ship_package

#: Longest n-gram, and the count that absolute discounting takes from each.
ORDER, DISCOUNT = 3, 0.75
#: A byte holds the logarithm of a probability in steps of 1 / STEPS, down to 255 steps.
STEPS = 28
#: Characters of text that a task counts and scores at once, and bytes of text whose n-grams make up a shard.
COUNTED, SCORED = 6_000_000, 1_500_000
SHARD_BYTES = 10_000_000
START, END = np.uint64(0x5EED), np.uint64(0xE0F)
_LOW32, _LOW48 = np.uint64(2**32 - 1), np.uint64(2**48 - 1)


def _chunks(column: pa.Array, most: int) -> Iterator[tuple[int, list[str]]]:
    start, held, size = 0, [], 0
    for i, text in enumerate(value.as_py() for value in column):
        held.append(text or "")
        size += len(held[-1])
        if size >= most:
            yield start, held
            start, held, size = i + 1, [], 0
    if held:
        yield start, held


def tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens and each text's number of them: its words in lower case, then an end."""
    split = [text.encode().lower().split() for text in texts]
    sizes = np.array([len(words) + 1 for words in split], np.int64)
    hashes = np.full(int(sizes.sum()), END)
    is_word = np.ones(len(hashes), bool)
    is_word[np.cumsum(sizes) - 1] = False
    hashes[is_word] = np.fromiter((xxh3_64_intdigest(word) for words in split for word in words), np.uint64)
    return hashes, sizes


def level_keys(hashes: np.ndarray, sizes: np.ndarray, level: int, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Shard and key of each token on a level.

    On level 1 the key is the word.  On others its upper half is the context, the ``level - 1``
    tokens before, and its lower half the word.
    """
    if level == 1:
        return ((hashes >> np.uint64(48)) ^ (hashes & np.uint64(0xFFFF))) % np.uint64(shards), hashes & _LOW48
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    context = np.zeros(len(hashes), np.uint64)
    for back in range(level - 1, 0, -1):
        before = np.where(place >= back, np.roll(hashes, back), START)
        context = (context ^ before) * np.uint64(0x9E3779B97F4A7C15)
        context ^= context >> np.uint64(31)
    # A shard holds a range of contexts, whose differences are small.
    return ((context & _LOW32) * np.uint64(shards)) >> np.uint64(32), ((context & _LOW32) << np.uint64(32)) | (hashes & _LOW32)


def _range(shard: int, shards: int) -> tuple[np.uint64, int]:
    """The first context of a shard and how many contexts it may hold."""
    first, end = (-(-(number << 32) // shards) for number in (shard, shard + 1))
    return np.uint64(first), end - first


def _packed(values: np.ndarray) -> bytes:
    """Small numbers with their bytes sorted by weight, compressed."""
    return zstandard.compress(values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def _by_shard(shard: np.ndarray, key: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard with the places of its tokens, in key order."""
    order = np.lexsort((key, shard))
    cuts = np.flatnonzero(np.diff(shard[order])) + 1
    for part in np.split(order, cuts) if len(order) else ():
        yield int(shard[part[0]]), part


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of sorted ``keys``, and where each begins."""
    begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[begins], begins


def _quantised(probability: np.ndarray) -> np.ndarray:
    """Rounded down, so that what a context gives out never exceeds one."""
    return np.minimum(np.ceil(-np.log10(probability) * STEPS - 1e-9), 255).astype(np.uint8)


_VALUES = 10.0 ** (-np.arange(256) / STEPS)


def build_shard(level: int, keys: np.ndarray, counts: np.ndarray, shard: int = 0, shards: int = 1) -> dict[str, np.ndarray]:
    """The arrays of one shard of a level, from distinct rising keys and their counts."""
    if level == 1:
        coded = elias_fano.encode(keys, 2**48)
        return {**{f"key_{k}": v for k, v in coded.items()}, "count": counts.astype(np.int64)}
    contexts, begins = _distinct(keys >> np.uint64(32))
    followers = np.diff(np.append(begins, len(keys)))
    totals = np.add.reduceat(counts, begins)
    place = np.repeat(np.arange(len(contexts), dtype=np.uint64), followers)
    relative = elias_fano.encode((place << np.uint64(32)) | (keys & _LOW32), len(contexts) << 32)
    first, span = _range(shard, shards)
    return {
        **{f"context_{k}": v for k, v in elias_fano.encode(contexts - first, span).items()},
        **{f"next_{k}": v for k, v in relative.items()},
        "share": _quantised((counts - DISCOUNT) / np.repeat(totals, followers)),
        "left": _quantised(DISCOUNT * followers / totals),
    }


def _save(arrays: dict[str, np.ndarray], path: str) -> None:
    """One row of buffers, which a reader maps without copying.  A repeated task replaces the file."""
    table = pa.table({name: pa.array([array.tobytes()], pa.large_binary()) for name, array in arrays.items()})
    table = table.replace_schema_metadata({name: array.dtype.str for name, array in arrays.items()})
    os.makedirs(os.path.dirname(path), exist_ok=True)
    part = f"{path}.{os.getpid()}"
    with pa.OSFile(part, "wb") as sink, pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_table(table)
    os.replace(part, path)


def _map(path: str) -> dict[str, np.ndarray]:
    table = pa.ipc.open_file(pa.memory_map(path)).read_all()
    kinds = table.schema.metadata
    # The buffer of a column's values is the mapped file itself; taking the value out would copy it.
    data = {name: table[name].chunk(0).buffers()[2] or b"" for name in table.column_names}
    return {name: np.frombuffer(values, np.dtype(kinds[name.encode()].decode())) for name, values in data.items()}


class Trie:
    """The model's files, mapped when first asked for."""

    def __init__(self, folder: str, order: int, shards: int, present: set[tuple[int, int]], words: tuple[int, int, int]) -> None:
        self.folder, self.order, self.shards, self.present = folder, order, shards, present
        self.total, self.types, self.once = words
        self.open: dict[tuple[int, int], dict[str, np.ndarray]] = {}

    def _part(self, level: int, shard: int) -> dict[str, np.ndarray] | None:
        if (level, shard) not in self.present:
            return None
        if (level, shard) not in self.open:
            self.open[level, shard] = _map(f"{self.folder}/{level}-{shard}.arrow")
        return self.open[level, shard]

    def _counts(self, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        shard, key = level_keys(hashes, sizes, 1, self.shards)
        out = np.zeros(len(hashes), np.int64)
        for number, places in _by_shard(shard, key):
            if part := self._part(1, number):
                words, begins = _distinct(key[places])
                at = elias_fano.find({k: part[f"key_{k}"] for k in ("low", "words", "zeros")}, words)
                found = np.where(at >= 0, part["count"][at], 0)
                out[places] = np.repeat(found, np.diff(np.append(begins, len(places))))
        return out

    def score(self, hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's training count and its probability after the tokens before it."""
        counts = self._counts(hashes, sizes)
        # Words never seen form one class, as probable as words seen once were.
        unseen = min(max(self.once, 1) / max(self.total, 1), 1.0 if not self.total else 0.5)
        chance = np.where(counts > 0, (1 - unseen) * counts / max(self.total, 1), unseen)
        for level in range(2, self.order + 1):
            shard, key = level_keys(hashes, sizes, level, self.shards)
            for number, places in _by_shard(shard, key):
                if part := self._part(level, number):
                    pairs, begins = _distinct(key[places])
                    contexts, firsts = _distinct(pairs >> np.uint64(32))
                    context = elias_fano.find({k: part[f"context_{k}"] for k in ("low", "words", "zeros")}, contexts - _range(number, self.shards)[0])
                    context = np.repeat(context, np.diff(np.append(firsts, len(pairs))))
                    known = context >= 0
                    share, left = np.zeros(len(pairs)), np.ones(len(pairs))
                    relative = (context[known].astype(np.uint64) << np.uint64(32)) | (pairs[known] & _LOW32)
                    at = elias_fano.find({k: part[f"next_{k}"] for k in ("low", "words", "zeros")}, relative)
                    share[known] = np.where(at >= 0, _VALUES[part["share"][at]], 0) if len(at) else 0
                    left[known] = _VALUES[part["left"][context[known]]]
                    times = np.diff(np.append(begins, len(places)))
                    chance[places] = np.repeat(share, times) + np.repeat(left, times) * chance[places]
        return counts, chance


def train(docs: DataFrame, text_col: str = "text", order: int = ORDER) -> Trie:
    """Learn from all rows of ``docs``; null text counts as empty.

    The files go to the session's shared folder, which every executor must have mounted under the
    same path.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_table_path(spark, "ngram_model").removeprefix("file:")
    if "://" in folder:
        raise ValueError(f"the model's files are mapped into memory and need a mounted folder, not {folder}")
    folder = "/" + folder.lstrip("/")
    size = docs.agg(F.sum(F.octet_length(F.col(text_col)).cast("long"))).first()[0] or 0
    shards = -(-size // SHARD_BYTES) or 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in _chunks(batch.column(0), COUNTED):
                hashes, sizes = tokens(texts)
                for level in range(1, order + 1):
                    shard, key = level_keys(hashes, sizes, level, shards)
                    rows = []
                    for number, places in _by_shard(shard, key):
                        keys, begins = _distinct(key[places])
                        upper, firsts = _distinct(keys >> np.uint64(32))
                        steps, below = np.diff(upper, prepend=np.uint64(0)), np.diff(np.append(firsts, len(keys)))
                        counts = np.diff(np.append(begins, len(places)))
                        rows.append((level, number, _packed(steps), _packed(below), keys.astype("<u4").tobytes(), _packed(counts)))
                    names = ["level", "shard", "upper", "sizes", "lower", "counts"]
                    kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 4]
                    yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names=names)
        release_memory()

    def build(table: pa.Table) -> pa.Table:
        level, shard = table["level"][0].as_py(), table["shard"][0].as_py()
        keys, counts = [], []
        for upper, below, lower, times in zip(*(table[name].to_pylist() for name in ("upper", "sizes", "lower", "counts"))):
            contexts = np.repeat(np.cumsum(_unpacked(upper), dtype=np.uint64), _unpacked(below))
            keys.append((contexts << np.uint64(32)) | np.frombuffer(lower, "<u4"))
            counts.append(_unpacked(times))
        keys, counts = np.concatenate(keys), np.concatenate(counts).astype(np.int64)
        order_by_key = np.argsort(keys, kind="stable")
        keys, begins = _distinct(keys[order_by_key])
        counts = np.add.reduceat(counts[order_by_key], begins)
        _save(build_shard(level, keys, counts, shard, shards), f"{folder}/{level}-{shard}.arrow")
        release_memory()
        row = {"level": [level], "shard": [shard], "total": [int(counts.sum())], "types": [len(keys)], "once": [int((counts == 1).sum())]}
        return pa.table(row, pa.schema([("level", pa.int32()), ("shard", pa.int32()), *((n, pa.int64()) for n in ("total", "types", "once"))]))

    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "level int, shard int, upper binary, sizes binary, lower binary, counts binary")
    built = counted.groupBy("level", "shard").applyInArrow(build, "level int, shard int, total long, types long, once long").collect()
    words = [sum(row[name] for row in built if row["level"] == 1) for name in ("total", "types", "once")]
    return Trie(folder, order, shards, {(row["level"], row["shard"]) for row in built}, tuple(words))


def score_texts(docs: DataFrame, model: Trie, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row.

    Scores are log10 probabilities of the whole text, its end included.  ``base_score`` uses add-one
    word frequencies alone.  A null text counts as empty: its only token is the end.  A model that
    learned from nothing gives 0.
    """
    ship_package(docs.sparkSession)
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
    names = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in _chunks(batch.column(1), SCORED):
                hashes, sizes = tokens(texts)
                counts, chance = model.score(hashes, sizes)
                starts = np.cumsum(sizes) - sizes
                sums = lambda values: np.add.reduceat(values, starts)
                base = sums(np.log10((counts + 1) / (model.total + model.types + 1)))
                found = [sizes, sums((counts > 0).astype(np.int64)), np.full(len(texts), model.total), base, sums(np.log10(chance))]
                columns = [batch.column(0).slice(start, len(texts)), *(pa.array(c, kind) for c, kind in zip(found, kinds[1:]))]
                yield pa.RecordBatch.from_arrays(columns, names=names)
        release_memory()

    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
