"""Token packing: cut documents into pieces and place them in fixed-length sequences.

Documents are tokenised inside Spark tasks.  A document longer than a sequence is cut into full
pieces and one remainder; every other document stays whole.  Pieces are dealt over groups by a
hash, so no task ever holds more than a group, and each group is packed by the sum-of-squares rule:
a piece goes where the sum of the squared counts of open sequences per residual gap becomes
smallest.  That rule keeps gaps of every size in stock, so later pieces find an exact fit.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daycast.llm.groups import join_counted, release_memory
from daycast.session import ship_package, write_table

#: Words whose tokens a worker remembers before it forgets the rare ones.
WORD_MEMORY = 500_000
#: Pieces per packing group.  A group is packed in one task, about 10 microseconds a piece.
GROUP_PIECES = 100_000
#: Pieces below this share of a sequence go last.  Groups try each and keep the best.
SHORT = (1 / 16, 1 / 8, 1 / 4)
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"


#: A full stop or comma after a letter or digit and before a space is a token of its own.
_STOP = re.compile(r"(?<=[^\W_])([.,]) ")


class WordCodes(dict):
    """Numbers for words, given out in the order in which words are first looked up."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = code = len(self)
        return code


class WordTokens:
    """Token ids of texts, remembering the ids of each word.

    Exact for tokenizers that ignore case, drop white space and end tokens where letters or digits
    meet other signs: a text's ids are then its words' ids in order.
    """

    def __init__(self, tokenizer_json: str, memory: int = WORD_MEMORY) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.memory = memory
        self._forget()

    def _forget(self) -> None:
        self.codes = WordCodes()
        self.ids = np.empty(0, np.uint32)
        self.starts = np.zeros(1, np.int64)
        self.uses = np.zeros(0, np.int64)

    def _forget_rare(self) -> None:
        """Keep the words used more than twice, or none if those alone fill half the memory."""
        words, starts, ids, kept = list(self.codes), self.starts, self.ids, np.flatnonzero(self.uses > 2)
        self._forget()
        if len(kept) <= self.memory // 2:
            sizes = starts[kept + 1] - starts[kept]
            self.starts = np.concatenate([[0], np.cumsum(sizes)])
            self.ids = ids[np.repeat(starts[kept] - self.starts[:-1], sizes) + np.arange(self.starts[-1])]
            self.codes.update((words[old], code) for code, old in enumerate(kept.tolist()))
            self.uses = np.zeros(len(kept), np.int64)

    def _split(self, text: str) -> list[str]:
        text = text.replace("\n", " ")
        lower = text.lower()
        # The lower case of a capital sigma depends on its place, some letters become two signs, and
        # a special token keeps its case; such texts are only split at spaces.
        if len(lower) == len(text) and "\u03a3" not in text and "<|" not in text:
            text = _STOP.sub(r" \1 ", lower)
        return text.split(" ")

    def _learn(self) -> None:
        """Encode the words that were looked up for the first time."""
        encoded = [e.ids for e in self.tokenizer.encode_batch(self.codes.new, add_special_tokens=False)]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(encoded), np.uint32, int(sizes.sum()))])
        self.codes.new = []

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in one array, and the number of ids of each text."""
        if len(self.codes) > self.memory:
            self._forget_rare()
        words = [self._split(text) for text in texts]
        word_ends = np.cumsum([len(own) for own in words])
        sequence = np.fromiter(map(self.codes.__getitem__, chain.from_iterable(words)), np.int64, int(word_ends[-1]))
        if self.codes.new:
            self._learn()
        uses = np.bincount(sequence, minlength=len(self.codes))
        uses[: len(self.uses)] += self.uses
        self.uses = uses
        begins = self.starts[sequence]
        sizes = self.starts[sequence + 1] - begins
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(begins - (ends - sizes), sizes) + np.arange(ends[-1])]
        return ids, np.diff(ends[word_ends - 1], prepend=0)


@lru_cache(maxsize=1)
def word_tokens(tokenizer_json: str, memory: int = WORD_MEMORY) -> WordTokens:
    """The worker's tokenizer; later tasks of the same worker find its memory filled."""
    return WordTokens(tokenizer_json, memory)


def tokenized_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    word_memory: int = WORD_MEMORY,
) -> DataFrame:
    """One row per piece of each document: ``doc_id, piece, start, length, token_ids``.

    A document's ids are its text's ids and then ``end_id``; a null or empty text has the end only.
    A worker remembers the tokens of ``word_memory`` words, about 250 bytes each.
    ``token_ids`` holds little-endian unsigned 32-bit ids.  Rows with a null id are kept, and
    repeated rows give repeated pieces.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokens = word_tokens(model.value, word_memory)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids, counts = tokens.encode([text or "" for text in part.column(1).to_pylist()])
                rows: list[tuple] = []
                begin = 0
                for doc_id, count in zip(part.column(0).to_pylist(), counts.tolist()):
                    own = np.append(ids[begin : begin + count], np.uint32(end_id)).astype("<u4")
                    begin += count
                    for piece, start in enumerate(range(0, len(own), max_tokens)):
                        cut_ids = own[start : start + max_tokens]
                        rows.append((doc_id, piece, start, len(cut_ids), cut_ids.tobytes()))
                columns = list(zip(*rows))
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                names = ["doc_id", "piece", "start", "length", "token_ids"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)
        release_memory()

    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ship_package(docs.sparkSession)
    return narrow.mapInArrow(cut, PIECE_SCHEMA)


def place_by_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length, placed in the given order.

    Each length goes where the sum over gaps of (open sequences with that gap) squared becomes
    smallest; full sequences do not count.  Of equal choices, the smallest gap wins.
    """
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    counts = np.zeros(capacity + 1, np.int64)
    sequences, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    made = 0
    for i, length in enumerate(lengths.tolist()):
        gaps = counts[length:capacity]
        # Moving one sequence from gap g to g - length changes the sum by 2 (N(g-length) - N(g)) + 2,
        # or by 1 - 2 N(g) when it becomes full; a new one at gap c adds 2 N(c) + 1.
        change = 2 * (counts[: capacity - length] - gaps) + 2
        if len(change):
            change[0] = 1 - 2 * gaps[0]
            change[gaps == 0] = np.iinfo(np.int64).max
            best = int(change.argmin())
        fresh = 2 * counts[capacity - length] + 1 if length < capacity else 0
        if len(change) and change[best] <= fresh:
            gap = length + best
            sequence = open_at[gap].pop()
            counts[gap] -= 1
        else:
            gap, sequence = capacity, made
            made += 1
        sequences[i], offsets[i] = sequence, capacity - gap
        if gap > length:
            open_at[gap - length].append(sequence)
            counts[gap - length] += 1
    return sequences, offsets


def pack_pieces(pieces: DataFrame, max_tokens: int = 2048, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` (any columns beside ``doc_id, piece, length``) with ``sequence_id`` and ``offset``.

    Pieces are dealt over groups by a hash of document and piece.  Inside a group they are placed
    in hash order, the short ones last and by falling length, since those fill what gaps remain.
    What counts as short is chosen per group, so that the fewest sequences come out.  Only lengths
    take part; token ids and other columns stay in the stored pieces and are joined at the end.
    """
    stored = write_table(pieces.withColumn("piece_key", F.monotonically_increasing_id()), "token_pieces")
    groups = max(1, -(-stored.count() // group_pieces))
    deal = F.xxhash64("doc_id", "piece")
    dealt = stored.select("piece_key", "length", deal.alias("deal"), F.pmod(deal, F.lit(groups)).alias("pack_group"))

    def place(table: pa.Table) -> pa.Table:
        lengths, keys, deal = (table[name].to_numpy() for name in ("length", "piece_key", "deal"))
        tried = []
        for share in SHORT:
            short = lengths < max_tokens * share
            order = np.lexsort((keys, deal, np.where(short, -lengths, 0), short))
            tried.append((order, *place_by_squares(lengths[order], max_tokens)))
        order, sequences, offsets = min(tried, key=lambda t: t[1].max())
        first = table["pack_group"][0].as_py() << 32
        return pa.table({"piece_key": keys[order], "sequence_id": first + sequences, "offset": offsets})

    placed = dealt.groupBy("pack_group").applyInArrow(place, "piece_key long, sequence_id long, offset long")
    return join_counted(stored, write_table(placed, "piece_places"), "piece_key").drop("piece_key")


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The training sequences themselves: ``sequence_id, length, token_ids`` from packed pieces."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["token_ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("token_ids"))


def pack_documents(docs: DataFrame, tokenizer_path: str, max_tokens: int = 2048, word_memory: int = WORD_MEMORY) -> DataFrame:
    """Tokenise and pack: a row per piece with its ``token_ids``, ``sequence_id`` and ``offset``."""
    return pack_pieces(tokenized_pieces(docs, tokenizer_path, max_tokens, word_memory=word_memory), max_tokens)
