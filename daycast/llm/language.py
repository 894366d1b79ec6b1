"""Language identification for texts that may mix languages.

A model holds, for each language, the log-probability of hashed byte trigrams.  A text is read in
short segments; expectation-maximisation estimates what share of them each language wrote.  More
languages always fit better, so a set of languages must earn a penalty per member.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daycast.llm.groups import join_counted, release_memory
from daycast.session import ship_package, write_table

#: Trigrams are hashed to this many bits, so a model has at most 2**BITS numbers a language.
BITS = 16
#: Bytes of a segment.
SEGMENT = 64
ROUNDS = 12
#: Log-likelihood that a further language must add, per logarithm of the number of segments.
PENALTY = 8.0
UNKNOWN = "und"

#: ASCII characters other than letters count as space.
_PLAIN = bytes(i if i > 127 or chr(i).isalpha() else 32 for i in range(256))


@dataclass
class LanguageModel:
    languages: list[str]
    log_probs: np.ndarray  # (trigram, language)


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A trigram code per byte of all texts, each with two spaces at its end, and each text's size."""
    plain = [text.lower().encode().translate(_PLAIN) + b"  " for text in texts]
    data = np.frombuffer(b"".join(plain) + b"  ", np.uint8).astype(np.uint32)
    codes = (data[:-2] * np.uint32(40503) + data[1:-1]) * np.uint32(40503) + data[2:]
    return (codes ^ (codes >> np.uint32(BITS))) & np.uint32(2**BITS - 1), np.array([len(p) for p in plain], np.int64)


def _chunks(column: pa.Array, characters: int = 1_000_000) -> Iterator[tuple[int, list[str]]]:
    """The texts from each start row on, about ``characters`` at a time; null counts as empty."""
    start, held, size = 0, [], 0
    for i, text in enumerate(value.as_py() for value in column):
        held.append(text or "")
        size += len(held[-1])
        if size >= characters:
            yield start, held
            start, held, size = i + 1, [], 0
    if held:
        yield start, held


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from all rows with a text and a language."""
    ship_package(labelled.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = np.array(batch.column(1).to_pylist(), object)
            for start, texts in _chunks(batch.column(0)):
                codes, sizes = _trigrams(texts)
                owner = np.repeat(languages[start : start + len(texts)], sizes)
                for language in set(languages[start : start + len(texts)]):
                    found = np.bincount(codes[owner == language], minlength=2**BITS)
                    totals[language] = totals.get(language, 0) + found
        for language, total in totals.items():
            seen = np.flatnonzero(total)
            columns = [pa.array([language] * len(seen)), pa.array(seen), pa.array(total[seen])]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "code", "n"])

    known = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    counts = known.mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((2**BITS, len(languages)), 0.5)
    table[counts["code"].to_numpy(), [languages.index(name) for name in counts["lang"]]] += counts["n"].to_numpy()
    return LanguageModel(languages, np.log(table / table.sum(0)).astype(np.float32) if languages else table)


def _fit(likelihoods: np.ndarray, doc: np.ndarray, starts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each document, and the log-likelihood they reach."""
    top = likelihoods.max(1)
    weights = np.exp(likelihoods - top[:, None])
    shares = allowed / allowed.sum(1, keepdims=True)
    segments = np.bincount(doc, minlength=len(allowed))[:, None]
    for _ in range(ROUNDS):
        parts = weights * shares[doc]
        parts /= np.maximum(parts.sum(1, keepdims=True), 1e-300)
        shares = (np.add.reduceat(parts, starts) + 0.1 * allowed) / (segments + 0.1 * allowed.sum(1, keepdims=True))
    reached = np.log(np.maximum((weights * shares[doc]).sum(1), 1e-300)) + top
    return shares, np.add.reduceat(reached, starts)


def language_shares(texts: list[str], model: LanguageModel) -> np.ndarray:
    """Each text's share of each language; languages outside its chosen set have 0."""
    codes, sizes = _trigrams(texts)
    ends = np.cumsum(sizes)
    scores = model.log_probs[codes]
    scores[ends - 1] = scores[ends - 2] = 0  # these trigrams would reach into the next text
    counts = -(-sizes // SEGMENT)
    starts = np.cumsum(counts) - counts
    doc = np.repeat(np.arange(len(texts)), counts)
    begins = np.repeat(ends - sizes, counts) + (np.arange(len(doc)) - starts[doc]) * SEGMENT
    likelihoods = np.add.reduceat(scores, begins).astype(np.float64)

    width = len(model.languages)
    alone = np.add.reduceat(likelihoods, starts)
    shares, reached = _fit(likelihoods, doc, starts, np.ones((len(texts), width)))
    penalty = PENALTY * np.log(counts + 1.0)
    best = alone.max(1) - penalty
    chosen = shares * 0
    single = alone.argmax(1)
    chosen[np.arange(len(texts)), single] = shares[np.arange(len(texts)), single]
    order = np.argsort(np.argsort(-shares, 1), 1)
    mixed = np.flatnonzero(reached - 2 * penalty > best)
    for size in range(2, width + 1) if len(mixed) else ():
        inside = np.isin(doc, mixed)
        own = counts[mixed]
        fit, got = _fit(likelihoods[inside], np.repeat(np.arange(len(mixed)), own), np.cumsum(own) - own, (order[mixed] < size) * 1.0)
        better = got - size * penalty[mixed] > best[mixed]
        chosen[mixed[better]] = fit[better]
        best[mixed[better]] = (got - size * penalty[mixed])[better]
    return chosen


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score, languages`` for every row.

    ``languages`` maps the chosen languages to their shares, ``lang_pred`` is the largest and
    ``score`` its share.  A null text, one without any letter, or a model that learned nothing gives
    'und' with score 0 and no languages.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for start, texts in _chunks(batch.column(1)):
                names, scores, found = [], [], []
                shares = language_shares(texts, model) if model.languages else np.zeros((len(texts), 1))
                for text, row in zip(texts, shares):
                    letters = bool(model.languages) and any(map(str.isalpha, text))
                    names.append(model.languages[int(row.argmax())] if letters else UNKNOWN)
                    scores.append(float(row.max()) if letters else 0.0)
                    found.append([(model.languages[i], float(row[i])) for i in np.flatnonzero(row)] if letters else [])
                ids = batch.column(0).slice(start, len(texts))
                columns = [ids, pa.array(names), pa.array(scores), pa.array(found, pa.map_(pa.string(), pa.float64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score", "languages"])
        release_memory()

    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(predict, "doc_id long, lang_pred string, score double, languages map<string,double>")


def drop_unidentified(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose text has an identifiable language, with its columns.

    The model learns from the table's own labels.  A table without any label loses only the rows
    without a letter.
    """
    model = learn_languages(docs, text_col, lang_col)
    if not model.languages:
        return docs.filter(F.col(text_col).rlike(r"\p{L}"))
    found = identify_languages(docs, model, id_col, text_col).filter(F.col("lang_pred") == UNKNOWN)
    unknown = write_table(found.select(F.col("doc_id").alias(id_col)).distinct(), "unidentified")
    return join_counted(docs, unknown, id_col, "left_anti").select(docs.columns)
