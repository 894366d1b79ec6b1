"""Repeated passages against a search of all stretches, on made-up words."""

from __future__ import annotations

import random

import numpy as np

from daycast.llm.passages import compact_windows, repeated_passages

SCHEMA = "doc_id long, text string, start string"


def _words(rng: random.Random, count: int) -> list[str]:
    return [f"w{rng.randrange(5000)}" for _ in range(count)]


def _unfound(texts: dict[int, list[str]], found: list) -> list[tuple[int, int]]:
    """Stretches of 50 words that an earlier text has and no found passage covers."""
    seen: dict[tuple[str, ...], int] = {}
    missed = []
    for doc_id, words in sorted(texts.items()):
        for start in range(len(words) - 49):
            stretch = tuple(words[start : start + 50])
            covered = any(row["doc_id"] == doc_id and row["start"] <= start and start + 50 <= row["start"] + row["words"] for row in found)
            if seen.setdefault(stretch, doc_id) < doc_id and not covered:
                missed.append((doc_id, start))
    return missed


def test_passages_behind_documents_that_hold_most_of_them(spark):
    rng, texts = random.Random(5), {}
    for case in range(100):
        passage = _words(rng, 60)
        cut = rng.randrange(13)
        for k, part in enumerate((passage[cut : cut + 48], passage, passage)):
            texts[10 * case + k] = _words(rng, rng.randrange(40)) + part + _words(rng, rng.randrange(40))
    footer = _words(rng, 30)  # a frequent line is no passage
    for case in range(1000, 1100):
        texts[case] = _words(rng, 80) + footer + _words(rng, 80)
    rows = [(doc_id, " ".join(words), None) for doc_id, words in texts.items()]
    found = repeated_passages(spark.createDataFrame(rows + [(5000, None, None), (5001, "", "x"), (None, rows[0][1], None)], SCHEMA)).collect()
    assert _unfound(texts, found) == []
    assert {row["doc_id"] for row in found} == {10 * case + 2 for case in range(100)}
    assert all(row["source_id"] == row["doc_id"] - 1 for row in found)


def test_no_passages_in_an_empty_table(spark):
    assert repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []


def test_one_repeated_word_takes_linear_time():
    windows = compact_windows(np.zeros(1_000_000, np.uint64), 46)
    assert len(windows) == 1_000_000 - 45 and windows[7] == (7, 7, 999_999)
    hashes = np.array([5, 2, 9, 2, 7], np.uint64)
    assert sorted(compact_windows(hashes, 2)) == [(0, 1, 4), (2, 3, 4)]


def test_windows_of_many_texts_at_once():
    rng = np.random.default_rng(3)
    for limit in (3, 60, 2**63):
        sizes = rng.integers(0, 40, 60)
        hashes, begin, expected = rng.integers(0, limit, sizes.sum()).astype(np.uint64), 0, []
        for size in sizes.tolist():
            own = hashes[begin : begin + size].tolist()
            for centre, value in enumerate(own):
                left = max((i + 1 for i in range(centre) if own[i] <= value), default=0)
                right = min((i - 1 for i in range(centre + 1, size) if own[i] < value), default=size - 1)
                if right - left + 1 >= 7:
                    expected.append((begin + left, begin + centre, begin + right))
            begin += size
        assert compact_windows(hashes, 7, sizes) == expected and expected


def test_changed_passages_behind_documents_that_hold_most_of_them(spark):
    rng, texts = random.Random(8), {}
    for case in range(100):
        passage = _words(rng, 60)
        cut, changed = rng.randrange(13), passage.copy()
        changed[rng.randrange(60)] = "other"
        for k, part in enumerate((passage[cut : cut + 48], passage, changed)):
            texts[10 * case + k] = _words(rng, rng.randrange(40)) + part + _words(rng, rng.randrange(40))
    rows = [(doc_id, " ".join(words), None) for doc_id, words in texts.items()]
    found = repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(row["doc_id"], row["source_id"]) for row in found} == {(10 * case + 2, 10 * case + 1) for case in range(100)}
