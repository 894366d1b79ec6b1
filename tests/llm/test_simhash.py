"""Fingerprints and their groups against plain versions, on made-up texts and numbers."""

from __future__ import annotations

import random

import numpy as np
from xxhash import xxh64_intdigest

from daycast.llm import groups
from daycast.llm import simhash
from daycast.llm.simhash import fingerprint, nearest_groups, simhash_groups

SCHEMA = "doc_id long, text string, fingerprint string, component_id long"


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: list[int], radius: int) -> list[int]:
    label = list(range(len(prints)))
    for _ in prints:
        for i, one in enumerate(prints):
            for j, other in enumerate(prints):
                if (one ^ other).bit_count() <= radius:
                    label[i] = label[j] = min(label[i], label[j])
    return label


def near_numbers(rng: random.Random, count: int) -> list[int]:
    made = [rng.getrandbits(64)]
    while len(made) < count:
        flips = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        made.append(rng.choice(made) ^ flips if rng.random() < 0.7 else rng.getrandbits(64))
    return list(dict.fromkeys(made))


def test_fingerprints_equal_a_count_of_each_bit(monkeypatch):
    rng = random.Random(1)
    texts = [None, "", " \n", "One", "one two", "a b c", "É İ ΑΣ x"] + [" ".join(rng.choices("abcdef", k=rng.randint(3, 200))) for _ in range(40)]
    assert [fingerprint(text) for text in texts] == [plain_fingerprint(text) for text in texts]
    monkeypatch.setattr(simhash, "PIECE", 7)
    assert [fingerprint(text) for text in texts] == [plain_fingerprint(text) for text in texts]


def test_bit_planes_find_all_near_numbers():
    rng = random.Random(2)
    cells = [near_numbers(rng, size) for size in (1, 2, 63, 64, 65, 200, 1)]
    bounds = np.cumsum([0, *map(len, cells)])
    for radius in (0, 1, 3, 5):
        label = nearest_groups(np.array([n for cell in cells for n in cell], np.uint64), bounds, radius)
        expected = [start + i for start, cell in zip(bounds, cells) for i in plain_groups(cell, radius)]
        assert label.tolist() == expected


def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    rng = random.Random(3)
    texts: list[str | None] = [None, "", "one", "ONE", "two words"]
    for _ in range(25):
        words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(rng.randint(60, 200))]
        for _ in range(rng.randint(1, 6)):
            texts.append(" ".join(words))
            words = [*words[:-1], "changed"] if rng.random() < 0.5 else words[1:]
    rows = [(i + 10, text, "x", 1) for i, text in enumerate(texts)]
    prints = [plain_fingerprint(text) for text in texts]
    label = plain_groups(prints, 3)
    expected = {i + 10: (f"{prints[i]:016x}", label[i] + 10) for i in range(len(texts))}
    assert len(set(label)) < len(texts) - 10
    docs = spark.createDataFrame([*rows, (None, "one", None, None), (10, None, None, None)], SCHEMA)
    for block in (5_000, 8):
        monkeypatch.setattr(groups, "BLOCK", block)
        found = simhash_groups(docs).collect()
        assert len(found) == len(rows) + 2
        assert {row[0]: tuple(row[1:]) for row in found if row[0] is not None} == expected
        assert [tuple(row[1:]) for row in found if row[0] is None] == [expected[12]]
    assert simhash_groups(docs.limit(0)).collect() == []
