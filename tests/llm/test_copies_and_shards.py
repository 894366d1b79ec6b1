"""Exact copies, near duplicates, repeated passages and shards against plain versions."""

from __future__ import annotations

import random

import pytest

from daycast.llm.exact_copies import drop_exact_copies, mark_exact_copies
from daycast.llm.groups import components
from daycast.llm.near_duplicates import drop_near_duplicates, least_matches, near_duplicates
from daycast.llm.passages import repeated_passages
from daycast.llm.sharding import assign_shards

SCHEMA = "doc_id long, text string, size long, kept string"  # the last two clash with result names


def made_up_words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n)]


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up documents: fresh ones, copies, near copies and odd rows."""
    rng = random.Random(4)
    texts: list[str | None] = [None, "", " \n", "one", "one", "ONE", "two words", "two words"]
    for _ in range(30):
        words = made_up_words(rng, rng.randint(30, 120))
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 4)):
            copy = list(words)
            for _ in range(rng.randint(0, 8)):
                copy[rng.randrange(len(copy))] = rng.choice("xyz") * 4
            texts.append(" ".join(copy))
    rows = [(i, text, None, "x") for i, text in enumerate(texts)]
    return rows + [(2, " \n", None, "x"), (None, "one", None, None)], texts


def test_exact_copies_keep_one_row_of_each_text(spark, documents):
    rows, _ = documents
    docs = spark.createDataFrame(rows, SCHEMA)
    for keep, pick in (("smallest", min), ("largest", max)):
        groups: dict[str, list] = {}
        for doc_id, text, *_ in rows:
            groups.setdefault(text or "", []).append(doc_id)
        found = mark_exact_copies(docs, keep=keep).select("row.doc_id", "row.text", "keep_id", "group_size", "kept").collect()
        assert len(found) == len(rows)
        for row in found:
            group = groups[row["text"] or ""]
            assert row["group_size"] == len(group)
            assert row["keep_id"] == pick(i for i in group if i is not None)
        assert sum(row["kept"] for row in found) == len(groups)
        assert all(row["doc_id"] == row["keep_id"] for row in found if row["kept"])
    left = drop_exact_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)


def test_very_frequent_texts_are_counted_whole(spark):
    docs = spark.range(500).selectExpr("id as doc_id", "if(id % 3 = 0, 'copy', concat('text ', id)) as text")
    found = {row["doc_id"]: row for row in mark_exact_copies(docs).select("row.doc_id", "keep_id", "group_size", "kept").collect()}
    assert len(found) == 500
    assert found[300]["keep_id"] == 0 and found[300]["group_size"] == 167 and not found[300]["kept"] and found[0]["kept"]
    assert found[301]["group_size"] == 1 and found[301]["kept"]


def shingled(text: str | None, n: int) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} if words else set()


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_match_all_pairs(spark, documents, words):
    rows, texts = documents
    sets = [shingled(text, words) for text in texts]
    group = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA), words=words).collect()
    assert len(found) == len(rows)
    for row in found:
        if row["doc_id"] is None:
            assert row["component_id"] is None and row["kept"]
        else:
            assert (row["component_id"], row["n_shingles"]) == (group[row["doc_id"]], len(sets[row["doc_id"]]))
            assert row["kept"] == (row["doc_id"] == row["component_id"])


def test_near_duplicates_of_an_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(empty).count() == 0
    assert drop_near_duplicates(empty).columns == empty.columns


def test_signature_threshold_misses_few_pairs():
    assert least_matches(0.8) == 12
    assert least_matches(1.0) == 32


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (102, 101), (7, 7)], "a long, b long")
    found = {row["node"]: row["component"] for row in components(edges).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100, 102: 100}


def test_repeated_passages_are_found_and_clean_documents_left(spark):
    rng = random.Random(8)
    passage = made_up_words(rng, 60)
    short = made_up_words(rng, 40)
    changed = [*passage[:30], "changed", *passage[31:]]
    texts = [made_up_words(rng, 200) for _ in range(12)]
    for i, part in ((1, passage), (3, passage), (5, changed), (6, short), (7, short)):
        texts[i][50:50] = part
    rows = [(i, " ".join(words), None, None) for i, words in enumerate(texts)] + [(90, None, None, None), (91, "", None, None), (None, " ".join(passage), None, None)]
    found = repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {row["doc_id"] for row in found} == {3, 5}
    exact = next(row for row in found if row["doc_id"] == 3)
    assert (exact["start"], exact["words"], exact["source_id"], exact["source_start"]) == (50, 60, 1, 50)


def test_shards_are_even_and_keep_texts_together(spark, documents):
    rows = [(i, f"text {i % 700} " * (i % 13), None, None) for i in range(3000)] + [(None, None, None, None), (5, "", None, None)]
    found = assign_shards(spark.createDataFrame(rows, SCHEMA), 4).collect()
    assert len(found) == len(rows)
    sizes, slots = [0] * 4, [[] for _ in range(4)]
    for row in found:
        sizes[row["shard"]] += row["size"]
        slots[row["shard"]].append(row["slot"])
    assert all(sorted(own) == list(range(len(own))) for own in slots)
    assert max(sizes) < 1.02 * sum(sizes) / 4
    assert assign_shards(spark.createDataFrame([], SCHEMA), 4).count() == 0


def test_a_text_that_outweighs_a_shard_is_spread(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "if(id < 2400, 'the same words', concat('text ', id)) as text")
    sizes = [row["bytes"] for row in assign_shards(docs, 4).groupBy("shard").agg({"size": "sum"}).toDF("shard", "bytes").collect()]
    assert len(sizes) == 4 and max(sizes) < 1.05 * sum(sizes) / 4


def test_passages_are_found_among_frequent_phrases(spark):
    # Made-up texts: pairs share a passage, and all of them share a few phrases.
    rng = random.Random(4)
    phrases = [made_up_words(rng, 5) for _ in range(6)]
    texts: list[str] = []
    for _ in range(150):
        passage = [word for _ in range(9) for word in (*rng.choice(phrases), *made_up_words(rng, 1))]
        texts += [" ".join([*made_up_words(rng, 30), *passage, *made_up_words(rng, 30)]) for _ in range(2)]
    found = repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    pairs = {(row["doc_id"], row["source_id"]) for row in found.collect()}
    assert pairs == {(second, second - 1) for second in range(1, 300, 2)}
