"""Packing, language models, licences, decontamination and page text on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import time
from collections import Counter

import numpy as np
import pytest

from daycast.llm import elias_fano, html_text, ngram_model
from daycast.llm.decontamination import drop_contaminated, find_benchmark_items
from daycast.llm.html_blocks import blocks
from daycast.llm.html_text import BlockVectors, extract_main_text, train_labeller
from daycast.llm.language import drop_unidentified, identify_languages, learn_languages
from daycast.llm.licences import find_licences
from daycast.llm.ngram_model import score_texts, train
from daycast.llm.packing import pack_documents, packed_sequences, place_by_squares

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, lang string, score double"
ODD = [(900, None, "en", None), (901, "", "en", None), (902, "12 - 34 ²", None, None), (None, "some words", "en", None), (900, None, "en", None)]


def test_packed_sequences_give_the_token_ids_back(spark):
    from tokenizers import Tokenizer

    rng = random.Random(2)
    signs = ["word", "Other,", "It's", "a),", "É.", "ΑΣ", "İ,", "<|endoftext|>", "\t", "3.5kg"]
    texts = [" ".join(rng.choice(signs) for _ in range(rng.randint(0, 90))) for _ in range(60)]
    rows = [(i, text, None, None) for i, text in enumerate(texts)] + ODD[:2]
    packed = pack_documents(spark.createDataFrame(rows, SCHEMA), TOKENIZER, max_tokens=64)
    sequences = {row["sequence_id"]: np.frombuffer(row["token_ids"], "<u4") for row in packed_sequences(packed).collect()}
    assert max(map(len, sequences.values())) <= 64
    assert len(sequences) <= 1.15 * sum(map(len, sequences.values())) / 64 + 1
    tokenizer, pieces = Tokenizer.from_file(TOKENIZER), {}
    for row in packed.collect():
        ids = sequences[row["sequence_id"]][row["offset"] : row["offset"] + row["length"]]
        pieces.setdefault(row["doc_id"], {})[row["piece"]] = ids.tolist()
    for doc_id, text, *_ in rows:
        whole = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [pieces[doc_id][i] for i in range(len(pieces[doc_id]))] == [whole[i : i + 64] for i in range(0, len(whole), 64)]
    assert pack_documents(spark.createDataFrame([], SCHEMA), TOKENIZER).count() == 0


def test_placement_follows_the_squares():
    lengths = np.random.default_rng(1).integers(1, 21, 300)
    sequences, offsets = place_by_squares(lengths, 20)
    gaps: dict[int, int] = {}
    for length, sequence in zip(lengths.tolist(), sequences.tolist()):
        def cost(target):
            after = {**gaps, target: gaps.get(target, 20) - length}
            return sum(n * n for gap, n in Counter(after.values()).items() if gap)
        options = [s for s, gap in gaps.items() if gap >= length] + [len(gaps)]
        assert cost(sequence) == min(map(cost, options))
        assert gaps.get(sequence, 20) >= length
        gaps[sequence] = gaps.get(sequence, 20) - length


def test_elias_fano_finds_exactly_its_values():
    rng = np.random.default_rng(3)
    for size, universe in ((0, 2**32), (1, 2**32), (500, 1000), (3000, 2**32), (2000, 2**48)):
        values = np.unique(rng.integers(0, universe, size, np.uint64))
        queries = np.concatenate([values, rng.integers(0, universe, 500, np.uint64)])
        place = {value: i for i, value in enumerate(values.tolist())}
        assert elias_fano.find(elias_fano.encode(values, universe), queries).tolist() == [place.get(q, -1) for q in queries.tolist()]


def test_model_scores(spark):
    rng = random.Random(6)
    words = [f"w{int(rng.paretovariate(0.8)) % 80}" for _ in range(6000)]
    texts = [" ".join(words[i : i + 30]) for i in range(0, 6000, 30)]
    learned = spark.createDataFrame([(i, text, None, None) for i, text in enumerate(texts)], SCHEMA)
    model = train(learned)
    counts = Counter(word for text in texts for word in [*text.split(), None])
    total, types = sum(counts.values()), len(counts)
    rows = {row["doc_id"]: row for row in score_texts(spark.createDataFrame([(1, "W1 w2 never", None, None), *ODD[:2]], SCHEMA), model).collect()}
    base = sum(math.log10((counts[word] + 1) / (total + types + 1)) for word in ("w1", "w2", "never", None))
    assert rows[1]["base_score"] == pytest.approx(base) and (rows[1]["n_tokens"], rows[1]["n_known"]) == (4, 3)
    assert rows[900]["n_tokens"] == 1 and rows[900]["score"] == rows[901]["score"]
    # What can follow a known context never adds up to more than one, and loses little to rounding.
    following = spark.createDataFrame([(i, f"w1 {word}", None, None) for i, word in enumerate([w for w in counts if w] + ["never"])], SCHEMA)
    from daycast.llm.ngram_model import tokens

    hashes, sizes = tokens([row["text"] for row in following.collect()] + ["w1"])
    _, chance = model.score(hashes, sizes)
    second = np.cumsum(sizes) - sizes + 1
    assert 0.85 < chance[second].sum() <= 1
    nothing = score_texts(learned.limit(3), train(learned.limit(0))).collect()
    assert all(row["score"] == 0 and row["base_score"] == 0 for row in nothing)


def test_scores_depend_on_two_words_before(spark):
    learned = spark.createDataFrame([(i, "a b c" if i % 2 else "x b d", None, None) for i in range(10)], SCHEMA)
    asked = spark.createDataFrame([(1, "a b c", None, None), (2, "a b d", None, None)], SCHEMA)
    scores = {row["doc_id"]: row["score"] for row in score_texts(asked, train(learned)).collect()}
    assert scores[1] > scores[2] + 0.3


def plain_score(learned: list[str], text: str) -> tuple[float, int]:
    """The log-probability of a text by discounted counts of one to three words, and its tokens."""
    grams: Counter = Counter()
    for known in learned:
        words = ["<", "<", *known.lower().split(), None]
        for at in range(2, len(words)):
            grams.update(tuple(words[at - back : at + 1]) for back in range(3))
    alone = {gram: n for gram, n in grams.items() if len(gram) == 1}
    total = sum(alone.values())
    unseen = min(max(sum(n == 1 for n in alone.values()), 1) / total, 0.5)
    words, score = ["<", "<", *text.lower().split(), None], 0.0
    for at in range(2, len(words)):
        chance = (1 - unseen) * alone[words[at],] / total if (words[at],) in alone else unseen
        for back in (1, 2):
            context = tuple(words[at - back : at])
            after = {gram: n for gram, n in grams.items() if len(gram) == back + 1 and gram[:-1] == context}
            if after:
                own = after.get((*context, words[at]), 0)
                chance = (max(own - 0.75, 0) + 0.75 * len(after) * chance) / sum(after.values())
        score += math.log10(chance)
    return score, len(words) - 2


@pytest.mark.parametrize("shard_bytes", [10_000_000, 300])
def test_scores_are_those_of_a_plain_model(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(ngram_model, "SHARD_BYTES", shard_bytes)
    rng = random.Random(8)
    made = [" ".join(f"w{int(rng.paretovariate(0.9)) % 40}" for _ in range(rng.randint(0, 25))) for _ in range(90)]
    learned, asked = made[:70], [*made[60:], "never w1 W2", ""]
    model = train(spark.createDataFrame([(i, text, None, None) for i, text in enumerate(learned)], SCHEMA))
    scores = score_texts(spark.createDataFrame([(i, text, None, None) for i, text in enumerate(asked)], SCHEMA), model)
    for row in scores.collect():
        score, count = plain_score(learned, asked[row["doc_id"]])
        # Two stored probabilities a token are each rounded down by up to one step.
        assert row["n_tokens"] == count and score - 2 * count / ngram_model.STEPS <= row["score"] <= score + 1e-9


ENGLISH = "the quick brown fox jumps over the lazy dog and then it runs through the forest with the others".split()
GERMAN = "der schnelle braune fuchs springt über den faulen hund und dann läuft er durch den wald mit den anderen".split()


def test_languages(spark):
    rng = random.Random(1)
    text = lambda words, n: " ".join(rng.choice(words) for _ in range(n))
    rows = [(i, text(*((ENGLISH, 40) if i % 2 else (GERMAN, 40))), "en" if i % 2 else "de", None) for i in range(80)]
    model = learn_languages(spark.createDataFrame(rows, SCHEMA))
    asked = [(1, text(ENGLISH, 8), None, None), (2, text(GERMAN, 8), None, None), (3, text(GERMAN, 300) + " " + text(ENGLISH, 150), None, None), *ODD[:3]]
    found = {row["doc_id"]: row for row in identify_languages(spark.createDataFrame(asked, SCHEMA), model).collect()}
    assert [found[i]["lang_pred"] for i in (1, 2, 3, 900, 901, 902)] == ["en", "de", "de", "und", "und", "und"]
    assert set(found[3]["languages"]) == {"de", "en"} and 0.55 < found[3]["score"] < 0.8
    assert set(found[1]["languages"]) == {"en"} and found[900]["score"] == 0
    docs = spark.createDataFrame(rows + ODD, SCHEMA)
    assert drop_unidentified(docs).count() == len(rows) + 1
    assert drop_unidentified(docs.filter("lang is null")).count() == 0


def test_licences(spark):
    rng = random.Random(7)
    prose = lambda: " ".join("".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 8))) for _ in range(12))
    wrapped = "Permission is hereby granted, free of charge, to any person obtaining a\ncopy of this software and associated documentation files"
    texts = {1: f"{prose()}\nReleased under the MIT License.", 2: f"Licensed under the Apache License, Version 2.0.\n{prose()}", 3: wrapped, 4: "You need a license to drive the car."}
    rows = [(i, text, None, None) for i, text in texts.items()] + [(i, "\n".join(prose() for _ in range(5)), None, None) for i in range(10, 150)] + ODD
    found = {(row["doc_id"], row["licence"]): row["lines"] for row in find_licences(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {(1, "mit"): [1], (2, "apache"): [0], (3, "mit"): [0, 1]}


def test_benchmark_items_with_other_values(spark):
    question = "Tom has 12 apples and buys 7 more at the market for 3 dollars each, how many apples does Tom have now?"
    renamed = question.replace("Tom", "Anna").replace("12", "45").replace("7", "9")
    mixed = question.replace("Tom has", "Anna has").replace("12", "45")  # one name became two
    before = "These words stand before the question. "
    rows = [(1, before + question, None, None), (2, before + renamed + " More text follows.", None, None), (3, before + mixed, None, None), (4, "He buys apples at the market.", None, None), (5, "what is two plus two", None, None), *ODD]
    items = spark.createDataFrame([(1, question), (2, "What is two plus two"), (3, None), (4, "")], "item_id long, text string")
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {(row["doc_id"], row["item_id"]): row for row in find_benchmark_items(docs, items).collect()}
    assert {(1, 1), (2, 1)} <= set(found) and not {3, 4} & {doc_id for doc_id, _ in found}
    assert (found[1, 1]["position"], found[1, 1]["changed_slots"], found[2, 1]["changed_slots"]) == (6, 0, 3)
    left = drop_contaminated(docs, items)
    assert left.columns == docs.columns and {3, 4} <= {row["doc_id"] for row in left.collect()}
    assert find_benchmark_items(docs, items.limit(0)).count() == 0


def test_benchmark_items_with_added_words_and_longer_names(spark):
    question = "Tom has 12 apples and buys 7 more at the market for 3 dollars each, how many apples does Tom have now?"
    texts = [
        question.replace("Tom has", "Tom now has"),
        question.replace("Tom", "Mary Ann"),
        question.replace("more at", "more of them at"),
        "A Short Quiz " + question,
        question.replace("Tom has", "Mary Ann has"),  # one name became two
    ]
    docs = spark.createDataFrame([(i, text, None, None) for i, text in enumerate(texts)], SCHEMA)
    found = find_benchmark_items(docs, spark.createDataFrame([(1, question)], "item_id long, text string")).collect()
    assert {row["doc_id"]: row["changed_slots"] for row in found} == {0: 0, 1: 1, 2: 0, 3: 0} and len(found) == 4
    assert {row["doc_id"]: row["position"] for row in found}[3] == 3
    numbers = spark.createDataFrame([(1, "3 5 7 9")], "item_id long, text string")
    assert find_benchmark_items(spark.createDataFrame([(1, "1 2 3 5 7 9", None, None)], SCHEMA), numbers).count() == 3


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><div class="cookie-banner">We use cookies.</div>
<ul class="menu"><li><a href=1>Home</a></li><li><a href=2>News</a></li></ul><div class="post"><h1>The &eacute;vent</h1>
<p>First   paragraph of <i>the</i> story, with &amp; some words.<p>Second&nbsp;paragraph of the story goes on.</div>
<script>var x = "<p>no</p>";</script><div class="comments"><p>I liked this story.</p></div><footer>&copy; 2020</footer></body></html>"""


def test_page_text(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (1, "u", PAGE)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    text = "The évent First paragraph of the story, with & some words. Second paragraph of the story goes on."
    assert sorted((row["page_id"], row["text"], row["n_chars"]) for row in found) == [(1, text, len(text)), (1, text, len(text)), (2, "", 0), (3, "", 0)]


def test_blocks_of_broken_markup():
    assert [text for text, *_ in blocks("<p>a<b>b<p>c<br>d<div>e</span></div><!-- x <p> -->f <")] == ["ab", "c d", "e", "f <"]
    assert blocks('<p title="a>b">x</p>')[0][0] == "x"
    assert blocks("<script>never closed") == []


def test_a_head_left_open_ends_where_the_page_begins():
    head = "<html><head><meta charset=utf-8><title>T</title><style>p{}</style>"
    for page in ("<body><p>Some text</p></body></html>", "<div><p>Some text</p></div>", "Some text", "<b>Some</b> text"):
        assert [text for text, *_ in blocks(head + page)] == ["Some text"]


def test_pages_that_never_end_take_linear_time():
    text = "word " * 40_000
    for page in ("<div " * 200_000, "<b '>'" * 170_000 + "'", "<div>x" * 150_000, "<p a=\"" * 100_001, "<!" * 500_000, f"<a title='>{text}"):
        began = time.process_time()
        blocks(page)
        assert time.process_time() - began < 10
    assert blocks(f"<a title='>{text}")[0][0] == text.strip()


def test_a_long_page_is_read_in_parts_like_a_whole_one(spark, monkeypatch):
    model, page = train_labeller(["Some words of text."], steps=5), blocks(PAGE) * 30
    whole = model.predict([page, page[:7]], BlockVectors())
    monkeypatch.setattr(html_text, "BLOCKS_HELD", 20)
    assert np.allclose(model.predict([page, page[:7]], BlockVectors())[:7], whole[:7], atol=1e-5)
    table = "<table>" + "<tr><td>one cell</td></tr>" * 30_000 + "</table>"
    monkeypatch.undo()
    rows = [(i, "u", PAGE) for i in range(5)] + [(9, "u", table)]
    found = [sorted(map(tuple, extract_main_text(spark.createDataFrame(order, "page_id long, url string, html string")).collect())) for order in (rows, rows[::-1])]
    assert found[0] == found[1] and len(found[0]) == 6


def test_licences_inside_paragraphs(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 8)))
    prose = lambda: (" ".join(word() for _ in range(12)) + ".").capitalize()
    notices = {
        1: ("mit", f"Released under the MIT License. {prose()}"),
        2: ("apache", f"{prose()} {prose()} Licensed under the Apache License, Version 2.0. {prose()}"),
        3: ("gpl", f"{prose()[:-1]} and this work is licensed under the GNU General Public License, version 3, {prose().lower()}"),
        4: ("cc-by", f"{prose()} Licensed under CC BY 4.0. {prose()}"),
    }
    rows = [(i, text, None, None) for i, (_, text) in notices.items()]
    rows += [(i, " ".join(prose() for _ in range(5)), None, None) for i in range(10, 150)]
    rows += [(200, "Under the terms of the agreement, the work is done. You may obtain a copy of the key.", None, None), *ODD]
    found = find_licences(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((row["doc_id"], row["licence"]) for row in found) == [(i, name) for i, (name, _) in notices.items()]
    assert find_licences(spark.createDataFrame([], SCHEMA)).count() == 0
