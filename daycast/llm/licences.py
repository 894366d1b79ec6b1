"""Licence notices in documents, by a trained paragraph classifier.

A sparse logistic regression over word n-grams reads every sentence of every document and names a
licence family or none; a long sentence is read in overlapping windows, so a notice may stand
anywhere in a paragraph.  It learns from windows of the notices below, as licences, and from a
bounded sample of the corpus, as anything else.  The least probability that counts follows from all
ordinary sentences of the corpus.  A prediction stands only if most of the sentence's word pairs
occur in the family's notices, or several in a row that no other family has.  All of it runs as
DataFrame and Spark ML expressions.
"""

from __future__ import annotations

from collections import Counter

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from daycast.session import write_table

#: Short notices of common licence families, as authors put them into files.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
        "Licensed under the Apache License, Version 2.0.",
        "This project is released under the Apache 2.0 license.",
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Released under the BSD 3-Clause License.",
    ],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU General Public License along with this program.",
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU GPL v2 or later.",
    ],
    "lgpl": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "Licensed under the GNU Lesser General Public License, version 2.1.",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ],
    "cc-by": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
        "Licensed under CC BY-SA 4.0.",
    ],
    "cc-by-nc": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
    ],
    "cc0": [
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "This work is dedicated to the public domain under CC0 1.0.",
    ],
}
#: Sentences that speak of licences without granting one.
OTHER_USES = [
    "You need a driving license to rent a car.",
    "The committee granted the licence to the new station last week.",
    "All rights reserved by the author of this article.",
    "Please ask for permission before you copy the key.",
    "The software comes with a free manual and a public forum.",
]
NONE = "none"
#: Sentences of the corpus in the fit, at most this many, and the size of the hashed word space.
SAMPLE = 20_000
FEATURES = 1 << 13
#: Weight of each notice in the fit, dealt over its windows; a sentence of the corpus weighs 1.
NOTICE_WEIGHT = 50
#: Words that are read at once, and those that two windows of a long sentence share.
WINDOW, OVERLAP = 24, 8
#: Share of all word pairs, or number of pairs in a row, that must occur in the family's notices.
CONFIRMED = 0.6
IN_A_ROW = 4
#: Share of ordinary sentences that may pass for a licence before the notices are compared.
MISTAKEN = 0.001


def _words(line: Column) -> Column:
    """Lower-case words and numbers; a version or a hyphenated name is one word."""
    return F.filter(F.split(F.lower(line), r"[^\p{L}\p{N}.\-]+"), lambda word: F.btrim(word, F.lit(".-")) != "")


def _pairs(words: Column) -> Column:
    """Each word with the next one."""
    words = F.transform(words, lambda word: F.rtrim(word, F.lit(".")))
    return F.array_distinct(F.zip_with(F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b)))


def _features(lines: DataFrame) -> DataFrame:
    """``lines (words)`` with the hashed counts of its words and word pairs."""
    pairs = NGram(n=2, inputCol="words", outputCol="word_pairs").transform(lines)
    terms = pairs.withColumn("terms", F.concat("words", "word_pairs")).drop("word_pairs")
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="terms", outputCol="features").transform(terms).drop("terms")


def _passages(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, line, words``: sentences of each line, long ones in overlapping windows."""
    lines = F.posexplode(F.split(F.coalesce(F.col(text_col), F.lit("")), r"\r?\n")).alias("line", "text")
    sentences = F.explode(F.split("text", r"(?<=[.!?;])\s+(?=[\p{Lu}\"'(])")).alias("sentence")
    found = docs.select(F.col(id_col).alias("doc_id"), lines).select("doc_id", "line", sentences)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - OVERLAP, F.lit(1)), F.lit(WINDOW - OVERLAP))
    windows = F.explode(F.transform(starts, lambda start: F.slice("words", start, WINDOW))).alias("words")
    found = found.select("doc_id", "line", _words(F.col("sentence")).alias("words"))
    return found.filter(F.size("words") > 0).select("doc_id", "line", windows)


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, licence, lines, score``: a row per document and licence family found in it.

    ``lines`` lists the lines, from 0, and ``score`` is the highest probability among them.  Null
    and empty texts hold no licence.  Rows that repeat an id count as one document.  A notice of a few
    words in the midst of a long text without any punctuation can be missed.
    """
    spark = docs.sparkSession
    families = [NONE, *NOTICES]
    notices = spark.createDataFrame([(name, text) for name, texts in NOTICES.items() for text in texts], "licence string, text string")
    notices = notices.withColumn("words", _words(F.col("text")))
    known = notices.groupBy("licence").agg(F.array_distinct(F.flatten(F.collect_list(_pairs(F.col("words"))))).alias("known"))
    families_of = Counter(pair for row in known.collect() for pair in row["known"])
    alone = F.array(*[F.lit(pair) for pair, count in families_of.items() if count == 1])
    known = known.withColumn("alone", F.array_intersect("known", alone))

    # Windows of the notices teach the classifier notices that are wrapped over several lines.
    cuts = F.flatten(F.array(*[F.transform(F.sequence(F.lit(1), F.greatest(F.size("words") - n + 1, F.lit(1))), lambda at, n=n: F.slice("words", at, n)) for n in (6, 9, 14, 60)]))
    cut = notices.withColumn("cuts", F.array_distinct(cuts))
    whole = notices.select("licence", "words", F.lit(NOTICE_WEIGHT / 2).alias("weight"))
    taught = whole.union(cut.select("licence", F.explode("cuts"), NOTICE_WEIGHT / 2 / F.size("cuts")))
    passages = _passages(docs, id_col, text_col)
    ordinary = F.size(F.array_intersect(_pairs(F.col("words")), F.array(*map(F.lit, families_of)))) < 2
    rows = docs.count()
    sample = _passages(docs.sample(min(1.0, SAMPLE / max(rows, 1)), seed=3), id_col, text_col).select("words")
    sample = sample.filter(ordinary).orderBy(F.xxhash64("words")).limit(SAMPLE)
    other = sample.union(spark.createDataFrame([(t,) for t in OTHER_USES * 20], "text string").select(_words(F.col("text"))))

    label = F.create_map(*[F.lit(x) for i, name in enumerate(families) for x in (name, float(i))])
    train = _features(taught).select("features", label[F.col("licence")].alias("label"), "weight")
    train = write_table(train.union(_features(other).select("features", F.lit(0.0), F.lit(1.0))).coalesce(4), "licence_examples")
    fit = LogisticRegression(family="multinomial", regParam=1e-5, elasticNetParam=0.5, maxIter=40, standardization=False, weightCol="weight")
    model = fit.fit(train)
    # The passages are counted as they are scored: cutting them a second time takes long.
    counted = Observation()
    passages = passages.observe(counted, F.count(F.lit(1)).alias("passages"))
    scored = model.transform(_features(passages)).withColumn("score", 1 - F.element_at(vector_to_array("probability"), 1))
    licence = F.element_at(F.array(*map(F.lit, families)), F.col("prediction").cast("int") + 1).alias("licence")
    scored = write_table(scored.filter("prediction > 0 and score >= 0.5").select("doc_id", "line", "words", licence, "score"), "licence_candidates")

    # The few best ordinary passages are all among the candidates if there are enough of these.
    mistaken = scored.filter(ordinary)
    allowed, seen = MISTAKEN * (counted.get["passages"] if rows else 0), mistaken.count()
    least = mistaken.agg(F.percentile("score", 1 - allowed / seen)).first()[0] if seen > allowed else 0.5

    pairs = _pairs(F.col("words"))
    checked = scored.filter(F.col("score") >= least).withColumn("pairs", pairs).join(F.broadcast(known), "licence")
    row_at = lambda start: F.slice("pairs", start, IN_A_ROW)
    as_known = lambda row: F.forall(row, lambda pair: F.array_contains("known", pair)) & F.arrays_overlap(row, "alone")
    starts = F.when(F.size("pairs") >= IN_A_ROW, F.sequence(F.lit(1), F.size("pairs") - IN_A_ROW + 1))
    in_a_row = F.coalesce(F.exists(starts, lambda start: as_known(row_at(start))), F.lit(False))
    mostly = F.size(F.array_intersect("pairs", "known")) >= CONFIRMED * F.size("pairs")
    checked = checked.filter((F.size("pairs") > 0) & (mostly | in_a_row))
    return checked.groupBy("doc_id", "licence").agg(F.array_sort(F.collect_set("line")).alias("lines"), F.max("score").alias("score"))
