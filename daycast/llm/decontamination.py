"""Benchmark questions in documents, also with other numbers, names or units in them.

Both sides become templates: numbers, names and units turn into typed placeholders, names in a row
into one.  Windows of template words are hashed and joined.  Where enough of a question's windows
stand in a document in the question's own order, give or take a few words between them, the slots
inside these windows must agree: one number or name of the question always became one and the same
in the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daycast.llm.groups import join_counted
from daycast.session import write_table

#: Words of a window, and how many of them must be plain words for it to say anything.
WINDOW = 8
PLAIN = 3
#: Share of a question's windows that must be found in place.
COVERAGE = 0.5
#: Units that follow a number.
UNITS = "mm cm m km in ft yd mi mg g kg lb oz ml l s sec min h hr hours minutes seconds days weeks months years miles meters metres kilometers kilometres kilograms grams pounds liters litres dollars euros cents percent degrees"


#: Holds the words of a name together.
JOINT = "\x01"


def _spaced(text: Column) -> Column:
    """Words with one space between; a number and letters right after it are two words."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"(\d)(?=\p{L})", "$1 ")
    return F.trim(F.regexp_replace(spaced, r"\s+", " "))


def _words(text: Column) -> Column:
    """Words in order, one for each placeholder of the template: names in a row are one."""
    return F.split(F.regexp_replace(_spaced(text), r"(?<!\S)(\p{Lu}[^\s\d]*+) (?=\p{Lu}[^\s\d]*+(?!\S))", "$1" + JOINT), " ")


def _template(text: Column) -> Column:
    """The same words with placeholders for numbers (#), units (@) and names (^), in lower case."""
    numbers = F.regexp_replace(_spaced(text), r"\S*\d\S*", "#")
    units = F.regexp_replace(numbers, rf"(?<=# )(?:{'|'.join(UNITS.split())})(?![^\s.,;:?!])", "@")
    names = F.regexp_replace(units, r"(?<!\S)\p{Lu}\S*+(?: \p{Lu}\S*+)*+", "^")
    return F.split(F.lower(names), " ")


def _bare(word: Column) -> Column:
    """The parts of a word or name in lower case, without the signs around them."""
    return F.split(F.regexp_replace(F.lower(word), r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", ""), rf"[^\p{{L}}\p{{N}}]*{JOINT}[^\p{{L}}\p{{N}}]*")


def _windows(rows: DataFrame, width: int) -> DataFrame:
    """``rows (id, template)`` as ``id, at, window``, a row for each window of ``width`` words."""
    starts = F.sequence(F.lit(1), F.greatest(F.size("template") - width + 1, F.lit(1)))
    hashes = F.transform(starts, lambda at: F.xxhash64(F.slice("template", at, width)))
    # A filter on the size would make every template twice.
    return rows.select("id", F.posexplode(F.when(F.size("template") >= width, hashes)).alias("at", "window"))


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """``doc_id, item_id, position, coverage, changed_slots``, a row per item and place in a document.

    ``position`` is the word, from 0, where the item begins, as told by the first of its windows that
    was found.  ``changed_slots`` counts its numbers, names and units that differ in the document.
    An item shorter than a window is one window of its own length.  Null and empty texts on either
    side match nothing.
    """
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).filter(F.trim("text") != "")
    items = items.select(F.xxhash64("item_id", "text").alias("id"), "item_id", _template(F.col("text")).alias("template"), _words(F.col("text")).alias("asked"))
    items = write_table(items.dropDuplicates(["id"]), "benchmark_templates")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    templates = texts.select("id", _template(F.col("text")).alias("template"))

    widths = items.select(F.least(F.size("template"), F.lit(WINDOW)).alias("width")).distinct().collect()
    found = None
    for (width,) in widths:
        own = items.filter(F.least(F.size("template"), F.lit(WINDOW)) == width)
        at = _windows(own, width).join(own.select("id", "template"), "id")
        plain = F.size(F.filter(F.slice("template", F.col("at") + 1, width), lambda word: ~word.isin("#", "@", "^")))
        at = at.select("id", "window", "at", (plain >= min(PLAIN, width)).alias("telling"))
        # An item made of placeholders alone is searched by all its windows.
        telling = at.groupBy("id").agg(F.max("telling").alias("any_telling"), F.sum(F.col("telling").cast("int")).alias("some"), F.count("*").alias("all"))
        at = at.join(telling, "id").filter("telling or not any_telling")
        windows = F.when(F.col("any_telling"), F.col("some")).otherwise(F.col("all"))
        # Placeholders alone match at every step through a row of numbers, each a place of its own.
        apart = F.when(F.col("any_telling") & (windows > 1), width).otherwise(1)
        at = at.select(F.col("id").alias("item"), "window", F.col("at").alias("item_at"), windows.alias("windows"), apart.alias("apart"))
        hits = join_counted(_windows(templates, width), write_table(at, "benchmark_windows"), "window")
        hits = hits.groupBy("id", "item", "windows", "apart", (F.col("at") - F.col("item_at")).alias("offset")).agg(F.collect_set("item_at").alias("starts"))
        found = hits if found is None else found.union(hits)
    if found is None:
        return texts.select(F.col("id").alias("doc_id"), F.lit(0).alias("item_id"), F.lit(0).alias("position"), F.lit(0.0).alias("coverage"), F.lit(0).alias("changed_slots")).limit(0)

    found = write_table(_places(found), "template_matches")
    # Only the texts with a match are split into words and dealt out.
    matched = join_counted(texts, write_table(found.select("id").distinct(), "matched_documents"), "id")
    matched = write_table(matched.select("id", _words(F.col("text")).alias("words")), "matched_words")
    placed = matched.join(found, "id").join(items.withColumnRenamed("id", "item"), "item")

    width = F.least(F.size("template"), F.lit(WINDOW))
    inside = lambda window: F.transform(F.sequence(window["at"], window["at"] + width - 1), lambda at: F.struct(at.alias("at"), window["offset"].alias("offset")))
    slots = F.filter(F.array_distinct(F.flatten(F.transform("matched", inside))), lambda s: F.get("template", s["at"]).isin("#", "@", "^"))
    pairs = F.transform(slots, lambda s: F.struct(_bare(F.get("asked", s["at"])).alias("asked"), _bare(F.get("words", s["at"] + s["offset"])).alias("found")))
    first = F.array_min("matched")
    begin = first["offset"]
    before = F.when(begin > 0, F.size(F.split(F.array_join(F.slice("words", 1, F.greatest(begin, F.lit(0))), " "), f"[ {JOINT}]"))).otherwise(begin)
    # Capitalised words right before an item that begins with a name look like a part of the name.
    own, there = _bare(F.get("asked", F.lit(0))), _bare(F.get("words", F.greatest(begin, F.lit(0))))
    more = F.size(there) - F.size(own)
    led = (first["at"] == 0) & (more > 0)
    led = F.when(led & (F.slice(there, F.greatest(more, F.lit(0)) + 1, F.size(own)) == own), more).otherwise(0)
    placed = placed.select("id", "item_id", (before + led).alias("position"), "coverage", F.array_distinct(pairs).alias("pairs"))
    placed = write_table(placed, "item_slots")

    # A name may be longer in one place than in another, so one word in common is enough.
    agree = lambda p, q: (p["asked"] != q["asked"]) | F.arrays_overlap(p["found"], q["found"])
    consistent = F.forall("pairs", lambda p: F.forall("pairs", lambda q: agree(p, q)))
    changed = F.filter("pairs", lambda p: ~F.arrays_overlap(p["asked"], p["found"]))
    changed = F.size(F.array_distinct(F.transform(changed, lambda p: p["asked"]))).alias("changed_slots")
    return placed.filter(consistent).select(F.col("id").alias("doc_id"), "item_id", "position", "coverage", changed)


def _places(hits: DataFrame) -> DataFrame:
    """``id, item, coverage, matched``: places with enough of an item's windows, and where each is.

    Words added or left out move the windows after them, so offsets less than ``apart`` from the next
    belong to one place.  A window found at several of them counts nearest to the commonest offset.
    """
    along = Window.partitionBy("id", "item").orderBy("offset")
    begins = F.coalesce(F.col("offset") - F.lag("offset").over(along) >= F.col("apart"), F.lit(True))
    hits = hits.withColumn("begins", begins.cast("int")).withColumn("place", F.sum("begins").over(along))
    offsets = F.collect_list(F.struct(F.size("starts").alias("n"), (-F.col("offset")).alias("back"), "starts")).alias("offsets")
    places = hits.groupBy("id", "item", "windows", "place").agg(offsets, F.max(F.struct(F.size("starts"), -F.col("offset")))["col2"].alias("main"), F.sum(F.size("starts")).alias("most"))
    places = places.filter(F.col("most") >= COVERAGE * F.col("windows"))
    near = F.array_sort(F.transform("offsets", lambda o: F.struct(F.abs(o["back"] - F.col("main")).alias("away"), (-o["back"]).alias("offset"), o["starts"].alias("starts"))))
    add = lambda kept, o: F.concat(kept, F.transform(F.array_except(o["starts"], kept["at"]), lambda at: F.struct(at.alias("at"), o["offset"].alias("offset"))))
    matched = F.aggregate(near, F.array().cast("array<struct<at:int,offset:int>>"), add)
    places = places.select("id", "item", "windows", matched.alias("matched"))
    return places.select("id", "item", (F.size("matched") / F.col("windows")).alias("coverage"), "matched").filter(F.col("coverage") >= COVERAGE)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` in which no benchmark item was found, with its columns."""
    found = find_benchmark_items(docs, benchmark, id_col, text_col).select(F.col("doc_id").alias(id_col)).distinct()
    return join_counted(docs, write_table(found, "contaminated"), id_col, "left_anti").select(docs.columns)
