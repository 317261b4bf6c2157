"""Benchmark questions in documents, found as templates, in DataFrame functions only.

Numbers, names and units become typed placeholders, so a question with other
numbers in it has the same template; a name of several words is one
placeholder. Every window of five words of the benchmark is hash-joined with
every window of the documents. A document has leaked an item if it shares at
least half of the item's windows in one place, where up to four words may have
been put in or left out, and if the filled slots agree: one value of the item
always became the same value. Items of up to 13 words have to match whole.

Defined results: null and empty texts match nothing, nor do items and texts
of under five words; repeated documents and items each match; items without
slots only need their windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 5
#: Words that a copy may have more or fewer than the item, between two shared windows.
SHIFT = 4
#: Items of fewer windows have to match whole: half of one is a common phrase.
SHORT = 10
#: Benchmarks with up to so many windows are sent to all executors (about 60 bytes each).
BROADCAST_WINDOWS = 500_000
UNITS = (
    "mm cm km kg mg ml lb lbs oz mph kmh kwh gb mb tb meter meters metre metres mile miles foot feet inch inches yard yards "
    "gram grams kilogram kilograms ton tons liter liters litre litres gallon gallons second seconds minute minutes hour hours "
    "day days week weeks month months year years dollar dollars cent cents euro euros pound pounds percent degree degrees"
).split()


def _tokens(text: Column) -> Column:
    """Words; a name (capitalised inside a sentence) begins with ``@``, and a number keeps its separators as ``_``, as does a name of several words."""
    named = F.regexp_replace(F.regexp_replace(text, "[@_]+", " "), r"(?<=[\p{L}\p{N},;] )(?=\p{Lu}\p{Ll})", "@")
    named = F.regexp_replace(named, r"(@[\p{L}\p{N}]+) (?=@)", "$1_")
    joined = F.regexp_replace(named, r"(?<=\d)[.,:](?=\d)", "_")
    return F.split(F.trim(F.regexp_replace(joined, r"[^\p{L}\p{N}_@]+", " ")), " ")


def _slot(word: Column) -> Column:
    """Type of the placeholder that a word becomes, or null."""
    first = F.substring(word, 1, 1)
    return F.when(first == "@", "@name").when(first.between("0", "9"), "@number").when(F.lower(word).isin(UNITS), "@unit")


def _windows(df: DataFrame, key: str, with_slots: bool = True) -> DataFrame:
    """``key``, ``window`` (hash of its template), ``at`` (first word) and, if asked for, ``slots`` (values, null for plain words)."""
    words = df.select(key, _tokens(F.col("text")).alias("words"))
    typed = words.select(
        key,
        F.transform("words", lambda w: F.xxhash64(F.coalesce(_slot(w), F.lower(w)))).alias("template"),
        *[F.transform("words", lambda w: F.when(_slot(w).isNotNull(), F.lower(w))).alias("values")] * with_slots,
    )
    last = F.size("template") - WINDOW + 1
    starts = F.when(last >= 1, F.sequence(F.lit(1), last))
    slots = lambda i: [F.slice("values", i, WINDOW).alias("slots")] * with_slots
    cut = F.transform(starts, lambda i: F.struct(F.xxhash64(F.slice("template", i, WINDOW)).alias("window"), i.alias("at"), *slots(i)))
    return typed.select(key, F.inline(cut))


def _enough(n: Column, full: Column) -> Column:
    """Whether ``n`` of the ``full`` windows of an item make a leak: half of them, or all of a short item's."""
    return F.when(full < SHORT, n >= full).otherwise(n * 2 >= full)


def _steady(filled: Column) -> Column:
    """Whether each value of the item became one value only."""
    return F.size(F.array_distinct(F.transform(filled, lambda s: s["item_slots"]))) == F.size(filled)


def _joined(near: Column) -> Column:
    """The first of some stretches of a copy, with all others whose slots agree with it."""
    both = lambda x, y: F.struct(
        F.array_union(x["windows"], y["windows"]).alias("windows"),
        F.array_union(x["filled"], y["filled"]).alias("filled"),
        F.least(x["start"], y["start"]).alias("start"),
    )
    return F.aggregate(F.slice(near, 2, 2 * SHIFT), near[0]["part"], lambda x, y: F.when(_steady(F.array_union(x["filled"], y["part"]["filled"])), both(x, y["part"])).otherwise(x))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and leaked item.

    ``doc_id``, ``item_id``, ``n_windows`` (shared windows), ``share`` (of the
    item's windows), ``first_word`` (where it begins in the document) and
    ``n_changed`` (slots whose value differs from the benchmark's).
    """
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text")).where("text is not null")
    items = _windows(items, "item_id").withColumnRenamed("at", "item_at").withColumnRenamed("slots", "item_slots")
    few = items.count() <= BROADCAST_WINDOWS
    sent = F.broadcast if few else lambda df: df
    sizes = F.broadcast(items.groupBy("item_id").agg(F.max("item_at").alias("full")))
    texts = docs.select("doc_id", docs["text"].cast("string").alias("text")).where("text is not null")
    # Slots are only looked at in documents that have enough windows of an item anywhere.
    places = sent(items.select("window", "item_id", "item_at"))
    likely = _windows(texts, "doc_id", with_slots=False).join(places, "window").groupBy("doc_id", "item_id").agg(F.size(F.collect_set("item_at")).alias("n"))
    likely = likely.join(sizes, "item_id").where(_enough(F.col("n"), F.col("full"))).select(F.col("doc_id").alias("likely_id")).distinct()
    texts = texts.join(likely, F.col("doc_id").eqNullSafe(F.col("likely_id")), "left_semi")
    # Slots line up along one offset between document and item.
    shared = _windows(texts, "doc_id").join(sent(items), "window").withColumn("offset", F.col("at") - F.col("item_at"))
    filled = F.filter(F.arrays_zip("item_slots", "slots"), lambda s: s["item_slots"].isNotNull())
    by_offset = shared.groupBy("doc_id", "item_id", "offset").agg(
        F.collect_set("item_at").alias("windows"),
        F.array_distinct(F.flatten(F.collect_set(filled))).alias("filled"),
        F.min(F.struct("item_at", "offset")).alias("start"),
    )
    # Each offset is joined with its neighbours, nearest first: words put in or left out move the rest of a copy.
    by_offset = by_offset.where(_steady(F.col("filled"))).withColumn("far", F.explode(F.sequence(F.lit(-SHIFT), F.lit(SHIFT))))
    part = F.struct(F.abs("far").alias("distance"), "far", F.struct("windows", "filled", "start").alias("part"))
    near = by_offset.groupBy("doc_id", "item_id", (F.col("offset") + F.col("far")).alias("offset")).agg(F.array_sort(F.collect_list(part)).alias("near"))
    copies = near.where("near[0].distance = 0").select("doc_id", "item_id", _joined(F.col("near")).alias("copy"))
    changed = F.size(F.filter("copy.filled", lambda s: ~s["item_slots"].eqNullSafe(s["slots"])))
    best = F.max(F.struct(F.size("copy.windows").cast("long").alias("n_windows"), (-F.col("copy.start.offset")).alias("o"), changed.alias("n_changed")))
    found = copies.groupBy("doc_id", "item_id").agg(best.alias("best")).join(sizes, "item_id").where(_enough(F.col("best.n_windows"), F.col("full")))
    share = F.col("best.n_windows") / F.col("full")
    return found.select("doc_id", "item_id", F.col("best.n_windows").alias("n_windows"), share.alias("share"), F.greatest(-F.col("best.o"), F.lit(0)).cast("long").alias("first_word"), F.col("best.n_changed").alias("n_changed"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that have leaked an item."""
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
