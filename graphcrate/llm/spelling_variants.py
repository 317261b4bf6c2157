"""Spelling variants: words that differ by one character, grouped under their most common form.

Every word is marked with a terminator and rotated to each of its places, as
in a permuterm index, so that the character to edit stands last. Words that
differ only there share the rest of the rotation and lie side by side once
the rotations are sorted; a word that lacks the character altogether has that
rest as a whole rotation. One scan over each such group tells every member
how many near words it has there and which is the most common, without
pairing the members. A group holds at most one word for each letter of the
alphabet and one without it, so no group can grow with the data.

Defined results: null and empty texts have no words; repeated rows count each
time; a word without near ones is its own root.
"""

from __future__ import annotations

import collections

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphcrate.llm.bytepair import text_blocks
from graphcrate.llm.components import stage

#: Latin-1 codes of letters, ASCII ones in lower case; every other character separates words.
LETTERS = bytes(b | 32 if chr(b).isalpha() and b < 128 else b if b >= 0xC0 else 32 for b in range(256))
HELD_WORDS = 500_000
END = "$"


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, n)``, added up in each task before anything is shuffled; a word may have several rows."""

    def run(batches):
        counts = collections.Counter()

        def rows():
            words = pa.array([w.decode("latin-1") for w in counts], pa.string())
            yield pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()

        for _, texts in text_blocks(batches):
            for text in texts:
                counts.update(text.encode("latin-1", "replace").translate(LETTERS).split())
            if len(counts) > HELD_WORDS:
                yield from rows()
        yield from rows()

    return docs.select(docs["text"].cast("string").alias("text")).mapInArrow(run, "word string, n bigint")


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, best)`` for each word of ``words(word, n)`` with a near one.

    ``best`` is the most common near word as ``(minus_n, word)``; ties go to
    the first in code point order.
    """
    self = F.struct((-F.col("n")).alias("minus_n"), "word").alias("self")
    place = F.explode(F.sequence(F.lit(0), F.length("word"))).alias("place")
    turned = words.select(self, F.col("word"), place)
    head, tail = F.expr("left(word, place)"), F.expr("substring(word, place + 1)")
    edited = F.expr("substring(word, place + 1, 1)")
    # A character equal to the one before it gives the same shorter word again; only the first of a run links to it.
    leads = edited != F.expr("if(place = 0, '', substring(word, place, 1))")
    whole = turned.select("self", F.concat(tail, F.lit(END), head).alias("rest"), F.lit(True).alias("whole"), F.lit(False).alias("leads"))
    open_ = turned.where(F.col("place") < F.length("word")).select(
        "self", F.concat(F.expr("substring(word, place + 2)"), F.lit(END), head).alias("rest"), F.lit(False).alias("whole"), leads.alias("leads")
    )
    group = Window.partitionBy("rest")
    scan = group.orderBy("whole", "self")
    seen = open_.union(whole).select(
        "*",
        F.count_if(~F.col("whole")).over(group).alias("n_open"),
        F.count_if("leads").over(group).alias("n_leads"),
        F.min(F.when(F.col("whole"), F.col("self"))).over(group).alias("shorter"),
        F.min(F.when(F.col("leads"), F.col("self"))).over(group).alias("longer"),
        F.min(F.when(~F.col("whole"), F.col("self"))).over(group).alias("first"),
        F.lead(F.when(~F.col("whole"), F.col("self"))).over(scan).alias("next"),
    )
    other = F.when(F.col("first") == F.col("self"), F.col("next")).otherwise(F.col("first"))
    shorter = F.when(F.col("leads"), F.col("shorter"))
    near = seen.select(
        "self.word",
        F.when(F.col("whole"), F.col("n_leads")).otherwise(F.col("n_open") - 1 + shorter.isNotNull().cast("long")).alias("n_near"),
        F.when(F.col("whole"), F.col("longer")).otherwise(F.least(other, shorter)).alias("best"),
    )
    return near.where("n_near > 0").groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` from ``(word, root)`` where a root may itself be a word; each step doubles the way gone."""
    forms = stage(forms, "forms")
    while True:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stage(forms.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "forms")
        forms = moved.drop("further")
        if not moved.where("further is not null").limit(1).count():
            return forms


def spelling_variants(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Every word of the column ``text`` with the form it is probably a variant of.

    A word's form is its most common near word, if that is at least twice as
    common; ``root`` follows forms to the last. Returns ``word``, ``form``,
    ``root``, ``n``, ``n_near`` and ``form_n``.
    """
    counts = count_words(docs).groupBy("word").agg(F.sum("n").alias("n"))
    words = stage(counts.where((F.length("word") >= min_length) & (F.col("n") >= min_count)), "words")
    common = -F.col("best.minus_n") >= 2 * F.col("n")
    judged = words.join(near_words(words), "word", "left").select(
        "word",
        F.when(common, F.col("best.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("best.minus_n")).alias("form_n"),
    )
    judged = stage(judged, "variants")
    roots = _roots(judged.where("form is not null").select("word", F.col("form").alias("root")))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
