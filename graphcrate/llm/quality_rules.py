"""Quality rules as a short-circuit cascade, in DataFrame functions only.

Rules differ in price and in how many documents they reject. Both are
measured on a sample, and the rules are then tried in order of rejections per
second; a document that one rule rejects is not tested by the rest. The order
changes the cost alone, never which documents are kept.

Defined results: null and empty texts have no words and fail; repeated rows
are judged alike; an empty table keeps the rules in their given order.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents on which rules are timed, at most.
SAMPLE_DOCS = 1_000
SPACE = r"[\x20\x09-\x0D]"
WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """``rejects`` is true where a document fails; it may use the text and the measures below."""

    name: str
    rejects: Column


def default_rules() -> list[Rule]:
    n = F.greatest(F.col("n_words"), F.lit(1))
    lines = F.size(F.split("text", "\n"))
    letters = F.length(F.regexp_replace("text", r"\P{L}+", ""))
    return [
        Rule("symbols", F.col("n_symbols") > 0.5 * n),
        Rule("word length", ~(F.col("word_chars") / n).between(2, 15)),
        Rule("repeated lines", F.col("n_dup_lines") > 0.3 * lines),
        Rule("letters", letters < 0.5 * F.col("word_chars")),
        Rule("shouting", F.length(F.regexp_replace("text", r"\P{Lu}+", "")) > 0.7 * letters),
    ]


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    ``n_repeat_words`` counts the words inside windows of eight words that
    the text has twice or more. Window hashes are sorted only in texts where
    two of them are equal.
    """
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    df = docs.select("doc_id", text.alias("text"))
    df = df.withColumn("words", F.split(F.regexp_replace("text", rf"^{SPACE}+|{SPACE}+\z", ""), f"{SPACE}+"))
    df = df.withColumn("words", F.when(F.element_at("words", 1) == "", F.array().cast("array<string>")).otherwise(F.col("words")))
    df = df.withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(rf"[^\x20\x09-\x0D]")))
    df = df.select(
        "doc_id",
        "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    starts = F.sequence(F.lit(1), F.size("hashes") - WINDOW + 1)
    windows = F.transform(starts, lambda i: F.xxhash64(F.slice("hashes", i, WINDOW)))
    df = df.withColumn("windows", F.when(F.size("hashes") > WINDOW, windows))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    df = df.withColumn("sorted", F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    neighbour = lambda j: F.get(F.col("sorted"), j)["h"]
    twice = F.transform("sorted", lambda x, j: F.when((x["h"] == neighbour(j - 1)) | (x["h"] == neighbour(j + 1)), x["i"]))
    places = F.sort_array(F.filter(twice, lambda i: i.isNotNull()))
    start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
    covered = F.aggregate(places, start, lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n")), lambda a: a["n"])
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("hashes", "windows", "sorted")


def order_rules(measured: DataFrame, rules: list[Rule]) -> list[Rule]:
    """``rules`` by rejections per second on a sample, the best first."""
    sample = measured.limit(SAMPLE_DOCS).persist()
    try:
        if not sample.count():
            return rules
        worth = {}
        for rule in rules:
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(rule.rejects)).first()[0]
            worth[rule.name] = rejected / (time.perf_counter() - began)
        return sorted(rules, key=lambda r: -worth[r.name])
    finally:
        sample.unpersist()


def judge(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """One row per document: ``doc_id``, its measures, ``base_failed`` and ``kept``.

    ``base_failed`` holds for texts of under 20 words and those with over
    30 % of their words in repeated windows; the cascade judges the rest.
    """
    measured = measure(docs)
    rejected = F.lit(False)
    for rule in reversed(order_rules(measured, rules or default_rules())):
        rejected = F.when(F.coalesce(rule.rejects, F.lit(False)), True).otherwise(rejected)
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measured = measured.withColumn("base_failed", base)
    kept = F.when(F.col("base_failed"), False).otherwise(~rejected)
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"))
