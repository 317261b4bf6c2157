"""Toxic passages as maximum-scoring segments.

Words get log-odds of standing in toxic text, smoothed with Dirichlet priors:
a word's prior follows from all words with the same first letters, so an
unseen form of a known insult scores too. Every other word costs a little.
One linear scan over a text finds all its maximal-scoring segments. Their
scores follow an extreme-value law in harmless text, which turns the best
segments into a probability that doesn't depend on the length of the text.

Defined results: null and empty texts score near 0 like any text without
toxic words; repeated documents are scored alike; without labelled rows of
both kinds no word scores.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphcrate.llm.components import stage
from graphcrate.llm.license_templates import words

#: Labelled documents that the word scores are learned from, at most.
TRAINING_DOCS = 20_000
STEM = 5
PRIOR = 2.0
SIGNIFICANT = 4.0
DRIFT = -0.05
#: A text counts as toxic if harmless text reaches its best segment less often than this.
LEVEL = 0.01


@dataclass(frozen=True)
class WordScores:
    """Scores of whole words and of first letters, and the decay rate of segment scores in harmless text."""

    words: dict[str, float]
    stems: dict[str, float]
    decay: float

    def of(self, word: str) -> float:
        return self.words.get(word, self.stems.get(word[:STEM], 0.0))


def learn(docs: DataFrame, labels: DataFrame) -> WordScores:
    """Word scores from ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``.

    A word counts once for each different word before it, so copies of a
    text add nothing. Only words that stand out clearly are kept.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(TRAINING_DOCS)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    cleaned = F.split(F.trim(F.regexp_replace(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")), " ")
    pairs = texts.select("toxic", cleaned.alias("w")).select("toxic", F.explode(F.arrays_zip(F.col("w").alias("word"), F.concat(F.array(F.lit("")), "w").alias("before"))).alias("p"))
    pairs = pairs.where("p.word <> ''").groupBy("p.word", "p.before").agg(F.max("toxic").alias("in_toxic"), F.min("toxic").alias("only_toxic"))
    counts = pairs.groupBy("word").agg(F.sum("in_toxic").alias("bad"), F.sum(1 - F.col("only_toxic")).alias("good"))
    counts = stage(counts.withColumn("stem", F.substring("word", 1, STEM)), "word-counts")
    by_stem = counts.groupBy("stem").agg(F.sum("bad").alias("stem_bad"), F.sum("good").alias("stem_good"))
    total = by_stem.agg(F.sum("stem_bad"), F.sum("stem_good")).first()
    n_bad, n_good = float(total[0] or 0), float(total[1] or 0)
    if not n_bad or not n_good:
        return WordScores({}, {}, 1.0)

    def odds(bad, good, prior_bad, prior_good):
        """Posterior log-odds, and how many standard deviations it lies from 0."""
        bad, good = bad + PRIOR * prior_bad, good + PRIOR * prior_good
        score = F.log(bad / n_bad) - F.log(good / n_good)
        return score, score / F.sqrt(1 / bad + 1 / good)

    share = n_bad / (n_bad + n_good)
    score, sure = odds(F.col("stem_bad"), F.col("stem_good"), share, 1 - share)
    stems = by_stem.select("stem", score.alias("score"), sure.alias("sure"), "stem_bad", "stem_good")
    kept = stems.where((F.col("sure") >= SIGNIFICANT) & (F.col("score") > 1)).select("stem", "score", F.col("stem_good").alias("good")).collect()
    stem_share = (F.col("stem_bad") + PRIOR * share) / (F.col("stem_bad") + F.col("stem_good") + PRIOR)
    score, sure = odds(F.col("bad"), F.col("good"), stem_share, 1 - stem_share)
    single = counts.join(stems.select("stem", "stem_bad", "stem_good"), "stem").select("word", "stem", score.alias("score"), sure.alias("sure"), "good")
    strong = F.col("stem").isin([r.stem for r in kept])
    single = single.where((F.col("sure") >= SIGNIFICANT) & (F.col("score") > 1) | strong & (F.col("good") > 0)).select("word", "stem", "score", "good").collect()
    covered = {r.stem for r in kept}
    scores = {r.word: float(r.score) for r in single}
    harmless = [(float(r.score), float(r.good) + PRIOR * (1 - share)) for r in [*kept, *(r for r in single if r.stem not in covered)]]
    return WordScores(scores, {r.stem: float(r.score) for r in kept}, _decay(harmless, n_good))


def _decay(scored: list[tuple[float, float]], n: float) -> float:
    """The positive root of ``sum(p * exp(x * score)) = 1`` over the words of harmless text."""
    rest = max(n - sum(c for _, c in scored), 1.0)
    low, high = 0.0, 3.0
    for _ in range(50):
        x = (low + high) / 2
        mean = (rest * math.exp(x * DRIFT) + sum(c * math.exp(x * min(s, 200.0)) for s, c in scored)) / n
        low, high = (x, high) if mean < 1 else (low, x)
    return max(low, 1e-3)


def segments(text_words: list[str], scores: WordScores) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments as (first word, word after the last, score), in one pass.

    Only scored words can begin or end one; the words between them add up to one gap.
    """
    stems, exact = scores.stems, scores.words
    hits = [i for i, w in enumerate(text_words) if w[:STEM] in stems or w in exact]
    found: list[tuple[int, int, float, float]] = []  # begin, end, total before it, total after it
    total, last = 0.0, 0
    for i in hits:
        value = scores.of(text_words[i])
        total += DRIFT * (i - last)
        last = i + 1
        if value <= 0:
            total += value
            continue
        begin, before = i, total
        total += value
        while True:
            j = len(found) - 1
            skipped = []
            while j >= 0 and found[j][2] >= before:
                skipped.append(found[j])
                j -= 1
            if j < 0 or found[j][3] >= total:
                found.append((begin, i + 1, before, total))
                break
            begin, before = found[j][0], found[j][2]
            del found[j:]
    return [(a, b, after - before) for a, b, before, after in found]


def _chance(n_words: int, best: float, decay: float) -> float:
    """How often harmless text of this length has a segment that scores as high."""
    return -math.expm1(-max(n_words, 1) * math.exp(-decay * best))


def _score(found: list[tuple[int, int, float]], n_words: int, decay: float) -> float:
    return LEVEL / (LEVEL + _chance(n_words, max((s for *_, s in found), default=0.0), decay))


def score_documents(docs: DataFrame, scores: WordScores) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` (0 to 1), ``predicted`` and ``passages``.

    Passages are the significant segments, as first word, number of words and score.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, score double, predicted int, passages array<struct<first_word: bigint, n_words: bigint, score: double>>"
    passage = pa.list_(pa.struct([("first_word", pa.int64()), ("n_words", pa.int64()), ("score", pa.float64())]))

    def run(batches):
        for batch in batches:
            out = []
            for text in batch.column("text"):
                tokens = words(text.as_py() or "")
                found = segments(tokens, scores)
                score = _score(found, len(tokens), scores.decay)
                real = [{"first_word": a, "n_words": b - a, "score": s} for a, b, s in found if _chance(len(tokens), s, scores.decay) <= LEVEL]
                out.append((score, int(score >= 0.5), real))
            columns = zip(*out) if out else [[]] * 3
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.float64(), pa.int32(), passage))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], ["doc_id", "score", "predicted", "passages"])

    return docs.select("doc_id", docs["text"].cast("string").alias("text")).mapInArrow(run, schema)


def without_toxic(docs: DataFrame, scores: WordScores) -> DataFrame:
    """``docs`` without toxic texts; rows pass by as they are, so ids needn't be unique."""

    def clean(text: str) -> bool:
        tokens = words(text)
        return _score(segments(tokens, scores), len(tokens), scores.decay) < 0.5

    def run(batches):
        for batch in batches:
            # One text's words at a time: those of a whole batch take many times its size.
            yield batch.filter(pa.array([clean(t.as_py() or "") for t in batch.column("text")], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
