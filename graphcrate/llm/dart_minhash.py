"""Near-duplicate classes with DartMinHash signatures.

Every element of a weighted set owns a region of the plane weight x rank, in
which darts fall at random places that depend only on the element. A dart
counts for a set if it lies below the element's weight there. Each dart also
names one of ``COORDINATES`` signature coordinates, and the earliest dart
(lowest rank) of each coordinate is kept: two sets agree in a coordinate with
the probability of their weighted Jaccard similarity. Ranks are gone through
in doubling cells until each coordinate has a dart, so a set of n elements
costs n + k log k steps for k coordinates, not n k.

Signatures are cut into bands. Texts that agree in a whole band share a
bucket; each member of a bucket is first compared exactly with two of its
members, and links are joined into components. Members of buckets that still
hold several components are then joined on their rarest shingles, which finds
every similar pair among them.

Defined results: null and empty texts, and texts of the same words in the
same order, form one class each; a text of fewer words than a shingle is one
shingle; rows with a null id are classed by their text like any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphcrate.llm.bytepair import text_blocks
from graphcrate.llm.components import components, stage
from graphcrate.llm.wordhash import mix, salt, shingles, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 5
COORDINATES = BANDS * ROWS
FIRST_CELL = 2.0**-14
#: Shingles are counted by hash on so many counters; the counts only put them in order.
COUNTERS = 1 << 20
#: Texts with one early shingle that are compared in one go.
PART = 2000
#: Ids whose texts are wanted are marked in so many numbers of 64 bits.
MARKS = 1 << 19
#: Room for rounding where sizes are compared with shares of sizes.
SLACK = 1e-6


def _poisson_steps(mean: float) -> np.ndarray:
    """64-bit thresholds: a uniform value passes as many as a Poisson variable counts."""
    terms, total, k, p = [], 0.0, 0, np.exp(-mean)
    while total < 1 - 1e-12 and k < 10 * mean + 40:
        total += p
        terms.append(min(total, 1 - 1e-16))
        k += 1
        p *= mean / k
    return (np.array(terms) * 2.0**64).astype(np.uint64)


def signatures(elements: np.ndarray, owners: np.ndarray, n: int, weights: np.ndarray | None = None, k: int = COORDINATES) -> np.ndarray:
    """``n`` x ``k`` signatures of sets given as flat arrays of element hashes and owners.

    Repeated elements count once, with their largest weight; weights are 1 if
    not given. A set without elements has a signature of zeros.
    """
    rank = np.full(n * k, np.inf)
    kept = np.zeros(n * k, np.uint64)
    low, high, cell = 0.0, FIRST_CELL, 0
    while len(elements):
        strips = 1 if weights is None else int(np.ceil(weights.max()))
        steps = _poisson_steps(k * (high - low))
        for strip in range(strips):
            inside = slice(None) if weights is None else weights > strip
            seed = mix(elements[inside] + salt(cell * 1_000_003 + strip + 1))
            darts = np.searchsorted(steps, seed, side="right") if len(steps) > 4 else sum((seed >= s).view(np.uint8) for s in steps).astype(np.int64)
            hit = np.flatnonzero(darts)
            times = darts[hit]
            source = np.repeat(hit, times)
            turn = np.arange(len(source)) - np.repeat(np.cumsum(times) - times, times)
            dart = mix(seed[source] ^ mix((turn + 1).astype(np.uint64)))
            owner = owners[inside][source]
            place = mix(dart + salt(1))
            if weights is not None:
                below = strip + (mix(place) >> np.uint64(11)) * 2.0**-53 < weights[inside][source]
                dart, owner, place = dart[below], owner[below], place[below]
            slot = owner * k + ((place >> np.uint64(32)) % np.uint64(k)).astype(np.int64)
            at = low + (high - low) * ((dart >> np.uint64(11)) * 2.0**-53)
            np.minimum.at(rank, slot, at)
            first = at == rank[slot]
            kept[slot[first]] = dart[first]
        open_sets = np.isinf(rank.reshape(n, k)).any(1)
        left = open_sets[owners]
        elements, owners = elements[left], owners[left]
        weights = None if weights is None else weights[left]
        low, high, cell = high, high * 2, cell + 1
    return kept.reshape(n, k)


def _sketch(batches):
    """Per text: a fingerprint of its words, and a key for each band."""
    column = mix(np.arange(1, ROWS + 1, dtype=np.uint64))
    for part, texts in text_blocks(batches):
        hashes, counts = word_hashes(texts)
        order = np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)
        mixed = np.concatenate((mix(hashes + salt(1) * order.astype(np.uint64)), [np.uint64(0)]))
        begins = np.minimum(np.cumsum(counts) - counts, len(hashes))
        content = np.where(counts > 0, np.add.reduceat(mixed, begins), np.uint64(0)) if len(texts) else mixed[:0]
        signature = signatures(*shingles(hashes, counts, SHINGLE_WORDS), len(texts))
        bands = mix((mix(signature.reshape(len(texts), BANDS, ROWS) ^ column)).sum(2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64) * salt(1))
        flat = pa.ListArray.from_arrays(pa.array(np.arange(0, len(texts) * BANDS + 1, BANDS), pa.int32()), pa.array(bands.view(np.int64).ravel()))
        columns = [part.column("doc_id"), pa.array(content.view(np.int64)), pa.array(counts, pa.int64()), flat]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "content", "n_words", "bands"])


def _similar(batches):
    """Exact Jaccard similarity of the shingle sets of two texts in a row."""
    for part in batches:
        texts = [t or "" for t in part.column("text_a").to_pylist()] + [t or "" for t in part.column("text_b").to_pylist()]
        n, scores = part.num_rows, []
        for begin in range(0, n, 200):
            rows = range(begin, min(n, begin + 200))
            pair = [texts[i] for i in rows] + [texts[n + i] for i in rows]
            elements, owners = shingles(*word_hashes(pair), SHINGLE_WORDS)
            cuts = np.searchsorted(owners, np.arange(len(pair) + 1))
            sets = [np.unique(elements[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
            for a, b in zip(sets[: len(rows)], sets[len(rows) :]):
                both = len(np.intersect1d(a, b, assume_unique=True))
                scores.append(both / max(1, len(a) + len(b) - both))
        yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b"), pa.array(scores, pa.float64())], ["a", "b", "similarity"])


def _mixed(keys: DataFrame) -> DataFrame:
    """Buckets ``band`` that hold several components."""
    return keys.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("band")


def _picked(keys: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of each member of a bucket with two of its members.

    The smallest id joins most members of a group at once; the other pick differs from bucket to bucket.
    """
    keys = keys.select("band", F.col("head").alias("member"))
    picks = F.array(F.min("member"), F.min_by("member", F.xxhash64("band", "member")))
    chosen = keys.groupBy("band").agg(F.count("*").alias("n"), picks.alias("picks")).where("n > 1")
    pairs = keys.join(chosen.select("band", F.explode(F.array_distinct("picks")).alias("pick")), "band").where("member <> pick")
    return pairs.select(F.least("member", "pick").alias("a"), F.greatest("member", "pick").alias("b"))


def _wanted(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose ``doc_id`` is among ``ids``, and a few others whose hashes fall on the same marks.

    A join after this moves about as many texts as it keeps, not the whole corpus. The size of the marks is bounded.
    """
    mark, bit = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS)).alias("mark"), F.pmod(F.hash("doc_id"), F.lit(64)).alias("bit")
    marks = ids.select(mark, bit).groupBy("mark").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    found = rows.select("*", mark, bit).join(F.broadcast(marks), "mark")
    return found.where(F.getbit("bits", F.col("bit")) == 1).select(rows.columns)


def _links(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose texts are similar."""
    pairs = stage(pairs.distinct(), "pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    # Spark would move a semi join before the marks, where it meets all texts.
    texts = _wanted(rows, ids).join(ids, "doc_id").dropDuplicates(["doc_id"])
    both = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    both = both.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    links = both.select("a", "b", "text_a", "text_b").mapInArrow(_similar, "a bigint, b bigint, similarity double")
    return links.where(F.col("similarity") >= SIMILARITY).select("a", "b")


def _count_shingles(batches):
    """How often shingles fall on each counter."""
    total = np.zeros(COUNTERS, np.int64)
    for _, texts in text_blocks(batches):
        elements, _ = shingles(*word_hashes(texts), SHINGLE_WORDS)
        total += np.bincount((elements % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
    used = np.flatnonzero(total)
    for at in range(0, len(used), 1 << 16):
        part = used[at : at + (1 << 16)]
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(total[part])], ["counter", "n"])


def _rarest(common: np.ndarray):
    """Per text: its rarest shingles, as many as a similar text of its size or less can't all lack."""

    def cut(batches):
        for part, texts in text_blocks(batches):
            elements, owners = shingles(*word_hashes(texts), SHINGLE_WORDS)
            order = np.lexsort((elements, common[(elements % np.uint64(COUNTERS)).astype(np.int64)], owners))
            elements, owners = elements[order], owners[order]
            new = np.ones(len(elements), bool)
            new[1:] = (elements[1:] != elements[:-1]) | (owners[1:] != owners[:-1])
            elements, owners = elements[new], owners[new]
            sizes = np.bincount(owners, minlength=len(texts))
            at = np.arange(len(elements)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            size = sizes[owners]
            keep = at <= size - np.ceil(SIMILARITY * size - SLACK)
            rows = pa.array(owners[keep])
            columns = [part.column("doc_id").take(rows), part.column("component").take(rows), pa.array(elements[keep].view(np.int64))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(size[keep], pa.int32()), pa.array(at[keep], pa.int32())], ["head", "component", "shingle", "size", "at"])

    return cut


def _candidates(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of ``members(doc_id, component)``, with every similar pair of different components among them.

    Shingles are put in one order for all texts, rare ones first. Similar texts
    share so much that the first shingle they share stands early in both, so
    only texts with a common early shingle are paired. Where it stands also
    limits the sizes that fit together.
    """
    texts = _wanted(rows, members).join(members, "doc_id").select("doc_id", "component", "text")
    counts = texts.mapInArrow(_count_shingles, "counter int, n bigint").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    common = np.zeros(COUNTERS, np.int64)
    common[counts.column("counter").to_numpy()] = counts.column("n").to_numpy()
    early = stage(texts.mapInArrow(_rarest(common), "head bigint, component bigint, shingle bigint, size int, at int"), "shingles")
    # Shingles of one component link nothing; those of many texts are dealt out in squares of parts.
    shared = early.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
    shared = shared.where("low <> high").select("shingle", F.ceil(F.col("n") / PART).cast("int").alias("parts"))
    early = early.join(shared, "shingle").withColumn("own", F.pmod(F.xxhash64("head"), "parts").cast("int"))
    parts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    step = lambda size: F.floor(F.log(size) * 32).cast("int")
    # Of two texts with x and y shingles, similar ones share at least (x + y) * s / (1 + s).
    whole = (1 + SIMILARITY) / SIMILARITY
    small = early.where(F.col("at") <= F.col("size") - F.ceil(F.col("size") * 2 / whole - SLACK))
    small = small.select("shingle", step(F.col("size")).alias("step"), F.col("own").alias("row"), parts.alias("column"), F.struct("size", "head", "component", "at").alias("x"))
    most = F.least(F.col("size").cast("double"), (F.col("size") - F.col("at")) * whole - F.col("size") + SLACK)
    large = early.withColumn("most", most).where(F.col("most") >= F.col("size") * SIMILARITY - SLACK)
    large = large.withColumn("step", F.explode(F.sequence(step(F.col("size") * SIMILARITY - SLACK), step(F.col("most")))))
    large = large.select("shingle", "step", F.col("own").alias("column"), parts.alias("row"), F.struct("size", "head", "component", "at").alias("y"), "most")
    pairs = small.join(large, ["shingle", "step", "row", "column"]).where("x.component <> y.component and x.size <= most and struct(x.size, x.head) < struct(y.size, y.head)")
    pairs = pairs.where((F.col("x.size") - F.col("x.at")) * whole >= F.col("x.size") + F.col("y.size") - SLACK)
    pairs = pairs.where(F.col("x.size") >= F.col("y.size") * SIMILARITY - SLACK)
    return pairs.select(F.least("x.head", "y.head").alias("a"), F.greatest("x.head", "y.head").alias("b"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` (smallest id of its class) and ``n_words``.

    Documents are in one class if a chain of similar ones joins them; similar
    means a Jaccard similarity of at least 0.8 on shingles of five words.
    """
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    sketches = stage(rows.mapInArrow(_sketch, "doc_id bigint, content bigint, n_words bigint, bands array<bigint>"), "sketches")
    same = sketches.groupBy("content").agg(F.min("doc_id").alias("head"), F.first("bands").alias("bands"), F.max("n_words").alias("n_words"))
    same = stage(same, "texts")
    worded = same.where("n_words > 0 and head is not null")
    keys = worded.select("head", F.explode("bands").alias("band"))
    merged = components(_links(rows, _picked(keys)))
    keys = worded.join(merged.withColumnRenamed("id", "head"), "head", "left")
    keys = stage(keys.select("head", F.coalesce("component", "head").alias("component"), F.explode("bands").alias("band")), "keys")
    members = stage(keys.join(_mixed(keys), "band").select(F.col("head").alias("doc_id"), "component").distinct(), "members")
    late = _links(rows, _candidates(rows, members))
    merged = components(late.union(merged.select("id", "component")))
    heads = same.select("content", "head").join(merged.withColumnRenamed("id", "head"), "head", "left")
    heads = heads.select("content", F.coalesce("component", "head").alias("class_id"))
    return sketches.select("doc_id", "content", "n_words").join(heads, "content").select("doc_id", "class_id", "n_words")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without near duplicates: of each class the document with the smallest id stays, and rows without words stay."""
    gone = near_duplicates(docs).where("class_id < doc_id and n_words > 0").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
