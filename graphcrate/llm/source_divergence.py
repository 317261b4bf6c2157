"""Which sources of a language write alike, and which terms make a source stand out.

A term's share in a source is compared with its share elsewhere by
``(p - q)^2 / q``, summed over all terms for two sources, and term by term
against the whole language. For one source that value can only rise with the
term's count there and fall with its count in the language. A term with at
least ``top`` others that are no rarer in the source, no more common in the
language and earlier in the alphabet can therefore never be among the first
``top``. Each task keeps only the terms with fewer such others, its
*skyband*; the union of all skybands is ranked exactly.

Shares are whole billionths, smoothed by one occurrence, and all arithmetic
is exact up to 9 * 10^13 words a language.

Defined results: null texts, languages and sources count as empty ones;
a source without terms is still compared with the others; a language without
kept terms has pairs of value 0 and no terms; repeated rows count each time.
"""

from __future__ import annotations

import collections

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphcrate.llm.bytepair import text_blocks
from graphcrate.llm.components import stage

#: ASCII letters in lower case and bytes outside ASCII make terms; everything else separates them.
TERM_BYTES = bytes(b | 32 if chr(b).isalpha() and b < 128 else b if b > 127 else 32 for b in range(256))
HELD_TERMS = 400_000
BUCKET_TERMS = 200_000
CELLS = 1 << 20


def count_terms(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, docs)``, added up in each task before anything is shuffled.

    A term may have several rows. Each source also has rows with the term ''
    and zeros, so that one without terms is known too.
    """

    def run(batches):
        times, within = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)

        def rows():
            for (lang, source), counts in times.items():
                terms = pa.array([b"", *counts], pa.binary()).cast(pa.string())
                docs = pa.array([0, *map(within[lang, source].__getitem__, counts)], pa.int64())
                names = [pa.repeat(pa.scalar(name, pa.string()), len(terms)) for name in (lang, source)]
                yield pa.RecordBatch.from_arrays([*names, terms, pa.array([0, *counts.values()], pa.int64()), docs], ["lang", "source", "term", "n", "docs"])
            times.clear()
            within.clear()

        for part, texts in text_blocks(batches):
            for lang, source, text in zip(part.column("lang").to_pylist(), part.column("source").to_pylist(), texts):
                terms = text.encode().translate(TERM_BYTES).split()
                times[lang, source].update(terms)
                within[lang, source].update(set(terms))
            if sum(map(len, times.values())) > HELD_TERMS:
                yield from rows()
        yield from rows()

    text = [F.coalesce(docs[c].cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")]
    return docs.select(*text).mapInArrow(run, "lang string, source string, term string, n bigint, docs bigint")


def shares(counts: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """``1 + floor(10^9 * (counts + 1) / total)``, by long division in two steps that fit into 64 bits."""
    high, rest = np.divmod((counts + 1) * 10_000, total)
    return 1 + high * 100_000 + rest * 100_000 // total


def skyband(high: np.ndarray, low: np.ndarray, name: np.ndarray, k: int) -> np.ndarray:
    """Places of the points that fewer than ``k`` others dominate.

    A point dominates another if its ``high`` is no lower, its ``low`` no
    higher and its ``name`` smaller. Points come in an order in which those
    that dominate one come before it; it is enough to count kept ones, since
    of ``k`` or more dominating points the first ``k`` are always kept.
    """
    order = np.lexsort((name, low, -high))
    low, name = low[order], name[order]
    kept = np.zeros(0, np.int64)
    for at in range(0, len(order), 1024):
        l, m = low[at : at + 1024, None], name[at : at + 1024, None]
        before = np.count_nonzero((low[kept] <= l) & (name[kept] < m), axis=1)
        beside = np.count_nonzero(np.tril((l.T <= l) & (m.T < m)), axis=1)
        kept = np.concatenate((kept, at + np.flatnonzero(before + beside < k)))
    return order[kept]


def _compare(terms: pa.Table, language: pa.Table, top: int) -> pa.Table:
    """Divergence of one bucket of a language's terms: sums for pairs of sources, and each source's skyband."""
    lang, kept = language.column("language")[0].as_py(), language.column("kept")[0].as_py()
    names = language.column("sources").combine_chunks().flatten()
    sources, sizes = names.field("source"), names.field("n").to_numpy()
    sums = np.zeros((len(sources), len(sources)), np.int64)
    terms = terms.take(pc.sort_indices(terms.column("term").cast(pa.binary()))).combine_chunks()
    found = []
    step = max(1, CELLS // len(sources))
    for at in range(0, terms.num_rows, step):
        part = terms.slice(at, step)
        words, total = part.column("term").combine_chunks(), part.column("total").to_numpy()
        cells = part.column("sources").combine_chunks()
        counts = np.zeros((len(words), len(sources)), np.int64)
        column = pc.index_in(cells.flatten().field("source"), value_set=sources).to_numpy()
        counts[np.repeat(np.arange(len(words)), cells.value_lengths().to_numpy()), column] = cells.flatten().field("n").to_numpy()
        p, q = shares(counts, sizes + kept), shares(total, sizes.sum() + kept)
        for s in range(len(sources)):
            own = p[:, s]
            sums[s] += ((own[:, None] - p) ** 2 // p).sum(0)
            more = np.flatnonzero((counts[:, s] > 0) & (own > q))
            more = more[skyband(counts[more, s], total[more], more, top)]
            found.append((sources[s].as_py(), words.take(pa.array(more)), (own[more] - q[more]) ** 2 // q[more]))
    pairs = [(a, b) for a in range(len(sources)) for b in range(len(sources)) if a != b]
    source = [sources[a].as_py() for a, _ in pairs] + [s for s, w, _ in found for _ in range(len(w))]
    item = pa.concat_arrays([sources.take(pa.array([b for _, b in pairs], pa.int64())), *(w for _, w, _ in found)])
    value = np.concatenate([np.array([sums[x] for x in pairs], np.int64), *(v for *_, v in found)])
    kind = ["pair"] * len(pairs) + ["term"] * (len(item) - len(pairs))
    columns = [pa.repeat(lang, len(item)), pa.array(source, pa.string()), pa.array(kind, pa.string()), item, pa.array(value)]
    return pa.table(columns, ["lang", "source", "part", "item", "value"])


def audit_sources(docs: DataFrame, top: int = 200, min_docs: int = 3) -> DataFrame:
    """How far each source is from every other of its language, and the ``top`` terms that set it apart.

    ``docs`` needs ``text``, ``lang`` and ``source``; terms in fewer than
    ``min_docs`` documents of a language are left out. Returns ``lang``,
    ``source``, ``part`` (``pair`` or ``term``), ``item`` (the other source,
    or the term), ``value`` and ``rank``, highest value first.
    """
    # One exchange: both groupings are by language and term.
    counted = count_terms(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    by_term = counted.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("sources")
    )
    kept = stage(by_term.where((F.col("term") == "") | (F.col("docs") >= min_docs)).drop("docs"), "terms")
    buckets = max(1, -(-kept.count() // BUCKET_TERMS))

    sizes = kept.select("lang", F.explode("sources").alias("s")).groupBy("lang", "s.source").agg(F.sum("s.n").alias("n"))
    sizes = sizes.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "n"))).alias("sources"))
    languages = sizes.join(kept.groupBy("lang").agg(F.count_if(F.col("term") != "").alias("kept")), "lang")
    every = F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("part")
    languages = languages.select(F.col("lang").alias("language"), every, "sources", "kept")
    terms = kept.where("term <> ''").withColumn("bucket", F.pmod(F.xxhash64("term"), F.lit(buckets)).cast("int"))

    compared = (
        terms.groupBy("lang", "bucket")
        .cogroup(languages.groupBy("language", "part"))
        .applyInArrow(lambda a, b: _compare(a, b, top), "lang string, source string, part string, item string, value bigint")
    )
    by_value = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    pairs = compared.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.withColumn("rank", F.row_number().over(by_value))
    first = compared.where("part = 'term'").withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top)
    return pairs.unionByName(first)
