"""Removal of passages that an earlier document already has.

A byte goes if a string of 50 bytes around it also starts in a document with
a smaller id. The index behind it is a logarithmic family of sorted suffix
arrays: documents come in batches in id order, each batch's suffixes are
sorted, merge-scanned against the levels that hold all earlier batches, and
added as a new level; levels of equal size are merged
(:class:`LevelFamily`). Since only matches of 50 bytes and more count,
suffixes are kept where a window's smallest 20-gram hash stands (every
50-byte window has one, chosen by its content alone) and are ordered by
fingerprints of what follows instead of by the text itself.

The work is dealt out twice: texts by batch, suffixes by key range. The
first exchange settles whole stretches of windows at once; only where the
same 20-gram has different surroundings, as at the two ends of a match, are
single 50-byte windows compared in a second one. A batch sends each key
once, so a passage that millions of documents share costs a key range one
entry for each batch.

Defined results: null and empty texts, and texts under 50 bytes, keep all;
documents with equal ids never remove each other's text; a null id comes
before all others; matches never cross documents.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from graphcrate.llm.wordhash import BASE, mix, powers, salt

MATCH = 50
ANCHOR = 20
WINDOW = MATCH - ANCHOR + 1
BATCH_BYTES = 4 << 20
BLOCK_BYTES = 1 << 20
PLACE = np.uint64((1 << 22) - 1)
BYTES = mix(np.arange(1, 257, dtype=np.uint64))
FIRST = -(2**63)


class LevelFamily:
    """Sorted key arrays whose sizes at least double from one level to the next."""

    def __init__(self):
        self.levels: list[np.ndarray] = []

    def scan(self, keys: np.ndarray) -> np.ndarray:
        """Which of the sorted ``keys`` some level has."""
        found = np.zeros(len(keys), bool)
        for level in self.levels:
            at = np.searchsorted(level, keys)
            found |= level[np.minimum(at, len(level) - 1)] == keys
        return found

    def add(self, keys: np.ndarray) -> None:
        while self.levels and len(self.levels[-1]) < 2 * len(keys):
            keys = np.union1d(self.levels.pop(), keys)
        if len(keys):
            self.levels.append(keys)


class Block:
    """Texts laid end to end, with hashes of any stretch of them.

    A text longer than a block is cut; its parts overlap by 49 bytes, so each
    window lies in one of them.
    """

    def __init__(self, parts: list[tuple[int, int, bytes]]):
        self.rows = np.array([p[0] for p in parts])
        self.offsets = np.array([p[1] for p in parts])
        data = np.frombuffer(b"".join(p[2] for p in parts), np.uint8)
        sizes = np.array([len(p[2]) for p in parts])
        self.begins = np.cumsum(sizes) - sizes
        n = len(data)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTES[data] * powers(BASE, n))))
        self.back = powers(pow(BASE, -1, 1 << 64), n)
        self.low = self.high = self.part = np.zeros(0, np.int64)
        if n >= MATCH:
            self._cut(n, self.begins + np.maximum(sizes - MATCH + 1, 0), self.begins + sizes)

    def _cut(self, n: int, ends: np.ndarray, nexts: np.ndarray) -> None:
        """Runs of windows with one anchor: ``low`` to ``high``, both first bytes of windows."""
        hashes = (self.sums[ANCHOR:] - self.sums[:-ANCHOR]) * self.back[: n - ANCHOR + 1]
        least = hashes & ~PLACE | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < WINDOW:
            step = min(width, WINDOW - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        anchors = (least & PLACE).astype(np.int64)
        for a, b in zip(ends.tolist(), nexts.tolist()):
            anchors[a:b] = -1
        starts = np.concatenate(([0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1))
        stops = np.concatenate((starts[1:], [len(anchors)])) - 1
        real = anchors[starts] >= 0
        self.low, self.high = starts[real], stops[real]
        self.part = np.searchsorted(self.begins, self.low, side="right") - 1
        self.anchor = mix(hashes[anchors[self.low]])
        self.around = self.hash(self.low, self.high - self.low + MATCH)

    def hash(self, begin: np.ndarray, size) -> np.ndarray:
        return mix((self.sums[begin + size] - self.sums[begin]) * self.back[begin] + np.asarray(size).astype(np.uint64))


class Batch:
    """The suffixes of one batch of documents, each text with the rank of its id."""

    def __init__(self, table: pa.Table):
        self.keys = table.column("doc_id")
        self.texts = [(t or "").encode() for t in table.column("text").to_pylist()]
        ids = self.keys.fill_null(FIRST).to_numpy()
        self.rank = np.unique(ids, return_inverse=True)[1]
        self.blocks, parts, held = [], [], 0
        for row, text in enumerate(self.texts):
            for at in range(0, max(1, len(text) - MATCH + 1), BLOCK_BYTES):
                parts.append((row, at, text[at : at + BLOCK_BYTES + MATCH - 1]))
                held += len(parts[-1][2])
                if held >= BLOCK_BYTES:
                    self.blocks.append(Block(parts))
                    parts, held = [], 0
        if parts:
            self.blocks.append(Block(parts))
        full = [b for b in self.blocks if len(b.low)]
        join = lambda get, kind: np.concatenate([get(b) for b in full]) if full else np.zeros(0, kind)
        around, anchor = join(lambda b: b.around, np.uint64), join(lambda b: b.anchor, np.uint64)
        rank = join(lambda b: self.rank[b.rows[b.part]], np.int64)
        self.contexts, first, which = np.unique(around, return_index=True, return_inverse=True)
        least = np.full(len(self.contexts), len(self.texts))
        np.minimum.at(least, which, rank)
        self.later = rank > least[which]
        anchors, at, times = np.unique(anchor[first], return_inverse=True, return_counts=True)
        self.mixed = times[at] > 1
        self.anchors, self.shared = anchor[first], anchors[times > 1]
        self.names = np.where(self.mixed, self.contexts, self.anchors)
        self.which = which

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Key and surroundings of each suffix; an anchor that has several here sends 0 for them."""
        around = np.where(self.mixed, np.uint64(1), np.maximum(self.contexts, np.uint64(2)))
        return np.concatenate((self.names, self.shared)), np.concatenate((around, np.zeros(len(self.shared), np.uint64)))

    def settle(self, gone: np.ndarray, unsure: np.ndarray):
        """Per block: runs of windows that go, and single windows still to compare."""
        lost = np.isin(self.names, gone)[self.which] | self.later
        single = (self.mixed | np.isin(self.names, unsure))[self.which] & ~lost
        at = 0
        for block in self.blocks:
            n = len(block.low)
            run, some = lost[at : at + n], np.flatnonzero(single[at : at + n])
            at += n
            sizes = block.high[some] - block.low[some] + 1
            begin = np.repeat(block.low[some], sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            rank = self.rank[block.rows[np.repeat(block.part[some], sizes)]]
            yield block, run, begin, rank, block.hash(begin, MATCH) if len(begin) else np.zeros(0, np.uint64)


def _dealt(batch: int, keys: np.ndarray, around: np.ndarray, ranges: int) -> pa.Table:
    """One row for each key range, with its keys in order."""
    order = np.argsort(keys)
    keys, around = keys[order], around[order]
    target = ((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(target, prepend=-1))
    ends = [*cuts[1:].tolist(), len(keys)]
    rows = [(int(target[a]), batch, keys[a:b].tobytes(), around[a:b].tobytes()) for a, b in zip(cuts.tolist(), ends)]
    columns = zip(*rows) if rows else [[]] * 4
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.binary(), pa.binary()))], ["target", "batch", "keys", "around"])


def _scan_range(table: pa.Table) -> pa.Table:
    """Go through the batches of one key range in order; what each has to know of the others."""
    family, kept, out = LevelFamily(), [], []
    for row in sorted(table.to_pylist(), key=lambda r: r["batch"]):
        keys, around = np.frombuffer(row["keys"], np.uint64), np.frombuffer(row["around"], np.uint64)
        both = mix(keys ^ mix(around + salt(1)))
        order = np.argsort(both)
        known = np.zeros(len(keys), bool)
        known[order] = family.scan(both[order])
        family.add(np.unique(both[~known]))
        gone = known & (around > 0)
        out.append((row["batch"], keys[gone].tobytes(), b""))
        kept.append((keys[~known], np.full((~known).sum(), row["batch"])))
    keys, batches = (np.concatenate(x) for x in zip(*kept))
    order = np.lexsort((keys, batches))
    _, at, times = np.unique(keys, return_inverse=True, return_counts=True)
    order = order[times[at[order]] > 1]
    keys, batches = keys[order], batches[order]
    cuts = np.flatnonzero(np.diff(batches, prepend=-1))
    out += [(int(batches[a]), b"", keys[a:b].tobytes()) for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(keys)])]
    columns = zip(*[r for r in out if r[1] or r[2]]) if any(r[1] or r[2] for r in out) else [[]] * 3
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.binary(), pa.binary()))], ["batch", "gone", "unsure"])


def _joined(table: pa.Table, column: str) -> np.ndarray:
    return np.frombuffer(b"".join(x for x in table.column(column).to_pylist() if x), np.uint64)


def _spans(covered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.diff(covered.astype(np.int8), prepend=0, append=0)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _unused(docs: DataFrame) -> str:
    """A name that no column has, in whatever case."""
    return "_" * (1 + max(map(len, docs.columns)))


def _batch_of(rows: DataFrame, ranges: int):
    """A function from an id to its batch: about equal shares of all ids, in id order.

    The bounds are fixed once. Each use of the batches below reads the same
    ones, whether or not Spark keeps the exchange between them.
    """
    shares = [i / ranges for i in range(1, ranges)]
    bounds = rows.approxQuantile("doc_id", shares, 1 / (4 * ranges)) if ranges > 1 else []
    bounds = np.unique(np.array(bounds or [], np.float64).astype(np.int64))

    @F.pandas_udf("int")
    def batch(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(), side="right").astype(np.int32))

    return batch


def remove_repeated_passages(docs: DataFrame, with_text: bool = False, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and, if asked for, ``kept``.

    ``kept`` is the remaining text (null stays null); a character that lost some
    of its bytes goes whole. With it comes ``rest``, a struct of the other columns.
    """
    rest = [docs[c] for c in docs.columns if c not in ("doc_id", "text")] if with_text else []
    rest = F.struct(*rest, F.lit(0).alias(_unused(docs))).alias("rest")
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"), rest)
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(1, -(-size // batch_bytes))
    texts = rows.withColumn("batch", _batch_of(rows, ranges)(F.coalesce("doc_id", F.lit(FIRST))))

    def sort_suffixes(key, table):
        return _dealt(key[0].as_py(), *Batch(table).entries(), ranges)

    def sort_windows(key, table, told):
        found = [w for *_, w in Batch(table).settle(_joined(told, "gone"), _joined(told, "unsure"))]
        windows = np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)
        return _dealt(key[0].as_py(), windows, np.ones(len(windows), np.uint64), ranges)

    def remove(key, table, told):
        batch = Batch(table)
        parts = list(batch.settle(_joined(told, "gone"), _joined(told, "unsure")))
        windows, at = np.unique(np.concatenate([w for *_, w in parts]) if parts else np.zeros(0, np.uint64), return_inverse=True)
        ranks = np.concatenate([r for *_, r, _ in parts]) if parts else at
        least = np.full(len(windows), len(batch.texts))
        np.minimum.at(least, at, ranks)
        drop = np.isin(windows, _joined(told, "windows"))[at] | (ranks > least[at])
        covered, used = [np.zeros(len(t), bool) for t in batch.texts], 0
        for block, run, begin, _, _ in parts:
            one = begin[drop[used : used + len(begin)]]
            used += len(begin)
            steps = np.zeros(len(block.sums) + 1, np.int32)
            np.add.at(steps, np.concatenate((block.low[run], one)), 1)
            np.add.at(steps, np.concatenate((block.high[run], one)) + MATCH, -1)
            hidden = np.cumsum(steps) > 0
            for row, offset, start, stop in zip(block.rows, block.offsets, block.begins, [*block.begins[1:], len(block.sums) - 1]):
                covered[row][offset : offset + stop - start] |= hidden[start:stop]
        out = []
        for text, gone in zip(batch.texts, covered):
            begins, ends = _spans(gone)
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if len(begins) else text
            out.append((len(text), int(gone.sum()), len(begins), hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore") if with_text else None))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
        columns = [table.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*out), kinds))]
        columns[-1] = pc.if_else(pc.is_null(table.column("text")), None, columns[-1])
        return pa.table([*columns, table.column("rest")], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept", "rest"])

    dealt, answer = "target int, batch int, keys binary, around binary", "batch int, gone binary, unsure binary"
    by_batch = texts.groupBy("batch")
    told = by_batch.applyInArrow(sort_suffixes, dealt).groupBy("target").applyInArrow(_scan_range, answer)
    second = by_batch.cogroup(told.groupBy("batch")).applyInArrow(sort_windows, dealt)
    windows = second.groupBy("target").applyInArrow(_scan_range, answer).where("gone <> X''")
    told = told.withColumn("windows", F.lit(None).cast("binary"))
    told = told.union(windows.select("batch", F.lit(None), F.lit(None), "gone"))
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept string"
    schema = StructType([*StructType.fromDDL(schema), StructField("rest", rows.schema["rest"].dataType)])
    out = by_batch.cogroup(told.groupBy("batch")).applyInArrow(remove, schema)
    return out if with_text else out.drop("kept", "rest")


def cut_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text`` and, where there is one, ``n_chars`` counted anew."""
    out = remove_repeated_passages(docs, with_text=True)
    new = {"doc_id": F.col("doc_id"), "text": F.col("kept"), "n_chars": F.length("kept").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None}
    return out.select(*(new[c].alias(c) if c in new else F.col("rest")[c].alias(c) for c in docs.columns))
