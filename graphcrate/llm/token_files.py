"""Token ids on disk as directly addressable codes.

Each id is split into 8-bit chunks. Level 0 holds the lowest chunk of every
id, level 1 the next chunk of those ids that have one, and so on. A bitmap
beside each level says which ids continue, and a rank directory counts the
set bits before every 512th one. Any token is then read with one byte, one
bit and one rank for each level (:func:`token_at`), without decoding what
stands around it, and frequent small ids take 9 bits.

A corpus is a Parquet table with one row for each segment of about a million
ids, in ascending document order: ``part`` (the writing partition), ``seq``
(within it), ``keys`` and ``ends`` (of its documents) and ``levels``. One
document's ids always lie in one segment.

Defined results: null and empty texts hold the end id alone; documents with
equal ids are all kept; a null document id sorts first.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphcrate.llm.bytepair import load_text_encoder, text_blocks

SEGMENT_IDS = 1_000_000
RANK_BITS = 512
LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
LAYOUT = "part int, seq int, keys array<bigint>, ends array<bigint>, levels array<struct<chunks: binary, more: binary, ranks: binary>>"


def pack(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The chunk levels of an array of unsigned 32-bit ids."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        chunks, rest = rest.astype(np.uint8), rest >> np.uint32(8)
        more = rest > 0
        bits = np.packbits(more, bitorder="little")
        padded = np.pad(more, (0, -len(more) % RANK_BITS)).reshape(-1, RANK_BITS)
        ranks = np.concatenate(([0], padded.sum(1).cumsum()[:-1])).astype("<u4") if len(padded) else np.zeros(0, "<u4")
        levels.append({"chunks": chunks.tobytes(), "more": bits.tobytes(), "ranks": ranks.tobytes()})
        rest = rest[more]
    return levels


def unpack(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a segment."""
    upper = np.zeros(0, np.uint32)
    for level in reversed(levels):
        ids = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(ids), bitorder="little").view(bool)
        ids[more] |= upper << np.uint32(8)
        upper = ids
    return upper


def token_at(levels: list[dict[str, bytes]], i: int) -> int:
    """The ``i``-th id of a segment, read directly."""
    value = 0
    for depth, level in enumerate(levels):
        value |= level["chunks"][i] << 8 * depth
        bits = level["more"]
        if not bits[i >> 3] >> (i & 7) & 1:
            break
        block = i // RANK_BITS
        before = int.from_bytes(bits[block * RANK_BITS // 8 : (i >> 3) + 1], "little") & ((1 << i - block * RANK_BITS) - 1)
        i = int.from_bytes(level["ranks"][4 * block : 4 * block + 4], "little") + before.bit_count()
    return value


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write them to ``path`` in ascending ``doc_id`` order."""

    def encode(batches):
        from pyspark import TaskContext

        part, seq, keys, ids = TaskContext.get().partitionId(), 0, [], []
        encoder, end = load_text_encoder(tokenizer), np.array([end_id], "<u4").tobytes()

        def segment():
            flat = np.frombuffer(b"".join(ids), "<u4")
            ends = np.cumsum([len(x) // 4 for x in ids])
            columns = [[part], [seq], [keys], [ends], [pack(flat)]]
            kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(LEVEL)]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["part", "seq", "keys", "ends", "levels"])

        held = 0
        for block, texts in text_blocks(batches):
            for key, got in zip(block.column("doc_id").to_pylist(), map(encoder.encode, texts)):
                keys.append(key)
                ids.append(got + end)
                held += len(ids[-1]) // 4
                if held >= SEGMENT_IDS:
                    yield segment()
                    seq, keys, ids, held = seq + 1, [], [], 0
        if keys:
            yield segment()

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, LAYOUT).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it in the corpus. Only
    one total for each segment is put in order; ids stay in their tasks.
    """
    files = spark.read.schema(LAYOUT).parquet(path)
    totals = files.select("part", "seq", F.element_at("ends", -1).alias("n"))
    parts = totals.groupBy("part").agg(F.sum("n").alias("n"))
    before_part = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("part", before_part.alias("part_start"))
    before_seq = F.coalesce(F.sum("n").over(Window.partitionBy("part").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = totals.select("part", "seq", before_seq.alias("seq_start")).join(parts, "part")

    def digest(batches):
        for batch in batches:
            for row in batch.to_pylist():
                raw = unpack(row["levels"]).astype("<u4").tobytes()
                ends = np.array(row["ends"], np.int64)
                begins = np.concatenate(([0], ends[:-1]))
                sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(begins.tolist(), ends.tolist())]
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * n, pa.int32()), pa.array([row["seq"]] * n, pa.int32()), pa.array(row["keys"], pa.int64()), pa.array(begins), pa.array(ends - begins), pa.array(sums, pa.int64())],
                    ["part", "seq", "doc_id", "inner", "n_tokens", "ids_crc32"],
                )

    docs = files.mapInArrow(digest, "part int, seq int, doc_id bigint, inner bigint, n_tokens bigint, ids_crc32 bigint")
    placed = docs.join(starts, ["part", "seq"])
    return placed.select("doc_id", (F.col("part_start") + F.col("seq_start") + F.col("inner")).alias("start"), "n_tokens", "ids_crc32")
