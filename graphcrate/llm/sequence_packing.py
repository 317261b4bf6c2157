"""Packing of training examples into sequences of fixed size.

Each example is a vector: its tokens, its one segment and its tokens that
bear loss. A sequence has room for so much of each. The next example of a
sequence is the one with the greatest dot product of its vector and the room
left, both relative to the limits, among those that fit; so examples go where
the room has their own shape, and none of the three limits runs out early.
Where examples may be cut, a gap that nothing fits is filled with the head of
the longest one, at most one for each sequence.

Every task packs its own examples, out of a pool of bounded size, so nothing
is shuffled and a lost task is packed again in the same way.

Defined results: null and empty texts give an example of the end token alone;
an example over a limit is cut even where examples stay whole otherwise;
repeated rows are packed each time.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphcrate.llm.bytepair import _byte_alphabet

POOL_TOKENS = 1 << 18
MEMO_WORDS = 500_000


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold; ``tokens`` is a power of two."""

    tokens: int = 2048
    segments: int = 128
    loss: int = 2048


class WordEncoder:
    """Ids of a tokenizer file that marks word ends, lower-cases text and drops white space.

    No token reaches across a space, so texts are cut at spaces and the ids of
    each part are remembered: those used since the last change of memory, and
    those used in the one before.
    """

    #: How this tokenizer family splits text before merging (the published pattern).
    PRETOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
    END, MARK = "</w>", b"\xff"

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        byte_of = _byte_alphabet()

        def spelled(token: str) -> bytes:
            ends = token.endswith(self.END)
            body = bytes(byte_of[c] for c in (token[: -len(self.END)] if ends else token))
            return body + self.MARK if ends else body

        vocab = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        single = [bytes([b]) for b in range(256)]
        order = dict.fromkeys([*single, *(b + self.MARK for b in single), *(spelled(a + b) for a, b in merges)])
        ranks = {token: rank for rank, token in enumerate(order)}
        self.ids = [b""] * len(ranks)
        for token, i in vocab.items():
            if (rank := ranks.get(spelled(token))) is not None:
                self.ids[rank] = i.to_bytes(4, "little")
        self.merge = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_single_piece
        self.special = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in spec["added_tokens"] if t["special"]}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.recent, self.older = {}, {}

    def encode(self, text: str) -> bytes:
        """Ids as little-endian uint32 bytes."""
        if len(self.recent) > MEMO_WORDS:
            self.recent, self.older = {}, self.recent
        words = text.split(" ")
        ids = list(map(self.recent.get, words))
        for i, known in enumerate(ids):
            if known is None:
                ids[i] = self._learn(words[i])
        return b"".join(ids)

    def _learn(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            if self.cut and self.cut.search(word):
                ids = b"".join(self.special.get(part) or self._merged(part) for part in self.cut.split(word))
            else:
                ids = self._merged(word)
        self.recent[word] = ids
        return ids

    def _merged(self, text: str) -> bytes:
        if not text.isascii():
            # Lower-casing goes letter by letter: a sigma at the end of a word is like any other.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        if text.isalpha():
            return self._piece(text)
        if text[:-1].isalpha() and text[-1] in ".,":
            return self._piece(text[:-1]) + self._piece(text[-1])
        return b"".join(map(self._piece, self.PRETOKEN.findall(text)))

    def _piece(self, piece: str) -> bytes:
        return b"".join([self.ids[i] for i in self.merge(piece.encode() + self.MARK)])


@functools.lru_cache(maxsize=2)
def load_word_encoder(path: str) -> WordEncoder:
    """One encoder for each worker process and tokenizer file."""
    return WordEncoder(path)


def word_tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file with word ends in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@dataclass
class Piece:
    """Consecutive ids of one example, and for each whether it bears loss."""

    key: object
    ids: np.ndarray
    loss: np.ndarray
    start: int
    total: int
    n_loss: int

    def head(self, size: int) -> Piece:
        """Take the first ``size`` ids off."""
        loss = int(np.count_nonzero(self.loss[:size]))
        taken = Piece(self.key, self.ids[:size], self.loss[:size], self.start, self.total, loss)
        self.ids, self.loss, self.start, self.n_loss = self.ids[size:], self.loss[size:], self.start + size, self.n_loss - loss
        return taken

    def sizes(self) -> tuple[int, int, int]:
        return len(self.ids), 1, self.n_loss


class Packer:
    """Examples in, full sequences out; :meth:`finish` gives the rest."""

    def __init__(self, limits: Limits, cut: bool):
        self.limits, self.cut = np.array([limits.tokens, limits.segments, limits.loss]), cut
        self.pool: list[Piece] = []
        self.sizes = np.zeros((0, 3), np.int64)
        self.held = 0

    def add(self, example: Piece) -> Iterator[list[Piece]]:
        while (example.sizes() > self.limits).any():
            yield [example.head(self._fits(example, self.limits))]
        self.pool.append(example)
        self.held += len(example.ids)
        while self.held > POOL_TOKENS:
            yield from self._sequences()

    def finish(self) -> Iterator[list[Piece]]:
        while self.pool:
            yield from self._sequences()

    def _fits(self, example: Piece, room: np.ndarray) -> int:
        """The most first ids of an example that the room has place for."""
        return int(np.searchsorted(np.cumsum(example.loss[: room[0]]), room[2], side="right"))

    def _sequences(self) -> Iterator[list[Piece]]:
        """The next sequence; one that stays short is dealt into several that need no padding, if pieces may be cut."""
        pieces = self._sequence()
        yield from _powers_of_two(pieces) if self.cut else [pieces]

    def _sequence(self) -> list[Piece]:
        added = [p.sizes() for p in self.pool[len(self.sizes) :]]
        self.sizes = np.concatenate((self.sizes, np.array(added, np.int64).reshape(-1, 3)))
        shapes, room, pieces = self.sizes / self.limits, self.limits.copy(), []
        placed = np.zeros(len(self.pool), bool)
        while room.all() and not placed.all():
            fits = (self.sizes <= room).all(1) & ~placed
            whole = fits.any() and not (self.cut and room[1] == 1)
            if not whole and not self.cut:
                break
            # The last segment, and a gap that no example fits, go to the longest one.
            at = int((np.where(fits, shapes @ (room / self.limits), -1) if whole else np.where(placed, -1, self.sizes[:, 0])).argmax())
            example = self.pool[at]
            pieces.append(example.head(len(example.ids) if whole else self._fits(example, room)))
            room -= pieces[-1].sizes()
            placed[at] = not len(example.ids)
            self.sizes[at] = example.sizes()
            if not placed[at]:
                break
        self.held -= sum(len(p.ids) for p in pieces)
        self.pool = [p for p, out in zip(self.pool, placed) if not out]
        self.sizes = self.sizes[~placed]
        return pieces


def _powers_of_two(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """The pieces of a sequence, dealt into sequences as long as powers of two."""
    left = sum(len(p.ids) for p in pieces)
    while left:
        size, out = 1 << left.bit_length() - 1, []
        left -= size
        while size:
            out.append(pieces[0].head(min(size, len(pieces[0].ids))))
            size -= len(out[-1].ids)
            pieces = pieces[not len(pieces[0].ids) :]
        yield out


def pack(examples: DataFrame, tokenizer: str, limits: Limits = Limits(), cut: bool = False, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """Pack ``examples(doc_id, parts)`` into sequences; one row for each piece.

    ``parts`` is an array of ``(text, loss)``: the turns of a conversation,
    say, of which only the answers bear loss. ``end_id`` follows each example
    and bears loss if its last part does. With ``cut``, examples may be cut
    anywhere, and a sequence that no more examples fill becomes several as long as powers of two.

    Returns ``doc_id``, ``start`` (ids of the example before the piece),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` in
    the sequence, ``n_loss`` and, if asked for, ``ids`` (little-endian uint32).
    """
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "n_loss", "ids"]
    kinds = [pa.int64()] * 8 + [pa.binary()]

    def run(batches):
        encoder, packer = load_word_encoder(tokenizer), Packer(limits, cut)
        number, rows = TaskContext.get().partitionId() << 40, []

        def placed(sequences):
            nonlocal number
            for pieces in sequences:
                at = 0
                for p in pieces:
                    ids = p.ids.tobytes()
                    rows.append((p.key, p.start, len(p.ids), zlib.crc32(ids), p.total, number, at, p.n_loss, ids if with_ids else None))
                    at += len(p.ids)
                number += 1

        def taken():
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            for key, parts in zip(batch.column("doc_id"), batch.column("parts")):
                turns = [(encoder.encode(p["text"] or ""), bool(p["loss"])) for p in parts.as_py() or []]
                turns.append((np.array([end_id], "<u4").tobytes(), turns[-1][1] if turns else False))
                ids = np.frombuffer(b"".join(t for t, _ in turns), "<u4")
                loss = np.repeat([learn for _, learn in turns], [len(t) // 4 for t, _ in turns])
                placed(packer.add(Piece(key.as_py(), ids, loss, 0, len(ids), int(loss.sum()))))
                if len(rows) > 5000:
                    yield taken()
        placed(packer.finish())
        if rows:
            yield taken()

    schema = ", ".join(f"{n} {'binary' if n == 'ids' else 'bigint'}" for n in names)
    rows = examples.select(examples["doc_id"].cast("long").alias("doc_id"), examples["parts"]).mapInArrow(run, schema)
    return rows if with_ids else rows.drop("ids")


def pack_documents(docs: DataFrame, tokenizer: str, limits: Limits = Limits()) -> DataFrame:
    """Pack whole documents, all of whose tokens bear loss; they may be cut."""
    parts = F.array(F.struct(docs["text"].cast("string").alias("text"), F.lit(True).alias("loss"))).alias("parts")
    return pack(docs.select(docs["doc_id"], parts), tokenizer, limits, cut=True)
