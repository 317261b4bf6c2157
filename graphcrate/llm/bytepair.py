"""Byte-level BPE as a bounded-lookahead transducer, and its inverse.

A merge list admits a *sufficient lookahead*: a number of bytes after which
no later text can change a token that has already ended
(:attr:`MergeTable.lookahead`). :class:`TokenStream` uses it to read text of
any length in blocks, emit tokens as soon as they are stable and keep a
buffer of constant size. :class:`TextStream` turns ids back into text through
an incremental UTF-8 state machine.

:class:`Encoder` runs the transducer over many texts at once. A space between
two visible characters is a boundary that needs one character of lookahead,
so texts are cut there, each distinct piece is merged once, and all new
pieces of a block are merged in lockstep with numpy.

Defined results: null and empty texts have no tokens; a special token's
string inside a text becomes that token, as the tokenizer file asks.
"""

from __future__ import annotations

import codecs
import functools
import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame

#: How byte-level BPE splits text before merging (the published pattern of this tokenizer family).
PRETOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NEVER = np.int32(2**31 - 1)
BLOCK_CHARS = 1_000_000
MEMO_PIECES = 250_000


def _byte_alphabet() -> dict[str, int]:
    """Printable stand-ins of the 256 bytes: printable Latin-1 stands for itself, the rest starts at U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class MergeTable:
    """Vocabulary and ranked merges of one tokenizer file, with hashed pair lookup."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, byte_of = spec["model"], _byte_alphabet()
        vocab = model["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"] if t["special"]}
        special_ids = set(self.special.values())
        size = max([*vocab.values(), *special_ids]) + 1
        self.token_bytes = [b""] * size
        for token, i in vocab.items():
            if i not in special_ids:
                self.token_bytes[i] = bytes(byte_of[c] for c in token)
        for text, i in self.special.items():
            self.token_bytes[i] = text.encode()
        self.byte_ids = np.zeros(256, np.int32)
        for char, b in byte_of.items():
            self.byte_ids[b] = vocab[char]
        left = np.array([vocab[a] for a, _ in merges], np.int64)
        right = np.array([vocab[b] for _, b in merges], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int32)
        self._build_pairs(left << 32 | right)
        self.lookahead = self._sufficient_lookahead(merges)

    def _build_pairs(self, keys: np.ndarray) -> None:
        """Open addressing with linear probing, filled in rounds."""
        self.bits = int(len(keys) * 8).bit_length()
        self.slots = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NEVER, np.int32)
        todo, at = np.arange(len(keys)), self._slot(keys)
        while len(todo):
            free = self.slots[at] == -1
            self.slots[at[free]] = keys[todo[free]]
            placed = self.slots[at] == keys[todo]
            self.ranks[at[placed]] = todo[placed]
            todo, at = todo[~placed], (at[~placed] + 1) & (len(self.slots) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each adjacent pair; ``NEVER`` where no merge joins it."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64) & 0xFFFFFFFF
        shape, keys = keys.shape, keys.ravel()
        at = self._slot(keys)
        found = self.slots[at]
        out = np.where(found == keys, self.ranks[at], NEVER)
        todo = np.flatnonzero((found != keys) & (found != -1))
        at = at[todo]
        while len(todo):
            at = (at + 1) & (len(self.slots) - 1)
            found = self.slots[at]
            hit = found == keys[todo]
            out[todo[hit]] = self.ranks[at[hit]]
            more = ~hit & (found != -1)
            todo, at = todo[more], at[more]
        return out.reshape(shape)

    @staticmethod
    def _sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
        """Bytes of following text that can still decide whether a merge happens.

        Text to the right changes the merge ``u+v`` only through a merge of
        better rank whose text starts inside ``v`` and reaches beyond it; that
        merge depends in turn on one of still better rank. Going through the
        merges from best to worst gives the longest such chain in one pass:
        ``reach[p]`` is the most bytes that any merge so far whose text starts
        with ``p`` can depend on, counted from its start.
        """
        reach: dict[str, int] = {}
        longest = 0
        for u, v in merges:
            whole = u + v
            need = len(whole)
            for k in range(len(v)):
                need = max(need, len(u) + k + reach.get(v[k:], 0))
            for k in range(1, len(whole)):
                reach[whole[:k]] = max(reach.get(whole[:k], 0), need)
            longest = max(longest, need)
        return longest

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids (little-endian uint32 bytes) of each piece, all its merges applied."""
        out: list[bytes] = [b""] * len(pieces)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        low = 0
        for high in (4, 8, 12, 16, 24, 48, 128, 512):
            picked = np.flatnonzero((lengths > low) & (lengths <= high))
            for part in np.array_split(picked, max(1, len(picked) * high // 500_000)):
                if len(part):
                    self._merge_lockstep([pieces[i] for i in part], lengths[part], high, part, out)
            low = high
        for i in np.flatnonzero(lengths > low):
            run = ByteRun(self)
            out[i] = run.push(pieces[i]) + run.finish()
        return out

    def _merge_lockstep(self, pieces, lengths, width, where, out) -> None:
        """One merge per piece and step: the best-ranked pair, leftmost on ties."""
        columns = np.arange(width)
        ids = np.full((len(pieces), width + 1), -1, np.int32)
        ids[:, :width][columns < lengths[:, None]] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = self.rank(ids[:, :-1], ids[:, 1:])
        while len(ids):
            at = ranks.argmin(1)
            rows = np.arange(len(ids))
            best = ranks[rows, at]
            done = best == NEVER
            if done.any():
                ended = ids[done]
                used = ended >= 0
                flat, ends = ended[used].astype("<u4").tobytes(), used.sum(1).cumsum() * 4
                begin = 0
                for i, end in zip(where[done].tolist(), ends.tolist()):
                    out[i] = flat[begin:end]
                    begin = end
                going = ~done
                ids, ranks, where, at, best = ids[going], ranks[going], where[going], at[going], best[going]
                rows = np.arange(len(ids))
                if not len(ids):
                    return
            shift = columns > at[:, None]
            ids[:, :-1] = np.where(shift, ids[:, 1:], ids[:, :-1])
            ids[rows, at] = self.merged[best]
            ranks[:, :-1] = np.where(shift[:, :-1], ranks[:, 1:], ranks[:, :-1])
            ranks[:, -1] = NEVER
            ranks[rows, at] = self.rank(ids[rows, at], ids[rows, at + 1])
            before = np.maximum(at - 1, 0)
            again = self.rank(ids[rows, before], ids[rows, before + 1])
            ranks[rows, before] = again


class ByteRun:
    """Merges one unbroken run of bytes of any length with a buffer of constant size."""

    def __init__(self, table: MergeTable):
        self.table, self.buffer = table, b""
        self.window = max(512, 4 * table.lookahead)

    def push(self, data: bytes) -> bytes:
        stable = []
        for start in range(0, len(data), self.window):
            self.buffer += data[start : start + self.window]
            if len(self.buffer) >= self.window:
                stable.append(self._emit(self.table.lookahead))
        return b"".join(stable)

    def finish(self) -> bytes:
        return self._emit(0) if self.buffer else b""

    def _emit(self, keep: int) -> bytes:
        """Tokens that end at least ``keep`` bytes before the end of the buffer."""
        ids = self._merged()
        ends = np.cumsum([len(self.table.token_bytes[i]) for i in ids])
        n = int(np.searchsorted(ends, len(self.buffer) - keep, side="right"))
        self.buffer = self.buffer[int(ends[n - 1]) :] if n else self.buffer
        return ids[:n].astype("<u4").tobytes()

    def _merged(self) -> np.ndarray:
        out = [b""]
        one = np.array([len(self.buffer)])
        self.table._merge_lockstep([self.buffer], one, len(self.buffer), np.array([0]), out)
        return np.frombuffer(out[0], "<u4")


class TokenStream:
    """Text blocks in, stable ids out; :meth:`finish` gives the rest.

    Between blocks it keeps the last two pretokens, since ``'l`` may still
    become ``'ll``; a run too long for that goes through :class:`ByteRun`.
    """

    KINDS = (r"\p{L}+", r"\p{N}+", r"[^\s\p{L}\p{N}]+", r"\s+(?=\s)")

    def __init__(self, table: MergeTable):
        self.table, self.text = table, ""
        self.run: tuple[ByteRun, regex.Pattern] | None = None
        self.pattern = regex.compile(PRETOKEN)
        self.kinds = [regex.compile(k) for k in self.KINDS]

    def push(self, text: str) -> bytes:
        self.text += text
        return self._drain(False)

    def finish(self) -> bytes:
        return self._drain(True)

    def _drain(self, last: bool) -> bytes:
        out = []
        if self.run:
            run, kind = self.run
            match = kind.match(self.text)
            taken = match.end() if match else 0
            out.append(run.push(self.text[:taken].encode()))
            self.text = self.text[taken:]
            if not self.text and not last or kind is self.kinds[3] and len(self.text) == 1 and self.text.isspace() and not last:
                return b"".join(out)
            if kind is self.kinds[3] and last and self.text.isspace():
                out.append(run.push(self.text.encode()))
                self.text = ""
            out.append(run.finish())
            self.run = None
        found = self.pattern.findall(self.text)
        ready = found if last else found[:-2]
        out += self.table.merge([p.encode() for p in ready])
        self.text = "" if last else "".join(found[-2:])
        if not last and len(self.text) > 4096:
            first = found[-2:][0]
            if len(found) > 1 and len(first) > 2:
                out += self.table.merge([first.encode()])
                self.text = found[-1]
            if len(self.text) > 4096:
                kind = next(k for k in self.kinds if k.match(self.text[1:]))
                head = self.text[:1] + kind.match(self.text[1:]).group()
                self.run = (ByteRun(self.table), kind)
                out.append(self.run[0].push(head.encode()))
                self.text = self.text[len(head) :]
        return b"".join(out)


class TextStream:
    """Ids in, text out; a character whose bytes lie in two blocks is held until it is whole."""

    def __init__(self, table: MergeTable):
        self.bytes_of = table.token_bytes.__getitem__
        self.decoder = codecs.getincrementaldecoder("utf-8")("replace")

    def push(self, ids: bytes, last: bool = False) -> str:
        return self.decoder.decode(b"".join(map(self.bytes_of, np.frombuffer(ids, "<u4").tolist())), last)


class Encoder:
    """The transducer over many texts, with a memo of merged pieces of bounded size.

    A full memo becomes the older one; pieces found there come back, so
    common ones are merged once and rare ones are forgotten.
    """

    #: Space inside a longer run of white space: the one place where cutting at spaces would change tokens.
    inside_run = re.compile(r"\s (?:\s|\Z)")

    def __init__(self, table: MergeTable):
        self.table, self.memo, self.older = table, {}, {}
        self.pattern = regex.compile(PRETOKEN)
        self.cut = re.compile("(" + "|".join(map(re.escape, table.special)) + ")") if table.special else None

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian uint32 bytes."""
        if len(self.memo) > MEMO_PIECES:
            self.memo, self.older = {}, self.memo
        known, found, gaps, wanted = self.memo.get, [], [], set()
        for text in texts:
            keys = self._keys(text)
            ids = list(map(known, keys))
            new = [(i, keys[i]) for i, x in enumerate(ids) if x is None]
            wanted.update([k for _, k in new])
            found.append(ids)
            gaps.append(new)
        again = {k: ids for k in wanted if (ids := self.older.get(k)) is not None}
        self.memo.update(again)
        self._learn([k for k in wanted if k not in again])
        for ids, new in zip(found, gaps):
            for i, key in new:
                ids[i] = self.memo[key]
        return [b"".join(ids) for ids in found]

    def _keys(self, text: str) -> list[str]:
        """A piece that follows a space is its own key; any other text is keyed with a space before it."""
        if self.cut and self.cut.search(text):
            parts = self.cut.split(text)
            return [k for p in parts for k in ([" " + p] if p in self.table.special else self._keys(p))]
        if self.inside_run.search(text):
            return [" " + p for p in self.pattern.findall(text)]
        keys = text.split(" ")
        keys[0] = " " + keys[0]
        return keys

    def _learn(self, keys: list[str]) -> None:
        single, several, counts = [], [], []
        for key in keys:
            (single if key.isascii() and key.isalpha() else several).append(key)
        pieces = (" " + "\n ".join(single)).encode().split(b"\n") if single else []
        for key in several:
            text = key[1:] if key[:1] == " " else " " + key
            found = [] if text in self.table.special else self.pattern.findall(text)
            pieces += [p.encode() for p in found]
            counts.append(len(found))
        merged = self.table.merge(pieces)
        self.memo.update(zip(single, merged))
        at = len(single)
        for key, n in zip(several, counts):
            self.memo[key] = b"".join(merged[at : at + n])
            at += n
        for text, i in self.table.special.items():
            if " " + text in self.memo:
                self.memo[" " + text] = np.array([i], "<u4").tobytes()


class TextEncoder:
    """Ids of whole texts, split and merged in compiled code; much text with rare words takes a third of :class:`Encoder`'s time.

    That code joins any neighbours that make up a token, whether or not the
    merge list names the pair. The ids are the same: a token that its own bytes
    merge to arises from one pair only, and tokens that never arise are left out.
    """

    def __init__(self, path: str):
        self.encoder = load_encoder(path)
        table = self.encoder.table
        tokens = list(dict.fromkeys([*table.byte_ids.tolist(), *table.merged.tolist()]))
        own = table.merge([table.token_bytes[i] for i in tokens])
        tokens = [i for i, ids in zip(tokens, own) if ids == i.to_bytes(4, "little")]
        ranks = {table.token_bytes[i]: rank for rank, i in enumerate(tokens)}
        special = {text: len(tokens) + k for k, text in enumerate(table.special)}
        self.special = set(special)
        self.ids = np.array([*tokens, *table.special.values()], "<u4")
        self.core = tiktoken.Encoding("texts", pat_str=PRETOKEN, mergeable_ranks=ranks, special_tokens=special)._core_bpe

    def encode(self, text: str) -> bytes:
        """Ids as little-endian uint32 bytes."""
        try:
            ranks = self.core.encode_to_tiktoken_buffer(text, self.special)
        except ValueError:
            # The compiled pattern gives up on runs of more than about a million white-space characters.
            return self.encoder.encode([text])[0]
        return self.ids[np.frombuffer(ranks, np.uint32)].tobytes()


@functools.lru_cache(maxsize=2)
def load_encoder(path: str) -> Encoder:
    """One encoder for each worker process and tokenizer file."""
    return Encoder(MergeTable(path))


@functools.lru_cache(maxsize=2)
def load_text_encoder(path: str) -> TextEncoder:
    """One encoder of whole texts for each worker process and tokenizer file."""
    return TextEncoder(path)


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of the incoming batches whose texts hold about ``BLOCK_CHARS`` bytes, or one long text."""
    for batch in batches:
        size = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False).cumsum()
        begin = 0
        while begin < batch.num_rows:
            done = size[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(size, done + BLOCK_CHARS, side="right")))
            part = batch.slice(begin, end - begin)
            yield part, [t or "" for t in part.column(column).to_pylist()]
            begin = end
        pa.default_memory_pool().release_unused()


def encode_decode(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, decode it again, and return both as digests.

    One row per input row: the key, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian uint32), ``decoded_sha256`` (of the decoded text in UTF-8)
    and ``lossless`` (whether decoding gave the text back). Null texts count
    as empty ones.
    """

    def run(batches):
        encoder = load_encoder(tokenizer)
        for part, texts in text_blocks(batches, "text"):
            rows = []
            for source, ids in zip(texts, encoder.encode(texts)):
                stream, digest = TextStream(encoder.table), hashlib.sha256()
                raw = source.encode()
                at, same = 0, True
                for begin in range(0, max(len(ids), 1), 1 << 18):
                    piece = stream.push(ids[begin : begin + (1 << 18)], begin + (1 << 18) >= len(ids)).encode()
                    digest.update(piece)
                    same &= raw[at : at + len(piece)] == piece
                    at += len(piece)
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), digest.hexdigest(), same and at == len(raw)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.string(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([part.column("key"), *columns], ["key", "n_tokens", "ids_sha256", "decoded_sha256", "lossless"])

    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string, lossless boolean"
    rows = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)
