"""Hashes of the words of many texts at once, with numpy."""

from __future__ import annotations

import functools

import numpy as np

BASE = 0x9E3779B97F4A7C15


def salt(k: int) -> np.uint64:
    """A different 64-bit value for each small number."""
    return np.uint64(BASE * k % 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.lru_cache(maxsize=8)
def _powers(base: int, bits: int) -> np.ndarray:
    out = np.ones(1, np.uint64)
    for k in range(bits):
        out = np.concatenate((out, out * np.uint64(pow(base, 1 << k, 1 << 64))))
    return out


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64."""
    return _powers(base, max(0, n - 1).bit_length())[:n]


def _codes() -> np.ndarray:
    """Letters in lower case, digits and bytes outside ASCII stand for themselves; other bytes are 0."""
    out = np.zeros(256, np.uint64)
    for b in range(256):
        if chr(b).isalnum() and b < 128 or b > 127:
            out[b] = ord(chr(b).lower()) if b < 128 else b
    return out


CODES = _codes()


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word in order, and the number of words of each text."""
    raw = [t.encode() for t in texts]
    data = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
    codes = CODES[data]
    visible = codes > 0
    begins = np.flatnonzero(visible & ~np.concatenate(([False], visible[:-1])))
    ends = np.cumsum([len(r) + 1 for r in raw])
    counts = np.diff(np.searchsorted(begins, ends), prepend=0)
    if not len(begins):
        return np.zeros(0, np.uint64), counts
    sums = np.add.reduceat(codes * powers(BASE, len(codes)), begins)
    back = powers(pow(BASE, -1, 1 << 64), len(codes))
    return mix(sums * back[begins]), counts


def shingles(hashes: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``width`` words, and the index of each one's text.

    A text of fewer words has one shingle of all its words; one without words has none.
    """
    owner = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(hashes))
    first = left == np.repeat(counts, counts)
    windows = np.zeros(len(hashes), np.uint64)
    for k in range(width):
        reach = len(hashes) - k
        if reach <= 0:
            break
        term = mix(hashes[k:] + salt(k + 1))
        windows[:reach] += np.where(left[:reach] > k, term, np.uint64(0))
    keep = (left >= width) | first
    return mix(windows[keep]), owner[keep]
