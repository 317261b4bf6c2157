"""Comparing result rows as multisets, with NaN equal to NaN and -0.0 apart from 0.0."""

from __future__ import annotations

import math
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("float", "NaN")
        return ("float", repr(v))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(expected, got, limit: int = 5) -> str:
    e, g = multiset(expected), multiset(got)
    missing = list((e - g).items())[:limit]
    extra = list((g - e).items())[:limit]
    return f"missing {sum((e - g).values())} {missing}\nextra {sum((g - e).values())} {extra}"


def assert_same(expected, got) -> None:
    e, g = multiset(expected), multiset(got)
    assert e == g, diff(expected, got)
