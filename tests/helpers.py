"""Row comparison helpers for the tests."""

from __future__ import annotations

import datetime
import decimal
import math


def norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, datetime.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=datetime.timezone.utc)
        return v.astimezone(datetime.timezone.utc).isoformat()
    return v


def rows(seq):
    return [tuple(norm(x) for x in r) for r in seq]


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    return a == b


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def same_bag(got, expected) -> bool:
    g, e = sorted(rows(got), key=_key), sorted(rows(expected), key=_key)
    return len(g) == len(e) and all(len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
                                    for x, y in zip(g, e))
