"""Order-insensitive comparison of query results with tolerant floats."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, "nan") if math.isnan(v) else (1, f"{v:.6e}")
        if isinstance(v, tuple):
            return (2, tuple(k(x) for x in v))
        return (3, repr(v))
    return tuple(k(v) for v in row)


def same_value(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if not isinstance(a, (int, float)) or not isinstance(b, (int, float)):
            return False
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def diff_rows(left, right, rel=1e-9, abs_=1e-9, limit=5):
    """Return a list of human-readable differences (empty when equal as multisets)."""
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=_sort_key)
    out = []
    if len(a) != len(b):
        out.append(f"row counts differ: {len(a)} vs {len(b)}")
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(same_value(p, q, rel, abs_) for p, q in zip(x, y)):
            out.append(f"{x} != {y}")
            if len(out) >= limit:
                break
    return out
