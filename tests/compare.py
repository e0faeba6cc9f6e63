"""Comparing a Spark result with rows from DuckDB, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 4)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if not isinstance(x, float) else round(x, 2)) for x in (_norm(v) for v in row))


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


# Litres rounded to whole numbers: a sum next to a half may round either way, as engines add in another order.
ROUNDED_LITRES = ("liquorSold", "liquor_sold")


def diff_rows(spark_rows, duck_rows, rel: float = 1e-6, abs_tol: float = 1e-6) -> list:
    """Mismatches between two row multisets (empty when equal within tolerance)."""
    fields = getattr(spark_rows[0], "__fields__", []) if spark_rows else []
    rounded = {i for i, name in enumerate(fields) if name in ROUNDED_LITRES}
    a = sorted((tuple(r) for r in spark_rows), key=_key)
    b = sorted((tuple(r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return [("row count", len(a), len(b))]
    bad = []
    for x, y in zip(a, b):
        if len(x) != len(y):
            bad.append((x, y))
            continue
        for i, (u, v) in enumerate(zip(x, y)):
            if not _close(u, v, rel, 1.0 if i in rounded else abs_tol):
                bad.append((x, y))
                break
    return bad
