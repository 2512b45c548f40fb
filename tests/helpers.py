"""Small helpers for building test rows and comparing results."""

from __future__ import annotations

import datetime as dt
import math

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A naive datetime read as UTC (the session time zone is UTC)."""
    return dt.datetime.fromisoformat(text)


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    return v


def bag(rows) -> list[tuple]:
    """Rows as a sorted list of tuples (a bag), floats rounded."""
    out = [tuple(norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))
