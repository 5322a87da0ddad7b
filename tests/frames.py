"""Order-insensitive comparison of query results (Spark rows vs DuckDB rows)."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _instant(v: dt.datetime) -> str:
    # Dates arrive from some engines as midnight timestamps; compare both as dates.
    if v.time() == dt.time(0):
        return v.date().isoformat()
    return v.isoformat()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return _instant(v.to_pydatetime())
    if v is pd.NaT:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return _instant(v)
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def diff(got: pd.DataFrame, expected: pd.DataFrame, columns: list[str] | None = None) -> str | None:
    """None when both frames hold the same multiset of rows, else a short report."""
    columns = columns or list(got.columns)
    missing = [c for c in columns if c not in expected.columns]
    if missing:
        return f"expected lacks columns {missing}"
    a, b = rows_of(got, columns), rows_of(expected, columns)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    return f"rows {len(a)} vs {len(b)}; only got: {sorted(sa - sb, key=str)[:5]}; only expected: {sorted(sb - sa, key=str)[:5]}"
