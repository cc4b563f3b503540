"""Row-by-row comparison of a Spark result with an expected pandas frame."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        return v.date() if v.time() == dt.time(0) else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _same(a, b, tol: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)))
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a
    return a == b


def diff_frames(got: pd.DataFrame, want: pd.DataFrame, keys: list[str] | None,
                tol: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between two frames as readable lines (empty when equal)."""
    problems: list[str] = []
    missing = [c for c in want.columns if c not in got.columns]
    if missing:
        return [f"missing columns {missing}"]
    got = got[list(want.columns)]
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    if keys:
        def index(df):
            out = {}
            for rec in df.to_dict("records"):
                out[tuple(_norm(rec[k]) for k in keys)] = rec
            return out
        g, w = index(got), index(want)
        if len(g) != len(got):
            problems.append("duplicate keys in result")
        only_w = [k for k in w if k not in g]
        only_g = [k for k in g if k not in w]
        if only_w:
            problems.append(f"{len(only_w)} expected keys missing, e.g. {only_w[:limit]}")
        if only_g:
            problems.append(f"{len(only_g)} unexpected keys, e.g. {only_g[:limit]}")
        bad = 0
        for k, wr in w.items():
            gr = g.get(k)
            if gr is None:
                continue
            cols = [c for c in want.columns if not _same(gr[c], wr[c], tol)]
            if cols:
                bad += 1
                if bad <= limit:
                    problems.append(f"key {k}: " + ", ".join(f"{c} got {gr[c]!r} want {wr[c]!r}" for c in cols))
        if bad:
            problems.append(f"{bad} rows differ")
    else:
        gs = sorted((tuple(str(_norm(v)) for v in r) for r in got.itertuples(index=False)))
        ws = sorted((tuple(str(_norm(v)) for v in r) for r in want.itertuples(index=False)))
        if gs != ws:
            problems.append("rows differ (unkeyed)")
    return problems
