"""Plain-Python statement of the snapshot validation rules, for checking the Spark code."""

import datetime as dt
import json
import math
import re

import pandas as pd


def _reject_constant(token):
    raise ValueError(f"not JSON: {token}")


def _parse(text):
    try:
        return json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None


def _number(value):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, (int, float)):
        return float(value)
    if isinstance(value, str):
        try:
            return float(value.replace("_", "x"))
        except ValueError:
            return None
    return None


def _valid(p):
    return p is not None and not math.isnan(p) and not math.isinf(p) and p >= 0


def entries(content: str):
    """Rows ``(symbol, price_usd, reason)`` of one stored response."""
    if content == "":
        return []
    doc = _parse(content)
    if not isinstance(doc, dict):
        return [(None, None, "malformed_json")]
    if not doc:
        return [(None, None, "empty_payload")]
    groups = {}
    for key, value in doc.items():
        if not isinstance(value, dict) or value.get("usd") is None:
            row = (None, "missing_price")
        else:
            p = _number(value["usd"])
            row = (p, None) if _valid(p) else (None, "bad_price")
        groups.setdefault(key.lower(), []).append((key, row))
    out = []
    for sym, items in groups.items():
        valid = [r[0] for _, r in items if r[1] is None]
        if valid:
            out.append((sym, max(valid), None))
        else:
            first = min(items, key=lambda kv: kv[0].encode("utf-8"))
            out.append((sym, None, first[1][1]))
    return out


def currency_rows(content: str):
    """Rows ``(symbol, currency, price)`` of one stored response."""
    doc = _parse(content) if content else None
    if not isinstance(doc, dict):
        return []
    best = {}
    for key, value in doc.items():
        if not isinstance(value, dict):
            continue
        for field, v in value.items():
            if re.fullmatch(r"[a-z]{3}", field):
                p = _number(v)
                if _valid(p):
                    k = (key.lower(), field)
                    best[k] = max(best.get(k, p), p)
    return [(s, c, p) for (s, c), p in best.items()]


STAMP = re.compile(r"(?<![0-9])([0-9]{8}_[0-9]{6})(?![0-9])")


def observed_at(path: str):
    name = path.rsplit("/", 1)[-1]
    found = STAMP.findall(name)
    if not found:
        return None
    g = found[-1]
    try:
        return pd.Timestamp(
            dt.datetime(int(g[0:4]), int(g[4:6]), int(g[6:8]), int(g[9:11]), int(g[11:13]), int(g[13:15]))
        )
    except ValueError:
        return None


def preferred(files: pd.DataFrame) -> pd.DataFrame:
    """One copy per file key: bronze when present, else the mirror."""
    f = files.copy()
    f["store"] = f["path"].str.split("/", n=1).str[0]
    f["file_key"] = f["path"].str.split("/", n=1).str[1]
    f = f[f["store"].isin(["bronze", "raw_data"])]
    f = f.sort_values(["file_key", "store"])
    f = f.drop_duplicates("file_key", keep="first")
    f["observed_at"] = f["path"].map(observed_at)
    return f


def validate(files: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for rec in preferred(files).itertuples():
        for sym, price, reason in entries(rec.content):
            rows.append((rec.file_key, rec.observed_at, sym, price, reason))
    return pd.DataFrame(rows, columns=["file_key", "observed_at", "symbol", "price_usd", "reason"])
