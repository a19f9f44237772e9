"""Independent row-by-row versions of the load rules, for checking the Spark jobs.

Plain Python over pandas frames: slow, obvious, and sharing no code with the
library.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import re
from decimal import Decimal, InvalidOperation

import pandas as pd

TOKENS = {
    "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None",
    "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
}
BUSINESS = ["pl_name", "hostname", "discoverymethod", "disc_year", "disc_pubdate",
            "pl_orbper", "pl_rade", "pl_bmasse", "st_teff", "sy_dist"]
MEASURES = ["pl_orbper", "pl_rade", "pl_bmasse", "st_teff", "sy_dist"]
NUM = re.compile(r"[+-]?(\d+(\.\d+)?|\.\d+)([eE][+-]?\d+)?")
DATE = re.compile(r"(\d{4})(?:-(\d{1,2})(?:-(\d{1,2})(?:[T ]\d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?)?)?")


def missing(v):
    return v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NA or v is pd.NaT


def strip(s):
    return s.strip()  # Python's strip: Unicode white space and U+001C-U+001F


def token_null(v):
    return None if missing(v) or v in TOKENS else v


def key(v):
    v = token_null(v)
    if v is None:
        return None
    v = strip(v)
    return v or None


def date(v):
    if missing(v):
        return None
    m = DATE.fullmatch(strip(v))
    if not m:
        return None
    y, mo, d = m.group(1), m.group(2) or "1", m.group(3) or "1"
    try:
        return dt.date(int(y), int(mo), int(d))
    except ValueError:
        return None


def number(v):
    if missing(v):
        return None
    t = strip(v)
    return float(t) if NUM.fullmatch(t) else None


def year(v):
    """(year, fractional)."""
    if missing(v):
        return None, False
    t = strip(v)
    if not NUM.fullmatch(t):
        return None, False
    try:
        x = Decimal(t)
    except InvalidOperation:
        return None, False
    if not (-(2**31) <= x <= 2**31 - 1):
        return None, False
    if x != x.to_integral_value():
        return None, True
    return int(x), False


def dtext(x):
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return ""
    if x == 0:
        return "0.0"
    r = repr(float(x))
    d = Decimal(r)
    sign, digits, exp = d.as_tuple()
    ds = "".join(map(str, digits))
    e10 = exp + len(ds) - 1
    ds = ds.rstrip("0") or "0"
    s = "-" if sign else ""
    if 1e-3 <= abs(x) < 1e7:
        if e10 >= 0:
            ip = ds[: e10 + 1].ljust(e10 + 1, "0")
            fp = ds[e10 + 1:] or "0"
        else:
            ip, fp = "0", "0" * (-e10 - 1) + ds
        return f"{s}{ip}.{fp}"
    return f"{s}{ds[0]}.{ds[1:] or '0'}E{e10}"


def fingerprint(row: dict) -> str:
    parts = []
    for c in BUSINESS:
        v = row.get(c)
        if missing(v):
            parts.append("")
        elif c == "disc_pubdate":
            parts.append(f"{v.isoformat()} 00:00:00")
        elif c in MEASURES:
            parts.append(dtext(v))
        else:
            parts.append(str(int(v)) if c == "disc_year" else str(v))
    return hashlib.sha256("|".join(parts).encode("utf-8")).hexdigest()


def typed(feed: pd.DataFrame) -> list[dict]:
    out = []
    for r in feed.to_dict("records"):
        y, frac = year(token_null(r["disc_year"]))
        out.append({
            "row_id": r["row_id"], "extract_id": r["extract_id"], "line_no": r["line_no"],
            "pl_name": key(r["pl_name"]),
            "hostname": token_null(r["hostname"]),
            "discoverymethod": token_null(r["discoverymethod"]),
            "disc_year": y, "fractional": frac,
            "disc_pubdate": date(token_null(r["disc_pubdate"])),
            **{m: number(token_null(r[m])) for m in MEASURES},
        })
    return out


def keep_last(rows: list[dict]) -> list[dict]:
    best = {}
    for r in rows:
        if r["pl_name"] is None:
            continue
        k = (r["extract_id"], r["pl_name"], r["disc_pubdate"])
        if k not in best or r["line_no"] > best[k]["line_no"]:
            best[k] = r
    return list(best.values())


def replay(feed: pd.DataFrame, extracts: pd.DataFrame, dim: pd.DataFrame, first_run: int):
    """One run after another, exactly as the rules read. Returns (dim rows, log rows)."""
    rows = typed(feed)
    by_extract = {}
    for r in rows:
        by_extract.setdefault(r["extract_id"], []).append(r)
    dim_rows = [dict(r) for r in dim.to_dict("records")]
    for r in dim_rows:
        if missing(r["disc_pubdate"]):
            r["disc_pubdate"] = None
    log = []
    run_id = first_run
    ex = extracts.sort_values(["landed_at", "extract_id"]).to_dict("records")
    for e in ex:
        now = pd.Timestamp(e["landed_at"]).floor("ms").to_pydatetime()
        dates = [r["disc_pubdate"] for r in dim_rows if r["disc_pubdate"] is not None]
        w = max(dates) if dates else None
        batch_rows = [r for r in by_extract.get(e["extract_id"], []) if w is None or (r["disc_pubdate"] is not None and r["disc_pubdate"] > w)]
        entry = {"id": run_id, "start_time": now, "watermark_before": w}
        survivors = keep_last(batch_rows)
        names = [s["pl_name"] for s in survivors]
        too_long = any(
            s[c] is not None and len(s[c]) > 255 for s in survivors for c in ("pl_name", "hostname", "discoverymethod")
        )
        if any(r["fractional"] for r in batch_rows) or too_long or len(set(names)) != len(names):
            entry.update(status="FAILED", rows_loaded=None, watermark_after=None)
        elif not survivors:
            entry.update(status="SUCCESS", rows_loaded=0, watermark_after=w)
        else:
            index = {}
            for r in dim_rows:
                index.setdefault(r["pl_name"], []).append(r)
            next_id = max([r["id"] for r in dim_rows], default=0) + 1
            for s in sorted(survivors, key=lambda s: s["pl_name"].encode("utf-8")):
                h = fingerprint(s)
                matches = index.get(s["pl_name"], [])
                for m in matches:
                    if m["source_row_hash"] != h:
                        m.update({c: s[c] for c in BUSINESS})
                        m.update(source_row_hash=h, last_seen_dttm=now, is_current=True)
                if not matches:
                    new = {c: s[c] for c in BUSINESS}
                    new.update(id=next_id, source_row_hash=h, first_seen_dttm=now, last_seen_dttm=now, is_current=True)
                    next_id += 1
                    dim_rows.append(new)
            bd = [s["disc_pubdate"] for s in survivors if s["disc_pubdate"] is not None]
            entry.update(status="SUCCESS", rows_loaded=len(survivors), watermark_after=max(bd) if bd else w)
        log.append(entry)
        run_id += 1
    return dim_rows, log
