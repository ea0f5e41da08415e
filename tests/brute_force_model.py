"""Plain-Python versions of the price features, the factor model and the portfolio returns."""

from __future__ import annotations

import calendar
import datetime as dt
import math
import statistics
from collections import defaultdict

MODEL_INPUTS = ("price_raw", "net_shares", "net_debt", "fcf", "ebitda", "assets", "net_assets", "prev_assets",
                "prev_ebitda", "price_range", "momentum_1m", "asset_growth", "op_income", "net_income",
                "op_cash_flow")


def month_back(d: dt.date) -> dt.date:
    y, m = (d.year, d.month - 1) if d.month > 1 else (d.year - 1, 12)
    return dt.date(y, m, min(d.day, calendar.monthrange(y, m)[1]))


def price_features(bars: list, as_of: dt.date, exit_date: dt.date, codes: set) -> dict:
    by_code = defaultdict(list)
    lo, hi = as_of - dt.timedelta(days=400), exit_date + dt.timedelta(days=10)
    for b in bars:
        if b["code"] in codes and lo <= b["date"] < hi:
            by_code[b["code"]].append(b)
    out = {}
    for code, rows in by_code.items():
        rows.sort(key=lambda b: b["date"])

        def last(field, until):
            vals = [b[field] for b in rows if b["date"] <= until and b[field] is not None]
            return vals[-1] if vals else None
        raw = last("close", as_of)
        if not raw:
            continue
        nxt = [b["adj_open"] for b in rows if b["date"] > as_of and b["adj_open"] is not None]
        entry = nxt[0] if nxt and nxt[0] != 0 else raw
        exit_close = last("adj_close", exit_date) or 0.0
        month = last("adj_close", month_back(as_of))
        year = [b for b in rows if as_of - dt.timedelta(days=365) < b["date"] <= as_of]
        highs = [b["high"] for b in year if b["high"] is not None]
        lows = [b["low"] for b in year if b["low"] is not None]
        rng = 0.5
        if highs and lows and max(highs) > min(lows):
            rng = (raw - min(lows)) / (max(highs) - min(lows))
        out[code] = dict(price_raw=raw, price=entry, exit_price=exit_close,
                         actual_return=exit_close / entry - 1 if exit_close > 0 and entry > 0 else 0.0,
                         price_range=rng, momentum_1m=entry / month - 1 if month and month > 0 else 0.0)
    return out


def _z(values: list[float], log: bool = False) -> list[float]:
    x = [0.0 if v is None else v for v in values]
    if log:
        x = [math.log1p(max(v, 1e-9)) for v in x]
    med = statistics.median(x)
    mad = statistics.median([abs(v - med) for v in x])
    if mad == 0:
        return [0.0] * len(x)
    return [max(-3.5, min(3.5, 0.6745 * (v - med) / mad)) for v in x]


def factor_screen(dataset: list[dict], groups: dict[str, str]) -> tuple[list[dict], dict]:
    """Screened rows with rank, and per as_of (n_scored, n_passed)."""
    by_date = defaultdict(list)
    quoted_total = defaultdict(float)
    for r in dataset:
        q = r.get("market_cap")
        quoted_total[r["as_of"]] += 0.0 if q is None or math.isnan(q) else q
    for r in dataset:
        r = dict(r)
        for c in MODEL_INPUTS:
            v = r[c]
            r[c] = 0.0 if v is None or (isinstance(v, float) and math.isnan(v)) else v
        q = r.get("market_cap")
        if "market_cap" in r and quoted_total[r["as_of"]] != 0:
            r["market_cap"] = 0.0 if q is None or math.isnan(q) else q
        else:
            r["market_cap"] = r["price_raw"] * r["net_shares"]
        if r["market_cap"] <= 0:
            continue
        cap = r["market_cap"]
        r["tev"] = cap + r["net_debt"] if cap + r["net_debt"] > 0 else cap
        r["market_cap_b"], r["tev_b"] = cap / 1e9, r["tev"] / 1e9
        r["fcf_yield"] = r["fcf"] / cap
        r["roa"] = r["ebitda"] / r["assets"] if r["assets"] > 0 else 0.0
        r["pbr"] = cap / r["net_assets"] if r["net_assets"] > 0 else None
        d_assets, d_ebitda = r["assets"] - r["prev_assets"], r["ebitda"] - r["prev_ebitda"]
        prev_roa = r["prev_ebitda"] / r["prev_assets"] if r["prev_assets"] > 0 else 0.05
        r["is_efficient"] = d_assets <= 0 or d_ebitda >= d_assets * max(prev_roa, 0.05)
        avg = (r["assets"] + r["prev_assets"]) / 2 if r["prev_assets"] > 0 else r["assets"]
        earnings = r["op_income"] if r["net_income"] == 0 else r["net_income"]
        r["sloan_ratio"] = (earnings - r["op_cash_flow"]) / avg if avg != 0 else None
        r["fraud_flag"] = 1 if r["sloan_ratio"] is not None and abs(r["sloan_ratio"]) > 0.10 else 0
        r["sector17"] = groups.get(r["sector"], "Others")
        by_date[r["as_of"]].append(r)
    out, funnel = [], {}
    for as_of, rows in by_date.items():
        for name, col, log in (("m_fcf", "fcf_yield", False), ("m_pbr", "pbr", True), ("m_roa", "roa", False)):
            for r, z in zip(rows, _z([r[col] for r in rows], log)):
                r[name] = z
        sectors = defaultdict(list)
        for r in rows:
            sectors[r["sector17"]].append(r)
        for members in sectors.values():
            for name, col, log, sign in (("z_fcf", "fcf_yield", False, 1), ("z_roa", "roa", False, 1),
                                         ("z_mom", "momentum_1m", False, 1), ("z_tech", "price_range", False, -1),
                                         ("z_pbr", "pbr", True, -1), ("z_size", "tev_b", True, -1)):
                for r, z in zip(members, _z([r[col] for r in members], log)):
                    r[name] = sign * z
        for r in rows:
            s_val = 0.6 * r["z_fcf"] + 0.4 * r["z_pbr"]
            m_val = 0.6 * r["m_fcf"] - 0.4 * r["m_pbr"]
            s_tech = 0.8 * r["z_tech"] + 0.2 * r["z_mom"]
            r["total_score"] = (0.40 * (0.7 * s_val + 0.3 * m_val) + 0.30 * (0.7 * r["z_roa"] + 0.3 * r["m_roa"])
                                + 0.175 * s_tech + 0.125 * r["z_size"])
        passed = [r for r in rows if 5 <= r["market_cap_b"] < 1000 and r["fcf_yield"] < 0.80
                  and r["pbr"] is not None and r["pbr"] > 0.10 and r["fcf"] > 0 and r["asset_growth"] >= 0
                  and r["is_efficient"] and r["fraud_flag"] == 0]
        passed.sort(key=lambda r: (-r["total_score"], r["code"]))
        for k, r in enumerate(passed, start=1):
            r["rank"] = k
        out.extend(passed)
        funnel[as_of] = (len(rows), len(passed))
    return out, funnel


def yearly_returns(picks: list[dict], periods: list[tuple], sizes=(10, 15, 20, 30)) -> dict:
    out = {}
    for as_of, exit_date in periods:
        mine = sorted((p for p in picks if p["as_of"] == as_of), key=lambda p: p["rank"])
        for n in sizes:
            top = [p["actual_return"] for p in mine[:n]]
            out[(as_of, n)] = sum(top) / len(top) if top else 0.0
    return out
