"""Plain-Python versions of the XBRL-derived results, for comparison with the Spark jobs.

Written from the definitions of the results, one document at a time, with a
different XML API (xml.dom.minidom) than the library's shredder. Slow and
single-process on purpose: only for small test tables.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections import defaultdict
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq

XSI = "http://www.w3.org/2001/XMLSchema-instance"
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
INTEGER = re.compile(r"[+-]?[0-9]+")
ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def iso(s: str | None) -> dt.date | None:
    if s is None or not ISO.fullmatch(s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def number(text: str | None) -> float | None:
    t = (text or "").strip()
    return float(t) if NUMBER.fullmatch(t) else None


# ------------------------------------------------------------------ archives

def members(folder: str) -> dict[str, list[tuple[int, bytes]]]:
    """doc_id -> [(file_ord, content)] of the latest good download's public instances."""
    best: dict[str, tuple] = {}
    for r in table(folder, "filing_archives"):
        if r["http_status"] != 200 or r["content"] is None:
            continue
        if r["doc_id"] not in best or r["fetched_at"] > best[r["doc_id"]][0]:
            best[r["doc_id"]] = (r["fetched_at"], r["content"])
    out = {}
    for doc, (_, content) in best.items():
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as z:
                names = [i.filename for i in z.infolist() if i.filename.endswith(".xbrl") and "PublicDoc" in i.filename]
                out[doc] = [(k, z.read(n)) for k, n in enumerate(names, start=1)]
        except Exception:
            continue
    return out


def _elements(node):
    for child in node.childNodes:
        if child.nodeType == child.ELEMENT_NODE:
            yield child
            yield from _elements(child)


def _text(node) -> str:
    parts = []
    for child in node.childNodes:
        if child.nodeType in (child.TEXT_NODE, child.CDATA_SECTION_NODE):
            parts.append(child.data)
        elif child.nodeType == child.ELEMENT_NODE:
            parts.append(_text(child))
    return "".join(parts)


def _first(node, local: str):
    for e in _elements(node):
        if e.localName == local:
            return e
    return None


class Member:
    """One parsed public instance: its facts, contexts and leading text."""

    def __init__(self, doc_id: str, file_ord: int, content: bytes):
        self.doc_id, self.file_ord = doc_id, file_ord
        text = content.decode("utf-8", errors="replace")
        self.valid_utf8 = True
        try:
            content.decode("utf-8")
        except UnicodeDecodeError:
            self.valid_utf8 = False
        self.mentions = text.count("関連当事者")
        self.facts, self.contexts, self.ctx_end_texts = [], {}, []
        try:
            dom = minidom.parseString(text)
        except (ExpatError, ValueError):
            self.well_formed = False
            return
        self.well_formed = True
        root = dom.documentElement
        seen = set()
        for e in [root, *_elements(root)]:
            if e.localName == "context":
                period = _first(e, "period")
                if period is not None:
                    d = next((x for x in _elements(period) if x.localName in ("instant", "endDate")), None)
                    if d is not None:
                        self.ctx_end_texts.append(_text(d).strip())
                cid = e.getAttribute("id")
                if cid and cid not in seen:
                    seen.add(cid)
                    c = self._context(e, period)
                    if c is not None:
                        self.contexts[cid] = c
            if e.hasAttribute("contextRef"):
                t = _text(e)
                self.facts.append(dict(
                    fact_ord=len(self.facts) + 1, tag=e.localName, context_ref=e.getAttribute("contextRef"),
                    text=t if t != "" else None,
                    scale=e.getAttribute("scale") if e.hasAttribute("scale") else None,
                    sign=e.getAttribute("sign") if e.hasAttribute("sign") else None,
                    is_nil=e.getAttributeNS(XSI, "nil") == "true"))

    @staticmethod
    def _context(e, period):
        if period is None:
            return None
        inst = _first(period, "instant")
        if inst is not None:
            d = iso(_text(inst).strip())
            if d is None:
                return None
            start = end = d
            kind = "instant"
        else:
            s, en = _first(period, "startDate"), _first(period, "endDate")
            if s is None or en is None:
                return None
            start, end = iso(_text(s).strip()), iso(_text(en).strip())
            if start is None or end is None:
                return None
            kind = "duration"
        m = _first(e, "explicitMember")
        return dict(period_type=kind, start_date=start, end_date=end,
                    first_member=_text(m).strip() if m is not None else None)


def parse_all(folder: str) -> dict[str, list[Member]]:
    parsed = {doc: [Member(doc, k, c) for k, c in ms] for doc, ms in members(folder).items()}
    firms = stated_firms([m for ms in parsed.values() for m in ms])
    for ms in parsed.values():
        for m in ms:
            m.firms = firms
    return parsed


# ----------------------------------------------------------- risk statement

FIRM, STOPS = "監査法人", "<>。、，,;；:：\n"


def is_cover(fact: dict) -> bool:
    return "DEI" in fact["tag"] and "AuditFirm" in fact["tag"]


def stated_firms(parsed: list[Member]) -> dict[str, str]:
    """Spellings of all firms that a cover page or a label names -> the fullest spelling."""
    def name_at(text: str) -> str:
        head = text[:next((k for k, c in enumerate(text) if c in STOPS), len(text))]
        at = head.find(FIRM)
        end = at + len(FIRM)
        while at >= 0 and end < len(head) and not head[end].isspace() and head[end] not in "（(":
            end += 1
        return " ".join(head[:end].split()) if at >= 0 else ""

    found = set()
    for fact in (f for m in parsed if m.well_formed for f in m.facts if FIRM in (f["text"] or "")):
        for label in (FIRM + "の名称", "会計監査人の名称"):
            for rest in fact["text"].split(label)[1:]:
                if rest.lstrip()[:1] in (":", "："):
                    found.add(name_at(rest.lstrip()[1:].lstrip()))
        if is_cover(fact):
            found |= {name_at(part) for part in re.split(f"[{STOPS}]", fact["text"]) if FIRM in part}
    found = {n for n in found if len(FIRM) < len(n) <= 60}
    fullest = {n.replace(" ", ""): n for n in sorted(found, key=lambda n: (len(n), n))}
    return {form: fullest[n.replace(" ", "")] for n in found for form in (n, n.replace(" ", ""))}


def member_auditor(m: Member) -> str | None:
    """The first known firm in the most trusted fact: a cover-page fact, else an audit or governance block, else any."""
    def trust(fact: dict) -> int:
        return 1 if is_cover(fact) else 2 if "Audit" in fact["tag"] or "Governance" in fact["tag"] else 3

    def letter(c: str) -> bool:
        return "ァ" <= c <= "ヶ" or c in "ー々＆&" or "一" <= c <= "龥" or c.isascii() and c.isalpha() or "Ａ" <= c <= "Ｚ" or "ａ" <= c <= "ｚ"

    for fact in sorted((f for f in m.facts if FIRM in (f["text"] or "")), key=lambda f: (trust(f), f["fact_ord"])):
        text = re.sub(r"\s+", " ", fact["text"])
        for at in (k for k in range(len(text)) if text.startswith(FIRM, k)):
            fits = []
            for form in m.firms:
                begin = at - form.find(FIRM)
                if begin >= 0 and text.startswith(form, begin) and (begin in (0, at) or not letter(text[begin - 1])):
                    fits.append(form)
            if fits:
                return m.firms[max(fits, key=len)]
    return None


def metadata(ms: list[Member]) -> dict:
    pe = std = cons = None
    known_pe = known_aud = False
    any_pe_fact = False
    for m in ms:
        if not m.well_formed:
            continue
        dei = [f for f in m.facts if "DEI" in f["tag"]]

        def last(word):
            hits = [f for f in dei if word in f["tag"]]
            return (hits[-1]["text"] or "").strip() if hits else None
        m_pe, m_std, m_cons = (last("CurrentPeriodEndDate"), last("AccountingStandards"),
                               last("WhetherConsolidatedFinancialStatementsArePrepared"))
        any_pe_fact |= m_pe is not None
        if m_pe:
            pe, known_pe = m_pe, True
        if m_std and m_std != "Japan GAAP":
            std = m_std
        if m_cons is not None:
            cons = m_cons.lower() == "true"
        if member_auditor(m) is not None:
            known_aud = True
        if known_pe and known_aud:
            break
    any_pe_fact = any_pe_fact or any("DEI" in f["tag"] and "CurrentPeriodEndDate" in f["tag"]
                                     for m in ms for f in m.facts)
    if pe is None and not any_pe_fact:
        for m in ms:
            if m.ctx_end_texts:
                pe = max(m.ctx_end_texts)
                break
    return dict(period_end_text=pe, period_end=iso(pe), standard=std or "Japan GAAP",
                is_consolidated=True if cons is None else cons)


def one_year_back(d: dt.date) -> dt.date:
    return d - dt.timedelta(days=365) if (d.month, d.day) == (2, 29) else d.replace(year=d.year - 1)


def statement(ms: list[Member], pe: dt.date | None, concepts: dict) -> dict:
    """(concept, period) -> value for priority and additive profiles."""
    if pe is None:
        return {}
    prev = pe.replace(year=pe.year - 1) if (pe.month, pe.day) != (2, 29) else dt.date(pe.year - 1, 2, 28)
    cur_days, prev_days = {pe, pe + dt.timedelta(days=1)}, {prev, prev + dt.timedelta(days=1)}
    cands = defaultdict(list)
    for m in ms:
        for f in m.facts:
            c = m.contexts.get(f["context_ref"])
            if c is None:
                continue
            cid = f["context_ref"]
            if any(w in cid for w in ("Separate", "Individual", "Segment", "Row", "Column")):
                continue
            if c["first_member"] is not None and "ConsolidatedMember" not in c["first_member"]:
                continue
            period = "Current" if c["end_date"] in cur_days else "Previous" if c["end_date"] in prev_days else None
            v = number(f["text"])
            if period is None or v is None:
                continue
            for (profile, concept), tags in concepts.items():
                if f["tag"] in tags:
                    cands[(profile, concept, period)].append(
                        (tags[f["tag"]], m.file_ord, "NonConsolidated" in cid, f["fact_ord"], v, f["tag"]))
    out = {}
    for (profile, concept, period), rows in cands.items():
        if profile == "priority":
            out[(concept, period)] = min(rows)[4]
        elif profile == "additive":
            total = 0.0
            for tag in {r[5] for r in rows}:
                mine = [r for r in rows if r[5] == tag]
                first = min(r[1] for r in mine)
                in_file = [r for r in mine if r[1] == first]
                cons = [r[4] for r in in_file if not r[2]]
                total += sum(cons) if cons else sum(r[4] for r in in_file if r[2])
            out[(concept, period)] = total
    return out


def concept_map(folder: str) -> dict:
    out: dict = defaultdict(dict)
    for r in table(folder, "concept_tags"):
        d = out[(r["profile"], r["concept"])]
        d[r["tag"]] = min(d.get(r["tag"], r["tag_ord"]), r["tag_ord"])
    return out


# ------------------------------------------------------------ fundamentals

FLOWS = ("OpIncome", "NetIncome", "Depreciation", "OpeCF", "Capex")
ANCHORS = ("NetAssets", "Assets", "AssetsIFRS", "TotalAssetsIFRSSummaryOfBusinessResults", "Sales", "OperatingIncome")


def scaled(f) -> float | None:
    v = number(f["text"])
    s = f["scale"]
    if v is None or (s is not None and not INTEGER.fullmatch(s.strip())):
        return None
    v = v * 10.0 ** (int(s) if s is not None else 0)
    return -v if f["sign"] == "-" else v


def annualize(v: float, days: int) -> float:
    if 80 <= days <= 100:
        return v * 4
    if 170 <= days <= 200:
        return v * 2
    if 260 <= days <= 280:
        return v * 12 / 9
    if 0 < days < 350:
        return v * 365 / days
    return v


def fundamentals(m: Member, as_of: dt.date, concepts: dict) -> dict | None:
    """The fundamentals of one filing's first member at one date (None values without contexts)."""
    limit = as_of + dt.timedelta(days=90)
    admitted = {cid: c for cid, c in m.contexts.items() if c["end_date"] <= limit}
    if not admitted:
        return None
    anchored = [admitted[f["context_ref"]]["end_date"] for f in m.facts
                if f["tag"] in ANCHORS and f["context_ref"] in admitted and (f["text"] or "").strip()]
    target = max(anchored) if anchored else max(c["end_date"] for c in admitted.values())
    scored = {k[1]: tags for k, tags in concepts.items() if k[0] == "scored"}

    def cands(tags, concept):
        out = []
        for f in m.facts:
            if f["tag"] not in tags or f["context_ref"] not in admitted or not (f["text"] or "").strip():
                continue
            v = scaled(f)
            if v is None:
                continue
            c, cid = admitted[f["context_ref"]], f["context_ref"]
            days = (c["end_date"] - c["start_date"]).days if c["period_type"] == "duration" else 0
            if concept in FLOWS:
                v = annualize(v, days)
            cons = "NonConsolidated" not in cid and "Separate" not in cid
            prior = any(w in cid.lower() for w in ("prior", "prev", "ly"))
            out.append(dict(v=v, days=days, end=c["end_date"], tag_ord=tags[f["tag"]], fact_ord=f["fact_ord"],
                            base=(1000 if cons == (concept != "IssuedShares") else 0) - len(cid), prior=prior))
        return out

    def best(rows, score):
        if not rows:
            return 0.0, 0
        b = max(rows, key=lambda r: (score(r), -r["tag_ord"], -r["fact_ord"]))
        return b["v"], b["days"]

    def current(tags, concept):
        rows = [r for r in cands(tags, concept) if abs((r["end"] - target).days) <= 90]
        return best(rows, lambda r: r["base"] - (5000 if r["prior"] else 0))

    t_prev = one_year_back(target)

    def prior(concept):
        rows = [r for r in cands(scored[concept], concept)
                if (r["prior"] and r["end"] < target) or abs((r["end"] - t_prev).days) <= 90]
        return best(rows, lambda r: r["base"] + (5000 if r["prior"] else 0)
                    + (8000 if r["prior"] and r["end"] < target else 0))[0]

    cur = {c: current(scored[c], c) for c in scored}
    debt = sum(current({t: o}, "Debt")[0] for t, o in scored["Debt"].items())
    issued = cur["IssuedShares"][0]
    treasury = abs(cur["TreasuryShares"][0])
    if issued > 0 and treasury > issued:
        treasury = 0.0
    net = max(issued - treasury, 0.0)
    if net == 0 and issued > 0:
        net = issued
    prev_assets = prior("Assets")
    growth = (cur["Assets"][0] - prev_assets) / prev_assets if prev_assets > 0 else 0.0
    if 150 <= cur["OpIncome"][1] < 250:
        growth *= 2
    capex = abs(cur["Capex"][0])
    return dict(
        period_end=target, assets=cur["Assets"][0], net_assets=cur["NetAssets"][0], cash=cur["Cash"][0], debt=debt,
        issued_shares=issued, treasury_shares=treasury, net_shares=net, op_income=cur["OpIncome"][0],
        net_income=cur["NetIncome"][0], depreciation=cur["Depreciation"][0], op_cash_flow=cur["OpeCF"][0],
        capex=capex, ebitda=cur["OpIncome"][0] + cur["Depreciation"][0], net_debt=debt - cur["Cash"][0],
        fcf=cur["OpeCF"][0] - capex, prev_assets=prev_assets,
        prev_ebitda=prior("OpIncome") + prior("Depreciation"), asset_growth=growth)
