"""Plain-Python statements of what the jobs return, row by row, used to check the Spark jobs.

Each function reads whole tables with pandas and loops in Python: slow, but simple
enough to check by eye against the job's description. None of it shares code with the
library.
"""

from __future__ import annotations

import datetime as dt
import html
import json
import math
import os
import re
import xml.etree.ElementTree as ET

import pandas as pd

UTC = dt.timezone.utc


def table(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def value(v):
    """A pandas cell as a plain Python value (NaN and NaT become None)."""
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (list, tuple, dict, str)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def records(df: pd.DataFrame) -> list[dict]:
    return [{k: value(v) for k, v in row.items()} for row in df.to_dict("records")]


# -- feeds ----------------------------------------------------------------------------------

def feed_status(row) -> str:
    if row["error"] is not None or row["http_status"] is None:
        return "transport_error"
    if not 200 <= row["http_status"] <= 299:
        return "http_error"
    if row["body"] is None:
        return "transport_error"
    return "ok"


BARE_AMP = re.compile(r"&(?!(?:[A-Za-z][A-Za-z0-9]*|#[0-9]+|#[xX][0-9A-Fa-f]+);)")
ATOM = "{http://www.w3.org/2005/Atom}"


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _children(el, name):
    return [c for c in el if _local(c.tag) == name]


def _text(el):
    return "".join(el.itertext())


def feed_entries(body: str):
    """Entries of one feed as ``(pos, url, title)``, or None when the body is not well-formed."""
    parts = re.split(r"(<!\[CDATA\[.*?\]\]>)", body, flags=re.S)
    escaped = "".join(part if part.startswith("<![CDATA[") else BARE_AMP.sub("&amp;", part) for part in parts)
    try:
        root = ET.fromstring(escaped)
    except ET.ParseError:
        return None
    out = []
    items = [el for el in root.iter() if _local(el.tag) in ("item", "entry")]
    for pos, item in enumerate(items):
        titles = _children(item, "title")
        title = _text(titles[0]) if titles else None
        url = None
        if _local(item.tag) == "item":
            links = _children(item, "link")
            if links:
                url = _text(links[0]).strip()
            else:
                for guid in _children(item, "guid"):
                    if (guid.get("isPermaLink") or "").strip().lower() != "false":
                        url = _text(guid).strip()
                    break
        else:
            for link in _children(item, "link"):
                if link.get("rel") in (None, "alternate"):
                    url = (link.get("href") or "").strip()
                    break
        out.append((pos, url, title))
    return out


def parse_feed_entries(folder: str) -> list[tuple]:
    rows = []
    for f in records(table(folder, "feed_fetches")):
        if feed_status(f) != "ok":
            continue
        entries = feed_entries(f["body"])
        for pos, url, title in entries or []:
            rows.append((f["feed_order"], pos, url, title))
    return rows


def discover(entries: list[tuple], k: int = 5) -> list[tuple]:
    """Sequential discovery over ``(feed_order, entry_pos, url, title)`` rows with a link."""
    taken, out = set(), []
    by_feed: dict[int, list] = {}
    for row in sorted(e for e in entries if e[2]):
        by_feed.setdefault(row[0], []).append(row)
    for feed in sorted(by_feed):
        count = 0
        for row in by_feed[feed]:
            if count >= k:
                break
            if row[2] in taken:
                continue
            taken.add(row[2])
            out.append(row)
            count += 1
    return out


# -- model replies --------------------------------------------------------------------------

def _reject_constant(name):
    raise ValueError(name)


def strict_json(text: str):
    """The single strict JSON value of ``text`` (white space around allowed), else raises."""
    return json.loads(text, parse_constant=_reject_constant)


def _rating(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v)
        except ValueError:
            return None
    return None


def _is_empty(v) -> bool:
    return v == [] or v == {} or v == ""


def company_failure(el):
    if not isinstance(el, dict):
        return "not_an_object"
    if not isinstance(el.get("company_name"), str):
        return "name_missing"
    if el.get("impact_rating") is None:
        return "rating_missing"
    rating = _rating(el["impact_rating"])
    if rating is None or math.isnan(rating):
        return "rating_type"
    if not 1 <= rating <= 10:
        return "rating_range"
    return None


def _str_or_none(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def parse_reply(error, reply):
    """``(status, companies, reason, elements)`` of one recorded reply."""
    if error is not None or reply is None:
        return "call_failed", [], None, None
    try:
        obj = strict_json(reply)
    except ValueError:
        return "parse_failed", [], None, None
    if not isinstance(obj, dict) or ("companies" in obj and obj["companies"] is None):
        return "parse_failed", [], None, None
    if "companies" not in obj or _is_empty(obj["companies"]):
        return "ok", [], None, None
    companies = obj["companies"]
    if not isinstance(companies, list):
        return "invalid", [], "not_a_list", 1
    for el in companies:
        reason = company_failure(el)
        if reason:
            return "invalid", [], reason, len(companies)
    parsed = [
        (el["company_name"], _str_or_none(el.get("ticker")), _rating(el["impact_rating"]),
         _str_or_none(el.get("reasoning")))
        for el in companies
    ]
    return "ok", parsed, None, len(companies)


def latest_replies(folder: str) -> dict[str, dict]:
    latest: dict[str, dict] = {}
    for row in records(table(folder, "completions")):
        cur = latest.get(row["url"])
        if cur is None or (row["requested_at"], row["request_id"]) > (cur["requested_at"], cur["request_id"]):
            latest[row["url"]] = row
    return latest


# -- ISO 8601 -------------------------------------------------------------------------------

ISO = re.compile(
    r"(?P<date>\d{4}-\d{2}-\d{2}|\d{8}|\d{4}-W\d{2}-\d|\d{4}W\d{2}\d)"
    r"(?:.(?P<time>\d{2}(?::\d{2}(?::\d{2}(?:\.\d{1,6})?)?|\d{2}(?:\d{2}(?:\.\d{1,6})?)?)?)"
    r"(?P<zone>Z|[+-]\d{2}(?::?\d{2})?)?)?",
    re.S,
)


def iso_instant(text):
    """The UTC instant of an ISO 8601 value, or None."""
    if text is None:
        return None
    m = ISO.fullmatch(text)
    if not m:
        return None
    d = m["date"]
    try:
        if "W" in d:
            digits = d.replace("-", "").replace("W", "")
            year, week, day = int(digits[:4]), int(digits[4:6]), int(digits[6])
            date = dt.date.fromisocalendar(year, week, day)
        else:
            digits = d.replace("-", "")
            date = dt.date(int(digits[:4]), int(digits[4:6]), int(digits[6:8]))
        t = (m["time"] or "").replace(":", "")
        frac = 0
        if "." in t:
            t, f = t.split(".")
            frac = int(f.ljust(6, "0"))
        hh = int(t[:2]) if t else 0
        mm = int(t[2:4]) if len(t) >= 4 else 0
        ss = int(t[4:6]) if len(t) >= 6 else 0
        when = dt.datetime(date.year, date.month, date.day, hh, mm, ss, frac)
    except ValueError:
        return None
    zone = m["zone"]
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        z = zone[1:].replace(":", "")
        offset = dt.timedelta(hours=int(z[:2]), minutes=int(z[2:4] or 0))
        if offset >= dt.timedelta(hours=24):
            return None
        when = when - sign * offset
    return when


# -- API payloads ---------------------------------------------------------------------------

def _latest_by(rows, key):
    best = {}
    for r in rows:
        k = r[key]
        if k not in best or (r["_fetched_at"], r["_payload_id"]) > (best[k]["_fetched_at"], best[k]["_payload_id"]):
            best[k] = r
    return best


def _payloads(folder, source):
    df = table(folder, "api_payloads")
    return [r for r in records(df) if r["source_name"] == source]


def forum_documents(folder: str) -> list[tuple]:
    stories = []
    for p in _payloads(folder, "forum_front_page"):
        try:
            obj = json.loads(p["payload"])
        except ValueError:
            continue
        for s in (obj.get("stories") or []) if isinstance(obj, dict) else []:
            stories.append(dict(s, _fetched_at=p["fetched_at"], _payload_id=p["payload_id"]))
    out = []
    for sid, s in _latest_by(stories, "id").items():
        text = s.get("text")
        if text is not None and len(text) >= 200:
            body = text
        else:
            parts = [text] if text else []
            comments = sorted((c for c in (s.get("comments") or []) if c.get("text") is not None),
                              key=lambda c: c.get("pos"))
            parts += [c["text"] for c in comments]
            body = "\n\n".join(parts)
        posted = None if s.get("time") is None else dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s["time"])
        out.append((sid, s.get("title"), s.get("url"), posted, body))
    return out


def paper_documents(folder: str) -> list[tuple]:
    papers = []
    for p in _payloads(folder, "papers_finance"):
        try:
            obj = json.loads(p["payload"])
        except ValueError:
            continue
        for d in (obj.get("data") or []) if isinstance(obj, dict) else []:
            papers.append(dict(d, _fetched_at=p["fetched_at"], _payload_id=p["payload_id"]))
    out = []
    for pid, d in _latest_by(papers, "paperId").items():
        authors = ", ".join(a.get("name") for a in (d.get("authors") or []))
        venue = d.get("venue") or None
        abstract = d.get("abstract")
        text = d.get("title") if abstract is None else f"{d.get('title')}\n\n{abstract}"
        out.append((pid, d.get("title"), authors, abstract, venue, d.get("year"), text))
    return out


def preprint_documents(folder: str) -> list[tuple]:
    entries = []
    for p in _payloads(folder, "preprints_qfin"):
        if p["format"] != "atom":
            continue
        try:
            root = ET.fromstring(p["payload"])
        except ET.ParseError:
            continue
        for e in root.iter(f"{ATOM}entry"):
            def child(name):
                el = e.find(f"{ATOM}{name}")
                return None if el is None else _text(el)
            authors = [_text(a.find(f"{ATOM}name")) for a in e.findall(f"{ATOM}author") if a.find(f"{ATOM}name") is not None]
            entries.append({"id": child("id"), "published": iso_instant(child("published")), "title": child("title"),
                            "summary": child("summary"), "authors": authors,
                            "_fetched_at": p["fetched_at"], "_payload_id": p["payload_id"]})
    out = []
    for eid, e in _latest_by(entries, "id").items():
        out.append((eid, e["published"], e["title"], e["summary"], e["authors"], f"{e['title']}\n\n{e['summary']}"))
    return out


# -- curation -------------------------------------------------------------------------------

def toxic_terms(folder: str) -> list[str]:
    terms = [t.strip() for t in table(folder, "toxic_terms")["term"]]
    return [t for t in terms if t]


def _word_char(ch: str) -> bool:
    return ch.isalnum() or ch == "_"


def has_term(text, terms) -> bool:
    if text is None:
        return False
    low = text.lower()
    for term in terms:
        t = term.lower()
        start = low.find(t)
        while start >= 0:
            end = start + len(t)
            before = low[start - 1] if start > 0 else ""
            after = low[end] if end < len(low) else ""
            if not (before and _word_char(before)) and not (after and _word_char(after)):
                return True
            start = low.find(t, start + 1)
    return False


def words(text) -> int:
    return len(text.split()) if text is not None else 0


def length_ok(instruction, output) -> bool:
    return words(instruction) >= 5 and output is not None and 50 <= len(output) <= 4000


def dedup_key_firsts(pairs: list[dict]) -> dict[str, int]:
    firsts: dict[str, int] = {}
    for p in sorted(pairs, key=lambda p: (p["document_id"], p["pair_pos"])):
        firsts.setdefault(p["instruction"] + p["output"][:200], p["pair_id"])
    return firsts


# -- entities and dataset records -----------------------------------------------------------

def _opt_str(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def extract_entities(folder: str) -> dict[int, tuple]:
    """``document_id -> (status, entities)`` from each document's latest reply."""
    latest: dict[int, dict] = {}
    for r in records(table(folder, "entity_replies")):
        cur = latest.get(r["document_id"])
        key = (r["requested_at"], r["reply"] is not None, r["reply"] or "")
        if cur is None or key > (cur["requested_at"], cur["reply"] is not None, cur["reply"] or ""):
            latest[r["document_id"]] = r
    out = {}
    for doc, r in latest.items():
        if r["error"] is not None or r["reply"] is None:
            out[doc] = ("call_failed", [])
            continue
        try:
            obj = strict_json(r["reply"])
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            out[doc] = ("parse_failed", [])
            continue
        items = obj.get("entities") or []
        ents = [
            (e["name"], _opt_str(e.get("ticker")), _opt_str(e.get("exchange")), _opt_str(e.get("relevance")))
            for e in (items if isinstance(items, list) else [])
            if isinstance(e, dict) and isinstance(e.get("name"), str)
        ]
        out[doc] = ("ok", ents)
    return out


PREAMBLE = ("Below is an instruction that describes a task, paired with an input that provides further context. "
            "Write a response that appropriately completes the request.")


def alpaca_text(instruction, inp, output) -> str:
    text = f"{PREAMBLE}\n\n### Instruction:\n{instruction}"
    if inp:
        text += f"\n\n### Input:\n{inp}"
    return text + f"\n\n### Response:\n{output}"


# -- store reports --------------------------------------------------------------------------

def clean_ticker(t):
    if t is None:
        return None
    t = t.strip().upper()
    return t or None


def committed(folder: str) -> list[dict]:
    arts = {(a["article_id"], a["run_id"]) for a in records(table(folder, "articles"))}
    return [i for i in records(table(folder, "company_impacts")) if (i["article_id"], i["run_id"]) in arts]


def clean_text(text: str) -> str:
    """Document cleaning: entities, NFKC, control characters, bare URLs, citations, punctuation, white space."""
    import unicodedata

    t = unicodedata.normalize("NFKC", html.unescape(text))
    t = "".join(ch for ch in t if ch in "\n\t" or unicodedata.category(ch) != "Cc")
    t = re.sub(r"https?://[^ \t\n\x0b\f\r]*", "", t)
    t = re.sub(r"\[[0-9]+\]", "", t)
    t = re.sub(r"([.,;:!?])\1{2,}", r"\1", t)
    t = re.sub(r"[ \t]{2,}", " ", t)
    t = re.sub(r"\n{3,}", "\n\n", t)
    return t.strip()
