"""Plain-Python restatements of the payload jobs, used as test oracles.

They walk each JSON body with the standard library, one document at a time,
and share no code with the Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re

import pandas as pd

def load(body):
    try:
        d = json.loads(body)
    except (TypeError, ValueError):
        return None
    if not isinstance(d, dict) or not isinstance(d.get("eventGroup"), dict):
        return None
    return d


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v)


def stamp_of(name):
    m = re.search(r"[0-9]{14}", name)
    return m.group(0) if m else ""


def ts_of(stamp):
    try:
        return dt.datetime.strptime(stamp, "%Y%m%d%H%M%S")
    except ValueError:
        return None


def iter_offers(doc):
    """(category, descriptor, offer) in document order."""
    for c in doc["eventGroup"].get("offerCategories") or []:
        for d in (c or {}).get("offerSubcategoryDescriptors") or []:
            sub = (d or {}).get("offerSubcategory")
            if not isinstance(sub, dict):
                continue
            for lst in sub.get("offers") or []:
                for o in lst or []:
                    if o is not None:
                        yield c, d, o


def text_or_empty(v):
    """Missing or null text becomes ""."""
    return "" if v is None else as_text(v)


def ingest_rows(payloads: pd.DataFrame) -> pd.DataFrame:
    out = []
    for name, body in zip(payloads.file_name, payloads.body):
        doc = load(body)
        if doc is None:
            continue
        ts = ts_of(stamp_of(name))
        for c, d, o in iter_offers(doc):
            for oc in o.get("outcomes") or []:
                for p in (oc or {}).get("participants") or []:
                    out.append((
                        as_text(d.get("subcategoryId")), text_or_empty(d.get("name")),
                        text_or_empty(o.get("label")), text_or_empty(o.get("providerOfferId")),
                        text_or_empty(o.get("eventId")), text_or_empty(o.get("eventGroupId")),
                        text_or_empty(o.get("playerNameIdentifier")), text_or_empty(oc.get("label")),
                        text_or_empty(oc.get("oddsAmerican")),
                        None if oc.get("oddsDecimal") is None else float(oc["oddsDecimal"]),
                        None if oc.get("line") is None else float(oc["line"]),
                        as_text(p.get("id")), text_or_empty(p.get("name")), text_or_empty(p.get("type")), ts,
                    ))
    cols = ["subcategory_subcategoryId", "subcategory_name", "offer_label", "offer_providerOfferId",
            "offer_eventId", "offer_eventGroupId", "offer_playerNameIdentifier", "outcome_label",
            "outcome_oddsAmerican", "outcome_oddsDecimal", "outcome_line", "participant_id",
            "participant_name", "participant_type", "timestamp"]
    return pd.DataFrame(out, columns=cols)


def scan(payloads: pd.DataFrame) -> pd.DataFrame:
    out = []
    for name, body in zip(payloads.file_name, payloads.body):
        doc = load(body)
        if doc is None:
            out.append((name, False, None, None))
            continue
        out.append((name, True, len(doc["eventGroup"].get("events") or []), sum(1 for _ in iter_offers(doc))))
    return pd.DataFrame(out, columns=["file_name", "parsed", "event_count", "offer_count"])


def events(payloads: pd.DataFrame) -> pd.DataFrame:
    out = []
    for name, body in zip(payloads.file_name, payloads.body):
        doc = load(body)
        if doc is None:
            continue
        for i, e in enumerate(doc["eventGroup"].get("events") or []):
            e = e or {}
            t1, t2 = e.get("team1") or {}, e.get("team2") or {}
            out.append((name, i, as_text(e.get("eventId")), as_text(e.get("name")), as_text(e.get("startDate")),
                        as_text(t1.get("teamId")), as_text(t1.get("name")), as_text(t2.get("teamId")),
                        as_text(t2.get("name")), as_text((e.get("eventStatus") or {}).get("state"))))
    return pd.DataFrame(out, columns=["file_name", "event_index", "event_id", "event_name", "start_date",
                                      "team1_id", "team1_name", "team2_id", "team2_name", "event_state"])


def outcomes(payloads: pd.DataFrame) -> pd.DataFrame:
    out = []
    for name, body in zip(payloads.file_name, payloads.body):
        doc = load(body)
        if doc is None:
            continue
        for k, (c, d, o) in enumerate(iter_offers(doc)):
            for j, oc in enumerate(o.get("outcomes") or []):
                oc = oc or {}
                out.append((name, as_text(c.get("offerCategoryId")), as_text(d.get("subcategoryId")),
                            as_text(d.get("name")), k, j, as_text(o.get("label")), as_text(o.get("eventId")),
                            as_text(oc.get("label")), as_text(oc.get("oddsAmerican")),
                            None if oc.get("oddsDecimal") is None else float(oc["oddsDecimal"]),
                            None if oc.get("line") is None else float(oc["line"])))
    return pd.DataFrame(out, columns=["file_name", "category_id", "subcategory_id", "subcategory_name",
                                      "offer_ordinal", "outcome_index", "offer_label", "event_id",
                                      "outcome_label", "odds_american", "odds_decimal", "line"])


def leaf_paths(payloads: pd.DataFrame, exclude) -> pd.DataFrame:
    out = []

    def walk(name, path, v, whole):
        if whole:
            out.append((name, path, json.dumps(v, separators=(",", ":"), ensure_ascii=False)))
        elif isinstance(v, dict):
            for k, x in v.items():
                walk(name, k if path == "" else f"{path}.{k}", x, k in exclude)
        elif isinstance(v, list):
            for i, x in enumerate(v):
                walk(name, f"{path}[{i}]", x, False)
        else:
            out.append((name, path, None if v is None else as_text(v)))

    for name, body in zip(payloads.file_name, payloads.body):
        doc = load(body)
        if doc is not None:
            walk(name, "", doc, False)
    return pd.DataFrame(out, columns=["file_name", "path", "value"])


def md5_hex(body: str) -> str:
    return hashlib.md5(body.encode("utf-8")).hexdigest()
