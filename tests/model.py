"""A plain-Python, record-at-a-time model of the scrape ingest, used as a brute-force check.

It applies records one by one in (run id, position) order, exactly as a sequence of
single-row upserts would, and shares no code with the Spark jobs.
"""

import datetime as dt
import decimal
import hashlib
import json
import os
import re

import pyarrow as pa
import pyarrow.parquet as pq

AGES = {"all_ages", "18+", "21+", "25+"}
HMS = re.compile(r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$")
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
DIGITS = re.compile(r"^[0-9]+$")
ABSENT = object()


def rows(root, table):
    return pq.read_table(os.path.join(root, f"{table}.parquet")).to_pylist()


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def to_venue(v):
    if is_int(v):
        return v
    if isinstance(v, str) and DIGITS.match(v):
        n = int(v)
        return n if n < 2 ** 63 else None
    return None


def to_date(v):
    if isinstance(v, str) and ISO.match(v):
        try:
            return dt.date.fromisoformat(v)
        except ValueError:
            return None
    return None


def to_time(v):
    return v if isinstance(v, str) and HMS.match(v) else None


def to_price(v):
    if isinstance(v, bool):
        return None
    if is_int(v) or isinstance(v, float):
        d = decimal.Decimal(repr(v)) if isinstance(v, float) else decimal.Decimal(v)
    elif isinstance(v, str):
        try:
            d = decimal.Decimal(v.strip())
        except decimal.InvalidOperation:
            return None
        if not d.is_finite():
            return None
    else:
        return None
    q = d.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    return q if abs(q) < decimal.Decimal("1000000") else None


def text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v)


def id_list(v):
    """(list or None, ok)."""
    if v is ABSENT or v is None:
        return None, True
    if not isinstance(v, list):
        return None, False
    return [x if is_int(x) else None for x in v], True


def parse_record(rec):
    """Typed fields, conversion errors and lists of one object record."""
    def g(key):
        return rec.get(key, ABSENT)

    out, errors = {}, []
    for name, conv in (("venue_id", to_venue), ("event_date", to_date), ("start_time", to_time),
                       ("end_time", to_time), ("price_min", to_price), ("price_max", to_price)):
        raw = g(name)
        val = None if raw is ABSENT or raw is None else conv(raw)
        if raw is not ABSENT and raw is not None and val is None:
            errors.append(name)
        out[name] = val
    raw = g("is_free")
    if raw is ABSENT:
        out["is_free"] = False
    elif raw is None:
        out["is_free"] = None
    elif isinstance(raw, bool):
        out["is_free"] = raw
    else:
        out["is_free"] = None
        errors.append("is_free")
    raw = g("age_restriction")
    out["age_restriction"] = "all_ages" if raw is ABSENT else text(raw)
    for name in ("event_name", "description", "ticket_url"):
        raw = g(name)
        out[name] = None if raw is ABSENT else text(raw)
    out["cast_errors"] = errors
    out["genre_ids"], ok1 = id_list(g("genre_ids"))
    out["artist_ids"], ok2 = id_list(g("artist_ids"))
    out["lists_ok"] = ok1 and ok2
    return out


def violations(r):
    v = []
    if r["venue_id"] is None:
        v.append("venue_id_null")
    if r["event_date"] is None:
        v.append("event_date_null")
    if r["event_name"] is None:
        v.append("event_name_null")
    if r["event_name"] is not None and len(r["event_name"]) > 500:
        v.append("event_name_too_long")
    if r["cast_errors"]:
        v.append("bad_value")
    if any(p is not None and p < 0 for p in (r["price_min"], r["price_max"])):
        v.append("negative_price")
    if r["age_restriction"] is not None and r["age_restriction"] not in AGES:
        v.append("age_invalid")
    if r["is_free"] is None:
        v.append("is_free_null")
    if r["start_time"] is not None and r["end_time"] is not None and r["end_time"] < r["start_time"]:
        v.append("end_before_start")
    if r["price_min"] is not None and r["price_max"] is not None and r["price_max"] < r["price_min"]:
        v.append("max_below_min")
    if r["is_free"] and (r["price_min"] is not None or r["price_max"] is not None):
        v.append("free_with_price")
    return v


def uid_of(r):
    key = f"{r['venue_id']}{r['event_date'].isoformat()}{r['start_time'] or '00:00:00'}"
    return hashlib.md5(key.encode("utf-8")).hexdigest()


def records(root):
    """(run id, position, parsed record or None for non-objects), in order."""
    for run in sorted(rows(root, "scrape_runs"), key=lambda r: r["id"]):
        try:
            payload = json.loads(run["raw_payload"])
        except (ValueError, TypeError):
            continue
        if not isinstance(payload, list):
            continue
        for pos, el in enumerate(payload):
            yield run["id"], pos, (parse_record(el) if isinstance(el, dict) else None)


def valid_records(root):
    """(run id, position, record, uid) of every record that the ingest accepts, in order."""
    venues = {r["venue_id"] for r in rows(root, "venues")}
    genres = {r["genre_id"] for r in rows(root, "genres")}
    artists = {r["artist_id"] for r in rows(root, "artists")}
    for run_id, pos, rec in records(root):
        if rec is None:
            continue
        bad = violations(rec)
        if rec["venue_id"] is not None and rec["venue_id"] not in venues:
            bad.append("unknown_venue")
        if not rec["lists_ok"]:
            bad.append("bad_id_list")
        for name, known in (("genre_ids", genres), ("artist_ids", artists)):
            ids = rec[name] or []
            if len(set(ids)) < len(ids):
                bad.append("repeated")
            if any(i is None or i not in known for i in ids):
                bad.append("unknown")
        if not bad:
            yield run_id, pos, rec, uid_of(rec)


def ingest(root, now, without=()):
    """Sequential ingest, leaving out the runs ``without``: returns (store by uid, genre bridge set,
    artist bridge dict, counts by run)."""
    store = {r["uid"]: dict(r) for r in rows(root, "listings")}
    next_id = max((r["event_id"] for r in store.values()), default=0) + 1
    genre_lists, artist_lists = {}, {}
    counts = {}
    for run_id, _, rec, uid in valid_records(root):
        if run_id in without:
            continue
        c = counts.setdefault(run_id, [0, 0])
        c[0] += 1
        if uid in store:
            row = store[uid]
        else:
            c[1] += 1
            row = {"event_id": next_id, "uid": uid, "venue_id": rec["venue_id"], "event_date": rec["event_date"],
                   "status": "pending", "created_at": now}
            next_id += 1
            store[uid] = row
        for k in ("event_name", "start_time", "end_time", "price_min", "price_max", "is_free", "description",
                  "age_restriction", "ticket_url"):
            row[k] = rec[k]
        row["genres_concat"] = None
        row["source_type"] = "scraper"
        row["source_id"] = run_id
        row["updated_at"] = now
        if rec["genre_ids"]:
            genre_lists[uid] = rec["genre_ids"]
        if rec["artist_ids"]:
            artist_lists[uid] = rec["artist_ids"]
    touched = {store[u]["event_id"] for u in genre_lists}
    bridge = {(r["event_id"], r["genre_id"]): r["is_primary"] for r in rows(root, "listing_genres")
              if r["event_id"] not in touched}
    for u, ids in genre_lists.items():
        for i, g in enumerate(ids):
            bridge[(store[u]["event_id"], g)] = i == 0
    touched = {store[u]["event_id"] for u in artist_lists}
    lineup = {(r["event_id"], r["artist_id"]): (r["performance_order"], r["is_headliner"])
              for r in rows(root, "listing_artists") if r["event_id"] not in touched}
    for u, ids in artist_lists.items():
        for i, a in enumerate(ids):
            lineup[(store[u]["event_id"], a)] = (i + 1, i == 0)
    return store, bridge, lineup, counts


def table(rows, schema):
    """An Arrow table of ``rows``, absent members as nulls."""
    return pa.Table.from_pylist([{name: row.get(name) for name in schema.names} for row in rows], schema)
