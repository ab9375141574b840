"""Listing versions, disagreeing sources and retracted sources against record-at-a-time versions."""

import datetime as dt
import os
from collections import defaultdict
from itertools import combinations

import pytest

from marquee.config import DEFAULT_NOW
from marquee.operators.history import VERSIONED
from marquee.plans import history
from tests import model

NOW = dt.datetime.fromisoformat(DEFAULT_NOW)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def valid(root):
    return list(model.valid_records(root))


def test_versions(spark, root, valid):
    versions = defaultdict(list)
    for run, _, rec, uid in valid:
        held, details = versions[uid], [rec[c] for c in VERSIONED]
        if held and held[-1][0] == details:
            held[-1][2:] = [run, held[-1][3] + 1]
        else:
            held.append([details, run, run, 1])
    expected = {}
    for uid, held in versions.items():
        for n, (details, first, last, count) in enumerate(held, 1):
            changed = [c for c, now, before in zip(VERSIONED, details, held[n - 2][0]) if now != before] if n > 1 else []
            values = dict(zip(VERSIONED, details))
            expected[uid, n] = (first, last, count, changed, *(values[c] for c in ("event_name", "price_min", "price_max", "is_free")))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in history.listing_history(spark, root).collect()}
    assert got == expected and max(n for _, n in expected) > 1


def test_sources_are_compared_on_their_last_records(spark, root, valid):
    sources = {r["id"]: r["scraper_source"] for r in model.rows(root, "scrape_runs")}
    last = defaultdict(dict)
    for at, (run, _, rec, uid) in enumerate(valid):
        last[uid][sources[run]] = (at, rec)
    expected = defaultdict(lambda: [0] * 7)
    for by_source in last.values():
        for a, b in combinations(sorted(by_source), 2):
            (at_a, x), (at_b, y) = by_source[a], by_source[b]
            differ = [x["event_name"] != y["event_name"], x["end_time"] != y["end_time"],
                      (x["price_min"], x["price_max"]) != (y["price_min"], y["price_max"]), x["age_restriction"] != y["age_restriction"]]
            for k, hit in enumerate([True, *differ, any(differ), at_a > at_b]):
                expected[a, b][k] += hit
    assert {tuple(r)[:2]: list(r)[2:] for r in history.compare_scrapers(spark, root).collect()} == expected


def test_retraction_equals_an_ingest_without_the_source(spark, root, valid):
    bad = {r["id"] for r in model.rows(root, "scrape_runs") if r["scraper_source"] == history.TEST_SOURCE}
    whole, *_ = model.ingest(root, NOW)
    store, genres, lineup, _ = model.ingest(root, NOW, without=bad)
    old = {r["uid"] for r in model.rows(root, "listings")}
    last = {uid: run for run, _, _, uid in valid}
    expected = {}
    for uid in {uid for run, _, _, uid in valid if run in bad}:
        row = store.get(uid)
        outcome = "removed" if row is None else "restored" if last[uid] in bad else "kept"
        counts = [sum(key[0] == row["event_id"] for key in bridge) for bridge in (genres, lineup)] if row else [0, 0]
        values = [row and row[c] for c in ("event_name", "price_min", "price_max", "is_free", "source_type", "source_id")]
        expected[uid] = (whole[uid]["event_id"], uid, outcome, *values, *counts)
        assert outcome != "removed" or uid not in old
    assert {r["uid"]: tuple(r) for r in history.retract_scraper(spark, root).collect()} == expected
    written = {r["uid"]: r["event_id"] for r in spark.table("listings").collect()}
    assert written == {uid: whole[uid]["event_id"] for uid in store}
