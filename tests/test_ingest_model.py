"""The set-based scrape ingest against the record-at-a-time model, and its properties."""

import datetime as dt
import os

import pytest

from marquee.config import DEFAULT_NOW
from marquee.plans import ingest as J
from tests import model

NOW = dt.datetime.fromisoformat(DEFAULT_NOW)
FIELDS = ["event_id", "venue_id", "event_date", "event_name", "start_time", "end_time", "genres_concat",
          "price_min", "price_max", "is_free", "description", "age_restriction", "ticket_url", "status",
          "source_type", "source_id"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    result = J.scrape_ingest(J.context(spark, root))
    return root, result, model.ingest(root, NOW)


def test_listing_store_matches_sequential_upserts(case):
    _, result, (store, _, _, _) = case
    got = {r["uid"]: r.asDict() for r in result.listings.collect()}
    assert set(got) == set(store)
    for uid, want in store.items():
        for f in FIELDS:
            assert got[uid][f] == want.get(f), (uid, f, got[uid][f], want.get(f))


def test_genre_bridge_matches(case):
    _, result, (_, bridge, _, _) = case
    got = {(r["event_id"], r["genre_id"]): r["is_primary"] for r in result.listing_genres.collect()}
    assert got == bridge


def test_artist_bridge_matches(case):
    _, result, (_, _, lineup, _) = case
    got = {(r["event_id"], r["artist_id"]): (r["performance_order"], r["is_headliner"])
           for r in result.listing_artists.collect()}
    assert got == lineup


def test_ingest_counts_match(case):
    _, result, (_, _, _, counts) = case
    got = {r["run_id"]: (r["processed"], r["new_count"], r["updated_count"]) for r in result.counts.collect()}
    assert got == {k: (p, n, p - n) for k, (p, n) in counts.items()}


def test_ingesting_twice_changes_nothing_but_update_times(spark, case):
    """Replaying the same runs on the merged store creates nothing new."""
    root, result, _ = case
    ctx = J.context(spark, root)
    ctx.tables.override("listings", result.listings)
    ctx.tables.override("listing_genres", result.listing_genres)
    ctx.tables.override("listing_artists", result.listing_artists)
    again = J.scrape_ingest(ctx)
    first = {r["uid"]: tuple(r[f] for f in FIELDS) for r in result.listings.collect()}
    second = {r["uid"]: tuple(r[f] for f in FIELDS) for r in again.listings.collect()}
    assert first == second
    assert sorted(again.listing_genres.collect()) == sorted(result.listing_genres.collect())
