"""The flagship week listing against the record-at-a-time model plus a plain-Python rollup."""

import datetime as dt
import os

import pytest

from marquee.config import DEFAULT_AS_OF, DEFAULT_NOW
from marquee.plans import ingest as J
from tests import model


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_week_listing(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    store, bridge, lineup, _ = model.ingest(root, dt.datetime.fromisoformat(DEFAULT_NOW))
    venues = {v["venue_id"]: v for v in model.rows(root, "venues")}
    names = {g["genre_id"]: g["genre_name"] for g in model.rows(root, "genres")}
    as_of = dt.date.fromisoformat(DEFAULT_AS_OF)
    rows = []
    for row in store.values():
        if row["venue_id"] not in venues or not (as_of <= row["event_date"] <= as_of + dt.timedelta(days=7)):
            continue
        genres = sorted(((names[g].lower(), g, names[g]) for (e, g) in bridge if e == row["event_id"] and g in names))
        rows.append((row["event_date"], row["start_time"] is not None, row["start_time"] or "", row["event_id"],
                     venues[row["venue_id"]]["venue_name"], ", ".join(n for _, _, n in genres) or None))
    rows.sort()
    want = [(i + 1, r[3], r[4], r[5]) for i, r in enumerate(rows[:50])]
    got = [(r["rank"], r["event_id"], r["venue_name"], r["genres_concat"])
           for r in J.weekly_listing_from_raw(spark, root).orderBy("rank").collect()]
    assert got == want
