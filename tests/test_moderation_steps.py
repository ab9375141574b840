"""What moderation jobs do besides their result: rounds of a drain, refused deletes, the shadow table, lasting state."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from marquee.config import WAREHOUSE_KEY
from marquee.operators import moderation as W
from marquee.plans import ingest, moderation
from marquee.plans.context import context
from marquee.sources.warehouse import Warehouse


@pytest.fixture
def own_warehouse(spark, tmp_path):
    """A warehouse folder that only this test writes to."""
    before = spark.conf.get(WAREHOUSE_KEY)
    spark.conf.set(WAREHOUSE_KEY, f"{tmp_path}/warehouse")
    yield f"{tmp_path}/warehouse"
    spark.conf.set(WAREHOUSE_KEY, before)


def plain_rounds(publishable, size):
    """Round after round on a list that says of each pending listing whether it can be published."""
    pending, rounds = publishable, []
    while True:
        left = [p for p in pending[:size] if not p]
        rounds.append((len(rounds) + 1, min(size, len(pending)) - len(left), len(left) + len(pending[size:])))
        if rounds[-1][1] == 0:
            return rounds
        pending = left + pending[size:]


def test_planned_rounds_equal_a_loop(spark):
    rng = random.Random(8)
    for _ in range(12):
        size, share = rng.randrange(1, 12), rng.choice([0.5, 0.9, 0.99, 1])
        publishable = [rng.random() < share for _ in range(rng.choice([0, 1, 30, 200]))]
        staying = [place for place, can in enumerate(publishable, 1) if not can][:size]
        plan = W.drain_plan(staying, len(publishable), size)
        rounds = W.drain_rounds(spark.createDataFrame(plan, W.DRAIN_PLAN), len(publishable)).select("round", "published_count", "pending_left")
        assert sorted(map(tuple, rounds.collect())) == plain_rounds(publishable, size)
    # A hundred million listings don't make the plan longer.
    assert len(W.drain_plan([7, 5000], 10 ** 8, 500)) == 4


def test_drained_listings_are_published_in_all_tables(spark, sf001, own_warehouse):
    rounds = moderation.publish_until_drained(spark, sf001, 50).collect()
    drained = {r["event_id"]: r["round"] for r in spark.table("drained_listings").collect()}
    assert len(drained) == sum(r["published_count"] for r in rounds) > 50
    assert {r["event_id"] for r in spark.table("listings").where("status = 'published' and updated_at = '2026-02-01 12:00:00'").collect()} == set(drained)
    assert set(drained) <= {r["event_id"] for r in spark.table("serving_events").collect()}
    logged = [drained[r["event_id"]] for r in moderation.recent_audit_log(spark, sf001, 10 ** 6).orderBy("log_id").collect()]
    assert logged == sorted(logged) and len(logged) == len(drained)


def test_referenced_dimension_rows_are_not_deleted(spark, sf001, own_warehouse):
    tables = context(spark, sf001).tables
    moderation.delete_with_references(spark, sf001, {"venues": tables.venues.select("venue_id"), "genres": tables.genres.select("genre_id")})
    for kind, key, child in (("venues", "venue_id", "listings"), ("genres", "genre_id", "listing_genres")):
        used = {r[0] for r in spark.table(child).select(key).distinct().collect()}
        stored = {r[0] for r in getattr(tables, kind).select(key).collect()}
        assert {r[0] for r in spark.table(kind).select(key).collect()} == used & stored
        assert {r[0] for r in spark.table(f"blocked_{kind}").collect()} == used & stored


def test_rebuilding_twice_keeps_the_old_table_as_shadow_and_both_are_purged(spark, sf001, own_warehouse):
    first = moderation.rebuild_serving(spark, sf001).count()
    spark.conf.set("spark.marquee.as_of", "2026-02-20")
    try:
        second = moderation.rebuild_serving(spark, sf001).count()
        out = Warehouse(spark)
        assert out.read("serving_events").count() == second < first == out.read(moderation.SHADOW).count()
        moderation.purge_serving(spark, sf001)
        oldest = dt.date(2026, 2, 13)
        for name in ("serving_events", moderation.SHADOW):
            assert out.read(name).agg(F.min("event_date")).first()[0] >= oldest
    finally:
        spark.conf.unset("spark.marquee.as_of")


def test_a_second_session_publishes_what_the_first_ingested(spark, own_warehouse):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    ingested = ingest.ingest_scrape_runs(spark, root).where("status = 'pending'").select("event_id", "event_name")
    names = {r["event_id"]: r["event_name"] for r in ingested.collect()}
    other = spark.newSession()
    other.conf.set(WAREHOUSE_KEY, own_warehouse)
    published = [r["event_id"] for r in moderation.publish_batch(other, f"{own_warehouse},{root}").collect()]
    stored = {r["event_id"] for r in spark.read.parquet(f"{root}/listings.parquet").select("event_id").collect()}
    assert set(published) <= set(names) and set(published) - stored
