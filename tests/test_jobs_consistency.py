"""Jobs whose output is open, checked against jobs or statements that are fixed: the form-post
stream against the form-post batch, the purge log against a direct count, the reject report
against the constraint checks, the Bronze replay's numbering, the reports of the nightly and
streaming publish cycles, and the audit log after an automatic cycle."""

import datetime as dt
import os

import pytest
from marquee.operators import forms as FM
from marquee.operators import moderation as W
from marquee.plans import cycle, ingest, moderation, oracle, streams
from marquee.plans.context import context
from tests import model
from tests.compare import duck

AS_OF = dt.date(2026, 2, 1)

# Codes of the column and CHECK rules, as the constraint check reports them.
CONSTRAINT_CODES = ("not_object", "venue_id_null", "event_date_null", "event_name_null", "event_name_too_long",
                    "bad_value", "negative_price", "age_invalid", "is_free_null", "end_before_start",
                    "max_below_min", "free_with_price")


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_purge_log_records_threshold_and_count(spark, root):
    threshold = AS_OF - dt.timedelta(days=7)
    moderation.purge_serving(spark, root)
    latest = moderation.purge_history(spark, root).first()
    old = f"SELECT count(*) FROM serving_events WHERE event_date < DATE '{threshold}'"
    want = duck(root).sql(old).fetchall()[0][0]
    assert latest["threshold_date"] == threshold
    assert latest["rows_deleted"] == want
    assert latest["purge_type"] == "automated"


def test_reject_reasons_agree_with_constraint_checks(spark, root):
    got = {(r["scraper_source"], r["code"]): r["rejected_records"]
           for r in ingest.reject_reasons(spark, root).collect() if r["code"] in CONSTRAINT_CODES}
    sql = f"""
        WITH checks AS ({oracle.sql("check_constraints")})
        SELECT s.scraper_source, code, count(*) AS n
        FROM (SELECT source_id, unnest(violations) AS code FROM checks) c
        JOIN scrape_runs s ON s.id = c.source_id
        GROUP BY ALL"""
    want = {(s, c): n for s, c, n in duck(root).sql(sql).fetchall()}
    assert got == want


def test_replay_numbers_every_listing_once_from_one(spark, root):
    store = cycle.replay_bronze(spark, root).select("event_id", "uid", "status").collect()
    ids = sorted(r["event_id"] for r in store)
    assert ids == list(range(1, len(store) + 1))
    assert len({r["uid"] for r in store}) == len(store)
    assert {r["status"] for r in store} == {"pending"}


def test_replay_applies_rows_as_they_arrived(spark, root):
    """Every valid record and post is applied in turn, runs and posts each by id."""
    ctx, latest = context(spark, root), dt.datetime.min
    times, events = {}, []
    for name, time in (("scrape_runs", "scraped_at"), ("form_posts", "submitted_at")):
        latest = dt.datetime.min
        for row in sorted(model.rows(root, name), key=lambda r: r["id"]):
            latest = times[name, row["id"]] = max(latest, row[time])
    events += [(times["scrape_runs", run], "scraper", run, pos, uid, rec["event_name"]) for run, pos, rec, uid in model.valid_records(root)]
    store = {r["uid"]: (r["source_type"], r["source_id"], r["event_name"]) for r in cycle.replay_bronze(spark, root).collect()}
    posts = spark.table("staged_form_records").where("size(violations) = 0").select("source_id", "uid", "event_name").collect()
    events += [(times["form_posts", r["source_id"]], "user_submission", r["source_id"], 0, r["uid"], r["event_name"]) for r in posts]
    assert store == {uid: (kind, source, name) for _, kind, source, _, uid, name in sorted(events, key=lambda e: e[:4])}
    # Posts that name a venue which exists by now are placed there.
    slugs = {r["venue_slug"]: r["venue_id"] for r in spark.table("venues").collect()}
    named = {r["id"]: slugs[r["venue_slug"]] for r in FM.other_posts(ctx.tables.form_posts).collect() if r["venue_slug"] in slugs}
    placed = {r["source_id"]: r["venue_id"] for r in spark.table("staged_form_records").select("source_id", "venue_id").collect()}
    assert named and all(placed[post] == venue for post, venue in named.items())


def test_stream_publish_report(spark, root):
    """The streaming cycle over the scraper runs (one micro-batch here) agrees with the batch
    steps it runs: quarantine clears the audit, at most one batch is published, the purge drops
    the old serving rows, and the scrape ingest quarantines what the batch quarantine would."""
    report = streams.stream_publish(spark, root).collect()
    assert len(report) == 1
    row = report[0]
    con = duck(root)
    threshold = AS_OF - dt.timedelta(days=7)
    old = con.sql(f"SELECT count(*) FROM serving_events WHERE event_date < DATE '{threshold}'").fetchall()[0][0]
    ctx = context(spark, root)
    ingested = ingest.scrape_ingest(ctx).listings
    quarantined = W.quarantine_reasons(ingested, ctx.tables.venues, AS_OF).count()
    assert row["audit_errors"] == 0
    assert 0 < row["published"] <= 500
    assert row["purged"] == old
    assert row["quarantined"] == quarantined



def test_recent_audit_log_lists_this_runs_publishes(spark, root):
    """After the automatic cycle (quarantine, audit, publish), the newest log entries are that
    run's publish rows for the automatic user, newest log ids first."""
    moderation.audit_then_publish(spark, root, quarantine_first=True)
    rows = moderation.recent_audit_log(spark, root).collect()
    assert len(rows) == 20
    assert {r["operation"] for r in rows} == {"publish"}
    assert {r["admin_user"] for r in rows} == {"auto_publish"}
    ids = [r["log_id"] for r in rows]
    assert ids == sorted(ids, reverse=True) and len(set(ids)) == 20
    assert len({r["event_id"] for r in rows}) == 20
