"""Report and serving jobs against their reference SQL at sf0.01."""

import pytest

from marquee.plans import oracle
from marquee.plans import serving as S
from tests.compare import assert_same, duck

JOBS = {
    "upcoming_events": S.upcoming_events,
    "free_events": S.free_events,
    "venue_events": S.venue_events,
    "live_events": S.live_events,
    "genre_stats": S.genre_stats,
    "popular_genres": S.popular_genres,
    "venue_stats": S.venue_stats,
    "serving_date_span": S.serving_date_span,
    "status_metrics": S.status_metrics,
    "status_date_summary": S.status_date_summary,
    "quality_assertions": S.quality_assertions,
    "active_venues": S.active_venues,
    "pending_queue": S.pending_queue,
    "quarantine_queue": S.quarantine_queue,
    "lookup_events": S.lookup_events,
    "moderation_labels": S.moderation_labels,
    "events_with_venue": S.events_with_venue,
    "events_with_genres": S.events_with_genres,
    "event_genre_detail": S.event_genre_detail,
    "check_foreign_keys": S.check_foreign_keys,
    "genre_rollup": S.genre_rollup,
    "lineup_rollup": S.lineup_rollup,
    "denormalize_serving": S.denormalize_serving,
    "match_genres": S.match_genres,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, sf001, name):
    con = duck(sf001)
    assert_same(JOBS[name](spark, sf001), con, oracle.sql(name))


@pytest.mark.parametrize("name", sorted(JOBS))
def test_odd_rows(spark, name):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    con = duck(root)
    assert_same(JOBS[name](spark, root), con, oracle.sql(name))
