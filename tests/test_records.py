"""Per-record Bronze parsing against plain-Python JSON parsing of the same payloads."""

import datetime as dt
import json
import os

import pytest

from marquee.operators import merge as M
from marquee.plans import ingest as J
from tests import model


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def expected_elements(root):
    out = {}
    for run in model.rows(root, "scrape_runs"):
        try:
            payload = json.loads(run["raw_payload"])
        except (ValueError, TypeError):
            payload = None
        if not isinstance(payload, list):
            out[(run["id"], None)] = (None, False)
            continue
        for pos, el in enumerate(payload):
            out[(run["id"], pos)] = (el, isinstance(el, dict))
    return out


def test_explode_keeps_every_element_in_order(spark, root):
    want = expected_elements(root)
    got = {}
    for r in J.explode_scrape_runs(spark, root).collect():
        got[(r["run_id"], r["position"])] = (None if r["element"] is None else json.loads(r["element"]),
                                             r["is_object"])
    assert got == want


def test_explode_keeps_member_order(spark, root):
    for r in J.explode_scrape_runs(spark, root).where("is_object").limit(50).collect():
        assert list(json.loads(r["element"])) == list(json.loads(r["element"], object_pairs_hook=dict))


def test_conform_matches_python(spark, root):
    got = {(r["source_id"], r["position"]): r.asDict() for r in J.conform_scraped(spark, root).collect()}
    want = {(run, pos): rec for run, pos, rec in model.records(root) if rec is not None}
    assert set(got) == set(want)
    for key, rec in want.items():
        g = got[key]
        for f in ("venue_id", "event_date", "event_name", "start_time", "end_time", "price_min", "price_max",
                  "is_free", "description", "age_restriction", "ticket_url"):
            assert g[f] == rec[f], (key, f, g[f], rec[f])
        assert g["cast_errors"] == rec["cast_errors"], key
        assert g["source_type"] == "scraper"


def test_each_member_is_converted_once(spark):
    """A failed conversion is told from the converted value, not by converting the member again."""
    runs = spark.createDataFrame([(1, "site", dt.datetime(2026, 1, 1), '[{"event_date": "2026-02-30"}, "text"]')],
                                 "id bigint, scraper_source string, scraped_at timestamp_ntz, raw_payload string")
    staged = M.stage_scrape_records(runs)
    assert [(r["is_object"], r["event_date"], r["cast_errors"]) for r in staged.orderBy("position").collect()] == [
        (True, None, ["event_date"]), (False, None, [])]
    assert staged._jdf.queryExecution().optimizedPlan().toString().count("try_to_date") == 1


def test_constraints_match_python(spark, root):
    got = {(r["source_id"], r["position"]): (r["is_valid"], r["violations"])
           for r in J.check_constraints(spark, root).collect()}
    want = {}
    for run, pos, rec in model.records(root):
        v = ["not_object"] if rec is None else model.violations(rec)
        want[(run, pos)] = (not v, v)
    assert got == want


def test_uid_matches_python(spark, root):
    got = {(r["source_id"], r["position"]): r["uid"] for r in J.event_uid(spark, root).collect()}
    want = {(run, pos): model.uid_of(rec) for run, pos, rec in model.records(root)
            if rec is not None and rec["venue_id"] is not None and rec["event_date"] is not None}
    assert got == want


def test_uid_reference_vectors(spark):
    from pyspark.sql import functions as F
    from marquee.functions.columns import event_uid
    df = spark.createDataFrame([(1, "2026-02-10", "20:00:00"), (2, "2026-02-10", "20:00:00"),
                                (1, "2026-02-11", "20:00:00"), (1, "2026-02-10", "21:00:00"),
                                (1, "2026-02-10", None), (1, "2026-02-10", "00:00:00")],
                               "venue_id bigint, d string, t string")
    got = [r[0] for r in df.select(event_uid(F.col("venue_id"), F.to_date("d"), F.col("t"))).collect()]
    assert got == ["98b240fa1701ab19acb9509decf48104", "367e44002679533e3cd5eab90f9e2fbd",
                   "21de865941c54f48f3c1f580c61d4115", "4ac41dbb0895169cc3d742dbaf1e3db9",
                   "04550994e540f3a696e6160a87078576", "04550994e540f3a696e6160a87078576"]


def test_uniqueness_counts(spark, root):
    keys = [model.uid_of(rec) for _, _, rec in model.records(root)
            if rec is not None and rec["venue_id"] is not None and rec["event_date"] is not None]
    counts = {}
    for k in keys:
        counts[k] = counts.get(k, 0) + 1
    r = J.uid_uniqueness(spark, root).first()
    assert (r["total_records"], r["distinct_uids"], r["repeated_uids"]) == \
        (len(keys), len(counts), sum(1 for n in counts.values() if n > 1))
    a = J.approx_uid_uniqueness(spark, root).first()
    assert a["total_records"] == len(keys)
    assert abs(a["approx_distinct_uids"] - len(counts)) <= 0.05 * len(counts)
    share = sum(1 for n in counts.values() if n > 1) / len(counts)
    assert abs(a["approx_repeat_share"] - share) <= 0.05


def test_bundle_round_trips_object_records(spark, root):
    got = {r["run_id"]: r for r in J.bundle_scrape_records(spark, root).collect()}
    want = {}
    for run in model.rows(root, "scrape_runs"):
        try:
            payload = json.loads(run["raw_payload"])
        except (ValueError, TypeError):
            continue
        if isinstance(payload, list):
            objs = [e for e in payload if isinstance(e, dict)]
            if objs:
                want[run["id"]] = objs
    assert set(got) == set(want)
    for run_id, objs in want.items():
        assert json.loads(got[run_id]["records"]) == objs
        assert got[run_id]["record_count"] == len(objs)
        version = objs[0].get("scraper_version")
        assert got[run_id]["scraper_version"] == (version if version is not None else "v1.0.0")
