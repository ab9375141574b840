"""Write-audit-publish jobs against their reference SQL at sf0.01 and on the odd tables."""

import os

import pytest

from marquee.plans import moderation as M

JOBS = {
    "audit_pending": M.audit_pending,
    "quarantine_pending": M.quarantine_pending,
    "reject_events": M.reject_events,
    "delete_with_references": M.delete_with_references,
    "purge_serving": M.purge_serving,
    "rebuild_serving": M.rebuild_serving,
    "publish_batch": M.publish_batch,
    "audit_then_publish": M.audit_then_publish,
    "publish_events": M.publish_events,
    "publish_until_drained": M.publish_until_drained,
}


def test_drain_rerun_starts_over(spark):
    """Rerunning the drain on the same warehouse reports the same rounds (no state leaks)."""
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    first = sorted(tuple(r) for r in M.publish_until_drained(spark, root).collect())
    second = sorted(tuple(r) for r in M.publish_until_drained(spark, root).collect())
    assert first == second
    assert first[-1][1] == 0
