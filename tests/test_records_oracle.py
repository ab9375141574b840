"""Scraped-record jobs (splitting, re-bundling, conversion, listing keys, constraint checks) and
the form-post Bronze append against their reference SQL, at sf0.01 and on the odd tables."""

import os

import pytest
from pyspark.sql import functions as F

from marquee.functions.columns import event_uid


def test_uid_example(spark):
    """Venue 1 on 2026-02-10 at 20:00:00 has the documented key."""
    row = spark.range(1).select(event_uid(F.lit(1).cast("bigint"), F.lit("2026-02-10").cast("date"),
                                          F.lit("20:00:00")).alias("uid")).first()
    assert row["uid"] == "98b240fa1701ab19acb9509decf48104"
    midnight = spark.range(1).select(event_uid(F.lit(1).cast("bigint"), F.lit("2026-02-10").cast("date"),
                                               F.lit(None).cast("string")).alias("uid")).first()
    explicit = spark.range(1).select(event_uid(F.lit(1).cast("bigint"), F.lit("2026-02-10").cast("date"),
                                               F.lit("00:00:00")).alias("uid")).first()
    assert midnight["uid"] == explicit["uid"]
