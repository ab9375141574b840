"""Rare inputs whose results are stated here by hand; all rows are made up for the test."""

import datetime as dt
import json

from pyspark.sql import functions as F

from marquee.functions import columns as C
from marquee.operators.conform import conform_submission
from marquee.sources.warehouse import Warehouse


def test_times_and_dates_with_a_line_break_are_not_accepted(spark):
    rows = spark.createDataFrame([("20:00:00",), ("20:00:00\n",), ("20:00\n",)], "t string")
    assert [r[0] for r in rows.select(F.col("t").rlike(C.HMS_PATTERN) | F.col("t").rlike(C.HM_PATTERN)).collect()] == [True, False, False]
    dates = spark.createDataFrame([("2026-01-02",), ("2026-01-02\n",)], "d string")
    assert [r[0] for r in dates.select(F.col("d").rlike(C.ISO_DATE_PATTERN)).collect()] == [True, False]


def test_id_lists_hold_json_integers_only(spark):
    rows = spark.createDataFrame([("[1, 2]",), ("[1.9]",), ('["5", 6]',), ("[]",), ("7",)], "j string")
    got = [r[0] for r in rows.select(C.to_bigint_array(F.parse_json("j"))).collect()]
    assert got == [[1, 2], [None], [None, 6], [], None]


def test_a_present_free_box_counts_whatever_its_value(spark):
    forms = [{"is_free": None, "price_min": "5"}, {"is_free": "", "price_min": "5"}, {"price_min": "5"}]
    now = dt.datetime(2026, 1, 1)
    posts = spark.createDataFrame([(i, now, json.dumps(f), None, None) for i, f in enumerate(forms)],
                                  "id bigint, submitted_at timestamp_ntz, raw_form_data string, submission_ip string, user_agent string")
    assert [r["is_free"] for r in conform_submission(posts).orderBy("source_id").collect()] == [True, True, False]


def test_appending_again_adds_only_new_keys(spark, tmp_path):
    out = Warehouse(spark, str(tmp_path))
    out.append_new(spark.range(3), "log", "id")
    assert sorted(r["id"] for r in out.append_new(spark.range(5), "log", "id").collect()) == [0, 1, 2, 3, 4]
