"""Form-post, admin-edit and label jobs against plain-Python versions."""

import datetime as dt
import decimal
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from marquee.operators import forms as FM
from marquee.plans import serving as S
from tests import model

HM = re.compile(r"^([01][0-9]|2[0-3]):[0-5][0-9]$")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def forms(root):
    out = []
    for p in model.rows(root, "form_posts"):
        try:
            f = json.loads(p["raw_form_data"])
        except ValueError:
            continue
        if isinstance(f, dict):
            out.append((p, {k: (v if isinstance(v, str) or v is None else json.dumps(v)) for k, v in f.items()}))
    return out


def empty(v):
    return v is None or v in ("", "0")


def time_of(v):
    if empty(v):
        return None
    if model.HMS.match(v):
        return v
    return v + ":00" if HM.match(v) else None


def price_of(v):
    if empty(v):
        return None
    try:
        d = decimal.Decimal(v.strip())
    except decimal.InvalidOperation:
        return None
    if not d.is_finite():
        return None
    q = d.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    return q if abs(q) < 1000000 else None


def test_display_labels(spark, root):
    def money(d):
        return f"{int(decimal.Decimal(d).quantize(decimal.Decimal('1'), rounding=decimal.ROUND_HALF_UP)):,}"
    want = {}
    for r in model.rows(root, "serving_events"):
        d = r["event_date"]
        label = f"{d.strftime('%a, %b')} {d.day} {d.year}"
        if r["start_time"]:
            t = dt.datetime.strptime(r["start_time"], "%H:%M:%S")
            label += f" @ {t.hour % 12 or 12}:{t.minute:02d} {'AM' if t.hour < 12 else 'PM'}"
        if r["is_free"]:
            price = "FREE ENTRY"
        else:
            low = r["price_min"] or decimal.Decimal(0)
            price = "SGD $" + money(low)
            high = r["price_max"]
            if high is not None and high != 0 and high > low:
                price += " - $" + money(high)
        want[r["event_id"]] = (label, price, r["venue_name"] or "TBA")
    got = {r["event_id"]: (r["date_label"], r["price_label"], r["venue_label"])
           for r in S.display_labels(spark, root).collect()}
    assert got == want


def test_clean_slugs_reuse_the_venue_that_has_them(spark):
    # Posts made up for the test.
    names = [" Velvet Hall! ", "velvet hall", "Blue Room", "音楽堂", "Blue-Room"]
    posts = spark.createDataFrame([(i, json.dumps({"venue_id": "other", "new_venue_name": name})) for i, name in enumerate(names)],
                                  "id long, raw_form_data string")
    venues = spark.createDataFrame([(7, "Blue-room")], "venue_id long, venue_slug string")
    reg = FM.register_venues(posts, venues, 7, F.current_timestamp(), clean_slugs=True)
    slugs = {r["venue_id"]: r["venue_slug"] for r in reg.venues.collect()}
    assert slugs[8] == "velvet-hall" and len(slugs) == 2 and len(slugs[9]) == 12
    assert {r["id"]: r["venue_id"] for r in reg.post_venue.collect()} == {0: 8, 1: 8, 2: 7, 3: 9, 4: 7}
    assert reg.rejected.count() == 0
