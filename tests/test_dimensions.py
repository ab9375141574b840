"""The dimension loader: round trip of the shipped dimensions, and slug rules on made-up rows."""

import datetime as dt
import hashlib
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marquee.operators.dimensions import DIMENSIONS, VENUE_DETAILS, clean_slug, load_dimension
from marquee.plans import dimensions


def test_reloading_dimensions_keeps_names_slugs_and_order(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    for kind, dim in DIMENSIONS.items():
        table = spark.read.parquet(os.path.join(root, f"{kind}.parquet"))
        rows = table.withColumn("n", F.col(dim.key).cast("bigint")).drop(dim.key)
        loaded, rejected = load_dimension(table.where("false"), rows, kind, F.lit(None).cast("timestamp_ntz"), "n")
        source = sorted(table.collect(), key=lambda r: r[dim.key])
        mine = sorted(loaded.collect(), key=lambda r: r[dim.key])
        assert [r[dim.key] for r in mine] == list(range(1, len(source) + 1)) and rejected.isEmpty()
        assert [(r["input_order"], r[dim.name], r[dim.slug]) for r in mine] == [(s[dim.key], s[dim.name], s[dim.slug]) for s in source]


def plain_load(root):
    """What becomes of each offered row, one after another: row id -> (id, slug, reason)."""
    taken, next_id, found = {}, {}, {}
    for kind, dim in DIMENSIONS.items():
        stored = pq.read_table(os.path.join(root, f"{kind}.parquet")).to_pylist()
        taken[kind], next_id[kind] = {r[dim.slug].lower() for r in stored}, max(r[dim.key] for r in stored) + 1
    for row in sorted(pq.read_table(os.path.join(root, "dimension_feed.parquet")).to_pylist(), key=lambda r: r["row_id"]):
        kind = row["kind"] + "s"
        if kind not in DIMENSIONS:
            found[row["row_id"]] = (None, row["slug"], "unknown_kind")
            continue
        name, most = row["name"] or "", 100 if kind == "genres" else 255
        slug = (row["slug"] or re.sub("[^a-z0-9]+", "-", name.strip(" ").lower()).strip("-")
                or hashlib.md5(name.strip(" ").encode()).hexdigest()[:12]).lower()
        reason = ("missing" if not name.strip(" ") else "long" if max(len(name), len(slug)) > most
                  else "type" if kind == "venues" and row["venue_type"] not in (None, "club", "bar", "concert_hall", "outdoor", "gallery", "other")
                  else "capacity" if (row["capacity"] or 0) < 0 else "slug" if slug in taken[kind] else None)
        if reason is None:
            taken[kind].add(slug)
            next_id[kind] += 1
        found[row["row_id"]] = (None if reason else next_id[kind] - 1, slug, reason)
    return found


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_every_offered_row_is_loaded_or_rejected(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    expected = plain_load(root)
    got = {r["row_id"]: r for r in dimensions.load_dimensions(spark, root).collect()}
    assert set(got) == set(expected)
    for row_id, (new_id, slug, reason) in expected.items():
        assert got[row_id]["dimension_id"] == new_id and (reason or "") in (got[row_id]["reason"] or ""), (row_id, got[row_id], reason)
        assert reason == "missing" or got[row_id]["slug"] == slug
        assert bool(reason) == bool(got[row_id]["reason"])


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_venue_versions(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    fates, versions = plain_load(root), {}
    for row in sorted(pq.read_table(os.path.join(root, "venues.parquet")).to_pylist(), key=lambda r: r["venue_id"]):
        versions[row["venue_slug"].lower()] = [(None, [row[c] for c in VENUE_DETAILS])]
    for row in sorted(pq.read_table(os.path.join(root, "dimension_feed.parquet")).to_pylist(), key=lambda r: r["row_id"]):
        _, slug, reason = fates[row["row_id"]]
        if row["kind"] != "venue" or reason not in (None, "slug"):
            continue
        held = versions.setdefault(slug, [])
        before = held[-1][1] if held else [None] * 5 + ["other"]
        now = [old if row[c] is None else row[c] for c, old in zip(["name", *VENUE_DETAILS[1:]], before)]
        if not held or now != before:
            held.append((row["row_id"], now))
    expected = {(slug, n): (row_id, n == len(held), *now) for slug, held in versions.items() for n, (row_id, now) in enumerate(held, 1)}
    assert {tuple(r)[:2]: tuple(r)[2:] for r in dimensions.version_venues(spark, root).collect()} == expected
    current = {r["venue_slug"].lower(): [r[c] for c in VENUE_DETAILS] for r in spark.table("venues").collect()}
    assert current == {slug: held[-1][1] for slug, held in versions.items()}


def test_first_row_per_slug_wins_and_defaults_apply(spark):
    # Made-up venue rows for the test: two share a derived slug, one repeats an existing slug.
    existing = spark.createDataFrame(
        [(7, "Old Hall", "old-hall", None, None, None, None, None, True, None, None)],
        "venue_id bigint, venue_name string, venue_slug string, address string, postal_code string, "
        "google_maps_url string, capacity bigint, venue_type string, is_active boolean, "
        "created_at timestamp_ntz, updated_at timestamp_ntz")
    rows = spark.createDataFrame(
        [(1, "  The Vault ", None), (2, "the vault", None), (3, "Old Hall", None), (4, "Attic", "attic-2")],
        "n bigint, venue_name string, venue_slug string")
    now = F.lit(dt.datetime(2026, 2, 1, 12)).cast("timestamp_ntz")
    loaded, rejected = load_dimension(existing, rows, "venues", now, "n")
    got = {r["venue_slug"]: (r["venue_id"], r["venue_name"], r["is_active"], r["venue_type"])
           for r in loaded.collect()}
    assert got == {"the-vault": (8, "  The Vault ", True, "other"), "attic-2": (9, "Attic", True, "other")}
    assert sorted((r["n"], r["reason"]) for r in rejected.collect()) == [(2, "repeated_slug"), (3, "slug_exists")]


def test_every_row_is_loaded_or_rejected(spark):
    # Made-up artist rows: other scripts, missing and blank names, a repeated slug.
    existing = spark.createDataFrame([], "artist_id bigint, artist_name string, artist_slug string, is_active boolean")
    rows = spark.createDataFrame([(1, "東京", None), (2, None, "given"), (3, "  ", None), (4, "Ann", None), (5, "ann", None), (6, "Москва", "")],
                                 "n bigint, artist_name string, artist_slug string")
    loaded, rejected = load_dimension(existing, rows, "artists", F.lit(None).cast("timestamp_ntz"), "n")
    slugs = {r["input_order"]: r["artist_slug"] for r in loaded.collect()}
    assert set(slugs) == {1, 4, 6} and all(slugs.values()) and len(set(slugs.values())) == 3
    assert sorted((r["n"], r["reason"]) for r in rejected.collect()) == [(2, "missing_name"), (3, "missing_name"), (5, "repeated_slug")]


def test_clean_slug(spark):
    df = spark.createDataFrame([(" Zouk  Singapore! ",), ("--A&B--",)], "name string")
    assert [r[0] for r in df.select(clean_slug(F.col("name"))).collect()] == ["zouk-singapore", "a-b"]


def test_starter_genres_fill_an_empty_table_once(spark, tmp_path):
    shipped = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "genres.parquet"))
    shipped.where("false").write.parquet(f"{tmp_path}/empty/genres.parquet")
    first = dimensions.seed_genres(spark, f"{tmp_path}/empty")
    rows = {r["genre_id"]: (r["genre_slug"], r["sort_order"], r["is_active"]) for r in first.collect()}
    assert len(rows) == 31 and rows[4] == ("drum-and-bass", 4, True) and rows[31] == ("other", 999, True)
    first.write.parquet(f"{tmp_path}/filled/genres.parquet")
    assert dimensions.seed_genres(spark, f"{tmp_path}/filled").count() == 31
