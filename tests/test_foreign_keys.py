"""The foreign key check writes every row either as valid or as an orphan."""

import os

from marquee.operators.validate import with_parents
from marquee.plans import serving


def test_valid_rows_are_those_without_a_broken_reference(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    broken = {tuple(r) for r in serving.check_foreign_keys(spark, root).collect()}
    for name, keys in {"listings": {"venue": "venue_id"}, "listing_genres": {"event": "event_id", "genre": "genre_id"},
                       "listing_artists": {"event": "event_id", "artist": "artist_id"}}.items():
        rows = spark.read.parquet(f"{root}/{name}.parquet").select("event_id", *(set(keys.values()) - {"event_id"})).collect()
        expected = [r for r in rows if not any((name, r["event_id"], missing, r[key]) in broken for missing, key in keys.items())]
        written = spark.table(f"valid_{name}").select(*rows[0].__fields__).collect()
        assert sorted(map(repr, written)) == sorted(map(repr, expected))


def test_rows_need_every_parent(spark):
    links = spark.createDataFrame([(1, 10), (1, 10), (1, 99), (7, 10), (None, 10), (2, None)], "event_id long, genre_id long")
    events = spark.createDataFrame([(1,), (1,), (2,), (None,)], "event_id long")
    genres = spark.createDataFrame([(10, "x"), (None, "y")], "genre_id long, event_id string")
    assert [tuple(r) for r in with_parents(links, {"event_id": events, "genre_id": genres}).collect()] == [(1, 10), (1, 10)]
