"""Cleaning, archiving and reconciling jobs against their reference SQL, and what they write."""

import os

import pytest
from pyspark.sql import functions as F

from marquee.config import WAREHOUSE_KEY
from marquee.functions import columns as C
from marquee.operators import cleanup as CL
from marquee.plans import archive, cleanup
from marquee.plans.context import context


@pytest.fixture
def own_warehouse(spark, tmp_path):
    """A warehouse folder that only this test writes to."""
    before = spark.conf.get(WAREHOUSE_KEY)
    spark.conf.set(WAREHOUSE_KEY, f"{tmp_path}/warehouse")
    yield f"{tmp_path}/warehouse"
    spark.conf.set(WAREHOUSE_KEY, before)


def test_merging_venues_again_changes_nothing(spark, sf001, own_warehouse):
    first = cleanup.merge_duplicate_venues(spark, sf001).drop("absorbed_count").collect()
    merged = {r["venue_id"]: r["kept_id"] for r in spark.table("merged_venues").collect()}
    assert merged and not {r["venue_id"] for r in spark.table("venues").collect()} & set(merged)
    # The output folder comes first, so the second run starts from what the first one wrote.
    again = cleanup.merge_duplicate_venues(spark, f"{own_warehouse},{sf001}")
    assert again.where("absorbed_count > 0").isEmpty() and sorted(again.drop("absorbed_count").collect()) == sorted(first)
    assert spark.table("merged_venues").isEmpty()


def test_name_key_ignores_case_accents_and_outer_spaces(spark):
    names = [" Café Zoë ", "CAFE ZOE", "café zoë", "Cafe  Zoe"]
    keys = [r[0] for r in spark.createDataFrame([(n,) for n in names], "n string").select(C.name_key(F.col("n"))).collect()]
    assert keys[0] == keys[1] == keys[2] == "cafe zoe" and keys[3] == "cafe  zoe"


def test_children_of_a_deleted_genre_lose_their_parent(spark):
    genres = spark.createDataFrame([(1, "A", None), (2, "B", 1), (3, "C", 2), (4, "D", None)], "genre_id int, genre_name string, parent_genre_id int")
    left = CL.without_genres(genres, spark.createDataFrame([(1,), (4,)], "genre_id int"))
    assert {r["genre_id"]: r["parent_genre_id"] for r in left.collect()} == {2: None, 3: 2}


def test_archiving_survives_a_stop_between_its_steps(spark, sf001, own_warehouse, monkeypatch):
    ctx = context(spark, sf001)
    whole = {name: sorted(getattr(ctx.tables, name).collect()) for name in archive.ARRIVAL}

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr("marquee.sources.warehouse.Warehouse.replace", stop)
        with pytest.raises(InterruptedError):
            archive.archive_bronze(spark, sf001, 60)
    inventories = [sorted(archive.archive_bronze(spark, root, 60).collect()) for root in (sf001, sf001, f"{own_warehouse},{sf001}")]
    assert inventories[0] == inventories[1] == inventories[2]
    for name, rows in whole.items():
        live, kept = spark.table(name).collect(), archive.read_archive(ctx, name).drop("archive_day").collect()
        assert kept and sorted([*live, *kept]) == rows
