"""Dense id assignment against plain enumeration of the sorted keys."""

import random

import pytest
from pyspark.sql import functions as F

from marquee.operators import ids as I


def enumerate_sorted(keys, base):
    return {k: base + i + 1 for i, k in enumerate(sorted(keys))}


@pytest.mark.parametrize("partitions", ["1", "3", "17"])
@pytest.mark.parametrize("spread", [1, 1_000_003])
def test_ids_follow_the_order(spark, spread, partitions):
    """Dense and sparse keys, over any number of partitions."""
    rng = random.Random(7)
    keys = [k * spread for k in rng.sample(range(5_000), 3_000)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = I.assign_ids(spark.createDataFrame([(k,) for k in keys], "k bigint"), [F.col("k")], 100, id_col="id").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert {r["k"]: r["id"] for r in got} == enumerate_sorted(keys, 100)


def test_text_keys_with_one_hot_prefix(spark):
    """Names that nearly all begin alike, as venue names do."""
    names = [f"The {i:05d}" for i in range(4_000)] + ["A", "Zoo", "the end"]
    got = I.assign_ids(spark.createDataFrame([(n,) for n in names], "k string"), [F.col("k")], 0, id_col="id").collect()
    assert {r["k"]: r["id"] for r in got} == enumerate_sorted(names, 0)


def test_ids_with_negative_and_repeated_first_keys(spark):
    rows = [(b, k) for b in (-3, -1, 0, 2) for k in (5, 1, 3)]
    got = I.assign_ids(spark.createDataFrame(rows, "b bigint, k bigint"), [F.col("b"), F.col("k")], 0, id_col="id").collect()
    assert {(r["b"], r["k"]): r["id"] for r in got} == enumerate_sorted(rows, 0)
