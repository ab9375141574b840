"""Sharding by a hierarchical weighted hash tree.

A document descends from region to rack to shard. At each level every child draws an exponential
number from the document's id and the child's name, with the child's weight as its rate, and the
lowest draw wins. Each child thus gets its share by weight, and a change of weights moves only
documents into or out of the subtrees whose weights changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARDS_PER_RACK, RACKS_PER_REGION = 5, 4


def tree(shards: int, planned: int, weights: dict[int, float] | None = None) -> dict[int, dict[int, dict[int, float]]]:
    """Weights as region -> rack -> shard, 1 where ``weights`` has none. The ``planned`` first shards fill regions and racks in turn.

    Each later shard opens a region of its own. Its draw is the only new one, so documents move
    into that shard alone."""
    regions: dict[int, dict[int, dict[int, float]]] = {}
    for shard in range(shards):
        rack = shard // SHARDS_PER_RACK if shard < planned else -shard
        region = rack // RACKS_PER_REGION if shard < planned else -shard
        regions.setdefault(region, {}).setdefault(rack, {})[shard] = float((weights or {}).get(shard, 1))
    return regions


def weight(node: dict | float) -> float:
    return sum(map(weight, node.values())) if isinstance(node, dict) else node


def children(nodes: dict) -> Column:
    """The nodes below one node as an array of (name, weight)."""
    return F.array(*(F.struct(F.lit(name).alias("name"), F.lit(weight(node)).alias("weight")) for name, node in nodes.items()))


def draw(key: Column, level: str, nodes: Column) -> Column:
    """Name of the node with the lowest exponential draw."""
    def one(node: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(level), node["name"]), 11) + 1) / F.lit(float((1 << 53) + 1))
        return F.struct((-F.log(uniform) / node["weight"]).alias("draw"), node["name"].alias("name"))

    return F.array_min(F.transform(nodes, one))["name"]


def descend(key: Column, regions: dict[int, dict[int, dict[int, float]]]) -> Column:
    """The shard that a row's ``key`` reaches."""
    def below(parents: dict[int, dict]) -> Column:
        return F.create_map(*(x for name, nodes in parents.items() for x in (F.lit(name), children(nodes))))

    racks = {name: shards for nodes in regions.values() for name, shards in nodes.items()}
    region = draw(key, "region", children(regions))
    rack = draw(key, "rack", F.element_at(below(regions), region))
    return draw(key, "shard", F.element_at(below(racks), rack))


def assign_shards(docs: DataFrame, shards: int = 40, planned: int | None = None, weights: dict[int, float] | None = None) -> DataFrame:
    """Put every document of ``docs`` (doc_id, text) into a shard decided by its id and the number of shards.

    Returns doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, law, shard, slot (numbered
    from 0 in each shard) and grown_shard, the shard it would have with one more. ``planned`` is the
    number of shards that the tree was first laid out for (default: the full regions in ``shards``);
    keep it when adding shards. ``weights`` (above 0) gives shards a larger or smaller share than 1; a change
    moves documents only into or out of the region, rack and shard it is in. A null text has no bytes; documents without an id share a shard; repeated rows get slots of their own. Other columns
    are ignored."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    full = SHARDS_PER_RACK * RACKS_PER_REGION
    planned = shards // full * full if planned is None else planned
    rows = rows.withColumns({"shard": descend(F.col("doc_id"), tree(shards, planned, weights)),
                             "grown_shard": descend(F.col("doc_id"), tree(shards + 1, planned, weights))})
    # Numbered in two steps, so that no task gets a whole shard: within buckets, then across their counts.
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(buckets)).cast("int"))
    sizes = rows.groupBy("shard", "bucket").agg(F.count("*").alias("bucket_rows"))
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("shard", "bucket", F.coalesce(F.sum("bucket_rows").over(earlier), F.lit(0)).alias("base"))
    inside = Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32")
    return (rows.withColumn("place", F.row_number().over(inside) - 1).join(bases, ["shard", "bucket"])
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", (F.col("base") + F.col("place")).alias("slot"),
                    "grown_shard"))
