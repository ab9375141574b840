"""What the scraped records say beyond the listing store, which keeps only the last of them.

All functions take the valid records of the scrape ingest (typed fields with ``uid``, ``source_id`` and
``position``), which apply in the order of run id, then position.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators import ids as I
from marquee.operators import merge as M

# Details whose change begins a new version of a listing, in the order they are reported.
VERSIONED = ["event_name", "end_time", "price_min", "price_max", "is_free", "description", "age_restriction",
             "ticket_url"]


def record_order() -> Column:
    return F.struct("source_id", "position")


def differing(columns: list[str], left: str, right: str) -> Column:
    """Names of the columns whose values differ between two structs; two NULLs are equal."""
    return F.array_compact(F.array(*[F.when(~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")), F.lit(c))
                                     for c in columns]))


def listing_history(valid: DataFrame) -> DataFrame:
    """One row per version of each listing's details.

    A record that differs from the one before it begins a version, also when old values return.  A
    listing's records are sorted in one task, but never held in memory together."""
    in_order = Window.partitionBy("uid").orderBy("source_id", "position")
    details = valid.select("uid", "source_id", "position", F.struct(*VERSIONED).alias("now"))
    compared = details.withColumn("before", F.lag("now").over(in_order))
    changed = F.when(F.col("before").isNotNull(), differing(VERSIONED, "now", "before"))
    begins = F.when(F.col("changed").isNull() | (F.size("changed") > 0), 1).otherwise(0)
    versions = compared.withColumn("changed", changed).withColumn("version", F.sum(begins).over(in_order).cast("int"))
    first = F.min_by(F.struct("changed", "now"), record_order())
    rows = versions.groupBy("uid", "version").agg(
        F.min("source_id").alias("first_source_id"), F.max("source_id").alias("last_source_id"),
        F.count(F.lit(1)).alias("record_count"), first.alias("first"))
    return rows.select("uid", "version", "first_source_id", "last_source_id", "record_count",
                       F.coalesce("first.changed", F.array().cast("array<string>")).alias("changed_fields"),
                       *[f"first.now.{c}" for c in ("event_name", "price_min", "price_max", "is_free")])


def compare_scrapers(valid: DataFrame) -> DataFrame:
    """Per pair of scraper sources, on how many shared listings their last records disagree.

    ``valid`` also has ``scraper_source``.  A listing meets itself once for each pair of sources that
    report it, never once for each pair of records."""
    fields = ["event_name", "end_time", "price_min", "price_max", "age_restriction"]
    last = (valid.groupBy("scraper_source", "uid")
            .agg(F.max(record_order()).alias("at"), F.max_by(F.struct(*fields), record_order()).alias("says")))
    a, b = (last.select("uid", *[F.col(c).alias(f"{side}_{c}") for c in ("scraper_source", "at", "says")]) for side in "ab")
    shared = a.join(b, "uid").where("a_scraper_source < b_scraper_source").withColumn("differ", differing(fields, "a_says", "b_says"))

    def differs(*names: str) -> Column:
        return F.count_if(F.arrays_overlap("differ", F.array(*map(F.lit, names))))

    return (shared.groupBy(F.col("a_scraper_source").alias("source_a"), F.col("b_scraper_source").alias("source_b"))
            .agg(F.count(F.lit(1)).alias("shared_count"), differs("event_name").alias("name_differs"),
                 differs("end_time").alias("end_differs"), differs("price_min", "price_max").alias("price_differs"),
                 differs("age_restriction").alias("age_differs"), F.count_if(F.size("differ") > 0).alias("any_differs"),
                 F.count_if(F.col("a_at") > F.col("b_at")).alias("a_last_count")))


@dataclass
class Retraction:
    listings: DataFrame          # the listing store without the source
    listing_genres: DataFrame
    listing_artists: DataFrame
    touched: DataFrame           # event_id, uid, outcome of every listing that the source reported


def retract_source(valid: DataFrame, source: str, listings: DataFrame, listing_genres: DataFrame,
                   listing_artists: DataFrame, now: Column, materialize=M.identity) -> Retraction:
    """The store as if ``source`` had reported nothing, with the ids that listings got with it.

    ``valid`` also has ``scraper_source``.  A listing that the source reported is 'removed' if nothing
    else knows it, 'restored' if the source's record was the last one, and else 'kept'."""
    by_source = F.col("scraper_source").eqNullSafe(source)
    seen = materialize(valid.groupBy("uid").agg(
        F.min(record_order()).alias("first_seen"), F.bool_or(by_source).alias("touched"), F.bool_and(by_source).alias("alone"),
        F.max_by(by_source, record_order()).alias("last")))
    base = I.max_id(listings, "event_id")
    new_ids = M.number_new(seen.join(listings.select("uid"), "uid", "left_anti"), base)
    store, per_uid = M.merge_records(valid.where(~by_source), listings, now, base, materialize, new_ids=new_ids)
    genres = M.replace_bridge(listing_genres, per_uid, "genre_list", "genre_id", "int", ordered=False)
    artists = M.replace_bridge(listing_artists, per_uid, "artist_list", "artist_id", "bigint", ordered=True)
    known = listings.select("uid", F.col("event_id").alias("_old_id"))
    touched = seen.where("touched").join(known, "uid", "left").join(new_ids, "uid", "left")
    outcome = (F.when(F.col("_old_id").isNull() & F.col("alone"), "removed").when(F.col("last"), "restored").otherwise("kept"))
    return Retraction(store, genres, artists,
                      touched.select(F.coalesce("_old_id", "_new_id").alias("event_id"), "uid", outcome.alias("outcome")))
