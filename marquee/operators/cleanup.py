"""Cleaning up dimensions: venues entered more than once, and retired rows that nothing needs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import columns as C
from marquee.operators.dimensions import DIMENSIONS
from marquee.operators.merge import LISTING_COLUMNS


@dataclass
class VenueMerge:
    venues: DataFrame            # without the duplicates
    merged: DataFrame            # venue_id of each duplicate, kept_id that it became
    listings: DataFrame
    listing_genres: DataFrame
    listing_artists: DataFrame
    absorbed: DataFrame          # event_id of each removed listing, kept_id that it went into


def duplicate_venues(venues: DataFrame) -> DataFrame:
    """``venue_id, kept_id`` of every venue whose name a venue with a lower id has, too."""
    named = venues.select("venue_id", C.name_key(F.col("venue_name")).alias("_key"))
    kept = named.groupBy("_key").agg(F.min("venue_id").alias("kept_id"))
    return named.join(kept, "_key").where("venue_id <> kept_id").select("venue_id", "kept_id")


def _move_links(bridge: DataFrame, absorbed: DataFrame, key: str, fresh: dict[str, Column]) -> DataFrame:
    """The bridge with the links of absorbed listings on the listing that stays, if that lacks them.

    Added links take the values in ``fresh``: the kept listing's own lead genre and lineup order stay."""
    own = bridge.join(absorbed.select("event_id"), "event_id", "left_anti").select(*bridge.columns)
    added = (bridge.select("event_id", key).join(absorbed, "event_id").select(F.col("kept_id").alias("event_id"), key).distinct()
             .join(own.select("event_id", key), ["event_id", key], "left_anti").withColumns(fresh))
    return own.unionByName(added.select(*bridge.columns))


def merge_venues(venues: DataFrame, merged: DataFrame, listings: DataFrame, listing_genres: DataFrame,
                 listing_artists: DataFrame) -> VenueMerge:
    """Replace each duplicate venue (``merged``, see ``duplicate_venues``) by the one that stays.

    Moved listings get a new ``uid``.  Of listings that now share one, a published one stays before any
    other, then the lowest id; it takes over the genres and artists that it lacks."""
    moved = listings.join(merged, "venue_id", "left")
    moves = F.col("kept_id").isNotNull()
    moved = (moved.withColumn("uid", F.when(moves, C.event_uid(F.col("kept_id"), F.col("event_date"), F.col("start_time"))).otherwise(F.col("uid")))
             .withColumn("venue_id", F.coalesce("kept_id", "venue_id")).select(*LISTING_COLUMNS))
    rank = F.struct((F.col("status") != "published").alias("later"), F.col("event_id"))
    stays = moved.groupBy("uid").agg(F.min(rank)["event_id"].alias("kept_id"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    absorbed = moved.select("event_id", "uid").join(stays, "uid").where("event_id <> kept_id").select("event_id", "kept_id")
    return VenueMerge(
        venues.join(merged.select("venue_id"), "venue_id", "left_anti").select(*venues.columns), merged,
        moved.join(absorbed.select("event_id"), "event_id", "left_anti").select(*LISTING_COLUMNS),
        _move_links(listing_genres, absorbed, "genre_id", {"is_primary": F.lit(False)}),
        _move_links(listing_artists, absorbed, "artist_id", {"performance_order": F.lit(None).cast("int"), "is_headliner": F.lit(False)}),
        absorbed)


def retired_rows(dimension: DataFrame, kind: str, references: DataFrame) -> DataFrame:
    """Every inactive row of a dimension, how many rows of ``references`` name it, and whether it can go."""
    dim = DIMENSIONS[kind]
    counts = references.groupBy(dim.key).agg(F.count(F.lit(1)).alias("n"))
    return (dimension.where("not is_active").join(counts, dim.key, "left")
            .select(F.lit(kind.rstrip("s")).alias("kind"), F.col(dim.key).cast("bigint").alias("dimension_id"), F.col(dim.name).alias("name"),
                    F.coalesce("n", F.lit(0)).alias("reference_count"), F.col("n").isNull().alias("deleted")))


def without_genres(genres: DataFrame, deleted: DataFrame) -> DataFrame:
    """Genres without the ``deleted`` ones (``genre_id``), whose children lose their parent."""
    gone = deleted.select(F.col("genre_id").alias("parent_genre_id"), F.lit(True).alias("_gone"))
    return (genres.join(deleted, "genre_id", "left_anti").join(gone, "parent_genre_id", "left")
            .withColumn("parent_genre_id", F.when(F.col("_gone").isNull(), F.col("parent_genre_id"))).select(*genres.columns))


def reconcile(serving: DataFrame, rebuilt: DataFrame, expired_before: Column, compared: list[str]) -> DataFrame:
    """Events on which the serving table and its rebuilt version differ, and in which columns."""
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select("event_id", F.struct("event_date", *[c for c in compared if c != "event_date"]).alias(name))

    both = side(serving, "held").join(side(rebuilt, "due"), "event_id", "full_outer")
    changed = F.array_compact(F.array(*[F.when(~F.col(f"held.{c}").eqNullSafe(F.col(f"due.{c}")), F.lit(c)) for c in compared]))
    issue = (F.when(F.col("held").isNull(), "missing")
             .when(F.col("due").isNull(), F.when(F.col("held.event_date") < expired_before, "expired").otherwise("withdrawn"))
             .when(F.size(changed) > 0, "outdated"))
    return (both.select("event_id", issue.alias("issue"), F.when(issue == "outdated", changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
            .where("issue is not null"))
