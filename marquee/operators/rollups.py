"""Per-listing rollups and the joins that build the denormalized serving row.

The genre and lineup lists are grouped aggregates joined back to the listing
(instead of correlated subqueries per row).  A listing has a handful of genres
and artists, so sorting each listing's list inside the aggregate is bounded
work; the aggregates are partially combined before the shuffle on
``event_id``.  A hot artist (one appearing on many listings) only affects the
join to the artist dimension, where adaptive execution splits the skewed key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns of the serving table, in table order.
SERVING_COLUMNS = [
    "event_id", "uid", "event_name", "event_date", "venue_id", "venue_name", "venue_slug", "venue_address",
    "google_maps_url", "start_time", "end_time", "price_min", "price_max", "price_notes", "is_free",
    "description", "age_restriction", "ticket_url", "event_url", "fb_event_url", "image_url", "genre_count",
    "genres_concat", "genres_fulltext", "artists_concat", "artists_fulltext", "search_tags", "published_at",
    "updated_at"]


def _sorted_names(entries: Column) -> Column:
    """Names of a collected list of ``struct(sort keys..., name)`` in sort order."""
    return F.transform(F.sort_array(entries), lambda x: x["name"])


def genre_rollup(listing_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """Per listing with at least one known genre: ``genre_count``, names ordered by lower-case
    name then id joined by ', ' (``genres_concat``) and by ' ' (``genres_fulltext``)."""
    named = listing_genres.join(genres.select("genre_id", F.col("genre_name").alias("name")), "genre_id")
    rolled = named.groupBy("event_id").agg(
        F.count(F.lit(1)).cast("int").alias("genre_count"),
        _sorted_names(F.collect_list(F.struct(F.lower("name").alias("k"), F.col("genre_id"), F.col("name"))))
        .alias("_names"))
    return rolled.select("event_id", "genre_count", F.array_join("_names", ", ").alias("genres_concat"),
                         F.array_join("_names", " ").alias("genres_fulltext"))


def lineup_rollup(listing_artists: DataFrame, artists: DataFrame) -> DataFrame:
    """Per listing with at least one known artist: ``artist_count``, names by performance
    order (NULL first) then artist id, joined by ', ' and ' ', and the headliner count."""
    named = listing_artists.join(artists.select("artist_id", F.col("artist_name").alias("name")), "artist_id")
    rolled = named.groupBy("event_id").agg(
        F.count(F.lit(1)).cast("int").alias("artist_count"),
        _sorted_names(F.collect_list(F.struct(F.col("performance_order"), F.col("artist_id"), F.col("name"))))
        .alias("_names"),
        F.count_if(F.col("is_headliner")).cast("int").alias("headliners"))
    return rolled.select("event_id", "artist_count", F.array_join("_names", ", ").alias("artists_concat"),
                         F.array_join("_names", " ").alias("artists_fulltext"), "headliners")


def venue_columns(venues: DataFrame) -> DataFrame:
    return venues.select("venue_id", "venue_name", "venue_slug", F.col("address").alias("venue_address"),
                         "google_maps_url")


def denormalize(listings: DataFrame, venues: DataFrame, genre_roll: DataFrame, lineup_roll: DataFrame,
                now: Column | None = None) -> DataFrame:
    """Serving rows for ``listings`` with an existing venue (all 29 serving columns).

    No genres gives count 0 and NULL lists; ``search_tags`` joins name, venue, genre and
    artist text with single spaces, skipping NULLs.  ``published_at`` and ``updated_at``
    come from the listing, or ``now`` when given.
    """
    # The listing's own genre text is ignored: genre lists come from the bridge.
    rows = (listings.drop("genres_concat", "venue_name", "venue_slug", "venue_address", "google_maps_url")
            .join(venue_columns(venues), "venue_id")
            .join(genre_roll.select("event_id", "genre_count", "genres_concat", "genres_fulltext"),
                  "event_id", "left")
            .join(lineup_roll.select("event_id", "artists_concat", "artists_fulltext"), "event_id", "left"))
    stamp = {"published_at": F.col("published_at"), "updated_at": F.col("updated_at")}
    if now is not None:
        stamp = {"published_at": now, "updated_at": now}
    exprs = []
    for c in SERVING_COLUMNS:
        if c == "genre_count":
            e = F.coalesce(F.col("genre_count"), F.lit(0)).cast("int")
        elif c == "search_tags":
            e = F.concat_ws(" ", "event_name", "venue_name", "genres_fulltext", "artists_fulltext")
        elif c in stamp:
            e = stamp[c]
        else:
            e = F.col(c)
        exprs.append(e.alias(c))
    return rows.select(*exprs)


def events_with_venue(listings: DataFrame, venues: DataFrame) -> DataFrame:
    """Listings of every status joined to their venue (inner join; inactive venues included)."""
    return listings.join(venue_columns(venues), "venue_id").select(
        "event_id", "uid", "event_name", "event_date", "start_time", "end_time", "price_min", "price_max",
        "is_free", "description", "status", "venue_id", "venue_name", "venue_slug", "venue_address",
        "google_maps_url", "created_at", "published_at")


def events_with_genres(listings: DataFrame, listing_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """Every listing with its genre names sorted ignoring case and joined by ', ' (NULL if none)."""
    roll = genre_rollup(listing_genres, genres)
    return (listings.select("event_id", "event_name", "event_date", "status").join(roll, "event_id", "left")
            .select("event_id", "event_name", "event_date", "status", F.col("genres_concat").alias("genres")))


def event_genre_detail(listing_genres: DataFrame, genres: DataFrame, chosen: DataFrame) -> DataFrame:
    """Bridge rows with genre names for the chosen listings (``chosen`` has ``event_id``)."""
    return (listing_genres.join(chosen.select("event_id"), "event_id", "left_semi")
            .join(genres.select("genre_id", "genre_name"), "genre_id")
            .select("event_id", "genre_id", "genre_name", "is_primary"))


def match_genres(listings: DataFrame, genres: DataFrame, listing_genres: DataFrame,
                 multiword: bool = False) -> DataFrame:
    """Genre pairs named in the listings' comma lists that the bridge lacks (``is_primary`` false).

    Every space is removed from the list before splitting; genre names are compared as
    stored (ignoring case), so multi-word names never match unless ``multiword`` strips
    their spaces too.  The theta join on list membership becomes an equi-join on the
    exploded, lower-cased items.
    """
    items = (listings.where(F.col("genres_concat").isNotNull())
             .select("event_id", F.explode(F.split(F.replace(F.col("genres_concat"), F.lit(" "), F.lit("")),
                                                   ",")).alias("item"))
             .where(F.col("item") != "")
             .select("event_id", F.lower("item").alias("key")))
    name = F.col("genre_name")
    if multiword:
        name = F.replace(name, F.lit(" "), F.lit(""))
    vocab = genres.select("genre_id", F.lower(name).alias("key"))
    pairs = items.join(vocab, "key").select("event_id", "genre_id").distinct()
    return (pairs.join(listing_genres.select("event_id", "genre_id"), ["event_id", "genre_id"], "left_anti")
            .withColumn("is_primary", F.lit(False)))
