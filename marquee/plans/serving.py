"""Listing, statistics and moderation-screen jobs over the warehouse tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import reports as R
from marquee.operators import rollups as U
from marquee.operators import validate as V
from marquee.plans.context import context

# The venue page shown by ``venue_events`` when no venue is given.
DEFAULT_VENUE_ID = 100001


def live_events(spark: SparkSession, root: str) -> DataFrame:
    """The live serving view: every serving row from seven days before ``as_of`` on."""
    ctx = context(spark, root)
    return R.live_events(ctx.tables.serving_events, ctx.as_of).select(*U.SERVING_COLUMNS)


def upcoming_events(spark: SparkSession, root: str) -> DataFrame:
    """Home page listing: the first 50 events of the coming week."""
    ctx = context(spark, root)
    return R.upcoming_events(ctx.tables.serving_events, ctx.as_of)


def free_events(spark: SparkSession, root: str) -> DataFrame:
    """The first 20 upcoming free events."""
    ctx = context(spark, root)
    return R.free_events(ctx.tables.serving_events, ctx.as_of)


def venue_events(spark: SparkSession, root: str, venue_id: int = DEFAULT_VENUE_ID) -> DataFrame:
    """One venue's page: its serving events from ``as_of`` on."""
    ctx = context(spark, root)
    return R.venue_events(ctx.tables.serving_events, venue_id, ctx.as_of)


def genre_stats(spark: SparkSession, root: str) -> DataFrame:
    """Genre popularity table (upcoming serving events per genre); replaces the stored table."""
    ctx = context(spark, root)
    t = ctx.tables
    stats = R.genre_stats(t.serving_events, t.listing_genres, t.genres, ctx.as_of, ctx.now)
    return ctx.out.replace(stats, "genre_stats")


def popular_genres(spark: SparkSession, root: str) -> DataFrame:
    """Home page sidebar: the ten genres with the most upcoming events."""
    ctx = context(spark, root)
    t = ctx.tables
    return R.popular_genres(R.genre_stats(t.serving_events, t.listing_genres, t.genres, ctx.as_of, ctx.now))


def venue_stats(spark: SparkSession, root: str) -> DataFrame:
    """Venue statistics table (upcoming events and latest date per venue); replaces the stored table."""
    ctx = context(spark, root)
    stats = R.venue_stats(ctx.tables.serving_events, ctx.tables.venues, ctx.as_of, ctx.now)
    return ctx.out.replace(stats, "venue_stats")


def serving_date_span(spark: SparkSession, root: str) -> DataFrame:
    """Retention check of the live serving rows."""
    ctx = context(spark, root)
    return R.serving_date_span(ctx.tables.serving_events, ctx.as_of)


def status_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard counts per moderation status plus the serving table's size."""
    t = context(spark, root).tables
    return R.status_metrics(t.listings, t.serving_events)


def status_date_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per moderation status: listing count and date range."""
    return R.status_date_summary(context(spark, root).tables.listings)


def quality_assertions(spark: SparkSession, root: str) -> DataFrame:
    """Data-quality assertions over the listing store."""
    ctx = context(spark, root)
    return R.quality_assertions(ctx.tables.listings, ctx.tables.listing_genres, ctx.as_of)


def active_venues(spark: SparkSession, root: str) -> DataFrame:
    """Venue choices for the submission form."""
    return R.active_venues(context(spark, root).tables.venues)


def pending_queue(spark: SparkSession, root: str) -> DataFrame:
    """Moderation queue: the 50 newest pending listings with their venue."""
    t = context(spark, root).tables
    return R.pending_queue(t.listings, t.venues)


def quarantine_queue(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine queue: the 20 newest quarantined listings."""
    return R.quarantine_queue(context(spark, root).tables.listings)


def lookup_events(spark: SparkSession, root: str, status: str = "quarantined") -> DataFrame:
    """Listing rows with one moderation status."""
    return R.lookup_events(context(spark, root).tables.listings, status=status)


def display_labels(spark: SparkSession, root: str) -> DataFrame:
    """Export-ready date, price and venue labels for every serving row."""
    return R.display_labels(context(spark, root).tables.serving_events)


def moderation_labels(spark: SparkSession, root: str) -> DataFrame:
    """Event date, source and arrival of every listing as moderators read them."""
    return R.moderation_labels(context(spark, root).tables.listings)


def events_with_venue(spark: SparkSession, root: str) -> DataFrame:
    """Listings of every status joined to their venue."""
    t = context(spark, root).tables
    return U.events_with_venue(t.listings, t.venues)


def events_with_genres(spark: SparkSession, root: str) -> DataFrame:
    """Every listing with its sorted genre names."""
    t = context(spark, root).tables
    return U.events_with_genres(t.listings, t.listing_genres, t.genres)


def event_genre_detail(spark: SparkSession, root: str, status: str = "pending",
                       first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Genre links with names for the listings an admin inspects: by default the pending
    listings of the month starting at ``as_of``."""
    ctx = context(spark, root)
    first = first or ctx.as_of
    last = last or (dt.date(first.year + (first.month == 12), first.month % 12 + 1, 1) - dt.timedelta(days=1))
    chosen = ctx.tables.listings.where((F.col("status") == status)
                                       & F.col("event_date").between(F.lit(first), F.lit(last)))
    return U.event_genre_detail(ctx.tables.listing_genres, ctx.tables.genres, chosen)


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Broken references of the listing store and its bridges; orphans and valid rows are written apart."""
    ctx = context(spark, root)
    t = ctx.tables
    broken = V.check_foreign_keys(t.listings, t.listing_genres, t.listing_artists, t.venues, t.genres, t.artists)
    ctx.out.replace(V.with_parents(t.listings, {"venue_id": t.venues}), "valid_listings")
    ctx.out.replace(V.with_parents(t.listing_genres, {"event_id": t.listings, "genre_id": t.genres}), "valid_listing_genres")
    ctx.out.replace(V.with_parents(t.listing_artists, {"event_id": t.listings, "artist_id": t.artists}), "valid_listing_artists")
    return ctx.out.replace(broken, "foreign_key_orphans")


def genre_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per listing: genre count and names, joined for display and for search."""
    t = context(spark, root).tables
    return U.genre_rollup(t.listing_genres, t.genres)


def lineup_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per listing: the artist lineup in performance order and the headliner count."""
    t = context(spark, root).tables
    return U.lineup_rollup(t.listing_artists, t.artists)


def denormalize_serving(spark: SparkSession, root: str) -> DataFrame:
    """The full serving row of every published listing that has a venue, all dates."""
    t = context(spark, root).tables
    published = t.listings.where(F.col("status") == "published")
    rows = U.denormalize(published, t.venues, U.genre_rollup(t.listing_genres, t.genres),
                         U.lineup_rollup(t.listing_artists, t.artists))
    return rows.select("event_id", "uid", "event_name", "event_date", "venue_id", "venue_name", "venue_slug",
                       "venue_address", "google_maps_url", "start_time", "price_min", "is_free", "genre_count",
                       "genres_concat", "genres_fulltext", "artists_concat", "artists_fulltext", "search_tags",
                       "published_at")


def match_genres(spark: SparkSession, root: str) -> DataFrame:
    """Genre pairs named in listings' comma lists that the bridge lacks; added to the bridge."""
    ctx = context(spark, root)
    t = ctx.tables
    added = ctx.out.replace(U.match_genres(t.listings, t.genres, t.listing_genres), "matched_genre_pairs")
    bridge = t.listing_genres.select("event_id", "genre_id", "is_primary").unionByName(added)
    ctx.out.replace(bridge, "listing_genres")
    return added
