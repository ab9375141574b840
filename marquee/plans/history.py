"""Jobs over the history of scraped records: listing versions, disagreeing sources, retracting a source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import history as H
from marquee.operators import merge as M
from marquee.plans.context import JobContext, context

# The source that test runs report under.
TEST_SOURCE = "staging_test_feed"


def valid_records(ctx: JobContext) -> DataFrame:
    """The records that the scrape ingest accepts, staged once, with their ``scraper_source``."""
    t = ctx.tables
    staged = ctx.out.replace(M.stage_scrape_records(t.scrape_runs), "staged_scrape_records")
    valid = M.validate_staged(staged, t.venues, t.genres, t.artists).where(F.size("violations") == 0)
    return valid.join(t.scrape_runs.select(F.col("id").alias("source_id"), "scraper_source"), "source_id")


def listing_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each listing's details that the scrapers reported, with what changed."""
    ctx = context(spark, root)
    return ctx.out.replace(H.listing_history(valid_records(ctx)), "listing_history")


def compare_scrapers(spark: SparkSession, root: str) -> DataFrame:
    """How far the scraper sources contradict each other on the listings they share."""
    return H.compare_scrapers(valid_records(context(spark, root)))


def retract_scraper(spark: SparkSession, root: str, source: str = TEST_SOURCE) -> DataFrame:
    """Undo what one scraper source did to the listing store; writes the corrected store and bridges."""
    ctx = context(spark, root)
    t, out = ctx.tables, ctx.out
    valid = out.replace(valid_records(ctx), "valid_scrape_records")
    steps = iter(("retraction_uids", "merged_records"))
    result = H.retract_source(valid, source, t.listings, t.listing_genres, t.listing_artists, ctx.now_col,
                              materialize=lambda df: out.replace(df, next(steps)))
    touched = out.replace(result.touched, "retracted_listings")
    listings = out.replace(result.listings, "listings")
    genres = out.replace(result.listing_genres, "listing_genres")
    artists = out.replace(result.listing_artists, "listing_artists")
    counts = [bridge.groupBy("event_id").agg(F.count(F.lit(1)).alias(name))
              for bridge, name in ((genres, "genre_count"), (artists, "artist_count"))]
    after = listings.select("event_id", "event_name", "price_min", "price_max", "is_free", "source_type", "source_id")
    return (touched.join(after, "event_id", "left").join(counts[0], "event_id", "left").join(counts[1], "event_id", "left")
            .fillna(0, ["genre_count", "artist_count"])
            .select("event_id", "uid", "outcome", "event_name", "price_min", "price_max", "is_free", "source_type", "source_id",
                    "genre_count", "artist_count"))
