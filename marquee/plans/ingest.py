"""Bronze → Silver jobs: parse, validate and merge scraper runs; the flagship weekly listing.

``scrape_ingest`` is the batch job.  It parses every payload exactly once into a
staged Parquet table of typed records (so later steps read only the columns
they need), validates, merges by ``uid`` and writes the new listing store,
the two bridges and the rejects as fresh table versions.  Rerunning it on the
same inputs gives the same tables, so a stopped job is simply run again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import merge as M
from marquee.operators import reports as R
from marquee.operators import rollups as U
from marquee.operators import conform as CF
from marquee.operators import validate as V
from marquee.plans.context import JobContext, context
from marquee.sources import bronze as B

INGEST_COLUMNS = ["event_id", "uid", "venue_id", "event_date", "event_name", "start_time", "end_time",
                  "genres_concat", "price_min", "price_max", "is_free", "description", "age_restriction",
                  "ticket_url", "status", "source_type", "source_id"]


@dataclass
class ScrapeIngest:
    listings: DataFrame
    listing_genres: DataFrame
    listing_artists: DataFrame
    rejects: DataFrame
    counts: DataFrame


def scrape_ingest(ctx: JobContext, runs: DataFrame | None = None, max_overnight_hours: int = 0) -> ScrapeIngest:
    """Merge scraper runs (default: the whole ``scrape_runs`` table) into the listing store."""
    t, out = ctx.tables, ctx.out
    runs = t.scrape_runs if runs is None else runs
    staged = out.replace(M.stage_scrape_records(runs, max_overnight_hours), "staged_scrape_records")
    result = M.ingest_scrapes(staged, t.listings, t.listing_genres, t.listing_artists, t.venues, t.genres,
                              t.artists, ctx.now_col,
                              materialize=lambda df: out.replace(df, "merged_records"),
                              keep_unknown=lambda df: out.replace(df, "unknown_references"))
    rejects = out.replace(result.rejects, "scrape_rejects")
    listings = out.replace(result.listings, "listings")
    genres = out.replace(result.listing_genres, "listing_genres")
    artists = out.replace(result.listing_artists, "listing_artists")
    counts = M.ingest_counts(result.valid, result.per_uid)
    return ScrapeIngest(listings, genres, artists, rejects, counts)


def ingest_scrape_runs(spark: SparkSession, root: str) -> DataFrame:
    """Batch job: parse every scraper run, validate its records, and merge the valid ones
    idempotently into the listing store and both bridges; returns the new store."""
    return scrape_ingest(context(spark, root)).listings.select(*INGEST_COLUMNS)


def replace_listing_genres(spark: SparkSession, root: str) -> DataFrame:
    """The genre bridge after a scrape ingest (each touched listing takes its last non-empty list)."""
    return scrape_ingest(context(spark, root)).listing_genres.select("event_id", "genre_id", "is_primary")


def replace_listing_artists(spark: SparkSession, root: str) -> DataFrame:
    """The artist bridge after a scrape ingest (lineups in list order, first is headliner)."""
    return scrape_ingest(context(spark, root)).listing_artists.select(
        "event_id", "artist_id", "performance_order", "is_headliner")


def ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per scraper run: valid records processed, listings created, listings updated."""
    return scrape_ingest(context(spark, root)).counts


def weekly_listing(ctx: JobContext, days: int = 7, limit: int = 50) -> DataFrame:
    """Flagship: ingest raw runs, serve every merged listing that has a venue (as if published),
    write the serving rows partitioned by date, and take the week listing from them."""
    t = ctx.tables
    ingest = scrape_ingest(ctx)
    serving = U.denormalize(ingest.listings, t.venues, U.genre_rollup(ingest.listing_genres, t.genres),
                            U.lineup_rollup(ingest.listing_artists, t.artists))
    served = ctx.out.replace(serving, "serving_events_from_raw", partition_by=["event_date"])
    week = R.upcoming_events(served, ctx.as_of, days, limit)
    return week.select("rank", "event_id", "event_name", "venue_name", "venue_slug", "event_date", "start_time",
                       "genres_concat", "price_min", "price_max", "is_free", "ticket_url")


def weekly_listing_from_raw(spark: SparkSession, root: str) -> DataFrame:
    """Flagship end-to-end job from raw scraper runs to this week's listing."""
    return weekly_listing(context(spark, root))


def explode_scrape_runs(spark: SparkSession, root: str) -> DataFrame:
    """One row per payload element with its position and compact JSON text."""
    return B.explode_scrape_runs(context(spark, root).tables.scrape_runs)


def conform_scraped(spark: SparkSession, root: str) -> DataFrame:
    """Typed listing fields of every scraped record, with conversion errors."""
    conformed = CF.conform_scraped(B.scrape_records(context(spark, root).tables.scrape_runs))
    return conformed.select("source_id", "position", "venue_id", "event_date", "event_name", "start_time",
                            "end_time", "price_min", "price_max", "is_free", "description", "age_restriction",
                            "ticket_url", "source_type", "cast_errors")


def event_uid(spark: SparkSession, root: str) -> DataFrame:
    """The idempotency key of every scraped record with a usable venue id and date."""
    return CF.event_uids(B.scrape_records(context(spark, root).tables.scrape_runs))


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Column and CHECK-constraint violations of every payload element; valid and rejected
    elements are written apart, the latter with their reasons."""
    ctx = context(spark, root)
    checked = ctx.out.replace(V.check_constraints(CF.conform_records(B.scrape_records(ctx.tables.scrape_runs))),
                              "constraint_checks")
    valid, rejected = V.split_valid(checked)
    ctx.out.replace(valid, "valid_scrape_records")
    ctx.out.replace(rejected, "rejected_scrape_records")
    return checked


def bundle_scrape_records(spark: SparkSession, root: str) -> DataFrame:
    """Bronze append of scraper output: one JSON array per run, appended to the raw table."""
    ctx = context(spark, root)
    runs = ctx.tables.scrape_runs.select(F.col("id").alias("run_id"), "scraper_source", "scraped_at",
                                         "raw_payload")
    bundled = ctx.out.replace(B.bundle_scrape_records(runs), "scraper_bundle")
    ctx.out.append_new(bundled, "bronze_scraper_raw", "run_id")
    return bundled


def uid_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    """How often scraped records repeat a listing key: records, distinct keys, repeated keys."""
    keys = CF.event_uids(B.scrape_records(context(spark, root).tables.scrape_runs))
    per_uid = keys.groupBy("uid").agg(F.count(F.lit(1)).alias("n"))
    return per_uid.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_records"),
                       F.count(F.lit(1)).cast("bigint").alias("distinct_uids"),
                       F.count_if(F.col("n") > 1).cast("bigint").alias("repeated_uids"))


# Hash buckets of the repeat-share sample; each gives one key.
SAMPLE_BUCKETS = 1 << 16


def approx_uid_uniqueness(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Cheap monitoring of listing-key repeats over very large Bronze tables.

    Every record is parsed once, and only a hash of its key is kept.  The distinct count is a HyperLogLog
    estimate.  The share of keys seen more than once comes from a sample that is drawn the same way at
    every size: of each bucket of hashes the lowest one, whose records are counted exactly.
    """
    ctx = context(spark, root)
    keys = CF.event_uids(B.scrape_records(ctx.tables.scrape_runs)).select(F.xxhash64("uid").alias("h"))
    keys = ctx.out.replace(keys, "listing_key_hashes")
    total = keys.agg(F.count(F.lit(1)).alias("total_records"), F.approx_count_distinct("h", rsd).cast("double").alias("approx_distinct_uids"))
    lowest = keys.groupBy(F.pmod("h", F.lit(SAMPLE_BUCKETS)).alias("bucket")).agg(F.min("h").alias("h")).select("h")
    counted = keys.join(lowest, "h").groupBy("h").agg(F.count(F.lit(1)).alias("n"))
    share = counted.agg(F.coalesce(F.count_if(F.col("n") > 1) / F.count(F.lit(1)), F.lit(0.0))).first()[0]
    return total.withColumn("approx_repeat_share", F.lit(share))


def reject_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Data-quality monitoring of the scraper feeds: per scraper source and violation code,
    the number of records the ingest rejects (a record with several codes counts under each)."""
    ctx = context(spark, root)
    t = ctx.tables
    staged = ctx.out.replace(M.stage_scrape_records(t.scrape_runs), "staged_scrape_records")
    checked = M.validate_staged(staged, t.venues, t.genres, t.artists)
    rejected = checked.where(F.size("violations") > 0).select("source_id", F.explode("violations").alias("code"))
    sources = t.scrape_runs.select(F.col("id").alias("source_id"), "scraper_source")
    return (rejected.join(sources, "source_id")
            .groupBy("scraper_source", "code").agg(F.count(F.lit(1)).cast("bigint").alias("rejected_records")))
