"""Streaming ingest and publish.

``stream_scrapes`` reads scraper runs as a file stream (in arrival order, any
micro-batch size) and merges each micro-batch into the listing store and both
bridges with the batch operators, so the drained state equals the batch ingest
over the same runs.  ``stream_forms`` does the same for form posts, and
``stream_publish`` follows each ingest micro-batch with quarantine, audit,
publish, purge and the statistics tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import forms as FM
from marquee.operators import ids as I
from marquee.operators import merge as M
from marquee.operators import moderation as W
from marquee.operators import reports as R
from marquee.sources import storage
from marquee.sources.tables import Tables, spread_for_parsing
from marquee.sources.warehouse import output_root
from marquee.streaming.epochs import EpochWriter, final_state, run_stream

STORE = ["listings", "listing_genres", "listing_artists"]


def stream_path(spark: SparkSession, path: str) -> str:
    """A landing directory streams as is; a table stored as one file streams through a glob
    that matches exactly that file (the file source watches directories or globs)."""
    path = path.rstrip("/")
    if storage.is_directory(spark, path):
        return path
    parent, name = path.rsplit("/", 1)
    return f"{parent}/{name[:-1]}[{name[-1]}]"


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream with the schema of the files already there."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def stream_folders(spark: SparkSession, name: str, root: str) -> tuple[str, str]:
    """State and checkpoint folders of the stream ``name`` over the tables in ``root``.

    They are the same in every session, so a stream that was stopped goes on where it was."""
    folder = f"{output_root(spark)}/streams/{name}-{hashlib.md5(root.rstrip('/').encode()).hexdigest()[:12]}"
    return f"{folder}/state", f"{folder}/checkpoint"


def scrape_step(tables: Tables, now: Column, prefix: str = ""):
    """The per-micro-batch merge of scraper runs into the store; the store's tables are
    written as ``<prefix><table>``."""
    def step(batch: DataFrame, state: dict[str, DataFrame], out: EpochWriter) -> None:
        staged = out.write(M.stage_scrape_records(spread_for_parsing(batch, "id")), "staged_scrape_records")
        result = M.ingest_scrapes(staged, state["listings"], state["listing_genres"], state["listing_artists"],
                                  tables.venues, tables.genres, tables.artists, now,
                                  materialize=lambda df: out.write(df, "merged_records"),
                                  keep_unknown=lambda df: out.write(df, "unknown_references"))
        out.write(result.rejects, "scrape_rejects")
        out.write(result.listing_genres, prefix + "listing_genres")
        out.write(result.listing_artists, prefix + "listing_artists")
        out.write(result.listings, prefix + "listings")
    return step


def stream_scrapes(spark: SparkSession, tables: Tables, source: str, state_root: str, checkpoint: str,
                   now: dt.datetime, max_files_per_trigger: int | None = None) -> dict[str, DataFrame]:
    """Drain the scraper-run stream at ``source`` into the store; returns the final state."""
    now_col = F.lit(now).cast("timestamp_ntz")

    def initial() -> dict[str, DataFrame]:
        return {"listings": tables.listings, "listing_genres": tables.listing_genres,
                "listing_artists": tables.listing_artists}

    run_stream(file_stream(spark, source, max_files_per_trigger), state_root, checkpoint, STORE, initial,
               scrape_step(tables, now_col))
    return final_state(spark, state_root, STORE, initial)


def stream_forms(spark: SparkSession, tables: Tables, source: str, state_root: str, checkpoint: str,
                 now: dt.datetime, max_files_per_trigger: int | None = None) -> dict[str, DataFrame]:
    """Drain the form-post stream at ``source`` into the store, registering new venues."""
    now_col = F.lit(now).cast("timestamp_ntz")
    names = ["listings", "venues"]

    def initial() -> dict[str, DataFrame]:
        return {"listings": tables.listings, "venues": tables.venues}

    def step(batch: DataFrame, state: dict[str, DataFrame], out: EpochWriter) -> None:
        batch = spread_for_parsing(batch, "id")
        venues = state["venues"]
        reg = FM.register_venues(batch, venues, I.max_id(venues, "venue_id"), now_col)
        post_venue = out.write(reg.post_venue, "form_post_venues")
        out.write(reg.rejected, "rejected_venue_posts")
        venues = out.write(venues.unionByName(reg.venues, allowMissingColumns=True), "venues")
        records = out.write(FM.check_submission_venues(FM.submission_records(batch, post_venue), venues)
                            .drop("form"), "staged_form_records")
        valid = records.where(F.size("violations") == 0)
        store, _ = M.merge_records(valid, state["listings"], now_col, I.max_id(state["listings"], "event_id"),
                                   materialize=lambda df: out.write(df, "merged_form_posts"))
        out.write(store, "listings")

    run_stream(file_stream(spark, source, max_files_per_trigger), state_root, checkpoint, names, initial, step)
    return final_state(spark, state_root, names, initial)


def stream_publish(spark: SparkSession, tables: Tables, source: str, state_root: str, checkpoint: str,
                   as_of: dt.date, now: dt.datetime, batch_size: int = 500,
                   max_files_per_trigger: int | None = None) -> dict[str, DataFrame]:
    """Keep the serving table current: after each scrape micro-batch is merged, quarantine
    bad pending rows, audit, publish a batch when the audit passes, purge retention and
    rebuild the genre and venue statistics.  Every epoch appends one report row."""
    now_col = F.lit(now).cast("timestamp_ntz")
    names = STORE + ["serving_events", "report"]
    ingest = scrape_step(tables, now_col, prefix="ingested_")

    def initial() -> dict[str, DataFrame]:
        return {"listings": tables.listings, "listing_genres": tables.listing_genres,
                "listing_artists": tables.listing_artists, "serving_events": tables.serving_events,
                "report": spark.createDataFrame([], REPORT_SCHEMA)}

    def step(batch: DataFrame, state: dict[str, DataFrame], out: EpochWriter) -> None:
        ingest(batch, state, out)
        listings = spark.read.parquet(out.path("ingested_listings"))
        bridge = spark.read.parquet(out.path("ingested_listing_genres"))
        lineup = out.write(spark.read.parquet(out.path("ingested_listing_artists")), "listing_artists")
        reasons = out.write(W.quarantine_reasons(listings, tables.venues, as_of), "quarantined_rows")
        listings = out.write(W.apply_status(listings, reasons, "quarantined", now), "listings_checked")
        audit = out.write(W.audit_pending(listings, tables.venues, as_of), "audit").first()
        serving = state["serving_events"]
        published = 0
        if audit["error_count"] == 0:
            batch_ids = W.batch_ids(listings, batch_size)
            result = W.publish(listings, tables.venues, tables.genres, tables.artists, bridge, lineup, serving,
                               batch_ids, now, "auto_publish", "Automated batch publish",
                               materialize=lambda df: out.write(df, "published_rows"))
            published = result.published.count()
            bridge = out.write(result.listing_genres, "listing_genres_published")
            listings = out.write(result.listings, "listings_published")
            serving = result.serving
        kept, summary = W.purge_serving(serving, as_of)
        serving = out.write(kept, "serving_events", partition_by=["event_date"])
        out.write(R.genre_stats(serving, bridge, tables.genres, as_of, now), "genre_stats")
        out.write(R.venue_stats(serving, tables.venues, as_of, now), "venue_stats")
        out.write(listings, "listings")
        out.write(bridge, "listing_genres")
        purged = summary.first()["rows_deleted"]
        row = spark.createDataFrame([(out.epoch, int(reasons.count()), int(audit["error_count"]), published,
                                      int(purged), serving.count())], REPORT_SCHEMA)
        out.write(state["report"].unionByName(row), "report")

    run_stream(file_stream(spark, source, max_files_per_trigger), state_root, checkpoint, names, initial, step)
    return final_state(spark, state_root, names, initial)


REPORT_SCHEMA = ("epoch bigint, quarantined bigint, audit_errors bigint, published bigint, purged bigint, "
                 "serving_rows bigint")
