"""End-to-end cycles: replaying all of Bronze, and the nightly batch run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import forms as FM
from marquee.operators import ids as I
from marquee.operators import merge as M
from marquee.operators import reports as R
from marquee.plans import forms as FJ
from marquee.plans import moderation as MJ
from marquee.plans.context import JobContext, context
from marquee.plans.ingest import INGEST_COLUMNS, scrape_ingest
from marquee.sources import storage
from marquee.sources.tables import FORM_POSTS, SCRAPE_RUNS, find_table


def empty_like(df: DataFrame) -> DataFrame:
    return df.where(F.lit(False))


def arrival_times(rows: DataFrame, time: str) -> DataFrame:
    """``source_id, arrival`` of raw rows, with times that never fall as the ids rise."""
    return I.running_max(rows.select(F.col("id").alias("source_id"), time), [F.col("source_id")], time, "arrival").drop(time)


def replay(ctx: JobContext) -> DataFrame:
    """Rebuild the listing store and bridges from all Bronze inputs, starting empty.

    Scraped records and form posts are merged in one pass.  Each input applies in the order of its ids,
    as it arrived; a run whose own time is older than that of an earlier one counts as arriving with it.
    The venues that posts created exist by now, so an 'other' post is placed by the slug it names.
    Moderation is not in Bronze, so every row is pending.
    """
    t, out = ctx.tables, ctx.out
    _, venues = FJ.registration(ctx)
    post_venue = FM.other_posts(t.form_posts).join(venues.select("venue_slug", "venue_id"), "venue_slug").select("id", "venue_id")
    staged = out.replace(M.stage_scrape_records(t.scrape_runs), "staged_scrape_records")
    checked = M.validate_staged(staged, venues, t.genres, t.artists)
    arrivals = arrival_times(t.scrape_runs, "scraped_at")
    scraped = (checked.where(F.size("violations") == 0).join(arrivals, "source_id")
               .select("source_id", "position", "arrival", *M.LISTING_COLUMNS[2:4], "event_name", "start_time",
                       "end_time", "price_min", "price_max", "is_free", "description", "age_restriction",
                       "ticket_url", "source_type", "uid", "genre_ids", "artist_ids"))
    forms = FJ.form_records(ctx, t.form_posts, post_venue, venues)
    posted = (forms.where(F.size("violations") == 0).join(arrival_times(t.form_posts, "submitted_at"), "source_id")
              .select("source_id", "position", "arrival", "venue_id", "event_date",
                      "event_name", "start_time", "end_time", "price_min", "price_max", "is_free", "description",
                      "age_restriction", "ticket_url", "source_type", "uid", "genres_concat"))
    valid = scraped.unionByName(posted, allowMissingColumns=True)
    empty = empty_like(t.listings)
    store, per_uid = M.merge_records(
        valid, empty, ctx.now_col, 0, materialize=lambda df: out.replace(df, "replayed_records"),
        order_cols=("arrival", "source_type", "source_id", "position"))
    genres = M.replace_bridge(empty_like(t.listing_genres), per_uid, "genre_list", "genre_id", "int", ordered=False)
    artists = M.replace_bridge(empty_like(t.listing_artists), per_uid, "artist_list", "artist_id", "bigint",
                               ordered=True)
    out.replace(genres, "listing_genres")
    out.replace(artists, "listing_artists")
    return out.replace(store, "listings")


def replay_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the listing store and its bridges from all Bronze inputs, in arrival order."""
    return replay(context(spark, root)).select(*INGEST_COLUMNS)


# The last id that the nightly cycle ingested from each raw table; it belongs to the store that it wrote.
PROGRESS = "ingest_progress"


def new_rows(ctx: JobContext) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The scraper runs and form posts that the listing store of this job's tables doesn't hold yet, and
    the progress to write once they are merged."""
    t, found = ctx.tables, find_table(ctx.spark, ctx.tables.root, PROGRESS)
    done = {r["table_name"]: r["last_id"] for r in ctx.spark.read.parquet(found).collect()} if storage.exists(ctx.spark, found) else {}
    rows = {name: getattr(t, name) for name in (SCRAPE_RUNS, FORM_POSTS)}
    rows = {name: df.where(F.col("id") > done[name]) if name in done else df for name, df in rows.items()}
    last = [(name, max(done.get(name, 0), I.max_id(df, "id"))) for name, df in rows.items()]
    return rows[SCRAPE_RUNS], rows[FORM_POSTS], ctx.spark.createDataFrame(last, "table_name string, last_id bigint")


def nightly(ctx: JobContext) -> DataFrame:
    """The daily cycle: ingest new scraper runs and form posts, quarantine, audit, publish a
    batch when the audit passes, purge the serving table and rebuild both statistics tables.
    Returns one summary row.

    With the output folder first among the job's folders, the cycle goes on from the last one."""
    t = ctx.tables
    runs, posts, progress = new_rows(ctx)
    scraped = scrape_ingest(ctx, runs)
    listings, venues = FJ.form_ingest(ctx, listings=scraped.listings, posts=posts)
    ctx.out.replace(progress, PROGRESS)
    # Later steps see the venues the form posts registered.
    t.override("venues", venues)
    changed, listings = MJ.quarantine(ctx, listings)
    quarantined = changed.count()
    audit = MJ.audit(ctx, listings).first()
    state = MJ.State(listings, scraped.listing_genres, scraped.listing_artists, t.serving_events)
    if audit["error_count"] > 0:
        status, published = "failed", 0
    else:
        outcome = MJ.publish_batch_run(ctx, state)
        status, published, state = "success", outcome.count, outcome.state
    summary, serving = MJ.purge(ctx, state.serving)
    purged = summary.first()
    genre_stats = ctx.out.replace(R.genre_stats(serving, state.listing_genres, t.genres, ctx.as_of, ctx.now),
                                  "genre_stats")
    venue_stats = ctx.out.replace(R.venue_stats(serving, venues, ctx.as_of, ctx.now),
                                  "venue_stats")
    row = [(listings.count(), quarantined, status, int(audit["error_count"]), published,
            int(purged["rows_deleted"]), serving.count(), genre_stats.count(), venue_stats.count())]
    return ctx.spark.createDataFrame(row, "listings bigint, quarantined bigint, audit_status string, "
                                          "audit_errors bigint, published bigint, purged bigint, serving_rows bigint, "
                                          "genre_stat_rows bigint, venue_stat_rows bigint")


def nightly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The daily batch cycle end to end, with a one-row summary of what each step did."""
    return nightly(context(spark, root))
