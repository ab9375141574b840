"""Write-audit-publish jobs: audit, quarantine, publish, reject, delete, rebuild and purge.

Each job reads the warehouse tables, computes the next state with the
operators in ``marquee.operators.moderation`` and writes what changed as new
table versions, then appends to the audit or purge log.  The returned
DataFrame is read back from what was written.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.config import PUBLISH_BATCH_SIZE, RETENTION_DAYS
from marquee.operators import ids as I
from marquee.operators import moderation as W
from marquee.operators.dimensions import DIMENSIONS
from marquee.plans.context import JobContext, context
from marquee.sources.bronze import edit_decisions

AUDIT_LOG = "wap_audit_log"
PURGE_LOG = "serving_purge_log"
# The serving table before its last rebuild.
SHADOW = "serving_events_shadow"
AUDIT_LOG_SCHEMA = "log_id bigint, operation string, event_id bigint, admin_user string, notes string, executed_at timestamp_ntz"
PURGE_LOG_SCHEMA = "log_id bigint, purge_date timestamp_ntz, threshold_date date, rows_deleted bigint, execution_time_ms bigint, purge_type string"
AUTO_USER = "auto_publish"
AUTO_NOTE = "Automated batch publish"
ADMIN_USER = "admin"


@dataclass
class State:
    """The tables moderation changes, as DataFrames."""
    listings: DataFrame
    listing_genres: DataFrame
    listing_artists: DataFrame
    serving: DataFrame


def load_state(ctx: JobContext) -> State:
    t = ctx.tables
    return State(t.listings, t.listing_genres, t.listing_artists, t.serving_events)


def append_log(ctx: JobContext, rows: DataFrame, name: str = AUDIT_LOG, single: bool = False) -> DataFrame:
    """Append log rows with ``log_id`` continuing above the log's current maximum; ``single`` says that
    there is only one row, which needs no numbering."""
    current = ctx.out.read_log(name)
    base = I.max_id(current, "log_id") if current is not None else 0
    if single:
        return ctx.out.append(rows.select(F.lit(base + 1).cast("bigint").alias("log_id"), *rows.columns), name)
    order_key = F.coalesce(F.col("event_id"), F.lit(-1)) if "event_id" in rows.columns else F.lit(0)
    numbered = I.assign_ids(rows.withColumn("_k", order_key), [F.col("_k")], base, id_col="log_id").drop("_k")
    cols = ["log_id"] + [c for c in rows.columns]
    return ctx.out.append(numbered.select(*cols), name)


def audit(ctx: JobContext, listings: DataFrame) -> DataFrame:
    """Run the audit on ``listings`` and log it; returns the one-row result (read back)."""
    result = ctx.out.replace(W.audit_pending(listings, ctx.tables.venues, ctx.as_of), "audit_result")
    append_log(ctx, W.audit_log_rows(result, "audit", "system", F.col("summary"), ctx.now), single=True)
    return result


def audit_pending(spark: SparkSession, root: str) -> DataFrame:
    """Audit pending listings before publishing; appends one audit-log row."""
    ctx = context(spark, root)
    return audit(ctx, ctx.tables.listings)


def quarantine(ctx: JobContext, listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(changed rows, listing store afterwards, written)."""
    reasons = ctx.out.replace(W.quarantine_reasons(listings, ctx.tables.venues, ctx.as_of), "quarantined_rows")
    after = ctx.out.replace(W.apply_status(listings, reasons, "quarantined", ctx.now), "listings")
    changed = reasons.select("event_id", F.lit("quarantined").alias("status"), "rejection_reason",
                             F.lit(ctx.now).cast("timestamp_ntz").alias("updated_at"))
    return changed, after


def quarantine_pending(spark: SparkSession, root: str) -> DataFrame:
    """Move bad pending listings to quarantine with reason codes; writes the listing store."""
    ctx = context(spark, root)
    return quarantine(ctx, ctx.tables.listings)[0]


def write_publish(ctx: JobContext, result: W.PublishResult) -> State:
    """Write a publish result: bridge, serving table, listings, then the audit log."""
    genres = ctx.out.replace(result.listing_genres, "listing_genres")
    serving = ctx.out.replace(result.serving, "serving_events", partition_by=["event_date"])
    listings = ctx.out.replace(result.listings, "listings")
    append_log(ctx, result.log)
    return State(listings, genres, ctx.tables.listing_artists, serving)


def publish_chosen(ctx: JobContext, state: State, chosen: DataFrame, user: str, notes: str | None) -> W.PublishResult:
    """Publish the chosen listings; their serving rows are written once, as ``published_rows``."""
    t = ctx.tables
    return W.publish(state.listings, t.venues, t.genres, t.artists, state.listing_genres, state.listing_artists,
                     state.serving, chosen, ctx.now, user, notes, materialize=lambda df: ctx.out.replace(df, "published_rows"))


def publish_events(spark: SparkSession, root: str, first: dt.date | None = None, days: int = 29) -> DataFrame:
    """Admin approval of the pending listings dated from ``first`` (default ``as_of``) over
    ``days`` days: genre matching, serving rows, status change and one audit row each."""
    ctx = context(spark, root)
    first = first or ctx.as_of
    state = load_state(ctx)
    chosen = state.listings.where((F.col("status") == "pending")
                                  & F.col("event_date").between(F.lit(first), F.lit(first + dt.timedelta(days=days))))
    result = publish_chosen(ctx, state, chosen, ADMIN_USER, None)
    write_publish(ctx, result)
    return result.published.select("event_id", "event_name", "venue_name", "venue_slug", "genre_count", "genres_concat",
                            "artists_concat", "search_tags", "published_at", "updated_at")


@dataclass
class BatchOutcome:
    rows: DataFrame      # event_id, status, published_at, in_serving
    count: int
    message: str
    state: State


def publish_batch_run(ctx: JobContext, state: State, batch_size: int | None = PUBLISH_BATCH_SIZE) -> BatchOutcome:
    """Publish the ``batch_size`` lowest pending ids that have a venue, and write the result."""
    pending_count = state.listings.where(F.col("status") == "pending").limit(1).count()
    batch = W.batch_ids(state.listings, batch_size)
    result = publish_chosen(ctx, state, batch, AUTO_USER, AUTO_NOTE)
    count = result.published.count()
    new_state = write_publish(ctx, result)
    rows = result.published.select("event_id", F.lit("published").alias("status"), "published_at",
                            F.lit(True).alias("in_serving"))
    return BatchOutcome(rows, count, W.publish_message(count, pending_count), new_state)


def publish_batch(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled publish without audit: up to 500 pending listings, lowest ids first."""
    ctx = context(spark, root)
    return publish_batch_run(ctx, load_state(ctx)).rows


def audit_then_publish_run(ctx: JobContext, quarantine_first: bool = False,
                           batch_size: int | None = PUBLISH_BATCH_SIZE) -> DataFrame:
    state = load_state(ctx)
    quarantined = 0
    if quarantine_first:
        changed, after = quarantine(ctx, state.listings)
        quarantined = changed.count()
        state = State(after, state.listing_genres, state.listing_artists, state.serving)
    result = audit(ctx, state.listings).first()
    if result["error_count"] > 0:
        status, published, message = "failed", 0, "Audit failed: " + result["summary"]
    else:
        outcome = publish_batch_run(ctx, state, batch_size)
        status, published, message = "success", outcome.count, outcome.message
    row = [(status, int(result["error_count"]), quarantined, published, message)]
    return ctx.spark.createDataFrame(row, "status string, error_count bigint, quarantined_count bigint, "
                                          "published_count bigint, message string")


def audit_then_publish(spark: SparkSession, root: str, quarantine_first: bool = False) -> DataFrame:
    """The automatic write-audit-publish run: optional quarantine, audit, then a publish batch
    only when the audit finds no errors."""
    return audit_then_publish_run(context(spark, root), quarantine_first)


def publish_until_drained(spark: SparkSession, root: str, batch_size: int = PUBLISH_BATCH_SIZE) -> DataFrame:
    """Run publish batches until one publishes nothing; one row per round.

    A listing's serving row doesn't depend on its round, and which round takes it follows from its
    place among the pending ones.  So all rounds are worked out first, and their listings are published
    together, in as many Spark jobs for a long backlog as for a short one.  ``drained_listings`` holds the
    round of each, and the audit log has them in that order."""
    ctx = context(spark, root)
    state, out = load_state(ctx), ctx.out
    known = ctx.tables.venues.select("venue_id").distinct().withColumn("_known", F.lit(True))
    pending = (state.listings.where(F.col("status") == "pending").select("event_id", "venue_id").join(known, "venue_id", "left")
               .select("event_id", F.col("_known").isNotNull().alias("has_venue")))
    placed = out.replace(I.assign_ids(pending, [F.col("event_id")], 0, id_col="place"), "pending_places")
    total = placed.count()
    # No round can pick more than a batch of them again.
    staying = [r["place"] for r in placed.where("not has_venue").orderBy("place").limit(batch_size).collect()]
    plan = spark.createDataFrame(W.drain_plan(staying, total, batch_size), W.DRAIN_PLAN)
    rounds = out.replace(W.drain_rounds(plan, total), "drain_rounds")
    places = rounds.where("high > low").select("round", F.explode(F.sequence(F.col("low") + 1, F.col("high"))).alias("place"))
    drained = out.replace(placed.where("has_venue").join(places, "place").select("event_id", "round"), "drained_listings")
    result = publish_chosen(ctx, state, drained, AUTO_USER, AUTO_NOTE)
    write_publish(ctx, result)
    return rounds.select("round", "published_count", "pending_left")


def reject_events(spark: SparkSession, root: str) -> DataFrame:
    """Apply admin rejections (delete-type edits naming a listing) whatever the status;
    writes the listing store and leaves the serving table alone."""
    ctx = context(spark, root)
    changed, after = W.reject_events(ctx.tables.listings, edit_decisions(ctx.tables.admin_edits), ctx.now)
    ctx.out.replace(after, "listings")
    return ctx.out.replace(changed, "rejected_rows")


def delete_dimension_rows(ctx: JobContext, kind: str, ids: DataFrame, references: DataFrame) -> DataFrame:
    """Delete venues, artists or genres (``kind``) by id, except those that ``references`` still name.
    Writes the dimension table and returns the refused ids."""
    key = DIMENSIONS[kind].key
    kept, blocked = W.blocked_dimension_deletes(getattr(ctx.tables, kind), key, ids, [references])
    blocked = ctx.out.replace(blocked, f"blocked_{kind}")
    ctx.out.replace(kept, kind)
    return blocked


def delete_with_references(spark: SparkSession, root: str, dimension_ids: dict[str, DataFrame] | None = None) -> DataFrame:
    """Delete the listings named by delete-type admin edits, cascading to both bridges.

    ``dimension_ids`` names rows of ``venues``, ``artists`` or ``genres`` to delete afterwards; those that
    remaining rows reference stay, and their ids are written to ``blocked_<table>``."""
    ctx = context(spark, root)
    t = ctx.tables
    ids = edit_decisions(t.admin_edits).select("event_id")
    listings, genres, artists, summary = W.delete_listings(t.listings, t.listing_genres, t.listing_artists, ids)
    summary = ctx.out.replace(summary, "delete_summary")
    left = {"venues": ctx.out.replace(listings, "listings"), "genres": ctx.out.replace(genres, "listing_genres"),
            "artists": ctx.out.replace(artists, "listing_artists")}
    for kind, doomed in (dimension_ids or {}).items():
        delete_dimension_rows(ctx, kind, doomed, left[kind])
    return summary


def rebuild_serving(spark: SparkSession, root: str) -> DataFrame:
    """Recompute the serving table from published listings inside retention as its shadow, and swap
    the two once it is written: the old serving table is the shadow then."""
    ctx = context(spark, root)
    t = ctx.tables
    rebuilt = W.rebuild_serving(t.listings, t.venues, t.genres, t.artists, t.listing_genres, t.listing_artists,
                                ctx.as_of)
    ctx.out.replace(rebuilt, SHADOW, partition_by=["event_date"])
    return ctx.out.swap("serving_events", SHADOW).select("event_id", "uid", "event_name", "event_date", "venue_name", "venue_slug", "genre_count",
                          "genres_concat", "artists_concat", "search_tags", "published_at")


def purge(ctx: JobContext, serving: DataFrame, days: int = RETENTION_DAYS,
          purge_type: str = "automated") -> tuple[DataFrame, DataFrame]:
    """Drop serving rows older than the retention window, write the table (and its shadow
    when one exists), and append a purge-log row; returns (summary row, serving afterwards)."""
    started = time.time()
    kept, summary = W.purge_serving(serving, ctx.as_of, days, purge_type)
    summary = ctx.out.replace(summary, "purge_summary")
    written = ctx.out.replace(kept, "serving_events", partition_by=["event_date"])
    shadow = ctx.out.read(SHADOW)
    if shadow is not None:
        ctx.out.replace(W.purge_serving(shadow, ctx.as_of, days, purge_type)[0], SHADOW, partition_by=["event_date"])
    elapsed = int((time.time() - started) * 1000)
    log = summary.select(F.current_timestamp().cast("timestamp_ntz").alias("purge_date"), "threshold_date",
                         "rows_deleted", F.lit(elapsed).cast("bigint").alias("execution_time_ms"), "purge_type")
    append_log(ctx, log, PURGE_LOG, single=True)
    return summary, written


def purge_serving(spark: SparkSession, root: str) -> DataFrame:
    """Daily retention purge of the serving table, logged."""
    ctx = context(spark, root)
    return purge(ctx, ctx.tables.serving_events)[0]


def purge_history(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    """The latest retention purge runs with thresholds and counts, newest first."""
    log = context(spark, root).out.read_log(PURGE_LOG)
    log = spark.createDataFrame([], PURGE_LOG_SCHEMA) if log is None else log
    return log.orderBy(F.col("purge_date").desc(), F.col("log_id").desc()).limit(limit)


def recent_audit_log(spark: SparkSession, root: str, limit: int = 20) -> DataFrame:
    """The latest entries of the audit and publish log, newest first."""
    log = context(spark, root).out.read_log(AUDIT_LOG)
    log = spark.createDataFrame([], AUDIT_LOG_SCHEMA) if log is None else log
    return log.orderBy(F.col("executed_at").desc(), F.col("log_id").desc()).limit(limit)
