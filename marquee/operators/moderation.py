"""Write-audit-publish: moderation state changes of the listing store and the serving table.

Parquet tables are immutable, so every operator returns the *next* state as
DataFrames (plus the rows it changed); the job layer writes them as new table
versions.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.config import RETENTION_DAYS
from marquee.functions import columns as C
from marquee.operators import rollups as U
from marquee.operators.merge import LISTING_COLUMNS, identity
from marquee.operators.validate import ends_before_start

AUDIT_LOG_COLUMNS = ["operation", "event_id", "admin_user", "notes", "executed_at"]


def _has_venue(listings: DataFrame, venues: DataFrame) -> DataFrame:
    return listings.join(venues.select("venue_id").distinct(), "venue_id", "left_semi")


def audit_pending(listings: DataFrame, venues: DataFrame, as_of: dt.date) -> DataFrame:
    """One row: past-dated and venue-less pending rows, their sum, the (always 0)
    quarantined count, and the summary text the publishing gate reports."""
    pending = listings.where(F.col("status") == "pending").select("event_id", "venue_id", "event_date")
    known = venues.select("venue_id").distinct().withColumn("_known", F.lit(True))
    checked = pending.join(known, "venue_id", "left")
    counts = checked.agg(
        F.count_if(F.col("event_date") < F.lit(as_of)).cast("bigint").alias("past_date_count"),
        F.count_if(F.col("_known").isNull()).cast("bigint").alias("missing_venue_count"))
    summary = F.concat(
        F.when(F.col("past_date_count") > 0,
               F.concat(F.col("past_date_count").cast("string"), F.lit(" events with past dates. ")))
        .otherwise(F.lit("")),
        F.when(F.col("missing_venue_count") > 0,
               F.concat(F.col("missing_venue_count").cast("string"), F.lit(" events with missing venues. ")))
        .otherwise(F.lit("")))
    return counts.select("past_date_count", "missing_venue_count",
                         (F.col("past_date_count") + F.col("missing_venue_count")).alias("error_count"),
                         F.lit(0).cast("bigint").alias("quarantined_count"), summary.alias("summary"))


def audit_log_rows(rows: DataFrame, operation: str, user: str, notes: Column, now: dt.datetime) -> DataFrame:
    """Audit-log entries, one per row of ``rows`` (which carries ``event_id`` or not)."""
    event_id = F.col("event_id") if "event_id" in rows.columns else F.lit(None).cast("bigint")
    return rows.select(F.lit(operation).alias("operation"), event_id.cast("bigint").alias("event_id"),
                       F.lit(user).alias("admin_user"), notes.alias("notes"),
                       F.lit(now).cast("timestamp_ntz").alias("executed_at"))


def quarantine_reasons(listings: DataFrame, venues: DataFrame, as_of: dt.date,
                       max_overnight_hours: int = 0) -> DataFrame:
    """Pending listings that break a rule, with the codes joined by '; ' (``rejection_reason``)."""
    known = venues.select("venue_id").distinct().withColumn("_known", F.lit(True))
    pending = listings.where(F.col("status") == "pending").join(known, "venue_id", "left")
    codes = C.reasons(
        (F.col("event_date") < F.lit(as_of), "past_date"),
        (F.col("_known").isNull(), "missing_venue"),
        (ends_before_start(F.col("start_time"), F.col("end_time"), max_overnight_hours), "end_before_start"),
        (F.col("event_date") > F.add_months(F.lit(as_of), 6), "too_far_future"),
        (F.col("is_free") & (F.col("price_min").isNotNull() | F.col("price_max").isNotNull()), "free_with_price"))
    return (pending.withColumn("_codes", codes).where(F.size("_codes") > 0)
            .select("event_id", F.array_join("_codes", "; ").alias("rejection_reason")))


def apply_status(listings: DataFrame, changes: DataFrame, status: str, now: dt.datetime,
                 published: bool = False) -> DataFrame:
    """Listings with ``status`` (and ``rejection_reason`` when ``changes`` has one) set on the
    rows named by ``changes.event_id``; ``updated_at`` (and ``published_at``) become ``now``."""
    has_reason = "rejection_reason" in changes.columns
    cols = ["event_id"] + (["rejection_reason"] if has_reason else [])
    delta = changes.select(*cols).withColumn("_hit", F.lit(True))
    if has_reason:
        delta = delta.withColumnRenamed("rejection_reason", "_reason")
    joined = listings.join(delta, "event_id", "left")
    hit = F.col("_hit").isNotNull()
    stamp = F.lit(now).cast("timestamp_ntz")
    out = []
    for c in LISTING_COLUMNS:
        e = F.col(c)
        if c == "status":
            e = F.when(hit, F.lit(status)).otherwise(e)
        elif c == "rejection_reason" and has_reason:
            e = F.when(hit, F.col("_reason")).otherwise(e)
        elif c == "updated_at":
            e = F.when(hit, stamp).otherwise(e)
        elif c == "published_at" and published:
            e = F.when(hit, stamp).otherwise(e)
        out.append(e.alias(c))
    return joined.select(*out)


@dataclass
class PublishResult:
    published: DataFrame        # the serving rows written (new or refreshed), all serving columns
    listings: DataFrame         # the listing store afterwards
    listing_genres: DataFrame   # the genre bridge afterwards
    serving: DataFrame          # the serving table afterwards
    log: DataFrame              # audit rows, one per published listing


def publish(listings: DataFrame, venues: DataFrame, genres: DataFrame, artists: DataFrame,
            listing_genres: DataFrame, listing_artists: DataFrame, serving: DataFrame, chosen: DataFrame,
            now: dt.datetime, user: str, notes: str | None, multiword: bool = False,
            materialize: Callable[[DataFrame], DataFrame] = identity) -> PublishResult:
    """Publish the chosen listings (``chosen.event_id``).

    1. Genres named in each chosen listing's comma list are added to the bridge.
    2. Chosen rows that are pending and have a venue are published: a row already in the
       serving table only gets the listing's name and ``updated_at``; otherwise a full
       serving row is built from the venue and the genre and lineup rollups.
    3. Their status becomes published with ``published_at``; one audit row each.

    ``materialize`` stores the published rows once; the tables and the log are built from them.
    """
    chosen_ids = chosen.select("event_id").distinct()
    chosen_rows = listings.join(chosen_ids, "event_id", "left_semi")
    added = U.match_genres(chosen_rows, genres, listing_genres, multiword)
    bridge = listing_genres.select("event_id", "genre_id", "is_primary").unionByName(added)

    to_publish = _has_venue(chosen_rows.where(F.col("status") == "pending"), venues)
    ids = to_publish.select("event_id")
    stamp = F.lit(now).cast("timestamp_ntz")
    existing = serving.join(ids, "event_id", "left_semi")
    refreshed = (existing.drop("event_name").join(to_publish.select("event_id", "event_name"), "event_id")
                 .withColumn("updated_at", stamp).select(*U.SERVING_COLUMNS))
    fresh_rows = to_publish.join(existing.select("event_id"), "event_id", "left_anti")
    fresh_bridge = bridge.join(fresh_rows.select("event_id"), "event_id", "left_semi")
    fresh_lineup = listing_artists.join(fresh_rows.select("event_id"), "event_id", "left_semi")
    fresh = U.denormalize(fresh_rows, venues, U.genre_rollup(fresh_bridge, genres),
                          U.lineup_rollup(fresh_lineup, artists), now=stamp)
    published = materialize(refreshed.unionByName(fresh))
    ids = published.select("event_id")
    new_serving = serving.select(*U.SERVING_COLUMNS).join(ids, "event_id", "left_anti").unionByName(published)
    new_listings = apply_status(listings, ids, "published", now, published=True)
    log = audit_log_rows(ids, "publish", user, F.lit(notes).cast("string"), now)
    return PublishResult(published, new_listings, bridge, new_serving, log)


def batch_ids(listings: DataFrame, batch_size: int | None) -> DataFrame:
    """The ``batch_size`` lowest pending event ids (all of them when None)."""
    pending = listings.where(F.col("status") == "pending").select("event_id")
    if batch_size is None:
        return pending
    return pending.orderBy("event_id").limit(batch_size)


def drain_plan(unpublishable: list[int], total: int, size: int) -> list[tuple[int, int, int, int, int, int]]:
    """What publishing ``size`` pending listings a round does until a round publishes nothing.

    Pending listings have places from 1 to ``total`` by id; ``unpublishable`` are the first ``size`` places, in
    order, of those that stay pending.  They are picked again in every later round, which leaves less room for
    new ones.  Between two of them all rounds are alike, so the plan has at most ``size + 2`` rows: the first
    of its alike rounds, how many they are, the places before them, new places in each, how many listings are
    picked again, and how many of the last round's new ones stay pending."""
    plan, first, at = [], 1, 0
    while True:
        held = bisect_right(unpublishable, at)
        step = size - held
        if at >= total or step == 0:
            return [*plan, (first, 1, at, 0, held, 0)]
        until = unpublishable[held] if held < len(unpublishable) else total
        rounds = -(-(until - at) // step)
        end = min(at + rounds * step, total)
        staying = bisect_right(unpublishable, end) - held
        plan.append((first, rounds, at, step, held, staying))
        if end - at - (rounds - 1) * step == staying:
            return plan
        first, at = first + rounds, end


DRAIN_PLAN = "first bigint, rounds bigint, at bigint, step bigint, held bigint, staying bigint"


def drain_rounds(plan: DataFrame, total: int) -> DataFrame:
    """Every round of a ``drain_plan`` table: ``round``, the places (``low``, ``high``] it adds, ``published_count``, ``pending_left``."""
    each = plan.select("*", F.explode(F.sequence(F.lit(0), F.col("rounds") - 1)).alias("i"))
    low = F.least(F.col("at") + F.col("i") * F.col("step"), F.lit(total))
    high = F.least(F.col("at") + (F.col("i") + 1) * F.col("step"), F.lit(total))
    stay = F.when(F.col("i") == F.col("rounds") - 1, F.col("staying")).otherwise(0)
    return each.select((F.col("first") + F.col("i")).cast("int").alias("round"), low.alias("low"), high.alias("high"),
                       (high - low - stay).alias("published_count"), (F.lit(total) - high + F.col("held") + stay).alias("pending_left"))


def publish_message(published_count: int, pending_count: int) -> str:
    if pending_count == 0:
        return "No pending events to publish"
    return f"SUCCESS: Published {published_count} events"


def reject_decisions(decisions: DataFrame, default_reason: str = "Rejected by admin") -> DataFrame:
    """One decision per listing: the latest ``edited_at`` wins, ties to the higher edit id.
    ``decisions`` has ``id, edited_at, event_id, edit_notes``."""
    reason = F.trim(F.col("edit_notes"))
    reason = F.when(reason.isNull() | (reason == ""), F.lit(default_reason)).otherwise(reason)
    latest = decisions.groupBy("event_id").agg(
        F.max_by(reason, F.struct("edited_at", "id")).alias("rejection_reason"))
    return latest


def reject_events(listings: DataFrame, decisions: DataFrame, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(changed rows, listing store afterwards): decided listings become rejected, whatever
    their status; the serving table is left alone."""
    chosen = reject_decisions(decisions).join(listings.select("event_id"), "event_id", "left_semi")
    changed = chosen.select("event_id", F.lit("rejected").alias("status"), "rejection_reason",
                            F.lit(now).cast("timestamp_ntz").alias("updated_at"))
    return changed, apply_status(listings, chosen, "rejected", now)


def delete_listings(listings: DataFrame, listing_genres: DataFrame, listing_artists: DataFrame,
                    ids: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Delete listings by id, cascading to both bridges.  Returns the three tables afterwards
    and one summary row per table (``table_name, rows_before, rows_deleted, rows_after``)."""
    doomed = ids.select("event_id").where(F.col("event_id").isNotNull()).distinct()
    out = []
    summaries = []
    for name, df in (("listings", listings), ("listing_genres", listing_genres),
                     ("listing_artists", listing_artists)):
        flagged = df.join(doomed.withColumn("_gone", F.lit(True)), "event_id", "left")
        gone = F.col("_gone").isNotNull()
        summaries.append(flagged.agg(F.lit(name).alias("table_name"),
                                     F.count(F.lit(1)).cast("bigint").alias("rows_before"),
                                     F.count_if(gone).cast("bigint").alias("rows_deleted"))
                         .withColumn("rows_after", F.col("rows_before") - F.col("rows_deleted")))
        out.append(flagged.where(~gone).drop("_gone"))
    summary = summaries[0].unionByName(summaries[1]).unionByName(summaries[2])
    return out[0], out[1], out[2], summary


def blocked_dimension_deletes(dimension: DataFrame, key: str, ids: DataFrame,
                              references: list[DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Deleting dimension rows (venues, genres, artists) that rows still reference is refused.
    Returns (dimension afterwards, the blocked ids)."""
    wanted = ids.select(key).distinct()
    used = references[0].select(key)
    for r in references[1:]:
        used = used.unionByName(r.select(key))
    blocked = wanted.join(used.distinct(), key, "left_semi")
    allowed = wanted.join(blocked, key, "left_anti")
    return dimension.join(allowed, key, "left_anti"), blocked


def rebuild_serving(listings: DataFrame, venues: DataFrame, genres: DataFrame, artists: DataFrame,
                    listing_genres: DataFrame, listing_artists: DataFrame, as_of: dt.date,
                    days: int = RETENTION_DAYS) -> DataFrame:
    """The serving table recomputed from published listings inside retention (rejected rows
    drop out); ``published_at`` and ``updated_at`` come from the listing."""
    keep = listings.where((F.col("status") == "published")
                          & (F.col("event_date") >= F.lit(as_of - dt.timedelta(days=days))))
    events = keep.select("event_id")
    return U.denormalize(keep, venues,
                         U.genre_rollup(listing_genres.join(events, "event_id", "left_semi"), genres),
                         U.lineup_rollup(listing_artists.join(events, "event_id", "left_semi"), artists))


def purge_serving(serving: DataFrame, as_of: dt.date, days: int = RETENTION_DAYS,
                  purge_type: str = "automated") -> tuple[DataFrame, DataFrame]:
    """(serving rows kept, one summary row): rows dated before ``as_of - days`` are dropped."""
    threshold = as_of - dt.timedelta(days=days)
    old = F.col("event_date") < F.lit(threshold)
    summary = serving.agg(F.lit(threshold).alias("threshold_date"),
                          F.count_if(old).cast("bigint").alias("rows_deleted"),
                          F.count_if(~old).cast("bigint").alias("rows_kept"),
                          F.lit(purge_type).alias("purge_type"))
    return serving.where(~old), summary
