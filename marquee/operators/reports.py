"""Serving, moderation and statistics queries.

Listing queries read the serving table, which is written partitioned by
``event_date``; their date predicates prune partitions and push down to the
Parquet scan.  Top-k reports use ``orderBy(...).limit(k)`` (a distributed
top-k) and number the k survivors afterwards.  Full rankings without a limit
are numbered with the range scheme of ``ids.assign_ids`` so that no single
task sorts the whole table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.config import RETENTION_DAYS, STATUSES
from marquee.operators import ids as I


def ranked_top(df: DataFrame, order: list[Column], limit: int, columns: list[str]) -> DataFrame:
    """The first ``limit`` rows in ``order`` with ``rank`` from 1 (a distributed top-k)."""
    top = df.orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *columns)


def ranked_all(df: DataFrame, order: list[Column], columns: list[str]) -> DataFrame:
    """Every row with ``rank`` from 1 in ``order``."""
    numbered = I.assign_ids(df, order, 0, id_col="rank")
    return numbered.select(F.col("rank").cast("int").alias("rank"), *columns)


def live_events(serving: DataFrame, as_of: dt.date, days: int = RETENTION_DAYS) -> DataFrame:
    """The live view: serving rows from ``as_of - days`` on, with no upper bound."""
    return serving.where(F.col("event_date") >= F.lit(as_of - dt.timedelta(days=days)))


def upcoming_events(serving: DataFrame, as_of: dt.date, days: int = 7, limit: int = 50) -> DataFrame:
    """Home page listing: events dated ``as_of`` to ``as_of + days`` inclusive, by date, start
    time (NULL first) and id; the first ``limit``."""
    window = serving.where(F.col("event_date").between(F.lit(as_of), F.lit(as_of + dt.timedelta(days=days))))
    order = [F.col("event_date").asc(), F.col("start_time").asc_nulls_first(), F.col("event_id").asc()]
    return ranked_top(window, order, limit,
                      ["event_id", "event_name", "venue_name", "venue_slug", "event_date", "start_time",
                       "genres_concat", "price_min", "price_max", "is_free", "image_url", "ticket_url"])


def free_events(serving: DataFrame, as_of: dt.date, limit: int = 20) -> DataFrame:
    """Upcoming free events by date then id; the first ``limit``."""
    free = serving.where((F.col("event_date") >= F.lit(as_of)) & F.col("is_free"))
    return ranked_top(free, [F.col("event_date"), F.col("event_id")], limit,
                      ["event_id", "event_name", "venue_name", "event_date", "genres_concat"])


def venue_events(serving: DataFrame, venue_id: int, as_of: dt.date) -> DataFrame:
    """One venue's events from ``as_of`` on, by date then id (no limit)."""
    rows = serving.where((F.col("venue_id") == F.lit(venue_id)) & (F.col("event_date") >= F.lit(as_of)))
    return ranked_all(rows, [F.col("event_date"), F.col("event_id")],
                      ["event_id", "event_name", "event_date", "start_time", "genres_concat", "price_min"])


def genre_stats(serving: DataFrame, listing_genres: DataFrame, genres: DataFrame, as_of: dt.date,
                now: dt.datetime) -> DataFrame:
    """Per genre, the number of distinct serving events on or after ``as_of`` that carry it
    (0 included)."""
    upcoming = serving.where(F.col("event_date") >= F.lit(as_of)).select("event_id")
    links = (listing_genres.select("event_id", "genre_id").distinct()
             .join(upcoming, "event_id", "left_semi"))
    counts = links.groupBy("genre_id").agg(F.count(F.lit(1)).alias("n"))
    return (genres.select("genre_id", "genre_name").join(counts, "genre_id", "left")
            .select("genre_id", "genre_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("upcoming_event_count"),
                    F.lit(now).cast("timestamp_ntz").alias("last_updated")))


def popular_genres(stats: DataFrame, limit: int = 10) -> DataFrame:
    """The genres with the most upcoming events (count above 0), ties to the lower id."""
    return ranked_top(stats.where(F.col("upcoming_event_count") > 0),
                      [F.col("upcoming_event_count").desc(), F.col("genre_id").asc()], limit,
                      ["genre_id", "genre_name", "upcoming_event_count"])


def venue_stats(serving: DataFrame, venues: DataFrame, as_of: dt.date, now: dt.datetime) -> DataFrame:
    """Per venue: upcoming serving events and the latest upcoming date (0 and NULL if none)."""
    upcoming = (serving.where(F.col("event_date") >= F.lit(as_of))
                .groupBy("venue_id").agg(F.count(F.lit(1)).alias("n"), F.max("event_date").alias("last_event_date")))
    return (venues.select("venue_id", "venue_name").join(upcoming, "venue_id", "left")
            .select("venue_id", "venue_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("upcoming_event_count"),
                    "last_event_date", F.lit(now).cast("timestamp_ntz").alias("last_updated")))


def serving_date_span(serving: DataFrame, as_of: dt.date, days: int = RETENTION_DAYS) -> DataFrame:
    """Earliest and latest live date, live count and days from ``as_of`` to the earliest."""
    live = live_events(serving, as_of, days)
    return live.agg(F.min("event_date").alias("earliest_event"), F.max("event_date").alias("latest_event"),
                    F.count(F.lit(1)).cast("bigint").alias("total_events")).select(
        "earliest_event", "latest_event", "total_events",
        F.datediff(F.col("earliest_event"), F.lit(as_of)).cast("int").alias("days_from_as_of"))


def status_metrics(listings: DataFrame, serving: DataFrame) -> DataFrame:
    """Dashboard counts: listings per status (0 when none) plus the serving table's size."""
    per_status = listings.agg(*[F.count_if(F.col("status") == s).alias(s) for s in STATUSES])
    stacked = ", ".join(f"'{s}', `{s}`" for s in STATUSES)
    counts = per_status.selectExpr(f"stack({len(STATUSES)}, {stacked}) as (metric, count)")
    gold = serving.agg(F.lit("gold").alias("metric"), F.count(F.lit(1)).alias("count"))
    return counts.unionByName(gold).select("metric", F.col("count").cast("bigint").alias("count"))


def status_date_summary(listings: DataFrame) -> DataFrame:
    """Per status value: listing count and date range."""
    return listings.groupBy("status").agg(F.count(F.lit(1)).cast("bigint").alias("event_count"),
                                          F.min("event_date").alias("earliest_date"),
                                          F.max("event_date").alias("latest_date"))


def quality_assertions(listings: DataFrame, listing_genres: DataFrame, as_of: dt.date) -> DataFrame:
    """Violation counts of three assertions, with ``passed`` when the count is 0."""
    checks = listings.agg(
        F.count_if(F.col("venue_id").isNull() | F.col("event_date").isNull() | F.col("event_name").isNull())
        .alias("null_required"),
        F.count_if((F.col("status") == "published") & (F.col("event_date") < F.lit(as_of)))
        .alias("published_in_past"))
    stacked = checks.selectExpr("stack(2, 'null_required', null_required, 'published_in_past', published_in_past)"
                                " as (check_name, violations)")
    orphan = (listing_genres.select("event_id").join(listings.select("event_id"), "event_id", "left_anti")
              .agg(F.lit("orphan_genre_links").alias("check_name"), F.count(F.lit(1)).alias("violations")))
    return (stacked.unionByName(orphan)
            .select("check_name", F.col("violations").cast("bigint").alias("violations"),
                    (F.col("violations") == 0).alias("passed")))


def active_venues(venues: DataFrame) -> DataFrame:
    """Active venues ranked by lower-case name (as stored) then id."""
    key = F.lower("venue_name")
    return ranked_all(venues.where(F.col("is_active")), [key, F.col("venue_id")],
                      ["venue_id", "venue_name"])


def pending_queue(listings: DataFrame, venues: DataFrame, limit: int = 50) -> DataFrame:
    """The newest pending listings that have a venue, with the venue name."""
    rows = (listings.where(F.col("status") == "pending")
            .join(venues.select("venue_id", "venue_name"), "venue_id"))
    return ranked_top(rows, [F.col("created_at").desc(), F.col("event_id").desc()], limit,
                      ["event_id", "event_name", "event_date", "start_time", "venue_name", "source_type",
                       "created_at", "status"])


def quarantine_queue(listings: DataFrame, limit: int = 20) -> DataFrame:
    """The newest quarantined listings with their reasons."""
    rows = listings.where(F.col("status") == "quarantined")
    return ranked_top(rows, [F.col("created_at").desc(), F.col("event_id").desc()], limit,
                      ["event_id", "event_name", "event_date", "rejection_reason", "created_at"])


def lookup_events(listings: DataFrame, status: str | None = None, ids: DataFrame | None = None) -> DataFrame:
    """Listings by exact status, by id (``ids`` has ``event_id``), or both."""
    rows = listings
    if status is not None:
        rows = rows.where(F.col("status") == F.lit(status))
    if ids is not None:
        rows = rows.join(ids.select("event_id"), "event_id", "left_semi")
    return rows


def display_labels(serving: DataFrame) -> DataFrame:
    """Printable labels: 'Tue, Feb 10 2026 @ 8:00 PM', 'FREE ENTRY' or 'SGD $20 - $30', venue or 'TBA'."""
    start = F.col("start_time")
    clock = F.date_format(F.try_to_timestamp(F.concat(F.lit("1970-01-01 "), start)), "h:mm a")
    date_label = F.date_format("event_date", "EEE, MMM d yyyy")
    date_label = F.when(start.isNotNull() & (start != "") & clock.isNotNull(),
                        F.concat(date_label, F.lit(" @ "), clock)).otherwise(date_label)

    def money(c: Column) -> Column:
        return F.format_number(F.round(c, 0), 0)

    low = F.coalesce(F.col("price_min"), F.lit(0))
    high = F.col("price_max")
    price = F.concat(F.lit("SGD $"), money(low))
    price = F.when(high.isNotNull() & (high != 0) & (high > low), F.concat(price, F.lit(" - $"), money(high))) \
        .otherwise(price)
    price_label = F.when(F.col("is_free"), F.lit("FREE ENTRY")).otherwise(price)
    return serving.select("event_id", date_label.alias("date_label"), price_label.alias("price_label"),
                          F.coalesce(F.col("venue_name"), F.lit("TBA")).alias("venue_label"))


def moderation_labels(listings: DataFrame) -> DataFrame:
    """What moderators read beside a listing: 'Feb 10, 2026', its source in capitals, and 'Feb 3, 8:05 PM' for its arrival."""
    return listings.select("event_id", F.date_format("event_date", "MMM d, yyyy").alias("date_label"),
                           F.upper("source_type").alias("source_label"),
                           F.date_format("created_at", "MMM d, h:mm a").alias("submitted_label"))
