"""Idempotent merge of scraped records into the listing store and its bridges.

Records apply in ``(run id, position)`` order, as if upserted one by one:

* the first sighting of an unseen ``uid`` fixes its new ``event_id`` (ids
  continue above the store's maximum in first-sighting order);
* the *last* valid record of a ``uid`` sets the overwritten columns, NULLs
  included; everything else (id, status, venue, date, created time) is kept;
* each bridge takes the last *non-empty* list of the ``uid``, which may come
  from an earlier record than the values.

The sequential semantics become one set operation: a ``groupBy(uid)`` with
``min``/``max_by`` aggregates (partially aggregated on the map side, so a hot
listing key never lands whole on one task), one full outer join with the
store on ``uid``, and anti-join-plus-union replacement of bridge rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import columns as C
from marquee.operators import ids as I
from marquee.operators.conform import SCRAPER, conform_records
from marquee.operators.lookups import flag_unknown
from marquee.operators.validate import constraint_codes
from marquee.sources.bronze import scrape_records

# Columns of the listing store, in table order.
LISTING_COLUMNS = [
    "event_id", "uid", "venue_id", "event_date", "event_name", "start_time", "end_time", "genres_concat",
    "price_min", "price_max", "price_notes", "is_free", "description", "age_restriction", "ticket_url",
    "event_url", "fb_event_url", "image_url", "status", "rejection_reason", "source_type", "source_id",
    "created_by", "created_at", "updated_at", "published_at"]

# Columns an upsert of a known uid overwrites, even with NULL.
UPSERT_COLUMNS = ["event_name", "start_time", "end_time", "genres_concat", "price_min", "price_max", "is_free",
                  "description", "age_restriction", "ticket_url", "source_type", "source_id"]

RECORD_KEY = ["source_id", "position"]


def stage_records(records: DataFrame, max_overnight_hours: int = 0, source_type: str = SCRAPER) -> DataFrame:
    """Conform records (``source_id, position, record, is_object``): typed fields, ``uid`` and
    ``constraint_violations`` (column and CHECK rules) -- ready to be materialized."""
    return (conform_records(records, source_type)
            .withColumn("uid", F.when(F.col("venue_id").isNotNull() & F.col("event_date").isNotNull(),
                                      C.event_uid(F.col("venue_id"), F.col("event_date"), F.col("start_time"))))
            .withColumn("constraint_violations", constraint_codes(max_overnight_hours)))


def stage_scrape_records(runs: DataFrame, max_overnight_hours: int = 0) -> DataFrame:
    """Parse and conform every element of every run once."""
    return stage_records(scrape_records(runs), max_overnight_hours)


def validate_staged(staged: DataFrame, venues: DataFrame, genres: DataFrame, artists: DataFrame,
                    keep_unknown: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Add ``violations``: the constraint codes followed by reference checks (venue exists,
    genre and artist lists are lists of known, unrepeated ids).  ``keep_unknown`` stores the keys of
    records with an unknown id (see ``flag_unknown``)."""
    venue = F.when(F.col("venue_id").isNotNull(), F.array("venue_id"))
    checked = flag_unknown(staged, RECORD_KEY, {"venue": (venue, venues.select("venue_id")),
                                                "genre": (F.col("genre_ids"), genres.select("genre_id")),
                                                "artist": (F.col("artist_ids"), artists.select("artist_id"))},
                           keep_unknown)

    def repeated(c: str) -> Column:
        return F.coalesce(F.size(F.array_distinct(F.col(c))) < F.size(F.col(c)), F.lit(False))

    refs = C.reasons(
        (F.col("unknown_venue"), "unknown_venue"),
        (~F.col("lists_ok"), "bad_id_list"),
        (repeated("genre_ids"), "repeated_genre"),
        (F.col("unknown_genre"), "unknown_genre"),
        (repeated("artist_ids"), "repeated_artist"),
        (F.col("unknown_artist"), "unknown_artist"))
    violations = F.when(~F.col("is_object"), F.col("constraint_violations")).otherwise(
        F.concat(F.col("constraint_violations"), refs))
    return checked.withColumn("violations", violations).drop("unknown_venue", "unknown_genre", "unknown_artist")


@dataclass
class IngestResult:
    listings: DataFrame          # the listing store afterwards (all columns)
    listing_genres: DataFrame    # the genre bridge afterwards
    listing_artists: DataFrame   # the artist bridge afterwards
    rejects: DataFrame           # source_id, position, violations
    per_uid: DataFrame           # uid, event_id, is_new, first_source_id, ...
    valid: DataFrame             # valid records with uid


def identity(df: DataFrame) -> DataFrame:
    return df


def number_new(fresh: DataFrame, base_id: int) -> DataFrame:
    """Ids for the unseen uids of ``fresh`` (``uid, first_seen``), in order of first sight."""
    return (I.assign_ids(fresh.select("uid", "first_seen"), [F.col("first_seen")], base_id, id_col="_new_id")
            .select("uid", "_new_id"))


def merge_records(valid: DataFrame, listings: DataFrame, now: Column, base_id: int,
                  materialize: Callable[[DataFrame], DataFrame] = identity,
                  order_cols: tuple[str, ...] = ("source_id", "position"),
                  new_ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Upsert valid records (with ``uid``) into ``listings``.

    Records apply in ``order_cols`` order.  Records that carry ``genres_concat`` (form posts) set it; scraped records clear it.

    Returns (new listing store, per-uid summary with ``event_id``, ``is_new`` and the last
    non-empty genre and artist lists).  ``materialize`` stores one row per uid of the records, so that
    the numbering, both results and the bridges built from the summary reuse it; it grows with the records, not
    with the store.  New uids are numbered above ``base_id`` unless ``new_ids`` (see ``number_new``) holds
    their ids already.
    """
    order = F.struct(*order_cols)
    has_text = "genres_concat" in valid.columns
    value_cols = ["venue_id", "event_date", "event_name", "start_time", "end_time", "price_min", "price_max",
                  "is_free", "description", "age_restriction", "ticket_url", "source_type", "source_id"]
    if has_text:
        value_cols.append("genres_concat")
    values = F.struct(*[F.col(c) for c in value_cols])
    for c in ("genre_ids", "artist_ids"):
        if c not in valid.columns:
            valid = valid.withColumn(c, F.lit(None).cast("array<bigint>"))

    def nonempty(c: str) -> Column:
        return F.when(F.size(F.col(c)) > 0, order)

    per_uid = valid.groupBy("uid").agg(
        F.min(order).alias("first_seen"),
        F.max_by(values, order).alias("last"),
        F.max_by(F.col("genre_ids"), nonempty("genre_ids")).alias("genre_list"),
        F.max_by(F.col("artist_ids"), nonempty("artist_ids")).alias("artist_list"))

    # The listings that have each uid: an empty list where they have no id, NULL where there is none.
    held = listings.where("uid is not null").groupBy("uid").agg(F.collect_list("event_id").alias("held_ids"))
    per_uid = materialize(per_uid.join(held, "uid", "left"))
    if new_ids is None:
        new_ids = number_new(per_uid.where("held_ids is null"), base_id)
    per_uid = per_uid.join(new_ids, "uid", "left")
    existing = listings.select(*[F.col(c).alias(f"o_{c}") if c != "uid" else F.col(c) for c in LISTING_COLUMNS])
    rows = existing.join(per_uid.select("uid", "last", "_new_id"), "uid", "full_outer")

    matched = F.col("last").isNotNull()

    def old(c: str) -> Column:
        return F.col(f"o_{c}")

    def last(c: str) -> Column:
        return F.col(f"last.{c}")

    out = []
    for c in LISTING_COLUMNS:
        if c == "event_id":
            e = F.coalesce(old("event_id"), F.col("_new_id"))
        elif c == "uid":
            e = F.col("uid")
        elif c in ("venue_id", "event_date"):
            e = F.coalesce(old(c), last(c))
        elif c == "genres_concat":
            # Scraped records carry no genre text, so their upsert clears it; form posts set it.
            e = F.when(matched, last(c) if has_text else F.lit(None).cast("string")).otherwise(old(c))
        elif c in UPSERT_COLUMNS:
            e = F.when(matched, last(c)).otherwise(old(c))
        elif c == "status":
            e = F.coalesce(old("status"), F.lit("pending"))
        elif c == "created_at":
            e = F.coalesce(old("created_at"), now)
        elif c == "updated_at":
            e = F.when(matched, now).otherwise(old("updated_at"))
        else:
            e = old(c)
        out.append(e.alias(c))
    store = rows.select(*out)
    summary = per_uid.select("*", F.explode_outer("held_ids").alias("held_id")).select(
        F.coalesce("held_id", "_new_id").alias("event_id"), "uid", F.col("held_ids").isNull().alias("is_new"),
        F.col("last.source_id").alias("last_source_id"),
        F.col(f"first_seen.{order_cols[0]}").alias("first_order_key"),
        F.col("first_seen.source_id").alias("first_source_id"), "genre_list", "artist_list")
    return store, summary


def replace_bridge(bridge: DataFrame, per_uid: DataFrame, list_col: str, id_col: str, id_type: str,
                   ordered: bool) -> DataFrame:
    """Replace each touched listing's bridge rows by its last non-empty list.

    Genre bridge: ``is_primary`` marks the first element.  Artist bridge (``ordered``):
    ``performance_order`` counts from 1 and ``is_headliner`` marks the first.
    Existing copies of a row collapse to one.
    """
    touched = per_uid.where(F.col(list_col).isNotNull())
    fresh = touched.select("event_id", F.posexplode(list_col).alias("_pos", id_col))
    if ordered:
        fresh = fresh.select("event_id", F.col(id_col).cast(id_type).alias(id_col),
                             (F.col("_pos") + 1).cast("int").alias("performance_order"),
                             (F.col("_pos") == 0).alias("is_headliner"))
    else:
        fresh = fresh.select("event_id", F.col(id_col).cast(id_type).alias(id_col),
                             (F.col("_pos") == 0).alias("is_primary"))
    kept = bridge.join(touched.select("event_id"), "event_id", "left_anti").select(*fresh.columns)
    return kept.dropDuplicates(["event_id", id_col]).unionByName(fresh)


def ingest_scrapes(staged: DataFrame, listings: DataFrame, listing_genres: DataFrame,
                   listing_artists: DataFrame, venues: DataFrame, genres: DataFrame, artists: DataFrame,
                   now: Column, materialize: Callable[[DataFrame], DataFrame] = identity,
                   keep_unknown: Callable[[DataFrame], DataFrame] | None = None) -> IngestResult:
    """Merge staged scrape records (see ``stage_scrape_records``) into the store.  ``keep_unknown`` stores the
    keys of records with an unknown id, which both the merge and the rejects need."""
    checked = validate_staged(staged, venues, genres, artists, keep_unknown)
    ok = F.size("violations") == 0
    valid = checked.where(ok)
    rejects = checked.where(~ok).select("source_id", "position", "violations")
    base = I.max_id(listings, "event_id")
    store, per_uid = merge_records(valid, listings, now, base, materialize)
    new_genres = replace_bridge(listing_genres, per_uid, "genre_list", "genre_id", "int", ordered=False)
    new_artists = replace_bridge(listing_artists, per_uid, "artist_list", "artist_id", "bigint", ordered=True)
    return IngestResult(store, new_genres, new_artists, rejects, per_uid, valid)


def ingest_counts(valid: DataFrame, per_uid: DataFrame) -> DataFrame:
    """Per run: processed valid records, new listings (first sightings of unseen uids)
    and updates (the rest)."""
    processed = valid.groupBy(F.col("source_id").alias("run_id")).agg(F.count(F.lit(1)).alias("processed"))
    new = (per_uid.where("is_new").groupBy(F.col("first_source_id").alias("run_id"))
           .agg(F.count(F.lit(1)).alias("new_count")))
    return (processed.join(new, "run_id", "left")
            .select("run_id", "processed", F.coalesce("new_count", F.lit(0)).cast("bigint").alias("new_count"))
            .withColumn("updated_count", F.col("processed") - F.col("new_count")))
