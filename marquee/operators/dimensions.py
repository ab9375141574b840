"""Loading dimension rows (venues, artists, genres) from outside input.

Outside rows get the table's column defaults, a slug (given, or derived from the
name), and new ids above the table's current maximum in input order.  Rows that a
column can't hold are rejected with a reason.  Slugs are unique whatever their case:
the first row with a slug wins; later rows with the same slug, and rows whose slug
the table already holds, are rejected, too.  The first row
per slug is a ``groupBy(slug)`` with ``min_by``, combined partially before the
shuffle, so a slug repeated by many rows never lands whole on one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators import ids as I

VENUE_TYPES = ("club", "bar", "concert_hall", "outdoor", "gallery", "other")
# Reasons for which a row is rejected only because an earlier one has its slug.
REPEATED = ("slug_exists", "repeated_slug")

# Genres that a new warehouse starts with, and their places in lists.
STARTER_GENRES = {
    "Techno": 1, "House": 2, "Trance": 3, "Drum and Bass": 4, "Dubstep": 5, "Electro": 6, "Ambient": 7, "Experimental": 8,
    "Breakbeat": 9, "Garage": 10, "Indie": 12, "AOR": 13, "Electronic": 14, "Progressive": 15, "Minimal": 16, "Deep House": 17,
    "Tech House": 18, "Acid": 19, "Synthwave": 20, "IDM": 21, "Downtempo": 22, "Jungle": 23, "Footwork": 24, "Bass": 25,
    "Trap": 26, "Future Bass": 27, "Glitch": 28, "Industrial": 29, "EBM": 30, "Hardcore": 31, "Other": 999}


@dataclass(frozen=True)
class Dimension:
    key: str
    name: str
    slug: str
    defaults: dict
    longest: dict              # characters that a text column holds


# Column defaults of each dimension table.
DIMENSIONS = {
    "venues": Dimension("venue_id", "venue_name", "venue_slug", {"is_active": True, "venue_type": "other"},
                        {"venue_name": 255, "venue_slug": 255, "postal_code": 10, "google_maps_url": 500}),
    "artists": Dimension("artist_id", "artist_name", "artist_slug", {"is_active": True},
                         {"artist_name": 255, "artist_slug": 255, "spotify_url": 500, "soundcloud_url": 500, "instagram_handle": 100,
                          "website_url": 500}),
    "genres": Dimension("genre_id", "genre_name", "genre_slug", {"is_active": True, "sort_order": 999},
                        {"genre_name": 100, "genre_slug": 100}),
}


def clean_slug(name: Column) -> Column:
    """Lower-case name with every run of other characters as one dash, no dash at either end."""
    dashed = F.regexp_replace(F.lower(F.trim(name)), "[^a-z0-9]+", "-")
    return F.regexp_replace(dashed, "^-+|-+$", "")


def name_slug(name: Column) -> Column:
    """``clean_slug``, or a hash of a name without any Latin letter or digit."""
    return F.when(clean_slug(name) != "", clean_slug(name)).otherwise(F.substring(F.md5(F.trim(name)), 1, 12))


def unfit(columns: list[str], dim: Dimension) -> Column:
    """Why the table can't hold a row, whatever else it holds; NULL when it can.  ``_slug`` is the row's slug."""
    longest = {"_slug" if c == dim.slug else c: n for c, n in dim.longest.items() if c in columns or c == dim.slug}
    reason = F.when(F.coalesce(F.trim(F.col(dim.name)) == "", F.lit(True)), "missing_name")
    for c, n in longest.items():
        reason = reason.when(F.char_length(c) > n, f"{dim.slug if c == '_slug' else c}_too_long")
    if "venue_type" in columns:
        reason = reason.when(~F.col("venue_type").isin(*VENUE_TYPES), "unknown_venue_type")
    if "capacity" in columns:
        reason = reason.when(F.col("capacity") < 0, "negative_capacity")
    return reason


def load_dimension(existing: DataFrame, rows: DataFrame, kind: str, now: Column,
                   order_col: str) -> tuple[DataFrame, DataFrame]:
    """(loaded rows in the table's schema plus ``input_order``, rejected rows with ``reason``).

    ``rows`` carries the table's columns (any subset holding at least the name) and
    ``order_col``, the input order.  Ids start above ``existing``'s maximum.
    """
    dim = DIMENSIONS[kind]
    columns = [c for c in existing.columns if c != dim.key]
    given = F.col(dim.slug) if dim.slug in rows.columns else F.lit(None).cast("string")
    slug = F.lower(F.when(given != "", given).otherwise(name_slug(F.col(dim.name))))
    slugged = rows.withColumn("_slug", slug).withColumn("_reason", unfit(rows.columns, dim))
    misfits = slugged.where("_reason is not null").select(order_col, F.col("_slug").alias("slug"), F.col("_reason").alias("reason"))
    slugged = slugged.where("_reason is null").drop("_reason")
    payload = F.struct(*[F.col(c) for c in rows.columns])
    firsts = slugged.groupBy("_slug").agg(F.min(order_col).alias("_first"),
                                          F.min_by(payload, F.col(order_col)).alias("_row"))
    taken = existing.select(F.lower(dim.slug).alias("_slug")).distinct()
    fresh = firsts.join(taken, "_slug", "left_anti")
    numbered = I.assign_ids(fresh, [F.col("_first")], I.max_id(existing, dim.key),
                            id_col=dim.key)
    out = []
    for c in columns:
        if c == dim.slug:
            e = F.col("_slug")
        elif c in ("created_at", "updated_at"):
            e = F.coalesce(F.col(f"_row.{c}"), now) if c in rows.columns else now
        elif c in rows.columns:
            e = F.col(f"_row.{c}")
            if c in dim.defaults:
                e = F.coalesce(e, F.lit(dim.defaults[c]))
        else:
            e = F.lit(dim.defaults.get(c))
        out.append(e.cast(existing.schema[c].dataType).alias(c))
    loaded = numbered.select(F.col(dim.key).cast(existing.schema[dim.key].dataType).alias(dim.key), *out,
                             F.col("_first").alias("input_order"))
    winners = firsts.select("_slug", "_first")
    rejected = (slugged.join(winners, "_slug", "left")
                .join(taken.withColumn("_taken", F.lit(True)), "_slug", "left")
                .where(F.col("_taken").isNotNull() | (F.col(order_col) != F.col("_first")))
                .select(order_col, F.col("_slug").alias("slug"),
                        F.when(F.col("_taken").isNotNull(), F.lit("slug_exists"))
                        .otherwise(F.lit("repeated_slug")).alias("reason"))
                .unionByName(misfits))
    return loaded, rejected


def feed_rows(feed: DataFrame, kind: str, columns: list[str]) -> DataFrame:
    """The rows that an outside feed offers for one dimension table, under the table's column names."""
    dim = DIMENSIONS[kind]
    given = [c for c in columns if c in feed.columns]
    return feed.where(F.col("kind") == kind.rstrip("s")).select("row_id", F.col("name").alias(dim.name), F.col("slug").alias(dim.slug), *given)


# Details of a venue whose change begins a new version.
VENUE_DETAILS = ["venue_name", "address", "postal_code", "google_maps_url", "capacity", "venue_type"]


def version_venues(venues: DataFrame, rows: DataFrame) -> DataFrame:
    """Every version of each venue's details: first as stored, then as the accepted feed ``rows`` change them.

    ``rows`` has ``row_id``, ``_slug`` in lower case and the details; a NULL there keeps the value before.
    A venue's rows are sorted in one task, but never held in memory together."""
    stored = venues.select(F.lower("venue_slug").alias("venue_slug"), F.lit(0).alias("_later"), F.col("venue_id").alias("_order"),
                           F.lit(None).cast("bigint").alias("row_id"), *VENUE_DETAILS)
    fed = rows.select(F.col("_slug").alias("venue_slug"), F.lit(1).alias("_later"), F.col("row_id").alias("_order"), "row_id", *VENUE_DETAILS)
    in_order = Window.partitionBy("venue_slug").orderBy("_later", "_order")
    known = stored.unionByName(fed).select("venue_slug", "_later", "_order", "row_id",
                                           *[F.last(c, ignorenulls=True).over(in_order).alias(c) for c in VENUE_DETAILS])
    new = F.min("_later").over(Window.partitionBy("venue_slug")) == 1
    known = known.withColumn("venue_type", F.coalesce("venue_type", F.when(new, "other")))
    details = F.struct(*VENUE_DETAILS)
    begins = known.withColumn("_before", F.lag(details).over(in_order)).where(F.col("_before").isNull() | ~details.eqNullSafe(F.col("_before")))
    return begins.select("venue_slug", F.row_number().over(in_order).alias("version"), F.col("row_id").alias("first_row_id"),
                         F.lead(F.lit(1)).over(in_order).isNull().alias("is_current"), *VENUE_DETAILS)
