"""Jobs that clean the warehouse up: duplicate venues, retired dimension rows, drift of the serving table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.config import RETENTION_DAYS
from marquee.operators import cleanup as CL
from marquee.operators import moderation as W
from marquee.operators.dimensions import DIMENSIONS
from marquee.plans.context import context

# Columns of a serving row whose drift visitors would notice.
VISIBLE_COLUMNS = ["event_name", "event_date", "venue_name", "venue_slug", "genre_count", "genres_concat", "artists_concat"]


def merge_duplicate_venues(spark: SparkSession, root: str) -> DataFrame:
    """Unite venues entered more than once, with their listings; writes venues, listings, both bridges
    and which venue each removed one became.  Returns the listing store with what each listing absorbed."""
    ctx = context(spark, root)
    t, out = ctx.tables, ctx.out
    merged = out.replace(CL.duplicate_venues(t.venues), "merged_venues")
    result = CL.merge_venues(t.venues, merged, t.listings, t.listing_genres, t.listing_artists)
    absorbed = out.replace(result.absorbed, "absorbed_listings")
    out.replace(result.venues, "venues")
    genres = out.replace(result.listing_genres, "listing_genres")
    artists = out.replace(result.listing_artists, "listing_artists")
    rows = out.replace(result.listings, "listings").select("event_id", "uid", "venue_id", "event_date", "status")
    for counted, name in ((absorbed.select(F.col("kept_id").alias("event_id")), "absorbed_count"), (genres, "genre_count"), (artists, "artist_count")):
        rows = rows.join(counted.groupBy("event_id").agg(F.count(F.lit(1)).alias(name)), "event_id", "left")
    return rows.fillna(0, ["absorbed_count", "genre_count", "artist_count"])


def prune_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Delete retired venues, artists and genres that nothing references; writes all three tables."""
    ctx = context(spark, root)
    t, out = ctx.tables, ctx.out
    found = (CL.retired_rows(t.venues, "venues", t.listings).unionByName(CL.retired_rows(t.artists, "artists", t.listing_artists))
             .unionByName(CL.retired_rows(t.genres, "genres", t.listing_genres)))
    found = out.replace(found, "retired_dimension_rows")
    for kind in ("venues", "artists", "genres"):
        table, key = getattr(t, kind), DIMENSIONS[kind].key
        gone = found.where(F.col("deleted") & (F.col("kind") == kind.rstrip("s"))).select(F.col("dimension_id").cast(table.schema[key].dataType).alias(key))
        out.replace(CL.without_genres(table, gone) if kind == "genres" else table.join(gone, key, "left_anti").select(*table.columns), kind)
    return found


def reconcile_serving(spark: SparkSession, root: str) -> DataFrame:
    """Events on which the serving table has drifted from the listing store; changes neither."""
    ctx = context(spark, root)
    t = ctx.tables
    rebuilt = W.rebuild_serving(t.listings, t.venues, t.genres, t.artists, t.listing_genres, t.listing_artists, ctx.as_of)
    return CL.reconcile(t.serving_events, rebuilt, F.lit(ctx.as_of - dt.timedelta(days=RETENTION_DAYS)), VISIBLE_COLUMNS)
