"""Jobs that load outside rows into the dimension tables and keep the versions of venues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import dimensions as D
from marquee.plans.context import JobContext, context


def load_kind(ctx: JobContext, kind: str) -> tuple[DataFrame, DataFrame]:
    """(rows loaded into one dimension table, rejected feed rows with their reason), both written."""
    table = getattr(ctx.tables, kind)
    rows = D.feed_rows(ctx.tables.dimension_feed, kind, table.columns)
    loaded, rejected = D.load_dimension(table, rows, kind, ctx.now_col, "row_id")
    return ctx.out.replace(loaded, f"loaded_{kind}"), ctx.out.replace(rejected, f"rejected_{kind}")


def load_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Load outside venues, artists and genres; writes the three tables.  Returns what became of every
    offered row: its new id and slug, or the reason for which it was rejected."""
    ctx = context(spark, root)
    feed = ctx.tables.dimension_feed
    kinds = [kind.rstrip("s") for kind in D.DIMENSIONS]
    found = feed.where(~F.coalesce(F.col("kind").isin(*kinds), F.lit(False))).select(
        "row_id", "kind", F.lit(None).cast("bigint").alias("dimension_id"), "name", "slug", F.lit("unknown_kind").alias("reason"))
    for kind, dim in D.DIMENSIONS.items():
        table = getattr(ctx.tables, kind)
        loaded, rejected = load_kind(ctx, kind)
        ctx.out.replace(table.unionByName(loaded.select(*table.columns)), kind)
        names = feed.select("row_id", "kind", "name")
        found = (found.unionByName(loaded.select(F.col("input_order").alias("row_id"), F.col(dim.key).cast("bigint").alias("dimension_id"),
                                                 F.col(dim.slug).alias("slug"), F.lit(None).cast("string").alias("reason")).join(names, "row_id"))
                 .unionByName(rejected.withColumn("dimension_id", F.lit(None).cast("bigint")).join(names, "row_id")))
    return ctx.out.replace(found, "dimension_load")


def seed_genres(spark: SparkSession, root: str) -> DataFrame:
    """Add the starter genres that the genre table lacks; writes and returns the table."""
    ctx = context(spark, root)
    genres = ctx.tables.genres
    rows = spark.createDataFrame(list(D.STARTER_GENRES.items()), "genre_name string, sort_order int")
    loaded, _ = D.load_dimension(genres, rows, "genres", ctx.now_col, "sort_order")
    return ctx.out.replace(genres.unionByName(loaded.select(*genres.columns)), "genres")


def version_venues(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each venue's details as the outside feed changes them; writes the versions, and
    the venues with their current details."""
    ctx = context(spark, root)
    venues, columns = ctx.tables.venues, D.VENUE_DETAILS
    loaded, rejected = load_kind(ctx, "venues")
    accepted = (loaded.select(F.col("input_order").alias("row_id"), F.col("venue_slug").alias("_slug"))
                .unionByName(rejected.where(F.col("reason").isin(*D.REPEATED)).select("row_id", F.col("slug").alias("_slug"))))
    rows = D.feed_rows(ctx.tables.dimension_feed, "venues", venues.columns).join(accepted, "row_id")
    versions = ctx.out.replace(D.version_venues(venues, rows), "venue_versions")
    current = versions.where("is_current").select(F.col("venue_slug").alias("_slug"), F.struct(*columns).alias("_now"))
    every = venues.unionByName(loaded.select(*venues.columns)).join(current, F.lower("venue_slug") == F.col("_slug"))
    changed = ~F.struct(*columns).eqNullSafe(F.col("_now"))
    ctx.out.replace(every.withColumn("updated_at", F.when(changed, ctx.now_col).otherwise(F.col("updated_at")))
                    .withColumns({c: F.col(f"_now.{c}") for c in columns}).select(*venues.columns), "venues")
    return versions
