"""Moving old raw inputs out of the live tables into an archive by table and day.

The move has two steps: the rows are added to the archive, then the live table is written without them.
The archive takes only rows whose id it doesn't hold, so a run that stopped anywhere is just repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.context import JobContext, context
from marquee.sources import storage
from marquee.sources.tables import ADMIN_EDITS, FORM_POSTS, SCRAPE_RUNS

# When the rows of each raw table arrived.
ARRIVAL = {SCRAPE_RUNS: "scraped_at", FORM_POSTS: "submitted_at", ADMIN_EDITS: "edited_at"}


def read_archive(ctx: JobContext, name: str) -> DataFrame | None:
    """The archived rows of a raw table with their ``archive_day``; None before the first run."""
    folder, columns = ctx.out.path(f"archive/{name}"), getattr(ctx.tables, name).schema.add("archive_day", "date")
    return ctx.spark.read.schema(columns).parquet(folder) if storage.exists(ctx.spark, f"{folder}/_SUCCESS") else None


def archive_table(ctx: JobContext, name: str, before: dt.date) -> DataFrame:
    """Move the rows of days before ``before``; returns the inventory of both places by day."""
    rows = getattr(ctx.tables, name).withColumn("archive_day", F.to_date(ARRIVAL[name]))
    old, held = rows.where(F.col("archive_day") < F.lit(before)), read_archive(ctx, name)
    if held is not None:
        old = old.join(held.select("id"), "id", "left_anti").select(*rows.columns)
    old.hint("rebalance", "archive_day").write.mode("append").partitionBy("archive_day").parquet(ctx.out.path(f"archive/{name}"))
    live = ctx.out.replace(rows.where(F.col("archive_day") >= F.lit(before)).drop("archive_day"), name)

    def inventory(df: DataFrame, archived: bool) -> DataFrame:
        return df.groupBy(F.lit(name).alias("table_name"), F.col("archive_day").alias("day")).agg(
            F.count(F.lit(1)).alias("row_count"), F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.lit(archived).alias("archived"))

    return inventory(read_archive(ctx, name), True).unionByName(inventory(live.withColumn("archive_day", F.to_date(ARRIVAL[name])), False))


def archive_bronze(spark: SparkSession, root: str, days: int = 90) -> DataFrame:
    """Move raw inputs older than ``days`` days to the archive; returns where each day's rows are."""
    ctx = context(spark, root)
    before = ctx.as_of - dt.timedelta(days=days)
    parts = [archive_table(ctx, name, before) for name in ARRIVAL]
    return ctx.out.replace(parts[0].unionByName(parts[1]).unionByName(parts[2]), "bronze_inventory")
