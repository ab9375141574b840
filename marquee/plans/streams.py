"""Streaming jobs: drain the Bronze tables of a warehouse folder as file streams.

A job keeps its state in the output folder. Called again, also in another session, it merges only the
files that have arrived since."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.plans.context import context
from marquee.plans.ingest import INGEST_COLUMNS
from marquee.sources.tables import FORM_POSTS, SCRAPE_RUNS, find_table
from marquee.streaming import ingest as S

STREAM_COLUMNS = ["event_id", "uid", "venue_id", "event_date", "event_name", "start_time", "end_time", "price_min",
                  "price_max", "is_free", "status", "source_id"]


def stream_ingest_scrapes(spark: SparkSession, root: str) -> DataFrame:
    """Scraper runs read as a stream with a checkpoint and merged micro-batch by micro-batch;
    returns the listing store once the stream is drained."""
    ctx = context(spark, root)
    state_root, checkpoint = S.stream_folders(spark, "ingest-scrapes", root)
    state = S.stream_scrapes(spark, ctx.tables, find_table(spark, root, SCRAPE_RUNS), state_root, checkpoint, ctx.now)
    return state["listings"].select(*STREAM_COLUMNS)


def stream_ingest_forms(spark: SparkSession, root: str) -> DataFrame:
    """Form posts read as a stream and merged into listings as they arrive."""
    ctx = context(spark, root)
    state_root, checkpoint = S.stream_folders(spark, "ingest-forms", root)
    state = S.stream_forms(spark, ctx.tables, find_table(spark, root, FORM_POSTS), state_root, checkpoint, ctx.now)
    return state["listings"].select(*INGEST_COLUMNS)


def stream_publish(spark: SparkSession, root: str) -> DataFrame:
    """After each scrape micro-batch: quarantine, audit, publish, purge and refresh the
    statistics; returns one report row per micro-batch."""
    ctx = context(spark, root)
    state_root, checkpoint = S.stream_folders(spark, "publish", root)
    state = S.stream_publish(spark, ctx.tables, find_table(spark, root, SCRAPE_RUNS), state_root, checkpoint,
                             ctx.as_of, ctx.now)
    return state["report"]
