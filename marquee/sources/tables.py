"""Reading the warehouse tables.

A warehouse folder holds one Parquet dataset per table, named ``<table>.parquet``.
The folder that jobs write to can be read just so: there, each table's name points
to its latest version.  Several folders can be given, separated by commas; a table
comes from the first that has it, so ``"<output>,<input>"`` goes on from what
earlier jobs wrote.

Readers only declare the scan: column pruning and filter pushdown happen when
a job selects from it.

Bronze tables hold raw JSON text whose parsing is the most CPU-heavy step of
the ingest.  A Bronze dataset stored as a few large files scans in a few tasks,
which would leave most cores idle during the parse; such a scan is spread by a
hash of the row's unique id over the session's parallelism.  A scan that is
already split at least that wide (many files, as on a cluster) is left alone,
so no shuffle is added there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.sources import storage
from marquee.sources.warehouse import current_version

# Dimensions of the star schema.
GENRES = "genres"
VENUES = "venues"
ARTISTS = "artists"
# Silver: the moderated listing store and its bridges.
LISTINGS = "listings"
LISTING_GENRES = "listing_genres"
LISTING_ARTISTS = "listing_artists"
# Gold: the denormalized serving table.
SERVING_EVENTS = "serving_events"
# Bronze inputs.
SCRAPE_RUNS = "scrape_runs"
FORM_POSTS = "form_posts"
ADMIN_EDITS = "admin_edits"
SEARCH_REPLIES = "search_replies"
PROFILE_SAVES = "profile_saves"
# Outside rows offered for the dimensions.
DIMENSION_FEED = "dimension_feed"

# Bronze tables and the unique id their rows are spread by.
BRONZE_KEYS = {SCRAPE_RUNS: "id", FORM_POSTS: "id", ADMIN_EDITS: "id", SEARCH_REPLIES: "request_id",
               PROFILE_SAVES: "save_id"}

ALL_TABLES = (GENRES, VENUES, ARTISTS, LISTINGS, LISTING_GENRES, LISTING_ARTISTS, SERVING_EVENTS,
              SCRAPE_RUNS, FORM_POSTS, ADMIN_EDITS, SEARCH_REPLIES, PROFILE_SAVES, DIMENSION_FEED)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def find_table(spark: SparkSession, root: str, name: str) -> str:
    """Path of the newest state of a table in the first of the folders in ``root`` that has it."""
    folders = [folder.strip().rstrip("/") for folder in root.split(",")]
    for folder in folders:
        path = table_path(folder, name)
        found = path if storage.exists(spark, path) else current_version(spark, folder, name)
        if found:
            return found
    return table_path(folders[-1], name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily scan one table of the warehouse folder ``root``."""
    return spark.read.parquet(find_table(spark, root, name))


def spread_for_parsing(df: DataFrame, key: str) -> DataFrame:
    """``df`` spread over the session's parallelism by a hash of ``key`` when its scan
    has fewer splits than that; otherwise ``df`` unchanged (no shuffle)."""
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots, key)


class Tables:
    """Lazy access to the tables of one warehouse folder, by attribute."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._overrides: dict[str, DataFrame] = {}

    def override(self, name: str, df: DataFrame) -> None:
        """Serve ``df`` for table ``name`` from now on (a newer state written by a job)."""
        self._overrides[name] = df

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name in self._overrides:
            return self._overrides[name]
        if name in BRONZE_KEYS:
            return spread_for_parsing(read_table(self.spark, self.root, name), BRONZE_KEYS[name])
        if name in ALL_TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
