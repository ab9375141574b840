"""Validation: column and CHECK constraints, and foreign keys.

Each validator returns the codes of every rule a row breaks, in a fixed
order, as an ``ARRAY<STRING>``; callers split valid rows from rejects on
``size(violations) = 0``.  A NULL operand passes a comparison, as a database
CHECK constraint would let it pass.

Foreign-key checks are joins.  Dimension tables are left to the optimizer:
a small one is broadcast after Spark checks its size, a large one is joined
by shuffle, and adaptive execution splits a skewed (hot) key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.config import AGE_RESTRICTIONS, MAX_NAME_LENGTH
from marquee.functions import columns as C


def _seconds(t: Column) -> Column:
    return (F.substring(t, 1, 2).cast("int") * 3600 + F.substring(t, 4, 2).cast("int") * 60
            + F.substring(t, 7, 2).cast("int"))


def ends_before_start(start: Column, end: Column, max_overnight_hours: int = 0) -> Column:
    """End earlier than start (HH:mm:ss text), unless it wraps past midnight within the
    allowance.  NULL when either is NULL."""
    before = end < start
    if max_overnight_hours <= 0:
        return before
    wrap = (F.lit(86400) - _seconds(start) + _seconds(end)) <= F.lit(max_overnight_hours * 3600)
    return before & ~wrap


def constraint_codes(max_overnight_hours: int = 0) -> Column:
    """Violations of a conformed record (columns of ``conform_records``), in order."""
    c = F.col
    not_object = ~c("is_object")
    codes = C.reasons(
        (c("venue_id").isNull(), "venue_id_null"),
        (c("event_date").isNull(), "event_date_null"),
        (c("event_name").isNull(), "event_name_null"),
        (F.char_length(c("event_name")) > MAX_NAME_LENGTH, "event_name_too_long"),
        (F.size(c("cast_errors")) > 0, "bad_value"),
        ((c("price_min") < 0) | (c("price_max") < 0), "negative_price"),
        (~c("age_restriction").isin(*AGE_RESTRICTIONS), "age_invalid"),
        (c("is_free").isNull(), "is_free_null"),
        (ends_before_start(c("start_time"), c("end_time"), max_overnight_hours), "end_before_start"),
        (c("price_max") < c("price_min"), "max_below_min"),
        (c("is_free") & (c("price_min").isNotNull() | c("price_max").isNotNull()), "free_with_price"),
    )
    return F.when(not_object, F.array(F.lit("not_object"))).otherwise(codes)


def check_constraints(conformed: DataFrame, max_overnight_hours: int = 0) -> DataFrame:
    """``source_id, position, is_valid, violations`` for every element of every run."""
    v = constraint_codes(max_overnight_hours)
    return conformed.select("source_id", "position", (F.size(v) == 0).alias("is_valid"), v.alias("violations"))


def split_valid(df: DataFrame, violations: str = "violations") -> tuple[DataFrame, DataFrame]:
    """(rows with no violation, rows with at least one)."""
    ok = F.size(F.col(violations)) == 0
    return df.where(ok), df.where(~ok)


def orphans(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Rows of ``child`` whose ``key`` names no row of ``parent`` (NULL keys included)."""
    parent_keys = parent.select(F.col(parent_key or key).alias(key)).where(F.col(key).isNotNull())
    return child.join(parent_keys, key, "left_anti")


def with_parents(child: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Rows of ``child`` whose every key in ``parents`` names a row of that key's table."""
    for key, parent in parents.items():
        child = child.join(parent.select(key), key, "left_semi").select(*child.columns)
    return child


def check_foreign_keys(listings: DataFrame, listing_genres: DataFrame, listing_artists: DataFrame,
                       venues: DataFrame, genres: DataFrame, artists: DataFrame) -> DataFrame:
    """One row per broken reference: ``child, event_id, missing, ref_id``.

    Inactive dimension rows still count as present.  A bridge row can break two references.
    """
    def broken(child_df: DataFrame, child: str, key: str, parent: DataFrame, missing: str) -> DataFrame:
        return (orphans(child_df.select("event_id", key), parent, key)
                .select(F.lit(child).alias("child"), "event_id", F.lit(missing).alias("missing"),
                        F.col(key).cast("bigint").alias("ref_id")))

    events = listings.select("event_id")
    found = (broken(listings, "listings", "venue_id", venues, "venue")
             .unionByName(_bridge_event_orphans(listing_genres, events, "listing_genres"))
             .unionByName(broken(listing_genres, "listing_genres", "genre_id", genres, "genre"))
             .unionByName(_bridge_event_orphans(listing_artists, events, "listing_artists"))
             .unionByName(broken(listing_artists, "listing_artists", "artist_id", artists, "artist")))
    # Bridge tables may hold copies of a row; report each broken reference once.
    return found.dropDuplicates()


def _bridge_event_orphans(bridge: DataFrame, events: DataFrame, child: str) -> DataFrame:
    return (bridge.select("event_id").join(events, "event_id", "left_anti")
            .select(F.lit(child).alias("child"), "event_id", F.lit("event").alias("missing"),
                    F.col("event_id").alias("ref_id")))
