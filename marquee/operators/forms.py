"""Public form posts: venue registration and merging submissions into the listing store.

A post whose venue is 'other' and names a new venue creates it.  The slug rule
is the form's own: every run of characters outside ``a-z0-9`` in the untrimmed
name becomes one dash, and only then is the text lower-cased (so capitals
become dashes).  A post whose slug an existing venue or an earlier post has is rejected
and creates no listing, so the result is the same however the posts are batched.
With clean slugs, the name is lower-cased first and has no dash at either end, and a post
whose slug is taken uses the venue that has it.

Submissions are then validated like scraped records and merged by ``uid``;
unlike scraped records they carry their comma genre list, which publishing
later matches against the genre vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import columns as C
from marquee.operators import ids as I
from marquee.operators.conform import conform_submission
from marquee.operators.dimensions import name_slug
from marquee.operators.validate import constraint_codes
from marquee.sources.bronze import form_objects


def slug_of(name: Column) -> Column:
    """The form's slug rule (dashes first, lower case after)."""
    return F.lower(F.regexp_replace(name, "[^a-z0-9]+", "-"))


@dataclass
class VenueRegistration:
    venues: DataFrame        # new venues: venue_id, venue_name, venue_slug, is_active (+ timestamps)
    rejected: DataFrame      # posts whose slug was taken when they came: id, venue_slug
    post_venue: DataFrame    # the venue of each post that isn't rejected: id, venue_id


def other_posts(posts: DataFrame, clean_slugs: bool = False) -> DataFrame:
    """``id, name, venue_slug`` of the posts that chose 'other' and named a venue."""
    name = F.try_element_at(F.col("form"), F.lit("new_venue_name"))
    return (form_objects(posts).where((F.try_element_at(F.col("form"), F.lit("venue_id")) == "other") & name.isNotNull() & (name != ""))
            .select("id", name.alias("name"), (name_slug if clean_slugs else slug_of)(name).alias("venue_slug")))


def register_venues(posts: DataFrame, venues: DataFrame, base_id: int, now: Column, clean_slugs: bool = False) -> VenueRegistration:
    """Venues created by 'other' posts that name a new venue, numbered above ``base_id``
    in order of each slug's first post."""
    other = other_posts(posts, clean_slugs)
    if clean_slugs:
        venues = venues.groupBy(F.lower("venue_slug").alias("venue_slug")).agg(F.min("venue_id").alias("venue_id"))
    per_slug = (other.groupBy("venue_slug").agg(F.min("id").alias("_first"), F.min_by(F.trim("name"), "id").alias("venue_name"))
                .join(venues.select("venue_slug"), "venue_slug", "left_anti"))
    rejected = other.join(per_slug.select(F.col("_first").alias("id")), "id", "left_anti").select("id", "venue_slug")
    numbered = I.assign_ids(per_slug, [F.col("_first")], base_id, id_col="venue_id")
    new_venues = numbered.select("venue_id", "venue_name", "venue_slug", F.lit(True).alias("is_active"),
                                 now.alias("created_at"), now.alias("updated_at"))
    post_venue = numbered.select(F.col("_first").alias("id"), "venue_id")
    if clean_slugs:
        every = venues.select("venue_slug", "venue_id").unionByName(numbered.select("venue_slug", "venue_id"))
        post_venue, rejected = other.join(every, "venue_slug").select("id", "venue_id"), rejected.where(F.lit(False))
    return VenueRegistration(new_venues, rejected, post_venue)


def submission_records(posts: DataFrame, post_venue: DataFrame) -> DataFrame:
    """Conformed submissions as merge records: 'other' posts take their new venue's id,
    then ``uid`` and the constraint violations are added."""
    conformed = (conform_submission(posts)
                 .join(post_venue.withColumnRenamed("id", "source_id").withColumnRenamed("venue_id", "_new_venue"),
                       "source_id", "left")
                 .withColumn("venue_id", F.coalesce("venue_id", "_new_venue")).drop("_new_venue")
                 .withColumn("position", F.lit(0))
                 .withColumn("is_object", F.lit(True))
                 .withColumn("cast_errors", F.array().cast("array<string>")))
    return (conformed
            .withColumn("uid", F.when(F.col("venue_id").isNotNull() & F.col("event_date").isNotNull(),
                                      C.event_uid(F.col("venue_id"), F.col("event_date"), F.col("start_time"))))
            .withColumn("violations", constraint_codes()))


def check_submission_venues(records: DataFrame, venues: DataFrame) -> DataFrame:
    """Append 'unknown_venue' to the violations of records whose venue does not exist."""
    known = venues.select("venue_id").distinct().withColumn("_known", F.lit(True))
    checked = records.join(known, "venue_id", "left")
    bad = F.col("venue_id").isNotNull() & F.col("_known").isNull()
    return (checked.withColumn("violations", F.when(bad, F.concat("violations", F.array(F.lit("unknown_venue"))))
                               .otherwise(F.col("violations")))
            .drop("_known"))
