"""Conforming Bronze records to the listing shape.

``conform_scraped`` turns each scraped record (a struct of variants) into typed listing
fields, ``conform_submission`` does the same for public form posts, following
the form's own defaults.  Both are per-row projections, so they fuse into the
scan's code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import columns as C
from marquee.sources.bronze import form_objects

SCRAPER = "scraper"
USER_SUBMISSION = "user_submission"

# Fields whose conversion can fail, in the order their names are reported.
CONVERTED_FIELDS = ("venue_id", "event_date", "start_time", "end_time", "price_min", "price_max", "is_free")

LISTING_FIELDS = ["venue_id", "event_date", "event_name", "start_time", "end_time", "price_min", "price_max",
                  "is_free", "description", "age_restriction", "ticket_url"]


def _scraped_fields(record: Column) -> dict[str, Column]:
    """Field name -> converted value."""
    m = record.getField
    return {
        "venue_id": C.to_bigint_strict(m("venue_id")),
        "event_date": C.to_iso_date(m("event_date")),
        "event_name": C.as_text(m("event_name")),
        "start_time": C.to_hms(m("start_time")),
        "end_time": C.to_hms(m("end_time")),
        "price_min": C.to_price(m("price_min")),
        "price_max": C.to_price(m("price_max")),
        # An absent key means "not free"; an explicit JSON null stays NULL.
        "is_free": F.when(m("is_free").isNull(), F.lit(False)).otherwise(C.to_boolean_strict(m("is_free"))),
        "description": C.as_text(m("description")),
        # An absent key means all ages; an explicit JSON null stays NULL.
        "age_restriction": F.when(m("age_restriction").isNull(), F.lit("all_ages")).otherwise(C.as_text(m("age_restriction"))),
        "ticket_url": C.as_text(m("ticket_url")),
        "genre_ids": C.to_bigint_array(m("genre_ids")),
        "artist_ids": C.to_bigint_array(m("artist_ids")),
    }


def conform_scraped(records: DataFrame, source_type: str = SCRAPER) -> DataFrame:
    """Typed listing fields for every object record of ``scrape_records`` output.

    A present, non-null value that fails to convert becomes NULL and its field name is
    listed in ``cast_errors``.  Lineage: ``source_type`` and ``source_id`` (the run id).
    Also carries the record's ``genre_ids`` and ``artist_ids`` lists (with ``ids_ok``
    false when a list is present but not a list of integers) for the bridge merge.
    """
    return conform_records(records, source_type).where("is_object").drop("is_object")


def conform_records(records: DataFrame, source_type: str = SCRAPER) -> DataFrame:
    """``conform_scraped`` over every element, objects or not, with an ``is_object`` flag.

    Values are converted first and compared with the raw members after, so each is converted once."""
    converted = records.select("source_id", F.col("position").cast("int").alias("position"), "is_object", "record",
                               *[value.alias(name) for name, value in _scraped_fields(F.col("record")).items()])

    def failed(name: str) -> Column:
        return C.has_value(F.col("record").getField(name)) & F.col(name).isNull()

    return converted.select(
        "source_id", "position", "is_object", *LISTING_FIELDS,
        F.lit(source_type).alias("source_type"),
        C.reasons(*[(failed(name), name) for name in CONVERTED_FIELDS]).alias("cast_errors"),
        "genre_ids", "artist_ids", (~failed("genre_ids") & ~failed("artist_ids")).alias("lists_ok"))


def event_uids(records: DataFrame) -> DataFrame:
    """Idempotency keys of object records whose venue id and date convert."""
    rec = F.col("record")
    venue_id = C.to_bigint_strict(rec.getField("venue_id"))
    event_date = C.to_iso_date(rec.getField("event_date"))
    start_time = C.to_hms(rec.getField("start_time"))
    keyed = (records.where("is_object")
             .select("source_id", F.col("position").cast("int").alias("position"),
                     venue_id.alias("venue_id"), event_date.alias("event_date"), start_time.alias("start_time"))
             .where(F.col("venue_id").isNotNull() & F.col("event_date").isNotNull()))
    return keyed.withColumn("uid", C.event_uid(F.col("venue_id"), F.col("event_date"), F.col("start_time")))


def conform_submission(posts: DataFrame) -> DataFrame:
    """Map public form posts to the listing shape with the form's defaults.

    A present ``is_free`` member (any value) means free and clears both prices.  Empty
    strings and '0' mean "not given" for times, prices, description and ticket URL, and
    all ages for the age; '0.00' survives as a price.  Times in HH:mm are padded.
    """
    forms = form_objects(posts)

    def val(name: str) -> Column:
        return F.try_element_at(F.col("form"), F.lit(name))

    def given(name: str) -> Column:
        return F.when(~C.php_empty(val(name)), val(name))

    free = F.coalesce(F.map_contains_key(F.col("form"), F.lit("is_free")), F.lit(False))
    venue = val("venue_id")
    return forms.select(
        F.col("id").alias("source_id"),
        F.when(venue.rlike(C.DIGITS_PATTERN), venue.try_cast("bigint")).alias("venue_id"),
        val("event_name").alias("event_name"),
        C.iso_date_text(val("event_date")).alias("event_date"),
        C.hms_text(given("start_time")).alias("start_time"),
        C.hms_text(given("end_time")).alias("end_time"),
        val("genres_concat").alias("genres_concat"),
        F.when(~free, C.price_text(given("price_min"))).alias("price_min"),
        F.when(~free, C.price_text(given("price_max"))).alias("price_max"),
        free.alias("is_free"),
        given("description").alias("description"),
        F.coalesce(given("age_restriction"), F.lit("all_ages")).alias("age_restriction"),
        given("ticket_url").alias("ticket_url"),
        F.lit(USER_SUBMISSION).alias("source_type"),
        F.col("form"), F.col("submitted_at"))
