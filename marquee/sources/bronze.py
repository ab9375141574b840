"""Bronze inputs: raw scraper runs, form posts and admin edits.

A scraper run stores one JSON array of records in ``raw_payload``.  Elements
are read with ``try_parse_json`` into variants so that dirty payloads never
fail a job: a truncated payload parses to NULL, and each element or member keeps
its JSON kind (object, string, number, null) for the validators downstream.

All operators here are narrow (per-row) transformations; the only work per
run is bounded by the size of that run's own payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.config import EDIT_TYPES
from marquee.functions import columns as C

DEFAULT_SCRAPER_VERSION = "v1.0.0"
UNKNOWN_CLIENT = "unknown"

# The members of a scraped record that the listing store takes.
RECORD_MEMBERS = ("venue_id", "event_date", "event_name", "start_time", "end_time", "price_min", "price_max", "is_free",
                  "description", "age_restriction", "ticket_url", "genre_ids", "artist_ids")


def payload_variants(raw: Column) -> Column:
    """The payload's elements as ARRAY<VARIANT>; NULL when it is not a valid JSON array."""
    return F.try_variant_get(F.try_parse_json(raw), "$", "array<variant>")


def payload_texts(raw: Column) -> Column:
    """The payload's elements as compact JSON text in document order (member order kept);
    string elements come back without their quotes."""
    return F.from_json(raw, "array<string>")


def scrape_records(runs: DataFrame) -> DataFrame:
    """One row per element of every valid payload array, in order.

    Columns: ``source_id`` (run id), ``scraper_source``, ``scraped_at``, ``position``
    (from 0) and ``record`` (its ``RECORD_MEMBERS`` as variants, taken out in one pass over the
    payload), plus ``is_object``.  Invalid payloads give no row.
    """
    records = F.try_variant_get(F.try_parse_json(F.col("raw_payload")), "$", f"array<{C.members_type(RECORD_MEMBERS)}>")
    return (runs
            .select(F.col("id").alias("source_id"), "scraper_source", "scraped_at",
                    F.posexplode(records).alias("position", "record"))
            .withColumn("is_object", F.col("record").isNotNull()))


def explode_scrape_runs(runs: DataFrame) -> DataFrame:
    """Split each run's JSON array into one row per element, keeping order and element text.

    A payload that is not a valid array yields one row with NULL position and element,
    so that no run disappears silently.  ``element`` is compact JSON.
    """
    raw = F.col("raw_payload")
    items = F.arrays_zip(payload_texts(raw).alias("text"), payload_variants(raw).alias("value"))
    # An invalid payload becomes one placeholder item so the run stays visible.
    placeholder = F.array(F.struct(F.lit(None).cast("string").alias("text"),
                                   F.lit(None).cast("variant").alias("value")))
    parts = runs.select(F.col("id").alias("run_id"), "scraper_source", items.isNull().alias("invalid"),
                        F.coalesce(items, placeholder).alias("items"))
    exploded = parts.select("run_id", "scraper_source", "invalid",
                            F.posexplode("items").alias("position", "item"))
    exploded = exploded.withColumn("position", F.when(~F.col("invalid"), F.col("position")))
    value = F.col("item.value")
    element = (F.when(F.col("invalid"), F.lit(None).cast("string"))
               .when(C.is_json_null(value) | F.col("item.text").isNull(), F.lit("null"))
               .when(C.is_string(value), F.to_json(value))
               .otherwise(F.col("item.text")))
    return exploded.select("run_id", "scraper_source", F.col("position").cast("int").alias("position"),
                           element.alias("element"),
                           (~F.col("invalid") & C.is_object(value)).alias("is_object"))


def bundle_scrape_records(records: DataFrame) -> DataFrame:
    """Bronze append of scraper output: one row per run holding its object records as one
    JSON array in position order, with the record count, scraper version and run time.

    ``records`` carries ``run_id, scraper_source, scraped_at, raw_payload`` where the
    payload holds the scraper's records; non-object elements are dropped.  The version
    is the first record's ``scraper_version``, else ``v1.0.0``.
    """
    raw = F.col("raw_payload")
    items = F.arrays_zip(payload_texts(raw).alias("text"), payload_variants(raw).alias("value"))
    objects = F.filter(items, lambda x: C.is_object(x["value"]))
    first = F.get(objects, 0)["value"]
    version = F.coalesce(C.as_text(C.member(first, "scraper_version")), F.lit(DEFAULT_SCRAPER_VERSION))
    bundled = records.select(
        "run_id", "scraper_source", "scraped_at",
        F.size(objects).cast("int").alias("record_count"),
        version.alias("scraper_version"),
        F.concat(F.lit("["), F.array_join(F.transform(objects, lambda x: x["text"]), ","), F.lit("]"))
        .alias("records"))
    return bundled.where(F.col("record_count") > 0)


def form_objects(posts: DataFrame) -> DataFrame:
    """Form posts whose ``raw_form_data`` is a JSON object, with the form as MAP<STRING,STRING>
    in member order (column ``form``)."""
    raw = F.col("raw_form_data")
    is_obj = C.is_object(F.try_parse_json(raw))
    return (posts.withColumn("form", F.when(is_obj, F.from_json(raw, "map<string,string>")))
            .where(F.col("form").isNotNull()))


def append_form_posts(posts: DataFrame) -> DataFrame:
    """Bronze append of form submissions: the form re-encoded as a JSON object of strings,
    with IP and user agent defaulting to 'unknown' when missing or empty."""
    def client(c: str) -> Column:
        return F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit(UNKNOWN_CLIENT)).otherwise(F.col(c))

    return form_objects(posts).select(
        "id", "submitted_at", client("submission_ip").alias("submission_ip"),
        client("user_agent").alias("user_agent"), F.to_json("form").alias("form_data"))


def log_admin_edits(edits: DataFrame) -> DataFrame:
    """Validate raw admin edits: the edit type must be one of the four allowed values exactly
    and the data a JSON object.  ``reason`` is NULL for valid edits, else the failed checks.
    Nothing is applied to listings; this is an audit log."""
    parsed = F.try_parse_json(F.col("raw_edit_data"))
    bad_type = ~F.coalesce(F.col("edit_type").isin(*EDIT_TYPES), F.lit(False))
    bad_json = ~C.is_object(parsed)
    codes = C.reasons((bad_type, "bad_edit_type"), (bad_json, "bad_json"))
    event_id = F.when(~bad_json, F.when(C.is_integer(C.member(parsed, "event_id")),
                                       F.try_variant_get(parsed, "$.event_id", "bigint")))
    return edits.select(
        "id", "edited_at", "admin_username", "edit_type", event_id.alias("event_id"),
        F.when(F.size(codes) > 0, F.array_join(codes, "; ")).alias("reason"))


def edit_decisions(edits: DataFrame, edit_type: str = "delete") -> DataFrame:
    """Admin edits of one type whose data is a JSON object with an integer ``event_id``:
    ``id, edited_at, event_id, edit_notes``."""
    parsed = F.try_parse_json(F.col("raw_edit_data"))
    ev = C.member(parsed, "event_id")
    return (edits.where(F.col("edit_type") == edit_type)
            .select("id", "edited_at", "edit_notes",
                    F.when(C.is_object(parsed) & C.is_integer(ev),
                           F.try_variant_get(parsed, "$.event_id", "bigint")).alias("event_id"))
            .where(F.col("event_id").isNotNull()))
