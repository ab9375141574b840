"""Applying admin edits to the listing store, in the order the admins made them.

Whether an edit is valid depends on what earlier edits left of its listing, so the edits of one listing
are folded in order, all listings at once.  Listings are told apart by ``uid``: a listing that is deleted
and created again is another one.

An edit can also name a listing that an earlier edit created, by an id that depends on how many were
created before.  The fold is therefore repeated with the ids it led to until they no longer change;
each round settles at least the first edit that was still open, and without such edits one round is
enough.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.config import MAX_NAME_LENGTH
from marquee.functions import columns as C
from marquee.operators import ids as I
from marquee.operators import merge as M
from marquee.sources.bronze import RECORD_MEMBERS, log_admin_edits

ADMIN = "admin_manual"
# Columns that an edit's ``changes`` may set, with the conversion of scraped records.
SETTABLE = {"event_name": C.as_text, "price_min": C.to_price, "price_max": C.to_price, "is_free": C.to_boolean_strict}
# Columns that creating a known listing overwrites.
CREATED = ["event_name", "start_time", "end_time", "price_min", "price_max", "is_free", "description",
           "age_restriction", "ticket_url"]
VALUES = ["venue_id", "event_date", *CREATED]


@dataclass
class EditResult:
    listings: DataFrame          # the listing store afterwards
    listing_genres: DataFrame
    listing_artists: DataFrame
    rejected: DataFrame          # id, reason


def parse_edits(edits: DataFrame, venues: DataFrame, genres: DataFrame, artists: DataFrame) -> DataFrame:
    """One row per edit: ``id, kind, event_id, uid`` (of a creation), ``new`` (its values), ``sets`` (which
    columns a change names), both id lists, and ``reason`` when the edit is invalid whatever the store holds."""
    parsed = F.try_parse_json(F.col("raw_edit_data"))
    logged = log_admin_edits(edits).select("id", F.col("edit_type").alias("kind"), "event_id", F.col("reason").alias("log_reason"))
    valid = edits.join(logged.where("log_reason is null").select("id"), "id", "left_semi")
    records = valid.where("edit_type = 'create'").select(
        F.col("id").alias("source_id"), F.lit(0).alias("position"),
        F.try_variant_get(parsed, "$", C.members_type(RECORD_MEMBERS)).alias("record"), F.lit(True).alias("is_object"))
    created = (M.validate_staged(M.stage_records(records, source_type=ADMIN), venues, genres, artists)
               .select(F.col("source_id").alias("id"), "uid", F.struct(*VALUES).alias("record"), "genre_ids", "artist_ids",
                       F.when(F.size("violations") > 0, F.concat_ws("; ", "violations")).alias("record_reason")))

    changes = C.member(F.col("_data"), "changes")
    raw = {name: C.member(F.col("changes"), name) for name in SETTABLE}
    names = F.map_keys(F.from_json(F.to_json(F.col("changes")), "map<string,string>"))
    unfit = [C.has_value(raw[name]) & convert(raw[name]).isNull() for name, convert in SETTABLE.items()]
    reason = (F.when(~C.is_object(F.col("changes")), "no_changes")
              .when(F.size(F.array_except(names, F.array(*map(F.lit, SETTABLE)))) > 0, "unknown_member")
              .when(unfit[0] | unfit[1] | unfit[2] | unfit[3], "bad_value"))
    changed = (valid.where("edit_type in ('update', 'override')").select("id", parsed.alias("_data")).select("id", changes.alias("changes"))
               .select("id", F.struct(*[convert(raw[name]).alias(name) for name, convert in SETTABLE.items()]).alias("change"),
                       F.struct(*[C.is_present(raw[name]).alias(name) for name in SETTABLE]).alias("sets"), reason.alias("change_reason")))
    return (logged.join(created, "id", "left").join(changed, "id", "left")
            .withColumn("reason", F.coalesce("log_reason", "record_reason", "change_reason"))
            .drop("log_reason", "record_reason", "change_reason"))


def _broken(row: Column) -> Column:
    """Why a changed listing can't be stored; NULL when it can."""
    priced = row.price_min.isNotNull() | row.price_max.isNotNull()
    return (F.when(row.event_name.isNull(), "event_name_null").when(row.is_free.isNull(), "is_free_null")
            .when(F.char_length(row.event_name) > MAX_NAME_LENGTH, "event_name_too_long")
            .when((row.price_min < 0) | (row.price_max < 0), "negative_price")
            .when(row.price_max < row.price_min, "max_below_min").when(row.is_free & priced, "free_with_price"))


# What the fold knows of a listing.  ``ref`` is its event id, or minus the id of the edit that created it,
# and NULL while it isn't in the store.  ``source_id`` is the last edit that took effect; the lists come from
# the last creation that gave one.
STATE = ("struct<ref:bigint,row:struct<venue_id:bigint,event_date:date,event_name:string,start_time:string,end_time:string,"
         "price_min:decimal(8,2),price_max:decimal(8,2),is_free:boolean,description:string,age_restriction:string,ticket_url:string>,"
         "source_id:bigint,created:boolean,genre_ids:array<bigint>,artist_ids:array<bigint>,inserted:array<bigint>,"
         "rejected:array<struct<id:bigint,reason:string>>>")


def _step(state: Column, edit: Column) -> Column:
    """The state after one edit."""
    present, creates = state.ref.isNotNull(), edit.kind == "create"
    change = F.struct(*[
        (F.when(edit.sets[c], edit.change[c]).otherwise(state.row[c]) if c in SETTABLE else state.row[c]).alias(c) for c in VALUES])
    reason = (F.when(creates, F.lit(None).cast("string")).when(~present | (state.ref != edit.ref) | edit.ref.isNull(), "unknown_listing")
              .when(edit.kind != "delete", _broken(change)))
    done, deletes = reason.isNull(), edit.kind == "delete"

    def kept(name: str) -> Column:
        """A list of the listing: a creation replaces it unless its own is empty."""
        return (F.when(creates & (F.size(edit[name]) > 0), edit[name])
                .when(~(done & deletes) & present, state[name]))

    return F.struct(
        F.when(creates, F.coalesce(state.ref, -edit.id)).when(~(done & deletes), state.ref).alias("ref"),
        F.when(creates, edit.record).when(done & ~deletes, change).otherwise(state.row).alias("row"),
        F.when(done, edit.id).otherwise(state.source_id).alias("source_id"),
        (creates | (state.created & present)).alias("created"),
        kept("genre_ids").alias("genre_ids"), kept("artist_ids").alias("artist_ids"),
        F.when(creates & ~present, F.concat(state.inserted, F.array(edit.id))).otherwise(state.inserted).alias("inserted"),
        F.when(done, state.rejected).otherwise(F.concat(state.rejected, F.array(F.struct(edit.id.alias("id"), reason.alias("reason")))))
        .alias("rejected")).cast(STATE)


def fold_edits(edits: DataFrame, listings: DataFrame, numbers: DataFrame, base: int) -> DataFrame:
    """``uid`` and the ``STATE`` that each edited listing ends in.

    ``numbers`` (``id, new_id``) are the ids that listings get from the edits that create them."""
    known = listings.select("event_id", F.col("uid").alias("known_uid"))
    late = (numbers.join(edits.select("id", F.col("uid").alias("known_uid")), "id")
            .select(F.col("new_id").alias("event_id"), "known_uid", (-F.col("id")).alias("ref")))
    owners = known.where(F.col("event_id") <= base).withColumn("ref", F.col("event_id")).unionByName(late)
    aimed = (edits.where("reason is null").join(owners, "event_id", "left")
             .withColumn("uid", F.when(F.col("kind") == "create", F.col("uid")).otherwise(F.col("known_uid"))).where("uid is not null"))
    fields = ["id", "kind", "ref", "record", "change", "sets", "genre_ids", "artist_ids"]
    grouped = aimed.groupBy("uid").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("edits"))
    before = grouped.join(listings.select("uid", F.col("event_id").alias("ref"), F.struct(*VALUES).alias("row")), "uid", "left")
    start = F.struct("ref", "row", F.lit(None).alias("source_id"), F.lit(False).alias("created"), F.lit(None).alias("genre_ids"), F.lit(None).alias("artist_ids"),
                     F.array().alias("inserted"), F.array().alias("rejected")).cast(STATE)
    return before.select("uid", F.col("ref").alias("old_id"), F.aggregate("edits", start, _step).alias("state"))


def apply_edits(parsed: DataFrame, listings: DataFrame, listing_genres: DataFrame, listing_artists: DataFrame,
                now: Column, materialize: Callable[[DataFrame], DataFrame] = M.identity) -> EditResult:
    """Apply ``parse_edits`` output (stored, as it is read in every round) to the store and its bridges."""
    spark, base = parsed.sparkSession, I.max_id(listings, "event_id")
    numbers, before = spark.createDataFrame([], "id bigint, new_id bigint"), None
    open_edits = not parsed.where((F.col("event_id") > base) & (F.col("kind") != "create")).isEmpty()
    while True:
        folded = materialize(fold_edits(parsed, listings, numbers, base))
        inserted = folded.select(F.explode("state.inserted").alias("id"))
        numbers = I.assign_ids(inserted, [F.col("id")], base, id_col="new_id")
        after = numbers.agg(F.count("*"), F.sum(F.xxhash64("id", "new_id").cast("decimal(38,0)"))).first()
        if not open_edits or after == before:
            break
        before = after

    ends = (folded.join(numbers.withColumn("ref", -F.col("id")).drop("id"), F.col("state.ref") == F.col("ref"), "left")
            .withColumn("event_id", F.coalesce("new_id", "state.ref")))
    same = F.col("old_id").eqNullSafe(F.col("event_id"))
    old = listings.select("uid", *[F.col(c).alias(f"o_{c}") for c in M.LISTING_COLUMNS if c != "uid"])
    rows = ends.join(old, "uid", "left")
    touched = F.col("state.source_id").isNotNull()

    def column(c: str) -> Column:
        if c in ("uid", "event_id"):
            return F.col(c)
        held = F.when(same, F.col(f"o_{c}"))
        if c in CREATED:
            return F.col(f"state.row.{c}")
        fixed = {"venue_id": F.coalesce(held, "state.row.venue_id"), "event_date": F.coalesce(held, "state.row.event_date"),
                 "status": F.coalesce(held, F.lit("pending")), "created_at": F.coalesce(held, now),
                 "updated_at": F.when(touched, now).otherwise(held), "source_id": F.coalesce("state.source_id", held),
                 "source_type": F.when(touched, ADMIN).otherwise(held), "genres_concat": F.when(~F.col("state.created"), held)}
        return fixed.get(c, held)

    edited = rows.where("event_id is not null").select(*[column(c).cast(listings.schema[c].dataType).alias(c) for c in M.LISTING_COLUMNS])
    store = listings.select(*M.LISTING_COLUMNS).join(folded.select("uid"), "uid", "left_anti").select(*M.LISTING_COLUMNS).unionByName(edited)

    gone = ends.where(F.col("old_id").isNotNull() & ~same).select(F.col("old_id").alias("event_id"))
    lists = ends.where("event_id is not null").select("event_id", F.col("state.genre_ids").alias("genre_list"), F.col("state.artist_ids").alias("artist_list"))
    genres = M.replace_bridge(listing_genres.join(gone, "event_id", "left_anti"), lists, "genre_list", "genre_id", "int", ordered=False)
    artists = M.replace_bridge(listing_artists.join(gone, "event_id", "left_anti"), lists, "artist_list", "artist_id", "bigint", ordered=True)

    # Edits that never met a listing were not folded.
    folded_rejects = folded.select(F.explode("state.rejected").alias("r")).select("r.id", "r.reason")
    met = (numbers.select(F.col("new_id").alias("event_id")).unionByName(listings.where(F.col("event_id") <= base).select("event_id")))
    unmet = (parsed.where("reason is null and kind <> 'create'").join(met, "event_id", "left_anti")
             .select("id", F.lit("unknown_listing").alias("reason")))
    rejected = parsed.where("reason is not null").select("id", "reason").unionByName(folded_rejects).unionByName(unmet)
    return EditResult(store, genres, artists, rejected)
