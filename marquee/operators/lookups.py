"""Membership tests of the ids a record references against the dimension tables.

A record names a venue and lists of genres and artists.  All its references go into one narrow table
of ``(record key, kind, id)``, which is compared with the ids of all dimensions in one join; only the
keys of records with an unknown id come back.  A hot venue is joined like any other skewed key, and the
wide record rows meet nothing but those few keys.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _named(kind: str, ids: Column) -> Column:
    """The ids as an array of ``(kind, id)``."""
    return F.transform(F.coalesce(ids, F.array().cast("array<bigint>")),
                       lambda x: F.struct(F.lit(kind).alias("kind"), x.cast("bigint").alias("id")))


def flag_unknown(records: DataFrame, key: list[str], references: dict[str, tuple[Column, DataFrame]],
                 materialize: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Add a boolean column ``unknown_<kind>`` for each kind of reference.

    ``references`` maps a kind to the record's ids (an array; a NULL array has none, a NULL element is
    unknown) and a one-column DataFrame of known ids.  ``key`` tells the records apart.  ``materialize`` stores the
    keys of records with an unknown id, so that the references are compared once however often the result is used."""
    named = F.concat(*[_named(kind, ids) for kind, (ids, _) in references.items()])
    known = reduce(DataFrame.unionByName, [
        dimension.toDF("id").select(F.lit(kind).alias("kind"), F.col("id").cast("bigint").alias("id"))
        for kind, (_, dimension) in references.items()])
    missing = (records.select(*key, F.explode(named).alias("_ref")).select(*key, "_ref.kind", "_ref.id")
               .join(known, ["kind", "id"], "left_anti")
               .groupBy(*key).agg(*[F.bool_or(F.col("kind") == kind).alias(f"unknown_{kind}") for kind in references]))
    if materialize:
        missing = materialize(missing)
    return records.join(missing, key, "left").fillna(False, [f"unknown_{kind}" for kind in references])
