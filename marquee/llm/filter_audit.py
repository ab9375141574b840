"""How text filters interact: what each removes, alone and after others, in every order of use.

The documents arrive as a stream. Which filters a text fails is a mask of bits, known at once for all
filters but one: a text is a copy if a document with a smaller id holds the same, and that document may
arrive later. Each text's smallest id so far is kept as state. When a smaller one arrives, the mask
counted for the earlier document is taken back and counted anew as a copy, so the counters are right
after every micro-batch and no batch looks at earlier documents again.

The counters by part and mask then answer every question about order, as it changes nothing about
what a text fails.
"""

from __future__ import annotations

import hashlib
import json
from itertools import permutations
from math import factorial

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.texts import slices, strings

LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Name of each filter and whether a text with these words, of which so many differ, fails it.
FILTERS = {
    "A": lambda text, chars, words, distinct: words < 50,
    "B": lambda text, chars, words, distinct: 100 * distinct < 65 * words,
    "C": lambda text, chars, words, distinct: 100 * (len(text) - len(text.translate(None, LETTERS))) > 5 * chars,
    "D": lambda text, chars, words, distinct: len(text) > len(text.translate(None, b"#$%&*|")),
}
COPY = "E"
COPY_BIT = 1 << len(FILTERS)
LOWEST_ID = -(1 << 63)

CELL = ["part", "mask", "good", "toxic"]
CHANGES = "part string, mask int, good boolean, toxic boolean, n long"
FOUND = "doc_id long, part string, text binary, mask int, good boolean, toxic boolean, n long"


def failed(text: str) -> int:
    """Bits of the filters that a text fails by itself."""
    data = text.encode()
    words = data.split()
    facts = data, len(text), len(words), len(set(words))
    return sum(fails(*facts) << bit for bit, fails in enumerate(FILTERS.values()))


def masked(docs: DataFrame) -> DataFrame:
    """doc_id, part, digest of the text and mask of each row of ``docs`` (doc_id, text, part)."""

    def run(batches):
        for batch in slices(batches):
            texts = strings(batch, "text")
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("part"), pa.array([hashlib.blake2b(t.encode(), digest_size=16).digest() for t in texts], pa.binary()),
                pa.array(list(map(failed, texts)), pa.int32())], ["doc_id", "part", "text", "mask"])

    plain = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST_ID)).alias("doc_id"), "text", F.coalesce("part", F.lit("")).alias("part"))
    return plain.mapInArrow(run, "doc_id long, part string, text binary, mask int")


def split_copies(rows: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Rows with the smallest id of their text, and all others, which are copies; equal ones are added up."""
    copy = rows["doc_id"] > rows.groupby("text")["doc_id"].transform("min")
    firsts = rows[~copy].groupby(["doc_id", "text", *CELL], as_index=False)["n"].sum()
    return firsts, rows[copy]


def combine(frames):
    """Count the copies of texts within a task, so that a common text sends few rows to its state."""
    for frame in frames:
        firsts, copies = split_copies(frame)
        counted = copies.assign(mask=copies["mask"] | COPY_BIT).groupby(CELL, as_index=False)["n"].sum()
        # Counted copies need no state; they travel with any text.
        yield pd.concat([firsts, counted.assign(doc_id=0, text=None)])[[c.split()[0] for c in FOUND.split(", ")]]


def retract(_, frames, state):
    """Update the smallest ids of the texts on one shelf and tell how the counters change."""
    rows = pd.concat(frames)
    counted, arrived = rows[rows["text"].isna()], rows[rows["text"].notna()]
    held = pa.ipc.open_stream(state.get[0]).read_pandas() if state.exists else arrived[:0]
    firsts, copies = split_copies(pd.concat([held, arrived]))
    # What was counted before is taken back; what holds now is added.
    changes = pd.concat([counted, held.assign(n=-held["n"]), firsts, copies.assign(mask=copies["mask"] | COPY_BIT)])
    changes = changes.groupby(CELL, as_index=False)["n"].sum()
    table = pa.Table.from_pandas(firsts, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    state.update((sink.getvalue().to_pybytes(),))
    yield changes[changes["n"] != 0]


def count_masks(docs: DataFrame, labels: DataFrame, folder: str, shelves: int) -> DataFrame:
    """Documents by part, mask of failed filters and labels, after all files of the stream ``docs``.

    ``docs`` (doc_id, text, part) is a streaming DataFrame, ``labels`` (doc_id, good, toxic) a plain one.
    Counters and the stream's checkpoint are kept in ``folder``: a later call with the same folder
    counts only new files. ``shelves`` is the number of groups that the texts' state is kept in; a few
    hundred texts for each work well, and it must not change between calls. Returns part, mask, good,
    toxic, n. A null text is empty, a null part an empty string. A row without an id comes before all
    others; rows that share the smallest id of a text are no copies of each other. Documents without a
    label are neither good nor toxic; of several labels the highest counts."""
    spark = docs.sparkSession
    known = (labels.where("doc_id is not null").groupBy("doc_id")
             .agg(*[F.coalesce(F.max(F.col(c).cast("boolean")), F.lit(False)).alias(c) for c in ("good", "toxic")]))
    found = (masked(docs).join(known, "doc_id", "left").fillna(False, ["good", "toxic"]).withColumn("n", F.lit(1).cast("long"))
             .select(*[c.split()[0] for c in FOUND.split(", ")]).mapInPandas(combine, FOUND))
    shelf = F.pmod(F.xxhash64("text", F.when(F.col("text").isNull(), F.hash(*CELL))), F.lit(shelves))
    changes = found.withColumn("shelf", shelf).groupBy("shelf").applyInPandasWithState(retract, CHANGES, "held binary", "update", "NoTimeout")

    def store(batch: DataFrame, epoch: int) -> None:
        # A repeated batch replaces what its first attempt wrote.
        batch.groupBy(*CELL).agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{folder}/changes/epoch={epoch}")

    (changes.writeStream.foreachBatch(store).outputMode("update").option("checkpointLocation", f"{folder}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return counters(spark, folder)


def counters(spark: SparkSession, folder: str) -> DataFrame:
    """The counters that the stream in ``folder`` has reached."""
    changes = spark.read.schema(CHANGES).option("recursiveFileLookup", "true").parquet(f"{folder}/changes")
    return changes.groupBy(*CELL).agg(F.sum("n").alias("n")).where("n > 0")


def audit_orders(counts: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, for each part of ``count_masks`` output.

    Returns part, filter_order, step (from 1) and document counts: kept after this step, removed here,
    redundant (failing this filter but removed earlier), unique_fails (failing no other filter),
    good_lost and toxic_lost (of the removed), and shapley (removed by this filter over all orders)."""
    names = [*FILTERS, COPY]
    steps = [{"filter_order": "".join(order), "step": at + 1, "own": 1 << names.index(order[at]), "before": sum(1 << names.index(f) for f in order[:at])}
             for order in permutations(names) for at in range(len(order))]
    steps = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,own:int,before:int>>")
    # A part has few cells: at most one for each mask and pair of labels.
    cells = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "good", "toxic", "n")).alias("cells"))
    rows = cells.select("part", "cells", F.explode(steps).alias("at")).select("part", "cells", "at.*")

    def total(condition, weight=lambda cell: cell.n) -> Column:
        return F.aggregate(F.filter("cells", condition), F.lit(0).cast("long"), lambda sum_, cell: sum_ + weight(cell))

    own, before = F.col("own"), F.col("before")

    def removed(cell: Column) -> Column:
        return (cell.mask.bitwiseAND(own) > 0) & (cell.mask.bitwiseAND(before) == 0)

    return rows.select(
        "part", "filter_order", "step",
        total(lambda c: c.mask.bitwiseAND(own.bitwiseOR(before)) == 0).alias("kept"), total(removed).alias("removed"),
        total(lambda c: (c.mask.bitwiseAND(own) > 0) & (c.mask.bitwiseAND(before) > 0)).alias("redundant"),
        total(lambda c: c.mask == own).alias("unique_fails"),
        total(lambda c: removed(c) & c.good).alias("good_lost"), total(lambda c: removed(c) & c.toxic).alias("toxic_lost"),
        # In an equal share of all orders each failed filter comes first.
        total(lambda c: c.mask.bitwiseAND(own) > 0, lambda c: (c.n * factorial(len(names)) / F.bit_count(c.mask)).cast("long")).alias("shapley"))
