"""Removing repeated passages by Rabin-Karp hashes of every fixed-length window of words.

A window is a repeat if its word sequence also starts earlier in the corpus. Each window's rolling
hash is counted in Spark, the first place of each hash is found, and all later places are merged
into maximal intervals of removed words.

Most windows occur once and need not be shuffled. Every window contains a sampled group of words
(the one with the lowest hash of its groups); a window whose group occurs once in the corpus
can't be a repeat. The groups are counted first, and a bitmap of fixed size holds those seen
twice. The bitmap may let single windows through, never hold a repeated one back, and the count
that follows is exact.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.texts import cell_filter, maybe_in, slices, stage

BASE = np.uint64(0x9E3779B97F4A7C15)
UNBASE = np.uint64(pow(int(BASE), -1, 1 << 64))
GROUP = 6
LOWEST_ID = -(1 << 63)
SPANS = "spans array<struct<start:long,end:long>>"


def powers(base: np.uint64, count: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(count - 1, base)]))


def rolling(words: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hash (modulo 2**64) of each window of ``length`` word hashes."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    # Sums of word * BASE**position up to each place; a window's sum is divided by the power of its start.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers(BASE, len(words)))])
    return (sums[length:] - sums[:-length]) * powers(UNBASE, count)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread hash values over all bits."""
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbours, by doubling."""
    span, low = 1, values
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    return low if span == width else np.minimum(low[:len(values) - width + 1], low[width - span:])


def chosen(values: np.ndarray, width: int) -> np.ndarray:
    """Each value that is the lowest of some ``width`` neighbours, once for every place that holds it."""
    edge = np.zeros(width - 1, np.uint64)
    return values[~lowest(~np.concatenate([edge, lowest(values, width), edge]), width) == values]


def group_hashes(words: list[bytes], length: int) -> np.ndarray:
    """Of each group of words in windows of ``length``, its hash, if it is the lowest in one of them."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    own, group = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)), min(GROUP, length)
    return chosen(mixed(rolling(own, group)), length - group + 1)


def window_hashes(words: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window its hash, and the lowest hash of a group of words in it."""
    if len(words) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    own = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    group = min(GROUP, length)
    return mixed(rolling(own, length)), lowest(mixed(rolling(own, group)), length - group + 1)


def kept_digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def text_mark() -> Column:
    """A checksum of the ``text`` column, null as empty."""
    return F.shiftright(F.crc32(F.coalesce("text", F.lit("")).cast("binary")), 1)


def keyed(docs: DataFrame) -> DataFrame:
    """id, mark, key and text: rows are told apart by their id and a checksum of the text.

    Rows without an id get the lowest one; a null text is empty."""
    rows = docs.select(F.coalesce("doc_id", F.lit(LOWEST_ID)).alias("id"), text_mark().alias("mark"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.select("id", "mark", F.xxhash64("id", "mark").alias("key"), "text")


def among(batches, keys):
    """Slices of the rows whose ``key`` may be in the bitmap ``keys``."""
    for batch in slices(batches):
        yield batch.filter(pa.array(maybe_in(keys.value, batch.column("key").to_numpy())))


def find_repeats(rows: DataFrame, firsts: DataFrame, length: int) -> DataFrame:
    """id, mark and starts of all windows that also start earlier, searching the ``keyed`` rows in ``firsts``."""
    searched = cell_filter(firsts.select(F.xxhash64("id", "mark")))

    def sample(batches):
        for batch in among(batches, searched):
            found = [group_hashes(text.encode().split(), length) for text in batch.column("text").to_pylist()]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], ["low"])

    repeated = cell_filter(rows.mapInArrow(sample, "low long").groupBy("low").agg(F.count("*").alias("n")).where("n > 1").select("low"))

    def emit(batches):
        for batch in among(batches, searched):
            columns = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]]
            for doc, mark, text in zip(*(batch.column(c).to_pylist() for c in ("id", "mark", "text"))):
                hashes, lows = window_hashes(text.encode().split(), length)
                starts = np.flatnonzero(maybe_in(repeated.value, lows.view(np.int64)))
                for column, values in zip(columns, (hashes[starts].view(np.int64), np.full(len(starts), doc), (mark << 32) + starts)):
                    column.append(values)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], ["hash", "id", "place"])

    windows = rows.mapInArrow(emit, "hash long, id long, place long")
    counted = (windows.groupBy("hash").agg(F.count("*").alias("n"), F.min(F.struct("id", "place")).alias("first")).where("n > 1")
               .select(F.col("hash").alias("repeated"), F.col("first.id").alias("first_id"), F.col("first.place").alias("first_place")))
    return (windows.join(counted, F.col("hash") == F.col("repeated")).where("id <> first_id or place <> first_place")
            .groupBy("id", F.shiftright("place", 32).alias("mark"))
            .agg(F.collect_list(F.col("place").bitwiseAND(0xFFFFFFFF).cast("int")).alias("starts")))


def cut_windows(rows: DataFrame, repeats: DataFrame, length: int) -> DataFrame:
    """Merge the repeated windows of each document into maximal intervals and remove them."""
    touched = cell_filter(repeats.select(F.xxhash64("id", "mark")))

    def cut(batches):
        for batch in slices(batches):
            out = []
            for text, starts in zip(batch.column("text").to_pylist(), batch.column("starts").to_pylist()):
                words, starts = text.encode().split(), np.array(starts)
                edges = np.zeros(len(words) + 1, np.int64)
                edges[starts] += 1
                edges[starts + length] -= 1
                removed = np.cumsum(edges) > 0
                turns = np.flatnonzero(np.diff(removed, prepend=False)).tolist()
                out.append((int(removed.sum()), [{"start": a, "end": b} for a, b in zip(turns[::2], turns[1::2])],
                            kept_digest([w for w, gone in zip(words, removed.tolist()) if not gone])))
            removed, spans, digests = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), batch.column("mark"), pa.array(removed, pa.int64()),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(digests, pa.string())],
                ["id", "mark", "removed", "spans", "cut_sha256"])

    return (rows.mapInArrow(lambda batches: among(batches, touched), rows.schema).distinct().join(repeats, ["id", "mark"])
            .mapInArrow(cut, f"id long, mark long, removed long, {SPANS}, cut_sha256 string"))


def remove_repeats(docs: DataFrame, length: int = 20) -> DataFrame:
    """Remove every word of ``docs`` (doc_id, text) that lies in a repeated window of ``length`` words.

    Of equal windows the one in the smallest doc_id, then at the earliest start, stays. Returns
    doc_id, n_words, n_removed, spans (removed intervals of words as [start, end)) and kept_sha256 of
    the kept words joined by spaces. A null text has no words. Rows equal in id and text count as
    one document and get the same result; rows without an id come before all others. Other columns
    are ignored."""
    rows = keyed(docs)

    def measure(batches):
        for batch in slices(batches):
            texts = [t.encode() for t in batch.column("text").to_pylist()]
            words = [t.split() for t in texts]
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), batch.column("mark"), pa.array([xxhash.xxh3_128_digest(t) for t in texts], pa.binary()),
                pa.array(list(map(len, words)), pa.int64()), pa.array(list(map(kept_digest, words)), pa.string())],
                ["id", "mark", "digest", "n_words", "whole_sha256"])

    measured = stage(rows.mapInArrow(measure, "id long, mark long, digest binary, n_words long, whole_sha256 string"), "measured")
    # Of equal texts only the first is searched: in the others every window is a repeat.
    firsts = measured.groupBy("digest").agg(F.min(F.struct("id", "mark")).alias("first")).select("digest", "first.id", "first.mark")
    repeats = stage(find_repeats(rows, firsts, length), "repeats")
    changed = stage(cut_windows(rows, repeats, length), "cut")
    copies = measured.join(firsts.select("digest", F.col("id").alias("first_id")), "digest").join(changed, ["id", "mark"], "left")
    whole = F.expr(f"id <> first_id and n_words >= {length}")
    return copies.select(
        F.when(F.col("id") != LOWEST_ID, F.col("id")).alias("doc_id"), "n_words",
        F.when(whole, F.col("n_words")).otherwise(F.coalesce("removed", F.lit(0))).alias("n_removed"),
        F.when(whole, F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_words").alias("end"))))
        .otherwise(F.coalesce("spans", F.array().cast("array<struct<start:long,end:long>>"))).alias("spans"),
        F.when(whole, F.lit(hashlib.sha256(b"").hexdigest())).otherwise(F.coalesce("cut_sha256", "whole_sha256")).alias("kept_sha256"))
