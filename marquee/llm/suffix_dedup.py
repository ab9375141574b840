"""Removing repeated strings with suffix arrays built by two-stage sorting.

The suffix sort (``suffix_order``) sorts directly only the suffixes that are smaller than their
successors; one scan over the buckets of first bytes puts all others in place. Neighbours in the
order with a long enough common prefix are repeats.

One array over the corpus wouldn't fit anywhere, so equal strings are first brought together.
Every string of the given length contains a sampled group of bytes, the one with the lowest hash;
the strings around groups that occur twice in the corpus are cut out as short pieces and dealt
out by that group. Equal strings have equal groups, so each repeat shows in one task's array.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.texts import cell_filter, maybe_in, paired_blocks, slices, stage
from marquee.llm.window_dedup import LOWEST_ID, among, chosen, keyed, lowest, mixed, rolling, text_mark

GROUP = 24
PART = 1 << 20
BLOCK_BYTES = 1 << 20
LIST_ROWS = 2048


def suffix_order(pieces: list[bytes], length: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted starts of all suffixes of all pieces, in the pieces joined with a byte after each, and where each start's piece ends.

    A suffix reaches to the end of its piece; equal suffixes keep the order of their pieces. With
    ``length`` only that many first bytes need to be in order, so no more of a suffix is copied."""
    joined = b"\0".join(pieces) + b"\0"
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    stops = (np.cumsum(sizes + 1) - 1).astype(np.int32)
    ends = np.repeat(stops, sizes + 1)
    letters = np.frombuffer(joined, np.uint8).astype(np.int16) + 1
    letters[stops] = 0
    # A suffix is smaller than its successor if the next differing letter is larger.
    rise = np.sign(np.diff(letters, append=np.int16(-1))).astype(np.int8)
    turns = np.flatnonzero(rise)
    small = np.repeat(rise[turns] > 0, np.diff(turns, prepend=-1)) & (letters > 0)
    starts = np.flatnonzero(small).astype(np.int32)
    # Sorted one pair of first letters at a time, so that few suffixes are held as copies.
    pairs = letters[starts].astype(np.int32) * 257 + letters[starts + 1]
    starts = starts[np.argsort(pairs, kind="stable")]
    direct = [starts[:0]]
    for part in np.split(starts, np.cumsum(np.bincount(pairs))[np.unique(pairs)][:-1]) if len(starts) else []:
        stop = ends[part] if length is None else np.minimum(ends[part], part + length)
        suffixes = [joined[a:b] for a, b in zip(part.tolist(), stop.tolist())]
        direct.append(part[sorted(range(len(suffixes)), key=suffixes.__getitem__)] if len(part) > 1 else part)
    direct = np.concatenate(direct)
    bounds = np.searchsorted(letters[direct], np.arange(258))
    waiting: list[list[np.ndarray]] = [[] for _ in range(258)]
    order = []
    for letter in range(257):
        if letter:
            levels = [np.concatenate(waiting[letter])] if waiting[letter] else []
            while levels and len(levels[-1]):  # runs of one letter follow from the run that is shorter by one
                before = levels[-1] - 1
                levels.append(before[(before >= 0) & (letters[before] == letter)])
            bucket = np.concatenate([*levels, direct[bounds[letter]:bounds[letter + 1]]])
            order.append(bucket)
        else:
            bucket = stops
        before = bucket[bucket > 0] - 1
        before = before[letters[before] > letter]
        if len(before):
            own = letters[before]
            before = before[np.argsort(own, kind="stable")]
            found, counts = np.unique(own, return_counts=True)
            for target, part in zip(found.tolist(), np.split(before, np.cumsum(counts)[:-1])):
                waiting[target].append(part)
    return np.concatenate(order) if order else starts, ends


def repeated_starts(pieces: list[bytes], length: int) -> np.ndarray:
    """Starts in the joined pieces of all strings of ``length`` bytes that start at two places or more."""
    order, ends = suffix_order(pieces, length)
    order = order[ends[order] - order >= length]
    joined = b"\0".join(pieces) + bytes(8)
    words = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    same = np.arange(len(order) - 1)
    for at in sorted({length - 8, *range(0, length - 7, 8)}, key=lambda x: -(x & -x) if x else -length):
        same = same[words[order[same] + at] == words[order[same + 1] + at]]
    return np.unique(np.concatenate([order[same], order[same + 1]])) if len(same) else order[:0]


def runs(places: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Maximal intervals covered by strings of ``length`` at the sorted ``places``."""
    if not len(places):
        return []
    breaks = np.flatnonzero(np.diff(places) > length)
    return list(zip(places[np.r_[0, breaks + 1]].tolist(), (places[np.r_[breaks, len(places) - 1]] + length).tolist()))


def byte_parts(text: bytes, length: int):
    """Overlapping parts of a text that hold each string of ``length`` once, for bounded memory: (start, hash of each byte group)."""
    for start in range(0, len(text) - length + 1, PART):
        part = np.frombuffer(text, np.uint8, min(PART + length - 1, len(text) - start), start).astype(np.uint64)
        yield start, mixed(rolling(part + np.uint64(1), min(GROUP, length)))


def cut_pieces(rows: DataFrame, searched, length: int) -> DataFrame:
    """Pieces of the searched texts that may hold repeats: low (their sampled group), digest, id, mark, start, piece."""
    width = length - min(GROUP, length) + 1

    def sample(batches):
        for batch in among(batches, searched):
            found = [np.zeros(0, np.uint64)]
            for text in batch.column("text").to_pylist():
                found += [chosen(groups, width) for _, groups in byte_parts(text.encode(), length)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], ["low"])

    repeated = cell_filter(rows.mapInArrow(sample, "low long").groupBy("low").agg(F.count("*").alias("n")).where("n > 1").select("low"))

    def cut(batches):
        for batch in among(batches, searched):
            out = []
            for doc, mark, text in zip(*(batch.column(c).to_pylist() for c in ("id", "mark", "text"))):
                text = text.encode()
                for start, groups in byte_parts(text, length):
                    lows = lowest(groups, width).view(np.int64)
                    edges = np.flatnonzero(np.diff(lows, prepend=~lows[:1], append=~lows[-1:]))
                    some = np.flatnonzero(maybe_in(repeated.value, lows[edges[:-1]]))
                    for low, a, b in zip(lows[edges[some]].tolist(), edges[some].tolist(), edges[some + 1].tolist()):
                        piece = text[start + a:start + b - 1 + length]
                        out.append((low, xxhash.xxh3_128_digest(piece), doc, mark, start + a, piece))
            columns = zip(*out) if out else [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                                             ["low", "digest", "id", "mark", "start", "piece"])

    return rows.mapInArrow(cut, "low long, digest binary, id long, mark long, start long, piece binary")


def sort_pieces(pieces: DataFrame, length: int) -> DataFrame:
    """For each distinct piece (digest) the intervals covered by repeated strings, from one suffix array for many pieces."""
    distinct = pieces.groupBy("low", "digest", "piece").agg(F.count("*").alias("n"))
    dealt = paired_blocks(distinct, "low", F.xxhash64("digest"), LIST_ROWS)

    def find(rows: list[tuple]) -> pa.RecordBatch:
        texts = [r[4] for r in rows]
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
        found = repeated_starts(texts, length)
        bounds, out = np.searchsorted(found, begins), []
        for k, row in enumerate(rows):
            own = [(0, len(row[4]))] if row[5] > 1 else runs(found[bounds[k]:bounds[k + 1]] - begins[k], length)
            if own:
                out.append((row[3], [{"a": a, "b": b} for a, b in own]))
        digests, spans = zip(*out) if out else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array(spans, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))],
                                          ["found", "spans"])

    def run(batches):
        held, size, last = [], 0, None
        for batch in slices(batches, BLOCK_BYTES):
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[:3] != last and size > BLOCK_BYTES:  # only between groups
                    yield find(held)
                    held, size = [], 0
                last = row[:3]
                held.append(row)
                size += len(row[4])
        if held:
            yield find(held)

    group = ["low", "block_a", "block_b"]
    return (dealt.repartition(*group).sortWithinPartitions(*group).select(*group, "digest", "piece", "n")
            .mapInArrow(run, "found binary, spans array<struct<a:long,b:long>>"))


def cut_bytes(rows: DataFrame, repeats: DataFrame, words: int = 0) -> DataFrame:
    """Remove the intervals in ``repeats`` (id, mark, spans) with ``words`` words or more from the texts: id, mark, removed, spans, cut_sha256, kept."""
    touched = cell_filter(repeats.select(F.xxhash64("id", "mark")))

    def cut(batches):
        for batch in slices(batches):
            out = []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                text, merged = text.encode(), []
                for a, b in sorted((s["a"], s["b"]) for s in found):
                    if merged and a <= merged[-1][1]:
                        merged[-1][1] = max(b, merged[-1][1])
                    else:
                        merged.append([a, b])
                merged = [(a, b) for a, b in merged if not words or len(text[a:b].split()) >= words]
                kept = b"".join(text[a:b] for a, b in zip([0, *(b for _, b in merged)], [*(a for a, _ in merged), len(text)]))
                out.append((sum(b - a for a, b in merged), [{"a": a, "b": b} for a, b in merged], hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore")))
            removed, spans, digests, kept = zip(*out) if out else [()] * 4
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("mark"), pa.array(removed, pa.int64()),
                                              pa.array(spans, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))),
                                              pa.array(digests, pa.string()), pa.array(kept, pa.string())],
                                             ["id", "mark", "removed", "spans", "cut_sha256", "kept"])

    return (rows.mapInArrow(lambda batches: among(batches, touched), rows.schema).distinct().join(repeats, ["id", "mark"])
            .mapInArrow(cut, "id long, mark long, removed long, spans array<struct<a:long,b:long>>, cut_sha256 string, kept string"))


def remove_repeats(docs: DataFrame, length: int = 400, texts: bool = False, words: int = 0) -> DataFrame:
    """Remove every byte of ``docs`` (doc_id, text) in a string of ``length`` bytes that also starts anywhere else.

    With ``words``, intervals of fewer words stay; a word cut by the interval's edge counts. Texts are
    judged as UTF-8 on the input, not on what is left. Returns doc_id, n_bytes, n_removed,
    spans (removed intervals of bytes) and kept_sha256; with ``texts`` also mark, which tells rows
    of one id apart (see ``keyed``), and kept, the remaining text (null: all of it) without
    characters that were cut in two. A null text is empty. Repeated rows are copies of each other, so both lose what they share. Other
    columns are ignored."""
    rows = keyed(docs)

    def measure(batches):
        for batch in slices(batches):
            own = [t.encode() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), batch.column("mark"), pa.array([xxhash.xxh3_128_digest(t) for t in own], pa.binary()),
                pa.array(list(map(len, own)), pa.int64()), pa.array([hashlib.sha256(t).hexdigest() for t in own], pa.string()),
                pa.array([len(t) >= length and (not words or len(t.split()) >= words) for t in own], pa.bool_())],
                ["id", "mark", "digest", "n_bytes", "whole_sha256", "long_enough"])

    measured = stage(rows.mapInArrow(measure, "id long, mark long, digest binary, n_bytes long, whole_sha256 string, long_enough boolean"), "measured")
    # Equal texts are searched once; all their strings are repeats by themselves.
    classes = measured.groupBy("digest").agg(F.count("*").alias("copies"), F.min(F.struct("id", "mark")).alias("first"))
    searched = cell_filter(classes.select(F.xxhash64("first.id", "first.mark")))
    pieces = stage(cut_pieces(rows, searched, length), "pieces")
    spans = stage(sort_pieces(pieces, length), "spans")
    repeats = stage(pieces.drop("piece", "low").join(spans, F.col("digest") == F.col("found"))
                    .select("id", "mark", F.explode(F.transform("spans", lambda s: F.struct((s["a"] + F.col("start")).alias("a"), (s["b"] + F.col("start")).alias("b")))).alias("span"))
                    .groupBy("id", "mark").agg(F.collect_list("span").alias("spans")), "repeats")
    cut = cut_bytes(rows, repeats, words)
    cut = stage(cut if texts else cut.drop("kept"), "cut")
    whole = F.expr("copies > 1 and long_enough")
    joined = measured.join(classes.select("digest", "copies"), "digest").join(cut, ["id", "mark"], "left")
    return joined.select(
        F.when(F.col("id") != LOWEST_ID, F.col("id")).alias("doc_id"), "n_bytes",
        F.when(whole, F.col("n_bytes")).otherwise(F.coalesce("removed", F.lit(0))).alias("n_removed"),
        F.when(whole, F.array(F.struct(F.lit(0).cast("long").alias("a"), F.col("n_bytes").alias("b"))))
        .otherwise(F.coalesce("spans", F.array().cast("array<struct<a:long,b:long>>"))).alias("spans"),
        F.when(whole, F.lit(hashlib.sha256(b"").hexdigest())).otherwise(F.coalesce("cut_sha256", "whole_sha256")).alias("kept_sha256"),
        *(["mark", F.when(whole, F.lit("")).otherwise(F.col("kept")).alias("kept")] if texts else []))


def clean_texts(docs: DataFrame, length: int = 400, words: int = 0) -> DataFrame:
    """``docs`` with all columns and rows, repeats removed from the text; see ``remove_repeats``."""
    cut = remove_repeats(docs, length, texts=True, words=words).where("kept is not null").select(
        F.coalesce("doc_id", F.lit(LOWEST_ID)).alias("cut_id"), F.col("mark").alias("cut_mark"), F.col("kept").alias("cut_text")).distinct()
    own = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("own")
    rows = docs.select(own, F.coalesce("doc_id", F.lit(LOWEST_ID)).alias("own_id"), text_mark().alias("own_mark"))
    joined = rows.join(cut, F.expr("own_id = cut_id and own_mark = cut_mark"), "left")
    return joined.select(*(F.coalesce("cut_text", "own.text").alias(c) if c == "text" else F.col(f"own.`{c}`") for c in docs.columns))
