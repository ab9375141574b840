"""Near-duplicate detection by SimHash with a byte-position inverted index.

Fingerprints of 64 bits that differ in few bits share most of their eight bytes, position by
position. The index lists fingerprints under what they hold at three byte positions; the sets of
positions are chosen so that any two fingerprints with enough equal bytes meet in some list. In a
list, shared bytes are tallied for each pair, pairs below the guaranteed minimum are dropped, and
the bit distance of the rest is verified.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.components import components
from marquee.llm.texts import paired_blocks, slices, stage

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
LIST_ROWS = 4096


def text_fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a UTF-8 text: a bit is set if it is set in over half of the shingles' hashes."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    count = max(1, len(words) - shingle + 1)
    starts = [0, *(ends[:count - 1] + 1).tolist()]
    stops = ends[len(words) - count:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, stops)], "<u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, count, 8192):
        ones += np.unpackbits(hashes[part:part + 8192].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of every text."""

    def run(batches):
        for batch in slices(batches):
            found = [text_fingerprint(t.encode() if t else b"", shingle) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def position_sets() -> list[tuple[int, int, int]]:
    """Sets of three byte positions such that any four positions contain one of them.

    Positions form three groups in a ring; a set lies in one group, or has two in a group and one
    in the next. These 20 sets are the fewest possible for eight positions."""
    group = [0, 0, 0, 1, 1, 1, 2, 2]
    found = []
    for places in combinations(range(8), 3):
        inside = sorted(group[p] for p in places)
        if len(set(inside)) == 1 or any(inside.count(g) == 2 and (g + 1) % 3 in inside for g in range(3)):
            found.append(places)
    return found


def near_pairs(a: np.ndarray, b: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of two fingerprint arrays within ``distance`` bits, by tallying equal bytes first."""
    shared = np.zeros((len(a), len(b)), np.uint8)
    left, right = a.view(np.uint8).reshape(-1, 8), b.view(np.uint8).reshape(-1, 8)
    for place in range(8):
        shared += left[:, place, None] == right[None, :, place]
    i, j = np.nonzero(shared >= 8 - distance)
    near = np.bitwise_count(a[i] ^ b[j]) <= distance
    return i[near], j[near]


def spanning_links(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links of fingerprints within ``distance`` bits, at most one for each fingerprint and block beyond what connects them."""
    root = np.arange(len(prints))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return int(x)

    links = []
    for start in range(0, len(prints), 512):
        for i, j in zip(*near_pairs(prints[start:start + 512], prints[start:], distance)):
            a, b = find(start + int(i)), find(start + int(j))
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((start + int(i), start + int(j)))
    return links


def link_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all ``prints`` (node long, fingerprint long, all distinct) within ``distance`` bits.

    Pairs that other links already connect may be left out."""
    if distance > 4:
        raise ValueError("with more than 4 differing bits, fewer than 4 bytes need to be equal")
    value = F.col("fingerprint")
    keys = []
    for number, places in enumerate(position_sets()):
        key = F.lit(number).cast("long")
        for place in places:
            key = key * 256 + F.shiftrightunsigned(value, 8 * place).bitwiseAND(255)
        keys.append(key)
    lists = prints.withColumn("key", F.explode(F.array(*keys)))
    sizes = lists.groupBy("key").agg(F.count("*").alias("listed")).where("listed > 1").select("key")
    lists = paired_blocks(lists.join(sizes, "key", "left_semi"), "key", F.xxhash64("fingerprint"), LIST_ROWS)

    def run(batches):
        held: list[np.ndarray] = []

        def emit(rows: np.ndarray):
            edges = np.flatnonzero((np.diff(rows[:, :3], axis=0) != 0).any(1)) + 1
            out = []
            for group in np.split(rows, edges):
                if len(group) > 1:
                    out += [(int(group[i, 3]), int(group[j, 3])) for i, j in spanning_links(np.ascontiguousarray(group[:, 4]).view(np.uint64), distance)]
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in out], pa.int64()) for k in (0, 1)], ["a", "b"])

        for batch in batches:
            rows = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            held.append(rows)
            if (held[0][0, :3] != rows[-1, :3]).any():  # groups before the last one are complete
                rows = np.concatenate(held)
                last = int(np.flatnonzero((rows[:, :3] != rows[-1, :3]).any(1))[-1]) + 1
                yield emit(rows[:last])
                held = [rows[last:]]
        if held:
            yield emit(np.concatenate(held))

    group = ["key", "block_a", "block_b"]
    return lists.repartition(*group).sortWithinPartitions(*group).select(*group, "node", "fingerprint").mapInArrow(run, "a long, b long").distinct()


def group_documents(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Fingerprint and group of every document of ``docs`` (doc_id, text).

    Documents are linked if their fingerprints differ in at most ``distance`` bits, and a group is
    all that links reach; component_id is its smallest doc_id. A null or blank text has fingerprint
    zero. Repeated rows stay and share a group; rows without an id get a group if another row with
    an id is near them, else null. Other columns are ignored."""
    prints = stage(fingerprints(docs, shingle), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    found = components(link_fingerprints(nodes.where("node is not null"), distance)).withColumnRenamed("node", "linked")
    groups = (nodes.join(found, F.col("node") == F.col("linked"), "left")
              .select(F.col("fingerprint").alias("print"), F.coalesce("component", "node").alias("component_id")))
    return (prints.join(groups, F.col("fingerprint") == F.col("print"))
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_first(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group, that of the smallest doc_id, with all columns.

    Of rows with that same id one stays. Rows without an id can't be told apart and all stay."""
    others = group_documents(docs, shingle, distance).where("doc_id <> component_id").select(F.col("doc_id").alias("other_id")).distinct()
    first = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    own = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("own")
    return (docs.select(own, "doc_id").join(others, F.col("doc_id") == F.col("other_id"), "left_anti")
            .withColumn("copy", first).where("copy = 1 or doc_id is null").select("own.*"))
