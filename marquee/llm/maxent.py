"""A hashed maximum-entropy language model with a class-factored softmax.

The chance of a word is that of its class, given the words before it, times that of the word in its
class. Classes come from word endings, so every word has one. The class softmax sums the weights of
hashed features: the word before, the one before that (a skip feature) and the last two classes.
Tasks send gradients, which are summed by blocks of features, and the driver applies them. A word's
share of its class comes from the counts of all words.

Frequent words (a fixed number at most) are looked up in the tasks; the others are joined.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.simhash import LOWER
from marquee.llm.texts import slices, stage, strings

CLASSES = 32
WORD_FEATURES = 2048
FEATURES = 2 * WORD_FEATURES + CLASSES * CLASSES
END = 1
SMOOTH = 0.1
FREQUENT = 1 << 20
HELD_BATCH = 1 << 20
ROUNDS = 3
BLOCKS = 64


def tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and classes of all words of all texts, an end after each text, and the number of tokens by text."""
    words = [t.encode().translate(LOWER).split() for t in texts]
    flat = [w for own in words for w in own]
    counts = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(counts) - 1
    inside = np.ones(int(counts.sum()), np.bool_)
    inside[ends] = False
    hashes, classes = np.full(len(inside), END, np.int64), np.full(len(inside), CLASSES - 1, np.int64)
    if flat:
        hashes[inside] = np.fromiter(map(xxhash.xxh3_64_intdigest, flat), np.uint64, len(flat)).view(np.int64)
        sizes = np.fromiter(map(len, flat), np.int64, len(flat))
        letters, stops = np.frombuffer(b"".join(flat), np.uint8).astype(np.int64), np.cumsum(sizes)
        ending = letters[stops - 1]
        for back in (2, 3):
            ending = ending * 256 + np.where(sizes >= back, letters[np.maximum(stops - back, 0)], 0)
        classes[inside] = (ending * 2654435761 >> 15) % (CLASSES - 1)
    return hashes, classes, counts


def features(hashes: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The active features of each token: three numbers below ``FEATURES``."""
    def back(values: np.ndarray, steps: int, start: int) -> np.ndarray:
        return np.concatenate([np.full(min(steps, len(values)), start), values[:-steps]])

    first, second = back(hashes, 1, END), back(hashes, 2, END)
    second = np.where(first == END, END, second)  # a text starts after an end
    last, before = back(classes, 1, CLASSES - 1), back(classes, 2, CLASSES - 1)
    before = np.where(first == END, CLASSES - 1, before)
    return np.stack([first & WORD_FEATURES - 1, WORD_FEATURES + (second & WORD_FEATURES - 1), 2 * WORD_FEATURES + last * CLASSES + before])


def class_chances(weights: np.ndarray, active: np.ndarray) -> np.ndarray:
    """Softmax over the classes for each token; the last row of ``weights`` is the bias."""
    scores = weights[active[0]] + weights[active[1]] + weights[active[2]] + weights[-1]
    scores -= scores.max(1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(1, keepdims=True)
    return scores


def gradient(weights: np.ndarray, hashes: np.ndarray, classes: np.ndarray, total: np.ndarray, seen: np.ndarray) -> None:
    """Add observed minus expected classes by feature to ``total`` and uses of features to ``seen``."""
    active = features(hashes, classes)
    for start in range(0, len(classes), 1 << 14):
        part, own = active[:, start:start + (1 << 14)], classes[start:start + (1 << 14)]
        off = -class_chances(weights, part)
        off[np.arange(len(own)), own] += 1
        for kind in part:
            order = np.argsort(kind.astype(np.uint16), kind="stable")
            found, first, uses = np.unique(kind[order], return_index=True, return_counts=True)
            total[found] += np.add.reduceat(off[order], first)
            seen[found] += uses


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences of each word: word (a hash), kind (its class), n."""

    def run(batches):
        held, size = [], 0

        def flush():
            words, first, which = np.unique(np.concatenate([h[0] for h in held]), return_index=True, return_inverse=True)
            kinds, counts = np.concatenate([h[1] for h in held])[first], np.bincount(which, np.concatenate([h[2] for h in held]))
            return words, kinds, counts.astype(np.int64)

        def out(found):
            for start in range(0, len(found[0]), 1 << 16):
                yield pa.RecordBatch.from_arrays([pa.array(c[start:start + (1 << 16)]) for c in found], ["word", "kind", "n"])

        for batch in slices(batches):
            hashes, classes, _ = tokens(strings(batch, 0))
            held.append((hashes, classes, np.ones(len(hashes), np.int64)))
            size += len(hashes)
            if size > 2 * HELD_BATCH:
                held = [flush()]
                size = len(held[0][0])
                if size > HELD_BATCH:
                    yield from out(held[0])
                    held, size = [], 0
        if held:
            yield from out(flush())

    return docs.select("text").mapInArrow(run, "word long, kind long, n long").groupBy("word", "kind").agg(F.sum("n").alias("n"))


def train(docs: DataFrame, shares: np.ndarray) -> np.ndarray:
    """Weights of the class softmax, from one pass over ``docs`` (part, text): a part of them for each round."""
    spark = docs.sparkSession
    weights = np.zeros((FEATURES + 1, CLASSES), np.float32)
    weights[-1] = np.log(shares)
    rows = FEATURES // BLOCKS
    for number in range(ROUNDS):
        known = spark.sparkContext.broadcast(weights)

        def slope(batches, known=known):
            total, seen = np.zeros((FEATURES, CLASSES), np.float32), np.zeros(FEATURES, np.float32)
            for batch in slices(batches):
                hashes, classes, _ = tokens(strings(batch, 0))
                gradient(known.value, hashes, classes, total, seen)
            if seen.any():
                yield pa.RecordBatch.from_arrays([pa.array(range(BLOCKS), pa.int32()), pa.array(
                    [np.c_[total[b * rows:(b + 1) * rows], seen[b * rows:(b + 1) * rows]].tobytes() for b in range(BLOCKS)], pa.binary())], ["block", "slope"])

        def add(batches):
            sums = {}
            for batch in batches:
                for block, data in zip(*(c.to_pylist() for c in batch.columns)):
                    sums[block] = sums.get(block, 0) + np.frombuffer(data, np.float32)
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["block", "slope"])

        kind = "block int, slope binary"
        weights = weights.copy()
        for row in docs.where(F.col("part") == number).select("text").mapInArrow(slope, kind).repartition("block").mapInArrow(add, kind).collect():
            data = np.frombuffer(row["slope"], np.float32).reshape(rows, CLASSES + 1)
            # A diagonal Newton step: the curvature of a weight is about how often its class is expected.
            step = data[:, :-1] / (data[:, -1:] * shares + 5)
            weights[row["block"] * rows:(row["block"] + 1) * rows] += np.clip(step, -1, 1) / 3
    return weights


def score_documents(docs: DataFrame) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) with a model of the texts that aren't held out.

    A row is held out if the CRC-32 of its doc_id as text is divisible by 10 (without an id: yes).
    Returns doc_id, held_out, n_tokens (words and one end), n_known (seen in training),
    train_tokens, base_score (from word counts alone) and score, log10 probabilities of the whole
    text. A null text has just the end. Repeated rows are scored, and learned from, one by one. With
    nothing to learn from, all words are unknown. Other columns are ignored."""
    spark = docs.sparkSession
    check = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(0))
    docs = docs.select("doc_id", "text", (check % 10 == 0).alias("held_out"), (F.shiftright(check, 8) % ROUNDS).alias("part"))
    learned = docs.where("not held_out")
    counts = stage(count_words(learned), "words")
    masses, totals = np.full(CLASSES, SMOOTH), [0, 0]
    for row in counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():  # a row per class
        masses[row["kind"]] = row["n"] + SMOOTH * (row["words"] + 1)
        totals = [totals[0] + row["n"], totals[1] + row["words"]]
    least = totals[0] / FREQUENT  # so there are at most FREQUENT such words
    frequent = counts.where(F.col("n") > least).select("word", "n").toArrow()
    order = np.argsort(frequent["word"].to_numpy())
    weights = train(learned, (masses / masses.sum()).astype(np.float32))
    model = spark.sparkContext.broadcast((weights, frequent["word"].to_numpy()[order], frequent["n"].to_numpy()[order], np.log10(masses)))

    def score(batches):
        weights, words, uses, heavy = model.value
        uses, number, part = np.log10(uses + SMOOTH), 0, TaskContext.get().partitionId()
        for batch in slices(batches):
            hashes, classes, sizes = tokens(strings(batch, 1))
            active = features(hashes, classes)
            chance = np.concatenate([class_chances(weights, active[:, s:s + (1 << 14)])[np.arange(len(own)), own]
                                     for s in range(0, len(classes), 1 << 14) for own in [classes[s:s + (1 << 14)]]])
            by_class = np.log10(np.maximum(chance, 1e-30).astype(np.float64)) - heavy[classes]
            at = np.minimum(np.searchsorted(words, hashes), max(len(words) - 1, 0))
            known = words[at] == hashes if len(words) else np.zeros(len(hashes), np.bool_)
            log_uses = np.where(known, uses[at], 0) if len(words) else np.zeros(len(hashes))
            starts = np.cumsum(sizes) - sizes
            rare = np.add.reduceat(~known, starts, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array((part << 40) + number + np.arange(len(sizes))), batch.column(0), batch.column(2), pa.array(sizes),
                pa.array(sizes - rare), pa.array(np.add.reduceat(log_uses, starts)), pa.array(np.add.reduceat(by_class, starts)),
                pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(rare)].astype(np.int32)), pa.array(hashes[~known]))],
                ["row", "doc_id", "held_out", "n_tokens", "frequent", "log_uses", "by_class", "rare"])
            number += len(sizes)

    scored = stage(docs.select("doc_id", "text", "held_out").mapInArrow(
        score, "row long, doc_id long, held_out boolean, n_tokens long, frequent long, log_uses double, by_class double, rare array<long>"), "scored")
    others = (scored.select("row", F.explode("rare").alias("word")).join(counts.where(F.col("n") <= least).select("word", "n"), "word", "left")
              .groupBy("row").agg(F.count("n").alias("others"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTH)).alias("log_others")))
    uses = F.col("log_uses") + F.coalesce("log_others", F.lit(0.0))
    return scored.drop("rare").join(others, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("frequent") + F.coalesce("others", F.lit(0))).alias("n_known"), F.lit(totals[0]).cast("long").alias("train_tokens"),
        (uses - F.col("n_tokens") * float(np.log10(totals[0] + SMOOTH * (totals[1] + 1)))).alias("base_score"), (uses + F.col("by_class")).alias("score"))
