"""Document quality from the quality of its lines, by a linear-chain conditional random field.

Every line is good or bad. How likely each is depends on the line's own features, those of the lines
before and after it, and on the neighbours' labels. Forward and backward passes give each line's chance
of being good; their mean, weighted by the lines' lengths, becomes the score of the document.

Only whole documents have labels. A good one is taken to have good lines only, a bad one at least one
bad line, and training raises the likelihood of just that. It needs no more than a bounded sample of
labelled documents, since the model has few weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.texts import slices, strings

SYMBOLS, DIGITS, STOPS = b"#*$%&|<>{}[]\\=~^_+@", b"0123456789", b".!?\"':;)"
MARKS = b",.;:!?'\"()-/"
CAPITALS = bytes(range(65, 91))
FEATURES = 12
# Weights: own, previous and next line's features, a constant, first and last line.
WIDTH = 3 * FEATURES + 3


def share(line: bytes, characters: bytes) -> float:
    return (len(line) - len(line.translate(None, characters))) / len(line)


def line_features(line: bytes, repeated: bool) -> tuple:
    words = line.split()
    if not words:
        return (1.0,) + (0.0,) * (FEATURES - 1)
    n = len(words)
    again = sum(map(bytes.__eq__, words, words[1:])) / n
    return (0.0, share(line, SYMBOLS) ** 0.5, share(line, DIGITS) ** 0.5, share(line, MARKS) ** 0.5, share(line, CAPITALS) ** 0.5,
            again ** 0.5, 1 - len(set(words)) / n, min(len(line) / n, 20) / 10, min(n, 64) ** 0.5 / 8, float(n < 4),
            float(words[-1][-1] in STOPS), float(repeated))


def text_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Features of every line, and the lines' lengths. An empty text is one empty line."""
    lines, seen, rows = text.split(b"\n"), set(), []
    for line in lines:
        rows.append(line_features(line, line in seen))
        seen.add(line)
    return np.array(rows, np.float32), np.array([len(line) + 1 for line in lines], np.float64)


def with_neighbours(own: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Full feature rows of lines of texts that begin at ``starts`` and end before ``ends``."""
    rows = np.zeros((len(own), WIDTH), np.float32)
    rows[:, :FEATURES] = own
    rows[1:, FEATURES:2 * FEATURES] = own[:-1]
    rows[:-1, 2 * FEATURES:3 * FEATURES] = own[1:]
    rows[starts, FEATURES:2 * FEATURES] = 0
    rows[ends - 1, 2 * FEATURES:3 * FEATURES] = 0
    rows[:, -3] = 1
    rows[starts, -2] = 1
    rows[ends - 1, -1] = 1
    return rows


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


@dataclass
class Chains:
    """Lines of several texts, laid out one text after the other."""
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: list[np.ndarray]) -> Chains:
        ends = np.cumsum([len(t) for t in texts])
        starts = ends - [len(t) for t in texts]
        return cls(with_neighbours(np.concatenate(texts), starts, ends), starts, ends)

    def messages(self, unary: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of good against bad that reach each line from those up to it and from those after it.

        ``change[i, j]`` is the weight of label ``j`` after ``i``. Each step handles one line of every text."""
        forward, backward = unary.copy(), np.zeros(len(unary))
        order = np.argsort(self.starts - self.ends, kind="stable")
        starts, ends = self.starts[order], self.ends[order]
        # Texts in order of falling length: those with over ``at`` lines come first.
        counts = np.searchsorted(starts - ends, -np.arange(1, (ends - starts).max(initial=0)), "left")
        for at, count in enumerate(counts.tolist(), 1):
            here = starts[:count] + at
            before = forward[here - 1]
            forward[here] += np.logaddexp(change[0, 1], before + change[1, 1]) - np.logaddexp(change[0, 0], before + change[1, 0])
            here = ends[:count] - 1 - at
            after = unary[here + 1] + backward[here + 1]
            backward[here] = np.logaddexp(change[1, 0], after + change[1, 1]) - np.logaddexp(change[0, 0], after + change[0, 1])
        return forward, backward


@dataclass
class LineModel:
    weights: np.ndarray      # of the features, for a good line
    change: np.ndarray       # of each pair of neighbouring labels
    scale: np.ndarray        # from the mean chance of good lines to the score of a text

    def good_lines(self, chains: Chains) -> np.ndarray:
        """Each line's chance of being good, all lines of its text considered."""
        forward, backward = chains.messages(chains.rows @ self.weights, self.change)
        return sigmoid(forward + backward)

    def mean_good(self, chains: Chains, lengths: np.ndarray) -> np.ndarray:
        """Length-weighted mean of the lines' chances in each text, as log-odds."""
        good = np.add.reduceat(self.good_lines(chains) * lengths, chains.starts) / np.add.reduceat(lengths, chains.starts)
        good = np.clip(good, 1e-4, 1 - 1e-4)
        return np.log(good / (1 - good))

    def score(self, chains: Chains, lengths: np.ndarray) -> np.ndarray:
        return sigmoid(self.scale[0] + self.scale[1] * self.mean_good(chains, lengths))


def all_good_gradient(chains: Chains, weights: np.ndarray, change: np.ndarray, good: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood that texts marked ``good`` have good lines only and the others don't, with its gradients."""
    unary = chains.rows @ weights
    forward, backward = chains.messages(unary, change)
    later = np.ones(len(unary), bool)
    later[chains.starts] = False
    at = np.flatnonzero(later)
    right = unary[at] + backward[at]
    # Chance of each pair of labels of a line and the one before it.
    pairs = np.stack([np.full(len(at), change[0, 0]), change[0, 1] + right, forward[at - 1] + change[1, 0], forward[at - 1] + change[1, 1] + right])
    pairs = np.exp(pairs - np.logaddexp.reduce(pairs, axis=0))
    # A text is all good if its first line is, and then each line after a good one.
    steps = forward + backward
    steps[at] = change[1, 1] - change[1, 0] + right
    whole = np.minimum(np.add.reduceat(-np.logaddexp(0, -steps), chains.starts), -1e-9)
    rest = np.log(-np.expm1(whole))
    pull = np.where(good, 1.0, -np.exp(whole - rest))
    each = np.repeat(pull, chains.ends - chains.starts)
    observed = np.array([0, 0, 0, 1.0])[:, None]
    return (float(np.where(good, whole, rest).sum()), chains.rows.T @ (each * (1 - sigmoid(forward + backward))),
            ((observed - pairs) @ each[at]).reshape(2, 2))


def climb(rise, values: np.ndarray, steps: int, memory: int = 12) -> np.ndarray:
    """Maximize a function by limited-memory quasi-Newton steps; ``rise`` gives its value and gradient."""
    height, slope = rise(values)
    past = []
    for _ in range(steps):
        way, shares = slope.copy(), []
        for moved, turned in reversed(past):
            shares.append(moved @ way / (moved @ turned))
            way -= shares[-1] * turned
        way *= past[-1][0] @ past[-1][1] / (past[-1][1] @ past[-1][1]) if past else 1 / max(1.0, np.abs(slope).sum())
        for (moved, turned), part in zip(past, reversed(shares)):
            way += (part - turned @ way / (moved @ turned)) * moved
        size = 1.0
        while True:
            new_height, new_slope = rise(values + size * way)
            if new_height >= height + 1e-4 * size * (slope @ way):
                break
            size /= 2
            if size < 1e-6:
                return values
        moved, turned = size * way, slope - new_slope
        if moved @ turned > 1e-12:
            past = [*past, (moved, turned)][-memory:]
        done = new_height - height < 1e-7
        values, height, slope = values + moved, new_height, new_slope
        if done:
            break
    return values


def train(texts: list[np.ndarray], lengths: list[np.ndarray], good: np.ndarray, steps: int = 150, decay: float = 1e-5) -> LineModel:
    """Fit the weights to texts, given as the features and lengths of their lines, and whether each is good.

    Without texts every score is 0.5."""
    model = LineModel(np.zeros(WIDTH), np.zeros((2, 2)), np.zeros(2))
    if not len(good):
        return model
    chains = Chains.of(texts)

    def rise(values: np.ndarray) -> tuple[float, np.ndarray]:
        total, by_weight, by_change = all_good_gradient(chains, values[:WIDTH], values[WIDTH:].reshape(2, 2), good)
        return (total / len(good) - decay / 2 * float(values @ values),
                np.concatenate([by_weight, by_change.ravel()]) / len(good) - decay * values)

    values = climb(rise, np.zeros(WIDTH + 4), steps)
    model.weights, model.change = values[:WIDTH], values[WIDTH:].reshape(2, 2)
    # Newton steps of a logistic regression on the mean chance of good lines.
    inputs = np.stack([np.ones(len(good)), model.mean_good(chains, np.concatenate(lengths))], 1)
    for _ in range(20):
        chance = sigmoid(inputs @ model.scale)
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-2 * np.eye(2)
        model.scale = model.scale + np.linalg.solve(curve, inputs.T @ (good - chance) - 1e-2 * model.scale)
    return model


def fit(docs: DataFrame, labels: DataFrame, sample: int = 10000, most_lines: int = 200) -> LineModel:
    """Train on ``docs`` (doc_id, text) with ``labels`` (doc_id, good).

    Of the labelled ids ``sample`` are chosen by a hash, so more rows don't make training longer; texts
    of over ``most_lines`` lines are left out of it. Rows without an id, text or label don't take part."""
    chosen = labels.where("doc_id is not null and good is not null").orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(sample)

    def measure(batches):
        for batch in slices(batches):
            found = [(text_features(text.encode()), good) for text, good in zip(strings(batch, "text"), batch.column("good").to_pylist())]
            kept = [(own.tobytes(), lengths.tobytes(), good) for (own, lengths), good in found if len(own) <= most_lines]
            yield pa.RecordBatch.from_pylist([dict(zip(("own", "lengths", "good"), k)) for k in kept],
                                             pa.schema([("own", pa.binary()), ("lengths", pa.binary()), ("good", pa.bool_())]))

    joined = docs.where("text is not null").join(chosen, "doc_id").select("text", F.col("good").cast("boolean").alias("good"))
    rows = sorted(tuple(r) for r in joined.mapInArrow(measure, "own binary, lengths binary, good boolean").collect())
    return train([np.frombuffer(own, np.float32).reshape(-1, FEATURES) for own, _, _ in rows],
                 [np.frombuffer(lengths) for _, lengths, _ in rows], np.array([good for _, _, good in rows], bool))


def score_documents(docs: DataFrame, model: LineModel) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text): the higher, the likelier the document is good.

    Returns doc_id, score (0 to 1), n_lines and n_bad_lines (those likelier bad than good). A null text
    counts as empty. Repeated rows get the same score; other columns are ignored."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in slices(batches):
            texts = [text_features(t.encode()) for t in strings(batch, "text")]
            if not texts:
                continue
            chains = Chains.of([own for own, _ in texts])
            bad = held.value.good_lines(chains) < 0.5
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(held.value.score(chains, np.concatenate([lengths for _, lengths in texts]))),
                pa.array(chains.ends - chains.starts), pa.array(np.add.reduceat(bad, chains.starts, dtype=np.int64))],
                ["doc_id", "score", "n_lines", "n_bad_lines"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double, n_lines long, n_bad_lines long")
