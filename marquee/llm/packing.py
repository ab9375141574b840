"""Packing documents into training sequences by a configuration linear program.

Only the histogram of piece lengths is planned, so the plan has a fixed size whatever the corpus:

1. The linear program picks how often to use each configuration (a set of lengths that fits one
   sequence). Multiplicative weights price the lengths and a knapsack dynamic program finds the
   best configuration at those prices, for every length that it may have to contain.
2. Rounding down gives whole sequences; the lengths left over go to the fullest sequence with
   room for them, many equal sequences at a time.
3. Every piece looks up its place by its length and its rank among the pieces of that length.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.texts import PieceCache, slices, stage, strings

END = (0).to_bytes(4, "little")
MARK = "<|startoftext|>"
# Words of letters, or letters with signs behind them: the vocabulary's split rule parts the two.
SIGNS = ".,!#$%&*|"
PLAIN = re.compile(f"[A-Za-zÀ-ÖØ-öø-ÿ]+[{SIGNS}]*")
PIECES = "doc_id long, piece int, start long, length long, ids binary, part int, place long"
PACKED = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


class WordIds:
    """Ids of texts under a word-level vocabulary that drops white space, one encoding per distinct word."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.mark = self.tokenizer.token_to_id(MARK)
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), np.bool_)
        self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.parts = PieceCache(self._encode_parts, 120 << 20)
        self.words = PieceCache(self._encode, 160 << 20)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        """Many runs of letters or signs in one call, told apart by the ids that end a run."""
        out = []
        for start in range(0, len(parts), 256):
            ids = self._ids(" ".join(parts[start:start + 256]))
            ends, ids = (4 * np.flatnonzero(self.ends[ids]) + 4).tolist(), ids.tobytes()
            out += [ids[a:b] for a, b in zip([0, *ends], ends)]
        return out

    def _encode(self, words: list[str]) -> list[bytes]:
        """Plain words from the ids of their letters and signs; others many in one call with a mark between them."""
        plain = {w: w.rstrip(SIGNS) for w in words if PLAIN.fullmatch(w)}
        known = self.parts.load([[c.lower() for c in plain.values()], [w[len(c):] for w, c in plain.items() if w != c]])
        out = {w: known[c.lower()] + known[w[len(c):]] if w != c else known[c.lower()] for w, c in plain.items()}
        marked = [w for w in words if w not in plain and "<|" not in w] if self.mark is not None else []
        for start in range(0, len(marked), 256):
            some = marked[start:start + 256]
            ids = self._ids(MARK.join(some))
            ends = [*np.flatnonzero(ids == self.mark).tolist(), len(ids)]
            out.update((w, ids[a:b].tobytes()) for w, a, b in zip(some, [0, *(e + 1 for e in ends)], ends))
        return [out[w] if w in out else self._ids(w).tobytes() for w in words]

    def encode(self, texts: list[str]) -> list[bytes]:
        return self.words.join([t.replace("\n", " ").split(" ") for t in texts])


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def cut_pieces(docs: DataFrame, path: str, capacity: int) -> DataFrame:
    """Tokenize each document, end it with id 0 and cut it into pieces of at most ``capacity`` ids.

    ``part`` and ``place`` number the pieces of one length within the task that made them."""

    def run(batches):
        words, part = word_ids(path), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in slices(batches):
            rows = []
            for doc, ids in zip(batch.column(0).to_pylist(), words.encode(strings(batch, 1))):
                ids += END
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[start:start + 4 * capacity]
                    length = len(own) // 4
                    rows.append((doc, piece, start // 4, length, own, part, int(seen[length])))
                    seen[length] += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()))],
                    ["doc_id", "piece", "start", "length", "ids", "part", "place"])

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def best_fill(prices: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack with repetition: the best total price within each capacity, and the length added last (0: none)."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        best[room], last[room] = best[room - 1], 0
        fits = np.searchsorted(lengths, room, "right")
        if fits:
            total = prices[:fits] + best[room - lengths[:fits]]
            top = int(total.argmax())
            if total[top] > best[room]:
                best[room], last[room] = total[top], lengths[top]
    return best, last


def configurations(counts: np.ndarray, capacity: int, rounds: int = 24, rate: float = 0.25) -> dict[tuple[int, ...], float]:
    """Fractional use of each configuration that covers ``counts[length]`` pieces of every length."""
    lengths = np.flatnonzero(counts)
    need, covered, counts = counts[lengths].astype(float), np.zeros(len(lengths)), counts.tolist()
    at = {int(length): i for i, length in enumerate(lengths)}
    weight, used = np.ones(len(lengths)), {}
    for _ in range(rounds):
        prices = weight * lengths / capacity
        best, last = best_fill(prices, lengths, capacity)
        worth, last = prices + best[capacity - lengths], last.tolist()
        for first in np.flatnonzero(worth >= (1 - rate) * worth.max()):
            filled, room = [int(lengths[first])], capacity - int(lengths[first])
            while room:
                if last[room]:
                    filled.append(last[room])
                    room -= last[room]
                else:
                    room -= 1
            times = Counter(filled)
            amount = rate * min(counts[x] / n for x, n in times.items())
            key = tuple(sorted(filled, reverse=True))
            used[key] = used.get(key, 0.0) + amount
            for x, n in times.items():
                covered[at[x]] += amount * n
        weight = np.exp(-covered / need)
        weight /= weight.max()
    return used


def plan_sequences(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Places for all pieces: rows (length, rank of the first piece, sequence of the first piece, offset).

    The next pieces of that length take the same offset in the following sequences."""
    left = counts.astype(np.int64).tolist()
    groups: list[tuple[int, tuple[int, ...]]] = [(left[capacity], (capacity,))] if left[capacity] else []
    left[capacity] = 0
    rooms: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
    sizes: list[int] = []

    def put(count: int, filled: tuple[int, ...]) -> None:
        room = capacity - sum(filled)
        if room:
            if not rooms.setdefault(room, []):
                insort(sizes, room)
            rooms[room].append((count, filled))
        else:
            groups.append((count, filled))

    used = configurations(np.array(left), capacity) if any(left) else {}
    # Rounded down to what is left, the fullest configurations and the largest shares first.
    for filled, amount in sorted(used.items(), key=lambda x: (-sum(x[0]), -x[1], x[0])):
        times = Counter(filled)
        count = int(min(amount, *(left[x] // n for x, n in times.items())))
        if count:
            for x, n in times.items():
                left[x] -= count * n
            put(count, filled)
    for length in range(capacity, 0, -1):
        rest = left[length]
        while rest:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                each = min(capacity // length, rest)
                put(rest // each, (length,) * each)
                rest %= each
                continue
            room = sizes[at]
            count, filled = rooms[room].pop()
            if not rooms[room]:
                sizes.pop(at)
            taken = min(count, rest)
            put(taken, (*filled, length))
            if taken < count:
                put(count - taken, filled)
            rest -= taken
    groups += [g for room in sizes for g in rooms[room]]
    places, sequence, rank = [], 0, [0] * (capacity + 1)
    for count, filled in groups:
        offset = 0
        for length in filled:
            places.append((length, rank[length], sequence, offset))
            rank[length] += count
            offset += length
        sequence += count
    return np.array(sorted(places), np.int64).reshape(-1, 4)


def pack_documents(docs: DataFrame, path: str, capacity: int = 2048) -> DataFrame:
    """Place every piece of every document of ``docs`` (doc_id, text) in a sequence of ``capacity`` ids.

    A null text counts as empty and has just the end id. Rows with equal ids or texts are packed
    one by one, an empty table gives an empty result, and other columns are ignored. Returns
    doc_id, piece, start, length, ids (little-endian unsigned 32-bit), sequence_id and offset: a
    sequence is the ids of its pieces joined by offset."""
    pieces = stage(cut_pieces(docs, path, capacity), "pieces")
    sizes = pieces.groupBy("part", "length").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = stage(sizes.withColumn("base", F.coalesce(F.sum("rows").over(earlier), F.lit(0))), "bases")
    counts = np.zeros(capacity + 1, np.int64)
    for row in bases.groupBy("length").agg(F.sum("rows").alias("rows")).collect():  # a row per length
        counts[row["length"]] = row["rows"]
    plan = plan_sequences(counts, capacity)

    def run(batches):
        starts = plan[:, 0] << 44 | plan[:, 1]
        for batch in batches:
            length, rank = (batch.column(i).to_numpy() for i in (3, 5))
            at = np.searchsorted(starts, length << 44 | rank, "right") - 1
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(plan[at, 2] + rank - plan[at, 1]), pa.array(plan[at, 3])],
                                             ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])

    return (pieces.join(bases.drop("rows"), ["part", "length"])
            .select("doc_id", "piece", "start", "length", "ids", (F.col("base") + F.col("place")).alias("rank"))
            .mapInArrow(run, PACKED))
