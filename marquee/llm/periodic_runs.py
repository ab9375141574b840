"""Finding and collapsing periodic runs: stretches of a text that repeat with a fixed number of words.

A run is a stretch whose words equal those one period later, of two periods at least, that can't be
extended. For each period a grid of words, one period apart, meets every run of that period twice in a
row, so neighbours on the grid that agree are extended both ways to the ends of their run. The grids of
all periods hold about n log n words.

How far two places agree is looked up instead of compared word by word. Only the suffixes at a
difference cover are sorted: places chosen so that any two places reach the cover after the same
few words. Those few words are compared, and the rest is a minimum over the common prefixes of the
sorted suffixes, read from a sparse table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.llm.texts import slices, strings

# Every number below MODULUS is the difference of two of these, modulo MODULUS.
COVER, MODULUS = np.array([0, 1, 3, 8, 12, 18]), 31
# Places of the grids that are extended at once.
BLOCK = 1 << 20
RUN = "struct<start:long,length:long,period:long>"
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def cover_starts() -> np.ndarray:
    """For each difference d a member of the cover whose sum with d is in the cover too."""
    starts = np.zeros(MODULUS, np.int64)
    for first in COVER:
        starts[(COVER - first) % MODULUS] = first
    return starts


STARTS = cover_starts()


def agreeing(words: np.ndarray, i: np.ndarray, j: np.ndarray, limits: np.ndarray, step: int = 1) -> np.ndarray:
    """How many words from ``i`` on equal those from ``j`` on, up to ``limits``; ``step`` -1 goes backwards."""
    found, open_, at = limits.copy(), np.flatnonzero(limits > 0), 0
    while len(open_):
        same = words[i[open_] + step * at] == words[j[open_] + step * at]
        found[open_[~same]] = at
        at += 1
        open_ = open_[same]
        open_ = open_[limits[open_] > at]
    return found


class CommonPrefixes:
    """Lengths of common prefixes of any two suffixes of ``words``, whose last word must be unique."""

    def __init__(self, words: np.ndarray):
        self.words, n = words, len(words)
        sampled = np.flatnonzero(np.isin(np.arange(n) % MODULUS, COVER))
        padded = np.concatenate([words + 1, np.zeros(MODULUS, words.dtype)]).astype(">u4")
        blocks = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, MODULUS)[sampled])
        # Sort by the first block of words, then by two blocks, four and so on, until all suffixes differ.
        ranks = [np.unique(blocks.view(f"S{4 * MODULUS}")[:, 0], return_inverse=True)[1]]
        place = np.full(n + 1, -1)
        place[sampled] = np.arange(len(sampled))
        span = MODULUS
        while ranks[-1].max(initial=0) + 1 < len(sampled):
            after = place[np.minimum(sampled + span, n)]
            following = np.where(after < 0, 0, ranks[-1][after] + 1)
            ranks.append(np.unique(ranks[-1] * (len(sampled) + 1) + following, return_inverse=True)[1])
            span *= 2
        self.rank = np.full(n, -1)
        self.rank[sampled] = ranks[-1]
        order = sampled[np.argsort(ranks[-1])]
        self.lows = [self._neighbours(order, ranks[:-1], place)]
        width = 1
        while 2 * width <= len(self.lows[0]):
            low = self.lows[-1]
            self.lows.append(np.minimum(low[:-width], low[width:]))
            width *= 2

    def _neighbours(self, order: np.ndarray, ranks: list[np.ndarray], place: np.ndarray) -> np.ndarray:
        """Common prefix of each sampled suffix and the next one in sorted order."""
        a, b, n = order[:-1].copy(), order[1:].copy(), len(self.words)
        for level in reversed(range(len(ranks))):
            here, there = place[np.minimum(a, n)], place[np.minimum(b, n)]
            same = (here >= 0) & (there >= 0) & (ranks[level][here] == ranks[level][there])
            a[same] += MODULUS << level
            b[same] += MODULUS << level
        return a - order[:-1] + agreeing(self.words, a, b, np.minimum(MODULUS, n - np.maximum(a, b)))

    def lengths(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Common prefix of the suffixes at ``i`` and at ``j``, which must differ."""
        ahead = (STARTS[(j - i) % MODULUS] - i) % MODULUS
        found = agreeing(self.words, i, j, ahead)
        synced = np.flatnonzero(found == ahead)
        a, b = self.rank[(i + ahead)[synced]], self.rank[(j + ahead)[synced]]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        for step in np.unique(level):
            at = np.flatnonzero(level == step)
            table = self.lows[step]
            found[synced[at]] += np.minimum(table[low[at]], table[high[at] - (1 << int(step))])
        return found


def grid(words: np.ndarray, longest: int, least: int):
    """Blocks of (place, period) where grid neighbours agree, with half of ``least`` words around them."""
    half, places, periods, held = (least + 1) // 2, [], [], 0
    for period in range(1, longest // 2 + 1):
        found = np.flatnonzero(words[:-period:period] == words[period::period]) * period
        if len(found):
            places.append(found)
            periods.append(np.full(len(found), period))
            held += len(found)
        if held and (held >= BLOCK or period == longest // 2):
            at, by = np.concatenate(places), np.concatenate(periods)
            # Unique words stand at both ends, so comparing never leaves the array.
            limits = np.full(len(at), half)
            near = agreeing(words, at, at + by, limits) + agreeing(words, at - 1, at + by - 1, limits, -1)
            yield at[near >= half], by[near >= half]
            places, periods, held = [], [], 0


def runs_of(words: np.ndarray, longest: int, least: int) -> np.ndarray:
    """Rows (start, end, period) of all runs of ``least`` words or more, by start, then period.

    ``words`` are numbers; unique ones must stand at both ends and between texts, the longest of
    which has ``longest`` words."""
    n, ahead, behind, found = len(words), None, None, np.zeros((0, 3), np.int64)
    # A run that holds each word, if one was found, by its end and period.
    until, by = np.zeros(n, np.int64), np.ones(n, np.int64)
    for at, period in grid(words, longest, least):
        # A run also agrees at every multiple of its period: such places are known.
        new = (at + period >= until[at]) | (period % by[at] > 0)
        at, period = at[new], period[new]
        if not len(at):
            continue
        if ahead is None:
            ahead, behind = CommonPrefixes(words), CommonPrefixes(words[::-1])
        start = at - behind.lengths(n - at - period, n - at)
        end = at + period + ahead.lengths(at, at + period)
        whole = end - start >= np.maximum(least, 2 * period)
        rows = np.unique(np.stack([start, end, period], 1)[whole], axis=0)
        # Of several periods with the same ends the smallest one counts.
        rows = rows[np.diff(rows[:, :2], axis=0, prepend=-1).any(axis=1)]
        sizes = rows[:, 1] - rows[:, 0]
        held = np.arange(sizes.sum()) + np.repeat(rows[:, 0] - np.cumsum(sizes) + sizes, sizes)
        until[held], by[held] = np.repeat(rows[:, 1], sizes), np.repeat(rows[:, 2], sizes)
        found = np.concatenate([found, rows])
    found = np.unique(found, axis=0)
    found = found[np.diff(found[:, :2], axis=0, prepend=-1).any(axis=1)]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def joined(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts as numbers, a unique one before each text and at the end, and where each text starts."""
    sizes = np.array([len(t) for t in texts], np.int64)
    known = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode()
    starts = np.cumsum(sizes + 1) - sizes
    words = np.zeros(sizes.sum() + len(texts) + 1, np.int64)
    inner = np.ones(len(words), bool)
    inner[starts - 1] = inner[-1] = False
    words[inner] = known.indices.to_numpy()
    words[~inner] = len(known.dictionary) + np.arange(len(texts) + 1)
    return words, starts


def collapse(texts: list[bytes], least: int) -> tuple[list[list[dict]], list[bytes]]:
    """Runs of each text, and the text with each run cut down to its first period."""
    split = [t.split() for t in texts]
    runs, kept = [[] for _ in texts], split.copy()
    words, starts = joined(split)
    longest = max(map(len, split), default=0)
    # Few of many texts have runs: only theirs are sorted.
    held = [[0]] if len(texts) == 1 else [np.unique(np.searchsorted(starts, at, "right") - 1) for at, _ in grid(words, longest, least)]
    chosen = np.unique(np.concatenate(held)).tolist() if held else []
    if chosen:
        words, starts = joined([split[i] for i in chosen])
        found = runs_of(words, max(len(split[i]) for i in chosen), least)
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, found[:, 0] + found[:, 2], 1)
        np.add.at(edges, found[:, 1], -1)
        dropped = np.cumsum(edges) > 0
        owners = np.searchsorted(starts, found[:, 0], "right") - 1
        for owner, (start, end, period) in zip(owners.tolist(), found.tolist()):
            runs[chosen[owner]].append({"start": start - int(starts[owner]), "length": end - start, "period": period})
        for owner in np.unique(owners).tolist():
            own = split[chosen[owner]]
            gone = dropped[starts[owner]:starts[owner] + len(own)].tolist()
            kept[chosen[owner]] = [w for w, drop in zip(own, gone) if not drop]
    return runs, [b" ".join(k) for k in kept]


def collapse_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """Find the periodic runs of ``least`` words or more in every whole text of ``docs`` (doc_id, text).

    Words are separated by ASCII white space. Returns doc_id, runs (start as a word number from 0,
    length and smallest period in words; by start, then period) and collapsed: the words, joined by
    single spaces, without those that a run holds after its first period. A null text has no words.
    Repeated rows give repeated results; other columns are ignored."""

    def run(batches):
        for batch in slices(batches):
            runs, kept = collapse([t.encode() for t in strings(batch, "text")], least)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(runs, pa.list_(RUN_TYPE)), pa.array(kept, pa.binary()).cast(pa.string())],
                                             ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, runs array<{RUN}>, collapsed string")
