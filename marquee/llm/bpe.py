"""Byte-pair encoding and decoding with a segment tree over the ranks of adjacent pairs.

Every word keeps a segment tree whose leaves are the merge ranks of its adjacent symbol pairs.
The root has the lowest rank, and the way down to it leads to the leftmost pair of that rank. It is
merged, the (at most three) leaves that change are updated in logarithmic time, and this repeats until
no pair can be merged. Where no merge can bring back a rank as low as its own, which holds for any
vocabulary that was trained merge by merge, all pairs of the root's rank are merged in one step. Words
of similar length share one numpy array, so one step serves each of them.
"""

from __future__ import annotations

import hashlib
import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from marquee.llm.texts import PieceCache, slices, strings

# Split pattern of the public byte-level vocabulary.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
NONE = np.iinfo(np.int64).max
ENCODED = ("doc_id long, n_tokens long, ids binary, decoded string")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain}
    letters.update({chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))})
    return letters


class ByteBpe:
    """Encoder and decoder of one byte-level vocabulary file (``tokenizers`` JSON)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, letters = spec["model"]["vocab"], byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.pieces = {i: bytes(letters[c] for c in token) for token, i in vocab.items() if token not in self.special}
        self.pieces.update({i: token.encode() for token, i in self.special.items()})
        self.first = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.first[byte] = vocab[letter]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        key = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        self.made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.rank = np.argsort(key, kind="stable")
        self.key = key[self.rank]
        last = np.full(max(vocab.values()) + 1, -1)
        np.maximum.at(last, self.made, np.arange(len(key)))
        # Whether every token is made before any merge uses it.
        self.in_order = bool((np.maximum(last[key >> 32], last[key & 0xFFFFFFFF]) < np.arange(len(key))).all())
        self.cache = PieceCache(lambda words: self.merge([w.encode() for w in words]))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols, ``NONE`` where they can't be merged."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
        return np.where((self.key[at] == key) & (left >= 0) & (right >= 0), self.rank[at], NONE)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word, as little-endian unsigned 32-bit integers."""
        out: list[bytes] = [b""] * len(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        leaves = 1 << np.ceil(np.log2(np.maximum(lengths - 1, 1))).astype(np.int64)
        for width in np.unique(leaves):
            group = np.flatnonzero(leaves == width)
            step = max(1, (1 << 16) // int(width))
            for start in range(0, len(group), step):
                rows = group[start:start + step]
                for row, ids in zip(rows, self._merge_rows([words[i] for i in rows], lengths[rows], int(width))):
                    out[row] = ids
        return out

    def _lowest(self, levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Leaves with the lowest rank of their tree, and that rank: all of them or only the leftmost."""
        at = np.flatnonzero(levels[0] != NONE)
        rank = levels[0][at]
        for level in levels[1:]:
            if self.in_order:
                at, rank = (2 * at[:, None] + [0, 1]).ravel(), np.repeat(rank, 2)
                found = level[at] == rank
                at, rank = at[found], rank[found]
            else:
                at = 2 * at + (level[2 * at] != rank)
        return at, rank

    def _merge_rows(self, words: list[bytes], lengths: np.ndarray, leaves: int) -> list[bytes]:
        # At least one empty cell ends every row, so links never leave it.
        n, columns = len(words), leaves + 2
        symbols = np.full((n, columns), -1, np.int64)
        symbols[np.arange(columns) < lengths[:, None]] = self.first[np.frombuffer(b"".join(words), np.uint8)]
        # The trees of all rows by level, roots first; node i has the children 2i and 2i + 1.
        levels = [self._ranks(symbols[:, :leaves], symbols[:, 1:leaves + 1]).ravel()]
        while len(levels[0]) > n:
            levels.insert(0, np.minimum(levels[0][::2], levels[0][1::2]))
        cells = symbols.ravel()
        after, before = np.arange(1, len(cells) + 1), np.arange(-1, len(cells) - 1)
        while True:
            leaf, rank = self._lowest(levels)
            if not len(leaf):
                break
            left = leaf + leaf // leaves * 2
            # Of pairs that overlap, as in a run of one letter, every second is merged.
            number = np.arange(len(left))
            chain = np.maximum.accumulate(np.where(np.r_[True, left[1:] != after[left[:-1]]], number, 0))
            left, rank = left[(number - chain) % 2 == 0], rank[(number - chain) % 2 == 0]
            right = after[left]
            following = after[right]
            cells[left], cells[right] = self.made[rank], -1
            after[left], before[following] = following, left
            changed = np.concatenate([left, before[left], right])
            row, place = np.divmod(changed, columns)
            changed, at = changed[place < leaves], (row * leaves + place)[place < leaves]
            levels[-1][at] = self._ranks(cells[changed], cells[after[changed]])
            for level, below in zip(levels[-2::-1], levels[:0:-1]):
                at = at // 2
                level[at] = np.minimum(below[2 * at], below[2 * at + 1])
        alive = symbols >= 0
        flat = symbols[alive].astype("<u4").tobytes()
        ends = np.cumsum(alive.sum(1)) * 4
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text. Strings of special tokens inside a text become those tokens."""
        parts = [self.special_split.split(t) if self.special_split and self.special_split.search(t) else [t] for t in texts]
        cut = [[[p] if p in self.special else SPLIT.findall(p) for p in text] for text in parts]
        plain = [[x for i, piece in enumerate(text) if not (len(text) > 1 and i % 2) for x in piece] for text in cut]
        known = self.cache.load(plain)
        out = []
        for text, flat in zip(cut, plain):
            if len(text) == 1:
                out.append(b"".join(map(known.__getitem__, flat)))
            else:
                out.append(b"".join(self.special[piece[0]].to_bytes(4, "little") if i % 2 else b"".join(map(known.__getitem__, piece))
                                    for i, piece in enumerate(text)))
        return out

    def decode(self, ids: bytes) -> str:
        """The text of the ids; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def vocabulary(path: str) -> ByteBpe:
    return ByteBpe(path)


def encode_documents(docs: DataFrame, path: str, digests: bool = False) -> DataFrame:
    """Encode and decode every text of ``docs`` (doc_id, text); a null text counts as empty.

    Returns doc_id, n_tokens, and the ids with the decoded text, or with ``digests`` their
    SHA-256 in hex instead. Repeated rows give repeated results; other columns are ignored."""

    def run(batches):
        bpe = vocabulary(path)
        for batch in slices(batches):
            ids = bpe.encode(strings(batch, 1))
            decoded = [bpe.decode(x) for x in ids]
            counts = pa.array([len(x) // 4 for x in ids], pa.int64())
            if digests:
                yield pa.RecordBatch.from_arrays([batch.column(0), counts, pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                                                  pa.array([hashlib.sha256(x.encode()).hexdigest() for x in decoded], pa.string())],
                                                 ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
            else:
                yield pa.RecordBatch.from_arrays([batch.column(0), counts, pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                                                 ["doc_id", "n_tokens", "ids", "decoded"])

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" if digests else ENCODED
    return docs.select("doc_id", "text").mapInArrow(run, schema)
