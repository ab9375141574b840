"""Text quality from how a public vocabulary splits a text: its fertility.

Prose yields a steady number of characters per token, few byte-fallback tokens and varied tokens.
Symbol noise, shouting, tables and repeated words don't. Each script has a band of accepted values.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.llm.texts import ASCII_SPACE, PieceCache, slices

SYMBOLS = b"#*$%&|<>"
# Lead bytes of characters past the Latin blocks (code points from 0x250).
OTHER_LEADS = bytes(range(0xCA, 0xF8))
# Per script: least and most characters per token, the largest share of byte-fallback tokens, and the least
# entropy of a text's tokens in bits for texts of so many tokens (linear in the logarithm between).
# The vocabulary holds words of Latin and Cyrillic, single letters of some scripts and only bytes of
# others, so what prose yields differs. The bands leave room below translated messages in each script.
BANDS = {
    "latin": (1.25, 12.0, 0.15, {32: 3.7, 64: 4.7, 128: 5.35, 256: 5.75, 512: 6.05, 1024: 6.28, 2048: 6.42, 4096: 6.5}),
    "cyrillic": (1.0, 6.0, 0.15, {128: 5.2, 1024: 5.9, 4096: 6.1}),
    "greek": (0.6, 2.5, 0.35, {256: 4.1, 4096: 4.45}),
    "hebrew": (0.6, 2.5, 0.35, {256: 3.9, 4096: 4.15}),
    "arabic": (0.65, 2.5, 0.35, {256: 3.95, 4096: 4.35}),
    "georgian": (0.7, 2.5, 0.2, {256: 4.0, 4096: 4.3}),
    "armenian": (0.6, 2.5, 0.4, {256: 4.3, 4096: 4.65}),
    "devanagari": (0.6, 2.5, 0.35, {256: 4.2, 4096: 4.6}),
    "bengali": (0.5, 2.5, 0.6, {256: 4.25, 4096: 4.5}),
    "tamil": (0.6, 2.5, 0.4, {256: 4.2, 4096: 4.45}),
    "telugu": (0.42, 2.5, 0.8, {256: 3.95, 4096: 4.15}),
    "kannada": (0.5, 2.5, 0.65, {256: 4.3, 4096: 4.5}),
    "malayalam": (0.35, 2.5, 0.92, {256: 3.5, 4096: 3.6}),
    "gujarati": (0.33, 2.5, 0.92, {256: 3.45, 4096: 3.65}),
    "gurmukhi": (0.29, 2.5, 0.96, {256: 3.3, 4096: 3.5}),
    "oriya": (0.28, 2.5, 0.99, {256: 3.05, 4096: 3.2}),
    "sinhala": (0.4, 2.5, 0.8, {256: 3.8, 4096: 4.1}),
    "thai": (0.75, 2.5, 0.2, {256: 4.9, 4096: 5.2}),
    "myanmar": (0.48, 2.5, 0.72, {256: 4.0, 4096: 4.2}),
    "khmer": (0.62, 2.5, 0.45, {256: 4.7, 4096: 4.9}),
    "tibetan": (0.52, 2.5, 0.65, {256: 4.05, 4096: 4.15}),
    "hangul": (0.55, 2.5, 0.35, {256: 4.7, 1024: 5.7, 4096: 6.2}),
    "cjk": (0.5, 2.5, 0.6, {256: 4.9, 1024: 5.7, 4096: 6.2}),
    # Letters of any other script, split into bytes.
    "other": (0.2, 2.5, 1.0, {256: 2.9, 4096: 3.0}),
}
SCRIPT_NAMES = {"hiragana": "cjk", "katakana": "cjk", "katakana-hiragana": "cjk"}
SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
          "kept boolean, script string, n_tokens long, chars_per_token double, fallback_share double, token_entropy double")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a 3-word window found twice or more."""
    if len(words) < 4:
        return 0
    number = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    # Numbered pairs, then numbered triples: exact for a text of any length.
    pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
    _, which, times = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
    again = times[which] > 1
    covered = np.zeros(len(words), np.bool_)
    for shift in range(3):
        covered[shift:shift + len(again)] |= again
    return int(covered.sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split(b"\n") if x.strip(ASCII_SPACE)]
    return len(lines) - len(set(lines))


@lru_cache(maxsize=1 << 16)
def letter_script(code: int) -> str | None:
    """The script of a letter or vowel sign by its Unicode name, None for all other characters."""
    if unicodedata.category(chr(code))[0] not in "LM":
        return None
    name = unicodedata.name(chr(code), "other").split()[0].lower()
    name = SCRIPT_NAMES.get(name, name)
    return name if name in BANDS else "other"


def main_script(text: str) -> str:
    """The commonest script past the Latin blocks in a text made up mostly of such characters; "symbols" if most aren't letters."""
    codes, counts = np.unique(np.frombuffer(text.encode("utf-32-le"), np.uint32), return_counts=True)
    past = codes >= 0x250
    found = Counter()
    for code, count in zip(codes[past].tolist(), counts[past].tolist()):
        found[letter_script(code)] += count
    signs = found.pop(None, 0)
    return "symbols" if signs > found.total() else max(found, key=found.get)


class Fertility:
    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.cache = PieceCache(self._encode)
        self.fallback = np.array([self.model.is_byte(i) for i in range(self.model.vocab_size())])
        self.floors = {script: (np.log2(list(band[3])), list(band[3].values())) for script, band in BANDS.items()}

    def _encode(self, words: list[bytes]) -> list[bytes]:
        ids = self.model.encode([w.decode("utf-8", "replace") for w in words], num_threads=1)
        return [np.array(x, "<u4").tobytes() for x in ids]

    def measure(self, ids: bytes, chars: int) -> tuple[int, float, float, float]:
        """Tokens, characters per token, share of byte-fallback tokens and entropy of the tokens in bits."""
        tokens = np.frombuffer(ids, "<u4")
        if not len(tokens):
            return 0, 0.0, 0.0, 0.0
        ordered = np.sort(tokens)
        edges = np.flatnonzero(np.diff(ordered, prepend=ordered[0] + 1, append=ordered[-1] + 1))
        share = np.diff(edges) / len(tokens)
        return len(tokens), chars / len(tokens), float(self.fallback[tokens].mean()), float(-(share * np.log2(share)).sum())

    def accepts(self, script: str, n: int, per_token: float, fallback: float, entropy: float) -> bool:
        if script not in BANDS:
            return False
        low, high, most, _ = BANDS[script]
        return low <= per_token <= high and fallback <= most and entropy >= np.interp(np.log2(max(n, 1)), *self.floors[script])


@lru_cache(maxsize=2)
def fertility(path: str) -> Fertility:
    return Fertility(path)


def score_batch(batch: pa.RecordBatch, path: str, least_words: int, most_repeated: int) -> pa.RecordBatch:
    """Quality figures and verdict for the doc_id and text of each row."""
    model = fertility(path)
    texts = [x.encode() if x else b"" for x in batch.column("text").to_pylist()]
    words = [t.split() for t in texts]
    known, rows = model.cache.load(words), []
    for doc, text, own in zip(batch.column("doc_id").to_pylist(), texts, words):
        n, joined = len(own), b"".join(own)
        letters = joined.decode("utf-8")
        chars = len(letters)
        script = main_script(letters) if 2 * (len(joined) - len(joined.translate(None, OTHER_LEADS))) > chars else "latin"
        symbols, again = len(text) - len(text.translate(None, SYMBOLS)), repeated_words(own)
        failed = n < least_words or 100 * again > most_repeated * n
        found = model.measure(b"".join(map(known.__getitem__, own)), chars)
        rows.append((doc, n, chars, symbols, repeated_lines(text), again, failed, bool(not failed and model.accepts(script, *found)), script, *found))
    kinds = [pa.int64()] * 6 + [pa.bool_()] * 2 + [pa.string(), pa.int64()] + [pa.float64()] * 3
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in SCHEMA.split(", ")])


def score_quality(docs: DataFrame, path: str, least_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """Measure every whole text of ``docs`` (doc_id, text) and say whether it is kept.

    A text fails the base rules with fewer than ``least_words`` words, or with over
    ``most_repeated`` percent of them in repeated 3-word windows; a null text has no words and
    fails. The rest is kept if its fertility lies in the band of its script. Repeated rows are
    judged alike; other columns are ignored."""

    def run(batches):
        for batch in slices(batches):
            yield score_batch(batch, path, least_words, most_repeated)

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def keep_good(docs: DataFrame, path: str, least_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """The rows of ``docs`` that ``score_quality`` keeps, with all their columns."""

    def run(batches):
        for batch in slices(batches):
            yield batch.filter(score_batch(batch, path, least_words, most_repeated).column("kept"))

    return docs.mapInArrow(run, docs.schema)
