"""The repeat removers and near-duplicate groups against brute force."""

import hashlib
import random
import re
import tracemalloc
from collections import Counter

import pytest
import xxhash

from marquee.llm import components, simhash, suffix_dedup, texts, window_dedup
from pyspark.sql import functions as F
from tests.llm.rows import SCHEMA, documents, plain


def covered(size, starts, length):
    gone = [False] * size
    for s in starts:
        gone[s:s + length] = [True] * length
    return gone


@pytest.mark.parametrize("length", [3, 20])
def test_word_windows_keep_the_first_of_equal_passages(spark, length):
    docs = documents(spark)
    got = {r["doc_id"]: r for r in window_dedup.remove_repeats(docs, length).collect()}
    seen = set()
    for doc, text in plain(docs):
        words = text.encode().split()
        starts = []
        for s in range(len(words) - length + 1):
            window = tuple(words[s:s + length])
            starts += [s] if window in seen else []
            seen.add(window)
        gone = covered(len(words), starts, length)
        kept = b" ".join(w for w, g in zip(words, gone) if not g)
        row = got[doc]
        assert (row["n_words"], row["n_removed"], row["kept_sha256"]) == (len(words), sum(gone), hashlib.sha256(kept).hexdigest())
        assert sum(s["end"] - s["start"] for s in row["spans"]) == sum(gone)


@pytest.mark.parametrize("length", [30, 400])
def test_byte_strings_lose_every_copy(spark, length):
    docs = documents(spark)
    rows = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    count = Counter(t[s:s + length] for _, t in rows for s in range(len(t) - length + 1))
    got = {r["doc_id"]: r for r in suffix_dedup.remove_repeats(docs, length).collect()}
    for doc, text in rows:
        gone = covered(len(text), [s for s in range(len(text) - length + 1) if count[text[s:s + length]] > 1], length)
        kept = bytes(b for b, g in zip(text, gone) if not g)
        row = got[doc]
        assert (row["n_bytes"], row["n_removed"], row["kept_sha256"]) == (len(text), sum(gone), hashlib.sha256(kept).hexdigest())
        assert len(row["spans"]) == sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))


def test_cleaned_texts_keep_rows_and_columns(spark):
    docs = documents(spark)
    cleaned = suffix_dedup.clean_texts(docs, 400)
    assert cleaned.columns == docs.columns and cleaned.count() == docs.count()


def test_suffix_order_equals_sorted_suffixes():
    rng = random.Random(1)
    for _ in range(200):
        pieces = [bytes(rng.choices(b"ab\0\xff"[:rng.randrange(1, 5)], k=rng.randrange(25))) for _ in range(rng.randrange(1, 5))]
        order, ends = suffix_dedup.suffix_order(pieces)
        joined = b"\0".join(pieces) + b"\0"
        assert order.tolist() == [i for _, i in sorted((joined[i:ends[i]], i) for i in range(len(joined)) if i != ends[i])]


def test_a_long_text_of_one_repeated_line_is_sorted_in_bounded_memory():
    line = "".join(random.Random(3).choices("abcdefghij ", k=99)).encode() + b"\n"
    text = line * 10486
    tracemalloc.start()
    starts = suffix_dedup.repeated_starts([text], 400)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert starts.tolist() == list(range(len(text) - 399)) and peak < 400 << 20


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    parts = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, linked):
    """Smallest reachable node of each, by plain search."""
    out = {}
    for start in sorted(nodes):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in out:
                out[node] = start
                todo += [n for n in nodes if n not in out and linked(node, n)]
    return out


def test_fingerprints_and_groups(spark):
    docs = documents(spark)
    prints = {doc: fingerprint(text) for doc, text in plain(docs)}
    want = groups(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    for row in simhash.group_documents(docs).collect():
        assert (row["fingerprint"], row["component_id"]) == (f"{prints[row['doc_id']]:016x}", want[row["doc_id"]])
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(set(want.values()))


@pytest.mark.parametrize("size", [4096, 8])
def test_links_join_all_near_fingerprints_also_in_split_lists(spark, monkeypatch, size):
    monkeypatch.setattr(simhash, "LIST_ROWS", size)
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(6)]
    prints = sorted({c ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(4))}) for c in centres for _ in range(30)})
    rows = spark.createDataFrame([(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)], "node long, fingerprint long")
    links = [(r["a"], r["b"]) for r in simhash.link_fingerprints(rows, 4).collect()]
    near = lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4
    assert all(near(a, b) for a, b in links)
    both = {*links, *((b, a) for a, b in links)}
    assert groups(range(len(prints)), lambda a, b: (a, b) in both) == groups(range(len(prints)), near)


def test_components_of_a_chain_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(60, 50), (50, 60), (70, 70), (None, 3)]
    found = {r["node"]: r["component"] for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(found.get(i, i) == 0 for i in range(41)) and found[60] == 50 and 70 not in found


def test_paired_blocks_bring_every_two_rows_together(spark):
    rows = spark.range(50).select(F.when(F.col("id") < 40, 1).otherwise(F.col("id")).alias("key"), "id")
    met = {}
    for r in texts.paired_blocks(rows, "key", F.col("id"), 10).collect():
        met.setdefault((r["key"], r["block_a"], r["block_b"]), set()).add(r["id"])
    assert all(any({a, b} <= group for group in met.values()) for a in range(40) for b in range(40))
    assert max(map(len, met.values())) <= 20


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for run in (window_dedup.remove_repeats, suffix_dedup.remove_repeats, simhash.group_documents, simhash.keep_first, suffix_dedup.clean_texts):
        assert run(empty).count() == 0
