"""Periodic runs of words against a search of every period."""

import random

from marquee.llm import periodic_runs, queries
from tests.llm.rows import SCHEMA


def plain_runs(words, least):
    """(start, length, period) of every run, by start, then period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i + period - start >= max(least, 2 * period):
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up_texts(count, seed=2):
    """Random words, many of them with a part that repeats."""
    rng = random.Random(seed)
    for _ in range(count):
        words = [str(rng.randrange(rng.choice([1, 2, 4, 60]))) for _ in range(rng.randrange(150))]
        if words and rng.random() < 0.6:
            start = rng.randrange(len(words))
            period = rng.randrange(1, len(words) - start + 1)
            words[start:] = [words[start + i % period] for i in range(len(words) - start)]
        yield words


def test_every_run_is_found_and_cut_to_one_period(spark):
    texts = [" ".join(w) for w in made_up_texts(150)] + [None, "", " \n ", "same " * 5000, "a b  a b\n" * 9, "x y " * 12, "x y " * 12]
    docs = spark.createDataFrame([(i, t, "clash", i, "clash") for i, t in enumerate(texts)], SCHEMA)
    rows = {r["doc_id"]: r for r in periodic_runs.collapse_runs(docs, 12).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        expected = plain_runs(words, 12) if len(words) < 5000 else [(0, 5000, 1)]
        assert [tuple(r) for r in rows[i]["runs"]] == expected
        gone = {at for start, length, period in expected for at in range(start + period, start + length)}
        assert rows[i]["collapsed"] == b" ".join(w for at, w in enumerate(words) if at not in gone).decode()


def test_shorter_runs_and_repeats_within_repeats():
    for words in made_up_texts(150, seed=3):
        runs, _ = periodic_runs.collapse([" ".join(words).encode()], 3)
        assert [tuple(r.values()) for r in runs[0]] == plain_runs(words, 3)


def test_summary_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a b " * 6 + "c " * 12 + "d"), (2, None)], "doc_id long, text string")
    first, second = sorted(queries.summarize_runs(docs).collect())
    assert tuple(first)[1:6] == (2, 0, 12, 2, 6000)
    assert tuple(second)[1:6] == (0, None, None, None, None)
    assert queries.summarize_runs(docs.where("false")).count() == 0
