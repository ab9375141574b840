"""The filter audit against a plain count over all orders, in one and in many micro-batches."""

import random
import re
from collections import Counter
from itertools import permutations

from marquee.llm import filter_audit, queries
from marquee.streaming.ingest import file_stream

SCHEMA = "doc_id long, text string, source string, good string, n int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_rows(count=300, seed=6):
    """Texts that fail various filters, with many copies, a repeated row, nulls and clashing columns."""
    rng = random.Random(seed)
    kinds = [" ".join(f"w{i}" for i in range(60)), "short", "same " * 60, "BIG " * 55, None, "", "a * b", "UP # " * 60,
             " ".join(f"X{i} $" for i in range(70)), "É é " * 30]
    rows = [(i, rng.choice(kinds), rng.choice(["x", "y", None]), "clash", i) for i in range(count)]
    rng.shuffle(rows)
    return [*rows, rows[5], (None, "short", "x", None, None), (None, "only here", "x", None, None)]


def plain_audit(rows, labels):
    least = {}
    for doc, text, *_ in rows:
        least[text or ""] = min(least.get(text or "", count_id(doc)), count_id(doc))
    cells = Counter()
    for doc, text, part, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "D": bool(re.search("[#$%&*|]", text)),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "E": count_id(doc) > least[text]}
        cells[part or "", frozenset(f for f in fails if fails[f]), *labels.get(doc, (False, False))] += 1
    found, shares = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in {c[0] for c in cells}:
            left = [(c, n) for c, n in cells.items() if c[0] == part]
            for step, own in enumerate(order, 1):
                before = set(order[:step - 1])
                gone = [(c, n) for c, n in left if own in c[1] and not before & c[1]]
                shares[part, own] += sum(n for _, n in gone)
                found[part, order, step] = (sum(n for c, n in left if not {own, *before} & c[1]), sum(n for _, n in gone),
                                            sum(n for c, n in left if own in c[1] and before & c[1]), sum(n for c, n in left if c[1] == {own}),
                                            sum(n for c, n in gone if c[2]), sum(n for c, n in gone if c[3]))
    return {key: (*values, shares[key[0], key[1][key[2] - 1]]) for key, values in found.items()}


def count_id(doc):
    return -1 if doc is None else doc


def report(counts):
    return {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit_orders(counts).collect()}


def test_copies_are_taken_back_when_smaller_ids_arrive(spark, tmp_path):
    rows, path, folder = made_up_rows(), f"{tmp_path}/documents.parquet", f"{tmp_path}/audit"
    labels = {i: (i % 3 == 0, i % 7 == 0) for i in range(0, 300, 2)}
    known = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(0, None, None), (None, True, True)], "doc_id long, good boolean, toxic boolean")

    def count():
        docs = file_stream(spark, path, 1).select("doc_id", "text", "source", "good", "n").withColumnRenamed("source", "part")
        return report(filter_audit.count_masks(docs, known, folder, 7))

    # One file for each micro-batch.
    spark.createDataFrame(rows[:200], SCHEMA).repartition(3).write.parquet(path)
    assert count() == plain_audit(rows[:200], labels)
    # The same folder goes on with the new files only.
    spark.createDataFrame(rows[200:], SCHEMA).coalesce(1).write.mode("append").parquet(path)
    assert count() == plain_audit(rows, labels)
    assert count() == plain_audit(rows, labels)


def test_query_counts_whole_tables_and_empty_ones(spark, tmp_path):
    rows = made_up_rows(60)
    for name, kept in (("all", rows), ("none", [])):
        spark.createDataFrame(kept, SCHEMA).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame([(4, 1, 0), (5, 0, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        got = {tuple(r)[:3]: tuple(r)[3:] for r in queries.audit_filters(spark, f"{tmp_path}/{name}").collect()}
        assert got == (plain_audit(rows, {4: (True, False), 5: (False, True)}) if kept else {})
