"""The operators applied to whole tables of a folder, with production parameters."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (bpe, fertility, filter_audit, line_labels, maxent, neighbours, packing, periodic_runs, sharding, simhash,
                         suffix_dedup, url_filter, window_dedup)
from marquee.llm.texts import table
from marquee.sources.tables import table_path
from marquee.sources.warehouse import output_root
from marquee.streaming.ingest import file_stream

SITE_RULES = (url_filter.site_rule("org", "/", "allow"), url_filter.site_rule("example.org", "/es/", "block"),
              url_filter.site_rule("example.org", "/en/1", "block"), url_filter.site_rule("com", "/fr/", "allow"),
              url_filter.site_rule("com", "/de/", "block"))


def vocabulary(name: str) -> str:
    """Path of a public vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "documents", ["doc_id", "text"])


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into as few sequences of 2048 tokens as possible, the ids as digests."""
    packed = packing.pack_documents(documents(spark, root), vocabulary("word_bpe_49k.json"), 2048)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def assign_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt out over 40 shards, and where they would be with 41."""
    return sharding.assign_shards(documents(spark, root), 40)


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality figures of every document and whether it is kept."""
    return fertility.score_quality(documents(spark, root), vocabulary("piece_bpe_32k.model"))


def judge_urls(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the address of every page."""
    return url_filter.judge_urls(table(spark, root, "pages", ["page_id", "url"]), SITE_RULES + url_filter.UNWANTED)


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Byte-pair encoding of every document and its decoded text, as digests."""
    return bpe.encode_documents(documents(spark, root), vocabulary("byte_bpe_50k.json"), digests=True)


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.group_documents(documents(spark, root), shingle=4, distance=4)


def remove_repeated_words(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the 20-word passages that earlier documents already hold."""
    return window_dedup.remove_repeats(documents(spark, root), 20).drop("spans")


def remove_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the 400-byte strings that also occur elsewhere."""
    return (suffix_dedup.remove_repeats(documents(spark, root), 400)
            .select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest embeddings of every 50th one, by cosine."""
    rows = table(spark, root, "embeddings", ["vec_id", "embedding"])
    return neighbours.search(rows, rows.where("vec_id % 50 = 0"))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under a language model trained on nine tenths of them."""
    return maxent.score_documents(documents(spark, root))


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of 12 words or more in every text of ``docs``: their number, the longest one, and digests."""
    found = periodic_runs.collapse_runs(docs, 12)
    # By length first, then the earliest start, then the smallest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period, r.start, r.period))).alias("longest")
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    return (found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest,
                         F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
                         F.sha2("collapsed", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", F.col("longest.start").alias("start"), F.col("longest.length").alias("length"),
                    F.col("longest.period").alias("period"), F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))


def score_lines(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document by the labels of its lines, learnt from four fifths of the labelled documents."""
    docs, held_out = documents(spark, root), F.expr("crc32(cast(doc_id as string)) % 5 = 0")
    labels = table(spark, root, "labels", ["doc_id", "quality"]).where(~held_out)
    model = line_labels.fit(docs, labels.select("doc_id", (F.col("quality") == 1).alias("good")))
    return (line_labels.score_documents(docs, model)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "n_lines", "n_bad_lines"))


def audit_filters(spark: SparkSession, root: str, files_per_batch: int = 1000) -> DataFrame:
    """What five filters remove from each source in every order, counted over all documents as a stream."""
    path = table_path(root, "documents")
    docs = file_stream(spark, path, files_per_batch).select("doc_id", "text", F.col("source").alias("part"))
    labels = table(spark, root, "labels", ["doc_id", "quality", "toxic"])
    # The number of rows comes from the files' footers.
    shelves = spark.read.parquet(path).count() // 256 + 1
    counts = filter_audit.count_masks(docs, labels.select("doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic")),
                                      f"{output_root(spark)}/llm/filter-audit-{uuid.uuid4().hex}", shelves)
    return filter_audit.audit_orders(counts)
