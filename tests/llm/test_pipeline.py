"""The pipeline from documents to packed sequences."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.test_texts import PROSE, vocabulary


@pytest.fixture(autouse=True)
def tokenizers(monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", vocabulary(""))


def test_sequences_hold_the_ids_of_the_documents(spark, tmp_path):
    docs = [(i, text) for i, text in enumerate(PROSE.values())]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    got = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert got == {i: [*tokenizer.encode(text, add_special_tokens=False).ids, 0] for i, text in docs}


def test_shared_passages_of_over_50_words_are_removed(spark):
    rng = random.Random(9)

    def words(n):
        return " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randrange(1, 7))) for _ in range(n))

    passage, shorter, copy = words(51), words(45), words(48)
    assert len(passage) < 400 and len(shorter) > 101 and len(copy) > 101
    texts = [f"{words(60)} 1 {passage} 2 {words(60)}", f"{words(60)} 3 {passage} 4 {words(60)}",
             f"{words(60)} 5 {shorter} 6 {words(60)}", f"{words(60)} 7 {shorter} 8 {words(60)}", copy, copy]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.repeated_passages(spark, docs, "").collect()}
    assert [got[i] for i in range(2, 6)] == texts[2:]
    for i in (0, 1):
        assert got[i] == texts[i].replace(f" {passage} ", "")
