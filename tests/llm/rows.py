"""Small made-up documents for the tests of the training-data operators."""

import random

SCHEMA = "doc_id long, text string, id string, mark long, own string"


def documents(spark, seed=5):
    """Invented texts with copies, shared passages, a repeated row, odd characters, nulls and clashing column names."""
    rng = random.Random(seed)
    words = ["alpha", "Beta", "gamma,", "delta.", "épsilon", "zeta", "eta!", "theta", "日本", "it's", "x"]
    prose = [" ".join(rng.choice(words) + str(rng.randrange(400)) for _ in range(rng.randrange(20, 160))) for _ in range(12)]
    passage = " ".join(f"shared{i}" for i in range(70))
    texts = prose + prose[:3] + [prose[4] + "\n" + passage, passage + " tail", "head " + passage + " " + prose[5], "", " \n ", None,
                                 "same " * 200, "a", "<|endoftext|> and  <|startoftext|>", "é" * 900]
    rows = [(i * 3, t, "x", i, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[2]], SCHEMA)


def plain(df):
    """Distinct (doc_id, text) pairs, null as empty."""
    return sorted({(r["doc_id"], r["text"] or "") for r in df.collect()})
