"""Line labels against sums over all labellings, and document scores on made-up held-out texts."""

import itertools
import random

import numpy as np

from marquee.llm import line_labels
from tests.llm.rows import documents


def test_chances_and_gradients_equal_sums_over_all_labellings():
    rng = np.random.default_rng(1)
    chains = line_labels.Chains.of([rng.random((n, line_labels.FEATURES), np.float32) for n in (1, 4, 6, 2)])
    weights, change, good = rng.normal(size=line_labels.WIDTH), rng.normal(size=(2, 2)), np.array([True, False, True, False])
    marginals, total = [], 0.0
    for start, end, whole in zip(chains.starts, chains.ends, good):
        unary = chains.rows[start:end] @ weights
        labellings = np.array(list(itertools.product((0, 1), repeat=end - start)))
        chance = np.exp(labellings @ unary + np.array([sum(change[a, b] for a, b in zip(y, y[1:])) for y in labellings]))
        chance /= chance.sum()
        marginals.extend(chance @ labellings)
        total += np.log(chance[-1] if whole else 1 - chance[-1])
    model = line_labels.LineModel(weights, change, np.ones(2))
    assert np.allclose(model.good_lines(chains), marginals)

    def value(all_weights):
        return line_labels.all_good_gradient(chains, all_weights[:-4], all_weights[-4:].reshape(2, 2), good)[0]

    values = np.concatenate([weights, change.ravel()])
    found, by_weight, by_change = line_labels.all_good_gradient(chains, weights, change, good)
    slopes = [(value(values + step) - value(values - step)) / 2e-5 for step in 1e-5 * np.eye(len(values))]
    assert np.isclose(found, total) and np.allclose(slopes, np.concatenate([by_weight, by_change.ravel()]), atol=1e-4)


def made_up_document(rng, good):
    """Sentences of random words; bad documents hold some lines of another kind."""
    def words():
        return ["".join(rng.choices("abcdefghij", k=rng.randrange(1, 9))) for _ in range(rng.randrange(5, 30))]

    lines = [" ".join(words()).capitalize() + "." for _ in range(rng.randrange(1, 8))]
    if not good:
        for _ in range(rng.randrange(1, 4)):
            lines.insert(rng.randrange(len(lines) + 1), rng.choice([" | ".join(words()), " ".join(w + "***" for w in words()),
                                                                   " ".join(w for w in words() for _ in range(5))]))
    return "\n".join(lines)


def test_bad_documents_held_out_of_training_are_recognised(spark):
    rng = random.Random(4)
    rows = [(i, made_up_document(rng, i % 5 > 0), i % 5 > 0) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    model = line_labels.fit(docs.drop("good"), docs.where("doc_id < 600").select("doc_id", "good"))
    scored = {r["doc_id"]: r for r in line_labels.score_documents(docs, model).where("doc_id >= 600").collect()}
    assert len(scored) == 300
    assert sum((scored[i]["score"] >= 0.3) == good for i, _, good in rows[600:]) >= 294
    assert all(scored[i]["n_lines"] == text.count("\n") + 1 for i, text, _ in rows[600:])


def test_odd_rows_get_a_score(spark):
    docs = documents(spark)
    labels = docs.selectExpr("doc_id", "if(doc_id % 2 = 0, true, null) as good")
    for model in (line_labels.fit(docs, labels), line_labels.fit(docs, labels.where("false"))):
        scored = line_labels.score_documents(docs, model).collect()
        assert len(scored) == docs.count() and all(0 <= r["score"] <= 1 for r in scored)
    assert {r["score"] for r in scored} == {0.5}
    assert line_labels.score_documents(docs.where("false"), model).count() == 0
