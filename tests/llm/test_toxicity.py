"""Chain probabilities against a plain forward-backward pass, and accuracy on held-out documents."""

import random
import zlib

import numpy as np
import pytest

from storemix.llm import toxicity
from tests.llm.helpers import documents, save_documents

RUDE = ["grumblefoo", "snarkbar", "vexqux"]  # made-up stand-ins for offensive words


def corpus(seed, count):
    """Made-up texts of which a third hold rude words; returns (text, label) pairs."""
    rng = random.Random(seed)
    out = []
    for _ in range(count):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(5, 80))]
        label = int(rng.random() < 0.33)
        for _ in range(3 * label):
            words.insert(rng.randrange(len(words)), rng.choice(RUDE) + rng.choice(["", "s", "ish"]))
        out.append((" ".join(words), label))
    return out


def test_marginals_equal_plain_pass():
    model = toxicity.ToxicityModel({}, step=np.array([[0.9, 0.1], [0.4, 0.6]]))
    factors = {0: 3.0, 4: 7.0, 5: 0.5, 11: 2.0}
    alpha, beta = [np.array([1.0, 0.0])], [np.ones(2)]
    for i in range(13):
        alpha.append(alpha[-1] @ model.step * (1, factors.get(i, 1.0)))
        beta.append(model.step @ (beta[-1] * (1, factors.get(12 - i, 1.0))))
    plain = [(alpha[i + 1] * beta[12 - i])[1] / (alpha[i + 1] @ beta[12 - i]) for i in factors]
    assert np.allclose(model.marginals(list(factors), list(factors.values()), 13), plain)


def test_held_out_accuracy(spark, tmp_path):
    rows = corpus(5, 600)
    save_documents(documents(spark, [t for t, _ in rows] + [None, ""]), tmp_path)
    labels = spark.createDataFrame([(i, 0, y) for i, (_, y) in enumerate(rows)] + [(3, None, None), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    got = {r.doc_id: r for r in toxicity.toxicity_scores(spark, str(tmp_path)).collect()}
    assert len(got) == 602 and not got[600].predicted and not got[601].predicted
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in got.items())
    checked = [(got[i].predicted, y) for i, (_, y) in enumerate(rows) if got[i].held_out]
    assert len(checked) > 100 and np.mean([p == y for p, y in checked]) > 0.97


def test_spans_hold_the_offending_words():
    rows = corpus(6, 500)
    model = toxicity.fit_toxicity([t for t, _ in rows], [y for _, y in rows])
    text = "é calm words then Snarkbars, vexqux and calm words"
    score, spans = model.read(text)
    assert score > 0.5 and [text[a:b] for a, b, _ in spans] == ["Snarkbars", "vexqux"]


@pytest.mark.parametrize("labels", [[], [(1, 0, 0)]])
def test_without_usable_labels(spark, labels):
    docs = documents(spark, ["some text", None], ids=[1, 1]).selectExpr("*", "'x' as toxicity", "1 as toxic")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    model = toxicity.fitted_model(docs.drop("toxic"), labels)
    assert [0 <= r.toxicity <= 1 for r in toxicity.score_toxicity(docs, model).collect()] == [True, True]
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0
    kept = toxicity.drop_toxic(docs, labels, threshold=1.1).collect()
    assert [tuple(r)[-2:] for r in kept] == [("x", 1)] * 2 and kept[0].asDict().keys() == set(docs.columns)
