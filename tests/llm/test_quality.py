import random

import numpy as np

from tests.conftest import data_root
from vulnlake.llm.columns import scan
from vulnlake.llm.quality import FEATURES, fit, learn_quality, score_documents, score_quality


def test_held_out_accuracy(spark):
    folder = data_root() + "/sf0.1"
    scored = score_documents(spark, folder).join(scan(spark, folder, "labels"), "doc_id").filter("held_out").toPandas()
    accuracy = [(scored.predicted[scored.quality == q] == q).mean() for q in (0, 1)]
    assert min(accuracy) > 0.97


def test_interaction_is_learned():
    r = np.random.Generator(np.random.PCG64(1))
    x = np.zeros((4000, len(FEATURES)))
    x[:, :2] = r.random((4000, 2))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = fit(x, y)
    assert (0, 1) in model.pairs
    assert ((model.score(x) > 0.5) == y).mean() > 0.95


def test_odd_rows_and_missing_labels(spark):
    # Made-up texts: sentences, and shouting as low quality.
    r = random.Random(2)
    word = lambda: "".join(r.choice("abcdefghij") for _ in range(r.randint(2, 8)))
    good = [" ".join(word() for _ in range(40)) + "." for _ in range(60)]
    bad = [" ".join(word().upper() + "!!" for _ in range(40)) for _ in range(60)]
    rows = [(i, t, "s") for i, t in enumerate(good + bad)] + [(None, None, "s"), (900, "", None), (901, " \n", "s"), (902, "word " * 50000, "s"), (3, good[3], "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120)] + [(None, 1), (5, None), (5, 1)], "doc_id long, quality int")
    got = score_quality(docs, learn_quality(docs, labels))
    assert got.columns == ["doc_id", "text", "score", "predicted"]
    scores = {x.doc_id: x for x in got.collect()}
    assert got.count() == len(rows) and all(0 <= x.score <= 1 for x in scores.values())
    assert all(scores[i].predicted == (i < 60) for i in range(120))
    assert scores[900].score == scores[901].score == scores[None].score
    assert {x.score for x in score_quality(docs, learn_quality(docs, labels.limit(0))).collect()} == {0.5}
    assert score_quality(docs.limit(0), learn_quality(docs.limit(0), labels)).count() == 0
