import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from vulnlake.llm import language_model
from vulnlake.llm.attention import CONTEXT, SCORED, Attention, first_weights
from vulnlake.llm.language_model import Splitter, Texts, document_probabilities, learn_language, score_texts
from vulnlake.llm.packing import read_tokenizer

WORD = re.compile("[^\x20\x09-\x0d]+")


def tokens(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or "")) + ["\n"]


@pytest.fixture(scope="module")
def splitter():
    return Splitter(read_tokenizer())


def test_pieces_are_the_longest_ones(splitter):
    texts = ["The  ÉTÉ\tthere", None, "", "a" * 3000 + "\nthe end 漢字"]
    found, at, known = Texts(pa.array(texts), splitter), 0, set(splitter.pieces)
    for text in texts:
        for token in tokens(text)[:-1]:
            rest = b" " + token.encode()
            while rest:
                piece = splitter.pieces[found.pieces[at] - 1]
                assert piece == max((p for p in known if rest.startswith(p)), key=len)
                rest, at = rest[len(piece):], at + 1
        assert found.pieces[at] == 0
        at += 1
    assert at == len(found.pieces)


def test_windows_predict_every_piece_once(splitter):
    found = Texts(pa.array(["one two three " * n for n in (0, 1, 5, 60, 400)]), splitter)
    row, start, stop = found.windows()
    times = np.zeros(len(found.pieces), int)
    for s, e in zip(start, stop):
        times[s:min(s + SCORED, e)] += 1
    assert (times == 1).all()


def test_later_pieces_and_hidden_context_change_nothing():
    random = np.random.default_rng(3)
    weights = {n: x * 3 for n, x in first_weights(20).items()}
    model = Attention(weights, np.log(random.dirichlet(np.ones(20), 20)).astype(np.float32))
    window = random.integers(0, 20, (2, CONTEXT + SCORED + 1))
    ask = lambda w: model.log_chances(w[:, :-1], w[:, CONTEXT + 1:], np.array([False, True]))
    other = window.copy()
    other[:, -10:] = (other[:, -10:] + 1) % 20
    other[1, :CONTEXT - 1] = 0
    assert np.allclose(ask(window)[:, :-10], ask(other)[:, :-10], atol=1e-5)
    every = [model.log_chances(window[:, :-1], np.full((2, SCORED), c), np.array([False, True])) for c in range(20)]
    assert np.allclose(np.exp(every).sum(0), 1, atol=1e-4)


def test_gradients_equal_differences():
    random = np.random.default_rng(4)
    weights = {n: x.astype(np.float64) for n, x in first_weights(9).items()}
    model = Attention(weights, np.zeros((9, 9)))
    window, slopes, opening = random.integers(0, 9, (3, CONTEXT + SCORED + 1)), random.random((3, SCORED)), np.array([True, False, False])
    loss = lambda: -(slopes * model.log_chances(window[:, :-1], window[:, CONTEXT + 1:], opening)).sum()
    _, back = model.log_chances(window[:, :-1], window[:, CONTEXT + 1:], opening, slopes)
    for name, x in weights.items():
        at = tuple(random.integers(0, s) for s in x.shape)
        x[at] += 1e-3
        up = loss()
        x[at] -= 2e-3
        assert math.isclose(back[name][at], (up - loss()) / 2e-3, rel_tol=0.02, abs_tol=0.02), name
        x[at] += 1e-3


def test_base_scores_equal_plain_counts(spark):
    words = ["lamp", "the", "Bird", "été", "x9", "雨"]
    docs = [(i, " ".join(words[(i * j) % 6] + "s" * (i % 3) for j in range(i % 11)), "taken") for i in range(60)]
    docs += [(60, None, ""), (61, "", ""), (62, "unseen words only", ""), (None, "the lamp", ""), (None, "the lamp", "")]
    table = spark.createDataFrame(docs, "doc_id long, text string, score string").repartition(3)
    model = learn_language(table.filter("doc_id < 50"), read_tokenizer())
    count = Counter(t for i, text, _ in docs if i is not None and i < 50 for t in tokens(text))
    n = sum(count.values())
    found = score_texts(table, model).collect()
    assert len(found) == len(docs)
    texts = {i: text for i, text, _ in docs}
    for r in found:
        held = tokens(texts[r.doc_id])
        base = sum(math.log10((count[t] + 0.1) / (n + 0.1 * (len(count) + 1))) for t in held)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(held), sum(t in count for t in held), n)
        assert math.isclose(r.base_score, base, abs_tol=1e-6) and r.score < 0
    nothing = learn_language(table.limit(0), read_tokenizer())
    assert all(math.isfinite(r.score) for r in score_texts(table, nothing).collect())
    assert score_texts(table.limit(0), model).count() == 0


def test_attention_learns_from_every_text(spark, monkeypatch):
    trained = []
    averaged = language_model._averaged
    monkeypatch.setattr(language_model, "_averaged", lambda windows, *more: trained.append(windows.count()) or averaged(windows, *more))
    monkeypatch.setattr(language_model, "TRAINED", 50)
    monkeypatch.setattr(language_model, "WARM_STEPS", 3)
    texts = spark.createDataFrame([(f"lamp {i} of {i * i} in the long hall of many lamps and birds",) for i in range(400)], "text string")
    learn_language(texts, read_tokenizer())
    assert trained == [50, 400]


def test_unseen_texts_are_likelier_than_by_word_counts(spark, sf001):
    rows = [r for r in document_probabilities(spark, sf001).collect() if r.held_out]
    assert all(zlib.crc32(str(r.doc_id).encode()) % 10 == 0 for r in rows)
    assert sum(r.score for r in rows) > 0.97 * sum(r.base_score for r in rows)
