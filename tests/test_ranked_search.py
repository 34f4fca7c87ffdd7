"""Ranked searches against scoring every text for every search."""

import math
import random
import re
from collections import Counter

import pyarrow as pa

from vulnlake.operators import ranked_search as ranked
from vulnlake.operators.ranked_search import ranked_search

TEXTS = [("a", "Buffer overflow in the WIDGET, in the Gadget."), ("b", "the the the"), ("c", ""), ("d", None), ("e", "overflow buffer"),
         ("f", "buffer OVERFLOW!"), ("g", "Überlauf im Gerät 7"), ("h", "snake_case-word")]
SEARCHES = ["overflow of the buffer", "Buffer, buffer", "überlauf 7", "nothing known", "...", "", "snake case", "  the  "]


def words(text):
    return [w.lower() for w in re.findall(r"[^\W_]+", text or "")]


def brute_force(texts, searches, k):
    counts = {i: Counter(words(t)) for i, t in texts}
    mean = sum(sum(c.values()) for c in counts.values()) / len(counts)
    spread = Counter(w for c in counts.values() for w in c)
    found = []
    for search in set(searches):
        scored = []
        for i, c in counts.items():
            held = set(words(search)) & set(c)
            score = sum(math.log(1 + (len(texts) - spread[w] + 0.5) / (spread[w] + 0.5)) * 2.2 * c[w]
                        / (c[w] + 0.3 + 0.9 * sum(c.values()) / mean) for w in held)
            if held:
                scored.append((round(score, 6), i))
        found += [(search, n + 1, i, s) for n, (s, i) in enumerate(sorted(scored, reverse=True)[:k])]
    return sorted(found)


def check(spark, texts, searches, k):
    found = ranked_search(spark.createDataFrame(texts, "id string, text string"),
                          spark.createDataFrame([(s,) for s in searches], "search string"), k)
    expected = brute_force(texts, searches, k)
    rows = sorted(map(tuple, found.collect()))
    assert expected and [r[:3] for r in rows] == [r[:3] for r in expected]
    assert all(abs(r[3] - e[3]) < 2e-6 for r, e in zip(rows, expected))


def test_odd_texts_and_searches(spark):
    check(spark, TEXTS, SEARCHES + SEARCHES[:2], 3)


def test_skipping_common_words_changes_nothing(spark):
    chance = random.Random(5)
    vocabulary = [f"w{n}" for n in range(60)]
    weights = [1 / (n + 1) for n in range(60)]
    texts = [(f"t{n:03}", " ".join(chance.choices(vocabulary, weights, k=chance.choice([3, 20, 90])))) for n in range(400)]
    searches = [" ".join(chance.choices(vocabulary, k=chance.choice([1, 3, 6]))) for _ in range(40)]
    check(spark, texts + [(f"{i}x", t) for i, t in texts[:60]], searches, 5)


def test_blocks_return_no_more_than_the_best(spark, monkeypatch):
    """However many texts hold a common word, a block gives back ``k`` of them for a search."""
    monkeypatch.setattr(ranked, "SCORED", 7)
    texts = pa.table({"id": [f"t{n:03}" for n in range(100)], "length": [4 + n % 3 for n in range(100)], "counts": [[{"word": "the", "f": 1}]] * 100})
    searches = pa.table({"search": ["the", "the lamp"], "terms": [[{"word": "the", "weight": w}] for w in (0.1, 1e-9)]})
    found = ranked.best_of_blocks(3, 5.0)(texts, searches).to_pylist()
    assert [(r["search"], r["id"]) for r in found] == [("the", "t099"), ("the", "t096"), ("the", "t093"), ("the lamp", "t099"), ("the lamp", "t098"), ("the lamp", "t097")]


def test_no_texts(spark):
    assert ranked_search(spark.createDataFrame([], "id string, text string"), spark.createDataFrame([("a",)], "search string")).count() == 0
