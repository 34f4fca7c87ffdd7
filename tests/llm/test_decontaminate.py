import random

from tests.llm.test_near_copies import shingle_set
from vulnlake.llm.decontaminate import drop_leaked, find_leaks

R = random.Random(11)
words = lambda n: ["".join(R.choice("abcdefghij") for _ in range(R.randint(2, 7))) for _ in range(n)]


def tables():
    items = [words(R.choice([12, 25, 60, 150])) for _ in range(40)]
    docs = []
    for i in range(60):
        item = list(items[i % 40])
        for _ in range(i % 5):
            item[R.randrange(len(item))] = "changed"
        docs.append(words(R.randint(0, 2000)) + item[:len(item) - i % 7] + words(R.randint(0, 300)))
    rows = [(i, " ".join(d)) for i, d in enumerate(docs)] + [(100, None), (101, ""), (102, "Two Words"), (103, "x two words"), (None, " ".join(items[0])), (3, " ".join(docs[3])), (3, "other")]
    return rows, [(i, " ".join(t).upper()) for i, t in enumerate(items)] + [(90, "two words"), (91, ""), (92, None), (0, " ".join(items[0]).upper())]


def test_leaks_match_brute_force(spark):
    rows, items = tables()
    want = {(d, i) for d, t in rows for i, s in items if shingle_set(s) and 4 * len(shingle_set(s) & shingle_set(t)) >= 3 * len(shingle_set(s))}
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = find_leaks(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want) > 30
    blocks = find_leaks(docs, bench, block_items=9).collect()
    assert sorted(map(repr, blocks)) == sorted(map(repr, got))
    kept = drop_leaked(docs, bench).collect()
    assert sorted(map(repr, kept)) == sorted(repr(r) for r in docs.collect() if r.doc_id not in {d for d, _ in want} or r.text == "other")


def test_only_ascii_letters_match_in_either_case(spark):
    docs = spark.createDataFrame([(1, "Ä B C D E"), (2, "ä b c d e")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "ä B c D e")], "item_id long, text string")
    assert [r.doc_id for r in find_leaks(docs, items).collect()] == [2]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert find_leaks(docs.limit(0), items).count() == 0 and find_leaks(docs, items.limit(0)).count() == 0 and find_leaks(docs, items).count() == 1
