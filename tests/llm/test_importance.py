import hashlib
import math
import re
import zlib
from collections import Counter

from vulnlake.llm.importance import draw_documents, rank_documents

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
SCHEMA = "doc_id long, text string, rank string"


def buckets(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = WORDS.findall(lowered)
    return [zlib.crc32(f.encode()) % 10_000 for f in words + [" ".join(p) for p in zip(words, words[1:])]], len(words)


def by_hand(docs, target):
    held, wanted = (Counter(b for t in texts for b in buckets(t)[0]) for texts in ([t for _, t in docs], target))
    s, t = sum(held.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((held[b] + 1) * (t + 10_000)))) for b in range(10_000)]
    rows = []
    for doc_id, text in docs:
        found, n_words = buckets(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words >= 20))
    order = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i for i, r in enumerate(order[:len(order) * 25 // 100], 1)}
    return sorted((*r[:4], rank.get(r[0])) for r in rows)


def test_ranks_equal_plain_computation(spark):
    phrases = ["the lamp is lit", "Ünder the Äpple tree, 12 birds", "x" * 90, "naïve café-owner\x00 said: no", "rain\tand 雨 and rain"]
    docs = [(i, " ".join(phrases[(i * j) % 5] for j in range(i % 9 + 1)) + " the lamp" * (i % 40)) for i in range(400)]
    docs += [(400, None), (401, ""), (402, "--- !"), (403, "rain " * 5000), (404, "w" * 200_000)]
    target = ["the lamp in the rain", None, "", "rain and rain " * 30]
    table = spark.createDataFrame([(*d, "taken") for d in docs], SCHEMA).repartition(3)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = rank_documents(table, wanted).drop("tag")
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == by_hand(docs, target)
    drawn = draw_documents(table, wanted)
    assert drawn.columns == table.columns
    assert {r.doc_id for r in drawn.collect()} == {r[0] for r in by_hand(docs, target) if r[4]}


def test_null_ids_repeated_rows_and_empty_tables(spark):
    text = "one two three four five six seven eight nine ten " * 3
    docs = spark.createDataFrame([(None, text, "")] * 4 + [(5, text, "")] * 4, SCHEMA)
    nothing = spark.createDataFrame([], "text string")
    assert sorted(r.rank for r in rank_documents(docs, nothing).collect() if r.rank) == [1, 2]
    assert rank_documents(docs.limit(0), nothing).count() == 0
