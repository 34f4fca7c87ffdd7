import hashlib
import random

from vulnlake.llm.repeated_bytes import remove_repeated_bytes


def brute_force(rows, length):
    rows = sorted(((2**63 if i is None else i, (t or "").encode()) for i, t in rows))
    seen, out, held, last = set(), [], set(), None
    for doc_id, data in rows:
        if doc_id != last:
            seen, held, last = seen | held, set(), doc_id
        gone, own = bytearray(len(data)), set()
        for s in range(len(data) - length + 1):
            w = data[s:s + length]
            if w in seen or w in own:
                gone[s:s + length] = b"\1" * length
            own.add(w)
        held |= own
        spans = len([x for x in bytes(gone).split(b"\0") if x])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((None if doc_id == 2**63 else doc_id, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=repr)


def check(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = sorted((tuple(r)[:5] for r in remove_repeated_bytes(frame).collect()), key=repr)
    assert got == brute_force(rows, 100)


def test_edges_overlaps_and_loops_match_brute_force(spark):
    r = random.Random(5)
    letters = lambda n: "".join(r.choice("abcdeé ") for _ in range(n))
    passage, other = letters(400), letters(150)
    rows = [(1, letters(50) + passage), (2, passage[37:210] + letters(60) + passage[100:350]), (3, passage), (4, passage),
            (5, letters(300) + other + "x" + other), (6, "ab" * 400), (7, "a" * 99), (8, "a" * 101), (9, "a" * 300 + letters(9) + "a" * 250),
            (10, None), (11, ""), (12, passage[:100]), (13, passage[:99] + "#"), (14, other[:120] + passage[200:330]), (None, passage + "tail"), (None, other)]
    check(spark, rows + [(i, letters(80) + passage[i:i + 180] + letters(30)) for i in range(20, 60)])


def test_repeated_rows_and_repeated_ids(spark):
    r = random.Random(6)
    a, b = ("".join(r.choice("abcdefgh") for _ in range(260)) for _ in range(2))
    check(spark, [(1, a), (1, a), (2, a[:150] + b), (2, b), (3, b)])


def test_empty_table(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
