import hashlib
import random
import re

from pyspark.sql import functions as F

from vulnlake.llm.fingerprints import ANCHORS, find_alike, fingerprint_documents, likeness, spot_set

R = random.Random(12)
text = lambda n: " ".join(R.choice(ANCHORS) if R.random() < 0.4 else "".join(R.choice("klmnopé") for _ in range(6)) for _ in range(n))


def spots(text):
    """The signatures of a text as word tuples: an anchor and the next two content words within reach, or else all words."""
    words = [w for w in re.split("[ \\t-\\r]+", text.lower()) if w]
    chains = {(w, *[c for c in words[i + 1:i + 9] if c not in ANCHORS][:2]) for i, w in enumerate(words) if w in ANCHORS}
    return chains or set(words)


def jaccard(a, b):
    a, b = spots(a), spots(b)
    return len(a & b) / len(a | b) if a | b else 1


def test_edited_texts_follow_descending_ids(spark):
    rows = [(i * 7 % 101, text(R.randint(0, 200))) for i in range(101)] + [(500, None), (501, ""), (502, "x"), (503, "日本\U0001f600語")]
    got = {r.doc_id: r for r in fingerprint_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()}
    order = sorted(((i, t or "") for i, t in rows), reverse=True)
    assert len(got) == len(rows)
    for (doc_id, own), (_, following) in zip(order, order[1:] + order[:1]):
        half = len(own) // 2
        edited = own[:len(own) - half] + following[:half]
        assert (got[doc_id].n_chars, got[doc_id].edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert abs(got[doc_id].near_edited - jaccard(own, edited)) < 1e-9 and abs(got[doc_id].near_next - jaccard(own, following)) < 1e-9


def test_likeness_follows_shared_text(spark):
    a, b = text(1000), text(1000)
    pairs = [(a, a), (a, b), (a, a[:len(a) // 2] + b[len(b) // 2:]), (a, a.upper()), ("", None), ("", a), ("menu list", "menu list"), ("of", "of")]
    frame = spark.createDataFrame(pairs, "a string, b string")
    got = [r[0] for r in frame.select(likeness(spot_set(F.col("a")), spot_set(F.col("b")))).collect()]
    assert got[0] == got[3] == got[4] == got[6] == got[7] == 1 and got[1] < 0.1 and 0.15 < got[2] < 0.55 and got[5] == 0


def test_repeated_single_and_missing_rows(spark):
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    same = fingerprint_documents(frame([(1, "to be or not"), (1, "to be or not"), (None, "to be or not")])).collect()
    assert len(same) == 3 and len({r.fingerprint for r in same}) == 1 and all(r.near_next == 1 for r in same)
    assert fingerprint_documents(frame([(1, "abcd")])).first().edited_sha256 == hashlib.sha256(b"abab").hexdigest()
    assert fingerprint_documents(frame([])).count() == 0


def test_search_finds_the_same_pairs_as_comparing_all(spark):
    """Made-up texts: edited forms of three stems, copies, one without anchors, empty ones."""
    stems = [" ".join(f"{anchor} w{s}x{i} v{s}x{i}" for i, anchor in enumerate(["the", "of", "and", "to"] * 10)) for s in range(3)]
    texts = [stem.replace(f"w{s}x7", f"edit{k}").replace(f"v{s}x{k}", "again") + " the last page" * (k % 2)
             for s, stem in enumerate(stems) for k in range(12)]
    texts += [texts[0]] * 5 + [" ".join(stems[0].split()[:70]), "menu home login", "menu home login", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, stems[0])], "doc_id long, text string")
    members, pairs = find_alike(docs, F.col("doc_id") % 5 == 0)
    class_of = {r["doc_id"]: r["class_id"] for r in members.collect()}
    sets = {r["doc_id"]: set(r["s"]) for r in docs.filter("doc_id is not null").select("doc_id", spot_set(F.col("text")).alias("s")).collect()}
    assert class_of == {d: min(e for e in sets if sets[e] == sets[d]) for d in sets if sets[d]}
    asking = {class_of[d] for d in class_of if d % 5 == 0}
    want = {(a, b) for a in asking for b in set(class_of.values()) if a != b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    assert len(want) > 20 and {(r["query_class"], r["class_id"]) for r in pairs.collect()} == want
