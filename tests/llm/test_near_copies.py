import random
import re

from vulnlake.llm import near_copies
from vulnlake.llm.near_copies import drop_near_copies, group_near_copies


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [shingle_set(t) for _, t in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                label = [label[j] if x == label[i] else x for x in label]
    smallest = {x: min(rows[i][0] for i in range(len(rows)) if label[i] == x) for x in set(label)}
    return sorted((rows[i][0], len(sets[i]), smallest[label[i]], rows[i][0] == smallest[label[i]]) for i in range(len(rows)))


def made_up_rows():
    r = random.Random(3)
    words = lambda n: [r.choice("abcdefghijklmnop") * r.randint(1, 4) + r.choice("xyzé") for _ in range(n)]
    rows, base, common = [], words(200), words(70)
    for i in range(60):
        copy = list(base)
        for _ in range(r.randint(0, 9)):
            copy[r.randrange(200)] = "edit%d" % r.randrange(10**6)
        rows.append(" ".join(copy))
    chain = words(300)
    rows += [" ".join(chain[i:i + 150]) for i in range(0, 150, 12)]
    rows += [" ".join(common + words(r.randint(5, 90))) for _ in range(40)]
    rows += [None, "", " \t\n", "one", "One", "one two three four", "one two three four five", "A a a a a a a a a", "a A a a a a", "Ä a", "ä a"]
    rows += [rows[0], rows[3].upper().replace(" ", "\n\n"), " ".join(words(20000))]
    return [(i * 3 % 1000, t) for i, t in enumerate(rows)]


def test_groups_match_brute_force(spark):
    rows = made_up_rows()
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in group_near_copies(frame).collect())
    assert got == brute_force(rows)


def test_one_row_of_each_group_stays(spark):
    text = "a b c d e f g"
    rows = [(5, text, "x"), (3, text, "y"), (3, text, "y"), (None, text, "z"), (None, "only this one here now", "w"), (7, None, "v"), (8, "", "u")]
    kept = drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string, head string"))
    assert sorted(r.head for r in kept.collect()) == ["u", "v", "w", "y"]
    assert kept.columns == ["doc_id", "text", "head"]


def test_empty_table(spark):
    assert group_near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_very_short_texts_lose_no_link(spark):
    """Texts of seven and eight words have 3 and 4 shingles, three of them in common."""
    texts = [" ".join(f"w{i}x{j}" for j in range(n)) for i in range(4000) for n in (7, 8)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = group_near_copies(docs)
    assert found.filter("component_id <> doc_id - doc_id % 2").count() == 0


def test_large_families_of_all_sizes_match_brute_force(spark, monkeypatch):
    """Small limits make every family large, so that texts meet in blocks by size."""
    monkeypatch.setattr(near_copies, "SMALL", 0)
    monkeypatch.setattr(near_copies, "BLOCK", 3)
    r = random.Random(11)
    base = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(base[:n] + [f"x{i}y{j}" for j in range(r.randint(0, 40))])) for i, n in enumerate(r.choices(range(20, 400), k=150))]
    found = group_near_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found.collect()) == brute_force(rows)


def test_texts_with_a_common_passage_do_not_meet_each_with_each(spark, monkeypatch):
    """Made-up texts that repeat one passage, some with a near copy, beside the passage itself."""
    saved, save = {}, near_copies.Scratch.save

    def kept(scratch, name, df):
        saved[name] = save(scratch, name, df)
        return saved[name]

    monkeypatch.setattr(near_copies.Scratch, "save", kept)
    passage = " ".join(f"w{i}" for i in range(60))
    texts = [passage]
    for i in range(600):
        texts.append(" ".join([passage, *(f"x{i}y{j}" for j in range(30))]))
        if i % 10 == 0:
            texts.append(texts[-1] + " end")
    found = group_near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3))
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found.collect()) == brute_force(list(enumerate(texts)))
    assert saved["strays"].count() <= 4 * saved["members"].count()
