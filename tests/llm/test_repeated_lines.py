import random

from vulnlake.llm.repeated_lines import drop_repeated_lines

R = random.Random(8)
line = lambda n: " ".join("".join(R.choice("abcdefgh") for _ in range(R.randint(2, 8))) for _ in range(n))


def cleaned(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id long, text string, removed string").repartition(3)
    got = drop_repeated_lines(frame)
    assert got.columns == ["doc_id", "text", "removed"]
    return sorted(((r.doc_id, r.text, r.removed) for r in got.collect()), key=repr)


def test_repeated_passages_go_and_first_copy_stays(spark):
    passage = "\n".join(line(12) for _ in range(30))
    long_line, short = line(60), line(3)
    rows = [(1, line(20) + "\n" + passage + "\n" + line(20)), (2, passage), (3, line(9) + "\n" + long_line + "\n" + short), (4, long_line),
            (5, short + "\n" + line(15) + "é\n" + long_line + "\n" + short), (6, None), (7, ""), (8, "\n\n\n"), (9, long_line + "\n" + long_line), (None, long_line)]
    got = {r[0]: r for r in cleaned(spark, [(*r, "x") for r in rows])}
    before = dict(rows)
    assert all(got[i][1] == before[i] and not got[i][2] for i in (1, 3, 6, 7, 8))
    assert len(got[2][1]) < 0.3 * len(passage)
    assert got[4][1] == got[None][1] == got[9][1] == ""
    assert got[5][1] == before[5].replace(long_line + "\n", "")
    for i in (2, 4, 5):
        data = before[i].encode()
        assert all(data[c.start:c.end].decode() in (passage if i == 2 else long_line) for c in got[i][2])


def test_repeated_rows_and_empty_table(spark):
    text = line(60)
    assert [r[1] for r in cleaned(spark, [(1, text, None), (1, text, None), (2, text, None)])] == [text, text, ""]
    assert cleaned(spark, []) == []


def test_copies_lose_the_same_lines_behind_any_text(spark):
    text = "\n".join(line(8) for _ in range(7))
    rows = [(i, text if i % 2 else "\n".join(line(8) for _ in range(3))) for i in range(60)]
    results = []
    for parts in (1, 4):
        frame = spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
        results.append({r.doc_id: r.text for r in drop_repeated_lines(frame).collect()})
    assert results[0] == results[1] and results[0][1] == text
    assert len({results[0][i] for i in range(3, 60, 2)}) == 1


def test_short_passages_go_whole_wherever_they_stand(spark):
    menu, pair = "\n".join(line(4) for _ in range(40)), line(20) + "\n" + line(20)
    mixed = "\n".join(line(60 if i % 2 else 7) for i in range(12))
    rows, kept = [], {}
    for i, passage in enumerate([menu, pair, mixed] * 4):
        before, behind = line(9), line(9)
        rows.append((i, f"{before}\n{passage}\n{behind}"))
        kept[i] = rows[-1][1] if i < 3 else f"{before}\n{behind}"
    assert {r[0]: r[1] for r in cleaned(spark, [(*r, None) for r in rows])} == kept


def test_first_copy_stays_where_copies_overlap(spark):
    item = line(12)[:60].strip().ljust(60, "x")
    (_, text, removed), = cleaned(spark, [(1, "\n".join([item] * 7), None)])
    assert text == item + "\n" + item + "\n" and [tuple(r) for r in removed] == [(122, 426)]
