from corpus_pipeline import STAGES, run
from tests.conftest import data_root
from vulnlake.llm.columns import scan
from vulnlake.session import Scratch


def test_stages_keep_the_columns_and_shrink_the_corpus(spark):
    folder = data_root() + "/odd"
    docs = scan(spark, folder, "documents")
    counts, saved = [docs.count()], Scratch(spark, "stages")
    for name, stage in STAGES[:-1]:
        before = docs.schema.simpleString()
        docs = saved.save(name, stage(spark, docs, folder))
        assert docs.schema.simpleString() == before
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and 0.4 * counts[0] < counts[-1] < 0.9 * counts[0]


def test_run_packs_what_is_left(spark):
    packed = run(spark, data_root() + "/sf0.001")
    assert packed.columns[:3] == ["doc_id", "start", "length"] and packed.count() > 50


TEXT = "the harbour lights went out one by one while the last ferry turned slowly towards the open sea and nobody on the pier said a word"


def test_odd_rows_lose_nothing(spark, tmp_path):
    """Null and -1 as ids, no labels, empty tables, and columns named like those the stages add."""
    schema = "doc_id long, text string, n_chars long, score string, predicted string, removed string, _id string, _tag string, _key string, row string"
    other = TEXT.replace("harbour", "city").replace("ferry", "tram")[::-1]
    rows = [(None, TEXT), (-1, TEXT), (3, other), (None, ""), (-1, None)]
    docs = spark.createDataFrame([(i, t, len(t or ""), *"abcdefg") for i, t in rows], schema)
    spark.createDataFrame([], "doc_id long, quality long, toxic long").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, "some other words that stand in no document at all")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for table, left in ((docs, [(-1, TEXT), (3, other)]), (docs.limit(0), [])):
        saved = Scratch(spark, "odd-stages")
        for name, stage in STAGES[:-1]:
            table = saved.save(name, stage(spark, table, str(tmp_path)))
        found = table.collect()
        assert sorted((r.doc_id, r.text) for r in found if r.text) == left
        assert table.columns == docs.columns and all(tuple(r)[3:] == tuple("abcdefg") for r in found)
