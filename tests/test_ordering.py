"""Global positions and pages agree with a plain sort of the same rows."""

import random

from pyspark.sql import functions as F

from vulnlake.operators.ordering import dense_rank_rows, number_rows, number_rows_within
from vulnlake.operators.paging import page


def data(spark, n=500, seed=7):
    rnd = random.Random(seed)
    rows = [(i, rnd.randint(0, 20), rnd.choice([None, "a", "b", "c"]), rnd.randint(1, 3)) for i in range(n)]
    return rows, spark.createDataFrame(rows, "id int, score int, tag string, grp int")


def test_number_rows_matches_sort(spark):
    rows, df = data(spark)
    order = [F.col("score").desc(), F.col("tag").asc_nulls_first(), F.col("id").asc()]
    got = [r["id"] for r in number_rows(df, order, num_partitions=5).orderBy("row_no").collect()]
    want = [r[0] for r in sorted(rows, key=lambda r: (-r[1], r[2] is not None, r[2] or "", r[0]))]
    assert got == want
    nums = sorted(r["row_no"] for r in number_rows(df, order, num_partitions=5).collect())
    assert nums == list(range(1, len(rows) + 1))


def test_positions_within_groups(spark):
    rows, df = data(spark)
    out = number_rows_within(df, "grp", [F.col("id").desc()], "pos", num_partitions=4).collect()
    for g in (1, 2, 3):
        ids = [r["id"] for r in sorted((r for r in out if r["grp"] == g), key=lambda r: r["pos"])]
        assert ids == sorted((r[0] for r in rows if r[3] == g), reverse=True)
        assert sorted(r["pos"] for r in out if r["grp"] == g) == list(range(1, len(ids) + 1))


def test_dense_rank(spark):
    rows, df = data(spark)
    out = dense_rank_rows(df, ["score"], "seq", num_partitions=3).collect()
    distinct = sorted({r[1] for r in rows})
    assert all(r["seq"] == distinct.index(r["score"]) + 1 for r in out)


def test_pages_partition_the_list(spark):
    rows, df = data(spark, n=95)
    order = [F.col("id").asc()]
    seen = []
    for p in range(1, 12):
        part = page(df, order, p, 10).collect()
        assert all(r["total"] == 95 for r in part)
        seen += [r["id"] for r in sorted(part, key=lambda r: r["pos"])]
    assert seen == list(range(95))
    assert page(df, order, 0, 10).count() == 0
    assert page(df, order, 10, 10).count() == 5


def test_numbers_and_deep_pages_of_a_long_wide_list(spark):
    n = 400_000
    df = spark.range(n).select((F.lit(n - 1) - F.col("id")).alias("id"), F.md5(F.col("id").cast("string")).alias("extra"))
    numbered = number_rows(df, [F.col("id").asc()])
    assert numbered.filter("row_no != id + 1").isEmpty() and numbered.count() == n
    deep = page(df, [F.col("id").asc()], 10_001, 20).orderBy("pos").collect()
    assert [(r["pos"], r["id"]) for r in deep] == [(i + 1, i) for i in range(200_000, 200_020)]
