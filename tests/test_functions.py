"""Column functions: timestamps, CPE names, keywords, patterns, lists, bands."""

import datetime as dt

from pyspark.sql import functions as F

from vulnlake.functions import display, keywords, lists
from vulnlake.functions.timestamps import parse_feed_time
from vulnlake.operators.catalog import parse_cpes


def one_col(spark, values, fn, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_feed_times(spark):
    got = one_col(spark, ["2020-01-05T10:15Z", "2020-01-05T10:15:07Z", "2020-02-30T10:15Z", "2020-01-05T10:15",
                          "2020-01-05 10:15Z", None, "2020-01-05T25:00Z"], parse_feed_time)
    assert got == [dt.datetime(2020, 1, 5, 10, 15), dt.datetime(2020, 1, 5, 10, 15, 7), None, None, None, None, None]


def test_cpe_parts(spark):
    uris = spark.createDataFrame([("cpe:2.3:a:acme\\:corp:road\\:runner:1.0:*:*",), ("cpe:2.3:a:short:x",),
                                  ("cpe:2.3:o:Acme:Os:2:*",)], "cpe23_uri string")
    got = sorted(tuple(r) for r in parse_cpes(uris).select("vendor", "product", "version").collect())
    assert got == [("Acme", "Os", "2"), ("acme\\:corp", "road\\:runner", "1.0")]


def test_classify(spark):
    df = spark.createDataFrame([(" cve-2019-00071234 ",), ("cwe-79x",), ("hello",), ("CVE-19-1",)], "t string")
    kind, ident = keywords.classify(F.col("t"))
    got = [tuple(r) for r in df.select(kind, ident).collect()]
    assert got == [("cve", "CVE-2019-0007123"), ("cwe", "CWE-79"), ("text", None), ("text", None)]


def test_like_patterns(spark):
    df = spark.createDataFrame([("Buffer Overflow in X",), ("auth bypass",), ("authXXbypass",), ("a\\b",),
                                ("100% sure",), ("SQLxinjection",)], "d string")

    def hits(kw):
        return sorted(r[0] for r in df.filter(keywords.contains_like(F.col("d"), kw)).collect())

    assert hits("overflow") == ["Buffer Overflow in X"]
    assert hits("auth%bypass") == ["auth bypass", "authXXbypass"]
    assert hits("a\\b") == ["a\\b"]
    assert hits("100%") == ["100% sure"]
    assert hits("SQL_injection") == ["SQLxinjection"]
    assert hits("(") == []


def test_pack_unpack(spark):
    df = spark.createDataFrame([(["a", "b"],), ([],), (None,), (["x|y"],)], "l array<string>")
    got = [tuple(r) for r in df.select(lists.pack_list(F.col("l")).alias("p"))
           .select("p", lists.unpack_list(F.col("p"))).collect()]
    assert got == [("a|b", ["a", "b"]), (None, None), (None, None), ("x|y", ["x", "y"])]


def test_bands_and_labels(spark):
    scores = [0.0, 6.5, 6.6, 7.9, 8.0, 9.4, 9.5, 10.0]
    df = spark.createDataFrame([(s,) for s in scores], "s double")
    got = [tuple(r) for r in df.select(display.cvss_band(F.col("s")), display.cvss_label(F.col("s"))).collect()]
    assert got == [(1, "Not set"), (1, "6.5"), (2, "6.6"), (2, "7.9"), (3, "8.0"), (3, "9.4"), (4, "9.5"),
                   (4, "10.0")]
