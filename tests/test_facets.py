"""Faceted filters over a made-up catalogue: each case lists the CVEs that must pass."""

import datetime as dt

import pytest

from vulnlake.operators import search

# id, score (None: unscored), publication time (None: unknown)
CVES = [
    ("CVE-2017-0101", 4.3, dt.datetime(2017, 6, 30, 23, 59)),
    ("CVE-2017-0102", None, dt.datetime(2017, 7, 1)),
    ("CVE-2018-0201", 6.8, dt.datetime(2018, 2, 28, 12)),
    ("CVE-2018-0202", 7.0, None),
    ("CVE-2018-0203", 7.1, dt.datetime(2018, 3, 1)),
]
# Several versions of one product give several links for one CVE.
LINKS = [
    ("CVE-2017-0101", "birch", "kernel", "1"), ("CVE-2017-0101", "birch", "kernel", "2"),
    ("CVE-2017-0102", "birch", "mailer", "1"), ("CVE-2017-0102", "cedar", "desktop", "1"),
    ("CVE-2018-0201", "cedar", "desktop", "3"), ("CVE-2018-0201", "birch", "kernel", "3"),
    ("CVE-2018-0202", "cedar", "printer", "1"),
]
TAGS = [("birch", "kernel", "Birch Server", "nix"), ("cedar", "desktop", "Cedar Desktop", "other")]
A, B, C, D, E = (row[0] for row in CVES)

CASES = {
    "score above, strictly": (dict(cvss_mode="more_than", cvss_value="7.0"), {E}),
    "score below takes unscored ones as 0": (dict(cvss_mode="less_than", cvss_value="4.3"), {B}),
    "score equal, other notation": (dict(cvss_mode="equal", cvss_value="7"), {D}),
    "score not a number": (dict(cvss_mode="less_than", cvss_value="ten"), set()),
    "score mode unknown": (dict(cvss_mode="about", cvss_value="7"), set()),
    "until midnight, included": (dict(date_mode="until", date_start="2017-07-01"), {A, B}),
    "from midnight, included": (dict(date_mode="from", date_start="2018-03-01"), {E}),
    "between, later hours of the last day excluded": (
        dict(date_mode="between", date_start="2017-07-01", date_end="2018-02-28"), {B}),
    "between without an end": (dict(date_mode="between", date_start="2017-07-01"), set()),
    "day that does not exist": (dict(date_mode="from", date_start="2018-02-29"), set()),
    "date without a mode is no facet": (dict(date_start="2017-01-01"), set()),
    "one system": (dict(os=["Birch Server"]), {A, C}),
    "both systems": (dict(os=["Birch Server", "Cedar Desktop"]), {C}),
    "either system": (dict(os=["Birch Server", "Cedar Desktop"], match="any"), {A, B, C}),
    "name given twice": (dict(os=["Cedar Desktop", "Cedar Desktop"]), {B, C}),
    "unknown system among all": (dict(os=["Birch Server", "Elm"]), set()),
    "both vendors": (dict(vendor=["birch", "cedar"]), {B, C}),
    "vendor names keep their case": (dict(vendor=["Birch"]), set()),
    "system and vendor": (dict(os=["Birch Server"], vendor=["cedar"]), {C}),
    "all four facets": (dict(os=["Birch Server"], vendor=["birch"], cvss_mode="less_than", cvss_value="5",
                             date_mode="until", date_start="2018-01-01"), {A}),
    "one bad facet empties the rest": (dict(vendor=["birch"], cvss_mode="equal", cvss_value=""), set()),
    "match mode unknown": (dict(vendor=["birch"], match="most"), set()),
    "no facet": ({}, set()),
}


@pytest.fixture(scope="module")
def tables(spark):
    return (spark.createDataFrame(CVES, "cve_id string, cvss double, published_date timestamp_ntz"),
            spark.createDataFrame(LINKS, "id_cve string, vendor string, product string, version string"),
            spark.createDataFrame(TAGS, "vendor string, product string, os_name string, os_type string"))


@pytest.fixture(scope="module")
def found(tables):
    """All cases filtered together."""
    rows = search.facet_filter_cases(*tables, [(n, facets) for n, (facets, _) in enumerate(CASES.values())])
    return [(r["case_id"], r["cve_id"]) for r in rows.collect()]


@pytest.mark.parametrize("name", CASES)
def test_case(found, name):
    n = list(CASES).index(name)
    assert sorted(c for case, c in found if case == n) == sorted(CASES[name][1])


def test_a_single_filter_returns_the_columns_of_the_state(tables):
    rows = search.facet_filter(*tables, CASES["system and vendor"][0])
    assert rows.columns == tables[0].columns and [r["cve_id"] for r in rows.collect()] == [C]


def test_the_state_is_read_once_for_all_cases(tables, tmp_path):
    state, links, tags = tables
    state.write.parquet(str(tmp_path / "state"))
    stored = state.sparkSession.read.parquet(str(tmp_path / "state"))
    cases = [(n, facets) for n, (facets, _) in enumerate(CASES.values())]
    plan = search.facet_filter_cases(stored, links, tags, cases)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") == 1
