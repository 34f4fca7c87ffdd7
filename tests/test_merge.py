"""The daily upsert: changed-date rule, first-wins load, links of the inserting item."""

import os

from tests.builders import day, item, node, write_tables
from vulnlake.operators import merge, reports
from vulnlake.plans import loading
from vulnlake.plans.context import Catalog

REJECT = "** REJECT ** DO NOT USE THIS CANDIDATE NUMBER. made up"


def state_of(spark, folder, **kw):
    return {r["cve_id"]: r for r in Catalog(spark, folder, materialize=False, **kw).state.collect()}


def test_changed_date_rule(spark, scratch):
    items = [
        item("CVE-2020-0001", day(5), pos=0, modified="2020-01-02T00:00Z", description="first",
             nodes=[node("cpe:2.3:a:acme:widget:1.0:*")]),
        # same calendar day, different text: missed
        item("CVE-2020-0001", day(6), feed="nvdcve-1.1-modified", pos=0, modified="2020-01-02T09:00Z",
             description="same day edit", nodes=[node("cpe:2.3:a:other:thing:2.0:*")]),
        # later date: update
        item("CVE-2020-0001", day(7), feed="nvdcve-1.1-modified", pos=0, modified="2020-02-01T00:00Z",
             description="february"),
        # older date: also an update (dates differ)
        item("CVE-2020-0001", day(8), feed="nvdcve-1.1-modified", pos=0, modified="2019-12-01T00:00Z",
             description="older"),
        # a later rejection deletes nothing
        item("CVE-2020-0001", day(9), feed="nvdcve-1.1-modified", pos=0, modified="2020-03-01T00:00Z",
             description=REJECT),
        # invalid item is skipped
        item("CVE-2020-0001", day(9), feed="nvdcve-1.1-recent", pos=1, modified="2020-03-01T00:00Z",
             description="bad published", published="yesterday"),
        # exact copy of the first row
        item("CVE-2020-0001", day(5), pos=0, modified="2020-01-02T00:00Z", description="first",
             nodes=[node("cpe:2.3:a:acme:widget:1.0:*")]),
    ]
    folder = write_tables(spark, os.path.join(scratch, "t"), items)
    state = state_of(spark, folder)
    assert state["CVE-2020-0001"]["description"] == "older"
    cat = Catalog(spark, folder, materialize=False)
    actions = [r["action"] for r in cat.versions.orderBy(*merge.MERGE_ORDER).collect()]
    assert actions == ["insert", "unchanged", "update", "update"]
    links = [tuple(r) for r in cat.links.collect()]
    assert links == [("CVE-2020-0001", "acme", "widget", "1.0")]
    newer = state_of(spark, folder, policy="newer")
    assert newer["CVE-2020-0001"]["description"] == "february"


def test_null_dates_compare_null_safe(spark, scratch):
    items = [
        item("CVE-2020-0002", day(5), modified="garbage", description="a"),
        item("CVE-2020-0002", day(6), modified="garbage", description="b"),
        item("CVE-2020-0002", day(7), modified="2020-01-01T00:00Z", description="c"),
    ]
    folder = write_tables(spark, os.path.join(scratch, "t"), items)
    cat = Catalog(spark, folder, materialize=False)
    assert [r["action"] for r in cat.versions.orderBy(*merge.MERGE_ORDER).collect()] == [
        "insert", "unchanged", "update"]
    assert state_of(spark, folder)["CVE-2020-0002"]["description"] == "c"


def test_merge_twice_equals_once(spark, scratch):
    items = [item(f"CVE-2020-{i:04d}", day(5 + i % 3), pos=i, modified=f"2020-0{1 + i % 4}-01T00:00Z")
             for i in range(12)]
    once = write_tables(spark, os.path.join(scratch, "once"), items)
    twice = write_tables(spark, os.path.join(scratch, "twice"), items + items)
    a = Catalog(spark, once, materialize=False).state
    b = Catalog(spark, twice, materialize=False).state
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_initial_load_first_wins_and_precedence(spark, scratch):
    items = [
        item("CVE-2019-0001", day(5), feed="nvdcve-1.1-2020", pos=0, description="from 2020 feed"),
        item("CVE-2019-0001", day(5), feed="nvdcve-1.1-2019", pos=3, description="from 2019 feed",
             modified="2020-05-05T00:00Z"),
        item("CVE-2019-0002", day(6), feed="nvdcve-1.1-recent", pos=0, description="later day"),
    ]
    folder = write_tables(spark, os.path.join(scratch, "t"), items)
    loaded = {r["cve_id"]: r for r in loading.initial_load(spark, folder).collect()}
    assert list(loaded) == ["CVE-2019-0001"]
    assert loaded["CVE-2019-0001"]["description"] == "from 2019 feed"
    inserted = {r["cve_id"] for r in loading.insert_new(spark, folder).collect()}
    assert inserted == {"CVE-2019-0001", "CVE-2019-0002"}


def test_quarantine_reasons(spark, scratch):
    items = [
        item(None, day(5), pos=0),
        item("CVE-2020-0003", day(5), pos=1, description=None),
        item("CVE-2020-0004", day(5), pos=2, published="2020-02-30T00:00Z"),
        item("CVE-2020-0005", day(5), pos=3, v2=dict(base_score=None)),
        item("CVE-2020-0006", day(5), pos=4, description=REJECT, published="bad"),
        item("CVE-2020-0007", day(5), pos=5, v2=None, v3=None),
    ]
    folder = write_tables(spark, os.path.join(scratch, "t"), items)
    got = {r["item_pos"]: r["reason"] for r in loading.quarantine_invalid(spark, folder).collect()}
    assert got == {0: "null_id", 1: "no_description", 2: "bad_published", 3: "null_cvss"}
    state = state_of(spark, folder)
    assert list(state) == ["CVE-2020-0007"] and state["CVE-2020-0007"]["cvss"] == 0.0


def test_ingest_report_adds_up(spark, scratch):
    items = [item("CVE-2020-0008", day(5)), item("CVE-2020-0008", day(5)),
             item("CVE-2020-0008", day(6), feed="nvdcve-1.1-modified", modified="2020-06-01T00:00Z"),
             item("CVE-2020-0009", day(6), feed="nvdcve-1.1-modified", pos=1, description=REJECT),
             item("CVE-2020-0008", day(7), feed="nvdcve-1.1-modified", modified="2020-06-01T00:00Z")]
    folder = write_tables(spark, os.path.join(scratch, "t"), items)
    rows = {(str(r["fetch_date"]), r["feed"]): r for r in loading.ingest_report(spark, folder).collect()}
    first = rows[("2020-10-05", "nvdcve-1.1-2020")]
    assert (first["items"], first["inserted"], first["unchanged"]) == (2, 1, 1)
    second = rows[("2020-10-06", "nvdcve-1.1-modified")]
    assert (second["items"], second["skipped"], second["updated"]) == (2, 1, 1)
    third = rows[("2020-10-07", "nvdcve-1.1-modified")]
    assert third["unchanged"] == 1 and third["day_changed"] is False
    for r in rows.values():
        assert r["items"] == r["skipped"] + r["inserted"] + r["updated"] + r["unchanged"]


def test_nested_configurations_any_depth(spark, scratch):
    deep = node("cpe:2.3:a:acme:top:1:*", children=[
        node("cpe:2.3:a:acme:mid:2:*", children=[node("cpe:2.3:a:acme:deep:3:*"),
                                                 node("cpe:2.3:a:acme:off:4:*", vulnerable=False)])])
    folder = write_tables(spark, os.path.join(scratch, "t"), [item("CVE-2020-0010", day(5), nodes=[deep])])
    got = sorted((r["depth"], r["cpe23_uri"]) for r in loading.flatten_configurations(spark, folder).collect())
    assert got == [(0, "cpe:2.3:a:acme:top:1:*"), (1, "cpe:2.3:a:acme:mid:2:*"), (2, "cpe:2.3:a:acme:deep:3:*")]


def test_configurations_deeper_than_one_pass(spark, scratch):
    tree = node("cpe:2.3:a:acme:l6:6:*")
    for level in range(5, -1, -1):
        tree = node(f"cpe:2.3:a:acme:l{level}:{level}:*", children=[tree, node(f"cpe:2.3:a:acme:off{level}:0:*",
                                                                            vulnerable=False)])
    folder = write_tables(spark, os.path.join(scratch, "t"), [item("CVE-2020-0012", day(5), nodes=[tree])])
    got = sorted((r["depth"], r["cpe23_uri"]) for r in loading.flatten_configurations(spark, folder).collect())
    assert got == [(d, f"cpe:2.3:a:acme:l{d}:{d}:*") for d in range(7)]


def test_os_tags_first_rule(spark, scratch):
    items = [item("CVE-2020-0011", day(5), nodes=[node("cpe:2.3:o:acme:acme_os:1:*", "cpe:2.3:o:acme:acme_os_lts:1:*",
                                                        "cpe:2.3:o:zeta:acme_os:1:*")])]
    folder = write_tables(spark, os.path.join(scratch, "t"), items)
    tags = {(r["vendor"], r["product"]): r["os_name"] for r in loading.tag_operating_systems(spark, folder).collect()}
    assert tags == {("acme", "acme_os"): "Acme OS", ("acme", "acme_os_lts"): "Acme OS LTS"}


def test_no_change_alarm(spark, scratch):
    items = [item("CVE-2020-0013", day(5)),
             item("CVE-2020-0013", day(6), feed="nvdcve-1.1-modified")]
    folder = write_tables(spark, os.path.join(scratch, "t"), items)
    report = loading.ingest_report(spark, folder, alarm=False)
    raised = []
    days = reports.raise_no_change_alarm(report, notify=raised.append)
    assert [str(d) for d in days] == ["2020-10-06"] and raised == days


def test_whole_items_are_shuffled_once(spark, scratch):
    folder = write_tables(spark, os.path.join(scratch, "t"), [item("CVE-2020-0001", day(5))])
    plan = Catalog(spark, folder, materialize=False).versions._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
