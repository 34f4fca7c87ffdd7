"""Subscriptions end to end on hand-built requests and clicks (addresses are made up)."""

import datetime as dt

import pytest

from tests.builders import day, item, node, write_tables
from vulnlake.operators import subscriptions as subs
from vulnlake.plans import subscriptions as plans

D = dt.datetime
AS_OF = D(2020, 10, 19, 12, 0, 0)


def req(rid, email, regex=".", cvss=None, os_names=(), targets=(), at=None):
    return {"request_id": rid, "submitted_at": at or D(2020, 9, 1, 0, 0, rid % 60), "email": email, "regex": regex,
            "cvss": cvss, "os_names": list(os_names),
            "targets": [{"vendor": v, "product": p, "cvss": c} for v, p, c in targets]}


def ev(eid, rid, email, kind="confirm", pos=None, issued=D(2020, 9, 2), clicked=D(2020, 9, 2, 5)):
    return {"event_id": eid, "request_id": rid, "email": email, "kind": kind, "target_pos": pos,
            "issued_at": issued, "occurred_at": clicked}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    items = [
        item("CVE-2020-0100", day(19), feed="nvdcve-1.1-modified", modified="2020-10-19T01:00Z",
             description="SQL injection in login", v2=dict(base_score=7.0),
             nodes=[node("cpe:2.3:o:acme:acme_os:1:*")]),
        item("CVE-2020-0101", day(19), feed="nvdcve-1.1-modified", pos=1, modified="2020-10-18T12:00Z",
             description="Buffer overflow", v2=dict(base_score=5.0),
             nodes=[node("cpe:2.3:a:acme:widget:1:*")]),
        item("CVE-2020-0102", day(19), feed="nvdcve-1.1-modified", pos=2, modified="2020-10-17T12:00Z",
             description="old change", v2=dict(base_score=9.0), nodes=[node("cpe:2.3:a:acme:widget:1:*")]),
        item("CVE-2020-0103", day(19), feed="nvdcve-1.1-modified", pos=3, modified="2020-10-19T02:00Z",
             description="Cross-site scripting", v2=dict(base_score=4.0),
             nodes=[node("cpe:2.3:a:zeta:portal:2:*")]),
    ]
    requests = [
        req(1, " ana@mail.example ", regex="", cvss=6.0, os_names=["Acme OS", "No Such OS"],
            targets=[("acme", None, 5.0), ("acme", "widget", None), ("acme", "nope", 1.0), ("ACME", None, 1.0)]),
        req(2, "bob@mail.example", regex="overflow|injection", targets=[("acme", "widget", 5.0), ("zeta", None, 0.0)]),
        req(3, "not-an-address", targets=[("acme", None, 1.0)]),
        req(4, "cy@mail.example", regex="a(b", targets=[("acme", None, 1.0)]),
        req(5, "cy@mail.example", regex="[[:digit:]]", targets=[("acme", None, 1.0)]),
        req(6, "dee@mail.example", cvss=5.0),
        req(7, "eve@mail.example", targets=[("zeta", None, None)]),
        req(8, "eve@mail.example", targets=[("acme", None, 4.0)]),
        req(9, "bob@mail.example", targets=[("acme", "widget", 1.0)], at=D(2020, 8, 1)),
    ]
    events = [
        ev(1, 1, "ana@mail.example"),
        ev(2, 2, "bob@mail.example", clicked=D(2020, 9, 4, 0, 0, 1)),   # expired (just over 48 hours)
        ev(3, 2, "bob@mail.example", clicked=D(2020, 9, 4)),            # exactly 48 hours: in time
        ev(4, 7, "mallory@mail.example"),                               # another user's address
        ev(5, 7, None),
        ev(6, 8, "EVE@mail.example"),                                   # other case: no match
        ev(7, 99, "eve@mail.example"),                                  # unknown request
        ev(8, 9, "bob@mail.example"),
        ev(9, 1, "ana@mail.example", kind="unsubscribe", pos=0),
        ev(10, 2, "ana@mail.example", kind="unsubscribe"),              # not the owner
        ev(11, 9, " bob@mail.example", kind="unsubscribe"),
        ev(12, 9, "bob@mail.example", kind="unsubscribe", pos=7),       # out of range
    ]
    return write_tables(spark, str(tmp_path_factory.mktemp("subs")), items, requests=requests, events=events)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_validation(spark, folder):
    got = {r["request_id"]: r["reason"] for r in plans.validate_subscription_requests(spark, folder).collect()}
    assert got == {1: None, 2: None, 3: "bad_email", 4: "bad_regex", 5: "bad_regex", 6: "threshold_without_os",
                   7: None, 8: None, 9: None}


def test_users(spark, folder):
    got = rows(plans.register_users(spark, folder), "email")
    assert got == [("ana@mail.example",), ("bob@mail.example",), ("eve@mail.example",)]


def test_expansion(spark, folder):
    got = rows(plans.expand_subscription_requests(spark, folder), "email", "vendor", "product", "request_id",
               "target_pos", "cvss", "regex")
    assert got == sorted([
        ("ana@mail.example", "acme", None, 1, 0, 5.0, "."),
        ("ana@mail.example", "acme", "acme_os", 1, None, 6.0, "."),
        ("ana@mail.example", "acme", "widget", 1, 1, None, "."),
        ("bob@mail.example", "acme", "widget", 9, 0, 1.0, "."),
        ("bob@mail.example", "zeta", None, 2, 1, 0.0, "overflow|injection"),
        ("eve@mail.example", "acme", None, 8, 0, 4.0, "."),
        ("eve@mail.example", "zeta", None, 7, 0, None, "."),
    ], key=repr)


def test_confirmation(spark, folder):
    got = rows(plans.confirm_subscriptions(spark, folder), "request_id", "target_pos", "confirmed")
    assert got == sorted([(1, 0, True), (1, 1, True), (1, None, True), (2, 1, True), (7, 0, False),
                          (8, 0, False), (9, 0, True)], key=repr)


def test_confirmation_is_idempotent(spark, folder):
    intake = plans.Intake(plans.Catalog(spark, folder, materialize=False))
    once = intake.confirmed()
    twice = subs.confirm_subscriptions(once, intake.cat.events)
    assert once.exceptAll(twice).count() == 0


def test_unsubscribe(spark, folder):
    got = rows(plans.unsubscribe(spark, folder), "email", "request_id", "target_pos", "user_deleted")
    assert got == [("ana@mail.example", 1, 0, False), ("bob@mail.example", 9, 0, False)]
    live = rows(plans.subscription_intake(spark, folder), "email", "request_id", "target_pos")
    assert ("ana@mail.example", 1, 0) not in live and ("bob@mail.example", 9, 0) not in live


def test_user_deleted_when_last_subscription_goes(spark):
    rows_ = spark.createDataFrame([("x@m.example", "acme", None, 1.0, ".", D(2020, 1, 1), True, 5, 0)],
                                  ", ".join(f"{c} {t}" for c, t in zip(
                                      subs.SUBSCRIPTION_COLUMNS,
                                      ["string", "string", "string", "double", "string", "timestamp_ntz",
                                       "boolean", "bigint", "int"])))
    events = spark.createDataFrame([(1, 5, "x@m.example", "unsubscribe", None, D(2020, 1, 1), D(2020, 1, 2))],
                                   "event_id bigint, request_id bigint, email string, kind string, target_pos int, "
                                   "issued_at timestamp_ntz, occurred_at timestamp_ntz")
    remaining, removed = subs.unsubscribe(rows_, events)
    assert remaining.count() == 0
    assert [r["user_deleted"] for r in removed.collect()] == [True]


def test_list_labels(spark, folder):
    got = rows(plans.list_subscriptions(spark, folder), "email", "product_label", "cvss_label")
    assert got == [("ana@mail.example", "acme_os", "6.0"), ("ana@mail.example", "widget", "Not set"),
                   ("bob@mail.example", "Not set", "0.0")]


def test_matching(spark, folder):
    got = rows(plans.match_subscriptions(spark, folder, as_of=AS_OF), "email", "request_id", "target_pos",
               "product", "cve_id")
    # Live: ana's OS row (threshold 6) and widget row (no threshold: never matches), bob's zeta row whose
    # pattern misses "Cross-site scripting". CVE-0101 was modified exactly one day before as_of (excluded),
    # CVE-0102 earlier still.
    assert got == [("ana@mail.example", 1, None, "acme_os", "CVE-2020-0100")]


def test_matching_options(spark, folder):
    cat = plans.Catalog(spark, folder, materialize=False)
    live = plans.Intake(cat).live()
    loose = subs.match_subscriptions(live, cat.state, cat.links, AS_OF, null_threshold="any")
    assert ("ana@mail.example", 1, 1, "CVE-2020-0100") in rows(loose, "email", "request_id", "target_pos", "cve_id")
    strict = subs.match_subscriptions(live, cat.state, cat.links, AS_OF, scope="product", null_threshold="any")
    # the widget subscription does not cover the acme_os CVE when matching by product
    assert ("ana@mail.example", 1, 1, "CVE-2020-0100") not in rows(strict, "email", "request_id", "target_pos",
                                                                   "cve_id")


def test_dedupe_and_digest(spark, folder):
    alerts = rows(plans.dedupe_user_alerts(spark, folder, as_of=AS_OF), "email", "cve_id", "product")
    assert len({(a[0], a[1]) for a in alerts}) == len(alerts)
    digests = {r["email"]: r for r in plans.user_digests(spark, folder, as_of=AS_OF).collect()}
    for email, d in digests.items():
        ids = [a["cve_id"] for a in d["alerts"]]
        assert ids == sorted(ids) and d["n_alerts"] == len(ids)
        assert all(a["link"] == "/cve/" + a["cve_id"] for a in d["alerts"])


def test_stored_tables(spark, folder, tmp_path):
    from vulnlake.plans import browse, weakness
    from vulnlake.sources.store import Warehouse

    root = str(tmp_path / "wh")
    live = plans.subscription_intake(spark, folder, warehouse=root)
    wh = Warehouse(spark, root)
    assert {"rejected_requests", "users", "subscription"} <= set(wh.manifest(wh.current()))
    assert live.count() == plans.subscription_intake(spark, folder).count()
    users = rows(wh.read("users"), "email")
    assert users == [("ana@mail.example",), ("bob@mail.example",), ("eve@mail.example",)]
    rejected = rows(wh.read("rejected_requests"), "request_id", "reason")
    assert (3, "bad_email") in rejected and (4, "bad_regex") in rejected

    first = plans.user_digests(spark, folder, as_of=AS_OF, warehouse=root).collect()
    again = plans.user_digests(spark, folder, as_of=AS_OF, warehouse=root).collect()
    assert sorted(r["email"] for r in first) == sorted(r["email"] for r in again) == ["ana@mail.example"]

    top = browse.top_cves(spark, folder, as_of=AS_OF, warehouse=root).collect()
    listed = browse.cves_in_toplist(spark, folder, as_of=AS_OF, warehouse=root).collect()
    assert sorted(r["cve_id"] for r in top) == sorted(r["cve_id"] for r in listed)
    assert "subscription" in wh.manifest(wh.current())


def test_register_users_is_get_or_create(spark, folder):
    intake = plans.Intake(plans.Catalog(spark, folder, materialize=False))
    first = intake.users()
    again = subs.register_users(intake.valid(), existing=first)
    assert rows(again, "email", "created_at") == rows(first, "email", "created_at")
    earlier = spark.createDataFrame([("ana@mail.example", D(2019, 1, 1))], "email string, created_at timestamp_ntz")
    kept = {r["email"]: r["created_at"] for r in subs.register_users(intake.valid(), existing=earlier).collect()}
    assert kept["ana@mail.example"] == D(2019, 1, 1) and len(kept) == 3


def test_jobs_read_the_published_snapshot(spark, folder, tmp_path):
    from vulnlake.plans import exports, loading

    def results():
        jobs = [plans.expand_subscription_requests, plans.unsubscribe, plans.list_subscriptions,
                lambda s, d: plans.match_subscriptions(s, d, as_of=AS_OF), lambda s, d: plans.dedupe_user_alerts(s, d, as_of=AS_OF)]
        frames = [job(spark, folder) for job in jobs]
        reads_feeds = ["nvd_items" in f._jdf.queryExecution().executedPlan().toString() for f in frames]
        return [sorted(map(str, f.collect())) for f in [*frames, exports.export_catalog_json(spark, folder)]], reads_feeds

    merged, _ = results()
    loading.merge_cve_feed(spark, folder, warehouse=str(tmp_path / "wh"))
    spark.conf.set("vulnlake.warehouse", str(tmp_path / "wh"))
    try:
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr("vulnlake.plans.context.Catalog.items", property(lambda _: pytest.fail("read the feeds")))
            stored, reads_feeds = results()
    finally:
        spark.conf.unset("vulnlake.warehouse")
    assert stored == merged and all(merged) and not any(reads_feeds)
