"""Alerts that came late, twice or with changed texts, on hand-written rows."""

import datetime as dt
import os

from tests.builders import V2, day, item, node, write_tables
from vulnlake.plans import subscriptions
from vulnlake.plans.context import Catalog

ACME = [node("cpe:2.3:a:acme:portal:1:*")]


def asked(request_id, email, threshold, regex="", sent=day(1)):
    target = {"vendor": "acme", "product": None, "cvss": threshold}
    request = {"request_id": request_id, "submitted_at": sent, "email": email, "regex": regex, "cvss": None, "os_names": [], "targets": [target]}
    click = {"event_id": request_id, "request_id": request_id, "email": email, "kind": "confirm", "target_pos": None, "issued_at": sent, "occurred_at": sent}
    return request, click


def tables(spark, folder, items, *subscribers):
    requests, events = zip(*subscribers)
    return write_tables(spark, folder, items, requests=requests, events=events)


def scored(value):
    return V2 | {"base_score": value}


def test_missed_alerts(spark, scratch):
    late = dict(modified="2020-10-05T03:00Z", nodes=ACME)
    data = tables(spark, os.path.join(scratch, "in"), [
        item("CVE-2020-0001", day(5), modified="2020-01-01T00:00Z", nodes=ACME),  # the first load is no change
        item("CVE-2020-0002", day(6), pos=1, **late),  # exactly one day
        item("CVE-2020-0003", day(6), pos=2, nodes=ACME, modified="2020-10-05T03:01Z"),  # alerts in time
        item("CVE-2020-0004", day(7), pos=1, **late),  # made up for by a later alert
        item("CVE-2020-0004", day(8), pos=1, nodes=ACME, modified="2020-10-08T00:00Z"),
        item("CVE-2020-0005", day(8), pos=2, v2=scored(5.0), **late),  # reaches one of two thresholds, then both
        item("CVE-2020-0005", day(9), pos=2, v2=scored(9.0), modified="2020-10-04T00:00Z", nodes=ACME),
    ], asked(1, "low@a.example", 4.0), asked(2, "high@a.example", 7.0))
    found = subscriptions.missed_alerts(spark, data).collect()
    assert sorted((r.email[:3], r.cve_id[-1], r.cvss, r.fetched_at.day) for r in found) == [
        ("hig", "2", 7.5, 6), ("hig", "5", 9.0, 9), ("low", "2", 7.5, 6), ("low", "5", 9.0, 9)]
    assert {(r.vendor, r.product) for r in found} == {("acme", None)}


def test_new_alerts_since_the_previous_outbox(spark, scratch):
    as_of = dt.datetime(2020, 10, 8, 12)
    same = dict(nodes=ACME, modified="2020-10-07T12:00Z")
    data = tables(spark, os.path.join(scratch, "in"), [
        item("CVE-2020-0001", day(7, 12), pos=1, **same),
        item("CVE-2020-0001", day(8), pos=1, nodes=ACME, modified="2020-10-08T01:00Z"),  # same text and score
        item("CVE-2020-0002", day(7, 12), pos=2, **same),
        item("CVE-2020-0002", day(8), pos=2, nodes=ACME, modified="2020-10-08T01:00Z", description="Changed"),
        item("CVE-2020-0003", day(8), pos=3, nodes=ACME, modified="2020-10-08T02:00Z"),
    ], asked(1, "old@a.example", 1.0), asked(2, "new@a.example", 1.0, sent=day(8)), asked(3, "one@a.example", 1.0, regex="overflow", sent=day(2)))
    wh = os.path.join(scratch, "wh")
    for _ in range(2):
        found = subscriptions.digest_outbox_diff(spark, data, as_of, warehouse=wh).collect()
        assert sorted((r.email[:3], r.n_new, r.n_repeated, [a.cve_id[-1] for a in r.alerts]) for r in found) == [
            ("new", 3, 0, ["1", "2", "3"]), ("old", 2, 1, ["2", "3"]), ("one", 1, 1, ["3"])]
    assert len(os.listdir(os.path.join(wh, "outbox"))) == 2
    assert subscriptions.read_outbox(spark, f"{wh}/new-alerts", as_of).count() == 3
