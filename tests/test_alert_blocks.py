"""Alerts of many users for many changes (addresses are made up)."""

import datetime as dt

from vulnlake.operators import subscriptions

MOMENT = dt.datetime(2020, 10, 19)


def test_digests_gather_alerts_without_their_descriptions(spark, monkeypatch):
    changes = spark.createDataFrame([("CVE-1", "a leak"), ("CVE-2", None)], "cve_id string, description string")
    told = spark.createDataFrame([("u@a.example", "CVE-2", "acme", None, None, 5.0), ("u@a.example", "CVE-1", "acme", None, "a leak", 7.0)],
                                 "email string, cve_id string, vendor string, product string, description string, cvss double")
    digests = subscriptions.user_digests(told, changes)
    found = [(r.email, r.n_alerts, [(a.cve_id, a.description, a.cvss) for a in r.alerts]) for r in digests.collect()]
    assert found == [("u@a.example", 2, [("CVE-1", "a leak", 7.0), ("CVE-2", None, 5.0)])]
    plan = digests._jdf.queryExecution().optimizedPlan().toString()
    moved = plan[plan.index("RepartitionByExpression"):].splitlines()[1]
    assert "cve_id" in moved and "description" not in moved
    monkeypatch.setattr(subscriptions, "is_small", lambda texts: False)
    assert [(r.email, r.n_alerts) for r in subscriptions.user_digests(told, changes).collect()] == [("u@a.example", 2)]
