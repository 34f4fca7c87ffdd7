"""Reach of subscriptions against testing every subscription on every CVE."""

import re
from collections import Counter

from vulnlake.operators.reach import subscription_reach
from vulnlake.plans import subscriptions
from vulnlake.plans.context import Catalog

LIVE = "request_id long, target_pos int, email string, vendor string, product string, cvss double, regex string"
CVES = [("A", "Buffer overflow", 5.0), ("B", "buffer\noverflow", 7.5), ("C", "leak", 0.0), ("D", "leak", 9.0)]
LINKS = [("A", "acme", "x", "1"), ("A", "acme", "y", "1"), ("B", "acme", "x", "1"), ("C", "acme", "x", "1"), ("D", "zeta", "z", "1")]


def test_blame(spark):
    rows = [(1, 0, "a@x.example", "acme", None, 5.0, "BUFFER.overflow"), (2, 0, "a@x.example", "acme", "y", 5.0, "BUFFER.overflow"),
            (3, 0, "b@x.example", "acme", "x", 6.0, "overflow"), (4, 0, "b@x.example", "acme", "x", None, "leak"),
            (5, 0, "b@x.example", "acme", "x", 8.0, "leak"), (6, None, "b@x.example", "acme", "x", 1.0, "leak"),
            (7, 0, "b@x.example", "none", None, 0.0, "leak"), (8, 0, "b@x.example", "zeta", None, 9.0, None)]
    found = subscription_reach(spark.createDataFrame(rows, LIVE), spark.createDataFrame(CVES, "cve_id string, description string, cvss double"),
                               spark.createDataFrame(LINKS, "id_cve string, vendor string, product string, version string"))
    got = {r.request_id: (r.n_linked, r.n_scored, r.n_matching, r.blame) for r in found.collect()}
    assert got == {1: (3, 2, 2, None), 2: (3, 2, 2, None), 3: (3, 1, 1, None), 4: (3, 0, 0, "no_threshold"), 5: (3, 0, 0, "threshold"),
                   6: (3, 2, 0, "regex"), 7: (0, 0, 0, "threshold"), 8: (1, 1, 0, "regex")}


def test_equals_testing_all_pairs(spark, sf001):
    cat = Catalog(spark, sf001)
    live = subscriptions.Intake(cat).live().collect()
    state = {r.cve_id: r for r in cat.state.collect()}
    linked = {}
    for r in cat.links.select("vendor", "id_cve").distinct().collect():
        linked.setdefault(r.vendor, []).append(state[r.id_cve])
    expected = []
    for s in live:
        of_vendor = linked.get(s.vendor, [])
        scored = [c for c in of_vendor if s.cvss is not None and c.cvss >= s.cvss]
        matching = [c for c in scored if re.search(s.regex, c.description, re.I | re.S)]
        expected.append((s.request_id, s.target_pos, s.email, s.vendor, s.product, len(of_vendor), len(scored), len(matching)))
    found = subscriptions.subscription_reach(spark, sf001).collect()
    assert expected and Counter(tuple(r)[:8] for r in found) == Counter(expected)
    assert len({r.blame for r in found}) > 2
    reach = {(r.request_id, r.target_pos, r.vendor, r.product): r.n_matching for r in found}
    pairs = Counter(tuple(r)[:4] for r in subscriptions.match_subscriptions(spark, sf001).select(
        "request_id", "target_pos", "vendor", "product").collect())
    assert pairs and all(reach[k] >= n for k, n in pairs.items())
