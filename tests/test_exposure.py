"""Exposed products against walking every configuration for every machine."""

import json

import pandas as pd

from vulnlake.operators import exposure
from vulnlake.operators.exposure import inventory_exposure, joint_exposure, met_combinations, product_needs
from vulnlake.plans.context import Catalog

ITEMS = "cve_id string, cvss double, nodes array<string>"
INSTALLED = "machine_id long, vendor string, product string, version string"


def uri(vendor, product, version):
    return f"cpe:2.3:a:{vendor}:{product}:{version}:*"


def node(operator, *entries, children=()):
    return {"operator": operator, "children": list(children),
            "cpe_match": [{"vulnerable": v, "cpe23Uri": u} for u, v in entries]}


def exposed(spark, installed, items):
    rows = [(cve, cvss, [json.dumps(n) for n in nodes]) for cve, cvss, nodes in items]
    found = inventory_exposure(spark.createDataFrame(installed, INSTALLED), spark.createDataFrame(rows, ITEMS))
    return sorted(map(tuple, found.collect()))


APP, SYSTEM = (uri("acme", "app", "1"), True), (uri("acme", "os", "*"), False)
MACHINES = [(1, "acme", "app", "1"), (1, "acme", "os", "7"), (2, "acme", "app", "1"), (3, "acme", "app", "2"), (3, "acme", "os", "*")]


def test_all_parts_of_an_and_must_be_installed(spark):
    tree = node("AND", children=[node("OR", APP), node("OR", SYSTEM), node("AND"), node("OR", children=[node("OR")])])
    assert exposed(spark, MACHINES, [("A", 5.0, [tree])]) == [(1, "acme", "app", "1", 1, 5.0)]


def test_each_cve_counts_once(spark):
    either = node("OR", APP, (uri("acme", "app", "*"), True))
    both = node("AND", APP, SYSTEM)
    items = [("A", 5.0, [either, both, both]), ("B", 7.0, [both]), ("C", 9.0, [node("OR", ("cpe:2.3:a:acme:app", True), SYSTEM)]), ("D", 9.0, [])]
    assert exposed(spark, MACHINES, items) == [(1, "acme", "app", "1", 2, 7.0), (2, "acme", "app", "1", 1, 5.0), (3, "acme", "app", "2", 1, 5.0)]


def test_short_names_never_hold(spark):
    tree = node("AND", APP, ("cpe:2.3:a:acme:os", False))
    assert exposed(spark, MACHINES, [("A", 5.0, [tree]), ("B", 1.0, [node("AND", APP)])]) == [
        (1, "acme", "app", "1", 1, 1.0), (2, "acme", "app", "1", 1, 1.0)]


def test_many_machines_and_cves_of_a_product_never_meet_in_pairs(spark, monkeypatch):
    """Made-up CVEs that ask for the same are counted together, so nothing grows with machines times CVEs."""
    met = []
    monkeypatch.setattr(exposure, "met_combinations", lambda *a: met.append(met_combinations(*a)) or met[-1])
    monkeypatch.setattr(exposure, "joint_exposure", lambda installed, trees: met.append(trees) or joint_exposure(installed, trees))
    machines = [(m, "acme", p, str(m)) for m in range(40) for p in ("app", "os")]
    either, pair = node("OR", (uri("acme", "app", "*"), True)), node("AND", (uri("acme", "app", "*"), True), SYSTEM)
    items = [(f"C{i}", float(i % 10), [(either, pair)[i % 2]]) for i in range(60)]
    assert exposed(spark, machines, items) == sorted((m, "acme", "app", str(m), 60, 9.0) for m in range(40))
    assert [m.count() for m in met] == [40, 0]


def test_configurations_with_too_many_combinations_are_walked(spark):
    trees = [node("AND", children=[node("OR", *[(uri("acme", p, str(v)), True) for v in range(30)]) for p in ("app", "os")])]
    items = [("A", 5.0, trees), ("B", 7.0, [node("AND", APP, SYSTEM)]), ("C", 9.0, [node("OR", APP)])]
    assert product_needs(pd.Series([[json.dumps(t) for t in trees]]))[0] is None
    assert exposed(spark, MACHINES[:3], items) == [(1, "acme", "app", "1", 3, 9.0), (1, "acme", "os", "7", 1, 5.0), (2, "acme", "app", "1", 1, 9.0)]


def fields(entry):
    marked = entry["cpe23Uri"].replace("\\:", "\0").split(":")
    return tuple(f.replace("\0", "\\:") for f in marked[3:6]) if len(marked) > 5 else None


def has_entries(tree):
    return bool(tree.get("cpe_match", [])) or any(has_entries(c) for c in tree.get("children", []))


def holds(tree, fits):
    parts = [fits(e) for e in tree.get("cpe_match", [])] + [holds(c, fits) for c in tree.get("children", []) if has_entries(c)]
    return all(parts) if tree.get("operator") == "AND" else any(parts)


def counting(tree, fits):
    if not has_entries(tree) or not holds(tree, fits):
        return set()
    own = {fields(e)[:2] for e in tree.get("cpe_match", []) if e["vulnerable"] and fits(e)}
    return own.union(*[counting(c, fits) for c in tree.get("children", [])])


def test_equals_walking_all_configurations(spark, odd):
    items = [tuple(r) for r in Catalog(spark, odd).versions.filter("is_final").select("cve_id", "cvss", "nodes").collect()]
    trees = [(cve, cvss, json.loads(n)) for cve, cvss, nodes in items for n in nodes]

    def below(tree):
        return [fields(e) for e in tree.get("cpe_match", []) if fields(e)] + [f for c in tree.get("children", []) for f in below(c)]

    known = sorted({f for _, _, t in trees for f in below(t)})
    installed = {(m, v, p): x for m in range(12) for v, p, x in known[m::5 + m]}
    expected = {}
    for machine in range(12):
        def fits(entry):
            f = fields(entry)
            version = f and installed.get((machine, *f[:2]))
            return version is not None and f[2] in ("*", version)
        for cve, cvss, tree in trees:
            for product in counting(tree, fits):
                expected.setdefault((machine, *product), {})[cve] = cvss
    found = inventory_exposure(spark.createDataFrame([(*k, v) for k, v in installed.items()], INSTALLED), spark.createDataFrame(items, ITEMS))
    assert any(t.get("operator") == "AND" for _, _, t in trees) and len(expected) > 10
    assert sorted(map(tuple, found.collect())) == sorted((*k, installed[k], len(c), max(c.values())) for k, c in expected.items())
