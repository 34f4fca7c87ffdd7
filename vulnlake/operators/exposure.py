"""Which installed products make a machine vulnerable, by version and by the AND/OR structure of configurations.

No machine is compared with every CVE of its products. What a CVE asks for is reduced to the
smallest sets of products and versions that let an entry count. Nearly all are a single version
or any version of one product: these CVEs are counted once per version, however many machines
have it. CVEs that ask for the same combination of products are counted together, and a
combination is looked up by the member that fewest machines have.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlake.functions.cpe import UNESCAPED_COLON, cpe_fields
from vulnlake.operators.catalog import parse_cpes
from vulnlake.operators.configurations import flatten_configurations
from vulnlake.session import materialize

# Configurations are evaluated inside tasks; their code is sent along, so workers need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ANY_VERSION = "*"
PRODUCT = ["vendor", "product", "version"]
PRODUCT_NEEDS = "array<struct<name:string,needs:array<array<string>>>>"
ENTRY_KEYS = "array<struct<key:string,vulnerable:boolean>>"
HAS_AND = r'"operator"\s*:\s*"AND"'
# Sets of products that one configuration may ask for; beyond, it is evaluated for each machine that has a part of it.
MOST_NEEDS = 500


def entry_key(entry: dict) -> str | None:
    """``vendor:product:version`` of a CPE entry, None for a short URI."""
    fields = re.split(UNESCAPED_COLON, entry.get("cpe23Uri") or "")
    return ":".join(fields[3:6]) if len(fields) >= 6 else None


def all_entries(node: dict) -> Iterator[dict]:
    """The CPE entries of a node and of everything below it."""
    yield from node.get("cpe_match") or []
    for child in node.get("children") or []:
        yield from all_entries(child)


def evaluate(node: dict, installed: set[str]) -> tuple[bool | None, list[str]]:
    """Whether a node holds (None without entries), and the keys of vulnerable entries that count.

    An entry counts when it and all nodes above it hold.
    """
    parts, counting = [], []
    for entry in node.get("cpe_match") or []:
        parts.append(entry_key(entry) in installed)
        if parts[-1] and entry.get("vulnerable") is True:
            counting.append(entry_key(entry))
    for child in node.get("children") or []:
        holds, below = evaluate(child, installed)
        if holds is not None:
            parts.append(holds)
            counting += below
    if not parts:
        return None, []
    holds = all(parts) if node.get("operator") == "AND" else any(parts)
    return holds, counting if holds else []


def entry_keys(nodes: pd.Series) -> pd.Series:
    return nodes.map(lambda text: [{"key": entry_key(e), "vulnerable": e.get("vulnerable") is True}
                                   for e in all_entries(json.loads(text)) if entry_key(e)])


def counting_keys(nodes: pd.Series, installed: pd.Series) -> pd.Series:
    return pd.Series([sorted(set(evaluate(json.loads(n), set(i))[1])) for n, i in zip(nodes, installed)], dtype=object)


def smallest(needs: set[frozenset]) -> set[frozenset]:
    """The needs that no other one is a part of; any version of a product is a part of each version."""
    def parts(need):
        return need | {(name, ANY_VERSION) for name, _ in need}

    kept = {n for n in needs if len(n) == 1}
    kept = {n for n in kept if not any(frozenset([p]) in kept for p in parts(n) - n)}
    several = []
    for need in sorted((n for n in needs if len(n) != 1), key=lambda n: (len(n), sum(v != ANY_VERSION for _, v in n))):
        whole = parts(need)
        if not any(frozenset([p]) in kept for p in whole) and not any(other <= whole for other in several):
            several.append(need)
    return kept.union(several)


def both(left: set[frozenset], right: set[frozenset]) -> set[frozenset]:
    """What it takes to meet a need of either side; a product is installed in one version only."""
    if len(left) * len(right) > MOST_NEEDS:
        raise OverflowError
    found = set()
    for one in left:
        for other in right:
            exact = {(n, v) for n, v in one | other if v != ANY_VERSION}
            named = {n for n, _ in exact}
            if len(named) == len(exact):
                found.add(frozenset(exact | {(n, v) for n, v in one | other if n not in named}))
    return smallest(found)


def entry_needs(entry: dict) -> set[frozenset]:
    key = entry_key(entry)
    if not key:
        return set()
    vendor, product, version = re.split(UNESCAPED_COLON, key)
    return {frozenset([(f"{vendor}:{product}", version)])}


def node_needs(node: dict) -> set[frozenset] | None:
    """The needs of which one must be met for a node to hold, None without entries."""
    parts = [entry_needs(e) for e in node.get("cpe_match") or []]
    parts += [n for c in node.get("children") or [] if (n := node_needs(c)) is not None]
    if not parts:
        return None
    return reduce(both, parts) if node.get("operator") == "AND" else smallest(set().union(*parts))


def counting_needs(node: dict, above: set[frozenset]) -> Iterator[tuple[str, frozenset]]:
    """Each product with the needs that let a vulnerable entry of it count; ``above`` are those of the nodes above."""
    entries = [(e, entry_needs(e)) for e in node.get("cpe_match") or []]
    children = [(c, n) for c in node.get("children") or [] if (n := node_needs(c)) is not None]
    parts = [*entries, *children]
    for i, (part, needs) in enumerate(parts):
        # Next to an AND's part, all its other parts must hold.
        around = reduce(both, [n for _, n in parts[:i] + parts[i + 1:]], above) if node.get("operator") == "AND" else above
        if i >= len(entries):
            yield from counting_needs(part, around)
        elif part.get("vulnerable") is True:
            yield from ((name, need) for entry in needs for name, _ in entry for need in both(needs, around))


def product_needs(nodes: pd.Series) -> pd.Series:
    """Per CVE the needs of each of its products as sorted lists of keys; None if there are too many."""
    def of(texts):
        found = {}
        try:
            for text in texts:
                for name, need in counting_needs(json.loads(text), {frozenset()}):
                    found.setdefault(name, set()).add(need)
            if sum(len(n) > 1 for needs in found.values() for n in needs) > MOST_NEEDS:
                return None
        except OverflowError:
            return None
        return [{"name": name, "needs": sorted(sorted(":".join(k) for k in n) for n in smallest(needs))} for name, needs in found.items()]

    return pd.Series([of(texts) for texts in nodes], dtype=object)


def _with_keys(installed: DataFrame) -> DataFrame:
    """Each installed product twice: under its own version and under any version."""
    versions = F.array_distinct(F.array("version", F.lit(ANY_VERSION)))
    return installed.withColumn("key", F.explode(F.transform(versions, lambda v: F.concat_ws(":", "vendor", "product", v))))


def plain_needs(configurations: DataFrame) -> DataFrame:
    """(key, cvss) per CVE without an AND and product version it lists; any version makes up for all others."""
    entries = parse_cpes(flatten_configurations(configurations, ["cve_id", "cvss"]))
    versions = entries.groupBy("cve_id", "cvss", "vendor", "product").agg(F.collect_set("version").alias("versions"))
    listed = F.when(F.array_contains("versions", ANY_VERSION), F.array(F.lit(ANY_VERSION))).otherwise(F.col("versions"))
    return versions.withColumn("version", F.explode(listed)).select(F.concat_ws(":", *PRODUCT).alias("key"), "cvss")


def met_combinations(owned: DataFrame, combinations: DataFrame) -> DataFrame:
    """(machine_id, combination) where a machine has all keys of one of the ``needs`` of a combination."""
    needs = combinations.select("combination", F.posexplode("needs").alias("need", "keys")).withColumn("size", F.size("keys"))
    spread = owned.groupBy("key").agg(F.count(F.lit(1)).alias("machines"))
    rarest = (needs.select("combination", "need", "size", F.explode("keys").alias("key")).join(spread, "key")
              .groupBy("combination", "need", "size").agg(F.count(F.lit(1)).alias("known"), F.min_by("key", F.struct("machines", "key")).alias("key"))
              .filter("known = size").select("combination", "need", "key"))
    begun = (needs.join(rarest, ["combination", "need"]).join(owned, "key")
             .select("machine_id", "combination", "need", "size", F.array_except("keys", F.array("key")).alias("others")))
    rest = begun.filter("size > 1").withColumn("key", F.explode("others")).join(owned, ["machine_id", "key"])
    whole = rest.groupBy("machine_id", "combination", "need", "size").agg(F.count(F.lit(1)).alias("met")).filter("met = size - 1")
    return begun.filter("size = 1").select("machine_id", "combination").unionByName(whole.select("machine_id", "combination")).distinct()


def joint_exposure(installed: DataFrame, trees: DataFrame) -> DataFrame:
    """Distinct (machine_id, vendor, product, cve_id) in configurations (cve_id, pos, node) evaluated machine by machine."""
    keyed = materialize(trees.withColumn("entries", F.pandas_udf(entry_keys, ENTRY_KEYS)("node")), "joint-configurations")
    owned = _with_keys(installed)
    openings = keyed.select("cve_id", "pos", F.explode("entries").alias("_e")).filter("_e.vulnerable").select("cve_id", "pos", "_e.key")
    pairs = owned.join(openings.distinct(), "key").select("machine_id", "cve_id", "pos").distinct()
    inventories = owned.groupBy("machine_id").agg(F.collect_list("key").alias("keys"))
    known = F.array_intersect("keys", F.col("entries.key"))
    found = (pairs.join(keyed, ["cve_id", "pos"]).join(inventories, "machine_id")
             .select("machine_id", "cve_id", F.explode(F.pandas_udf(counting_keys, "array<string>")("node", known)).alias("key")))
    fields = cpe_fields(F.col("key"))
    return found.select("machine_id", fields[0].alias("vendor"), fields[1].alias("product"), "cve_id").distinct()


def inventory_exposure(installed: DataFrame, items: DataFrame) -> DataFrame:
    """Per machine and installed product with vulnerable entries: its number of CVEs and their highest score.

    ``installed`` holds distinct machine_id, vendor, product, version, with one version per
    machine and product. ``items`` holds cve_id, cvss and configuration nodes as JSON text,
    one row per CVE. Names are compared exactly; an entry for version ``*`` fits every version.
    """
    joint = F.coalesce(F.exists("nodes", lambda n: n.rlike(HAS_AND)), F.lit(False))
    asked = materialize(items.filter(joint).withColumn("asked", F.pandas_udf(product_needs, PRODUCT_NEEDS)("nodes")), "joint-configurations")
    needs = asked.select("cvss", F.explode("asked").alias("_a")).select("cvss", "_a.name", "_a.needs")
    # A machine has one version of a product, so it meets at most one of several needs of a single key.
    alone = F.forall("needs", lambda n: F.size(n) == 1)
    single = needs.filter(alone).select(F.explode(F.flatten("needs")).alias("key"), "cvss")
    combinations = materialize(needs.filter(~alone).groupBy("name", "needs").agg(F.count(F.lit(1)).alias("n"), F.max("cvss").alias("top"))
                               .withColumn("combination", F.monotonically_increasing_id()), "combinations")
    owned = materialize(_with_keys(installed), "installed-keys")
    by_version = plain_needs(items.filter(~joint)).unionByName(single).groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("cvss").alias("top"))
    by_machine = met_combinations(owned.select("machine_id", "key"), combinations).join(combinations.drop("needs"), "combination")
    named = installed.withColumn("name", F.concat_ws(":", "vendor", "product"))
    large = asked.filter("asked IS NULL")
    walked = (joint_exposure(installed, large.select("cve_id", F.posexplode("nodes").alias("pos", "node")))
              .join(large.select("cve_id", "cvss"), "cve_id").join(installed, ["machine_id", "vendor", "product"]))
    columns = ["machine_id", *PRODUCT, "n", "top"]
    counted = (owned.join(by_version, "key").select(*columns)
               .unionByName(named.join(by_machine, ["machine_id", "name"]).select(*columns))
               .unionByName(walked.select("machine_id", *PRODUCT, F.lit(1).cast("long").alias("n"), F.col("cvss").alias("top"))))
    return counted.groupBy("machine_id", *PRODUCT).agg(F.sum("n").alias("n_cves"), F.max("top").alias("max_cvss"))
