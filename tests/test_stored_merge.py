"""The stored merge equals the merge in one go, whatever arrives late, and keeps all other tables."""

import os

from tests.builders import day, item, node, write_tables
from vulnlake.plans import loading
from vulnlake.plans.context import Catalog
from vulnlake.sources.store import Warehouse, bucket_in

FIRST = [item(f"CVE-2020-{i:04d}", day(5), pos=i, nodes=[node(f"cpe:2.3:a:acme:widget{i}:1:*")]) for i in range(6)]
THIRD_DAY = [item("CVE-2020-0001", day(7), feed="nvdcve-1.1-modified", modified="2020-03-01T00:00Z",
                  description="third day")]
LATE = [  # a row of each published day, a day in between, an item without id and time
    item("CVE-2020-0009", day(5), pos=9, nodes=[node("cpe:2.3:a:zeta:portal:1:*")]),
    item("CVE-2020-0001", day(6), feed="nvdcve-1.1-modified", modified="2020-02-01T00:00Z", description="late day"),
    item("CVE-2020-0003", day(6), feed="nvdcve-1.1-modified", pos=1, modified="2020-02-01T00:00Z",
         description="late day"),
    item("CVE-2020-0002", day(7), feed="nvdcve-1.1-modified", pos=3, modified="2020-04-01T00:00Z",
         description="late row"),
    item(None, None, pos=4)]


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_late_rows_late_days_and_reruns(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    wh.publish({"cwe": spark.range(3), "users": spark.range(2)})
    items = []
    for n, arriving in enumerate([FIRST + THIRD_DAY, LATE]):
        items = items + arriving
        folder = write_tables(spark, os.path.join(scratch, f"in{n}"), items)
        cat = Catalog(spark, folder, materialize=False)
        assert same(loading.merge_cve_feed(spark, folder, warehouse=wh.root), cat.state)
        assert same(wh.read("cve_product").select("id_cve", "vendor", "product", "version"), cat.links)
        assert wh.read("quarantine").count() == cat.quarantine.count()
    versions = wh.versions()
    assert len(versions) == 1 + 2 + 4
    loading.merge_cve_feed(spark, folder, warehouse=wh.root)
    assert wh.versions() == versions
    assert wh.read("cwe").count() == 3 and wh.read("users").count() == 2
    loading.initial_load(spark, folder, warehouse=wh.root)
    assert wh.read("cwe").count() == 3 and wh.read("users").count() == 2


def test_untouched_buckets_keep_their_files(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    folder = write_tables(spark, os.path.join(scratch, "in0"), FIRST)
    loading.merge_cve_feed(spark, folder, warehouse=wh.root)
    before = wh.manifest(wh.current())
    folder = write_tables(spark, os.path.join(scratch, "in1"), FIRST + THIRD_DAY)
    loading.merge_cve_feed(spark, folder, warehouse=wh.root)
    after = wh.manifest(wh.current())
    for table in ("cve", "cve_product"):
        rewritten = set(after[table]) - set(before[table])
        assert len(rewritten) == 1 and len(before[table]) > 2
        assert {bucket_in(p) for p in after[table]} == {bucket_in(p) for p in before[table]}
