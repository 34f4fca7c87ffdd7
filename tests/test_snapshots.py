"""Catalogues as of a fetch day: what they answer, how they differ and what stays untouched."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.builders import day, item, node, write_tables
from vulnlake.operators import search
from vulnlake.operators.changes import changed_rows
from vulnlake.plans import loading, snapshots
from vulnlake.plans.context import Catalog
from vulnlake.plans.sql_functions import register_catalog
from vulnlake.sources.store import Warehouse
from vulnlake.sources.tables import table_path

FIFTH = [
    item("CVE-2020-0001", day(5), description="SQL injection in a\\b portal", nodes=[node("cpe:2.3:a:acmesoft:portal:1:*")]),
    item("CVE-2020-0002", day(5), pos=1, description="100% CPU use"),
    item("CVE-2020-0003", day(5), pos=2, description="sql_injection"),
    item("CVE-2020-0004", day(5), pos=3, description="stays")]
SIXTH = [
    item("CVE-2020-0002", day(6), modified="2020-10-06T00:00Z", description="100% CPU use", references=("https://b.example",)),
    item("CVE-2020-0003", day(6), pos=1, modified="2020-10-06T00:00Z", description="for a day"),
    item("CVE-2020-0005", day(6), pos=2, description="new", v2=None)]
SEVENTH = [item("CVE-2020-0003", day(7), modified="2020-01-02T00:00Z", description="sql_injection")]
WEAKNESSES = "id string, name string, description string, extended_description string, status string"


def folder(spark, path, items):
    write_tables(spark, path, items)
    spark.createDataFrame([("89", "SQL Injection", "text", None, "Draft")], WEAKNESSES).write.parquet(table_path(path, "weakness_entries"))
    spark.createDataFrame([], Catalog(spark, os.environ["TEST_DATA_DIR"] + "/odd").table("attack_patterns").schema) \
        .write.parquet(table_path(path, "attack_patterns"))
    return path


def test_initial_load_never_replaces_a_merge(spark, scratch):
    data = write_tables(spark, os.path.join(scratch, "in"), FIFTH + SIXTH)
    wh = os.path.join(scratch, "wh")
    merged = sorted(map(str, Catalog(spark, data).state.collect()))
    for _ in range(2):
        assert sorted(map(str, loading.merge_cve_feed(spark, data, warehouse=wh).collect())) == merged
        assert loading.initial_load(spark, data, warehouse=wh).count() == 4
        assert sorted(map(str, Warehouse(spark, wh).read("cve").select(*Catalog(spark, data).state.columns).collect())) == merged


def test_answers_as_of_a_day(spark, scratch):
    wh = os.path.join(scratch, "wh")
    calls = [("search_cves('SQL_injection')", "cve_id", None), (r"search_cves('a\\b')", "cve_id", None), ("search_cves('.')", "cve_id", None),
             ("search_cves(' cve-2020-0002')", "cve_id", None), ("search_cves('0% c')", "cve_id", None), ("search_vendors('SOFT')", "name", None),
             ("top_cves(TIMESTAMP_NTZ'2020-01-02 00:00:00')", "cve_id", "rank"), ("lookup_cve('cve-2020-0002')", "cve_id", None),
             ("search_cwes('cwe-89 ')", "cwe_id", None)]
    asked = {}
    data = folder(spark, os.path.join(scratch, "in"), FIFTH + SIXTH + SEVENTH)
    for d in (5, 7, 5):
        rows = snapshots.query_stored_catalog(spark, data, dt.date(2020, 10, d), calls, wh)
        assert "nvd_items" not in rows._jdf.queryExecution().toString()
        asked.setdefault(d, []).append([(r.call, r.pos, r.id[-1] if r.id[:3] == "CVE" else r.id) for r in sorted(rows.collect())])
    fifth = [(1, 1, "3"), (1, 2, "1"), (2, 1, "1"), (3, 1, "4"), (3, 2, "3"), (3, 3, "2"), (3, 4, "1"), (4, 1, "2"), (5, 1, "2"),
             (6, 1, "acmesoft"), (7, 1, "4"), (7, 2, "3"), (7, 3, "2"), (7, 4, "1"), (9, 1, "CWE-89")]
    assert asked[5] == [fifth, fifth]
    assert len([r for r in asked[7][0] if r[0] == 3]) == 5
    assert len(Warehouse(spark, wh).versions()) == 3


def test_changes_between_two_days(spark, scratch):
    data = folder(spark, os.path.join(scratch, "in"), FIFTH + SIXTH + SEVENTH)
    wh = os.path.join(scratch, "wh")
    changes = lambda a, b: {r.cve_id[-1]: tuple(r)[1:] for r in snapshots.snapshot_changes(
        spark, data, dt.date(2020, 10, a), dt.date(2020, 10, b), wh).collect()}
    assert changes(5, 7) == {"2": ("changed", ["last_modified_date", "reference_links"], 7.5, 7.5), "5": ("added", [], None, 0.0)}
    assert changes(7, 7) == {}


def test_sql_search_equals_the_search(spark, scratch):
    cat = Catalog(spark, folder(spark, os.path.join(scratch, "in"), FIFTH))
    register_catalog(spark, cat, with_subscriptions=False)
    for keyword in ["CVE-2020-0001", " cve-2020-0002x", ".", "sql_inj", "a\\b", "%", "0%", "\\", "", "\x01", "nothing"]:
        literal = keyword.replace("\\", "\\\\")
        found = spark.sql(f"SELECT cve_id FROM search_cves('{literal}')").collect()
        assert sorted(found) == sorted(search.search_cves(cat.state, keyword)[0].select("cve_id").collect()), keyword


def test_first_merge_reads_the_items_where_they_lie(spark, scratch, monkeypatch):
    """Only later merges have to set new items apart from those merged before."""
    saved, save = [], loading.Scratch.save
    monkeypatch.setattr(loading.Scratch, "save", lambda self, name, df: saved.append(name) or save(self, name, df))
    wh = os.path.join(scratch, "wh")
    assert loading.merge_cve_feed(spark, write_tables(spark, os.path.join(scratch, "first"), FIFTH), warehouse=wh).count() == 4
    assert "versions" in saved and "items" not in saved
    assert loading.merge_cve_feed(spark, write_tables(spark, os.path.join(scratch, "second"), FIFTH + SIXTH), warehouse=wh).count() == 5
    assert "items" in saved


def test_missing_and_empty_values_differ(spark, scratch):
    old = Catalog(spark, write_tables(spark, os.path.join(scratch, "in"), FIFTH), materialize=False).state
    links = F.expr("CASE cve_id WHEN 'CVE-2020-0001' THEN NULL WHEN 'CVE-2020-0002' THEN array() WHEN 'CVE-2020-0003' THEN array(NULL) END")
    before, after = old.withColumn("reference_links", links), old.withColumn("reference_links", F.when(F.col("cve_id") != "CVE-2020-0004", F.array().cast("array<string>")))
    found = {r.cve_id: r.changed_columns for r in changed_rows(before, after).collect()}
    assert found == {"CVE-2020-0001": ["reference_links"], "CVE-2020-0003": ["reference_links"]}
    assert changed_rows(old, old).count() == 0
