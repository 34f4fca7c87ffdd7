"""Jobs over published snapshots: the catalogue as it stood after a fetch day."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.operators.changes import changed_rows
from vulnlake.operators.ordering import number_rows_within
from vulnlake.plans.context import Catalog, StoredCatalog
from vulnlake.plans.loading import merge_by_day
from vulnlake.plans.sql_functions import register_catalog
from vulnlake.session import fresh_dir
from vulnlake.sources.store import Warehouse, warehouse_for


def publish_fetches(spark: SparkSession, data_dir: str, days: Sequence[dt.date], warehouse: str | None = None) -> Warehouse:
    """A warehouse that holds the catalogue as of each of ``days``.

    Days already published stay as they are; only fetches after the newest published day are
    merged. Without a warehouse (argument or setting) a new one is made below the shared folder.
    """
    wh = warehouse_for(spark, warehouse) or Warehouse(spark, fresh_dir(spark, "catalogue"))
    newest = max((d for d in wh.dates().values() if d), default=None)
    missing = sorted({d for d in days if newest is None or d > newest})
    if missing:
        cat = Catalog(spark, data_dir, materialize=False)
        if not wh.current() or "cwe" not in wh.manifest(wh.current()):
            wh.publish({"cwe": cat.cwe}, based_on=wh.current())
        merge_by_day(cat, wh, missing)
    return wh


def open_catalog(spark: SparkSession, data_dir: str, warehouse: Warehouse, fetch_date: dt.date | None = None) -> StoredCatalog:
    """The catalogue published after the fetches up to ``fetch_date``, or the newest one."""
    version = warehouse.as_fetched(fetch_date) if fetch_date else warehouse.current()
    if version is None:
        raise FileNotFoundError(f"no catalogue published for {fetch_date or 'any day'} under {warehouse.root}")
    return StoredCatalog(spark, data_dir, warehouse, version)


# SQL calls on a stored catalogue: the function with its argument, and the columns that name and rank a result.
CATALOG_CALLS = [
    ("search_cves('SQL_injection')", "cve_id", None),
    ("search_cves(' cve-2019-0007 ')", "cve_id", None),
    (r"search_cves('a\\b')", "cve_id", None),
    ("search_cwes('Injection')", "cwe_id", None),
    ("search_vendors('soft')", "name", None),
    ("top_cves(TIMESTAMP_NTZ'2020-10-12 12:00:00')", "cve_id", "rank"),
    ("lookup_cve('CVE-2019-0007')", "cve_id", None),
    ("lookup_cve('cve-2019-0007')", "cve_id", None),
]


def query_stored_catalog(spark: SparkSession, data_dir: str, fetch_date: dt.date | None = dt.date(2020, 10, 12),
                         calls: Sequence[tuple[str, str, str | None]] = CATALOG_CALLS, warehouse: str | None = None) -> DataFrame:
    """Searches, rankings and lookups in SQL on the catalogue as published after a fetch day.

    The day is published once; the calls read its tables and never the feed items. Rows of each
    call are numbered by its rank if it has one, vendors by name, identifiers from the highest.
    """
    wh = publish_fetches(spark, data_dir, [fetch_date] if fetch_date else [], warehouse)
    register_catalog(spark, open_catalog(spark, data_dir, wh, fetch_date), with_subscriptions=False)
    found = [spark.sql(f"SELECT {n} AS call, CAST({rank or 'NULL'} AS BIGINT) AS rank, {name} AS id, "
                       f"{'CAST(NULL AS STRING)' if name == 'name' else name} AS falling FROM {call}")
             for n, (call, name, rank) in enumerate(calls, 1)]
    order = [F.col("rank").asc(), F.col("falling").desc(), F.col("id").asc()]
    return number_rows_within(reduce(DataFrame.unionByName, found), "call", order, "pos").select("call", "pos", "id")


def snapshot_changes(spark: SparkSession, data_dir: str, since: dt.date = dt.date(2020, 10, 12),
                     until: dt.date = dt.date(2020, 10, 19), warehouse: str | None = None) -> DataFrame:
    """What changed in the CVE table between the catalogues published after two fetch days.

    Only the folders that differ are read: a bucket that no fetch in between touched
    belongs to both snapshots with the same files.
    """
    wh = publish_fetches(spark, data_dir, [since, until], warehouse)
    old, new = (open_catalog(spark, data_dir, wh, d).manifest["cve"] for d in (since, until))
    fresh, gone = sorted(set(new) - set(old)), sorted(set(old) - set(new))
    if not fresh:
        return changed_rows(*[wh.read_paths(new).limit(0)] * 2)
    return changed_rows(wh.read_paths(gone) if gone else wh.read_paths(fresh).limit(0), wh.read_paths(fresh))
