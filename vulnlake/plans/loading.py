"""Jobs that load feed items: normalisation steps, the initial load, the daily
merge and the catalogue derived from it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vulnlake.operators import catalog, merge, normalize, repairs, reports
from vulnlake.operators.changes import link_changes
from vulnlake.operators.configurations import flatten_configurations as walk_configurations
from vulnlake.operators.ordering import dense_rank_rows
from vulnlake.operators.sizing import is_small
from vulnlake.plans.context import Catalog, browsing_catalog
from vulnlake.schemas import CVE_COLUMNS, CVSS_DETAIL_COLUMNS, ITEM_KEY
from vulnlake.session import Scratch, fresh_dir, materialize
from vulnlake.sources.store import Warehouse, warehouse_for
from vulnlake.streaming.feed_merge import FeedMergeStream, bucket_of


def parse_feed_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed time strings of every item as timestamps without zone (null when unreadable)."""
    n = Catalog(spark, data_dir).normalized
    return n.select(*ITEM_KEY, "published_date", "last_modified_date")


def flatten_cves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item as a CVE row: id, first description, dates, reference URLs."""
    n = Catalog(spark, data_dir).normalized
    return n.select(*ITEM_KEY, "cve_id", "description", "published_date", "last_modified_date",
                    "reference_links")


def drop_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items whose first description does not carry the rejection marker."""
    items = Catalog(spark, data_dir).items
    desc = normalize.first_description()
    return items.filter(~normalize.is_rejected(desc)).select(*ITEM_KEY, "cve_id")


def select_cvss(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score and nine detail columns of each item, v2 block before v3."""
    n = Catalog(spark, data_dir).normalized
    return n.select(*ITEM_KEY, "cvss", *CVSS_DETAIL_COLUMNS)


def quarantine_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items that cannot be loaded, each with the first rule it breaks."""
    return Catalog(spark, data_dir).quarantine.select(*ITEM_KEY, "cve_id", "reason")


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """All items with their feed precedence and a dense sequence number in merge order."""
    items = Catalog(spark, data_dir).items
    ranked = items.select(*ITEM_KEY, "cve_id", normalize.feed_rank(F.col("feed")).alias("feed_rank"),
                          F.to_date("fetched_at").alias("_day"))
    out = dense_rank_rows(ranked, ["_day", "feed_rank", "item_pos"], "seq")
    return out.select(*ITEM_KEY, "cve_id", "feed_rank", "seq")


def flatten_configurations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vulnerable CPE entries of every item at any depth of its configuration tree."""
    items = Catalog(spark, data_dir).items
    return walk_configurations(items.select(*ITEM_KEY, "cve_id", "nodes"), ITEM_KEY + ["cve_id"])


def parse_cpes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor, product and version of each distinct vulnerable CPE URI."""
    items = Catalog(spark, data_dir).items
    entries = walk_configurations(items.select("cve_id", "nodes"), ["cve_id"])
    uris = entries.select("cpe23_uri").distinct()
    return catalog.parse_cpes(uris).select("cpe23_uri", "vendor", "product", "version")


def resolve_feed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct item: insert, update or unchanged under the changed-date rule."""
    v = Catalog(spark, data_dir, materialize=False).versions
    return v.select("cve_id", "feed", "fetched_at", "item_pos", "modified_date", "action")


def merge_cve_feed(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The CVE state after applying every fetch in order (the daily upsert).

    With a warehouse (argument or the ``vulnlake.warehouse`` setting) each
    fetch day is published as one new snapshot, see :func:`merge_by_day`.
    """
    cat = Catalog(spark, data_dir, materialize=False)
    wh = warehouse_for(spark, warehouse)
    if wh is not None:
        return merge_by_day(cat, wh)
    return cat.state


def initial_load(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The CVE table after loading the first fetch day (first valid item per id wins).

    With a warehouse it is published as the catalogue's first snapshot. A warehouse that
    already holds a CVE table is left as it is.
    """
    cat = Catalog(spark, data_dir)
    first = merge.initial_versions(cat.normalized)
    state = first.select(*CVE_COLUMNS)
    wh = warehouse_for(spark, warehouse)
    prior = wh.current() if wh else None
    if wh is None or (prior and "cve" in wh.manifest(prior)):
        return state
    earliest = merge.earliest_fetch_date(cat.normalized)
    first_day = merge.on_day(cat.normalized, earliest)
    tables = catalog_tables(state, first, cat.rule_rows)
    tables["quarantine"] = first_day.filter("status = 'quarantined'").select(*ITEM_KEY, "cve_id", "reason")
    version = wh.publish(tables, based_on=prior, fetch_date=earliest.first()[0])
    return wh.read("cve", version)


def catalog_tables(state: DataFrame, inserting: DataFrame, rule_rows: DataFrame) -> dict[str, DataFrame]:
    """The stored tables derived from a CVE state and the items that inserted its ids."""
    links = catalog.product_links(inserting)
    tags = catalog.tag_operating_systems(links, rule_rows, is_small(rule_rows))
    products = catalog.product_table(links)
    vendors = catalog.vendor_table(links)
    catalog.check_ids(vendors, products)
    return {
        "cve": state,
        "cve_cwe": catalog.extract_cve_cwe(inserting),
        "cve_product": links,
        "vendor": vendors,
        "product": products,
        "operating_system": catalog.operating_system_table(tags),
    }


def merge_by_day(cat: Catalog, wh, until: Sequence[date] | None = None) -> DataFrame:
    """Apply all items that the warehouse has not seen, one snapshot per fetch day.

    What is new is decided item by item, so late rows of a day already published
    and whole late days are applied like any other, and a rerun over the same
    items publishes nothing. Each day is applied as a micro-batch of the streaming
    merge: only the touched buckets are recomputed, from their full history. The
    list of fetch days is small (one per daily run) and is collected.

    ``until`` publishes one snapshot for each of the given days instead, with
    everything fetched up to it, and leaves later items for another run.
    """
    job = FeedMergeStream(cat.spark, f"{wh.root}/merge-work", cat.rule_rows, policy=cat.policy,
                          warehouse_root=wh.root)
    scratch = Scratch(cat.spark, "arrivals")
    day = F.to_date("fetched_at")
    items = cat.items if until is None else cat.items.filter(day <= F.lit(max(until)))
    # Before the first batch every item is new, so the items are read where they lie.
    arrivals = scratch.save("items", job.unseen(items)) if job.next_batch() else items
    group = day if until is None else F.coalesce(*[F.when(day <= F.lit(d), F.lit(d)) for d in sorted(until)])
    days = [r["day"] for r in arrivals.select(group.alias("day")).distinct().collect()]
    for d in sorted(days, key=lambda d: (d is not None, d)):
        job.apply(arrivals.filter(group.eqNullSafe(F.lit(d).cast("date"))), job.next_batch())
    scratch.close()
    return job.state()


def insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """The initial-load table plus, for each id it lacks, the first later valid row (stored rows win)."""
    cat = Catalog(spark, data_dir)
    target = merge.initial_state(cat.normalized)
    later = merge.after_day(cat.normalized, merge.earliest_fetch_date(cat.normalized))
    batch = later.filter(F.col("status") == normalize.VALID).select(*CVE_COLUMNS, *merge.MERGE_ORDER)
    return merge.insert_new(target, batch, ["cve_id"], merge.MERGE_ORDER)


def update_cves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The initial-load table with known ids replaced by their last version of the last fetch day."""
    cat = Catalog(spark, data_dir)
    target = merge.initial_state(cat.normalized)
    last_day = merge.on_day(cat.normalized, merge.latest_fetch_date(cat.normalized))
    batch = last_day.filter(F.col("status") == normalize.VALID).select(*CVE_COLUMNS, *merge.MERGE_ORDER)
    updates = merge.last_per_key(batch, ["cve_id"], merge.MERGE_ORDER).select(*CVE_COLUMNS)
    return merge.update_rows(target, updates, ["cve_id"])


def ingest_report(spark: SparkSession, data_dir: str, alarm: bool = True) -> DataFrame:
    """Per fetch day and feed: items read, skipped, inserted, updated and unchanged.

    Days on which nothing changed are also raised as alarms through
    :func:`vulnlake.operators.reports.raise_no_change_alarm` (``alarm=False`` skips it).
    """
    cat = Catalog(spark, data_dir, materialize=False)
    report = reports.ingest_report(cat.normalized, cat.versions)
    if alarm:
        reports.raise_no_change_alarm(report)
    return report


def extract_cve_cwe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weakness ids of the first problem-type entry of each CVE's inserting item."""
    return Catalog(spark, data_dir, materialize=False).cve_cwe


def build_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-entry CVE-to-product links (vendor, product, version) of each inserting item."""
    return Catalog(spark, data_dir).links


def tag_operating_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalogue product covered by an OS rule, with the first such rule."""
    return Catalog(spark, data_dir).tags.select("vendor", "product", "os_name", "os_type")


def read_os_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """OS rules exploded to (rule, vendor, product) with the rule's stored position."""
    return Catalog(spark, data_dir).rule_rows.select("rule_pos", "os_name", "vendor", "product", "os_type")


def cve_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every applied version of each CVE (its insert, then each update) with the fetch
    that applied it, numbered from 1 in merge order: an audit trail of the upsert."""
    versions = Catalog(spark, data_dir, materialize=False).versions
    applied = versions.filter(F.col("action") != merge.UNCHANGED)
    w = Window.partitionBy("cve_id").orderBy(*merge.merge_order())
    return applied.select("cve_id", F.row_number().over(w).alias("version_no"), "action", "feed", "fetched_at",
                          "item_pos", "last_modified_date", "cvss", "description")


def refresh_cve_links(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Weakness and product links of each CVE's current version against those it was inserted with.

    One row per distinct link, kept, added or removed. With a warehouse, its items are merged
    first and its link tables then hold the links of the current versions, with added vendors,
    products and operating-system tags; if they do already, nothing is published. A later merge
    brings back the first links of the CVEs it touches, so run this after each merge.
    """
    cat = Catalog(spark, data_dir)
    updated = cat._core.filter(F.col("is_final") & (F.col("action") != merge.INSERT))
    ids = updated.select(F.col("cve_id").alias("id_cve"))

    def current(stored: DataFrame, fresh: DataFrame) -> DataFrame:
        return stored.join(ids, "id_cve", "left_anti").unionByName(fresh)

    weaknesses = current(cat.cve_cwe, catalog.extract_cve_cwe(updated))
    products = materialize(current(cat.links, catalog.product_links(updated)), "current-links")

    def listed(cwes: DataFrame, links: DataFrame) -> DataFrame:
        named = cwes.filter(F.col("id_cwe").isNotNull()).select(
            F.col("id_cve").alias("cve_id"), F.lit("weakness").alias("kind"), F.lit(None).cast("string").alias("vendor"), F.col("id_cwe").alias("name"))
        return named.unionByName(links.select(F.col("id_cve").alias("cve_id"), F.lit("product").alias("kind"), "vendor", F.col("product").alias("name")))

    wh = warehouse_for(spark, warehouse)
    if wh is not None:
        merge_by_day(cat, wh)
        publish_links(cat, wh, {"cve_cwe": weaknesses, "cve_product": products})
    return link_changes(listed(cat.cve_cwe, cat.links), listed(weaknesses, products))


def publish_links(cat: Catalog, wh, tables: dict[str, DataFrame]) -> None:
    """Replace the stored link tables, unless they hold the same rows already."""
    version = wh.current()
    stored = {name: wh.read(name, version).select(*rows.columns) for name, rows in tables.items()}
    if all(rows.exceptAll(stored[n]).isEmpty() and stored[n].exceptAll(rows).isEmpty() for n, rows in tables.items()):
        return
    job = FeedMergeStream(cat.spark, f"{wh.root}/merge-work", cat.rule_rows, policy=cat.policy, warehouse_root=wh.root)
    scratch = Scratch(cat.spark, "links")
    fresh = {name: rows.withColumn("bucket", bucket_of(F.col("id_cve"), job.buckets)) for name, rows in tables.items()}
    wh.publish(fresh | job.names(tables["cve_product"], wh.manifest(version), scratch), based_on=version)
    scratch.close()


def repair_catalog(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """CVEs that the merge leaves wrong: withdrawn after they were loaded, or older than the newest item.

    The corrected catalogue is published as a warehouse of its own, in the folder ``corrected`` of
    the warehouse (of a new shared folder without one): newest versions, no withdrawn CVEs and no
    links of theirs. Other links stay as the merge made them, and so does the merged catalogue.
    """
    cat = browsing_catalog(spark, data_dir, warehouse=warehouse)
    compared = materialize(repairs.compare_with_newest(cat.state, cat.normalized), "compared")
    state = repairs.corrected_state(compared)
    ids = state.select(F.col("cve_id").alias("id_cve"))
    links = materialize(cat.links.join(ids, "id_cve", "left_semi"), "corrected-links")
    wh = warehouse_for(spark, warehouse)
    corrected = Warehouse(spark, f"{wh.root if wh else fresh_dir(spark, 'repairs')}/corrected")
    corrected.publish({"cve": state, "cve_cwe": cat.cve_cwe.join(ids, "id_cve", "left_semi"), "cve_product": links,
                       "vendor": catalog.vendor_table(links), "product": catalog.product_table(links)})
    return repairs.problems(compared)
