"""The derived catalogue of one input folder, built lazily and shared by the plans.

Every attribute is a DataFrame (nothing is collected); plans combine them. The
final versions (with the inserting items) and the product links feed many
branches of one job, so by
default each is written once as Parquet below the shared folder
(``spark.checkpoint.dir``) and read back, instead of being recomputed per branch.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.operators import catalog, merge, normalize, weakness
from vulnlake.operators.sizing import is_small
from vulnlake.schemas import CVE_COLUMNS
from vulnlake.session import materialize, prepare_session
from vulnlake.sources.store import Warehouse, warehouse_for
from vulnlake.sources.tables import read_table, read_with_position


# Reference-list size checks, once per application and input folder.
_SIZE_CHECKS: dict[tuple, bool] = {}


class Catalog:
    """Raw tables of ``data_dir`` and everything the merge derives from them."""

    def __init__(self, spark: SparkSession, data_dir: str, policy: str = "date_changed",
                 materialize: bool = True):
        self.spark = prepare_session(spark)
        self.data_dir = data_dir
        self.policy = policy
        self.materialize = materialize

    def _kept(self, df: DataFrame, purpose: str) -> DataFrame:
        return materialize(df, purpose) if self.materialize else df

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    # raw inputs
    @cached_property
    def items(self) -> DataFrame:
        return self.table("nvd_items")

    @cached_property
    def os_rules(self) -> DataFrame:
        return read_with_position(self.spark, self.data_dir, "os_rules", "rule_pos")

    @cached_property
    def requests(self) -> DataFrame:
        return self.table("sub_requests")

    @cached_property
    def events(self) -> DataFrame:
        return self.table("sub_events")

    # feed normalisation and merge
    @cached_property
    def normalized(self) -> DataFrame:
        return normalize.normalize_items(self.items)

    @cached_property
    def versions(self) -> DataFrame:
        return merge.resolve_versions(self.normalized, self.policy)

    @cached_property
    def _core(self) -> DataFrame:
        """The rows later steps read: each CVE's final version and its inserting item."""
        core = self.versions.filter(F.col("is_final") | (F.col("action") == merge.INSERT))
        return self._kept(core, "merged")

    @cached_property
    def state(self) -> DataFrame:
        return merge.state_from_versions(self._core)

    @cached_property
    def inserting(self) -> DataFrame:
        return merge.inserting_items(self._core)

    @cached_property
    def quarantine(self) -> DataFrame:
        return self.normalized.filter("status = 'quarantined'")

    # links and catalogue
    @cached_property
    def links(self) -> DataFrame:
        """Per-entry product links; the configuration walk reads the inserting
        items in two branches, so build it from a materialised catalogue."""
        return self._kept(catalog.product_links(self.inserting), "links")

    @cached_property
    def cve_cwe(self) -> DataFrame:
        return catalog.extract_cve_cwe(self.inserting)

    @cached_property
    def vendors(self) -> DataFrame:
        return catalog.vendors_from_links(self.links)

    @cached_property
    def products(self) -> DataFrame:
        return catalog.products_from_links(self.links)

    @cached_property
    def rule_rows(self) -> DataFrame:
        return catalog.explode_os_rules(self.os_rules)

    @cached_property
    def tags(self) -> DataFrame:
        return catalog.tag_operating_systems(self.links, self.rule_rows, self.rules_small)

    # checked sizes of the reference lists (decide broadcast hints)
    def _checked(self, what: str, check) -> bool:
        key = (self.spark.sparkContext.applicationId, self.data_dir, what)
        if key not in _SIZE_CHECKS:
            _SIZE_CHECKS[key] = check()
        return _SIZE_CHECKS[key]

    @cached_property
    def rules_small(self) -> bool:
        """Tags are at most one per listed (vendor, product) of the rules."""
        return self._checked("rules", lambda: is_small(self.rule_rows))

    @cached_property
    def catalogues_small(self) -> bool:
        return self._checked("catalogues", lambda: is_small(self.table("weakness_entries"))
                             and is_small(self.table("attack_patterns")))

    # weakness catalogues
    @cached_property
    def cwe(self) -> DataFrame:
        return weakness.read_cwe_catalog(self.table("weakness_entries"))

    @cached_property
    def capec_rows(self) -> DataFrame:
        return weakness.read_capec_catalog(self.table("attack_patterns"))

    @cached_property
    def capec(self) -> DataFrame:
        return weakness.capec_table(self.capec_rows)

    @cached_property
    def cwe_capec(self) -> DataFrame:
        return weakness.extract_cwe_capec(self.capec_rows, self.cwe, self.catalogues_small)


class StoredCatalog(Catalog):
    """The catalogue as one published snapshot of a warehouse holds it; nothing is merged again."""

    def __init__(self, spark: SparkSession, data_dir: str, warehouse: Warehouse, version: str):
        super().__init__(spark, data_dir, materialize=False)
        self.warehouse = warehouse
        self.manifest = warehouse.manifest(version)

    def stored(self, name: str) -> DataFrame:
        return self.warehouse.read_paths(self.manifest[name])

    @cached_property
    def state(self) -> DataFrame:
        return self.stored("cve").select(*CVE_COLUMNS)

    @cached_property
    def links(self) -> DataFrame:
        return self.stored("cve_product").select("id_cve", "vendor", "product", "version")

    @cached_property
    def cve_cwe(self) -> DataFrame:
        return self.stored("cve_cwe").select("id_cve", "id_cwe")

    @cached_property
    def vendors(self) -> DataFrame:
        return self.stored("vendor").select(F.col("name").alias("vendor"))

    @cached_property
    def products(self) -> DataFrame:
        return self.stored("product").select("vendor", F.col("name").alias("product"))

    @cached_property
    def tags(self) -> DataFrame:
        return catalog.tag_operating_systems(self.products, self.rule_rows, self.rules_small)


def browsing_catalog(spark: SparkSession, data_dir: str, materialize: bool = True,
                     warehouse: str | None = None) -> Catalog:
    """What read-only jobs browse: the current snapshot of the warehouse, if one is set and
    holds the catalogue, else the merge of the raw tables.

    ``materialize=False`` is for jobs that read the merged rows once: nothing is written
    and only the columns they use are computed.
    """
    stored = warehouse_for(spark, warehouse)
    version = stored.current() if stored else None
    if version and {"cve", "cve_cwe", "cve_product", "vendor", "product"} <= stored.manifest(version).keys():
        return StoredCatalog(spark, data_dir, stored, version)
    return Catalog(spark, data_dir, materialize=materialize)
