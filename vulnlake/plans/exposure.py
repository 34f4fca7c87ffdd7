"""Vulnerable products on the machines of a software inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vulnlake.operators import exposure
from vulnlake.plans.context import Catalog
from vulnlake.session import materialize


def inventory_exposure(spark: SparkSession, data_dir: str, installed: DataFrame) -> DataFrame:
    """Per machine and product of ``installed`` with vulnerable entries: its CVEs and their highest score.

    ``installed`` holds machine_id, vendor, product and version. Configurations are those of each
    CVE's current version; stored snapshots don't keep them, so the feeds are merged.
    """
    current = Catalog(spark, data_dir, materialize=False).versions.filter("is_final").select("cve_id", "cvss", "nodes")
    return exposure.inventory_exposure(materialize(installed.distinct(), "installed"), materialize(current, "configurations"))
