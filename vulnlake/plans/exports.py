"""Exports of the catalogue for other systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.plans.context import browsing_catalog
from vulnlake.session import fresh_dir

CATALOG_JSON_SCHEMA = "vendor string, products array<string>"


def vendor_products(products: DataFrame) -> DataFrame:
    """One row per vendor with its product names in binary order; ``products`` are distinct pairs."""
    return (products.groupBy("vendor").agg(F.array_sort(F.collect_list("product")).alias("products")))


def export_catalog_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the vendor list with each vendor's products as JSON lines (one object per vendor).

    ``out_dir`` defaults to a new folder below the shared folder; the written
    documents are read back, with an explicit schema, as the result.
    """
    docs = vendor_products(browsing_catalog(spark, data_dir, materialize=False).products)
    target = out_dir or fresh_dir(spark, "catalog-json")
    docs.write.mode("overwrite").json(target)
    return spark.read.schema(CATALOG_JSON_SCHEMA).json(target)
