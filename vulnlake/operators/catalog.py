"""The linked catalogue: weakness links, CPE-derived vendors and products, OS tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlake.functions.cpe import cpe_fields
from vulnlake.operators.configurations import flatten_configurations
from vulnlake.operators.sizing import hinted


def extract_cve_cwe(inserting: DataFrame) -> DataFrame:
    """One (id_cve, id_cwe) per value of the first problem-type entry, repeats kept."""
    first = F.get(F.col("problemtypes"), 0)
    return inserting.select(F.col("cve_id").alias("id_cve"), F.explode(first).alias("id_cwe"))


def parse_cpes(uris: DataFrame, uri_col: str = "cpe23_uri") -> DataFrame:
    """Vendor, product and version (fields 3, 4, 5) of each URI; escapes stay.

    URIs with fewer than six fields give no row.
    """
    parts = cpe_fields(F.col(uri_col))
    return (uris.withColumn("_p", parts)
            .filter(F.size("_p") >= 6)
            .withColumn("vendor", F.col("_p")[3])
            .withColumn("product", F.col("_p")[4])
            .withColumn("version", F.col("_p")[5])
            .drop("_p"))


def product_links(inserting: DataFrame) -> DataFrame:
    """Per-entry CVE-to-product links (not deduplicated): id_cve, vendor, product, version."""
    entries = flatten_configurations(inserting.select("cve_id", "nodes"), ["cve_id"])
    return parse_cpes(entries).select(F.col("cve_id").alias("id_cve"), "vendor", "product", "version")


def stable_id(*cols) -> F.Column:
    """A bigint id from natural-key text: the first 15 hex digits of its md5."""
    text = F.concat_ws("\u0001", *cols)
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def vendors_from_links(links: DataFrame) -> DataFrame:
    return links.select("vendor").distinct()


def products_from_links(links: DataFrame) -> DataFrame:
    return links.select("vendor", "product").distinct()


def vendor_table(links: DataFrame) -> DataFrame:
    return vendors_from_links(links).select(stable_id(F.col("vendor")).alias("vendor_id"),
                                            F.col("vendor").alias("name"))


def product_table(links: DataFrame) -> DataFrame:
    return products_from_links(links).select(
        stable_id(F.col("vendor"), F.col("product")).alias("product_id"),
        F.col("product").alias("name"),
        stable_id(F.col("vendor")).alias("id_vendor"), "vendor")


def id_collisions(table: DataFrame, id_col: str, key_cols: list[str]) -> DataFrame:
    """Ids shared by more than one natural key (empty when hashing is collision-free)."""
    return (table.groupBy(id_col).agg(F.countDistinct(*key_cols).alias("keys"))
            .filter(F.col("keys") > 1))


def check_ids(vendors: DataFrame, products: DataFrame) -> None:
    """Raise when two vendors or two products share a hashed id."""
    for table, id_col, keys in ((vendors, "vendor_id", ["name"]), (products, "product_id", ["vendor", "name"])):
        if not id_collisions(table, id_col, keys).isEmpty():
            raise RuntimeError(f"hashed {id_col} collides; widen the id")


def explode_os_rules(rules: DataFrame) -> DataFrame:
    """One row per (rule, listed vendor, listed product); repeated array values collapse.

    ``rules`` carries ``rule_pos``, the rule's position in stored order.
    """
    return (rules
            .select("rule_pos", F.col("name").alias("os_name"), "os_type",
                    F.explode(F.array_distinct("vendor_name")).alias("vendor"), "product_name")
            .select("rule_pos", "os_name", "vendor", F.explode(F.array_distinct("product_name")).alias("product"),
                    "os_type"))


def first_rule_per_product(rule_rows: DataFrame) -> DataFrame:
    """The covering rule with the smallest position for each listed (vendor, product)."""
    return (rule_rows.groupBy("vendor", "product")
            .agg(F.min_by(F.struct("os_name", "os_type"), "rule_pos").alias("_r"))
            .select("vendor", "product", "_r.os_name", "_r.os_type"))


def tag_operating_systems(links: DataFrame, rule_rows: DataFrame, small: bool = True) -> DataFrame:
    """Each catalogue product covered by a rule, tagged with the first such rule.

    The rules are a reference list: when ``small`` (its checked size) holds,
    its rows are broadcast and the link table is streamed once; only the
    tagged pairs are shuffled.
    """
    firsts = first_rule_per_product(rule_rows)
    return (links.select("vendor", "product")
            .join(hinted(firsts, small), ["vendor", "product"])
            .distinct())


def operating_system_table(tags: DataFrame) -> DataFrame:
    """Stored form of the tags: name, product id, type and a stable id."""
    return tags.select(
        F.col("os_name").alias("name"),
        stable_id(F.col("vendor"), F.col("product")).alias("id_product"),
        "os_type",
        stable_id(F.col("os_name"), F.col("vendor"), F.col("product")).alias("operating_system_id"))
