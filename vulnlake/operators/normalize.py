"""Feed normalisation: one feed item -> one candidate CVE row plus a load status.

The same projection serves the initial load, the daily merge and the stream,
so every path builds CVE rows identically.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnlake.functions.timestamps import parse_feed_time
from vulnlake.schemas import CVE_COLUMNS, ITEM_KEY

# Marker of a rejected (withdrawn) CVE, matched case-sensitively anywhere in the description.
REJECT_MARKER = "** REJECT ** DO NOT USE THIS CANDIDATE NUMBER."
MAX_ID_LENGTH = 32
RECENT_FEED_RANK, MODIFIED_FEED_RANK = 3000, 3001

# Load outcomes of an item.
VALID, REJECTED, QUARANTINED = "valid", "rejected", "quarantined"


def first_description() -> Column:
    return F.get(F.col("descriptions"), 0).getField("value")


def reference_links() -> Column:
    """Reference URLs in feed order, duplicates kept; null when there are none."""
    refs = F.col("references")
    return F.when(F.size(refs) > 0, F.transform(refs, lambda r: r.getField("url")))


def feed_rank(feed: Column) -> Column:
    """Precedence of a feed within a fetch: yearly feeds by year, then recent, then modified."""
    year = F.regexp_extract(feed, r"^nvdcve-1\.1-(\d{4})$", 1)
    return (F.when(year != "", year.cast("int"))
            .when(feed == "nvdcve-1.1-recent", F.lit(RECENT_FEED_RANK))
            .when(feed == "nvdcve-1.1-modified", F.lit(MODIFIED_FEED_RANK))).cast("int")


def cvss_block() -> Column:
    """The whole v2 block if present, else the v3 block mapped to the v2 columns,
    else score 0 with null details. Chosen per block, never per field."""
    v2, v3 = F.col("metric_v2"), F.col("metric_v3")
    null_s = F.lit(None).cast("string")
    null_d = F.lit(None).cast("double")

    def block(base, expl, imp, sev, av, vs, ac, au, ci, ii, ai, present):
        return F.struct(base.alias("cvss"), expl.alias("exploitability_score"), imp.alias("impact_score"),
                        sev.alias("severity"), av.alias("cvss_access_vector"), vs.alias("cvss_vector_string"),
                        ac.alias("cvss_access_complexity"), au.alias("cvss_authentication"),
                        ci.alias("cvss_confidentiality_impact"), ii.alias("cvss_integrity_impact"),
                        ai.alias("cvss_availability_impact"), F.lit(present).alias("has_block"))

    from_v2 = block(v2["base_score"], v2["exploitability_score"], v2["impact_score"], v2["severity"],
                    v2["access_vector"], v2["vector_string"], v2["access_complexity"], v2["authentication"],
                    v2["confidentiality_impact"], v2["integrity_impact"], v2["availability_impact"], True)
    from_v3 = block(v3["base_score"], v3["exploitability_score"], v3["impact_score"], v3["base_severity"],
                    v3["attack_vector"], v3["vector_string"], v3["attack_complexity"], F.lit("-"),
                    v3["confidentiality_impact"], v3["integrity_impact"], v3["availability_impact"], True)
    unscored = block(F.lit(0.0), null_d, null_d, null_s, null_s, null_s, null_s, null_s, null_s, null_s,
                     null_s, False)
    return F.when(v2.isNotNull(), from_v2).when(v3.isNotNull(), from_v3).otherwise(unscored)


def is_rejected(description: Column) -> Column:
    return F.coalesce(description.contains(REJECT_MARKER), F.lit(False))


def reject_reason(description: Column, published: Column, cvss: Column, has_block: Column) -> Column:
    """First broken load rule, or null. Rejection is checked after the id and
    description rules, so a rejected item is only quarantined for those."""
    cve_id = F.col("cve_id")
    return (F.when(cve_id.isNull() | (F.length(cve_id) == 0) | (F.length(cve_id) > MAX_ID_LENGTH), "null_id")
            .when(description.isNull(), "no_description")
            .when(is_rejected(description), None)
            .when(published.isNull(), "bad_published")
            .when(has_block & cvss.isNull(), "null_cvss"))


def normalize_items(items: DataFrame) -> DataFrame:
    """Feed items -> candidate CVE rows with item key, precedence and load status.

    Output: the item key, ``fetch_date``, ``feed_rank``, the 16 CVE columns,
    ``modified_date``, ``status`` (valid / rejected / quarantined), ``reason``,
    and the raw ``problemtypes`` and ``nodes`` that the link builders read.
    """
    desc = first_description()
    published = parse_feed_time(F.col("published_date"))
    modified = parse_feed_time(F.col("last_modified_date"))
    blk = cvss_block()
    staged = items.select(
        *ITEM_KEY, "cve_id",
        F.to_date("fetched_at").alias("fetch_date"),
        feed_rank(F.col("feed")).alias("feed_rank"),
        desc.alias("description"),
        published.alias("published_date"),
        modified.alias("last_modified_date"),
        reference_links().alias("reference_links"),
        blk.alias("_blk"),
        "problemtypes", "nodes",
    )
    reason = reject_reason(F.col("description"), F.col("published_date"), F.col("_blk.cvss"),
                           F.col("_blk.has_block"))
    status = (F.when(F.col("reason").isNotNull(), F.lit(QUARANTINED))
              .when(is_rejected(F.col("description")), F.lit(REJECTED))
              .otherwise(F.lit(VALID)))
    base = [c for c in staged.columns if c != "_blk"]
    return (staged
            .select(*base, "_blk.*", reason.alias("reason"))
            .drop("has_block")
            .withColumn("status", status)
            .withColumn("modified_date", F.to_date("last_modified_date")))


def cve_rows(normalized: DataFrame) -> DataFrame:
    return normalized.select(*CVE_COLUMNS)
