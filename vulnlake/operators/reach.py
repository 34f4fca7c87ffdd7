"""How many CVEs each subscription can match, and what keeps it from matching any."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlake.operators.alerts import matches_pattern
from vulnlake.operators.relations import cves_by_vendor


def _reaching(scores: DataFrame, asked: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Per ``keys`` and threshold in ``asked``: how many CVEs of ``scores`` (keys, score, n) reach it."""
    return (asked.select(*keys, "cvss").distinct().join(scores, keys).filter(F.col("score") >= F.col("cvss"))
            .groupBy(*keys, "cvss").agg(F.sum("n").alias(name)))


def subscription_reach(live: DataFrame, state: DataFrame, links: DataFrame) -> DataFrame:
    """Each live subscription with its CVEs by vendor, by vendor and score, and by all conditions.

    Conditions are those of :func:`~vulnlake.operators.subscriptions.match_changes`, over all CVEs.
    ``blame`` names the condition that leaves a subscription without any: ``no_threshold``,
    ``threshold`` or ``regex``.

    Subscriptions alike in vendor and pattern are tested together: a pattern meets a vendor's
    CVEs once, from the lowest threshold asked for, and matches are counted by score. Pairs of
    patterns and CVEs are counted where they are formed and never shuffled.
    """
    live = live.select("request_id", "target_pos", "email", "vendor", "product", "cvss", "regex")
    cves = cves_by_vendor(links).join(state.select("cve_id", F.col("cvss").alias("score"), "description"), "cve_id")
    scores = cves.groupBy("vendor", "score").agg(F.count(F.lit(1)).alias("n"))
    asked = live.filter(F.col("cvss").isNotNull())
    patterns = asked.groupBy("vendor", "regex").agg(F.min("cvss").alias("lowest"))
    matched = (patterns.join(cves, "vendor")
               .filter((F.col("score") >= F.col("lowest")) & matches_pattern())
               .groupBy("vendor", "regex", "score").agg(F.count(F.lit(1)).alias("n")))
    linked = scores.groupBy("vendor").agg(F.sum("n").alias("n_linked"))
    counted = (live.join(linked, "vendor", "left")
               .join(_reaching(scores, asked, ["vendor"], "n_scored"), ["vendor", "cvss"], "left")
               .join(_reaching(matched, asked, ["vendor", "regex"], "n_matching"), ["vendor", "regex", "cvss"], "left")
               .fillna(0, ["n_linked", "n_scored", "n_matching"]))
    blame = (F.when(F.col("n_matching") > 0, None).when(F.col("cvss").isNull(), "no_threshold")
             .when(F.col("n_scored") == 0, "threshold").otherwise("regex"))
    return counted.select("request_id", "target_pos", "email", "vendor", "product", "n_linked", "n_scored", "n_matching",
                          blame.alias("blame"))
