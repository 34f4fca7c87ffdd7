"""Estimated scores for CVEs that have none yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vulnlake.operators import score_model
from vulnlake.plans.context import browsing_catalog
from vulnlake.session import materialize


def estimate_missing_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """An estimated score for every unscored CVE, and how far such estimates are off on scored ones.

    Subscriptions compare an unscored CVE as 0, so it reaches no threshold; the stored scores
    stay as they are.
    """
    cat = browsing_catalog(spark, data_dir)
    return score_model.estimate_scores(materialize(score_model.facts(cat.state, cat.links, cat.cve_cwe), "facts"))
