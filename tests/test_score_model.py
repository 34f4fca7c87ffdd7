from pyspark.sql import functions as F

from vulnlake.operators.score_model import estimate_scores, facts
from vulnlake.plans.scores import estimate_missing_scores

STATE = "cve_id string, description string, cvss double, published_date timestamp_ntz"


def test_estimates_follow_words_and_links(spark):
    """Made-up rows: 'remote' texts score 9, others 3, vendor acme adds 1."""
    rows = [(f"CVE-{i}", ("Remote" if i % 2 else "local") + f" flaw {i % 7}", 0.0 if i % 10 < 2 else (9.0 if i % 2 else 3.0) + (i % 3 == 0), None) for i in range(1500)]
    state = spark.createDataFrame(rows + [("CVE-x", None, None, None)], STATE)
    links = spark.createDataFrame([(f"CVE-{i}", "acme" if i % 3 == 0 else "zeta") for i in range(1500)], "id_cve string, vendor string")
    prepared = facts(state, links, spark.createDataFrame([], "id_cve string, id_cwe string"))
    found = {r.cve_id: r for r in estimate_scores(prepared).collect()}
    assert len(found) == 301 and found["CVE-x"].estimated_cvss is not None
    assert found["CVE-11"].estimated_cvss > found["CVE-10"].estimated_cvss + 2
    assert found["CVE-11"].model_error < 0.5 * found["CVE-11"].mean_error
    assert estimate_scores(prepared.filter(F.col("cvss") == 0)).count() == 0


def test_stored_scores(spark, sf001):
    found = estimate_missing_scores(spark, sf001).collect()
    assert found and all(0 <= r.estimated_cvss <= 10 and r.model_error <= 1.1 * r.mean_error for r in found)
