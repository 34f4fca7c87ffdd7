"""Scores estimated from descriptions, links and dates, by a regression learned in Spark."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnlake.operators.name_search import plain, words

FEATURES = 4096
#: Strengths of the penalty on weights, of which the best on a tenth of the scored CVEs is used.
PENALTIES = (1.0, 10.0, 100.0)


def facts(state: DataFrame, links: DataFrame, weaknesses: DataFrame) -> DataFrame:
    """cve_id, cvss and ``facts``: the words of the description, with vendors, weaknesses and the year as marked words.

    Nothing that belongs to a score is used. At most 50 vendors and weaknesses of a CVE count.
    """
    def marked(mark: str, value: Column) -> Column:
        return F.concat(F.lit(mark), value)

    named = links.select(F.col("id_cve").alias("cve_id"), marked("vendor:", F.col("vendor")).alias("_f")).unionByName(
        weaknesses.select(F.col("id_cve").alias("cve_id"), marked("weakness:", F.col("id_cwe")).alias("_f"))).distinct()
    linked = named.groupBy("cve_id").agg(F.slice(F.array_sort(F.collect_list("_f")), 1, 50).alias("_linked"))
    none = F.array().cast("array<string>")
    year = F.array_compact(F.array(marked("year:", F.year("published_date").cast("string"))))
    text = F.coalesce(words(plain(F.col("description"))), none)
    return state.join(linked, "cve_id", "left").select("cve_id", "cvss", F.concat(text, F.coalesce("_linked", none), year).alias("facts"))


def tenth(cve_id: Column) -> Column:
    """One of ten parts of all CVEs, 0 to 9, by a checksum of the id."""
    return F.crc32(cve_id.cast("binary")) % 10


def estimate_scores(rows: DataFrame) -> DataFrame:
    """Estimated score of each unscored row of :func:`facts` (score 0 or null), with the errors on held-out CVEs.

    Two tenths of the scored CVEs are held out, another one chooses the penalty.
    ``model_error`` is the mean absolute error of the estimates, ``mean_error`` that of always
    giving the mean score. Estimates lie between 0 and 10. Without both learned and held-out
    scores the result is empty.
    """
    known = F.coalesce(F.col("cvss") > 0, F.lit(False))
    hashed = HashingTF(inputCol="facts", outputCol="features", numFeatures=FEATURES, binary=True).transform(rows)
    part = tenth(F.col("cve_id"))
    learned, tried, judged = (hashed.filter(known & p) for p in (part > 2, part == 2, part < 2))
    empty = rows.limit(0).select("cve_id", *[F.lit(0.0).alias(c) for c in ("estimated_cvss", "model_error", "mean_error")])
    mean = learned.agg(F.avg("cvss")).first()[0]
    if mean is None or judged.isEmpty():
        return empty
    estimate = F.greatest(F.lit(0.0), F.least(F.lit(10.0), F.col("prediction")))

    def error(rows: DataFrame, guess: Column) -> float:
        return rows.agg(F.coalesce(F.avg(F.abs(guess - F.col("cvss"))), F.lit(0.0))).first()[0]

    # The quasi-Newton solver needs no matrix of all pairs of features.
    models = [LinearRegression(labelCol="cvss", regParam=p, elasticNetParam=0.0, maxIter=20, solver="l-bfgs").fit(learned) for p in PENALTIES]
    model = min(models, key=lambda m: error(m.transform(tried), estimate))
    errors = error(model.transform(judged), estimate), error(judged, F.lit(mean))
    return model.transform(hashed.filter(~known)).select(
        "cve_id", estimate.alias("estimated_cvss"), F.lit(errors[0]).alias("model_error"), F.lit(errors[1]).alias("mean_error"))
