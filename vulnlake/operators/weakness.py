"""The weakness (CWE) and attack-pattern (CAPEC) catalogues and their links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.operators.sizing import hinted

# Placeholder weaknesses the feeds use for "other" and "no information": (cwe_id, name, description).
PLACEHOLDER_CWES = [
    ("NVD-CWE-Other", "NVD-CWE-Other", "NVD's other CWE"),
    ("NVD-CWE-noinfo", "NVD-CWE-noinfo", "NVD's no info CWE"),
]
MISSING_LIST = "no"


def read_cwe_catalog(entries: DataFrame) -> DataFrame:
    """Complete entries as (``CWE-``+id, name, description) plus the two placeholders.

    Entries with a null name or description are skipped; text is unchanged.
    If an id occurs twice the first stored row wins.
    """
    spark: SparkSession = entries.sparkSession
    complete = (entries.filter(F.col("name").isNotNull() & F.col("description").isNotNull())
                .select(F.concat(F.lit("CWE-"), "id").alias("cwe_id"), "name", "description",
                        F.monotonically_increasing_id().alias("_order")))
    unique = (complete.groupBy("cwe_id")
              .agg(F.min_by(F.struct("name", "description"), "_order").alias("_r"))
              .select("cwe_id", "_r.name", "_r.description"))
    placeholders = spark.createDataFrame(PLACEHOLDER_CWES, "cwe_id string, name string, description string")
    return unique.unionByName(placeholders.join(unique.select("cwe_id"), "cwe_id", "left_anti"))


def rich_text(value: Column) -> Column:
    """A rich text: its non-empty paragraphs joined by one space when it has a
    paragraph list, otherwise its plain text."""
    paragraphs = value.getField("paragraphs")
    kept = F.filter(paragraphs, lambda p: p.isNotNull() & (p != ""))
    return F.when(paragraphs.isNotNull(), F.array_join(kept, " ")).otherwise(value.getField("text"))


def read_capec_catalog(patterns: DataFrame) -> DataFrame:
    """(``CAPEC-``+id, name, description, prerequisites, mitigations) per pattern.

    Lists are always arrays: a missing list becomes ``['no']``; mitigations
    that flatten to nothing are dropped. Rows with a null id, name or
    description are skipped. ``related_weaknesses`` is kept for the links.
    """
    mitigations = F.filter(F.transform(F.col("mitigations"), rich_text),
                           lambda m: m.isNotNull() & (m != ""))
    return (patterns
            .select(F.concat(F.lit("CAPEC-"), "id").alias("capec_id"), "name",
                    rich_text(F.col("description")).alias("description"),
                    F.coalesce("prerequisites", F.array(F.lit(MISSING_LIST))).alias("prerequisites"),
                    F.when(F.col("mitigations").isNull(), F.array(F.lit(MISSING_LIST)))
                    .otherwise(mitigations).alias("mitigations"),
                    "related_weaknesses")
            .filter(F.col("capec_id").isNotNull() & F.col("name").isNotNull() & F.col("description").isNotNull()))


def capec_table(capec_rows: DataFrame) -> DataFrame:
    return capec_rows.drop("related_weaknesses")


def extract_cwe_capec(capec_rows: DataFrame, cwe: DataFrame, small: bool = True) -> DataFrame:
    """One (id_cwe, id_capec) per related weakness, repeats kept, only for known CWEs.

    The CWE ids are broadcast when ``small`` (the checked catalogue size) holds.
    """
    links = (capec_rows.select(F.explode("related_weaknesses").alias("_w"), F.col("capec_id").alias("id_capec"))
             .select(F.concat(F.lit("CWE-"), "_w").alias("id_cwe"), "id_capec"))
    known = cwe.select(F.col("cwe_id").alias("id_cwe"))
    return links.join(hinted(known, small), "id_cwe", "left_semi")
