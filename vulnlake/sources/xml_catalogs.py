"""The weakness and attack-pattern catalogues as published: one XML document each.

Elements are read with a row tag and an explicit schema, and no white space is trimmed. A
document is read by one task, which suits catalogues of some thousand entries. The results
have the columns of the ``weakness_entries`` and ``attack_patterns`` tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RICH_TEXT = "struct<_VALUE: string, p: array<string>>"
BLANK = r"(?U)^\s*$"


def read_elements(spark: SparkSession, path: str, tag: str, schema: str) -> DataFrame:
    """One row per ``tag`` element; a damaged document is an error."""
    return (spark.read.format("xml").schema(schema).option("rowTag", tag).option("mode", "FAILFAST")
            .option("ignoreSurroundingSpaces", "false").load(path))


def read_weaknesses(spark: SparkSession, path: str) -> DataFrame:
    """Weakness elements as id, name and description; what an element lacks is null."""
    rows = read_elements(spark, path, "Weakness", "_ID string, _Name string, Description string")
    return rows.select(F.col("_ID").alias("id"), F.col("_Name").alias("name"), F.col("Description").alias("description"))


def _rich_text(parsed: Column, plain: Column) -> Column:
    """Text or paragraphs. ``plain`` is the same element read as a string, which alone keeps blank text."""
    blank = plain.rlike(BLANK)
    return F.when(plain.isNotNull(), F.struct(
        F.when(blank, plain).otherwise(parsed["_VALUE"]).alias("text"), F.when(~blank, parsed["p"]).alias("paragraphs")))


def read_attack_patterns(spark: SparkSession, path: str) -> DataFrame:
    """Attack_Pattern elements; a missing list is null, an empty one is empty."""
    lists = "Prerequisites struct<Prerequisite: array<string>>, Related_Weaknesses struct<Related_Weakness: array<struct<_CWE_ID: string>>>"
    parsed = read_elements(spark, path, "Attack_Pattern",
                           f"_ID string, _Name string, Description {RICH_TEXT}, Mitigations struct<Mitigation: array<{RICH_TEXT}>>, {lists}")
    plain = read_elements(spark, path, "Attack_Pattern", "_ID string, Description string, Mitigations struct<Mitigation: array<string>>").select(
        F.col("_ID").alias("_key"), F.col("Description").alias("_text"), F.col("Mitigations.Mitigation").alias("_texts"))

    def entries(parent: str, child: str, kind: str) -> Column:
        return F.when(F.col(parent).isNotNull(), F.coalesce(F.col(f"{parent}.{child}"), F.array().cast(f"array<{kind}>")))

    mitigations = F.zip_with(F.coalesce("Mitigations.Mitigation", F.array()), F.coalesce("_texts", F.array()), _rich_text)
    return parsed.join(plain, F.col("_ID").eqNullSafe(F.col("_key"))).select(
        F.col("_ID").alias("id"), F.col("_Name").alias("name"), _rich_text(F.col("Description"), F.col("_text")).alias("description"),
        entries("Prerequisites", "Prerequisite", "string").alias("prerequisites"),
        F.when(F.col("Mitigations").isNotNull(), mitigations).alias("mitigations"),
        F.transform(F.coalesce("Related_Weaknesses.Related_Weakness", F.array()), lambda r: r["_CWE_ID"]).alias("related_weaknesses"))
