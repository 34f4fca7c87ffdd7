"""From raw documents to packed training windows, one stage after the other.

Every stage takes (spark, docs, data_dir) and returns a DataFrame; all but the last
return the columns of the documents table. ``run`` writes each stage's result before the
next one reads it, so a lost executor costs at most the work of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.llm import decontaminate, near_copies, packing, quality, repeated_lines
from vulnlake.llm.columns import put_back, scan, set_aside
from vulnlake.session import Scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects; without labels to learn from, all stay."""
    model = quality.learn_quality(docs, scan(spark, data_dir, "labels"))
    if not model.n_labels:
        return docs
    return put_back(quality.score_quality(set_aside(docs), model).filter("predicted = 1"), docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages that stand in an earlier document and count characters anew."""
    shorter = put_back(repeated_lines.drop_repeated_lines(set_aside(docs)), docs.columns)
    return shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def remove_leaked_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontaminate.drop_leaked(docs, scan(spark, data_dir, "benchmark"))


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training windows."""
    return packing.pack_documents(docs, packing.read_tokenizer())


STAGES = [
    ("quality", keep_good_documents),
    ("lines", remove_repeated_lines),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark", remove_leaked_benchmarks),
    ("packing", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; returns the packed windows."""
    scratch, docs = Scratch(spark, "pipeline"), scan(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.save(name, stage(spark, docs, data_dir))
    return docs
