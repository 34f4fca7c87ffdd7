"""Answers many searches of several words at once, best matches first (BM25 scores).

Common words stand in nearly every text, so most searches match most texts. Such pairs are never
rows: texts and searches are cut into blocks, and each block of texts meets each block of searches
in one task, which scores them as a product of two matrices and returns only the best texts.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnlake.operators.name_search import WORD_CHARACTER
from vulnlake.session import materialize

# Blocks are scored inside tasks; their code is sent along, so workers need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOP_K = 10
# BM25 constants: the most a word's repeats can multiply its weight by, and how they and the length dampen it.
MOST, DAMPING, LENGTH_DAMPING = 2.2, 0.3, 0.9
DECIMALS = 6
# Texts and searches in a block, and texts scored at a time.
TEXT_BLOCK, SEARCH_BLOCK, SCORED = 20_000, 1000, 1000


def words(text: Column) -> Column:
    """All runs of letters and digits in lower case, repeats kept; none for a null text."""
    runs = F.regexp_extract_all(text, F.lit(f"({WORD_CHARACTER}+)"), F.lit(1))
    return F.coalesce(F.transform(runs, F.lower), F.array().cast("array<string>"))


def count_words(texts: DataFrame, known: DataFrame) -> DataFrame:
    """Per text: id, length in words, and ``counts``, how often each ``known`` word occurs (word, f)."""
    spread = (texts.select("id", words(F.col("text")).alias("_words"))
              .select("id", F.size("_words").alias("length"), F.explode_outer("_words").alias("word")))
    marked = spread.join(known.withColumn("_known", F.lit(True)), "word", "left")
    occurring = marked.groupBy("id", "length", F.when(F.col("_known"), F.col("word")).alias("word")).agg(F.count(F.lit(1)).alias("f"))
    held = F.collect_list(F.when(F.col("word").isNotNull(), F.struct("word", "f")))
    return occurring.groupBy("id", "length").agg(held.alias("counts"))


def _flat(lists: pa.ChunkedArray) -> tuple[np.ndarray, pa.StructArray]:
    """The elements of all lists with the row of each."""
    lists = lists.combine_chunks()
    return pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists)


def best_of_blocks(k: int, mean: float):
    """Scores a block of texts (id, length, counts) for a block of searches (search, terms) and keeps the ``k`` best of each."""
    def score(texts: pa.Table, searches: pa.Table) -> pa.Table:
        # Of equal scores the first one stays.
        texts = texts.sort_by([("id", "descending")])
        of, terms = _flat(searches["terms"])
        vocabulary = pc.unique(terms.field("word"))
        weights = np.zeros((len(vocabulary), len(searches)))
        weights[pc.index_in(terms.field("word"), vocabulary).to_numpy(), of] = terms.field("weight").to_numpy()
        row, held = _flat(texts["counts"])
        word = pc.index_in(held.field("word"), vocabulary)
        asked = pc.is_valid(word).to_numpy(zero_copy_only=False)
        row, word, f = row[asked], word.drop_null().to_numpy(), held.field("f").to_numpy()[asked]
        gain = MOST * f / (f + DAMPING + LENGTH_DAMPING * texts["length"].to_numpy()[row] / mean)
        best = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        least = np.full(len(searches), -1.0)
        for first in range(0, len(texts), SCORED):
            part = slice(*np.searchsorted(row, [first, first + SCORED]))
            gains = np.zeros((min(SCORED, len(texts) - first), len(vocabulary)))
            gains[row[part] - first, word[part]] = gain[part]
            scores = gains @ weights
            ranked = np.where(scores > 0, np.round(scores, DECIMALS), -1.0)
            if len(ranked) > k:
                enough = np.partition(ranked, -k, axis=0)[-k]
                ranked[ranked < enough] = -1.0
            text, search = np.nonzero(ranked > least)
            if not len(text):
                continue
            best = [np.concatenate(x) for x in zip(best, (search, text + first, scores[text, search]))]
            order = np.lexsort((best[1], -np.round(best[2], DECIMALS), best[0]))
            best = [x[order] for x in best]
            place = np.arange(len(order)) - np.searchsorted(best[0], best[0])
            best = [x[place < k] for x in best]
            full = place[place < k] == k - 1
            least[best[0][full]] = np.round(best[2][full], DECIMALS)
        return pa.table({"search": searches["search"].take(pa.array(best[0])), "id": texts["id"].take(pa.array(best[1])), "score": best[2]})
    return score


def ranked_search(texts: DataFrame, searches: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` best texts (id, text) of each distinct ``search``: search, pos, id, score.

    Case, punctuation and word order don't matter. Equal scores are ordered by id, descending.
    Searches and texts without a common word give no row.
    """
    asked = materialize(searches.select("search").distinct()
                        .select("search", F.explode(F.array_distinct(words(F.col("search")))).alias("word")), "searches")
    known = materialize(asked.select("word").distinct(), "search-words")
    counted = materialize(count_words(texts, known), "word-counts")
    total, mean = counted.agg(F.count(F.lit(1)), F.avg("length")).first()

    spread = counted.select(F.explode("counts.word").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("texts"))
    weight = F.log(1 + (F.lit(total) - F.col("texts") + 0.5) / (F.col("texts") + 0.5))
    terms = materialize(asked.join(spread, "word").groupBy("search").agg(F.collect_list(F.struct("word", weight.alias("weight"))).alias("terms")), "search-terms")
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text_blocks, search_blocks = max(tasks, -(-total // TEXT_BLOCK)), max(1, -(-terms.count() // SEARCH_BLOCK))

    def dealt(rows: DataFrame, own: str, key: str, blocks: int, other: str, others: int) -> DataFrame:
        placed = rows.withColumn(own, F.pmod(F.xxhash64(key), F.lit(blocks)))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))).repartition(text_blocks, "i", "j")

    left = dealt(counted.filter(F.size("counts") > 0), "i", "id", text_blocks, "j", search_blocks).select("i", "j", "id", "length", "counts")
    right = dealt(terms, "j", "search", search_blocks, "i", text_blocks).select("i", "j", "search", "terms")
    result = f"search string, id {texts.schema['id'].dataType.simpleString()}, score double"
    scored = left.groupBy("i", "j").cogroup(right.groupBy("i", "j")).applyInArrow(best_of_blocks(k, mean or 1.0), result)
    rounded = scored.withColumn("score", F.round("score", DECIMALS))
    order = Window.partitionBy("search").orderBy(F.desc("score"), F.desc("id"))
    return rounded.withColumn("pos", F.row_number().over(order)).filter(F.col("pos") <= k).select("search", "pos", "id", "score")
