"""Text quality scores from a generalised additive model with pairwise interactions.

A document's score is the logistic of a sum of table entries: one table for each
feature and one for each chosen pair of features. The tables are learned by boosting
very small trees over binned features, one feature after the other in turn, then the
pairs that explain most of what is left. Scoring bins the features of a batch and adds
up table entries, so every score can be read off its tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vulnlake.llm.columns import scan
from vulnlake.llm.hashing import LOWER, SpanHashes, first_in_row, joined_bytes, small_batches, word_spans

FEATURES = ["words", "word_length", "distinct_words", "repeated_neighbours", "upper_case", "digits", "stops", "marks", "lines"]
GROUPS = {"upper_case": range(65, 91), "digits": range(48, 58), "stops": b".,;:?'\"()-", "marks": b"!#$%&*+/<=>@[\\]^_`{|}~", "lines": b"\n"}
BINS, PAIR_BINS = 32, 8


def features(texts: pa.Array) -> np.ndarray:
    """One row of features for each text; all zero for a text without words."""
    data, bounds = joined_bytes(texts)
    start, end, row = word_spans(data, bounds)
    words = np.bincount(row, minlength=len(texts))
    hashes = SpanHashes(LOWER[data]).spans(start, end)
    per_word = lambda x: x / np.maximum(words, 1)
    out = {"words": np.log1p(words), "word_length": per_word(np.bincount(row, end - start, len(texts))),
           "distinct_words": np.bincount(row[first_in_row(row, hashes)], minlength=len(texts)) / np.maximum(words, 1) ** 0.9}
    same = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    out["repeated_neighbours"] = per_word(np.bincount(row[1:][same], minlength=len(texts)))
    for name, group in GROUPS.items():
        member = np.zeros(256, np.int64)
        member[list(group)] = 1
        out[name] = per_word(np.diff(np.concatenate([[0], np.cumsum(member[data])])[bounds]))
    return np.stack([out[f] * (words > 0) for f in FEATURES], axis=1)


def _leaf(gradient, weight):
    return gradient / (weight + 1.0)


def _gain(gradient, weight):
    return gradient * _leaf(gradient, weight)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Values per bin of a tree of up to four leaves over one binned feature."""
    if depth and len(gradient) > 1:
        left = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        cut = int(np.argmax(_gain(*left) + _gain(gradient.sum() - left[0], weight.sum() - left[1]))) + 1
        return np.concatenate([_tree(gradient[:cut], weight[:cut], depth - 1), _tree(gradient[cut:], weight[cut:], depth - 1)])
    return np.full(len(gradient), _leaf(gradient.sum(), weight.sum()))


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Values per cell, and gain, of the best cut of a pair's grid into four quadrants."""
    total = [np.pad(x, ((1, 0), (1, 0))).cumsum(0).cumsum(1) for x in (gradient, weight)]
    inner = np.s_[1:-1, 1:-1]
    quadrants = [[t[inner], t[1:-1, -1:] - t[inner], t[-1:, 1:-1] - t[inner], t[-1, -1] - t[1:-1, -1:] - t[-1:, 1:-1] + t[inner]] for t in total]
    gains = sum(_gain(g, w) for g, w in zip(*quadrants))
    i, j = np.unravel_index(np.argmax(gains), gains.shape)
    a, b, c, d = (_leaf(g[i, j], w[i, j]) for g, w in zip(*quadrants))
    values = np.empty(gradient.shape)
    values[:i + 1, :j + 1], values[:i + 1, j + 1:], values[i + 1:, :j + 1], values[i + 1:, j + 1:] = a, b, c, d
    return values, float(gains[i, j])


@dataclass
class QualityModel:
    base: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pair_edges: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]
    n_labels: int

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for i, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, x[:, i], side="right")]
        for (i, j), table in self.pairs.items():
            total += table[tuple(np.searchsorted(self.pair_edges[k], x[:, k], side="right") for k in (i, j))]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.15, n_pairs: int = 4) -> QualityModel:
    """Learn the tables from features and 0/1 labels; without labels every score is one half."""
    base = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    cuts = lambda n: [np.unique(np.quantile(x[:, i], np.linspace(0, 1, n + 1)[1:-1])) if len(x) else np.empty(0) for i in range(len(FEATURES))]
    model = QualityModel(base, cuts(BINS), np.zeros((len(FEATURES), BINS)), cuts(PAIR_BINS), {}, len(y))
    bins = [np.searchsorted(e, x[:, i], side="right") for i, e in enumerate(model.edges)]
    total = np.full(len(y), base)

    def slopes(cell, size):
        p = 1 / (1 + np.exp(-total))
        return np.bincount(cell, y - p, size), np.bincount(cell, p * (1 - p), size)

    for _ in range(rounds if len(y) else 0):
        for i, cell in enumerate(bins):
            step = rate * _tree(*slopes(cell, BINS))
            model.tables[i] += step
            total += step[cell]
    coarse = [np.searchsorted(e, x[:, i], side="right") for i, e in enumerate(model.pair_edges)]
    cells = {(i, j): coarse[i] * PAIR_BINS + coarse[j] for i, j in combinations(range(len(FEATURES)), 2)}
    grid = lambda pair: [s.reshape(PAIR_BINS, PAIR_BINS) for s in slopes(cells[pair], PAIR_BINS**2)]
    chosen = sorted(cells, key=lambda pair: -_pair_tree(*grid(pair))[1])[:n_pairs if len(y) else 0]
    model.pairs.update({pair: np.zeros((PAIR_BINS, PAIR_BINS)) for pair in chosen})
    for _ in range(rounds // 3):
        for pair in chosen:
            step = rate * _pair_tree(*grid(pair))[0]
            model.pairs[pair] += step
            total += step.ravel()[cells[pair]]
    return model


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by a checksum of the id, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame, max_labels: int = 20_000) -> QualityModel:
    """Fit the model on at most ``max_labels`` labelled documents outside the held-out quarter.

    The sample is the rows with the smallest hashed ids, so it is the same in every run.
    """
    usable = labels.filter(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
    sample = usable.groupBy("doc_id").agg(F.max("quality").cast("double").alias("quality")).orderBy(F.xxhash64("doc_id")).limit(max_labels)
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def measure(batches):
        for batch in small_batches(batches, "text"):
            x = features(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.FixedSizeListArray.from_arrays(x.ravel(), len(FEATURES)).cast(pa.list_(pa.float64()))], names=["quality", "x"])

    rows = labelled.mapInArrow(measure, "quality double, x array<double>").toArrow().to_pydict()
    order = sorted(range(len(rows["x"])), key=lambda i: (rows["x"][i], rows["quality"][i]))
    return fit(np.array([rows["x"][i] for i in order]).reshape(-1, len(FEATURES)), np.array([rows["quality"][i] for i in order]))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.7) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to every row of ``docs``.

    Whole texts are scored; null, empty and blank texts share one score. Columns of the
    same names are replaced.
    """
    docs = docs.drop("score", "predicted")

    def add_scores(batches):
        for batch in small_batches(batches, "text"):
            score = model.score(features(batch.column("text")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                                             names=[*batch.schema.names, "score", "predicted"])

    return docs.mapInArrow(add_scores, T.StructType([*docs.schema, T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())]))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    docs = scan(spark, data_dir, "documents").select("doc_id", "text")
    model = learn_quality(docs, scan(spark, data_dir, "labels"))
    return score_quality(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
