"""Log probability of texts under a language model learned from the corpus.

Two sources are mixed word by word. A causal self-attention model predicts the subwords of
a word from those before it, so it knows the language, the style and how words are built.
The counts of all words of the corpus know the words themselves. Both are distributions over
the next word, so their mixture is one too.

Both learn from every training text. The attention model starts from one bounded run; then
tasks train side by side, each on its part of all windows, and their weights are averaged.

Frequent words are sent to every task with their count. All other words stay in a table,
which the words of the texts are joined with.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.llm.attention import BATCH, CONTEXT, SCORED, Attention, first_weights
from vulnlake.llm.columns import scan
from vulnlake.llm.hashing import LOWER, Known, SpanHashes, joined_bytes, small_batches, word_spans
from vulnlake.llm.packing import read_tokenizer
from vulnlake.llm.token_counts import byte_pieces
from vulnlake.session import Scratch

EARLIEST_PIECES, FREQUENT_CLASSES, SHARED_CLASSES = 512, 100, 27
SCORED_BATCH, WINDOW_BLOCK = 8, 1024
FREQUENT_WORDS, SLOT_BITS = 1 << 18, 20
TRAINED, WARM_STEPS = 25_000, 1_500
ATTENTION_PART = 0.6


class Splitter:
    """Greedy longest pieces of lower-cased words, each read with a space in front. 0 is the end of a text."""

    def __init__(self, definition: str):
        self.pieces = [p for p in byte_pieces(definition, EARLIEST_PIECES) if not any(65 <= b <= 90 for b in p)]
        nodes = {b"": 0}
        for piece in self.pieces:
            for i in range(1, len(piece) + 1):
                nodes.setdefault(piece[:i], len(nodes))
        self.after, self.piece = np.zeros((len(nodes), 256), np.int16), np.zeros(len(nodes), np.int16)
        for text, node in nodes.items():
            if text:
                self.after[nodes[text[:-1]], text[-1]] = node
        self.piece[[nodes[p] for p in self.pieces]] = np.arange(1, len(self.pieces) + 1)

    def split(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of all words one after the other, and the word of each."""
        size = end - start + 1
        stop = np.cumsum(size)
        first = stop - size
        place = np.arange(stop[-1] if len(stop) else 0)
        text = data[np.maximum(place + np.repeat(start - first - 1, size), 0)]
        text[first] = 32
        node = self.after[0, text]
        piece, length = self.piece[node], np.ones(len(text), np.int64)
        left = np.repeat(stop, size) - place
        depth = 1
        while len(place):
            going = left > depth
            place, left = place[going], left[going]
            node = self.after[node[going], text[place + depth]]
            going = node > 0
            place, left, node = place[going], left[going], node[going]
            depth += 1
            whole = self.piece[node] > 0
            piece[place[whole]], length[place[whole]] = self.piece[node[whole]], depth
        taken, at = np.zeros(len(text), bool), first
        while len(at):
            taken[at] = True
            at = at + length[at]
            going = at < stop
            at, stop = at[going], stop[going]
        taken = np.flatnonzero(taken)
        return piece[taken], np.searchsorted(first, taken, side="right") - 1


@functools.lru_cache(maxsize=1)
def _splitter(definition: str) -> Splitter:
    return Splitter(definition)


class Texts:
    """Tokens of a batch of texts: its words and an end for each text, which hashes to 0."""

    def __init__(self, texts: pa.Array, splitter: Splitter):
        data, bounds = joined_bytes(texts)
        data = LOWER[data]
        start, end, row = word_spans(data, bounds)
        pieces, word = splitter.split(data, start, end)
        n = len(texts)
        self.row = np.sort(np.concatenate([row, np.arange(n)]))
        self.hashes = np.zeros(len(self.row), np.uint64)
        self.hashes[np.arange(len(row)) + row] = SpanHashes(data).spans(start, end)
        piece_row = row[word]
        self.pieces, self.token = np.zeros(len(pieces) + n, np.int64), np.zeros(len(pieces) + n, np.int64)
        self.pieces[np.arange(len(pieces)) + piece_row] = pieces
        self.n_pieces = np.bincount(piece_row, minlength=n) + 1
        last = np.cumsum(self.n_pieces) - 1
        self.token[np.arange(len(pieces)) + piece_row] = word + piece_row
        self.token[last] = np.cumsum(np.bincount(self.row, minlength=n)) - 1
        self.first = last + 1 - self.n_pieces

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, place of the first predicted piece and first place after the text, for every window."""
        count = -(-self.n_pieces // SCORED)
        row = np.repeat(np.arange(len(count)), count)
        number = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        return row, self.first[row] + number * SCORED, (self.first + self.n_pieces)[row]

    def window_classes(self, classes: np.ndarray, row: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Rows of classes as :meth:`Attention.train` takes them."""
        place = start[:, None] + np.arange(-CONTEXT - 1, SCORED)
        inside = (place >= self.first[row][:, None]) & (place < stop[:, None])
        found = np.where(inside, classes[self.pieces[np.clip(place, 0, len(self.pieces) - 1)]], np.where(place < stop[:, None], 0, 255))
        return np.hstack([found, (start == self.first[row])[:, None]]).astype(np.uint8)


@dataclass
class LanguageModel:
    tokenizer: str
    classes: np.ndarray
    shares: np.ndarray
    attention: Attention
    words: DataFrame
    frequent: Known
    n_tokens: int
    n_distinct: int

    def word_chance(self, count):
        """Chance of a word by its count in the corpus; works on arrays and columns."""
        return (count + 0.1) / (self.n_tokens + 0.1 * (self.n_distinct + 1))


def _piece_classes(pairs: np.ndarray, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Class of each piece, log of its share of the class, and log-odds of each class after each other.

    Frequent pieces have a class of their own. Others share one with their neighbours in
    alphabetical order, so that each class is about as frequent.
    """
    counts = pairs.sum(0) + 0.1
    order = 1 + np.argsort(-counts[1:], kind="stable")
    classes = np.zeros(len(counts), np.int64)
    classes[order[:FREQUENT_CLASSES]] = np.arange(1, len(order[:FREQUENT_CLASSES]) + 1)
    rare = sorted(order[FREQUENT_CLASSES:], key=lambda i: pieces[i - 1])
    reach = np.cumsum(counts[rare])
    classes[rare] = FREQUENT_CLASSES + 1 + np.minimum(reach * SHARED_CLASSES // reach[-1], SHARED_CLASSES - 1).astype(np.int64) if rare else 0
    n = FREQUENT_CLASSES + SHARED_CLASSES + 1
    shares = np.log(counts / np.bincount(classes, counts, n)[classes])
    joint = np.zeros((n, n))
    np.add.at(joint, (classes[:, None], classes[None, :]), pairs)
    joint += 0.01 + joint.sum(0) / max(joint.sum(), 1)
    return classes, shares, np.log(joint / joint.sum(1, keepdims=True)).astype(np.float32)


def _averaged(windows: DataFrame, attention: Attention, steps: int | None, rate: float) -> Attention:
    """Train on each partition of ``windows`` (key, window) and average the weights by the number of windows."""
    names, sizes = list(attention.weights), [x.size for x in attention.weights.values()]

    def train(batches):
        rows = pa.Table.from_batches(batches, pa.schema([("key", pa.int64()), ("window", pa.binary())])).sort_by([("key", "ascending"), ("window", "ascending")])
        if len(rows):
            held = np.frombuffer(b"".join(rows["window"].to_pylist()), np.uint8).reshape(len(rows), -1)
            own = Attention(dict(attention.weights), attention.neighbours)
            own.train(held, steps or -(-len(held) // BATCH), rate)
            weights = np.concatenate([[1.0], *(own.weights[n].ravel() for n in names)]) * len(held)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(weights))), pa.array(weights)], names=["cell", "total"])

    found = windows.mapInArrow(train, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).orderBy("cell").toArrow()["total"].to_numpy()
    parts = np.split((found[1:] / found[0]).astype(np.float32), np.cumsum(sizes)[:-1])
    return Attention({n: p.reshape(attention.weights[n].shape) for n, p in zip(names, parts)}, attention.neighbours)


def learn_language(docs: DataFrame, tokenizer: str) -> LanguageModel:
    """Count all words and pairs of pieces of ``docs`` (text) and train the attention model."""
    scratch = Scratch(docs.sparkSession, "language-model")
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    texts = docs.select("text")

    def count(batches):
        splitter = _splitter(shared.value)
        n = len(splitter.pieces) + 1
        pairs = np.zeros(n * n, np.int64)
        for batch in small_batches(batches, "text", 1 << 20):
            found = Texts(batch.column("text"), splitter)
            before = np.concatenate([[0], found.pieces[:-1]])
            pairs += np.bincount(before * n + found.pieces, minlength=n * n)
            words, times = np.unique(found.hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.ones(len(words), bool)), pa.array(words.view(np.int64)), pa.array(times)], names=["word", "key", "n"])
        cell = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(np.zeros(len(cell), bool)), pa.array(cell), pa.array(pairs[cell])], names=["word", "key", "n"])

    counted = scratch.save("counts", texts.mapInArrow(count, "word boolean, key long, n long").groupBy("word", "key").agg(F.sum("n").alias("n")))
    words = counted.filter("word").select("key", "n")
    n_tokens, n_distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = words.orderBy(F.desc("n"), "key").limit(FREQUENT_WORDS).toArrow()
    frequent = Known(top["key"].to_numpy().view(np.uint64), top["n"].to_numpy(), SLOT_BITS)

    pieces = _splitter(tokenizer).pieces
    pairs, found = np.zeros((len(pieces) + 1)**2), counted.filter("not word").toArrow()
    pairs[found["key"].to_numpy()] = found["n"].to_numpy()
    classes, shares, neighbours = _piece_classes(pairs.reshape(len(pieces) + 1, -1), pieces)
    attention = Attention(first_weights(len(neighbours)), neighbours)

    def cut(batches):
        for batch in small_batches(batches, "text", 1 << 20):
            found = Texts(batch.column("text"), _splitter(shared.value))
            row, start, stop = found.windows()
            rows = found.window_classes(classes, row, start, stop)
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary())], names=["window"])

    # Copies of a text give the same windows; each is trained on once.
    windows = scratch.save("windows", texts.mapInArrow(cut, "window binary").distinct().select(F.xxhash64("window").alias("key"), "window"))
    n_windows = windows.count()
    if n_windows:
        attention = _averaged(windows.orderBy("key", "window").limit(TRAINED), attention, WARM_STEPS, 4e-3)
        attention = _averaged(windows.repartition(-(-n_windows // TRAINED), "key"), attention, None, 1e-3)
    scratch.drop("windows")
    return LanguageModel(tokenizer, classes, shares, attention, words, frequent, n_tokens, n_distinct)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Log10 probability of every row of ``docs`` (doc_id, text), all columns but the text kept.

    Whole texts are scored; a null, empty or blank one consists of its end alone. Adds n_tokens
    (words and one end), n_known (tokens seen in training), train_tokens, base_score (by word
    counts alone) and score. Columns of these names are replaced.
    """
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kept = [c for c in docs.columns if c not in ("text", *added)]
    shared = docs.sparkSession.sparkContext.broadcast((model.tokenizer, model.classes, model.shares, model.attention, model.frequent, float(model.word_chance(0)), float(model.word_chance(1) - model.word_chance(0))))

    def score(batches):
        tokenizer, classes, shares, attention, frequent, unseen, each = shared.value
        for batch in small_batches(batches, "text"):
            found = Texts(batch.column("text"), _splitter(tokenizer))
            row, start, stop = found.windows()
            logs = shares[found.pieces]
            for i in range(0, len(row), WINDOW_BLOCK):
                part = slice(i, i + WINDOW_BLOCK)
                window = found.window_classes(classes, row[part], start[part], stop[part])
                opening, inputs, targets = window[:, -1] == 1, window[:, :-2].astype(np.int64), window[:, CONTEXT + 1:-1].astype(np.int64)
                inside = targets != 255
                inputs[inputs == 255], targets[~inside] = 0, 0
                chances = np.concatenate([attention.log_chances(inputs[j:j + SCORED_BATCH], targets[j:j + SCORED_BATCH], opening[j:j + SCORED_BATCH])
                                          for j in range(0, len(window), SCORED_BATCH)])
                logs[(start[part, None] + np.arange(SCORED))[inside]] += chances[inside]
            attended = np.exp(np.bincount(found.token, logs, len(found.row)))
            known, times = frequent.find(found.hashes)
            counted = unseen + each * times
            mixed = np.log10(ATTENTION_PART * attended + (1 - ATTENTION_PART) * counted)
            sums = [np.bincount(found.row[known], x[known], len(batch)) for x in (np.log10(counted), mixed)]
            rest = np.concatenate([[0], np.cumsum(np.bincount(found.row[~known], minlength=len(batch)))]).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(rest), pa.array(x)) for x in (found.hashes[~known].view(np.int64), attended[~known])]
            n = np.bincount(found.row, minlength=len(batch))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(n), pa.array(n - np.diff(rest)), *map(pa.array, sums), *lists],
                                             names=["row", "n_tokens", "n_known", "base_score", "score", "rare", "attended"])

    rows = docs.select("text", F.struct(F.monotonically_increasing_id().alias("_row"), *kept).alias("row"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, n_tokens long, n_known long, base_score double, score double, rare array<long>, attended array<double>"
    scored = Scratch(docs.sparkSession, "text-scores").save("scored", rows.mapInArrow(score, schema))
    rare = scored.select(F.col("row._row").alias("_row"), F.explode(F.arrays_zip("rare", "attended")).alias("w")).select("_row", F.col("w.rare").alias("key"), F.col("w.attended").alias("attended"))
    seen = rare.join(model.words, "key", "left").withColumn("counted", model.word_chance(F.coalesce("n", F.lit(0))))
    mixed = F.log10(ATTENTION_PART * F.col("attended") + (1 - ATTENTION_PART) * F.col("counted"))
    more = seen.groupBy("_row").agg(F.count("n").alias("more_known"), F.sum(F.log10("counted")).alias("more_base"), F.sum(mixed).alias("more_score"))
    whole = scored.withColumn("_row", F.col("row._row")).join(more, "_row", "left")
    plus = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return whole.select(*[F.col("row")[c].alias(c) for c in kept], "n_tokens", plus("n_known", "more_known"), F.lit(model.n_tokens).cast("long").alias("train_tokens"),
                        plus("base_score", "more_base"), plus("score", "more_score"))


def held_out(doc_id: Column) -> Column:
    """A tenth of all documents, by a checksum of the id, that the model never learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0, F.lit(False))


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under the model learned from nine tenths of them."""
    docs = scan(spark, data_dir, "documents").select("doc_id", "text")
    model = learn_language(docs.filter(~held_out(F.col("doc_id"))), read_tokenizer())
    scored = score_texts(docs, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
