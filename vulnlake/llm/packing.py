"""Packing tokenised documents into training windows by multiway differencing.

A document's tokens are cut into full windows and a rest. The rests of about a
thousand documents at a time are spread over windows by Karmarkar-Karp differencing:
two partial partitions are merged again and again so that the fullest window of one
meets the emptiest of the other, which leaves near-equal windows. There are as many
windows as the tokens need; one more is opened whenever their capacity is exceeded.
What stands above the capacity of a single window is cut off and moved to windows with
room, so less than one window of padding is left for each group of rests.

Every task packs the documents it reads, in bounded groups and without a shuffle.
"""

from __future__ import annotations

import heapq
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.llm.columns import scan
from vulnlake.llm.hashing import GAP, SpanHashes, joined_bytes, small_batches

PIECE = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
GROUP_WINDOWS = 512


class WordCacheEncoder:
    """Token ids of many texts, running the tokenizer once for each distinct word.

    The vocabulary's split rule always cuts before a space that stands before a
    visible character, so such pieces can be encoded on their own. Texts that hold one of
    the tokens added to the vocabulary, such as an end mark, are encoded whole.
    """

    MOST_WORDS = 1_500_000

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        size = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            size[i] = len(token)
        self.token_bytes = size
        self.joins = ~GAP
        self.joins[[0xC2, 0xE1, 0xE2, 0xE3]] = False
        self._forget()

    def _forget(self) -> None:
        self.words, self.first, self.count = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _learn(self, data: np.ndarray, words: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        spaced = (data[start] == 32) & self.joins[data[np.minimum(start + 1, len(data) - 1)]] & (end - start > 1)
        text = data.tobytes()
        joined = b"".join(text[a:b] for a, b in zip(start[spaced], end[spaced]))
        ids = np.array(self.tokenizer.encode_batch_fast([joined.decode()], add_special_tokens=False)[0].ids, np.uint32)
        last = np.cumsum(self.token_bytes[ids])
        ends = np.searchsorted(last, np.cumsum((end - start)[spaced])) + 1
        single = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(
            [text[a:b].decode() for a, b in zip(start[~spaced], end[~spaced])], add_special_tokens=False)]
        count = np.empty(len(words), np.int64)
        count[spaced], count[~spaced] = np.diff(ends, prepend=0), [len(x) for x in single]
        order = np.concatenate([np.flatnonzero(spaced), np.flatnonzero(~spaced)])
        first = np.empty(len(words), np.int64)
        first[order] = len(self.ids) + np.cumsum(count[order]) - count[order]
        self.ids = np.concatenate([self.ids, ids, *single])
        words, first, count = (np.concatenate(x) for x in ((self.words, words), (self.first, first), (self.count, count)))
        by_word = np.argsort(words)
        self.words, self.first, self.count = words[by_word], first[by_word], count[by_word]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and the bounds of each text."""
        texts = texts.fill_null("")
        marked = np.zeros(len(texts), bool)
        for token in self.added:
            marked |= pa.compute.match_substring(texts, token).to_numpy(zero_copy_only=False)
        if not marked.any():
            return self._encode_words(texts)
        ids, bounds = self._encode_words(pa.compute.if_else(pa.array(marked), "", texts))
        whole = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts.filter(pa.array(marked)).to_pylist(), add_special_tokens=False)]
        count = np.zeros(len(texts), np.int64)
        count[marked] = [len(x) for x in whole]
        ids = np.insert(ids, np.repeat(bounds[:-1], count), np.concatenate(whole))
        return ids, bounds + np.append(0, np.cumsum(count))

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = joined_bytes(texts)
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        cuts = np.zeros(len(data) + 1, bool)
        cuts[:-2] = (data[:-1] == 32) & self.joins[data[1:]]
        cuts[bounds] = True
        cuts = np.flatnonzero(cuts)
        start, end = cuts[:-1], cuts[1:]
        hashes = SpanHashes(data).spans(start, end)
        if len(self.words) > self.MOST_WORDS:
            self._forget()
        words, at = np.unique(hashes, return_index=True)
        new = ~np.isin(words, self.words, assume_unique=True)
        if new.any():
            self._learn(data, words[new], start[at[new]], end[at[new]])
        known = np.searchsorted(self.words, hashes)
        count = self.count[known]
        total = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.repeat(self.first[known] - total[:-1], count) + np.arange(total[-1])]
        return ids, total[np.searchsorted(start, bounds)]


def spread(lengths: np.ndarray, windows: int) -> np.ndarray:
    """The window of each length, by largest-difference-first merging of partial partitions."""
    if not len(lengths):
        return np.empty(0, np.int64)
    nodes, heap = [], []
    for i, length in enumerate(lengths.tolist()):
        sums = np.zeros(windows, np.int64)
        sums[0] = length
        nodes.append(i)
        heap.append((-length, i, sums))
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, a, high), (_, b, low) = heapq.heappop(heap), heapq.heappop(heap)
        sums = high + low[::-1]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order] - sums[order[-1]]
        nodes.append((a, b, order))
        heapq.heappush(heap, (-int(sums[0]), len(nodes) - 1, sums))
    window, todo = np.empty(len(lengths), np.int64), [(heap[0][1], np.arange(windows))]
    while todo:
        at, places = todo.pop()
        if isinstance(nodes[at], int):
            window[nodes[at]] = places[0]
            continue
        a, b, order = nodes[at]
        back = np.empty(windows, np.int64)
        back[order] = places
        todo += [(a, back), (b, back[::-1])]
    return window


def fill(lengths: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Windows of (item, start, length) that hold every item, cut where a window would exceed ``capacity``."""
    windows = max(1, -(-sum(lengths) // capacity))
    held = [[] for _ in range(windows)]
    for item, window in enumerate(spread(np.array(lengths, np.int64), windows)):
        held[window].append((item, 0, lengths[item]))
    used = [sum(p[2] for p in w) for w in held]
    room = [i for i in range(windows) if used[i] < capacity]
    for i in range(windows):
        while used[i] > capacity:
            to = room[-1]
            item, start, length = held[i].pop()
            moved = min(length, used[i] - capacity, capacity - used[to])
            if moved < length:
                held[i].append((item, start, length - moved))
            held[to].append((item, start + length - moved, moved))
            used[i], used[to] = used[i] - moved, used[to] + moved
            if used[to] == capacity:
                room.pop()
    return [w for w in held if w]


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 2048) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, text) into windows of at most ``capacity`` tokens.

    ``tokenizer`` is the definition (JSON text) of a byte-level BPE tokenizer; ``end_id``
    closes every document, so a null or empty text is one token. Returns a row for each
    piece: doc_id, start (tokens of the document before it), length, ids (little-endian
    unsigned 32-bit), doc_tokens, sequence_id and offset in that window. Each input row is
    packed on its own, also where ids repeat or are null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def pack(batches):
        encoder, partition, made = WordCacheEncoder(shared.value), TaskContext.get().partitionId(), 0
        rests, waiting = [], 0

        def table(rows):
            columns = list(zip(*rows))
            return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if i == 3 else pa.int64()) for i, c in enumerate(columns)],
                                              names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        def packed_rests():
            nonlocal made, rests, waiting
            rows = []
            for window in fill([len(r[2]) for r in rests], capacity):
                offset = 0
                for item, start, length in window:
                    doc_id, before, ids, total = rests[item]
                    rows.append((doc_id, before + start, length, ids[start:start + length].tobytes(), total, (partition << 32) + made, offset))
                    offset += length
                made += 1
            rests, waiting = [], 0
            return table(rows)

        for batch in small_batches(batches, "text", 1 << 22):
            ids, bounds = encoder.encode(batch.column("text"))
            rows = []
            for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                tokens = np.append(ids[bounds[i]:bounds[i + 1]], np.uint32(end_id))
                whole = len(tokens) // capacity * capacity
                for start in range(0, whole, capacity):
                    rows.append((doc_id, start, capacity, tokens[start:start + capacity].tobytes(), len(tokens), (partition << 32) + made, 0))
                    made += 1
                if whole < len(tokens):
                    rests.append((doc_id, whole, tokens[whole:].copy(), len(tokens)))
                    waiting += len(tokens) - whole
                    if waiting >= GROUP_WINDOWS * capacity:
                        yield packed_rests()
            if rows:
                yield table(rows)
        if rests:
            yield packed_rests()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, PIECE)


def read_tokenizer(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer definition from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed windows, with a checksum of its ids."""
    pieces = pack_documents(scan(spark, data_dir, "documents"), read_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
