"""Greedy word-piece counts from a linear longest-match automaton.

The vocabulary is a trie. Where a word can't be followed further, a failure link leads to
the state of what remains after the longest pieces have been taken off, and the number of
those pieces is stored with the link. A word's count is the sum along its way, so no piece
is ever built and no byte is read twice. Distinct words of a batch step through the
automaton together, one byte at a time.
"""

from __future__ import annotations

import functools
import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vulnlake.llm.columns import scan
from vulnlake.llm.hashing import SpanHashes, joined_bytes, small_batches, word_spans
from vulnlake.llm.packing import read_tokenizer

LONG_WORD = 64


def byte_pieces(definition: str, earliest: int | None = None) -> list[bytes]:
    """The pieces of a byte-level tokenizer definition as bytes, and all single bytes.

    ``earliest`` keeps only the pieces with smaller ids, a coarser vocabulary of the same tokenizer.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    vocabulary = json.loads(definition)["model"]["vocab"].items()
    pieces = (p for p, i in vocabulary if (earliest is None or i < earliest) and all(c in byte_of for c in p))
    return sorted({bytes(byte_of[c] for c in p) for p in pieces} | {bytes([b]) for b in range(256)})


class PieceCounter:
    """Counts of greedy longest-match pieces. ``pieces`` must hold every single byte."""

    def __init__(self, pieces: list[bytes]):
        children, ends = [{}], [False]
        for piece in pieces:
            at = 0
            for byte in piece:
                if byte not in children[at]:
                    children[at][byte] = len(children)
                    children.append({})
                    ends.append(False)
                at = children[at][byte]
            ends[at] = True
        link, popped, rest = [0] * len(children), [0] * len(children), [0] * len(children)
        level = [0]
        while level:
            below = []
            for parent in level:
                for byte, node in children[parent].items():
                    below.append(node)
                    if ends[node]:
                        popped[node] = rest[node] = 1
                        continue
                    at, count = link[parent], popped[parent]
                    while byte not in children[at]:
                        at, count = link[at], count + popped[at]
                    link[node], popped[node] = children[at][byte], count
                    rest[node] = count + rest[link[node]]
            level = below
        self.children, self.link, self.popped, self.rest = children, np.array(link), np.array(popped), np.array(rest)
        inner = [i for i, c in enumerate(children) if c]
        self.table_row = np.zeros(len(children), np.int64)
        self.table_row[inner] = np.arange(1, len(inner) + 1)
        self.table = np.full((len(inner) + 1, 256), -1, np.int32)
        for i, node in enumerate(inner, 1):
            self.table[i, list(children[node])] = list(children[node].values())

    def count_one(self, word: bytes) -> int:
        at = total = 0
        for byte in word:
            while byte not in self.children[at]:
                total += int(self.popped[at])
                at = int(self.link[at])
            at = self.children[at][byte]
        return total + int(self.rest[at])

    def count(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, lead: int = 32) -> np.ndarray:
        """Pieces of every span of ``data``, each read with the byte ``lead`` in front."""
        size = end - start
        state, total = np.full(len(start), self.table[self.table_row[0], lead], np.int64), np.zeros(len(start), np.int64)
        active = np.flatnonzero(size <= LONG_WORD)
        active = active[np.argsort(-size[active], kind="stable")]
        for step in range(int(size[active].max(initial=0))):
            active = active[:np.searchsorted(-size[active], -step, side="left")]
            byte = data[start[active] + step]
            after = self.table[self.table_row[state[active]], byte].astype(np.int64)
            while len(stuck := np.flatnonzero(after < 0)):
                words = active[stuck]
                total[words] += self.popped[state[words]]
                state[words] = self.link[state[words]]
                after[stuck] = self.table[self.table_row[state[words]], byte[stuck]]
            state[active] = after
        total += self.rest[state]
        for i in np.flatnonzero(size > LONG_WORD):
            total[i] = self.count_one(bytes([lead]) + data[start[i]:end[i]].tobytes())
        return total


@functools.lru_cache(maxsize=1)
def _counter(definition: str) -> PieceCounter:
    return PieceCounter(byte_pieces(definition))


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Number of words and of greedy word pieces of every row of ``docs`` (doc_id, text).

    Words end at ASCII white space and are read with a space in front, as the vocabulary
    of ``tokenizer`` (the JSON definition of a byte-level tokenizer) writes them. Null,
    empty and blank texts have none. Rows come back as they are, also repeated ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def count(batches):
        counter = _counter(shared.value)
        for batch in small_batches(batches, "text", 1 << 22):
            data, bounds = joined_bytes(batch.column("text"))
            start, end, row = word_spans(data, bounds)
            _, first, which = np.unique(SpanHashes(data).spans(start, end), return_index=True, return_inverse=True)
            tokens = counter.count(data, start[first], end[first])[which]
            sums = np.bincount(row, tokens, len(batch)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(np.bincount(row, minlength=len(batch))), pa.array(sums)],
                                             names=["doc_id", "n_words", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and token counts of every document."""
    return count_tokens(scan(spark, data_dir, "documents"), read_tokenizer())
