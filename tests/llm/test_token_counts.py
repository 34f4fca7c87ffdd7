import random

from vulnlake.llm.packing import read_tokenizer
from vulnlake.llm.token_counts import PieceCounter, byte_pieces, count_tokens


def greedy(word, pieces, longest):
    count = at = 0
    while at < len(word):
        at += next(n for n in range(min(longest, len(word) - at), 0, -1) if word[at:at + n] in pieces)
        count += 1
    return count


def test_small_vocabularies_match_greedy_search():
    r = random.Random(1)
    for _ in range(60):
        pieces = {bytes(r.choice(b"abc") for _ in range(r.randint(2, 7))) for _ in range(r.randint(0, 25))} | {bytes([b]) for b in range(256)}
        counter = PieceCounter(sorted(pieces))
        for _ in range(40):
            word = bytes(r.choice(b"abc") for _ in range(r.randint(0, 20)))
            assert counter.count_one(word) == greedy(word, pieces, 8)


def test_documents_match_greedy_search(spark):
    r = random.Random(2)
    pieces = set(byte_pieces(read_tokenizer()))
    longest = max(map(len, pieces))
    word = lambda: "".join(r.choice(["th", "er", "ing", "é", "x", "tion", "日", "9"]) for _ in range(r.randint(1, 9)))
    texts = [None, "", " \n\t", "a" * 5000, "one", "x" * 64 + " " + "x" * 65] + [" ".join(word() for _ in range(r.randint(1, 300))) for _ in range(40)]
    rows = [(i % 30 or None, t, 0) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    words = lambda t: [w.encode() for w in (t or "").split()]
    want = sorted((i or 0, len(words(t)), sum(greedy(b" " + w, pieces, longest) for w in words(t))) for i, t, _ in rows)
    assert sorted((r.doc_id or 0, r.n_words, r.n_tokens) for r in count_tokens(frame, read_tokenizer()).collect()) == want
    assert count_tokens(frame.limit(0), read_tokenizer()).count() == 0
