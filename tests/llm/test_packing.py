import random

import numpy as np
from tokenizers import Tokenizer

from vulnlake.llm.packing import fill, pack_documents, read_tokenizer, spread


def test_differencing_balances_small_items():
    r = random.Random(1)
    lengths = np.array([r.randint(1, 200) for _ in range(400)])
    sums = np.bincount(spread(lengths, 20), lengths, 20)
    assert sums.max() - sums.min() <= 2


def test_windows_hold_everything_once():
    r = random.Random(2)
    for n in (0, 1, 2, 7, 300):
        lengths = [r.randint(1, 2047) for _ in range(n)]
        windows = fill(lengths, 2048)
        assert all(sum(p[2] for p in w) <= 2048 for w in windows)
        assert len(windows) == -(-sum(lengths) // 2048)
        cells = sorted((i, t) for w in windows for i, s, size in w for t in range(s, s + size))
        assert cells == [(i, t) for i, size in enumerate(lengths) for t in range(size)]


def test_packed_ids_round_trip(spark):
    r = random.Random(4)
    odd = ["", None, " ", "  a  b ", "a\n b\n\n c \n", "x  y  z　 w", "it's  1234 <|endoftext|> ok!!", " été naïve", "日本 語\U0001f600 \U0001f600", "end ", "end \n", "\t x", "<|endoftext|>", "a<|endoftext|><|endoftext|> b"]
    texts = odd + [" ".join(r.choice(["the", "Foo,", "bär", "12", "\n", "..."]) for _ in range(r.randint(1, 3000))) for _ in range(80)]
    rows = [(i if i % 9 else None, t) for i, t in enumerate(texts)] + [(1, "again"), (1, "again")]
    plain = Tokenizer.from_str(read_tokenizer())
    want = sorted((-1 if i is None else i, plain.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in rows)
    found = pack_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(2), read_tokenizer()).collect()
    windows = {}
    for x in found:
        assert len(x.ids) == 4 * x.length
        windows.setdefault(x.sequence_id, []).append((x.offset, x.length))
    for pieces in windows.values():
        assert [o for o, _ in sorted(pieces)] == [0, *np.cumsum([n for _, n in sorted(pieces)])[:-1]] and sum(n for _, n in pieces) <= 2048
    assert sum(x.length for x in found) == sum(len(t) for _, t in want)
    single = {x: t for x, t in want if x > 1}
    for doc, ids in single.items():
        own = sorted((x.start, np.frombuffer(x.ids, "<u4").tolist()) for x in found if x.doc_id == doc)
        assert [i for _, part in own for i in part] == ids


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), read_tokenizer()).count() == 0
