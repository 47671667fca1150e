"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from clicklens.llm import phrases as P


def plain_collocations(rows, top, least=30):
    """Every phrase counted in a dictionary, then scored in whole numbers."""
    f, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    f[lang or "und"][tuple(words[i:i + size])] += 1
    out = []
    for lang, counts in f.items():
        often = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        covered = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * a >= 80 * counts[p[i:j]]}
        own = []
        for p, a in often.items():
            if p not in covered:
                score, _, left, right = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
                own.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(own)[:top])]
    return sorted(out)


def made_up_texts():
    rng = np.random.default_rng(3)
    names = ["New", "york", "city", "of", "the", "é\x1cb", "San", "Zoë", "0", "x" * 3000]
    texts = []
    for i in range(400):
        words = [names[w] for w in (rng.integers(0, len(names), 25) ** 2 // 9).clip(0, 9)]
        joined = "".join(w + rng.choice([" ", "  ", "\t", " ", ", ", ".", "\n", "\x0b"]) for w in words)
        texts.append((joined, [None, "en", "en", "fr"][i % 4]))
    return texts + [("New York City Hall", "en")] * 35 + [(None, "en"), ("", None), (" \t ,;", "de"), ("once", "it")]


def test_collocations_match_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(P, "BLOCK_BYTES", 3000)
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, phrase string, n int").repartition(3)
    for top in (5, 2000):
        got = sorted(map(tuple, P.collocations(docs, top=top).collect()))
        assert got == plain_collocations(rows, top) and got


def test_dense_and_sparse_tiles_count_alike(monkeypatch):
    rng = np.random.default_rng(1)
    left, right = (rng.zipf(1.3, 20000).clip(max=5000) for _ in range(2))
    want = Counter(zip(left.tolist(), right.tolist()))
    for busy in (0.0, 0.01, 2.0):
        monkeypatch.setattr(P, "TILE", 64)
        monkeypatch.setattr(P, "BUSY", busy)
        a, b, n = P.tile_counts(left, right)
        assert len(a) == len(want) and dict(zip(zip(a.tolist(), b.tolist()), n.tolist())) == want


def test_stored_numbers_take_little_room():
    rng = np.random.default_rng(2)
    for kind in ("i4", "i8"):
        for numbers in (rng.zipf(1.3, 50_000).clip(max=60_000) - 2, np.array([-1, 2 ** 31 - 1]), np.zeros(0)):
            numbers = numbers.astype(kind)
            packed = P.pack(numbers)
            assert (P.unpack(pa.scalar(packed, pa.binary()), kind) == numbers).all()
            assert len(numbers) < 1000 or len(packed) < 2.5 * len(numbers)


def test_frequent_pairs_are_looked_up_in_few_small_rows():
    rng = np.random.default_rng(4)
    words, parts = rng.zipf(1.3, 100_000).clip(max=20_000).astype("i4"), 3
    block = pa.RecordBatch.from_pydict({"block": [7], "word": [P.pack(words)], "phrase": pa.array([None], pa.binary())})
    asked = pa.Table.from_batches(P._ask(1, np.full(P.FILTER_BITS // 32, 2 ** 32 - 1, np.uint32), parts, "i4")([block]))
    pairs = sorted(set(zip(words[:-1].tolist(), words[1:].tolist())))
    assert asked.num_rows == parts and asked.nbytes < 5 * len(pairs)
    numbers = {pair: i for i, pair in enumerate(pairs[::2])}
    found = {}
    for part in range(parts):
        left, right, ids = (np.array(x, np.int64) for x in zip(*[(*pair, i) for pair, i in numbers.items() if P._bucket(*pair) % parts == part]))
        own = asked.filter(pa.array([x == part for x in asked["part"].to_pylist()]))
        for row in P._answer("i4")(pa.table({"left": left, "right": right, "id": ids}), own).to_batches():
            for block, left, right, ids in zip(*row.columns):
                assert block.as_py() == 7
                found |= dict(zip(zip(*(x.tolist() for x in P._pairs_of(left, right, "i4"))), P.unpack(ids, "i4").tolist()))
    assert found == numbers


def test_texts_without_phrases_give_no_rows(odd_docs, no_docs):
    assert P.collocations(no_docs).count() == 0
    assert {r.lang for r in P.collocations(odd_docs).collect()} <= {"en", "fr", "de", "und"}
