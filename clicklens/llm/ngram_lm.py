"""Scores of texts under an interpolated bigram model of the corpus itself.

The probability of a word mixes its relative frequency after the word before
it, its overall frequency and a uniform share (deleted interpolation). The
mixture depends on how often the context was seen; its weights come from
expectation-maximisation over a tuning fold, with counts of all other texts.

No count table is broadcast or joined word by word. Documents are grouped into
blocks of a few megabytes. Each block sends its sorted distinct keys with their
counts, packed, to the tasks that own those keys; these add up the counts of all
blocks and answer every block in its own order. A word found in every document
is one key per block, so frequent words make no large group.

Defined results: texts are lower-cased (A-Z); each ends with an end token, the
only one of a NULL or empty text. Rows without an id take part in learning.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.words import blocks, find_words, hash_words, mix, segment_sums
from clicklens.session import run_folder, ship_package

BLOCK_BYTES = 8 << 20
#: Context frequencies are grouped by powers of two up to this one.
TOP_BUCKET = 24
#: Steps per factor of ten in which probabilities are tallied for the mixture weights.
STEPS = 8

_END, _BEGIN = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
_CHAIN = np.uint64(0xDA942042E4DD58B5)


def pack(values: np.ndarray) -> bytes:
    """Whole numbers as byte planes, which compress well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").reshape(-1)


class Tokens:
    """All tokens of a block of texts, as hashes: words, and an end after each text."""

    def __init__(self, texts: pa.ChunkedArray):
        parts, sizes = [], []
        for _, _, data, offsets in blocks(texts):
            words = find_words(data, offsets, lower=True)
            parts.append(np.insert(hash_words(words), words.first[1:], _END))
            sizes.append(words.counts + 1)
        self.token = np.concatenate(parts)
        self.first = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        before = np.roll(self.token, 1)
        before[self.first[:-1]] = _BEGIN
        pair = mix(before * _CHAIN + self.token)
        self.keys, at = {}, {}
        self.keys["word"], at["word"] = np.unique(self.token, return_inverse=True)
        self.keys["pair"], at["pair"] = np.unique(pair, return_inverse=True)
        self.at = at

    def counts(self, answers: pa.Table, column: str = "counts") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per token: count of the pair it ends, of its context, and of itself."""
        total = {}
        for kind in ("word", "pair"):
            own = sorted((r["part"], r[column]) for r in answers.to_pylist() if r["kind"] == kind)
            total[kind] = np.concatenate([unpack(c) for _, c in own]).astype(np.int64)
        word = total["word"][self.at["word"]]
        context = np.roll(word, 1)
        # A text begins as often as one ends.
        context[self.first[:-1]] = total["word"][np.searchsorted(self.keys["word"], _END)]
        # Pairs whose hashes are equal must not make one more frequent than its words.
        return np.minimum(total["pair"][self.at["pair"]], np.minimum(context, word)), context, word


def _ask(table: pa.Table, parts: int) -> pa.Table:
    """The sorted distinct keys of a block with their counts in learnt texts, cut by the task that owns them."""
    tokens = Tokens(table["body"])
    learnt = np.repeat(table["learn"].to_numpy().astype(float), np.diff(tokens.first))
    block, rows = table["block"][0].as_py(), []
    for kind in ("word", "pair"):
        keys = tokens.keys[kind]
        counts = np.bincount(tokens.at[kind], learnt, len(keys)).astype(np.uint64)
        cuts = np.searchsorted(keys, np.array([(i << 64) // parts for i in range(1, parts)], np.uint64))
        for part, (k, c) in enumerate(zip(np.split(keys, cuts), np.split(counts, cuts))):
            if len(k):
                rows.append((part, block, kind, pack(np.diff(k, prepend=np.uint64(0))), pack(c)))
    return pa.table(dict(zip(("part", "block", "kind", "keys", "counts"), map(list, zip(*rows)))))


def _answer(table: pa.Table) -> pa.Table:
    """Corpus counts for every block's keys; the words' total and number of distinct ones go on one row.

    Blocks of the tuning fold also get the counts without that fold.
    """
    out = []
    for kind in ("word", "pair"):
        rows = [r for r in table.to_pylist() if r["kind"] == kind]
        if rows:
            keys = [np.cumsum(unpack(r["keys"]), dtype=np.uint64) for r in rows]
            distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
            total = np.bincount(at, np.concatenate([unpack(r["counts"]) for r in rows]), len(distinct)).astype(np.uint64)
            sizes = [len(k) for k in keys]
            ends = np.cumsum(sizes)
            tuning = np.repeat([r["block"] < 0 for r in rows], sizes)
            outside = total - np.bincount(at[tuning], np.concatenate([unpack(r["counts"]) for r in rows])[tuning], len(distinct)).astype(np.uint64)
            n, v, n_outside = (int(total.sum()), int(np.count_nonzero(total)), int(outside.sum())) if kind == "word" else (0, 0, 0)
            for i, (r, end, k) in enumerate(zip(rows, ends, keys)):
                own = at[end - len(k):end]
                out.append((r["block"], kind, r["part"], pack(total[own]), pack(outside[own]) if r["block"] < 0 else b"", *((n, v, n_outside) if i == 0 else (0, 0, 0))))
    return pa.table(dict(zip(("block", "kind", "part", "counts", "outside", "n", "v", "n_outside"), map(list, zip(*out)))))


def bucket(context: np.ndarray) -> np.ndarray:
    """0 for an unseen context, else one more than the power of two below its count."""
    return np.minimum(np.where(context > 0, np.log2(np.maximum(context, 1)).astype(int) + 1, 0), TOP_BUCKET)


def _tally(docs: pa.Table, answers: pa.Table, total: int) -> pa.Table:
    """Tokens of tuning texts by context bucket and (rounded) pair and word probability in the texts outside the fold."""
    pair, context, word = Tokens(docs["body"]).counts(answers, "outside")
    step = lambda p: np.where(p > 0, np.round(-np.log10(np.maximum(p, 1e-30)) * STEPS), -1).astype(np.int64)
    two = step(pair / np.maximum(context, 1))
    one = step(word / max(total, 1))
    code, n = np.unique((bucket(context) * 1000 + two + 1) * 1000 + one + 1, return_counts=True)
    return pa.table({"code": code, "n": n})


def mixture(tally: dict[int, int], distinct: int, passes: int = 100) -> np.ndarray:
    """Weights of pair, word and uniform probability for each context bucket, by expectation-maximisation.

    One made-up token per part keeps every weight above 0.
    """
    codes, n = np.array(sorted(tally), np.int64), np.array([tally[c] for c in sorted(tally)], float)
    value = lambda s: np.where(s > 0, 10.0 ** (-(s - 1) / STEPS), 0.0)
    where = codes // 1_000_000
    p = np.stack([value(codes // 1000 % 1000), value(codes % 1000), np.full(len(codes), 1 / (distinct + 1))], 1)
    weights = np.full((TOP_BUCKET + 1, 3), 1 / 3)
    for _ in range(passes):
        share = weights[where] * p
        share *= (n / share.sum(1))[:, None]
        weights = 1 + np.stack([np.bincount(where, share[:, k], TOP_BUCKET + 1) for k in range(3)], 1)
        weights = weights / weights.sum(1, keepdims=True)
    weights[0] = [0, *(weights[0, 1:] / weights[0, 1:].sum())]
    return weights


def _score(docs: pa.Table, answers: pa.Table, total: int, distinct: int, weights: np.ndarray) -> pa.Table:
    tokens = Tokens(docs["body"])
    pair, context, word = tokens.counts(answers)
    w = weights[bucket(context)]
    p = w[:, 0] * pair / np.maximum(context, 1) + w[:, 1] * word / max(total, 1) + w[:, 2] / (distinct + 1)
    return pa.table({"id": docs["id"], "learn": docs["learn"], "n_tokens": np.diff(tokens.first), "n_known": segment_sums(word > 0, tokens.first),
                     "base_score": segment_sums(np.log10((word + 1) / (total + distinct + 1)), tokens.first),
                     "score": segment_sums(np.log10(p), tokens.first)})


def score_texts(docs: DataFrame, learn: Column, tune: Column, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, int]:
    """Score every document by a model of those where ``learn`` holds; also return the number of tokens learnt.

    ``tune`` picks the learnt documents that set the mixture weights. Returns id, ``learn``, ``n_tokens``, ``n_known``
    (tokens seen in learnt documents), ``base_score`` (add-one single-word model) and ``score``, as log10 probabilities.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "ngram-model")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"), learn.alias("learn"), (learn & tune).alias("tune"))
    size = docs.agg(F.sum(F.octet_length("body")).alias("bytes")).first()["bytes"] or 0
    parts = size // BLOCK_BYTES + 1
    place = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("long")
    docs = docs.withColumn("block", F.when(F.col("tune"), -1 - place).otherwise(place))
    asked = docs.repartition(parts, "block").groupBy("block").applyInArrow(lambda t: _ask(t, parts), "part long, block long, kind string, keys binary, counts binary")
    answered = asked.repartition(parts, "part").groupBy("part").applyInArrow(_answer, "block long, kind string, part long, counts binary, outside binary, n long, v long, n_outside long")
    answered.write.parquet(os.path.join(folder, "counts"))
    answers = spark.read.parquet(os.path.join(folder, "counts"))
    total, distinct, outside = (x or 0 for x in answers.agg(F.sum("n"), F.sum("v"), F.sum("n_outside")).first())

    def with_answers(some: DataFrame, own: DataFrame, use, schema: str) -> DataFrame:
        own = own.select("block", "kind", "part", "counts", "outside")
        return some.repartition(parts, "block").groupBy("block").cogroup(own.repartition(parts, "block").groupBy("block")).applyInArrow(use, schema)

    tally = with_answers(docs.where("tune"), answers.where("block < 0"), lambda d, a: _tally(d, a, outside), "code long, n long")
    weights = mixture({r["code"]: r["n"] for r in tally.groupBy("code").agg(F.sum("n").alias("n")).collect()}, distinct)
    kind = docs.schema["id"].dataType.simpleString()
    scored = with_answers(docs, answers, lambda d, a: _score(d, a, total, distinct, weights),
                          f"id {kind}, learn boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumnRenamed("id", id_col), total


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; every seventh (by a checksum of the id) is held out of learning, another one sets the weights."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7
    scored, total = score_texts(docs, fold != 2, fold == 3)
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
