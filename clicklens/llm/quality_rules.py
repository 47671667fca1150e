"""Quality rules: text statistics with fixed limits, and a hashed n-gram classifier.

The classifier is a logistic regression over hashed word 1- and 2-grams and
hashed 4-byte character grams, each kind averaged over the text. It learns from
a bounded sample of labelled rows, is calibrated on a held-out part of that
sample (Platt scaling), and scores every text in Arrow batches.

Defined results: a NULL or empty text has no words, fails the rules and is not
kept. Without labelled rows of both classes the classifier accepts every text.
Repeated rows are scored one by one. Other columns are passed on untouched.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.words import Words, blocks, byte_grams, find_words, hash_windows, hash_words, mix, segment_sums
from clicklens.session import ship_package

#: Labelled rows to learn from, at most; picked by a hash of the id.
SAMPLE_ROWS = 2000
#: Words that a text needs, and the share of words in repeated 3-word windows that it may have (percent).
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
#: A text is kept if its calibrated probability of good quality is at least this.
KEEP_FROM = 0.3
BITS = 16

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_SYMBOL = np.zeros(256, np.uint8)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = 1
_SPACES = " \t\n\x0b\x0c\r"


@dataclass
class QualityModel:
    """Weights for hashed word 1-grams, word 2-grams and character grams; slope and shift of the calibration."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def probability(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        z = np.full(len(words.first) - 1, self.bias)
        for kind, (slots, first) in enumerate(features(words, hashes)):
            z += segment_sums(self.weights[kind][slots], first) / np.maximum(np.diff(first), 1)
        return 1 / (1 + np.exp(-np.clip(self.slope * z + self.shift, -50, 50)))


def features(words: Words, hashes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each kind of n-gram: the slots of all n-grams, and where each text's begin."""
    shift = np.uint64(64 - BITS)
    pairs, at = hash_windows(hashes, words.first, 2)
    return [(hashes >> shift, words.first), (pairs >> shift, np.searchsorted(at, words.first)),
            (byte_grams(words.data, words.offsets) >> np.uint32(32 - BITS), words.offsets)]


def repeated_window_words(words: Words, hashes: np.ndarray, size: int = 3) -> np.ndarray:
    """Words per text that lie in a window of ``size`` words found at least twice in that text."""
    windows, at = hash_windows(hashes, words.first, size)
    if not len(windows):
        return np.zeros(len(words.first) - 1, np.int64)
    keys = mix(windows + np.searchsorted(words.first, at, "right").astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    ordered = np.sort(keys)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    covered = np.zeros(len(hashes), bool)
    if len(again):
        near = np.minimum(np.searchsorted(again, keys), len(again) - 1)
        hits = at[again[near] == keys]
        for k in range(size):
            covered[hits + k] = True
    return words.sums(covered)


def repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in (text or "").split("\n") if x.strip(_SPACES)]
    return len(lines) - len(set(lines))


def judge(texts: pa.Array, model: QualityModel) -> dict[str, np.ndarray]:
    """Statistics, rule result, probability and verdict of each text of an Arrow array."""
    parts = []
    for _, _, data, offsets in blocks(texts):
        words = find_words(data, offsets)
        hashes = hash_words(words)
        inside = np.cumsum(np.concatenate([[0], (data & 0xC0) != 0x80]))
        parts.append((words.counts, words.sums(inside[words.ends] - inside[words.starts]),
                      segment_sums(_SYMBOL[data], offsets), repeated_window_words(words, hashes),
                      model.probability(words, hashes)))
    n, chars, symbols, repeats, p = (np.concatenate(x) for x in zip(*parts)) if parts else [np.zeros(0, np.int64)] * 5
    failed = (n < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * n)
    return {"n_words": n, "word_chars": chars, "n_symbols": symbols,
            "n_dup_lines": np.array([repeated_lines(t) for t in texts.to_pylist()], np.int64), "n_repeat_words": repeats,
            "base_failed": failed, "kept": ~failed & (p >= KEEP_FROM), "quality": p.astype(np.float64)}


def _fit(texts: list[str | None], good: np.ndarray, held: np.ndarray, passes: int = 60) -> QualityModel:
    """Full-batch logistic regression (Adam) on the rows not held out; calibration on the others."""
    slots, owners, shares = [], [], []
    done = 0
    for lo, hi, data, offsets in blocks(pa.array(texts, pa.string())):
        words = find_words(data, offsets)
        for kind, (slot, first) in enumerate(features(words, hash_words(words))):
            owner = np.repeat(np.arange(done + lo, done + hi), np.diff(first))
            pair, count = np.unique((owner.astype(np.int64) << 20) | (slot.astype(np.int64) + (kind << BITS)), return_counts=True)
            owners.append(pair >> 20)
            slots.append(pair & ((1 << 20) - 1))
            shares.append(count / np.diff(first)[owners[-1] - lo - done])
    slot, owner, share = map(np.concatenate, (slots, owners, shares))
    n, size = len(texts), 3 << BITS
    train = ~held
    w, m, v, bias = np.zeros(size), np.zeros(size), np.zeros(size), 0.0
    for step in range(1, passes + 1):
        z = np.bincount(owner, w[slot] * share, n) + bias
        error = np.where(train, 1 / (1 + np.exp(-np.clip(z, -50, 50))) - good, 0) / max(train.sum(), 1)
        gradient = np.bincount(slot, error[owner] * share, size) + 1e-7 * w
        bias -= 0.5 * error.sum()
        m += 0.1 * (gradient - m)
        v += 0.01 * (gradient**2 - v)
        w -= 0.3 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    z = np.bincount(owner, w[slot] * share, n) + bias
    slope, shift = _platt(z[held], good[held]) if len(set(good[held])) == 2 else (1.0, 0.0)
    return QualityModel(w.reshape(3, -1).astype(np.float32), float(bias), slope, shift)


def _platt(z: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift that make the held-out scores probabilities; smoothed targets keep them finite."""
    up, down = good.sum(), (1 - good).sum()
    target = np.where(good == 1, (up + 1) / (up + 2), 1 / (down + 2))
    scale = z.std() or 1.0
    x = np.stack([z / scale, np.ones(len(z))], 1)
    a = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ a, -50, 50)))
        h = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        a -= np.clip(np.linalg.solve(h, x.T @ (p - target)), -2, 2)
    return float(a[0] / scale), float(a[1])


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn from at most ``rows`` labelled documents (label 1 good, 0 bad), in one task.

    The sample is picked by a hash of the id among all labels, so it needs no shuffle of texts. Of
    repeated ids, the smallest label and text count. Every fourth row only calibrates.
    """
    spark = docs.sparkSession
    ship_package(spark)
    picked = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
              .groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).cast("long").alias("good"))
              .orderBy(F.xxhash64("id"), "id").limit(rows))
    sample = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body")).join(F.broadcast(picked), "id")
              .groupBy("id").agg(F.min("body").alias("body"), F.min("good").alias("good")))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("id", pa.int64()), ("body", pa.string()), ("good", pa.int64())]))
        table = table.sort_by("id")
        good = table["good"].to_numpy().astype(float)
        if len(set(good)) == 2:
            m = _fit(table["body"].to_pylist(), good, np.arange(len(good)) % 4 == 3)
            yield pa.RecordBatch.from_pydict({"weights": [m.weights.tobytes()], "bias": [m.bias], "slope": [m.slope], "shift": [m.shift]})

    found = (sample.select(F.col("id").cast("long"), "body", "good").repartition(1)
             .mapInArrow(learn, "weights binary, bias double, slope double, shift double").first())
    if found is None:
        return QualityModel(np.zeros((3, 1 << BITS), np.float32), 0.0, 0.0, 50.0)
    return QualityModel(np.frombuffer(found.weights, np.float32).reshape(3, -1), found.bias, found.slope, found.shift)


def quality_report(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its statistics, whether the fixed rules reject it, and the final verdict."""
    ship_package(docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"id": batch.column(0)} | judge(batch.column(1), model))

    key = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    out = key.mapInArrow(score, f"id {key.schema[0].dataType.simpleString()}, {STATISTICS}, base_failed boolean, kept boolean, quality double")
    return out.withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """The documents that rules and classifier accept, all columns unchanged."""
    ship_package(docs.sparkSession)
    place = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(judge(batch.column(place), model)["kept"]))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document with a classifier learnt from the labelled ones."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet"))
    return quality_report(docs, fit_quality(docs, labels))
