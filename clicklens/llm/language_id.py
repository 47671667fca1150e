"""Language identification with averaged subword embeddings and a linear softmax.

A text is the mean of the embeddings of its hashed 4-byte character sequences;
a linear layer turns that into one value per language. Embeddings and layer are
trained by stochastic gradient descent on a bounded sample of labelled texts. A
temperature fitted on held-out rows makes the scores probabilities, and texts
below a fixed one are marked as not accepted.

Defined results: a NULL text, or one without a letter, is ``und`` with score 0.
Without labelled texts every text is. Ties go to the first language in order.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.llm.words import blocks, byte_grams, segment_sums
from clicklens.session import ship_package

#: Labelled texts to learn from, picked by a hash of the id: so many of all, and at least so many of each language that has them.
SAMPLE_ROWS, LANGUAGE_ROWS = 2000, 50
BITS, SIZE = 15, 16
#: Scores from this probability on are accepted.
ACCEPT_FROM = 0.6
UNKNOWN = "und"



def subwords(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The slot of the character sequence that starts at each byte of a block of texts; letter case counts as one."""
    data = data | (((data >= 65) & (data <= 90)).astype(np.uint8) << 5)
    return byte_grams(data, offsets) >> np.uint32(32 - BITS)


@dataclass
class LanguageModel:
    """``table`` has the languages' values (embedding times layer, calibrated) of every slot."""

    languages: list[str]
    table: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        parts = [np.zeros((0, len(self.languages)))]
        for _, _, data, offsets in blocks(texts):
            slots = subwords(data, offsets)
            parts.append(np.stack([segment_sums(column[slots], offsets) for column in self.table.T], 1) / np.maximum(np.diff(offsets), 1)[:, None])
        values = np.concatenate(parts)
        p = np.exp(values - values.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        known = np.array([any(map(str.isalpha, t or "")) for t in texts.to_pylist()], bool)
        names = [self.languages[i] if k else UNKNOWN for i, k in zip(p.argmax(1), known)]
        return names, np.where(known, p.max(1), 0.0)


def _train(texts: list[str], labels: np.ndarray, count: int, passes: int = 4) -> np.ndarray:
    """The table of a model trained on three quarters of each language's texts and calibrated on the rest."""
    random = np.random.default_rng(1)
    bags = []
    for _, _, data, offsets in blocks(pa.array(texts, pa.string())):
        slots = subwords(data, offsets)
        for a, b in zip(offsets[:-1], offsets[1:]):
            own, n = np.unique(slots[a:b], return_counts=True)
            bags.append((own, (n / max(b - a, 1))[:, None]))
    embedding, layer = random.normal(0, 0.1, (1 << BITS, SIZE)), random.normal(0, 0.1, (SIZE, count))
    order = np.argsort(labels, kind="stable")
    held = np.zeros(len(texts), bool)
    held[order] = (np.arange(len(texts)) - np.searchsorted(labels[order], labels[order])) % 4 == 3
    train = np.flatnonzero(~held)
    for turn in range(passes):
        rate = 2.0 * (1 - turn / passes)
        for i in random.permutation(train):
            slots, share = bags[i]
            mean = (embedding[slots] * share).sum(0)
            value = mean @ layer
            error = np.exp(value - value.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = layer @ error
            layer -= rate * np.outer(mean, error)
            embedding[slots] -= rate * 20 * share * back
    table = embedding @ layer
    check = np.flatnonzero(held)
    if len(check):
        values = np.stack([(table[bags[i][0]] * bags[i][1]).sum(0) for i in check])

        def loss(scale: float) -> float:
            v = values * scale
            top = v.max(1)
            return float((np.log(np.exp(v - top[:, None]).sum(1)) + top - v[np.arange(len(check)), labels[check]]).mean()) + 1e-3 * abs(np.log(scale))

        table *= min(np.geomspace(0.1, 20, 60), key=loss)
    return table


def fit_language(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang", rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from ``rows`` texts with a label, and more of rare languages, in one task. Of repeated ids, the smallest text and label count."""
    ship_package(docs.sparkSession)
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"), F.col(label_col).alias("label")).where("id IS NOT NULL AND body IS NOT NULL AND label IS NOT NULL")
    named = labelled.groupBy("id").agg(F.min("label").alias("name"))
    place = F.row_number().over(Window.partitionBy("name").orderBy(F.xxhash64("id"), "id"))
    each = named.withColumn("place", place).where(F.col("place") <= LANGUAGE_ROWS).drop("place")
    picked = named.orderBy(F.xxhash64("id"), "id").limit(rows).unionByName(each).distinct()
    sample = labelled.join(F.broadcast(picked), "id").groupBy("id").agg(F.min("body").alias("body"), F.min("name").alias("name"))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("id", pa.int64()), ("body", pa.string()), ("name", pa.string())])).sort_by("id")
        if len(table):
            names, labels = np.unique(np.array(table["name"].to_pylist()), return_inverse=True)
            found = _train(table["body"].to_pylist(), labels, len(names)).astype(np.float32)
            yield pa.RecordBatch.from_pydict({"names": [names.tolist()], "weights": [found.tobytes()]})

    found = sample.select(F.col("id").cast("long"), "body", "name").repartition(1).mapInArrow(learn, "names array<string>, weights binary").first()
    if found is None:
        return LanguageModel([UNKNOWN], np.zeros((1 << BITS, 1), np.float32))
    return LanguageModel(list(found.names), np.frombuffer(found.weights, np.float32).reshape(1 << BITS, -1))


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``lang_pred``, ``score`` (probability) and ``accepted``."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, score = model.predict(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(score), pa.array(score >= ACCEPT_FROM)], ["id", "lang_pred", "score", "accepted"])

    key = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    return key.mapInArrow(run, f"id {key.schema[0].dataType.simpleString()}, lang_pred string, score double, accepted boolean").withColumnRenamed("id", id_col)


def held_out(id_col: str) -> Column:
    """Every third document, by a checksum of its id, is not learnt from."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model learnt from two thirds of them."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    found = identify(docs, fit_language(docs.where(~held_out("doc_id"))))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "accepted")
