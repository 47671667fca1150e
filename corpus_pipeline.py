"""From raw documents to token ids: filter, remove near duplicates, redact, mix sources, encode.

Each stage takes the documents that the one before it kept. Their columns
(doc_id, text, lang, source, n_chars) stay the same up to the last stage, which
returns token ids. ``run`` stores every stage's result under the shared folder
that spark.checkpoint.dir names, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm import bpe, jaccard_join, mixing, pii, quality_rules
from clicklens.session import run_folder


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules or the classifier learnt from ``labels`` reject."""
    labels = spark.read.parquet(os.path.join(sf_dir, "labels.parquet"))
    return quality_rules.keep_good(docs, quality_rules.fit_quality(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose 5-word sequences overlap by 80 percent or more."""
    return jaccard_join.distinct_documents(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    _, model = pii.find_spans(docs)
    return docs.withColumn("text", pii.redacted("text", model)).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or cut each source to its share of the words."""
    return mixing.mix_documents(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit numbers."""
    ids = bpe.tokenize(docs, bpe.read_definition())
    return ids.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("keep good text", keep_good_text),
    ("drop near duplicates", drop_near_duplicates),
    ("redact personal data", redact_personal_data),
    ("mix sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
