"""Mixing sources to target weights, in words.

Each source gets a budget of words. Its documents are put in a random but
repeatable order (a hash of the id) and taken from the front until the budget
is spent; a source smaller than its budget is taken whole as often as it fits.
Prefix sums find the place of the cut: first over ranges of the order, then
within the one range that holds it, so no task sees a whole source. The cuts
form one small row per source and are applied to the documents without moving
their texts.

Defined results: a NULL text has size 0; NULL is a source of its own, last in
order. Rows that repeat an id share a cut that falls on them in proportion to
their sizes. An empty table gives an empty mix.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
#: A source is repeated this often at most.
MAX_EPOCHS = 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def order_key(id_col: Column) -> Column:
    """A non-negative hash of the id: the document's place in its source's random order."""
    return F.shiftrightunsigned(F.xxhash64(id_col, F.lit("mix")), 1)


def source_targets(sizes: DataFrame) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Weights 1, 2, 3 repeat over the sources in code point order, NULL last. The sum of all sizes is
    shared by weight; a target stops at MAX_EPOCHS times the source's size and the excess goes to the
    others by weight. In order of size per weight, the sources that stop come first, so one pass of
    running sums finds the level at which the others are filled.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    limit = F.col("source_size") * F.lit(float(MAX_EPOCHS))
    ranked = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    filled = (sizes.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
              .withColumn("full_at", limit / F.col("weight"))
              .withColumn("level", (F.sum("source_size").over(everything) - F.sum(limit).over(ranked.rowsBetween(Window.unboundedPreceding, Window.currentRow)) + limit)
                          / F.sum("weight").over(ranked.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
              .withColumn("place", F.row_number().over(ranked)))
    first = F.min(F.when(F.col("level") <= F.col("full_at") * (1 + 1e-12), F.struct("place", "level"))).over(everything)
    return filled.select(*sizes.columns, F.least(limit, first["level"] * F.col("weight")).alias("target"))


def source_cuts(rows: DataFrame) -> DataFrame:
    """One row per source of ``rows`` (source, size, key): its size, target, full passes and where the last pass ends.

    ``cut_key`` is the key on which the budget runs out, ``cut_left`` the words left for the documents
    with that key and ``cut_size`` their words.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    plan = (source_targets(sizes).withColumn("epochs", epochs)
            .withColumn("rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))
            .withColumn("ranges", F.ceil(F.sqrt("n")).cast("long")))
    plan = plan.checkpoint()
    wanted = plan.where("rest > 0").select(F.col("source").alias("s"), "rest", "ranges")
    placed = (rows.join(F.broadcast(wanted), rows["source"].eqNullSafe(wanted["s"]))
              .withColumn("range", F.floor(F.col("key") / F.lit(2.0**63) * F.col("ranges"))))

    def crossing(sums: DataFrame, order: str) -> DataFrame:
        """For each source, the row in which the running total reaches what is wanted."""
        total = F.sum("words").over(Window.partitionBy("source").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return sums.withColumn("before", total - F.col("words")).where("before < rest and rest <= before + words")

    at = (crossing(placed.groupBy("source", "range", "rest").agg(F.sum("size").alias("words")), "range")
          .select(F.col("source").alias("c"), F.col("range").alias("r"), F.col("rest") - F.col("before")))
    at = at.toDF("c", "r", "left")
    inside = (placed.join(F.broadcast(at), placed["source"].eqNullSafe(at["c"]) & (placed["range"] == at["r"]))
              .groupBy("source", "key", F.col("left").alias("rest")).agg(F.sum("size").alias("words")))
    cut = crossing(inside, "key").select(F.col("source").alias("c"), F.col("key").alias("cut_key"),
                                         (F.col("rest") - F.col("before")).alias("cut_left"), F.col("words").alias("cut_size"))
    return (plan.join(cut, plan["source"].eqNullSafe(cut["c"]), "left")
            .select("source", "source_size", "target", "epochs", F.coalesce("cut_key", F.lit(-1)).alias("cut_key"), "cut_left", "cut_size"))


def mix_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """Size and order key of every document (stored, without texts), and the cuts of the sources."""
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                       word_count(F.col(text_col)).alias("size"), order_key(F.col(id_col)).alias("key")).checkpoint()
    return rows, source_cuts(rows).checkpoint()


def taken_last(size: Column, key: Column) -> Column:
    """Words taken of a document in the last, partial pass over its source."""
    return (F.when(key < F.col("cut_key"), size)
            .when(key == F.col("cut_key"), F.floor(size * F.col("cut_left") / F.col("cut_size"))).otherwise(0).cast("long"))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: documents repeated as often as taken, columns unchanged; a cut document keeps its first words."""
    _, cuts = mix_plan(docs, id_col, text_col, source_col)
    cuts = cuts.toDF(*(f"mix_{c}" for c in cuts.columns))
    size, key = word_count(F.col(text_col)), order_key(F.col(id_col))
    last = (F.when(key < F.col("mix_cut_key"), size)
            .when(key == F.col("mix_cut_key"), F.floor(size * F.col("mix_cut_left") / F.col("mix_cut_size"))).otherwise(0).cast("int"))
    whole = F.col("mix_epochs").cast("int") + F.when(last == size, 1).otherwise(0)
    part = F.when((last > 0) & (last < size), F.array(last)).otherwise(F.array().cast("array<int>"))
    copies = F.concat(F.array_repeat(F.lit(-1), whole), part)
    begun = F.array_join(F.slice(F.regexp_extract_all(text_col, F.lit(f"({WORD})"), F.lit(1)), 1, F.col("mix_words")), " ")
    return (docs.join(F.broadcast(cuts), docs[source_col].eqNullSafe(cuts["mix_source"]))
            .select(*(docs[c] for c in docs.columns), F.explode(copies).alias("mix_words"))
            .select(*(F.when(F.col("mix_words") < 0, F.col(c)).otherwise(begun).alias(c) if c == text_col else F.col(c) for c in docs.columns)))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents by source: per document its size and the words that the mix takes of it."""
    rows, cuts = mix_plan(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
    cuts = cuts.withColumnRenamed("source", "of")
    return (rows.join(F.broadcast(cuts), rows["source"].eqNullSafe(cuts["of"]))
            .select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                    (F.col("epochs") * F.col("size") + taken_last(F.col("size"), F.col("key"))).alias("taken"), "source"))
