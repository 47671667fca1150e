"""Storing derived tables: materialized inputs, splits with their feature names, ranking files."""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.session import UNSORTED_WRITES, ensure_checkpoint_dir, scoped_conf


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly under a path; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def file_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A key for the present state of files or folders: names, sizes and times."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    h = hashlib.sha256()
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        fs = hp.getFileSystem(conf)
        for st in sorted(fs.listStatus(hp), key=lambda s: s.getPath().toString()):
            h.update(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()};".encode())
    return h.hexdigest()[:16]


def write_json(spark: SparkSession, path: str, payload: dict) -> None:
    """A small metadata document stored as one text line beside a table."""
    spark.createDataFrame([(json.dumps(payload, sort_keys=True),)], "meta string") \
        .coalesce(1).write.mode("overwrite").text(path)


def read_json(spark: SparkSession, path: str) -> dict:
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    return json.loads(spark.read.text(path).first()[0])


def materialize(spark: SparkSession, path: str, build) -> DataFrame:
    """Reuse the table stored at ``path`` if it is complete; otherwise build, store and read it.

    ``path`` should be keyed on the inputs and parameters. Completion is the
    ``_SUCCESS`` marker of the writer's commit, so a half-written table is rebuilt.
    """
    if not path_exists(spark, os.path.join(path, "_SUCCESS")):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_splits(spark: SparkSession, path: str, table: DataFrame, features: list[str],
                 categorical: list[str], split_col: str = "split") -> None:
    """Store all splits partitioned by split name, with feature names and categorical list beside."""
    with scoped_conf(spark, UNSORTED_WRITES):
        table.write.mode("overwrite").partitionBy(split_col).parquet(os.path.join(path, "table"))
    write_json(spark, os.path.join(path, "features.json"), {"features": features, "categorical": categorical})


def read_splits(spark: SparkSession, path: str, split: str | None = None) -> tuple[DataFrame, dict]:
    """Read stored splits (optionally one, pruned by partition) and their feature names.

    Fails loudly when the table or its feature names are missing.
    """
    table_path = os.path.join(path, "table")
    if not path_exists(spark, os.path.join(table_path, "_SUCCESS")):
        raise FileNotFoundError(f"no stored splits at {table_path}")
    meta = read_json(spark, os.path.join(path, "features.json"))
    if not meta.get("features"):
        raise ValueError(f"stored splits at {path} lack feature names")
    df = spark.read.parquet(table_path)
    if split is not None:
        df = df.where(F.col("split") == split)
    return df, meta


def ranking_file_name(model: str, when: _dt.datetime | None = None) -> str:
    when = when or _dt.datetime.now(_dt.timezone.utc)
    return f"ranking_{model}_{when.strftime('%Y%m%d_%H%M%S')}"


def _in_one_task(ordered: DataFrame) -> DataFrame:
    """Sorted rows as one partition. They are stored first, so the one task only passes them on and sorts nothing."""
    ensure_checkpoint_dir(ordered.sparkSession)
    return ordered.checkpoint().coalesce(1)


def write_ranking(ranked: DataFrame, folder: str, model: str, group: str = "srch_id", item: str = "prop_id",
                  rank: str = "rank", single_file: bool = False) -> str:
    """Write ``group,item`` with a header, in rank order, named by model and time.

    The sort is a distributed range sort; part files are in order. A single
    file only on request (it routes every row through one task).
    """
    path = os.path.join(folder, ranking_file_name(model))
    out = ranked.orderBy(group, rank).select(group, item)
    if single_file:
        out = _in_one_task(out)
    out.write.mode("overwrite").option("header", True).csv(path)
    return path


def write_ranking_file(ranked: DataFrame, folder: str, model: str, group: str = "srch_id", item: str = "prop_id",
                       rank: str = "rank") -> str:
    """Write the ranking as one CSV file, submission_MODEL_TIME.csv, and return its path.

    Lines go by group, then rank. One task writes the file, as several cannot; others sort the rows
    before it. A file of the same second gets the next free second, so no earlier file is replaced.
    """
    spark = ranked.sparkSession
    work = os.path.join(folder, "_writing", uuid.uuid4().hex)
    _in_one_task(ranked.orderBy(group, rank).select(group, item)).write.option("header", True).csv(work)
    part = next(name for name in child_names(spark, work) if name.startswith("part-"))
    when = _dt.datetime.now(_dt.timezone.utc)
    while path_exists(spark, path := os.path.join(folder, f"submission_{model}_{when:%Y_%m_%d-%H_%M_%S}.csv")):
        when += _dt.timedelta(seconds=1)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    source = hadoop.Path(os.path.join(work, part))
    if not source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(source, hadoop.Path(path)):
        raise OSError(f"could not move the ranking to {path}")
    return path


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a text file, numbered from 1. Lines are counted per block of the file, so no task sees all."""
    lines = spark.read.text(path).select("value", F.col("_metadata.file_block_start").alias("block"),
                                         F.monotonically_increasing_id().alias("place"))
    before = F.sum("n").over(Window.orderBy("block")) - F.col("n")
    blocks = lines.groupBy("block").agg(F.count("*").alias("n")).select("block", before.alias("before"))
    number = F.row_number().over(Window.partitionBy("block").orderBy("place")) + F.col("before")
    return lines.join(blocks, "block").select(number.cast("long").alias("line"), F.col("value").alias("text"))
