"""Dataset preparation: search splits, feature matrices, scaling and categorical codes."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens import schema as S


def _seeded_hash(group: str, seed: int):
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(group).cast("string")))


def group_split_column(df: DataFrame, ratio: float = 0.85, seed: int = 42, group: str = S.GROUP,
                       train_name: str = "train", rest_name: str = "validation") -> Column:
    """The exact seeded split of the distinct groups of ``df``, as an expression over any rows with ``group``.

    The groups are shuffled by md5(seed:key); the first round-half-even(ratio
    x n) go to ``train_name``. Membership depends only on the seed and the
    set of keys. No global sort: keys are counted per hash-prefix bucket (a
    small table on the driver), and only the keys of the one bucket holding
    the cut are ranked. Hash and key of the last group before the cut then
    decide every row by itself, so rows need no join to get their split.
    """
    keys = df.select(group).distinct().withColumn("_h", _seeded_hash(group, seed))
    n = keys.count()
    n_train = int(round(ratio * n))
    if n_train <= 0 or n_train >= n:
        return F.lit(train_name if 0 < n <= n_train else rest_name)
    width = max(1, min(6, math.ceil(math.log(max(n, 1) / 50_000.0, 16)) if n > 50_000 else 1))
    keys = keys.withColumn("_b", F.substring("_h", 1, width))
    before = 0
    for bucket, count in sorted((r["_b"], r["count"]) for r in keys.groupBy("_b").count().collect()):
        if before + count >= n_train:
            break
        before += count
    last = (keys.where(F.col("_b") == bucket)
            .withColumn("_rn", F.row_number().over(Window.partitionBy("_b").orderBy("_h", group)))
            .where(F.col("_rn") == n_train - before).first())
    h = _seeded_hash(group, seed)
    is_train = (h < last["_h"]) | ((h == last["_h"]) & (F.col(group) <= F.lit(last[group])))
    return F.when(is_train, F.lit(train_name)).when(~is_train, F.lit(rest_name))


def group_split(df: DataFrame, ratio: float = 0.85, seed: int = 42, group: str = S.GROUP,
                train_name: str = "train", rest_name: str = "validation") -> DataFrame:
    """Exact seeded split of the distinct groups (see ``group_split_column``): one row per group with ``split``."""
    split = group_split_column(df, ratio, seed, group, train_name, rest_name)
    return df.select(group).distinct().select(group, split.alias("split"))


def hash_split(df: DataFrame, ratio: float = 0.85, seed: int = 42, group: str = S.GROUP,
               train_name: str = "train", rest_name: str = "validation", buckets: int = 1_000_000) -> DataFrame:
    """Shuffle-free split: each group decided alone by a seeded hash; sizes are approximate.

    Adding groups never moves existing ones. Applied to rows, it is a
    projection (no shuffle); here it returns one row per distinct group.
    """
    keys = df.select(group).distinct()
    return keys.select(group, split_column(group, ratio, seed, train_name, rest_name, buckets).alias("split"))


def split_column(group: str = S.GROUP, ratio: float = 0.85, seed: int = 42, train_name: str = "train",
                 rest_name: str = "validation", buckets: int = 1_000_000):
    h = F.pmod(F.xxhash64(F.lit(seed), F.col(group)), F.lit(buckets))
    return F.when(h < F.lit(int(round(ratio * buckets))), F.lit(train_name)).otherwise(F.lit(rest_name))


def apply_split(rows: DataFrame, splits: DataFrame, group: str = S.GROUP) -> DataFrame:
    """Attach each group's split to its rows (all rows of a group follow it)."""
    return rows.join(splits, group, "inner")


def assemble(df: DataFrame, features: list[str], keep: list[str], out: str = "features") -> DataFrame:
    """Features as one array<double> column in the given order, beside the kept columns."""
    arr = F.array(*[F.col(c).cast("double") for c in features])
    return df.select(*keep, arr.alias(out))


def group_sizes(df: DataFrame, group: str = S.GROUP, by: list[str] | None = None) -> DataFrame:
    """Rows per group, repeats included; row order and contiguity do not matter."""
    return df.groupBy(*(by or []), group).agg(F.count(F.lit(1)).alias("rows"))


def fit_standardizer(pooled: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: mean and population std over the non-null values."""
    stats = pooled.agg(*[x for c in columns for x in (
        F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}"))])
    return stats.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"m_{c}").alias("mean"), F.col(f"s_{c}").alias("std"))
        for c in columns])).alias("s")).select("s.*")


def apply_standardizer(df: DataFrame, stats: DataFrame, columns: list[str], prefix: str = "",
                       keep: list[str] | None = None) -> DataFrame:
    """(value - mean) / std; NULL stays NULL and a constant column (std 0) becomes 0.

    The fitted table has one row per column, so it is broadcast.
    """
    wide = stats.groupBy().pivot("column_name", columns).agg(F.first(F.struct("mean", "std")))
    joined = df.crossJoin(F.broadcast(wide.select(*[F.col(c).alias(f"_st_{c}") for c in columns])))
    outs = []
    for c in columns:
        m, s = F.col(f"_st_{c}.mean"), F.col(f"_st_{c}.std")
        z = F.when(F.col(c).isNull(), F.lit(None).cast("double")).when(s == 0, F.lit(0.0)).otherwise(
            (F.col(c).cast("double") - m) / s)
        outs.append(z.alias(prefix + c))
    kept = keep if keep is not None else [c for c in df.columns if c not in columns]
    return joined.select(*kept, *outs)


def fit_categorical_index(train: DataFrame, test: DataFrame, features: list[str]) -> DataFrame:
    """Codes per categorical feature, fitted on the labelled log.

    One row per feature and distinct value of either log: value (bigint),
    train_rows and code. Values with train rows get codes 0..m-1 by descending
    train frequency, ties by value; those seen only in the other log share code m.
    """
    def long(df: DataFrame, is_train: bool) -> DataFrame:
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(f).alias("feature"), F.col(f).cast("long").alias("value")) for f in features
        ])).alias("kv"), F.lit(1 if is_train else 0).alias("_t")).select("kv.*", "_t")

    counts = (long(train, True).unionByName(long(test, False))
              .where(F.col("value").isNotNull())
              .groupBy("feature", "value").agg(F.sum("_t").cast("long").alias("train_rows")))
    w_code = Window.partitionBy("feature").orderBy(F.desc("train_rows"), F.asc("value"))
    seen = counts.where(F.col("train_rows") > 0)
    coded = seen.withColumn("code", (F.row_number().over(w_code) - 1).cast("int"))
    m = seen.groupBy("feature").agg(F.count(F.lit(1)).cast("int").alias("_m"))
    unseen = counts.where(F.col("train_rows") == 0).join(m, "feature", "left").select(
        "feature", "value", "train_rows", F.coalesce("_m", F.lit(0)).alias("code"))
    return coded.unionByName(unseen)
