"""Exact order statistics and quantiles without holding a column in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer. Here equal values are counted first, and the counts are partitioned by
range of value. The sums of the partitions before one tell which ranks lie in
it, so a value at a given rank is found by a running sum over just the
partition that holds it. All of it is aggregates and windows; nothing but the
result's one row per group has to fit anywhere.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.session import ensure_checkpoint_dir

MOMENTS = ("mean", "std", "min", "max")


@dataclass(frozen=True)
class Target:
    """A named 0-based rank to find, as an expression of the number of values."""
    name: str
    index: Callable[[Column], Column]


def _join(rows: DataFrame, other: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join by ``keys``, NULL equal to NULL; keeps the keys of ``rows``."""
    other = other.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], *[c for c in other.columns if c not in keys])
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)], F.lit(True))
    return rows.join(other, same, how).drop(*[f"_k{i}" for i in range(len(keys))])


def order_statistics(df: DataFrame, keys: list[str], value: str | Column,
                     targets: list[Target], moments: bool = False) -> DataFrame:
    """Per group of ``keys``: ``n`` (non-null values) and, per target, the value at its 0-based rank.

    Ties count: the value at rank i is the (i+1)-th smallest with repeats.
    A target rank outside 0..n-1 gives NULL. The result has one row per
    group that has at least one value. With ``moments`` it also has mean,
    sample std (NULL below two values), min and max, from the same counts.
    """
    ensure_checkpoint_dir(df.sparkSession)
    v = F.col(value) if isinstance(value, str) else value
    values = df.select(*keys, v.cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    # Stored, as the borders of the partitions are drawn from a sample and must not change between uses.
    counts = (values.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c")).repartitionByRange(*keys, "_v")
              .withColumn("_part", F.spark_partition_id()).checkpoint())
    parts = counts.groupBy(*keys, "_part").agg(F.sum("_c").alias("_size"), F.sum(F.col("_v") * F.col("_c")).alias("_sum"),
                                               F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    groups = parts.groupBy(*keys).agg(F.sum("_size").alias("n"), (F.sum("_sum") / F.sum("_size")).alias("mean"),
                                      F.min("_min").alias("min"), F.max("_max").alias("max")).where("n > 0")

    through = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_part"))
    total = F.sum("_size").over(Window.partitionBy(*keys))
    asked = F.explode(F.array(*[F.struct(F.lit(i).alias("target"), t.index(F.col("_n")).cast("long").alias("rank")) for i, t in enumerate(targets)]))
    places = (parts.select(*keys, "_part", "_size", (through - F.col("_size")).alias("_before"), total.alias("_n"))
              .select(*keys, "_part", "_size", "_before", asked.alias("_asked"))
              .select(*keys, "_part", "_asked.target", (F.col("_asked.rank") - F.col("_before")).alias("_rest"), "_size")
              .where("_rest >= 0 AND _rest < _size").drop("_size"))
    run = F.sum("_c").over(Window.partitionBy(*keys, "_part", "target").orderBy("_v"))
    hits = (_join(counts, places, [*keys, "_part"]).withColumn("_run", run)
            .where("_rest < _run AND _rest >= _run - _c").groupBy(*keys)
            .agg(*[F.max(F.when(F.col("target") == i, F.col("_v"))).alias(t.name) for i, t in enumerate(targets)]))
    out = _join(groups, hits, keys, "left")
    if moments:
        apart = F.col("_v") - F.col("mean")
        spread = (_join(counts, groups.select(*keys, "mean", "n"), keys).groupBy(*keys)
                  .agg(F.when(F.first("n") > 1, F.sqrt(F.sum(F.col("_c") * apart * apart) / (F.first("n") - 1))).alias("std")))
        out = _join(out, spread, keys, "left")
    return out.select(*keys, "n", *[t.name for t in targets], *(MOMENTS if moments else ())).checkpoint()


def quantile_targets(probs: list[float]) -> list[Target]:
    """Targets for linear interpolation at place p x (n - 1): the values at floor and ceil."""
    out = []
    for j, p in enumerate(probs):
        out.append(Target(f"_q{j}_lo", lambda n, p=p: F.floor(F.lit(p) * (n - 1))))
        out.append(Target(f"_q{j}_hi", lambda n, p=p: F.ceil(F.lit(p) * (n - 1))))
    return out


def interpolated_quantiles(df: DataFrame, keys: list[str], value: str | Column,
                           probs: list[float], names: list[str], moments: bool = False) -> DataFrame:
    """Per group: ``n`` and the quantiles at place p x (n - 1), interpolating linearly.

    This is the default of pandas, NumPy and Spark's ``percentile``.
    """
    res = order_statistics(df, keys, value, quantile_targets(probs), moments)
    out = [F.col(k) for k in keys] + [F.col("n")] + [F.col(name) for name in (MOMENTS if moments else ())]
    for j, (p, name) in enumerate(zip(probs, names)):
        h = F.lit(p) * (F.col("n") - 1)
        frac = h - F.floor(h)
        lo, hi = F.col(f"_q{j}_lo"), F.col(f"_q{j}_hi")
        out.append((lo + frac * (hi - lo)).alias(name))
    return res.select(*out)
