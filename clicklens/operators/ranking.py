"""Ranking within groups, DCG and NDCG, training pairs and ranking gradients.

Everything here partitions by the group key only: one shuffle by group
serves every window and self-join that follows, and groups (one search's
result list) are small. Pair generation joins keys, labels and ranks only,
never feature vectors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens import schema as S
from clicklens.functions.columns import discount, exp_gain

GainFn = Callable[[Column], Column]


def shown_order(item: str = S.ITEM) -> list[Column]:
    """The order a list was shown in: position, then item id, then price and label as
    tie-breakers so re-sent rows with other values rank the same way every run."""
    return [F.asc("position"), F.asc(item), F.asc_nulls_last("price_usd"), F.desc(S.LABEL)]


def rank_within_group(df: DataFrame, score: str = "score", group: str = S.GROUP,
                      tie: list[Column] | None = None, out: str = "rank",
                      k: int | None = None) -> DataFrame:
    """1-based rank by descending score within each group; ties by item id ascending.

    With ``k`` only the top-k rows per group remain (planned as a per-group limit).
    """
    order = [F.desc(score)] + (tie if tie is not None else [F.asc(S.ITEM)])
    res = df.withColumn(out, F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return res.where(F.col(out) <= k) if k is not None else res


def group_dcg(df: DataFrame, order: list[Column], group: str = S.GROUP, label: str = S.LABEL,
              k: int | None = 5, gain: GainFn = exp_gain, empty: str = "zero",
              extra: list[Column] | None = None) -> DataFrame:
    """Per group: dcg of the rows in ``order``, the ideal dcg and ndcg, both cut at ``k``.

    Groups whose ideal dcg is 0 (no relevant row) get ndcg 0, or 1 with
    ``empty="one"``. ``extra`` adds aggregate columns to the same pass.
    """
    w_rank = Window.partitionBy(group).orderBy(*order)
    w_ideal = Window.partitionBy(group).orderBy(F.desc(label))
    ranked = (df.withColumn("_r", F.row_number().over(w_rank))
              .withColumn("_ri", F.row_number().over(w_ideal))
              .withColumn("_g", gain(F.col(label)).cast("double")))
    res = ranked.groupBy(group).agg(
        F.sum(F.col("_g") * discount("_r", k)).alias("dcg"),
        F.sum(F.col("_g") * discount("_ri", k)).alias("ideal_dcg"),
        *(extra or []),
    )
    fill = F.lit(0.0) if empty == "zero" else F.lit(1.0)
    return res.withColumn("ndcg", F.when(F.col("ideal_dcg") > 0, F.col("dcg") / F.col("ideal_dcg"))
                          .otherwise(fill))


def mean_ndcg(per_group: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Plain mean of per-group ndcg (each group counts once), with the group count."""
    return per_group.groupBy(*(by or [])).agg(F.count(F.lit(1)).alias("searches"),
                                            F.avg("ndcg").alias("mean_ndcg"))


def ndcg_of_scores(scored: DataFrame, labels: DataFrame, score: str = "score",
                   cuts: list[int | None] = (5,), group: str = S.GROUP, item: str = S.ITEM) -> DataFrame:
    """Mean NDCG of a scoring at several cuts: rank by score (ties by item), label 0 without outcome.

    ``scored`` has (group, item, score); ``labels`` has (group, item, label).
    One row per cut: cut ('all' for no cut), searches, mean_ndcg.
    """
    joined = (scored.join(labels, [group, item], "left")
              .withColumn(S.LABEL, F.coalesce(F.col(S.LABEL), F.lit(0))))
    out = None
    for k in cuts:
        per = group_dcg(joined, [F.desc(score), F.asc(item)], group, S.LABEL, k)
        m = mean_ndcg(per).select(F.lit("all" if k is None else str(k)).alias("cut"), "*")
        out = m if out is None else out.unionByName(m)
    return out


def _pair_frame(df: DataFrame, group: str, item: str, label: str, cols: list[str]) -> DataFrame:
    # Groups whose labels are all equal yield no pairs; drop them before the join.
    w = Window.partitionBy(group)
    return (df.select(group, item, label, *cols)
            .withColumn("_min", F.min(label).over(w)).withColumn("_max", F.max(label).over(w))
            .where(F.col("_min") < F.col("_max")).drop("_min", "_max"))


def _parity(*cols: Column) -> Column:
    return sum((F.pmod(c, F.lit(2)) for c in cols), F.lit(0)) % 2


def ranknet_pairs(df: DataFrame, group: str = S.GROUP, item: str = S.ITEM,
                  label: str = S.LABEL) -> DataFrame:
    """Every same-group pair of rows with unequal labels, once, with weight 1.

    Rows count as delivered, so a repeated row pairs again. The orientation is
    decided by the parity of (group + both items): odd puts the better row on
    the left with target 1, even puts it on the right with target 0. The
    pairwise loss is symmetric, so orientation does not change training.
    """
    base = _pair_frame(df, group, item, label, [])
    a = base.select(group, F.col(item).alias("_ai"), F.col(label).alias("_al"))
    b = base.select(group, F.col(item).alias("_bi"), F.col(label).alias("_bl"))
    p = a.join(b, group).where(F.col("_al") > F.col("_bl"))
    odd = _parity(F.col(group), F.col("_ai"), F.col("_bi")) == 1
    return p.select(
        group,
        F.when(odd, F.col("_ai")).otherwise(F.col("_bi")).alias("left_prop_id"),
        F.when(odd, F.col("_bi")).otherwise(F.col("_ai")).alias("right_prop_id"),
        F.when(odd, F.lit(1)).otherwise(F.lit(0)).alias("target"),
        F.lit(1.0).alias("weight"),
    )


def lambdarank_pairs(df: DataFrame, order: list[Column] | None = None, group: str = S.GROUP,
                     item: str = S.ITEM, label: str = S.LABEL, gain: GainFn = exp_gain) -> DataFrame:
    """Unequal-label pairs weighted by the NDCG change of swapping them in ``order``.

    weight = |(gain_better - gain_worse) x (disc_better - disc_worse)| / ideal,
    with ranks from the given order (the shown order by default) and an uncut
    ideal DCG of the group. The weights are fixed, not updated from scores.
    """
    order = order or shown_order(item)
    w_rank = Window.partitionBy(group).orderBy(*order)
    w_ideal = Window.partitionBy(group).orderBy(F.desc(label))
    w_all = Window.partitionBy(group)
    ranked = (df.withColumn("_r", F.row_number().over(w_rank))
              .withColumn("_ri", F.row_number().over(w_ideal))
              .withColumn("_g", gain(F.col(label)).cast("double"))
              .withColumn("_d", discount("_r"))
              .withColumn("_idcg", F.sum(F.col("_g") * discount("_ri")).over(w_all)))
    base = _pair_frame(ranked, group, item, label, ["_g", "_d", "_idcg"])
    a = base.select(group, F.col(item).alias("better_prop_id"), F.col(label).alias("_al"),
                    F.col("_g").alias("_ga"), F.col("_d").alias("_da"), "_idcg")
    b = base.select(group, F.col(item).alias("worse_prop_id"), F.col(label).alias("_bl"),
                    F.col("_g").alias("_gb"), F.col("_d").alias("_db"))
    p = a.join(b, group).where(F.col("_al") > F.col("_bl"))
    weight = F.abs((F.col("_ga") - F.col("_gb")) * (F.col("_da") - F.col("_db"))) / F.col("_idcg")
    return p.select(group, "better_prop_id", "worse_prop_id", weight.alias("weight"))


def pair_counts(df: DataFrame, group: str = S.GROUP, label: str = S.LABEL,
                grades: tuple[int, ...] = (0, 1, 5)) -> DataFrame:
    """Per group: rows, rows per grade and the number of unequal-label row pairs."""
    counts = [F.count_if(F.col(label) == g).alias(f"n{g}") for g in grades]
    res = df.groupBy(group).agg(F.count(F.lit(1)).alias("rows"), *counts)
    pairs = F.lit(0)
    for i, gi in enumerate(grades):
        for gj in grades[i + 1:]:
            pairs = pairs + F.col(f"n{gi}") * F.col(f"n{gj}")
    return res.withColumn("pairs", pairs.cast("long"))


def first_round_gradients(df: DataFrame, k: int | None = 5, group: str = S.GROUP,
                          item: str = S.ITEM, label: str = S.LABEL,
                          grades: tuple[int, ...] = (0, 1, 5), gain: GainFn = exp_gain,
                          order: list[Column] | None = None) -> DataFrame:
    """LambdaMART gradient g and curvature h per row when every score is equal (zero).

    Rows are ranked by ``order`` (item id by default). For a pair with label_a >
    label_b, delta = |(gain_a - gain_b)(disc_a - disc_b)| / ideal with disc cut
    at k, rho = 0.5; g gets +rho x delta on a and -rho x delta on b, h gets
    rho(1 - rho) x delta on both. Pairs are never materialised: within a
    label grade every row has the same gain, so each row's sum over a grade
    is a function of running sums of the discount over the rows before and
    after it, computed by windows in linear time per group.
    """
    order = order or [F.asc(item), F.asc_nulls_last("price_usd"), F.desc(label)]
    rho = 0.5
    w_rank = Window.partitionBy(group).orderBy(*order)
    w_before = w_rank.rowsBetween(Window.unboundedPreceding, -1)
    w_ideal = Window.partitionBy(group).orderBy(F.desc(label))
    w_all = Window.partitionBy(group)
    r = (df.withColumn("rank", F.row_number().over(w_rank))
         .withColumn("_ri", F.row_number().over(w_ideal))
         .withColumn("_g", gain(F.col(label)).cast("double"))
         .withColumn("_d", discount("rank", k))
         .withColumn("_ideal", F.sum(F.col("_g") * discount("_ri", k)).over(w_all)))
    g_sum = F.lit(0.0)
    h_sum = F.lit(0.0)
    for c in grades:
        in_c = F.col(label) == c
        gc = gain(F.lit(c)).cast("double")
        sb = F.coalesce(F.sum(F.when(in_c, F.col("_d"))).over(w_before), F.lit(0.0))
        nb = F.coalesce(F.sum(F.when(in_c, F.lit(1.0))).over(w_before), F.lit(0.0))
        tc = F.coalesce(F.sum(F.when(in_c, F.col("_d"))).over(w_all), F.lit(0.0))
        ncount = F.coalesce(F.sum(F.when(in_c, F.lit(1.0))).over(w_all), F.lit(0.0))
        sa = tc - sb
        na = ncount - nb
        spread = (sb - nb * F.col("_d")) + (na * F.col("_d") - sa)
        other = F.col(label) != c
        dg = F.abs(F.col("_g") - gc) * spread
        sign = F.when(F.col(label) > c, F.lit(1.0)).otherwise(F.lit(-1.0))
        g_sum = g_sum + F.when(other, sign * dg).otherwise(F.lit(0.0))
        h_sum = h_sum + F.when(other, dg).otherwise(F.lit(0.0))
    pos = F.col("_ideal") > 0
    g = F.when(pos, F.lit(rho) * g_sum / F.col("_ideal")).otherwise(F.lit(0.0))
    h = F.when(pos, F.lit(rho * (1 - rho)) * h_sum / F.col("_ideal")).otherwise(F.lit(0.0))
    return r.select(group, item, F.col(label).cast("int").alias(label),
                    F.col("rank").cast("int").alias("rank"), g.alias("g"), h.alias("h"))
