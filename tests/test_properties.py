"""Properties: exact quantiles against NumPy, splits, gradients against brute force, keyed merges."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clicklens.functions.columns import relevance
from clicklens.operators import datasets as D
from clicklens.operators import quantiles as Q
from clicklens.operators import ranking as R
from clicklens.sources.logs import read_train

from tables import data_dir, pairwise_gradients


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-5, 40).map(float)), min_size=1, max_size=300))
def test_interpolated_quantiles_match_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    res = Q.interpolated_quantiles(df, [], "x", [0.25, 0.5, 0.97], ["a", "b", "c"]).collect()
    real = [v for v in values if v is not None]
    if not real:
        assert res == []
        return
    r = res[0]
    exp = np.quantile(np.array(real), [0.25, 0.5, 0.97])
    assert r["n"] == len(real)
    assert [r["a"], r["b"], r["c"]] == pytest.approx(list(exp))


def test_order_statistics_per_group(spark):
    """Groups of unlike size (one of them NULL), many ties, and a group of one value."""
    rng = np.random.default_rng(3)
    vals = np.concatenate([np.round(rng.lognormal(3, 1.5, 5000), 1), np.full(500, 87.5), [4.0]])
    group = np.concatenate([np.arange(5000) % 3, np.zeros(500, int), [9]])
    df = spark.createDataFrame([(float(v), None if g == 2 else int(g)) for v, g in zip(vals, group)], "x double, g int").repartition(5)
    cap = Q.Target("k", lambda n: n - F.floor(F.lit(0.03) * n) - 1)
    beyond = Q.Target("none", lambda n: n)
    got = {r["g"]: r for r in Q.order_statistics(df, ["g"], "x", [cap, beyond], moments=True).collect()}
    assert len(got) == 4
    for g in (0, 1, 2, 9):
        part, r = np.sort(vals[group == g]), got[None if g == 2 else g]
        n = len(part)
        assert (r["n"], r["k"], r["none"], r["min"], r["max"]) == (n, part[n - int(np.floor(0.03 * n)) - 1], None, part[0], part[-1])
        assert r["mean"] == pytest.approx(part.mean())
        assert r["std"] == (pytest.approx(part.std(ddof=1)) if n > 1 else None)


def test_group_split_exact_disjoint_and_seeded(spark):
    train = read_train(spark, data_dir("sf0.001"))
    n = train.select("srch_id").distinct().count()
    a = D.group_split(train, 0.85, 11)
    b = D.group_split(train.orderBy(F.rand(5)).repartition(3), 0.85, 11)
    assert a.count() == n
    assert a.where("split = 'train'").count() == int(round(0.85 * n))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    c = D.group_split(train, 0.85, 12)
    assert sorted(map(tuple, a.collect())) != sorted(map(tuple, c.collect()))


def test_hash_split_within_bounds_and_stable(spark):
    train = read_train(spark, data_dir("sf0.01"))
    s = D.hash_split(train, 0.85, 42)
    n = s.count()
    t = s.where("split = 'train'").count()
    assert abs(t - 0.85 * n) <= max(3, 4 * (0.1275 * n) ** 0.5)
    sub = D.hash_split(train.where("srch_id % 2 = 0"), 0.85, 42)
    joined = sub.join(s, "srch_id").where(sub.split != s.split)
    assert joined.count() == 0


def test_first_round_gradients_match_pairwise(spark):
    df = read_train(spark, data_dir("odd")).withColumn("label", relevance())
    fast = R.first_round_gradients(df, k=5)
    b = {}
    for search, own in df.toPandas().sort_values(["srch_id", "prop_id", "price_usd", "label"], ascending=[True, True, True, False]).groupby("srch_id"):
        g, h = pairwise_gradients(np.zeros(len(own)), 2.0 ** own["label"].to_numpy(float) - 1, 5)
        b |= {(search, i + 1): (g[i], h[i]) for i in range(len(own))}
    f = {(r["srch_id"], r["rank"]): (r["g"], r["h"]) for r in fast.collect()}
    for key, (g, h) in b.items():
        assert f[key][0] == pytest.approx(g, abs=1e-9) and f[key][1] == pytest.approx(h, abs=1e-9)
    sums = fast.groupBy("srch_id").agg(F.sum("g").alias("g"), F.min("h").alias("h")).collect()
    assert all(abs(r["g"]) < 1e-9 and r["h"] >= 0 for r in sums)


def test_pair_weight_is_ndcg_change_of_swap(spark):
    rows = [(1, p, 100 + p, lab) for p, lab in enumerate([0, 1, 5, 0, 1], start=1)]
    df = spark.createDataFrame(rows, "srch_id long, position int, prop_id long, label int").withColumn("price_usd", F.lit(1.0))
    labels = [lab for *_, lab in rows]
    def gain(y):
        return 2.0 ** y - 1

    def dcg(ls):
        return sum(gain(y) / np.log2(i + 2) for i, y in enumerate(ls))
    ideal = dcg(sorted(labels, reverse=True))
    for r in R.lambdarank_pairs(df).collect():
        i, j = r["better_prop_id"] - 101, r["worse_prop_id"] - 101
        swapped = list(labels)
        swapped[i], swapped[j] = swapped[j], swapped[i]
        assert r["weight"] == pytest.approx(abs(dcg(labels) - dcg(swapped)) / ideal)


def test_pair_count_law(spark):
    df = read_train(spark, data_dir("odd")).withColumn("label", relevance())
    assert R.pair_counts(df).agg(F.sum("pairs")).first()[0] == R.ranknet_pairs(df).count()
