"""Jobs whose results depend on a split or on training, and the ranking file, on small tables."""

from __future__ import annotations

import os
import re
import shutil

import pytest
from pyspark.sql import functions as F

from clicklens.plans import evaluation, models
from clicklens.sources import store
from clicklens.streaming import jobs as J

from tables import data_dir


def folder_with(tmp_path, **tables):
    """A copy of the dirty tables in which the given ones are replaced."""
    for name in ("train_impressions", "test_impressions", "test_outcomes"):
        if name in tables:
            tables[name].write.parquet(str(tmp_path / f"{name}.parquet"))
        else:
            shutil.copy(os.path.join(data_dir("odd"), f"{name}.parquet"), tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_validation_outcomes_do_not_reach_the_rates(spark, tmp_path):
    first = models.leak_free_splits(spark, data_dir("odd"))
    held = first.where("split = 'validation'").select("srch_id").distinct()
    train = spark.read.parquet(os.path.join(data_dir("odd"), "train_impressions.parquet"))
    other = train.join(held.withColumn("held", F.lit(True)), "srch_id", "left")
    for flag in ("click_bool", "booking_bool"):
        other = other.withColumn(flag, F.when(F.col("held"), 1 - F.col(flag)).otherwise(F.col(flag)).cast("int"))
    second = models.leak_free_splits(spark, folder_with(tmp_path, train_impressions=other.select(train.columns)))
    rows = lambda df: sorted((*r[:3], round(r[3], 9), round(r[4], 9)) for r in df.collect())
    assert rows(first) == rows(second)
    learnt = train.join(first.where("split = 'train'").select("srch_id").distinct(), "srch_id", "left_semi")
    rates = {r.prop_id: r.rate for r in learnt.groupBy("prop_id").agg(F.avg((F.col("booking_bool") == 1).cast("int")).alias("rate")).collect()}
    mean = sum(rates.values()) / len(rates)
    assert all(r.book_probability == pytest.approx(rates.get(r.prop_id, mean)) for r in first.collect())


def test_each_ranking_file_is_kept(spark, tmp_path):
    for _ in range(2):
        evaluation.ranking_file(spark, data_dir("odd"), str(tmp_path))
    names = [n for n in os.listdir(tmp_path) if n.endswith(".csv")]
    assert len(names) == 2
    assert all(re.fullmatch(r"submission_booking_rate_\d{4}(_\d\d){2}-\d\d_\d\d_\d\d\.csv", n) for n in names)


def test_streamed_split_equals_the_hash_split(spark):
    from clicklens.plans.preparation import hash_search_split
    rows = J.streaming_search_split(spark, data_dir("odd")).collect()
    train = spark.read.parquet(os.path.join(data_dir("odd"), "train_impressions.parquet"))
    assert {(r.srch_id, r.split) for r in rows} == {tuple(r) for r in hash_search_split(spark, data_dir("odd")).select("srch_id", "split").collect()}
    assert {r.srch_id: r.rows for r in rows} == {r.srch_id: r["count"] for r in train.groupBy("srch_id").count().collect()}


def test_feature_sets_are_ranked_one_by_one(spark):
    sets = {k: v for k, v in models.feature_sets().items() if k in ("base", "all")}
    assert [len(v) for v in models.feature_sets().values()] == [50, 52, 62, 55, 69]
    ranked = models.compare_feature_groups(spark, data_dir("sf0.001"), sets)
    counts = ranked.groupBy("feature_set", "srch_id").agg(F.count("*").alias("n"), F.count_distinct("rank").alias("d"), F.max("rank").alias("top"))
    assert counts.where("n <> d OR n <> top").count() == 0
    assert {r.feature_set for r in counts.select("feature_set").distinct().collect()} == set(sets)


def test_the_task_that_writes_a_ranking_file_sorts_nothing(spark, tmp_path, monkeypatch):
    """Its memory would grow with the ranking, so it gets rows that others have sorted and stored."""
    frame, plans = type(spark.range(1)), []
    coalesce = frame.coalesce

    def watched(rows, parts):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return coalesce(rows, parts)

    monkeypatch.setattr(frame, "coalesce", watched)
    ranked = spark.range(5000).selectExpr("id % 500 AS srch_id", "id AS prop_id", "id DIV 500 AS rank").repartition(7)
    path = store.write_ranking_file(ranked, str(tmp_path), "made_up")
    with open(path) as lines:
        assert lines.read().split() == ["srch_id,prop_id"] + [f"{s},{s + 500 * r}" for s in range(500) for r in range(10)]
    assert plans and not any("Sort" in plan for plan in plans)
