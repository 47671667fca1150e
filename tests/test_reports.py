"""Reports on small logs with values that are easy to get wrong."""

from __future__ import annotations

import os

import pytest

from clicklens.operators import profile as P
from clicklens.plans import profiling
from clicklens.sources.logs import read_train
from clicklens.streaming import jobs as streaming

from tables import data_dir, rows_of


def test_large_ids_stay_apart(spark):
    ids = spark.createDataFrame([(2**53,), (2**53 + 1,), (5,), (None,)], "prop_id long")
    row = P.key_overlap(ids, ids.where("prop_id = 5"), ["prop_id"]).first()
    assert (row.train_distinct, row.test_distinct, row.union, row.shared) == (3, 1, 3, 1)


def test_correlation_of_constant_and_tiny_columns(spark):
    rows = [(float(i), i * 1e-7, 3.5) for i in range(20)]
    found = {(r.column_a, r.column_b): r["corr"] for r in P.correlation_matrix(spark.createDataFrame(rows, "a double, tiny double, same double"), ["a", "tiny", "same"]).collect()}
    assert found["a", "tiny"] == pytest.approx(1.0)
    assert found["same", "same"] is None and found["a", "same"] is None


def test_box_summary_of_a_column_without_values(spark):
    log = spark.createDataFrame([(1.0, None), (2.0, None)], "price double, empty double")
    found = {r.column_name: r for r in P.box_summaries(log, ["price", "empty"])[0].collect()}
    assert found["price"].n == 2
    assert (found["empty"].n, found["empty"].median, found["empty"].outliers) == (0, None, 0)


def test_profiles_of_an_empty_log(spark):
    empty = spark.createDataFrame([], "random_bool int, click_bool int")
    assert {r.missing for r in P.missing_profile(empty).collect()} == {None}
    assert P.flag_shares(empty, ["random_bool"]).first().share_true is None


def test_streams_read_a_log_of_part_files(spark, tmp_path):
    read_train(spark, data_dir("sf0.001")).repartition(3).write.parquet(str(tmp_path / "train_impressions.parquet"))
    found = streaming.streaming_position_bias(spark, str(tmp_path))
    expected = profiling.position_bias(spark, data_dir("sf0.001"))
    assert rows_of(map(tuple, found.collect())) == rows_of(map(tuple, expected.select(found.columns).collect()))
