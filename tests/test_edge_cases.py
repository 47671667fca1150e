"""Hand-made inputs with expectations worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from clicklens.functions.columns import relevance
from clicklens.operators import clean as C
from clicklens.operators import datasets as D
from clicklens.operators import features as FE
from clicklens.operators import profile as P
from clicklens.operators import ranking as R
from clicklens.sources.logs import read_train

from tables import data_dir


def test_relevance_booking_wins_and_null_flag(spark):
    df = spark.createDataFrame([(0, 0), (1, 0), (1, 1), (0, 1), (1, None)], "click_bool int, booking_bool int")
    assert [r[0] for r in df.select(relevance()).collect()] == [0, 1, 5, 5, 1]


@pytest.mark.parametrize("n,cap,changed", [(100, 97.0, 3), (33, 33.0, 0)])
def test_winsorize_order_statistic(spark, n, cap, changed):
    df = spark.createDataFrame([(float(i),) for i in range(1, n + 1)] + [(None,)], "price_usd double")
    out = C.winsorize(df.withColumn("orig", F.col("price_usd")), "price_usd", cap_col="cap").collect()
    assert {r["cap"] for r in out} == {cap}
    assert sum(1 for r in out if r["orig"] is not None and r["orig"] != r["price_usd"]) == changed
    assert [r["price_usd"] for r in out if r["orig"] is None] == [None]


def test_fill_mean_of_integers_is_not_truncated(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "x int")
    assert [r[0] for r in C.fill_mean(df, ["x"]).collect()] == [1.0, 2.0, 1.5]


def test_date_parts_monday_is_zero(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 13, 0),)], "date_time timestamp_ntz")
    r = C.date_parts(df, parts=("month", "hour", "dayofweek", "time_of_day", "nonsense")).first()
    assert (r["month"], r["hour"], r["dayofweek"], r["time_of_day"]) == (1, 13, 0, "13:00:00")


def test_price_order_dense_and_null(spark):
    df = spark.createDataFrame([(1, p) for p in (80.0, 100.0, 100.0, 120.0, None)], "srch_id long, price_usd double")
    got = sorted((r["price_usd"] is None, r["price_usd"] or 0, r["price_order"])
                 for r in FE.reciprocal_price_rank(df).collect())
    assert [g[2] for g in got] == [1.0, 0.5, 0.5, pytest.approx(1 / 3), None]


def test_item_statistics_single_row_and_median(spark):
    df = spark.createDataFrame([(1, 4.0)] + [(2, v) for v in (1.0, 2.0, 3.0, 10.0)], "prop_id long, v double")
    res = {r["prop_id"]: r for r in FE.item_statistics(df, columns=["v"]).collect()}
    assert (res[1]["v_mean"], res[1]["v_median"], res[1]["v_std"]) == (4.0, 4.0, -1.0)
    assert res[2]["v_median"] == 2.5


def test_position_statistics(spark):
    df = spark.createDataFrame([(1, 1, 0), (1, 3, 0), (1, 9, 1), (2, 5, 1)], "prop_id long, position int, random_bool int")
    res = {r["prop_id"]: r for r in FE.position_statistics(df).collect()}
    assert (res[1]["position_mean"], res[1]["position_median"]) == (0.5, 0.5)
    assert res[1]["position_std"] == pytest.approx(1.414214, abs=1e-6)
    assert (res[2]["position_mean"], res[2]["position_median"], res[2]["position_std"]) == (None, None, None)


def test_item_rates_cold_start_is_item_mean(spark):
    rows = [(1, 1, 0, 0), (1, 0, 0, 0)] + [(2, 0, 0, 0)] * 8
    train = spark.createDataFrame(rows, "prop_id long, booking_bool int, click_bool int, random_bool int")
    test = spark.createDataFrame([(3,)], "prop_id long")
    res = {r["prop_id"]: r for r in FE.item_rates(train, test).collect()}
    assert (res[1]["book_probability"], res[2]["book_probability"], res[3]["book_probability"]) == (0.5, 0.0, 0.25)
    assert res[3]["in_train"] is False and res[1]["in_train"] is True


def test_click_rate_filters_numerator_only(spark):
    rows = [(1, 0, 1, 0), (1, 0, 0, 0), (1, 0, 1, 1), (1, 0, 1, 1)]
    train = spark.createDataFrame(rows, "prop_id long, booking_bool int, click_bool int, random_bool int")
    assert FE.fit_item_rates(train).first()["click_probability"] == 0.25


def test_group_split_rounds_half_to_even(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "srch_id long")
    counts = {r["split"]: r["count"] for r in D.group_split(df, 0.85, 7).groupBy("split").count().collect()}
    assert counts == {"train": 8, "validation": 2}


def test_standardize_constant_column(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0), (None, 5.0)], "a double, b double")
    stats = D.fit_standardizer(df, ["a", "b"])
    out = D.apply_standardizer(df, stats, ["a", "b"]).collect()
    assert [r["a"] for r in out] == [-1.0, 1.0, None]
    assert [r["b"] for r in out] == [0.0, 0.0, 0.0]


def test_ndcg_empty_group_zero_or_one(spark):
    df = spark.createDataFrame([(1, 1, 5), (1, 2, 0), (2, 1, 0), (2, 2, 0)], "srch_id long, position int, label int")
    order = [F.asc("position")]
    assert R.mean_ndcg(R.group_dcg(df, order)).first()["mean_ndcg"] == 0.5
    assert R.mean_ndcg(R.group_dcg(df, order, empty="one")).first()["mean_ndcg"] == 1.0


def test_no_pairs_for_equal_labels_or_single_rows(spark):
    df = spark.createDataFrame([(1, 10, 1), (1, 11, 1), (2, 12, 5)], "srch_id long, prop_id long, label int")
    assert R.ranknet_pairs(df).count() == 0


def test_worked_example_dcg_and_pair_weights(spark):
    # Labels 0, 1, 0 shown in that order, and a second search with labels 0, 2.
    rows = [(1, 1, 10, 0), (1, 2, 11, 1), (1, 3, 12, 0), (2, 1, 20, 0), (2, 2, 21, 2)]
    df = spark.createDataFrame(rows, "srch_id long, position int, prop_id long, label int") \
        .withColumn("price_usd", F.lit(1.0))
    per = {r["srch_id"]: r for r in R.group_dcg(df, R.shown_order(), k=None).collect()}
    assert per[1]["dcg"] == pytest.approx(0.630930, abs=1e-6) and per[1]["ideal_dcg"] == 1.0
    assert per[2]["dcg"] == pytest.approx(1.892789, abs=1e-6) and per[2]["ideal_dcg"] == 3.0
    w = sorted((r["srch_id"], r["worse_prop_id"], round(r["weight"], 6)) for r in R.lambdarank_pairs(df).collect())
    assert w == [(1, 10, 0.36907), (1, 12, 0.13093), (2, 20, 0.36907)]


def test_box_summary_example(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 100)] + [(None,)], "x double")
    s, out = P.box_summaries(df, ["x"])
    r = s.first()
    assert (r["n"], r["q1"], r["median"], r["q3"]) == (5, 2.0, 3.0, 4.0)
    assert (r["lower_whisker"], r["upper_whisker"], r["outliers"]) == (1.0, 4.0, 1)
    assert [x["value"] for x in out.collect()] == [100.0]


def test_month_present_only_in_test(spark):
    train = spark.createDataFrame([(1, dt.datetime(2024, 3, 5))], "srch_id long, date_time timestamp_ntz")
    test = spark.createDataFrame([(2, dt.datetime(2024, 4, 5)), (2, dt.datetime(2024, 4, 5))],
                                 "srch_id long, date_time timestamp_ntz")
    res = {r["label"]: (r["train_searches"], r["test_searches"]) for r in P.monthly_searches(train, test).collect()}
    assert res == {"Mar 2024": (1, 0), "Apr 2024": (0, 1)}


def test_csv_null_empty_and_nan_read_as_null(spark, tmp_path):
    from pyspark.sql import types as T
    from clicklens.sources.logs import read_csv_log
    path = tmp_path / "log.csv"
    path.write_text("srch_id,price_usd\n1,NULL\n2,\n3,NaN\n4,2.5\n")
    schema = T.StructType([T.StructField("srch_id", T.LongType()), T.StructField("price_usd", T.DoubleType())])
    got = [r["price_usd"] for r in read_csv_log(spark, str(path), schema).orderBy("srch_id").collect()]
    assert got == [None, None, None, 2.5]


def test_logs_read_alike_from_csv_and_parquet(spark, tmp_path):
    from clicklens.sources.logs import read_logs
    stored = read_logs(spark, data_dir("odd"))
    for name, log in zip(("train_impressions", "test_impressions"), stored):
        log.write.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(str(tmp_path / f"{name}.csv"), header=True, nullValue="NULL")
    for log, copy in zip(stored, read_logs(spark, str(tmp_path))):
        assert copy.dtypes == log.dtypes and copy.count() == log.count() > 0
        assert copy.exceptAll(log).count() == 0


def test_complete_columns_counts_nan_as_missing(spark):
    df = spark.createDataFrame([(1.0, float("nan")), (2.0, 1.0)], "a double, b double")
    assert C.complete_columns(df) == [("a", 1)]


def test_correlation_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 7.0, 5.0)], "a double, b double, c double")
    res = {(r["column_a"], r["column_b"]): r["corr"] for r in P.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert res[("a", "a")] == pytest.approx(1.0) and res[("a", "c")] is None
    assert res[("a", "b")] == pytest.approx(res[("b", "a")]) and -1 <= res[("a", "b")] <= 1
    assert not math.isnan(res[("a", "b")])


def test_filter_log_pushes_equality_filters(spark):
    df = C.filter_log(read_train(spark, data_dir("sf0.001")), random_order=False, clicked=True)
    assert df.where("random_bool <> 0 OR click_bool <> 1").count() == 0
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "EqualTo(random_bool,0)" in plan


def test_drop_non_features_keeps_keys_and_features(spark):
    df = spark.createDataFrame([(1, 2, 3, 0, 1, 5.0)], "srch_id long, prop_id long, position int, click_bool int, "
                                                       "label int, price_usd double")
    assert C.drop_non_features(df).columns == ["srch_id", "prop_id", "price_usd"]


def test_rates_leave_out_the_own_search(spark):
    """Hotel 1 is in searches 1 (booked) and 2, hotel 2 in search 2 only; outcomes are made up for the test."""
    log = "srch_id long, prop_id long, random_bool int, click_bool int, booking_bool int"
    rows = [(1, 1, 0, 1, 1), (2, 1, 0, 0, 0), (2, 2, 0, 1, 0)]
    rates = {(r[0], r[1]): (r[2], r[3]) for r in FE.rates_without_own_group(spark.createDataFrame(rows, log)).collect()}
    assert rates == {(1, 1): (0.0, 0.0), (2, 1): (1.0, 1.0), (2, 2): (1.0, 1.0)}
    alone = FE.rates_without_own_group(spark.createDataFrame(rows[:1], log)).collect()
    assert [tuple(r) for r in alone] == [(1, 1, None, None)]


def test_own_outcomes_never_show_in_own_rates(spark):
    train = read_train(spark, data_dir("sf0.001")).select("srch_id", "prop_id", "random_bool", "click_bool", "booking_bool")
    one = train.agg({"srch_id": "min"}).first()[0]
    own = F.col("srch_id") == one
    other = train.withColumns({c: F.when(own, 1 - F.col(c)).otherwise(F.col(c)) for c in ("click_bool", "booking_bool")})
    before, after = (sorted(map(tuple, FE.rates_without_own_group(df).where(own).collect())) for df in (train, other))
    assert before and before == after


def test_drift_is_the_largest_difference_of_shares(spark):
    columns = "x double, y int"
    a = spark.createDataFrame([(1.0, 1), (2.0, None), (3.0, 1), (4.0, 1)], columns)
    b = spark.createDataFrame([(3.0, None), (4.0, None), (5.0, None), (6.0, None), (float("nan"), None)], columns)
    assert [tuple(r) for r in P.column_drift(a, b, ["x", "y"]).orderBy("column_name").collect()] == [("x", 0.0, 0.2, 0.5), ("y", 0.25, 1.0, None)]
    assert [tuple(r) for r in P.column_drift(a.limit(0), b, ["x"]).collect()] == [("x", None, 0.2, None)]


def test_slots_explain_clicks(spark):
    """Two hotels share a slot and one is clicked (made up for the test): both expect half a click."""
    rows = spark.createDataFrame([(1, 0, 1, 1, 0), (2, 0, 1, 0, 0)], "prop_id long, random_bool int, position int, click_bool int, booking_bool int")
    assert sorted(map(tuple, FE.position_corrected_rates(rows).collect())) == [(1, 1, 1, 0.5, 2.0, 0, 0.0, None), (2, 1, 0, 0.5, 0.0, 0, 0.0, None)]
