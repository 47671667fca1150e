"""Preparation reports and tables: labels, cleaning, features, splits, matrices, scaling."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens import schema as S
from clicklens.functions.columns import relevance
from clicklens.operators import clean as C
from clicklens.operators import datasets as D
from clicklens.operators import features as FE
from clicklens.plans.sqltext import LOGS, union_all
from clicklens.session import run_folder
from clicklens.sources.logs import read_logs, read_test, read_train, tagged_union

LABEL_EXPRESSION = "CAST(CASE WHEN booking_bool = 1 THEN 5 WHEN click_bool = 1 THEN 1 ELSE 0 END AS INTEGER)"


def relevance_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded relevance of every labelled impression: 5 booked, else 1 clicked, else 0."""
    train = read_train(spark, data_dir)
    return train.select(S.GROUP, S.ITEM, "click_bool", "booking_bool", relevance().alias(S.LABEL))


RELEVANCE_LABELS_SQL = f"SELECT srch_id, prop_id, click_bool, booking_bool, {LABEL_EXPRESSION} AS label FROM train_impressions"


def _with_calendar(df: DataFrame) -> DataFrame:
    return C.date_parts(df, S.TIME, S.DATE_PARTS)


def categorical_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes for the categorical features, fitted on the labelled log, shared code for unseen values."""
    train, test = read_logs(spark, data_dir)
    return D.fit_categorical_index(_with_calendar(train), _with_calendar(test), S.CATEGORICAL_FEATURES)


def _categorical_sql() -> str:
    exprs = {"month": "month(date_time)", "hour": "hour(date_time)", "dayofweek": "isodow(date_time) - 1"}
    parts = []
    for f in S.CATEGORICAL_FEATURES:
        e = exprs.get(f, f)
        for t, flag in (("train_impressions", 1), ("test_impressions", 0)):
            parts.append(f"SELECT '{f}' AS feature, CAST({e} AS BIGINT) AS value, {flag} AS t FROM {t}")
    return (
        "WITH v AS (\n" + union_all(parts) + "\n),\n"
        "c AS (SELECT feature, value, CAST(sum(t) AS BIGINT) AS train_rows FROM v WHERE value IS NOT NULL "
        "GROUP BY feature, value),\n"
        "m AS (SELECT feature, count(*) AS m FROM c WHERE train_rows > 0 GROUP BY feature),\n"
        "k AS (SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY train_rows DESC, value) - 1 AS code "
        "FROM c WHERE train_rows > 0)\n"
        "SELECT c.feature, c.value, c.train_rows, CAST(coalesce(k.code, m.m, 0) AS INTEGER) AS code "
        "FROM c LEFT JOIN k USING (feature, value) LEFT JOIN m USING (feature)"
    )


CATEGORICAL_INDEX_SQL = _categorical_sql()


def winsorize_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap each log's top 3% of prices at its order statistic k = n - floor(0.03 n)."""
    train, test = read_logs(spark, data_dir)
    cols = [S.GROUP, S.ITEM, "price_usd"]
    both = tagged_union(train.select(*cols), test.select(*cols))
    capped = C.winsorize(both.withColumn("price_capped", F.col("price_usd")), "price_capped", ["log"],
                         cap_col="cap")
    return capped.select("log", S.GROUP, S.ITEM, "price_usd", "cap", "price_capped")


WINSORIZE_PRICE_SQL = """
WITH p AS (
  SELECT 'train' AS log, srch_id, prop_id, price_usd FROM train_impressions
  UNION ALL SELECT 'test' AS log, srch_id, prop_id, price_usd FROM test_impressions
),
s AS (SELECT log, count(price_usd) AS n FROM p GROUP BY log),
r AS (SELECT log, price_usd, row_number() OVER (PARTITION BY log ORDER BY price_usd) AS rn FROM p
      WHERE price_usd IS NOT NULL),
c AS (SELECT r.log, r.price_usd AS cap FROM r JOIN s ON r.log = s.log WHERE r.rn = s.n - floor(0.03 * s.n))
SELECT p.log, srch_id, prop_id, price_usd, cap,
       CASE WHEN price_usd > cap THEN cap ELSE price_usd END AS price_capped
FROM p JOIN c ON p.log = c.log
"""

_IMPUTE_COLS = list(S.FILL_CONSTANTS) + S.FILL_MEAN_COLUMNS + S.COMPETITOR_COLUMNS


def impute_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill both logs' missing values with fixed constants and per-log column means."""
    train, test = read_logs(spark, data_dir)
    cols = [S.GROUP, S.ITEM] + _IMPUTE_COLS
    both = tagged_union(train.select(*cols), test.select(*cols))
    out = C.fill_mean(both, S.FILL_MEAN_COLUMNS, ["log"])
    out = C.fill_constants(out, S.FILL_CONSTANTS)
    out = C.fill_column_family(out, S.COMPETITOR_COLUMNS, 0)
    return out.select("log", *cols)


def _fill_value(c: str, mean_alias: str = "m") -> str:
    if c in S.FILL_CONSTANTS:
        return f"coalesce({c}, {S.FILL_CONSTANTS[c]})"
    if c in S.FILL_MEAN_COLUMNS:
        return f"coalesce({c}, {mean_alias}.mean_{c})"
    if c in S.COMPETITOR_COLUMNS:
        return f"coalesce({c}, 0)"
    return c


def _fill_expr(c: str, mean_alias: str = "m") -> str:
    if c in S.FILL_CONSTANTS:
        return f"coalesce({c}, {S.FILL_CONSTANTS[c]}) AS {c}"
    if c in S.FILL_MEAN_COLUMNS:
        return f"coalesce({c}, {mean_alias}.mean_{c}) AS {c}"
    if c in S.COMPETITOR_COLUMNS:
        t = "DOUBLE" if c.endswith("percent_diff") else "INTEGER"
        return f"CAST(coalesce({c}, 0) AS {t}) AS {c}"
    return c


def _impute_sql() -> str:
    cols = ["srch_id", "prop_id"] + _IMPUTE_COLS
    sel = ", ".join(cols)
    return (
        f"WITH p AS (SELECT 'train' AS log, {sel} FROM train_impressions "
        f"UNION ALL SELECT 'test' AS log, {sel} FROM test_impressions),\n"
        "m AS (SELECT log, " + ", ".join(f"avg({c}) AS mean_{c}" for c in S.FILL_MEAN_COLUMNS) + " FROM p GROUP BY log)\n"
        "SELECT p.log, " + ", ".join(_fill_expr(c) for c in cols) + " FROM p JOIN m ON p.log = m.log"
    )


IMPUTE_MISSING_VALUES_SQL = _impute_sql()

CLEAN_COLUMNS = [c for c in S.TRAIN_COLUMNS if c != S.TIME] + S.DATE_PARTS


def clean_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard cleaning step applied to each log with its own cap and means."""
    train, test = read_logs(spark, data_dir)
    out = C.clean(tagged_union(train, test), keys=["log"])
    return out.select("log", *[F.col(c).cast("int") if c in S.DATE_PARTS else F.col(c) for c in CLEAN_COLUMNS])


def _clean_sql() -> str:
    base = [c for c in S.TRAIN_COLUMNS if c != S.TIME]
    def part(log, table, cols):
        sel = ", ".join(c if c in cols else f"NULL AS {c}" for c in S.TRAIN_COLUMNS)
        return f"SELECT '{log}' AS log, {sel} FROM {table}"
    p = union_all([part(log, t, cols) for log, t, cols in LOGS])
    outs = []
    for c in base:
        if c == "price_usd":
            outs.append("CASE WHEN price_usd > cap.cap THEN cap.cap ELSE price_usd END AS price_usd")
        elif c in S.OUTCOME_COLUMNS:
            t = "DOUBLE" if c == "gross_bookings_usd" else "INTEGER"
            outs.append(f"CAST({c} AS {t}) AS {c}")
        else:
            outs.append(_fill_expr(c))
    outs += ["CAST(month(date_time) AS INTEGER) AS month", "CAST(hour(date_time) AS INTEGER) AS hour",
             "CAST(isodow(date_time) - 1 AS INTEGER) AS dayofweek"]
    return (
        "WITH p AS (\n" + p + "\n),\n"
        "m AS (SELECT log, " + ", ".join(f"avg({c}) AS mean_{c}" for c in S.FILL_MEAN_COLUMNS) + " FROM p GROUP BY log),\n"
        "s AS (SELECT log, count(price_usd) AS n FROM p GROUP BY log),\n"
        "r AS (SELECT log, price_usd, row_number() OVER (PARTITION BY log ORDER BY price_usd) AS rn FROM p "
        "WHERE price_usd IS NOT NULL),\n"
        "cap AS (SELECT r.log, r.price_usd AS cap FROM r JOIN s ON r.log = s.log WHERE r.rn = s.n - floor(0.03 * s.n))\n"
        "SELECT p.log, " + ", ".join(outs) + " FROM p JOIN m ON p.log = m.log JOIN cap ON p.log = cap.log"
    )


CLEAN_LOG_SQL = _clean_sql()


def clean_log_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second cleaning recipe on the labelled log: labels and sentinel fills."""
    return C.clean_sentinel(read_train(spark, data_dir))


def _sentinel_sql() -> str:
    rest = [c for c in S.TRAIN_COLUMNS if c not in S.NON_FEATURES]
    outs = []
    for c in rest:
        if c in S.SENTINEL_CONSTANTS:
            outs.append(f"coalesce({c}, {S.SENTINEL_CONSTANTS[c]}) AS {c}")
        elif c in S.COMPETITOR_COLUMNS:
            t = "DOUBLE" if c.endswith("percent_diff") else "INTEGER"
            outs.append(f"CAST(coalesce({c}, 0) AS {t}) AS {c}")
        else:
            outs.append(c)
    return f"SELECT srch_id, prop_id, {LABEL_EXPRESSION} AS label, " + ", ".join(outs) + " FROM train_impressions"


CLEAN_LOG_SENTINEL_SQL = _sentinel_sql()


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of each search's time, one row per log and search."""
    train, test = read_logs(spark, data_dir)
    both = tagged_union(train.select(S.GROUP, S.TIME), test.select(S.GROUP, S.TIME))
    first = both.groupBy("log", S.GROUP).agg(F.min(S.TIME).alias(S.TIME))
    parts = ["year", "month", "day", "hour", "dayofweek", "time_of_day"]
    out = C.date_parts(first, S.TIME, parts)
    return out.select("log", S.GROUP, *[F.col(p).cast("int") if p != "time_of_day" else F.col(p) for p in parts])


DATE_PARTS_SQL = """
WITH f AS (
  SELECT 'train' AS log, srch_id, min(date_time) AS t FROM train_impressions GROUP BY srch_id
  UNION ALL SELECT 'test' AS log, srch_id, min(date_time) AS t FROM test_impressions GROUP BY srch_id
)
SELECT log, srch_id, CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month,
       CAST(day(t) AS INTEGER) AS day, CAST(hour(t) AS INTEGER) AS hour,
       CAST(isodow(t) - 1 AS INTEGER) AS dayofweek, strftime(t, '%H:%M:%S') AS time_of_day
FROM f
"""


def composite_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gap features between visitor history, hotel attributes and price, on raw values."""
    train, test = read_logs(spark, data_dir)
    cols = [S.GROUP, S.ITEM, "visitor_hist_starrating", "prop_starrating", "visitor_hist_adr_usd", "price_usd",
            "prop_review_score", "prop_log_historical_price"]
    both = tagged_union(train.select(*cols), test.select(*cols))
    out = FE.historical_price_gap(FE.spend_gap(FE.rating_gaps(both)))
    return out.select("log", S.GROUP, S.ITEM, "starrating_diff", "usd_diff", "star_review_diff", "price_diff_recent")


COMPOSITE_FEATURES_SQL = union_all([
    f"SELECT '{log}' AS log, srch_id, prop_id, "
    "CAST(abs(visitor_hist_starrating - prop_starrating) AS DOUBLE) AS starrating_diff, "
    "CAST(visitor_hist_adr_usd - price_usd AS DOUBLE) AS usd_diff, "
    "CAST(abs(prop_review_score - prop_starrating) AS DOUBLE) AS star_review_diff, "
    f"CAST(abs(price_usd - exp(prop_log_historical_price)) AS DOUBLE) AS price_diff_recent FROM {t}"
    for log, t, _ in LOGS])


def price_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 / dense price rank of each impression within its search, cheapest first."""
    train, test = read_logs(spark, data_dir)
    cols = [S.GROUP, S.ITEM, "price_usd"]
    both = tagged_union(train.select(*cols), test.select(*cols))
    return FE.reciprocal_price_rank(both, ["log", S.GROUP]).select("log", *cols, "price_order")


PRICE_ORDER_SQL = union_all([
    f"SELECT '{log}' AS log, srch_id, prop_id, price_usd, CASE WHEN price_usd IS NOT NULL THEN "
    f"1.0 / dense_rank() OVER (PARTITION BY srch_id ORDER BY price_usd NULLS LAST) END AS price_order FROM {t}"
    for log, t, _ in LOGS])


def _pooled_stats_input(train: DataFrame, test: DataFrame) -> DataFrame:
    cols = [S.ITEM] + S.ITEM_STAT_COLUMNS
    pooled = train.select(*cols).unionByName(test.select(*cols))
    return C.fill_constants(pooled, {"prop_review_score": -1.0, "prop_location_score2": 0.0})


def item_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel over both logs: mean, median and sample std of four attributes; -1 when undefined."""
    train, test = read_logs(spark, data_dir)
    return FE.item_statistics(_pooled_stats_input(train, test))


def _item_stats_sql() -> str:
    aggs = []
    for c in S.ITEM_STAT_COLUMNS:
        v = f"CAST({c} AS DOUBLE)"
        aggs += [f"coalesce(avg({v}), -1.0) AS {c}_mean", f"coalesce(median({v}), -1.0) AS {c}_median",
                 f"coalesce(stddev_samp({v}), -1.0) AS {c}_std"]
    sel = ("prop_id, prop_starrating, coalesce(prop_review_score, -1.0) AS prop_review_score, "
           "prop_location_score1, coalesce(prop_location_score2, 0.0) AS prop_location_score2")
    return (f"WITH p AS (SELECT {sel} FROM train_impressions UNION ALL SELECT {sel} FROM test_impressions)\n"
            "SELECT prop_id, " + ", ".join(aggs) + " FROM p GROUP BY prop_id")


ITEM_STATISTICS_SQL = _item_stats_sql()


def position_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel: reciprocal mean and median position in normally ordered lists, and position std."""
    return FE.position_statistics(read_train(spark, data_dir))


POSITION_STATISTICS_SQL = """
SELECT prop_id,
       1.0 / avg(CASE WHEN random_bool = 0 THEN CAST(position AS DOUBLE) END) AS position_mean,
       1.0 / median(CASE WHEN random_bool = 0 THEN CAST(position AS DOUBLE) END) AS position_median,
       stddev_samp(CASE WHEN random_bool = 0 THEN CAST(position AS DOUBLE) END) AS position_std
FROM train_impressions GROUP BY prop_id
"""


def item_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel booking and click rates from the labelled log, with cold-start fallbacks."""
    train, test = read_logs(spark, data_dir)
    return FE.item_rates(train, test)


ITEM_RATES_SQL = """
WITH r AS (
  SELECT prop_id,
         CAST(count(*) FILTER (WHERE booking_bool = 1) AS DOUBLE) / count(*) AS b,
         CASE WHEN count(*) FILTER (WHERE random_bool = 0) > 0 THEN
           CAST(count(*) FILTER (WHERE random_bool = 0 AND click_bool = 1) AS DOUBLE) / count(*) END AS c
  FROM train_impressions GROUP BY prop_id
),
f AS (SELECT avg(b) AS fb, avg(c) AS fc FROM r),
ids AS (SELECT prop_id FROM train_impressions UNION SELECT prop_id FROM test_impressions)
SELECT ids.prop_id, r.prop_id IS NOT NULL AS in_train, coalesce(r.b, f.fb) AS book_probability,
       coalesce(r.c, f.fc) AS click_probability
FROM ids LEFT JOIN r ON ids.prop_id = r.prop_id CROSS JOIN f
"""


def rates_without_own_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotel rates for each labelled (search, hotel), learnt from the other searches only.

    Rates over all rows hold the row's own outcome, and a ranker trained on them reads its labels from its features.
    """
    return FE.rates_without_own_group(read_train(spark, data_dir))


RATES_WITHOUT_OWN_SEARCH_SQL = """
WITH c AS (SELECT srch_id, prop_id, count(*) AS r, count(*) FILTER (WHERE random_bool = 0) AS o,
                  count(*) FILTER (WHERE booking_bool = 1) AS b,
                  count(*) FILTER (WHERE random_bool = 0 AND click_bool = 1) AS k
           FROM train_impressions GROUP BY srch_id, prop_id),
t AS (SELECT prop_id, sum(r) AS r, sum(o) AS o, sum(b) AS b, sum(k) AS k FROM c GROUP BY prop_id),
others AS (
  SELECT s.srch_id, t.prop_id, c.prop_id IS NOT NULL AS shown,
         CASE WHEN t.r > coalesce(c.r, 0) THEN (t.b - coalesce(c.b, 0)) / CAST(t.r - coalesce(c.r, 0) AS DOUBLE) END AS book,
         CASE WHEN t.o > coalesce(c.o, 0) THEN (t.k - coalesce(c.k, 0)) / CAST(t.r - coalesce(c.r, 0) AS DOUBLE) END AS click
  FROM (SELECT DISTINCT srch_id FROM c) s CROSS JOIN t LEFT JOIN c ON c.srch_id = s.srch_id AND c.prop_id = t.prop_id),
m AS (SELECT srch_id, avg(book) AS book, avg(click) AS click FROM others GROUP BY srch_id)
SELECT o.srch_id, o.prop_id, coalesce(o.book, m.book) AS book_probability, coalesce(o.click, m.click) AS click_probability
FROM others o JOIN m ON o.srch_id = m.srch_id WHERE o.shown
"""


def position_corrected_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel, clicks and bookings against what its slots usually get: its appeal apart from its places."""
    return FE.position_corrected_rates(read_train(spark, data_dir))


POSITION_CORRECTED_RATES_SQL = """
WITH s AS (SELECT random_bool, position, avg(CASE WHEN click_bool = 1 THEN 1.0 ELSE 0.0 END) AS c,
                  avg(CASE WHEN booking_bool = 1 THEN 1.0 ELSE 0.0 END) AS b
           FROM train_impressions GROUP BY random_bool, position),
h AS (SELECT prop_id, count(*) AS n, count(*) FILTER (WHERE click_bool = 1) AS clicks, sum(s.c) AS ec,
             count(*) FILTER (WHERE booking_bool = 1) AS bookings, sum(s.b) AS eb
      FROM train_impressions t JOIN s ON t.random_bool IS NOT DISTINCT FROM s.random_bool
       AND t.position IS NOT DISTINCT FROM s.position GROUP BY prop_id)
SELECT prop_id, n AS rows, clicks, ec AS expected_clicks, clicks / nullif(ec, 0) AS click_ratio,
       bookings, eb AS expected_bookings, bookings / nullif(eb, 0) AS booking_ratio FROM h
"""


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full 69-feature table of both logs (labels, cleaning, rates, statistics, composites)."""
    train, test = read_logs(spark, data_dir)
    return FE.feature_table(train, test)


def search_split(spark: SparkSession, data_dir: str, ratio: float = 0.85, seed: int = 42) -> DataFrame:
    """Exact seeded 85/15 split of the labelled searches into train and validation."""
    return D.group_split(read_train(spark, data_dir), ratio, seed)


SEARCH_SPLIT_SQL = """
WITH k AS (SELECT DISTINCT srch_id FROM train_impressions),
r AS (SELECT srch_id, row_number() OVER (ORDER BY md5('42:' || CAST(srch_id AS VARCHAR)), srch_id) AS rn,
             count(*) OVER () AS n FROM k)
SELECT srch_id, CASE WHEN rn <= round_even(0.85 * n, 0) THEN 'train' ELSE 'validation' END AS split FROM r
"""


def hash_search_split(spark: SparkSession, data_dir: str, ratio: float = 0.85, seed: int = 42) -> DataFrame:
    """Shuffle-free 85/15 split where each search is decided by a seeded hash alone."""
    return D.hash_split(read_train(spark, data_dir), ratio, seed)


def training_matrix(spark: SparkSession, data_dir: str, names_path: str | None = None) -> DataFrame:
    """The labelled log cleaned and assembled into the default 50-feature matrix.

    The feature names are stored beside the matrix (a JSON file under the
    run folder, or ``names_path``).
    """
    train = read_train(spark, data_dir)
    feats = S.default_features()
    cleaned = C.clean(train.withColumn(S.LABEL, relevance()))
    out = D.assemble(cleaned, feats, [S.GROUP, S.ITEM, S.LABEL]).withColumn("feature_count", F.lit(len(feats)))
    _store_names(spark, names_path or os.path.join(run_folder(spark, "training_matrix"), "feature_names.json"), feats)
    return out


def scoring_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unlabelled log cleaned on its own and assembled in the training feature order."""
    test = read_test(spark, data_dir)
    cleaned = C.clean(test)
    return D.assemble(cleaned, S.default_features(), [S.GROUP, S.ITEM])


def _store_names(spark: SparkSession, path: str, names: list[str]) -> None:
    meta = spark.createDataFrame([(json.dumps({"features": names, "categorical": S.CATEGORICAL_FEATURES}),)],
                                 "meta string")
    meta.coalesce(1).write.mode("overwrite").text(path)


def _matrix_sql(table: str, labelled: bool) -> str:
    feats = S.default_features()
    items = []
    for c in feats:
        if c == "price_usd":
            items.append("CAST(CASE WHEN price_usd > cap.cap THEN cap.cap ELSE price_usd END AS DOUBLE)")
        elif c == "month":
            items.append("CAST(month(date_time) AS DOUBLE)")
        elif c == "hour":
            items.append("CAST(hour(date_time) AS DOUBLE)")
        elif c == "dayofweek":
            items.append("CAST(isodow(date_time) - 1 AS DOUBLE)")
        else:
            items.append("CAST(" + _fill_value(c) + " AS DOUBLE)")
    lab = f"{LABEL_EXPRESSION} AS label, " if labelled else ""
    tail = f", CAST({len(feats)} AS INTEGER) AS feature_count" if labelled else ""
    return (
        f"WITH m AS (SELECT " + ", ".join(f"avg({c}) AS mean_{c}" for c in S.FILL_MEAN_COLUMNS) + f" FROM {table}),\n"
        f"s AS (SELECT count(price_usd) AS n FROM {table}),\n"
        f"r AS (SELECT price_usd, row_number() OVER (ORDER BY price_usd) AS rn FROM {table} WHERE price_usd IS NOT NULL),\n"
        "cap AS (SELECT r.price_usd AS cap FROM r, s WHERE r.rn = s.n - floor(0.03 * s.n))\n"
        f"SELECT srch_id, prop_id, {lab}[" + ", ".join(items) + f"] AS features{tail} FROM {table}, m, cap"
    )


TRAINING_MATRIX_SQL = _matrix_sql("train_impressions", True)
SCORING_MATRIX_SQL = _matrix_sql("test_impressions", False)


def standardize_features(spark: SparkSession, data_dir: str, stats_path: str | None = None) -> DataFrame:
    """Z-scores of six numeric columns with one mean and population std fitted on both logs.

    The fitted statistics are stored (Parquet) for reuse on new data.
    """
    train, test = read_logs(spark, data_dir)
    cols = S.STANDARDIZE_COLUMNS
    both = tagged_union(train.select(S.GROUP, S.ITEM, *cols), test.select(S.GROUP, S.ITEM, *cols))
    path = stats_path or os.path.join(run_folder(spark, "standardize_features"), "scaling")
    D.fit_standardizer(both, cols).write.mode("overwrite").parquet(path)
    stats = spark.read.parquet(path)
    return D.apply_standardizer(both, stats, cols, prefix="z_", keep=["log", S.GROUP, S.ITEM])


def _standardize_sql() -> str:
    cols = S.STANDARDIZE_COLUMNS
    sel = ", ".join(["srch_id", "prop_id"] + cols)
    stats = ", ".join(f"avg(CAST({c} AS DOUBLE)) AS m_{c}, stddev_pop(CAST({c} AS DOUBLE)) AS s_{c}" for c in cols)
    z = ", ".join(f"CASE WHEN {c} IS NULL THEN NULL WHEN s_{c} = 0 THEN 0.0 ELSE (CAST({c} AS DOUBLE) - m_{c}) / s_{c} "
                  f"END AS z_{c}" for c in cols)
    return (f"WITH p AS (SELECT 'train' AS log, {sel} FROM train_impressions "
            f"UNION ALL SELECT 'test' AS log, {sel} FROM test_impressions),\n"
            f"st AS (SELECT {stats} FROM p)\nSELECT log, srch_id, prop_id, {z} FROM p, st")


STANDARDIZE_FEATURES_SQL = _standardize_sql()
