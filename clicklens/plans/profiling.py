"""Exploration reports over the raw logs: shapes, funnels, keys, missing values, distributions.

Every function takes a session and the folder holding the tables and returns
a DataFrame. Reports see the logs as delivered (repeats included).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens import schema as S
from clicklens.operators import profile as P
from clicklens.operators.clean import complete_columns as _complete
from clicklens.operators.clean import filter_log as filter_rows
from clicklens.plans.sqltext import LOGS, quote, union_all
from clicklens.session import run_folder
from clicklens.sources.logs import read_logs, read_train, tagged_union


def _metric_rows(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(c).cast("long").alias("value")) for m, c in pairs
    ])).alias("x")).select("x.*")


def profile_search_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dataset shapes, the click and booking funnel, and distinct and shared id values."""
    train, test = read_logs(spark, data_dir)
    funnel = P.outcome_funnel(train).crossJoin(test.agg(F.count(F.lit(1)).alias("test_rows")))
    funnel = funnel.withColumns({"train_columns": F.lit(len(train.columns)),
                                 "test_columns": F.lit(len(test.columns))})
    head = _metric_rows(funnel, [
        ("train_rows", "rows"), ("train_columns", "train_columns"), ("test_rows", "test_rows"),
        ("test_columns", "test_columns"), ("train_not_clicked", "not_clicked"),
        ("train_clicked", "clicked"), ("train_clicked_not_booked", "clicked_not_booked"),
        ("train_clicked_and_booked", "clicked_and_booked")])
    ov = P.key_overlap(train, test, S.ID_COLUMNS)
    keys = ov.select(F.explode(F.array(*[
        F.struct(F.concat(F.col("column_name"), F.lit(f"_{s}")).alias("metric"), F.col(s).cast("long").alias("value"))
        for s in ("train_distinct", "test_distinct", "union", "shared")])).alias("x")).select("x.*")
    return head.unionByName(keys)


def _profile_sql() -> str:
    parts = [
        "SELECT 'train_rows' AS metric, CAST(count(*) AS BIGINT) AS value FROM train_impressions",
        f"SELECT 'train_columns', CAST({len(S.TRAIN_COLUMNS)} AS BIGINT)",
        "SELECT 'test_rows', CAST(count(*) AS BIGINT) FROM test_impressions",
        f"SELECT 'test_columns', CAST({len(S.TEST_COLUMNS)} AS BIGINT)",
        "SELECT 'train_not_clicked', CAST(count(*) AS BIGINT) FROM train_impressions WHERE click_bool = 0",
        "SELECT 'train_clicked', CAST(count(*) AS BIGINT) FROM train_impressions WHERE click_bool = 1",
        "SELECT 'train_clicked_not_booked', CAST(count(*) AS BIGINT) FROM train_impressions "
        "WHERE click_bool = 1 AND booking_bool = 0",
        "SELECT 'train_clicked_and_booked', CAST(count(*) AS BIGINT) FROM train_impressions "
        "WHERE click_bool = 1 AND booking_bool = 1",
    ]
    for c in S.ID_COLUMNS:
        parts += [
            f"SELECT '{c}_train_distinct', CAST(count(DISTINCT {c}) AS BIGINT) FROM train_impressions",
            f"SELECT '{c}_test_distinct', CAST(count(DISTINCT {c}) AS BIGINT) FROM test_impressions",
            f"SELECT '{c}_union', CAST(count(*) AS BIGINT) FROM (SELECT {c} FROM train_impressions "
            f"WHERE {c} IS NOT NULL UNION SELECT {c} FROM test_impressions WHERE {c} IS NOT NULL)",
            f"SELECT '{c}_shared', CAST(count(*) AS BIGINT) FROM (SELECT {c} FROM train_impressions "
            f"WHERE {c} IS NOT NULL INTERSECT SELECT {c} FROM test_impressions WHERE {c} IS NOT NULL)",
        ]
    return union_all(parts)


PROFILE_SEARCH_LOGS_SQL = _profile_sql()


def complete_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log, the columns with no missing value, with their stored place."""
    train, test = read_logs(spark, data_dir)
    rows = [(log, name, pos) for log, df in (("train", train), ("test", test)) for name, pos in _complete(df)]
    return spark.createDataFrame(rows, "log string, column_name string, ordinal int")


def _complete_sql() -> str:
    parts = []
    for log, table, cols in LOGS:
        for i, c in enumerate(cols):
            parts.append(f"SELECT '{log}' AS log, '{c}' AS column_name, CAST({i + 1} AS INTEGER) AS ordinal "
                         f"FROM (SELECT count(*) - count({c}) AS m FROM {table}) WHERE m = 0")
    return union_all(parts)


COMPLETE_COLUMNS_SQL = _complete_sql()


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing fraction per column of each log, most complete first."""
    train, test = read_logs(spark, data_dir)
    parts = [P.missing_profile(df).select(F.lit(log).alias("log"), "*") for log, df in (("train", train), ("test", test))]
    return parts[0].unionByName(parts[1])


def _missing_sql() -> str:
    parts = []
    for log, table, cols in LOGS:
        for c in cols:
            parts.append(f"SELECT '{log}' AS log, '{c}' AS column_name, "
                         f"CAST(count(*) - count({c}) AS DOUBLE) / count(*) AS missing FROM {table}")
    return ("WITH m AS (\n" + union_all(parts) + "\n)\nSELECT log, column_name, missing, "
            "CAST(row_number() OVER (PARTITION BY log ORDER BY missing, column_name) AS INTEGER) AS ordinal FROM m")


MISSING_PROFILE_SQL = _missing_sql()


def _box_sql(values: list[tuple[str, str, str]], with_log: bool) -> str:
    parts = [f"SELECT '{log}' AS log, '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM {t} "
             f"WHERE {c} IS NOT NULL" for log, t, c in values]
    lg = "log, " if with_log else ""
    qlg = "q.log, " if with_log else ""
    inside = "value >= q1 - 1.5 * (q3 - q1) AND value <= q3 + 1.5 * (q3 - q1)"
    return (
        "WITH v AS (\n" + union_all(parts) + "\n),\n"
        f"q AS (SELECT {lg}column_name, count(*) AS n, quantile_cont(value, 0.25) AS q1, "
        f"quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3 FROM v GROUP BY {lg}column_name)\n"
        f"SELECT {qlg}q.column_name, CAST(n AS BIGINT) AS n, q1, median, q3, "
        f"min(value) FILTER (WHERE {inside}) AS lower_whisker, max(value) FILTER (WHERE {inside}) AS upper_whisker, "
        f"CAST(count(*) FILTER (WHERE NOT ({inside})) AS BIGINT) AS outliers "
        f"FROM q JOIN v USING ({lg}column_name) GROUP BY {qlg}q.column_name, n, q1, median, q3"
    )


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of price and visitor distance per log; outlier rows are written aside."""
    train, test = read_logs(spark, data_dir)
    both = tagged_union(train.select(S.GROUP, S.ITEM, *S.BOX_COLUMNS), test.select(S.GROUP, S.ITEM, *S.BOX_COLUMNS))
    summary, outliers = P.box_summaries(both, S.BOX_COLUMNS, ["log"], [S.GROUP, S.ITEM])
    outliers.write.mode("overwrite").parquet(run_folder(spark, "box_summary") + "/outliers")
    return summary


BOX_SUMMARY_SQL = _box_sql([(log, t, c) for log, t, _ in LOGS for c in S.BOX_COLUMNS], True)


def numeric_box_summaries(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Box-plot statistics of the numeric attribute columns of the labelled log."""
    cols = columns or S.NUMERIC_BOX_COLUMNS
    summary, _ = P.box_summaries(read_train(spark, data_dir), cols)
    return summary


NUMERIC_BOX_SUMMARIES_SQL = _box_sql([("train", "train_impressions", c) for c in S.NUMERIC_BOX_COLUMNS], False)


def rating_box_summaries(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Box-plot statistics of the three rating columns of the labelled log."""
    cols = columns or S.RATING_BOX_COLUMNS
    summary, _ = P.box_summaries(read_train(spark, data_dir), cols)
    return summary


RATING_BOX_SUMMARIES_SQL = _box_sql([("train", "train_impressions", c) for c in S.RATING_BOX_COLUMNS], False)


def position_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click and booking rates by shown position and ordering type."""
    return P.position_bias(read_train(spark, data_dir))


POSITION_BIAS_SQL = """
SELECT random_bool, position, CAST(count(*) AS BIGINT) AS impressions,
       CAST(count(*) FILTER (WHERE click_bool = 1) AS DOUBLE) / count(*) AS click_rate,
       CAST(count(*) FILTER (WHERE booking_bool = 1) AS DOUBLE) / count(*) AS booking_rate
FROM train_impressions GROUP BY random_bool, position
"""


def monthly_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches per calendar month in both logs, side by side."""
    train, test = read_logs(spark, data_dir)
    return P.monthly_searches(train, test)


MONTHLY_SEARCHES_SQL = """
WITH f AS (
  SELECT 1 AS t, srch_id, min(date_time) AS ts FROM train_impressions GROUP BY srch_id
  UNION ALL
  SELECT 0 AS t, srch_id, min(date_time) AS ts FROM test_impressions GROUP BY srch_id
)
SELECT CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       strftime(make_date(year(ts), month(ts), 1), '%b %Y') AS label,
       CAST(count(*) FILTER (WHERE t = 1) AS BIGINT) AS train_searches,
       CAST(count(*) FILTER (WHERE t = 0) AS BIGINT) AS test_searches
FROM f GROUP BY year(ts), month(ts)
"""


def flag_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows with each yes/no flag set, and its complement."""
    return P.flag_shares(read_train(spark, data_dir))


FLAG_SHARES_SQL = union_all([
    f"SELECT '{f}' AS flag, CAST(sum({f}) AS DOUBLE) / count(*) AS share_true, "
    f"1 - CAST(sum({f}) AS DOUBLE) / count(*) AS share_false FROM train_impressions" for f in S.SHARE_FLAGS])


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count, mean, std, min, quartiles and max per column of each log."""
    train, test = read_logs(spark, data_dir)
    by_log = {"train": [c for c in train.columns if c != S.TIME], "test": [c for c in test.columns if c != S.TIME]}
    both = tagged_union(train, test)
    return P.describe(both, by_log["train"], ["log"], by_log)


def _summary_sql() -> str:
    parts = []
    for log, t, cols in LOGS:
        for c in cols:
            if c == S.TIME:
                continue
            v = f"CAST({c} AS DOUBLE)"
            parts.append(
                f"SELECT '{log}' AS log, '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS count, avg({v}) AS mean, "
                f"stddev_samp({v}) AS std, min({v}) AS min, quantile_cont({v}, 0.25) AS q25, "
                f"quantile_cont({v}, 0.5) AS q50, quantile_cont({v}, 0.75) AS q75, max({v}) AS max FROM {t}")
    return union_all(parts)


COLUMN_SUMMARY_SQL = _summary_sql()


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation between every two never-missing numeric columns of the labelled log."""
    train = read_train(spark, data_dir)
    cols = [c for c, _ in _complete(train) if c != S.TIME]
    return P.correlation_matrix(train, cols)


def _corr_sql() -> str:
    cols = [c for c in S.TRAIN_COLUMNS if c != S.TIME]
    miss = ", ".join(f"count(*) - count({c}) AS {quote(c)}" for c in cols)
    cells = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            va, vb = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
            cov = f"var_pop({va})" if a == b else f"covar_pop({va}, {vb})"
            e = (f"CASE WHEN var_pop({va}) > 0 AND var_pop({vb}) > 0 THEN "
                 f"least(1.0, greatest(-1.0, {cov} / sqrt(var_pop({va}) * var_pop({vb})))) END")
            cells.append(f"coalesce({e}, -999.0) AS {quote(a + '|' + b)}")
    return (
        f"WITH m AS (SELECT {miss} FROM train_impressions),\n"
        "comp AS (SELECT column_name FROM (UNPIVOT m ON COLUMNS(*) INTO NAME column_name VALUE missing) "
        "WHERE missing = 0),\n"
        f"s AS (SELECT {', '.join(cells)} FROM train_impressions),\n"
        "cells AS (SELECT split_part(pair, '|', 1) AS a, split_part(pair, '|', 2) AS b, corr "
        "FROM (UNPIVOT s ON COLUMNS(*) INTO NAME pair VALUE corr)),\n"
        "sym AS (SELECT a AS column_a, b AS column_b, corr FROM cells "
        "UNION ALL SELECT b, a, corr FROM cells WHERE a <> b)\n"
        "SELECT column_a, column_b, CAST(CASE WHEN corr = -999.0 THEN NULL ELSE corr END AS DOUBLE) AS corr FROM sym "
        "WHERE column_a IN (SELECT column_name FROM comp) AND column_b IN (SELECT column_name FROM comp)"
    )


CORRELATION_MATRIX_SQL = _corr_sql()


def head_sample(spark: SparkSession, data_dir: str, n: int = 10_000) -> DataFrame:
    """The first n rows of the labelled log by search, hotel, price and position."""
    return P.head_sample(read_train(spark, data_dir), n)


_HEAD_ORDER = ["srch_id", "prop_id", "price_usd", "position"]
HEAD_SAMPLE_SQL = (
    "SELECT * FROM train_impressions ORDER BY "
    + ", ".join(f"{c} ASC NULLS LAST" for c in _HEAD_ORDER + [c for c in S.TRAIN_COLUMNS if c not in _HEAD_ORDER])
    + " LIMIT 10000"
)


def search_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search: list length, clicks, bookings and where the first click and booking were shown."""
    return P.search_outcomes(read_train(spark, data_dir))


SEARCH_OUTCOMES_SQL = """
SELECT srch_id, CAST(max(random_bool) AS INTEGER) AS random_bool, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE click_bool = 1) AS BIGINT) AS clicks,
       CAST(count(*) FILTER (WHERE booking_bool = 1) AS BIGINT) AS bookings,
       CAST(min(position) FILTER (WHERE click_bool = 1) AS INTEGER) AS first_click_position,
       CAST(min(position) FILTER (WHERE booking_bool = 1) AS INTEGER) AS booked_position
FROM train_impressions GROUP BY srch_id
"""


def test_only_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotels of the unlabelled log never shown in the labelled one."""
    train, test = read_logs(spark, data_dir)
    return P.test_only_items(train, test)


TEST_ONLY_HOTELS_SQL = """
SELECT prop_id, CAST(count(*) AS BIGINT) AS test_rows, CAST(count(DISTINCT srch_id) AS BIGINT) AS test_searches
FROM test_impressions WHERE prop_id NOT IN (SELECT prop_id FROM train_impressions) GROUP BY prop_id
"""


def group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per search in each log."""
    from clicklens.operators.datasets import group_sizes as sizes
    train, test = read_logs(spark, data_dir)
    both = tagged_union(train.select(S.GROUP), test.select(S.GROUP))
    return sizes(both, S.GROUP, ["log"])


GROUP_SIZES_SQL = """
SELECT 'train' AS log, srch_id, CAST(count(*) AS BIGINT) AS rows FROM train_impressions GROUP BY srch_id
UNION ALL
SELECT 'test' AS log, srch_id, CAST(count(*) AS BIGINT) AS rows FROM test_impressions GROUP BY srch_id
"""


def dedupe_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats and conflicting re-sends per log.

    Writes a deduplicated copy of each log and, aside, all versions of the
    impressions that were sent with different values, then counts both.
    """
    out = run_folder(spark, "dedupe_impressions")
    train, test = read_logs(spark, data_dir)
    rows = []
    for log, df in (("train", train), ("test", test)):
        df.distinct().write.parquet(f"{out}/deduplicated/{log}")
        stored = spark.read.parquet(f"{out}/deduplicated/{log}")
        per_key = stored.groupBy(S.GROUP, S.ITEM).agg(F.count(F.lit(1)).alias("versions"))
        again = per_key.where("versions > 1").withColumnsRenamed({S.GROUP: "_g", S.ITEM: "_i"})
        same = stored[S.GROUP].eqNullSafe(again["_g"]) & stored[S.ITEM].eqNullSafe(again["_i"])
        stored.join(again, same).drop("_g", "_i").write.parquet(f"{out}/conflicting/{log}")
        c = spark.read.parquet(f"{out}/conflicting/{log}").select(S.GROUP, S.ITEM).distinct()
        counts = (df.agg(F.count(F.lit(1)).alias("rows"))
                  .crossJoin(stored.agg(F.count(F.lit(1)).alias("distinct_rows")))
                  .crossJoin(per_key.agg(F.count(F.lit(1)).alias("impressions")))
                  .crossJoin(c.agg(F.count(F.lit(1)).alias("conflicting_impressions"))))
        rows.append(counts.select(F.lit(log).alias("log"), "rows", "distinct_rows",
                                  (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"),
                                  "impressions", "conflicting_impressions"))
    return rows[0].unionByName(rows[1])


DEDUPE_IMPRESSIONS_SQL = union_all([
    f"SELECT '{log}' AS log, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS rows, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS distinct_rows, "
    f"CAST((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS exact_repeats, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT srch_id, prop_id FROM {t})) AS BIGINT) AS impressions, "
    f"CAST((SELECT count(*) FROM (SELECT srch_id, prop_id FROM (SELECT DISTINCT * FROM {t}) "
    f"GROUP BY srch_id, prop_id HAVING count(*) > 1)) AS BIGINT) AS conflicting_impressions"
    for log, t, _ in LOGS])


def approx_key_cardinality(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct id values per log (mergeable, order independent)."""
    train, test = read_logs(spark, data_dir)
    parts = []
    for log, df in (("train", train), ("test", test)):
        agg = df.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in S.ID_COLUMNS])
        parts.append(agg.select(F.explode(F.array(*[
            F.struct(F.lit(log).alias("log"), F.lit(c).alias("column_name"), F.col(c).cast("long").alias("approx_distinct"))
            for c in S.ID_COLUMNS])).alias("x")).select("x.*"))
    return parts[0].unionByName(parts[1])


APPROX_QUANTILE_PROBS = [0.01, 0.25, 0.5, 0.75, 0.97, 0.99]


def approx_price_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate price quantiles per log with rank error at most n / accuracy."""
    train, test = read_logs(spark, data_dir)
    both = tagged_union(train.select("price_usd"), test.select("price_usd"))
    q = both.groupBy("log").agg(F.percentile_approx("price_usd", APPROX_QUANTILE_PROBS, accuracy).alias("q"))
    return q.select("log", F.posexplode("q").alias("i", "value")).select(
        "log", F.element_at(F.array(*[F.lit(p) for p in APPROX_QUANTILE_PROBS]), F.col("i") + 1).alias("p"),
        F.col("value").cast("double").alias("value"))


def approx_item_price_medians(spark: SparkSession, data_dir: str, accuracy: int = 1_000) -> DataFrame:
    """Approximate median price per hotel over both logs; a bounded sketch per hotel."""
    train, test = read_logs(spark, data_dir)
    both = train.select(S.ITEM, "price_usd").unionByName(test.select(S.ITEM, "price_usd"))
    return both.groupBy(S.ITEM).agg(
        F.count("price_usd").alias("rows"),
        F.percentile_approx("price_usd", 0.5, accuracy).cast("double").alias("median_price"))


DRIFT_COLUMNS = [c for c in S.TEST_COLUMNS if c != S.TIME and c not in S.ID_COLUMNS]


def log_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each column of the unlabelled log has moved from the labelled log that a ranker learns from."""
    train, test = read_logs(spark, data_dir)
    return P.column_drift(train, test, DRIFT_COLUMNS)


def _drift_sql() -> str:
    parts = [f"SELECT '{c}' AS column_name, {a} AS a, {1 - a} AS b, CAST({c} AS DOUBLE) AS v FROM {t}"
             for c in DRIFT_COLUMNS for a, t in ((1, "train_impressions"), (0, "test_impressions"))]
    return ("WITH r AS (\n" + union_all(parts) + "\n),\n"
            "x AS (SELECT column_name, a, b, CASE WHEN NOT isnan(v) THEN v END AS v FROM r),\n"
            "n AS (SELECT column_name, sum(a) FILTER (WHERE v IS NOT NULL) AS na, sum(b) FILTER (WHERE v IS NOT NULL) AS nb, "
            "sum(a) AS ra, sum(b) AS rb FROM x GROUP BY column_name),\n"
            "s AS (SELECT column_name, sum(a) OVER w AS a, sum(b) OVER w AS b FROM x WHERE v IS NOT NULL "
            "WINDOW w AS (PARTITION BY column_name ORDER BY v)),\n"
            "d AS (SELECT column_name, max(abs(s.a / nullif(na, 0) - s.b / nullif(nb, 0))) AS distance "
            "FROM s JOIN n USING (column_name) GROUP BY column_name)\n"
            "SELECT column_name, 1 - coalesce(na, 0) / ra AS train_missing, 1 - coalesce(nb, 0) / rb AS test_missing, distance "
            "FROM n LEFT JOIN d USING (column_name)")


LOG_DRIFT_SQL = _drift_sql()


def filter_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four selections of the labelled log under one another, each row as stored.

    ``normal`` has the normally ordered rows, ``clicked_and_booked`` and ``random_clicked_not_booked`` rows by
    outcome, ``search`` the rows of the first search. Each is a filter that reaches the scan.
    """
    train = read_train(spark, data_dir)
    first = train.agg(F.min(S.GROUP)).first()[0]
    selections = {
        "normal": filter_rows(train, random_order=False),
        "clicked_and_booked": filter_rows(train, clicked=True, booked=True),
        "random_clicked_not_booked": filter_rows(train, random_order=True, clicked=True, booked=False),
        "search": train.limit(0) if first is None else filter_rows(train, group=first),
    }
    return reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("selection"), "*") for name, df in selections.items()])


FILTER_LOG_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS selection, {', '.join(S.TRAIN_COLUMNS)} FROM train_impressions WHERE {condition}" for name, condition in (
        ("normal", "random_bool = 0"), ("clicked_and_booked", "click_bool = 1 AND booking_bool = 1"),
        ("random_clicked_not_booked", "random_bool = 1 AND click_bool = 1 AND booking_bool = 0"),
        ("search", "srch_id = (SELECT min(srch_id) FROM train_impressions)")))
