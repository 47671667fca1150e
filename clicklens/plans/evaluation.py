"""NDCG reports, training pairs, gradients and baseline rankings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens import schema as S
from clicklens.functions.columns import relevance
from clicklens.operators import ranking as R
from clicklens.operators.features import apply_item_rates, fit_item_rates
from clicklens.plans.preparation import LABEL_EXPRESSION
from clicklens.session import run_folder
from clicklens.sources.logs import read_logs, read_outcomes, read_test, read_train
from clicklens.sources.store import read_lines, write_ranking, write_ranking_file

_SHOWN = "position, prop_id, price_usd NULLS LAST, label DESC"


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_train(spark, data_dir).withColumn(S.LABEL, relevance())


def search_dcg(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per labelled search: DCG@5 of the shown order, ideal DCG@5 and NDCG@5."""
    per = R.group_dcg(_labelled(spark, data_dir), R.shown_order(), k=k)
    return per.select(S.GROUP, "dcg", "ideal_dcg", "ndcg")


SEARCH_DCG_SQL = f"""
WITH r AS (
  SELECT srch_id, pow(2.0, {LABEL_EXPRESSION}) - 1 AS g,
         row_number() OVER (PARTITION BY srch_id ORDER BY position, prop_id, price_usd NULLS LAST,
                            {LABEL_EXPRESSION} DESC) AS rk,
         row_number() OVER (PARTITION BY srch_id ORDER BY {LABEL_EXPRESSION} DESC) AS ri
  FROM train_impressions
),
a AS (
  SELECT srch_id, sum(CASE WHEN rk <= 5 THEN g / log2(rk + 1) ELSE 0 END) AS dcg,
         sum(CASE WHEN ri <= 5 THEN g / log2(ri + 1) ELSE 0 END) AS ideal_dcg
  FROM r GROUP BY srch_id
)
SELECT srch_id, dcg, ideal_dcg, CASE WHEN ideal_dcg > 0 THEN dcg / ideal_dcg ELSE 0.0 END AS ndcg FROM a
"""


def displayed_order_ndcg(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Mean NDCG@5 of the shown lists for normal, random and all labelled searches."""
    per = R.group_dcg(_labelled(spark, data_dir), R.shown_order(), k=k,
                      extra=[F.max("random_bool").alias("random_bool")])
    by = per.groupBy("random_bool").agg(F.count(F.lit(1)).alias("searches"), F.sum("ndcg").alias("_s"))
    named = by.select(F.when(F.col("random_bool") == 1, F.lit("random")).otherwise(F.lit("normal")).alias("ordering"),
                      "searches", "_s")
    total = by.agg(F.lit("all").alias("ordering"), F.sum("searches").alias("searches"), F.sum("_s").alias("_s"))
    return named.unionByName(total).select("ordering", F.col("searches").cast("long"),
                                           (F.col("_s") / F.col("searches")).alias("mean_ndcg"))


DISPLAYED_ORDER_NDCG_SQL = f"""
WITH r AS (
  SELECT srch_id, random_bool, pow(2.0, {LABEL_EXPRESSION}) - 1 AS g,
         row_number() OVER (PARTITION BY srch_id ORDER BY position, prop_id, price_usd NULLS LAST,
                            {LABEL_EXPRESSION} DESC) AS rk,
         row_number() OVER (PARTITION BY srch_id ORDER BY {LABEL_EXPRESSION} DESC) AS ri
  FROM train_impressions
),
a AS (
  SELECT srch_id, max(random_bool) AS random_bool, sum(CASE WHEN rk <= 5 THEN g / log2(rk + 1) ELSE 0 END) AS dcg,
         sum(CASE WHEN ri <= 5 THEN g / log2(ri + 1) ELSE 0 END) AS ideal_dcg
  FROM r GROUP BY srch_id
),
n AS (SELECT srch_id, random_bool, CASE WHEN ideal_dcg > 0 THEN dcg / ideal_dcg ELSE 0.0 END AS ndcg FROM a)
SELECT CASE WHEN random_bool = 1 THEN 'random' ELSE 'normal' END AS ordering, CAST(count(*) AS BIGINT) AS searches,
       avg(ndcg) AS mean_ndcg FROM n GROUP BY random_bool
UNION ALL SELECT 'all', CAST(count(*) AS BIGINT), avg(ndcg) FROM n
"""


def ranknet_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every same-search pair of labelled rows with unequal labels, once, with weight 1."""
    return R.ranknet_pairs(_labelled(spark, data_dir))


RANKNET_PAIRS_SQL = f"""
WITH l AS (SELECT srch_id, prop_id, {LABEL_EXPRESSION} AS label FROM train_impressions),
p AS (SELECT a.srch_id, a.prop_id AS ai, b.prop_id AS bi FROM l a JOIN l b ON a.srch_id = b.srch_id AND a.label > b.label)
SELECT srch_id,
       CASE WHEN (srch_id % 2 + ai % 2 + bi % 2) % 2 = 1 THEN ai ELSE bi END AS left_prop_id,
       CASE WHEN (srch_id % 2 + ai % 2 + bi % 2) % 2 = 1 THEN bi ELSE ai END AS right_prop_id,
       CAST(CASE WHEN (srch_id % 2 + ai % 2 + bi % 2) % 2 = 1 THEN 1 ELSE 0 END AS INTEGER) AS target,
       CAST(1.0 AS DOUBLE) AS weight
FROM p
"""


def lambdarank_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unequal-label pairs weighted by the NDCG change of swapping them in the shown order."""
    return R.lambdarank_pairs(_labelled(spark, data_dir))


LAMBDARANK_PAIRS_SQL = f"""
WITH l AS (SELECT srch_id, prop_id, position, price_usd, {LABEL_EXPRESSION} AS label FROM train_impressions),
r AS (
  SELECT srch_id, prop_id, label, pow(2.0, label) - 1 AS g,
         1.0 / log2(row_number() OVER (PARTITION BY srch_id ORDER BY {_SHOWN}) + 1) AS d,
         row_number() OVER (PARTITION BY srch_id ORDER BY label DESC) AS ri
  FROM l
),
i AS (SELECT *, sum(g / log2(ri + 1)) OVER (PARTITION BY srch_id) AS idcg FROM r)
SELECT a.srch_id, a.prop_id AS better_prop_id, b.prop_id AS worse_prop_id,
       abs((a.g - b.g) * (a.d - b.d)) / a.idcg AS weight
FROM i a JOIN i b ON a.srch_id = b.srch_id AND a.label > b.label
"""


def ndcg_custom_gains(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per search NDCG@5 of the shown order with exponential gains and with gains 0, 1, 5."""
    df = _labelled(spark, data_dir)
    e = R.group_dcg(df, R.shown_order(), k=k).select(S.GROUP, F.col("ndcg").alias("ndcg_exp"))
    lin = R.group_dcg(df, R.shown_order(), k=k, gain=lambda lab: lab.cast("double")).select(
        S.GROUP, F.col("ndcg").alias("ndcg_linear"))
    return e.join(lin, S.GROUP)


NDCG_CUSTOM_GAINS_SQL = f"""
WITH r AS (
  SELECT srch_id, {LABEL_EXPRESSION} AS label,
         row_number() OVER (PARTITION BY srch_id ORDER BY position, prop_id, price_usd NULLS LAST,
                            {LABEL_EXPRESSION} DESC) AS rk,
         row_number() OVER (PARTITION BY srch_id ORDER BY {LABEL_EXPRESSION} DESC) AS ri
  FROM train_impressions
),
a AS (
  SELECT srch_id,
         sum(CASE WHEN rk <= 5 THEN (pow(2.0, label) - 1) / log2(rk + 1) ELSE 0 END) AS de,
         sum(CASE WHEN ri <= 5 THEN (pow(2.0, label) - 1) / log2(ri + 1) ELSE 0 END) AS ie,
         sum(CASE WHEN rk <= 5 THEN label / log2(rk + 1) ELSE 0 END) AS dl,
         sum(CASE WHEN ri <= 5 THEN label / log2(ri + 1) ELSE 0 END) AS il
  FROM r GROUP BY srch_id
)
SELECT srch_id, CASE WHEN ie > 0 THEN de / ie ELSE 0.0 END AS ndcg_exp,
       CASE WHEN il > 0 THEN dl / il ELSE 0.0 END AS ndcg_linear FROM a
"""


def _test_items(test: DataFrame) -> DataFrame:
    return test.select(S.GROUP, S.ITEM).distinct()


def outcome_labels(outcomes: DataFrame) -> DataFrame:
    """One graded label per (search, hotel) of the late outcomes; repeated rows count once."""
    return outcomes.groupBy(S.GROUP, S.ITEM).agg(F.max(relevance()).alias(S.LABEL))


def booking_rate_ranking(spark: SparkSession, data_dir: str, k: int = 5, out_folder: str | None = None) -> DataFrame:
    """Baseline ranking: each test search's hotels by train booking rate, top five, written as CSV."""
    train, test = read_logs(spark, data_dir)
    scored = apply_item_rates(_test_items(test), fit_item_rates(train)).select(S.GROUP, S.ITEM, "book_probability")
    ranked = R.rank_within_group(scored, "book_probability", k=k).withColumn("rank", F.col("rank").cast("int"))
    folder = out_folder or run_folder(spark, "rankings")
    # Store the ranking once; the CSV file and the returned table both read it.
    stored = os.path.join(folder, "booking_rate_top")
    ranked.write.mode("overwrite").parquet(stored)
    ranked = spark.read.parquet(stored)
    write_ranking(ranked, folder, "booking_rate")
    return ranked


BOOKING_RATE_RANKING_SQL = """
WITH r AS (SELECT prop_id, CAST(count(*) FILTER (WHERE booking_bool = 1) AS DOUBLE) / count(*) AS b
           FROM train_impressions GROUP BY prop_id),
f AS (SELECT avg(b) AS fb FROM r),
t AS (SELECT DISTINCT srch_id, prop_id FROM test_impressions),
s AS (SELECT t.srch_id, t.prop_id, coalesce(r.b, f.fb) AS book_probability
      FROM t LEFT JOIN r ON t.prop_id = r.prop_id CROSS JOIN f),
k AS (SELECT *, row_number() OVER (PARTITION BY srch_id ORDER BY book_probability DESC, prop_id) AS rank FROM s)
SELECT srch_id, prop_id, book_probability, CAST(rank AS INTEGER) AS rank FROM k WHERE rank <= 5
"""


def _ndcg_of(df: DataFrame, order: list, k: int = 5) -> DataFrame:
    return R.mean_ndcg(R.group_dcg(df, order, k=k))


def ndcg_reference_points(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """NDCG@5 of three fixed orderings of the test searches: by hotel id, by booking rate, ideal."""
    train, test = read_logs(spark, data_dir)
    items = _test_items(test).join(outcome_labels(read_outcomes(spark, data_dir)), [S.GROUP, S.ITEM], "left") \
        .withColumn(S.LABEL, F.coalesce(F.col(S.LABEL), F.lit(0)))
    items = apply_item_rates(items, fit_item_rates(train)).cache()
    parts = []
    for name, order in (("prop_id", [F.asc(S.ITEM)]),
                        ("booking_rate", [F.desc("book_probability"), F.asc(S.ITEM)]),
                        ("ideal", [F.desc(S.LABEL), F.asc(S.ITEM)])):
        parts.append(_ndcg_of(items, order, k).select(F.lit(name).alias("ordering"), "searches", "mean_ndcg"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _ref_points_sql() -> str:
    orders = {"prop_id": "prop_id", "booking_rate": "book_probability DESC, prop_id", "ideal": "label DESC, prop_id"}
    parts = []
    for name, o in orders.items():
        parts.append(f"""SELECT '{name}' AS ordering, CAST(count(*) AS BIGINT) AS searches, avg(ndcg) AS mean_ndcg FROM (
  SELECT srch_id, CASE WHEN sum(CASE WHEN ri <= 5 THEN g / log2(ri + 1) ELSE 0 END) > 0 THEN
     sum(CASE WHEN rk <= 5 THEN g / log2(rk + 1) ELSE 0 END) / sum(CASE WHEN ri <= 5 THEN g / log2(ri + 1) ELSE 0 END)
     ELSE 0.0 END AS ndcg
  FROM (SELECT srch_id, pow(2.0, label) - 1 AS g,
               row_number() OVER (PARTITION BY srch_id ORDER BY {o}) AS rk,
               row_number() OVER (PARTITION BY srch_id ORDER BY label DESC) AS ri FROM items)
  GROUP BY srch_id)""")
    return f"""WITH r AS (SELECT prop_id, CAST(count(*) FILTER (WHERE booking_bool = 1) AS DOUBLE) / count(*) AS b
           FROM train_impressions GROUP BY prop_id),
f AS (SELECT avg(b) AS fb FROM r),
o AS (SELECT srch_id, prop_id, max({LABEL_EXPRESSION}) AS label FROM test_outcomes GROUP BY srch_id, prop_id),
t AS (SELECT DISTINCT srch_id, prop_id FROM test_impressions),
items AS (SELECT t.srch_id, t.prop_id, coalesce(o.label, 0) AS label, coalesce(r.b, f.fb) AS book_probability
          FROM t LEFT JOIN o ON t.srch_id = o.srch_id AND t.prop_id = o.prop_id
          LEFT JOIN r ON t.prop_id = r.prop_id CROSS JOIN f)
""" + union_all_parts(parts)


def union_all_parts(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


NDCG_REFERENCE_POINTS_SQL = _ref_points_sql()


def evaluate_scores(scored: DataFrame, outcomes: DataFrame, cuts=(1, 5, None)) -> DataFrame:
    """Mean NDCG of a scoring (srch_id, prop_id, score) against late outcomes at several cuts."""
    return R.ndcg_of_scores(scored, outcome_labels(outcomes), "score", list(cuts))


def evaluate_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a scoring of the test log (location score plus stars) at cuts 1, 5 and all."""
    test = read_test(spark, data_dir)
    scored = test.groupBy(S.GROUP, S.ITEM).agg(
        F.max(F.col("prop_location_score1") + F.col("prop_starrating")).alias("score"))
    return evaluate_scores(scored, read_outcomes(spark, data_dir))


def _evaluate_sql() -> str:
    parts = []
    for name, k in (("1", 1), ("5", 5), ("all", None)):
        cut = (lambda r: f"CASE WHEN {r} <= {k} THEN g / log2({r} + 1) ELSE 0 END") if k else (lambda r: f"g / log2({r} + 1)")
        parts.append(f"""SELECT '{name}' AS cut, CAST(count(*) AS BIGINT) AS searches, avg(ndcg) AS mean_ndcg FROM (
  SELECT srch_id, CASE WHEN sum({cut('ri')}) > 0 THEN sum({cut('rk')}) / sum({cut('ri')}) ELSE 0.0 END AS ndcg
  FROM (SELECT srch_id, pow(2.0, label) - 1 AS g,
               row_number() OVER (PARTITION BY srch_id ORDER BY score DESC, prop_id) AS rk,
               row_number() OVER (PARTITION BY srch_id ORDER BY label DESC) AS ri FROM items)
  GROUP BY srch_id)""")
    return f"""WITH o AS (SELECT srch_id, prop_id, max({LABEL_EXPRESSION}) AS label FROM test_outcomes GROUP BY srch_id, prop_id),
t AS (SELECT srch_id, prop_id, max(prop_location_score1 + prop_starrating) AS score FROM test_impressions
      GROUP BY srch_id, prop_id),
items AS (SELECT t.srch_id, t.prop_id, t.score, coalesce(o.label, 0) AS label
          FROM t LEFT JOIN o ON t.srch_id = o.srch_id AND t.prop_id = o.prop_id)
""" + union_all_parts(parts)


EVALUATE_RANKER_SQL = _evaluate_sql()


def lambda_gradients_first_round(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per labelled row, the first-round NDCG@5 boosting gradient g and curvature h (all scores 0)."""
    return R.first_round_gradients(_labelled(spark, data_dir), k=k)


LAMBDA_GRADIENTS_FIRST_ROUND_SQL = f"""
WITH l AS (SELECT srch_id, prop_id, price_usd, {LABEL_EXPRESSION} AS label FROM train_impressions),
r AS (SELECT *, row_number() OVER (PARTITION BY srch_id ORDER BY prop_id, price_usd NULLS LAST, label DESC) AS rank,
             row_number() OVER (PARTITION BY srch_id ORDER BY label DESC) AS ri, pow(2.0, label) - 1 AS g FROM l),
d AS (SELECT *, CASE WHEN rank <= 5 THEN 1.0 / log2(rank + 1) ELSE 0.0 END AS disc,
             sum(CASE WHEN ri <= 5 THEN g / log2(ri + 1) ELSE 0.0 END) OVER (PARTITION BY srch_id) AS ideal FROM r),
p AS (SELECT a.srch_id, a.rank AS ra, b.rank AS rb, abs((a.g - b.g) * (a.disc - b.disc)) / a.ideal AS delta
      FROM d a JOIN d b ON a.srch_id = b.srch_id AND a.label > b.label WHERE a.ideal > 0),
c AS (SELECT srch_id, ra AS rank, 0.5 * delta AS g, 0.25 * delta AS h FROM p
      UNION ALL SELECT srch_id, rb AS rank, -0.5 * delta AS g, 0.25 * delta AS h FROM p),
s AS (SELECT srch_id, rank, sum(g) AS g, sum(h) AS h FROM c GROUP BY srch_id, rank)
SELECT d.srch_id, d.prop_id, CAST(d.label AS INTEGER) AS label, CAST(d.rank AS INTEGER) AS rank,
       coalesce(s.g, 0.0) AS g, coalesce(s.h, 0.0) AS h
FROM d LEFT JOIN s ON d.srch_id = s.srch_id AND d.rank = s.rank
"""


def pair_counts_per_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per labelled search: rows, rows per label and the number of unequal-label pairs."""
    return R.pair_counts(_labelled(spark, data_dir))


PAIR_COUNTS_PER_SEARCH_SQL = f"""
WITH l AS (SELECT srch_id, {LABEL_EXPRESSION} AS label FROM train_impressions),
c AS (SELECT srch_id, count(*) AS rows, count(*) FILTER (WHERE label = 0) AS n0,
             count(*) FILTER (WHERE label = 1) AS n1, count(*) FILTER (WHERE label = 5) AS n5 FROM l GROUP BY srch_id)
SELECT srch_id, CAST(rows AS BIGINT) AS rows, CAST(n0 AS BIGINT) AS n0, CAST(n1 AS BIGINT) AS n1,
       CAST(n5 AS BIGINT) AS n5, CAST(n0 * n1 + n0 * n5 + n1 * n5 AS BIGINT) AS pairs FROM c
"""


def ranking_file(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write every test search's hotels by train booking rate to one CSV file; return the file's lines."""
    train, test = read_logs(spark, data_dir)
    scored = apply_item_rates(_test_items(test), fit_item_rates(train))
    ranked = R.rank_within_group(scored, "book_probability")
    return read_lines(spark, write_ranking_file(ranked, folder or run_folder(spark, "rankings"), "booking_rate"))


RANKING_FILE_SQL = """
WITH r AS (SELECT prop_id, CAST(count(*) FILTER (WHERE booking_bool = 1) AS DOUBLE) / count(*) AS b
           FROM train_impressions GROUP BY prop_id),
t AS (SELECT DISTINCT srch_id, prop_id FROM test_impressions),
s AS (SELECT srch_id, t.prop_id, coalesce(b, (SELECT avg(b) FROM r)) AS b FROM t LEFT JOIN r ON t.prop_id = r.prop_id)
SELECT CAST(1 AS BIGINT) AS line, 'srch_id,prop_id' AS text
UNION ALL SELECT 1 + row_number() OVER (ORDER BY srch_id, b DESC, prop_id), srch_id || ',' || prop_id FROM s
"""


def monthly_rate_backtest(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Rank each month's searches by the booking rates of earlier months; NDCG and share of unseen hotels.

    Bookings are counted once per hotel and month. Running sums over a hotel's months give its rate
    before each of them, so the log is not read again for every month.
    """
    train = read_train(spark, data_dir).select(S.GROUP, S.ITEM, S.TIME, "booking_bool", relevance().alias(S.LABEL))
    months = train.groupBy(S.GROUP).agg(F.trunc(F.min(S.TIME), "month").alias("month"))
    rows = train.join(months.where("month IS NOT NULL"), S.GROUP)
    past = Window.partitionBy(S.ITEM).orderBy("month")
    earlier = past.rowsBetween(Window.unboundedPreceding, -1)
    hotels = rows.groupBy(S.ITEM, "month").agg(F.count("*").alias("n"), F.count_if(F.col("booking_bool") == 1).alias("b")).select(
        S.ITEM, "month", (F.sum("b").over(earlier) / F.sum("n").over(earlier)).alias("known"),
        (F.sum("b").over(past) / F.sum("n").over(past)).alias("rate"), F.lead("month").over(past).alias("next"))
    # A hotel's rate holds from the next month up to the hotel's next one, or to the end of the log.
    last = months.agg(F.max("month").alias("last"))
    held = F.explode(F.expr("sequence(add_months(month, 1), coalesce(next, last), interval 1 month)"))
    means = (hotels.crossJoin(F.broadcast(last)).where("month < last").select("rate", held.alias("month"))
             .groupBy("month").agg(F.avg("rate").alias("mean_rate")))
    items = (rows.groupBy(S.GROUP, S.ITEM, "month").agg(F.max(S.LABEL).alias(S.LABEL))
             .join(hotels.select(S.ITEM, "month", "known"), [S.ITEM, "month"]).join(means, "month")
             .withColumn("score", F.coalesce("known", "mean_rate")))
    searches = R.group_dcg(items, [F.desc("score"), F.asc(S.ITEM)], k=k, extra=[
        F.first("month").alias("month"), F.count("*").alias("items"), F.count_if(F.col("known").isNull()).alias("unseen")])
    return searches.groupBy("month").agg(F.count("*").alias("searches"), (F.sum("unseen") / F.sum("items")).alias("unseen_share"),
                                         F.avg("ndcg").alias("mean_ndcg"))


MONTHLY_RATE_BACKTEST_SQL = f"""
WITH s AS (SELECT srch_id, CAST(date_trunc('month', min(date_time)) AS DATE) AS month FROM train_impressions GROUP BY srch_id),
l AS (SELECT t.srch_id, prop_id, month, booking_bool, {LABEL_EXPRESSION} AS label FROM train_impressions t JOIN s ON t.srch_id = s.srch_id),
m AS (SELECT DISTINCT month FROM s),
h AS (SELECT m.month, prop_id, CAST(count(*) FILTER (WHERE booking_bool = 1) AS DOUBLE) / count(*) AS rate
      FROM m JOIN l ON l.month < m.month GROUP BY m.month, prop_id),
f AS (SELECT month, avg(rate) AS mean_rate FROM h GROUP BY month),
i AS (SELECT srch_id, prop_id, month, max(label) AS label FROM l GROUP BY srch_id, prop_id, month),
k AS (SELECT i.*, pow(2.0, label) - 1 AS g, CASE WHEN rate IS NULL THEN 1 ELSE 0 END AS unseen,
             row_number() OVER (PARTITION BY srch_id ORDER BY coalesce(rate, mean_rate) DESC, i.prop_id) AS rk,
             row_number() OVER (PARTITION BY srch_id ORDER BY label DESC) AS ri
      FROM i JOIN f ON i.month = f.month LEFT JOIN h ON i.month = h.month AND i.prop_id = h.prop_id),
n AS (SELECT srch_id, month, count(*) AS items, sum(unseen) AS unseen, sum(CASE WHEN rk <= 5 THEN g / log2(rk + 1) ELSE 0 END) AS dcg,
             sum(CASE WHEN ri <= 5 THEN g / log2(ri + 1) ELSE 0 END) AS ideal FROM k GROUP BY srch_id, month)
SELECT month, CAST(count(*) AS BIGINT) AS searches, CAST(sum(unseen) AS DOUBLE) / sum(items) AS unseen_share,
       avg(CASE WHEN ideal > 0 THEN dcg / ideal ELSE 0.0 END) AS mean_ndcg
FROM n GROUP BY month
"""
