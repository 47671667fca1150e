"""Stored tables kept current by key: ingest with quarantine, late outcomes, item statistics."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens import schema as S
from clicklens.functions.columns import relevance
from clicklens.session import UNSORTED_WRITES, job_folder, run_folder, scoped_conf
from clicklens.sources.keyed import BUCKET, KeyedTable
from clicklens.sources.logs import check_schema, nan_to_null, read_outcomes, read_test, read_train, table_path
from clicklens.sources.store import file_fingerprint, path_exists

# ---------------------------------------------------------------- ingest


def rejection_rule(required: list[str], flags: list[str]):
    """The first failed rule of a row ('missing:<col>' or 'flag:<col>'), NULL when the row is valid."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"missing:{c}")) for c in required]
    checks += [F.when(~F.col(f).isin(0, 1), F.lit(f"flag:{f}")) for f in flags]
    return F.coalesce(*checks)


def validate_log(df: DataFrame, required: list[str], flags: list[str]) -> DataFrame:
    """Tag every row with ``status`` ('kept' or 'rejected') and its failed ``rule``."""
    rule = rejection_rule(required, flags)
    return df.withColumn("rule", rule).withColumn(
        "status", F.when(F.col("rule").isNull(), F.lit("kept")).otherwise(F.lit("rejected")))


def ingest_log(spark: SparkSession, source: str, declared, required: list[str], flags: list[str],
               out: str) -> DataFrame:
    """Check the schema, turn NaN into NULL, and store the log split into kept and rejected rows.

    One pass writes a table partitioned by ``status``: ``status=kept`` is the
    typed copy, ``status=rejected`` the quarantine with the failed rule. An
    existing complete table for the same input fingerprint is reused.
    """
    if not path_exists(spark, os.path.join(out, "_SUCCESS")):
        raw = spark.read.parquet(source)
        check_schema(raw, declared, source)
        typed = nan_to_null(raw.select(*declared.fieldNames()))
        with scoped_conf(spark, UNSORTED_WRITES):
            validate_log(typed, required, flags).write.mode("overwrite").partitionBy("status").parquet(out)
    return spark.read.parquet(out)


def ingest_search_logs(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Validate both logs, quarantine bad rows and store typed copies; a rerun reuses them."""
    sources = {"train": table_path(data_dir, "train_impressions"), "test": table_path(data_dir, "test_impressions")}
    key = file_fingerprint(spark, list(sources.values()))
    base = os.path.join(root or job_folder(spark, "ingest_search_logs"), key)
    parts = []
    for log, declared, req, flags in (("train", S.TRAIN_SCHEMA, S.TRAIN_REQUIRED, S.TRAIN_FLAGS),
                                      ("test", S.TEST_SCHEMA, S.TEST_REQUIRED, S.TEST_FLAGS)):
        stored = ingest_log(spark, sources[log], declared, req, flags, os.path.join(base, log))
        parts.append(stored.agg(
            F.lit(log).alias("log"), F.count(F.lit(1)).alias("rows_read"),
            F.count_if(F.col("status") == "kept").alias("rows_kept"),
            F.count_if(F.col("status") == "rejected").alias("rows_rejected")))
    return parts[0].unionByName(parts[1])


def _ingest_sql() -> str:
    parts = []
    for log, t, req, flags in (("train", "train_impressions", S.TRAIN_REQUIRED, S.TRAIN_FLAGS),
                               ("test", "test_impressions", S.TEST_REQUIRED, S.TEST_FLAGS)):
        bad = " OR ".join([f"{c} IS NULL" for c in req] + [f"{f} NOT IN (0, 1)" for f in flags])
        parts.append(f"SELECT '{log}' AS log, CAST(count(*) AS BIGINT) AS rows_read, "
                     f"CAST(count(*) FILTER (WHERE NOT ({bad})) AS BIGINT) AS rows_kept, "
                     f"CAST(count(*) FILTER (WHERE {bad}) AS BIGINT) AS rows_rejected FROM {t}")
    return "\nUNION ALL\n".join(parts)


INGEST_SEARCH_LOGS_SQL = _ingest_sql()

# ---------------------------------------------------------------- late outcomes

OUTCOME_COLS = ["position", "click_bool", "booking_bool", "gross_bookings_usd"]


def labelled_test_table(spark: SparkSession, path: str, buckets: int = 16) -> KeyedTable:
    return KeyedTable(spark, path, [S.GROUP, S.ITEM], buckets)


def init_labelled_test(table: KeyedTable, test: DataFrame) -> None:
    """One row per distinct (search, hotel) of the test log, no outcome yet."""
    if table.exists():
        return
    rows = test.select(S.GROUP, S.ITEM).distinct().select(
        S.GROUP, S.ITEM, F.lit(False).alias("has_outcome"), F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("int").alias("click_bool"), F.lit(None).cast("int").alias("booking_bool"),
        F.lit(None).cast("double").alias("gross_bookings_usd"), F.lit(None).cast("int").alias(S.LABEL))
    table.merge(rows, lambda existing, upd: upd, batch_id="init")


def merge_outcomes(table: KeyedTable, batch: DataFrame, batch_id: str, quarantine: str) -> bool:
    """Merge one batch of outcomes into the labelled test table by key; unmatched outcomes are quarantined.

    Repeated outcome rows are copies and count once. Merging a batch id twice is a no-op.
    """
    if batch_id in table.batches():
        return False
    keys = [S.GROUP, S.ITEM]
    outcomes = (batch.dropDuplicates(keys).select(*keys, *OUTCOME_COLS)
                .withColumn(S.LABEL, relevance()))
    current = table.read().select(*keys)
    matched = outcomes.join(current, keys, "left_semi")
    outcomes.join(current, keys, "left_anti").withColumn("batch_id", F.lit(batch_id)) \
        .write.mode("overwrite").parquet(os.path.join(quarantine, f"batch_id={batch_id}"))

    def combine(existing, upd):
        old = existing.drop(BUCKET)
        j = old.alias("o").join(upd.alias("n"), keys, "left")
        has_new = F.col("n.label").isNotNull()
        cols = [F.col(k) for k in keys] + [(F.col("o.has_outcome") | has_new).alias("has_outcome")]
        for c in OUTCOME_COLS + [S.LABEL]:
            cols.append(F.when(has_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c))
        return j.select(*cols)

    return table.merge(matched, combine, batch_id)


def merge_test_outcomes(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Merge late outcomes into a labelled copy of the test log, batch by batch, in place by key.

    The outcomes are delivered as ``batches`` batches (split by a hash of the
    key); the first batch is delivered twice to show that a rerun is a no-op.
    """
    folder = run_folder(spark, "merge_test_outcomes")
    table = labelled_test_table(spark, os.path.join(folder, "labelled_test"))
    init_labelled_test(table, read_test(spark, data_dir))
    outcomes = read_outcomes(spark, data_dir)
    part = F.pmod(F.xxhash64(S.GROUP, S.ITEM), F.lit(batches))
    order = list(range(batches)) + [0]
    for b in order:
        merge_outcomes(table, outcomes.where(part == b), f"outcomes-{b}", os.path.join(folder, "quarantine"))
    return table.read().select(S.GROUP, S.ITEM, "has_outcome", *OUTCOME_COLS, S.LABEL)


MERGE_TEST_OUTCOMES_SQL = f"""
WITH t AS (SELECT DISTINCT srch_id, prop_id FROM test_impressions),
o AS (SELECT DISTINCT srch_id, prop_id, position, click_bool, booking_bool, gross_bookings_usd FROM test_outcomes)
SELECT t.srch_id, t.prop_id, o.srch_id IS NOT NULL AS has_outcome, o.position, o.click_bool, o.booking_bool,
       o.gross_bookings_usd,
       CASE WHEN o.srch_id IS NULL THEN NULL ELSE CAST(CASE WHEN o.booking_bool = 1 THEN 5 WHEN o.click_bool = 1 THEN 1
            ELSE 0 END AS INTEGER) END AS label
FROM t LEFT JOIN o ON t.srch_id = o.srch_id AND t.prop_id = o.prop_id
"""

# ---------------------------------------------------------------- item statistics

STAT_SUMS = ["rows", "bookings", "clicks", "nonrandom_rows", "nonrandom_clicks", "sum_position"]


def batch_item_statistics(batch: DataFrame) -> DataFrame:
    """Per hotel of one batch: additive counts and the minimum non-random position."""
    nonrandom = F.col("random_bool") == 0
    return batch.groupBy(S.ITEM).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("booking_bool") == 1).alias("bookings"),
        F.count_if(F.col("click_bool") == 1).alias("clicks"),
        F.count_if(nonrandom).alias("nonrandom_rows"),
        F.count_if(nonrandom & (F.col("click_bool") == 1)).alias("nonrandom_clicks"),
        F.sum(F.when(nonrandom, F.col("position"))).cast("long").alias("sum_position"),
        F.min(F.when(nonrandom, F.col("position"))).cast("int").alias("min_position"),
    )


def _add_stats(existing, upd):
    if existing is None:
        return upd
    o, n = existing.drop(BUCKET).alias("o"), upd.alias("n")
    j = o.join(n, S.ITEM, "full")
    cols = [F.col(S.ITEM)]
    for c in STAT_SUMS:
        if c == "sum_position":
            both = F.col(f"o.{c}") + F.col(f"n.{c}")
            cols.append(F.coalesce(both, F.col(f"o.{c}"), F.col(f"n.{c}")).alias(c))
        else:
            cols.append((F.coalesce(F.col(f"o.{c}"), F.lit(0)) + F.coalesce(F.col(f"n.{c}"), F.lit(0))).alias(c))
    lo = F.least(F.col("o.min_position"), F.col("n.min_position"))
    cols.append(F.coalesce(lo, F.col("o.min_position"), F.col("n.min_position")).alias("min_position"))
    return j.select(*cols)


def upsert_item_statistics(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Merge the labelled log, batch by batch, into a stored per-hotel statistics table by key.

    Batches are whole searches (split by a hash of the search id); the first
    batch is delivered twice, and the merged batch ids make the rerun a no-op.
    """
    folder = run_folder(spark, "upsert_item_statistics")
    table = KeyedTable(spark, os.path.join(folder, "item_statistics"), [S.ITEM], 16)
    train = read_train(spark, data_dir)
    part = F.pmod(F.xxhash64(S.GROUP), F.lit(batches))
    for b in list(range(batches)) + [0]:
        if f"log-{b}" in table.batches():
            continue
        table.merge(batch_item_statistics(train.where(part == b)), _add_stats, f"log-{b}")
    res = table.read()
    return res.select(S.ITEM, *STAT_SUMS, "min_position",
                      (F.col("bookings") / F.col("rows")).alias("book_probability"))


UPSERT_ITEM_STATISTICS_SQL = """
SELECT prop_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE booking_bool = 1) AS BIGINT) AS bookings,
       CAST(count(*) FILTER (WHERE click_bool = 1) AS BIGINT) AS clicks,
       CAST(count(*) FILTER (WHERE random_bool = 0) AS BIGINT) AS nonrandom_rows,
       CAST(count(*) FILTER (WHERE random_bool = 0 AND click_bool = 1) AS BIGINT) AS nonrandom_clicks,
       CAST(sum(position) FILTER (WHERE random_bool = 0) AS BIGINT) AS sum_position,
       CAST(min(position) FILTER (WHERE random_bool = 0) AS INTEGER) AS min_position,
       CAST(count(*) FILTER (WHERE booking_bool = 1) AS DOUBLE) / count(*) AS book_probability
FROM train_impressions GROUP BY prop_id
"""
