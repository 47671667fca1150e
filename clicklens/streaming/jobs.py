"""Structured Streaming jobs over the labelled log arriving as files.

Every job reads a folder of arriving Parquet files with the declared
schema, keeps its progress and state in a checkpoint folder (a restart
resumes there, neither losing nor double counting rows) and updates a result
table after every micro-batch. None drops rows for lateness: late searches
update the months and days they belong to. Exactly-once output comes from
Spark's file sink log, or from result tables rewritten per batch in a way a
replayed batch repeats exactly.

Aggregates without a watermark keep their state for the life of the query.
It is held in RocksDB, so it lives on disk and not on the executor heap.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from clicklens import schema as S
from clicklens.functions.columns import exp_gain, relevance
from clicklens.operators.datasets import split_column
from clicklens.operators.profile import month_label
from clicklens.operators.ranking import rank_within_group
from clicklens.plans.models import score_stored_ensemble, stored_ensemble_example
from clicklens.plans.tables import validate_log
from clicklens.session import UNSORTED_WRITES, run_folder, scoped_conf
from clicklens.sources.keyed import KeyedTable, delta_merge, replace_by_key
from clicklens.sources.logs import nan_to_null
from clicklens.sources.store import write_json


@dataclass
class StreamSource:
    """A folder of arriving files: ``pattern`` selects them.

    A micro-batch takes the files that have arrived, up to ``bytes_per_batch``, so a backlog of many small
    files costs a few batches and not one each. ``files_per_batch`` cuts by number of files instead.
    """
    folder: str
    pattern: str = "*.parquet"
    files_per_batch: int | None = None
    schema: StructType = S.TRAIN_SCHEMA
    bytes_per_batch: int = 1 << 30

    def read(self, spark: SparkSession) -> DataFrame:
        limit = (("maxBytesPerTrigger", self.bytes_per_batch) if self.files_per_batch is None
                 else ("maxFilesPerTrigger", self.files_per_batch))
        df = (spark.readStream.schema(self.schema).option("pathGlobFilter", self.pattern)
              .option(*limit).parquet(self.folder))
        return nan_to_null(df)


def log_source(data_dir: str) -> StreamSource:
    """The labelled log of a table folder, as a stream.

    Written as a pattern, the name matches a single file as well as a folder of part files.
    """
    return StreamSource(os.path.join(data_dir, "train_impressions.parque[t]"))


STATE_STORE = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


def _run(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process all that has arrived, then stop. The file sink reads its settings at every batch, so they stay until the end."""
    with scoped_conf(spark, STATE_STORE | UNSORTED_WRITES):
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _overwrite_each_batch(stream: DataFrame, out: str, checkpoint: str, mode: str = "complete") -> None:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)
    _run(stream.sparkSession, stream.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint))


def position_bias_stream(spark: SparkSession, source: StreamSource, folder: str) -> DataFrame:
    """Running click and booking counts per (ordering type, position); the result table is rewritten per batch."""
    counts = source.read(spark).groupBy("random_bool", "position").agg(
        F.count(F.lit(1)).alias("impressions"), F.count_if(F.col("click_bool") == 1).alias("clicks"),
        F.count_if(F.col("booking_bool") == 1).alias("bookings"))
    out = os.path.join(folder, "position_counts")
    _overwrite_each_batch(counts, out, os.path.join(folder, "checkpoint"))
    res = spark.read.parquet(out)
    return res.select("random_bool", "position", "impressions",
                      (F.col("clicks") / F.col("impressions")).alias("click_rate"),
                      (F.col("bookings") / F.col("impressions")).alias("booking_rate"))


def streaming_position_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click and booking rates per shown position and ordering type, kept current over the stream."""
    return position_bias_stream(spark, log_source(data_dir), run_folder(spark, "streaming_position_bias"))


def item_rates_stream(spark: SparkSession, source: StreamSource, folder: str) -> DataFrame:
    """Per-hotel running counts; each batch upserts the updated hotels into a keyed rates table."""
    counts = source.read(spark).groupBy(S.ITEM).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("booking_bool") == 1).alias("bookings"),
        F.count_if(F.col("random_bool") == 0).alias("nonrandom_rows"),
        F.count_if((F.col("random_bool") == 0) & (F.col("click_bool") == 1)).alias("nonrandom_clicks"))
    table = KeyedTable(spark, os.path.join(folder, "item_rates"), [S.ITEM], 16)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, replace_by_key([S.ITEM]), batch_id=f"batch-{batch_id}")

    _run(spark, counts.writeStream.outputMode("update").foreachBatch(upsert)
         .option("checkpointLocation", os.path.join(folder, "checkpoint")))
    res = table.read()
    return res.select(S.ITEM, "rows", (F.col("bookings") / F.col("rows")).alias("book_probability"),
                      F.when(F.col("nonrandom_rows") > 0, F.col("nonrandom_clicks") / F.col("rows"))
                      .alias("click_probability"))


def streaming_item_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-hotel booking and click rates, upserted by hotel after every batch of the stream."""
    return item_rates_stream(spark, log_source(data_dir), run_folder(spark, "streaming_item_rates"))


def monthly_searches_stream(spark: SparkSession, source: StreamSource, folder: str) -> DataFrame:
    """Searches per month, each search counted once in the month of its earliest time.

    The streaming state keeps each search's earliest time; every batch moves
    the searches it touched between month counts by exact deltas.
    """
    firsts = source.read(spark).groupBy(S.GROUP).agg(F.min(S.TIME).alias("_ts"))
    searches = KeyedTable(spark, os.path.join(folder, "searches"), [S.GROUP], 16)
    months = KeyedTable(spark, os.path.join(folder, "months"), ["year", "month"], 4)

    def update(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(S.GROUP, F.year("_ts").alias("year"), F.month("_ts").alias("month"))
        delta_merge(searches, rows, months, ["year", "month"], [], f"batch-{batch_id}")

    _run(spark, firsts.writeStream.outputMode("update").foreachBatch(update)
         .option("checkpointLocation", os.path.join(folder, "checkpoint")))
    res = months.read().where(F.col("searches") > 0)
    return res.select("year", "month", month_label(F.col("year"), F.col("month")).alias("label"), "searches")


def streaming_monthly_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches per calendar month as the labelled log streams in; late searches update their month."""
    return monthly_searches_stream(spark, log_source(data_dir), run_folder(spark, "streaming_monthly_searches"))


def outcome_funnel_stream(spark: SparkSession, source: StreamSource, folder: str) -> DataFrame:
    c, b = F.col("click_bool"), F.col("booking_bool")
    totals = source.read(spark).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(c == 0).alias("not_clicked"), F.count_if(c == 1).alias("clicked"),
        F.count_if((c == 1) & (b == 0)).alias("clicked_not_booked"),
        F.count_if((c == 1) & (b == 1)).alias("clicked_and_booked"),
        F.count_if((c == 0) & (b == 1)).alias("booked_not_clicked"))
    out = os.path.join(folder, "funnel")
    _overwrite_each_batch(totals, out, os.path.join(folder, "checkpoint"))
    return spark.read.parquet(out)


def streaming_outcome_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals of the click and booking funnel over the streamed labelled log."""
    return outcome_funnel_stream(spark, log_source(data_dir), run_folder(spark, "streaming_outcome_funnel"))


def dedupe_stream(spark: SparkSession, source: StreamSource, folder: str) -> DataFrame:
    """Drop exact repeats (all 54 columns, NULL equal to NULL); append each distinct row once.

    The state keeps each row's search and a 128-bit hash of its values and of which are NULL, not the row.
    The file sink's commit log makes the append exactly-once across restarts.
    The count of dropped repeats is recorded beside the table.
    """
    out = os.path.join(folder, "deduplicated")
    rows = source.read(spark)
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in S.TRAIN_COLUMNS])
    hashes = {f"_h{seed}": F.xxhash64(F.lit(seed), nulls, *S.TRAIN_COLUMNS) for seed in (1, 2)}
    distinct = rows.withColumns(hashes).dropDuplicates([S.GROUP, *hashes]).drop(*hashes)
    _run(spark, distinct.writeStream.format("parquet").outputMode("append").option("path", out)
         .option("checkpointLocation", os.path.join(folder, "checkpoint")))
    res = spark.read.parquet(out)
    read_rows = spark.read.schema(S.TRAIN_SCHEMA).option("pathGlobFilter", source.pattern).parquet(source.folder).count()
    write_json(spark, os.path.join(folder, "dropped.json"), {"rows_read": read_rows, "rows_written": res.count(),
                                                            "repeats_dropped": read_rows - res.count()})
    return res.select(*S.TRAIN_COLUMNS)


def streaming_dedupe_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct row of the streamed labelled log, written once."""
    return dedupe_stream(spark, log_source(data_dir), run_folder(spark, "streaming_dedupe_impressions"))


def ingest_stream(spark: SparkSession, source: StreamSource, folder: str) -> DataFrame:
    """Validate arriving rows; kept and rejected rows (with the failed rule) go to one file sink by status."""
    out = os.path.join(folder, "ingested")
    tagged = validate_log(source.read(spark), S.TRAIN_REQUIRED, S.TRAIN_FLAGS)
    _run(spark, tagged.writeStream.format("parquet").outputMode("append").partitionBy("status").option("path", out)
         .option("checkpointLocation", os.path.join(folder, "checkpoint")))
    res = spark.read.parquet(out)
    return res.agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(F.col("status") == "kept").alias("rows_kept"),
                   F.count_if(F.col("status") == "rejected").alias("rows_rejected"))


def streaming_ingest_search_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the labelled log as a stream: validate, quarantine and append exactly once."""
    return ingest_stream(spark, log_source(data_dir), run_folder(spark, "streaming_ingest_search_log"))


def list_ndcg(items, k: int = 5):
    """NDCG@k of a collected list of (position, prop_id, price_usd, neg_label, label) structs in shown order."""
    shown = F.sort_array(items)
    gains = F.transform(F.slice(shown, 1, k), lambda x, i: exp_gain(x["label"]) / F.log2(i.cast("double") + 2.0))
    ideal_labels = F.slice(F.sort_array(F.transform(items, lambda x: x["label"]), asc=False), 1, k)
    ideal = F.transform(ideal_labels, lambda lab, i: exp_gain(lab) / F.log2(i.cast("double") + 2.0))
    dcg = F.aggregate(gains, F.lit(0.0), lambda a, x: a + x)
    idcg = F.aggregate(ideal, F.lit(0.0), lambda a, x: a + x)
    return F.when(idcg > 0, dcg / idcg).otherwise(F.lit(0.0))


def daily_quality_stream(spark: SparkSession, source: StreamSource, folder: str) -> DataFrame:
    """Per search day and ordering type: searches, clicks, bookings and mean NDCG@5 of the shown order.

    A search's rows are kept in state (a list no longer than its result
    list); each batch recomputes the searches it touched and moves their
    contribution between (day, ordering) totals by exact deltas, so late rows
    revise their own day.
    """
    rows = source.read(spark).withColumn(S.LABEL, relevance())
    per_search = rows.groupBy(S.GROUP).agg(
        F.collect_list(F.struct("position", S.ITEM, "price_usd", (-F.col(S.LABEL)).alias("neg_label"),
                                S.LABEL)).alias("items"),
        F.min(F.to_date(S.TIME)).alias("day"), F.max("random_bool").alias("random_bool"),
        F.count_if(F.col("click_bool") == 1).alias("clicks"), F.count_if(F.col("booking_bool") == 1).alias("bookings"))
    searches = KeyedTable(spark, os.path.join(folder, "searches"), [S.GROUP], 16)
    days = KeyedTable(spark, os.path.join(folder, "days"), ["day", "random_bool"], 16)

    def update(batch: DataFrame, batch_id: int) -> None:
        scored = batch.select(S.GROUP, "day", "random_bool", "clicks", "bookings",
                              list_ndcg(F.col("items")).alias("ndcg_sum"))
        delta_merge(searches, scored, days, ["day", "random_bool"], ["clicks", "bookings", "ndcg_sum"],
                    f"batch-{batch_id}")

    _run(spark, per_search.writeStream.outputMode("update").foreachBatch(update)
         .option("checkpointLocation", os.path.join(folder, "checkpoint")))
    res = days.read().where(F.col("searches") > 0)
    return res.select("day", F.col("random_bool").cast("int"), F.col("searches").cast("long"),
                      F.col("clicks").cast("long"), F.col("bookings").cast("long"),
                      (F.col("ndcg_sum") / F.col("searches")).alias("mean_ndcg"))


def daily_search_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and ordering type: searches, clicks, bookings and mean shown-order NDCG@5, over the stream."""
    return daily_quality_stream(spark, log_source(data_dir), run_folder(spark, "daily_search_quality"))


def search_split_stream(spark: SparkSession, source: StreamSource, folder: str, ratio: float = 0.85, seed: int = 42) -> DataFrame:
    """Append each arriving row once to the split of its search; return each search's split and rows.

    The split is a seeded hash of the search id, so rows that arrive later join the earlier ones.
    """
    out = os.path.join(folder, "splits")
    rows = source.read(spark).withColumn("split", split_column(S.GROUP, ratio, seed))
    _run(spark, rows.writeStream.format("parquet").outputMode("append").partitionBy("split").option("path", out)
         .option("checkpointLocation", os.path.join(folder, "checkpoint")))
    return spark.read.parquet(out).groupBy(S.GROUP, "split").agg(F.count(F.lit(1)).alias("rows"))


def streaming_search_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the searches of the streamed labelled log to training or validation, never cutting one."""
    return search_split_stream(spark, log_source(data_dir), run_folder(spark, "streaming_search_split"))


def rank_searches_stream(spark: SparkSession, source: StreamSource, folder: str, model_path: str) -> DataFrame:
    """Score arriving rows with the stored ensemble and keep every search ranked.

    A hotel's best score counts. Each batch ranks the searches that it adds to anew and leaves the others as they are.
    Rows are scored in the stream itself, which so reads only the columns that the ensemble splits on.
    """
    table = KeyedTable(spark, os.path.join(folder, "rankings"), [S.GROUP], 16)

    def rank(existing: DataFrame | None, updates: DataFrame) -> DataFrame:
        if existing is not None:
            updates = updates.unionByName(existing.select(*updates.columns))
        return rank_within_group(updates.groupBy(S.GROUP, S.ITEM).agg(F.max("score").alias("score")))

    def update(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, rank, batch_id=f"batch-{batch_id}")

    scored = score_stored_ensemble(spark, source.read(spark), model_path).select(S.GROUP, S.ITEM, "score")
    _run(spark, scored.writeStream.foreachBatch(update).option("checkpointLocation", os.path.join(folder, "checkpoint")))
    return table.read().select(S.GROUP, S.ITEM, "score", F.col("rank").cast("int"))


def streaming_rank_searches(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Rank the hotels of the streamed unlabelled searches with a stored tree ensemble (the example one by default)."""
    folder = run_folder(spark, "streaming_rank_searches")
    if model_path is None:
        model_path = os.path.join(folder, "ensemble")
        for part, name in zip(stored_ensemble_example(spark), ("nodes", "weights")):
            part.write.parquet(os.path.join(model_path, name))
    source = StreamSource(os.path.join(data_dir, "test_impressions.parque[t]"), schema=S.TEST_SCHEMA)
    return rank_searches_stream(spark, source, folder, model_path)


STREAMING_RANK_SEARCHES_SQL = """
WITH s AS (SELECT srch_id, prop_id, max(CAST(
             CASE WHEN prop_location_score2 > 0.1 AND NOT isnan(prop_location_score2) THEN 0.5 ELSE -0.5 END
             + CASE WHEN price_usd <= 120 THEN 0.1 ELSE -0.05 END + CASE WHEN promotion_flag = 1 THEN 0.3 ELSE 0.0 END AS DOUBLE)) AS score
           FROM test_impressions GROUP BY srch_id, prop_id)
SELECT srch_id, prop_id, score, CAST(row_number() OVER (PARTITION BY srch_id ORDER BY round(score, 9) DESC, prop_id) AS INTEGER) AS rank FROM s
"""

STREAMING_POSITION_BIAS_SQL = """
SELECT random_bool, position, CAST(count(*) AS BIGINT) AS impressions,
       CAST(count(*) FILTER (WHERE click_bool = 1) AS DOUBLE) / count(*) AS click_rate,
       CAST(count(*) FILTER (WHERE booking_bool = 1) AS DOUBLE) / count(*) AS booking_rate
FROM train_impressions GROUP BY random_bool, position
"""

STREAMING_ITEM_RATES_SQL = """
SELECT prop_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE booking_bool = 1) AS DOUBLE) / count(*) AS book_probability,
       CASE WHEN count(*) FILTER (WHERE random_bool = 0) > 0 THEN
         CAST(count(*) FILTER (WHERE random_bool = 0 AND click_bool = 1) AS DOUBLE) / count(*) END AS click_probability
FROM train_impressions GROUP BY prop_id
"""

STREAMING_MONTHLY_SEARCHES_SQL = """
WITH f AS (SELECT srch_id, min(date_time) AS ts FROM train_impressions GROUP BY srch_id)
SELECT CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       strftime(make_date(year(ts), month(ts), 1), '%b %Y') AS label, CAST(count(*) AS BIGINT) AS searches
FROM f GROUP BY year(ts), month(ts)
"""

STREAMING_OUTCOME_FUNNEL_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE click_bool = 0) AS BIGINT) AS not_clicked,
       CAST(count(*) FILTER (WHERE click_bool = 1) AS BIGINT) AS clicked,
       CAST(count(*) FILTER (WHERE click_bool = 1 AND booking_bool = 0) AS BIGINT) AS clicked_not_booked,
       CAST(count(*) FILTER (WHERE click_bool = 1 AND booking_bool = 1) AS BIGINT) AS clicked_and_booked,
       CAST(count(*) FILTER (WHERE click_bool = 0 AND booking_bool = 1) AS BIGINT) AS booked_not_clicked
FROM train_impressions
"""

STREAMING_DEDUPE_IMPRESSIONS_SQL = "SELECT DISTINCT * FROM train_impressions"

STREAMING_INGEST_SEARCH_LOG_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) FILTER (WHERE NOT ("
    + " OR ".join([f"{c} IS NULL" for c in S.TRAIN_REQUIRED] + [f"{f} NOT IN (0, 1)" for f in S.TRAIN_FLAGS])
    + ")) AS BIGINT) AS rows_kept, CAST(count(*) FILTER (WHERE "
    + " OR ".join([f"{c} IS NULL" for c in S.TRAIN_REQUIRED] + [f"{f} NOT IN (0, 1)" for f in S.TRAIN_FLAGS])
    + ") AS BIGINT) AS rows_rejected FROM train_impressions"
)

DAILY_SEARCH_QUALITY_SQL = """
WITH l AS (SELECT srch_id, prop_id, position, price_usd, date_time, random_bool, click_bool, booking_bool,
                  CAST(CASE WHEN booking_bool = 1 THEN 5 WHEN click_bool = 1 THEN 1 ELSE 0 END AS INTEGER) AS label
           FROM train_impressions),
r AS (SELECT *, pow(2.0, label) - 1 AS g,
             row_number() OVER (PARTITION BY srch_id ORDER BY position, prop_id, price_usd, label DESC) AS rk,
             row_number() OVER (PARTITION BY srch_id ORDER BY label DESC) AS ri FROM l),
s AS (SELECT srch_id, CAST(min(date_time) AS DATE) AS day, max(random_bool) AS random_bool,
             count(*) FILTER (WHERE click_bool = 1) AS clicks, count(*) FILTER (WHERE booking_bool = 1) AS bookings,
             sum(CASE WHEN rk <= 5 THEN g / log2(rk + 1) ELSE 0 END) AS dcg,
             sum(CASE WHEN ri <= 5 THEN g / log2(ri + 1) ELSE 0 END) AS idcg FROM r GROUP BY srch_id)
SELECT day, CAST(random_bool AS INTEGER) AS random_bool, CAST(count(*) AS BIGINT) AS searches,
       CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(bookings) AS BIGINT) AS bookings,
       avg(CASE WHEN idcg > 0 THEN dcg / idcg ELSE 0.0 END) AS mean_ndcg
FROM s GROUP BY day, random_bool
"""
