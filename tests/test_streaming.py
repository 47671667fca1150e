"""Streaming jobs over a log that arrives in several files, stopped and restarted part-way.

The final tables must equal the batch result over all rows, whatever the
batch boundaries and restarts.
"""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import StreamingQuery

from clicklens.streaming import jobs as J

from tables import assert_same_rows, data_dir

CASES = [
    ("position_bias_stream", "STREAMING_POSITION_BIAS_SQL"),
    ("item_rates_stream", "STREAMING_ITEM_RATES_SQL"),
    ("monthly_searches_stream", "STREAMING_MONTHLY_SEARCHES_SQL"),
    ("outcome_funnel_stream", "STREAMING_OUTCOME_FUNNEL_SQL"),
    ("dedupe_stream", "STREAMING_DEDUPE_IMPRESSIONS_SQL"),
    ("ingest_stream", "STREAMING_INGEST_SEARCH_LOG_SQL"),
    ("daily_quality_stream", "DAILY_SEARCH_QUALITY_SQL"),
]


@pytest.fixture(scope="module")
def replay(tmp_path_factory):
    """The dirty log cut into four files in stored order (late searches and repeats stay where they are)."""
    src = os.path.join(data_dir("odd"), "train_impressions.parquet")
    table = pq.read_table(src)
    out = tmp_path_factory.mktemp("replay")
    n = table.num_rows
    cuts = [0, n // 4, n // 2, 3 * n // 4, n]
    files = []
    for i in range(4):
        path = out / f"part-{i}.parquet"
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), path)
        files.append(path)
    return files


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_with_restart_equals_batch(spark, tmp_path, replay, job, sql):
    landing = tmp_path / "landing"
    landing.mkdir()
    folder = str(tmp_path / "job")
    source = J.StreamSource(str(landing), "*.parquet", files_per_batch=1)
    for f in replay[:2]:
        shutil.copy(f, landing / f.name)
    getattr(J, job)(spark, source, folder)
    for f in replay[2:]:
        shutil.copy(f, landing / f.name)
    result = getattr(J, job)(spark, source, folder)
    # The reference SQL reads the whole log as one table.
    full = tmp_path / "full"
    full.mkdir()
    shutil.copy(os.path.join(data_dir("odd"), "train_impressions.parquet"), full / "train_impressions.parquet")
    for t in ("test_impressions", "test_outcomes"):
        shutil.copy(os.path.join(data_dir("odd"), f"{t}.parquet"), full / f"{t}.parquet")
    assert_same_rows(result, getattr(J, sql), str(full))


@pytest.fixture(scope="module")
def backlog(tmp_path_factory, replay):
    """Both logs as tables of four files each."""
    folder = tmp_path_factory.mktemp("backlog")
    for name in ("train_impressions", "test_impressions"):
        (folder / f"{name}.parquet").mkdir()
    test = pq.read_table(os.path.join(data_dir("odd"), "test_impressions.parquet"))
    step = -(-test.num_rows // 4)
    for i, f in enumerate(replay):
        shutil.copy(f, folder / "train_impressions.parquet" / f.name)
        pq.write_table(test.slice(i * step, step), folder / "test_impressions.parquet" / f.name)
    return str(folder)


@pytest.mark.parametrize("job", [
    "streaming_dedupe_impressions",
    "daily_search_quality",
    "streaming_item_rates",
    "streaming_monthly_searches",
    "streaming_rank_searches",
    "streaming_position_bias",
    "streaming_search_split",
    "streaming_ingest_search_log",
])
def test_backlog_of_small_files_is_one_batch(spark, tmp_path, monkeypatch, backlog, job):
    monkeypatch.setattr(J, "run_folder", lambda spark, name: str(tmp_path))
    assert getattr(J, job)(spark, backlog).count() > 0
    assert [f for f in os.listdir(tmp_path / "checkpoint" / "offsets") if f.isdigit()] == ["0"]


def test_rows_that_differ_only_in_which_value_is_missing_are_kept(spark, tmp_path):
    row = pq.read_table(os.path.join(data_dir("odd"), "train_impressions.parquet")).slice(0, 1).to_pylist()[0]
    rows = [row | {"comp1_rate": a, "comp1_inv": b} for a, b in ((1, None), (None, 1), (1, None))]
    spark.createDataFrame(rows, J.S.TRAIN_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "log"))
    result = J.dedupe_stream(spark, J.StreamSource(str(tmp_path / "log")), str(tmp_path / "job"))
    assert sorted((r["comp1_rate"] or 0, r["comp1_inv"] or 0) for r in result.collect()) == [(0, 1), (1, 0)]


@pytest.mark.parametrize("job", ["search_split_stream", "ingest_stream"])
def test_streamed_rows_are_written_without_a_sort(spark, tmp_path, monkeypatch, backlog, job):
    seen, wait = [], StreamingQuery.awaitTermination
    monkeypatch.setattr(StreamingQuery, "awaitTermination", lambda q: wait(q) or seen.append(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")))
    assert getattr(J, job)(spark, J.log_source(backlog), str(tmp_path)).count() > 0
    assert min(int(n) for n in seen) > 1


def test_ranked_batches_hold_only_scores(spark, tmp_path, monkeypatch, backlog):
    seen, score, merge = [], J.score_stored_ensemble, J.KeyedTable.merge
    monkeypatch.setattr(J, "score_stored_ensemble", lambda s, rows, path: seen.append(rows.isStreaming) or score(s, rows, path))
    monkeypatch.setattr(J.KeyedTable, "merge", lambda t, batch, *a, **k: seen.append(len(batch.columns)) or merge(t, batch, *a, **k))
    monkeypatch.setattr(J, "run_folder", lambda spark, name: str(tmp_path))
    assert J.streaming_rank_searches(spark, backlog).count() > 0
    assert seen == [True, 3]
