"""Rows of the wide tables are shuffled and sorted no more often than the work needs."""

from __future__ import annotations

import pytest

from clicklens.operators.features import feature_table
from clicklens.plans import models, tables
from clicklens.sources import store
from clicklens.sources.logs import read_logs

from tables import data_dir


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_training_rows_get_their_split_without_a_join(spark):
    train, validation, _ = models.default_splits(spark, data_dir("odd"))
    assert "Aggregate [srch_id" not in optimized(train) + optimized(validation)


@pytest.mark.parametrize("honest_rates", [False, True])
def test_stored_rows_get_their_split_without_a_join(spark, tmp_path, monkeypatch, honest_rates):
    stored = []
    monkeypatch.setattr(store, "write_splits", lambda spark, folder, rows, *names: stored.append(rows))
    models.store_splits(spark, data_dir("odd"), str(tmp_path), honest_rates=honest_rates)
    assert "Aggregate [srch_id" not in optimized(stored[0])


def test_item_features_join_after_the_price_order(spark):
    plan = optimized(feature_table(*read_logs(spark, data_dir("odd"))))
    assert plan.index("Join") < plan.index("Window")


def test_ingested_rows_are_written_without_a_sort(spark, tmp_path, monkeypatch):
    seen = []
    validate = tables.validate_log
    monkeypatch.setattr(tables, "validate_log", lambda *a: seen.append(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) or validate(*a))
    assert tables.ingest_search_logs(spark, data_dir("odd"), str(tmp_path)).count() == 2
    assert min(int(n) for n in seen) > 1 and spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
