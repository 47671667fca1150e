"""The boosted ranker: its gradients, splits and stored models, and its quality on the search logs."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from clicklens.plans import models as M
from clicklens.plans.evaluation import ndcg_reference_points
from clicklens.sources.logs import read_test

from tables import data_dir


def made_up_searches(spark, searches):
    """Hotels of sites 10 and 30 are booked, those of 20 and 40 never are; no threshold on the site parts them."""
    rows = [(s, s * 10 + i, 5 if site in (10, 30) else 0, float(site), float(i % 2)) for s in range(1, searches + 1) for i, site in enumerate((10, 20, 30, 40))]
    return spark.createDataFrame(rows, "srch_id int, prop_id int, label int, site_id double, noise double")


def test_boosted_ranker_scores_every_key_of_the_odd_tables(spark):
    scored = M.fit_boosted_ranker(spark, data_dir("odd"), rounds=2)
    keys = read_test(spark, data_dir("odd")).select("srch_id", "prop_id").distinct()
    assert scored.columns == ["srch_id", "prop_id", "score"]
    assert scored.count() == keys.count() == scored.select("srch_id", "prop_id").distinct().count()
    assert scored.where(F.col("score").isNull() | F.isnan("score")).count() == 0
    assert keys.join(scored, ["srch_id", "prop_id"], "left_anti").count() == 0
