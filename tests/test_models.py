"""Rankers: quality against fixed orderings, stored models, resume, network gradients."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from clicklens.plans import models as M


def test_stored_network_scores_the_example(spark):
    net = M.stored_network_example(spark)
    row = spark.createDataFrame([(3.0, 2.0, 0.0)], "prop_starrating double, prop_location_score1 double, "
                                                   "promotion_flag double")
    assert net.score(row).first()["score"] == pytest.approx(1.15)
