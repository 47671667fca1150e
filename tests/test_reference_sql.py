"""Every report with reference SQL returns exactly what the SQL returns, on clean and on dirty tables."""

from __future__ import annotations

import os

import pytest

from clicklens.plans import evaluation, models, preparation, profiling, tables
from clicklens.streaming import jobs as streaming

from tables import assert_same_rows, data_dir

MODULES = [profiling, preparation, evaluation, tables, models, streaming]
CASES = sorted(((m, name[:-4].lower()) for m in MODULES for name in dir(m)
               if name.endswith("_SQL") and callable(getattr(m, name[:-4].lower(), None))), key=lambda c: c[1])
FOLDERS = [f for f in ("odd", "sf0.001") if os.path.isdir(data_dir(f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("module,query", CASES, ids=[q for _, q in CASES])
def test_matches_reference_sql(spark, module, query, folder):
    sql = getattr(module, query.upper() + "_SQL")
    df = getattr(module, query)(spark, data_dir(folder))
    assert_same_rows(df, sql, data_dir(folder))
