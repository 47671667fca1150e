"""Test table folders, and comparisons with DuckDB over them.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1 (and the
small ``odd`` copy with NULLs, repeated rows and repeated keys).
"""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = ["train_impressions", "test_impressions", "test_outcomes"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return str(v)


def rows_of(records) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, sql: str, folder: str) -> None:
    """The DataFrame and the DuckDB SQL give the same columns and the same multiset of rows."""
    con = duck(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    expected = rows_of(cur.fetchall())
    assert spark_df.columns == cols
    got = rows_of(tuple(r) for r in spark_df.collect())
    assert len(got) == len(expected)
    assert got == expected


def pairwise_gradients(score, gain, k):
    """LambdaMART gradients of one search by a loop over all pairs; equal scores keep their order."""
    order = sorted(range(len(score)), key=lambda i: -score[i])
    discount = {i: 1 / np.log2(at + 2) if at < k else 0.0 for at, i in enumerate(order)}
    ideal = sum(y / np.log2(at + 2) for at, y in enumerate(sorted(gain, reverse=True)[:k]))
    g, h = np.zeros(len(score)), np.zeros(len(score))
    for a in range(len(score)):
        for b in range(len(score)):
            if gain[a] > gain[b] and ideal:
                delta = abs((gain[a] - gain[b]) * (discount[a] - discount[b])) / ideal
                rho = 1 / (1 + np.exp(score[a] - score[b]))
                g[a] += rho * delta
                g[b] -= rho * delta
                h[[a, b]] += rho * (1 - rho) * delta
    return g, h
