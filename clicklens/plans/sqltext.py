"""Helpers that write DuckDB reference SQL for the reports, one part per column.

The reference SQL states what a report returns in plain SQL over the tables
named ``train_impressions``, ``test_impressions`` and ``test_outcomes``. Reports
that repeat one expression per column are written from the column lists.
"""

from __future__ import annotations

from clicklens import schema as S

LOGS = (("train", "train_impressions", S.TRAIN_COLUMNS), ("test", "test_impressions", S.TEST_COLUMNS))


def union_all(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def quote(name: str) -> str:
    return '"' + name + '"'
