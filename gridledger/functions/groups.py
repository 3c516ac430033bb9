"""Dealing rows out to tasks so that a group by nearly unique keys needs bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame

TASK_ROWS = 250_000


def by_file(rows: DataFrame, total: int, key: str = "source_file") -> DataFrame:
    """``rows``, ``total`` of them, with all rows of a file in one task and about ``TASK_ROWS`` in each.

    Grouping by keys that hardly repeat holds every row of a task in memory. Scans and adaptive
    execution size their tasks by compressed bytes, which say little about rows as repetitive as
    those of workbooks and reports.
    """
    return rows.repartition(total // TASK_ROWS + 1, key)
