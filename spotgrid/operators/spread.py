"""Rows dealt to as many tasks as their number calls for.

The tables compress to a few bytes a row. Spark sizes its tasks by compressed bytes, so a task could
get tens of millions of rows, which take gigabytes of memory once they are sorted or grouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: So many narrow rows take a task some hundred MB.
ROWS_PER_TASK = 500_000
#: Up to so many partitions Spark writes rows straight to their files; beyond, it first sorts them in memory.
MOST_TASKS = 200


def task_count(rows: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """How many tasks the rows of a stored table call for; the count reads only the files' footers."""
    needed = -(-rows.count() // rows_per_task)
    return min(max(needed, rows.sparkSession.sparkContext.defaultParallelism), MOST_TASKS)


def spread(rows: DataFrame, *keys: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """A stored table with the rows of a key together, in as many partitions as their number calls for."""
    return rows.repartition(task_count(rows, rows_per_task), *keys)
