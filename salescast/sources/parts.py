"""How many partitions a table needs, so that a task's memory does not grow with the table."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows that one task may hold in a hash table or sort at a time, and those worth a task of their own.
MOST_ROWS = 250_000
FEWEST_ROWS = 10_000


def parts(rows: DataFrame) -> int:
    """Partitions to deal `rows` into before they are grouped by a key that hardly repeats.

    Grouping such rows in each task before the shuffle saves nothing, but holds all of a task's input. Spark joins
    small shuffle partitions by their compressed size, which says little about memory, but keeps a given number.
    Counting a Parquet table reads only its footers.
    """
    count = rows.count()
    enough = min(rows.sparkSession.sparkContext.defaultParallelism, count // FEWEST_ROWS)
    return max(1, enough, -(-count // MOST_ROWS))
