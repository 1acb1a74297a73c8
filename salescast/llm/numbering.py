"""Gapless numbering of the rows of a group, however large the group is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS = 1024


def numbered(df: DataFrame, group: str, order: str, name: str) -> DataFrame:
    """Add `name`: 0, 1, 2, ... within each value of the non-null column `group`.

    A group is spread over cells by a hash of `order`; cells are numbered on their own, from the count of rows
    in the cells before them. No task needs a whole group, and reruns give the same numbers.
    """
    cell = F.pmod(F.xxhash64(order), F.lit(CELLS)).cast("int")
    celled = df.withColumn("cell", cell)
    before = Window.partitionBy(group).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = celled.groupBy(group, "cell").count().select(
        group, "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")
    )
    place = F.row_number().over(Window.partitionBy(group, "cell").orderBy(order))
    return (
        celled.join(offsets, [group, "cell"])
        .withColumn(name, (F.col("offset") + place - 1).cast("long"))
        .drop("cell", "offset")
    )
