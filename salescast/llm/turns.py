"""Turns of conversations in order, however long a conversation is."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"
CELL_BITS = 8


def running_totals(turns: DataFrame, values: dict[str, Column], *ties: str) -> DataFrame:
    """Add columns that sum `values` over each conversation's turns up to and with the row's own.

    Further columns, named `all_...`, hold the sums over the whole conversation. Rows (conv_id, turn, ...) follow each
    other by `turn`, null first, then by the columns `ties`. A conversation is cut into cells of 256 turn numbers,
    which are summed up on their own and start from the sum of the cells before them. So no task needs a whole
    conversation, unless all its rows bear the same few turn numbers.
    """
    cell = F.coalesce(F.shiftright(F.col("turn").cast("long"), CELL_BITS), F.lit(-(1 << 62)))
    rows = turns.select("*", cell.alias("cell"), *(value.alias(name) for name, value in values.items()))
    whole = Window.partitionBy("conv_id")
    before = whole.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = rows.groupBy("conv_id", "cell").agg(*(F.sum(name).alias(name) for name in values))
    sums = [F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"{name}_before") for name in values]
    sums += [F.sum(name).over(whole).alias(f"all_{name}") for name in values]
    upto = Window.partitionBy("conv_id", "cell").orderBy(F.asc_nulls_first("turn"), *ties)
    upto = upto.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.join(cells.select("conv_id", "cell", *sums), ["conv_id", "cell"]).select(
        *turns.columns,
        *((F.col(f"{name}_before") + F.sum(name).over(upto)).alias(name) for name in values),
        *(f"all_{name}" for name in values),
    )


def placed(turns: DataFrame, *ties: str) -> DataFrame:
    """Add `place`, which counts the turns of each conversation from 0 in order, and `n_turns`, their number."""
    counted = running_totals(turns, {"place": F.lit(1).cast("long")}, *ties)
    return counted.withColumn("place", F.col("place") - 1).withColumnRenamed("all_place", "n_turns")


def digests(turns: DataFrame) -> DataFrame:
    """`conv_id, sha256` of each conversation's turns, as lines of `role:text`.

    The rows (conv_id, place, role, text) of a conversation must lie together and in order, as `repair` leaves them.
    They are hashed as they pass by, so that none is held.
    """

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in chain(batches, [None]):
            done = []
            rows = zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))) if batch else [(None, "", "")]
            for conv_id, role, text in rows:
                if conv_id != current:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256(f"{role}:{text}".encode())
                else:
                    digest.update(f"\n{role}:{text}".encode())
            ids, found = zip(*done) if done else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.string())], ["conv_id", "sha256"])

    return turns.select("conv_id", "role", "text").mapInArrow(per_partition, "conv_id long, sha256 string")
