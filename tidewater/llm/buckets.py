"""Comparing the rows of a bucket with each other, in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def long_buckets(rows: DataFrame, limit: int) -> DataFrame:
    """Each ``bucket`` with more than ``limit`` rows, and the number of ``blocks`` to cut it into."""
    return rows.groupBy("bucket").count().where(F.col("count") > limit) \
        .select("bucket", F.ceil(F.col("count") / limit).cast("int").alias("blocks"))


def dealt_to_cells(rows: DataFrame, member: str, limit: int, sizes: DataFrame | None = None) -> DataFrame:
    """Arrange rows so that rows of one ``bucket`` meet in cells of about
    ``2 * limit`` rows at most.

    A bucket with more than ``limit`` rows is cut into blocks by the hash of
    ``member``, and each pair of its blocks becomes a cell: every two rows still
    meet, but in different tasks. Adds ``cell`` (bucket and pair of blocks),
    ``block`` (the row's) and ``crossed`` (the cell is of two blocks, whose rows
    are compared across only), and sorts each partition by cell and member.
    ``sizes`` are the :func:`long_buckets`, if they are stored already: Spark then
    knows their size beforehand and need not shuffle ``rows`` to join them.
    """
    rows = rows.join(long_buckets(rows, limit) if sizes is None else sizes, "bucket", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))) \
        .withColumn("block", F.pmod(F.xxhash64(F.lit(1), member), "blocks").cast("int"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.struct(
        (F.least("block", other) * F.col("blocks") + F.greatest("block", other)).alias("pair"), (F.col("block") != other).alias("crossed")))
    rows = rows.select("*", F.inline(pairs)) \
        .withColumn("cell", F.when(F.col("blocks") == 1, F.col("bucket")).otherwise(F.xxhash64("bucket", "pair")))
    return rows.drop("blocks", "pair", "bucket").repartition("cell").sortWithinPartitions("cell", member)


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that each table holds whole cells."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cells = batch.column("cell").to_numpy()
        last = int(np.searchsorted(cells, cells[-1]))
        if last or held and held[-1].column("cell")[-1].as_py() != cells[0]:
            yield pa.Table.from_batches([*held, batch.slice(0, last)]).combine_chunks()
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def reached(i: np.ndarray, j: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` rows the first row it reaches over the links ``i, j``."""
    first = np.arange(size)
    while True:
        least, before = np.minimum(first[i], first[j]), first.copy()
        np.minimum.at(first, i, least)
        np.minimum.at(first, j, least)
        first = first[first]
        if (first == before).all():
            return first
