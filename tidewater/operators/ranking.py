"""Ordering, top-k and positions for report tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import materialize


def report_order(measure: str, keys: Sequence[str]) -> list[Column]:
    """Measure descending with nulls last, then the keys ascending: a total
    order, so ties never leave the result up to chance."""
    return [F.desc_nulls_last(measure)] + [F.asc(k) for k in keys]


def ordered_report(df: DataFrame, measure: str, keys: Sequence[str]) -> DataFrame:
    """The whole report sorted by :func:`report_order` (a distributed range sort)."""
    return df.orderBy(*report_order(measure, keys))


def top_k(df: DataFrame, measure: str, keys: Sequence[str], k: int,
          rank_col: str = "rank") -> DataFrame:
    """The ``k`` first rows by :func:`report_order`, numbered from 1.

    ``orderBy`` directly followed by ``limit`` plans as a take-ordered
    operator: each partition keeps its own best ``k`` and only those reach
    the final task, so no full sort happens. Only the ``k`` survivors are
    numbered.
    """
    order = report_order(measure, keys)
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


# monotonically_increasing_id() puts the partition index above bit 33 and
# the row's index within its partition below.
_ROW_BITS = 33


def global_positions(df: DataFrame, measure: str, keys: Sequence[str],
                     position_col: str = "position", max_broadcast_partitions: int = 100_000,
                     group: str | None = None) -> DataFrame:
    """Number all rows 1, 2, ... by :func:`report_order` without bringing
    them into one task.

    A distributed range sort orders the rows; an id taken right after the
    sort grows within each sorted partition. Counting the rows of each
    partition gives a small table (one row per partition) whose running sum
    is each partition's offset; it is broadcast when the partition count,
    its size bound, allows.
    The sorted rows are materialised once, so both uses see the same ids;
    this runs jobs when called.

    With ``group``, numbering restarts at 1 in each group: the rows are
    sorted by group first, and each group's first global position (one row
    per group) is subtracted.
    """
    order = ([F.asc(group)] if group else []) + report_order(measure, keys)
    ids = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    ids = ids.withColumn("_part", F.shiftright(F.col("_id"), _ROW_BITS)) \
             .withColumn("_row", F.col("_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
    ids = materialize(ids)
    counts = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    # One offset per partition of the sorted rows: the bound is known
    # without running anything.
    if ids.rdd.getNumPartitions() <= max_broadcast_partitions:
        offsets = F.broadcast(offsets)
    numbered = ids.join(offsets, "_part").withColumn(
        "_global", F.col("_offset") + F.col("_row") + 1)
    if group:
        starts = numbered.groupBy(group).agg(F.min("_global").alias("_start"))
        numbered = numbered.join(starts, group, "left").withColumn(
            "_global", F.col("_global") - F.col("_start") + 1)
    numbered = numbered.withColumn(position_col, F.col("_global").cast("int"))
    return numbered.drop("_id", "_part", "_row", "_offset", "_global", "_start")
