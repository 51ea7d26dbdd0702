"""Trigger and partitioning settings shared by the streaming jobs."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import SparkSession

#: The console prints 20 rows of a micro-batch unless told otherwise.
ALL_ROWS = 2**31 - 1


def apply_trigger(writer, trigger: str):
    """``available_now`` processes what is there and stops; ``once`` runs a
    single batch; any other text is a processing-time interval such as
    ``'10 seconds'`` for a query that runs until stopped."""
    if trigger == "available_now":
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger)


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None):
    """Fix the number of state partitions of a query started inside the block.

    A stateful query keeps the shuffle partition count of its first start in
    its checkpoint, so this matters only for a new checkpoint. The session
    setting is restored afterwards; a started query works on its own copy.
    """
    if not partitions:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, before)
