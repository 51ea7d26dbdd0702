"""Group documents whose SimHash fingerprints differ in a few bits.

Distances to fixed reference fingerprints (pivots) rule pairs out: by the
triangle inequality the distances of two fingerprints to any pivot differ by no
more than the two do. On random 64-bit fingerprints that test passes too many
pairs to be the only one, and it can't say where to look, so pairs first have
to agree in two of six blocks of bits, which four flipped bits can't prevent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.buckets import dealt_to_cells, reached, whole_cells
from tidewater.llm.components import components
from tidewater.llm.tables import documents, stored

PIVOTS = np.random.default_rng(11).integers(0, 2**64, 16, dtype=np.uint64)
#: Rows of a bucket beyond which it is split over tasks.
BUCKET_ROWS = 2000


def fingerprint(text: str | None, words: int = 4) -> int:
    """64-bit SimHash of a text's ``words``-word shingles, A-Z in lower case.

    A bit is 1 if more than half of the shingles' XXH64 values (seed 42) have
    it. A text of fewer words is one shingle; without words the result is 0.
    """
    text = b" ".join((text or "").encode().lower().split())
    if not text:
        return 0
    spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
    starts = [0, *(spaces + 1).tolist()]
    ends = [*spaces.tolist(), len(text)]
    digest = xxhash.xxh64_intdigest
    values = np.fromiter((digest(text[a:b], 42) for a, b in zip(starts, ends[words - 1:] or ends[-1:])), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(values), 1 << 14):
        part = values[at:at + (1 << 14)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(values), bitorder="little").view("<u8")[0])


def _fingerprints(words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column("text")), np.uint64, batch.num_rows)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "bits": values.view(np.int64)})
    return run


def _close(bits: np.ndarray, table: np.ndarray, i: np.ndarray, j: np.ndarray, most: int) -> np.ndarray:
    """Which pairs ``i, j`` differ in at most ``most`` bits: the pivot table first, then the fingerprints."""
    maybe = np.flatnonzero(np.abs(table[i] - table[j]).max(axis=1) <= most)
    i, j = np.broadcast_arrays(i, j)
    return maybe[np.bitwise_count(bits[i[maybe]] ^ bits[j[maybe]]) <= most]


def _links(most: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_cells(batches):
            cell, bits, doc = (rows.column(c).to_numpy() for c in ("cell", "bits", "doc_id"))
            bits = bits.view(np.uint64)
            first = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
            size = np.diff(np.append(first, len(cell)))
            paired = np.repeat(size > 1, size)
            if not paired.any():
                continue
            table = np.zeros((len(cell), len(PIVOTS)), np.int8)
            table[paired] = np.bitwise_count(bits[paired, None] ^ PIVOTS)
            found = []
            few = np.repeat(size <= 16, size)
            for apart in range(1, min(16, int(size.max()))):
                i = np.flatnonzero((cell[apart:] == cell[:-apart]) & few[:-apart])
                near = _close(bits, table, i, i + apart, most)
                found.append((i[near], i[near] + apart))
            for a, n in zip(first[size > 16].tolist(), size[size > 16].tolist()):
                # A walk from each row to all it reaches: copies join at once, and only one link is kept for each row.
                rest = np.arange(a, a + n)
                while len(rest):
                    root, rest = rest[0], rest[1:]
                    queue = [root]
                    while queue and len(rest):
                        near = _close(bits, table, rest, np.array([queue.pop()]), most)
                        if len(near):
                            found.append((np.full(len(near), root), rest[near]))
                            queue.extend(rest[near].tolist())
                            rest = np.delete(rest, near)
            # One link for each row, to the smallest id it reaches here: most groups are then stars already.
            first = reached(*(np.concatenate(x) for x in zip(*found)), len(doc))
            linked = np.flatnonzero(first != np.arange(len(doc)))
            yield pa.record_batch({"a": doc[linked], "b": doc[first[linked]]})
    return run


def simhash_groups(docs: DataFrame, words: int = 4, most_bits: int = 4) -> DataFrame:
    """Fingerprint documents and group those linked by close fingerprints.

    ``docs`` has an integer ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id, bits`` (the fingerprint as a signed
    long) and ``component_id``, the smallest id reachable over fingerprints at
    most ``most_bits`` (0 to 4) bits apart. Texts without words, null texts
    included, have fingerprint 0. Rows with a null id are fingerprinted and
    grouped; a group without any id has a null component.
    """
    if not 0 <= most_bits <= 4:
        raise ValueError("most_bits must lie between 0 and 4")
    docs = stored(docs.select(F.col("doc_id").cast("long"), "text")
                  .mapInArrow(_fingerprints(words), "doc_id long, bits long"), "fingerprints")
    classes = docs.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    edges = [0, 11, 22, 33, 44, 54, 64]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    signed = [int(np.uint64(a | b).view(np.int64)) for a, b in combinations(blocks, 2)]
    keyed = classes.where("first_id IS NOT NULL").select(F.col("first_id").alias("doc_id"), "bits", F.explode(F.array(
        *(F.xxhash64(F.lit(n), F.col("bits").bitwiseAND(F.lit(mask))) for n, mask in enumerate(signed)))).alias("bucket"))
    links = dealt_to_cells(keyed, "doc_id", BUCKET_ROWS).select("cell", "bits", "doc_id") \
        .mapInArrow(_links(most_bits), "a long, b long")
    groups = classes.join(components(links), F.col("first_id") == F.col("node"), "left") \
        .select("bits", F.coalesce("component", "first_id").alias("component_id"))
    return docs.join(groups, "bits").select("doc_id", "bits", "component_id")


def drop_near_copies(docs: DataFrame, words: int = 4, most_bits: int = 4) -> DataFrame:
    """Keep one row of each group: the one with the smallest id, then text hash.

    Rows are grouped by their texts alone, so they may share an id or have none;
    a row with an id is kept before one without, and one of several equal rows is
    kept. What goes is listed by id and text hash and looked up where the texts are
    read; Spark moves the texts only if that list is large.
    """
    key = [F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash")]
    # Equal texts have equal fingerprints: their hash can stand for them.
    groups = simhash_groups(docs.select(F.xxhash64("text").alias("doc_id"), "text"), words, most_bits) \
        .groupBy(F.col("doc_id").alias("text_hash")).agg(F.first("component_id").alias("component_id"))
    keys = stored(docs.select(*key).groupBy("id", "text_hash").count().join(groups, "text_hash"), "groups")
    order = F.struct(F.col("id").isNull(), "id", "text_hash")
    first = keys.groupBy(F.col("component_id").alias("of")).agg(F.min(order).alias("first"), F.count("*").alias("keys")).where("keys > 1")
    kept = keys.join(first, F.col("component_id") == F.col("of"), "left").withColumn("kept", F.coalesce(order == F.col("first"), F.lit(True)))
    listed = stored(kept.where("NOT kept OR count > 1").select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), "kept"), "copies")
    same = lambda rows: F.col("doc_id").eqNullSafe(rows["_id"]) & (F.xxhash64("text") == rows["_hash"])
    repeated = listed.where("kept")
    one_each = docs.join(repeated, same(repeated)).dropDuplicates(["_id", "_hash"]).select(*docs.columns)
    return docs.join(listed, same(listed), "left_anti").unionAll(one_each)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document, to keep one of each group."""
    return simhash_groups(documents(spark, tables_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
