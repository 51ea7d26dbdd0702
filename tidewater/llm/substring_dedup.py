"""Remove passages that repeat anywhere in a corpus, by suffix trees.

A word goes if it lies in a run of ``length`` words that a second suffix of the
corpus starts with as well. One suffix tree of the corpus would fit in no memory,
so suffixes are parted by their first words, and each group has a tree of its own:

1. *Prefixes.* A suffix is filed under its first words up to the end of a phrase:
   of the phrases of ``prefix`` words in its first ``length``, the one with the
   smallest hash. Equal runs are filed alike, and some twelve suffixes in a row
   share their phrase, so their words are sent once. Phrases found once in the
   corpus start no repeat and go no further.
2. *Longer prefixes.* Where a phrase has more than ``GROUP_ROWS`` places, the
   prefixes of its suffixes are lengthened to all ``length`` words. Such a group is
   a single node, whose leaves need only be counted, however many they are.
3. *Trees.* The suffixes of the other groups are sorted, which puts the leaves below
   each inner node side by side. Inner nodes ``length`` words deep are the repeats.
   Branches further down would tell nothing more, so trees end there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.buckets import whole_cells
from tidewater.llm.tables import documents, stored
from tidewater.llm.words import Texts, sequence_hashes, slices

#: Places of a phrase beyond which the prefixes that end in it are lengthened.
GROUP_ROWS = 10_000


def _slide(values: np.ndarray, width: int, choose: Callable) -> np.ndarray:
    """``choose`` (minimum or maximum) over each ``width`` values from a position on."""
    have = 1
    while have < width:
        step = min(have, width - have)
        wider = values.copy()
        wider[:-step] = choose(values[:-step], values[step:])
        values, have = wider, have + step
    return values


def _filed(texts: Texts, length: int, prefix: int) -> tuple[np.ndarray, ...]:
    """Word hashes, hashes of the ``prefix`` words from each word on, the place of
    the phrase under which the suffix from each word on is filed, and which
    suffixes have ``length`` words."""
    words = texts.hashes()
    at = np.arange(len(words))
    phrases = sequence_hashes(words, at, np.minimum(at + prefix, len(words)))
    place = _slide(at, length - prefix + 1, lambda a, b: np.where(phrases[b] < phrases[a], b, a))
    return words, phrases, place, texts.room(length)


def _short_prefixes(length: int, prefix: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = Texts(part.column("text"))
                if not texts.room(length).any():
                    continue
                _, phrases, place, whole = _filed(texts, length, prefix)
                chosen = np.unique(place[whole])
                row = pa.array(np.searchsorted(texts.first, chosen, "right") - 1)
                yield pa.record_batch({"entry": phrases[chosen].view(np.int64), "doc_id": part.column("doc_id").take(row),
                                       "variant": part.column("variant").take(row)})
    return run


def _among(values: np.ndarray, chosen: pa.Array) -> np.ndarray:
    return np.isin(values, chosen.flatten().to_numpy().view(np.uint64))


def _suffixes(length: int, prefix: int) -> Callable:
    """Rows for the groups: neighbouring suffixes with their words, or the hash of a
    lengthened prefix without any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengthened = []
            for part in slices(batch, "text"):
                texts = Texts(part.column("text"))
                words, phrases, place, whole = _filed(texts, length, prefix)
                start = np.flatnonzero(whole)
                ids = part.select(["doc_id", "variant"])
                row_of = lambda at: np.searchsorted(texts.first, at, "right") - 1

                here = start[_among(phrases[place[start]], part.column("groups"))]
                new = np.flatnonzero(np.diff(place[here], prepend=-1))
                first, last = here[new], here[np.append(new[1:], len(here)) - 1] if len(here) else here
                data = texts.data.tobytes()
                ends = texts.ends[last + length - 1].tolist()
                row = row_of(first)
                yield from pa.table({
                    "cell": phrases[place[first]].view(np.int64), "start": (first - texts.first[row]).astype(np.int32),
                    "words": pa.array([data[a:b] for a, b in zip(texts.starts[first].tolist(), ends)], pa.binary()),
                    "repeated": np.zeros(len(first), bool), **_columns(ids.take(pa.array(row)))}).to_batches(1 << 13)

                here = start[_among(phrases[place[start]], part.column("crowds"))]
                row = row_of(here)
                lengthened.append((sequence_hashes(words, here, here + length), (here - texts.first[row]).astype(np.int32),
                                   ids.take(pa.array(row))))
            node, start = (np.concatenate([x[i] for x in lengthened]) for i in (0, 1))
            if not len(node):
                continue
            ids = pa.Table.from_batches([x[2] for x in lengthened]).combine_chunks()
            _, first, group, size = np.unique(node, return_index=True, return_inverse=True, return_counts=True)
            repeated = size[group] > 1
            # Leaves known to have a neighbour need no other: they are dealt out evenly, and one more row stands for all.
            spread = node ^ (np.arange(len(node), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            yield from pa.table({"cell": np.where(repeated, spread, node).view(np.int64), "start": start,
                                 "words": pa.nulls(len(node), pa.binary()), "repeated": repeated, **_columns(ids)}).to_batches(1 << 16)
            speakers = node[first[size > 1]]
            yield from pa.table({"cell": speakers.view(np.int64), "start": np.full(len(speakers), -1, np.int32),
                                 "words": pa.nulls(len(speakers), pa.binary()), "repeated": np.ones(len(speakers), bool),
                                 "doc_id": pa.nulls(len(speakers), ids.schema.field("doc_id").type),
                                 "variant": pa.nulls(len(speakers), pa.int64())}).to_batches(1 << 16)
    return run


def _columns(rows: pa.RecordBatch | pa.Table) -> dict[str, pa.Array]:
    return dict(zip(rows.schema.names, rows.columns))


def deep_leaves(texts: Texts, length: int) -> np.ndarray:
    """The words at which suffixes start that share ``length`` words with another.

    Sorting the suffixes lays out their tree: an inner node's leaves are neighbours,
    and two neighbours hang below a node as deep as the words they share.
    """
    start = np.flatnonzero(texts.room(length))
    if not len(start):
        return start
    ranks = np.unique(texts.hashes(), return_inverse=True)[1].astype(">u4")
    suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(ranks, length)[start]).view(f"S{4 * length}").ravel()
    order = np.argsort(suffixes)
    suffixes = suffixes[order]
    below = np.flatnonzero(suffixes[1:] == suffixes[:-1])
    return np.sort(start[order[np.union1d(below, below + 1)]])


def _repeats(length: int) -> Callable:
    """Where repeats start, as ranges of words: ``start`` to before ``stop``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_cells(batches):
            single = pc.is_null(rows.column("words"))
            nodes = rows.filter(single)
            _, group, leaves = np.unique(nodes.column("cell").to_numpy(), return_inverse=True, return_counts=True)
            start = nodes.column("start").to_numpy()
            found = np.flatnonzero((start >= 0) & (nodes.column("repeated").to_numpy() | (leaves[group] > 1)))
            yield from pa.table({**_columns(nodes.select(["doc_id", "variant"]).take(pa.array(found))),
                                 "start": start[found], "stop": start[found] + np.int32(1)}).to_batches()

            rows = rows.filter(pc.invert(single)).combine_chunks()
            for part in rows.to_batches():
                texts = Texts(part.column("words"))
                leaf = deep_leaves(texts, length)
                row = np.searchsorted(texts.first, leaf, "right") - 1
                new = np.flatnonzero((np.diff(leaf, prepend=-2) != 1) | (np.diff(row, prepend=-1) != 0))
                count = np.diff(np.append(new, len(leaf)))
                start = part.column("start").to_numpy()[row[new]] + leaf[new] - texts.first[row[new]]
                yield pa.record_batch({**_columns(part.select(["doc_id", "variant"]).take(pa.array(row[new]))),
                                       "start": start.astype(np.int32), "stop": (start + count).astype(np.int32)})
    return run


def _removal(length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = Texts(part.column("text"))
                repeats = part.column("repeats")
                row = np.repeat(np.arange(part.num_rows), pc.list_value_length(repeats).fill_null(0).to_numpy())
                start, stop = (x.to_numpy() + texts.first[row] for x in repeats.flatten().flatten())
                change = np.zeros(len(texts.starts) + 1, np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, stop + length - 1, -1)
                keep = np.cumsum(change[:-1]) == 0
                removed = texts.counts - np.diff(np.concatenate([[0], np.cumsum(keep)])[texts.first])
                kept = []
                for i, text in enumerate(part.column("text")):
                    words = (text.as_py() or "").encode().split()
                    if removed[i]:
                        words = [w for w, k in zip(words, keep[texts.first[i]:texts.first[i + 1]].tolist()) if k]
                    kept.append(b" ".join(words).decode())
                yield pa.record_batch({"doc_id": part.column("doc_id"), "n_words": texts.counts.astype(np.int64),
                                       "n_removed": removed.astype(np.int64), "text": pa.array(kept, pa.string())})
    return run


def remove_repeated_passages(docs: DataFrame, length: int = 35, prefix: int = 12) -> DataFrame:
    """Remove each word that lies in a run of ``length`` words found twice.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per input row: ``doc_id, n_words, n_removed`` and ``text``, the kept
    words joined by one space. All copies of a passage go, within one text as
    well, judged on the texts as given. A null text has no words; texts shorter
    than ``length`` words stay. Rows may share an id or have none: each text is
    judged by itself, and equal rows count as repeats of each other.
    """
    if not 0 < prefix <= length:
        raise ValueError("prefix must lie between 1 and length")
    # The variant tells texts apart that share an id.
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("variant"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    entries = docs.mapInArrow(_short_prefixes(length, prefix), f"entry long, doc_id {id_type}, variant long")
    shared = stored(entries.groupBy("entry").count().where("count > 1")
                    .select("entry", (F.col("count") > GROUP_ROWS).alias("crowd")), "shared-prefixes")
    filed = entries.join(shared, "entry").groupBy("doc_id", "variant").agg(
        F.collect_set(F.expr("IF(crowd, NULL, entry)")).alias("groups"), F.collect_set(F.expr("IF(crowd, entry, NULL)")).alias("crowds"))

    def beside(rows: DataFrame, how: str) -> DataFrame:
        rows = rows.withColumnsRenamed({"doc_id": "id", "variant": "of"})
        return docs.join(rows, docs.doc_id.eqNullSafe(rows.id) & (docs.variant == rows.of), how).drop("id", "of")

    suffixes = beside(filed, "inner").mapInArrow(
        _suffixes(length, prefix), f"cell long, start int, words binary, repeated boolean, doc_id {id_type}, variant long")
    repeats = suffixes.repartition("cell").sortWithinPartitions("cell") \
        .mapInArrow(_repeats(length), f"doc_id {id_type}, variant long, start int, stop int") \
        .groupBy("doc_id", "variant").agg(F.collect_set(F.struct("start", "stop")).alias("repeats"))
    return beside(repeats, "left").mapInArrow(_removal(length), f"doc_id {id_type}, n_words long, n_removed long, text string")


def corpus_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words kept of every document once passages of 35 words that occur
    elsewhere are removed, as counts and a digest of the kept text."""
    return remove_repeated_passages(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
