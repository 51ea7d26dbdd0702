"""Rank the documents of a corpus for each of some query texts by their words.

No index of the corpus is built. The terms of all queries form one
Aho-Corasick automaton, which every task gets and runs over its texts: one pass
over a text counts all of its terms. Terms are guarded by a separator on either
side, so that only whole words match. Scores need the corpus's totals, so the
counts are stored before they are weighed.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import documents, stored
from tidewater.llm.words import PUNCTUATION, Texts, slices
from tidewater.sources.files import read_table

#: Small letters for capitals and a space for everything that separates terms.
_PLAIN = bytes(32 if PUNCTUATION[b] else b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Queries and different terms that one pass over the corpus looks for at most, about.
PASS_QUERIES, PASS_TERMS = 500, 20_000
#: Documents scored at a time.
SCORED_ROWS = 256
_NO_ID = np.iinfo(np.int64).max


def terms(text: str | None) -> list[str]:
    """The runs of ASCII letters, digits and all non-ASCII characters, A-Z in lower case."""
    return (text or "").encode().translate(_PLAIN).decode().split(" ")


def _automaton(vocabulary: list[str]) -> ahocorasick.Automaton:
    # One character per byte, so that ill-formed texts can be searched as well.
    automaton = ahocorasick.Automaton()
    for number, term in enumerate(vocabulary):
        automaton.add_word(f" {term.encode().decode('latin-1')} ", number)
    automaton.make_automaton()
    return automaton


def _counts(vocabulary: list[str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(vocabulary)
        for batch in batches:
            for part in slices(batch, "text"):
                lengths = Texts(part.column("text"), spaces=PUNCTUATION).counts.astype(np.int64)
                found, counts, sizes = [], [], [0]
                for text, length in zip(part.column("text"), lengths.tolist()):
                    if length and vocabulary:
                        plain = f" {text.as_py().translate(_PLAIN).decode('latin-1')} "
                        matches = Counter(map(itemgetter(1), automaton.iter(plain)))
                        found.extend(matches)
                        counts.extend(matches.values())
                    sizes.append(len(found))
                lists = lambda values, kind: pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(values, kind))
                yield pa.record_batch({"doc_id": part.column("doc_id"), "length": lengths,
                                       "terms": lists(found, pa.int32()), "counts": lists(counts, pa.int64())})
    return run


def _best(rows: tuple[np.ndarray, ...], most: int) -> tuple[np.ndarray, ...]:
    """The ``most`` first rows of each query by score, then id."""
    query, score, doc = rows
    order = np.lexsort((doc, -score, query))
    query = query[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return tuple(column[order][place < most] for column in rows)


def _scores(weights: np.ndarray, queries: list[tuple[int | None, list[int]]], documents: int, words: int, most: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        has = np.zeros((len(weights), len(queries)))
        for number, (_, own) in enumerate(queries):
            has[own, number] = 1
        best = tuple(np.zeros(0, np.int64) for _ in range(3))
        least = np.zeros(len(queries), np.int64)  # scores below these can't be among the best
        for batch in batches:
            for at in range(0, batch.num_rows, SCORED_ROWS):
                part = batch.slice(at, SCORED_ROWS)
                found, counts = part.column("terms"), part.column("counts").flatten().to_numpy()
                row = np.repeat(np.arange(part.num_rows), np.diff(found.offsets.to_numpy()))
                term = found.flatten().to_numpy()
                size = 10 + 90 * part.column("length").to_numpy() * documents // words
                value = np.zeros((part.num_rows, len(weights)))
                value[row, term] = weights[term] * (1_000_000_000 * counts // (1000 * counts + 8 * size[row]))
                # Sums of whole numbers far below 2**53, so exact.
                score = (value @ has).astype(np.int64)
                i, query = np.nonzero((score > 0) & (score >= least))
                doc = part.column("doc_id").fill_null(_NO_ID).to_numpy()
                best = _best(tuple(map(np.concatenate, zip(best, (query, score[i, query], doc[i])))), most)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(queries)) == most)
                if len(full):
                    least[full] = best[1][np.searchsorted(best[0], full, "right") - 1]
        query, score, doc = best
        ids = pa.array([i for i, _ in queries], pa.int64())
        yield pa.record_batch({"item_id": ids.take(pa.array(query)), "doc_id": pa.array(doc, mask=doc == _NO_ID), "score": score})
    return run


def _search(docs: DataFrame, queries: list[tuple[int | None, set[str]]], most: int) -> DataFrame:
    """The best documents of each task for some queries."""
    vocabulary = sorted(set().union(*(own for _, own in queries)))
    number = {term: n for n, term in enumerate(vocabulary)}
    counts = stored(docs.mapInArrow(_counts(vocabulary), "doc_id long, length long, terms array<int>, counts array<long>")
                    .where("length > 0"), "term-counts")
    documents, words = counts.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(1))).first()
    having = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * having.get(n, 0) + 1))) for n in range(len(vocabulary))], np.int64)
    numbered = [(i, [number[t] for t in own]) for i, own in queries]
    return counts.mapInArrow(_scores(weights, numbered, documents, words, most), "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """Rank documents for each item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are ignored. Returns ``item_id, rank, doc_id, score`` for up to
    ``most`` documents of each item with a score above 0, equal scores in order
    of ``doc_id`` (null last).

    With ``N`` documents that have a term, ``df`` of them holding a certain one,
    that term weighs ``w = floor(1000 ln((2N + 2) / (2 df + 1)))``. It adds
    ``w * (10^9 tf div (1000 tf + 8m))`` to a document where it occurs ``tf`` times;
    ``m`` is 10 plus 90 times the document's length in relation to the mean. A
    null text has no terms. Items of one id are one item with the terms of all.
    Repeated documents rank each.

    Items are read by the driver a pass at a time, about ``PASS_QUERIES`` of them
    or ``PASS_TERMS`` terms, and each pass scans all documents.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    words = F.size(F.array_distinct(F.split(F.coalesce("text", F.lit("")), r"[^\p{Alnum}\x{80}-\x{10FFFF}]+")))
    size = items.agg(F.count("*"), F.coalesce(F.sum(words), F.lit(0))).first()
    passes = max(1, math.ceil(size[0] / PASS_QUERIES), math.ceil(size[1] / PASS_TERMS))
    results = None
    for number in range(passes):
        queries: dict[int | None, set[str]] = {}
        for item, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).select(F.col("item_id").cast("long"), "text").collect():
            queries.setdefault(item, set()).update(filter(None, terms(text)))
        found = _search(docs, list(queries.items()), most)
        results = found if results is None else results.unionAll(found)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return results.withColumn("rank", rank).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest in wording to each benchmark item."""
    return search(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
