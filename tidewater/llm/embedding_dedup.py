"""Link embeddings whose cosine is high, by product quantisation.

Vectors are scaled to length 1 and filed in the inverted list of the nearest
coarse centroid; what is left of a vector is coded by the nearest codewords of
its parts. A vector probes the lists in which a close vector may be filed, sums
up distances to their codes from a small table, and computes the exact cosine
where a code is near enough. As each code's error is stored, no close vector in
a probed list is missed.

Equal vectors are compared once, however many there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.buckets import dealt_to_cells, long_buckets, reached, whole_cells
from tidewater.llm.components import components
from tidewater.llm.tables import stored
from tidewater.sources.files import read_table

#: Rows of a list beyond which it is split over tasks.
LIST_ROWS = 4000


class Codebook(NamedTuple):
    centroids: np.ndarray
    words: np.ndarray  # part, codeword, dimension


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def _clustered(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``k`` clusters of points, starting from evenly picked ones."""
    centres = points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)].copy()
    for _ in range(rounds):
        nearest = _nearest(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        sizes = np.bincount(nearest, minlength=len(centres))
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def fit_codebook(vectors: np.ndarray, lists: int, parts: int = 8, codewords: int = 64) -> Codebook:
    """Fit coarse centroids and codewords on unit vectors, whose dimension ``parts`` divides."""
    centroids = _clustered(vectors, lists)
    rest = (vectors - centroids[_nearest(vectors, centroids)]).reshape(len(vectors), parts, -1)
    books = [_clustered(rest[:, p], codewords) for p in range(parts)]
    return Codebook(centroids, np.stack(books))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Vectors in double precision, shorter ones filled up with zeros."""
    lengths = pc.list_value_length(column).to_numpy()
    out = np.zeros((len(column), size))
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def _probes(shared, size: int, margin: float) -> Callable:
    """The list of each vector and those that it probes, its own included.

    The plane between the centroids of two lists parts their vectors. Of two
    vectors ``d`` apart in different lists, one is therefore at most ``d / 2``
    from that plane and probes the other's list if ``margin`` is that much.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = shared.value.centroids
        squared = (centroids**2).sum(axis=1)
        apart = np.sqrt(np.maximum(squared[:, None] + squared - 2 * centroids @ centroids.T, 1e-12))
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                unit = _unit(_matrix(part.column("embedding"), size))
                squares = squared - 2 * unit @ centroids.T
                home = squares.argmin(axis=1)
                to_plane = (squares - squares.min(axis=1, keepdims=True)) / (2 * apart[home])
                probed = to_plane <= margin
                probed[np.arange(len(home)), home] = True
                lists = np.nonzero(probed)[1].astype(np.int32)
                ends = np.concatenate([[0], np.cumsum(probed.sum(axis=1))]).astype(np.int32)
                yield pa.record_batch({**{c: part.column(c) for c in ("space", "first_id", "copies", "embedding")},
                                       "home": home.astype(np.int32), "probed": pa.ListArray.from_arrays(ends, lists)})
    return run


def _linker(shared, size: int, cosine: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = shared.value
        radius, parts = np.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-6, len(book.words)
        for rows in whole_cells(batches):
            cells = rows.column("cell").to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]]))
            out = []
            for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(cells)]):
                if b - a < 2:
                    continue
                cell = rows.slice(a, b - a)
                home, block, copies, ids = (cell.column(c).to_numpy() for c in ("home", "block", "copies", "first_id"))
                number, crossed = cell.column("list")[0].as_py(), cell.column("crossed")[0].as_py()
                member = np.flatnonzero(home == number)
                if not len(member):
                    continue
                unit = _unit(_matrix(cell.column("embedding").combine_chunks(), size))
                rest = (unit - book.centroids[number]).reshape(len(unit), parts, -1)
                codes = np.stack([_nearest(rest[member, p], book.words[p]) for p in range(parts)], axis=1)
                error = np.sqrt(sum(((rest[member, p] - book.words[p][codes[:, p]]) ** 2).sum(axis=1) for p in range(parts)))
                links, found = np.zeros(len(unit), np.int64), []
                for at in range(0, len(unit), 512):
                    table = ((rest[at:at + 512, :, None] - book.words[None]) ** 2).sum(axis=3)
                    distance = sum(table[:, p, codes[:, p]] for p in range(parts))
                    i, j = np.nonzero(distance <= (radius + error) ** 2)
                    i, j = i + at, member[j]
                    ok = (i != j) & ((block[i] != block[j]) == crossed) & ((home[i] != number) | (i < j))
                    i, j = i[ok], j[ok]
                    near = (unit[i] * unit[j]).sum(axis=1) >= cosine
                    found.append((i[near], j[near]))
                i, j = (np.concatenate(x) for x in zip(*found))
                # A pair found from one side only counts for both; one that both find counts here for the prober.
                probed, lists = cell.column("probed").combine_chunks(), len(book.centroids)
                probes = np.repeat(np.arange(len(unit)), pc.list_value_length(probed).to_numpy()) * lists + probed.flatten().to_numpy()
                once = (home[i] == number) | ~np.isin(j * lists + home[i], probes)
                np.add.at(links, i, copies[j])
                np.add.at(links, j[once], copies[i[once]])
                first = reached(i, j, len(unit))
                kept = np.flatnonzero((links > 0) | (first != np.arange(len(unit))))
                out.append((ids[kept], links[kept], ids[first[kept]]))
            if out:
                yield pa.record_batch(dict(zip(("id", "links", "other"), (np.concatenate(x) for x in zip(*out)))))
    return run


def link_embeddings(vectors: DataFrame, cosine: float = 0.98, sample: int = 20_000) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine``.

    ``vectors`` has ``vec_id`` (integer), ``embedding`` (array of numbers) and
    ``label``; other columns are ignored. Returns one row per input row: ``vec_id,
    n_links`` (other rows linked with it) and ``component_id`` (the smallest id
    reachable). Vectors without a label, null or zero vectors and those with null
    or non-finite numbers link with nothing; so do vectors of unlike length.

    Codebooks are fitted on up to ``sample`` vectors; there is a list for every
    ``sqrt(n)`` vectors, 1024 at most, and long lists are split over tasks.
    """
    # Single precision is kept where it is given: it takes half the room, and cosines are computed in double precision.
    numbers = "array<float>" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast(numbers), F.col("label").cast("string"))
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce(~odd & F.exists("embedding", lambda x: x != 0), F.lit(False))
    # One vector stands for its copies.
    classes = stored(vectors.where(usable & F.col("vec_id").isNotNull()).groupBy("label", "embedding")
                     .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
                     .withColumn("space", F.xxhash64("label", F.size("embedding"))), "vectors")
    n, longest = classes.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))).first()
    size = -(-longest // 8) * 8
    rows = classes.orderBy(F.xxhash64("first_id"), "first_id").select("embedding").limit(sample).toArrow().column(0)
    if not n:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    book = fit_codebook(_unit(_matrix(rows.combine_chunks(), size)), min(1024, int(np.ceil(np.sqrt(n)))))
    shared = classes.sparkSession.sparkContext.broadcast(book)
    margin = np.sqrt(max(0.0, 2 - 2 * cosine)) / 2 + 1e-6
    probes = stored(classes.select("space", "first_id", "copies", "embedding").mapInArrow(
        _probes(shared, size, margin),
        f"space long, first_id long, copies long, embedding {numbers}, home int, probed array<int>"), "probes")
    probes = probes.select("*", F.explode("probed").alias("list")).withColumn("bucket", F.xxhash64("space", "list"))
    cells = dealt_to_cells(probes, "first_id", LIST_ROWS, stored(long_buckets(probes, LIST_ROWS), "long-lists"))
    links = stored(cells.mapInArrow(_linker(shared, size, cosine), "id long, links long, other long"), "vector-links")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(links.select("id", "other"))
    classes = classes.join(counts, F.col("first_id") == F.col("id"), "left").join(groups, F.col("first_id") == F.col("node"), "left") \
        .select(F.col("label").alias("of_label"), F.col("embedding").alias("of"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first_id").alias("component_id"))
    found = vectors.join(classes, usable & F.col("vec_id").isNotNull() & (F.col("label") == F.col("of_label")) & (F.col("embedding") == F.col("of")), "left")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def embedding_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every embedding, and which one of each group to keep."""
    return link_embeddings(read_table(spark, tables_dir, "embeddings")) \
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
