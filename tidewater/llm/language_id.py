"""Identify the language of texts with a string kernel.

The kernel of two texts is the number of distinct character sequences, one to
three bytes of UTF-8 long, that both hold (a blended spectrum of presence),
divided by the geometric mean of the numbers each holds. A Nyström
approximation compares texts with a few landmark texts only, and one ridge
regression per language, solved on a bounded sample, turns these values into a
score. A batch of texts is scored with two matrix products.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import documents

_LONGEST = 3


class LanguageModel(NamedTuple):
    """``column`` maps a byte sequence's number to its column, 0 if no landmark has it."""

    languages: list[str]
    column: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray


def _sequences(data: np.ndarray, n: int) -> np.ndarray:
    """Numbers of the sequences of ``n`` bytes, apart for each ``n``."""
    codes = np.zeros(max(0, len(data) - n + 1), np.int32)
    for i in range(n):
        codes = codes * 256 + data[i:len(data) - n + 1 + i]
    return codes + sum(256**i for i in range(1, n))


def _lowered(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode(), np.uint8)


def _kernel(texts: list[str], column: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Values of the normalised kernel between texts and landmarks."""
    present = np.zeros((len(texts), landmarks.shape[1]), np.float32)
    for row, text in zip(present, texts):
        data = _lowered(text)
        for n in range(1, _LONGEST + 1):
            for at in range(0, len(data), 1 << 20):
                row[column[_sequences(data[at:at + (1 << 20) + n - 1], n)]] = 1
    present[:, 0] = 0
    own = np.maximum(present.sum(axis=1), 1)
    return present @ landmarks.T / np.sqrt(own[:, None] * np.maximum(landmarks.sum(axis=1), 1))


def train(texts: list[str], languages: list[str], landmarks: int = 128, ridge: float = 1e-4) -> LanguageModel:
    """Fit a model on labelled texts. ``landmarks`` texts, the same share of
    each language, stand for the rest in the kernel."""
    names = sorted(set(languages))
    by_name = {name: [t for t, x in zip(texts, languages) if x == name] for name in names}
    chosen = [t for name in names for t in by_name[name][:max(1, landmarks // len(names))]]
    found = [np.unique(np.concatenate([_sequences(_lowered(t), n) for n in range(1, _LONGEST + 1)])) for t in chosen]
    known = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int32)
    column = np.zeros(sum(256**n for n in range(1, _LONGEST + 1)), np.int32)
    column[known] = np.arange(1, len(known) + 1)
    presence = np.zeros((len(chosen), len(known) + 1), np.float32)
    for row, codes in zip(presence, found):
        row[column[codes]] = 1
    if not names:
        return LanguageModel([], column, presence, np.zeros((0, 0)))
    # Nyström features: the kernel with the landmarks times the inverse root of the kernel among them.
    values, vectors = np.linalg.eigh(_kernel(chosen, column, presence).astype(float))
    strong = values > 1e-6 * values.max()
    root = vectors[:, strong] / np.sqrt(values[strong])
    features = _kernel(texts, column, presence) @ root
    target = np.array([[1.0 if x == name else 0.0 for name in names] for x in languages])
    solved = np.linalg.solve(features.T @ features + ridge * len(texts) * np.eye(features.shape[1]), features.T @ target)
    return LanguageModel(names, column, presence, (root @ solved).astype(np.float32))


def _scorer(shared) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = pa.array([*model.languages, "und"], pa.string())
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                lettered = part.column("lettered").to_numpy(zero_copy_only=False)
                best, score = np.full(part.num_rows, len(model.languages)), np.zeros(part.num_rows)
                if model.languages:
                    texts = [t or "" for t in part.column("text").to_pylist()]
                    scores = np.clip(_kernel(texts, model.column, model.landmarks) @ model.weights, 0, 1)
                    best = np.where(lettered, scores.argmax(axis=1), best)
                    score = np.where(lettered, scores.max(axis=1), 0)
                yield pa.record_batch({"doc_id": part.column("doc_id"), "lang_pred": names.take(pa.array(best)),
                                       "score": score.astype(float)})
    return run


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each ``text``.

    Other columns than ``doc_id`` and ``text`` are ignored. Returns one row per
    input row: ``doc_id, lang_pred, score`` (0 to 1). A null text and one without
    any letter are ``und`` with score 0, and so is every text under a model that
    has seen no language. Of equal scores the first language by name wins.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size depends on the landmarks only
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select("doc_id", "text", lettered.alias("lettered")).mapInArrow(
        _scorer(shared), f"doc_id {id_type}, lang_pred string, score double")


def labelled_sample(docs: DataFrame, per_language: int = 400) -> tuple[list[str], list[str]]:
    """Texts and languages of up to ``per_language`` rows of each language, the
    same rows whenever it runs. Rows without text or language are left out.

    The rows with the smallest hashes are taken. Only hashes low enough to give
    twice as many rows are ranked, so that a common language isn't gathered.
    """
    rows = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text", F.xxhash64("text").alias("hash"))
    sizes = rows.groupBy("lang").count()  # a row for each language, fewer than the sample has
    share = F.col("hash") / 2.0**64 + 0.5
    low = rows.join(F.broadcast(sizes), "lang").where(share * F.col("count") <= 2 * per_language + 100)
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash", "text"))
    chosen = low.withColumn("place", place).where(F.col("place") <= per_language).orderBy("lang", "place").select("text", "lang").collect()
    return [r.text for r in chosen], [r.lang for r in chosen]


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of the
    labelled ones; ``held_out`` marks the rest, to measure accuracy on."""
    docs = documents(spark, tables_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train(*labelled_sample(docs.where(~held_out)))
    return predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
