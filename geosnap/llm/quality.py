"""Score document quality with an additive model of simple text measures.

The model is a sum of lookup tables: one for each measure and some for pairs of measures.
Boosting visits the measures in turn and adds a shallow tree on one of them at a time, so
that no measure takes the credit of another; pairs get what the single measures leave.
Scoring a text means finding its bins and adding up their table entries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from geosnap.llm.common import as_bytes, read_documents, slices

THRESHOLD = 0.7
#: Labelled documents that the model learns from at most, chosen by a hash of their id.
SAMPLE = 20_000
BINS, PAIRS, ROUNDS, RATE = 32, 8, 200, 0.1

MEASURES = (
    "length", "word_length", "upper", "digits", "symbols", "exclamations", "bars", "breaks",
    "stops", "distinct_words", "commonest_word", "distinct_lines", "plain",
)
_PROSE = np.frombuffer(b" \n.,;:'\"?!-()|", np.uint8)


def measures(text: bytes) -> list[float]:
    """The measures of a text, none of which looks at its language or its origin."""
    size = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words, lines = text.split(), text.split(b"\n")
    counts = Counter(words)
    n, chars = max(1, len(words)), max(1, len(text))
    upper, lower, digits = int(size[65:91].sum()), int(size[97:123].sum()), int(size[48:58].sum())
    symbols = int(size[33:127].sum()) - upper - lower - digits - int(size[_PROSE[_PROSE > 32]].sum())
    return [
        np.log1p(len(text)), len(text) / n, upper / max(1, upper + lower), digits / chars, symbols / chars,
        size[33] / n, size[124] / n, (len(lines) - 1) / n, size[46] / n, len(counts) / n,
        max(counts.values(), default=0) / n, len(set(lines)) / len(lines), lower / chars,
    ]


def _measured(texts: list[bytes]) -> np.ndarray:
    return np.array([measures(t) for t in texts], np.float64).reshape(-1, len(MEASURES))


class AdditiveModel(NamedTuple):
    """Bin edges of each measure, and the tables whose entries add up to the log-odds."""

    edges: list[np.ndarray]
    base: float
    single: np.ndarray
    pairs: list[tuple[int, int, np.ndarray]]

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Probabilities of label 1 for rows of measures."""
        bins = _bins(values, self.edges)
        total = self.base + self.single[np.arange(bins.shape[1]), bins].sum(axis=1)
        for i, j, table in self.pairs:
            total += table[bins[:, i], bins[:, j]]
        return 1 / (1 + np.exp(-total))


def _bins(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, values[:, j], side="right") for j, e in enumerate(edges)], axis=1)


def _tree(slope: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """The leaf value of each bin, for a tree that cuts the first axis ``depth`` times.

    With two axes the cuts alternate between them.
    """
    if depth and len(slope) > 1:
        s, w = (np.cumsum(a.reshape(len(a), -1).sum(axis=1)) for a in (slope, weight))
        gain = s[:-1] ** 2 / (w[:-1] + 1) + (s[-1] - s[:-1]) ** 2 / (w[-1] - w[:-1] + 1)
        cut = int(np.argmax(gain)) + 1
        parts = [(slope[:cut], weight[:cut]), (slope[cut:], weight[cut:])]
        if slope.ndim == 1:
            return np.concatenate([_tree(a, b, depth - 1) for a, b in parts])
        return np.concatenate([_tree(a.T, b.T, depth - 1).T for a, b in parts])
    return np.full(slope.shape, slope.sum() / (weight.sum() + 1))


def fit(values: np.ndarray, labels: np.ndarray, rounds: int = ROUNDS) -> AdditiveModel:
    """Learn the tables from rows of measures and labels 0 or 1.

    Without rows, or with one kind of label only, every score is the smoothed share of 1.
    """
    columns = values.shape[1]
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel([np.empty(0)] * columns, float(np.log(share / (1 - share))), np.zeros((columns, BINS)), [])
    if len(np.unique(labels)) < 2:
        return model
    steps = np.linspace(0, 1, BINS + 1)[1:-1]
    model = model._replace(edges=[np.unique(np.quantile(values[:, j], steps)) for j in range(columns)])
    bins = _bins(values, model.edges)
    total = np.full(len(labels), model.base)

    def residual() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for j in range(columns):
            slope, weight = (np.bincount(bins[:, j], weights=a, minlength=BINS) for a in residual())
            step = RATE * _tree(slope, weight, 2)
            model.single[j] += step
            total += step[bins[:, j]]

    def table(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        cell = bins[:, i] * BINS + bins[:, j]
        return tuple(np.bincount(cell, weights=a, minlength=BINS * BINS).reshape(BINS, BINS) for a in residual())

    def gain(pair: tuple[int, int]) -> float:
        slope, weight = table(*pair)
        return float((_tree(slope, weight, 2) * slope).sum())

    chosen = sorted(combinations(range(columns), 2), key=gain, reverse=True)[:PAIRS]
    model.pairs.extend((i, j, np.zeros((BINS, BINS))) for i, j in chosen)
    for _ in range(rounds // 4):
        for i, j, entries in model.pairs:
            step = RATE * _tree(*table(i, j), 2)
            entries += step
            total += step[bins[:, i], bins[:, j]]
    return model


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> AdditiveModel:
    """Fit the model on at most ``sample`` documents that ``labels(doc_id, label)`` covers.

    Ids with a null or contradictory label are left out.
    """
    clean = labels.where("label in (0, 1)").groupBy("doc_id").agg(F.min("label").alias("label"), F.max("label").alias("other"))
    chosen = clean.where("label = other").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).select("doc_id", "label")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = pa.array(_measured(batch.column("text").to_pylist()).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), values], ["doc_id", "label", "v"])

    texts = as_bytes(docs).join(F.broadcast(chosen), "doc_id").select("doc_id", "text", F.col("label").cast("int").alias("label"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = sorted(texts.mapInArrow(run, f"doc_id {kind}, label int, v array<double>").collect())
    return fit(np.array([r.v for r in rows]).reshape(-1, len(MEASURES)), np.array([r.label for r in rows], np.float64))


def with_quality(docs: DataFrame, model: AdditiveModel, column: str = "score") -> DataFrame:
    """Add the ``score`` (0 to 1) of each text to the rows of ``docs``.

    Null and empty texts are scored like any other text, from measures that are zero.
    """
    if column in docs.columns:
        raise ValueError(f"the documents already have a column {column!r}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            scores = pa.array(model.scores(_measured([t or b"" for t in texts])))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, column])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(column, DoubleType())]))


def held_out(doc_id: Column, parts: int = 4, part: int = 2) -> Column:
    """Whether a document is kept from training: a fixed share of ids, by their CRC-32."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def document_model(spark: SparkSession, folder: str) -> AdditiveModel:
    """The quality model of a folder, from its ``labels`` without the held-out ids."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    return learn(read_documents(spark, folder), known)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of a folder's documents: ``doc_id``, ``held_out``, ``score``, ``predicted``."""
    scored = with_quality(read_documents(spark, folder).select("doc_id", "text"), document_model(spark, folder))
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted)
