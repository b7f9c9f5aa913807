"""Reading documents, and helpers that several text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder: ``doc_id``, ``text`` and any further columns."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def as_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the whole text as UTF-8 bytes; a null text is empty."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def slices(batches: Iterator[pa.RecordBatch], most_bytes: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches of ``(doc_id, text, ...)`` so that each holds few megabytes of text.

    Python objects made from a batch take several times its size, so long documents get
    small batches. A single longer document forms a batch of its own.
    """
    for batch in batches:
        start, size = 0, 0
        lengths = pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False)
        for i, n in enumerate(lengths.tolist()):
            if size and size + n > most_bytes:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n
        if batch.num_rows > start:
            yield batch.slice(start)


class Memo(dict):
    """A dict that computes missing values with ``make`` and is emptied at ``most`` entries."""

    def __init__(self, make, most: int = 600_000):
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.make(key)
        return value
