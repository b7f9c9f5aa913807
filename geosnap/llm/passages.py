"""Remove passages that an earlier document already has, word by word.

A count-min sketch first tells which windows of words may occur more than once; only these
are grouped exactly, to find the first document of each. Windows that are single by the
sketch are single indeed, so nothing is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geosnap.llm.common import as_bytes, read_documents, slices
from geosnap.llm.sketch import contains, repeated_keys

WORDS = 13
_LAST = np.iinfo(np.int64).max
# Places carry a tag of their text, which tells rows apart that share a doc_id.
_PLACE = 40


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """128-bit hashes of all words of the texts, and how many words each text has."""
    # Text by text, since words as Python objects take ten times the memory of their hashes.
    digests = [b"".join(map(xxhash.xxh3_128_digest, t.split())) for t in texts]
    sizes = np.fromiter(map(len, digests), np.int64, len(digests)) // 16
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2), sizes


def window_hashes(hashes: np.ndarray, sizes: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows that lie in one text, and where their first words are."""
    factors = np.array([xxhash.xxh64_intdigest(str(k), 2) | 1 for k in range(words)], np.uint64)
    n = max(0, len(hashes) - words + 1)
    total, term = np.zeros((n, 2), np.uint64), np.empty((n, 2), np.uint64)
    for k, factor in enumerate(factors):
        total += np.multiply(hashes[k : k + n], factor, out=term)
    total ^= np.right_shift(total, np.uint64(32), out=term)
    total *= np.uint64(0x9E3779B97F4A7C15)
    owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    inside = np.flatnonzero(owner[:n] == owner[words - 1 :][:n])
    return total[inside], inside


def tag(text: bytes) -> int:
    """A tag of 23 bits for a text, above the bits of a place in it."""
    return xxhash.xxh3_64_intdigest(text) >> 41 << _PLACE


def _repeated_windows(texts: DataFrame, words: int) -> DataFrame:
    """``(doc, spots)``: places in each document where a window starts that is known before."""
    maybe = repeated_keys(texts, lambda batch: window_hashes(*word_hashes(batch), words)[0][:, 0])
    shared = texts.sparkSession.sparkContext.broadcast(maybe)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in slices(batches):
            batch_texts = batch.column("text").to_pylist()
            hashes, sizes = word_hashes(batch_texts)
            windows, at = window_hashes(hashes, sizes, words)
            hit = contains(bits, windows[:, 0])
            windows, at = windows[hit], at[hit]
            owner = np.repeat(np.arange(len(sizes)), sizes)[at]
            doc = batch.column("doc").to_numpy()[owner]
            tags = np.array([tag(t) for t in batch_texts], np.int64)
            spot = tags[owner] + at - (np.cumsum(sizes) - sizes)[owner]
            # Of equal windows in this batch only those of its first document are open.
            order = np.lexsort((doc, windows[:, 1], windows[:, 0]))
            windows, doc, spot = windows[order], doc[order], spot[order]
            new = np.append(True, (windows[1:] != windows[:-1]).any(axis=1))[: len(doc)]
            first = doc[np.maximum.accumulate(np.where(new, np.arange(len(doc)), 0))]
            known = doc > first
            low = np.where(known, 0, windows[:, 1] >> np.uint64(32)).astype(np.uint32).view(np.int32)
            # Known ones need no partner: a key for each stretch of text spreads them over the tasks.
            own = ((spot >> 10) + doc).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            key = np.where(known, own, windows[:, 0]).view(np.int64)
            # In the order of the text, neighbouring rows are alike and compress well.
            again = np.lexsort((spot, doc))
            arrays = [pa.array(x[again]) for x in (key, low, doc, np.where(known, ~spot, spot))]
            yield pa.RecordBatch.from_arrays(arrays, ["a", "b", "doc", "spot"])

    found = texts.mapInArrow(run, "a long, b int, doc long, spot long")
    first = F.min("doc").over(Window.partitionBy("a", "b"))
    again = found.withColumn("first", first).where("first < doc or spot < 0")
    spot = F.when(F.col("spot") < 0, F.bitwise_not("spot")).otherwise(F.col("spot"))
    return again.groupBy("doc").agg(F.collect_list(spot).alias("spots"))


def remove_passages(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """Remove every word in a window of ``words`` that starts in a document with a smaller id.

    Windows are judged on the texts as given, not on what is left of them. Returns
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the other words, joined by single
    spaces, as UTF-8 bytes) for each row. Null texts have no words. Rows that share a
    ``doc_id`` don't count as earlier than each other, and a null one comes last.
    """
    texts = as_bytes(docs).select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(int(_LAST))).alias("doc"), "text")
    spots = _repeated_windows(texts.select("doc", "text"), words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts, removed, kept = [], [], []
            for text, spots in zip(batch.column("text").to_pylist(), batch.column("spots")):
                own = text.split()
                gone = np.zeros(len(own) + 1, np.int64)
                if spots.is_valid:
                    at = spots.values.to_numpy()
                    at = at[at >> _PLACE == tag(text) >> _PLACE] & ((1 << _PLACE) - 1)
                    np.add.at(gone, at, 1)
                    np.add.at(gone, at + words, -1)
                covered = np.cumsum(gone[:-1]) > 0
                counts.append(len(own))
                removed.append(int(covered.sum()))
                kept.append(b" ".join([w for w, c in zip(own, covered.tolist()) if not c]) if covered.any() else b" ".join(own))
            arrays = [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], ["doc_id", "n_words", "n_removed", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    joined = texts.join(spots, "doc", "left").select("doc_id", "text", "spots")
    return joined.mapInArrow(run, f"doc_id {kind}, n_words long, n_removed long, kept binary")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of a folder's documents without repeated passages of 13 words."""
    left = remove_passages(read_documents(spark, folder))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
