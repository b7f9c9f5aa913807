"""Estimate which keys of a large corpus occur more than once, without grouping them.

This is a count-min sketch with one very wide row, kept sparse. Each task counts its keys
in cells named by the first 38 bits of their hash; the tasks' counts are merged slice by
slice. A cell's count is never below that of a key in it, so no repeated key is missed.
What leaves the merge is a filter of fixed size that fits in every task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geosnap.llm.common import slices

CELL_BITS = 38
#: Keys that a task counts at once, and about how many one merged slice holds.
CHUNK = 4_000_000
#: The filter has about one bit for three bytes of text, and at most 2**30 bits (128 MB).
#: Past that size more single keys pass it; repeated ones always do.
MOST_BITS = 30


def pack(cells: np.ndarray) -> bytes:
    """Sorted cells as differences whose equal bytes lie together, compressed."""
    gaps = np.diff(cells, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return pa.compress(gaps, codec="zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    """The cells of ``pack``."""
    plain = pa.CompressedInputStream(pa.BufferReader(packed), "zstd").read()
    gaps = np.frombuffer(plain, np.uint8).reshape(8, -1).T
    return np.cumsum(np.ascontiguousarray(gaps).view("<u8").ravel(), dtype=np.uint64)


def contains(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which 64-bit keys may be repeated, by a filter from ``repeated_keys``."""
    at = keys >> np.uint64(64 - int(len(bits) * 8).bit_length() + 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def repeated_keys(texts: DataFrame, keys: Callable[[list[bytes]], np.ndarray], batch_bytes: int = 8_000_000) -> np.ndarray:
    """A bit filter for the 64-bit keys that occur at least twice in ``texts(text)``.

    ``keys`` gives the keys of a batch of texts, each as often as it occurs; a batch has
    about ``batch_bytes`` bytes.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    width = min(MOST_BITS, max(16, math.ceil(math.log2(size / 3 + 1))))
    parts = min(width - 6, max(4, math.ceil(math.log2(size / CHUNK + 1))))
    cell, part = np.uint64(64 - CELL_BITS), np.uint64(CELL_BITS - parts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in _ended(slices(batches, batch_bytes)):
            if batch is not None:
                held.append(keys(batch.column("text").to_pylist()) >> cell)
                n += len(held[-1])
            if n and (batch is None or n >= CHUNK):
                cells = np.sort(np.concatenate(held))
                cells = cells[np.append([True, True], cells[2:] != cells[:-2])[: len(cells)]]  # counts end at two
                names, starts = np.unique(cells >> part, return_index=True)
                packed = [pack(c) for c in np.split(cells, starts[1:])]
                held, n = [], 0
                yield pa.RecordBatch.from_arrays([pa.array(names.astype(np.int32)), pa.array(packed, pa.binary())], ["part", "cells"])

    def merge(group: pa.Table) -> pa.Table:
        cells = np.sort(np.concatenate([unpack(c) for c in group["cells"].to_pylist()]))
        twice = cells[1:][cells[1:] == cells[:-1]]
        segment = np.zeros(1 << (width - parts), np.uint8)
        segment[(twice >> np.uint64(CELL_BITS - width)) & np.uint64(len(segment) - 1)] = 1
        bits = np.packbits(segment, bitorder="little").tobytes()
        return pa.table({"part": group["part"][:1].cast(pa.int32()), "bits": pa.array([bits], pa.binary())})

    counted = texts.select("text").mapInArrow(count, "part int, cells binary")
    bits = np.zeros((1 << parts, 1 << (width - parts - 3)), np.uint8)
    for row in counted.groupBy("part").applyInArrow(merge, "part int, bits binary").collect():
        bits[row.part] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def _ended(items: Iterator) -> Iterator:
    """The items, then None."""
    yield from items
    yield None
