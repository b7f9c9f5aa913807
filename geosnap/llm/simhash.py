"""Near-duplicate documents by SimHash, linked through an index of fingerprint bytes.

Two 64-bit fingerprints that differ in at most ``d`` bits agree in at least ``8 - d`` of
their eight bytes. The index lists fingerprints under the bytes they hold at given
positions, so such a pair meets in it; per pair the agreeing positions are tallied, pairs
below the guaranteed minimum are put aside, and the rest are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosnap.llm.common import as_bytes, read_documents, slices
from geosnap.operators.components import components
from geosnap.sources.tables import materialize

WORDS = 4
MAX_BITS = 4
SEED = 42
#: Fingerprints that one task compares with each other at most.
BLOCK = 4096

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_POSITION = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: bytes, words: int = WORDS) -> int:
    """SimHash of the word shingles of a UTF-8 text, repeats included; 0 without words.

    A-Z are lower-cased; a text with fewer words than a shingle is one shingle. A bit is
    set if it is set in more than half of the shingles' XXH64 values.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends[words - 1 :].tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends)], "<u8")
    seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _POSITION).ravel(), minlength=2048)
    ones = seen.reshape(8, 256) @ _BITS
    return int.from_bytes(np.packbits(ones * 2 > len(hashes), axis=1, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``(doc_id, bits)``: the fingerprint of each whole text as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bits = np.array([fingerprint(t, words) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return as_bytes(docs).mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, bits long")


def index_keys(max_bits: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that any ``8 - max_bits`` positions contain one of them.

    For four bits these are triples: with the positions in three classes, those inside a
    class and those with two in one class and one in the next. For other distances a key
    is any set of the agreeing positions.
    """
    if not 0 <= max_bits <= 7:
        raise ValueError("an index of eight bytes finds distances of 0 to 7 bits")
    if max_bits != 4:
        return list(combinations(range(8), 8 - max_bits))
    chosen = []
    for triple in combinations(range(8), 3):
        classes = sorted(p % 3 for p in triple)
        pairs = [c for c in (0, 1, 2) if classes.count(c) >= 2]
        if pairs and all(c in (pairs[0], (pairs[0] + 1) % 3) for c in classes):
            chosen.append(triple)
    return chosen


def spanning_links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints of one index entry that lie near each other.

    Every fingerprint looks once at those that none has reached yet, so a dense group
    costs little more than its size and yields one link for each member.
    """
    rest, ready, links = np.unique(values), [], []
    while len(rest) or ready:
        if not ready:
            ready, rest = [rest[0]], rest[1:]
        one = ready.pop()
        differing = rest ^ one
        shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        near = np.flatnonzero(shared >= 8 - max_bits)
        near = near[np.bitwise_count(differing[near]) <= max_bits]
        if len(near):
            found = rest[near]
            links += [(int(one), x) for x in found.tolist()]
            ready += list(found)
            rest = np.delete(rest, near)
    return links


def near_links(marks: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(a, b)`` links between distinct fingerprints ``bits`` at most ``max_bits`` apart.

    Not every near pair is returned, but the links connect every such pair. Entries of
    the index with many fingerprints are cut into blocks, and each pair of blocks is
    compared on its own, so no task holds more than two blocks.
    """
    byte = [F.shiftrightunsigned("bits", 8 * p).bitwiseAND(0xFF) for p in range(8)]
    keys = []
    for n, positions in enumerate(index_keys(max_bits)):
        key = F.lit(n).cast("long")
        for p in positions[:7]:
            key = key * 256 + byte[p]
        keys.append(key)
    index = marks.select("bits", F.explode(F.array(*keys)).alias("entry"))
    sizes = index.groupBy("entry").agg(F.count("bits").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    placed = index.join(sizes, "entry").withColumn("own", F.pmod(F.xxhash64("bits"), blocks).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    groups = placed.groupBy("entry", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).agg(
        F.collect_list("bits").alias("bits")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("bits")
            values, ends = column.flatten().to_numpy(), np.cumsum(column.value_lengths().to_numpy())
            links = [x for part in np.split(values, ends[:-1]) for x in spanning_links(part.view(np.uint64), max_bits)]
            pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return groups.select("bits").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 lowercase hex
    digits) and ``component_id``, the smallest ``doc_id`` of the group. Documents without
    words (null or blank text) have fingerprint zero and link like any other. A null
    ``doc_id`` is kept and never names a group that has another. Repeated rows are
    returned as often as they occur; an empty table gives an empty result.
    """
    marked = materialize(fingerprints(docs, words), "fingerprints")
    marks = materialize(marked.groupBy("bits").agg(F.min("doc_id").alias("first")), "marks")
    roots = components(near_links(marks, max_bits)).withColumnRenamed("node", "bits")
    rooted = marks.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = materialize(rooted.join(least, "root").select("bits", "component_id"), "groups")
    return marked.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of a folder's documents: 4-word shingles, 4 differing bits."""
    return near_duplicates(read_documents(spark, folder))
