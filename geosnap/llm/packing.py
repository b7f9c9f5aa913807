"""Pack tokenized documents into as few fixed-length training sequences as possible.

Partitions pack their pieces best-fit on their own and give up the nearly full sequences.
The others become single items of the next round, which merges the leftovers of several
partitions, until one group holds all that is left.
"""

from __future__ import annotations

import math
import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geosnap.llm.common import Memo, as_bytes, read_documents, slices
from geosnap.llm.token_counts import byte_symbols
from geosnap.sources.tables import materialize

TOKENIZER = "word_bpe_49k.json"
CAPACITY = 2048
END = 0
#: Items that one task packs, and the free tokens with which a sequence counts as full.
GROUP = 20_000
NEARLY = 8

# Words of these characters can be cut into runs by a plain pattern, and their lower case
# and composed form are certain; any other word goes through the whole tokenizer.
_PLAIN = re.compile("[!-&(-;=-~À-ÖØ-öø-ÿ]+").fullmatch
_RUNS = re.compile("[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+").findall


def pack_ids(ids: list[int]) -> bytes:
    """Token ids as little-endian 32-bit numbers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds(Memo):
    """Token ids (little-endian, 32 bits each) of words, for lower-casing word vocabularies.

    The vocabulary drops white space and never joins tokens across it, so a text's ids are
    those of its words in order. Few words make up most of a text: their ids are remembered.
    """

    def __init__(self, path: str):
        super().__init__(self.encode)
        self.tokenizer = Tokenizer.from_file(path)
        names = {byte: char for char, byte in byte_symbols().items()}
        merge = self.tokenizer.model.tokenize

        def run(text: str) -> bytes:
            # Printable ASCII stands for itself.
            symbols = text if text.isascii() else text.encode().decode("latin-1").translate(names)
            return pack_ids([t.id for t in merge(symbols)])

        self.runs = Memo(run, 300_000)

    def encode(self, word: bytes) -> bytes:
        text = word.decode()
        if _PLAIN(text):
            return b"".join([self.runs[r] for r in _RUNS(text.lower())])
        return pack_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)


_WORD_IDS: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """The word table of a tokenizer file, kept while the Python process lives."""
    if path not in _WORD_IDS:
        _WORD_IDS[path] = WordIds(path)
    return _WORD_IDS[path]


PIECES = "piece int, start long, length long, ids_crc32 long"


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """One row for each piece of each document: ids, then an end token, cut at ``capacity``."""
    end = np.array([END], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = word_ids(tokenizer)
        names = ["piece", "start", "length", "ids_crc32"]
        for batch in slices(batches):
            owner, rows = [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                whole = b"".join([ids[w] for w in text.split()]) + end
                for piece, at in enumerate(range(0, len(whole), capacity * 4)):
                    part = whole[at : at + capacity * 4]
                    owner.append(i)
                    rows.append((piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            arrays = [pa.array(columns[0], pa.int32()), *map(pa.array, columns[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(owner, pa.int32())), *arrays], ["doc_id", *names])

    return as_bytes(docs).mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {PIECES}")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """``(bin, offset)`` of each item: longest first, each into the fullest bin with room.

    Bins with equal room form a stack, and one bit of an integer marks each stack in use,
    so the fullest bin that fits is the lowest set bit from the item's length on.
    """
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    used, made = 0, 0
    order = np.argsort(-lengths, kind="stable")
    for i, n in zip(order.tolist(), lengths[order].tolist()):
        fits = used >> n
        if fits:
            room = n + (fits & -fits).bit_length() - 1
            at = open_bins[room].pop()
            if not open_bins[room]:
                used ^= 1 << room
        else:
            room, at = capacity, made
            made += 1
        bins[i], offsets[i] = at, capacity - room
        if room > n:
            open_bins[room - n].append(at)
            used |= 1 << (room - n)
    return bins, offsets


def _pack_round(placed: DataFrame, groups: int, number: int, capacity: int) -> DataFrame:
    """Merge the open sequences of each group; sets ``sequence_id``, ``offset`` and ``full``."""

    def pack(key: tuple, rows: pa.Table) -> pa.Table:
        sequence = rows["sequence_id"].to_numpy()
        ends = rows["offset"].to_numpy() + rows["length"].to_numpy()
        _, item = np.unique(sequence, return_inverse=True)
        lengths = np.zeros(item.max() + 1, np.int64)
        np.maximum.at(lengths, item, ends)
        bins, offsets = best_fit(lengths, capacity)
        filled = np.bincount(bins, weights=lengths)
        base = (number << 56) + (int(key[0].as_py()) << 28)
        full = filled[bins[item]] >= capacity - NEARLY
        columns = {
            "sequence_id": pa.array(base + bins[item]),
            "offset": pa.array(rows["offset"].to_numpy() + offsets[item]),
            "full": pa.array(full),
        }
        for name, values in columns.items():
            rows = rows.set_column(rows.schema.get_field_index(name), name, values)
        return rows.drop_columns(["group"])

    grouped = placed.withColumn("group", F.pmod(F.xxhash64("sequence_id"), F.lit(groups)))
    return grouped.groupBy("group").applyInArrow(pack, placed.schema)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of ``length`` up to ``capacity``.

    Offsets in a sequence start at 0 and leave no gaps. A task packs about ``GROUP``
    items. Rounds end when one group has held everything left or when merging no longer
    saves sequences, as with pieces that are all longer than half a sequence.
    """
    state = pieces.withColumns(
        {
            "sequence_id": F.monotonically_increasing_id(),
            "offset": F.lit(0).cast("long"),
            "full": F.col("length") >= capacity - NEARLY,
        }
    )
    state = materialize(state, "pieces")
    done, number, left = [state.where("full")], 1, state.where("not full").count()
    while left:
        groups = math.ceil(left / GROUP)
        state = materialize(_pack_round(state.where("not full"), groups, number, capacity), "packed")
        done.append(state.where("full"))
        before, left = left, state.where("not full").agg(F.count_distinct("sequence_id")).first()[0]
        number += 1
        if groups == 1 or left > 0.95 * before:
            break
    done.append(state.where("not full"))
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out.drop("full")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize whole documents, end each with an end token and pack them into sequences.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``. Only documents longer than ``capacity``
    are cut. A null or empty text is a piece with the end token alone. Repeated rows are
    packed as often as they occur; an empty table gives an empty result.
    """
    return pack_pieces(tokenized_pieces(docs, tokenizer, capacity), capacity)


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Training sequences of 2048 tokens from a folder's documents."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_documents(spark, folder), os.path.join(tokenizers, TOKENIZER))
