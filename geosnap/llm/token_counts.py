"""Count byte-level BPE tokens by merging whole batches of pre-tokens at once.

A batch of distinct pre-tokens is one flat array of symbols. In each step every pre-token
applies its own pair of lowest rank, all of them together, until no pair can merge; what
is left are the tokens.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosnap.llm.common import read_documents, slices

TOKENIZER = "byte_bpe_50k.json"
LIMIT = 512
#: Distinct pre-tokens whose counts a task remembers.
REMEMBERED = 800_000

#: How byte-level vocabularies of this kind cut a text into pre-tokens.
PRE_TOKENS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    r"| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
_NEVER = np.int32(2**31 - 1)


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters
    from U+0100 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(others)}


class PairMerger:
    """The merge table of a byte-level BPE vocabulary, as sorted arrays."""

    def __init__(self, definition: dict):
        vocab, merges = definition["model"]["vocab"], definition["model"]["merges"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.width = len(vocab) + 1
        keys = np.array([vocab[a] * self.width + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.ranks = np.append(order.astype(np.int32), _NEVER)
        self.merged = np.array([vocab[a + b] for a, b in pairs] + [0], np.int64)
        self.first = np.zeros(256, np.int64)
        for char, byte in byte_symbols().items():
            self.first[byte] = vocab[char]
        self.special = [t["content"] for t in definition.get("added_tokens", [])]

    def counts(self, words: list[bytes]) -> np.ndarray:
        """The number of tokens of each non-empty pre-token."""
        left = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.first[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), left)
        while len(symbols) > 1:
            keys = symbols[:-1] * self.width + symbols[1:]
            at = np.searchsorted(self.keys, keys)
            ranks = np.where((self.keys[at] == keys) & (owner[:-1] == owner[1:]), self.ranks[at], _NEVER)
            ranks = np.append(ranks, _NEVER)
            heads = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(ranks, heads), np.diff(heads, append=len(owner)))
            active = lowest != _NEVER
            if not active.any():
                break
            hits = np.flatnonzero((ranks == lowest) & active)
            # In a run such as "aaa" the pairs overlap: every second one merges.
            runs = np.maximum.accumulate(np.where(np.diff(hits, prepend=-2) != 1, np.arange(len(hits)), 0))
            hits = hits[(np.arange(len(hits)) - runs) % 2 == 0]
            symbols[hits] = self.merged[ranks[hits]]
            left -= np.bincount(owner[hits], minlength=len(words))
            active[hits + 1] = False
            symbols, owner = symbols[active], owner[active]
        return left


class TokenCounter:
    """Token counts of texts, with the counts of recent pre-tokens remembered."""

    def __init__(self, definition: dict):
        self.merger = PairMerger(definition)
        self.find = regex.compile(PRE_TOKENS).findall
        self.special = regex.compile("|".join(map(regex.escape, self.merger.special))) if self.merger.special else None
        self.known: dict[str, int] = {}

    def __call__(self, texts: list[str]) -> list[int]:
        """Special tokens written out in a text count as one token each."""
        parts = [self.special.split(t) if self.special else [t] for t in texts]
        words = [[w for p in ps for w in self.find(p)] for ps in parts]
        new = list(set().union(*words).difference(self.known))
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = list(set().union(*words))
        if new:
            self.known.update(zip(new, self.merger.counts([w.encode() for w in new]).tolist()))
        get = self.known.__getitem__
        return [sum(map(get, ws)) + len(ps) - 1 for ws, ps in zip(words, parts)]


def token_counts(docs: DataFrame, tokenizer: str, limit: int = LIMIT) -> DataFrame:
    """Count the tokens of every whole text with a byte-level BPE vocabulary file.

    ``tokenizer`` is the path of the vocabulary's JSON file, readable by the driver.
    Returns ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit``
    tokens) for each row of ``docs``. A null or empty text has no bytes and no tokens.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = json.load(f)
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = TokenCounter(shared.value)
        for batch in slices(batches, 4_000_000):
            n = pa.array(count(batch.column("text").to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), n], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    whole = docs.select("doc_id", text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = whole.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of a folder's documents; ``tokenizers`` defaults to TOKENIZER_DIR."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    return token_counts(read_documents(spark, folder), os.path.join(tokenizers, TOKENIZER))
