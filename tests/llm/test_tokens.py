"""Token counts and packing against the tokenizers library."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from geosnap.llm.packing import best_fit, pack_documents
from geosnap.llm.token_counts import token_counts


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


#: Made up: contractions, runs of blanks, special strings, marks and symbols of many scripts.
ODD = [
    "I'll they'Re  don't   \n\n x", "<|endoftext|> a<|endoftext|>b", "  x　", "a" * 5000, "é ½ ² ٣٤ 12345",
    "\x00\x07\x1f\x7f", "👩‍👩‍👧 flags 🇸🇬", "[UNK] [CLS] <s> </s> <pad>", "tab\tand\rreturn", "ǅ İ ı ß ẞ", " ", "'s 's's", "…—“quoted”",
]


@pytest.fixture(scope="module")
def more(spark, docs, texts):
    rows = texts + [(1000 + k, t) for k, t in enumerate(ODD)]
    extra = spark.createDataFrame([(1000 + k, t) for k, t in enumerate(ODD)], "doc_id long, text string")
    return docs.unionByName(extra, allowMissingColumns=True), rows


def test_token_counts_match_the_tokenizer(more):
    docs, rows = more
    path = vocabulary("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    wanted = Counter()
    for i, t in rows:
        n = len(tokenizer.encode(t or "", add_special_tokens=False).ids)
        wanted[i, len((t or "").encode()), n, n > 512] += 1
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts(docs, path).collect()) == wanted


@pytest.mark.parametrize("capacity", [2048, 64])
def test_packing_keeps_all_ids_and_fills_sequences(more, capacity):
    docs, rows = more
    path = vocabulary("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    wanted = Counter()
    for i, t in rows:
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
        for k in range(0, len(ids), capacity):
            piece = ids[k : k + capacity]
            wanted[i, k // capacity, k, len(piece), zlib.crc32(np.array(piece, "<u4").tobytes())] += 1
    got = pack_documents(docs, path, capacity).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == wanted
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(sequences) <= 1.1 * sum(r.length for r in got) / capacity + 1


def test_best_fit_takes_the_fullest_bin_with_room():
    rng = random.Random(3)
    lengths = np.array([rng.randrange(1, 101) for _ in range(400)])
    bins, offsets = best_fit(lengths, 100)
    used: list[int] = []
    for n in sorted(lengths.tolist(), reverse=True):
        open_bins = [k for k, u in enumerate(used) if u + n <= 100]
        if open_bins:
            used[max(open_bins, key=used.__getitem__)] += n
        else:
            used.append(n)
    filled = np.bincount(bins, weights=lengths)
    assert sorted(filled[filled > 0].astype(int).tolist()) == sorted(used)
    assert (offsets + lengths <= 100).all()


def test_an_empty_table_gives_no_rows(no_docs):
    assert token_counts(no_docs, vocabulary("byte_bpe_50k.json")).count() == 0
    assert pack_documents(no_docs, vocabulary("word_bpe_49k.json")).count() == 0
