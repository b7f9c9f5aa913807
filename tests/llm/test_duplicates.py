"""Near duplicates, repeated passages and repeated strings against brute force."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
import pytest
import xxhash

from geosnap.llm import substrings
from geosnap.llm.passages import remove_passages
from geosnap.llm.simhash import near_duplicates
from geosnap.llm.substrings import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def last_if_null(doc_id):
    return float("inf") if doc_id is None else doc_id


def simhash(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("max_bits", [4, 2])
def test_near_duplicates_match_all_pairs(docs, texts, max_bits):
    rows = [(i, simhash(t)) for i, t in texts]
    group = list(range(len(rows)))
    for _ in rows:  # spread the smallest group number along the links
        for a, (_, x) in enumerate(rows):
            near = [b for b, (_, y) in enumerate(rows) if (x ^ y).bit_count() <= max_bits or rows[a][0] == rows[b][0] is not None]
            least = min(group[b] for b in near)
            for b in near:
                group[b] = least
    got = near_duplicates(docs, max_bits=max_bits).collect()
    assert Counter((r.doc_id, r.fingerprint) for r in got) == Counter((i, format(f, "016x")) for i, f in rows)
    wanted = {}
    for (i, f), g in zip(rows, group):
        same = [j for (j, _), h in zip(rows, group) if h == g and j is not None]
        wanted[i, format(f, "016x")] = min(same, default=None)
    assert {(r.doc_id, r.fingerprint): r.component_id for r in got if r.doc_id != 84} == {
        k: v for k, v in wanted.items() if k[0] != 84
    }


def test_repeated_passages_match_a_search_by_words(docs, texts):
    words = [(i, WORD.findall(t or "")) for i, t in texts]
    first: dict[tuple, float] = {}
    for i, ws in words:
        for k in range(len(ws) - 12):
            window = tuple(ws[k : k + 13])
            first[window] = min(first.get(window, float("inf")), last_if_null(i))
    wanted = Counter()
    for i, ws in words:
        gone = [False] * len(ws)
        for k in range(len(ws) - 12):
            if first[tuple(ws[k : k + 13])] < last_if_null(i):
                gone[k : k + 13] = [True] * 13
        wanted[i, len(ws), sum(gone), " ".join(w for w, g in zip(ws, gone) if not g)] += 1
    assert sum(k[2] for k in wanted) > 1000
    got = remove_passages(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, bytes(r.kept).decode()) for r in got) == wanted


@pytest.mark.parametrize(("span", "held"), [(200, substrings.SORTED), (50, substrings.SORTED), (50, 300), (50, 1)])
def test_repeated_strings_match_a_search_by_bytes(docs, texts, monkeypatch, span, held):
    monkeypatch.setattr(substrings, "SORTED", held)
    data = [(i, (t or "").encode()) for i, t in texts]
    starts = Counter(b[k : k + span] for _, b in data for k in range(len(b) - span + 1))
    wanted = Counter()
    for i, b in data:
        gone = bytearray(len(b))
        for k in range(len(b) - span + 1):
            if starts[b[k : k + span]] > 1:
                gone[k : k + span] = b"\1" * span
        runs = (b"\0" + gone).count(b"\0\1")
        wanted[i, len(b), sum(gone), runs, bytes(x for x, g in zip(b, gone) if not g)] += 1
    got = remove_repeats(docs, span, span // 2).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == wanted


def test_a_string_with_ever_other_surroundings_is_not_held_in_memory():
    read = []

    def batches():
        for k in range(100):
            read.append(k)
            around = [b"%09d" % (10 * k + i) + b"x" * 91 + b"the same line in every text".ljust(100) for i in range(10)]
            numbers = pa.array(range(10 * k, 10 * k + 10), pa.int64())
            same = [pa.array([n] * 10, pa.int64()) for n in (7, 100, 0, 200)]
            yield pa.RecordBatch.from_arrays([same[0], pa.array(around), same[1], numbers, same[2], same[3]], ["key", "around", "before", "doc", "spot", "size"])

    found = substrings.settle(batches(), 200, 10_000)
    assert next(found).num_rows > 0 and len(read) < 10
    assert sum(b.num_rows for b in found) > 900


@pytest.mark.parametrize("operator", [near_duplicates, remove_passages, remove_repeats])
def test_an_empty_table_gives_no_rows(no_docs, operator):
    assert operator(no_docs).count() == 0
