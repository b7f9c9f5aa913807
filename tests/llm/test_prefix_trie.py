"""The trie of shared conversation starts against a search through all prefixes.

All turns are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from geosnap.llm import prefix_trie as module
from geosnap.llm.prefix_trie import prefix_trie, turn_sequences

SCHEMA = "conv_id long, turn long, role string, text string, depth string, keys string"


def made_up_conversations() -> list[tuple]:
    """Turns of which a third are the same conversation, with nulls and one of 3000 turns."""
    rng = random.Random(3)
    rows = []
    for c in range(90):
        turns = ["Hello", "How are you?", "Fine", ""] if c % 3 == 0 else rng.choices(["Hello", "Yes", "No", "ü", None], k=rng.randrange(1, 6))
        rows += [(c, t, None if c % 7 == 1 else "user" if t % 2 else "assistant", text) for t, text in enumerate(turns)]
    rows += [(500, t, "user", "again") for t in range(3000)]
    rows += [(501, None, "system", "first"), (501, 1, "user", "second"), (None, 0, "user", "nobody's")]
    return rows


def expected(rows: list[tuple]) -> set[tuple]:
    conversations = defaultdict(list)
    for c, turn, role, text in rows:
        if c is not None:
            conversations[c].append((turn is not None, turn or 0, role or "", text or ""))
    sequences = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in conversations.items()}
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(int)
    for c, turns in sorted(sequences.items()):
        ends[turns].append(c)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    saved, leaves = defaultdict(int), defaultdict(int)
    for prefix in sorted(members, key=len, reverse=True):
        saved[prefix] += (len(members[prefix]) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        leaves[prefix] += not children[prefix]
        if prefix:
            children[prefix[:-1]] += 1
            saved[prefix[:-1]] += saved[prefix]
            leaves[prefix[:-1]] += leaves[prefix]
    return {
        (min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p],
         hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest())
        for p, m in members.items()
    }


@pytest.mark.parametrize("rows_at_once", [10_000, 4])
def test_trie_matches_a_search_through_all_prefixes(spark, monkeypatch, rows_at_once):
    rows = made_up_conversations()
    table = spark.createDataFrame([(*r, "own", "own") for r in rows], SCHEMA).repartition(7)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_at_once)
    try:
        got = prefix_trie(turn_sequences(table)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == expected(rows)


def test_conversations_without_turns(spark):
    empty = spark.createDataFrame([(4, [], []), (3, [], [])], "conv_id long, keys array<binary>, sizes array<long>")
    root = (3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,4").hexdigest())
    assert [tuple(r) for r in prefix_trie(empty).collect()] == [root]
    assert prefix_trie(empty.where("false")).collect() == []


def test_long_conversations_are_cut_apart():
    import pyarrow as pa

    batch = pa.RecordBatch.from_arrays([pa.array([[b"x"] * n for n in (3, 0, 999_999, 1_000_002, 1)])], ["keys"])
    assert [b.num_rows for b in module._stretches([batch])] == [2, 1, 1, 1]
