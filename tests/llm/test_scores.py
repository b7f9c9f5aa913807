"""Quality scores and language-model scores, on held-out texts."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from geosnap.llm import language_model
from geosnap.llm.language_model import score_texts
from geosnap.llm.quality import learn, with_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_quality_tells_held_out_texts_apart(spark, docs):
    rng = random.Random(1)  # good texts and junk, both made up for this test
    words = "the of river people house after which large morning would never light".split()
    good = [" ".join(rng.choice(words) for _ in range(rng.randrange(20, 90))).capitalize() + "." for _ in range(300)]
    junk = ["BUY NOW!!! " * rng.randrange(2, 30) + "".join(rng.choice("$%#@|_~9") for _ in range(50)) for _ in range(300)]
    rows = [(k, t, int(k < 300)) for k, t in enumerate(good + junk)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = learn(table, table.where("doc_id % 3 > 0").select("doc_id", "label"))
    scored = with_quality(table.where("doc_id % 3 = 0"), model).collect()
    assert sum((r.score >= 0.5) == r.label for r in scored) >= 0.98 * len(scored)
    odd = with_quality(docs, model, "quality").collect()
    assert len(odd) == docs.count() and all(0 <= r.quality <= 1 for r in odd)
    nothing = learn(table, table.where("false").select("doc_id", "label"))
    assert with_quality(docs.where("false"), nothing, "quality").count() == 0


def test_language_model_scores(docs, texts):
    training = F.coalesce(F.col("doc_id") % 5 > 0, F.lit(False))
    tokens = [(i, [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), "\n"]) for i, t in texts]
    counts = Counter(w for i, ws in tokens if i is not None and i % 5 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    wanted = Counter()
    for i, ws in tokens:
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in ws)
        wanted[i, len(ws), sum(w in counts for w in ws), total, round(base, 4)] += 1
    got = score_texts(docs, training).collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got) == wanted
    unseen = [r for r in got if r.doc_id is not None and r.doc_id % 5 == 0]
    assert all(r.score < 0 and r.perplexity > 1 for r in got)
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


@pytest.mark.parametrize("held", [10**6, 3])
def test_language_model_knows_which_words_follow_each_other(spark, monkeypatch, held):
    monkeypatch.setattr(language_model, "COMMON", held)
    monkeypatch.setattr(language_model, "COMMON_PAIRS", held)
    rng = random.Random(3)  # sentences made up for this test
    parts = ["the old", "red", "river boat", "sails", "to every", "northern harbour"]
    rows = [(k, " ".join(rng.sample(parts, 4))) for k in range(200)]
    rows += [(1000, "the old river boat sails to every northern harbour"), (1001, "harbour every old sails the boat northern to river")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") < 1000).collect()}
    assert round(got[1000].base_score, 6) == round(got[1001].base_score, 6)
    assert got[1000].score > got[1001].score + 3


def test_language_model_scores_alike_in_many_parts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON", 5)
    monkeypatch.setattr(language_model, "COMMON_PAIRS", 2)
    rng = random.Random(4)  # texts of made-up words
    rows = [(k, " ".join(rng.choice("abcdefghijkl") * rng.randrange(1, 4) for _ in range(30))) for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    whole = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") < 50).collect()}
    monkeypatch.setattr(language_model, "PART_TOKENS", 100)
    for r in score_texts(docs, F.col("doc_id") < 50).collect():
        assert (r.n_tokens, r.n_known) == (whole[r.doc_id].n_tokens, whole[r.doc_id].n_known)
        assert r.base_score == pytest.approx(whole[r.doc_id].base_score)
        assert r.score == pytest.approx(whole[r.doc_id].score, rel=0.02)


def test_packed_pairs_take_few_bytes():
    rng = np.random.default_rng(6)
    pairs, rows = np.sort(rng.integers(0, 2**38, 100_000)), rng.integers(0, 5000, 100_000)
    packed = language_model.pack(pairs, rows)
    assert len(packed) < 6 * len(pairs)
    assert np.array_equal(language_model.unpack(packed, len(pairs), 2), [pairs, rows])
    odd = np.array([-(2**63), 2**63 - 1, 0, -1])
    assert np.array_equal(language_model.unpack(language_model.pack(odd), 4, 1), [odd])


def test_pairs_of_common_words_are_counted_without_a_row_each(spark):
    rng = random.Random(5)  # texts of made-up words, the last ten of them rare to the model
    words = [f"w{k}".encode() for k in range(60)]
    texts = [b" ".join(rng.choices(words, k=80)) for _ in range(50)]
    rows = [(k, k, t, k % 5 > 0) for k, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "row long, doc_id long, text binary, taught boolean").repartition(3)
    ranks = spark.sparkContext.broadcast({w: k for k, w in enumerate([language_model.END, *words[:50]])})
    asked = language_model.read_texts(table, ranks, 4).where("part is not null")
    found = language_model.count_pairs(asked, 51).collect()
    wanted = Counter(p for _, _, t, taught in rows if taught for p in itertools.pairwise([b"\n", *t.split(), b"\n"]))
    common = {(ranks.value[u], ranks.value[w]): n for (u, w), n in wanted.items() if n > 1 and u in ranks.value and w in ranks.value}
    parts = [r for r in found if r.part is not None]
    assert len(parts) <= 4
    got = [p for r in parts for p in zip(*language_model.unpack(r.pairs, r.n_pairs, 3).tolist())]
    assert len(got) == len(common) and {(u, w): n for u, w, n in got} == common
    assert sum(r.once for r in parts) == sum(n == 1 for n in wanted.values())
    assert sorted(r.n for r in found if r.u is not None) == sorted(
        n for (u, w), n in wanted.items() if n > 1 and not (u in ranks.value and w in ranks.value)
    )


def test_probabilities_of_different_texts_add_up_to_less_than_one(spark):
    texts = ["a b a c", "a b b", "c a b", "b c a b a"]  # made up for this test
    short = ["", "a", "b", "c", "a a", "a b", "a c", "b a", "b b", "b c", "c a", "c b", "c c"]
    docs = spark.createDataFrame([*enumerate(texts), *enumerate(short, 100)], "doc_id long, text string")
    scores = score_texts(docs, F.col("doc_id") < 100).collect()
    assert 0.1 < sum(10**r.score for r in scores) < 1


def test_language_model_without_rows_or_training(docs, no_docs):
    assert score_texts(no_docs, F.lit(True)).count() == 0
    assert all(r.n_known == 0 and r.train_tokens == 0 for r in score_texts(docs, F.lit(False)).collect())
