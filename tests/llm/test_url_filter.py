"""URL verdicts by rules, and the model on hosts it hasn't seen. All URLs are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from geosnap.llm import url_filter
from geosnap.llm.url_filter import judged_urls, train, url_model

RULES = [("com/", "allow"), ("shop.com/en/", "block"), ("www.shop.com/en/", "allow"), ("org/a", "allow"), ("org/a", "block")]


def made_up_urls(seed: int, n: int = 150) -> list[tuple[str, bool]]:
    """Hosts of syllables; unwanted ones also have a word from a short list."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        host = "".join(rng.choices(["ba", "lo", "ri", "ment", "tion", "s"], k=rng.randrange(3, 7)))
        word = rng.choice(["casino", "pills", "freebet"]) if i % 3 == 0 else ""
        rows.append((f"http://{host}-{word}.example.{rng.choice(['com', 'org'])}/{rng.randrange(999)}", bool(word)))
    return rows


def test_model_finds_unwanted_hosts_it_has_not_seen(spark):
    labelled = spark.createDataFrame([*made_up_urls(1), (None, True), ("http://x.org", None)], "url string, unwanted boolean")
    model = url_model(labelled)
    held_out = made_up_urls(2, 600)
    pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(held_out)], "page_id long, url string")
    got = {r.page_id: r.verdict == "block" for r in judged_urls(pages, [], model).collect()}
    right = sum(got[i] == unwanted for i, (_, unwanted) in enumerate(held_out))
    assert right / len(held_out) > 0.97


def longest_rule(host: str, path: str):
    fits = [(len(r), v == "block", r, v) for r, v in RULES
            if f".{host}".endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
    return max(fits)[2:] if fits else (None, None)


def test_longest_rule_wins(spark):
    cases = {
        "https://WWW.Shop.COM/en/1?x=/de/#y": ("www.shop.com", "/en/1"),
        "http://a.shop.com/en/": ("a.shop.com", "/en/"),
        "http://workshop.com/en/": ("workshop.com", "/en/"),
        "http://shop.com/En/": ("shop.com", "/En/"),
        "http://shop.com": ("shop.com", ""),
        "x.org/abc": ("", ""),
        "//x://x.org/abc#://": ("x.org", "/abc"),
        "http://ÄX.org?/a": ("Äx.org", ""),
        "": ("", ""),
        None: ("", ""),
        "http://x.org/a" + "b" * 3_000_000: ("x.org", "/a" + "b" * 3_000_000),
    }
    rows = [(i, u, "own") for i, u in enumerate(cases)] + [(0, next(iter(cases)), "own"), (None, None, "own")]
    pages = spark.createDataFrame(rows, "page_id int, url string, host string")
    got = judged_urls(pages, RULES, train([], [], [])).collect()
    assert len(got) == len(rows)
    for r in got:
        url = rows[r.page_id][1] if r.page_id is not None else None
        assert (r.host, r.path) == cases[url]
        rule, verdict = longest_rule(r.host, r.path)
        assert (r.rule, r.verdict) == (rule, verdict or "allow")


@pytest.mark.parametrize("block", [7, 1_000_000])
def test_grams_do_not_depend_on_the_block_size(monkeypatch, block):
    hosts, paths = ["a.example.org", "", "b" * 40], ["/x/12", "/", "é/34567"]
    whole = sorted(zip(*[np.concatenate(x).tolist() for x in zip(*url_filter.hashed_grams(hosts, paths))]))
    monkeypatch.setattr(url_filter, "BLOCK", block)
    assert whole == sorted(zip(*[np.concatenate(x).tolist() for x in zip(*url_filter.hashed_grams(hosts, paths))]))
    texts = [f".{h}/".encode() for h in hosts], [p.encode() for p in paths]
    assert len(whole) == sum(max(0, len(t) - n + 1) for side in texts for t in side for n in url_filter.LENGTHS)
