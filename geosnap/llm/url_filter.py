"""Judge URLs by rules for hosts and paths, and by a model where no rule fits.

The model is a logistic regression on the character n-grams of host and path, each hashed
to one of a fixed number of cells. It learns from a small table of labelled URLs and then
judges any number of others.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A URL is blocked from this score on. Sites unlike any labelled one score near the middle and stay.
THRESHOLD = 0.8
#: Labelled URLs that the model learns from at most, chosen by a hash of the URL.
SAMPLE = 5_000
LENGTHS = (3, 4, 5)
CELL_BITS = 18
STEPS, PENALTY = 400, 1e-4
#: Characters that are hashed at once.
BLOCK = 1_000_000

_DIGITS = bytes.maketrans(b"123456789", b"000000000")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z lower-cased, and the path of a URL, without query and fragment.

    A null URL, or one without ``://``, has an empty host and an empty path.
    """
    part = [F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", k), F.lit("")) for k in (1, 2)]
    return F.translate(part[0], "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part[1]


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest fitting rule as ``struct(rule, verdict)``, or null.

    A rule such as ``("example.com/en/", "block")`` fits its host and all subdomains, where
    the URL's path starts with the rule's. Of equally long ones that with the longer host
    wins, and of the same rule given twice ``block``. Rules are a setting, not data: all of
    them are part of the query.
    """
    def rank(rule: tuple[str, str]) -> tuple[int, int, bool]:
        return -len(rule[0]), -rule[0].index("/"), rule[1] != "block"

    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for name, verdict in sorted(rules, key=rank, reverse=True):
        own_host, slash, own_path = name.partition("/")
        fits = (host == own_host) | F.endswith(host, F.lit("." + own_host))
        fits &= F.startswith(path, F.lit(slash + own_path))
        found = F.when(fits, F.struct(F.lit(name).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def hashed_grams(hosts: Sequence[str], paths: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The n-grams of each host and path as pairs of row and cell, in blocks of bounded size.

    Digits count as equal to each other. Those of hosts and paths have cells of their own.
    """
    for salt, texts in ((1, [f".{h}/" for h in hosts]), (2, paths)):
        encoded = [t.encode("utf-8", "replace").translate(_DIGITS) for t in texts]
        ends = np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded)))
        joined = np.frombuffer(b"".join(encoded) + b"\0", np.uint8)
        for start in range(0, len(joined) - 1, BLOCK):
            for n in LENGTHS:
                block = joined[start : min(start + BLOCK + n - 1, len(joined) - 1)].astype(np.uint64)
                size = max(0, len(block) - n + 1)
                mixed = np.full(size, salt * 8 + n, np.uint64)
                for k in range(n):
                    mixed = (mixed ^ block[k : k + size]) * np.uint64(0x9E3779B97F4A7C15)
                    mixed ^= mixed >> np.uint64(29)
                at = np.arange(start, start + size)
                row = np.searchsorted(ends, at, "right")
                whole = at + n <= ends[row]
                yield row[whole], (mixed[whole] & np.uint64((1 << CELL_BITS) - 1)).astype(np.int64)


class UrlModel(NamedTuple):
    """The weight of each cell, and that of a URL as such."""

    weights: np.ndarray
    base: float

    def scores(self, hosts: Sequence[str], paths: Sequence[str]) -> np.ndarray:
        """How likely each URL is an unwanted one, from 0 to 1."""
        total = np.full(len(hosts), self.base)
        for row, cell in hashed_grams(hosts, paths):
            total += np.bincount(row, self.weights[cell], len(hosts))
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def train(hosts: Sequence[str], paths: Sequence[str], unwanted: Sequence[bool]) -> UrlModel:
    """Fit the regression by accelerated gradient steps, with a penalty on large weights."""
    n = len(hosts)
    weights, base = np.zeros(1 << CELL_BITS), 0.0
    if not n:
        return UrlModel(weights, base)
    pairs = list(hashed_grams(hosts, paths))
    cells, at = np.unique(np.concatenate([cell for _, cell in pairs]), return_inverse=True)
    row, wanted = np.concatenate([r for r, _ in pairs]), np.asarray(unwanted, np.float64)
    _, repeats = np.unique(row * len(cells) + at, return_counts=True)
    rate = 1 / (0.25 * (1 + (repeats.astype(np.float64) ** 2).sum() / n) + PENALTY)
    now, before = np.zeros(len(cells) + 1), np.zeros(len(cells) + 1)
    for step in range(STEPS):
        ahead = now + step / (step + 3) * (now - before)
        total = np.bincount(row, ahead[at], n) + ahead[-1]
        error = (1 / (1 + np.exp(-np.clip(total, -500, 500))) - wanted) / n
        slope = np.append(np.bincount(at, error[row], len(cells)) + PENALTY * ahead[:-1], error.sum())
        now, before = ahead - rate * slope, now
    weights[cells] = now[:-1]
    return UrlModel(weights, float(now[-1]))


def url_model(labelled: DataFrame) -> UrlModel:
    """Learn from ``labelled(url, unwanted)``; rows with a null in either column don't count."""
    host, path = host_and_path(F.col("url"))
    known = labelled.where("url is not null and unwanted is not null")
    rows = known.orderBy(F.xxhash64("url"), "url", "unwanted").limit(SAMPLE)
    found = rows.select(host.alias("host"), path.alias("path"), F.col("unwanted").cast("boolean").alias("unwanted")).collect()
    return train([r.host for r in found], [r.path for r in found], [r.unwanted for r in found])


def judged_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], model: UrlModel) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of each row of ``pages(page_id, url)``.

    The verdict, ``allow`` or ``block``, is that of the longest fitting rule. Without one it
    is ``block`` from a score of 0.8 on. A URL without a host is scored like an empty one.
    Repeated rows are judged alike, each on its own.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.scores(*[batch.column(c).to_pylist() for c in ("host", "path")])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    host, path = host_and_path(F.col("url"))
    kind = pages.schema["page_id"].dataType.simpleString()
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    scored = parts.mapInArrow(run, f"page_id {kind}, host string, path string, score double")
    rule = scored.withColumn("fitting", fitting_rule(F.col("host"), F.col("path"), rules))
    by_score = F.when(F.col("score") >= THRESHOLD, "block").otherwise("allow")
    return rule.select(
        "page_id", "host", "path", "fitting.rule", F.coalesce("fitting.verdict", by_score).alias("verdict"), "score"
    )
