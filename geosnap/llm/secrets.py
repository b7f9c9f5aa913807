"""Find secrets in texts: a trigram index picks the rows that each pattern has to read.

Every pattern gives a Boolean query of trigrams that a match must contain. The index holds,
for each trigram of these queries, which documents contain it: bit ``t`` of a document's
``postings`` is its entry in the list of trigram ``t``. A query is a few bit operations on
these lists, and only its candidates are searched with the pattern. A pattern without any
mandatory trigram reads every text.
"""

from __future__ import annotations

import re
from functools import reduce
from re import _constants as sre
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geosnap.llm.common import read_documents


class Rule(NamedTuple):
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]+", 0, 16),
)
FURTHER_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 0),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 30),
    Rule("url_login", r"://[^\s/:@]+:[^\s/:@]+@", 0, 0),
)
RULES = BASE_RULES + FURTHER_RULES

#: Alternatives of a text that are told apart at most; beyond, a part asks for nothing.
ALTERNATIVES = 32
#: Matches whose places are added up at once.
BLOCK = 256


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Lower-case trigrams that a match must contain: one of the returned sets, in full.

    An empty list means that the pattern has no mandatory trigram. Literal characters and
    groups of alternatives are spelled out; whatever can't be ends the text so far.
    """

    def spell(items) -> tuple[list[frozenset[str]], list[str]]:
        """Trigram sets so far, and for each set the text that is still being spelled."""
        found, open_texts = [frozenset()], [""]
        for op, arg in items:
            if op is sre.LITERAL:
                parts = [(frozenset(), chr(arg).lower(), True)]
            elif op is sre.SUBPATTERN and len(parts := exact(arg[3])) and len(parts) * len(found) <= ALTERNATIVES:
                parts = [(frozenset(), p, True) for p in parts]
            elif op is sre.BRANCH and len(parts := exact([(op, arg)])) and len(parts) * len(found) <= ALTERNATIVES:
                parts = [(frozenset(), p, True) for p in parts]
            else:
                parts = [(frozenset(), "", False)]
            pairs = [(f, t + p, go) for f, t in zip(found, open_texts) for _, p, go in parts]
            found = [f | {t[i : i + 3] for i in range(len(t) - 2)} for f, t, _ in pairs]
            open_texts = [t if go else "" for _, t, go in pairs]
        return found, open_texts

    def exact(items) -> list[str]:
        """Every text that the items match, or nothing if they match too many."""
        texts = [""]
        for op, arg in items:
            if op is sre.LITERAL:
                more = [chr(arg).lower()]
            elif op is sre.SUBPATTERN:
                more = exact(arg[3])
            elif op is sre.BRANCH:
                each = [exact(b) for b in arg[1]]
                more = [t for ts in each for t in ts] if all(each) else []
            elif op is sre.MAX_REPEAT and arg[1] <= 1:
                more = ["", *exact(arg[2])] if arg[0] == 0 and exact(arg[2]) else exact(arg[2])
            else:
                more = []
            texts = [t + m for t in texts for m in more]
            if not texts or len(texts) > ALTERNATIVES:
                return []
        return texts

    sets = set(spell(_parser.parse(pattern))[0])
    return [] if frozenset() in sets else sorted(sets, key=sorted)


def with_postings(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> tuple[DataFrame, dict[str, Column]]:
    """Add ``postings`` to the documents; also returns, by kind, which rows are candidates."""
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    trigrams = sorted({t for q in queries.values() for s in q for t in s})
    if len(trigrams) > 63:
        raise ValueError("the patterns need more than 63 trigrams")
    entries = [F.when(F.col("folded").contains(t), F.lit(1 << i)).otherwise(F.lit(0).cast("long")) for i, t in enumerate(trigrams)]
    postings = reduce(lambda a, b: a.bitwiseOR(b), entries, F.lit(0).cast("long"))
    indexed = docs.withColumn("folded", F.lower("text")).withColumn("postings", postings).drop("folded")
    candidates = {}
    for kind, query in queries.items():
        masks = [sum(1 << trigrams.index(t) for t in s) for s in query]
        lists = [F.col("postings").bitwiseAND(F.lit(m)) == F.lit(m) for m in masks]
        candidates[kind] = reduce(lambda a, b: a | b, lists) if lists else F.lit(True)
    return indexed, candidates


def matches(text: Column, rule: Rule, order: int) -> Column:
    """Spans ``(start, order, end, kind)`` of a rule in code points, leftmost first."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    judged = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else found
    between = F.split(text, rule.pattern, -1)
    # Where match i starts: the texts between matches, and the matches before it.
    steps = F.zip_with(
        F.slice(between, 1, F.size(found)), F.arrays_zip(found.alias("all"), judged.alias("part")),
        lambda gap, m: F.struct(F.length(gap).alias("gap"), F.length(m["all"]).alias("size"), F.length(m["part"]).alias("part")),
    )
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")

    def span(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), F.lit(order).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))

    def add(acc: Column, x: Column) -> Column:
        start = acc["at"] + x["gap"]
        end = start + x["size"]
        spans = F.when(x["part"] >= rule.least, F.concat(acc["spans"], F.array(span(start, end)))).otherwise(acc["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    def join(acc: Column, x: Column) -> Column:
        moved = F.transform(x["spans"], lambda s: span(s["start"] + acc["at"], s["end"] + acc["at"]))
        return F.struct((acc["at"] + x["at"]).alias("at"), F.concat(acc["spans"], moved).alias("spans"))

    # Adding to an array copies it, so matches are added up in blocks, and then the blocks.
    # The array around the steps lets them be computed once for all blocks.
    nothing = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    blocks = F.transform(
        F.array(steps),
        lambda all_steps: F.transform(
            F.sequence(F.lit(0), F.floor(F.size(all_steps) / BLOCK).cast("int")),
            lambda k: F.aggregate(F.slice(all_steps, k * BLOCK + 1, F.lit(BLOCK)), nothing, add),
        ),
    )
    return F.aggregate(blocks[0], nothing, join, lambda acc: acc["spans"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``secrets`` to the rows of ``docs``: spans ``(start, rank, end, kind)``.

    Spans of one kind don't overlap; starts and ends count code points, the end exclusive.
    They are sorted by start, then by the order of the rules. Null and empty texts have
    none. All other columns stay as they are, but an earlier ``secrets`` is replaced.
    """
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    indexed, candidates = with_postings(whole, rules)
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    spans = []
    for i, rule in enumerate(rules):
        # A cheap test first: most candidates hold no match that is long enough.
        worth = candidates[rule.kind] & F.col("text").rlike(likely(rule))
        spans.append(F.when(worth, matches(F.col("text"), rule, i)).otherwise(none))
    others = [F.col("row")[c].alias(c) for c in docs.columns if c != "secrets"]
    return indexed.select(*others, F.array_sort(F.concat(*spans)).alias("secrets"))


def likely(rule: Rule) -> str:
    """A pattern that any long enough match of the rule contains or is."""
    body, repeat = rule.pattern[:-1], rule.pattern.endswith("]+") and rule.group == 0
    fixed = len(re.match(r"\w*", rule.pattern)[0])
    return f"{body}{{{rule.least - fixed},}}" if repeat and "." not in body else rule.pattern


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document, how many secrets of the base kinds it holds, and where all spans are.

    Returns ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` (of the
    base kinds' spans) and ``spans``.
    """
    found = find_secrets(docs.select("doc_id", "text"))

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [number(r.kind) for r in BASE_RULES]
    base = span_text(F.filter("secrets", lambda s: s["rank"] < len(BASE_RULES)))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), span_text(F.col("secrets")).alias("spans"))


def masked(docs: DataFrame) -> DataFrame:
    """The documents with every secret replaced by ``[kind]``; overlapping spans go as one."""
    found = find_secrets(docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), "text"))
    text = F.col("text")

    def sweep(head: Column, first: Column, spans: Column) -> Column:
        """The text ``head``, which begins at place ``first``, without the secrets in it."""

        def step(acc: Column, s: Column) -> Column:
            before = F.substring(head, acc["at"] - first + 1, s["start"] - acc["at"])
            done = F.when(s["start"] >= acc["at"], F.concat(acc["done"], before, F.lit("["), s["kind"], F.lit("]")))
            return F.struct(done.otherwise(acc["done"]).alias("done"), F.greatest(acc["at"], s["end"]).alias("at"))

        return F.aggregate(spans, F.struct(F.lit("").alias("done"), first.alias("at")), step, lambda acc: acc["done"])

    def block(acc: Column, spans: Column) -> Column:
        end = F.greatest(acc["at"], F.array_max(F.transform(spans, lambda s: s["end"])))
        head = F.substring(acc["rest"], F.lit(1), end - acc["at"])
        done = F.transform(F.array(head), lambda h: sweep(h, acc["at"], spans))[0]
        rest = F.substring(acc["rest"], end - acc["at"] + 1, F.length(acc["rest"]))
        return F.struct(F.concat(acc["done"], done).alias("done"), end.alias("at"), rest.alias("rest"))

    # Blocks of secrets only read and copy their own part of the text.
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor(F.size("secrets") / BLOCK).cast("int")),
        lambda k: F.slice("secrets", k * BLOCK + 1, F.lit(BLOCK)),
    )
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"), text.alias("rest"))
    swept = F.aggregate(blocks, start, block, lambda acc: F.concat(acc["done"], acc["rest"]))
    cleaned = F.when(F.size("secrets") > 0, swept).otherwise(text)
    return found.select(*[cleaned.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in a folder's documents."""
    return secret_report(read_documents(spark, folder))
