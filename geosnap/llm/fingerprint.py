"""Order-independent document fingerprints that can be updated piece by piece.

A text is a multiset of passages: its paragraphs, cut further at sentence ends and after
``PASSAGE`` characters. Each passage hashes to a vector of coin flips, and a fingerprint is
the sum of these vectors and of the hashes themselves, modulo powers of two. Adding or
removing a passage adds or subtracts its part, and equal multisets have equal sums. As
unrelated passages agree in half of their flips, the angle between two sums also estimates
how much of their text two documents share.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geosnap.llm.common import read_documents

#: Longest passage, in characters.
PASSAGE = 50
#: Documents in a bucket of consecutive ids, and the most buckets.
BUCKET, BUCKETS = 4000, 1000

_PIECES = rf"[^\n.!?]{{1,{PASSAGE}}}[\n.!?]*|[\n.!?]+"
# Two counters of 31 bits share a long: bit i and i + 31 of each hash. No text has more passages.
_LANES = 1 | 1 << 31


def sums(text: Column) -> Column:
    """The fingerprint of a text as longs: its passages, the sum of their hashes modulo
    2**62, and 60 counters, packed by two, modulo 2**62. An empty text gives zeros."""
    hashes = F.transform(F.regexp_extract_all(text, F.lit(_PIECES), F.lit(0)), lambda p: F.xxhash64(p))
    zero = F.lit(0).cast("long")

    def add(total: Column, part: Column, bits: int) -> Column:
        return (total + part).bitwiseAND(F.lit(2**bits - 1))

    def step(acc: Column, h: Column) -> Column:
        lanes = [F.shiftrightunsigned(h, i).bitwiseAND(F.lit(_LANES)) for i in range(30)]
        return F.array(
            add(acc[0], F.lit(1), 62),
            add(acc[1], h.bitwiseAND(F.lit(2**62 - 1)), 62),
            *[add(acc[i + 2], lane, 62) for i, lane in enumerate(lanes)],
        )

    return F.aggregate(hashes, F.array(*[zero] * 32), step)


def as_text(total: Column) -> Column:
    """A fingerprint as 512 lowercase hexadecimal digits."""
    return F.lower(F.array_join(F.transform(total, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """0 to 1: the cosine between two fingerprints' sums of flips, each flip being +1 or -1.

    Equal fingerprints, also those of empty texts, have likeness 1.
    """

    def lane(total: Column, k: int) -> Column:
        return F.transform(F.slice(total, 3, 30), lambda x: F.shiftrightunsigned(x, 31 * k).bitwiseAND(F.lit(2**31 - 1)))

    def flips(total: Column) -> Column:
        counters = F.concat(*[lane(total, k) for k in range(2)])
        return F.transform(counters, lambda c: (c * 2 - total[0]).cast("double"))

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v)

    x, y = flips(a), flips(b)
    size = F.sqrt(dot(x, x) * dot(y, y))
    return F.when(a == b, 1.0).when(size > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), dot(x, y) / size))).otherwise(0.0)


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next``: ``columns`` of the following row by descending ``doc_id``, cyclically.

    Rows are cut into buckets of consecutive ids, so the order needs no single task. The
    first row of each bucket is also put at the end of the bucket before it. Rows with
    equal ids follow each other by descending text; null ids come last.
    """
    ids = docs.select(F.col("doc_id").cast("double").alias("at"))
    n = min(BUCKETS, math.ceil(docs.count() / BUCKET))
    cuts = ids.approxQuantile("at", [i / n for i in range(1, n)], 0.1 / n) if n > 1 else []
    at = F.col("doc_id").cast("double")
    above = F.filter(F.array(*map(F.lit, sorted(set(cuts)))), lambda c: at.isNull() | (c >= at)) if cuts else F.array()
    dealt = docs.withColumn("bucket", F.size(above))
    heads = dealt.groupBy("bucket").agg(F.max("doc_id").alias("head"))
    before = Window.orderBy("bucket")
    heads = heads.select("head", F.coalesce(F.lag("bucket").over(before), F.max("bucket").over(Window.partitionBy())).alias("to"))
    row = F.struct("doc_id", "text", *[c for c in columns if c != "text"])
    extra = docs.join(F.broadcast(heads), F.col("doc_id").eqNullSafe(F.col("head")))
    extra = extra.groupBy("to").agg(F.max(row).alias("row")).select("row.*", F.col("to").alias("bucket"), F.lit(1).alias("extra"))
    everything = dealt.withColumn("extra", F.lit(0)).unionByName(extra, allowMissingColumns=True)
    order = Window.partitionBy("bucket").orderBy("extra", F.desc("doc_id"), F.desc("text"))
    return everything.withColumn("next", F.lead(F.struct(*columns)).over(order)).where("extra = 0").drop("extra", "bucket")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every whole text, and again after its last third has been replaced.

    The last ``floor(n_chars / 3)`` characters give way to as many first characters of
    the next document by descending ``doc_id`` (the first one follows the last). Returns
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``: how alike the fingerprint is to that of the edited
    text and of the next document. A null text is empty; a single document follows itself.
    """
    marked = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("sums", sums(F.col("text")))
    paired = with_next(marked, ["text", "sums"])
    n = F.length("text")
    third = F.floor(n / 3).cast("int")
    edited = paired.select(
        "doc_id",
        n.cast("long").alias("n_chars"),
        F.concat(F.left("text", n - third), F.left("next.text", third)).alias("edited"),
        "sums",
        F.col("next.sums").alias("next_sums"),
    )
    summed = edited.withColumn("edited_sums", sums(F.col("edited")))
    return summed.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("sums")).alias("fingerprint"),
        as_text(F.col("edited_sums")).alias("edited_fingerprint"),
        likeness(F.col("sums"), F.col("edited_sums")).alias("near_edited"),
        likeness(F.col("sums"), F.col("next_sums")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of a folder's documents and of their edited texts."""
    return edited_fingerprints(read_documents(spark, folder))
