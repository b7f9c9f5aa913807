"""Find benchmark questions in documents, also when their numbers, names or units changed.

Texts become templates: numbers, names and units give way to placeholders that name their
type. Windows of the templates are hashed and joined with those of the benchmark. Along
each alignment of a document with a question, the replaced values are compared: a copy
with new parameters replaces one value by the same other value. Windows that break this
don't count, all others do. Windows with few words besides placeholders would fit too much
text, so they keep their own words and only find unchanged copies.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosnap.llm.common import as_bytes, read_documents, slices
from geosnap.llm.sketch import contains
from geosnap.sources.tables import materialize

#: Words in a window, and how many of them must be more than a placeholder for it to be a template.
#: Questions with fewer words than a window are searched for whole, from ``LITERAL`` words on.
WINDOW, LITERAL = 6, 3
#: Share of a question's windows that a document must hold.
SHARE = 0.5
#: So many unchanged words in a row are a copy, whatever their share of the question.
COPIED = 12
#: The filter that a task looks windows up in has about 2**10 bits for each benchmark window, up to 128 MB.
SPARE_BITS, MOST_BITS = 10, 30

NUMBER, UNIT, NAME = "<number>", "<unit>", "<name>"
#: Units of measurement that stand for each other after a number.
UNITS = frozenset(
    "mm cm m km in ft yd mi inches feet yards miles metres meters kilometres kilometers mg g kg t oz lb lbs grams"
    " kilograms pounds ounces ml l litres liters gallons s sec min h hr hrs seconds minutes hours days weeks months"
    " years kb mb gb usd eur dollars euros cents percent".split()
)
_NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*%?")
_EDGES = "\"'“”‘’«»()[]{}<>.,;:!?*_"
_FACTORS = np.array([xxhash.xxh64_intdigest(str(k), 1) | 1 for k in range(WINDOW)], np.uint64)


def forms(word: str) -> tuple[str, str, str]:
    """A word's template inside a sentence, at the start of one, and after a number."""
    bare = word.strip(_EDGES)
    plain = bare.lower() or word
    if _NUMBER.fullmatch(bare):
        return (NUMBER,) * 3
    name = NAME if len(bare) > 1 and bare[0].isupper() and bare[1:].islower() else plain
    return name, plain, UNIT if plain in UNITS else name


def plain_form(word: str) -> str:
    """A word without marks around it, in lower case."""
    return word.strip(_EDGES).lower() or word


class Templates:
    """Turns batches of texts into template windows; forms of recent words are remembered."""

    def __init__(self, most: int = 600_000):
        self.most, self.index = most, {}
        #: Hashes of a word's three forms and of the word itself.
        self.hashes = np.empty((most, 4), np.uint64)
        #: Whether each form is a placeholder, and whether the word ends a sentence or is a number.
        self.traits = np.empty((most, 5), bool)

    def _look_up(self, words: list[bytes]) -> np.ndarray:
        index = self.index
        new = set(words).difference(index)
        if len(index) + len(new) > self.most:
            index.clear()
            new = set(words)
            if len(new) > self.most:
                self.__init__(2 * len(new))
                index = self.index
        if new:
            span = slice(len(index), len(index) + len(new))
            texts = b"\n".join(new).decode("utf-8", "replace").split("\n")
            # Most words are lower-case letters alone, and so have one form.
            self.hashes[span] = np.fromiter(map(xxhash.xxh64_intdigest, texts), np.uint64, len(texts))[:, None]
            self.traits[span] = False
            at, hashes, traits = [], [], []
            for i, text in enumerate(texts, span.start):
                if text.isalpha() and text.islower() and text not in UNITS:
                    continue
                three = forms(text)
                at.append(i)
                hashes += map(xxhash.xxh64_intdigest, (*three, plain_form(text)))
                ends = text.rstrip("\"'”’»)")[-1:] in (".", "!", "?")
                traits += (*(f in (NUMBER, UNIT, NAME) for f in three), ends, three[0] == NUMBER)
            if at:
                self.hashes[at] = np.array(hashes, np.uint64).reshape(-1, 4)
                self.traits[at] = np.array(traits, bool).reshape(-1, 5)
            index.update(zip(new, range(span.start, span.stop)))
        return np.fromiter(map(index.__getitem__, words), np.int64, len(words))

    def windows(self, texts: list[bytes], short: list[int]) -> tuple[list[list[bytes]], np.ndarray, pa.Table]:
        """Words of each text, each word's form, and the windows.

        A window has its text ``owner``, ``place`` there, ``hash`` and ``size``; ``exact``
        ones keep their words. ``short`` are the sizes of further exact windows.
        """
        words = [t.split() for t in texts]
        flat = [w for ws in words for w in ws]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        owner = np.repeat(np.arange(len(words)), sizes)
        place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        at = self._look_up(flat)
        before = np.concatenate(([0], at[:-1])).astype(np.int64)[: len(at)]
        form = np.where((place == 0) | self.traits[before, 3], 1, np.where(self.traits[before, 4], 2, 0))
        hashes, slot = self.hashes[at, form], self.traits[at, form]
        n = max(0, len(flat) - WINDOW + 1)
        total, literal = np.zeros(n, np.uint64), np.zeros(n, np.int64)
        for k in range(WINDOW):
            total += hashes[k : k + n] * _FACTORS[k]
            literal += ~slot[k : k + n]
        inside = owner[:n] == owner[WINDOW - 1 :][:n]
        good = np.flatnonzero(inside & (literal >= LITERAL))
        found = [(good, total[good], WINDOW, False)]
        for size in (WINDOW, *short):
            first = np.flatnonzero(inside & (literal < LITERAL)) if size == WINDOW else np.arange(max(0, len(flat) - size + 1))
            first = first[owner[first] == owner[first + size - 1]]
            total = np.full(len(first), size, np.uint64)
            for k in range(size):
                total += self.hashes[at[first + k], 3] * _FACTORS[k]
            found.append((first, total, size, True))
        first, total = (np.concatenate([f[k] for f in found]) for k in range(2))
        size, exact = (np.repeat([f[k] for f in found], [len(f[0]) for f in found]) for k in (2, 3))
        total = (total ^ total >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
        columns = {"owner": owner[first], "place": place[first], "hash": total, "size": size, "exact": exact}
        return words, form, pa.table(columns)


def template_windows(texts: DataFrame, key: str, wanted: np.ndarray | None = None, short: list[int] | None = None) -> DataFrame:
    """One row per template window of ``texts(key, text)``: its place, hash, words and values.

    ``wanted`` is a bit filter: windows whose bit isn't set are left out. ``short`` are the
    sizes of the short questions to search for; without it, the texts are the questions.
    """
    shared = texts.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates, keep = Templates(), shared.value
        for batch in slices(batches):
            words, form, found = templates.windows(batch.column("text").to_pylist(), [*range(LITERAL, WINDOW)] if short is None else short)
            lengths = np.fromiter(map(len, words), np.int64, len(words))
            if short is None:  # a short question is one window
                size = found["size"].to_numpy()
                found = found.filter(pa.array((size == WINDOW) | (size == lengths[found["owner"].to_numpy()])))
            if keep is not None:
                found = found.filter(pa.array(contains(keep, found["hash"].to_numpy())))
            starts = np.cumsum(lengths) - lengths
            patterns, values = [], []
            for i, p, size, exact in zip(*(found[c].to_pylist() for c in ("owner", "place", "size", "exact"))):
                own = [w.decode("utf-8", "replace") for w in words[i][p : p + size]]
                if exact:
                    shape = [plain_form(w) for w in own]
                else:
                    shape = [forms(w)[f] for w, f in zip(own, form[starts[i] + p :][:size].tolist())]
                patterns.append(" ".join(shape))
                values.append([] if exact else [w.strip(_EDGES) for w, s in zip(own, shape) if s in (NUMBER, UNIT, NAME)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(key).take(found["owner"].combine_chunks()), found["place"].combine_chunks(),
                 pa.array(found["hash"].to_numpy().view(np.int64)), found["size"].combine_chunks(), found["exact"].combine_chunks(),
                 pa.array(patterns, pa.string()), pa.array(values, pa.list_(pa.string()))],
                [key, "place", "hash", "size", "exact", "template", "slots"],
            )

    kind = texts.schema[key].dataType.simpleString()
    return texts.mapInArrow(run, f"{key} {kind}, place long, hash long, size long, exact boolean, template string, slots array<string>")


def window_filter(windows: DataFrame) -> np.ndarray:
    """A bit for each possible beginning of a hash, set for those that occur."""
    width = min(MOST_BITS, max(16, math.ceil(math.log2(windows.count() + 1)) + SPARE_BITS))
    spots = windows.select(F.shiftrightunsigned("hash", 64 - width).alias("bit")).distinct()
    filled = spots.groupBy(F.shiftright("bit", 3).alias("byte")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 7 as int))")).alias("bits")
    )
    wanted = np.zeros(1 << (width - 3), np.uint8)
    for row in filled.toLocalIterator():
        wanted[row.byte] = row.bits
    return wanted


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """Documents that hold a benchmark item, as they are or with other parameters.

    ``benchmark`` has ``item_id`` and ``text``. Returns one row per document and item:
    ``doc_id``, ``item_id``, ``share`` of the item's windows found, ``changed``: how many
    of its values the document replaces, and ``copied``: whether it holds ``COPIED`` words of
    the item in a row. One of share and run is enough. Clean documents don't appear.
    Null texts have no windows. Items of ``LITERAL`` words up to a window are only found whole
    and unchanged; shorter ones fit any text and aren't searched for. Rows that repeat, or
    share an id, count as one document.
    """
    items = benchmark.select("item_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).distinct()
    asked = materialize(template_windows(items, "item_id"), "questions").withColumnsRenamed({"place": "at", "slots": "asked"})
    short = [r.size for r in asked.where(F.col("size") < WINDOW).select("size").distinct().collect()]
    # The share is that of templates; exact windows only count where an item has no others.
    templates = F.count_distinct(F.when(~F.col("exact"), F.col("at")))
    sizes = asked.groupBy("item_id").agg((templates == 0).alias("all_exact"), F.count_distinct("at").alias("every"), templates.alias("some"))
    sizes = sizes.select("item_id", "all_exact", F.when(F.col("all_exact"), F.col("every")).otherwise(F.col("some")).alias("windows"))
    found = template_windows(as_bytes(docs), "doc_id", window_filter(asked), short).drop("size", "exact")
    pairs = found.join(asked, ["hash", "template"]).join(sizes, "item_id")
    slots = F.filter(F.arrays_zip(F.col("asked").alias("was"), F.col("slots").alias("now")), lambda s: s["was"] != s["now"])
    counts = (~F.col("exact") | F.col("all_exact")).alias("counts")
    lines = pairs.groupBy("doc_id", "item_id", "windows", (F.col("place") - F.col("at")).alias("shift")).agg(
        F.collect_set(F.struct("at", slots.alias("slots"), counts)).alias("held")
    )
    # One value, one replacement: of several new values, the one in most windows counts.
    # Windows with the others are left out; those without replaced values always count.
    every = lines.withColumn("every", F.flatten(F.col("held.slots")))
    ranked = every.withColumn(
        "ranked",
        F.transform(
            F.array_distinct("every"),
            lambda s: F.struct(s["was"].alias("was"), F.size(F.filter("every", lambda x: x == s)).alias("n"), s["now"].alias("now")),
        ),
    )
    beaten = F.filter("ranked", lambda s: F.exists("ranked", lambda o: (o["was"] == s["was"]) & (o > s)))
    odd = ranked.withColumn("odd", F.transform(beaten, lambda s: F.struct(s["was"].alias("was"), s["now"].alias("now"))))
    kept = odd.withColumn("held", F.filter("held", lambda h: ~F.arrays_overlap(h["slots"], F.col("odd"))))
    # What comes before a run may change the form of its first word, so 13 words in a row
    # have at least the windows of 12.
    same = F.array_sort(F.array_distinct(F.filter("held", lambda h: F.size(h["slots"]) == 0)["at"]))
    steps = COPIED - WINDOW
    runs = kept.withColumn("same", same).withColumn(
        "run", F.exists(F.transform("same", lambda x, i: F.coalesce(F.get("same", i + steps) - x == steps, F.lit(False))), lambda r: r)
    )
    counted = F.filter("held", lambda h: h["counts"])["at"]
    whole = runs.groupBy("doc_id", "item_id", "windows").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list(counted)))).alias("n"),
        F.max(F.size(F.array_distinct(F.flatten(F.col("held.slots"))))).alias("changed"),
        F.max("run").alias("copied"),
    )
    result = whole.select("doc_id", "item_id", (F.col("n") / F.col("windows")).alias("share"), "changed", "copied")
    return result.where((F.col("share") >= share) | F.col("copied"))


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items in a folder's documents."""
    return benchmark_leaks(read_documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))
