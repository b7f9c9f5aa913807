"""Score texts with a hierarchical Pitman-Yor language model.

Each word has a restaurant for the words that follow it. A table there serves one word, and
is itself a customer of the restaurant of all words, whose tables serve one word each. Their
words are spelled by a second restaurant per context of up to three preceding letters; a context
shares the parent of all contexts that agree on the more recent letters. Gibbs sweeps seat
the customers again, given the other levels, and predictive probabilities are averaged
over the later sweeps. So frequent pairs of words are known by their counts, other words
by how many words they follow, rare ones also by their spelling, and what the spelling leaves for all other words is the probability of a new one.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geosnap.llm.common import as_bytes, read_documents, slices
from geosnap.llm.quality import held_out
from geosnap.sources.tables import materialize

#: The token at the end of each text. White space keeps it apart from all words.
END = b"\n"
#: Words whose facts every task holds, and the pairs of them that are seated at once.
COMMON, COMMON_PAIRS = 300_000, 3_000_000
#: Sweeps over the pairs, each of which starts from the tables of the last.
PAIR_SWEEPS = 2
#: Gibbs sweeps, and the first sweep whose probabilities are averaged.
SWEEPS, BURN_IN = 4, 2
STRENGTH = 1.0
SPELLING_DISCOUNT = 0.5

DEPTH, CLASSES, SYMBOLS = 3, 32, 257
_STOP = 256
_WORD = (1 << 31) - 1
#: Tokens in a batch of texts, and of the training texts for each part in which pairs are counted.
PART_TOKENS = 3_000_000


def letter_classes() -> np.ndarray:
    """The class of each byte as context: letters, digits, marks and parts of UTF-8 characters."""
    classes = np.full(SYMBOLS, 28)
    classes[ord("a") : ord("z") + 1] = np.arange(1, 27)
    classes[ord("0") : ord("9") + 1] = 27
    classes[0x80:0xA0], classes[0xA0:0xC0], classes[0xC0:0x100] = 29, 30, 31
    return classes


_CLASS = letter_classes()


def spelled(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The cell (context, next symbol) of each letter and stop, and where each word begins."""
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.cumsum(sizes) - sizes
    symbols = np.full(int(sizes.sum()), _STOP, np.int64)
    letters = np.ones(len(symbols), bool)
    letters[starts + sizes - 1] = False
    symbols[letters] = np.frombuffer(b"".join(words), np.uint8)
    place = np.arange(len(symbols)) - np.repeat(starts, sizes)
    context = np.zeros(len(symbols), np.int64)
    for back in range(1, DEPTH + 1):
        before = np.zeros(len(symbols), np.int64)
        before[back:] = _CLASS[symbols[:-back]]
        context += np.where(place >= back, before, 0) * CLASSES ** (back - 1)
    return context * SYMBOLS + symbols, starts


def spelling_probability(words: list[bytes], table: np.ndarray) -> np.ndarray:
    """The probability that the spelling restaurants give each word, its stop included."""
    if not words:
        return np.empty(0)
    cells, starts = spelled(words)
    return np.exp(np.maximum(np.add.reduceat(np.log(table.ravel()[cells], dtype=np.float64), starts), -600))


def seat(customers: np.ndarray, opening: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Seat the customers of each dish by the Chinese restaurant process; returns the tables.

    ``opening`` is the weight of a new table. The first customer always opens one. Later
    ones come in blocks of a sixteenth of those seated, who share one probability.
    """
    tables = np.minimum(customers, 1)
    left, seated = np.flatnonzero(customers > 1), 1
    while len(left):
        block = np.minimum(max(1, seated // 16), customers[left] - seated)
        weight = opening[left]
        new = weight / (seated + (block - 1) / 2 - discount * tables[left] + weight)
        tables[left] += rng.binomial(block, np.clip(new, 0, 1))
        seated += max(1, seated // 16)
        left = left[customers[left] > seated]
    return tables


class Spelling:
    """The restaurants of all contexts: bounded tables of classes by letters, one per depth."""

    def __init__(self):
        self.tables = [np.full((CLASSES**level, SYMBOLS), 1 / SYMBOLS, np.float32) for level in range(DEPTH + 1)]
        self.opened = [np.zeros(CLASSES**level) for level in range(DEPTH + 1)]

    def sweep(self, cells: np.ndarray, customers: np.ndarray, rng: np.random.Generator) -> None:
        """Seat all customers anew, from the longest contexts to the shortest, and update."""
        seated = []
        for level in range(DEPTH, -1, -1):
            context, symbol = np.divmod(cells, SYMBOLS)
            parent = context % CLASSES ** max(0, level - 1)
            base = self.tables[level - 1][parent, symbol] if level else np.full(len(cells), 1 / SYMBOLS)
            opening = (STRENGTH + SPELLING_DISCOUNT * self.opened[level][context]) * base
            tables = seat(customers, opening, SPELLING_DISCOUNT, rng)
            self.opened[level] = np.bincount(context, weights=tables, minlength=CLASSES**level)
            seated.append((context, symbol, customers, tables))
            cells, inverse = np.unique(parent * SYMBOLS + symbol, return_inverse=True)
            customers = np.bincount(inverse, weights=tables, minlength=len(cells)).astype(np.int64)
        for level, (context, symbol, customers, tables) in enumerate(reversed(seated)):
            size = CLASSES**level
            parents = self.tables[level - 1][np.arange(size) % CLASSES ** (level - 1)] if level else np.float32(1 / SYMBOLS)
            total = STRENGTH + np.bincount(context, weights=customers, minlength=size)
            share = (STRENGTH + SPELLING_DISCOUNT * self.opened[level]) / total
            table = np.ones((size, SYMBOLS), np.float32) * share[:, None].astype(np.float32) * parents
            table[context, symbol] += ((customers - SPELLING_DISCOUNT * tables) / total[context]).astype(np.float32)
            self.tables[level] = table


def word_counts(texts: DataFrame) -> DataFrame:
    """``(word, n)``: how often each word, and the end token, occurs in ``texts(text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def held() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                counts.update(text.lower().split())
            counts[END] += batch.num_rows
            if len(counts) > 500_000:
                yield held()
                counts.clear()
        if counts:
            yield held()

    return texts.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def word_ids(texts: list[bytes], ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words of the texts, with an end after each text, and each text's tokens.

    A common word's id is its rank; those of other words are negative hashes.
    """
    words: list[bytes] = []
    ends = []
    for text in texts:
        words += text.lower().split()
        words.append(END)
        ends.append(len(words))
    ids = np.fromiter(map(ranks.get, words, repeat(-1)), np.int64, len(words))
    rare = np.flatnonzero(ids < 0)
    hashes = np.fromiter((xxhash.xxh64_intdigest(words[i], 42) for i in rare.tolist()), np.uint64, len(rare))
    ids[rare] = (hashes | np.uint64(1 << 63)).view(np.int64)
    return ids, np.diff(ends, prepend=0)


def firsts(ordered: np.ndarray) -> np.ndarray:
    """Where each distinct value of a sorted array begins."""
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)])


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    ordered = np.sort(values)
    return ordered[firsts(ordered)]


def numbered(ids: np.ndarray, rare: np.ndarray, common: int) -> np.ndarray:
    """Small numbers for word ids: the ranks of the common words, then places in the sorted ``rare``."""
    numbers, other = ids.copy(), np.flatnonzero(ids < 0)
    numbers[other] = common + np.searchsorted(rare, ids[other])
    return numbers


def with_last(words: np.ndarray) -> np.ndarray:
    """One number for each word and the word before it; an end comes before the first."""
    pairs = np.roll(words, 1)
    pairs <<= 31
    pairs |= words
    return pairs


def homes(u: np.ndarray, w: np.ndarray, rare: np.ndarray, common: int, parts: int) -> np.ndarray:
    """The part that counts each pair of numbered words, where ``rare`` has the parts of rare words.

    A rare word's pairs meet in its part. Others go by stretches of words, so that
    even the pairs of the most frequent word are spread.
    """
    home = (u + (w >> 15)) % parts
    for side in (u, w):
        other = np.flatnonzero(side >= common)
        home[other] = rare[side[other] - common]
    return home


def pack(*columns: np.ndarray) -> bytes:
    """Columns of longs in few bytes: steps from row to row, sorted by the weight of their bytes."""
    steps = np.concatenate([np.diff(c, prepend=np.int64(0)) for c in columns])
    steps = steps << 1 ^ steps >> 63  # so that small steps down have few bytes as well
    return pa.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def unpack(packed: bytes, rows: int, columns: int) -> np.ndarray:
    """The columns of ``pack``."""
    steps = np.frombuffer(pa.decompress(packed, rows * columns * 8, codec="zstd", asbytes=True), np.uint8)
    steps = np.ascontiguousarray(steps.reshape(8, -1).T).view(np.uint64).reshape(columns, rows)
    return ((steps >> np.uint64(1)).view(np.int64) ^ -(steps & np.uint64(1)).view(np.int64)).cumsum(axis=1)


def squeeze(numbers: np.ndarray) -> bytes:
    """Numbers below 2^31 in any order, in few bytes."""
    return pa.compress(numbers.astype(np.int32).view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def unsqueeze(packed: bytes, size: int) -> np.ndarray:
    """The numbers of ``squeeze``."""
    numbers = np.frombuffer(pa.decompress(packed, 4 * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(numbers.reshape(4, -1).T).view(np.int32).ravel().astype(np.int64)


def dealt(part: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
    """``(part, rows, packed)`` for each part that has rows, in their order."""
    order = np.argsort(part, kind="stable")
    starts = firsts(part[order])
    for p, rows in zip(part[order[starts]].tolist(), np.split(order, starts[1:])):
        if len(rows):
            yield p, len(rows), pack(*[c[rows] for c in columns])


def read_texts(texts: DataFrame, ranks: Broadcast, parts: int) -> DataFrame:
    """Batches of ``texts(row, doc_id, text, taught)`` as numbered words, and the pairs in them.

    A batch has one row with its texts: ``doc_ids``, their tokens ``sizes``, all words in
    ``packed`` and the parts of its rare words in ``rare``. For each part that counts some of
    its pairs it has a row with these, sorted and packed, and how often each is taught.
    """
    kind = texts.schema["doc_id"].dataType.simpleString()

    def rows(held: list[tuple]) -> pa.RecordBatch:
        row, doc_ids, ids, sizes, taught = zip(*held)
        held.clear()
        ids, sizes = np.concatenate(ids), np.concatenate(sizes)
        rare = distinct(ids[ids < 0])
        common = len(ranks.value)
        words = numbered(ids, rare, common)
        del ids
        pairs = with_last(words)
        pairs <<= 1
        pairs |= np.repeat(np.concatenate(taught), sizes)
        pairs.sort()
        tokens, words = len(words), squeeze(words)
        first = firsts(pairs >> 1)
        n, pairs = np.add.reduceat(pairs & 1, first), pairs[first] >> 1
        u, w = pairs >> 31, pairs & _WORD
        names = np.concatenate([np.arange(common), rare])
        part, size, packed = zip(*dealt(homes(u, w, rare % parts, common, parts), names[u], names[w], n))
        none = [None] * len(part)
        columns = {
            "batch": pa.array([row[0]] * (1 + len(part)), pa.int64()),
            "part": pa.array([None, *part], pa.int64()),
            "size": pa.array([tokens, *size], pa.int64()),
            "packed": pa.array([words, *packed], pa.binary()),
            "doc_ids": pa.array([pa.concat_arrays(doc_ids).to_pylist(), *none], pa.list_(doc_ids[0].type)),
            "sizes": pa.array([sizes.tolist(), *none], pa.list_(pa.int64())),
            "rare": pa.array([(rare % parts).astype(np.int32).tobytes(), *none], pa.binary()),
        }
        return pa.RecordBatch.from_pydict(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in slices(batches, 4_000_000):
            ids, sizes = word_ids(batch.column("text").to_pylist(), ranks.value)
            taught = batch.column("taught").to_numpy(zero_copy_only=False).astype(np.int64)
            held.append((batch.column("row")[0].as_py(), batch.column("doc_id"), ids, sizes, taught))
            if sum(len(h[2]) for h in held) >= PART_TOKENS:
                yield rows(held)
        if held:
            yield rows(held)

    return texts.mapInArrow(run, f"batch long, part long, size long, packed binary, doc_ids array<{kind}>, sizes array<long>, rare binary")


def add_pairs(asked: pa.Table, common: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The pairs of one part that all batches have, sorted.

    Returns the rare words, both words of each pair as numbers, how often the pair is
    taught, and the place of each pair of each batch.
    """
    u, w, n = np.concatenate([unpack(p, k, 3) for p, k in zip(asked["packed"].to_pylist(), asked["size"].to_pylist())], axis=1)
    rare = distinct(np.concatenate([u[u < 0], w[w < 0]]))
    pairs = numbered(u, rare, common) << 31 | numbered(w, rare, common)
    del u, w
    order = np.argsort(pairs)
    pairs = pairs[order]
    first = firsts(pairs)
    places = np.empty(len(order), np.int64)
    places[order] = np.repeat(np.arange(len(first)), np.diff(first, append=len(order)))
    return rare, pairs[first] >> 31, pairs[first] & _WORD, np.add.reduceat(n[order], first), places


def count_pairs(asked: DataFrame, common: int) -> DataFrame:
    """What each part knows of the taught pairs.

    Of common words, it has one row: ``once`` and ``twice`` (how many pairs, of any words, came so
    often), the pairs that came again in ``pairs``, and in ``words`` the number of different
    words after and before each word. Of rare words it has rows: ``(u, w, n)`` for pairs that
    came again and ``(id, opened, guests)`` for words.
    """
    empty = pa.schema(
        [(c, pa.int64()) for c in ("part", "once", "twice", "n_pairs", "n_words")]
        + [("pairs", pa.binary()), ("words", pa.binary())]
        + [(c, pa.int64()) for c in ("u", "w", "n", "id", "opened", "guests")]
    ).empty_table()

    def add(asked: pa.Table) -> pa.Table:
        rare, u, w, n, _ = add_pairs(asked, common)
        names = np.concatenate([np.arange(common), rare])
        opened, guests = (np.bincount(side[n > 0], minlength=len(names)) for side in (u, w))
        near, again = (u < common) & (w < common), n > 1
        met = np.flatnonzero(opened + guests)
        near_words, other = met[met < common], met[met >= common]
        pairs, far = np.flatnonzero(near & again), np.flatnonzero(~near & again)
        whole = {
            "part": asked["part"][:1], "once": [int((n == 1).sum())], "twice": [int((n == 2).sum())],
            "n_pairs": [len(pairs)], "pairs": [pack(u[pairs], w[pairs], n[pairs])],
            "n_words": [len(near_words)], "words": [pack(near_words, opened[near_words], guests[near_words])],
        }
        of_pairs = pa.table({"u": names[u[far]], "w": names[w[far]], "n": n[far]})
        of_words = pa.table({"id": names[other], "opened": opened[other], "guests": guests[other]})
        return pa.concat_tables([empty, pa.table(whole), of_pairs, of_words], promote_options="default")

    schema = "part long, once long, twice long, n_pairs long, n_words long, pairs binary, words binary"
    return asked.groupBy("part").applyInArrow(add, schema + ", u long, w long, n long, id long, opened long, guests long")


def seat_common(part: int, u: np.ndarray, w: np.ndarray, n: np.ndarray, state: tuple) -> np.ndarray:
    """The tables of one part's pairs of common words, the same ones for the same state."""
    sweep, discount, opened, guests, all_guests = state
    rng = np.random.default_rng([sweep, part])
    tables = np.empty(len(n), np.int64)
    for start in range(0, len(n), COMMON_PAIRS):
        some = slice(start, start + COMMON_PAIRS)
        opening = (STRENGTH + discount * opened[u[some]]) * guests[w[some]] / all_guests
        tables[some] = seat(n[some], opening, discount, rng)
    return tables


def _with_facts(pairs: DataFrame, side: str, facts: DataFrame) -> DataFrame:
    """Add what ``facts`` knows of the rare words in column ``side``."""
    rare = F.col(side) < 0
    return pairs.where(rare).join(facts, side).unionByName(pairs.where(~rare), allowMissingColumns=True)


def _tables(pairs: DataFrame, tables: Column) -> DataFrame:
    """``(id, opened, guests)``: tables in the restaurants of words, and those that serve them."""
    none = F.lit(0).cast("long")
    opened = pairs.select(F.col("u").alias("id"), tables.alias("opened"), none.alias("guests"))
    return opened.unionByName(pairs.select(F.col("w").alias("id"), none.alias("opened"), tables.alias("guests")))


def seat_pairs(counted: DataFrame, words: int) -> tuple[np.ndarray, DataFrame, DataFrame, Broadcast]:
    """Seat each word in the restaurant of the word before it.

    ``words`` is the number of common words. Returns the tables that these opened and those that serve them, the same of rare
    words as ``(id, opened, guests)``, the tables ``t`` of pairs ``(u, w)`` with a rare word that
    came again, and the state from which ``seat_common`` gives those of all other pairs.
    """
    spark = counted.sparkSession
    once, twice = (x or 0 for x in counted.agg(F.sum("once"), F.sum("twice")).first())
    discount = min(0.9, max(0.1, once / max(1, once + 2 * twice)))
    parts = counted.where("part is not null").select("part", "n_pairs", "pairs", "n_words", "words")
    several = counted.where("u is not null").select("u", "w", "n")
    state = None

    def sit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tables by common word: first one for each pair, later those that a sweep adds."""
        found = np.zeros((2, words), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                if state is None:
                    ids, *tables = unpack(row["words"], row["n_words"], 3)
                    found[:, ids] += tables
                else:
                    u, w, n = unpack(row["pairs"], row["n_pairs"], 3)
                    more = seat_common(row["part"], u, w, n, state.value) - 1
                    for k, side in enumerate((u, w)):
                        found[k] += np.bincount(side, more, words).astype(np.int64)
        met = np.flatnonzero(found.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(met), *map(pa.array, found[:, met])], ["id", "opened", "guests"])

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("id").agg(F.sum("opened").alias("opened"), F.sum("guests").alias("guests"))

    def of_common(rows: DataFrame) -> np.ndarray:
        rows, found = summed(rows).toArrow(), np.zeros((2, words), np.int64)
        found[:, rows["id"].to_numpy()] = rows["opened"].to_numpy(), rows["guests"].to_numpy()
        return found

    sums = "id long, opened long, guests long"
    # Every pair has one table at least; only those that came again can have more.
    least = common = of_common(parts.mapInArrow(sit, sums))
    least_rare = rare = materialize(summed(counted.where("id is not null").select("id", "opened", "guests")), "tables")
    seated = several.withColumn("t", F.lit(1).cast("long"))
    for sweep in range(PAIR_SWEEPS):
        all_guests = int(common[1].sum()) + (rare.agg(F.sum("guests")).first()[0] or 0) or 1
        state = spark.sparkContext.broadcast((sweep, discount, *common, all_guests))

        def run(batches: Iterator[pa.RecordBatch], state: Broadcast = state) -> Iterator[pa.RecordBatch]:
            sweep, discount, *common, all_guests = state.value
            for batch in batches:
                if batch.num_rows:
                    u, w, n = (batch.column(k).to_numpy() for k in "uwn")
                    opened, guests = (
                        np.where(side < 0, batch.column(k).fill_null(0).to_numpy(), known[np.maximum(side, 0)])
                        for side, k, known in zip((u, w), ("opened", "guests"), common)
                    )
                    rng = np.random.default_rng([sweep, *(int(x[0]) & 2**63 - 1 for x in (u, w))])
                    t = seat(n, (STRENGTH + discount * opened) * guests / all_guests, discount, rng)
                    yield pa.RecordBatch.from_arrays([*map(pa.array, (u, w, n, t))], ["u", "w", "n", "t"])

        known = _with_facts(several, "u", rare.select(F.col("id").alias("u"), "opened"))
        known = _with_facts(known, "w", rare.select(F.col("id").alias("w"), "guests"))
        seated = materialize(known.select("u", "w", "n", "opened", "guests").mapInArrow(run, "u long, w long, n long, t long"), "seated")
        more = _tables(seated.where("t > 1"), F.col("t") - 1)
        common = least + of_common(parts.mapInArrow(sit, sums).unionByName(more.where("id >= 0")))
        rare = materialize(summed(least_rare.unionByName(more.where("id < 0"))), "tables")
    return common, rare, seated.where("t > 1").select("u", "w", "t"), state


def _packed(table: np.ndarray) -> bytes:
    """A table of letters, compressed: contexts that never occurred repeat their parents."""
    return pa.compress(table.astype(np.float32).tobytes(), codec="zstd", asbytes=True)


def _unpacked(packed: bytes) -> np.ndarray:
    """The table of ``_packed``, of the longest contexts."""
    size = 4 * CLASSES**DEPTH * SYMBOLS
    return np.frombuffer(pa.decompress(packed, size, codec="zstd", asbytes=True), np.float32).reshape(-1, SYMBOLS)


def _seat_words(vocabulary: DataFrame, table: np.ndarray, base: float, discount: float, sweep: int) -> tuple[np.ndarray, np.ndarray]:
    """One sweep over all words: the spelling cells that their tables use, and how often."""
    shared = vocabulary.sparkSession.sparkContext.broadcast(_packed(table))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used, table = np.zeros(table_size, np.int64), _unpacked(shared.value)
        for batch in batches:
            words = batch.column("word").to_pylist()
            rng = np.random.default_rng([sweep, *words[0][:8]])
            tables = seat(batch.column("guests").to_numpy(), base * spelling_probability(words, table), discount, rng)
            cells, starts = spelled(words)
            np.add.at(used, cells, np.repeat(tables, np.diff(starts, append=len(cells))))
        cells = np.flatnonzero(used)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(used[cells])], ["cell", "n"])

    table_size = table.size
    rows = vocabulary.mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    shared.destroy()
    order = np.argsort(rows["cell"].to_numpy())
    return rows["cell"].to_numpy()[order], rows["n"].to_numpy()[order]


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Score every whole text with a model of the rows where ``training`` holds.

    A-Z are lower-cased; the tokens are the words and one end. Returns, per row,
    ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by smoothed word counts), ``score`` (by the model)
    and ``perplexity`` (by the model, per token). Both count all words that training lacks
    as one: a new word. A null or empty text is its end token.
    Without training rows all words are new.
    """
    spark = docs.sparkSession
    counted = materialize(word_counts(as_bytes(docs.where(training))), "words")
    total, distinct_words = counted.agg(F.sum("n"), F.count("n")).first()
    total = total or 0
    parts = 1 + total // PART_TOKENS
    common = counted.orderBy(F.desc("n"), "word").limit(COMMON).toArrow()
    ranks = spark.sparkContext.broadcast({w: i for i, w in enumerate(common["word"].to_pylist())})

    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text, F.coalesce(training, F.lit(False)).alias("taught"))
    read = materialize(read_texts(texts, ranks, parts), "texts")
    asked = read.where("part is not null").select("batch", "part", "size", "packed")
    tables, rare_tables, seated, state = seat_pairs(materialize(count_pairs(asked, len(common)), "pairs"), len(common))

    known = pa.table({"id": np.arange(len(common)), "opened": tables[0], "guests": tables[1]})
    known = known.append_column("word", common["word"]).append_column("n", common["n"])
    vocabulary = spark.createDataFrame(known, "id long, opened long, guests long, word binary, n long")
    if len(common) == COMMON:
        n, word = (F.lit(common[c][-1].as_py()) for c in ("n", "word"))
        rare = counted.where((F.col("n") < n) | (F.col("n") == n) & (F.col("word") > word))
        rare = rare.withColumn("id", F.xxhash64("word").bitwiseOR(F.lit(-(2**63))))
        vocabulary = vocabulary.unionByName(rare.join(rare_tables, "id"))
    vocabulary = materialize(vocabulary, "vocabulary")
    guests, once, twice = vocabulary.agg(
        F.sum("guests"), F.count(F.when(F.col("guests") == 1, 1)), F.count(F.when(F.col("guests") == 2, 1))
    ).first()
    discount = min(0.9, max(0.1, once / max(1, once + 2 * twice)))

    spelling, average, base = Spelling(), np.float32(0), STRENGTH + discount * distinct_words
    for sweep in range(SWEEPS if distinct_words else 0):
        cells, used = _seat_words(vocabulary, spelling.tables[DEPTH], base, discount, sweep)
        # Each table spells one word, and each word has one stop.
        base = STRENGTH + discount * int(used[cells % SYMBOLS == _STOP].sum())
        spelling.sweep(cells, used, np.random.default_rng(sweep))
        if sweep >= BURN_IN:
            average = average + spelling.tables[DEPTH] / np.float32(SWEEPS - BURN_IN)
    table = average if distinct_words else spelling.tables[DEPTH]
    table = spark.sparkContext.broadcast(_packed(table))

    smoothing, size = total + distinct_words + 1, (guests or 0) + STRENGTH

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The probabilities of the known words after any word, averaged over several seatings."""
        letters = _unpacked(table.value)
        for batch in batches:
            words, n = batch.column("word").to_pylist(), batch.column("guests").to_numpy()
            opening = base * spelling_probability(words, letters)
            rng = np.random.default_rng([SWEEPS, *words[0][:8]])
            tables = np.mean([seat(n, opening, discount, rng) for _ in range(SWEEPS - BURN_IN)], axis=0)
            chance = (n - discount * tables + opening) / size
            arrays = [*map(batch.column, ("id", "n", "opened")), pa.array(chance), pa.array(opening / base)]
            yield pa.RecordBatch.from_arrays(arrays, ["id", "n", "opened", "chance", "spelling"])

    weighed = materialize(vocabulary.mapInArrow(weigh, "id long, n long, opened long, chance double, spelling double"), "weighed")
    table.destroy()
    spent = weighed.agg(F.sum("spelling")).first()[0] or 0.0
    new_word = math.log10(base * max(1 - spent, 1e-9) / size)
    common = weighed.where("id >= 0").select("id", "n", "opened", "chance").toArrow()
    held = len(common)
    facts = np.zeros((3, held))
    facts[:, common["id"].to_numpy()] = [common[c].to_numpy() for c in ("n", "opened", "chance")]
    facts = spark.sparkContext.broadcast(facts)

    def reply(asked: pa.Table, known: pa.Table) -> pa.Table:
        """For each batch, the counts and tables of its pairs in one part, and facts of its rare words."""
        rare, u, w, n, places = add_pairs(asked, held)
        t = np.minimum(n, 1)
        near = np.flatnonzero((u < held) & (w < held) & (n > 1))
        t[near] = seat_common(asked["part"][0].as_py(), u[near], w[near], n[near], state.value)
        far = known.filter(pc.is_valid(known["t"]))
        pairs = [numbered(far[c].to_numpy(), rare, held) for c in "uw"]
        t[np.searchsorted(u << 31 | w, pairs[0] << 31 | pairs[1])] = far["t"].to_numpy()
        of_words, words = np.zeros((3, len(rare)), np.int64), known.filter(pc.is_valid(known["id"]))
        chance = words["chance"].to_numpy().astype(np.float32).view(np.int32)
        at = np.minimum(np.searchsorted(rare, words["id"].to_numpy()), max(0, len(rare) - 1))
        hit = rare[at] == words["id"].to_numpy() if len(rare) else np.zeros(0, bool)
        of_words[:, at[hit]] = words["n"].to_numpy()[hit], words["opened"].to_numpy()[hit], chance[hit]
        rows = []
        for mine in np.split(places, np.cumsum(asked["size"].to_numpy())[:-1]):
            met = distinct(w[mine][w[mine] >= held]) - held
            rows.append((len(mine), pack(n[mine], t[mine]), len(met), pack(*of_words[:, met])))
        return pa.table([asked["batch"], asked["part"], *map(pa.array, zip(*rows))], ["batch", "part", "size", "packed", "n_rare", "rare"])

    def add_up(batch: pa.Table) -> pa.Table:
        """Score the texts of one batch by what all parts replied."""
        own = batch.filter(pc.is_null(batch["part"])).to_pylist()[0]
        replies = batch.filter(pc.is_valid(batch["part"])).sort_by("part").to_pylist()
        words, sizes, rare = unsqueeze(own["packed"], own["size"]), np.array(own["sizes"]), np.frombuffer(own["rare"], np.int32)
        of_words = np.concatenate([facts.value, np.zeros((3, len(rare)))], axis=1)
        found = np.concatenate([unpack(r["rare"], r["n_rare"], 3) for r in replies], axis=1)
        order = held + np.argsort(rare, kind="stable")
        of_words[:, order] = found[0], found[1], found[2].astype(np.int32).view(np.float32)
        n, opened, chance = of_words
        # Each word of a text, its end included, also comes once before another. So what its own
        # restaurant leaves to that of all words counts with it; known pairs add to that.
        left, seen = STRENGTH + state.value[1] * opened, n > 0
        chance = np.where(seen, chance, 1)
        score = np.where(seen, np.log10(chance * left / (STRENGTH + n)), new_word)

        pairs = with_last(words)
        order = np.argsort(pairs)
        pairs = pairs[order]
        first = firsts(pairs)
        pairs = pairs[first]
        u, w = pairs >> 31, pairs & _WORD
        times = np.empty((2, len(first)), np.int64)
        times[:, np.argsort(homes(u, w, rare, held, parts), kind="stable")] = np.concatenate([unpack(r["packed"], r["size"], 2) for r in replies], axis=1)
        gain = np.log10(1 + (times[0] - state.value[1] * times[1]) / (left[u] * chance[w]))
        del pairs, u, w, times
        gains = np.empty(len(words))
        gains[order] = np.repeat(gain, np.diff(first, append=len(order)))
        starts = np.cumsum(sizes) - sizes
        gains = np.add.reduceat(gains, starts)
        known, base, score = (np.add.reduceat(x[words], starts) for x in (seen.astype(np.int64), np.log10((n + 1) / smoothing), score))
        sums = [known, base, score + gains]
        return pa.table([pa.array(own["doc_ids"], batch.schema.field("doc_ids").type.value_type), sizes, *sums], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    rare_words = weighed.where("id < 0").select(F.pmod("id", F.lit(parts)).alias("part"), "id", "n", "opened", "chance")
    rare_word = F.when(F.col("w") < 0, F.col("w")).otherwise(F.col("u"))
    rare_pairs = seated.select(F.pmod(rare_word, F.lit(parts)).alias("part"), "u", "w", "t")
    known = rare_words.unionByName(rare_pairs, allowMissingColumns=True)
    replies = asked.groupBy("part").cogroup(known.groupBy("part")).applyInArrow(
        reply, "batch long, part long, size long, packed binary, n_rare long, rare binary"
    )
    both = read.where("part is null").unionByName(replies, allowMissingColumns=True)
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = both.groupBy("batch").applyInArrow(add_up, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
    return scored.select(
        "doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score a folder's documents, learning from six sevenths of them."""
    docs = read_documents(spark, folder)
    out = held_out(F.col("doc_id"), 7)
    scored = score_texts(docs, ~out)
    return scored.select("doc_id", out.alias("held_out"), *scored.columns[1:])
