"""Remove byte strings that occur more than once in a corpus, by sorting suffixes.

Sorting every suffix of a large corpus is out of reach, and needless: each window of
``SPAN`` bytes names an anchor, the smallest hash among its substrings of ``ANCHOR`` bytes,
and equal windows have equal anchors at equal places. So only text around anchors that
occur twice matters. Tasks sort the suffixes that start at anchors: prefix hashes and a
binary search give the common extension of two suffixes in a few steps, which is all that
a merge sort needs. Neighbours in that order show how far windows agree to the right, and
hashes of what precedes the anchor how far they agree to the left. An anchor with more
different text around it than a task can sort is settled window by window: their hashes are
counted, and the repeated ones joined back to their places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosnap.llm.common import as_bytes, read_documents, slices
from geosnap.llm.passages import _PLACE, tag
from geosnap.llm.sketch import contains, repeated_keys
from geosnap.sources.tables import materialize

SPAN, ANCHOR = 200, 100
#: Bytes of text around anchors that a task sorts at once.
SORTED = 3_000_000
#: Bytes of text that a task hashes at once; the arrays take some hundred times as much.
BATCH = 1_500_000
_INDEX = np.uint64((1 << 27) - 1)


class PrefixHashes:
    """Polynomial hashes of all substrings of ``data``, modulo 2**64, from its prefixes."""

    _powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __init__(self, data: np.ndarray, seed: int = 0):
        base = 0x9E3779B97F4A7C15 + 8 * seed
        known = self._powers.get(seed)
        if known is None or len(known[0]) <= len(data):
            size = max(1 << 20, len(data) + 1)
            known = tuple(np.full(size, b, np.uint64) for b in (base, pow(base, -1, 2**64)))
            for powers in known:
                powers[0] = 1
                np.cumprod(powers, out=powers)
            self._powers[seed] = known
        powers, self.inverse = known
        letters = np.random.default_rng(seed).integers(1, 2**63, 256, np.uint64)
        self.prefixes = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(letters[data] * powers[: len(data)], out=self.prefixes[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the substrings from ``starts`` to ``ends``."""
        return (self.prefixes[ends] - self.prefixes[starts]) * self.inverse[starts]


def anchors(texts: list[bytes], span: int, size: int) -> tuple[np.ndarray, ...]:
    """The anchors of a batch: text, key, place, and the first and last window that names it.

    Places count bytes from the start of the joined texts.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    n = len(data) - size + 1
    if len(data) < span:
        return (np.empty(0, np.int64), np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3)
    hashes = PrefixHashes(data)
    keys = (hashes.prefixes[size:] - hashes.prefixes[:n]) * hashes.inverse[:n]
    keys ^= keys >> np.uint64(29)
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> np.uint64(32)
    # The smallest key of each window, the leftmost of equal ones.
    least = (keys & ~_INDEX) | (np.arange(n, dtype=np.uint64) & _INDEX)
    wide, width = span - size + 1, 1
    while 2 * width <= wide:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < wide:
        least = np.minimum(least[: width - wide], least[wide - width :])
    owner = np.repeat(np.arange(len(texts)), lengths)
    windows = np.flatnonzero(owner[: len(least)] == owner[span - 1 :])
    named = (least[windows] & _INDEX).astype(np.int64)
    # Beyond 2**27 bytes the place is known but for whole turns of the index.
    named += (windows - named + int(_INDEX)) // (int(_INDEX) + 1) * (int(_INDEX) + 1)
    new = np.flatnonzero(np.append(True, (named[1:] != named[:-1]) | (owner[windows[1:]] != owner[windows[:-1]]))[: len(named)])
    last = np.append(new[1:], len(named)) - 1
    return owner[windows[new]], keys[named[new]], named[new], windows[new], windows[last[: len(new)]]


class Suffixes:
    """Texts around anchors with their keys, sorted by key and then by what follows the anchor."""

    def __init__(self, texts: list[bytes], before: np.ndarray, keys: np.ndarray, seed: int = 0):
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.hashes = PrefixHashes(self.data, seed)
        self.at = np.cumsum(lengths) - lengths + before
        self.room = lengths - before
        self.keys = keys
        self.order = self._sorted()

    def extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes the suffixes of ``a`` and ``b`` have in common, by binary search."""
        low, high = np.zeros(len(a), np.int64), np.minimum(self.room[a], self.room[b])
        x, y = self.at[a], self.at[b]
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.hashes.of(x, x + middle) == self.hashes.of(y, y + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def _before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether ``a`` sorts strictly before ``b``: by key, then suffix."""
        result = self.keys[a] < self.keys[b]
        close = np.flatnonzero(self.keys[a] == self.keys[b])
        a, b = a[close], b[close]
        same = self.extension(a, b)
        ends_a, ends_b = same >= self.room[a], same >= self.room[b]
        inside = len(self.data) - 1
        letter_a, letter_b = (self.data[np.minimum(self.at[s] + same, inside)] for s in (a, b))
        result[close] = np.where(ends_a | ends_b, ends_a & ~ends_b, letter_a < letter_b)
        return result

    def _sorted(self) -> np.ndarray:
        """Merge sort, all pairs of runs of a level at once; keys are in order beforehand."""
        order = np.argsort(self.keys, kind="stable")
        n, width = len(order), 1
        while width < n:
            index = np.arange(n)
            run = index // width
            # Only runs that share a key at their border need merging.
            border = np.arange(width, n, 2 * width)
            open_runs = np.zeros(n // width + 2, bool)
            open_runs[border // width] = self.keys[order[border - 1]] == self.keys[order[border]]
            moving = np.flatnonzero(open_runs[run | 1])
            if len(moving):
                own = run[moving]
                other = own ^ 1
                low = np.minimum(other * width, n)
                start, high = low.copy(), np.minimum(low + width, n)
                item, right = order[moving], own & 1 == 1
                while (searching := np.flatnonzero(low < high)).size:
                    middle = (low[searching] + high[searching]) // 2
                    there, here = order[middle], item[searching]
                    # Equal suffixes keep their order: those of the left run come first.
                    less = np.where(right[searching], ~self._before(here, there), self._before(there, here))
                    low[searching] = np.where(less, middle + 1, low[searching])
                    high[searching] = np.where(less, high[searching], middle)
                target = np.minimum(own, other) * width + (moving - own * width) + (low - start)
                merged = order.copy()
                merged[target] = item
                order = merged
            width *= 2
        return order

    def equal_bytes(self, a: np.ndarray, b: np.ndarray, back: np.ndarray, length: np.ndarray) -> bool:
        """Whether the bytes from ``back`` before each anchor on are the same for all pairs."""
        for i in range(0, len(a), 20_000):
            x, y, d, n = (v[i : i + 20_000] for v in (a, b, back, length))
            steps = np.arange(int(n.max(initial=0)))
            inside = steps < n[:, None]
            first, second = (np.minimum((self.at[s] - d)[:, None] + steps, len(self.data) - 1) for s in (x, y))
            if ((self.data[first] != self.data[second]) & inside).any():
                return False
        return True


def repeated_windows(texts: list[bytes], before: np.ndarray, keys: np.ndarray, span: int, seed: int = 0) -> np.ndarray:
    """For each text around an anchor, which of its windows another text has too.

    Column ``l`` stands for the window that starts ``l`` bytes before the anchor. Should
    hashes of different bytes agree, all is done again with other hashes.
    """
    suffixes = Suffixes(texts, before, keys, seed)
    order = suffixes.order
    common = suffixes.extension(order[:-1], order[1:])
    sound = suffixes.equal_bytes(order[:-1], order[1:], np.zeros(len(common), np.int64), common)
    new_key = keys[order[1:]] != keys[order[:-1]]
    most = int(before.max(initial=0))
    found = np.zeros((len(texts), most + 1), bool)
    partner, reach = np.arange(len(texts)), np.zeros(len(texts), np.int64)
    at, room, ahead = suffixes.at[order], suffixes.room[order], before[order]
    for left in range(most + 1):
        valid = np.flatnonzero((ahead >= left) & (room >= span - left))
        block = np.append(0, np.cumsum(new_key | (common < span - left)))[valid]
        lead = suffixes.hashes.of(at[valid] - left, at[valid])
        mixed = lead ^ (block.astype(np.uint64) * np.uint64(0x94D049BB133111EB))
        by = np.argsort(mixed, kind="stable")
        same = np.flatnonzero((mixed[by[1:]] == mixed[by[:-1]]) & (block[by[1:]] == block[by[:-1]]))
        a, b = order[valid[by[same]]], order[valid[by[same + 1]]]
        found[a, left] = found[b, left] = True
        partner[b], reach[b] = a, left
    if not sound or not suffixes.equal_bytes(np.arange(len(texts)), partner, reach, reach):
        return repeated_windows(texts, before, keys, span, seed + 1)
    return found


def settle(batches: Iterator[pa.RecordBatch], span: int, most: int) -> Iterator[pa.RecordBatch]:
    """Find the repeated strings among the texts of each key; rows arrive sorted by key.

    Rows without ``window`` are repeated. A key with over ``most`` bytes of text isn't held:
    each of its windows is passed on with its hash, to be counted elsewhere.
    """
    names = ["doc", "spot", "size"]

    def repeated(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        for batch in rows.select(names).to_batches():
            yield batch.append_column("window", pa.nulls(batch.num_rows, pa.binary()))

    held: pa.Table | None = None
    wide: int | None = None
    for batch in _ended(batches):
        if batch is not None:
            held = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
        if held is None or not held.num_rows:
            continue
        keys = held["key"].to_numpy()
        if keys[0] == wide or (keys[0] == keys[-1] and held["around"].nbytes >= most):
            wide = keys[0]
            cut = int(np.searchsorted(keys, wide, "right"))
            now, held, keys = held.slice(0, cut), held.slice(cut), keys[cut:]
            yield from repeated(now.filter(now["around"].is_null()))
            yield from _windows(now.filter(now["around"].is_valid()), span)
        if batch is None:
            cut = held.num_rows
        elif not held.num_rows or held["around"].nbytes < most:
            continue
        else:
            cut = int(np.searchsorted(keys, keys[-1]))  # the last key may go on
        if not cut:
            continue
        now, held = held.slice(0, cut), held.slice(cut)
        yield from repeated(now.filter(now["around"].is_null()))
        now = now.filter(now["around"].is_valid())
        keys = now["key"].to_numpy()
        # A key that came once has no partner.
        several = np.zeros(len(keys), bool)
        several[1:] = keys[1:] == keys[:-1]
        several[:-1] |= several[1:]
        now = now.filter(pa.array(several))
        if not now.num_rows:
            continue
        before = now["before"].to_numpy()
        found = repeated_windows(now["around"].to_pylist(), before, keys[several], span)
        # Runs of repeated windows, from the one that starts furthest before the anchor.
        edges = np.diff(np.pad(found[:, ::-1].astype(np.int8), ((0, 0), (1, 1))), axis=1)
        row, begin = np.nonzero(edges == 1)
        end = np.nonzero(edges == -1)[1]
        ahead = found.shape[1] - 1 - begin
        spot = now["spot"].to_numpy()[row] + before[row] - ahead
        yield from repeated(pa.table([pa.array(now["doc"].to_numpy()[row]), pa.array(spot), pa.array(end - begin - 1 + span)], names))


def _windows(rows: pa.Table, span: int) -> Iterator[pa.RecordBatch]:
    """Every window of the texts around anchors, with its place and a hash of 128 bits."""
    for part in rows.to_batches(max_chunksize=2000):
        texts = part.column("around").to_pylist()
        sizes = np.fromiter(map(len, texts), np.int64, len(texts)) - span + 1
        hashes = [xxhash.xxh3_128_digest(t[i : i + span]) for t, n in zip(texts, sizes.tolist()) for i in range(n)]
        row = np.repeat(np.arange(len(texts)), sizes)
        spot = part.column("spot").to_numpy()[row] + np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        columns = [part.column("doc").take(pa.array(row)), pa.array(spot), pa.array(np.full(len(row), span)), pa.array(hashes, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc", "spot", "size", "window"])


def _repeated_spans(texts: DataFrame, span: int, size: int) -> DataFrame:
    """``(doc, spots, sizes)``: where repeated strings lie in each document."""
    maybe = repeated_keys(texts, lambda batch: anchors(batch, span, size)[1], BATCH)
    shared = texts.sparkSession.sparkContext.broadcast(maybe)

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Text around each anchor that may be repeated; texts equal in this batch go once.

        Their other copies are settled and go without text, under a key of their own.
        """
        for batch in slices(batches, BATCH):
            parts = batch.column("text").to_pylist()
            owner, keys, place, first, last = anchors(parts, span, size)
            hit = contains(shared.value, keys) if len(keys) else np.empty(0, bool)
            owner, keys, place, first, last = (x[hit] for x in (owner, keys, place, first, last))
            whole = b"".join(parts)
            around = [whole[a : b + span] for a, b in zip(first.tolist(), last.tolist())]
            counts: dict[bytes, int] = {}
            for t in around:
                counts[t] = counts.get(t, 0) + 1
            starts = np.cumsum([0, *map(len, parts)])
            tags = np.array([tag(t) for t in parts], np.int64)
            spot = tags[owner] + first - starts[owner]
            doc = batch.column("doc").to_numpy()[owner]
            copies = np.array([counts[t] > 1 for t in around], bool)
            lone = np.flatnonzero(copies)
            seen: set[bytes] = set()
            keep = [i for i, t in enumerate(around) if not (t in seen or seen.add(t))]
            rows = np.append(keep, lone).astype(np.int64)
            key = np.append(keys[keep], (spot + doc)[lone].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(key.astype(np.uint64).view(np.int64)), pa.array([around[i] for i in keep] + [None] * len(lone), pa.binary()),
                    pa.array((place - first)[rows]), pa.array(doc[rows]), pa.array(spot[rows]), pa.array((last - first + span)[rows]),
                ],
                ["key", "around", "before", "doc", "spot", "size"],
            )

    found = texts.mapInArrow(surroundings, "key long, around binary, before long, doc long, spot long, size long")
    most = SORTED

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return settle(batches, span, most)

    sorted_rows = found.repartition("key").sortWithinPartitions("key")
    settled = materialize(sorted_rows.mapInArrow(compare, "doc long, spot long, size long, window binary"), "repeats")
    windows = settled.where("window is not null")
    again = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    spans = settled.where("window is null").drop("window").unionByName(windows.join(again, "window").drop("window"))
    return spans.groupBy("doc").agg(F.collect_list(F.struct("spot", "size")).alias("spans"))


def _ended(items: Iterator) -> Iterator:
    """The items, then None."""
    yield from items
    yield None


def remove_repeats(docs: DataFrame, span: int = SPAN, size: int = ANCHOR) -> DataFrame:
    """Remove every byte in a string of ``span`` bytes that also starts anywhere else.

    All copies go, also those in the same document, and strings are judged on the texts as
    given. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed
    bytes) and ``kept`` (the other bytes) for each row. A null text is empty. Rows that
    share a ``doc_id`` or repeat a row count as separate texts.
    """
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(int(np.iinfo(np.int64).max)))
    texts = as_bytes(docs).select("doc_id", doc.alias("doc"), "text")
    spans = _repeated_spans(texts.select("doc", "text"), span, size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, kept = [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans")):
                edge = np.zeros(len(text) + 1, np.int64)
                if spans.is_valid:
                    spot, sizes = (spans.values.field(k).to_numpy() for k in range(2))
                    own = spot >> _PLACE == tag(text) >> _PLACE
                    at = spot[own] & ((1 << _PLACE) - 1)
                    np.add.at(edge, at, 1)
                    np.add.at(edge, at + sizes[own], -1)
                gone = np.cumsum(edge[:-1]) > 0
                removed = int(gone.sum())
                rows.append((len(text), removed, int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))))
                kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes() if removed else text)
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    joined = texts.join(spans, "doc", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def document_remains(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of a folder's documents without repeated strings of 200 bytes."""
    left = remove_repeats(read_documents(spark, folder))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
