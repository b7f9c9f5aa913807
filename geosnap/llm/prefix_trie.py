"""The trie of turns that conversations start with in common, for sharing their work.

Conversations are sorted by their turns, so those that start alike lie next to each other.
Tasks take stretches of that order and note how many first turns each conversation shares
with the one before it. A sparse table of these lengths tells the least of any range at once.
With it each prefix searches for the ends of its own interval of members, left and right,
by halving steps. Few intervals reach the end of a stretch; only these are put together
across tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geosnap.sources.tables import materialize

#: Turns that a stretch holds at most, unless a single conversation has more.
TURNS = 1_000_000

_PARTIAL = (
    "part int, stretch int, node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long,"
    " n_children long, n_leaves long, saved_tokens long, ends_sha256 string, ends string,"
    " head array<binary>, tail array<binary>, head_bytes array<long>"
)
_COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODE = ["conv_id", "depth", "parent_conv_id", *_COUNTS, "ends_sha256"]


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """One row for each conversation: ``conv_id``, ``keys`` and ``sizes`` of its turns in order.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``. A key is a digest of role and text, a
    size the text's length in UTF-8 bytes; a null role or text is empty. Turns without a
    number come first, and those of equal number follow each other by role, then by key.
    Rows without a ``conv_id`` are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(
        F.col("turn").isNotNull().alias("numbered"),
        F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"),
        role.alias("role"),
        F.unhex(F.md5(F.concat(F.md5(role), text))).alias("key"),
        F.octet_length(text).cast("long").alias("size"),
    )
    rows = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    turns = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return turns.select("conv_id", F.col("turns.key").alias("keys"), F.col("turns.size").alias("sizes"))


def _shared_turns(keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many first turns each conversation shares with the one before it; -1 for the first."""
    sizes = np.diff(starts)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(keys)) - starts[owner]
    before = np.maximum(owner - 1, 0)
    same = (owner > 0) & (at < sizes[before])
    same[same] = (keys[same] == keys[(starts[before] + at)[same]]).all(axis=1)
    shared = sizes.copy()
    np.minimum.at(shared, owner[~same], at[~same])
    shared[:1] = -1
    return shared


class RangeMinimum:
    """A sparse table: the least value of each range whose length is a power of two."""

    def __init__(self, values: np.ndarray, beyond: int):
        self.levels = [values]
        while 2 ** len(self.levels) <= len(values):
            last, half = self.levels[-1], 2 ** (len(self.levels) - 1)
            shifted = np.append(last[half:], np.full(half, beyond, values.dtype))
            self.levels.append(np.minimum(last, shifted))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The least value of each range, both ends included."""
        out = np.empty(len(first), self.levels[0].dtype)
        level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
        for k in np.unique(level):
            own = level == k
            ends = self.levels[k][first[own]], self.levels[k][last[own] - 2**k + 1]
            out[own] = np.minimum(*ends)
        return out

    def leftmost(self, at: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """How far left of ``at`` all neighbours share ``depth`` turns."""
        at = at.copy()
        for k, level in reversed(list(enumerate(self.levels))):
            at -= np.where(level[np.maximum(at - 2**k + 1, 0)] >= depth, 2**k, 0)
        return at

    def rightmost(self, at: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """How far right of ``at`` all neighbours share ``depth`` turns."""
        at = at.copy()
        for k, level in reversed(list(enumerate(self.levels))):
            at += np.where(level[at + 1] >= depth, 2**k, 0)
        return at


def _path(keys: np.ndarray) -> list[bytes]:
    """Names of all prefixes of a conversation, from the empty one on."""
    path = [hashlib.md5().digest()]
    for key in keys:
        path.append(hashlib.md5(path[-1] + key.tobytes()).digest())
    return path


def _stretch(ids: np.ndarray, keys: np.ndarray, sizes: np.ndarray, starts: np.ndarray) -> dict[str, object]:
    """All prefixes of neighbouring conversations, sorted so that longer ones come first."""
    n = len(ids)
    turns = np.diff(starts)
    shared = _shared_turns(keys, starts)
    table = RangeMinimum(np.append(shared, -1), -1)
    # Each prefix is looked at where it first occurs.
    fresh = turns - shared
    base = np.cumsum(fresh) - fresh
    row = np.repeat(np.arange(n), fresh)
    depth = np.arange(len(row)) - base[row] + shared[row] + 1
    left, right = table.leftmost(row, depth), table.rightmost(row, depth)
    above = table.leftmost(row, np.maximum(depth - 1, 0))
    parent = np.where(depth > 0, base[above] + depth - 2 - shared[above], -1)

    bytes_before = np.append(0, np.cumsum(sizes))
    repeated = np.cumsum(bytes_before[starts[:-1] + np.maximum(shared, 0)] - bytes_before[starts[:-1]])
    outside = bytes_before[starts[left] + np.maximum(depth - 1, 0)] - bytes_before[starts[left]]
    leaves = np.append(0, np.cumsum(shared < turns))
    conv_id = RangeMinimum(ids, np.iinfo(np.int64).max).least(left, right)

    # Conversations that end at a prefix are the last ones of its interval, by rising id.
    new = np.append(True, (shared[1:] != turns[1:]) | (turns[1:] != turns[:-1]))[:n]
    first = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    ends: list[str | None] = [""] * len(row)
    digests: list[str | None] = [hashlib.sha256().hexdigest()] * len(row)
    names = ids.astype(str).tolist()
    for node in np.flatnonzero(turns[right] == depth).tolist():
        last = int(right[node])
        ends[node] = ",".join(names[first[last] : last + 1])
        digests[node] = hashlib.sha256(ends[node].encode()).hexdigest()

    head, tail = _path(keys[: starts[1]]), _path(keys[starts[-2] :])
    node: list[bytes | None] = [None] * len(row)
    open_ended = (left == 0) | (right == n - 1)
    for i in np.flatnonzero(open_ended).tolist():
        node[i] = (head if left[i] == 0 else tail)[depth[i]]
    named = open_ended[parent] & (depth > 0)
    return {
        "node": node,
        "parent": [node[p] if x else None for p, x in zip(parent.tolist(), named.tolist())],
        "conv_id": conv_id,
        "depth": depth,
        "parent_conv_id": pa.array(conv_id[parent], mask=named | (depth == 0)),
        "n_convs": right - left + 1,
        "n_children": np.bincount(parent[depth > 0], minlength=len(row)),
        "n_leaves": leaves[right + 1] - leaves[left],
        "saved_tokens": repeated[right] - repeated[left] - (right - left) * outside,
        "ends_sha256": [None if x else d for d, x in zip(digests, open_ended.tolist())],
        "ends": [e if x else None for e, x in zip(ends, open_ended.tolist())],
    } | {"head": head, "tail": tail, "head_bytes": bytes_before[: starts[1] + 1].tolist()}


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``TURNS`` turns."""
    for batch in batches:
        turns = np.cumsum(batch.column("keys").value_lengths().to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            held = turns[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(turns, held + TURNS, "right")))
            yield batch.slice(start, end - start)
            start = end


def _partial_nodes(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    part = TaskContext.get().partitionId()
    for k, batch in zip(count(), _stretches(batches)):
        lists = batch.column("keys")
        keys = np.frombuffer(b"".join(lists.flatten().to_pylist()), "<u8").reshape(-1, 2)
        starts = np.append(0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))).astype(np.int64)
        sizes = batch.column("sizes").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        found = _stretch(batch.column("conv_id").to_numpy(), keys, sizes, starts)
        # The stretch's first and last conversation go along in a row of their own.
        seam = {name: [found.pop(name)] for name in ("head", "tail", "head_bytes")}
        for columns in (found, seam):
            n = len(next(iter(columns.values())))
            columns |= {"part": [part] * n, "stretch": [k] * n}
            arrays = [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema]
            yield pa.RecordBatch.from_arrays(arrays, schema=schema)


def _seams(partial: DataFrame) -> DataFrame:
    """What prefixes shared by the end of one stretch and the start of the next must correct.

    There is one row for each stretch of some thousand conversations, so that their order
    can be found in one task.
    """
    order = Window.orderBy("part", "stretch")
    ends = partial.where("head is not null").select("head", "head_bytes", F.lag("tail").over(order).alias("before"))
    common = F.size(F.filter(F.zip_with("head", "before", lambda a, b: a.eqNullSafe(b)), lambda x: x))
    paths = ends.where("before is not null").withColumn("common", common)
    nodes = paths.select("*", F.posexplode(F.slice("head", F.lit(1), F.col("common"))).alias("depth", "node"))
    again = F.when(F.size("head") == F.col("common"), -1).otherwise(0)
    saved = F.get("head_bytes", F.col("common") - 1) - F.get("head_bytes", F.greatest(F.col("depth") - 1, F.lit(0)))
    return nodes.select(
        "node",
        F.when(F.col("depth") < F.col("common") - 1, -1).otherwise(0).alias("n_children"),
        again.alias("n_leaves"),
        saved.alias("saved_tokens"),
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's joined pieces, which arrive one after the other."""
    node, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    for batch in batches:
        for own, piece in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
            if own != node:
                if digest is not None:
                    yield row()
                node, digest = own, hashlib.sha256(piece.encode())
            else:
                digest.update(b"," + piece.encode())
    if digest is not None:
        yield row()


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    Takes rows of ``turn_sequences``, each ``conv_id`` once; a conversation may have no
    turns. A prefix is named by ``conv_id``, its smallest member, and ``depth``, its number of
    turns. ``parent_conv_id`` is that of the prefix one turn shorter, null for the empty one.
    ``n_convs`` counts the members, ``n_children`` the prefixes one turn longer, and
    ``n_leaves`` those of the subtree that nothing continues. ``saved_tokens`` adds up the bytes
    of last texts that all but one member needn't process again, over the subtree.
    ``ends_sha256`` is a digest of the ids of conversations that end here, in rising order and
    joined by commas. Without conversations there are no rows.

    A conversation travels as one row of 24 bytes for each turn. Any number of them may be
    equal or share their first turns.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = to_arrow_schema(StructType.fromDDL(_PARTIAL))
    order = [F.col("keys").desc(), F.col("conv_id")]
    rows = sequences.select("conv_id", "keys", "sizes").repartitionByRange(*order).sortWithinPartitions(*order)
    partial = materialize(rows.mapInArrow(lambda batches: _partial_nodes(batches, schema), _PARTIAL), "prefixes")

    closed = partial.where("node is null and head is null")
    pieces = partial.where("node is not null")
    ends = pieces.where("ends <> ''").select("node", "part", "stretch", "ends")
    ends = ends.repartition("node").sortWithinPartitions("node", "part", "stretch").drop("part", "stretch")
    digests = ends.mapInArrow(_digests, "node binary, ends_sha256 string")
    summed = pieces.unionByName(_seams(partial), allowMissingColumns=True).groupBy("node").agg(
        F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        *[F.sum(c).alias(c) for c in _COUNTS],
    )
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    joined = summed.join(digests, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nothing))
    joined = materialize(joined, "open-prefixes")

    parents = joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = closed.where("parent is not null").drop("parent_conv_id").select("parent", *[c for c in _NODE if c != "parent_conv_id"])
    below = below.unionByName(joined.drop("node")).join(parents, "parent", "left")
    return closed.where("parent is null").select(*_NODE).unionByName(below.select(*_NODE))
