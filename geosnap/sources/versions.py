"""Stored tables that change as a whole: readers see one complete version of all of them.

New rows are always written to new folders, which nobody reads yet. Publishing adds one
row to the store's log, in a file of its own, that names the folders of every table. So a
run that fails at any point leaves what readers see as it was, and repeating it is safe.
Folders that no version names any more stay until the store's owner clears them; readers
may still use them. One job at a time may publish to a store.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: The column by which tables written ``by_day`` are partitioned.
DAY = "snapshot_date"


class Store:
    """The tables under one root folder, each a list of folders named by the newest version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _newest(self) -> tuple[int, dict[str, list[str]]]:
        log = self.spark.read.schema("version long, tables map<string, array<string>>")
        try:
            log = log.parquet(f"{self.root}/_versions")
        except AnalysisException as exc:  # nothing has been published yet
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, {}
        version = log.agg(F.max("version")).first()[0]
        return (version, log.where(F.col("version") == version).first().tables) if version else (0, {})

    def pieces(self) -> dict[str, list[str]]:
        """The folders of each published table."""
        return self._newest()[1]

    def publish(self, changed: Mapping[str, Sequence[str]]) -> None:
        """Make these folders the new contents of their tables; other tables stay as they are."""
        version, tables = self._newest()
        row = (version + 1, tables | {name: list(pieces) for name, pieces in changed.items()})
        log = self.spark.createDataFrame([row], "version long, tables map<string, array<string>>")
        log.coalesce(1).write.mode("append").parquet(f"{self.root}/_versions")

    def write(self, df: DataFrame, name: str, by_day: str | None = None) -> list[str]:
        """Write rows to a new folder of a table, without publishing it; returns its piece.

        ``by_day`` names a time column. Rows of one day then lie in files of their own, and
        a day with many rows is split over several tasks.
        """
        piece = f"piece={uuid.uuid4().hex}"
        writer = df.write
        if by_day:
            dated = df.withColumn(DAY, F.to_date(by_day)).hint("rebalance", DAY)
            writer = dated.sortWithinPartitions(DAY, by_day).write.partitionBy(DAY)
        writer.parquet(f"{self.root}/{name}/{piece}")
        return [piece]

    def read(self, name: str, schema: StructType, pieces: Sequence[str] | None = None, days: bool = False) -> DataFrame:
        """The rows of a table's published pieces, or of those given; without any, no rows.

        With ``days`` the result also has the day column, and filters on it choose files.
        """
        pieces = self.pieces().get(name, []) if pieces is None else pieces
        columns = [*schema.fieldNames(), *([DAY] if days else [])]
        if not pieces:
            empty = self.spark.createDataFrame([], schema)
            return empty.withColumn(DAY, F.lit(None).cast("date")) if days else empty
        full = StructType([*schema.fields]).add(DAY, "date") if days else schema
        base = f"{self.root}/{name}"
        return self.spark.read.schema(full).option("basePath", base).parquet(*[f"{base}/{p}" for p in pieces]).select(*columns)


class Draft:
    """Changes to a store that nobody sees before ``publish`` makes all of them visible at once."""

    def __init__(self, store: Store):
        self.store = store
        self.pieces = store.pieces()
        self.changed: dict[str, list[str]] = {}

    def read(self, name: str, schema: StructType, days: bool = False) -> DataFrame:
        """A table as it would be after publishing."""
        return self.store.read(name, schema, self.pieces.get(name, []), days)

    def set(self, name: str, pieces: Sequence[str]) -> None:
        """Let a table consist of these pieces."""
        self.pieces[name] = self.changed[name] = list(pieces)

    def replace(self, name: str, df: DataFrame, by_day: str | None = None) -> None:
        """Let a table consist of these rows."""
        self.set(name, self.store.write(df, name, by_day))

    def append(self, name: str, df: DataFrame, by_day: str | None = None) -> None:
        """Add rows to a table."""
        self.set(name, [*self.pieces.get(name, []), *self.store.write(df, name, by_day)])

    def publish(self) -> None:
        if self.changed:
            self.store.publish(self.changed)


def compact_days(store: Store, name: str, schema: StructType, time: str) -> int:
    """Bring the rows of each day together that several runs have added; returns the days moved.

    Days that lie in one piece stay where they are. The table keeps its rows, and readers
    see either all old folders or all new ones.
    """
    pieces = store.pieces().get(name, [])
    if not pieces:
        return 0
    base = f"{store.root}/{name}"
    table = store.spark.read.schema(schema).option("basePath", base).parquet(*[f"{base}/{p}" for p in pieces])
    if DAY not in table.columns:
        return 0
    held: dict[str, set[str]] = {}  # one entry for each day, with the pieces that hold it
    for row in table.select("piece", F.col(DAY).cast("string").alias("day")).distinct().collect():
        held.setdefault(row.day or "__HIVE_DEFAULT_PARTITION__", set()).add(row.piece)
    moved = sorted(day for day, where in held.items() if len(where) > 1)
    if not moved:
        return 0
    folders = {p: [f"piece={p}/{DAY}={d}" for d, where in sorted(held.items()) if p in where] for p in set().union(*held.values())}
    scattered = [f for own in folders.values() for f in own if f.rpartition("=")[2] in moved]
    kept = [f for own in folders.values() for f in own if f.rpartition("=")[2] not in moved]
    store.publish({name: kept + store.write(store.read(name, schema, scattered), name, by_day=time)})
    return len(moved)
