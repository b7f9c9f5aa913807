"""Stored silver and gold tables: where they live, how they are written and read.

Tables are Parquet folders under a root, ``{root}/{layer}/{name}``. On a cluster the root
is a shared folder; by default it is taken from the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints and written tables.

    This is ``spark.checkpoint.dir`` (or the context's checkpoint folder); without one,
    the session's table warehouse folder is used.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise ValueError("no shared folder: set spark.checkpoint.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point reliable checkpoints at the session's shared folder when it is configured."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(spark) + "/checkpoints")


def default_target(spark: SparkSession, landing_dir: str) -> str:
    """A table root for one landing folder, inside the session's shared folder."""
    tag = hashlib.md5(landing_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/geosnap/{tag}"


def table_path(root: str, layer: str, name: str) -> str:
    """Location of a stored table."""
    return f"{root.rstrip('/')}/{layer}/{name}"


def write_table(df: DataFrame, root: str, layer: str, name: str) -> str:
    """Replace a stored table with the rows of ``df``; returns its location."""
    path = table_path(root, layer, name)
    df.write.mode("overwrite").parquet(path)
    return path


def read_table(spark: SparkSession, root: str, layer: str, name: str, schema=None) -> DataFrame:
    """Read a stored table."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, layer, name))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster when it has fewer partitions than cores.

    A feed stored in a few large row groups yields a few tasks, and so does everything
    exploded from it; spreading the exploded rows lets later scans use every core. On
    inputs with many splits this does nothing.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def materialize(df: DataFrame, label: str = "work", spread_rows: bool = False, codec: str | None = None) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back.

    This cuts the lineage (a lost executor never recomputes what came before), runs the
    upstream plan exactly once, and gives the planner the true size of the result for
    its join choices. Each call writes a new folder under ``{shared}/geosnap-work``.
    With ``spread_rows`` the rows are first spread over the cluster (see ``spread``).
    ``codec`` compresses the files, by default the session's.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/geosnap-work/{label}-{uuid.uuid4().hex}"
    (spread(df) if spread_rows else df).write.parquet(path, compression=codec)
    return spark.read.parquet(path)
