"""Keep all stored tables up to date with the landing rows added since the last run.

Only new landing files are read. Taxi positions, snapshot metadata, reported counts and
quarantined rows are appended; place tables are rewritten when a register has a new current
dump, and the location counts when that or the newest snapshot has changed. Everything a run
writes becomes visible at once, together with the record of what it has processed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosnap.operators.quality import run_checks
from geosnap.operators.snapshots import dump_order_key
from geosnap.plans import gold, silver
from geosnap.plans.checks import ALL_CHECKS
from geosnap.plans.monitoring import with_reason
from geosnap.plans.refresh import LAYER, SCHEMAS, RefreshResult, place_plans
from geosnap.schemas import CURRENT_DUMPS, ENVELOPE, PROCESSED_ROWS, QUARANTINE, TAXI_AVAILABILITY
from geosnap.sources.landing import LANDING_TABLES, PLACE_TABLES, TAXI, read_landing
from geosnap.sources.tables import ensure_checkpoint_dir, materialize
from geosnap.sources.versions import DAY, Draft, Store
from geosnap.streaming.jobs import advance_places

def _row_digest() -> F.Column:
    present = [F.col(c).isNotNull() for c in ENVELOPE.fieldNames()]
    halves = [F.xxhash64(F.lit(seed), *present, *ENVELOPE.fieldNames()) for seed in (1, 2)]
    return F.unhex(F.concat(*[F.lpad(F.hex(h), 16, "0") for h in halves]))


def unprocessed_rows(landing: DataFrame, ledger: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame] | None:
    """Landing rows that the ledger doesn't have, their ledger rows, and the ledger rows to keep.

    Files known by path, size and time of change aren't read again. Rows of other files are new,
    except for as many copies of a row as known files held that are gone: those have been moved,
    for instance by merging small files. Returns None if there is no new file.
    """
    meta = F.col("_metadata")
    name = F.concat_ws("|", meta["file_path"], meta["file_size"].cast("string"), meta["file_modification_time"].cast("long").cast("string"))
    files = landing.select(meta["file_path"].alias("path"), name.alias("file")).distinct()
    # The scan needs the names of new files; those of processed ones stay in Spark.
    paths = [r.path for r in files.join(ledger, "file", "left_anti").collect()]
    if not paths:
        return None
    rows = landing.where(meta["file_path"].isin(paths)).withColumns({"file": name, "digest": _row_digest()})
    added = rows.groupBy("file", "digest").agg(F.count(F.lit(1)).alias("copies"))
    gone = ledger.join(files, "file", "left_anti")
    if gone.isEmpty():
        return rows.select(*ENVELOPE.fieldNames()), added, ledger

    seen = gone.groupBy("digest").agg(F.sum("copies").alias("seen"))
    moved = materialize(added.groupBy("digest").agg(F.sum("copies").alias("copies")).join(seen, "digest"), "moved-rows")
    unseen = rows.join(moved, "digest", "left_anti").select(*ENVELOPE.fieldNames())
    more = rows.dropDuplicates(["digest"]).join(moved.where("copies > seen"), "digest")
    more = more.withColumn("_again", F.explode(F.sequence(F.lit(1), F.col("copies") - F.col("seen"))))
    # Rows of which fewer came back stay on record, in case the rest follows.
    missing = seen.join(moved.select("digest", "copies"), "digest", "left")
    left = F.col("seen") - F.coalesce("copies", F.lit(0))
    kept = missing.select(F.lit("moved").alias("file"), "digest", left.alias("copies")).where("copies > 0")
    kept = kept.unionByName(ledger.join(files, "file", "left_semi").select("file", "digest", "copies"))
    return unseen.unionByName(more.select(*ENVELOPE.fieldNames())), added, kept


def _dump_summary(dumps: DataFrame) -> set[tuple]:
    """Which dump of each register is current, and its number of landing rows."""
    return {tuple(r) for r in dumps.groupBy("source").agg(F.max(dump_order_key("retrieved_at")), F.count("*")).collect()}


def _process_taxis(run: Draft, arrived: DataFrame) -> tuple[DataFrame, bool]:
    """Append new polls to the taxi tables; returns them, and whether the newest snapshot changed."""
    polls = materialize(silver.with_poll_fields(with_reason(arrived, TAXI)), "polls")
    usable = polls.where("reason is null")
    newest = usable.agg(F.max("timestamp_sgt")).first()[0]
    before = _newest_time(run)
    run.append("taxi_availability", silver.poll_positions(usable), by_day="timestamp_sgt")
    metadata = usable.select(*SCHEMAS["taxi_availability_metadata"].fieldNames())
    run.append("taxi_availability_metadata", metadata)
    run.append("taxi_counts", gold.taxi_counts(metadata))
    return polls, newest is not None and (before is None or newest >= before)


def _newest_time(run: Draft):
    """The newest snapshot time among stored positions, from the files of the newest day."""
    positions = run.read("taxi_availability", TAXI_AVAILABILITY, days=True)
    day = positions.select(DAY).distinct().agg(F.max(DAY)).first()[0]
    return None if day is None else positions.where(F.col(DAY) == day).agg(F.max("timestamp_sgt")).first()[0]


def _process_places(run: Draft, arrived: DataFrame) -> bool:
    """Rewrite the place tables if a register has a new current dump; returns whether it has."""
    before = run.read("current_dumps", CURRENT_DUMPS)
    dumps = materialize(advance_places(before, arrived.select(*CURRENT_DUMPS.fieldNames())), "current-dumps")
    if "all_locations" in run.pieces and _dump_summary(before) == _dump_summary(dumps):
        return False
    run.replace("current_dumps", dumps)
    raws = {s: dumps.where(F.col("source") == s).drop("source") for s in PLACE_TABLES}
    plans = place_plans({TAXI: run.store.spark.createDataFrame([], ENVELOPE), **raws})
    proximity = plans.pop("tourist_attractions_proximity")
    for name, df in plans.items():
        run.replace(name, df.select(*SCHEMAS[name].fieldNames()))
    proximity = gold.tourist_attractions_proximity(run.read("all_locations", SCHEMAS["all_locations"]))
    run.replace("tourist_attractions_proximity", proximity.select(*SCHEMAS["tourist_attractions_proximity"].fieldNames()))
    return True


def _update_location_counts(run: Draft) -> None:
    """Count taxis around all places anew, reading only the newest day of the positions."""
    newest = _newest_time(run)
    positions = run.read("taxi_availability", TAXI_AVAILABILITY, days=True)
    at_newest = positions.where((F.col(DAY) == F.to_date(F.lit(newest))) & (F.col("timestamp_sgt") == F.lit(newest))).drop(DAY)
    counts = gold.taxi_counts_by_location(run.read("all_locations", SCHEMAS["all_locations"]), at_newest)
    run.replace("taxi_counts_by_location", counts.select(*SCHEMAS["taxi_counts_by_location"].fieldNames()))


def incremental_refresh(spark: SparkSession, landing_dir: str, target: str) -> RefreshResult:
    """Process the landing rows added since the last run into all tables of a store.

    Unusable rows go to the ``quarantine`` table with their reason. The nine other tables end up
    as a full refresh would write them from the usable rows. Each landing row counts once, and
    identical rows each count. A run without new rows writes nothing, and one that failed can be
    repeated. Returns the rows each table holds, and the graded checks.
    """
    ensure_checkpoint_dir(spark)
    run = Draft(Store(spark, target))
    ledger = run.read("processed_rows", PROCESSED_ROWS)
    arrived, added, kept, moved = {}, [], [], False
    for source in LANDING_TABLES:
        known = ledger.where(F.col("source_table") == source).drop("source_table")
        found = unprocessed_rows(read_landing(spark, landing_dir, source), known)
        if found is not None:
            arrived[source] = found[0]
            added.append(found[1].withColumn("source_table", F.lit(source)))
        moved |= found is not None and found[2] is not known
        kept.append((known if found is None else found[2]).withColumn("source_table", F.lit(source)))

    if arrived or "taxi_availability" not in run.pieces:
        no_rows = spark.createDataFrame([], ENVELOPE)
        polls, newer = _process_taxis(run, arrived.get(TAXI, no_rows))
        dumps = [with_reason(df, s).withColumn("source", F.lit(s)) for s, df in arrived.items() if s != TAXI]
        places = materialize(reduce(DataFrame.unionByName, dumps), "dumps") if dumps else with_reason(no_rows, "").withColumn("source", F.lit(""))
        if _process_places(run, places.where("reason is null")) or newer:
            _update_location_counts(run)
        columns = [c for c in QUARANTINE.fieldNames() if c != "source_table"]
        unusable = polls.select(F.lit(TAXI).alias("source_table"), *columns)
        unusable = unusable.unionByName(places.select(F.col("source").alias("source_table"), *columns))
        run.append("quarantine", unusable.where("reason is not null"))
        if added:
            record = reduce(DataFrame.unionByName, added + (kept if moved else [])).select(*PROCESSED_ROWS.fieldNames())
            (run.replace if moved else run.append)("processed_rows", record)
        run.publish()
    return _result(run)


def append_new_positions(spark: SparkSession, landing_dir: str, target: str) -> DataFrame:
    """Add the positions of taxi landing rows not processed before; returns the stored table.

    This keeps only ``taxi_availability`` current, from all polls, unusable ones included. It
    shares its record of processed rows with ``incremental_refresh``, so a store belongs to one
    of the two.
    """
    ensure_checkpoint_dir(spark)
    run = Draft(Store(spark, target))
    known = run.read("processed_rows", PROCESSED_ROWS).drop("source_table")
    found = unprocessed_rows(read_landing(spark, landing_dir, TAXI), known)
    if found is not None:
        rows, added, kept = found
        run.append("taxi_availability", silver.taxi_availability(rows), by_day="timestamp_sgt")
        record = added if kept is known else added.unionByName(kept)
        record = record.withColumn("source_table", F.lit(TAXI)).select(*PROCESSED_ROWS.fieldNames())
        (run.append if kept is known else run.replace)("processed_rows", record)
        run.publish()
    return run.read("taxi_availability", TAXI_AVAILABILITY)


def _result(run: Draft) -> RefreshResult:
    spark = run.store.spark
    stored = {name: run.read(name, schema) for name, schema in SCHEMAS.items()}
    tables = {**stored, "quarantine": run.read("quarantine", QUARANTINE)}
    rows = [(LAYER.get(name, "quarantine"), name, df.count()) for name, df in tables.items()]
    counts = spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")
    return RefreshResult(counts, run_checks(stored, ALL_CHECKS))
