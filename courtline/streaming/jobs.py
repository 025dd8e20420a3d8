"""Structured Streaming jobs over a message log (a Kafka topic or its Parquet copy).

Every job reads from the earliest offset with a checkpoint, writes each
micro-batch into a folder named by its batch id (a re-run batch overwrites its
own output, so delivery is at-least-once and results exactly-once), and can
stop when idle (``availableNow``) or keep running. Results are read back as
batch DataFrames.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from courtline.operators import documents as docs
from courtline.operators import graph as gr
from courtline.operators import star
from courtline.operators.store import TableStore, touched_seasons
from courtline.schemas import LOG_SCHEMA, RECORD_FIELDS, RECORD_KEY, RECORD_SCHEMA
from courtline.session import prepare, run_folder
from courtline.sources.tables import spread
from courtline.streaming import events as ev
from courtline.streaming import live


@dataclass
class LogSource:
    """Where a message log is read from.

    ``kind`` 'files' reads Parquet files in the log layout from ``path`` (a
    folder that holds the table ``<name>.parquet``); 'kafka' reads the
    topic ``name`` with the given Kafka options.
    """

    path: str
    name: str
    kind: str = "files"
    max_files_per_trigger: int | None = None
    kafka_options: dict | None = None

    def read_stream(self, spark: SparkSession) -> DataFrame:
        if self.kind == "kafka":
            reader = spark.readStream.format("kafka").option("subscribe", self.name).option(
                "startingOffsets", "earliest")
            for k, v in (self.kafka_options or {}).items():
                reader = reader.option(k, v)
            raw = reader.load()
            return raw.select(
                F.col("key").cast("string"), F.col("value").cast("string"), "topic", "partition", "offset",
                F.col("timestamp").cast("timestamp_ntz"))
        reader = spark.readStream.schema(LOG_SCHEMA)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        # As a pattern, the path may be one file as well as a folder of part files.
        return reader.parquet(f"{self.path}/{self.name}[.]parquet")


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id:010d}"


class _LimitReached(Exception):
    """Ends a run before a micro-batch that is not to be taken in any more."""


def run_until_idle(stream: DataFrame, checkpoint: str, handler, output_mode: str = "append",
                   available_now: bool = True, processing_time: str = "5 seconds",
                   max_messages: int | None = None) -> StreamingQuery:
    """Start a foreachBatch query with a checkpoint and, by default, wait until the log is drained.

    With ``available_now`` off the query keeps running and is returned at once.
    With ``max_messages`` the run ends between two micro-batches, when it has
    taken in that many messages; the next run goes on from there.
    """
    taken = 0

    def limited(batch: DataFrame, batch_id: int) -> None:
        nonlocal taken
        if taken >= max_messages:
            raise _LimitReached
        handler(batch, batch_id)
        taken += batch.count()

    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(handler if max_messages is None else limited)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        try:
            query.awaitTermination()
        except StreamingQueryException:
            if max_messages is None or taken < max_messages:
                raise
    return query


# Decoding -------------------------------------------------------------------------

def _write_messages(batch: DataFrame, folder: str) -> DataFrame:
    """Decode a micro-batch on all cores into a folder, valid and invalid messages together, and read it back.

    Cached messages would be read whole by the task of their input split, however
    large they are when unpacked; files are split again.
    """
    ev.decoded_messages(ev.classify_messages(spread(batch, "partition", "offset"))).write.mode("overwrite").parquet(folder)
    return batch.sparkSession.read.parquet(folder)


def decode_stream(spark: SparkSession, source: LogSource, root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Decode the whole log into valid records and rejects; returns both as batch DataFrames."""
    prepare(spark)
    root = root or run_folder(spark, "decode")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_messages(batch, _batch_folder(f"{root}/messages", batch_id))

    run_until_idle(source.read_stream(spark), f"{root}/_checkpoint", handle)
    messages = spark.read.parquet(f"{root}/messages")
    rejects = messages.filter("reason is not null").select("partition", "offset", "timestamp", "reason", "batch")
    return messages.filter("reason is null").drop("reason"), rejects


def ingest_metrics(spark: SparkSession, source: LogSource, root: str | None = None) -> DataFrame:
    """Consumed, loaded and invalid-by-reason counts, written per batch to an audit table, then summed."""
    prepare(spark)
    root = root or run_folder(spark, "ingest-metrics")

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = ev.classify_messages(batch)
        counts = classified.agg(
            F.count(F.lit(1)).alias("consumed"),
            F.count_if(F.col("reason").isNull()).alias("loaded"),
            *[F.count_if(F.col("reason") == r).alias(r) for r in ev.REASONS],
        )
        counts.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            _batch_folder(f"{root}/audit", batch_id))

    run_until_idle(source.read_stream(spark), f"{root}/_checkpoint", handle)
    audit = spark.read.parquet(f"{root}/audit")
    names = ["consumed", "loaded", *ev.REASONS]
    totals = audit.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names])
    return totals.unpivot([], names, "reason", "messages")


# Live tables ------------------------------------------------------------------------

LIVE_TABLES = {
    "live_team_game_totals": live.live_team_game_totals,
    "live_player_totals": live.live_player_totals,
    "live_team_totals": live.live_team_totals,
    "approx_team_games_seen": live.approx_team_games_seen,
}


def live_table(spark: SparkSession, source: LogSource, table: str, root: str | None = None) -> DataFrame:
    """Keep one live table as streaming state and materialise it after each micro-batch.

    The aggregate runs in complete mode; each batch writes the full table into
    its own folder, and the newest folder is the table.
    """
    prepare(spark)
    root = root or run_folder(spark, table)
    aggregate = LIVE_TABLES[table](live.flatten_events(source.read_stream(spark)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_folder(f"{root}/table", batch_id))

    run_until_idle(aggregate, f"{root}/_checkpoint", handle, output_mode="complete")
    return latest_batch(spark, f"{root}/table")


def finished_batches(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the batch folders that were written to their end."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    folders = [s.getPath() for s in fs.listStatus(path) if s.getPath().getName().startswith("batch=")]
    return sorted(int(f.getName().split("=")[1]) for f in folders
                  if fs.exists(jvm.org.apache.hadoop.fs.Path(f, "_SUCCESS")))


def latest_batch(spark: SparkSession, root: str) -> DataFrame:
    """The newest whole version of a table of which each micro-batch writes one."""
    return spark.read.parquet(_batch_folder(root, finished_batches(spark, root)[-1]))


# Warehouse ingest -----------------------------------------------------------------

def _latest_by(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row that arrived last."""
    rest = [c for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), ev.arrival_order()).alias("_v")).select(*keys, "_v.*")


def _star_tables(records: DataFrame) -> dict[str, DataFrame]:
    games = star.dim_game(records, order=ev.arrival_order())
    return {
        "star": star.fact_player_game_stats(records, games),
        "dim_game": games,
        "game_dates": records.select("source_game_id", "game_date").distinct(),
    }


# Tables of each model that follow from whole seasons of records; the one named like the model has its player-game rows.
MODEL_TABLES = {
    "star": _star_tables,
    "documents": lambda records: {"documents": docs.to_documents(records)},
    "graph": lambda records: {"graph": gr.played_in_edges(records)},
}
ARRIVAL = ["partition", "offset", "timestamp"]


def _write_dimensions(store: TableStore, fresh: DataFrame, game_dates: dict[str, str], version: int) -> dict[str, str]:
    """Write the dimensions that span seasons, from their own last state and the fresh records.

    The last message of a team or player is never replaced by an earlier one, so
    one kept row for each is enough and no stored record is read again.
    """
    spark, written = store.spark, {}
    for dimension, key, fields, build in (
        ("dim_team", "source_team_id", star.TEAM_FIELDS, star.dim_team),
        ("dim_player", "source_person_id", [*star.PLAYER_FIELDS, "position_code", "jersey_number"], star.dim_player),
    ):
        state = f"{dimension}_latest"
        rows, known = fresh.select(key, *fields, *ARRIVAL), store.read(state)
        written[state] = store.write(state, _latest_by(rows if known is None else known.unionByName(rows), [key]), version)
        written[dimension] = store.write(dimension, build(spark.read.parquet(written[state]), ev.arrival_order()), version)
    dates = star.dim_date(spark.read.parquet(*game_dates.values()))
    return {**written, "dim_date": store.write("dim_date", dates, version),
            "dim_position": store.write("dim_position", star.dim_position(spark), version)}


def upsert_batch(store: TableStore, model: str, fresh: DataFrame) -> None:
    """Merge the latest records of a micro-batch into the store and publish the model's tables with them.

    Only the seasons that the batch touches are read and written. Merging the
    same batch once more changes nothing, as the row that arrived last wins.
    """
    seasons = touched_seasons(fresh)
    if not seasons:
        return
    version = store.next_version()
    known = store.read("records", seasons)
    merged = fresh if known is None else _latest_by(known.unionByName(fresh), RECORD_KEY)
    written = {"records": store.write_seasons("records", merged, version)}
    touched = store.spark.read.parquet(*(written["records"][season] for season in seasons))
    for name, table in MODEL_TABLES[model](touched).items():
        game_id = "sourceGameId" if name == "documents" else "source_game_id"
        written[name] = store.write_seasons(name, table, version, game_id)
    if model == "star":
        written.update(_write_dimensions(store, fresh, written["game_dates"], version))
    store.publish(written, version)


def start_warehouse_stream(spark: SparkSession, source: LogSource, model: str, root: str,
                           available_now: bool = True, max_messages: int | None = None) -> StreamingQuery:
    """Start the micro-batch upserts of :func:`stream_into_warehouse`.

    With ``available_now`` off the load follows the log until it is stopped.
    """
    prepare(spark)
    if max_messages is not None and source.kind == "files" and not source.max_files_per_trigger:
        source = replace(source, max_files_per_trigger=1)

    store = TableStore(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        messages = _write_messages(batch, _batch_folder(f"{root}/messages", batch_id))
        ev.rejects(messages).write.mode("overwrite").parquet(_batch_folder(f"{root}/rejects", batch_id))
        # Files and not a cache, as each cached partition would be read whole by one task.
        latest = _batch_folder(f"{root}/latest", batch_id)
        _latest_by(messages.filter("reason is null").drop("reason", "event_id"), RECORD_KEY).write.mode("overwrite").parquet(latest)
        upsert_batch(store, model, spark.read.parquet(latest))

    return run_until_idle(source.read_stream(spark), f"{root}/_checkpoint", handle, available_now=available_now,
                          max_messages=max_messages)


def stream_into_warehouse(spark: SparkSession, source: LogSource, model: str = "star",
                          root: str | None = None, max_messages: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Consume the log into one warehouse model with micro-batch upserts.

    Each batch keeps the last valid message per (game, team, player), merges it
    into the stored records (later arrival wins) and publishes new versions of
    the seasons it touches, of the records and the model's tables together.
    Returns the final records (42 fields) and the model's player-game table.

    ``max_messages`` ends the run early, between two micro-batches; a later run
    with the same ``root`` takes in the rest.
    """
    root = root or run_folder(spark, f"ingest-{model}")
    start_warehouse_stream(spark, source, model, root, max_messages=max_messages)
    store = TableStore(spark, root)
    records = store.read("records")
    if records is None:  # no valid message so far
        arrival = [field for field in LOG_SCHEMA if field.name in ARRIVAL]
        records = spark.createDataFrame([], StructType([*RECORD_SCHEMA, *arrival]))
        return records.select(*RECORD_FIELDS), MODEL_TABLES[model](records)[model]
    return records.select(*RECORD_FIELDS), store.read(model)


def fan_out(spark: SparkSession, source: LogSource, models: tuple[str, ...] = ("star", "documents", "graph"),
            root: str | None = None) -> DataFrame:
    """Feed several models from one log at the same time; rows per model.

    Each model has its own query, checkpoint and pace. If one fails, the others
    still run to their end before its error is raised.
    """
    root = root or run_folder(spark, "fan-out")

    def load(model: str) -> tuple[str, int]:
        _, table = stream_into_warehouse(spark, source, model, root=f"{root}/{model}")
        return model, table.count()

    with ThreadPoolExecutor(len(models)) as pool:
        loads = [pool.submit(load, model) for model in models]
    return spark.createDataFrame([done.result() for done in loads], "model string, rows bigint")
