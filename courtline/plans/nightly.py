"""The nightly run: from new listings to loaded models and refreshed summaries.

Every step can be repeated. A run's payload lines and events lie in folders named
by the run, so a retry replaces them; the load takes events from the log with a
checkpoint, and a record that arrives twice changes nothing. Summaries remember
which version of the records they were made from. What has changed since then is
refreshed, also if the run that loaded it was stopped before it came to that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators import incremental as inc
from courtline.operators import records as rec
from courtline.operators import scores as sc
from courtline.operators import star
from courtline.operators.ordering import number_in_order
from courtline.operators.store import TableStore
from courtline.schemas import INGEST_ORDER, RECORD_FIELDS
from courtline.session import checkpoint_root, prepare
from courtline.sources import box_scores as bx
from courtline.streaming.events import arrival_order, publish_events
from courtline.streaming.jobs import LogSource, start_warehouse_stream, upsert_batch

PLAYER_KEY = ["season_label", "source_person_id", "source_team_id"]
GAME_KEY = ["source_game_id", "source_team_id"]
SUMMARISED = "summarised_records"


def start_warehouse(spark: SparkSession, root: str, records: DataFrame, model: str = "star") -> None:
    """Load a first set of records into the new warehouse at ``root``, with its summaries."""
    arrival = [F.lit(0).alias("partition"), F.lit(-1).cast("bigint").alias("offset"),
               F.lit("2000-01-01").cast("timestamp_ntz").alias("timestamp")]
    checkpoint_root(spark)
    upsert_batch(TableStore(spark, root), model, records.select(*RECORD_FIELDS, *arrival).checkpoint())
    refresh_changed_summaries(spark, root)


def select_new_games(records: DataFrame | None, listings: DataFrame, mode: str, max_new: int | None) -> DataFrame:
    """Listed games that the warehouse lacks: after its last date, or with ids above its last id."""
    games = star.dim_game(records, arrival_order())
    watermarks = inc.load_watermarks(games)
    candidates = inc.discover_games(listings, watermarks, mode=mode)
    if mode == "id":
        return inc.new_games_by_id(candidates, watermarks, max_new)
    return inc.new_games_by_date(candidates, watermarks, games.select("source_game_id"), max_new)


def payload_entries(lines: DataFrame, listings: DataFrame, games: DataFrame) -> DataFrame:
    """The records of each of ``games(game_id)`` from its last landed line that gives any."""
    entries = rec.typed_entries(bx.parse_lines(lines))
    entries = entries.join(games.select(F.col("game_id").alias("source_game_id")), "source_game_id", "left_semi")
    last = entries.groupBy("source_game_id").agg(F.max(F.struct("file_modified", "source_file", "line_no")).alias("line"))
    last = last.select("source_game_id", "line.*")
    chosen = lines.join(last.drop("source_game_id").distinct(), ["file_modified", "source_file", "line_no"], "left_semi")
    return rec.normalize_records(chosen, listings).join(
        last.withColumn("file_modified", F.col("file_modified").cast("timestamp")),
        ["source_game_id", "file_modified", "source_file", "line_no"], "left_semi")


def refresh_changed_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Refresh both summary tables for the keys whose records changed since they were made.

    Returns the player seasons that are new or changed: ``PLAYER_KEY``, and
    games and points before and after.
    """
    store = TableStore(spark, root)
    records, now, then = store.read("records"), store.current().get("records", {}), store.current().get(SUMMARISED, {})
    seasons = [name for name in now if now[name] != then.get(name)]
    empty = sc.player_season_totals(records.limit(0))
    fresh_totals = old_totals = empty
    if seasons:
        rows, known = store.read("records", seasons), store.read(SUMMARISED, seasons)
        changed = rows.select(*RECORD_FIELDS)
        if known is not None:
            known = known.select(*RECORD_FIELDS)
            changed = changed.exceptAll(known).unionByName(known.exceptAll(changed))
        changed = changed.withColumn("season_label", F.coalesce("season_label", F.lit("UNKNOWN"))).checkpoint()
        version, written = store.next_version(), {SUMMARISED: now}
        labelled = records.withColumn("season_label", F.coalesce("season_label", F.lit("UNKNOWN")))
        games = star.dim_game(rows, arrival_order())
        for name, key, totals in (
            ("agg_player_season_totals", PLAYER_KEY, sc.player_season_totals(labelled.join(changed.select(*PLAYER_KEY).distinct(), PLAYER_KEY, "left_semi"))),
            ("agg_team_game_totals", GAME_KEY, sc.team_game_totals(rows.join(changed.select(*GAME_KEY).distinct(), GAME_KEY, "left_semi"), games)),
        ):
            totals, before = totals.checkpoint(), store.read(name)
            if name == "agg_player_season_totals":
                fresh_totals, old_totals = totals, empty if before is None else before
            if before is not None:
                kept = before.join(changed.select(*key).distinct(), key, "left_anti")
                totals = kept.unionByName(totals)
            written[name] = store.write(name, totals, version)
        store.publish(written, version)
    before = old_totals.select(*PLAYER_KEY, F.col("games_played").alias("games_before"), F.col("total_points").alias("points_before"))
    after = fresh_totals.join(before, PLAYER_KEY, "left").select(
        *PLAYER_KEY,
        F.coalesce("games_before", F.lit(0)).cast("bigint").alias("games_before"), F.col("games_played").cast("bigint").alias("games_after"),
        F.coalesce("points_before", F.lit(0)).cast("bigint").alias("points_before"), F.col("total_points").alias("points_after"),
        F.struct(*(c for c in fresh_totals.columns if c not in PLAYER_KEY)).alias("totals"),
    )
    same = old_totals.select(*PLAYER_KEY, F.struct(*(c for c in old_totals.columns if c not in PLAYER_KEY)).alias("totals"))
    return after.join(same, [*PLAYER_KEY, "totals"], "left_anti").drop("totals")


def nightly_update(spark: SparkSession, root: str, listings: DataFrame, lines: DataFrame, run_id: str, mode: str = "date",
                   model: str = "star", max_new: int | None = None, dry_run: bool = False) -> DataFrame:
    """Bring the warehouse at ``root`` up to date with newly listed games and report the changed player seasons.

    New games are chosen by ``mode`` ('date' or 'id'), at most ``max_new``. Their
    last landed payloads go to the raw log and, as events, to the event log, from
    which ``model`` ('star', 'documents' or 'graph') is loaded. A dry run writes
    nothing and returns the new games: pick_order, game_id and game_date.
    """
    prepare(spark)
    checkpoint_root(spark)
    new = select_new_games(TableStore(spark, root).read("records"), listings, mode, max_new)
    if dry_run:
        return new
    new = new.checkpoint()
    entries = payload_entries(lines, listings, new).checkpoint()
    used = entries.select(F.col("file_modified").cast("timestamp_ntz").alias("file_modified"), "source_file", "line_no").distinct()
    lines.join(used, ["file_modified", "source_file", "line_no"], "left_semi").write.mode("overwrite").parquet(f"{root}/raw_log/{run_id}.parquet")
    ordered = number_in_order(entries, [F.col(c) for c in INGEST_ORDER], "seq")
    messages = publish_events(ordered, F.col("seq"), run_id).select(
        "key", "value", F.lit("player_game_events").alias("topic"), F.lit(0).alias("partition"), F.col("seq").alias("offset"),
        F.current_timestamp().cast("timestamp_ntz").alias("timestamp"))
    messages.write.mode("overwrite").parquet(f"{root}/events/{run_id}.parquet")
    # Takes in what earlier runs left in the log, too.
    start_warehouse_stream(spark, LogSource(f"{root}/events", "*"), model, root)
    return refresh_changed_summaries(spark, root)
