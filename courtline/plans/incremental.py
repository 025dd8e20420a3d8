"""Incremental run in date mode: find new listed games, log their payloads and emit their events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators import incremental as inc
from courtline.operators import records as rec
from courtline.operators.ordering import number_in_order
from courtline.schemas import INGEST_ORDER
from courtline.session import checkpoint_root, prepare, run_folder
from courtline.sources import box_scores as bx
from courtline.sources.tables import spread
from courtline.streaming.events import publish_events

PREVIEW = 20


def run_incremental(spark: SparkSession, listings: DataFrame, loaded_games: DataFrame, payload_lines: DataFrame,
                    root: str | None = None, dry_run: bool = False, start_year: int = 2000,
                    end_year: int = 2025, lookback_years: int = 1, run_id: str = "incremental") -> DataFrame:
    """Select new games after the warehouse's date watermark and stream their landed payloads.

    ``loaded_games`` are the warehouse's dim_game rows, ``payload_lines`` the
    landed box-score lines to take payloads from. A new game without a payload
    line is failed. Unless ``dry_run``, the payload lines of new games are
    appended to the raw log and their normalised entries published as events
    under ``root``. Returns one row of counts; a dry run adds a preview of the
    first 20 new ids.
    """
    prepare(spark)
    watermarks = inc.load_watermarks(loaded_games)
    candidates = inc.discover_games(listings, watermarks, start_year, end_year, lookback_years)
    loaded = loaded_games.select("source_game_id")
    already = inc.already_loaded_games(candidates, loaded)
    new = inc.new_games_by_date(candidates, watermarks, loaded)

    parsed = bx.parse_lines(spread(payload_lines, "source_file", "line_no"))
    good = parsed.filter(F.col("reason").isNull())
    line_games = good.select("source_file", "file_modified", "line_no",
                             F.explode(F.array_distinct(F.map_values("gameId"))).alias("game_id"))
    latest_line = line_games.join(new.select("game_id"), "game_id", "left_semi").groupBy("game_id").agg(
        F.max(F.struct("file_modified", "source_file", "line_no")).alias("_l")).select(
        "game_id", "_l.file_modified", "_l.source_file", "_l.line_no")
    # One row a new game, read several times below; without the copy, each time would parse the whole log again.
    checkpoint_root(spark)
    latest_line = latest_line.checkpoint()
    chosen_lines = payload_lines.join(latest_line.drop("game_id").distinct(),
                                      ["source_file", "file_modified", "line_no"], "left_semi")
    normalized = rec.normalize_records(chosen_lines, listings)

    counts = (
        candidates.agg(F.count(F.lit(1)).alias("discovered"))
        .crossJoin(already.agg(F.count(F.lit(1)).alias("already_loaded")))
        .crossJoin(new.agg(F.count(F.lit(1)).alias("new_games")))
        .crossJoin(latest_line.agg(F.count(F.lit(1)).alias("streamed_games")))
        .crossJoin(normalized.agg(F.count(F.lit(1)).alias("streamed_records")))
        .select("discovered", "already_loaded", "new_games",
                (F.col("new_games") - F.col("streamed_games")).alias("failed"), "streamed_games",
                "streamed_records")
    )
    if dry_run:
        preview = new.filter(F.col("pick_order") <= PREVIEW).agg(
            F.transform(F.array_sort(F.collect_list(F.struct("pick_order", "game_id"))), lambda x: x["game_id"])
            .alias("preview_game_ids"))
        return counts.crossJoin(preview)
    root = root or run_folder(spark, "incremental")
    chosen_lines.write.mode("append").parquet(f"{root}/raw_log")
    ordered = number_in_order(normalized, [F.col(c) for c in INGEST_ORDER], "seq")
    publish_events(ordered, F.col("seq"), run_id).write.mode("append").parquet(f"{root}/events")
    return counts
