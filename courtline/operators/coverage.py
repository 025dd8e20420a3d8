"""Download coverage: expected, completed and failed game ids per season slice.

Ids are reduced to distinct (slice, game) pairs before anything is gathered, so
each slice's arrays hold at most the games of one season schedule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.sources.box_scores import MALFORMED


def landed_game_ids(parsed_lines: DataFrame) -> DataFrame:
    """Distinct game ids named in the gameId object of any parseable landed line."""
    readable = parsed_lines.filter(
        (F.col("reason").isNull() | (F.col("reason") != MALFORMED)) & F.col("gameId").isNotNull()
    )
    return readable.select(F.explode(F.map_values("gameId")).alias("game_id")).filter(
        F.col("game_id").isNotNull()
    ).distinct()


def coverage_manifest(listings: DataFrame, landed_ids: DataFrame, failed: DataFrame) -> DataFrame:
    """Per season and type with at least one expected id: expected, completed and failed ids."""
    expected = listings.filter(F.col("game_id") != "").select("season_label", "season_type", "game_id").distinct()
    done = landed_ids.withColumn("_done", F.lit(True))
    failed_keys = failed.select("season_label", "season_type", "game_id").distinct().withColumn("_failed", F.lit(True))
    marked = expected.join(done, "game_id", "left").join(
        failed_keys, ["season_label", "season_type", "game_id"], "left")
    done_id = F.when(F.col("_done"), F.col("game_id"))
    failed_id = F.when(F.col("_done").isNull() & F.col("_failed"), F.col("game_id"))
    agg = marked.groupBy("season_label", "season_type").agg(
        F.array_sort(F.collect_list("game_id")).alias("expected_game_ids"),
        F.array_sort(F.collect_list(done_id)).alias("completed_game_ids"),
        F.array_sort(F.collect_list(failed_id)).alias("failed_game_ids"),
    )
    return agg.select(
        "season_label", "season_type",
        F.size("expected_game_ids").alias("expected_game_count"), "expected_game_ids",
        F.size("completed_game_ids").alias("completed_game_count"), "completed_game_ids",
        "failed_game_ids",
    )


def coverage_status(manifest: DataFrame) -> DataFrame:
    """Completeness per slice and the sorted list of games still to download."""
    remaining = F.array_sort(F.array_except("expected_game_ids", "completed_game_ids"))
    return manifest.select(
        "season_label", "season_type",
        ((F.size("expected_game_ids") > 0) & (F.size(remaining) == 0)).alias("complete"),
        F.size(remaining).alias("remaining_count"),
        remaining.alias("remaining_game_ids"),
    )
