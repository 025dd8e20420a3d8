"""Leaderboards and rankings: team leaders, top players, season leaders, directory, conferences.

Every ranking aggregates first and ranks the small aggregate per group with a
window; Spark keeps only the top rows per group before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions import half_up_ratio, has_label, team_display_name

# Leaderboard categories and the record field each one sums.
SEASON_CATEGORIES = {"points": "points", "assists": "assists", "rebounds": "rebounds_total"}


def _names(players: DataFrame) -> DataFrame:
    return players.select("source_person_id", "display_name")


def team_leaders(records: DataFrame, players: DataFrame, stats: tuple[str, ...] = ("points", "assists")) -> DataFrame:
    """Each team's all-time regular-season leader per stat; ties by display name, then id."""
    regular = records.filter(F.col("game_type") == "regular_season")
    totals = regular.groupBy("source_team_id", "source_person_id").agg(
        *[F.sum(s).cast("bigint").alias(s) for s in stats]
    )
    long = totals.unpivot(["source_team_id", "source_person_id"], list(stats), "stat", "total")
    named = long.join(_names(players), "source_person_id", "left")
    w = Window.partitionBy("source_team_id", "stat").orderBy(
        F.col("total").desc(), F.col("display_name").asc(), F.col("source_person_id").asc()
    )
    return named.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).select(
        "source_team_id", "stat", "source_person_id", "display_name", "total"
    )


def team_top_players(records: DataFrame, players: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest scorers of each team over all game types, with per-game rates."""
    agg = records.groupBy("source_team_id", "source_person_id").agg(
        F.countDistinct("source_game_id").alias("games"),
        F.sum("points").cast("bigint").alias("total_points"),
        F.sum("assists").cast("bigint").alias("total_assists"),
        F.sum("rebounds_total").cast("bigint").alias("total_rebounds"),
    )
    named = agg.join(_names(players), "source_person_id", "left")
    w = Window.partitionBy("source_team_id").orderBy(
        F.col("total_points").desc(), F.col("display_name").asc(), F.col("source_person_id").asc()
    )
    g = F.col("games")
    return named.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "source_team_id", "rank", "source_person_id", "display_name", "games",
        "total_points", "total_assists", "total_rebounds",
        half_up_ratio(F.col("total_points"), g, 1).alias("points_per_game"),
        half_up_ratio(F.col("total_assists"), g, 1).alias("assists_per_game"),
        half_up_ratio(F.col("total_rebounds"), g, 1).alias("rebounds_per_game"),
    )


def season_leaders(records: DataFrame, teams: DataFrame, players: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` per labelled regular season in points, assists and rebounds.

    The grain is player and team tricode, so a traded player has a row per team.
    """
    regular = records.filter((F.col("game_type") == "regular_season") & has_label(F.col("season_label")))
    with_tricode = regular.join(teams.select("source_team_id", "team_tricode").withColumnRenamed(
        "team_tricode", "_tricode"), "source_team_id", "left")
    agg = with_tricode.groupBy("season_label", "source_person_id", F.col("_tricode").alias("team_tricode")).agg(
        F.countDistinct("source_game_id").alias("_games"),
        *[F.sum(src).cast("bigint").alias(cat) for cat, src in SEASON_CATEGORIES.items()],
    )
    long = agg.unpivot(
        ["season_label", "source_person_id", "team_tricode", "_games"], list(SEASON_CATEGORIES), "category", "total"
    ).withColumn("per_game", half_up_ratio(F.col("total"), F.col("_games"), 2))
    named = long.join(_names(players), "source_person_id", "left")
    w = Window.partitionBy("season_label", "category").orderBy(
        F.col("total").desc(), F.col("per_game").desc(), F.col("display_name").asc(),
        F.col("source_person_id").asc(), F.col("team_tricode").asc(),
    )
    return named.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "season_label", "category", "rank", "source_person_id", "display_name", "team_tricode",
        "total", "per_game",
    )


def team_directory(records: DataFrame, teams: DataFrame, leaders: DataFrame, titles: DataFrame) -> DataFrame:
    """Every regular-season team with display name, top scorer, top assister and titles."""
    # Each team once: one id column of all records looks small enough to be sent whole to every executor.
    regular = records.filter(F.col("game_type") == "regular_season").select("source_team_id").distinct()
    listed = teams.join(regular, "source_team_id", "left_semi")
    pivot = leaders.groupBy("source_team_id").agg(
        F.max(F.when(F.col("stat") == "points", F.col("display_name"))).alias("top_scorer"),
        F.max(F.when(F.col("stat") == "assists", F.col("display_name"))).alias("top_assister"),
    )
    return listed.join(pivot, "source_team_id", "left").join(titles, "source_team_id", "left").select(
        "source_team_id", "team_tricode",
        team_display_name(F.col("team_city"), F.col("team_name")).alias("team_display_name"),
        F.coalesce(F.col("top_scorer"), F.lit("No data")).alias("top_scorer"),
        F.coalesce(F.col("top_assister"), F.lit("No data")).alias("top_assister"),
        F.coalesce(F.col("titles"), F.lit(0)).cast("bigint").alias("titles"),
    )


def conference_standings(standings: DataFrame, conferences: DataFrame, series: DataFrame) -> DataFrame:
    """Standings ranked within each conference, flagging teams in any playoff series that season.

    Teams whose tricode is not in the conference lookup are dropped.
    """
    conf = conferences.select(F.col("tricode").alias("team_tricode"), "conference")
    playoff_teams = series.select(
        "season_label", F.explode(F.array("team_one_id", "team_two_id")).alias("source_team_id")
    ).distinct().withColumn("in_playoffs", F.lit(True))
    ranked = standings.join(conf, "team_tricode", "inner")
    w = Window.partitionBy("season_label", "conference").orderBy(F.col("rank").asc())
    return ranked.join(playoff_teams, ["season_label", "source_team_id"], "left").select(
        "season_label", "conference",
        F.row_number().over(w).alias("conference_rank"),
        "source_team_id", "team_tricode", "wins", "losses",
        F.coalesce(F.col("in_playoffs"), F.lit(False)).alias("in_playoffs"),
    )
