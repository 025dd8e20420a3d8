"""Composite reports: one nested row per season or per team.

Each part is computed for all seasons (or teams) at once, then gathered per key
with ``collect_list`` of small per-season rows (teams, leaders and series of one
season) and sorted inside the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.operators import leaders as ld
from courtline.operators import playoffs as po
from courtline.operators import scores as sc


def _gather(df: DataFrame, key: str, sort_keys: list[Column], fields: list[str], name: str,
            descending: bool = False) -> DataFrame:
    """Per key, an array of structs of ``fields`` ordered by ``sort_keys``."""
    item = F.struct(F.struct(*sort_keys).alias("k"), F.struct(*fields).alias("v"))
    ordered = F.array_sort(F.collect_list(item))
    if descending:
        ordered = F.reverse(ordered)
    return df.groupBy(key).agg(F.transform(ordered, lambda x: x["v"]).alias(name))


def season_report(records: DataFrame, team_games: DataFrame, teams: DataFrame, players: DataFrame,
                  conferences: DataFrame, series: DataFrame | None = None,
                  rounds: DataFrame | None = None) -> DataFrame:
    """Summary, standings, leaders, series, bracket, champion and completion per regular season.

    ``series`` and ``rounds`` may be passed in when already computed.
    """
    summaries = sc.season_summaries(team_games)
    summary = summaries.select(
        "season_label",
        F.struct("games", "teams", "total_points", "points_per_team_game").alias("summary"),
    )
    standing = _gather(
        sc.standings(team_games), "season_label", [F.col("rank")],
        ["rank", "source_team_id", "team_tricode", "wins", "losses", "record", "avg_points_for",
         "avg_points_against"], "standings")
    leaders = _gather(
        ld.season_leaders(records, teams, players), "season_label", [F.col("category"), F.col("rank")],
        ["category", "rank", "source_person_id", "display_name", "team_tricode", "total", "per_game"],
        "leaders")
    series = po.playoff_series(team_games, teams) if series is None else series
    if rounds is None:
        rounds = po.with_rounds(series, po.infer_playoff_rounds(series, conferences))
    series_rows = _gather(
        rounds.withColumn("round", F.col("inferred_round")), "season_label",
        [F.col("round"), F.col("latest_game_date").isNull(), F.col("latest_game_date"), F.col("series_key")],
        ["series_key", "round", "round_name", "team_one_id", "team_two_id", "team_one_wins",
         "team_two_wins", "latest_game_date"], "series")
    bracket_rows = po.playoff_bracket(rounds, conferences)
    bracket = _gather(bracket_rows, "season_label", [F.col("side"), F.col("col_no"), F.col("slot_no")],
                      ["side", "col_no", "slot_no", "series_key"], "bracket")
    champions = po.season_champions(team_games, teams).select("season_label", "champion_team_id")
    complete = po.playoffs_complete(rounds, bracket_rows).withColumnRenamed("complete", "playoffs_complete")
    has_series = series.select("season_label").distinct().withColumn("_has_series", F.lit(True))

    out = (
        summary.join(standing, "season_label", "left")
        .join(leaders, "season_label", "left")
        .join(series_rows, "season_label", "left")
        .join(bracket, "season_label", "left")
        .join(has_series, "season_label", "left")
        .join(champions, "season_label", "left")
        .join(complete, "season_label", "left")
    )
    empty = F.array()
    return out.select(
        "season_label", "summary",
        F.coalesce("standings", empty.cast(standing.schema["standings"].dataType)).alias("standings"),
        F.coalesce("leaders", empty.cast(leaders.schema["leaders"].dataType)).alias("leaders"),
        F.coalesce("series", empty.cast(series_rows.schema["series"].dataType)).alias("series"),
        F.when(F.col("_has_series"), F.coalesce(
            "bracket", empty.cast(bracket.schema["bracket"].dataType))).alias("bracket"),
        "champion_team_id",
        F.coalesce(F.col("playoffs_complete"), F.lit(False)).alias("playoffs_complete"),
    )


def team_report(records: DataFrame, team_games: DataFrame, teams: DataFrame, players: DataFrame) -> DataFrame:
    """All-time summary, top players, season history and title seasons per team, one row each."""
    summary = sc.team_summaries(records, teams)
    summary = summary.select("source_team_id", F.struct(*[c for c in summary.columns if c != "source_team_id"])
                             .alias("summary"))
    top = ld.team_top_players(records, players)
    top_rows = _gather(top, "source_team_id", [F.col("rank")],
                       [c for c in top.columns if c != "source_team_id"], "top_players")
    history = sc.team_season_history(team_games)
    seasons = _gather(history, "source_team_id", [F.col("season_label")],
                      ["season_label", "games", "points", "points_per_game"], "seasons", descending=True)
    titles = sc.title_seasons(team_games)
    title_rows = _gather(titles, "source_team_id", [F.col("season_label")],
                         ["season_label", "finals_wins"], "title_seasons", descending=True)
    out = summary.join(top_rows, "source_team_id", "left").join(seasons, "source_team_id", "left").join(
        title_rows, "source_team_id", "left")
    return out.select(
        "source_team_id", "summary",
        *[F.coalesce(c, F.array().cast(out.schema[c].dataType)).alias(c)
          for c in ["top_players", "seasons", "title_seasons"]],
    )
