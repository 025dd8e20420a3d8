"""Playoff analytics for every season at once: series, rounds, champions and brackets.

All steps work on the per-series table, which has one row per playoff series
and grows with seasons, not with player rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions import has_label, round_digit
from courtline.operators.scores import with_opponents
from courtline.schemas import ROUND_NAMES


def playoff_series(team_games: DataFrame, teams: DataFrame) -> DataFrame:
    """Two-team playoff games of labelled seasons grouped into series.

    The key is the first nine id characters when the eighth is a round digit
    1-4, else ``lowId-highId``. Team one is the lower team id; ties count for
    neither side.
    """
    playoffs = team_games.filter((F.col("game_type") == "playoffs") & has_label(F.col("season_label")))
    one_side = with_opponents(playoffs).filter(F.col("source_team_id") < F.col("opponent_team_id"))
    rnd = round_digit(F.col("source_game_id"))
    key = F.when(rnd.isNotNull(), F.substring("source_game_id", 1, 9)).otherwise(
        F.concat_ws("-", F.col("source_team_id").cast("string"), F.col("opponent_team_id").cast("string"))
    )
    series = one_side.groupBy("season_label", key.alias("series_key")).agg(
        F.max(rnd).alias("round"),
        F.min("source_team_id").alias("team_one_id"),
        F.max("opponent_team_id").cast("bigint").alias("team_two_id"),
        F.count_if(F.col("points") > F.col("opponent_points")).alias("team_one_wins"),
        F.count_if(F.col("points") < F.col("opponent_points")).alias("team_two_wins"),
        F.count(F.lit(1)).alias("games"),
        F.max("game_date").alias("latest_game_date"),
    )
    t1 = teams.select(F.col("source_team_id").alias("team_one_id"), F.col("team_tricode").alias("team_one_tricode"))
    t2 = teams.select(F.col("source_team_id").alias("team_two_id"), F.col("team_tricode").alias("team_two_tricode"))
    return series.join(t1, "team_one_id", "left").join(t2, "team_two_id", "left").select(
        "season_label", "series_key", "round", "team_one_id", "team_one_tricode", "team_two_id",
        "team_two_tricode", "team_one_wins", "team_two_wins", "games", "latest_game_date",
    )


def _latest_first() -> list[Column]:
    """Series order with the latest first: undated series, then by date, then by key."""
    return [
        F.col("latest_game_date").isNull().desc(),
        F.col("latest_game_date").desc(),
        F.col("series_key").desc(),
    ]


def _first_per(df: DataFrame, keys: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*_latest_first())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def round_name(r: Column) -> Column:
    return F.create_map(*[F.lit(x) for kv in ROUND_NAMES.items() for x in kv])[r]


def infer_playoff_rounds(series: DataFrame, conferences: DataFrame) -> DataFrame:
    """Rounds for every series, recovered from who played whom where ids carry none.

    Seasons without an unknown round keep their parsed rounds. Otherwise, per
    season: a series between two known, different conferences is the final
    (round 4) and the latest one gives the conference champions; per conference
    the latest same-conference series involving its champion is round 3; for
    each team of a round-3 series, the latest other same-conference series it
    won is round 2; the rest is round 1.
    """
    conf = conferences.select(F.col("tricode"), F.col("conference"))
    s = (
        series.join(conf.withColumnRenamed("tricode", "team_one_tricode").withColumnRenamed("conference", "c1"),
                    "team_one_tricode", "left")
        .join(conf.withColumnRenamed("tricode", "team_two_tricode").withColumnRenamed("conference", "c2"),
              "team_two_tricode", "left")
    )
    needs = s.groupBy("season_label").agg(F.max(F.col("round").isNull()).alias("needs"))
    s = s.join(needs, "season_label").filter(F.col("needs"))
    cross = F.col("c1").isNotNull() & F.col("c2").isNotNull() & (F.col("c1") != F.col("c2"))
    same = F.col("c1").isNotNull() & (F.col("c1") == F.col("c2"))

    finals = s.filter(cross).select("season_label", "series_key")
    last_final = _first_per(s.filter(cross), ["season_label"])
    champions = last_final.select(
        "season_label", F.explode(F.array(
            F.struct(F.col("c1").alias("conference"), F.col("team_one_id").alias("champion")),
            F.struct(F.col("c2").alias("conference"), F.col("team_two_id").alias("champion")),
        )).alias("c")
    ).select("season_label", "c.*")

    conf_series = s.filter(same)
    third = _first_per(
        conf_series.join(champions, (conf_series["season_label"] == champions["season_label"])
                         & (conf_series["c1"] == champions["conference"]))
        .filter((F.col("team_one_id") == F.col("champion")) | (F.col("team_two_id") == F.col("champion")))
        .drop(champions["season_label"]),
        ["season_label", "conference"],
    ).select("season_label", "series_key", "team_one_id", "team_two_id")

    third_teams = third.select(
        "season_label", F.explode(F.array("team_one_id", "team_two_id")).alias("team")
    )
    winner = (
        F.when(F.col("team_one_wins") > F.col("team_two_wins"), F.col("team_one_id"))
        .when(F.col("team_two_wins") > F.col("team_one_wins"), F.col("team_two_id"))
    )
    open_series = conf_series.join(third.select("season_label", "series_key"), ["season_label", "series_key"],
                                   "left_anti").withColumn("team", winner)
    second = _first_per(
        open_series.join(third_teams, ["season_label", "team"]), ["season_label", "team"]
    ).select("season_label", "series_key").distinct()

    assigned = (
        finals.withColumn("_r", F.lit(4))
        .unionByName(third.select("season_label", "series_key").withColumn("_r", F.lit(3)))
        .unionByName(second.withColumn("_r", F.lit(2)))
        .groupBy("season_label", "series_key").agg(F.max("_r").alias("_r"))
    )
    out = (
        series.join(needs, "season_label", "left")
        .join(assigned, ["season_label", "series_key"], "left")
        .select(
            "season_label", "series_key",
            F.when(F.col("needs"), F.coalesce(F.col("_r"), F.lit(1))).otherwise(F.col("round"))
            .cast("int").alias("inferred_round"),
        )
    )
    return out.withColumn("round_name", round_name(F.col("inferred_round")))


def season_champions(team_games: DataFrame, teams: DataFrame) -> DataFrame:
    """Higher scorer of each season's greatest playoff game id, even if the playoffs are unfinished.

    Null when that game does not have exactly two teams; on a tie the lower id.
    """
    playoffs = team_games.filter((F.col("game_type") == "playoffs") & has_label(F.col("season_label")))
    last = playoffs.groupBy("season_label").agg(F.max("source_game_id").alias("last_game_id"))
    rows = playoffs.join(
        last.withColumnRenamed("last_game_id", "source_game_id"), ["season_label", "source_game_id"]
    )
    per_game = rows.groupBy("season_label", "source_game_id").agg(
        F.count(F.lit(1)).alias("_teams"),
        F.max_by("source_team_id", F.struct(F.col("points"), -F.col("source_team_id"))).alias("_best"),
        F.max("game_date").alias("game_date"),
    )
    champ = per_game.select(
        "season_label", F.col("source_game_id").alias("last_game_id"),
        F.when(F.col("_teams") == 2, F.col("_best")).alias("champion_team_id"), "game_date",
    )
    t = teams.select(F.col("source_team_id").alias("champion_team_id"), F.col("team_tricode").alias("champion_tricode"))
    return champ.join(t, "champion_team_id", "left").select(
        "season_label", "last_game_id", "champion_team_id", "champion_tricode", "game_date"
    )


def with_rounds(series: DataFrame, rounds: DataFrame) -> DataFrame:
    """Series rows with their inferred round and round name."""
    return series.join(rounds, ["season_label", "series_key"], "left")


def playoff_bracket(series_rounds: DataFrame, conferences: DataFrame) -> DataFrame:
    """Series placed in a two-sided bracket by team one's conference, with a single final.

    Rounds 1-3: West on the left in round order, East on the right reversed;
    slots by series key. The final is the round-4 series with the lowest key.
    """
    conf = conferences.select(F.col("tricode").alias("team_one_tricode"), F.col("conference"))
    early = series_rounds.filter(F.col("inferred_round").between(1, 3)).join(conf, "team_one_tricode", "inner")
    early = early.filter(F.col("conference").isin("West", "East")).select(
        "*",
        F.when(F.col("conference") == "West", "left").otherwise("right").alias("side"),
        F.when(F.col("conference") == "West", F.col("inferred_round"))
        .otherwise(F.lit(4) - F.col("inferred_round")).cast("int").alias("col_no"),
    )
    w = Window.partitionBy("season_label", "side", "col_no").orderBy("series_key")
    early = early.withColumn("slot_no", F.row_number().over(w))
    wf = Window.partitionBy("season_label").orderBy("series_key")
    final = (
        series_rounds.filter(F.col("inferred_round") == 4)
        .withColumn("_rn", F.row_number().over(wf))
        .filter(F.col("_rn") == 1)
        .select("*", F.lit("final").alias("side"), F.lit(1).alias("col_no"), F.lit(1).alias("slot_no"))
    )
    cols = ["season_label", "side", "col_no", "slot_no", "series_key",
            F.col("inferred_round").alias("round"), "team_one_id", "team_two_id",
            "team_one_wins", "team_two_wins"]
    return early.select(*cols).unionByName(final.select(*cols))


def playoffs_complete(series: DataFrame, bracket: DataFrame, wins_needed: int = 4) -> DataFrame:
    """Per season with series: true only if the final exists and a side has exactly the needed wins."""
    finals = bracket.filter(F.col("side") == "final").select(
        "season_label",
        ((F.col("team_one_wins") == wins_needed) | (F.col("team_two_wins") == wins_needed)).alias("_done"),
    )
    seasons = series.select("season_label").distinct()
    return seasons.join(finals, "season_label", "left").select(
        "season_label", F.coalesce(F.col("_done"), F.lit(False)).alias("complete")
    )
