"""Team and season aggregates over the latest records.

There is no score column: every result below starts from the points summed per
game and team (``team_game_scores``). Averages are rounded half-up on the exact
quotient with integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions import date_from_key, half_up_ratio, has_label, is_finals_id, utrim
from courtline.operators.ordering import number_in_order


def select_games(df: DataFrame, game_type: str | None = None, season: str | None = None,
                 team: int | None = None, finals_only: bool = False, labelled_only: bool = False) -> DataFrame:
    """The predicates the reports share, as one filter that reaches the scan where it can.

    Equality on game type, season label or team id; ``finals_only`` keeps
    playoff games with round digit 4; ``labelled_only`` drops games whose
    season label is null or blank.
    """
    cond = F.lit(True)
    if game_type is not None:
        cond = cond & (F.col("game_type") == game_type)
    if season is not None:
        cond = cond & (F.col("season_label") == season)
    if team is not None:
        cond = cond & (F.col("source_team_id") == team)
    if finals_only:
        cond = cond & (F.col("game_type") == "playoffs") & is_finals_id(F.col("source_game_id"))
    if labelled_only:
        cond = cond & has_label(F.col("season_label"))
    return df.filter(cond)


def team_game_scores(records: DataFrame, games: DataFrame, teams: DataFrame) -> DataFrame:
    """Points per game and team, with the game's season, type and date and the team's identity.

    Points are summed first (partial aggregation before the shuffle), then the
    small per-game and per-team dimensions are joined on.
    """
    points = records.groupBy("source_game_id", "source_team_id").agg(
        F.sum("points").cast("bigint").alias("points")
    )
    g = games.select(
        "source_game_id", "season_label", "game_type",
        date_from_key(F.col("game_date_key")).alias("game_date"),
    )
    t = teams.select("source_team_id", "team_tricode", "team_name")
    return points.join(g, "source_game_id", "left").join(t, "source_team_id", "left").select(
        "source_game_id", "source_team_id", "season_label", "game_type", "game_date",
        "team_tricode", "team_name", "points",
    )


def with_opponents(team_games: DataFrame) -> DataFrame:
    """Team-games of games with exactly two team rows, each with its opponent's team and points."""
    w = Window.partitionBy("source_game_id")
    return (
        team_games.withColumn("_teams", F.count(F.lit(1)).over(w))
        .withColumn("opponent_team_id", F.sum("source_team_id").over(w) - F.col("source_team_id"))
        .withColumn("opponent_points", F.sum("points").over(w) - F.col("points"))
        .filter(F.col("_teams") == 2)
        .drop("_teams")
        .withColumn(
            "result",
            F.when(F.col("points") > F.col("opponent_points"), "W")
            .when(F.col("points") < F.col("opponent_points"), "L")
            .otherwise("T"),
        )
    )


def pair_opponents(team_games: DataFrame) -> DataFrame:
    """Each team-game of a two-team game with its opponent's score and W, L or T."""
    return with_opponents(team_games).select(
        "source_game_id", "source_team_id", "season_label", "game_type", "points",
        F.col("opponent_team_id").cast("bigint"), F.col("opponent_points").cast("bigint"), "result",
    )


def finals_team_games(team_games: DataFrame) -> DataFrame:
    """Team-games of playoff finals (round digit 4) with a usable season label."""
    return select_games(team_games, finals_only=True, labelled_only=True)


def team_game_totals(records: DataFrame, games: DataFrame) -> DataFrame:
    """Summary table: thirteen summed stats per game and team, with the game's date key."""
    sums = {
        "total_points": "points",
        "total_assists": "assists",
        "total_rebounds": "rebounds_total",
        "total_steals": "steals",
        "total_blocks": "blocks",
        "total_turnovers": "turnovers",
        "total_field_goals_made": "field_goals_made",
        "total_field_goals_attempted": "field_goals_attempted",
        "total_three_pointers_made": "three_pointers_made",
        "total_three_pointers_attempted": "three_pointers_attempted",
        "total_free_throws_made": "free_throws_made",
        "total_free_throws_attempted": "free_throws_attempted",
        "total_minutes_played_seconds": "minutes_played_seconds",
    }
    totals = records.groupBy("source_game_id", "source_team_id").agg(
        *[F.sum(src).cast("bigint").alias(dst) for dst, src in sums.items()]
    )
    keys = games.select("source_game_id", F.col("game_date_key").alias("date_key"))
    return totals.join(keys, "source_game_id", "left").select(
        "source_game_id", "source_team_id", "date_key", *sums
    )


def player_season_totals(records: DataFrame) -> DataFrame:
    """Summary table per season, player and team over all game types.

    A null season becomes 'UNKNOWN'; an empty one stays ''. Games are distinct
    games, whether or not the player got minutes.
    """
    season = F.coalesce(F.col("season_label"), F.lit("UNKNOWN")).alias("season_label")
    agg = records.groupBy(season, "source_person_id", "source_team_id").agg(
        F.countDistinct("source_game_id").alias("games_played"),
        F.sum("points").cast("bigint").alias("total_points"),
        F.sum("assists").cast("bigint").alias("total_assists"),
        F.sum("rebounds_total").cast("bigint").alias("total_rebounds"),
        F.sum("steals").cast("bigint").alias("total_steals"),
        F.sum("blocks").cast("bigint").alias("total_blocks"),
        F.sum("turnovers").cast("bigint").alias("total_turnovers"),
        F.sum("minutes_played_seconds").cast("bigint").alias("total_minutes_played_seconds"),
    )
    g = F.col("games_played")
    return agg.select(
        "*",
        half_up_ratio(F.col("total_points"), g, 2).alias("avg_points"),
        half_up_ratio(F.col("total_assists"), g, 2).alias("avg_assists"),
        half_up_ratio(F.col("total_rebounds"), g, 2).alias("avg_rebounds"),
    )


def season_summaries(team_games: DataFrame) -> DataFrame:
    """League summary per labelled regular season; one-team games are counted too."""
    regular = team_games.filter((F.col("game_type") == "regular_season") & has_label(F.col("season_label")))
    agg = regular.groupBy("season_label").agg(
        F.countDistinct("source_game_id").alias("games"),
        F.countDistinct("source_team_id").alias("teams"),
        F.sum("points").cast("bigint").alias("total_points"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return agg.select(
        "season_label", "games", "teams", "total_points",
        half_up_ratio(F.col("total_points"), F.col("_rows"), 2).alias("points_per_team_game"),
    )


def team_summaries(records: DataFrame, teams: DataFrame) -> DataFrame:
    """All-time summary per team over every game type; a team without records gets zeros."""
    agg = records.groupBy("source_team_id").agg(
        F.countDistinct("source_game_id").alias("games"),
        F.countDistinct("source_person_id").alias("players"),
        F.sum("points").cast("bigint").alias("total_points"),
        F.sum("assists").cast("bigint").alias("total_assists"),
        F.sum("rebounds_total").cast("bigint").alias("total_rebounds"),
    )
    joined = teams.select("source_team_id", "team_tricode", "team_name").join(agg, "source_team_id", "left")
    zero = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in
            ["games", "players", "total_points", "total_assists", "total_rebounds"]}
    per = F.greatest(zero["games"], F.lit(1))
    return joined.select(
        "source_team_id", "team_tricode", "team_name",
        *[v.alias(k) for k, v in zero.items()],
        half_up_ratio(zero["total_points"], per, 1).alias("points_per_game"),
        half_up_ratio(zero["total_assists"], per, 1).alias("assists_per_game"),
        half_up_ratio(zero["total_rebounds"], per, 1).alias("rebounds_per_game"),
    )


def team_season_history(team_games: DataFrame) -> DataFrame:
    """Per team and labelled season, all game types: games, points and points per game."""
    agg = team_games.filter(has_label(F.col("season_label"))).groupBy("source_team_id", "season_label").agg(
        F.countDistinct("source_game_id").alias("games"),
        F.sum("points").cast("bigint").alias("points"),
    )
    return agg.select("*", half_up_ratio(F.col("points"), F.col("games"), 1).alias("points_per_game"))


def standings(team_games: DataFrame) -> DataFrame:
    """Regular-season standings per season, ranked.

    Only labelled games with exactly two teams count. A tie is neither a win nor
    a loss but counts in the averages. Rank: wins desc, losses asc, rounded
    points for desc, team name (code point), team id.
    """
    regular = team_games.filter((F.col("game_type") == "regular_season") & has_label(F.col("season_label")))
    paired = with_opponents(regular)
    agg = paired.groupBy("season_label", "source_team_id").agg(
        F.max("team_tricode").alias("team_tricode"),
        F.max("team_name").alias("team_name"),
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("result") == "W").alias("wins"),
        F.count_if(F.col("result") == "L").alias("losses"),
        F.sum("points").alias("_for"),
        F.sum("opponent_points").alias("_against"),
    )
    out = agg.select(
        "season_label", "source_team_id", "team_tricode", "team_name", "games", "wins", "losses",
        F.concat_ws("-", F.col("wins").cast("string"), F.col("losses").cast("string")).alias("record"),
        half_up_ratio(F.col("_for"), F.col("games"), 2).alias("avg_points_for"),
        half_up_ratio(F.col("_against"), F.col("games"), 2).alias("avg_points_against"),
    )
    w = Window.partitionBy("season_label").orderBy(
        F.col("wins").desc(), F.col("losses").asc(), F.col("avg_points_for").desc(),
        F.col("team_name").asc(), F.col("source_team_id").asc(),
    )
    return out.withColumn("rank", F.row_number().over(w))


def title_seasons(team_games: DataFrame, min_wins: int = 4) -> DataFrame:
    """Team seasons with at least ``min_wins`` wins in two-team finals games (round digit 4)."""
    finals = team_games.filter((F.col("game_type") == "playoffs") & is_finals_id(F.col("source_game_id")))
    wins = with_opponents(finals).filter(F.col("result") == "W")
    return (
        wins.groupBy("source_team_id", "season_label")
        .agg(F.count(F.lit(1)).alias("finals_wins"))
        .filter(F.col("finals_wins") >= min_wins)
    )


def title_counts(titles: DataFrame) -> DataFrame:
    """Number of title seasons per team."""
    return titles.groupBy("source_team_id").agg(F.count(F.lit(1)).alias("titles"))


def team_identities(records: DataFrame) -> DataFrame:
    """Every (id, tricode, city, name) a team used in regular-season games, with its calendar years."""
    regular = records.filter(F.col("game_type") == "regular_season")
    return regular.groupBy("source_team_id", "team_tricode", "team_city", "team_name").agg(
        F.array_sort(F.collect_set(F.year("game_date"))).alias("years")
    )


def other_teams(records: DataFrame, teams: DataFrame) -> DataFrame:
    """Teams without any regular-season record, ranked by name then id, with their count."""
    regular = records.filter(F.col("game_type") == "regular_season").select("source_team_id")
    others = teams.join(regular, "source_team_id", "left_anti").select(
        "source_team_id", "team_tricode", "team_name"
    )
    count = others.agg(F.count(F.lit(1)).alias("team_count"))
    w = Window.orderBy(F.col("team_name").asc(), F.col("source_team_id").asc())
    return others.crossJoin(F.broadcast(count)).select(
        F.row_number().over(w).alias("rank"), "source_team_id", "team_tricode", "team_name", "team_count"
    )


def missing_season_games(records: DataFrame, games: DataFrame, teams: DataFrame) -> DataFrame:
    """Regular-season games whose season label is missing, with sides and counts, for repair."""
    label = F.col("season_label")
    missing = games.filter(
        (F.col("game_type") == "regular_season") & (label.isNull() | (utrim(label) == ""))
    )
    counts = records.join(missing.select("source_game_id"), "source_game_id", "left_semi").groupBy(
        "source_game_id"
    ).agg(
        F.countDistinct("source_team_id").alias("teams"),
        F.countDistinct("source_person_id").alias("players"),
    )
    home = teams.select(F.col("source_team_id").alias("home_team_id"), F.col("team_tricode").alias("_home"))
    away = teams.select(F.col("source_team_id").alias("away_team_id"), F.col("team_tricode").alias("_away"))
    rows = (
        missing.join(home, "home_team_id", "left")
        .join(away, "away_team_id", "left")
        .join(counts, "source_game_id", "left")
    )
    total = missing.agg(F.count(F.lit(1)).alias("game_count"))
    rows = number_in_order(rows, [F.col("game_date_key").desc_nulls_last(), F.col("source_game_id").desc()], "rank")
    return rows.crossJoin(F.broadcast(total)).select(
        F.col("rank").cast("int").alias("rank"),
        "source_game_id",
        date_from_key(F.col("game_date_key")).alias("game_date"),
        F.coalesce(F.col("_home"), F.lit("?")).alias("home_tricode"),
        F.coalesce(F.col("_away"), F.lit("?")).alias("away_tricode"),
        F.coalesce(F.col("teams"), F.lit(0)).cast("bigint").alias("teams"),
        F.coalesce(F.col("players"), F.lit(0)).cast("bigint").alias("players"),
        "game_count",
    )
