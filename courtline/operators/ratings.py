"""Player ratings from scoring margins: a regularised least-squares fit over all games at once.

The system has one equation a game and one unknown a player. It is never gathered
in one place: the conjugate gradient method only needs the product of the sparse
weights with a vector, which is two joins and two sums, so every step runs on the
cluster and the driver sees a handful of totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.session import checkpoint_root

PLAYERS_ON_COURT = 5


def margin_weights(records: DataFrame, games: DataFrame) -> DataFrame:
    """Each player's signed share of playing time in every two-team regular-season game.

    Returns source_game_id, source_person_id, weight and margin. The margin and
    the positive weights are those of the team with the lower id; a team's
    weights sum up to five. Games in which a team has no playing time are left out.
    """
    regular = games.filter(F.col("game_type") == "regular_season").select("source_game_id")
    played = records.select(
        "source_game_id", "source_team_id", "source_person_id", "points", F.col("minutes_played_seconds").alias("seconds")
    ).join(regular, "source_game_id", "left_semi")
    teams = played.groupBy("source_game_id", "source_team_id").agg(F.sum("points").alias("points"), F.sum("seconds").alias("team_seconds"))
    in_game = Window.partitionBy("source_game_id")
    sign = F.when(F.col("source_team_id") == F.min("source_team_id").over(in_game), 1).otherwise(-1)
    teams = teams.select("*", sign.alias("sign"), F.count("*").over(in_game).alias("teams"), F.min("team_seconds").over(in_game).alias("least"))
    teams = teams.filter((F.col("teams") == 2) & (F.col("least") > 0))
    teams = teams.withColumn("margin", F.sum(F.col("sign") * F.col("points")).over(in_game))
    share = F.lit(PLAYERS_ON_COURT) * F.col("sign") * F.col("seconds") / F.col("team_seconds")
    return (
        played.filter("seconds > 0")
        .join(teams.select("source_game_id", "source_team_id", "sign", "team_seconds", "margin"), ["source_game_id", "source_team_id"])
        .groupBy("source_game_id", "source_person_id")
        .agg(F.sum(share).alias("weight"), F.first("margin").cast("double").alias("margin"))
    )


def kept_by(df: DataFrame, key: str) -> DataFrame:
    """Checkpoint a table dealt out by ``key``, so that later joins and sums by it move none of its rows.

    Spark forgets how a table is dealt out if it was written with adaptive execution.
    """
    spark = df.sparkSession
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    # Joins and sums before this step are still planned adaptively.
    df = df.checkpoint()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df.repartition(max(2 * spark.sparkContext.defaultParallelism, df.rdd.getNumPartitions()), key).checkpoint()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def ridge_solution(weights: DataFrame, row: str, column: str, target: str, penalty: float, tolerance: float) -> DataFrame:
    """Minimise the squared errors of ``target`` per ``row`` plus ``penalty`` times the squared solution.

    ``weights(row, column, weight, target)`` has the non-zero cells of the system.
    Returns ``column`` and solution, each within ``tolerance`` of the exact one:
    the distance is at most the length of the residual divided by ``penalty``.

    The cells are dealt out by row once and then stay where they are. Each step sends
    them one number a column and brings back only sums by column.
    """
    checkpoint_root(weights.sparkSession)
    cells = weights.select(F.col(row).alias("row"), F.col(column).alias("column"), "weight", F.col(target).alias("target"))
    cells = kept_by(cells, "row")
    w = F.col("weight")
    start = cells.groupBy("column").agg(F.sum(w * F.col("target")).alias("residual"), (F.sum(w * w) + penalty).alias("scale"))
    state = start.select("column", "scale", F.lit(0.0).alias("solution"), "residual", (F.col("residual") / F.col("scale")).alias("way"))
    cells = cells.drop("target")
    while True:
        sums = cells.join(F.broadcast(state.select("column", "way")), "column").groupBy("row").agg(F.sum(w * F.col("way")).alias("sum"))
        back = cells.join(sums.hint("merge"), "row").groupBy("column").agg(F.sum(w * F.col("sum")).alias("back"))
        state = state.join(back, "column").withColumn("back", F.col("back") + penalty * F.col("way")).checkpoint()
        r, b, scale = F.col("residual"), F.col("back"), F.col("scale")
        length, now, along, mixed, squared = state.agg(
            F.sum(r * r), F.sum(r * r / scale), F.sum(F.col("way") * b), F.sum(r * b / scale), F.sum(b * b / scale)
        ).first()
        if not length or length**0.5 <= tolerance * penalty:
            return state.select(F.col("column").alias(column), "solution")
        step = now / along
        turn = max(0.0, now - 2 * step * mixed + step * step * squared) / now
        left = r - step * b
        state = state.select(
            "column", "scale", (F.col("solution") + step * F.col("way")).alias("solution"), left.alias("residual"),
            (left / scale + turn * F.col("way")).alias("way"),
        )


def player_impact_ratings(
    records: DataFrame, games: DataFrame, players: DataFrame, penalty: float = 10.0, tolerance: float = 1e-7
) -> DataFrame:
    """How many points a player adds to a team's margin over a whole game, teammates and opponents allowed for.

    One row for each player with playing time in a regular-season game of two
    teams: source_person_id, display_name, games and rating. A player without a
    clear effect is drawn towards 0 by ``penalty``.
    """
    weights = margin_weights(records, games)
    checkpoint_root(records.sparkSession)
    weights = weights.checkpoint()
    ratings = ridge_solution(weights, "source_game_id", "source_person_id", "margin", penalty, tolerance)
    played = weights.groupBy("source_person_id").agg(F.count("*").alias("games"))
    names = players.select("source_person_id", "display_name")
    return played.join(ratings, "source_person_id").join(names, "source_person_id", "left").select(
        "source_person_id", "display_name", "games", F.col("solution").alias("rating")
    )
