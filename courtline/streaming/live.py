"""Live totals over the event stream: a flat stream and running aggregates per key.

The aggregates have no event-time window: state is kept for every key and a
late event simply adds to its totals, so no watermark is set. Every message is
counted, replays included, and all game types mix. "Latest" values are the last
non-null value in arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.functions import json_object, numbers_as_text, whole_number
from courtline.streaming.events import arrival_order

_FLAT = T.StructType([
    T.StructField("payload", T.StructType([
        T.StructField("source_game_id", T.StringType()),
        T.StructField("source_team_id", T.StringType()),
        T.StructField("team_city", T.StringType()),
        T.StructField("team_name", T.StringType()),
        T.StructField("team_tricode", T.StringType()),
        T.StructField("source_person_id", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("season_label", T.StringType()),
        T.StructField("points", T.StringType()),
        T.StructField("assists", T.StringType()),
        T.StructField("rebounds_total", T.StringType()),
        T.StructField("turnovers", T.StringType()),
    ])),
])
_OBJECT_CHECK = T.StructType([T.StructField("payload", T.MapType(T.StringType(), T.StringType()))])


def flatten_events(log: DataFrame) -> DataFrame:
    """Twelve payload fields plus game-team, team and player keys, one row per object message.

    Versions are not validated. Messages whose value is not a JSON object with
    an object payload are skipped; missing keys give nulls, and any null part
    makes a key null.
    """
    text = log.select(
        "partition", "offset", "timestamp", F.explode(F.array(numbers_as_text(F.col("value")))).alias("value"))
    parsed = text.select(
        "partition", "offset", "timestamp",
        F.inline(F.array(F.struct(
            json_object(F.col("value"), _FLAT).alias("_e"),
            json_object(F.col("value"), _OBJECT_CHECK)["payload"].isNotNull().alias("_ok"),
        ))),
    ).filter(F.col("_ok"))
    p = "_e.payload."
    game = F.col(p + "source_game_id")
    team = whole_number(F.col(p + "source_team_id"))
    person = whole_number(F.col(p + "source_person_id"))
    return parsed.select(
        "partition", "offset", "timestamp",
        game.alias("source_game_id"), team.alias("source_team_id"),
        F.col(p + "team_city").alias("team_city"), F.col(p + "team_name").alias("team_name"),
        F.col(p + "team_tricode").alias("team_tricode"), person.alias("source_person_id"),
        F.col(p + "display_name").alias("display_name"), F.col(p + "season_label").alias("season_label"),
        *[whole_number(F.col(p + c)).alias(c) for c in ["points", "assists", "rebounds_total", "turnovers"]],
        F.concat(game, F.lit(":"), team.cast("string")).alias("game_team_key"),
        team.cast("string").alias("team_key"),
        person.cast("string").alias("player_key"),
    )


def _latest(c: str, alias: str | None = None) -> Column:
    return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), arrival_order())).alias(alias or c)


def live_team_game_totals(flat: DataFrame) -> DataFrame:
    """Running totals per game and team with the latest team identity."""
    return flat.filter(F.col("game_team_key").isNotNull()).groupBy("game_team_key").agg(
        _latest("source_game_id"), _latest("source_team_id"), _latest("team_tricode"),
        _latest("team_city"), _latest("team_name"),
        F.count(F.lit(1)).alias("player_rows_seen"),
        F.sum("points").alias("team_points"), F.sum("assists").alias("team_assists"),
        F.sum("rebounds_total").alias("team_rebounds"), F.sum("turnovers").alias("team_turnovers"),
    )


def live_player_totals(flat: DataFrame) -> DataFrame:
    """Running totals per player with the latest name and tricode."""
    return flat.filter(F.col("player_key").isNotNull()).groupBy("player_key").agg(
        _latest("source_person_id"), _latest("display_name"), _latest("team_tricode"),
        F.count(F.lit(1)).alias("player_rows_seen"),
        F.sum("points").alias("total_points"), F.sum("assists").alias("total_assists"),
        F.sum("rebounds_total").alias("total_rebounds"),
    )


def live_team_totals(flat: DataFrame) -> DataFrame:
    """Running totals per team with the exact number of distinct games seen.

    Streaming state keeps the set of the team's game ids, which grows with the
    team's schedule, not with the number of messages (replays add nothing).
    """
    return flat.filter(F.col("team_key").isNotNull()).groupBy("team_key").agg(
        _latest("source_team_id"), _latest("team_tricode"), _latest("team_city"), _latest("team_name"),
        F.size(F.collect_set("source_game_id")).cast("bigint").alias("games_seen"),
        F.sum("points").alias("total_points"), F.sum("assists").alias("total_assists"),
        F.sum("rebounds_total").alias("total_rebounds"), F.sum("turnovers").alias("total_turnovers"),
    )


def approx_team_games_seen(flat: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct games per team estimated with a HyperLogLog++ sketch of fixed size per team."""
    return flat.filter(F.col("team_key").isNotNull() & F.col("source_game_id").isNotNull()).groupBy(
        "team_key").agg(F.approx_count_distinct("source_game_id", rsd).cast("bigint").alias("games_seen_estimate"))
