"""Live dashboard: the live tables' changelog materialised, and the leaderboards read from it.

Ranking runs on materialised tables (a batch read), since a stream cannot be
ranked directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.functions import half_up_ratio, team_display_name, utrim, whole_number
from courtline.streaming.events import arrival_order

TEAM_TOPIC = "TEAM_STREAM_TOTALS"
PLAYER_TOPIC = "PLAYER_STREAM_TOTALS"
_TEXT_MAP = T.MapType(T.StringType(), T.StringType())


def _counter(m, name: str):
    return F.coalesce(m[name].try_cast("double").try_cast("bigint"), F.lit(0)).cast("bigint")


def materialize_changelog(changelog: DataFrame) -> DataFrame:
    """Latest row per (topic, id) of the live tables' changelog.

    Tombstones are skipped; values may be flat or wrapped in ``ROW``; ids that
    are missing, blank or not integers are skipped; null counters read as 0.
    """
    top = F.from_json(F.col("value"), _TEXT_MAP)
    parsed = changelog.filter(F.col("value").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", "value", F.inline(F.array(F.struct(top.alias("_top")))))
    id_field = F.when(F.col("topic") == TEAM_TOPIC, "SOURCE_TEAM_ID").otherwise("SOURCE_PERSON_ID")
    wrapped = F.from_json(F.col("_top")["ROW"], _TEXT_MAP)
    use_row = (~F.map_contains_key("_top", id_field)) & wrapped.isNotNull()
    body = parsed.select("topic", "partition", "offset", "timestamp", "value",
                         F.when(use_row, wrapped).otherwise(F.col("_top")).alias("_m"))
    m = F.col("_m")
    raw_id = utrim(F.when(F.col("topic") == TEAM_TOPIC, m["SOURCE_TEAM_ID"]).otherwise(m["SOURCE_PERSON_ID"]))
    # "123.0" is an id only as a JSON number, not as text; a message may hold the other topic's id, too.
    is_text = F.when(F.col("topic") == TEAM_TOPIC, F.col("value").rlike(r'"SOURCE_TEAM_ID"\s*:\s*"')).otherwise(
        F.col("value").rlike(r'"SOURCE_PERSON_ID"\s*:\s*"'))
    form = F.when(is_text, F.lit("^[-+]?[0-9]+$")).otherwise(F.lit(r"^[-+]?[0-9]+(\.0+)?$"))
    entity = F.when(F.regexp_like(raw_id, form), whole_number(raw_id))
    rows = body.filter(F.col("topic").isin(TEAM_TOPIC, PLAYER_TOPIC)).select(
        "topic", entity.alias("entity_id"), arrival_order().alias("_order"),
        F.struct(
            m["TEAM_TRICODE"].alias("team_tricode"),
            F.when(F.col("topic") == TEAM_TOPIC, m["TEAM_CITY"]).alias("team_city"),
            F.when(F.col("topic") == TEAM_TOPIC, m["TEAM_NAME"]).otherwise(m["DISPLAY_NAME"]).alias("name"),
            F.when(F.col("topic") == TEAM_TOPIC, _counter(m, "GAMES_SEEN"))
            .otherwise(_counter(m, "PLAYER_ROWS_SEEN")).alias("rows_or_games_seen"),
            _counter(m, "TOTAL_POINTS").alias("total_points"),
            _counter(m, "TOTAL_ASSISTS").alias("total_assists"),
            _counter(m, "TOTAL_REBOUNDS").alias("total_rebounds"),
            F.when(F.col("topic") == TEAM_TOPIC, _counter(m, "TOTAL_TURNOVERS")).alias("total_turnovers"),
        ).alias("_v"),
    ).filter(F.col("entity_id").isNotNull())
    return rows.groupBy("topic", "entity_id").agg(F.max_by("_v", "_order").alias("_v")).select(
        "topic", "entity_id", "_v.*")


def _league(df: DataFrame, conferences: DataFrame) -> DataFrame:
    tricodes = conferences.select(F.col("tricode").alias("_t"))
    return df.join(tricodes, utrim(F.col("team_tricode")) == F.col("_t"), "left_semi")


def team_leaderboard(totals: DataFrame, conferences: DataFrame) -> DataFrame:
    """League teams ranked by points, then points per game, display name and id.

    ``totals`` has team_id, team_tricode, team_city, team_name, games_seen and
    total_points (plus any other totals to carry).
    """
    league = _league(totals, conferences)
    ppg = F.when(F.col("games_seen") > 0, half_up_ratio(F.col("total_points"), F.col("games_seen"), 2)).otherwise(0.0)
    named = league.withColumn("points_per_game", ppg).withColumn(
        "team_name", team_display_name(F.col("team_city"), F.col("team_name")))
    w = Window.orderBy(F.col("total_points").desc(), F.col("points_per_game").desc(),
                       F.col("team_name").asc(), F.col("team_id").asc())
    return named.withColumn("rank", F.row_number().over(w))


def live_team_leaderboard(materialized: DataFrame, conferences: DataFrame) -> DataFrame:
    """Team leaderboard from the materialised changelog."""
    teams = materialized.filter(F.col("topic") == TEAM_TOPIC).select(
        F.col("entity_id").alias("team_id"), "team_tricode", "team_city", "name",
        F.col("rows_or_games_seen").alias("games_seen"), "total_points", "total_assists", "total_rebounds",
        "total_turnovers").withColumnRenamed("name", "team_name")
    return team_leaderboard(teams, conferences).select(
        "rank", "team_id", "team_tricode", "team_name", "games_seen", "total_points", "points_per_game",
        "total_assists", "total_rebounds", "total_turnovers")


def live_player_leaders(materialized: DataFrame, conferences: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` league players in points, assists and rebounds."""
    players = _league(materialized.filter(F.col("topic") == PLAYER_TOPIC), conferences)
    long = players.select(
        F.col("entity_id").alias("source_person_id"), F.col("name").alias("display_name"), "team_tricode",
        "total_points", "total_assists", "total_rebounds",
    ).unpivot(["source_person_id", "display_name", "team_tricode"],
              ["total_points", "total_assists", "total_rebounds"], "_c", "total")
    category = F.regexp_replace(F.col("_c"), "^total_", "")
    w = Window.partitionBy("category").orderBy(
        F.col("total").desc(), F.coalesce(F.col("display_name"), F.lit("")).asc(), F.col("source_person_id").asc())
    return long.withColumn("category", category).withColumn("rank", F.row_number().over(w)).filter(
        F.col("rank") <= k).select("category", "rank", "source_person_id", "display_name", "team_tricode", "total")


def live_dashboard_snapshot(team_totals: DataFrame, conferences: DataFrame) -> DataFrame:
    """Team leaderboard straight from the live team totals (in place of the changelog)."""
    teams = team_totals.select(
        F.col("source_team_id").alias("team_id"), F.col("team_tricode"), "team_city", "team_name",
        "games_seen", "total_points")
    return team_leaderboard(teams, conferences).select(
        "rank", "team_id", "team_tricode", "team_name", "games_seen", "total_points", "points_per_game")


# The latest row per (topic, id) of the live tables' changelog, stated in SQL over the
# landed table ``live_changelog``.
MATERIALIZE_CHANGELOG_SQL = """
WITH msgs AS (
    SELECT topic, "partition", "offset", "timestamp",
           CASE WHEN json_extract(value, CASE WHEN topic = 'TEAM_STREAM_TOTALS' THEN '$.SOURCE_TEAM_ID'
                                              ELSE '$.SOURCE_PERSON_ID' END) IS NULL
                     AND json_type(value, '$.ROW') = 'OBJECT'
                THEN json_extract(value, '$.ROW')::VARCHAR ELSE value END AS v
    FROM live_changelog
    WHERE value IS NOT NULL AND json_valid(value)
      AND topic IN ('TEAM_STREAM_TOTALS', 'PLAYER_STREAM_TOTALS')
),
typed AS (
    SELECT topic, "partition", "offset", "timestamp", v,
           trim(json_extract_string(v, CASE WHEN topic = 'TEAM_STREAM_TOTALS' THEN '$.SOURCE_TEAM_ID'
                                            ELSE '$.SOURCE_PERSON_ID' END)) AS raw_id
    FROM msgs
),
kept AS (
    SELECT *, TRY_CAST(TRY_CAST(raw_id AS DOUBLE) AS BIGINT) AS entity_id,
           row_number() OVER (PARTITION BY topic, TRY_CAST(TRY_CAST(raw_id AS DOUBLE) AS BIGINT)
                              ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
    FROM typed
    WHERE regexp_matches(raw_id, '^[-+]?[0-9]+(\\.0+)?$')
)
SELECT topic, entity_id,
       json_extract_string(v, '$.TEAM_TRICODE') AS team_tricode,
       CASE WHEN topic = 'TEAM_STREAM_TOTALS' THEN json_extract_string(v, '$.TEAM_CITY') END AS team_city,
       CASE WHEN topic = 'TEAM_STREAM_TOTALS' THEN json_extract_string(v, '$.TEAM_NAME')
            ELSE json_extract_string(v, '$.DISPLAY_NAME') END AS name,
       coalesce(TRY_CAST(TRY_CAST(json_extract_string(v, CASE WHEN topic = 'TEAM_STREAM_TOTALS'
           THEN '$.GAMES_SEEN' ELSE '$.PLAYER_ROWS_SEEN' END) AS DOUBLE) AS BIGINT), 0) AS rows_or_games_seen,
       coalesce(TRY_CAST(TRY_CAST(json_extract_string(v, '$.TOTAL_POINTS') AS DOUBLE) AS BIGINT), 0) AS total_points,
       coalesce(TRY_CAST(TRY_CAST(json_extract_string(v, '$.TOTAL_ASSISTS') AS DOUBLE) AS BIGINT), 0) AS total_assists,
       coalesce(TRY_CAST(TRY_CAST(json_extract_string(v, '$.TOTAL_REBOUNDS') AS DOUBLE) AS BIGINT), 0)
           AS total_rebounds,
       CASE WHEN topic = 'TEAM_STREAM_TOTALS' THEN
           coalesce(TRY_CAST(TRY_CAST(json_extract_string(v, '$.TOTAL_TURNOVERS') AS DOUBLE) AS BIGINT), 0)
       END AS total_turnovers
FROM kept
WHERE rn = 1
"""
