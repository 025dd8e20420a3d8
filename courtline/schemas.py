"""Declared schemas and field lists shared by every job.

Schemas are stated once here and passed to every reader; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 34 columns of a landed box-score line, in the order the source writes them.
RAW_COLUMNS = [
    "gameId", "teamId", "teamCity", "teamName", "teamTricode", "teamSlug",
    "personId", "firstName", "familyName", "nameI", "playerSlug", "position",
    "comment", "jerseyNum", "minutes", "fieldGoalsMade", "fieldGoalsAttempted",
    "fieldGoalsPercentage", "threePointersMade", "threePointersAttempted",
    "threePointersPercentage", "freeThrowsMade", "freeThrowsAttempted",
    "freeThrowsPercentage", "reboundsOffensive", "reboundsDefensive",
    "reboundsTotal", "assists", "steals", "blocks", "turnovers", "foulsPersonal",
    "points", "plusMinusPoints",
]

# Raw integer cells: a line holding non-numeric text in any of these is quarantined.
RAW_ID_COLUMNS = {"teamId": "source_team_id", "personId": "source_person_id"}
RAW_COUNT_COLUMNS = {
    "fieldGoalsMade": "field_goals_made",
    "fieldGoalsAttempted": "field_goals_attempted",
    "threePointersMade": "three_pointers_made",
    "threePointersAttempted": "three_pointers_attempted",
    "freeThrowsMade": "free_throws_made",
    "freeThrowsAttempted": "free_throws_attempted",
    "reboundsOffensive": "rebounds_offensive",
    "reboundsDefensive": "rebounds_defensive",
    "reboundsTotal": "rebounds_total",
    "assists": "assists",
    "steals": "steals",
    "blocks": "blocks",
    "turnovers": "turnovers",
    "foulsPersonal": "fouls_personal",
    "points": "points",
}
RAW_PERCENT_COLUMNS = {
    "fieldGoalsPercentage": "field_goals_percentage",
    "threePointersPercentage": "three_pointers_percentage",
    "freeThrowsPercentage": "free_throws_percentage",
}
# Text cells whose blank value stays an empty string rather than null.
RAW_KEPT_TEXT_COLUMNS = {
    "teamCity": "team_city",
    "teamName": "team_name",
    "teamTricode": "team_tricode",
    "teamSlug": "team_slug",
    "firstName": "first_name",
    "familyName": "family_name",
}
# Text cells whose blank value becomes null.
RAW_NULLABLE_TEXT_COLUMNS = {
    "nameI": "name_initial",
    "playerSlug": "player_slug",
    "position": "position_code",
    "comment": "player_status_comment",
    "jerseyNum": "jersey_number",
    "minutes": "minutes_raw",
}

# The canonical player-game record: 36 required fields followed by 6 optional ones.
RECORD_SCHEMA = T.StructType([
    T.StructField("source_game_id", T.StringType()),
    T.StructField("source_team_id", T.LongType()),
    T.StructField("team_city", T.StringType()),
    T.StructField("team_name", T.StringType()),
    T.StructField("team_tricode", T.StringType()),
    T.StructField("team_slug", T.StringType()),
    T.StructField("source_person_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("family_name", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("name_initial", T.StringType()),
    T.StructField("player_slug", T.StringType()),
    T.StructField("position_code", T.StringType()),
    T.StructField("player_status_comment", T.StringType()),
    T.StructField("jersey_number", T.StringType()),
    T.StructField("minutes_raw", T.StringType()),
    T.StructField("minutes_played_seconds", T.IntegerType()),
    T.StructField("field_goals_made", T.IntegerType()),
    T.StructField("field_goals_attempted", T.IntegerType()),
    T.StructField("field_goals_percentage", T.DoubleType()),
    T.StructField("three_pointers_made", T.IntegerType()),
    T.StructField("three_pointers_attempted", T.IntegerType()),
    T.StructField("three_pointers_percentage", T.DoubleType()),
    T.StructField("free_throws_made", T.IntegerType()),
    T.StructField("free_throws_attempted", T.IntegerType()),
    T.StructField("free_throws_percentage", T.DoubleType()),
    T.StructField("rebounds_offensive", T.IntegerType()),
    T.StructField("rebounds_defensive", T.IntegerType()),
    T.StructField("rebounds_total", T.IntegerType()),
    T.StructField("assists", T.IntegerType()),
    T.StructField("steals", T.IntegerType()),
    T.StructField("blocks", T.IntegerType()),
    T.StructField("turnovers", T.IntegerType()),
    T.StructField("fouls_personal", T.IntegerType()),
    T.StructField("points", T.IntegerType()),
    T.StructField("plus_minus_points", T.DoubleType()),
    T.StructField("game_type", T.StringType()),
    T.StructField("season_label", T.StringType()),
    T.StructField("game_date", T.DateType()),
    T.StructField("matchup_label", T.StringType()),
    T.StructField("home_away", T.StringType()),
    T.StructField("source_row_hash", T.StringType()),
])
RECORD_FIELDS = [f.name for f in RECORD_SCHEMA.fields]
REQUIRED_RECORD_FIELDS = RECORD_FIELDS[:36]
RECORD_KEY = ["source_game_id", "source_team_id", "source_person_id"]

# Ingest order of a landed row: later files supersede earlier ones, then file, line and row.
INGEST_ORDER = ["file_modified", "source_file", "line_no", "row_index"]

# The twenty per-player measures carried by the fact table, documents and PLAYED_IN edges.
MEASURES = [
    "minutes_played_seconds", "field_goals_made", "field_goals_attempted",
    "field_goals_percentage", "three_pointers_made", "three_pointers_attempted",
    "three_pointers_percentage", "free_throws_made", "free_throws_attempted",
    "free_throws_percentage", "rebounds_offensive", "rebounds_defensive",
    "rebounds_total", "assists", "steals", "blocks", "turnovers", "fouls_personal",
    "points", "plus_minus_points",
]
PERCENT_MEASURES = ["field_goals_percentage", "three_pointers_percentage", "free_throws_percentage"]

# Landed tables in message-log layout (a Kafka topic or its file copy).
LOG_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
])

BOX_SCORE_LINES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("file_modified", T.TimestampNTZType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

LISTING_METADATA_SCHEMA = T.StructType([
    T.StructField("GAME_DATE", T.StringType()),
    T.StructField("SEASON_LABEL", T.StringType()),
    T.StructField("SEASON_TYPE", T.StringType()),
])

LISTING_ENTRY_SCHEMA = T.StructType([
    T.StructField("GAME_ID", T.StringType()),
    T.StructField("GAME_DATE", T.StringType()),
    T.StructField("TEAM_ID", T.LongType()),
    T.StructField("TEAM_ABBREVIATION", T.StringType()),
    T.StructField("MATCHUP", T.StringType()),
    T.StructField("game_metadata", LISTING_METADATA_SCHEMA),
])

GAME_LISTINGS_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("entry_no", T.IntegerType())]
    + LISTING_ENTRY_SCHEMA.fields
)

FAILED_DOWNLOADS_SCHEMA = T.StructType([
    T.StructField("game_id", T.StringType()),
    T.StructField("season_label", T.StringType()),
    T.StructField("season_type", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("attempted_at", T.TimestampNTZType()),
])

TEAM_CONFERENCES_SCHEMA = T.StructType([
    T.StructField("tricode", T.StringType()),
    T.StructField("conference", T.StringType()),
])

# Event envelope published for every record.
EVENT_TYPE = "player_game_record"
SCHEMA_VERSION = "1.0.0"
PRODUCER_NAME = "boxscore-producer"

# Season types of the schedule listings, in fetch order.
SEASON_TYPES = ["Regular Season", "Playoffs", "Pre Season", "All Star", "PlayIn"]

# Playoff round names by round number.
ROUND_NAMES = {1: "First Round", 2: "Conference Semifinals", 3: "Conference Finals", 4: "Finals"}

# Seeded position dimension: key, code and group, in seed order.
POSITION_SEEDS = [
    (1, "G", "Backcourt"),
    (2, "F", "Frontcourt"),
    (3, "C", "Frontcourt"),
    (4, "G-F", "Hybrid"),
    (5, "F-C", "Hybrid"),
    (6, "", "Unknown"),
]
