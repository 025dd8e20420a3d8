"""Schedule listings: one entry per game and team, season label and type from the file name.

A listing file is named ``games_<season label>_<season type>.json`` (type with
underscores for spaces) and holds a JSON array of entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.functions.text import basename, utrim
from courtline.schemas import LISTING_ENTRY_SCHEMA

_NAME = r"^games_([^_]+)_(.+)\.json$"


def read_listing_files(spark: SparkSession, path_glob: str) -> DataFrame:
    """Read listing files (JSON arrays) into the landed layout: file, 0-based entry number, fields.

    A missing or corrupt file gives no rows.
    """
    files = spark.read.text(path_glob, wholetext=True).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.from_json("value", T.ArrayType(LISTING_ENTRY_SCHEMA)).alias("entries"),
    )
    return files.select("source_file", F.posexplode("entries").alias("entry_no", "e")).select(
        "source_file", F.col("entry_no").cast("int"), "e.*"
    )


def read_game_listings(entries: DataFrame) -> DataFrame:
    """Listing entries with a game id, stamped with season label and type from the file name.

    Repeated entries are kept; (source_file, entry_no) is listing order.
    """
    name = basename(F.col("source_file"))
    return entries.filter(F.col("GAME_ID").isNotNull() & (utrim(F.col("GAME_ID")) != "")).select(
        "source_file",
        "entry_no",
        F.col("GAME_ID").alias("game_id"),
        F.col("GAME_DATE").alias("game_date"),
        F.col("TEAM_ID").alias("team_id"),
        F.col("TEAM_ABBREVIATION").alias("team_abbreviation"),
        F.col("MATCHUP").alias("matchup"),
        F.regexp_extract(name, _NAME, 1).alias("season_label"),
        F.regexp_replace(F.regexp_extract(name, _NAME, 2), "_", " ").alias("season_type"),
        "game_metadata",
    )


# The listing entries with a game id, stamped from the file name, stated in SQL
# over the landed table ``game_listings``.
READ_GAME_LISTINGS_SQL = """
SELECT source_file, entry_no, GAME_ID AS game_id, GAME_DATE AS game_date, TEAM_ID AS team_id,
       TEAM_ABBREVIATION AS team_abbreviation, MATCHUP AS matchup,
       regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '^games_([^_]+)_(.+)\\.json$', 1) AS season_label,
       replace(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '^games_([^_]+)_(.+)\\.json$', 2), '_', ' ')
           AS season_type,
       game_metadata
FROM game_listings
WHERE GAME_ID IS NOT NULL AND trim(GAME_ID) <> ''
"""
