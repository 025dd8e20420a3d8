"""Readers for the landed tables, each with its declared schema.

A landed data folder holds one Parquet table per source: ``box_score_files``
(raw box-score log lines), ``game_listings`` (schedule entries),
``player_game_events`` and ``live_changelog`` (message logs),
``failed_downloads`` and ``team_conferences``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtline import schemas
from courtline.session import prepare

TABLE_SCHEMAS = {
    "box_score_files": schemas.BOX_SCORE_LINES_SCHEMA,
    "game_listings": schemas.GAME_LISTINGS_SCHEMA,
    "player_game_events": schemas.LOG_SCHEMA,
    "live_changelog": schemas.LOG_SCHEMA,
    "failed_downloads": schemas.FAILED_DOWNLOADS_SCHEMA,
    "team_conferences": schemas.TEAM_CONFERENCES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    prepare(spark)
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal the rows of a table of long texts over all cores by their ``keys``.

    Parsing these texts is the heaviest work per row, and only one task can read a
    row group of a Parquet file, however many rows it has and however many splits
    the file is cut into. So the rows are always dealt out before they are parsed.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(2 * cores, 8 * df.rdd.getNumPartitions()), *keys)


def read_box_score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "box_score_files")


def read_listing_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_listings")


def read_conferences(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "team_conferences")
