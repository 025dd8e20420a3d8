"""Incremental loading: watermarks, discovery of listed games, and what is new.

The warehouse's high-water marks narrow the listings scanned; set operations
against loaded games are semi and anti joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions import date_from_key, parse_ymd, season_label_for_year, utrim
from courtline.functions.text import basename
from courtline.operators.ordering import number_in_order
from courtline.schemas import SEASON_TYPES


def load_watermarks(games: DataFrame) -> DataFrame:
    """Greatest loaded game date and greatest loaded game id (string order); nulls when empty."""
    return games.agg(
        F.max(date_from_key(F.col("game_date_key"))).alias("max_game_date"),
        F.max("source_game_id").alias("max_game_id"),
    )


def _type_rank(season_type: Column) -> Column:
    return F.array_position(F.array(*[F.lit(t) for t in SEASON_TYPES]), season_type)


def scan_start_by_date(watermarks: DataFrame, start_year: int, end_year: int, lookback_years: int) -> Column:
    guess = F.coalesce(F.year("max_game_date") - F.lit(max(0, lookback_years - 1)), F.lit(start_year))
    return F.least(F.greatest(F.lit(start_year), guess), F.lit(end_year))


def scan_start_by_id(start_year: int, end_year: int) -> Column:
    yy = F.substring("max_game_id", 4, 2)
    guess = F.when(yy.rlike(r"^[0-9]{2}$"), F.lit(2000) + yy.cast("int"))
    return F.least(F.greatest(F.lit(start_year), F.coalesce(guess, F.lit(start_year))), F.lit(end_year))


def discover_games(listings: DataFrame, watermarks: DataFrame, start_year: int = 2000, end_year: int = 2025,
                   lookback_years: int = 1, mode: str = "date") -> DataFrame:
    """Candidate games with dates from the listings of the season range the watermark points to.

    The date is the first 10 characters of the trimmed listing date; invalid
    dates are skipped. A game's date is that of its last valid row, rows read
    in season-year order, then season-type order, then entry order.
    """
    start = (scan_start_by_date(watermarks, start_year, end_year, lookback_years) if mode == "date"
             else scan_start_by_id(start_year, end_year))
    bounds = watermarks.select(start.alias("_start"))
    year = F.substring("season_label", 1, 4).try_cast("int")
    d = parse_ymd(F.substring(utrim(F.col("game_date")), 1, 10))
    rows = (
        listings.filter(F.col("game_id").isNotNull() & F.col("game_date").isNotNull())
        .filter(F.col("season_type").isin(SEASON_TYPES))
        .select("game_id", year.alias("_year"), _type_rank(F.col("season_type")).alias("_type"),
                "source_file", "entry_no", d.alias("_date"))
        .crossJoin(F.broadcast(bounds))
        .filter((F.col("_year") >= F.col("_start")) & (F.col("_year") <= end_year) & F.col("_date").isNotNull())
    )
    order = F.struct("_year", "_type", "source_file", "entry_no")
    return rows.groupBy("game_id").agg(F.max_by("_date", order).alias("game_date"))


def already_loaded_games(candidates: DataFrame, loaded_ids: DataFrame) -> DataFrame:
    """Candidates whose id is a loaded game id exactly."""
    return candidates.join(loaded_ids.select(F.col("source_game_id").alias("game_id")), "game_id", "left_semi")


def _number(df: DataFrame, order: list[Column], max_new: int | None) -> DataFrame:
    if max_new is not None:
        df = df.orderBy(*order).limit(max_new)
    out = number_in_order(df, order, "pick_order").withColumn("pick_order", F.col("pick_order").cast("int"))
    return out.select("pick_order", "game_id", "game_date")


def new_games_by_date(candidates: DataFrame, watermarks: DataFrame, loaded_ids: DataFrame,
                      max_new: int | None = None, include_late: bool = False) -> DataFrame:
    """Games after the date watermark not yet loaded, numbered by date then id.

    Unloaded games dated on or before the watermark are not selected unless
    ``include_late`` is set.
    """
    fresh = candidates.join(loaded_ids.select(F.col("source_game_id").alias("game_id")), "game_id", "left_anti")
    if not include_late:
        wm = watermarks.select("max_game_date")
        fresh = fresh.crossJoin(F.broadcast(wm)).filter(
            F.col("max_game_date").isNull() | (F.col("game_date") > F.col("max_game_date"))
        )
    return _number(fresh, [F.col("game_date"), F.col("game_id")], max_new)


def new_games_by_id(candidates: DataFrame, watermarks: DataFrame, max_new: int | None = None) -> DataFrame:
    """Ids above the id watermark in id order, without an existence check."""
    wm = watermarks.select("max_game_id")
    fresh = candidates.crossJoin(F.broadcast(wm)).filter(
        F.col("max_game_id").isNull() | (F.col("game_id") > F.col("max_game_id"))
    )
    return _number(fresh, [F.col("game_id")], max_new)


def season_slices(spark: SparkSession, listing_entries: DataFrame, start_year: int = 2000, end_year: int = 2025,
                  season_types: list[str] | None = None) -> DataFrame:
    """Season and season-type slices of a year range, flagging those whose listing is stored."""
    season_types = season_types or SEASON_TYPES
    types = spark.createDataFrame(list(enumerate(season_types)), "type_rank int, season_type string")
    years = spark.range(start_year, end_year + 1).select(F.col("id").cast("int").alias("year"))
    slices = years.crossJoin(F.broadcast(types)).select(
        "year", "type_rank", "season_type", season_label_for_year(F.col("year")).alias("season_label"))
    file_name = F.concat(F.lit("games_"), F.col("season_label"), F.lit("_"),
                         F.regexp_replace("season_type", " ", "_"), F.lit(".json"))
    stored = listing_entries.select(basename(F.col("source_file")).alias("_file")).distinct().withColumn(
        "listed", F.lit(True))
    w = Window.orderBy("year", "type_rank")
    return slices.join(stored, file_name == F.col("_file"), "left").select(
        F.row_number().over(w).alias("slice_order"), "season_label", "season_type",
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
    )


# Season slices of 2000-2025 and the five types, flagged when their listing file is stored,
# stated in SQL over the landed table ``game_listings``.
SEASON_SLICES_SQL = """
WITH years AS (SELECT range AS year FROM range(2000, 2026)),
types AS (
    SELECT * FROM (VALUES (0, 'Regular Season'), (1, 'Playoffs'), (2, 'Pre Season'), (3, 'All Star'),
                          (4, 'PlayIn')) t(type_rank, season_type)
),
slices AS (
    SELECT year, type_rank, season_type,
           printf('%d-%02d', year, (year + 1) % 100) AS season_label
    FROM years CROSS JOIN types
),
stored AS (SELECT DISTINCT regexp_extract(source_file, '([^/]*)$', 1) AS file FROM game_listings)
SELECT row_number() OVER (ORDER BY year, type_rank) AS slice_order, season_label, season_type,
       EXISTS (SELECT 1 FROM stored
               WHERE stored.file = 'games_' || season_label || '_' || replace(season_type, ' ', '_') || '.json')
           AS listed
FROM slices
"""
