"""Star schema: dimensions, the player-game fact, the star view and integrity checks.

Dimensions take each entity's latest values in ingest order. ``order`` is a
sortable column (by default the struct of file_modified, source_file, line_no
and row_index); the latest row is the greatest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions import date_key
from courtline.schemas import INGEST_ORDER, MEASURES, PERCENT_MEASURES, POSITION_SEEDS, RECORD_KEY

TEAM_FIELDS = ["team_tricode", "team_name", "team_city", "team_slug"]
PLAYER_FIELDS = ["first_name", "family_name", "display_name", "name_initial", "player_slug"]


def ingest_order() -> Column:
    return F.struct(*INGEST_ORDER)


def _latest(df: DataFrame, key: str, fields: dict[str, str], order: Column | None) -> DataFrame:
    """Per key, the named fields of the greatest row by ``order`` (nulls included)."""
    order = ingest_order() if order is None else order
    latest = F.max_by(F.struct(*[F.col(src).alias(dst) for dst, src in fields.items()]), order)
    return df.groupBy(key).agg(latest.alias("_v")).select(key, "_v.*")


def dim_team(records: DataFrame, order: Column | None = None) -> DataFrame:
    """One row per team id with the tricode, name, city and slug of its latest record."""
    return _latest(records, "source_team_id", {f: f for f in TEAM_FIELDS}, order)


def dim_player(records: DataFrame, order: Column | None = None) -> DataFrame:
    """One row per player id with the names, slug, position and jersey of the latest record."""
    fields = {f: f for f in PLAYER_FIELDS}
    fields["primary_position"] = "position_code"
    fields["jersey_number"] = "jersey_number"
    return _latest(records, "source_person_id", fields, order)


def dim_date(records: DataFrame) -> DataFrame:
    """Calendar row for every date on which a recorded game was played."""
    d = F.col("full_date")
    iso_dow = F.weekday(d) + 1
    return (
        records.select(F.col("game_date").alias("full_date"))
        .filter(d.isNotNull())
        .distinct()
        .select(
            date_key(d).alias("date_key"),
            d.alias("full_date"),
            F.dayofmonth(d).alias("day_of_month"),
            F.month(d).alias("month_num"),
            F.date_format(d, "MMMM").alias("month_name"),
            F.quarter(d).alias("quarter_num"),
            F.year(d).alias("year_num"),
            iso_dow.cast("int").alias("day_of_week_num"),
            F.date_format(d, "EEEE").alias("day_of_week_name"),
            (iso_dow >= 6).alias("is_weekend"),
        )
    )


def dim_position(spark: SparkSession) -> DataFrame:
    """The six seeded positions; never depends on the records."""
    return spark.createDataFrame(
        POSITION_SEEDS, "position_key int, position_code string, position_group string"
    )


def position_key(code: Column) -> Column:
    """Seeded key of a position code: null or empty is Unknown (6), unseeded codes null."""
    lookup = F.create_map(*[F.lit(x) for key, c, _ in POSITION_SEEDS for x in (c, key)])
    return F.when(code.isNull() | (code == ""), F.lit(6)).otherwise(lookup[code]).cast("int")


def position_group(code: Column) -> Column:
    lookup = F.create_map(*[F.lit(x) for _, c, g in POSITION_SEEDS for x in (c, g)])
    return lookup[code]


def _latest_non_null(value: Column, order: Column) -> Column:
    return F.max_by(value, F.when(value.isNotNull(), order))


def dim_game(records: DataFrame, order: Column | None = None) -> DataFrame:
    """Type, season, date key, matchup and home and away teams per game.

    Each column is the latest non-null value among the game's records (an empty
    string counts as a value), so results do not depend on batch boundaries.
    Home and away are the teams of the latest records with that side.
    """
    order = ingest_order() if order is None else order
    side = F.col("home_away")
    return records.groupBy("source_game_id").agg(
        _latest_non_null(F.col("game_type"), order).alias("game_type"),
        _latest_non_null(F.col("season_label"), order).alias("season_label"),
        _latest_non_null(date_key(F.col("game_date")), order).alias("game_date_key"),
        _latest_non_null(F.col("matchup_label"), order).alias("matchup_label"),
        F.max_by(F.col("source_team_id"), F.when(side == "home", order)).alias("home_team_id"),
        F.max_by(F.col("source_team_id"), F.when(side == "away", order)).alias("away_team_id"),
    )



def fact_player_game_stats(records: DataFrame, games: DataFrame) -> DataFrame:
    """One fact row per record with resolved date and position keys and the 20 measures.

    Percentages are stored as decimal(5,4) rounded half-up (NaN as null);
    plus/minus is rounded half away from zero to an integer.
    """
    measures = []
    for m in MEASURES:
        c = F.col(m)
        if m in PERCENT_MEASURES:
            c = F.when(~F.isnan(c), c).try_cast("decimal(5,4)")
        elif m == "plus_minus_points":
            c = F.round(c, 0).try_cast("int")
        measures.append(c.alias(m))
    keyed = records.join(games.select("source_game_id", F.col("game_date_key").alias("date_key")),
                         "source_game_id", "left")
    return keyed.select(
        *RECORD_KEY, "date_key", position_key(F.col("position_code")).alias("position_key"),
        *measures, "player_status_comment", "source_row_hash",
    )


def star_view(fact: DataFrame, games: DataFrame, teams: DataFrame, players: DataFrame) -> DataFrame:
    """Fact rows joined to their game, team and player dimensions."""
    return (
        fact.select(*RECORD_KEY, "points", "assists", "rebounds_total")
        .join(games.select("source_game_id", "game_type", "season_label"), "source_game_id")
        .join(teams.select("source_team_id", "team_tricode", "team_name"), "source_team_id")
        .join(players.select("source_person_id", "display_name"), "source_person_id")
        .select(*RECORD_KEY, "game_type", "season_label", "team_tricode", "team_name",
                "display_name", "points", "assists", "rebounds_total")
    )


def _duplicates(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).count().agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("v"))


def _missing(df: DataFrame, col: str, dim: DataFrame, dim_col: str) -> DataFrame:
    present = df.filter(F.col(col).isNotNull())
    return present.join(dim.select(F.col(dim_col).alias(col)).distinct(), col, "left_anti").agg(
        F.count(F.lit(1)).alias("v")
    )


def check_integrity(spark: SparkSession, teams: DataFrame, players: DataFrame, games: DataFrame,
                    dates: DataFrame, positions: DataFrame, fact: DataFrame) -> DataFrame:
    """Key, not-null and reference violations of the star tables, one row per check."""
    checks = [
        ("dim_team", "unique_key", _duplicates(teams, ["source_team_id"])),
        ("dim_player", "unique_key", _duplicates(players, ["source_person_id"])),
        ("dim_game", "unique_key", _duplicates(games, ["source_game_id"])),
        ("dim_date", "unique_key", _duplicates(dates, ["date_key"])),
        ("fact", "unique_grain", _duplicates(fact, RECORD_KEY)),
        ("fact", "not_null_keys", fact.agg(F.count_if(
            F.col("source_game_id").isNull() | F.col("source_team_id").isNull()
            | F.col("source_person_id").isNull()).alias("v"))),
        ("fact", "game_exists", _missing(fact, "source_game_id", games, "source_game_id")),
        ("fact", "team_exists", _missing(fact, "source_team_id", teams, "source_team_id")),
        ("fact", "player_exists", _missing(fact, "source_person_id", players, "source_person_id")),
        ("fact", "date_exists", _missing(fact, "date_key", dates, "date_key")),
        ("dim_position", "seeded", positions.agg(
            (F.lit(len(POSITION_SEEDS)) - F.countDistinct(F.when(
                F.col("position_code").isin([c for _, c, _ in POSITION_SEEDS]),
                F.col("position_code")))).alias("v"))),
    ]
    out = None
    for table, rule, df in checks:
        row = df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                        F.coalesce(F.col("v"), F.lit(0)).cast("bigint").alias("violations"))
        out = row if out is None else out.unionByName(row)
    return out
