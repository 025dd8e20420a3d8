"""From landed lines and listings to the canonical player-game record.

``normalize_records`` cleans every flattened entry and attaches its game
context; ``latest_records`` keeps the latest record per game, team and player,
the record set every batch analytic reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions import (
    as_double,
    blank_to_empty,
    blank_to_null,
    collapse_ws,
    listing_game_type,
    parse_ymd,
    player_display_name,
    playing_seconds,
    prefix_type,
    round_digit,
    row_fingerprint,
    season_label_from_date,
    season_start_year,
    series_key_from_id,
    team_display_name,
    truncated,
    utrim,
)
from courtline.schemas import (
    INGEST_ORDER,
    RAW_COUNT_COLUMNS,
    RAW_ID_COLUMNS,
    RAW_KEPT_TEXT_COLUMNS,
    RAW_NULLABLE_TEXT_COLUMNS,
    RAW_PERCENT_COLUMNS,
    RECORD_FIELDS,
    RECORD_KEY,
    RECORD_SCHEMA,
)
from courtline.sources.box_scores import parse_lines

LISTING_FIELDS = ["game_type", "season_label", "game_date", "matchup_label", "home_away"]


def game_context(listings: DataFrame) -> DataFrame:
    """Date, season, type, normalised matchup and side for every listing entry.

    ``listings`` is the output of ``read_game_listings``. The date falls back to
    the nested metadata only when the entry's own date is null; the season comes
    from the file's label, else from the date (October starts a season).
    """
    raw_date = F.when(F.col("game_date").isNull(), F.col("game_metadata.GAME_DATE")).otherwise(
        F.col("game_date")
    )
    d = parse_ymd(raw_date)
    label = utrim(F.col("season_label"))
    matchup = collapse_ws(F.col("matchup"))
    matchup = F.when(matchup != "", matchup)
    return listings.select(
        "source_file",
        "entry_no",
        "game_id",
        "team_id",
        d.alias("game_date"),
        F.when(label != "", label).otherwise(season_label_from_date(d)).alias("season_label"),
        listing_game_type(F.col("season_type")).alias("game_type"),
        matchup.alias("matchup_label"),
        F.when(matchup.contains("vs."), "home").when(matchup.contains("@"), "away").alias("home_away"),
    )


def _first_entries(ctx: DataFrame, keys: list[str], alias: str) -> DataFrame:
    """First entry in listing order (source_file, entry_no) per key."""
    entry = F.struct(
        "source_file", "entry_no", *LISTING_FIELDS
    )
    return ctx.groupBy(*keys).agg(F.min(entry).alias(alias))


def enrich_with_listings(entries: DataFrame, ctx: DataFrame, team_col: str = "source_team_id") -> DataFrame:
    """Attach to each entry the listing entry that supplies its game context.

    The chosen entry is the game's first entry for the entry's team, else the
    game's first entry, else none. Never multiplies rows: both sides are reduced
    to one row per key before the left joins. Adds listing_file,
    listing_entry_no and the five context fields with their defaults.
    """
    by_team = _first_entries(ctx.filter(F.col("team_id").isNotNull()), ["game_id", "team_id"], "_t")
    by_game = _first_entries(ctx, ["game_id"], "_g")
    joined = (
        entries.join(
            by_team,
            (entries["source_game_id"] == by_team["game_id"]) & (entries[team_col] == by_team["team_id"]),
            "left",
        )
        .drop("game_id", "team_id")
        .join(by_game, entries["source_game_id"] == by_game["game_id"], "left")
        .drop("game_id")
    )
    chosen = F.coalesce(F.col("_t"), F.col("_g"))
    return joined.withColumn("_chosen", chosen).drop("_t", "_g").select(
        "*",
        F.col("_chosen.source_file").alias("listing_file"),
        F.col("_chosen.entry_no").alias("listing_entry_no"),
        F.coalesce(F.col("_chosen.game_type"), prefix_type(F.col("source_game_id"))).alias("game_type"),
        F.coalesce(F.col("_chosen.season_label"), F.lit("")).alias("season_label"),
        F.col("_chosen.game_date").alias("game_date"),
        F.coalesce(F.col("_chosen.matchup_label"), F.lit("")).alias("matchup_label"),
        F.coalesce(F.col("_chosen.home_away"), F.lit("")).alias("home_away"),
    ).drop("_chosen")


def _typed_entry(key: Column) -> Column:
    """The canonical typed fields of one row key of a parsed line."""

    def cell(raw: str) -> Column:
        return F.col(raw)[key]

    cols = [key.try_cast("int").alias("row_index"), cell("gameId").alias("source_game_id")]
    cols += [truncated(cell(raw), "bigint").alias(name) for raw, name in RAW_ID_COLUMNS.items()]
    cols += [blank_to_empty(cell(raw)).alias(name) for raw, name in RAW_KEPT_TEXT_COLUMNS.items()]
    cols += [blank_to_null(cell(raw)).alias(name) for raw, name in RAW_NULLABLE_TEXT_COLUMNS.items()]
    cols += [truncated(cell(raw), "int").alias(name) for raw, name in RAW_COUNT_COLUMNS.items()]
    cols += [
        F.when(blank_to_null(cell(raw)).isNotNull(), as_double(cell(raw))).alias(name)
        for raw, name in RAW_PERCENT_COLUMNS.items()
    ]
    pm = cell("plusMinusPoints")
    cols.append(F.when(blank_to_null(pm).isNull(), F.lit(0.0)).otherwise(as_double(pm)).alias("plus_minus_points"))
    return F.struct(*cols)


def typed_entries(parsed: DataFrame) -> DataFrame:
    """Good lines of ``parse_lines`` to typed, trimmed canonical fields, one row per entry.

    Lines holding a non-numeric integer cell are left out whole. Each entry is
    generated whole from its line, so every cell is cleaned once per entry and
    the plan stays small. Game context is not yet attached.
    """
    good = parsed.filter(F.col("reason").isNull() & ~F.col("int_error"))
    typed = good.select(
        "source_file", "line_no", "file_modified",
        F.inline(F.transform(F.map_keys(F.col("gameId")), _typed_entry)),
    )
    return typed.withColumn("minutes_played_seconds", playing_seconds(F.col("minutes_raw"))).withColumn(
        "display_name",
        player_display_name(F.col("first_name"), F.col("family_name"), F.col("name_initial")),
    )


def with_fingerprint(df: DataFrame) -> DataFrame:
    return df.withColumn("source_row_hash", row_fingerprint({c: F.col(c) for c in df.columns}))


def normalize_records(lines: DataFrame, listings: DataFrame) -> DataFrame:
    """Every good flattened entry as a canonical record, with ingest-order columns.

    ``lines`` is the landed box-score log, ``listings`` the output of
    ``read_game_listings``. Lines holding a non-numeric integer cell are left
    out whole (see ``quarantined_lines``). Columns: source_file, line_no,
    row_index, file_modified, then the 42 record fields.
    """
    typed = typed_entries(parse_lines(lines))
    enriched = enrich_with_listings(typed, game_context(listings))
    return with_fingerprint(enriched).select(
        "source_file", "line_no", "row_index", F.col("file_modified").cast("timestamp").alias("file_modified"),
        *[F.col(f.name).cast(f.dataType) for f in RECORD_SCHEMA.fields],
    )


def ingest_order_desc() -> list:
    return [F.col(c).desc() for c in INGEST_ORDER]


def latest_records(normalized: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The latest normalised record per game, team and player, in ingest order.

    A later landed file replaces earlier stat lines; within a line a later row
    replaces an earlier one. Ingest-order columns are kept for downstream
    "latest value" choices. Ranking is one window per key; Spark limits each
    key to its first row before the shuffle, so repeated copies of a hot key
    are collapsed map-side.
    """
    keys = keys or RECORD_KEY
    w = Window.partitionBy(*keys).orderBy(*ingest_order_desc())
    return normalized.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def record_columns(df: DataFrame) -> DataFrame:
    """Only the 42 canonical fields."""
    return df.select(*RECORD_FIELDS)


def playing_time_seconds(flat: DataFrame) -> DataFrame:
    """Raw minutes text and the seconds played it is repaired to, per flattened entry."""
    raw = blank_to_null(F.col("minutes"))
    return flat.select(
        "source_file", "line_no", "row_index", raw.alias("minutes_raw"),
        playing_seconds(raw).alias("seconds"),
    )


def resolve_names(records: DataFrame) -> DataFrame:
    """Player display name and team display name of every record."""
    return records.select(
        *RECORD_KEY,
        player_display_name(F.col("first_name"), F.col("family_name"), F.col("name_initial")).alias(
            "display_name"
        ),
        team_display_name(F.col("team_city"), F.col("team_name")).alias("team_display_name"),
    )


def record_fingerprints(records: DataFrame) -> DataFrame:
    """Stored row hash of each record, recomputed from its fields."""
    return records.select(
        *RECORD_KEY, row_fingerprint({c: F.col(c) for c in records.columns}).alias("source_row_hash")
    )


def classify_games(records: DataFrame) -> DataFrame:
    """Per game: type, id prefix type, season year, playoff round, series key and legacy flag."""
    games = records.groupBy("source_game_id").agg(F.max("game_type").alias("game_type"))
    gid = F.col("source_game_id")
    playoff = F.col("game_type") == "playoffs"
    rnd = F.when(playoff, round_digit(gid))
    return games.select(
        "source_game_id",
        "game_type",
        prefix_type(gid).alias("prefix_type"),
        season_start_year(gid).cast("int").alias("season_start_year"),
        rnd.alias("round"),
        F.when(rnd.isNotNull(), series_key_from_id(gid)).alias("series_key"),
        (playoff & rnd.isNull()).alias("is_legacy"),
    )


def profile_records(normalized: DataFrame) -> DataFrame:
    """Dry-run profile before deduplication: rows and distinct games, teams and players."""
    return normalized.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("source_game_id").alias("games"),
        F.countDistinct("source_team_id").alias("teams"),
        F.countDistinct("source_person_id").alias("players"),
    )


def slice_records(normalized: DataFrame, start: int = 1000, limit: int = 5000) -> DataFrame:
    """A replay range in source order: skip ``start`` entries, keep the next ``limit``.

    record_number is the 1-based position in source order. At most
    start + limit rows are ranked (a top-k), so the cost is bounded by the range.
    """
    order = [F.col(c) for c in INGEST_ORDER]
    if limit <= 0:
        return normalized.limit(0).select(F.lit(0).cast("bigint").alias("record_number"), *RECORD_FIELDS)
    window = normalized.orderBy(*order).offset(start).limit(limit)
    w = Window.orderBy(*order)
    return window.select(
        (F.row_number().over(w) + F.lit(start)).cast("bigint").alias("record_number"), *RECORD_FIELDS
    )
