"""Named jobs over a landed data folder: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the landed tables as ``<name>.parquet``. Every job reads
the whole tables; results are lazy DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators import audit
from courtline.operators import leaders as ld
from courtline.operators import playoffs as po
from courtline.operators import records as rec
from courtline.operators import reports as rp
from courtline.operators import scores as sc
from courtline.operators import star
from courtline.operators import coverage as cov
from courtline.operators import incremental as inc
from courtline.operators.ordering import number_in_order
from courtline.operators.projection import fit_points_model, project_points
from courtline.operators.ratings import player_impact_ratings as impact_ratings
from courtline.plans.build import Build
from courtline.schemas import INGEST_ORDER, RECORD_KEY
from courtline.session import run_folder
from courtline.sources import box_scores as bx
from courtline.sources.tables import read_table, spread
from courtline.streaming import dashboard as db
from courtline.streaming import events as ev
from courtline.streaming import jobs as sj
from courtline.streaming import live as lv


# Sources and cleaning -------------------------------------------------------

def flatten_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return bx.flatten_box_scores(read_table(spark, data_dir, "box_score_files"))


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return bx.quarantined_lines(bx.parse_lines(read_table(spark, data_dir, "box_score_files")))


def read_game_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Build(spark, data_dir).listings


def game_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.game_context(Build(spark, data_dir).listings)


def playing_time_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.playing_time_seconds(flatten_box_scores(spark, data_dir))


def enrich_with_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Build(spark, data_dir)
    typed = rec.typed_entries(bx.parse_lines(b.lines))
    return rec.enrich_with_listings(typed, rec.game_context(b.listings)).select(
        "source_file", "line_no", "row_index", "listing_file", "listing_entry_no", *rec.LISTING_FIELDS
    )


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return Build(spark, data_dir).normalized


def latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.record_columns(Build(spark, data_dir).records)


def resolve_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.resolve_names(Build(spark, data_dir).records)


def record_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.record_fingerprints(rec.record_columns(Build(spark, data_dir).records))


def classify_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.classify_games(Build(spark, data_dir).records)


def profile_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.profile_records(Build(spark, data_dir).normalized)


def slice_records(spark: SparkSession, data_dir: str, start: int = 1000, limit: int = 5000) -> DataFrame:
    return rec.slice_records(Build(spark, data_dir).normalized, start, limit)


# Star schema ------------------------------------------------------------------

def dim_team(spark: SparkSession, data_dir: str) -> DataFrame:
    return Build(spark, data_dir).teams


def dim_player(spark: SparkSession, data_dir: str) -> DataFrame:
    return Build(spark, data_dir).players


def dim_game(spark: SparkSession, data_dir: str) -> DataFrame:
    return Build(spark, data_dir).games


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return Build(spark, data_dir).dates


def dim_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return Build(spark, data_dir).positions


def fact_player_game_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return Build(spark, data_dir).fact


def star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Build(spark, data_dir)
    return star.star_view(b.fact, b.games, b.teams, b.players)


def check_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Build(spark, data_dir)
    return star.check_integrity(spark, b.teams, b.players, b.games, b.dates, b.positions, b.fact)


# Documents and graph --------------------------------------------------------------


# Aggregates -------------------------------------------------------------------------

def team_game_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return Build(spark, data_dir).team_games


def pair_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.pair_opponents(Build(spark, data_dir).team_games)


def finals_team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.finals_team_games(Build(spark, data_dir).team_games)


def team_game_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Build(spark, data_dir)
    return sc.team_game_totals(b.records, b.games)


def player_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.player_season_totals(Build(spark, data_dir).records)


def season_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.season_summaries(Build(spark, data_dir).team_games)


def team_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Build(spark, data_dir)
    return sc.team_summaries(b.records, b.teams)


def team_season_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.team_season_history(Build(spark, data_dir).team_games)


def standings(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.standings(Build(spark, data_dir).team_games)


def title_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return Build(spark, data_dir).titles


def title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.title_counts(Build(spark, data_dir).titles)


def team_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.team_identities(Build(spark, data_dir).records)


def other_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Build(spark, data_dir)
    return sc.other_teams(b.records, b.teams)


def missing_season_games(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Build(spark, data_dir)
    return sc.missing_season_games(b.records, b.games, b.teams)


# Leaders ------------------------------------------------------------------------------

def team_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Build(spark, data_dir)
    return ld.team_leaders(b.records, b.players)


def team_top_players(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Build(spark, data_dir)
    return ld.team_top_players(b.records, b.players)


def season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Build(spark, data_dir)
    return ld.season_leaders(b.records, b.teams, b.players)


def team_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Build(spark, data_dir)
    return ld.team_directory(b.records, b.teams, ld.team_leaders(b.records, b.players), sc.title_counts(b.titles))


def conference_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Build(spark, data_dir)
    return ld.conference_standings(sc.standings(b.team_games), b.conferences, b.series)


# Playoffs -------------------------------------------------------------------------------

def playoff_series(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Build(spark, data_dir)
    return po.playoff_series(b.team_games, b.teams)


def infer_playoff_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Build(spark, data_dir)
    return po.infer_playoff_rounds(b.series, b.conferences)


def season_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Build(spark, data_dir)
    return po.season_champions(b.team_games, b.teams)


def _series_rounds(b: Build) -> DataFrame:
    return b.series_rounds


def playoff_bracket(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Build(spark, data_dir)
    return po.playoff_bracket(_series_rounds(b), b.conferences)


def playoffs_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Build(spark, data_dir)
    series = _series_rounds(b)
    return po.playoffs_complete(series, po.playoff_bracket(series, b.conferences))


def season_report(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Build(spark, data_dir)
    return rp.season_report(b.records, b.team_games, b.teams, b.players, b.conferences,
                            series=b.series, rounds=b.series_rounds)


def team_report(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Build(spark, data_dir)
    return rp.team_report(b.records, b.team_games, b.teams, b.players)


# Incremental loading and coverage -------------------------------------------------------

def load_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.load_watermarks(Build(spark, data_dir).games)


def discover_games(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Build(spark, data_dir)
    return inc.discover_games(b.listings, inc.load_watermarks(b.games))


def already_loaded_games(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Build(spark, data_dir)
    return inc.already_loaded_games(inc.discover_games(b.listings, inc.load_watermarks(b.games)), b.loaded_game_ids())


def new_games_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Build(spark, data_dir)
    wm = inc.load_watermarks(b.games)
    return inc.new_games_by_date(inc.discover_games(b.listings, wm), wm, b.loaded_game_ids())


def new_games_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Build(spark, data_dir)
    wm = inc.load_watermarks(b.games)
    return inc.new_games_by_id(inc.discover_games(b.listings, wm, mode="id"), wm)


def season_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.season_slices(spark, read_table(spark, data_dir, "game_listings"))


def coverage_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Build(spark, data_dir)
    return cov.coverage_manifest(b.listings, cov.landed_game_ids(bx.parse_lines(b.lines)), b.table("failed_downloads"))


def coverage_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return cov.coverage_status(coverage_manifest(spark, data_dir))


# Events and streaming -----------------------------------------------------------------------

def publish_events(spark: SparkSession, data_dir: str, run_id: str = "backfill") -> DataFrame:
    ordered = number_in_order(Build(spark, data_dir).normalized, [F.col(c) for c in INGEST_ORDER], "seq")
    log = run_folder(spark, "event-log")
    ev.publish_events(ordered, F.col("seq"), run_id).write.parquet(log)
    return spark.read.parquet(log)


def _events(data_dir: str, name: str = "player_game_events") -> sj.LogSource:
    return sj.LogSource(path=data_dir, name=name)


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    valid, _ = sj.decode_stream(spark, _events(data_dir))
    return valid.drop("timestamp", "batch")


def ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return sj.ingest_metrics(spark, _events(data_dir))


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return lv.flatten_events(spread(read_table(spark, data_dir, "player_game_events"), "partition", "offset")).drop("timestamp")


def live_team_game_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sj.live_table(spark, _events(data_dir), "live_team_game_totals")


def live_player_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sj.live_table(spark, _events(data_dir), "live_player_totals")


def live_team_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sj.live_table(spark, _events(data_dir), "live_team_totals")


def approx_team_games_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return sj.live_table(spark, _events(data_dir), "approx_team_games_seen")


def live_dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = sj.live_table(spark, _events(data_dir), "live_team_totals")
    return db.live_dashboard_snapshot(totals, read_table(spark, data_dir, "team_conferences"))


def materialize_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    return db.materialize_changelog(read_table(spark, data_dir, "live_changelog"))


def live_team_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return db.live_team_leaderboard(materialize_changelog(spark, data_dir), read_table(spark, data_dir, "team_conferences"))


def live_player_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return db.live_player_leaders(materialize_changelog(spark, data_dir), read_table(spark, data_dir, "team_conferences"))


def stream_into_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    records, _ = sj.stream_into_warehouse(spark, _events(data_dir), "star")
    return records


def stream_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    return sj.fan_out(spark, _events(data_dir))


# Ratings, projections and audits --------------------------------------------

PROJECTED_SEASON = "2024-25"


def player_impact_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each player moves the scoring margin, teammates and opponents allowed for."""
    b = Build(spark, data_dir)
    return impact_ratings(b.records, b.games, b.players)


def project_player_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of every player-game of a season as projected from the seasons before it."""
    model = run_folder(spark, "points-model")
    records = Build(spark, data_dir).records
    # The few columns that the model needs; it reads them several times.
    records = records.select(*RECORD_KEY, "season_label", "points", "minutes_played_seconds").checkpoint()
    fit_points_model(records, PROJECTED_SEASON, model)
    games = records.filter(F.col("season_label") == PROJECTED_SEASON).select(*RECORD_KEY, "points")
    return project_points(games, model).select(*RECORD_KEY, "points", "projected_points")


def correction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which landed line changed which stat of a player's game, from what to what."""
    return audit.correction_history(rec.typed_entries(bx.parse_lines(Build(spark, data_dir).lines)))


def reconcile_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stat lines that the landed files and the event log do not agree on."""
    landed = Build(spark, data_dir).records
    return audit.compare_record_sets(landed, stream_into_warehouse(spark, data_dir), ("landed", "streamed"))
