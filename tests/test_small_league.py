"""Values of the model, analytic and incremental operators on one small league.

Two made-up teams meet twice. Player 12 plays the first game for the Gulls and
the second for the Bears, and players 12 and 22 are tied at ten points. All
expected rows are worked out by hand.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from courtline.operators import coverage as cov
from courtline.operators import incremental as inc
from courtline.operators import leaders as ld
from courtline.operators import records as rec
from courtline.operators import scores as sc
from courtline.operators import star
from courtline.sources.listings import read_game_listings

from helpers import game_line, lines_df, listings_df, player

SEASON = "2023-24"
FIRST, SECOND = "0022300001", "0022300002"
BEARS = {"city": "Bay", "name": "Bears", "tri": "BBR"}


def _listed(*games):
    """Two listing entries for each (game id, date, home, away)."""
    tricodes = {1: "PGU", 2: "BBR"}
    entries = []
    for game_id, date, home, away in games:
        h, a = tricodes[home], tricodes[away]
        entries.append(("games_2023-24_Regular_Season.json", game_id, date, home, h, f"{h} vs. {a}"))
        entries.append(("games_2023-24_Regular_Season.json", game_id, date, away, a, f"{a} @ {h}"))
    return entries


@pytest.fixture(scope="module")
def normalized(spark):
    first = [
        player(1, 11, 20, first="Ada", family="Ray", assists=5, rebounds=4),
        player(1, 12, 10, first="Bo", family="Sun", assists=2, rebounds=6),
        player(2, 21, 15, first="Cy", family="Tan", assists=7, rebounds=3, **BEARS),
        player(2, 22, 10, first="Di", family="Urs", assists=1, rebounds=9, position="C", **BEARS),
    ]
    second = [
        player(2, 21, 12, first="Cy", family="Tan", assists=3, rebounds=1, **BEARS),
        player(2, 12, 8, first="Bo", family="Sun", assists=0, rebounds=2, position="F", **BEARS),
        player(1, 11, 25, first="Ada", family="Ray", assists=4, rebounds=5),
    ]
    lines = lines_df(spark, [("a.jsonl", game_line(FIRST, first)), ("a.jsonl", game_line(SECOND, second))])
    listings = listings_df(spark, _listed((FIRST, "2023-11-01", 1, 2), (SECOND, "2023-11-04", 2, 1)))
    return rec.normalize_records(lines, read_game_listings(listings)).checkpoint()


@pytest.fixture(scope="module")
def league(normalized):
    """The records and what most operators take besides them."""
    records = rec.latest_records(normalized).checkpoint()
    teams, players, games = (f(records).checkpoint() for f in (star.dim_team, star.dim_player, star.dim_game))
    return records, teams, players, games


def _set(df, *columns):
    rows = [tuple(r) for r in df.select(*columns).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_dimensions(league):
    records, teams, players, games = league
    assert _set(teams, "source_team_id", "team_tricode", "team_city", "team_name") == {
        (1, "PGU", "Port", "Gulls"), (2, "BBR", "Bay", "Bears")}
    assert _set(players, "source_person_id", "display_name", "primary_position") == {
        (11, "Ada Ray", "G"), (12, "Bo Sun", "F"), (21, "Cy Tan", "G"), (22, "Di Urs", "C")}
    assert _set(games, "source_game_id", "game_type", "season_label", "game_date_key", "home_team_id", "away_team_id") == {
        (FIRST, "regular_season", SEASON, 20231101, 1, 2), (SECOND, "regular_season", SEASON, 20231104, 2, 1)}
    days = star.dim_date(records)
    assert _set(days, "date_key", "month_name", "quarter_num", "day_of_week_num", "day_of_week_name", "is_weekend") == {
        (20231101, "November", 4, 3, "Wednesday", False), (20231104, "November", 4, 6, "Saturday", True)}


def test_fact_and_star_view(league):
    records, teams, players, games = league
    fact = star.fact_player_game_stats(records, games)
    assert fact.count() == 7
    row = fact.where((F.col("source_game_id") == FIRST) & (F.col("source_person_id") == 22)).first()
    assert (row["date_key"], row["position_key"], row["points"], row["minutes_played_seconds"]) == (20231101, 3, 10, 1800)
    assert (row["field_goals_percentage"], row["plus_minus_points"]) == (Decimal("0.5000"), 3)
    view = star.star_view(fact, games, teams, players).where("source_person_id = 12")
    assert _set(view, "source_game_id", "team_name", "display_name", "points") == {
        (FIRST, "Gulls", "Bo Sun", 10), (SECOND, "Bears", "Bo Sun", 8)}


def test_integrity_violations_are_counted(spark, league):
    records, teams, players, games = league
    fact = star.fact_player_game_stats(records, games)

    def broken(teams, players, fact):
        checks = star.check_integrity(spark, teams, players, games, star.dim_date(records), star.dim_position(spark), fact)
        return _set(checks.where("violations > 0"), "table_name", "rule", "violations")

    assert broken(teams, players, fact) == set()
    twice = fact.unionByName(fact.where("source_person_id = 22"))
    assert broken(teams.where("source_team_id = 1"), players.unionByName(players.limit(1)), twice) == {
        ("dim_player", "unique_key", 1), ("fact", "unique_grain", 1), ("fact", "team_exists", 5)}


def test_team_totals(league):
    records, teams, _, games = league
    scores = sc.team_game_scores(records, games, teams)
    assert _set(scores, "source_game_id", "source_team_id", "points", "game_date") == {
        (FIRST, 1, 30, dt.date(2023, 11, 1)), (FIRST, 2, 25, dt.date(2023, 11, 1)),
        (SECOND, 1, 25, dt.date(2023, 11, 4)), (SECOND, 2, 20, dt.date(2023, 11, 4))}
    assert _set(sc.pair_opponents(scores), "source_game_id", "source_team_id", "opponent_team_id", "opponent_points", "result") == {
        (FIRST, 1, 2, 25, "W"), (FIRST, 2, 1, 30, "L"), (SECOND, 1, 2, 20, "W"), (SECOND, 2, 1, 25, "L")}
    totals = sc.team_game_totals(records, games).where(F.col("source_game_id") == FIRST)
    assert _set(totals, "source_team_id", "date_key", "total_points", "total_assists", "total_rebounds", "total_turnovers",
                "total_minutes_played_seconds") == {(1, 20231101, 30, 7, 10, 2, 3600), (2, 20231101, 25, 8, 12, 2, 3600)}
    assert _set(sc.team_season_history(scores), "source_team_id", "season_label", "games", "points", "points_per_game") == {
        (1, SEASON, 2, 55, 27.5), (2, SEASON, 2, 45, 22.5)}


def test_team_summaries_include_teams_without_records(spark, league):
    records, teams, _, _ = league
    idle = spark.createDataFrame([(3, "CCR", "Crows", "Cape", "crows")], teams.schema)
    summaries = sc.team_summaries(records, teams.unionByName(idle))
    assert _set(summaries, "source_team_id", "games", "players", "total_points", "points_per_game", "assists_per_game") == {
        (1, 2, 2, 55, 27.5, 5.5), (2, 2, 3, 45, 22.5, 5.5), (3, 0, 0, 0, 0.0, 0.0)}
    others = sc.other_teams(records, teams.unionByName(idle))
    assert _set(others, "rank", "source_team_id", "team_count") == {(1, 3, 1)}


def test_player_season_totals_split_a_traded_player(league):
    totals = sc.player_season_totals(league[0])
    assert _set(totals, "source_person_id", "source_team_id", "games_played", "total_points", "avg_points") == {
        (11, 1, 2, 45, 22.5), (12, 1, 1, 10, 10.0), (12, 2, 1, 8, 8.0), (21, 2, 2, 27, 13.5), (22, 2, 1, 10, 10.0)}


def test_team_identities(league):
    assert _set(sc.team_identities(league[0]).withColumn("years", F.concat_ws(",", "years")),
                "source_team_id", "team_tricode", "team_city", "team_name", "years") == {
        (1, "PGU", "Port", "Gulls", "2023"), (2, "BBR", "Bay", "Bears", "2023")}


def test_title_season_needs_four_finals_wins(spark):
    rows = []
    for n, (a, b) in enumerate([(90, 80), (70, 80), (90, 80), (90, 80), (90, 80)], start=1):
        rows += [(f"004230040{n}", 1, SEASON, "playoffs", a), (f"004230040{n}", 2, SEASON, "playoffs", b)]
    rows += [("0042300301", 2, SEASON, "playoffs", 99), ("0042300301", 3, SEASON, "playoffs", 1)]
    team_games = spark.createDataFrame(
        rows, "source_game_id string, source_team_id long, season_label string, game_type string, points long")
    titles = sc.title_seasons(team_games)
    assert _set(titles, "source_team_id", "season_label", "finals_wins") == {(1, SEASON, 4)}
    assert _set(sc.title_counts(titles), "source_team_id", "titles") == {(1, 1)}
    assert sc.finals_team_games(team_games).count() == 10


def test_leaders_and_ties(league):
    records, teams, players, _ = league
    leaders = ld.team_leaders(records, players)
    assert _set(leaders, "source_team_id", "stat", "source_person_id", "total") == {
        (1, "points", 11, 45), (1, "assists", 11, 9), (2, "points", 21, 27), (2, "assists", 21, 10)}
    top = ld.team_top_players(records, players, k=2)
    assert _set(top, "source_team_id", "rank", "source_person_id", "games", "total_points", "points_per_game") == {
        (1, 1, 11, 2, 45, 22.5), (1, 2, 12, 1, 10, 10.0), (2, 1, 21, 2, 27, 13.5), (2, 2, 22, 1, 10, 10.0)}
    season = ld.season_leaders(records, teams, players, k=4).where("category = 'points'")
    # Players 12 and 22 have the same total and rate, so the name decides.
    assert _set(season, "rank", "source_person_id", "team_tricode", "total", "per_game") == {
        (1, 11, "PGU", 45, 22.5), (2, 21, "BBR", 27, 13.5), (3, 12, "PGU", 10, 10.0), (4, 22, "BBR", 10, 10.0)}
    titles = sc.title_counts(leaders.select("source_team_id").where("source_team_id = 1").distinct())
    directory = ld.team_directory(records, teams, leaders.where("source_team_id = 1"), titles)
    assert _set(directory, "source_team_id", "team_display_name", "top_scorer", "top_assister", "titles") == {
        (1, "Port Gulls", "Ada Ray", "Ada Ray", 1), (2, "Bay Bears", "No data", "No data", 0)}


def test_classes_profile_and_slices(normalized, league):
    classes = rec.classify_games(league[0])
    assert _set(classes, "source_game_id", "game_type", "prefix_type", "season_start_year", "round", "is_legacy") == {
        (g, "regular_season", "regular_season", 2023, None, False) for g in (FIRST, SECOND)}
    assert tuple(rec.profile_records(normalized).first()) == (7, 2, 2, 4)
    part = rec.slice_records(normalized, start=3, limit=2)
    assert _set(part, "record_number", "source_game_id", "source_person_id") == {(4, FIRST, 22), (5, SECOND, 21)}
    assert rec.slice_records(normalized, limit=0).count() == 0


def test_new_games_by_date_and_id(spark, league):
    games = league[3]
    late, new, newer = "0022300000", "0022300003", "0022300004"
    listings = read_game_listings(listings_df(spark, _listed(
        (FIRST, "2023-11-01", 1, 2), (SECOND, "2023-11-04", 2, 1), (late, "2023-11-02", 1, 2),
        (newer, "2023-11-05", 1, 2), (new, "2023-11-06", 2, 1), ("0022300005", "2023-02-30", 1, 2))))
    marks = inc.load_watermarks(games)
    assert tuple(marks.first()) == (dt.date(2023, 11, 4), SECOND)
    found = inc.discover_games(listings, marks)
    assert _set(found, "game_id") == {(FIRST,), (SECOND,), (late,), (new,), (newer,)}
    loaded = games.select("source_game_id")
    assert _set(inc.already_loaded_games(found, loaded), "game_id") == {(FIRST,), (SECOND,)}
    by_date = inc.new_games_by_date(found, marks, loaded)
    assert _set(by_date, "pick_order", "game_id") == {(1, newer), (2, new)}
    with_late = inc.new_games_by_date(found, marks, loaded, max_new=2, include_late=True)
    assert _set(with_late, "pick_order", "game_id") == {(1, late), (2, newer)}
    assert _set(inc.new_games_by_id(found, marks), "pick_order", "game_id") == {(1, new), (2, newer)}


def test_coverage(spark):
    listings = read_game_listings(listings_df(spark, _listed(
        *((g, "2023-11-01", 1, 2) for g in ("0022300001", "0022300002", "0022300003")))))
    landed = spark.createDataFrame([("0022300001",), ("0022399999",)], "game_id string")
    failed = spark.createDataFrame(
        [(SEASON, "Regular Season", g) for g in ("0022300001", "0022300003")], "season_label string, season_type string, game_id string")
    manifest = cov.coverage_manifest(listings, landed, failed)
    row = manifest.first()
    assert (row["expected_game_count"], row["completed_game_ids"], row["failed_game_ids"]) == (3, ["0022300001"], ["0022300003"])
    status = cov.coverage_status(manifest).first()
    assert (status["complete"], status["remaining_count"], status["remaining_game_ids"]) == (
        False, 2, ["0022300002", "0022300003"])


def test_games_without_a_season(spark, league):
    _, teams, _, _ = league
    lines = lines_df(spark, [("a.jsonl", game_line("0022300009", [player(1, 11, 5), player(2, 21, 6, **BEARS)]))])
    unlisted = rec.latest_records(rec.normalize_records(lines, read_game_listings(listings_df(spark, _listed(
        (FIRST, "2023-11-01", 1, 2))))))
    missing = sc.missing_season_games(unlisted, star.dim_game(unlisted), teams)
    assert _set(missing, "rank", "source_game_id", "home_tricode", "away_tricode", "teams", "players", "game_count") == {
        (1, "0022300009", "?", "?", 2, 2, 1)}
