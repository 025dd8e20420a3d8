"""Values of the live tables and leaderboards on a few made-up messages."""

import json

from courtline.streaming import dashboard as db
from courtline.streaming import live
from courtline.streaming import jobs as sj

from helpers import log_df


def _message(game, team, person, points, name="Ada Ray", city="Port"):
    payload = {"source_game_id": game, "source_team_id": team, "team_city": city, "team_name": "Gulls", "team_tricode": "PGU",
               "source_person_id": person, "display_name": name, "season_label": "2023-24", "points": points, "assists": 1,
               "rebounds_total": 2, "turnovers": 3}
    return json.dumps({"payload": payload})


def _messages():
    """A replayed message, a later name and city, a second game, a player without an id, and two that are skipped."""
    first = _message("g1", 1, 11, 10)
    return [first, first, _message("g1", 1, 12, 5, name="Bo Sun"), _message("g2", 1, 11, 7, name="Ada R. Ray", city="Old Port"),
            _message("g2", 1, None, 1), '{"payload": 3}', None]


def _rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_live_totals_count_replays(spark):
    flat = live.flatten_events(log_df(spark, _messages()))
    assert flat.count() == 5
    games = live.live_team_game_totals(flat)
    assert _rows(games, "game_team_key", "player_rows_seen", "team_points", "team_turnovers", "team_city") == {
        ("g1:1", 3, 25, 9, "Port"), ("g2:1", 2, 8, 6, "Port")}
    players = live.live_player_totals(flat)
    assert _rows(players, "player_key", "display_name", "player_rows_seen", "total_points") == {
        ("11", "Ada R. Ray", 3, 27), ("12", "Bo Sun", 1, 5)}
    teams = live.live_team_totals(flat)
    assert _rows(teams, "team_key", "games_seen", "total_points", "total_assists") == {("1", 2, 33, 5)}
    assert _rows(live.approx_team_games_seen(flat), "team_key", "games_seen_estimate") == {("1", 2)}


def test_ingest_metrics_name_the_reason(spark, scratch):
    # None of the made-up messages carries a schema version.
    log_df(spark, [*_messages(), "[1]", '{"a": 1} x']).write.parquet(f"{scratch}/events.parquet")
    counts = dict(_rows(sj.ingest_metrics(spark, sj.LogSource(scratch, "events"), f"{scratch}/out"), "reason", "messages"))
    assert (counts["consumed"], counts["loaded"], counts["malformed_json"]) == (9, 0, 3)
    assert sum(n for reason, n in counts.items() if reason not in ("consumed", "loaded")) == 9


def test_leaderboards(spark):
    columns = ("topic string, entity_id long, team_tricode string, team_city string, name string, rows_or_games_seen long, "
               "total_points long, total_assists long, total_rebounds long, total_turnovers long")
    table = spark.createDataFrame([
        (db.TEAM_TOPIC, 1, "PGU", "Port", "Gulls", 3, 100, 1, 1, 1),
        (db.TEAM_TOPIC, 2, " BBR ", "Bay", "Bears", 2, 100, 1, 1, 1),
        (db.TEAM_TOPIC, 3, "CCR", "Cape", "Crows", 0, 0, 0, 0, 0),
        (db.TEAM_TOPIC, 4, "XXX", "No", "League", 9, 900, 9, 9, 9),
        (db.PLAYER_TOPIC, 11, "PGU", None, "Ada Ray", 3, 60, 5, 5, None),
        (db.PLAYER_TOPIC, 12, "PGU", None, None, 3, 60, 6, 4, None),
        (db.PLAYER_TOPIC, 13, "XXX", None, "Bo Sun", 3, 99, 9, 9, None),
    ], columns)
    league = spark.createDataFrame([("PGU", "East"), ("BBR", "West"), ("CCR", "West")], "tricode string, conference string")
    teams = db.live_team_leaderboard(table, league)
    assert _rows(teams, "rank", "team_id", "team_name", "points_per_game") == {
        (1, 2, "Bay Bears", 50.0), (2, 1, "Port Gulls", 33.33), (3, 3, "Cape Crows", 0.0)}
    leaders = db.live_player_leaders(table, league, k=1)
    assert _rows(leaders, "category", "rank", "source_person_id", "total") == {
        ("points", 1, 12, 60), ("assists", 1, 12, 6), ("rebounds", 1, 11, 5)}
