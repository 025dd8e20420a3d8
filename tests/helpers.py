"""Builders of small landed tables for tests; all teams, players and games are made up."""

from __future__ import annotations

import datetime as dt
import json

from courtline.schemas import BOX_SCORE_LINES_SCHEMA, GAME_LISTINGS_SCHEMA, LOG_SCHEMA


def game_line(game_id: str, rows: list[dict]) -> str:
    """One landed box-score line in the column-oriented layout."""
    columns: dict[str, dict[str, object]] = {}
    for i, row in enumerate(rows):
        for k, v in {"gameId": game_id, **row}.items():
            columns.setdefault(k, {})[str(i)] = v
    return json.dumps(columns)


def player(team: int, person: int, points: int, city="Port", name="Gulls", tri="PGU", first="Ana",
           family="Lopes", assists=1, rebounds=2, minutes="30:00", position="G") -> dict:
    return {"teamId": team, "teamCity": city, "teamName": name, "teamTricode": tri, "personId": person,
            "firstName": first, "familyName": family, "nameI": f"{first[:1]}. {family}", "position": position,
            "minutes": minutes, "points": points, "assists": assists, "reboundsTotal": rebounds,
            "steals": 0, "blocks": 0, "turnovers": 1, "fieldGoalsPercentage": 0.5, "plusMinusPoints": 2.5}


def lines_df(spark, lines: list[tuple[str, str]], modified=dt.datetime(2025, 9, 1)):
    """Landed lines: (file name, value) in order; line numbers count within each file."""
    counts: dict[str, int] = {}
    rows = []
    for f, v in lines:
        counts[f] = counts.get(f, 0) + 1
        rows.append((f"landing/{f}", modified, counts[f], v))
    return spark.createDataFrame(rows, BOX_SCORE_LINES_SCHEMA)


def listings_df(spark, entries: list[tuple]):
    """Listing entries: (file name, game id, date, team id, tricode, matchup)."""
    counts: dict[str, int] = {}
    rows = []
    for f, gid, date, team, tri, matchup in entries:
        n = counts.get(f, 0)
        counts[f] = n + 1
        rows.append((f"listings/{f}", n, gid, date, team, tri, matchup, None))
    return spark.createDataFrame(rows, GAME_LISTINGS_SCHEMA)


def log_df(spark, values: list[str | None]):
    t0 = dt.datetime(2026, 1, 8, 9, 0)
    rows = [("k", v, "player_game_events", 0, i, t0 + dt.timedelta(seconds=i)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, LOG_SCHEMA)
