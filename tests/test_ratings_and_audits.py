"""Ratings, projections and audits on made-up games, against exact solutions and hand-worked rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtline.operators import audit
from courtline.operators import records as rec
from courtline.operators.projection import fit_points_model, project_points
from courtline.operators.ratings import kept_by, margin_weights, player_impact_ratings
from courtline.schemas import RECORD_KEY
from courtline.sources.box_scores import parse_lines

from helpers import game_line, lines_df, player

STAT_LINE = "source_game_id string, source_team_id long, source_person_id long, points int, minutes_played_seconds int"


@pytest.fixture(scope="module")
def league(spark):
    """40 games between four teams of six; player 3 changes teams, player 5 is in both teams of one game."""
    rng = random.Random(4)
    rows, games = [], []
    for g in range(40):
        for team in rng.sample(range(4), 2):
            members = [3 if p == 0 and team == 2 and g > 20 else team * 6 + p for p in range(6)]
            rows += [(f"g{g:02}", team, p, rng.randrange(40), rng.choice([0, 600, 1800, 2400])) for p in sorted(set(members))]
        games.append((f"g{g:02}", "regular_season" if g % 8 else "playoffs"))
    rows += [("x1", 0, 5, 30, 1200), ("x1", 1, 5, 10, 600), ("x1", 1, 7, 5, 600)]
    rows += [("x2", 0, 1, 99, 1200), ("x3", 0, 1, 99, 1200), ("x3", 1, 99, 1, 0)]  # one team; a team that never played
    games += [(x, "regular_season") for x in ("x1", "x2", "x3")]
    return spark.createDataFrame(rows, STAT_LINE), spark.createDataFrame(games, "source_game_id string, game_type string")


def exact_ratings(rows, regular):
    """The normal equations in full, with the teams taken in the other order."""
    games = {}
    for r in rows:
        games.setdefault(r["source_game_id"], {}).setdefault(r["source_team_id"], []).append(r)
    people, weights, margins = {}, [], []
    for game, teams in sorted(games.items()):
        times = [sum(r["minutes_played_seconds"] for r in t) for t in teams.values()]
        if game not in regular or len(teams) != 2 or not all(times):
            continue
        own = {}
        for sign, team in zip((-1, 1), sorted(teams), strict=True):
            for r in teams[team]:
                if r["minutes_played_seconds"]:
                    share = 5 * sign * r["minutes_played_seconds"] / sum(x["minutes_played_seconds"] for x in teams[team])
                    at = people.setdefault(r["source_person_id"], len(people))
                    own[at] = own.get(at, 0) + share
        weights.append(own)
        margins.append(sum(s * sum(r["points"] for r in teams[t]) for s, t in zip((-1, 1), sorted(teams), strict=True)))
    w = np.zeros((len(weights), len(people)))
    for i, own in enumerate(weights):
        w[i, list(own)] = list(own.values())
    found = np.linalg.solve(w.T @ w + 10 * np.eye(len(people)), w.T @ np.array(margins, float))
    return {p: (int((w[:, i] != 0).sum()), found[i]) for p, i in people.items()}


def test_ratings_equal_the_exact_solution(league, spark):
    records, games = league
    names = spark.createDataFrame([(i, f"P{i}") for i in range(30)], "source_person_id long, display_name string")
    found = {r["source_person_id"]: r for r in player_impact_ratings(records, games, names).collect()}
    regular = {r[0] for r in games.filter("game_type = 'regular_season'").collect()}
    expected = exact_ratings(records.collect(), regular)
    assert found.keys() == expected.keys() and 99 not in found
    assert all(found[p]["games"] == n and abs(found[p]["rating"] - x) < 1e-6 for p, (n, x) in expected.items())
    assert found[7]["display_name"] == "P7"
    doubled = player_impact_ratings(records.withColumn("points", F.col("points") * 2), games, names).collect()
    assert all(abs(r["rating"] - 2 * found[r["source_person_id"]]["rating"]) < 1e-6 for r in doubled)


def test_weights_of_a_player_on_both_sides_add_up(league):
    both = margin_weights(*league).filter("source_game_id = 'x1' and source_person_id = 5").first()
    assert (both["weight"], both["margin"]) == (5 - 2.5, 15)


def test_projection_uses_earlier_seasons_only(spark, scratch):
    rng = random.Random(7)
    skill = {p: rng.uniform(2, 30) for p in range(40)}
    rows = [
        (f"{season}-{g}", 1, p, season, max(0, round(rng.gauss(skill[p], 4))), 1800)
        for season in ("2021-22", "2022-23", "2023-24", "2024-25") for g in range(12) for p in skill if p % 4 or season > "2022-23"
    ]
    rows += [("2024-25-0", 1, 77, "2024-25", 50, 900), ("n", 1, 1, "", 999, 900), ("n", 1, 2, None, 999, 900)]
    table = spark.createDataFrame(rows, "source_game_id string, source_team_id long, source_person_id long, season_label string, points int, minutes_played_seconds int")

    def projected(records, folder):
        fit_points_model(records, "2024-25", f"{scratch}/{folder}")
        games = records.filter("season_label = '2024-25'").select(*RECORD_KEY, "points")
        return {tuple(r[k] for k in RECORD_KEY): r for r in project_points(games, f"{scratch}/{folder}").collect()}

    found = projected(table, "a")
    past = [r[4] for r in rows if r[3] and r[3] < "2024-25"]
    error = sum((r["points"] - r["projected_points"]) ** 2 for r in found.values()) ** 0.5
    assert error < 0.7 * sum((r["points"] - sum(past) / len(past)) ** 2 for r in found.values()) ** 0.5
    assert found["2024-25-0", 1, 77]["projected_points"] > 0
    later = table.withColumn("points", F.when(F.col("season_label") == "2024-25", 0).otherwise(F.col("points")))
    again = projected(later, "b")
    assert all(abs(again[k]["projected_points"] - r["projected_points"]) < 1e-9 for k, r in found.items())


def test_projection_without_a_past(spark, scratch):
    rows = spark.createDataFrame([("g", 1, 1, "2024-25", 9, 60)], "source_game_id string, source_team_id long, source_person_id long, season_label string, points int, minutes_played_seconds int")
    fit_points_model(rows, "2024-25", f"{scratch}/none")
    assert project_points(rows, f"{scratch}/none").first()["projected_points"] == 0


def test_corrections_in_ingest_order(spark):
    def landed(*points):
        return game_line("0022300001", [player(1, i + 1, p) for i, p in enumerate(points)])

    lines = lines_df(spark, [("a", landed(10, 20)), ("a", landed(12, 20)), ("b", "broken {"), ("b", landed(12)), ("c", landed(10, 21))])
    found = audit.correction_history(rec.typed_entries(parse_lines(lines))).collect()
    rows = {(r["source_file"][-1], r["line_no"], r["source_person_id"], r["field"], r["old_value"], r["new_value"]) for r in found}
    assert rows == {("a", 2, 1, "points", 10, 12), ("c", 1, 1, "points", 12, 10), ("c", 1, 2, "points", 20, 21)}


def test_differences_between_record_sets(spark):
    def records(*rows):
        table = spark.createDataFrame(rows, "source_game_id string, source_team_id long, source_person_id long, points int, assists int")
        return table.select("*", *(F.lit(1).alias(c) for c in audit.COUNTS if c not in table.columns))

    left = records(("a", 1, 1, 5, 5), ("b", 1, 1, 5, None), ("c", 1, None, 5, 5), ("d", 1, 1, 5, None), ("e", 1, 1, 7, 7))
    right = records(("a", 1, 1, 5, 5), ("b", 1, 1, 6, 0), ("c", 1, None, 5, 5), ("d", 1, 1, 5, None), ("f", 1, None, None, 7))
    found = {r["source_game_id"]: tuple(r)[3:] for r in audit.compare_record_sets(left, right, ("landed", "streamed")).collect()}
    assert found == {
        "b": ("different", ["assists", "points"], 5, 6),
        "e": ("landed_only", [], 7, None),
        "f": ("streamed_only", [], None, None),
    }


def test_cells_stay_where_they_are(spark):
    cells = spark.range(100).selectExpr("id % 9 as row", "id as column")
    kept = kept_by(cells, "row")
    sums = kept.groupBy("row").agg(F.sum("column").alias("sum"))
    plan = kept.join(sums.hint("merge"), "row")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert kept.count() == 100
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
