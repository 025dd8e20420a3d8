import datetime as dt

import duckdb
from pyspark.sql import functions as F

from courtline.operators import playoffs as po
from courtline.operators import scores as sc
from courtline.operators.incremental import SEASON_SLICES_SQL
from courtline.plans import queries as jobs
from courtline.sources.listings import READ_GAME_LISTINGS_SQL


def test_standings_wins_equal_losses(spark, sf001):
    st = jobs.standings(spark, sf001)
    bad = st.groupBy("season_label").agg(F.sum("wins").alias("w"), F.sum("losses").alias("l")).filter("w != l")
    assert st.count() > 0 and bad.count() == 0
    ranks = st.groupBy("season_label").agg(F.max("rank").alias("m"), F.count(F.lit(1)).alias("n"))
    assert ranks.filter("m != n").count() == 0


def test_team_games_tie_and_one_team(spark):
    tg = spark.createDataFrame([
        ("0022300001", 1, "2023-24", "regular_season", None, "AAA", "A", 90),
        ("0022300001", 2, "2023-24", "regular_season", None, "BBB", "B", 90),
        ("0022300002", 1, "2023-24", "regular_season", None, "AAA", "A", 100),
        ("0022300002", 2, "2023-24", "regular_season", None, "BBB", "B", 80),
        ("0022300003", 1, "2023-24", "regular_season", None, "AAA", "A", 70),
    ], "source_game_id string, source_team_id long, season_label string, game_type string, game_date date, "
       "team_tricode string, team_name string, points long")
    st = {r["source_team_id"]: r for r in sc.standings(tg).collect()}
    assert (st[1]["wins"], st[1]["losses"], st[1]["games"], st[1]["record"]) == (1, 0, 2, "1-0")
    assert st[1]["avg_points_for"] == 95.0 and st[2]["avg_points_against"] == 95.0
    summary = sc.season_summaries(tg).first()
    assert summary["games"] == 3 and summary["points_per_team_game"] == 86.0


def _finals(spark):
    rows = []
    for n, (a, b) in enumerate([(100, 90), (95, 99), (101, 90)], start=1):
        gid = f"004230040{n}"
        rows += [(gid, 1, "2023-24", "playoffs", dt.date(2024, 6, n), "AAA", "A", a),
                 (gid, 2, "2023-24", "playoffs", dt.date(2024, 6, n), "BBB", "B", b)]
    return spark.createDataFrame(rows, "source_game_id string, source_team_id long, season_label string, "
                                 "game_type string, game_date date, team_tricode string, team_name string, "
                                 "points long")


def test_unfinished_final(spark):
    tg = _finals(spark)
    teams = tg.select("source_team_id", "team_tricode", "team_name").distinct()
    conf = spark.createDataFrame([("AAA", "East"), ("BBB", "West")], "tricode string, conference string")
    champ = po.season_champions(tg, teams).first()
    assert champ["last_game_id"] == "0042300403" and champ["champion_team_id"] == 1
    series = po.playoff_series(tg, teams)
    s = series.first()
    assert (s["series_key"], s["round"], s["team_one_wins"], s["team_two_wins"]) == ("004230040", 4, 2, 1)
    rounds = po.with_rounds(series, po.infer_playoff_rounds(series, conf))
    bracket = po.playoff_bracket(rounds, conf)
    assert bracket.first()["side"] == "final"
    assert po.playoffs_complete(rounds, bracket).first()["complete"] is False
    assert sc.title_seasons(tg).count() == 0


def test_legacy_rounds_inferred(spark):
    # Made-up legacy season: ids carry no round digit.
    games = [  # (game number, team a, team b, a wins?)
        (1, 1, 2, True), (2, 3, 4, True), (3, 1, 3, True), (4, 5, 6, True), (5, 7, 8, True), (6, 5, 7, True),
        (7, 1, 5, True)]
    rows = []
    for n, a, b, a_wins in games:
        gid = f"00400000{n:02d}"
        d = dt.date(2001, 4, 20) + dt.timedelta(days=n)
        rows += [(gid, a, "2000-01", "playoffs", d, f"T{a}", f"T{a}", 100 if a_wins else 90),
                 (gid, b, "2000-01", "playoffs", d, f"T{b}", f"T{b}", 90 if a_wins else 100)]
    tg = spark.createDataFrame(rows, "source_game_id string, source_team_id long, season_label string, "
                               "game_type string, game_date date, team_tricode string, team_name string, "
                               "points long")
    teams = tg.select("source_team_id", "team_tricode", "team_name").distinct()
    conf = spark.createDataFrame([(f"T{i}", "East" if i <= 4 else "West") for i in range(1, 9)],
                                 "tricode string, conference string")
    rounds = {r["series_key"]: r["inferred_round"] for r in
              po.infer_playoff_rounds(po.playoff_series(tg, teams), conf).collect()}
    assert rounds == {"1-5": 4, "1-3": 3, "5-7": 3, "1-2": 2, "3-4": 2, "5-6": 2, "7-8": 2}


def _duck(data_dir, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW game_listings AS SELECT * FROM '{data_dir}/game_listings.parquet'")
    return con.execute(sql).fetchall()


def test_read_game_listings_matches_sql(spark, sf001):
    got = sorted(tuple(r[:9]) for r in jobs.read_game_listings(spark, sf001).drop("game_metadata").collect())
    want = sorted(tuple(r[:9]) for r in _duck(sf001, READ_GAME_LISTINGS_SQL))
    assert got == want


def test_season_slices_match_sql(spark, sf001):
    got = sorted(tuple(r) for r in jobs.season_slices(spark, sf001).collect())
    want = sorted(tuple(r) for r in _duck(sf001, SEASON_SLICES_SQL))
    assert got == want


def test_no_python_udf_in_plans(spark, sf001):
    for name in ["standings", "latest_records", "season_leaders", "coverage_status"]:
        plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_materialize_changelog_matches_sql(spark, data_root):
    from courtline.streaming.dashboard import MATERIALIZE_CHANGELOG_SQL

    for scale in ["sf0.01", "odd"]:
        folder = f"{data_root}/{scale}"
        got = sorted(tuple(r) for r in jobs.materialize_changelog(spark, folder).collect())
        con = duckdb.connect()
        con.execute(f"CREATE VIEW live_changelog AS SELECT * FROM '{folder}/live_changelog.parquet'")
        want = sorted(tuple(r) for r in con.execute(MATERIALIZE_CHANGELOG_SQL).fetchall())
        assert got == want, scale
