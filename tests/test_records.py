import datetime as dt

from pyspark.sql import functions as F

from courtline.operators import records as rec
from courtline.sources import box_scores as bx
from courtline.sources.listings import read_game_listings

from helpers import game_line, lines_df, listings_df, player

GAME = "0022300001"


def _lines(spark):
    good = game_line(GAME, [player(1, 10, 12), player(1, 11, 7, first="", family="", minutes=""),
                            player(2, 20, 9, city="LA", name="Lancers", tri="LAL")])
    quoted = game_line("0022300002", [{**player(1, 10, 5), "points": "12.0", "assists": "NaN"}])
    return lines_df(spark, [
        ("box_scores_2023-24_Regular_Season.jsonl", good),
        ("box_scores_2023-24_Regular_Season.jsonl", "   "),
        ("box_scores_2023-24_Regular_Season.jsonl", '{"gameId": {"0": "x"'),
        ("box_scores_2023-24_Regular_Season.jsonl", '{"gameId": {"0": "1"}, "teamId": 5}'),
        ("box_scores_2023-24_Regular_Season.jsonl", '{"teamId": {"0": 5}}'),
        ("box_scores_2023-24_Regular_Season.jsonl", quoted),
    ])


def test_flatten_and_quarantine(spark):
    lines = _lines(spark)
    flat = bx.flatten_box_scores(lines)
    assert flat.count() == 4
    row = flat.filter(F.col("line_no") == 1).orderBy("row_index").first()
    assert row["gameId"] == GAME and row["teamId"] == "1" and row["fieldGoalsPercentage"] == "0.5"
    reasons = {r["line_no"]: r["reason"] for r in bx.quarantined_lines(bx.parse_lines(lines)).collect()}
    assert reasons == {3: "malformed_json", 4: "not_an_object_of_objects", 5: "missing_game_id",
                       6: "non_numeric_integer"}


def test_normalize_with_listing_fallbacks(spark):
    listings = read_game_listings(listings_df(spark, [
        ("games_2023-24_Regular_Season.json", GAME, "2023-10-25", 1, "PGU", "PGU  vs. LAL "),
        ("games_2023-24_Regular_Season.json", GAME, "2023-10-25", 3, "XYZ", "XYZ @ PGU"),
    ]))
    recs = rec.normalize_records(_lines(spark), listings)
    got = {r["source_person_id"]: r for r in recs.collect()}
    assert set(got) == {10, 11, 20}
    assert got[10]["matchup_label"] == "PGU vs. LAL" and got[10]["home_away"] == "home"
    # Team 2 is not listed: it inherits the game's first listing entry, side included.
    assert got[20]["home_away"] == "home" and got[20]["game_date"] == dt.date(2023, 10, 25)
    assert got[20]["season_label"] == "2023-24" and got[20]["game_type"] == "regular_season"
    assert got[11]["display_name"] == "." and got[11]["minutes_raw"] is None
    assert got[11]["minutes_played_seconds"] == 0 and got[10]["minutes_played_seconds"] == 1800


def test_unlisted_game_uses_id_prefix(spark):
    listings = read_game_listings(listings_df(spark, [("games_2023-24_Playoffs.json", "0042300401", "2024-06-01",
                                                       1, "PGU", "PGU vs. LAL")]))
    recs = rec.normalize_records(_lines(spark), listings).collect()
    assert {r["game_type"] for r in recs} == {"regular_season"}
    assert {r["season_label"] for r in recs} == {""} and {r["matchup_label"] for r in recs} == {""}


def test_latest_records_later_file_wins(spark):
    first = game_line(GAME, [player(1, 10, 10)])
    again = game_line(GAME, [player(1, 10, 12), player(1, 10, 14)])
    lines = lines_df(spark, [("box_scores_2023-24_Regular_Season.jsonl", first)]).unionByName(
        lines_df(spark, [("redownload_20260105.jsonl", again)], modified=dt.datetime(2026, 1, 5)))
    listings = read_game_listings(listings_df(spark, []).limit(0))
    latest = rec.latest_records(rec.normalize_records(lines, listings)).collect()
    assert len(latest) == 1 and latest[0]["points"] == 14
