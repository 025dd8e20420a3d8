"""Lines and messages that are almost right; all are made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from courtline.functions import is_not_whole_number, truncated, utrim
from courtline.functions.text import is_blank
from courtline.schemas import LOG_SCHEMA, RECORD_FIELDS
from courtline.sources import box_scores as bx
from courtline.streaming import dashboard
from courtline.streaming import events as ev

from helpers import game_line, lines_df, log_df, player


def _event(**payload) -> str:
    base = {**{f: 0 for f in RECORD_FIELDS}, "game_date": None, **payload}
    return json.dumps({"event_id": "e", "event_type": "player_game_record", "schema_version": "1.0.0", "payload": base})


def test_only_a_whole_object_is_a_line(spark):
    good = game_line("0022400001", [player(1, 10, 5)])
    values = [good, good + " trailing", good + good, f"[{good}]", good + ",", '{"gameId": 5}', good[:-4]]
    parsed = bx.parse_lines(lines_df(spark, [("a.jsonl", v) for v in values]))
    reasons = [r["reason"] for r in parsed.orderBy("line_no").collect()]
    assert reasons[0] is None
    assert all(reasons[1:])


def test_numbers_stay_as_written(spark):
    value = '{"gameId": {"0": "g"}, "fieldGoalsPercentage": {"0": 0.500}, "points": {"0": 12.0}, ' \
            '"plusMinusPoints": {"0": NaN}, "comment": {"0": "was 0.50, NaN, \\"7\\""}, "assists": {"0": null}}'
    row = bx.flatten_box_scores(lines_df(spark, [("a.jsonl", value)])).first()
    assert (row["fieldGoalsPercentage"], row["points"], row["plusMinusPoints"]) == ("0.500", "12.0", "NaN")
    assert (row["comment"], row["assists"]) == ('was 0.50, NaN, "7"', None)


def test_whole_numbers(spark):
    texts = ["12d", "1,024", "NaN", "", None, " +7 ", "1e1", "12.9", "-3.9", "9007199254740993", "99999999999"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i")
    t = F.col("t")
    rows = df.select(is_not_whole_number(t, "int").alias("bad"), truncated(t, "bigint").alias("n")).collect()
    assert [r["bad"] for r in rows] == [True, True, True, False, False, False, False, False, False, True, True]
    assert [r["n"] for r in rows] == [0, 0, 0, 0, 0, 7, 10, 12, -3, 9007199254740993, 99999999999]


def test_event_text_is_untouched(spark):
    log = log_df(spark, [_event(player_status_comment="x, NaN, y"), _event() + " more", _event(points=float("nan"))])
    classified = ev.classify_messages(log)
    assert [r["reason"] for r in classified.orderBy("offset").collect()] == [None, "malformed_json", None]
    first = ev.decoded_records(classified).orderBy("offset").first()
    assert first["player_status_comment"] == "x, NaN, y"


def test_changelog_ids(spark):
    values = ['{"SOURCE_TEAM_ID": "123.0"}', '{"SOURCE_TEAM_ID": 124.0}', '{"SOURCE_TEAM_ID": "125"}', '{"SOURCE_TEAM_ID": "n/a"}']
    rows = [(str(i), v, "TEAM_STREAM_TOTALS", 0, i, dt.datetime(2026, 1, 8)) for i, v in enumerate(values)]
    found = dashboard.materialize_changelog(spark.createDataFrame(rows, LOG_SCHEMA)).collect()
    assert sorted(r["entity_id"] for r in found) == [124, 125]


def test_changelog_keeps_a_player_whose_message_names_a_team_too(spark):
    value = '{"SOURCE_PERSON_ID": 7.0, "SOURCE_TEAM_ID": "12", "DISPLAY_NAME": "Ana Lopes", "TOTAL_POINTS": 4}'
    rows = [("7", value, "PLAYER_STREAM_TOTALS", 0, 0, dt.datetime(2026, 1, 8))]
    found = dashboard.materialize_changelog(spark.createDataFrame(rows, LOG_SCHEMA)).collect()
    assert [(r["entity_id"], r["name"], r["total_points"]) for r in found] == [(7, "Ana Lopes", 4)]


def test_payload_is_searched_once_for_each_field(spark):
    decoded = ev.decoded_messages(ev.classify_messages(log_df(spark, [_event()])))
    shown = spark.conf.get("spark.sql.debug.maxToStringFields")
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        plan = decoded._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.debug.maxToStringFields", shown)
    assert plan.count("[steals]") == 1


def test_cells_are_trimmed_without_a_pattern(spark):
    texts = ["　 a b\x1f\n", "\x85 ", "", None, "​x"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    trimmed = df.select("i", utrim(F.col("t")).alias("t"), is_blank(F.col("t")).alias("blank"))
    assert "regexp" not in trimmed.select("t")._jdf.queryExecution().optimizedPlan().toString()
    rows = trimmed.orderBy("i").collect()
    assert [r["t"] for r in rows] == ["a b", "", "", None, "​x"]
    assert [r["blank"] for r in rows] == [False, True, True, True, False]


def test_a_bad_cell_counts_only_at_a_row_of_the_line(spark):
    values = ['{"gameId": {"0": "g"}, "points": {"0": 5, "1": "n/a"}}', '{"gameId": {"0": "g"}, "points": {"0": "n/a"}}']
    parsed = bx.parse_lines(lines_df(spark, [("a.jsonl", v) for v in values])).orderBy("line_no")
    assert [r["int_error"] for r in parsed.collect()] == [False, True]
