import hashlib
import json

from pyspark.sql import functions as F

from courtline.functions import (
    half_up_ratio,
    player_display_name,
    playing_seconds,
    row_fingerprint,
    season_label_from_date,
    team_display_name,
    truncated,
)
from courtline.functions.hashing import FINGERPRINT_FIELDS


def test_playing_seconds(spark):
    cases = {"36:18": 2178, "23": 1380, "-5:30": 330, "0:0-57": 5, "12:75": 795, "DNP": 0,
             "PT36M18.00S": 0, None: 0}
    df = spark.createDataFrame([(k,) for k in cases], "m string")
    got = {r["m"]: r["s"] for r in df.select("m", playing_seconds(F.col("m")).alias("s")).collect()}
    assert got == cases


def test_truncated_integers(spark):
    df = spark.createDataFrame([("12.7",), ("-1.9",), (" ",), (None,), ("12.0",)], "v string")
    got = [r[0] for r in df.select(truncated(F.col("v"))).collect()]
    assert got == [12, -1, 0, 0, 12]


def test_names(spark):
    df = spark.createDataFrame(
        [("Ana", "Lopes", "A. Lopes", "Port", "Gulls"), ("", "", "A. Lopes", "Port", "Port Gulls"),
         ("", "", None, "LA", "Lancers"), ("Ana", "", None, "", "")],  # "la" is inside "Lancers"
        "f string, l string, i string, c string, n string")
    rows = df.select(player_display_name(F.col("f"), F.col("l"), F.col("i")).alias("p"),
                     team_display_name(F.col("c"), F.col("n")).alias("t")).collect()
    assert [(r.p, r.t) for r in rows] == [
        ("Ana Lopes", "Port Gulls"), ("A. Lopes", "Port Gulls"), ("Unknown Player", "Lancers"), ("Ana", "")]


def test_season_from_date(spark):
    df = spark.sql("select date'2023-10-01' d union all select date'2023-09-30' union all select date'1999-11-02'")
    assert [r[0] for r in df.select(season_label_from_date(F.col("d"))).collect()] == ["2023-24", "2022-23", "1999-00"]


def test_half_up_ratio_exact(spark):
    # 2.675 would round down in binary floating point; exact half-up gives 2.68.
    df = spark.createDataFrame([(2675, 1000), (1, 3), (2, 3), (-5, 2), (10, 0)], "n long, d long")
    got = [r[0] for r in df.select(half_up_ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [2.68, 0.33, 0.67, -2.5, None]


def test_fingerprint_matches_python_json(spark):
    # Made-up values for the test, with accents, quotes, an emoji and a DEL character.
    rows = [(3, 2178, None, 10, 4, "0022300001", 42, 1), (1, 0, 'Björn "x" \\ 😀 \x7f', 0, 0, "0022300002", 7, 2)]
    df = spark.createDataFrame(rows, ", ".join(
        f"{c} {'string' if c in ('player_status_comment', 'source_game_id') else 'long'}" for c in FINGERPRINT_FIELDS))
    got = [r[0] for r in df.select(row_fingerprint({c: F.col(c) for c in FINGERPRINT_FIELDS})).collect()]
    want = [hashlib.sha256(json.dumps(dict(zip(FINGERPRINT_FIELDS, r)), sort_keys=True, separators=(",", ":"))
                           .encode()).hexdigest() for r in rows]
    assert got == want
