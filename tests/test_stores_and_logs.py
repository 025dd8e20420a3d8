"""What the jobs write, read back; and streams over logs in several files."""

import json

import pytest
from courtline.operators.ordering import number_in_order
from courtline.sources.listings import read_game_listings
from courtline.streaming import jobs as sj


@pytest.fixture(scope="module")
def log_in_parts(spark, sf001, tmp_path_factory):
    """The event log as a folder of three part files."""
    folder = str(tmp_path_factory.mktemp("log"))
    log = spark.read.parquet(f"{sf001}/player_game_events.parquet")
    log.repartitionByRange(3, "partition", "offset").write.parquet(f"{folder}/player_game_events.parquet")
    return folder


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_log_in_parts_equals_one_file(spark, sf001, log_in_parts, scratch):
    one = sj.live_table(spark, sj.LogSource(sf001, "player_game_events"), "live_team_totals", f"{scratch}/one")
    parts = sj.live_table(spark, sj.LogSource(log_in_parts, "player_game_events"), "live_team_totals", f"{scratch}/parts")
    assert _rows(one) == _rows(parts)


def test_limited_run_loses_nothing(spark, log_in_parts, scratch):
    source = sj.LogSource(log_in_parts, "player_game_events")
    whole, _ = sj.stream_into_warehouse(spark, source, "graph", f"{scratch}/whole")
    first, _ = sj.stream_into_warehouse(spark, source, "graph", f"{scratch}/stops", max_messages=10)
    taken = first.count()
    rest, _ = sj.stream_into_warehouse(spark, source, "graph", f"{scratch}/stops")
    assert 0 < taken < whole.count()
    assert _rows(rest) == _rows(whole)


def test_number_in_order(spark):
    df = spark.range(1000).selectExpr("(id * 7919) % 1000 as v")
    numbered = number_in_order(df, [df["v"].desc()], "n")
    assert numbered.where("n <> 1000 - v").isEmpty()
