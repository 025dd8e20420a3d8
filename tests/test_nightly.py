"""The nightly run on a made-up league: what it loads, reports and leaves alone."""

import datetime as dt

import pytest

from courtline.operators import records as rec
from courtline.plans import nightly
from courtline.session import prepare
from courtline.sources.listings import read_game_listings

from helpers import game_line, lines_df, listings_df, player

FILE = "games_2023-24_Regular_Season.json"
OLD, NEW, UNSENT = "0022300001", "0022300002", "0022300003"


@pytest.fixture
def league(spark, scratch):
    prepare(spark)
    days = {OLD: "2023-11-01", NEW: "2023-11-04", UNSENT: "2023-11-05"}
    entries = [(FILE, g, day, t, "PGU", "PGU vs. BBR" if t == 1 else "BBR @ PGU") for g, day in days.items() for t in (1, 2)]
    listings = read_game_listings(listings_df(spark, entries))

    def line(game, *points):
        return game_line(game, [player(1 + i % 2, 11 + i, p) for i, p in enumerate(points)])

    stored = lines_df(spark, [("a.jsonl", line(OLD, 10, 20))])
    later = lines_df(spark, [("b.jsonl", line(NEW, 1, 2)), ("b.jsonl", line(OLD, 99, 99)), ("b.jsonl", line(NEW, 7, 0, 30)), ("b.jsonl", "{")],
                     dt.datetime(2025, 10, 1))
    nightly.start_warehouse(spark, scratch, rec.latest_records(rec.normalize_records(stored, listings)))
    return scratch, listings, stored.unionByName(later)


CHANGED = {(11, 1, 1, 2, 10, 17), (12, 2, 1, 2, 20, 20), (13, 1, 0, 1, 0, 30)}


def changes(rows):
    return {(r["source_person_id"], r["source_team_id"], r["games_before"], r["games_after"], r["points_before"], r["points_after"])
            for r in rows.collect()}


def test_a_stopped_run_is_made_up_for(spark, league, monkeypatch):
    root, listings, lines = league

    def stopped(*_):
        raise RuntimeError("stopped before the summaries")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(nightly, "refresh_changed_summaries", stopped)
        nightly.nightly_update(spark, root, listings, lines, "n1", mode="id", max_new=1)
    assert changes(nightly.nightly_update(spark, root, listings, lines, "n1")) == CHANGED
