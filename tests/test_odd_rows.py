"""Jobs over the small copy of the tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from courtline.plans import queries as jobs

KEYS = {
    "latest_records": ["source_game_id", "source_team_id", "source_person_id"],
    "dim_team": ["source_team_id"],
    "dim_game": ["source_game_id"],
    "standings": ["season_label", "source_team_id"],
    "conference_standings": ["season_label", "conference", "conference_rank"],
    "playoff_series": ["season_label", "series_key"],
    "coverage_manifest": ["season_label", "season_type"],
    "materialize_changelog": ["topic", "entity_id"],
}


@pytest.mark.parametrize("name", sorted(KEYS))
def test_keys_unique_on_odd_rows(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "odd")).cache()
    assert df.count() == df.select(*KEYS[name]).distinct().count()
    df.unpersist()
