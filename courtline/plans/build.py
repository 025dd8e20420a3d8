"""Shared plan pieces: landed inputs to records, dimensions and team games, built when asked for.

A ``Build`` holds the DataFrames of one landed data folder so each job states
its plan once. Those that a job reads several times are computed when they are
first asked for and kept in the shared folder; the others are lazy.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators import records as rec
from courtline.operators import playoffs, scores, star
from courtline.session import checkpoint_root, prepare, run_folder
from courtline.sources.listings import read_game_listings
from courtline.sources.tables import read_table, spread


class Build:
    """Lazily built record set and models of one landed data folder.

    ``lines_filter`` optionally restricts the landed box-score lines (for
    example to the files of one load) before anything else happens.
    """

    def __init__(self, spark: SparkSession, data_dir: str, lines: DataFrame | None = None):
        self.spark = prepare(spark)
        self.data_dir = data_dir
        self._lines = lines

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def lines(self) -> DataFrame:
        lines = self._lines if self._lines is not None else self.table("box_score_files")
        return spread(lines, "source_file", "line_no")

    @cached_property
    def listings(self) -> DataFrame:
        return read_game_listings(self.table("game_listings"))

    @cached_property
    def conferences(self) -> DataFrame:
        return self.table("team_conferences")

    @cached_property
    def normalized(self) -> DataFrame:
        return rec.normalize_records(self.lines, self.listings)

    @cached_property
    def records(self) -> DataFrame:
        """Latest records with their ingest-order columns, written to the shared folder once.

        Dimensions, team games and most jobs read them several times; without the
        copy, each of these readings would parse and clean every landed line again.
        """
        records, path = rec.latest_records(self.normalized), run_folder(self.spark, "records")
        records.write.parquet(path)
        return self.spark.read.schema(records.schema).parquet(path)

    @cached_property
    def teams(self) -> DataFrame:
        return star.dim_team(self.records)

    @cached_property
    def players(self) -> DataFrame:
        return star.dim_player(self.records)

    @cached_property
    def games(self) -> DataFrame:
        return star.dim_game(self.records)

    @cached_property
    def dates(self) -> DataFrame:
        return star.dim_date(self.records)

    @cached_property
    def positions(self) -> DataFrame:
        return star.dim_position(self.spark)

    @cached_property
    def fact(self) -> DataFrame:
        return star.fact_player_game_stats(self.records, self.games)

    @cached_property
    def team_games(self) -> DataFrame:
        """Points per game and team, written to the checkpoint folder once.

        It is two rows per game, far smaller than the records, and the playoff
        and report jobs join it with itself many times; cutting its lineage
        keeps those plans small.
        """
        checkpoint_root(self.spark)
        return scores.team_game_scores(self.records, self.games, self.teams).checkpoint(eager=True)

    @cached_property
    def series(self) -> DataFrame:
        """Playoff series, one row per series, with its lineage cut like ``team_games``."""
        return playoffs.playoff_series(self.team_games, self.teams).checkpoint(eager=True)

    @cached_property
    def series_rounds(self) -> DataFrame:
        """Playoff series with inferred rounds and round names."""
        rounds = playoffs.infer_playoff_rounds(self.series, self.conferences)
        return playoffs.with_rounds(self.series, rounds).checkpoint(eager=True)

    @cached_property
    def titles(self) -> DataFrame:
        return scores.title_seasons(self.team_games)

    def loaded_game_ids(self) -> DataFrame:
        return self.games.select("source_game_id")


def file_name_starts(prefix: str):
    return F.regexp_extract(F.col("source_file"), r"([^/]*)$", 1).startswith(prefix)
