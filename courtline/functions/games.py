"""Expressions that decode meaning from game ids, season labels and listing types.

A game id is a 10-character string: characters 1-3 give the game type, 4-5 the
season start year minus 2000; for playoff ids the eighth character is the round
(1-4, 4 the final), and characters 1-9 identify the series.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtline.functions.text import utrim

# Game-type codes carried by the first three characters of a game id.
ID_PREFIX_TYPES = {
    "001": "preseason",
    "002": "regular_season",
    "003": "all_star",
    "004": "playoffs",
    "005": "play_in",
}

# Listing season types (trimmed, lower case) and the game types they name.
LISTING_TYPES = {
    "regular season": "regular_season",
    "playoffs": "playoffs",
    "pre season": "preseason",
    "all star": "all_star",
    "playin": "play_in",
}


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])[key]


def prefix_type(game_id: Column) -> Column:
    """Game type named by the id prefix, 'unknown' for any other prefix."""
    return F.coalesce(_lookup(ID_PREFIX_TYPES, F.substring(game_id, 1, 3)), F.lit("unknown"))


def listing_game_type(season_type: Column) -> Column:
    """Game type named by a listing's season type, null if unrecognised."""
    return _lookup(LISTING_TYPES, F.lower(utrim(season_type)))


def season_start_year(game_id: Column) -> Column:
    """2000 plus characters 4-5 of the id, null if they are not two digits."""
    yy = F.substring(game_id, 4, 2)
    return F.when(yy.rlike(r"^[0-9]{2}$"), F.lit(2000) + yy.cast("int"))


def round_digit(game_id: Column) -> Column:
    """Round 1-4 from the eighth id character, null for anything else."""
    ch = F.substring(game_id, 8, 1)
    return F.when(ch.isin("1", "2", "3", "4"), ch.cast("int"))


def is_finals_id(game_id: Column) -> Column:
    """True when the eighth id character is '4' (a finals game under the digit rule)."""
    return F.substring(game_id, 8, 1) == "4"


def series_key_from_id(game_id: Column) -> Column:
    """First nine characters of a playoff id with a valid round digit."""
    return F.when(round_digit(game_id).isNotNull(), F.substring(game_id, 1, 9))


def season_label_for_year(year: Column) -> Column:
    """Season label of a start year: 2023 gives '2023-24', 1999 gives '1999-00'."""
    return F.format_string("%d-%02d", year, (year + 1) % 100)


def season_label_from_date(d: Column) -> Column:
    """Season containing a date; a season starts in October."""
    start = F.when(F.month(d) >= 10, F.year(d)).otherwise(F.year(d) - 1)
    return F.when(d.isNotNull(), season_label_for_year(start))


def has_label(label: Column) -> Column:
    """True for a season label that is neither null nor blank."""
    return label.isNotNull() & (utrim(label) != "")
