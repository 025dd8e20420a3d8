"""Column expressions used across the jobs; all are built from Spark built-in functions."""

from courtline.functions.dates import date_from_key, date_key, iso_instant, iso_midnight_utc, parse_ymd, utc_date
from courtline.functions.games import (
    has_label,
    is_finals_id,
    listing_game_type,
    prefix_type,
    round_digit,
    season_label_for_year,
    season_label_from_date,
    season_start_year,
    series_key_from_id,
)
from courtline.functions.hashing import ascii_json, row_fingerprint
from courtline.functions.json_text import json_object, numbers_as_text, without_non_finite
from courtline.functions.numbers import as_double, half_up_ratio, int_div, is_not_whole_number, truncated, whole_number
from courtline.functions.people import player_display_name, playing_seconds, team_display_name
from courtline.functions.text import basename, blank_to_empty, blank_to_null, collapse_ws, is_blank, utrim

__all__ = [
    "as_double", "ascii_json", "basename", "blank_to_empty", "blank_to_null", "collapse_ws",
    "date_from_key", "date_key", "half_up_ratio", "has_label", "int_div", "is_blank",
    "is_finals_id", "is_not_whole_number", "iso_instant", "iso_midnight_utc", "listing_game_type",
    "parse_ymd", "player_display_name", "playing_seconds", "prefix_type", "round_digit",
    "row_fingerprint", "season_label_for_year", "season_label_from_date", "season_start_year",
    "series_key_from_id", "team_display_name", "truncated", "utc_date", "utrim", "whole_number",
    "json_object", "numbers_as_text", "without_non_finite",
]
