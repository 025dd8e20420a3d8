"""Expressions for playing time and display names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def playing_seconds(minutes_raw: Column) -> Column:
    """Seconds played from raw minutes text.

    Hyphens are removed; the first ``digits:one-or-two-digits`` match gives
    minutes * 60 + seconds; otherwise text of digits only is whole minutes;
    anything else (DNP, PT36M18.00S, empty, null) is 0.
    """
    s = F.regexp_replace(minutes_raw, "-", "")
    mm = F.regexp_extract(s, r"([0-9]+):([0-9]{1,2})", 1)
    ss = F.regexp_extract(s, r"([0-9]+):([0-9]{1,2})", 2)
    clock = mm.try_cast("bigint") * 60 + ss.try_cast("bigint")
    bare = s.try_cast("bigint") * 60
    seconds = (
        F.when(mm != "", clock)
        .when(s.rlike(r"^[0-9]+$"), bare)
        .otherwise(F.lit(0))
    )
    return F.coalesce(seconds.try_cast("int"), F.lit(0))


def player_display_name(first: Column, family: Column, initial: Column) -> Column:
    """First and family name joined by a space, else the initialled name, else 'Unknown Player'.

    ``first`` and ``family`` are already trimmed, empty rather than null.
    """
    joined = F.concat_ws(" ", F.when(first != "", first), F.when(family != "", family))
    return F.when(joined != "", joined).otherwise(F.coalesce(initial, F.lit("Unknown Player")))


def team_display_name(city: Column, name: Column) -> Column:
    """City and team name combined without repeating the city.

    The name alone when the city is empty or already part of the name (ignoring
    case); the city alone when the name is empty; else 'city name'.
    """
    c = F.coalesce(city, F.lit(""))
    n = F.coalesce(name, F.lit(""))
    return (
        F.when(c == "", n)
        .when(n == "", c)
        .when(F.lower(n).contains(F.lower(c)), n)
        .otherwise(F.concat(c, F.lit(" "), n))
    )
