"""String column expressions: Unicode-aware trimming and white-space handling.

By itself Spark's ``trim`` removes only spaces, so these name all white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode white space plus the
# four ASCII information separators.
_WS = r"[\s\x{1c}-\x{1f}]"
_WS_CHARACTERS = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def utrim(c: Column) -> Column:
    """Trim leading and trailing Unicode white space.

    Every text cell passes through here; a pattern would try each of its characters.
    """
    return F.trim(c, F.lit(_WS_CHARACTERS))


def blank_to_null(c: Column) -> Column:
    """Trimmed text, or null when nothing is left."""
    t = utrim(c)
    return F.when(t != "", t)


def blank_to_empty(c: Column) -> Column:
    """Trimmed text, with null read as the empty string."""
    return F.coalesce(utrim(c), F.lit(""))


def is_blank(c: Column) -> Column:
    """True for null or white-space-only text."""
    return c.isNull() | ~c.rlike(r"(?U)[^\s\x{1c}-\x{1f}]")


def collapse_ws(c: Column) -> Column:
    """Collapse white-space runs to one space and trim."""
    return utrim(F.regexp_replace(c, rf"(?U){_WS}+", " "))


def basename(c: Column) -> Column:
    """The part of a path after the last '/'."""
    return F.regexp_extract(c, r"([^/]*)$", 1)
