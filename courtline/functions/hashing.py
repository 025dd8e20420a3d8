"""Row fingerprint: SHA-256 of a compact, key-sorted JSON object of eight fields.

The JSON is written the way Python's ``json.dumps(sort_keys=True,
separators=(",", ":"))`` writes it: nulls kept, characters outside printable
ASCII escaped as lowercase ``\\uXXXX`` (surrogate pairs for astral characters).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fields of the fingerprint, in the sorted key order of the hashed JSON.
FINGERPRINT_FIELDS = [
    "assists",
    "minutes_played_seconds",
    "player_status_comment",
    "points",
    "rebounds_total",
    "source_game_id",
    "source_person_id",
    "source_team_id",
]

_JSON_OPTIONS = {"ignoreNullFields": "false", "writeNonAsciiCharacterAsCodePoint": "true"}


def ascii_json(struct_col: Column) -> Column:
    """JSON text of a struct with nulls kept and lowercase \\u escapes for non-ASCII."""
    raw = F.to_json(struct_col, _JSON_OPTIONS)
    # DEL is printable to the JSON writer but escaped by the target format.
    raw = F.replace(raw, F.lit("\x7f"), F.lit("\\u007f"))
    tokens = F.regexp_extract_all(raw, F.lit(r"(\\u[0-9A-Fa-f]{4}|\\.|[^\\]+)"), 1)
    return F.array_join(
        F.transform(tokens, lambda t: F.when(t.startswith("\\u"), F.lower(t)).otherwise(t)), ""
    )


def row_fingerprint(cols: dict[str, Column]) -> Column:
    """Lowercase hex SHA-256 of the fingerprint JSON built from the given field columns."""
    payload = F.struct(*[cols[name].alias(name) for name in FINGERPRINT_FIELDS])
    return F.sha2(ascii_json(payload), 256)
