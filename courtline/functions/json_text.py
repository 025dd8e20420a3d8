"""Column expressions on JSON text that the JSON reader alone would read too freely."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+|[-+]?(?:NaN|Infinity)"


def numbers_as_text(value: Column) -> Column:
    """Put every bare number, NaN included, in quotes, so that it is read as written.

    Text in quotes stays as it is.
    """
    bare = rf'(?s)\G([^"0-9NI+-]*+(?:{_STRING}[^"0-9NI+-]*+)*+)({_NUMBER})(?![0-9A-Za-z.+-])'
    return F.regexp_replace(value, bare, '$1"$2"')


def without_non_finite(value: Column, replacement: str) -> Column:
    """Replace bare NaN and Infinity, which strict parsers reject, but not inside quoted text."""
    return F.regexp_replace(value, rf'(?s)\G((?:[^"NI]++|{_STRING})*+)(?:NaN|Infinity)', "$1" + replacement)


def json_object(value: Column, schema: T.DataType) -> Column:
    """The value read as one JSON object, or null if it is anything else.

    It is read as the only element of an array, so text after the object makes
    it malformed instead of being passed over.
    """
    listed = F.from_json(F.concat(F.lit("["), value, F.lit("]")), T.ArrayType(schema))
    return F.transform(F.array(listed), lambda a: F.when(F.size(a) == 1, a[0]))[0]
