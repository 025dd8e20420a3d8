"""Box-score log lines: parsing, quarantine and flattening to player entries.

Each landed line holds one game as ``{column: {"row index": value}}``. A line is
parsed into a map of cell texts per column, in which numbers, bare ``NaN``
included, are as written. All work up to the explode is per line, so it runs where
the line was read, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.functions.json_text import json_object, numbers_as_text
from courtline.functions.numbers import is_not_whole_number
from courtline.functions.text import is_blank
from courtline.schemas import RAW_COLUMNS, RAW_COUNT_COLUMNS, RAW_ID_COLUMNS

CELLS = T.MapType(T.StringType(), T.StringType())

MALFORMED = "malformed_json"
NOT_OBJECTS = "not_an_object_of_objects"
NO_GAME_ID = "missing_game_id"
NON_NUMERIC = "non_numeric_integer"

_INTEGER_COLUMNS = list(RAW_ID_COLUMNS) + list(RAW_COUNT_COLUMNS)


# A line parsed in one pass: each known column as a map from row index to cell text.
LINE_SCHEMA = T.StructType([T.StructField(c, CELLS) for c in RAW_COLUMNS])


def _has_bad_cell(column: str) -> Column:
    """Whether a cell at one of the line's row keys is no whole number.

    All cells are looked through first, as finding each by its key takes far longer.
    """
    dtype = "bigint" if column in RAW_ID_COLUMNS else "int"
    anywhere = F.exists(F.map_values(F.col(column)), lambda cell: is_not_whole_number(cell, dtype))
    return anywhere & F.exists(F.map_keys(F.col("gameId")), lambda k: is_not_whole_number(F.col(column)[k], dtype))


def _shape_problem(line_map: Column) -> Column:
    """Reason a line is not a JSON object of objects, evaluated on the line's top-level map."""
    return F.when(line_map.isNull(), F.lit(MALFORMED)).when(
        F.exists(
            F.map_values(line_map),
            lambda v: v.isNotNull() & ~F.ltrim(v).startswith("{"),
        ),
        F.lit(NOT_OBJECTS),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """One row per non-blank line with its 34 column maps and a quarantine reason.

    Each line is parsed once; the parse sits inside a one-element generator so
    the optimizer cannot copy it into every later reference. ``reason`` is null
    for a good line; ``int_error`` flags a good line holding a non-numeric
    integer cell at one of its row keys.
    """
    text = lines.filter(~is_blank(F.col("value"))).select(
        "source_file", "file_modified", "line_no", F.explode(F.array(numbers_as_text(F.col("value")))).alias("value"))
    top = json_object(F.col("value"), CELLS)
    shape = F.element_at(F.transform(F.array(top), _shape_problem), 1)
    parsed = text.select(
        "source_file", "file_modified", "line_no",
        F.inline(F.array(F.struct(
            json_object(F.col("value"), LINE_SCHEMA).alias("_cols"),
            shape.alias("_shape"),
        ))),
    )
    parsed = parsed.select("source_file", "file_modified", "line_no", "_shape",
                           *[F.col(f"_cols.{c}").alias(c) for c in RAW_COLUMNS])
    reason = F.coalesce(F.col("_shape"), F.when(F.col("gameId").isNull(), F.lit(NO_GAME_ID)))
    int_error = F.lit(False)
    for c in _INTEGER_COLUMNS:
        int_error = int_error | F.coalesce(_has_bad_cell(c), F.lit(False))
    return parsed.select(
        "source_file", "file_modified", "line_no", *RAW_COLUMNS,
        reason.alias("reason"),
        F.when(reason.isNull(), int_error).alias("int_error"),
    )


def quarantined_lines(parsed: DataFrame, include_integer_errors: bool = True) -> DataFrame:
    """Bad lines with file, line number and reason; they give no rows downstream."""
    reason = F.col("reason")
    if include_integer_errors:
        reason = F.coalesce(reason, F.when(F.col("int_error"), F.lit(NON_NUMERIC)))
    return parsed.select("source_file", "line_no", "file_modified", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def _entry(key: Column) -> Column:
    """The cells of one row key."""
    cells = [F.col(c)[key].alias(c) for c in RAW_COLUMNS]
    return F.struct(key.try_cast("int").alias("row_index"), *cells)


def explode_entries(parsed: DataFrame) -> DataFrame:
    """One row per member key of ``gameId`` for every good line; all 34 cells as text.

    The rows are generated whole from each line, so cell extraction runs once per entry.
    """
    good = parsed.filter(F.col("reason").isNull())
    return good.select(
        "source_file", "file_modified", "line_no",
        F.inline(F.transform(F.map_keys(F.col("gameId")), _entry)),
        "int_error",
    )


def flatten_box_scores(lines: DataFrame) -> DataFrame:
    """Landed lines to one row per player entry, with all 34 raw fields kept as text.

    Blank lines are skipped and bad lines dropped (see :func:`quarantined_lines`);
    repeated lines give repeated rows.
    """
    flat = explode_entries(parse_lines(lines)).drop("int_error")
    return flat.withColumn("file_modified", F.col("file_modified").cast("timestamp"))
