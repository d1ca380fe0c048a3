"""Parse scene metadata text: ``KEY = VALUE`` lines, nested by ``GROUP = name`` and ``END_GROUP = name``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdigrid.functions.sql import aliased_exprs, strip, with_exprs, with_exprs_once

DATE_KEY = "FILE_DATE"

_DECIMAL_PATTERN = r"^[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?$"
_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[-+]([01]\d|2[0-3])(:?[0-5]\d)?)$"


def with_instant(frame: DataFrame, text: str, key: str = DATE_KEY) -> DataFrame:
    """Add ``instant`` and ``time_status`` columns, parsed from the first line of ``text`` that sets ``key``.

    The status is 'no_date' if there is no such line, 'bad_date' if its value is not a valid
    yyyy-MM-ddTHH:mm:ss timestamp with Z or an offset, and 'ok' otherwise. Later lines are ignored.
    """
    parsed_df = with_exprs_once(
        frame.withColumn("_key", F.lit(key)),
        _line=f"get(filter({_split_lines_expr(text)}, l -> contains(l, _key || ' =')), 0)",
    )
    parsed_df = with_exprs_once(
        parsed_df,
        _moment=f"""regexp_substr({strip("replace(_line, _key || ' = ')")}, r'{_TIMESTAMP_PATTERN}')""",
    )
    # Spark only accepts offsets up to 18 hours, so apply the offset manually.
    offset_digits = "rpad(replace(substr(_moment, 21), ':'), 4, '0')"
    offset_seconds = f"IF(substr(_moment, 20, 1) = '-', -60, 60) * (int({offset_digits}) div 100 * 60 + int({offset_digits}) % 100)"
    parsed_df = with_exprs(
        parsed_df,
        instant=f"timestamp_seconds(unix_seconds(try_cast(left(_moment, 19) || 'Z' AS TIMESTAMP)) - {offset_seconds})",
    )
    status_expr = "CASE WHEN _line IS NULL THEN 'no_date' WHEN instant IS NULL THEN 'bad_date' ELSE 'ok' END"
    return with_exprs(parsed_df, time_status=status_expr).drop(
        "_key", "_line", "_moment"
    )


def with_numeric_metadata(frame: DataFrame, text: str, /, **keys: str) -> DataFrame:
    """Add one column per keyword argument with the numeric value of that key's first entry in ``text``, or null."""
    parsed_df = with_exprs_once(frame, _entries=_parse_entries_expr(text))
    number_exprs = {
        name: _parse_number_expr(
            f"get(filter(_entries, e -> e.key = '{key}'), 0).value"
        )
        for name, key in keys.items()
    }
    return with_exprs_once(parsed_df, **number_exprs).drop("_entries")


def parse_metadata_entries(files_df: DataFrame) -> DataFrame:
    """Return one row per ``KEY = VALUE`` line in each file's ``text``, with its ``file_path`` and group path.

    Only the GROUP and END_GROUP lines are processed sequentially. They split a file into sections
    that share a group path, and each section is then exploded into its entries.
    """
    parsed_df = with_exprs_once(files_df, entries=_parse_entries_expr("text"))
    group_markers_expr = "filter(transform(entries, (e, i) -> struct(i, e.key, e.value)), e -> e.key IN ('GROUP', 'END_GROUP'))"
    sections_expr = f"""aggregate(
        {group_markers_expr},
        struct(0 AS start, cast(array() AS ARRAY<STRING>) AS open,
               cast(array() AS ARRAY<STRUCT<start: INT, stop: INT, group_path: STRING>>) AS done),
        (walk, mark) -> struct(
            mark.i + 1 AS start,
            IF(mark.key = 'GROUP', array_append(walk.open, mark.value),
               slice(walk.open, 1, greatest(size(walk.open) - 1, 0))) AS open,
            {_finish_section_expr("mark.i")} AS done),
        walk -> {_finish_section_expr("size(entries)")})"""
    entries_df = parsed_df.selectExpr(
        "file_path", "entries", f"inline({sections_expr})"
    ).selectExpr(
        "file_path", "group_path", "inline(slice(entries, start + 1, stop - start))"
    )
    return entries_df.select(
        "file_path",
        "line_no",
        "group_path",
        *aliased_exprs(
            entry_key="key",
            entry_value="""regexp_replace(value, '(?s)^"(.*)"$', '$1')""",
            entry_number=_parse_number_expr("value"),
        ),
    )


def flat_text(text: str) -> str:
    """Return a SQL expression that removes all line breaks from ``text``."""
    return f"translate({text}, '\\r\\n', '')"


def _finish_section_expr(stop: str) -> str:
    section_expr = f"struct(walk.start AS start, {stop} AS stop, array_join(walk.open, '/') AS group_path)"
    return f"concat(walk.done, array({section_expr}))"


def _split_lines_expr(text: str) -> str:
    return rf"split({text}, r'\r?\n')"


def _parse_entries_expr(text: str) -> str:
    key_expr = strip("substring_index(l, '=', 1)")
    value_expr = strip("substr(l, instr(l, '=') + 1)")
    entry_expr = f"IF(contains(l, '='), struct(i + 1 AS line_no, {key_expr} AS key, {value_expr} AS value), NULL)"
    return (
        f"array_compact(transform({_split_lines_expr(text)}, (l, i) -> {entry_expr}))"
    )


def _parse_number_expr(value: str) -> str:
    return f"double(regexp_substr({value}, r'{_DECIMAL_PATTERN}'))"
