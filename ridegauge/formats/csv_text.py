"""Parse CSV files stored in a string column, each with its own header.

Spark's CSV reader maps fields by position and does not expose line numbers, so these files are parsed with
SQL expressions instead. Quoting follows RFC 4180; text without quotes takes a fast path.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ridegauge.frames import with_columns_evaluated_once, project
from ridegauge.functions.literals import quoted
from ridegauge.functions.numbers import number, parse_integer
from ridegauge.functions.times import is_date
from ridegauge.schema import SOURCE_TYPES

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?)?+[^,\n]*+'
_LINE_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def with_csv_lines(files_df: DataFrame) -> DataFrame:
    """Split each file's ``content`` into ``header`` names and data ``lines``.

    Byte-order marks, trailing carriage returns and blank lines are removed.
    """
    normalized_text = r"replace(concat(trim(LEADING '\uFEFF' FROM coalesce(content, '')), '\n'), '\r\n', '\n')"
    lines = (
        f"IF(contains(content, '\"'), regexp_extract_all({normalized_text}, {quoted(_LINE_PATTERN)}, 0), "
        rf"split({normalized_text}, '\n'))"
    )
    split_df = with_columns_evaluated_once(
        files_df, _lines=rf"filter({lines}, line -> line RLIKE r'\S')"
    )
    return with_columns_evaluated_once(
        split_df,
        header=f"coalesce({split_csv_line('get(_lines, 0)')}, array())",
        lines="slice(_lines, 2, size(_lines))",
    ).drop("_lines")


def split_csv_line(line: str) -> str:
    """Split a CSV line into an array of unquoted fields."""
    quoted_field_pattern = quoted(rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?(.*)')
    unquoted_field = (
        f"concat(replace(regexp_extract(cell, {quoted_field_pattern}, 1), '\"\"', '\"'), "
        f"regexp_extract(cell, {quoted_field_pattern}, 2))"
    )
    raw_fields = (
        f"regexp_extract_all(concat(',', {line}), {quoted(f',({_FIELD_PATTERN})')}, 1)"
    )
    parsed_fields = f"transform({raw_fields}, cell -> IF(startswith(cell, '\"'), {unquoted_field}, cell))"
    return f"IF(contains({line}, '\"'), {parsed_fields}, split({line}, ','))"


def parse_csv_rows(
    files_df: DataFrame, passthrough_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per data line from :func:`with_csv_lines`, with the requested columns as strings.

    Each column is read from the first header field with its name and is null if the file lacks it.
    ``line_no`` is 1-based, and ``ragged`` flags lines whose field count differs from the header's.
    Lines are rebalanced before their fields are parsed, to spread a very large file across tasks.
    """
    index_exprs = {
        f"_at_{name}": f"int(array_position(header, {quoted(name)})) - 1"
        for name in columns
    }
    indexed_df = project(
        files_df, *passthrough_cols, "lines", width="size(header)", **index_exprs
    )
    lines_df = indexed_df.selectExpr(
        *passthrough_cols, "width", *index_exprs, "posexplode(lines) AS (index, line)"
    )
    return project(
        with_columns_evaluated_once(
            lines_df.hint("rebalance"), cells=split_csv_line("line")
        ),
        *passthrough_cols,
        line_no="index + 1",
        ragged="size(cells) != width",
        **{name: f"get(cells, _at_{name})" for name in columns},
    )


def cast_source_column(column: str) -> str:
    """Cast a source column from string to its declared type, returning null on failure."""
    data_type = SOURCE_TYPES[column]
    if data_type == "date":
        return f"IF({is_date(column)}, try_cast({column} AS date), NULL)"
    return number(column) if data_type == "double" else parse_integer(column, data_type)
