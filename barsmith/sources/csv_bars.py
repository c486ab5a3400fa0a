"""Parse CSV exports into typed bars. Columns are matched by header name, and malformed cells never fail a read."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_intersect,
    array_position,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    split,
    struct,
    transform,
    when,
)

from barsmith.functions.scalar import as_double, with_pushdown_barrier
from barsmith.operators.joins import join_lookup
from barsmith.schemas import (
    BAR_COLUMNS,
    BAR_STRING_COLUMNS,
    BAR_TIMESTAMP_COLUMNS,
    CSV_POSITION_COLUMNS,
    PRICE_COLUMNS,
    tag_load_columns,
)
from barsmith.sources.csv_files import (
    ExportGranularity,
    list_input_files,
    scan_lines,
    materialize_with_line_numbers,
)
from barsmith.storage.scratch import materialize

# Matches a cell and its trailing comma. Captures the quoted text (where "" escapes a quote) or the unquoted text.
CELL_PATTERN = r'"?((?<=")(?:[^"]++|"")*+(?=",)|[^,]*+)"?,'
# Accepted formats for each data type. Timestamps without a time zone are interpreted as UTC.
EXPORT_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\dZ)?\z"
ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d(:?\d\d)?)?)?\z"
NUMBER_PATTERN = r"\A([+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?|-?inf)\z"
INTEGER_PATTERN = r"\A[+-]?\d++\z"
# Cell values treated as null.
NULL_CELL_VALUES = ("", "NaN")
# Spark CSV options that round-trip any string, including surrounding whitespace and line breaks.
QUOTED_DIALECT = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

CELL_TYPES = {
    **dict.fromkeys(BAR_TIMESTAMP_COLUMNS, "datetime"),
    **dict.fromkeys(PRICE_COLUMNS, "number"),
    "volume": "integer",
}


@dataclass(frozen=True)
class CsvExports:
    """Headers and data rows of parsed CSV exports."""

    headers: DataFrame
    """One row per export: ``file_id``, the header's ``names`` and ``n_data_lines``."""
    rows: DataFrame
    """One row per data line: ``file_id``, ``line_no``, the ten bar columns and the raw text of unparseable cells."""
    has_literal_text: bool = False
    """Whether identifiers are known to be strings, even if they look numeric."""

    @property
    def bars(self) -> DataFrame:
        """The parsed rows without the raw cell columns. Missing or unparseable values are null."""
        return self.rows.select(*CSV_POSITION_COLUMNS, *BAR_COLUMNS)


def read_csv_exports(
    spark: SparkSession,
    paths: str | Sequence[str],
    granularity: ExportGranularity = ExportGranularity.FILES,
    times: str = EXPORT_TIMESTAMP_PATTERN,
) -> CsvExports:
    """Parse the CSV exports under ``paths``, each using its own header, and materialize the typed rows.

    An empty file is treated as an export with no columns. ``times`` is the regex for accepted timestamps.
    """
    lines = scan_lines(spark, paths, granularity)
    file_ids = list_input_files(lines).select(
        granularity.file_id(col("path")).alias("file_id")
    )
    headers = materialize(
        _extract_headers(
            lines.unionByName(file_ids, allowMissingColumns=True), "place"
        ).drop("first")
    )
    parsed_df = materialize_with_line_numbers(_parse_lines(lines, headers, times))
    return CsvExports(
        headers,
        parsed_df.filter(~col("is_empty") & (col("line_no") > 1)).drop("is_empty"),
    )


def read_bars_csv(
    spark: SparkSession, paths: str | Sequence[str], times: str = ISO_TIMESTAMP_PATTERN
) -> DataFrame:
    """Read bars from a CSV file or folder, including each row's ``file_id`` and ``line_no``.

    Input problems are reflected in the schema so that validation reports them: columns missing from any file are
    omitted, columns with an unparseable cell are strings, and all-numeric identifier columns are doubles.
    """
    exports = read_csv_exports(spark, paths, times=times)
    in_all_files = exports.headers.agg(
        *(bool_and(array_contains("names", name)) for name in BAR_COLUMNS)
    ).first()
    type_mismatches = exports.rows.agg(
        *(has_type_mismatch(name).alias(name) for name in BAR_COLUMNS)
    ).first()

    def cast_to_inferred_type(name: str) -> Column:
        if not type_mismatches[name]:
            return col(name)
        column = (
            coalesce(cell_column(name), col(name).cast("string"))
            if name in CELL_TYPES
            else as_double(name)
        )
        return column.alias(name)

    bars = exports.rows.select(
        *CSV_POSITION_COLUMNS,
        *map(cast_to_inferred_type, compress(BAR_COLUMNS, in_all_files)),
    )
    return tag_load_columns(bars, *CSV_POSITION_COLUMNS)


def parse_exports(lines: DataFrame) -> CsvExports:
    """Parse numbered lines, treating each export's first line as its header and all other non-empty lines as data."""
    headers = materialize(_extract_headers(lines, "line_no"))
    parsed_df = _parse_lines(
        lines.select(*CSV_POSITION_COLUMNS, "line_text"),
        headers,
        EXPORT_TIMESTAMP_PATTERN,
    )
    is_data = ~col("is_empty") & (col("line_no") != col("first"))
    return CsvExports(
        headers.drop("first"), parsed_df.filter(is_data).drop("is_empty", "first")
    )


def scan_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read :data:`QUOTED_DIALECT` files, returning each record's ``file_id``, ``place`` and first ten ``cells``.

    Records may span lines, so each file is read by a single task and its ``place`` values are consecutive.
    """
    reader = spark.read.schema(
        ", ".join(f"{name} string" for name in BAR_COLUMNS)
    ).options(**QUOTED_DIALECT)
    return reader.csv(list(paths), multiLine=True, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_id"),
        monotonically_increasing_id().alias("place"),
        array(*BAR_COLUMNS).alias("cells"),
    )


def parse_records(records: DataFrame, times: str = ISO_TIMESTAMP_PATTERN) -> CsvExports:
    """Parse the output of :func:`scan_records` using each file's own header. String columns are kept verbatim."""
    materialized_df = materialize(records)
    # Aggregating the cells themselves would make Spark sort every record.
    file_stats = materialized_df.groupBy("file_id").agg(
        F.min("place").alias("first"), (count("*") - 1).alias("n_data_lines")
    )
    header_rows = join_lookup(
        materialized_df, materialize(file_stats), ["file_id"]
    ).filter(col("place") == col("first"))
    headers = materialize(
        header_rows.select(
            "file_id", "first", array_compact("cells").alias("names"), "n_data_lines"
        )
    )
    column_indexes = {
        name: array_position("names", name).cast("int") - 1 for name in BAR_COLUMNS
    }
    data_rows = join_lookup(
        materialized_df, headers.withColumns(column_indexes), ["file_id"]
    ).filter(col("place") > col("first"))
    cells = data_rows.select(
        "file_id",
        (col("place") - col("first") + 1).alias("line_no"),
        *(get("cells", name).alias(cell_column(name)) for name in BAR_COLUMNS),
    )
    return CsvExports(
        headers.drop("first"), _with_parsed_values(cells, times), has_literal_text=True
    )


def parse_cell(name: str, cell: Column, times: str) -> Column:
    """Cast a cell to its column's type, or null. A regex is checked first because casts accept too much, e.g. padding."""
    match CELL_TYPES.get(name):
        case "datetime":
            has_zone = cell.endswith("Z") | cell.rlike(r":.*[+-]")
            utc_suffix = (
                when(~cell.contains(":"), "T00:00:00Z")
                .when(has_zone, "")
                .otherwise("Z")
            )
            return when(
                cell.rlike(times), concat(cell, utc_suffix).try_cast("timestamp")
            )
        case "number":
            return when(cell.rlike(NUMBER_PATTERN), cell.try_cast("double"))
        case "integer":
            return when(cell.rlike(INTEGER_PATTERN), cell.try_cast("long"))
    return cell


def cell_column(name: str) -> str:
    """Return the name of the :attr:`CsvExports.rows` column holding an unparseable timestamp's or number's raw text."""
    return f"{name}_cell"


def is_unparseable(name: str) -> Column:
    """Return a predicate for non-null cells that cannot be parsed as the column's type."""
    return col(cell_column(name)).isNotNull() if name in CELL_TYPES else lit(False)


def has_type_mismatch(name: str) -> Column:
    """Return an aggregate that is true if a typed column has any unparseable cell or a string column is all numeric."""
    return (
        bool_or(is_unparseable(name))
        if name in CELL_TYPES
        else bool_and(col(name).rlike(NUMBER_PATTERN))
    )


def detect_header_drift(exports: CsvExports) -> DataFrame:
    """Compare each export's header with the bar schema and report missing, extra or reordered columns."""
    required = lit(list(BAR_COLUMNS))
    return exports.headers.select(
        "file_id",
        array_except(required, "names").alias("missing_columns"),
        F.filter("names", lambda name: ~name.isin(*BAR_COLUMNS)).alias("extra_columns"),
        (
            array_intersect("names", required) != array_intersect(required, "names")
        ).alias("reordered"),
        "n_data_lines",
    )


def find_unparseable_cells(exports: CsvExports) -> DataFrame:
    """Return one row per cell that cannot be parsed as its column's type."""
    parse_errors = [
        when(
            is_unparseable(name),
            struct(
                lit(name).alias("column_name"),
                lit(expected_type).alias("expected"),
                col(cell_column(name)).alias("cell_text"),
            ),
        )
        for name, expected_type in CELL_TYPES.items()
    ]
    return exports.rows.select(
        "file_id", "line_no", inline(array(*parse_errors))
    ).filter(col("column_name").isNotNull())


def _extract_headers(lines: DataFrame, order: str) -> DataFrame:
    """Return each export's header ``names``, ``n_data_lines`` and minimum ``order`` value (``first``)."""
    header_rows = lines.groupBy("file_id").agg(
        F.min(order).alias("first"),
        coalesce(min_by("line_text", order), lit("")).alias("header"),
        count_if(col("line_text") != "").alias("n_lines"),
    )
    header = col("header")
    return header_rows.select(
        "file_id",
        "first",
        when(header == "", array())
        .otherwise(transform(_split_cells(header), _unescape))
        .alias("names"),
        (col("n_lines") - (header != "").cast("long")).alias("n_data_lines"),
    )


def _parse_lines(lines: DataFrame, headers: DataFrame, times: str) -> DataFrame:
    """Replace each line's text with its parsed values, its unparseable cells and an ``is_empty`` flag."""
    column_indexes = {
        cell_column(name): array_position("names", name).cast("int") - 1
        for name in BAR_COLUMNS
    }
    line = col("line_text")
    cells = (
        join_lookup(
            lines,
            headers.withColumns(column_indexes).drop("names", "n_data_lines"),
            ["file_id"],
        )
        .select(
            "*",
            (line == "").alias("is_empty"),
            with_pushdown_barrier({"cells": _split_cells(line)}),
        )
        .withColumns({name: _unescape(get("cells", name)) for name in column_indexes})
        .withColumns(
            {
                name: when(~col(name).isin(*NULL_CELL_VALUES), col(name))
                for name in column_indexes
            }
        )
        .drop("line_text", "cells")
    )
    return _with_parsed_values(cells, times)


def _with_parsed_values(cells: DataFrame, times: str) -> DataFrame:
    """Add the ten typed bar columns, keeping the raw text only for unparseable cells."""
    parsed = {
        name: parse_cell(name, col(cell_column(name)), times) for name in BAR_COLUMNS
    }
    unparseable = {
        cell_column(name): when(col(name).isNull(), col(cell_column(name)))
        for name in CELL_TYPES
    }
    return (
        cells.select("*", with_pushdown_barrier(parsed))
        .withColumns(unparseable)
        .drop(*map(cell_column, BAR_STRING_COLUMNS))
    )


def _split_cells(line: Column) -> Column:
    quoted_cells = regexp_extract_all(concat(line, lit(",")), lit(CELL_PATTERN), 1)
    return when(line.contains('"'), quoted_cells).otherwise(split(line, ",", -1))


def _unescape(cell: Column) -> Column:
    return replace(cell, lit('""'), lit('"'))
