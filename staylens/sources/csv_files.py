"""Parse CSV files of any size into records, using each file's own header.

Files are split across tasks at line boundaries. A line with an odd number of quotes is either truncated or part of a
multiline record. It is merged with the lines up to the next such line if and only if together they form one record
with the header's column count, so a malformed line never corrupts the records after it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.columns import evaluate_once
from staylens.operators.running import (
    running_count,
    preceding_last,
    with_running_aggregates,
)
from staylens.operators.skew import salted_join
from staylens.stores.new_table import write_new_table
from staylens.workspace import materialize, new_work_folder

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!")[^,]*+)'
_RECORD_PATTERN = rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"

_FILE_KEY = ["file_name"]
_SPAN_KEY = ["file_name", "span"]


def read_csv_records(
    spark: SparkSession, paths: str | Sequence[str], default_header: Sequence[str]
) -> DataFrame:
    """Read all non-header records as ``file_name``, ``line_id``, the file's ``header`` and ``cells``.

    ``cells`` is null if the record is malformed or its cell count differs from the header's. A file's first record is
    its header if it contains an ``event_type`` column; otherwise ``default_header`` is used.
    """
    lines = _read_lines(spark, paths)
    # Write to a table so that Spark has size statistics and can avoid shuffling the lines in the join.
    file_properties = _detect_file_properties(lines, default_header).where(
        F.col("may_span_lines") | F.col("header").isNotNull()
    )
    nonstandard_files = write_new_table(
        file_properties, new_work_folder(spark, "csv-traits")
    )
    if nonstandard_files.isEmpty():
        records = lines.withColumn("header", F.lit(list(default_header)))
    else:
        enriched = salted_join(lines, nonstandard_files, _FILE_KEY, "left")
        enriched = enriched.withColumn(
            "header", F.coalesce("header", F.lit(list(default_header)))
        )
        records = enriched.where(~F.col("may_span_lines").eqNullSafe(True)).select(
            *lines.columns, "header"
        )
        if not nonstandard_files.where("may_span_lines").isEmpty():
            records = records.unionByName(
                _merge_multiline_records(
                    enriched.where("may_span_lines").select(*records.columns)
                )
            )

    cells, header = F.col("cells"), F.col("header")
    parsed = records.withColumn(
        "cells", evaluate_once(parse_csv_cells(_strip_carriage_return(F.col("text"))))
    )
    valid_cells = F.when(F.size(cells) == F.size(header), cells).alias("cells")
    return parsed.where(~cells.eqNullSafe(header)).select(
        *_FILE_KEY, "place.line_id", "header", valid_cells
    )


def parse_csv_cells(text: Column) -> Column:
    """Split a record into cells, unquoted but otherwise unchanged. Return null if the quoting is malformed."""

    def unquote_cell(cell: Column) -> Column:
        unescaped = F.replace(
            F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(cell.startswith('"'), unescaped).otherwise(cell)

    raw_cells = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(f"({_CELL_PATTERN}),")
    )
    return F.when(~text.contains('"'), F.split(text, ",")).when(
        text.rlike(_RECORD_PATTERN), F.transform(raw_cells, unquote_cell)
    )


def cell(name: str) -> Column:
    """Return a record's cell by column name, or null if it is empty or the column is not in the header."""
    return F.nullif(
        F.get("cells", F.array_position("header", name).cast("int") - 1), F.lit("")
    )


def _read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read lines as ``file_name``, ``place`` (a sort key for file order) and ``text``, keeping carriage returns."""
    return spark.read.text(paths, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.struct(
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("line_id"),
        ).alias("place"),
        F.col("value").alias("text"),
    )


def _detect_file_properties(
    lines: DataFrame, default_header: Sequence[str]
) -> DataFrame:
    """Return each file's first-line ``header`` (null if absent or the default) and its ``may_span_lines`` flag."""
    text = F.col("text")
    closes_quoted_cell = F.when(
        _has_odd_quotes(), _count_cells('"', "").isNotNull()
    ).otherwise(False)
    first_line = F.min(
        F.when(F.col("place.file_block_start") == 0, F.col("place.line_id"))
    )
    # Grouping by the few candidate header lines keeps all other text out of the aggregation.
    header = _parse_header(F.min_by("named", "first_line"))
    return (
        lines.groupBy(
            *_FILE_KEY, F.when(text.contains("event_type"), text).alias("named")
        )
        .agg(
            first_line.alias("first_line"),
            F.bool_or(closes_quoted_cell).alias("may_span_lines"),
        )
        .groupBy(*_FILE_KEY)
        .agg(
            header.alias("header"), F.bool_or("may_span_lines").alias("may_span_lines")
        )
        .withColumn("header", F.nullif("header", F.lit(list(default_header))))
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge each record's lines, keeping the schema. Span N runs from the Nth line with odd quotes to the next."""
    counters = {
        "span": running_count(_has_odd_quotes()),
        "line_no": running_count(F.lit(True)),
    }
    numbered = materialize(
        with_running_aggregates(lines, _FILE_KEY, ["place"], counters)
    )
    span = F.col("span")
    has_odd_quotes = _has_odd_quotes()
    span_ids = F.when(has_odd_quotes, F.array(span, span - 1)).otherwise(F.array(span))
    span_lines = numbered.select(
        *lines.columns, "line_no", F.posexplode(span_ids).alias("closes", "span")
    )

    record_lines = salted_join(
        span_lines, _find_record_spans(span_lines), _SPAN_KEY
    ).select(*_FILE_KEY, "line_no", "first_line")
    sorted_texts = F.sort_array(F.collect_list(F.struct("line_no", "text")))["text"]
    records = materialize(
        numbered.join(record_lines, [*_FILE_KEY, "line_no"], "left")
        .groupBy(
            *_FILE_KEY, "header", F.coalesce("first_line", "line_no").alias("line_no")
        )
        .agg(
            F.min("place").alias("place"),
            F.array_join(sorted_texts, "\n").alias("text"),
        )
    )
    file_headers = records.where(F.col("line_no") == 1).select(
        *_FILE_KEY, _parse_header(F.col("text")).alias("own")
    )
    with_headers = salted_join(records, file_headers, _FILE_KEY).withColumn(
        "header", F.coalesce("own", "header")
    )
    return with_headers.select(*lines.columns)


def _find_record_spans(span_lines: DataFrame) -> DataFrame:
    """Find the spans that form a single record, with their ``first_line``, without concatenating the lines."""
    is_span_end = F.col("closes") == 1
    is_span_start = _has_odd_quotes() & ~is_span_end
    delimiter_count = (
        F.when(is_span_end, _count_cells('"', ""))
        .when(is_span_start, _count_cells("", '"'))
        .otherwise(_count_cells('"', '"'))
        - 1
    )
    is_well_formed = (F.count_if(is_span_start | is_span_end) == 2) & (
        F.count("commas") == F.count("*")
    )
    spans = materialize(
        span_lines.withColumn("commas", delimiter_count)
        .groupBy(*_SPAN_KEY)
        .agg(
            F.min("line_no").alias("first_line"),
            F.when(is_well_formed, F.sum("commas") + 1).alias("width"),
            F.max(F.size("header")).alias("header_width"),
        )
    )
    # If the header itself is multiline, it determines the expected column count.
    first_span_widths = (
        spans.where(F.col("first_line") == 1)
        .groupBy(*_FILE_KEY)
        .agg(F.max("width").alias("first_width"))
    )
    width_matches = F.col("width").eqNullSafe(F.coalesce("first_width", "header_width"))
    # Adjacent spans share a line, so among consecutive matching spans only every other one is a record.
    last_mismatch = {"misfit": preceding_last(F.when(~width_matches, F.col("span")))}
    with_last_mismatch = with_running_aggregates(
        salted_join(spans, first_span_widths, _FILE_KEY),
        _FILE_KEY,
        ["span"],
        last_mismatch,
    )
    return with_last_mismatch.where(
        width_matches & ((F.col("span") - F.col("misfit")) % 2 == 1)
    ).select(*_SPAN_KEY, "first_line")


def _count_cells(prefix: str, suffix: str) -> Column:
    """Count the cells in a line wrapped in ``prefix`` and ``suffix``. Return null if that is not a valid record."""
    return F.array_size(
        parse_csv_cells(
            F.concat(
                F.lit(prefix), _strip_carriage_return(F.col("text")), F.lit(suffix)
            )
        )
    )


def _parse_header(text: Column) -> Column:
    column_names = parse_csv_cells(_strip_carriage_return(text))
    return F.when(F.array_contains(column_names, "event_type"), column_names)


def _has_odd_quotes() -> Column:
    text = F.col("text")
    return text.contains('"') & (
        (F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))) % 2 == 1
    )


def _strip_carriage_return(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)
