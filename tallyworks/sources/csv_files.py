"""Lossless reading and writing of CSV files with a header row.

An unquoted empty field is null and a quoted one is an empty string. Quoted fields escape quotes by
doubling them and may contain line breaks. Whitespace is not trimmed. LF and CRLF line endings may
be mixed, and whitespace-only lines between records are skipped.

Spark's splittable and multiline CSV readers handle line endings and blank lines differently. For
consistent behaviour, this module reads files as lines of text and passes every record through the
same parser.
"""

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    from_csv,
    isnotnull,
    last,
    left,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    sort_array,
    struct,
    when,
)

from tallyworks.functions.columns import alias_columns
from tallyworks.functions.csv_text import has_unclosed_quote
from tallyworks.sources.schemas import ARRIVAL_COLUMNS, Field, SchemaMismatch, TableSpec

MALFORMED_COLUMN = "malformed_record"

# Sets the load timestamp for a feed without arrival columns. Rows are sequenced by file and line.
ARRIVED_AT_SETTING = "spark.tallyworks.feedArrivedAt"

WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    # A file with multiline fields is processed by a single task, so files must stay small.
    "maxRecordsPerFile": 1_000_000,
}

# Spark's parser replaces unquoted empty fields with ``nullValue``, then converts that to null.
# A sentinel that never occurs in the data keeps quoted empty strings distinct from null.
_SENTINEL = uuid.uuid4().hex
_MAX_RECORDS_PER_FILE = 10**12


def read_csv(
    spark: SparkSession, path: str, spec: TableSpec, *, keep_malformed: bool = False
) -> DataFrame:
    """Read a CSV file or directory with the schema in ``spec``, matching columns by name.

    Columns may appear in any order and undeclared ones are ignored. All files in a directory must
    have the same header: a mismatch fails the read instead of silently misaligning values.

    Malformed records also fail the read, unless ``keep_malformed`` is set. In that case
    ``MALFORMED_COLUMN`` contains their raw text and is null for valid records.

    A feed may omit its arrival columns. Evaluating a missing one raises an error unless
    ``ARRIVED_AT_SETTING`` is set on the session.
    """
    header = spark.read.csv(path, header=True, escape='"').columns
    fields_by_index = _map_header_to_fields(header, spec)
    column_exprs = {
        field.name: col(f"parsed._{i}") for i, field in fields_by_index.items()
    }
    missing_fields = [field for field in spec.fields if field.name not in column_exprs]
    if missing_data_columns := [
        field.name for field in missing_fields if field.name not in ARRIVAL_COLUMNS
    ]:
        raise SchemaMismatch(
            f"{path} lacks the {spec.name} columns {', '.join(missing_data_columns)}"
        )

    arrived_at = spark.conf.get(ARRIVED_AT_SETTING, None)
    column_exprs |= {
        field.name: _build_arrival_column(field, arrived_at, path)
        for field in missing_fields
    }
    records = _read_records(spark, path, numbered=bool(missing_fields and arrived_at))

    extra_columns = (
        {MALFORMED_COLUMN: when(isnotnull("parsed.bad"), col("text"))}
        if keep_malformed
        else {}
    )
    column_defs = [
        f"_{i} {fields_by_index[i].type if i in fields_by_index else 'string'}"
        for i in range(len(header))
    ]
    options = {
        "escape": '"',
        "nullValue": _SENTINEL,
        "mode": "PERMISSIVE" if keep_malformed else "FAILFAST",
        "columnNameOfCorruptRecord": "bad",
    }
    # Prepend an empty field so the parser never mistakes data for a comment or byte order mark.
    schema = f"padding string, {', '.join(column_defs)}, bad string"
    parsed = from_csv(concat(lit(","), "text"), schema, options)
    return records.withColumn("parsed", parsed).select(
        *(column_exprs[name].alias(name) for name in spec.columns),
        *alias_columns(**extra_columns),
    )


def _map_header_to_fields(header: list[str], spec: TableSpec) -> dict[int, Field]:
    """Map header positions to their declared fields, skipping undeclared columns."""
    fields_by_name = {
        field.csv_name: field for field in spec.fields if field.name not in header
    }
    fields_by_name |= {field.name: field for field in spec.fields}
    return {
        i: fields_by_name[name]
        for i, name in enumerate(header)
        if name in fields_by_name
    }


def _build_arrival_column(field: Field, arrived_at: str | None, path: str) -> Column:
    if arrived_at is None:
        message = f"{path} has no {field.name}; to state when it came, set {ARRIVED_AT_SETTING}"
        return coalesce(raise_error(message), lit(None).cast(field.type))
    return col("number") if field.type == "bigint" else lit(arrived_at).cast(field.type)


def _read_records(spark: SparkSession, path: str, numbered: bool) -> DataFrame:
    """Read each data record's raw ``text`` and, if ``numbered``, its ``number`` in read order.

    Files are split across tasks unless they contain multiline records or need numbering.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        *alias_columns(
            text="value", file="_metadata.file_path", block="_metadata.file_block_start"
        )
    )
    text = col("text")
    is_non_blank = col("text").rlike(r"\S")
    header = lines.filter(is_non_blank).first().text.removesuffix("\r")
    is_header = text.rlike(rf"\A{re.escape(header)}\r?\z")
    file_stats = (
        lines.filter(is_non_blank)
        .groupBy("file")
        .agg(
            *alias_columns(
                has_header=bool_or(is_header), spans=bool_or(has_unclosed_quote(text))
            )
        )
        .collect()
    )
    if mismatched_files := [row.file for row in file_stats if not row.has_header]:
        raise SchemaMismatch(
            f"{mismatched_files[0]}: the header does not conform to {header!r}"
        )

    if unsplittable_files := sorted(
        row.file for row in file_stats if row.spans or numbered
    ):
        is_unsplittable = col("file").isin(unsplittable_files)
        record_offset = (
            array_position(lit(unsplittable_files), col("file")) - 1
        ) * _MAX_RECORDS_PER_FILE
        merged_records = _merge_multiline_records(lines.filter(is_unsplittable))
        merged_records = merged_records.withColumn(
            "number", record_offset + col("record")
        )
        lines = lines.filter(~is_unsplittable).unionByName(
            merged_records, allowMissingColumns=True
        )
    text_without_cr = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
        text
    )
    return lines.filter(is_non_blank & ~is_header).withColumn("text", text_without_cr)


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge physical lines into CSV records, with a zero-based ``record`` index per ``file``.

    Some lines reset the quote state: they end inside or outside quotes regardless of how they
    start. All others preserve or toggle it, so the state at each line is derived from the last
    reset and the number of toggles since.
    """
    file_window = Window.partitionBy("file").orderBy("block", "serial")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    opens_quote = col("opens")
    stays_open = col("stays_open")
    lines = lines.withColumns(
        {
            "serial": monotonically_increasing_id(),
            "opens": has_unclosed_quote(col("text")),
            "stays_open": has_unclosed_quote(concat(lit('"'), "text")),
        }
    ).withColumn("flips", count_if(opens_quote & ~stays_open).over(preceding_window))
    reset_offset = when(
        opens_quote == stays_open, col("flips") + opens_quote.cast("int")
    )
    last_reset_offset = coalesce(
        last(reset_offset, ignorenulls=True).over(preceding_window), lit(0)
    )
    flagged_lines = lines.withColumn(
        "starts", (col("flips") + last_reset_offset) % 2 == 0
    )
    sorted_lines = sort_array(collect_list(struct("block", "serial", "text")))
    return (
        flagged_lines.withColumn("record", count_if("starts").over(file_window) - 1)
        .groupBy("file", "record")
        .agg(array_join(sorted_lines.text, "\n").alias("text"))
    )
