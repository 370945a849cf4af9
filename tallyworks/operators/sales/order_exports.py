"""Parse CSV order exports, each with its own header, into typed order rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_sort,
    col,
    desc,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode,
    size,
    split,
    when,
)

from tallyworks.functions.arithmetic import truncated_divide
from tallyworks.functions.columns import first_match
from tallyworks.functions.csv_text import is_well_quoted, split_fields, parse_iso_date
from tallyworks.operators.keys import first_per_key
from tallyworks.sources.schemas import SHOP_ORDERS

# The source of each line. Deduplication keeps the latest line per order by these columns.
LINEAGE_COLUMNS = ("received_at", "file_id", "line_no")

LINES_PER_CHUNK = 10_000

_NEWLINE_PATTERN = "\r?\n"


def parse_order_files(files: DataFrame) -> DataFrame:
    """Parse each non-empty data line into lineage columns, ``text``, order columns and ``reason``.

    Order columns are matched to the header by exact name, and other columns are ignored. Empty
    fields become null and whitespace is not trimmed. ``reason`` holds the rejection reason, or
    null for an accepted line. The order columns are valid only for accepted lines.
    """
    text = col("text")
    split_lines = _lines(files).withColumn("cells", split_fields(text))
    order_columns = {
        name: nullif(get("cells", get("places", index)), lit(""))
        for index, name in enumerate(SHOP_ORDERS.columns)
    }
    order_date = parse_iso_date(col("order_date"))
    required_columns = [field.name for field in SHOP_ORDERS.fields if field.required]
    rejection_reason = first_match(
        [
            ("bad_header", isnull("places")),
            ("broken_quoting", ~is_well_quoted(text)),
            ("wrong_field_count", size("cells") != col("width")),
            *((f"missing_{name}", isnull(name)) for name in required_columns),
            ("bad_order_date", order_date.isNull()),
        ]
    )
    return (
        split_lines.withColumns(order_columns)
        .withColumns({"reason": rejection_reason, "order_date": order_date})
        .select(*LINEAGE_COLUMNS, "text", *SHOP_ORDERS.columns, "reason")
    )


def get_accepted_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(isnull("reason")).select(*SHOP_ORDERS.columns, *LINEAGE_COLUMNS)


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(isnotnull("reason")).select(
        "file_id", "line_no", "text", "reason"
    )


def get_latest_order_states(accepted_lines: DataFrame) -> DataFrame:
    """Deduplicate the output of ``get_accepted_lines``, keeping the latest line per order."""
    return first_per_key(
        accepted_lines, ["order_id"], [desc(name) for name in LINEAGE_COLUMNS]
    )


def _lines(files: DataFrame) -> DataFrame:
    """Explode files into data lines with their header metadata.

    ``width`` is the header's field count and ``places`` holds the order columns' indices. Each
    header is parsed once per file. Lines are then repartitioned in chunks so that a very large
    file is parsed by many tasks.
    """
    header = split_fields(get(split("content", _NEWLINE_PATTERN, 2), 0))
    return (
        files.withColumn("header", header)
        .withColumns(
            {"width": size("header"), "places": _get_column_indices(col("header"))}
        )
        .select(
            "*", posexplode(split("content", _NEWLINE_PATTERN)).alias("index", "text")
        )
        .filter("index > 0 AND text != ''")
        .selectExpr(
            "received_at", "file_id", "index + 1 AS line_no", "text", "width", "places"
        )
        .repartition("file_id", truncated_divide("line_no", LINES_PER_CHUNK))
    )


def _get_column_indices(header: Column) -> Column:
    """Return the order columns' indices in the header, or null if any is missing or duplicated."""
    names = SHOP_ORDERS.columns
    matched_names = array_sort(F.filter(header, lambda name: name.isin(names)))
    indices = [(array_position(header, name) - 1).cast("int") for name in names]
    return when(matched_names == lit(sorted(names)), array(*indices))
