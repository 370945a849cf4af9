"""Parse individual CSV lines whose schema comes from a separate header row.

Spark's ``from_csv`` requires one schema for all rows and does not report a line's field count.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_FIELD = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_well_quoted(line: Column) -> Column:
    """Check whether every field that starts with a quote ends with its closing quote."""
    return ~line.contains('"') | line.rlike(rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z")


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the line ends inside a quoted field. A mid-field quote does not open one."""
    closed_fields = r'(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+'
    return line.contains('"') & line.rlike(rf'\A{closed_fields}"(?:[^"]++|"")*+\z')


def split_fields(line: Column) -> Column:
    """Split a correctly quoted line into an array of unquoted fields, preserving whitespace."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(rf"\G({_FIELD}),"))
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null for invalid dates and other formats."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
