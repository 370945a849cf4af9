"""Column expressions and projections shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    regexp_count,
    regexp_extract_all,
    split,
    struct,
)

from tallyworks.functions.columns import ColumnOrName, as_column, alias_columns

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def empty_if_null(text: ColumnOrName) -> Column:
    return coalesce(text, lit(""))


def split_words(text: ColumnOrName) -> Column:
    """Split text into words on ASCII whitespace. Null text returns an empty array."""
    return regexp_extract_all(empty_if_null(text), lit(WORD_PATTERN), 0)


def split_lines(text: ColumnOrName) -> Column:
    return split(text, "\n")


def count_matches(text: ColumnOrName, pattern: str) -> Column:
    return regexp_count(empty_if_null(text), lit(pattern)).cast("long")


def select_id_and_text(
    df: DataFrame, *extra_columns: Column, key: str = "doc_id"
) -> DataFrame:
    """Select the ID, text and any extra columns as UDF input. Invalid UTF-8 becomes U+FFFD."""
    text = make_valid_utf8(col("text").cast("string"))
    return df.select(col(key).cast("long"), text.alias("text"), *extra_columns)


def with_columns_evaluated_once(df: DataFrame, **columns: ColumnOrName) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    Spark inlines a regular column's expression into the filters and lambdas that use it, which
    would re-split a text for each of its words. A generator acts as an optimization barrier.
    """
    return df.select("*", inline(array(struct(*alias_columns(**columns)))))


def pack_row(docs: DataFrame) -> DataFrame:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return docs.select(struct("*").alias("row"))


def unpack_row(df: DataFrame, *names: str, **columns: ColumnOrName) -> DataFrame:
    """Expand the ``row`` struct and add the given columns, replacing any with the same name."""
    row = col("row")
    for name, column in [*columns.items(), *zip(names, names)]:
        row = row.withField(name, as_column(column))
    return df.select(row.alias("row")).select("row.*")
