"""Helpers for aliasing columns and building conditional expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each expression to its keyword name, for use in ``select`` and ``agg``."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def first_match(
    cases: Iterable[tuple[str, Column]], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition. Null conditions are treated as false."""
    labels = [when(condition, label) for label, condition in cases]
    return coalesce(*labels, lit(otherwise).cast("string"))
