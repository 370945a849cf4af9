"""Profiling and integrity checks for input tables, run before analysis."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tallyworks.functions.columns import alias_columns
from tallyworks.operators.keys import count_duplicate_rows, count_orphans
from tallyworks.operators.reshape import join_aggregates, union_by_name
from tallyworks.sources.schemas import TableSpec


def table_profile(tables: Iterable[tuple[TableSpec, DataFrame]]) -> DataFrame:
    """Return each table's row count, column count and date range (if it has a date column)."""

    def profile_table(spec: TableSpec, df: DataFrame) -> DataFrame:
        date = col(spec.date_column) if spec.date_column else lit(None).cast("date")
        return df.agg(
            *alias_columns(
                table_name=lit(spec.name),
                row_count=count("*"),
                column_count=lit(len(df.columns)),
                first_date=F.min(date),
                last_date=F.max(date),
            )
        )

    return union_by_name(profile_table(spec, df) for spec, df in tables)


def star_integrity(
    items: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return one row of five violation counts for the shop tables. Null ids count as unknown."""
    return join_aggregates(
        count_orphans(orders, customers, "customer_id", "orders_unknown_customer"),
        count_orphans(items, products, "product_id", "lines_unknown_product"),
        count_duplicate_rows(orders, ["order_id"], "duplicate_order_rows"),
        items.agg(
            count_if(col("quantity") <= 0).alias("non_positive_quantities"),
            count_if(col("gross_revenue") < 0).alias("negative_revenue_lines"),
        ),
    )
