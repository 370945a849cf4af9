"""Ingest order export files and upsert them into the orders table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct

from tallyworks.operators.keys import (
    UNCHANGED,
    can_broadcast_keys,
    force_sort_merge_join,
    with_merge_outcome,
)
from tallyworks.operators.reshape import union_by_name
from tallyworks.operators.sales.facts import deduplicate_orders
from tallyworks.operators.sales.order_exports import (
    LINEAGE_COLUMNS,
    get_accepted_lines,
    get_latest_order_states,
    parse_order_files,
    get_rejected_lines,
)
from tallyworks.sinks.keyed_table import KeyedTable
from tallyworks.sinks.releases import publish
from tallyworks.sources.schemas import ORDER_FILES, SHOP_ORDERS
from tallyworks.sources.tables import DataSource, read_validated_tables
from tallyworks.workspace import cached, generate_scratch_path


def ingest_order_files(
    spark: SparkSession, data_dir: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Parse the order exports into ``orders`` and write invalid lines to ``quarantine``.

    Returns every line with an ``accepted`` flag and, for accepted lines, the parsed values.
    """
    (files,) = read_validated_tables(spark, data_dir, ORDER_FILES)
    with (
        publish(
            spark, output_dir or generate_scratch_path(spark, "ingest-order-files")
        ) as release,
        cached(parse_order_files(files)) as lines,
    ):
        release.write_all(
            {
                "orders": get_accepted_lines(lines),
                "quarantine": get_rejected_lines(lines),
            }
        )
    return union_by_name([release.read("orders"), release.read("quarantine")]).select(
        "file_id", "line_no", isnull("reason").alias("accepted"), *SHOP_ORDERS.columns
    )


def upsert_orders(
    spark: SparkSession, data_dir: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Upsert the order exports into the stored orders table, seeded from the shop's orders.

    Each order takes the state of its latest valid line. The table tracks that line's lineage, so
    the upsert is idempotent and independent of file batching and order. Invalid lines go to the
    release's ``quarantine``. Returns the table with each order's merge ``outcome`` relative to the
    shop's orders.
    """
    orders, files = read_validated_tables(spark, data_dir, SHOP_ORDERS, ORDER_FILES)
    output_dir = output_dir or generate_scratch_path(spark, "upsert-orders")
    table = KeyedTable(spark, output_dir, SHOP_ORDERS.key, SHOP_ORDERS.name)
    with (
        cached(parse_order_files(files)) as lines,
        cached(get_latest_order_states(get_accepted_lines(lines))) as updates,
    ):
        if not table.exists():
            dtypes = dict(updates.dtypes)
            null_lineage = {
                name: lit(None).cast(dtypes[name]) for name in LINEAGE_COLUMNS
            }
            seed_orders = deduplicate_orders(orders).withColumns(
                {**null_lineage, "outcome": lit(UNCHANGED)}
            )
            with publish(spark, output_dir) as release:
                table.upsert(release, seed_orders)

        # If few orders change, their keys can be broadcast and neither table is shuffled.
        changed_orders = (
            updates if can_broadcast_keys(updates) else force_sort_merge_join(updates)
        )

        def filter_changed_orders(df: DataFrame) -> DataFrame:
            return df.join(changed_orders.select("order_id"), "order_id", "left_semi")

        newer_states = _filter_newer_states(
            updates, filter_changed_orders(table.read())
        )
        baseline = deduplicate_orders(filter_changed_orders(orders))
        with publish(spark, output_dir) as release:
            release.write("quarantine", get_rejected_lines(lines))
            table.upsert(
                release, with_merge_outcome(newer_states, baseline, "order_id")
            )
    return table.read().drop(*LINEAGE_COLUMNS)


def _filter_newer_states(updates: DataFrame, target: DataFrame) -> DataFrame:
    lineage = struct(*LINEAGE_COLUMNS)
    applied_lineage = target.filter(isnotnull("file_id")).select(
        "order_id", lineage.alias("applied")
    )
    is_newer = isnull("applied") | (lineage > col("applied"))
    joined_df = updates.join(force_sort_merge_join(applied_lineage), "order_id", "left")
    return joined_df.filter(is_newer).select(updates.columns)
