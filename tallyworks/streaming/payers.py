"""Streaming table of each payer's lifetime value, recency and current plan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, isnotnull, size

from tallyworks.functions.arithmetic import to_money
from tallyworks.functions.columns import alias_columns
from tallyworks.functions.dates import truncate_to_month
from tallyworks.operators.retention.billing import latest_plan, payment_aggregates
from tallyworks.sinks.keyed_table import KeyedTable
from tallyworks.sinks.releases import Release
from tallyworks.sources.schemas import PAYMENTS
from tallyworks.streaming.live_table import StreamingTable


class PayerState(StreamingTable):
    """One row per payer, aggregated from payments that may arrive out of order.

    All aggregates are order-independent, so a late payment is fully counted and cannot overwrite
    the plan from a newer payment. State per payer is a few values plus the set of active months.
    Each batch upserts only the affected payers.
    """

    source = PAYMENTS

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._table = KeyedTable(spark, output_dir, ["customer_id"])

    def read(self) -> DataFrame:
        return self._table.read()

    def _transform(self, stream_df: DataFrame) -> DataFrame:
        active_months = size(collect_set(truncate_to_month("transaction_date")))
        return (
            stream_df.filter(isnotnull("customer_id"))
            .groupBy("customer_id")
            .agg(
                *payment_aggregates(),
                *alias_columns(active_months=active_months, current_plan=latest_plan())
            )
            .withColumn("total_revenue", to_money("total_revenue"))
        )

    def _store(self, batch_df: DataFrame, release: Release) -> None:
        self._table.upsert(release, batch_df)
