"""Streaming aggregation of the shop's net revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from tallyworks.functions.arithmetic import to_money
from tallyworks.operators.sales.facts import (
    is_net_order,
    line_aggregates,
    line_rollup_aggregates,
)
from tallyworks.sinks.releases import Release
from tallyworks.sources.schemas import ORDER_ITEMS, SHOP_ORDERS
from tallyworks.sources.tables import read_table
from tallyworks.streaming.live_table import StreamingAggregateTable
from tallyworks.workspace import ScratchDirectory, materialize_bucketed


class DailyRevenue(StreamingAggregateTable):
    """Running totals of net lines, units, revenue and profit per order date and channel.

    Each batch is joined to the orders currently in ``data_dir``, so an order must exist before
    its lines arrive. The net orders' dates and channels are bucketed by ``order_id`` once per
    version of the orders table, so each batch shuffles only its own lines.
    """

    source = ORDER_ITEMS
    key = ("order_date", "channel")

    def __init__(self, spark: SparkSession, output_dir: str, data_dir: str):
        super().__init__(spark, output_dir)
        self.data_dir = data_dir
        self._version = self._folder = self._headers = None

    def net_sums(self, lines_df: DataFrame) -> DataFrame:
        """Aggregate order lines into net totals per order date and channel."""
        order_totals_df = (
            lines_df.groupBy("order_id").agg(*line_aggregates()).hint("shuffle_hash")
        )
        net_orders_df = order_totals_df.join(self._net_headers(), "order_id")
        return net_orders_df.groupBy(*self.key).agg(*line_rollup_aggregates())

    def _transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("order_id", "quantity", "gross_revenue", "gross_profit")

    def _store(self, batch_df: DataFrame, release: Release) -> None:
        self._add(self.net_sums(batch_df), release)

    def _finish(self, totals_df: DataFrame) -> DataFrame:
        return totals_df.withColumns(
            {name: to_money(name) for name in ("revenue", "gross_profit")}
        )

    def _net_headers(self) -> DataFrame:
        orders_df = read_table(self.spark, self.data_dir, SHOP_ORDERS)
        if (version := _get_table_fingerprint(orders_df)) != self._version:
            stale_dir, self._folder = self._folder, ScratchDirectory(
                self.spark, "net-orders"
            )
            headers_df = (
                orders_df.filter(is_net_order())
                .select("order_id", *self.key)
                .distinct()
            )
            self._headers, self._version = (
                materialize_bucketed(headers_df, "order_id", self._folder.path),
                version,
            )
            if stale_dir:
                stale_dir.remove()
        return self._headers


def _get_table_fingerprint(df: DataFrame) -> tuple:
    """Return a fingerprint that changes when an input file is added, removed or rewritten."""
    if not (paths := df.inputFiles()):
        return ()
    files_df = df.sparkSession.read.format("binaryFile").load(paths)
    return tuple(
        files_df.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()
    )
