"""Clean the billing events."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.keys import count_orphans
from tallyworks.operators.retention import billing
from tallyworks.sinks.releases import publish
from tallyworks.sources.schemas import PAYMENTS, SUBSCRIBERS
from tallyworks.sources.tables import DataSource, read_validated_tables
from tallyworks.workspace import generate_scratch_path


def clean_transactions(
    spark: SparkSession, data_dir: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Publish and return ``payments``: one billing event per known subscriber and month.

    The ``validation`` table reports the number of payments with no matching subscriber.
    """
    payments, subscribers = read_validated_tables(
        spark, data_dir, PAYMENTS, SUBSCRIBERS
    )
    cleaned_payments = billing.clean_transactions(payments, subscribers)
    orphan_count = count_orphans(
        payments, subscribers, "customer_id", "unmatched_payments"
    )
    with publish(
        spark, output_dir or generate_scratch_path(spark, "clean-transactions")
    ) as release:
        release.write_all({"payments": cleaned_payments, "validation": orphan_count})
    return release.read("payments")
