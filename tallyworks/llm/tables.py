"""Read corpus tables from a data folder."""

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of ``<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
