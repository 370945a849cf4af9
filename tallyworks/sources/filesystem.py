"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

import re
from collections.abc import Iterator

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. Unlike a rename, this is atomic on object stores too."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.create(hadoop_path, False).close()


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def names_descending(spark: SparkSession, folder: str) -> Iterator[str]:
    """Lazily yield a directory's entry names in descending order, or nothing if it is missing."""
    fs, glob_path = resolve_path(
        spark, re.sub(r"[][{}*?\\]", r"\\\g<0>", folder) + "/*"
    )
    statuses = fs.globStatus(glob_path) or []
    for index in reversed(range(len(statuses))):
        yield statuses[index].getPath().getName()


def read_parquet_column_names(spark: SparkSession, path: str) -> set[str]:
    """Read column names directly from a Parquet file's footer to avoid triggering a Spark job."""
    fs, hadoop_path = resolve_path(spark, path)
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    schema = reader.readFooter(fs.getConf(), hadoop_path).getFileMetaData().getSchema()
    return {schema.getFieldName(index) for index in range(schema.getFieldCount())}


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
