"""Disambiguate rows with a duplicate ``doc_id`` so that a skewed id can be split across tasks."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id

from tallyworks.llm.hash_filter import might_contain
from tallyworks.workspace import stored


class DisambiguatedRows(NamedTuple):
    """The ``rows`` with a ``serial`` column, and whether any ids are duplicated."""

    rows: DataFrame
    any_shared: bool


def disambiguate_duplicate_ids(df: DataFrame) -> DisambiguatedRows:
    """Assign a unique ``serial`` to every row with a duplicate id, including duplicate null ids.

    A few false positives may also get one; all other rows get null. Duplicate detection scans only
    the ids. Serials depend on partitioning, so the numbered rows are materialized to keep them
    stable across task retries.
    """
    duplicate_ids = stored(df.groupBy("doc_id").count().filter("count > 1"))
    unnumbered = df.withColumn("serial", lit(None).cast("long"))
    if duplicate_ids.isEmpty():
        return DisambiguatedRows(unnumbered, False)
    maybe_duplicate = might_contain(duplicate_ids, "doc_id")
    numbered = stored(
        df.filter(maybe_duplicate).withColumn("serial", monotonically_increasing_id())
    )
    return DisambiguatedRows(unnumbered.filter(~maybe_duplicate).union(numbered), True)
