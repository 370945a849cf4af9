"""Small synthetic corpora for the tests."""

import os
import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "  Lead and\ttrail \n",
    "ÄÖÜ İß no break here\u001f\u0085 é 😀 漢字 ▁ <|endoftext|> nul\x00 nul",
    "x" * 3000,
)
# Disable partition coalescing and broadcast joins so that queries run across multiple tasks.
MULTI_PARTITION_SETTINGS = {
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "40",
}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return words((text or "").encode().lower().decode())


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate a reproducible sequence of random words that differs for each seed."""
    rng = random.Random(seed)
    letters = "abcdefghiklmnoprstu"
    return [
        "".join(rng.choices(letters, k=rng.randint(3, 12))) for _ in range(num_words)
    ]


def text(*parts: Iterable[str]) -> str:
    return " ".join(word for part in parts for word in part)


def mutate_words(
    original: Sequence[str], indices: Iterable[int], prefix: str = "edit"
) -> list[str]:
    target_indices = set(indices)
    return [
        f"{prefix}{word}" if i in target_indices else word
        for i, word in enumerate(original)
    ]


def make_documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence | None = None,
    **extra_columns: Sequence,
) -> DataFrame:
    """Create a DataFrame with one row per text. IDs default to a sequence starting at 0."""
    doc_ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    extra_arrays = {
        name: pa.array(values, pa.string()) for name, values in extra_columns.items()
    }
    return spark.createDataFrame(
        pa.table(
            {"doc_id": doc_ids, "text": pa.array(texts, pa.string()), **extra_arrays}
        )
    )


def with_placeholder_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add a column with the literal value 'mine' for each space-separated name."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in column_names.split()))


def get_tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|InArrow|Pandas", get_executed_plan(df)))
