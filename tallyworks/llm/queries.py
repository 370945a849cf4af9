"""Run the corpus operators with production parameters on the tables in a data directory."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, octet_length, sha2

from tallyworks.functions.columns import alias_columns
from tallyworks.llm.columns import empty_if_null, split_words
from tallyworks.llm.confirmation import SimilarityConfig
from tallyworks.llm.decontamination import find_leaks, flag_contaminated
from tallyworks.llm.encoding import WordEncoder
from tallyworks.llm.lattice import Vocabulary
from tallyworks.llm.likelihood import score_documents
from tallyworks.llm.line_templates import remove_recurring_lines
from tallyworks.llm.mixing import assign_round_robin_weights, plan_mix
from tallyworks.llm.near_duplicates import group_near_duplicates
from tallyworks.llm.quality import assess_quality
from tallyworks.llm.sharding import shuffle_into_shards, write_shards
from tallyworks.llm.substrings import remove_repeated_passages
from tallyworks.llm.tables import read_corpus_table
from tallyworks.llm.token_files import read_token_files, write_token_files
from tallyworks.workspace import ScratchDirectory

NUM_SHARDS = 8
SOURCE_WEIGHTS = (1, 2, 3)
HOLDOUT_MODULUS = 10
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document, with the leaked item and its location."""
    docs = read_corpus_table(spark, data_dir)
    leaks = find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    return flag_contaminated(docs, leaks)


def shuffled_shards(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Shuffle the documents, write them to eight shards and return the shard assignments."""
    sharded = shuffle_into_shards(read_corpus_table(spark, data_dir), NUM_SHARDS)
    written = write_shards(
        sharded, files_dir or f"{ScratchDirectory(spark, 'shards').path}/shards"
    )
    return written.select(
        "doc_id",
        *alias_columns(
            size=octet_length(empty_if_null("text")).cast("long") + 1,
            text_crc32=crc32(empty_if_null("text")),
            law=lit("rows"),
        ),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score every document with a subword model trained on 90% of the documents."""
    vocabulary = Vocabulary.from_sentencepiece(
        _get_tokenizer_path(tokenizer_dir, PIECE_MODEL)
    )
    is_holdout = crc32(col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0
    return score_documents(read_corpus_table(spark, data_dir), vocabulary, is_holdout)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at 85% five-word shingle similarity, keeping the lowest id in each group."""
    return group_near_duplicates(
        read_corpus_table(spark, data_dir), SimilarityConfig(threshold=0.85)
    )


def without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template appears in five or more documents."""
    return remove_recurring_lines(read_corpus_table(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's copy count, with source weights 1, 2 and 3 assigned round-robin."""
    docs = read_corpus_table(spark, data_dir)
    plan = plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    files_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as flat token files and read back each document's offset and checksum."""
    output_dir = files_dir or ScratchDirectory(spark, "tokens").path
    encoder = WordEncoder(
        _get_tokenizer_path(tokenizer_dir, WORD_TOKENIZER), EOS_TOKEN_ID
    )
    write_token_files(read_corpus_table(spark, data_dir), output_dir, encoder)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    return assess_quality(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that appear in an earlier document and hash the remaining text."""
    deduplicated = remove_repeated_passages(read_corpus_table(spark, data_dir))
    kept_sha256 = sha2(array_join(split_words("text"), " "), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", kept_sha256)


def _get_tokenizer_path(tokenizer_dir: str | None, name: str) -> str:
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"give the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(tokenizer_dir, name))
