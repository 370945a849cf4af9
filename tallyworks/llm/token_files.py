"""Store a corpus as flat binary files of token ids that a trainer can memory-map.

A corpus folder has three files under ``parts`` for each range of documents:

``<name>.tokens``
    The concatenated token ids, as little-endian uint16, or uint32 if the ids do not fit.
``<name>.offsets``
    The start offset of each document in that file and the end offset of the last, measured in
    tokens, as little-endian uint64.
``<name>.parquet``
    Each document's ``doc_id``.

The Parquet table ``manifest`` lists the parts with their global token and document offsets. It is
written last, from the output of successful tasks. Each task attempt uses a unique file name, so
files from failed or duplicate attempts are never part of the corpus.
"""

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.fs as arrow_fs
import pyarrow.parquet as pq
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, substring, xxhash64

from tallyworks.llm.arrays import to_binary_array, iter_chunks, find_run_offsets
from tallyworks.llm.columns import select_id_and_text
from tallyworks.llm.encoding import TextEncoder
from tallyworks.llm.shared_ids import disambiguate_duplicate_ids
from tallyworks.llm.shipping import broadcast
from tallyworks.sources import filesystem

_PART_SCHEMA = "part long, name string, id_bytes long, n_documents long, n_tokens long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_ENCODE_BYTES = 8 << 20
_READ_TOKENS = 1 << 20
# Spark collects a sample of the sort keys to choose range boundaries, so full texts cannot be keys.
_SORT_CHARS = 64


def write_token_files(docs: DataFrame, folder: str, encoder: TextEncoder) -> None:
    """Tokenize all texts and write them to a new corpus folder in ascending ``doc_id`` order.

    The folder must be accessible to PyArrow on every executor: a shared mount, HDFS or an object
    store. Each row is one document, and null ids sort first. Rows with the same id are ordered by
    their first 64 characters and then by a hash of the text, and may span multiple parts. A null or
    empty text encodes to just the end token. Other columns are not written. An empty table produces
    an empty manifest.
    """
    spark = docs.sparkSession
    folder = filesystem.qualify_path(spark, folder)
    if filesystem.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a corpus")
    filesystem.make_dirs(spark, f"{folder}/parts")
    # The broadcast holds a single vocabulary. Each worker reuses its copy and word cache across tasks.
    shared_encoder = broadcast(spark, encoder)
    sorted_docs = _range_partition_and_sort(select_id_and_text(docs))
    parts = sorted_docs.mapInArrow(
        partial(_write_part, folder, shared_encoder), _PART_SCHEMA
    )
    preceding_parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base_offsets = {
        f"{unit}_base": coalesce(F.sum(f"n_{unit}s").over(preceding_parts), lit(0))
        for unit in ("document", "token")
    }
    parts.withColumns(base_offsets).write.parquet(f"{folder}/manifest")
    shared_encoder.unpersist()


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a corpus as one row per document: ``doc_id``, ``start`` (global token offset),
    ``n_tokens`` and ``ids`` (packed as little-endian uint32)."""
    folder = filesystem.qualify_path(spark, folder)
    manifest = spark.read.parquet(f"{folder}/manifest")
    partitioned_manifest = manifest.repartitionById(
        max(manifest.count(), 1), col("part").cast("int")
    )
    return partitioned_manifest.mapInArrow(
        partial(_read_parts, folder), _DOCUMENT_SCHEMA
    )


class TokenPart:
    """Random-access reader for one part. Local files are memory-mapped; others use range reads."""

    def __init__(self, folder: str, name: str, id_bytes: int):
        fs, stem = _resolve_filesystem_path(folder, name)
        is_local = isinstance(fs, arrow_fs.LocalFileSystem)
        open_file = pa.memory_map if is_local else fs.open_input_file
        self._tokens = open_file(f"{stem}.tokens")
        self._id_bytes = id_bytes
        self.offsets = np.frombuffer(open_file(f"{stem}.offsets").read_buffer(), "<i8")
        self.doc_ids = (
            pq.ParquetFile(open_file(f"{stem}.parquet")).read()[0].combine_chunks()
        )

    def __len__(self) -> int:
        return len(self.doc_ids)

    def ids(self, start_doc: int, end_doc: int) -> np.ndarray:
        """Return the token ids of the documents at indices ``[start_doc, end_doc)``."""
        start_byte, end_byte = self.offsets[[start_doc, end_doc]] * self._id_bytes
        self._tokens.seek(start_byte)
        return np.frombuffer(
            self._tokens.read_buffer(end_byte - start_byte), f"<u{self._id_bytes}"
        )


def _range_partition_and_sort(texts: DataFrame) -> DataFrame:
    """Range-partition and sort on a unique key, so even identical rows can span partitions."""
    df, has_duplicate_ids = disambiguate_duplicate_ids(texts)
    tiebreakers = (
        [substring("text", 1, _SORT_CHARS), xxhash64("text"), "serial"]
        if has_duplicate_ids
        else []
    )
    sorted_df = df.repartitionByRange("doc_id", *tiebreakers).sortWithinPartitions(
        "doc_id", *tiebreakers
    )
    return sorted_df.drop("serial")


def _resolve_filesystem_path(folder: str, name: str) -> tuple[arrow_fs.FileSystem, str]:
    scheme, _, rest = f"{folder}/parts/{name}".partition(":")
    if scheme == "file" or not rest:
        return arrow_fs.LocalFileSystem(), rest or scheme
    return arrow_fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")


def _write_part(
    folder: str, shared_encoder: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = iter_chunks(batches, size=_ENCODE_BYTES)
    if (first_chunk := next(chunks, None)) is None:
        return
    encoder = shared_encoder.value
    partition_id = TaskContext.get().partitionId()
    id_bytes = 2 if encoder.largest_id < 1 << 16 else 4
    name = f"{partition_id:06d}-{uuid.uuid4().hex}"
    fs, stem = _resolve_filesystem_path(folder, name)
    n_documents = n_tokens = 0
    with (
        fs.open_output_stream(f"{stem}.tokens") as tokens_file,
        fs.open_output_stream(f"{stem}.offsets") as offsets_file,
        pq.ParquetWriter(
            f"{stem}.parquet", first_chunk.select(["doc_id"]).schema, fs
        ) as doc_id_writer,
    ):
        offsets_file.write(np.zeros(1, "<u8"))
        for chunk in chain([first_chunk], chunks):
            token_ids, bounds = encoder.encode(chunk["text"])
            tokens_file.write(token_ids.astype(f"<u{id_bytes}"))
            offsets_file.write(bounds[1:].astype("<u8") + n_tokens)
            doc_id_writer.write(chunk.select(["doc_id"]))
            n_documents, n_tokens = n_documents + len(chunk), n_tokens + len(token_ids)
    sizes = {"id_bytes": id_bytes, "n_documents": n_documents, "n_tokens": n_tokens}
    yield pa.RecordBatch.from_pylist([{"part": partition_id, "name": name, **sizes}])


def _read_parts(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        part = TokenPart(folder, entry["name"], entry["id_bytes"])
        for start_doc, end_doc in pairwise(
            find_run_offsets(part.offsets[1:] // _READ_TOKENS)
        ):
            bounds = part.offsets[start_doc : end_doc + 1]
            yield pa.record_batch(
                {
                    "doc_id": part.doc_ids[start_doc:end_doc],
                    "start": entry["token_base"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": to_binary_array(
                        part.ids(start_doc, end_doc).astype("<u4"), bounds - bounds[0]
                    ),
                }
            )
