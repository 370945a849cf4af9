import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyworks.llm.encoding import TextEncoder, WordEncoder
from tallyworks.llm.queries import WORD_TOKENIZER, token_file_index
from tallyworks.llm.token_files import TokenPart, read_token_files, write_token_files
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    MULTI_PARTITION_SETTINGS,
    make_documents,
    generate_words,
    text,
    get_tokenizer_path,
    with_placeholder_columns,
)
from tests.support import settings, values

BYTE_TOKENIZER = "byte_bpe_50k.json"


def encode_with_reference_tokenizer(
    name: str, texts, end_id: int = 2
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        [*tokenizer.encode(t or "", add_special_tokens=False).ids, end_id]
        for t in texts
    ]


def read_token_rows(spark, corpus_dir) -> list[tuple]:
    rows = values(read_token_files(spark, str(corpus_dir)), "start doc_id ids")
    return [
        (start, doc_id, np.frombuffer(ids, "<u4").tolist())
        for start, doc_id, ids in rows
    ]


def starts(encoded: list[list[int]]) -> list[int]:
    return list(accumulate(map(len, encoded), initial=0))


def test_sample_index_matches_reference_tokenizer(spark, sample_dir, sample_texts):
    doc_ids = sorted(sample_texts)
    encoded = encode_with_reference_tokenizer(
        WORD_TOKENIZER, map(sample_texts.get, doc_ids)
    )
    assert values(token_file_index(spark, sample_dir)) == [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in zip(doc_ids, starts(encoded), encoded)
    ]


@pytest.mark.parametrize(
    ("encoder", "name", "end_id"),
    [(WordEncoder, WORD_TOKENIZER, 2), (TextEncoder, BYTE_TOKENIZER, 70_000)],
)
def test_edge_case_rows_round_trip_in_order(spark, tmp_path, encoder, name, end_id):
    texts = [
        "no id",
        "tie a",
        "tie b",
        "tie b",
        *EDGE_CASE_TEXTS,
        text(generate_words(1, 30_000)),
        "it's ́x",
    ]
    doc_ids = [None, -3, -3, -3, *range(len(texts) - 4)]
    docs = with_placeholder_columns(
        make_documents(spark, texts[::-1], doc_ids[::-1]), "part ids start"
    )
    with settings(spark, MULTI_PARTITION_SETTINGS):
        write_token_files(
            docs, str(tmp_path / "a b"), encoder(get_tokenizer_path(name), end_id)
        )
    encoded = encode_with_reference_tokenizer(name, texts, end_id)
    assert read_token_rows(spark, tmp_path / "a b") == list(
        zip(starts(encoded), doc_ids, encoded)
    )


@pytest.mark.parametrize("hot_id", [None, 7])
def test_skewed_doc_id_is_spread_across_part_files(spark, tmp_path, hot_id):
    texts = [
        *(text(generate_words(seed, 3)) for seed in range(100)),
        *["one more copy"] * 400,
    ]
    encoder = WordEncoder(get_tokenizer_path(WORD_TOKENIZER), 2)
    with settings(spark, MULTI_PARTITION_SETTINGS):
        write_token_files(
            make_documents(spark, texts, [hot_id] * 500), str(tmp_path), encoder
        )
    encoded = encode_with_reference_tokenizer(WORD_TOKENIZER, sorted(texts))
    assert read_token_rows(spark, tmp_path) == list(
        zip(starts(encoded), [hot_id] * 500, encoded)
    )
    assert max(values(spark.read.parquet(f"{tmp_path}/manifest"), "n_documents")) < 150


def test_word_cache_eviction_preserves_token_ids():
    encoder = WordEncoder(get_tokenizer_path(WORD_TOKENIZER), 2, memory=20)
    for seed in (1, 2, 1, 1, 3):
        texts = [text(generate_words(seed, 30)), None, text(generate_words(0, 5))]
        ids, offsets = encoder.encode(pa.array(texts))
        ids_per_text = [chunk.tolist() for chunk in np.split(ids, offsets[1:-1])]
        assert ids_per_text == encode_with_reference_tokenizer(WORD_TOKENIZER, texts)


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        WordEncoder(get_tokenizer_path(BYTE_TOKENIZER), 2)


def test_token_files_are_flat_arrays_and_read_via_manifest(spark, tmp_path):
    texts = [text(generate_words(seed, 9)) for seed in range(20)]
    encoder = WordEncoder(get_tokenizer_path(WORD_TOKENIZER), 2)
    with settings(spark, MULTI_PARTITION_SETTINGS):
        write_token_files(make_documents(spark, texts), str(tmp_path), encoder)
    encoded = encode_with_reference_tokenizer(WORD_TOKENIZER, texts)
    files = sorted(tmp_path.glob("parts/*.tokens"))
    assert len(files) == 5
    assert np.concatenate([np.memmap(file, "<u2") for file in files]).tolist() == sum(
        encoded, []
    )
    offsets = np.fromfile(files[0].with_suffix(".offsets"), "<u8").tolist()
    assert offsets == starts(encoded)[: len(offsets)]
    assert TokenPart(str(tmp_path), files[0].stem, 2).ids(1, 2).tolist() == encoded[1]

    # Simulate the orphaned part file a task leaves behind when its executor is lost.
    (tmp_path / "parts/000001-lost.tokens").write_bytes(b"\x01")
    assert [ids for *_, ids in read_token_rows(spark, tmp_path)] == encoded
    with pytest.raises(FileExistsError):
        write_token_files(make_documents(spark, texts), str(tmp_path), encoder)


def test_empty_input_produces_empty_corpus(spark, tmp_path):
    encoder = TextEncoder(get_tokenizer_path(BYTE_TOKENIZER), 2)
    write_token_files(make_documents(spark, []), str(tmp_path), encoder)
    assert read_token_rows(spark, tmp_path) == []
