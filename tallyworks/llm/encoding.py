"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from tallyworks.llm.arrays import lengths_to_offsets, iter_chunks
from tallyworks.llm.words import END_TOKEN, split_words_with_end_token

WORD_CACHE_SIZE = 1 << 20

# Tokenizer output uses hundreds of bytes per token, so limit the input size of each call.
_BYTES_PER_CALL = 1 << 11
_WORD_SEPARATOR = "\n"


class TextEncoder:
    """Encodes whole texts without special tokens, and appends ``end_id`` to each."""

    def __init__(self, tokenizer_path: str, end_id: int):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.largest_id = max(end_id, *self._new_tokenizer().get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        encoded = [
            np.append(self._ids_of(text or ""), self.end_id)
            for text in texts.to_pylist()
        ]
        return np.concatenate(encoded), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return self._new_tokenizer()

    def _new_tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _ids_of(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)


class WordEncoder(TextEncoder):
    """Produces the same ids several times faster for tokenizers that discard whitespace.

    These tokenizers encode each word independently, so ids can be cached per word. When the cache
    exceeds ``memory`` entries, the least frequently used are evicted, down to half that size.
    """

    def __init__(self, tokenizer_path: str, end_id: int, memory: int = WORD_CACHE_SIZE):
        super().__init__(tokenizer_path, end_id)
        text_encoding, *word_encodings = self._new_tokenizer().encode_batch_fast(
            [" one \t\n\v\f\r two ", "one", "two"], add_special_tokens=False
        )
        if text_encoding.ids != [
            token_id for encoding in word_encodings for token_id in encoding.ids
        ]:
            raise ValueError(f"{tokenizer_path} encodes white space; use a TextEncoder")
        self._memory = memory
        self._words = pa.array([END_TOKEN])
        self._ids = pa.array([[end_id]], pa.list_(pa.uint32()))
        self._uses = np.array([np.inf])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = split_words_with_end_token(texts)
        words = word_lists.flatten().dictionary_encode()
        cache_indices = self._remember(words.dictionary)
        ids_per_word = self._ids.take(cache_indices).take(words.indices)
        return (
            ids_per_word.flatten().to_numpy(),
            ids_per_word.offsets.take(word_lists.offsets).to_numpy(),
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        """Tokenizer with a separator token, so one call can encode many words independently."""
        tokenizer = self._new_tokenizer()
        tokenizer.add_special_tokens([AddedToken(_WORD_SEPARATOR, normalized=False)])
        return tokenizer

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Ensure the given distinct words are cached and return their cache indices."""
        if len(self._words) > self._memory:
            most_used = np.argsort(-self._uses)[: (self._memory + 1) // 2]
            self._words, self._ids = self._words.take(most_used), self._ids.take(
                most_used
            )
            self._uses = self._uses[most_used]
        cache_indices = np.full(len(words), -1)
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        self._words = pa.concat_arrays([self._words, cache_misses])
        self._ids = pa.concat_arrays([self._ids, *self._encode_apart(cache_misses)])
        self._uses = np.append(self._uses, np.zeros(len(cache_misses)))
        self._uses[cache_indices] += 1
        return cache_indices

    def _encode_apart(self, words: pa.Array) -> Iterator[pa.ListArray]:
        separator_id = self._tokenizer.token_to_id(_WORD_SEPARATOR)
        for chunk in iter_chunks(
            [pa.record_batch({"text": words})], size=_BYTES_PER_CALL
        ):
            ids = self._ids_of(
                _WORD_SEPARATOR.join(["", *chunk["text"].to_numpy(False), ""])
            )
            offsets = np.flatnonzero(ids == separator_id) - np.arange(len(chunk) + 1)
            yield pa.ListArray.from_arrays(
                offsets.astype(np.int32), ids[ids != separator_id]
            )
