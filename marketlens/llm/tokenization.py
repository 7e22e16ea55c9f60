"""Tokenize texts, encoding each distinct word in a chunk only once.

A byte-level BPE tokenizer never merges across word boundaries, so texts can be split there and the
segments encoded independently. Other tokenizers receive the full texts.
"""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from marketlens.llm.arrays import (
    SPACE,
    sizes_to_offsets,
    to_binary_array,
    encode_padded_texts,
    to_list_array,
    chunk_by_weight,
)

_BYTES_PER_CALL = 2**15
_BYTES_PER_SPLIT = 2**20
_WORD_DELIMITERS = b" \n.,"


class TextEncoder:
    """Batch encoder that produces the same ids as `Tokenizer.encode` without special tokens."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = self._token_sizes() if self._splits_at_words() else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets that delimit each text."""
        if self._token_bytes is None:
            ids = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return np.fromiter(chain.from_iterable(ids), np.uint32), sizes_to_offsets(
                [len(text_ids) for text_ids in ids]
            )
        split_batches = [
            _split_at_word_boundaries(texts[span])
            for span in chunk_by_weight(
                pc.binary_length(texts).to_numpy(), _BYTES_PER_SPLIT
            )
        ]
        dict_encoded = pa.chunked_array(
            [segments.values for segments in split_batches]
        ).dictionary_encode()
        if len(dict_encoded) == 0:
            return np.empty(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        token_lookup = self._encode_parts(dict_encoded.chunks[-1].dictionary)
        ids = token_lookup.take(
            pa.concat_arrays([chunk.indices for chunk in dict_encoded.chunks])
        )
        segment_offsets = sizes_to_offsets(
            np.concatenate(
                [segments.value_lengths().to_numpy() for segments in split_batches]
            )
        )
        return ids.values.to_numpy(), ids.offsets.to_numpy()[segment_offsets].astype(
            np.int64
        )

    def _encode_parts(self, segments: pa.Array) -> pa.ListArray:
        sizes = pc.binary_length(segments).to_numpy()
        strings = segments.cast(pa.string())
        id_batches = []
        for span in chunk_by_weight(sizes, _BYTES_PER_CALL):
            (encoding,) = self._tokenizer.encode_batch_fast(
                [strings[span].to_numpy(zero_copy_only=False).tolist()],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            id_batches.append(np.array(encoding.ids, np.uint32))
        ids = np.concatenate(id_batches)
        return to_list_array(
            np.searchsorted(
                sizes_to_offsets(self._token_bytes[ids]), sizes_to_offsets(sizes)
            ),
            ids,
        )

    def _splits_at_words(self) -> bool:
        tokenizer = self._tokenizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        return (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                tokenizer.token_to_id(char) is not None
                for char in pre_tokenizer.alphabet()
            )
            and not any(token.lstrip or token.rstrip for token in added_tokens)
            and not any(
                set(token.content.encode()) & set(_WORD_DELIMITERS)
                for token in added_tokens
            )
        )

    def _token_sizes(self) -> np.ndarray:
        """Return each token's byte length, indexed by id. A byte-level token has one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(token.content.encode())
        return sizes


def _split_at_word_boundaries(texts: pa.Array) -> pa.ListArray:
    """Split each text into segments that a byte-level tokenizer encodes independently.

    Splits occur before a space or line feed that follows a visible character, and before a period or
    comma that follows a Latin letter.
    """
    data, text_offsets = encode_padded_texts(texts, b"", b"")
    delimiter_indices = np.flatnonzero(
        np.logical_or.reduce([data == byte for byte in _WORD_DELIMITERS])
    )
    prev1, prev2, prev3 = (
        data[np.maximum(delimiter_indices - lag, 0)] for lag in (1, 2, 3)
    )
    # In UTF-8, every non-ASCII whitespace character starts with byte C2, E1, E2 or E3.
    after_visible = (
        (prev1 > SPACE) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    after_letter = ((prev1 >= ord("a")) & (prev1 <= ord("z"))) | (
        (prev2 == 0xC3) & (prev1 >= 0x9F) & (prev1 <= 0xB6)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        delimiter_indices[
            np.where(data[delimiter_indices] <= SPACE, after_visible, after_letter)
        ]
    ] = True
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_list_array(
        np.searchsorted(boundaries, text_offsets),
        to_binary_array(data, boundaries).cast(pa.binary()),
    )
