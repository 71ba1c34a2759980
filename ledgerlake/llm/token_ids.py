"""Encode blocks of texts to exactly the token ids a public tokenizer produces for whole texts.

A byte-level tokenizer never merges whitespace or punctuation with the preceding word. Texts are
therefore split at these boundaries, each distinct segment of a block is encoded once, and the ids
are reassembled with array operations. Tokenizers without this guarantee receive unsplit texts.
"""

import re
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from ledgerlake.llm.batches import iter_block_slices, from_byte_buffer, to_byte_buffer

# Lead byte ranges of two-byte and three-byte UTF-8 whitespace characters.
WHITESPACE_LEAD_BYTES = {2: (0xC2, 0xC2), 3: (0xE1, 0xE3)}

PARTS_PER_CALL = 256


class TokenEncoder:
    """Wraps a tokenizer from the ``tokenizers`` library and appends ``end_id`` to every text."""

    def __init__(self, path: Path | str, end_id: int):
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _splits_before_spaces(self._tokenizer)
        self.end_id = end_id
        self.id_count = max(end_id, *self._tokenizer.get_vocab().values()) + 1
        self.id_type = np.min_scalar_type(self.id_count - 1).newbyteorder("<")
        self._token_bytes = _token_bytes(self._tokenizer, self.id_count)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the text offsets, from 0 to the total id count."""
        data, text_offsets = to_byte_buffer(texts)
        split_points = _word_ends(data) if self._may_cut else text_offsets[:0]
        segment_offsets = np.insert(
            split_points, np.searchsorted(split_points, text_offsets), text_offsets
        )
        segments = from_byte_buffer(data, segment_offsets).dictionary_encode()
        encode = self._encode_joined if self._may_cut else self._encode_each
        dictionary_ids, dictionary_lengths = encode(segments.dictionary)

        codes = segments.indices.to_numpy()
        lengths = dictionary_lengths[codes]
        id_offsets = np.cumulative_sum(lengths, dtype=np.int32, include_initial=True)
        shifts = np.cumsum(dictionary_lengths, dtype=np.int32)[codes] - id_offsets[1:]
        ids = dictionary_ids[
            np.repeat(shifts, lengths) + np.arange(id_offsets[-1], dtype=np.int32)
        ]
        offsets = id_offsets[np.searchsorted(segment_offsets, text_offsets)]
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_each(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each segment."""
        ids, lengths = [], []
        for block in iter_block_slices(segments):
            texts = segments[block].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(id_lists), self.id_type))
            lengths.append(np.fromiter(map(len, id_lists), np.int32))
        return np.concatenate(ids), np.concatenate(lengths)

    def _encode_joined(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_encode_each``, but concatenate segments at safe split points to reduce calls."""
        data, offsets = to_byte_buffer(segments)
        is_joined = np.isin(offsets, _word_ends(data), kind="table")
        is_joined[::PARTS_PER_CALL] = False
        ids, _ = self._encode_each(from_byte_buffer(data, offsets[~is_joined]))
        token_offsets = np.cumulative_sum(self._token_bytes[ids], include_initial=True)
        return ids, np.diff(np.searchsorted(token_offsets, offsets))


def _token_bytes(tokenizer: Tokenizer, id_count: int) -> np.ndarray:
    """Return the byte length of each token in a byte-level vocabulary, indexed by token id."""
    lengths = np.array(
        [len(tokenizer.id_to_token(token_id) or "") for token_id in range(id_count)]
    )
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        lengths[token_id] = len(token.content.encode())
    return lengths


def _splits_before_spaces(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            re.search(r"[\s.,]", t.content) or t.lstrip or t.rstrip
            for t in added_tokens
        )
    )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of safe split points.

    These are spaces or newlines after a character known not to be whitespace, and full stops or
    commas after a lowercase ASCII letter.
    """
    previous, current = data[:-1], data[1:]
    is_space_boundary = ((current == ord(" ")) | (current == ord("\n"))) & (
        previous > ord(" ")
    )
    for width, (low, high) in WHITESPACE_LEAD_BYTES.items():
        is_space_boundary[width - 1 :] &= (data[:-width] < low) | (data[:-width] > high)
    is_punct_boundary = (
        ((current == ord(".")) | (current == ord(",")))
        & (previous >= ord("a"))
        & (previous <= ord("z"))
    )
    return np.flatnonzero(is_space_boundary | is_punct_boundary) + 1
