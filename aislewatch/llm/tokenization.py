"""Tokenization with a ``tokenizers`` file, caching token ids for repeated words."""

import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from aislewatch.llm.arrays import to_list_array, lengths_to_offsets

MAX_CACHE_BYTES = 64 << 20
_PIECES_PER_CALL = 32
_IS_ASCII_LETTER = np.array([bytes([code]).isalpha() for code in range(256)])


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> "Encoder":
    """Return the encoder for a tokenizer's JSON definition, cached on each worker across tasks."""
    return Encoder(definition)


class Encoder:
    """Caching encoder whose ids exactly match ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level BPE always starts a new token at a space followed by non-whitespace, and at a period or comma after
    a letter. Texts are split into pieces at these boundaries and looked up in a size-bounded cache, so only cache
    misses are tokenized. Other tokenizer types receive the full texts.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        settings = json.loads(definition)
        vocabulary = self._tokenizer.get_vocab()
        self.vocabulary_size = max(vocabulary.values()) + 1
        self._cuts_at_spaces = _is_plain_byte_level(settings)
        self._token_bytes = np.zeros(self.vocabulary_size, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        # Non-ASCII whitespace starts with one of these four bytes in UTF-8.
        self._starts_word = np.arange(256) > ord(" ")
        self._starts_word[[0xC2, 0xE1, 0xE2, 0xE3]] = False
        for token in settings["added_tokens"]:
            self._token_bytes[token["id"]] = len(token["content"].encode())
            self._starts_word[token["content"].encode()[0]] = False
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. Nulls are treated as empty strings."""
        texts = texts.fill_null("").cast(pa.large_string())
        if not self._cuts_at_spaces:
            return self._tokenize(texts)
        data, offsets = _strings_to_buffers(texts)
        split_mask = self._safe_cuts(data, offsets)
        split_mask[offsets] = True
        split_offsets = np.flatnonzero(split_mask)
        pieces = _strings_from_buffers(data, split_offsets).dictionary_encode()
        ids = self._look_up(pieces.dictionary).take(pieces.indices)
        return ids.flatten().to_numpy(), np.diff(
            ids.offsets.to_numpy()[np.searchsorted(split_offsets, offsets)]
        )

    def _safe_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the byte offsets where a string can be split without changing its token ids."""
        split_mask = np.zeros(len(data) + 1, bool)
        space_indices = np.flatnonzero(data[:-1] == ord(" "))
        split_mask[space_indices] = self._starts_word.take(data[1:].take(space_indices))
        punctuation_indices = np.flatnonzero(
            (data[1:] == ord(".")) | (data[1:] == ord(","))
        )
        split_mask[1:][punctuation_indices] = _IS_ASCII_LETTER.take(
            data.take(punctuation_indices)
        )
        split_mask[offsets - 1] = False
        return split_mask

    def _forget(self) -> None:
        self._pieces, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _look_up(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids for an array of distinct pieces, tokenizing and caching any misses."""
        if self._pieces.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            self._forget()
        input_indices = (
            pc.index_in(self._pieces, value_set=pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(pieces), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        if len(cache_misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[cache_misses] = len(self._pieces) + np.arange(
                len(cache_misses)
            )
            new_pieces = pieces.take(cache_misses)
            self._pieces, self._ids = (
                pa.concat_arrays([self._pieces, new_pieces]),
                pa.concat_arrays([self._ids, self._tokenize_pieces(new_pieces)]),
            )
        return self._ids.take(cache_indices)

    def _tokenize_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Tokenize pieces in concatenated chunks, then map the ids back to each piece using token byte lengths."""
        data, offsets = _strings_to_buffers(pieces)
        is_chunk_start = ~self._safe_cuts(data, offsets)[offsets]
        is_chunk_start[::_PIECES_PER_CALL] = True
        ids, _ = self._tokenize(_strings_from_buffers(data, offsets[is_chunk_start]))
        return to_list_array(
            ids,
            np.diff(
                np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
            ),
        )

    def _tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_arrays, lengths = [np.zeros(0, np.uint32)], []
        for start in range(0, len(texts), 16):
            batch = texts.slice(start, 16).to_pylist()
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            id_arrays.append(np.fromiter(chain.from_iterable(ids), np.uint32))
            lengths += map(len, ids)
        return np.concatenate(id_arrays), np.array(lengths, np.int64)


def _is_plain_byte_level(settings: dict) -> bool:
    pre_tokenizer = settings["pre_tokenizer"] or {}
    model = settings["model"]
    return (
        settings["normalizer"] is None
        and [
            pre_tokenizer.get(key) for key in ("type", "use_regex", "add_prefix_space")
        ]
        == ["ByteLevel", True, False]
        and model["type"] == "BPE"
        and not any(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" .,")
            for token in settings["added_tokens"]
        )
    )


def _strings_to_buffers(strings: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string array and its zero-based offsets."""
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
