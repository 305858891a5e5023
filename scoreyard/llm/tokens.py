"""Tokenise batches of texts with public vocabularies.

Most words are duplicates, so each task encodes every distinct word once and assembles the texts'
token ids from those results.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

from scoreyard.llm.arrays import to_list_array, to_string_array, counts_to_bounds
from scoreyard.llm.words import isin_bytes, to_utf8_buffer

# Pre-tokenisation regex that byte-level BPE vocabularies apply before merging.
BYTE_BPE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Control characters, the space, and the UTF-8 lead bytes of all other Unicode whitespace.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_CHUNKS_PER_CALL = 256
_CACHE_BYTES = 32 << 20


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return a vocabulary's path in `directory` (default `$TOKENIZER_DIR`), present on all workers."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Tokens:
    """Flattened token ids for a batch of strings. String `n` has `ids[bounds[n]:bounds[n + 1]]`."""

    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, id_lists: list[list[int]]) -> Tokens:
        """Build from one list of token ids per string."""
        counts = np.fromiter(map(len, id_lists), np.int64)
        return cls(
            np.fromiter(chain.from_iterable(id_lists), np.uint32),
            counts_to_bounds(counts),
        )

    def concatenated(self, indices: np.ndarray, offsets: np.ndarray) -> Tokens:
        """Concatenate the tokens of the strings in each segment of `indices`, in order."""
        id_lists = to_list_array(self.ids, self.bounds).take(indices)
        return Tokens(
            id_lists.values.to_numpy(),
            id_lists.offsets.to_numpy()[offsets].astype(np.int64),
        )


class TokenCache:
    """Caches an encoder's output for distinct strings. The cache is cleared when it is full."""

    def __init__(self, encode: Callable[[pa.Array], Tokens]) -> None:
        self._encode = encode
        self._known = pa.array([], pa.string())
        self._lists = pa.array([], pa.list_(pa.uint32()))

    def __call__(self, strings: pa.Array) -> Tokens:
        if self._known.nbytes + self._lists.nbytes > _CACHE_BYTES:
            self._known, self._lists = self._known[:0], self._lists[:0]
        # Build the hash table on the small input and probe it with the much larger cache.
        input_indices = pc.index_in(self._known, strings).fill_null(-1).to_numpy()
        cache_indices = np.full(len(strings), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = strings.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        encoded = self._encode(misses)
        self._known = pa.concat_arrays([self._known, misses])
        self._lists = pa.concat_arrays(
            [self._lists, to_list_array(encoded.ids, encoded.bounds)]
        )
        id_lists = self._lists.take(cache_indices)
        return Tokens(id_lists.values.to_numpy(), id_lists.offsets.to_numpy())


class ByteLevelTokenizer:
    """Encodes whole texts with a byte-level BPE file from the `tokenizers` library.

    No special tokens are added, and any that appear in the input are encoded as ordinary text.
    """

    def __init__(self, path: str) -> None:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        pre_tokenizer = tokenizer.pre_tokenizer
        is_byte_level = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
        )
        if (
            not is_byte_level
            or pre_tokenizer.add_prefix_space
            or tokenizer.normalizer is not None
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocabulary = tokenizer.get_vocab()
        # A byte-level vocabulary represents each byte as one character.
        token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._cache = TokenCache(partial(_encode_chunks, tokenizer, token_bytes))

    def encode(self, texts: pa.Array) -> Tokens:
        """Encode texts in chunks split before each word's leading space; no token spans a split."""
        data, text_offsets = to_utf8_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (
            isin_bytes(data, b" ")[:-1] & ~isin_bytes(data, _WHITESPACE_LEAD_BYTES)[1:]
        )
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = to_string_array(data, chunk_offsets).dictionary_encode()
        return self._cache(chunks.dictionary).concatenated(
            chunks.indices.to_numpy(), np.searchsorted(chunk_offsets, text_offsets)
        )


class PieceVocabulary:
    """A SentencePiece model with byte fallback for out-of-vocabulary characters."""

    def __init__(self, path: str) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.is_byte = np.array(self._model.is_byte(list(range(len(self._model)))))

    def encode_words(self, words: pa.Array) -> Tokens:
        """Encode each word separately."""
        return Tokens.of(self._model.encode(words.to_pylist(), num_threads=1))


class RankVocabulary:
    """A byte-level BPE vocabulary in the rank format of `tiktoken`."""

    def __init__(self, path: str) -> None:
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = tiktoken.Encoding(
            Path(path).stem,
            pat_str=BYTE_BPE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def encode_words(self, words: pa.Array) -> Tokens:
        """Encode each word separately, with a leading space."""
        encode = self._encoding.encode_ordinary
        return Tokens.of([encode(" " + word) for word in words.to_pylist()])


def _encode_chunks(
    tokenizer: Tokenizer, token_bytes: np.ndarray, chunks: pa.Array
) -> Tokens:
    """Encode chunks, batching those that start a word to amortise the per-call overhead."""
    data, offsets = to_utf8_buffer(chunks)
    padded, starts = data + b" ", offsets[:-1]
    is_batch_start = ~isin_bytes(padded, b" ")[starts]
    is_batch_start |= isin_bytes(padded, _WHITESPACE_LEAD_BYTES)[starts + 1]
    is_batch_start[::_CHUNKS_PER_CALL] = True
    batches = to_string_array(
        data, np.append(starts[is_batch_start], len(data))
    ).to_pylist()
    encode = tokenizer.encode_batch_fast
    id_lists = (encode([batch], add_special_tokens=False)[0].ids for batch in batches)
    ids = np.fromiter(chain.from_iterable(id_lists), np.uint32)
    return Tokens(ids, np.searchsorted(counts_to_bounds(token_bytes[ids]), offsets))
