"""Tests for sequence packing: lossless round trip of token IDs and low padding overhead."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, nullif
from tokenizers import Tokenizer

from scoreyard.llm.packing import (
    PackingConfig,
    assemble_sequences,
    bin_pack_chunks,
    pack_documents,
)
from scoreyard.llm.queries import packed_documents, read_table
from scoreyard.llm.tokens import ByteLevelTokenizer, TokenCache, Tokens, vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_words

TEXT_FRAGMENTS = [*" \n\t\r  　\x85\x1c'sé字7.«", "  ", "'ll", "word", "<|endoftext|>"]


@pytest.fixture(scope="module")
def path():
    return vocabulary_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids_of(path):
    """Return a reference encoder that tokenizes a whole document in one `tokenizers` call."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def tokenizer(path):
    return ByteLevelTokenizer(path)


def sequence_lengths(chunks):
    """Return the length of each sequence, asserting that its chunks are contiguous."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    return list(lengths.values())


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=5
    )
)
def test_tokenizing_distinct_words_matches_reference_encoder(tokenizer, ids_of, texts):
    tokens = tokenizer.encode(pa.array(texts, pa.string()))
    for n, text in enumerate(texts):
        assert (
            tokens.ids[tokens.bounds[n] : tokens.bounds[n + 1]].tolist()
            == ids_of(text)[:-1]
        )


@pytest.mark.parametrize(
    ("cache_bytes", "encoded"), [(0, "ab c c ab def"), (1000, "ab c def")]
)
def test_token_cache_encodes_each_string_once_until_full(
    monkeypatch, cache_bytes, encoded
):
    monkeypatch.setattr("scoreyard.llm.tokens._CACHE_BYTES", cache_bytes)
    cache_misses = []

    def encode_as_bytes(strings):
        cache_misses.extend(strings.to_pylist())
        return Tokens.of([list(string.encode()) for string in strings.to_pylist()])

    cache = TokenCache(encode_as_bytes)
    cache(pa.array(["ab", "c"]))
    tokens = cache(pa.array(["c", "ab", "def"]))
    assert (bytes(tokens.ids.tolist()), tokens.bounds.tolist()) == (
        b"cabdef",
        [0, 1, 3, 6],
    )
    assert cache_misses == encoded.split()


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelTokenizer(vocabulary_path("word_bpe_49k.json"))


def test_bin_packing_uses_fixed_count_per_size_class_and_combines_remainders():
    lengths = np.array([70, 51, 50, 34, 40, 33, 26, 30, 27, 20])
    sequence_ids, offsets = bin_pack_chunks(lengths, capacity=100)
    assert sequence_ids.tolist() == [0, 1, 2, 2, 4, 3, 3, 3, 4, 4]
    assert offsets.tolist() == [0, 0, 0, 50, 0, 0, 33, 59, 40, 67]


def test_chunking_preserves_token_count_and_extra_splits_are_optional():
    for n_tokens in range(1, 5000):
        lengths = PackingConfig().piece_lengths(n_tokens)
        assert sum(lengths) == n_tokens and min(lengths) > 0
        assert len(lengths) <= n_tokens // 2048 + 4
    assert PackingConfig(max_padding=1).piece_lengths(3100) == [2048, 1052]


def test_documents_round_trip_through_packed_sequences(spark, path, ids_of):
    texts = [*EDGE_CASE_TEXTS, *(" ".join(random_words(n, n % 50)) for n in range(300))]
    docs = make_documents(spark, texts).withColumns({"start": lit("a"), "ids": lit(0)})
    config = PackingConfig(capacity=64, group_bytes=40_000)
    packed_df = pack_documents(docs, path, config)
    chunks = packed_df.collect()
    sequences = {r[0]: r for r in assemble_sequences(packed_df).collect()}

    reconstructed = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        sequence = sequences[chunk.sequence_id]
        assert (
            chunk.start == len(reconstructed[chunk.doc_id])
            and chunk.offset in sequence.offsets
        )
        ids = np.frombuffer(sequence.ids, "<u4")
        reconstructed[chunk.doc_id] += ids[
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
    assert reconstructed == dict(enumerate(map(ids_of, texts)))
    assert max(sequence_lengths(chunks)) == 64
    assert sorted(
        pack_documents(docs.repartition(7), path, config).collect()
    ) == sorted(chunks)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, path):
    docs = make_documents(spark, ["one", "two"]).withColumn(
        "doc_id", nullif("doc_id", lit(1))
    )
    chunks = pack_documents(docs.union(docs), path).collect()
    assert Counter(chunk.doc_id for chunk in chunks) == {0: 2, None: 2}
    assert sequence_lengths(chunks) == [8]
    assert pack_documents(make_documents(spark, []), path).collect() == []


def test_sample_corpus_packs_with_low_padding(spark, tables, ids_of):
    ids_by_doc = {
        row.doc_id: ids_of(row.text)
        for row in read_table(spark, tables, "documents").collect()
    }
    chunks = packed_documents(spark, tables).collect()
    for chunk in chunks:
        token_ids = np.array(ids_by_doc[chunk.doc_id], "<u4")
        assert chunk.doc_tokens == len(token_ids)
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length]
        )
    lengths = sequence_lengths(chunks)
    assert max(lengths) == 2048 and sum(lengths) == sum(map(len, ids_by_doc.values()))
    assert sum(lengths) / (2048 * len(lengths)) > 0.99
