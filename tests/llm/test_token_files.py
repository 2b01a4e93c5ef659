from __future__ import annotations

import os
import zlib
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from digzone.llm import tokenizing
from digzone.llm.batches import sizes_to_offsets
from digzone.llm.huffman import HuffmanCode, compute_code_lengths
from digzone.llm.reports import token_file_index
from digzone.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    as_multiset,
    make_df,
    edge_case_documents,
    generate_text,
    collect_records,
    with_conflicting_columns,
)


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@settings(deadline=None)
@given(st.lists(st.integers(1, 500), min_size=2, max_size=8), st.integers(3, 5))
def test_code_lengths_are_optimal_within_length_limit(counts, limit):
    lengths = compute_code_lengths(np.array(counts), limit).astype(int)
    min_total_bits = min(
        np.dot(sorted(counts, reverse=True), candidate_lengths)
        for candidate_lengths in combinations_with_replacement(
            range(1, limit + 1), len(counts)
        )
        if sum(2.0**-bits for bits in candidate_lengths) <= 1
    )
    assert lengths.max() <= limit and (2.0**-lengths).sum() == 1
    assert np.dot(counts, lengths) == min_total_bits


def test_rejects_length_limit_too_small_for_vocabulary():
    with pytest.raises(ValueError, match="5 ids"):
        compute_code_lengths(np.ones(5, int), 2)


def test_huffman_code_is_canonical():
    code = HuffmanCode(np.array([3, 1, 3, 2]), block_ids=2)
    encoded = code.encode(np.array([1, 3, 0, 2]), np.array([0, 4]))
    assert encoded.payload.tolist() == [0b0_10_110_11, 0b1_0000000]
    assert encoded.checkpoints.tolist() == [0, 3]


@pytest.mark.parametrize("vocabulary, limit", [(1, 4), (40, 6), (3000, 25)])
def test_blocks_decode_independently(vocabulary, limit):
    rng = np.random.default_rng(vocabulary)
    offsets = sizes_to_offsets([900, 1, 7, 14, 15, 3000])
    ids = rng.integers(vocabulary, size=offsets[-1])
    counts = 1 + (1.7 ** (np.arange(vocabulary) % 60)).astype(np.int64)
    code = HuffmanCode(compute_code_lengths(counts, limit), block_ids=7)
    encoded = code.encode(ids, offsets)
    assert np.array_equal(code.decode(encoded, offsets), ids)
    block = code.decode_blocks(
        encoded.payload, encoded.checkpoints[[50]], np.array([7])
    )
    assert np.array_equal(block, ids[350:357])


def test_word_encoder_matches_text_encoder(monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHED_PIECES", 40)
    tokenizer_json = Tokenizer.from_file(get_tokenizer_path()).to_str()
    word_encoder = tokenizing.WordEncoder(tokenizer_json, "<u2")
    text_encoder = tokenizing.TextEncoder(tokenizer_json, "<u2")
    edge_cases = (
        "<|endoftext|> <|ENDOFTEXT|> it 's ' ΟΔΟΣ İ J Éß 12 . !? \u0301 \u030c".split()
    )
    edge_cases += [" ", " ", "\n\x0b", "\x1c", "\xa0"]
    text_strategy = st.lists(
        st.sampled_from(edge_cases) | st.text(max_size=4), max_size=12
    ).map("".join)

    @settings(deadline=None, max_examples=300)
    @given(st.lists(text_strategy, min_size=1, max_size=5).map(pa.array))
    @example(pa.array([" ".join(a + b for a in edge_cases for b in edge_cases)]))
    def assert_encoders_match(texts):
        assert all(
            map(np.array_equal, word_encoder.encode(texts), text_encoder.encode(texts))
        )

    assert_encoders_match()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_files_round_trip_in_id_order(spark, output, name):
    rows = [
        (n * 37 % 50, generate_text(n, n, "cc")) for n in range(50)
    ] + edge_case_documents()
    docs_df = with_conflicting_columns(make_df(spark, rows))
    corpus = tokenizing.tokenize(
        docs_df, get_tokenizer_path(name), 70_000, name.startswith("word")
    )
    write_token_files(corpus, output, max_bits=12, block_ids=16)

    loaded_rows = sorted(
        collect_records(read_token_files(spark, output)), key=lambda row: row["start"]
    )
    actual = [
        (row["doc_id"], np.frombuffer(row["ids"], "<u4").tolist())
        for row in loaded_rows
    ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    assert as_multiset(actual) == as_multiset(
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 70_000])
        for doc_id, text, *_ in rows
    )
    sorted_doc_ids = sorted(row[0] for row in rows if row[0] is not None)
    assert [doc_id for doc_id, _ in actual] == [*sorted_doc_ids, None, None]
    assert [row["start"] for row in loaded_rows] == [
        0,
        *accumulate(len(ids) for _, ids in actual),
    ][:-1]


def test_empty_corpus_round_trips(spark, output):
    write_token_files(
        tokenizing.tokenize(make_df(spark, []), get_tokenizer_path(), 2), output
    )
    assert read_token_files(spark, output).count() == 0


def test_report_on_the_sample_corpus(spark, configure, village):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    start = 0
    for doc in (
        pq.read_table(f"{village}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array(
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(map(tuple, token_file_index(spark, village).collect())) == expected
