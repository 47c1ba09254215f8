"""Tests that tree-reduced BPE matches whole-text encoding regardless of chunk boundaries."""

import os
import struct

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from metricloom.llm.byte_pairs import (
    RANK_FILE,
    SPLIT_PATTERN,
    BytePairTokenizer,
    TreeCodec,
    read_ranks,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_one_pass, documents
from tests.support import evaluate

RANKS = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
REFERENCE_ENCODING = tiktoken.Encoding(
    "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)
SMALL_LEAF_CODEC = TreeCodec(RANKS, leaf_bytes=8)

FRAGMENTS = [
    "a",
    "the",
    " ",
    "\n",
    "'",
    "'ll",
    "'s",
    "re",
    "1",
    "-",
    "=",
    "é",
    "漢",
    "🦔",
    "　",
    "ing",
]
RUNS = st.tuples(st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 17, 90]))
TEXTS = st.lists(RUNS, max_size=60).map(
    lambda runs: "".join(fragment * n for fragment, n in runs)
)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(TEXTS | st.text(max_size=300))
def test_encoding_matches_reference_and_round_trips(text):
    ids = SMALL_LEAF_CODEC.encode(text.encode())
    assert ids == REFERENCE_ENCODING.encode_ordinary(text)
    decoded = SMALL_LEAF_CODEC.decode(np.array(ids, int), np.array([0, len(ids), 0]))
    assert decoded.to_pylist() == [b"", text.encode(), b""]


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(TEXTS, TEXTS, TEXTS)
def test_join_is_associative_with_empty_text_as_identity(first, second, third):
    join = SMALL_LEAF_CODEC.join
    a, b, c, empty = (
        SMALL_LEAF_CODEC.leaf(text.encode()) for text in (first, second, third, "")
    )
    assert join(join(a, b), c) == join(a, join(b, c))
    assert join(a, empty) == join(empty, a) == a


@pytest.mark.parametrize("unit", ["a", "-", "\n", "ab", "0"])
def test_realigns_tokens_after_chunk_boundary_in_long_run(unit):
    text = f"x{unit * 50_001}y"
    assert TreeCodec(RANKS, leaf_bytes=1001).encode(
        text.encode()
    ) == REFERENCE_ENCODING.encode_ordinary(text)


@pytest.mark.parametrize("unit", ["a", "漢", "abc"])
def test_reencoding_is_bounded_for_megabyte_runs(monkeypatch, unit):
    codec = TreeCodec(RANKS, leaf_bytes=2048)
    text = "x" + unit * 700_000
    sizes = []
    original_window = codec._window
    monkeypatch.setattr(
        codec, "_window", lambda data: sizes.append(len(data)) or original_window(data)
    )
    assert codec.encode(text.encode()) == REFERENCE_ENCODING.encode_ordinary(text)
    assert sum(sizes) < 10 * len(text.encode())


def test_whitespace_exceeding_tiktoken_split_limit_round_trips():
    codec = TreeCodec(RANKS, leaf_bytes=2048)
    data = b"x" + b" " * 2_500_000 + b"y"
    ids = np.array(codec.encode(data))
    assert codec.decode(ids, np.array([len(ids)])).to_pylist() == [data]


def test_vocabulary_word_unreachable_by_merges_encodes_as_single_token():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b" " + b"q" * 40: 256}
    codec = TreeCodec(ranks, leaf_bytes=8)
    word = b" " + b"q" * 40
    assert codec.encode(word * 9 + word[:-1]) == [256] * 9 + list(word[:-1])


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_text_column_round_trips(spark, packed):
    tokenizer = BytePairTokenizer(spark, RANKS)
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    expected = [REFERENCE_ENCODING.encode_ordinary(text) for text in texts]
    if packed:
        expected = [struct.pack(f"<{len(ids)}I", *ids) for ids in expected]
    assert (
        evaluate(
            spark, "string", lambda x: tokenizer.encode(x, packed), EDGE_CASE_TEXTS
        )
        == expected
    )
    data_type = "binary" if packed else "array<int>"
    decoded = evaluate(
        spark, data_type, lambda x: tokenizer.decode(x, packed), [*expected, None]
    )
    assert decoded == [text.encode() for text in [*texts, ""]]


def test_selecting_ids_and_decoded_text_encodes_once(spark):
    tokenizer = BytePairTokenizer(spark, RANKS)
    encoded_df = documents(spark, ["text"]).select(
        tokenizer.encode("text").alias("ids")
    )
    assert_one_pass(encoded_df.select("ids", tokenizer.decode("ids")))


@pytest.mark.parametrize("unknown", [-1, len(RANKS) + 5])
def test_decode_rejects_unknown_token_id(unknown):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        SMALL_LEAF_CODEC.decode(np.array([5, unknown]), np.array([2]))
