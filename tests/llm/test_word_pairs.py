"""Encoding with the last-token table matches the tokenizers library and naive BPE merging."""

import json
import os
import random
import struct
from itertools import pairwise
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from metricloom.llm import word_pairs
from metricloom.llm.word_pairs import (
    TOKENIZER_FILE,
    PrefixEncoder,
    WordCodec,
    WordPairTokenizer,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    assert_one_pass,
    documents,
    with_clashing_columns,
)
from tests.support import evaluate

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
SETTINGS = json.loads(Path(PATH).read_bytes())
REFERENCE_TOKENIZER = Tokenizer.from_file(PATH)
CODEC = WordCodec(SETTINGS)

FRAGMENTS = [
    *(
        "a",
        "The",
        "ing",
        "re",
        "1",
        "-",
        "!",
        "'",
        "'ll",
        "'S",
        "</w>",
        "é",
        "漢",
        "🦔",
        "ΟΣ",
        "İ",
    ),
    *(" ", "\n", "\x1c", "\x85", "\N{NO-BREAK SPACE}", "\N{IDEOGRAPHIC SPACE}", "\0"),
    *(
        "\N{COMBINING ACUTE ACCENT}",
        "\N{COMBINING LONG SOLIDUS OVERLAY}",
        "\N{EN QUAD}",
    ),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|", "|>"),
]
RUNS = st.tuples(st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 17, 90]))
TEXTS = st.lists(RUNS, max_size=40).map(
    lambda runs: "".join(fragment * n for fragment, n in runs)
)


def encode_with_reference(text):
    return REFERENCE_TOKENIZER.encode(text, add_special_tokens=False).ids


def library_decoding(ids):
    return REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False)


def encode_with_codec(text):
    return [
        token_id
        for (token_id,) in struct.iter_unpack("<I", CODEC.encode(text.encode()))
    ]


@settings(max_examples=600, deadline=None, derandomize=True, database=None)
@given(TEXTS | st.text(max_size=200))
def test_encoding_matches_reference_for_arbitrary_text(text):
    assert encode_with_codec(text) == encode_with_reference(text)


def test_unicode_normalization_and_splitting_match_reference():
    code_points = [*range(0x3100), *range(0xE000, 0x110000, 61)]
    text = " ".join(f"a{chr(n)}b {chr(n)}{chr(n)}. e{chr(n)}" for n in code_points)
    assert encode_with_codec(text) == encode_with_reference(text)


def test_encoding_matches_reference_for_concatenated_subwords():
    rng = random.Random(1)
    subwords = [
        token.removesuffix("</w>")
        for token in SETTINGS["model"]["vocab"]
        if token.isascii()
    ]
    text = " ".join(
        [*subwords, *("".join(rng.choices(subwords, k=3)) for _ in range(20_000))]
    )
    assert encode_with_codec(text) == encode_with_reference(text)


@pytest.mark.parametrize("seed", range(30))
def test_last_token_of_each_prefix_matches_naive_bpe(seed):
    rng, merges = random.Random(seed), []
    vocab = ["a", "b", "a" + chr(256), "b" + chr(256)]
    while len(merges) < 25:
        left, right = (rng.choice(vocab[: rng.randint(2, 30)]) for _ in range(2))
        if left.isascii() and left + right not in vocab:
            merges.append((vocab.index(left), vocab.index(right), len(vocab)))
            vocab.append(left + right)
    encoder = PrefixEncoder(dict(enumerate(vocab[:4])), merges)

    def apply_merges(ids):
        for *pair, merged_id in merges:
            while tuple(pair) in (pairs := list(pairwise(ids))):
                pos = pairs.index(tuple(pair))
                ids[pos : pos + 2] = [merged_id]
        return ids

    for _ in range(20):
        ids = rng.choices([0, 1], [rng.random(), 0.3], k=rng.randint(1, 30))
        word = bytes(ord("a") + token_id for token_id in ids)
        last_token_ids = [token for token, _ in encoder.last_tokens(word)[:-1]]
        assert last_token_ids == [
            apply_merges(ids[: end + 1])[-1] for end in range(len(ids))
        ]
        assert encoder.encode(word) == apply_merges([*ids[:-1], ids[-1] + 2])


@pytest.mark.parametrize("unit", ["a", "!", "ha", "🦔"])
def test_encoding_matches_reference_for_very_long_word(unit):
    text = f"x{unit * 100_001}y"
    assert encode_with_codec(text) == encode_with_reference(text)


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(word_pairs, "_REMEMBERED", 3)
    cache = word_pairs.BoundedCache(lambda n: n * n)
    assert [cache[n % 7] for n in range(20)] == [(n % 7) ** 2 for n in range(20)]
    assert len(cache) <= 3
    text = "unheard hedgehogs outnumber unheard marmots, hedgehogs say"
    assert encode_with_codec(text) == encode_with_reference(text)


@pytest.mark.parametrize("packed", [False, True])
def test_column_encode_and_decode_match_reference_for_edge_cases(spark, packed):
    tokenizer = WordPairTokenizer(spark, PATH)
    ids = [encode_with_reference(t or "") for t in EDGE_CASE_TEXTS]
    expected = [struct.pack(f"<{len(row)}I", *row) for row in ids] if packed else ids
    assert (
        evaluate(
            spark, "string", lambda x: tokenizer.encode(x, packed), EDGE_CASE_TEXTS
        )
        == expected
    )
    dtype = "binary" if packed else "array<int>"
    decoded = evaluate(
        spark, dtype, lambda x: tokenizer.decode(x, packed), [*expected, None]
    )
    assert decoded == [*map(library_decoding, ids), ""]


def test_restore_returns_normalized_words_and_preserves_other_columns(spark):
    tokenizer = WordPairTokenizer(spark, PATH)
    docs_df = with_clashing_columns(documents(spark, ["It's  Ёж\n🦔 42<|endoftext|>"]))
    encoded_df = docs_df.withColumn("ids", tokenizer.encode("text"))
    restored_df = encoded_df.withColumn("words", tokenizer.restore("ids"))
    assert restored_df.first().words == "it 's ёж 🦔 4 2 <|endoftext|>"
    assert_extra_columns_preserved(restored_df)
    assert_one_pass(restored_df)


@pytest.mark.parametrize("unknown", [-1, 49_408, None])
def test_decode_rejects_unknown_token_id(spark, unknown):
    with pytest.raises(Exception, match="not in the vocabulary"):
        evaluate(
            spark, "array<int>", WordPairTokenizer(spark, PATH).decode, [[5, unknown]]
        )


def test_rejects_unsupported_tokenizer_config():
    with pytest.raises(ValueError, match="normalizer"):
        WordCodec(SETTINGS | {"normalizer": None})
    model = SETTINGS["model"]
    with pytest.raises(ValueError, match="two earlier ones"):
        WordCodec(SETTINGS | {"model": model | {"merges": model["merges"][::-1]}})
