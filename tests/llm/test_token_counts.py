"""The transducer's token counts match the sentencepiece library."""

import os

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from metricloom.llm.token_counts import (
    SENTENCEPIECE_MODEL_FILE,
    SPACE_MARKER,
    SentencePieceModel,
    TokenCounter,
    count_tokens,
    read_sentencepiece_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    assert_one_pass,
    documents,
    with_clashing_columns,
)
from tests.support import assert_same_rows

MODEL = read_sentencepiece_model(
    os.path.join(os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL_FILE)
)
REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(
    model_file=os.path.join(os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL_FILE)
)
SMALL_CHUNK_COUNTER = TokenCounter(MODEL, chunk_length=3, max_transitions=20_000)

PIECES = st.sampled_from(
    [*sorted(MODEL.scores)[::7], " ", "  ", "\n", "<s>", "<0x41>", "🦔", "\0"]
)
TEXTS = (
    st.lists(PIECES, max_size=30).map("".join)
    | st.text("aeinrst -=", max_size=80)
    | st.text()
)


def count_reference_tokens(texts):
    return [len(ids) for ids in REFERENCE_TOKENIZER.encode(list(texts))]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=12))
def test_count_is_exact_when_tokens_span_chunk_boundaries(texts):
    assert SMALL_CHUNK_COUNTER.count(
        pa.array(texts)
    ).to_pylist() == count_reference_tokens(texts)


def test_count_is_exact_for_periodic_text_with_unpredictable_states():
    texts = [unit * 30_001 for unit in ("a", " ", "-", "ab", "abc", "=-")]
    assert TokenCounter(MODEL).count(
        pa.array(texts)
    ).to_pylist() == count_reference_tokens(texts)


def test_later_character_can_undo_earlier_merges():
    scores = dict.fromkeys(f"abcd{SPACE_MARKER}", -9.0) | {
        "cd": -1.0,
        "bc": -2.0,
        "ab": -3.0,
        "dad": 0.0,
    }
    counter = TokenCounter(
        SentencePieceModel(scores, adds_leading_space=False), chunk_length=2
    )
    assert counter.count(pa.array(["ab", "abc", "abcd", "dad", "é"])).to_pylist() == [
        1,
        2,
        2,
        3,
        2,
    ]


def test_edge_case_texts_are_counted_in_one_pass(spark):
    counts_df = count_tokens(
        with_clashing_columns(documents(spark, EDGE_CASE_TEXTS)), MODEL, limit=1
    )
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    expected = [
        (len(t.encode()), n, n > 1)
        for t, n in zip(texts, count_reference_tokens(texts))
    ]
    assert_same_rows(counts_df.select("n_bytes", "n_tokens", "over_limit"), expected)
    assert_extra_columns_preserved(counts_df, replaced="n_tokens")
    assert_one_pass(counts_df)


def test_rejects_unsupported_model_type(tmp_path):
    (tmp_path / "defaults.model").write_bytes(b"")
    with pytest.raises(ValueError, match="other than BPE and no byte fallback"):
        read_sentencepiece_model(str(tmp_path / "defaults.model"))
