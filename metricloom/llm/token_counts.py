"""Compute exact token counts with a finite-state transducer, without materializing tokens.

Texts are split into fixed-length chunks, and all chunks in a batch run through the transducer in
lockstep. This yields, for each chunk, a map from entry state to exit state and emitted token
count. A prefix scan composes each text's maps in a logarithmic number of steps, so one huge text
is counted as fast as many small ones.
"""

import math
import os
import struct
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.llm.arrays import GOLDEN_GAMMA, map_texts, lengths_to_offsets
from metricloom.session import add_package_to_worker_path

# Parse the fields of a SentencePiece BPE model file that affect tokenization.

# SentencePiece's escape character for a space.
SPACE_MARKER = "▁"

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_NORMAL, _USER_DEFINED, _UNUSED = 1, 4, 5
_BPE_MODEL_TYPE = 2


@dataclass(frozen=True)
class SentencePieceModel:
    """Vocabulary pieces and their scores. Higher-scoring pieces merge first."""

    scores: dict[str, float]
    adds_leading_space: bool = True


def read_sentencepiece_model(path: str) -> SentencePieceModel:
    """Load a local BPE model with byte fallback. Models that normalize their input are rejected."""
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    pieces = [
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == _PIECES
    ]
    trainer, normalizer = (
        dict(_iter_protobuf_fields(dict(fields).get(n, b"")))
        for n in (_TRAINER, _NORMALIZER)
    )
    unsupported = {
        "a model type other than BPE": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
        "no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "spaces as suffixes": trainer.get(_SPACE_AS_SUFFIX),
        "normalization rules": normalizer.get(_CHARACTER_MAP)
        or normalizer.get(_SQUEEZE_SPACES, 1),
        "unescaped spaces": not normalizer.get(_ESCAPE_SPACES, 1),
        "reserved pieces": any(
            piece.get(_KIND) in (_USER_DEFINED, _UNUSED) for piece in pieces
        ),
    }
    if violations := [
        feature for feature, is_present in unsupported.items() if is_present
    ]:
        raise ValueError(
            f"{path} is not supported, as it has {' and '.join(violations)}"
        )
    scores = {
        piece[_TEXT].decode(): struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0]
        for piece in pieces
        if piece.get(_KIND, _NORMAL) == _NORMAL
    }
    return SentencePieceModel(scores, bool(normalizer.get(_DUMMY_PREFIX, 1)))


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs. Varints are decoded; other values are raw bytes."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size = {1: 8, 5: 4}.get(wire_type)
            if size is None:
                size, offset = _read_varint(message, offset)
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    end = next(i for i in range(offset, len(message)) if message[i] < 128) + 1
    return sum((byte & 127) << 7 * n for n, byte in enumerate(message[offset:end])), end


# Compile a BPE vocabulary into a deterministic transducer that emits token counts.
#
# A token sequence is the BPE encoding of its text if and only if no adjacent pair would merge
# differently in isolation. The last token of a text is therefore the unique piece that ends there
# and is compatible with the preceding token. Each state lists the pending suffixes: every suffix
# that could still extend to a piece, its preceding token, and the number of earlier tokens not yet
# counted. A transition emits the count common to all pending suffixes.
#
# A corpus visits only a small part of the full transducer, so transitions are compiled lazily and
# cached in a lookup table.

START_STATE = 0
# End-of-text symbol. Symbols 1 to 4 are out-of-vocabulary characters of that UTF-8 byte length.
END = 0
_N_BREAKS = 5

_TABLE_BITS = 21
_COUNT_BITS = 16
_COMPARED_PIECES = 64

PendingSuffix = tuple[str, str, int]
_INITIAL_SUFFIXES: tuple[PendingSuffix, ...] = (("", "", 0),)


class CountingTransducer:
    """Vectorized token-counting transducer. ``symbols`` maps code points to input symbols."""

    def __init__(self, model: SentencePieceModel):
        self._scores = model.scores
        self._prefixes = {p[:n] for p in model.scores for n in range(1, len(p) + 1)}
        self._pieces = sorted(model.scores)
        self._letter_pairs = {
            p[n : n + 2] for p in model.scores for n in range(len(p) - 1)
        }
        alphabet = sorted({char for piece in model.scores for char in piece})
        if SPACE_MARKER not in alphabet or any(
            char not in model.scores for char in alphabet
        ):
            raise ValueError(
                "the space and every character of a piece must be pieces themselves"
            )
        self._letters = [""] * _N_BREAKS + alphabet
        utf8_limits = [0, 0x80, 0x800, 0x10000, 0x110000]
        symbol_dtype = np.min_scalar_type(len(self._letters))
        self.symbols = np.repeat(
            np.arange(1, _N_BREAKS, dtype=symbol_dtype), np.diff(utf8_limits)
        )
        self.symbols[[ord(char) for char in alphabet]] = range(
            _N_BREAKS, len(self._letters)
        )
        self.symbols[ord(" ")] = self.symbols[ord(SPACE_MARKER)]
        self._histories: dict[str, list[tuple[float, str, str]]] = {}
        self.forget()

    @property
    def n_transitions(self) -> int:
        """Number of compiled transitions."""
        return len(self._transitions)

    def forget(self) -> None:
        """Clear compiled transitions to free memory, invalidating all state ids but START_STATE."""
        self._states = [_INITIAL_SUFFIXES]
        self._numbers = {_INITIAL_SUFFIXES: START_STATE}
        self._open_ends: dict[PendingSuffix, PendingSuffix] = {}
        self._settled: dict[str, dict[str, str | None]] = {}
        self._stand_ins: dict[tuple[str, bytes], str] = {}
        self._transitions: dict[int, int] = {}
        self._table = np.full((2**_TABLE_BITS, 2), -1, np.int64)

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and emitted token count for each (state, symbol) pair."""
        keys = states * len(self._letters) + symbols
        slots = (keys.view(np.uint64) * GOLDEN_GAMMA >> 64 - _TABLE_BITS).view(np.int64)
        cached_keys, transitions = self._table.take(slots, axis=0).T
        misses = np.flatnonzero(cached_keys != keys)
        if len(misses):
            transitions[misses] = [self._move(key) for key in keys[misses].tolist()]
            self._table[slots[misses]] = np.column_stack(
                [keys[misses], transitions[misses]]
            )
        return transitions >> _COUNT_BITS, transitions & 2**_COUNT_BITS - 1

    def _move(self, key: int) -> int:
        transition = self._transitions.get(key)
        if transition is None:
            state_id, symbol = divmod(key, len(self._letters))
            state, n_emitted = self._compile(self._states[state_id], symbol)
            state_id = self._numbers.setdefault(state, len(self._states))
            if state_id == len(self._states):
                self._states.append(state)
            transition = self._transitions[key] = state_id << _COUNT_BITS | n_emitted
        return transition

    def _compile(
        self, state: tuple[PendingSuffix, ...], symbol: int
    ) -> tuple[tuple[PendingSuffix, ...], int]:
        if symbol < _N_BREAKS:
            return _INITIAL_SUFFIXES, state[-1][2] + symbol
        char = self._letters[symbol]
        pending = [
            (suffix + char, canonical_token, n_uncounted)
            for suffix, prev_token, n_uncounted in state
            if (canonical_token := self._stand_in(prev_token, suffix + char))
            is not None
        ]
        completed = (
            ("", suffix, n_uncounted + 1)
            for suffix, prev_token, n_uncounted in pending
            if suffix in self._scores and self._may_follow(prev_token, suffix)
        )
        pending.append(next(completed))
        n_emitted = min(n_uncounted for _, _, n_uncounted in pending)
        next_state = [
            (suffix, prev_token, n_uncounted - n_emitted)
            for suffix, prev_token, n_uncounted in pending
        ]
        return tuple(map(self._open_ends.setdefault, next_state, next_state)), n_emitted

    def _stand_in(self, prev_token: str, suffix: str) -> str | None:
        """Return a canonical ``prev_token``, or None if ``suffix`` cannot extend to a valid piece.

        Tokens that allow the same completions of ``suffix`` share a canonical token. This merges
        equivalent states, which makes the transducer many times smaller.
        """
        if suffix not in self._prefixes:
            return None
        if prev_token[-1:] + suffix[0] not in self._letter_pairs:
            return ""
        cache = self._settled.setdefault(suffix, {})
        if prev_token not in cache:
            start = bisect_left(self._pieces, suffix)
            end = bisect_right(
                self._pieces, suffix, key=lambda piece: piece[: len(suffix)]
            )
            if end - start > _COMPARED_PIECES:
                cache[prev_token] = prev_token
            else:
                allowed_mask = bytes(
                    self._may_follow(prev_token, p) for p in self._pieces[start:end]
                )
                default_token = "" if all(allowed_mask) else prev_token
                canonical_token = self._stand_ins.setdefault(
                    (suffix, allowed_mask), default_token
                )
                cache[prev_token] = canonical_token if any(allowed_mask) else None
        return cache[prev_token]

    def _may_follow(self, left: str, right: str) -> bool:
        """Replay both pieces' merges in order and check that no merge crosses their boundary."""
        right_history = self._history(right)
        if right_history[-1][1] != right or not left:
            return right_history[-1][1] == right
        left_history, i, j = self._history(left), 0, 0
        while True:
            (left_score, _, left_tail), (right_score, right_head, _) = (
                left_history[i],
                right_history[j],
            )
            boundary_score = self._scores.get(left_tail + right_head)
            if (
                boundary_score is not None
                and boundary_score > left_score
                and boundary_score >= right_score
            ):
                return False
            if left_score == right_score == -math.inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)

    def _history(self, piece: str) -> list[tuple[float, str, str]]:
        """Return (merge score, first part, last part) before each merge and after the final one."""
        history = self._histories.get(piece)
        if history is None:
            history = self._histories.setdefault(piece, [])
            parts = list(piece)
            while True:
                scores = [
                    self._scores.get(a + b, -math.inf) for a, b in zip(parts, parts[1:])
                ]
                best_score = max(scores, default=-math.inf)
                history.append((best_score, parts[0], parts[-1]))
                if best_score == -math.inf:
                    break
                merge_idx = scores.index(best_score)
                parts[merge_idx : merge_idx + 2] = [
                    parts[merge_idx] + parts[merge_idx + 1]
                ]
        return history


# Compute exact token counts with the transducer, without materializing tokens.

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096

_BATCH_BYTES = 2**21
# Number of preceding characters used to predict a chunk's entry state. Mispredictions only cost time.
_LOOKBACK_LENGTH = 24


def count_tokens(
    docs: DataFrame,
    model: SentencePieceModel,
    limit: int | None = None,
    text: str = "text",
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and, if ``limit`` is set, ``over_limit``, without a shuffle.

    Counts exclude BOS and EOS tokens, and special-token strings are treated as ordinary text. Null
    or empty text has zero tokens. Each row is counted independently.
    """
    add_package_to_worker_path()
    counter = docs.sparkSession.sparkContext.broadcast(TokenCounter(model))
    n_tokens = map_texts(
        text, lambda texts: counter.value.count(texts), "long", _BATCH_BYTES
    )
    n_bytes = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    count_cols = {"n_bytes": n_bytes, "n_tokens": n_tokens}
    return docs.withColumns(
        count_cols if limit is None else count_cols | {"over_limit": n_tokens > limit}
    )


@dataclass
class TokenCounter:
    """Per-worker token counter that resets its transducer once it exceeds ``max_transitions``."""

    model: SentencePieceModel
    chunk_length: int = 256
    max_transitions: int = 500_000

    @cached_property
    def _machine(self) -> CountingTransducer:
        return CountingTransducer(self.model)

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        if self._machine.n_transitions > self.max_transitions:
            self._machine.forget()
        chunks, offsets = self._chunks(texts.to_pylist())
        entries, successors, token_counts = self._state_maps(chunks, offsets)
        totals = _scan(successors, token_counts)
        return pa.array(
            totals[
                np.searchsorted(entries, _pack_chunk_state(offsets[:-1], START_STATE))
            ]
        )

    def _chunks(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return one row of symbols per chunk and each text's chunk offset. Texts are END-padded."""
        prefix = " " if self.model.adds_leading_space else ""
        texts = [text and prefix + text for text in texts]
        offsets = lengths_to_offsets(
            [len(text) // self.chunk_length + 1 for text in texts]
        )
        symbols = self._machine.symbols
        flat_symbols = np.full(offsets[-1] * self.chunk_length, END, symbols.dtype)
        for text, start in zip(texts, (offsets * self.chunk_length).tolist()):
            code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
            flat_symbols[start : start + len(text)] = symbols.take(code_points)
        return flat_symbols.reshape(-1, self.chunk_length), offsets

    def _state_maps(
        self, chunks: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return sorted (chunk, entry state) pairs with their successor indices and token counts.

        Each chunk first runs speculatively from a predicted state. If a chunk exits in a state not
        yet evaluated for the next chunk, that run is queued, so the final maps are closed and exact.
        The run is queued for all chunks with the same prediction, so periodic text converges in a
        few passes.
        """
        is_first = np.zeros(len(chunks) + 1, bool)
        is_first[offsets] = True
        chunk_ids = np.arange(len(chunks))
        predictions, _ = self._run(
            chunks[chunk_ids - 1, -_LOOKBACK_LENGTH:], np.full(len(chunks), START_STATE)
        )
        predictions[offsets[:-1]] = START_STATE
        pending = _pack_chunk_state(chunk_ids, predictions)
        entries = targets = token_counts = np.empty(0, np.int64)
        while len(pending):
            chunk_ids, states = np.divmod(pending, 2**32)
            exit_states, counts = self._run(chunks[chunk_ids], states)
            next_entries = np.where(
                is_first[chunk_ids + 1],
                -1,
                _pack_chunk_state(chunk_ids + 1, exit_states),
            )
            entries = np.append(entries, pending)
            targets = np.append(targets, next_entries)
            token_counts = np.append(token_counts, counts)
            chunk_ids, states = np.divmod(
                np.setdiff1d(next_entries[next_entries >= 0], entries), 2**32
            )
            mispredictions = set(zip(predictions[chunk_ids].tolist(), states.tolist()))
            reruns = [
                _pack_chunk_state(np.flatnonzero(predictions == predicted), state)
                for predicted, state in mispredictions
            ]
            pending = np.setdiff1d(np.concatenate(reruns), entries) if reruns else ()
        order = np.argsort(entries)
        entries, targets = entries[order], targets[order]
        return (
            entries,
            np.where(targets < 0, -1, np.searchsorted(entries, targets)),
            token_counts[order],
        )

    def _run(
        self, chunks: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = np.zeros(len(chunks), np.int64)
        for symbols in np.ascontiguousarray(chunks.T):
            states, n_emitted = self._machine.step(states, symbols)
            counts += n_emitted
        return states, counts


def _pack_chunk_state(chunk_ids: np.ndarray, states: np.ndarray | int) -> np.ndarray:
    return chunk_ids << 32 | states


def _scan(successors: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    """Sum token counts along each successor chain by pointer jumping, doubling the span per pass."""
    while len(active := np.flatnonzero(successors >= 0)):
        next_indices = successors[active]
        token_counts[active] += token_counts[next_indices]
        successors[active] = successors[next_indices]
    return token_counts


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    model_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL_FILE
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(
        docs, read_sentencepiece_model(model_path), CONTEXT_TOKENS
    ).drop("text")
