"""Byte-level BPE as a tree reduction.

Encoded text segments form a monoid: joining two adjacent segments gives the encoding of their
concatenation. A text can therefore be halved recursively, regardless of token boundaries, until the
segments are short. These leaves are encoded with tiktoken and joined bottom-up by re-encoding a
window around each split point.

Why a window is sufficient: a token sequence is the BPE encoding of its bytes if and only if the
same holds for every adjacent pair, because the first merge across any token boundary would also
occur in that pair alone. So if the window shares a token with the old encoding, the old tokens
beyond it and the new tokens within it form a valid sequence. The shared token must be far enough
from the split point and the window edge that neither can have shifted a nearby pre-tokenization
boundary. The window grows until each side has such a token.
"""

import base64
import os
import struct
from collections.abc import Callable, Mapping
from functools import cache, cached_property
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.columns import ColumnOrName
from metricloom.llm.arrays import expand_runs, map_token_ids, map_texts, to_list_array
from metricloom.session import add_package_to_worker_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenizes text into contractions, words, numbers, punctuation and whitespace before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Whether the pattern splits at a position depends on at most four characters on either side.
_PATTERN_CONTEXT = 16

_WINDOW_GROWTH = 8
# Matches whitespace runs long enough to overflow the stack in tiktoken's own regex search.
_LONG_WHITESPACE_PATTERN = regex.compile(r"((?<!\s)\s{32768,}(?!\S))")
_LEAF_TOKENS = 256


class BytePairTokenizer:
    """Column functions that encode and decode full texts in a single pass without a shuffle.

    Null texts and null id sequences are treated as empty. Duplicate rows get the same ids, and
    duplicates within a batch are encoded once. There are no special tokens. Ids are returned as
    ``array<int>`` or, if ``packed``, as little-endian 32-bit integers that data loaders can
    memory-map.
    """

    def __init__(
        self, spark: SparkSession, ranks: Mapping[bytes, int], leaf_bytes: int = 2048
    ):
        add_package_to_worker_path()
        self._codec = spark.sparkContext.broadcast(TreeCodec(ranks, leaf_bytes))

    def encode(self, text: ColumnOrName, packed: bool = False) -> Column:
        """Encode each text as token ids."""
        codec = self._codec

        def encode_batch(texts: pa.Array) -> pa.Array:
            dict_encoded = texts.cast(pa.large_binary()).dictionary_encode()
            ids = list(map(codec.value.encode, dict_encoded.dictionary.to_pylist()))
            if packed:
                ids = [struct.pack(f"<{len(row)}I", *row) for row in ids]
            distinct_encodings = pa.array(
                ids, pa.binary() if packed else pa.list_(pa.int32())
            )
            return distinct_encodings.take(dict_encoded.indices)

        return map_texts(
            text, encode_batch, "binary" if packed else "array<int>", inline=False
        )

    def counter(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a function that counts tokens per text, for use inside a Spark task."""
        codec = self._codec

        def count_tokens(texts: pa.Array) -> np.ndarray:
            data = texts.cast(pa.large_binary()).to_pylist()
            return np.array([len(codec.value.encode(text)) for text in data], np.int64)

        return count_tokens

    def decode(self, ids: ColumnOrName, packed: bool = False) -> Column:
        """Decode token ids to bytes. A null or unknown id fails the job."""
        codec = self._codec
        return map_token_ids(
            ids, lambda *args: codec.value.decode(*args), "binary", packed
        )


@cache
def standard_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairTokenizer:
    """Load the tokenizer from ``RANK_FILE`` in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``).

    The result is cached per session, so each worker reuses one copy of the vocabulary across jobs.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return BytePairTokenizer(spark, read_ranks(path))


def read_ranks(path: str) -> dict[bytes, int]:
    """Load a local rank file with one Base64-encoded token and its rank per line."""
    with open(path, "rb") as lines:
        fields = filter(None, map(bytes.split, lines))
        return {base64.b64decode(token): int(rank) for token, rank in fields}


class EncodedSegment(NamedTuple):
    """A monoid element: a UTF-8 text segment and its token ids when encoded in isolation."""

    data: bytes
    ids: list[int]


class TreeCodec:
    """Worker-side tree-reduction codec. Ranks serve as both token ids and merge priorities."""

    def __init__(self, ranks: Mapping[bytes, int], leaf_bytes: int):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )
        if leaf_bytes < 8:
            raise ValueError("leaves must have room for two characters of four bytes")
        self._ranks = dict(ranks)
        self._leaf_bytes = leaf_bytes
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self._sizes = pc.binary_length(self._tokens).fill_null(0).to_pylist()
        # A pattern match that is itself a token gets that id even if no merges produce it, so a
        # split point can affect the encoding up to the maximum token length away.
        self._margin = max(self._sizes) + _PATTERN_CONTEXT

    def encode(self, data: bytes) -> list[int]:
        """Encode a single UTF-8 text as token ids."""
        return self._reduce(data).ids

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Decode each id sequence to bytes: build the leaves, then concatenate them pairwise."""
        in_range = (ids >= 0) & (ids < len(self._tokens))
        if not in_range.all() or (nodes := self._tokens.take(ids)).null_count:
            raise ValueError("an id is not in the vocabulary")
        fan_in = _LEAF_TOKENS
        while (lengths != 1).any():
            n_parents = np.maximum(-(-lengths // fan_in), 1)
            row_idx, parent_idx = expand_runs(n_parents)
            n_children = np.minimum(lengths[row_idx] - parent_idx * fan_in, fan_in)
            nodes = pc.binary_join(to_list_array(nodes, n_children), b"")
            lengths = n_parents
            fan_in = 2
        return nodes

    def leaf(self, data: bytes) -> EncodedSegment:
        """Encode a short segment directly with tiktoken."""
        return EncodedSegment(data, self._leaves.encode_ordinary(data.decode()))

    def join(self, left: EncodedSegment, right: EncodedSegment) -> EncodedSegment:
        """Join two adjacent segments by re-encoding a window around the split point."""
        lookbehind = lookahead = self._margin + 2 * _PATTERN_CONTEXT
        while True:
            before = left.data[
                _find_char_boundary(left.data, len(left.data) - lookbehind) :
            ]
            after = right.data[: _find_char_boundary(right.data, lookahead)]
            window_ids = self._window(before + after)
            left_ids_reversed = left.ids[: -len(before) - 1 : -1]
            right_ids = right.ids[: len(after)]
            left_splice = self._splice(
                left_ids_reversed, window_ids[::-1], len(left.data), before, after
            )
            right_splice = self._splice(
                right_ids, window_ids, len(right.data), after, before
            )
            if left_splice and right_splice:
                (left_replaced, head_dropped), (right_replaced, tail_dropped) = (
                    left_splice,
                    right_splice,
                )
                ids = left.ids[: len(left.ids) - left_replaced]
                ids += window_ids[head_dropped : len(window_ids) - tail_dropped]
                ids += right.ids[right_replaced:]
                return EncodedSegment(left.data + right.data, ids)
            lookbehind *= 1 if left_splice else _WINDOW_GROWTH
            lookahead *= 1 if right_splice else _WINDOW_GROWTH

    @cached_property
    def _leaves(self) -> tiktoken.Encoding:
        return self._encoding(SPLIT_PATTERN)

    @cached_property
    def _blanks(self) -> tiktoken.Encoding:
        return self._encoding(r"\s+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "leaves", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )

    def _reduce(self, data: bytes) -> EncodedSegment:
        """Encode recursively, splitting near the midpoint at a multiple of the leaf size.

        In a long run of one character, this lets most joins succeed without growing the window.
        """
        if len(data) <= self._leaf_bytes:
            return self.leaf(data)
        n_leaves = -(-len(data) // self._leaf_bytes)
        split_point = _find_char_boundary(data, n_leaves // 2 * self._leaf_bytes)
        return self.join(
            self._reduce(data[:split_point]), self._reduce(data[split_point:])
        )

    def _window(self, data: bytes) -> list[int]:
        if len(data) <= self._leaf_bytes:
            return self.leaf(data).ids
        ids = []
        for index, part in enumerate(_LONG_WHITESPACE_PATTERN.split(data.decode())):
            ids += (self._blanks if index % 2 else self._leaves).encode_ordinary(part)
        return ids

    def _splice(
        self,
        old_ids: list[int],
        window_ids: list[int],
        n_bytes: int,
        overlap: bytes,
        other_overlap: bytes,
    ) -> tuple[int, int] | None:
        """Return how many of a segment's tokens to replace and how many window tokens to trim.

        Both id lists are ordered outward from the split point. The window covers ``overlap`` from
        this segment, which is ``n_bytes`` long, and ``other_overlap`` from the other segment.
        Returns None if the window must grow.
        """
        if len(overlap) == n_bytes:
            return len(old_ids), 0
        token_size = self._sizes.__getitem__
        index_by_offset = dict(
            zip(accumulate(map(token_size, old_ids), initial=0), range(len(old_ids)))
        )
        starts = accumulate(map(token_size, window_ids), initial=-len(other_overlap))
        for index, (token, start) in enumerate(zip(window_ids, starts)):
            in_safe_range = (
                self._margin
                <= start
                <= len(overlap) - _PATTERN_CONTEXT - token_size(token)
            )
            if (
                in_safe_range
                and start in index_by_offset
                and old_ids[index_by_offset[start]] == token
            ):
                return index_by_offset[start], len(window_ids) - index
        return None


def _find_char_boundary(data: bytes, offset: int) -> int:
    """Return the nearest UTF-8 character boundary in ``data`` at or before ``offset``."""
    offset = min(max(offset, 0), len(data))
    while 0 < offset < len(data) and data[offset] & 0xC0 == 0x80:
        offset -= 1
    return offset


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its ids and decoded bytes."""
    tokenizer = standard_tokenizer(spark, tokenizer_dir)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    encoded = docs.select("doc_id", tokenizer.encode("text", packed=True).alias("ids"))
    return encoded.select(
        "doc_id",
        F.floor(F.length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode("ids", packed=True), 256).alias("decoded_sha256"),
    )
