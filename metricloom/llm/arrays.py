"""Vectorized NumPy and Arrow helpers that corpus operators run on text batches in Spark tasks."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from metricloom.functions.columns import ColumnOrName, as_column
from metricloom.session import add_package_to_worker_path

# Helpers for ragged arrays: many short, variable-length runs stored in one flat array.

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with SplitMix64, a bijective mixer with full avalanche."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive elements that match on all keys."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and per-row lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow list array into values and per-row lengths, treating null as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(zero_copy_only=False), lengths


def from_packed(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack little-endian uint32 ids into flat values and row lengths, treating null as empty."""
    filled = pa.concat_arrays([rows.fill_null(b"")])
    n_bytes = pc.binary_length(filled).to_numpy().astype(np.int64)
    if (n_bytes % 4).any():
        raise ValueError("packed ids take four bytes each")
    return (
        np.frombuffer(filled.buffers()[2] or b"", "<u4", n_bytes.sum() // 4),
        n_bytes // 4,
    )


def to_rows(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix. Every list must have ``width`` values."""
    return from_lists(lists)[0].reshape(len(lists), width)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


# Vectorized tokenization and hashing that avoids creating a Python object per word.

_NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_LETTER_OR_DIGIT = np.array(
    [byte > 127 or bytes([byte]).isalnum() for byte in range(256)]
)
_LETTER = np.array([byte > 127 or bytes([byte]).isalpha() for byte in range(256)])
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Ordered words, stored as byte ranges of ``data`` with the index of each word's text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    texts: np.ndarray

    def stems(self, n_bytes: int) -> "Words":
        """Return the first ``n_bytes`` bytes of each word longer than ``n_bytes``."""
        long_words = np.flatnonzero(self.lengths > n_bytes)
        lengths = np.full(len(long_words), n_bytes)
        return Words(
            self.data, self.starts[long_words], lengths, self.texts[long_words]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed over eight-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )

        hashes = (
            hash_chunks(self.starts, self.lengths)
            + self.lengths.astype(np.uint64) * GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(self.lengths > 8)
        n_chunks = (self.lengths[long_words] - 1) // 8
        word_idx, chunk_idx = expand_runs(n_chunks)
        offsets = 8 * (chunk_idx + 1)
        chunk_hashes = hash_chunks(
            self.starts[long_words][word_idx] + offsets,
            self.lengths[long_words][word_idx] - offsets,
        )
        positional_hashes = mix64(chunk_hashes + offsets.astype(np.uint64))
        hashes[long_words] += np.add.reduceat(
            positional_hashes, lengths_to_offsets(n_chunks)[:-1]
        )
        return hashes


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Lowercase A-Z and split on ASCII whitespace. Texts must not be null."""
    return _tokenize(pc.ascii_lower(texts), _NOT_SPACE)


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Extract lowercase alphanumeric tokens in any script. Texts must not be null."""
    normalized = pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR_PATTERN, " ")
    return _tokenize(pc.utf8_lower(normalized), _LETTER_OR_DIGIT)


def tokenize_letters(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return tokens of lowercased A-Z and any non-ASCII characters, with their text indices."""
    words = _tokenize(pc.ascii_lower(texts), _LETTER)
    buffers = (
        lengths_to_offsets(words.lengths).astype(np.int32),
        words.data[_LETTER.take(words.data)],
    )
    return (
        pa.StringArray.from_buffers(len(words.texts), *map(pa.py_buffer, buffers)),
        words.texts,
    )


def _tokenize(texts: pa.Array, is_word_byte: np.ndarray) -> Words:
    empty, space = (pa.scalar(text, texts.type) for text in ("", " "))
    terminated = pc.binary_join_element_wise(texts, empty, space)
    offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
    data = np.frombuffer(terminated.buffers()[2] or b"", np.uint8, offsets[-1])
    boundaries = np.flatnonzero(np.diff(is_word_byte.take(data), prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2]
    counts = np.diff(np.searchsorted(starts, offsets))
    return Words(data, starts, ends - starts, np.repeat(np.arange(len(texts)), counts))


# Arrow UDF wrappers that process small batches to limit worker memory usage.

BATCH_BYTES = 2**19
BATCH_ROWS = 2**11


def whole_text(text: ColumnOrName) -> Column:
    """Replace null text with an empty string and invalid UTF-8 with replacement characters."""
    return F.coalesce(F.make_valid_utf8(as_column(text)), F.lit(""))


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Slice rows into batches with a total size of about ``limit``. Rows are never split."""
    starts, _ = find_runs(lengths_to_offsets(sizes)[:-1] // limit)
    return (
        slice(start, end)
        for start, end in pairwise([0, *starts[1:].tolist(), len(sizes)])
    )


def text_batch_slices(texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Slice texts into batches of about ``limit`` bytes and at most ``BATCH_ROWS`` rows."""
    return batch_slices(
        np.maximum(pc.binary_length(texts).to_numpy(), limit // BATCH_ROWS), limit
    )


def map_texts(
    text: ColumnOrName,
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    batch_bytes: int = BATCH_BYTES,
    inline: bool = True,
) -> Column:
    """Apply ``function``, which returns one value per text, to a column cleaned by ``whole_text``.

    If another Python UDF consumes the result, Spark inlines this call and evaluates it twice.
    Pass ``inline=False`` to prevent that.
    """
    add_package_to_worker_path()

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in text_batch_slices(texts, batch_bytes):
                yield function(texts[batch_slice])

    udf = F.arrow_udf(process_batches, result_type)
    return (udf if inline else udf.asNondeterministic())(whole_text(text))


def map_token_ids(
    ids: ColumnOrName,
    function: Callable[[np.ndarray, np.ndarray], pa.Array],
    result_type: str,
    packed: bool,
) -> Column:
    """Apply ``function`` to each batch's flattened token ids and per-row token counts."""
    add_package_to_worker_path()

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            sizes = pc.binary_length(rows) if packed else rows.value_lengths()
            for batch_slice in batch_slices(sizes.fill_null(0).to_numpy(), BATCH_BYTES):
                yield function(
                    *(from_packed if packed else from_lists)(rows[batch_slice])
                )

    return F.arrow_udf(process_batches, result_type)(ids)
