"""BPE tokenization with end-of-word markers, using dynamic programming over word prefixes.

A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent
pair. Dropping the last token from a prefix's encoding therefore gives the encoding of a shorter
prefix, so storing one token per prefix is enough. An Aho-Corasick automaton (Aho and Corasick,
1975) finds the tokens that end at each position. Exactly one is compatible with the last token of
the preceding prefix, and that token is stored. Its length serves as a backpointer, and backtracking
from the end of the word recovers the ids. No merges are applied, and the running time is linear in
the word length.
"""

import json
import os
import re
import struct
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from metricloom.functions.columns import ColumnOrName
from metricloom.llm.arrays import from_packed, map_token_ids, map_texts, to_list_array
from metricloom.session import add_package_to_worker_path

TOKENIZER_FILE = "word_bpe_49k.json"

# Matches contractions, letter runs, single digits and punctuation runs. Whitespace is discarded.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Normalizer, pre-tokenizer and decoder settings that a tokenizer file must match.
_SUPPORTED_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
    "decoder": None,
}
_UNSUPPORTED_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_MATCHING = ("single_word", "lstrip", "rstrip", "normalized")

# The automaton reads bytes as Latin-1 characters, followed by this end-of-word sentinel.
_END_OF_WORD = chr(256)
_ID_BITS = 32
_REMEMBERED = 2**19
_LONGEST_REMEMBERED_RUN = 64


class WordPairTokenizer:
    """Column functions that encode and decode text in a single pass, without a shuffle.

    ``path`` is a local file in the ``tokenizers`` library format, and the ids match that library's.
    Null, empty or blank text produces no ids, and null ids decode to an empty string. Texts and
    words are never truncated. Rows are encoded independently, so duplicate rows get the same ids.
    Special-token strings map to their ids. Ids are represented as ``array<int>`` or, if ``packed``,
    as little-endian 32-bit integers.
    """

    def __init__(self, spark: SparkSession, path: str):
        add_package_to_worker_path()
        self._codec = spark.sparkContext.broadcast(
            WordCodec(json.loads(Path(path).read_bytes()))
        )

    def encode(self, text: ColumnOrName, packed: bool = False) -> Column:
        """Encode each text as token ids."""
        codec = self._codec

        def encode_batch(texts: pa.Array) -> pa.Array:
            utf8_texts = texts.cast(pa.large_binary()).to_pylist()
            ids = pa.array(
                map(codec.value.encode, utf8_texts), pa.binary(), size=len(utf8_texts)
            )
            if packed:
                return ids
            flat_ids, lengths = from_packed(ids)
            return to_list_array(flat_ids.view("<i4"), lengths)

        return map_texts(
            text, encode_batch, "binary" if packed else "array<int>", inline=False
        )

    def decode(self, ids: ColumnOrName, packed: bool = False) -> Column:
        """Decode ids to space-separated vocabulary strings, matching the ``tokenizers`` library.

        A null or unknown id within a sequence fails the job.
        """
        codec = self._codec
        return map_token_ids(
            ids,
            lambda *batch: _join_tokens(codec.value.names, *batch, " "),
            "string",
            packed,
        )

    def restore(self, ids: ColumnOrName, packed: bool = False) -> Column:
        """Reconstruct the normalized words from token ids, separated by single spaces."""
        codec = self._codec
        text_bytes = map_token_ids(
            ids,
            lambda *batch: _join_tokens(codec.value.data, *batch, b""),
            "binary",
            packed,
        )
        return F.rtrim(F.make_valid_utf8(text_bytes.cast("string")))


class BoundedCache(dict):
    """Memoize a function, clearing all entries when the cache reaches its size limit."""

    def __init__(self, function: Callable, should_cache: Callable = bool):
        self._function = function
        self._is_worth_keeping = should_cache

    def __missing__(self, key: object) -> object:
        value = self._function(key)
        if self._is_worth_keeping(key):
            if len(self) >= _REMEMBERED:
                self.clear()
            self[key] = value
        return value


class PrefixEncoder:
    """Single-word encoder. ``merges`` lists ``(left, right, merged)`` ids by descending priority."""

    def __init__(
        self, alphabet: Mapping[int, str], merges: Sequence[tuple[int, int, int]]
    ):
        self._merges = merges
        self._ranks = {
            left << _ID_BITS | right: n for n, (left, right, _) in enumerate(merges)
        }
        self._formed_at = dict.fromkeys(alphabet, -1)
        token_strings = dict(alphabet)
        for rank, (left, right, merged) in enumerate(merges):
            self._formed_at[merged] = rank
            # A token that is not the encoding of its own bytes cannot appear in any encoding.
            if (
                left in token_strings
                and right in token_strings
                and self.stay_apart(left, right, rank)
            ):
                token_strings[merged] = token_strings[left] + token_strings[right]
        self._automaton = ahocorasick.Automaton()
        for token_id, token in token_strings.items():
            self._automaton.add_word(token, (token_id, len(token)))
        self._automaton.make_automaton()
        self._compatible = BoundedCache(
            lambda pair: self.stay_apart(*divmod(pair, 1 << _ID_BITS))
        )

    def encode(self, word: bytes) -> list[int]:
        """Return a word's token ids by backtracking from its end."""
        last_tokens, ids = self.last_tokens(word), []
        pos = len(last_tokens) - 1
        while pos >= 0:
            token_id, length = last_tokens[pos]
            ids.append(token_id)
            pos -= length
        return ids[::-1]

    def last_tokens(self, word: bytes) -> list[tuple[int, int]]:
        """Return the last token's id and length for each prefix, then for the terminated word."""
        last_tokens = [None] * (len(word) + 1)
        compatible = self._compatible
        for end, match in self._automaton.iter(word.decode("latin-1") + _END_OF_WORD):
            if last_tokens[end] is None:
                token_id, length = match
                if (
                    length > end
                    or compatible[last_tokens[end - length][0] << _ID_BITS | token_id]
                ):
                    last_tokens[end] = match
        return last_tokens

    def stay_apart(self, left: int, right: int, rank_limit: int | None = None) -> bool:
        """Check that no merge (ranked before ``rank_limit``, if set) crosses the token boundary.

        The merges that formed both tokens are undone in reverse order. At each step, the boundary
        pair would have merged if it has higher priority than the merge that came next. Ties go to
        the leftmost merge.
        """
        rank_limit = len(self._merges) if rank_limit is None else rank_limit
        while self._ranks.get(left << _ID_BITS | right, rank_limit) >= rank_limit:
            left_rank = self._formed_at[left]
            right_rank = self._formed_at[right]
            if left_rank > right_rank:
                left = self._merges[left_rank][1]
                rank_limit = left_rank
            elif right_rank >= 0:
                right = self._merges[right_rank][0]
                rank_limit = right_rank + 1
            else:
                return True
        return False


class WordCodec:
    """Worker-side codec for a tokenizer config. Lookup tables are built lazily on each worker."""

    def __init__(self, config: Mapping):
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported = [
            name for name, step in _SUPPORTED_STEPS.items() if config[name] != step
        ]
        unsupported += [name for name in _UNSUPPORTED_OPTIONS if model.get(name)]
        unsupported += [
            name
            for name in _UNSUPPORTED_MATCHING
            if any(token[name] for token in added_tokens)
        ]
        if unsupported or not model.get("end_of_word_suffix"):
            raise ValueError(
                f"unsupported tokenizer settings: {unsupported or 'no end-of-word mark'}"
            )
        self._ids = model["vocab"]
        self._suffix = model["end_of_word_suffix"]
        self._special = {token["content"]: token["id"] for token in added_tokens}
        self._merges = [
            (self._ids[a], self._ids[b], self._ids[a + b]) for a, b in model["merges"]
        ]
        self._alphabet = {
            self._ids[char + suffix]: chr(byte) + marker
            for byte, char in _build_byte_alphabet().items()
            for suffix, marker in (("", ""), (self._suffix, _END_OF_WORD))
        }
        known_ids = set(self._alphabet)
        for left, right, merged in self._merges:
            if merged in known_ids or not {left, right} <= known_ids:
                raise ValueError(
                    "each merge must form a new token from two earlier ones"
                )
            known_ids.add(merged)

    def encode(self, text: bytes) -> bytes:
        """Encode UTF-8 text as packed ids. No tokenization step crosses ASCII whitespace."""
        return b"".join(map(self._runs.__getitem__, text.split()))

    def words(self, text: str) -> list[str]:
        """Normalize text and split it into words.

        All Unicode versions agree on code points below the combining marks, so those use a Python
        path that is several times faster. Other characters need the ``tokenizers`` library's own
        Unicode tables to match its output exactly.
        """
        if text.isascii() or max(text) < "\N{COMBINING GRAVE ACCENT}":
            return self._pattern.findall(text.lower())
        normalizer, pre_tokenizer = self._library_steps
        return [
            word
            for word, _ in pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(text)
            )
        ]

    @cached_property
    def encoder(self) -> PrefixEncoder:
        """Encoder for individual words."""
        return PrefixEncoder(self._alphabet, self._merges)

    @cached_property
    def names(self) -> pa.Array:
        """Vocabulary strings indexed by token id."""
        tokens_by_id = {
            token_id: token for token, token_id in (self._ids | self._special).items()
        }
        return pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.string()
        )

    @cached_property
    def data(self) -> pa.Array:
        """Token bytes indexed by token id, with a trailing space on word-final tokens."""
        bytes_by_id = {
            token_id: token.replace(_END_OF_WORD, " ").encode("latin-1")
            for token_id, token in self._alphabet.items()
        }
        for left, right, merged in self._merges:
            bytes_by_id[merged] = bytes_by_id[left] + bytes_by_id[right]
        bytes_by_id |= {
            token_id: f"{token} ".encode() for token, token_id in self._special.items()
        }
        return pa.array(map(bytes_by_id.get, range(len(self.names))), pa.binary())

    @cached_property
    def _runs(self) -> BoundedCache:
        return BoundedCache(
            self._encode_run, lambda run: len(run) <= _LONGEST_REMEMBERED_RUN
        )

    @cached_property
    def _pattern(self) -> regex.Pattern:
        return regex.compile(WORD_PATTERN)

    @cached_property
    def _special_pattern(self) -> re.Pattern:
        longest_first = sorted(self._special, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    @cached_property
    def _library_steps(
        self,
    ) -> tuple[normalizers.Normalizer, pre_tokenizers.PreTokenizer]:
        return (
            normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()]),
            pre_tokenizers.Split(Regex(WORD_PATTERN), "removed", invert=True),
        )

    def _encode_run(self, run: bytes) -> bytes:
        ids = []
        for part in self._special_pattern.split(run.decode()):
            if part in self._special:
                ids.append(self._special[part])
            else:
                for word in self.words(part):
                    ids += self.encoder.encode(word.encode())
        return struct.pack(f"<{len(ids)}I", *ids)


def _build_byte_alphabet() -> dict[int, str]:
    """Map bytes to vocabulary characters: Latin-1 if visible, otherwise U+0100 and up."""
    invisible_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {
        byte: chr(
            256 + invisible_bytes.index(byte) if byte in invisible_bytes else byte
        )
        for byte in range(256)
    }


def _join_tokens(
    tokens: pa.Array, ids: np.ndarray, lengths: np.ndarray, separator: str | bytes
) -> pa.Array:
    in_range = (ids >= 0) & (ids < len(tokens))
    if not in_range.all() or (decoded_tokens := tokens.take(ids)).null_count:
        raise ValueError("an id is not in the vocabulary")
    return pc.binary_join(to_list_array(decoded_tokens, lengths), separator)


def word_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its ids and decoded text."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokenizer = WordPairTokenizer(spark, path)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    encoded = docs.select("doc_id", tokenizer.encode("text", packed=True).alias("ids"))
    return encoded.select(
        "doc_id",
        F.floor(F.length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode("ids", packed=True), 256).alias("decoded_sha256"),
    )
