"""Measure term divergence between the sources of each language and find overrepresented terms.

Texts are first deduplicated within each language, retaining a copy count per source. Each distinct
text is then tokenized once, and its contributions to term counts and document frequencies are
weighted by those copy counts. All later stages process only nonzero counts.

A group is one (language, source) pair. It assigns each vocabulary term a smoothed probability
``p``, stored as an integer scaled by ``scale``. The divergence between two groups is their
triangular discrimination: the sum over all terms of ``(p - q)^2 / (p + q)``, each rounded down.
Scores use only integer arithmetic, so results are reproducible on any cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricloom.llm.arrays import (
    expand_runs,
    tokenize_letters,
    lengths_to_offsets,
    batch_slices,
    find_runs,
    whole_text,
)
from metricloom.operators.pinned import Pinned, materialize_summary
from metricloom.session import add_package_to_worker_path
from metricloom.sources.scratch import materialize

_GROUP = ["lang", "source"]
_TERM = ["lang", "term"]
_TILE = ["lang", "slice", "low_block", "high_block"]
_USES = "lang string, source string, term string, n_uses long, n_docs long"
_SUMS = "lang string, source string, item string, value long"
_PORTION_BYTES = 2**21
_BITMAP_WORDS = 2**19


@dataclass(frozen=True)
class AuditConfig:
    """Audit settings. ``block_sources`` and ``tile_cells`` affect task size but not the result."""

    min_docs: int = 10
    smoothing: int = 2
    scale: int = 10**9
    top_terms: int = 10
    block_sources: int = 256
    tile_cells: int = 2**20

    def __post_init__(self) -> None:
        if self.smoothing < 1 or not 1 <= self.scale <= 3 * 10**9:
            raise ValueError(
                "smoothing must be at least 1, and scale from 1 to 3 billion"
            )

    def share(self, n_uses: Column, total_count: Column) -> Column:
        """Return a term's smoothed, scaled probability ``p`` in a vocabulary of ``n_terms``.

        Uses a decimal because the intermediate product can overflow a long.
        """
        numerator = (n_uses + self.smoothing).cast("decimal(20, 0)") * self.scale
        denominator = F.greatest(
            total_count + self.smoothing * F.col("n_terms"), F.lit(1)
        )
        return 1 + _integer_divide(numerator, denominator)


def audit_sources(
    docs: DataFrame,
    config: AuditConfig = AuditConfig(),
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
) -> DataFrame:
    """Return ``lang, source, part, item, value, rank`` rows for each source of each language.

    A language's vocabulary consists of the terms found in at least ``min_docs`` of its documents.
    For part 'pair', the items are all other sources of the language and the values are their
    divergences. For part 'term', the items are the ``top_terms`` most overrepresented in the source
    relative to the whole language. Ranks start at 1 and are ordered by descending value, with ties
    broken by item in UTF-8 order.

    Terms are runs of lowercased A-Z and non-ASCII characters; texts are never truncated. A null
    text, language or source is treated as empty, and a source without terms still gets 'pair' rows.
    Duplicate rows count as separate documents. Other columns are ignored, and empty input produces
    no rows.
    """
    term_counts = materialize(count_terms(deduplicate_texts(docs, text, lang, source)))
    agg_exprs = [F.sum("n_uses").alias("lang_uses"), F.sum("n_docs").alias("n_docs")]
    lang_counts = (
        term_counts.filter(F.col("term").isNotNull()).groupBy(_TERM).agg(*agg_exprs)
    )
    vocabulary = materialize(
        lang_counts.filter(F.col("n_docs") >= config.min_docs).drop("n_docs")
    )
    vocab_counts = materialize(
        term_counts.drop("n_docs").join(vocabulary.hint("shuffle_hash"), _TERM)
    )
    groups = materialize_summary(
        _build_group_stats(term_counts, vocab_counts, vocabulary, config)
    )

    probability = config.share(F.col("n_uses"), F.col("group_total"))
    term_probs = groups.join_to(vocab_counts, _GROUP).withColumn("p", probability)
    pairs = _rank_values(
        _compute_pairwise_divergence(term_probs, groups, config), "pair"
    )
    terms = _rank_values(
        _find_overrepresented_terms(term_probs, config), "term"
    ).filter(F.col("rank") <= config.top_terms)
    return pairs.unionByName(terms)


def deduplicate_texts(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source"
) -> DataFrame:
    """Return one row per distinct ``lang`` and ``text``, with per-source counts in ``copies``.

    Texts known to be unique skip the shuffle. The rest are keyed by SHA-256 and deduplicated
    map-side before being shuffled.
    """
    normalized = docs.select(*map(whole_text, (lang, source, text))).toDF(
        *_GROUP, "text"
    )
    flagged = _flag_possible_duplicates(normalized)
    dedup_key = ["digest", "lang"]
    single_copy = F.array(F.struct("source", F.lit(1).cast("long").alias("n"))).alias(
        "copies"
    )
    unique_texts = flagged.filter(~F.col("may_repeat")).select(
        "lang", "text", single_copy
    )

    candidates = flagged.filter(F.col("may_repeat")).withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )
    source_counts = candidates.groupBy(*dedup_key, "source").agg(
        F.count("*").alias("n")
    )
    copies = source_counts.groupBy(dedup_key).agg(
        F.collect_list(F.struct("source", "n")).alias("copies")
    )
    deduplicated = candidates.select(*dedup_key, "text").dropDuplicates(dedup_key)
    return unique_texts.unionByName(
        deduplicated.join(copies.hint("merge"), dedup_key).drop("digest")
    )


def _flag_possible_duplicates(named: DataFrame) -> DataFrame:
    """Add a ``may_repeat`` flag using a fixed-size bitmap of duplicate text hashes.

    There are no false negatives. The false positive rate grows with the number of duplicate groups.
    """
    text_hash = F.col("code")
    hashed = named.withColumn("code", F.xxhash64("lang", "text"))
    word_idx = F.pmod(F.shiftright(text_hash, 6), _BITMAP_WORDS).alias("word")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(text_hash, 64).cast("int")
    )
    duplicate_hashes = hashed.groupBy(text_hash).count().filter(F.col("count") > 1)
    bitmap = materialize(
        duplicate_hashes.groupBy(word_idx).agg(F.bit_or(bit_mask).alias("bits"))
    )
    joined = hashed.select("*", word_idx).join(F.broadcast(bitmap), "word", "left")
    is_set = F.coalesce("bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return joined.select(*named.columns, is_set.alias("may_repeat"))


def count_terms(distinct: DataFrame) -> DataFrame:
    """Count occurrences (``n_uses``) and documents (``n_docs``) per group and ``term``.

    Expects deduplicated texts. Each group also gets a null-term row with its total document count.
    """
    add_package_to_worker_path()

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_bytes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 1
            weights = n_bytes * batch["copies"].value_lengths().to_numpy()
            for batch_slice in batch_slices(weights, _PORTION_BYTES):
                yield from _count_weighted_terms(batch[batch_slice]).to_batches()

    agg_exprs = [F.sum(name).alias(name) for name in ("n_uses", "n_docs")]
    return (
        distinct.mapInArrow(process_batches, _USES)
        .groupBy(*_GROUP, "term")
        .agg(*agg_exprs)
    )


def _count_weighted_terms(batch: pa.RecordBatch) -> pa.Table:
    """Tokenize a batch of texts and count terms per group, weighted by per-source copy counts."""
    words, word_text_idx = tokenize_letters(batch["text"])
    dict_encoded = pa.concat_arrays(
        [words, pa.nulls(len(batch), pa.string())]
    ).dictionary_encode("encode")
    text_terms = np.sort(
        np.append(word_text_idx, np.arange(len(batch))) << 32
        | dict_encoded.indices.to_numpy()
    )
    starts, n_uses = find_runs(text_terms)
    term_ids = text_terms[starts] & 0xFFFFFFFF
    n_terms = np.bincount(text_terms[starts] >> 32)

    copies = batch["copies"].flatten()
    copy_text_idx = expand_runs(batch["copies"].value_lengths().to_numpy())[0]
    langs = batch["lang"].take(copy_text_idx)
    sources = copies.field("source")
    group_codes = [
        column.dictionary_encode().indices.to_numpy() for column in (langs, sources)
    ]
    _, first_idx, group_ids = np.unique(
        group_codes, axis=1, return_index=True, return_inverse=True
    )

    copy_idx, position = expand_runs(n_terms[copy_text_idx])
    text_term_idx = lengths_to_offsets(n_terms)[copy_text_idx][copy_idx] + position
    weights = copies.field("n").to_numpy()[copy_idx]
    keys = first_idx[group_ids.ravel()][copy_idx] << 32 | term_ids[text_term_idx]
    weighted_counts = pa.table(
        {"key": keys, "n_uses": weights * n_uses[text_term_idx], "n_docs": weights}
    )
    sums = weighted_counts.group_by("key", use_threads=False).aggregate(
        [("n_uses", "sum"), ("n_docs", "sum")]
    )
    group_idx, term_idx = np.divmod(sums["key"].to_numpy(), 2**32)
    key_cols = [
        langs.take(group_idx),
        sources.take(group_idx),
        dict_encoded.dictionary.take(term_idx),
    ]
    count_cols = [sums["n_uses_sum"], sums["n_docs_sum"]]
    return pa.table([*key_cols, *count_cols], [*_GROUP, "term", "n_uses", "n_docs"])


def _build_group_stats(
    term_counts: DataFrame,
    vocab_counts: DataFrame,
    vocabulary: DataFrame,
    config: AuditConfig,
) -> DataFrame:
    """Compute each group's totals, unseen-term probability (``unused``) and tiling parameters."""
    zero_counts = term_counts.filter(F.col("term").isNull()).select(
        *_GROUP, F.lit(0).alias("n_uses")
    )
    group_totals = (
        zero_counts.unionByName(vocab_counts.select(*_GROUP, "n_uses"))
        .groupBy(_GROUP)
        .agg(F.sum("n_uses").alias("group_total"))
    )
    lang_totals = group_totals.groupBy("lang").agg(
        F.sum("group_total").alias("lang_total"), F.count("*").alias("n_sources")
    )
    vocab_sizes = vocabulary.groupBy("lang").agg(F.count("*").alias("n_terms"))
    n_blocks = F.ceil(F.col("n_sources") / config.block_sources)
    n_cells = F.col("n_terms") * F.least("n_sources", F.lit(2 * config.block_sources))
    return (
        group_totals.join(
            lang_totals.join(vocab_sizes, "lang", "left").fillna(0), "lang"
        )
        .withColumn("unused", config.share(F.lit(0), F.col("group_total")))
        .withColumn("n_blocks", n_blocks)
        .withColumn("block", F.pmod(F.xxhash64("source"), n_blocks))
        .withColumn("n_slices", F.floor(n_cells / config.tile_cells) + 1)
    )


def _find_overrepresented_terms(
    term_probs: DataFrame, config: AuditConfig
) -> DataFrame:
    p, q = F.col("p"), F.col("q")
    return (
        term_probs.withColumn(
            "q", config.share(F.col("lang_uses"), F.col("lang_total"))
        )
        .filter(p > q)
        .select(*_GROUP, F.col("term"), _integer_divide((p - q) * (p - q), p + q))
        .toDF(*_GROUP, "item", "value")
    )


def _compute_pairwise_divergence(
    term_probs: DataFrame, groups: Pinned, config: AuditConfig
) -> DataFrame:
    """Compute the divergence of every source pair in a language by summing over tiles.

    A tile covers one vocabulary slice for two blocks of sources. This distributes a large language
    across many tasks and avoids a self-join on term.
    """

    def replicate_to_tiles(df: DataFrame, *columns: str | Column) -> DataFrame:
        replicated = df.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
        )
        block_pair = F.least("block", "other"), F.greatest("block", "other")
        return replicated.withColumns(dict(zip(_TILE[2:], block_pair))).select(
            *_TILE, "source", *columns
        )

    all_slices = F.explode(F.sequence(F.lit(0), F.col("n_slices") - 1))
    members = replicate_to_tiles(
        groups.rows.withColumn("slice", all_slices), "block", "unused", "n_terms"
    )
    sliced = term_probs.withColumn("slice", F.pmod(F.xxhash64("term"), "n_slices"))
    entries = replicate_to_tiles(sliced, "term", "p")
    # Both sides derive from the groups table, so re-alias columns to avoid ambiguous references.
    left, right = (
        side.toDF(*side.columns).groupBy(_TILE) for side in (members, entries)
    )
    partial_sums = left.cogroup(right).applyInArrow(_compute_tile_divergence, _SUMS)
    return partial_sums.groupBy(*_GROUP, "item").agg(F.sum("value").alias("value"))


def _compute_tile_divergence(members: pa.Table, entries: pa.Table) -> pa.Table:
    """Compute one tile's contribution to the pairwise divergence of its sources.

    The first slice adds a baseline that treats every term as unseen in both sources. Corrections
    are then applied only for terms that occur in at least one of them. A term that occurs in both
    is corrected once, under the lower-indexed source.
    """
    sources = members["source"].combine_chunks()
    unseen_probs = members["unused"].to_numpy()
    source_indices = pc.index_in(entries["source"], sources).to_numpy()
    terms = entries["term"].combine_chunks().dictionary_encode()
    term_probs = np.zeros((len(terms.dictionary), len(sources)), np.int64)
    term_probs[terms.indices.to_numpy(), source_indices] = entries["p"].to_numpy()

    baseline = _triangular_discrimination(unseen_probs[:, None], unseen_probs)
    corrections = np.zeros_like(baseline)
    for i in range(len(sources)):
        observed = term_probs[term_probs[:, i] > 0]
        actual = _triangular_discrimination(
            observed[:, [i]], np.where(observed > 0, observed, unseen_probs)
        )
        correction_mask = (observed == 0) | (np.arange(len(sources)) > i)
        corrections[i] = (actual - baseline[i]).sum(axis=0, where=correction_mask)

    tile = members.slice(0, 1).to_pylist()[0]
    blocks = members["block"].to_numpy()
    divergences = (
        corrections
        + corrections.T
        + baseline * (tile["n_terms"] if tile["slice"] == 0 else 0)
    )
    pairing_keys = (
        np.arange(len(sources)) if tile["low_block"] == tile["high_block"] else blocks
    )
    left_idx, right_idx = np.nonzero(pairing_keys[:, None] != pairing_keys)
    key_cols = [
        members["lang"].take(left_idx),
        sources.take(left_idx),
        sources.take(right_idx),
    ]
    return pa.table(
        [*key_cols, divergences[left_idx, right_idx]], [*_GROUP, "item", "value"]
    )


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _rank_values(scores: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(_GROUP).orderBy(F.desc("value"), "item")
    )
    return scores.select(
        *_GROUP, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise divergences and overrepresented terms for each source of each language."""
    return audit_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
