"""Tests that the Jaccard join finds the same connected components as an all-pairs comparison."""

import random
import re
from itertools import combinations, count

import pyarrow as pa
import pytest

from metricloom.llm import frames, near_duplicates
from metricloom.llm.near_duplicates import (
    SegmentIndex,
    SimilarityConfig,
    TaskLimits,
    drop_near_duplicates,
    find_duplicate_groups,
    find_connected_components,
    summarize_shingle_sets,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    make_random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df


def brute_force(texts, similarity=SimilarityConfig()):
    n, shingle_sets = similarity.n_words, []
    for text in texts:
        words = re.findall(rb"\S+", (text or "").encode().lower())
        starts = range(max(len(words) - n + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + n]) for start in starts})
    labels = list(range(len(shingle_sets)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (
            labels[i] != labels[j]
            and a
            and 100 * len(a & b) >= similarity.percent * len(a | b)
        ):
            low, high = sorted([labels[i], labels[j]])
            labels = [low if label == high else label for label in labels]
    return [(i, len(shingle_sets[i]), labels[i]) for i in range(len(shingle_sets))]


def mutate_text(rng, text, edit_rate):
    words = text.split()
    for _ in range(round(edit_rate * len(words))):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = make_random_text(
            rng, rng.randrange(2)
        ).split()
    return " ".join(words[: round(len(words) * rng.choice([1, 1, 0.9, 0.77]))])


def make_near_duplicate_clusters(rng, strength):
    """Generate near-threshold clusters of varied length, a large cluster and texts sharing a passage."""
    texts, passage = [], make_random_text(rng, 40)
    for n_words, n_copies in [
        *((n, 5) for n in (3, 6, 9, 13, 20, 21, 36, 40, 68, 140)),
        (70, 120),
    ]:
        original = make_random_text(rng, n_words)
        texts += [
            mutate_text(rng, original, strength * rng.random()) for _ in range(n_copies)
        ]
    texts += [
        f"{make_random_text(rng, rng.randrange(40))} {passage}" for _ in range(80)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("similarity", "sizes"),
    [
        (SimilarityConfig(), TaskLimits()),
        (SimilarityConfig(), TaskLimits(bucket_postings=500, tile_texts=8)),
        (SimilarityConfig(n_words=1, percent=60), TaskLimits(tile_texts=2)),
        (SimilarityConfig(n_words=2, percent=90), TaskLimits(tile_texts=16)),
        (SimilarityConfig(), TaskLimits(tile_texts=5, bundle_bytes=4000)),
    ],
)
def test_matches_brute_force_on_clusters_near_threshold(spark, similarity, sizes):
    strength = (100 - similarity.percent) / similarity.n_words / 80
    texts = make_near_duplicate_clusters(random.Random(sizes.tile_texts), strength)
    groups_df = find_duplicate_groups(documents(spark, texts), similarity, sizes)
    assert_same_rows(groups_df, brute_force(texts, similarity))


def test_matches_brute_force_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_IDS", 0)
    texts = make_near_duplicate_clusters(random.Random(7), strength=0.06)
    texts += texts[:1] * 100
    groups_df = find_duplicate_groups(
        documents(spark, texts), sizes=TaskLimits(2000, tile_texts=8)
    )
    assert_same_rows(groups_df, brute_force(texts))


def test_links_pairs_at_exact_threshold_across_size_bands(spark):
    texts = []
    for size in range(4, 200, 4):
        for name, overlap in (("at", 3 * size // 4), ("below", 3 * size // 4 - 1)):
            words = [f"{name}{size}-{n}" for n in range(size + 4)]
            texts += [" ".join(words), " ".join(words[: overlap + 4])]
    expected = brute_force(texts)
    assert len({label for _, _, label in expected}) == 3 * len(texts) // 4
    groups_df = find_duplicate_groups(
        documents(spark, texts), sizes=TaskLimits(tile_texts=1)
    )
    assert_same_rows(groups_df, expected)


def test_links_shingle_sets_that_hash_to_one_segment(spark):
    similarity = SimilarityConfig(n_words=1)
    candidates = (f"w{n}" for n in count())
    low_hash_words = (
        word
        for word in candidates
        if similarity.sets(pa.array([word])).hashes[0] < 2**58
    )
    words = [next(low_hash_words) for _ in range(8)]
    groups_df = find_duplicate_groups(
        documents(spark, [" ".join(words), " ".join(words[:6])]), similarity
    )
    assert_same_rows(groups_df, [(0, 8, 0), (1, 6, 0)])


def test_second_probes_prune_candidates_caused_by_shared_passage(spark):
    rng = random.Random(3)
    similarity = SimilarityConfig()
    passage = make_random_text(rng, 270)
    texts_df = documents(
        spark, [f"{make_random_text(rng, 230)} {passage}" for _ in range(60)]
    ).toDF("id", "text")
    index = SegmentIndex.plan(texts_df, similarity, 2**20)
    summaries = summarize_shingle_sets(texts_df, similarity)
    assert index.screen(texts_df, summaries).count() == 60
    assert index.canopies(texts_df, summaries).isEmpty()


def test_verifies_large_near_duplicate_cluster_with_linear_work(spark, monkeypatch):
    row_counts = []
    original_links = near_duplicates._links

    def links_spy(tasks_df, *args):
        row_counts.append(tasks_df.count())
        return original_links(tasks_df, *args)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    base_text = make_random_text(random.Random(4), 100)
    docs_df = documents(spark, [f"{base_text} own{n}" for n in range(3000)])
    groups_df = find_duplicate_groups(
        docs_df, sizes=TaskLimits(bucket_postings=20_000, tile_texts=50)
    )
    assert groups_df.select("component_id").distinct().collect() == [(0,)]
    assert sum(row_counts) <= 2.1 * 3000


def make_templated_texts(rng, n_texts, n_changed):
    """Generate texts from one 200-word template, each with unique words at random positions."""
    template = make_random_text(rng, 200).split()
    texts = []
    for page in range(n_texts):
        replacements = {
            pos: f"own{page}x{pos}" for pos in rng.sample(range(200), n_changed)
        }
        texts.append(
            " ".join(replacements.get(pos, word) for pos, word in enumerate(template))
        )
    return texts


@pytest.fixture
def packed_texts(monkeypatch):
    """Record how many texts each second pass sends to its comparison tasks."""
    text_counts = []
    original_bundle_links = near_duplicates.bundle_links

    def bundle_links_spy(tasks_df, *args):
        text_counts.append(tasks_df.selectExpr("sum(size(components))").first()[0] or 0)
        return original_bundle_links(tasks_df, *args)

    monkeypatch.setattr(near_duplicates, "bundle_links", bundle_links_spy)
    return text_counts


def test_near_misses_across_tiles_have_bounded_shuffle_and_keep_all_links(
    spark, packed_texts
):
    texts = make_templated_texts(random.Random(6), 500, n_changed=4)
    expected = brute_force(texts)
    assert 20 < len({label for _, _, label in expected}) < 480
    groups_df = find_duplicate_groups(
        documents(spark, texts), sizes=TaskLimits(tile_texts=32)
    )
    assert_same_rows(groups_df, expected)
    assert 0 < sum(packed_texts) <= 4 * len(texts)


def test_texts_with_many_unique_shingles_are_compared_only_to_those_with_fewer(
    spark, packed_texts
):
    template = make_random_text(random.Random(8), 160)
    texts = [
        template + "".join(f" own{page}x{n}" for n in range(28)) for page in range(600)
    ]
    limits = TaskLimits(tile_texts=16, bundle_bytes=1)
    groups_df = find_duplicate_groups(documents(spark, texts), sizes=limits)
    assert groups_df.filter("doc_id != component_id").isEmpty() and packed_texts == [0]

    groups_df = find_duplicate_groups(
        documents(spark, [*texts, template]), sizes=limits
    )
    assert groups_df.select("component_id").distinct().collect() == [(0,)]
    assert sum(packed_texts) <= 1.2 * len(texts)


def test_keeps_edge_case_rows_and_drops_duplicates(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "", "ONE\n", LONG_TEXT.upper()]),
        (3, "one"),
        (5, "Ё"),
    ]
    docs_df = make_df(
        spark, "doc_id long, text string", [*rows, (None, "one"), (None, "one")]
    )
    deduplicated_df = drop_near_duplicates(with_clashing_columns(docs_df))
    assert_same_rows(
        deduplicated_df.select("doc_id"), zip([0, 1, 2, 3, 5, 6, 7, 8, None, None])
    )
    assert_extra_columns_preserved(deduplicated_df)


def test_labels_chain_and_star_components_with_min_id(spark):
    chain = random.Random(5).sample(range(-20, 20), 40)
    edges = [*zip(chain, chain[1:]), *((500, n) for n in range(100, 200)), (7000, 7000)]
    expected = [(n, -20) for n in range(-19, 20)] + [
        (n, 100) for n in [*range(101, 200), 500]
    ]
    assert_same_rows(
        find_connected_components(make_df(spark, "a long, b long", edges)), expected
    )
