"""Tests for the corpus queries and pipeline on sample, edge-case and empty tables."""

import html
import re
import struct
from collections import Counter
from functools import partial
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

import corpus_pipeline
from metricloom.llm import sql
from metricloom.llm.boilerplate import documents_without_boilerplate
from metricloom.llm.byte_pairs import byte_pair_round_trip
from metricloom.llm.divergence import source_divergence
from metricloom.llm.hamming import nearest_sign_codes
from metricloom.llm.main_text import page_main_texts
from metricloom.llm.mixing import TARGET_WEIGHTS, mixture_rates
from metricloom.llm.near_duplicates import near_duplicate_groups
from metricloom.llm.neighbours import nearest_embeddings
from metricloom.llm.sharding import document_shards
from metricloom.llm.token_counts import document_token_counts
from metricloom.llm.toxicity import document_toxicity
from metricloom.llm.word_pairs import word_pair_round_trip
from metricloom.sources.reports import run_concurrently
from metricloom.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns
from tests.llm.test_byte_pairs import REFERENCE_ENCODING
from tests.llm.test_near_duplicates import brute_force
from tests.llm.test_token_counts import REFERENCE_TOKENIZER
from tests.llm.test_word_pairs import library_decoding, encode_with_reference
from tests.support import assert_same_rows, check_query, select

TEXTS_SQL = "SELECT doc_id, coalesce(text, '') FROM documents"


@pytest.fixture
def folders(sample_dir, odd_corpus, empty_corpus):
    return sample_dir, odd_corpus, empty_corpus


@pytest.fixture
def results(spark, folders):
    """Provide a function that runs a query on each folder and returns (folder, rows) pairs."""

    def run_query(query):
        tasks = (
            partial(lambda path: query(spark, path).collect(), folder)
            for folder in folders
        )
        return list(zip(folders, run_concurrently(spark, *tasks)))

    return run_query


@pytest.mark.parametrize(
    "query",
    [
        nearest_sign_codes,
        documents_without_boilerplate,
        near_duplicate_groups,
        source_divergence,
    ],
)
def test_query_matches_reference_sql(spark, folders, query):
    check_query(spark, query, getattr(sql, query.__name__.upper()), *folders)


def test_document_toxicity(results, sample_dir):
    for folder, rows in results(document_toxicity):
        assert_same_rows(
            [row[:1] for row in rows], select(folder, "SELECT doc_id FROM documents")
        )
        labels = dict(
            select(folder, "SELECT doc_id, toxic FROM labels WHERE toxic NOTNULL")
        )
        misclassified = [
            row for row in rows if row.is_toxic != labels.get(row.doc_id, row.is_toxic)
        ]
        assert not any(row.is_toxic for row in misclassified)
        if folder == sample_dir:
            assert len(misclassified) <= 0.1 * sum(labels.values())


def test_document_shards(results):
    for folder, rows in results(document_shards):
        docs = [(doc_id, text.encode()) for doc_id, text in select(folder, TEXTS_SQL)]
        digests = [
            (doc_id, len(text) + 1, crc32(text), "rows") for doc_id, text in docs
        ]
        assert_same_rows([r[:4] for r in rows], digests)
        assert_same_rows(
            [r[4:] for r in rows], [(i % 8, i // 8, None) for i in range(len(docs))]
        )


def test_byte_pair_round_trip(results):
    def compute_digests(doc_id, text):
        ids = REFERENCE_ENCODING.encode_ordinary(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            doc_id,
            len(ids),
            sha256(packed).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    for folder, rows in results(byte_pair_round_trip):
        assert_same_rows(
            rows, [compute_digests(*row) for row in select(folder, TEXTS_SQL)]
        )


def test_word_pair_round_trip(results):
    def compute_digests(doc_id, text):
        ids = encode_with_reference(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        decoded = library_decoding(ids).encode()
        return doc_id, len(ids), sha256(packed).hexdigest(), sha256(decoded).hexdigest()

    for folder, rows in results(word_pair_round_trip):
        assert_same_rows(
            rows, [compute_digests(*row) for row in select(folder, TEXTS_SQL)]
        )


def test_document_token_counts(results):
    for folder, rows in results(document_token_counts):
        counts = [
            (doc_id, len(text.encode()), len(REFERENCE_TOKENIZER.encode(text)))
            for doc_id, text in select(folder, TEXTS_SQL)
        ]
        assert_same_rows(rows, [(*row, row[-1] > 4096) for row in counts])


def test_nearest_embeddings(results):
    for folder, rows in results(nearest_embeddings):
        valid_vectors_sql = "SELECT DISTINCT vec_id, embedding FROM embeddings WHERE vec_id < 1000 ORDER BY 1"
        vectors = np.array([vector for _, vector in select(folder, valid_vectors_sql)])
        query_ids = range(0, len(vectors), 100)
        distances = {i: np.linalg.norm(vectors - vectors[i], axis=1) for i in query_ids}
        assert sorted(row[:2] for row in rows) == [
            (i, rank) for i in query_ids for rank in range(1, 11)
        ]
        assert all(row.score == distances[row.query_id][row.vec_id] for row in rows)
        true_positives = [
            row for row in rows if row.vec_id in distances[row.query_id].argsort()[1:11]
        ]
        assert len(true_positives) >= 0.9 * len(rows)


def test_mixture_rates(results, sample_dir):
    for folder, rows in results(mixture_rates):
        assert len(rows) == len(select(folder, TEXTS_SQL))
        assert all(0 <= row.rate and abs(row.n_copies - row.rate) < 1 for row in rows)
        counts = [
            (doc_id, len(REFERENCE_ENCODING.encode_ordinary(text)))
            for doc_id, text in select(folder, TEXTS_SQL)
        ]
        assert_same_rows([(row.doc_id, row.n_tokens) for row in rows], counts)
        # One edge-case text has most of that corpus's tokens, so its target weights are unreachable.
        if folder == sample_dir:
            total_tokens = sum(row.n_tokens for row in rows)
            for domain, weight in TARGET_WEIGHTS.items():
                domain_tokens = sum(
                    row.rate * row.n_tokens * row.posteriors[domain] for row in rows
                )
                assert domain_tokens == pytest.approx(
                    weight * total_tokens, abs=1e-4 * total_tokens
                )


def test_page_main_texts(results):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (re.sub("<[^>]*>", " ", block) for block in inner_html.split("<p>"))
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    for folder, rows in results(page_main_texts):
        assert_same_rows(
            [r[:2] for r in rows], select(folder, "SELECT page_id, url FROM pages")
        )
        assert all(row.n_chars == len(row.text) for row in rows)
        pages = select(folder, "SELECT page_id, html FROM pages WHERE url NOTNULL")
        actual = [(row.page_id, row.text) for row in rows if row.url]
        assert_same_rows(
            actual, [(page_id, extract_article_text(page)) for page_id, page in pages]
        )


def test_each_pipeline_stage_processes_previous_stage_output(spark, sample_dir):
    stage_dfs = [
        with_clashing_columns(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, non_toxic, stripped, deduplicated, mixed = (
        sorted(df.select("doc_id", "text").collect()) for df in stage_dfs[:-1]
    )

    labels = dict(select(sample_dir, "SELECT doc_id, toxic FROM labels"))
    retained_counts = Counter(labels.get(row.doc_id) for row in non_toxic)
    label_counts = Counter(labels.values())
    assert (
        set(non_toxic) < set(raw)
        and retained_counts[0] >= 0.99 * label_counts[0]
        and retained_counts[1] <= 0.1 * label_counts[1]
    )

    assert [row.doc_id for row in stripped] == [
        row.doc_id for row in non_toxic
    ] and stripped != non_toxic
    assert stage_dfs[2].filter("n_chars != length(text)").isEmpty()

    groups = brute_force([row.text for row in stripped])
    assert (
        deduplicated
        == [stripped[i] for i, _, first_index in groups if i == first_index]
        != stripped
    )
    assert set(mixed) < set(deduplicated) and len(mixed) > len(set(mixed))
    encoded = sorted(stage_dfs[-1].select("doc_id", "token_ids").collect())
    assert encoded == [
        (doc_id, REFERENCE_ENCODING.encode_ordinary(text)) for doc_id, text in mixed
    ]


def test_pipeline_handles_edge_case_and_empty_tables(
    spark, odd_corpus, empty_corpus, tmp_path
):
    edge_case_df, empty_df = run_concurrently(
        spark,
        lambda: corpus_pipeline.run(spark, odd_corpus, str(tmp_path), weights={}),
        lambda: corpus_pipeline.run(spark, empty_corpus),
    )
    assert {path.name for path in tmp_path.iterdir()} == set(
        dict(corpus_pipeline.STAGES)
    )
    assert edge_case_df.dtypes == empty_df.dtypes and empty_df.isEmpty()
    assert (
        edge_case_df.filter("n_tokens = size(token_ids)").count()
        == edge_case_df.count()
        > 100
    )

    def read_edge_case_rows(stage):
        df = spark.read.parquet(str(tmp_path / stage))
        return df.filter("doc_id >= 1000 OR doc_id IS NULL").collect()

    texts = dict(enumerate(EDGE_CASE_TEXTS, 1000)) | {None: None}
    for stage in ("toxicity", "line_dedup"):
        assert_same_rows([row[:2] for row in read_edge_case_rows(stage)], texts.items())
    del texts[1000 + EDGE_CASE_TEXTS.index("one") + 1]
    # Without weights, domain proportions are unchanged, so mixing emits each row exactly once.
    for stage in ("jaccard_join", "mixing"):
        assert_same_rows([row[:2] for row in read_edge_case_rows(stage)], texts.items())
    assert edge_case_df.count() == edge_case_df.select("doc_id").distinct().count()
    encoded = {
        row.doc_id: row.token_ids for row in read_edge_case_rows("byte_pair_encoding")
    }
    assert encoded == {
        doc_id: REFERENCE_ENCODING.encode_ordinary(text or "")
        for doc_id, text in texts.items()
    }


def test_mixing_preserves_language_without_target_weight(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet").replace(
        "es", "it", "lang"
    )
    mixed_df = corpus_pipeline.mix_domains(spark, docs_df, sample_dir)
    count_before, count_after = (
        df.filter("lang = 'it'").count() for df in (docs_df, mixed_df)
    )
    assert count_after == pytest.approx(count_before, rel=0.2)
