"""Tests that the audit over deduplicated texts and sparse tiles matches a brute-force count."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from metricloom.llm import divergence
from metricloom.llm.divergence import AuditConfig, audit_sources, deduplicate_texts
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import assert_same_rows, make_df

SCHEMA = "text string, lang string, source string"
WORDS = ["".join(letters) for letters in zip("aAbzéÉ🦔ж" * 9, "kLmnoPqrs" * 8)]


def brute_force(rows, config):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for text, lang, source in ([value or "" for value in row] for row in rows):
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        term_counts[lang][source].update(terms)
        doc_freqs[lang].update(set(terms))

    def compute_distribution(counts, vocab):
        total = sum(counts[term] + config.smoothing for term in vocab)
        return {
            t: 1 + config.scale * (counts[t] + config.smoothing) // total for t in vocab
        }

    def chi_square_term(p, q):
        return (p - q) ** 2 // (p + q)

    for lang, sources in term_counts.items():
        vocab = [term for term, n in doc_freqs[lang].items() if n >= config.min_docs]
        overall = compute_distribution(sum(sources.values(), Counter()), vocab)
        by_source = {
            source: compute_distribution(counts, vocab)
            for source, counts in sources.items()
        }
        for source, p in by_source.items():
            pairs = {
                s: sum(chi_square_term(p[t], q[t]) for t in vocab)
                for s, q in by_source.items()
                if s != source
            }
            source_terms = (term for term in vocab if sources[source][term])
            terms = {
                t: chi_square_term(p[t], overall[t])
                for t in source_terms
                if p[t] > overall[t]
            }
            for part, values, limit in (
                ("pair", pairs, None),
                ("term", terms, config.top_terms),
            ):
                ranked = sorted(
                    values.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )
                yield from (
                    (lang, source, part, *e, n) for n, e in enumerate(ranked[:limit], 1)
                )


@pytest.fixture(scope="module")
def rows():
    """Skewed rows: about a third share one text across all sources, and a third share one source."""
    rng, records = random.Random(1), []
    for _ in range(900):
        source = 0 if rng.random() < 1 / 3 else rng.randrange(1, 12)
        words = rng.choices(WORDS[source * 3 : source * 6 + 8], k=rng.randrange(12))
        text = (
            "ak, AK-zz 1x1" if rng.random() < 1 / 3 else rng.choice(" ,\n7").join(words)
        )
        records.append((text, rng.choice(["en", "en", "de"]), f"s{source}"))
    return records


@pytest.mark.parametrize(
    "audit",
    [
        AuditConfig(),
        AuditConfig(
            min_docs=3, smoothing=1, scale=5000, block_sources=2, tile_cells=50
        ),
    ],
)
def test_matches_brute_force_regardless_of_tiling(spark, rows, audit):
    assert_same_rows(
        audit_sources(make_df(spark, SCHEMA, rows), audit), brute_force(rows, audit)
    )


@pytest.mark.parametrize("n_words", [1, 2**19])
def test_deduplication_preserves_per_source_counts(spark, rows, monkeypatch, n_words):
    monkeypatch.setattr(divergence, "_BITMAP_WORDS", n_words)
    deduplicated = deduplicate_texts(make_df(spark, SCHEMA, rows)).collect()
    assert len(deduplicated) == len({row[:2] for row in rows})
    actual = {
        (r.text, r.lang, source): n for r in deduplicated for source, n in r.copies
    }
    assert actual == Counter(rows)


def test_handles_nulls_long_texts_ties_and_sources_without_terms(spark):
    edge_cases = [(text, lang, None) for text in EDGE_CASE_TEXTS for lang in (None, "")]
    edge_cases += [
        ("ж z é 🦔 ￿", None, name) for name in ("twin", "Twin", "twin", "Twin")
    ]
    edge_cases += [
        (None, None, "mute"),
        ("12", "xx", "mute"),
        ("rare", "xx", "b"),
        ("a", "lone", "b"),
    ]
    config = AuditConfig(min_docs=2)
    actual = audit_sources(
        with_clashing_columns(make_df(spark, SCHEMA, edge_cases)), config
    ).collect()
    assert_same_rows(actual, brute_force(edge_cases, config))
    assert ("", "twin", "pair", "Twin", 0, 3) in actual
    assert ("xx", "b", "pair", "mute", 0, 1) in actual


def test_empty_input_returns_no_rows(spark):
    assert audit_sources(make_df(spark, SCHEMA, [])).isEmpty()


def test_shares_are_exact_for_counts_in_the_trillions(spark):
    term_count = 10**13 + 1
    total = 3 * 10**13 + 11
    n_terms = 10**8
    counts_df = make_df(
        spark, "n long, total long, n_terms long", [(term_count, total, n_terms)]
    )
    (share,) = counts_df.select(AuditConfig().share(F.col("n"), F.col("total"))).first()
    assert share == 1 + 10**9 * (term_count + 2) // (total + 2 * n_terms)
