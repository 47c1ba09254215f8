"""Test q-gram fuzzy matching against an all-pairs comparison. All names are synthetic."""

import random
from itertools import combinations

import pytest

from metricloom.operators import spelling
from metricloom.operators.components import connected_components
from metricloom.operators.spelling import edit_distance_pairs, cluster_by_edit_distance
from tests.support import assert_same_rows, make_df

SCHEMA = "id int, name string, street string, city int"
LETTERS = "abя🦔\n"


def distance(source, target):
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def brute_force_fuzzy_pairs(rows, max_edits):
    for a, b in combinations((row for row in rows if None not in row), 2):
        if (
            a[3] == b[3]
            and (edits := distance(a[1], b[1]) + distance(a[2], b[2])) <= max_edits
        ):
            yield a[0], b[0], edits


def find_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for a, b, *_ in edges:
        low, high = sorted((roots[a], roots[b]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def make_misspelt_rows(n_rows):
    """Generate rows by randomly editing a few names and streets, ranging from empty to long."""
    rng = random.Random(n_rows)

    def add_typos(text):
        for _ in range(rng.randrange(3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos] + rng.choice(["", *LETTERS]) + text[pos + rng.randrange(2) :]
            )
        return text

    originals = [
        ["".join(rng.choices(LETTERS, k=n)) for _ in range(2)] for n in (0, 2, 7)
    ]
    return [
        (n, *map(add_typos, rng.choice(originals)), n % 5 // 4) for n in range(n_rows)
    ]


@pytest.mark.parametrize(
    ("max_edits", "short_list"), [(2, 999), (2, 4), (1, 6), (3, 999), (0, 9)]
)
def test_pairs_match_brute_force_for_any_posting_list_limit(
    spark, monkeypatch, max_edits, short_list
):
    monkeypatch.setattr(spelling, "SHORT_LIST", short_list)
    rows = make_misspelt_rows(240)
    pairs_df = edit_distance_pairs(
        make_df(spark, SCHEMA, rows), "id", ["name", "street"], max_edits, ["city"]
    )
    assert_same_rows(pairs_df, brute_force_fuzzy_pairs(rows, max_edits))


def test_clustering_counts_duplicates_as_edges_and_keeps_rows_with_nulls_as_singletons(
    spark,
):
    rows = make_misspelt_rows(80)
    rows += [(100 + n, *rows[7][1:]) for n in range(40)] + [
        (-1, None, "", 0),
        (-2, None, "", 0),
    ]
    edges = list(brute_force_fuzzy_pairs(rows, 2))
    roots = find_connected_components([row[0] for row in rows], edges)
    expected = [
        (
            n,
            root,
            list(roots.values()).count(root),
            sum(n in edge[:2] for edge in edges),
        )
        for n, root in roots.items()
    ]
    clusters_df = cluster_by_edit_distance(
        make_df(spark, SCHEMA, rows), "id", ["name", "street"], 2, ["city"]
    )
    assert_same_rows(clusters_df, expected)


def test_shared_name_does_not_cause_quadratic_comparisons(spark, monkeypatch):
    comparison_counts = []
    original_close_pairs = spelling._close_pairs

    def close_pairs_spy(postings_df, max_edits):
        counts_df = (
            postings_df.groupBy("list")
            .pivot("role", [-1, 0])
            .count()
            .toDF("list", "own", "other")
        )
        comparison_counts.append(
            counts_df.selectExpr("coalesce(sum(own * other), 0)").first()[0]
        )
        return original_close_pairs(postings_df, max_edits)

    monkeypatch.setattr(spelling, "_close_pairs", close_pairs_spy)
    rng = random.Random(1)
    shared_name = "The Very Long Name of a Chain " * 20
    streets = [f"Upper {rng.getrandbits(48):012x} Street 1" for _ in range(5000)]
    rows = [
        (n, shared_name, street, 0)
        for n, street in enumerate([*streets, "X" + streets[9][1:]])
    ]
    pairs_df = edit_distance_pairs(
        make_df(spark, SCHEMA, rows), "id", ["name", "street"], 2
    )
    assert pairs_df.collect() == [(9, 5000, 1)]
    assert sum(comparison_counts) < 40 * len(rows)


def test_connected_components_labels_chains_stars_and_cycles_with_smallest_node(spark):
    rng = random.Random(1)
    chain = rng.sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(100, 400)),
        (50, 51),
        (51, 50),
    ]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    result_df = connected_components(
        make_df(spark, "a int, b int", [*edges, (7, 7), (None, 7)]), "a", "b"
    )
    assert_same_rows(
        result_df, [(node, root) for node, root in roots.items() if node != root]
    )
