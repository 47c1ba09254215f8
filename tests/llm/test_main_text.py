"""Tests for HTML parsing, boosted trees and decoding on synthetic pages."""

import random

import numpy as np
import pytest

from metricloom.llm.dom import Forest, parse_html
from metricloom.llm.main_text import (
    decode,
    extract_main_text,
    fit_boosted_trees,
    fit_extractor,
    extract_main_text_batch,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_one_pass,
    make_random_text,
    with_clashing_columns,
)
from tests.support import make_df

LAYOUTS = {
    "tags": """<header>{line}<nav>{menu}</nav></header><div id="cookieNotice"><p>{line}</div>
        <main><article><header><h1>{title}</h1></header>{body}<div class="ad">{line}</div>
        <section class="comments"><article><p>{remark}</article></section></article></main>
        <aside><p>{line}</aside><form><label>{line}</label></form><footer>{line}</footer>""",
    "classes": """<div class="menu">{menu}</div><div class="content has-sidebar">
        <div class="post"><h1>{title}</h1><div class="post-content">{body}</div></div>
        <div class="sidebar"><p>{line}</div><div id="comments"><p>{remark}</div></div>
        <div class="site-footer">{line}</div>""",
    "bare": """<div>{menu}</div><div>{line}</div><div><div><h1>{title}</h1>{body}</div></div>
        <div>{menu}</div><div>{line}</div>""",
}
EDGE_CASE_LAYOUTS = {
    "headline before the article": """<nav>{menu}</nav>
        <main><h1>{title}</h1><article>{body}</article></main><footer>{line}</footer>""",
    "headline beside the content": """<div class="nav">{menu}</div>
        <div><h1>{title}</h1><div class="content">{body}</div></div><footer>{line}</footer>""",
    "teasers": """<nav>{menu}</nav><div id="content"><h1>{title}</h1>{body}</div><section>
        <article><h2><a href=/>{line}</a></h2><p>{line}</article></section>""",
    "site name as h1": """<div id="header"><h1><a href=/>{line}</a></h1>{menu}</div><div id="main">
        <div class="post"><h2>{title}</h2>{body}</div><ol class="commentlist"><li>{remark}</ol>""",
    "compound names": """<article><h1>{title}</h1><div class="adslot">{line}</div>{body}
        <div class="relatedposts">{menu}</div><div id="commentform">{remark}</div></article>""",
    "topic names": """<nav>{menu}</nav><article class="post tag-social category-cookies">
        <h1>{title}</h1><div class="share-enabled">{body}</div></article><footer>{line}</footer>""",
    "wrapped paragraphs": """<div>{menu}</div><div><h1>{title}</h1>{wrapped_body}</div>
        <div>{menu}<p>{line}</div>""",
    "long thread": """<nav>{menu}</nav><article><h1>{title}</h1>{body}</article><div>
        <div><p>{remark}<p>{remark}</div><div><p>{remark}<p>{remark}</div><p>{remark}</div>""",
    "inline advert": """<nav>{menu}</nav><article><h1>{title}</h1><span class="ad">{line}</span>
        {body}</article><div role="contentinfo">{line}</div>""",
    "table": """<table><tr><td>{menu}<p>{line}<td><h1>{title}</h1>{body}<tr><td>{line}</table>""",
}
# Article fragments whose tags, ids or classes would normally indicate boilerplate.
MISLEADING_PARTS = [
    ('<section id="social-history"><h2>{0}</h2><p>{1}</p></section>', "{0}\n\n{1}"),
    ('<h2 id="related-work">{0}</h2>', "{0}"),
    ("<section><header><h2>{0}</h2></header><p>{1}</p></section>", "{0}\n\n{1}"),
    (
        '<table><tr class="header"><th>{0}</th></tr><tr><td>{1}</td></tr></table>',
        "{0}\n\n{1}",
    ),
    (
        '<pre><code>{1} <span class="hljs-comment"># {0}</span></code></pre>',
        "{1} # {0}",
    ),
    ('<p>{0} <span class="share-price">$12</span> {1}</p>', "{0} $12 {1}"),
]


def make_page(rng, layout):
    def make_sentences(n):
        return " ".join(
            f"{make_random_text(rng, rng.randrange(4, 12))}." for _ in range(n)
        )

    title = make_random_text(rng, rng.randrange(2, 8))
    blocks = [make_sentences(rng.randrange(1, 7)) for _ in range(rng.randrange(2, 8))]
    links = (
        f'<li><a href="/">{make_random_text(rng, 1)}</a>'
        for _ in range(rng.randrange(3, 9))
    )
    html = (LAYOUTS | EDGE_CASE_LAYOUTS)[layout].format(
        title=title,
        body="".join(f"<p>{block}" for block in blocks),
        wrapped_body="".join(f"<div><p>{block}</div>" for block in blocks),
        menu=f"<ul>{''.join(links)}</ul>",
        line=make_sentences(1),
        remark=make_sentences(4),
    )
    return html, "\n\n".join([title, *blocks])


def make_pages(spark, layouts, pages_per_layout=150):
    rng = random.Random(1)
    rows = [
        make_page(rng, layout) for layout in layouts for _ in range(pages_per_layout)
    ]
    return make_df(spark, "html string, known string", rows)


def compute_extraction_accuracy(model, layout):
    rng = random.Random(2)
    pages, expected = zip(*(make_page(rng, layout) for _ in range(100)))
    return np.mean(np.array(extract_main_text_batch(list(pages), model)) == expected)


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(make_pages(spark, ["tags", "classes"]))


@pytest.fixture(scope="module")
def sample_model(spark, sample_dir):
    return fit_extractor(spark.read.parquet(f"{sample_dir}/pages.parquet"))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p> a \n<b>b</b>c&amp;&#233;&lt;i&gt;<br>d<p>e", ["a bc&é<i> d", "e"]),
        ('<title>t</title><script>"</p>"</script><style>p{}</style><!-- c -->x', ["x"]),
        ("<div>a<p>b</p>c<hr>d</div></span></div>e", ["a", "b", "c", "d", "e"]),
        (
            '<p hidden>a<p>b<span style="display: none">c</span><button>d</button>e',
            ["be"],
        ),
        ("<table><tr><td>a<td>b<tr><td><b>c</table>d</b>", ["a", "b", "c", "d"]),
        ("<b><p>a</b>b</p><![if x]><a href", ["ab"]),
        (
            f"a<![ b>c<![unknown]>&#{'9' * 5000};&#0000000065;<!-- cut > off",
            ["ac\ufffdA"],
        ),
    ],
    ids=[
        "inline",
        "no text",
        "loose text",
        "hidden",
        "table",
        "truncated",
        "declarations",
    ],
)
def test_parses_malformed_html_into_blocks(html, blocks):
    assert [node.text for node in parse_html(html) if node.text] == blocks


def test_parser_handles_fuzzed_markup():
    rng = random.Random(0)
    fragments = """< > </ <! <![ <? ]]> -- " ' = p div a li td table script / &# 1 ; class ad""".split()
    for _ in range(5000):
        nodes = parse_html("".join(rng.choices([*fragments, " ", "\0"], k=25)))
        assert all(node.parent < index for index, node in enumerate(nodes))


def test_extracts_article_from_page_wrapped_in_form(model):
    html, text = make_page(random.Random(5), "bare")
    assert extract_main_text_batch([f"<form>{html}</form>"], model).to_pylist() == [
        text
    ]


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).uniform(size=(5, 6000)).astype(np.float32)
    labels = (features[0] > 0.3) ^ (features[3] > 0.7)
    trees = fit_boosted_trees(features[:, :4000], labels[:4000])
    assert np.mean((trees.margins(features[:, 4000:]) > 0) == labels[4000:]) > 0.95


def test_decode_matches_recursive_reference_without_orphan_or_empty_nodes():
    forest = Forest(["<div><p>a<p>b<p></div><ul><li>c</ul>d"])
    rng = np.random.default_rng(1)
    nodes = range(len(forest.parent))
    children = [[n for n in nodes[1:] if forest.parent[n] == node] for node in nodes]

    def gain(node):
        best = (
            0 if forest.chars[node] else max(map(gain, children[node]), default=-np.inf)
        )
        return margins[node] + min(best, 0)

    def select_nodes(node):
        selected = [
            n
            for n in children[node]
            if gain(n) > 0 or n == max(children[node], key=gain)
        ]
        return {node}.union(*map(select_nodes, selected))

    # Use integer margins to produce many ties.
    for margins in rng.integers(-2, 4, (300, len(nodes))).astype(float):
        selected = set(np.flatnonzero(decode(forest, margins)))
        assert selected == (select_nodes(0) if gain(0) > 0 else set())
        assert all(forest.parent[n] in selected for n in selected)
        assert all(
            forest.chars[n] or selected.intersection(children[n]) for n in selected
        )


@pytest.mark.parametrize(
    ("layout", "least"), [("tags", 1), ("classes", 1), ("bare", 0.9)]
)
def test_held_out_accuracy_with_and_without_semantic_markup(model, layout, least):
    assert compute_extraction_accuracy(model, layout) >= least


def test_sample_model_generalizes_to_complex_layouts(sample_model):
    layouts = ["tags", "classes", "long thread", "teasers", "wrapped paragraphs"]
    accuracies = {
        layout: compute_extraction_accuracy(sample_model, layout) for layout in layouts
    }
    assert min(accuracies.values()) >= 0.95, accuracies


def test_held_out_accuracy_with_misleading_markup(model):
    accuracies = {
        layout: compute_extraction_accuracy(model, layout)
        for layout in EDGE_CASE_LAYOUTS
    }
    assert min(accuracies.values()) >= 0.95, accuracies


@pytest.mark.parametrize(("part", "text"), MISLEADING_PARTS)
def test_preserves_article_content_with_boilerplate_like_markup(
    sample_model, part, text
):
    rng = random.Random(3)
    template = f"""<nav><a href=/>Home</a></nav><article><h1>{{2}}</h1><p>{{3}}</p>{part}<p>{{4}}</p>
        </article><div class="social"><a href=/>Share</a></div><footer>{{2}}</footer>"""
    template_args = [
        [make_random_text(rng, n) for n in (3, 30, 5, 40, 20)] for _ in range(20)
    ]
    actual = extract_main_text_batch(
        [template.format(*args) for args in template_args], sample_model
    ).to_pylist()
    assert actual == [
        "\n\n".join(["{2}", "{3}", text, "{4}"]).format(*args) for args in template_args
    ]


def test_fits_extractor_on_ground_truth_text(spark):
    titles_df = make_pages(spark, ["bare"]).selectExpr(
        "html", "split(known, '\n')[0] AS title"
    )
    html, text = make_page(random.Random(3), "bare")
    actual = extract_main_text_batch(
        [html], fit_extractor(titles_df, known_text="title")
    )
    assert actual.to_pylist() == text.split("\n")[:1]


def test_handles_null_empty_large_deeply_nested_and_duplicate_pages(spark, model):
    html, text = make_page(random.Random(4), "tags")
    block = text.split("\n\n")[-1]
    rows = [
        (None, ""),
        ("", ""),
        ("<nav><a href=/>Home</a></nav>", ""),
        *[(html, text)] * 2,
        (html.replace(block, "<p>".join([block] * 5000)), text + f"\n\n{block}" * 4999),
        ("<div>" * 3000 + html, text),
    ]
    pages_df = with_clashing_columns(make_df(spark, "html string, known string", rows))
    result_df = extract_main_text(pages_df, model)
    assert result_df.filter("text = known AND n_chars = length(known)").count() == len(
        rows
    )
    assert_extra_columns_preserved(result_df)
    assert_one_pass(result_df)
