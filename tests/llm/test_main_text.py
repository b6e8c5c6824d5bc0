"""Tests for HTML block parsing, the CRF (against brute force) and main text extraction on held-out synthetic pages."""

import html
import random
import re
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, FAST_SETTINGS, generate_prose, vocabulary
from touchline.llm.block_features import FEATURE_BITS, describe
from touchline.llm.chain_crf import ChainCRFModel, LabelledSequences, fit_chain_crf
from touchline.llm.main_text import (
    align_blocks,
    extract_main_text,
    fit_extractor,
    label_by_markup,
    sample_pages,
)

WORDS = vocabulary(3)
HTML_FRAGMENTS = [
    *'< > </ <p> </p> <li> <h1> </h2> <nav> </nav> <!-- = " & x <svg> <label>'.split(),
    "<a href>",
    " ",
]


def site_page(seed, paragraphs=None):
    """Return the HTML and main text of a random page with no semantic container tags, classes or ids."""
    rng = random.Random(seed)

    def generate_texts(count, min_words, max_words):
        return [
            " ".join(
                generate_prose(rng, WORDS, rng.randint(min_words, max_words)).split()
            )
            for _ in range(count)
        ]

    title, *body = [
        *generate_texts(1, 2, 8),
        *generate_texts(1, 60, 90),
        *generate_texts(paragraphs or rng.randint(2, 9), 1, 70),
    ]
    menu = "".join(f'<li><a href="/">{text}</a>' for text in generate_texts(4, 1, 2))
    comments = "".join(
        f"<div><h4>{text[:8]}</h4><p>{text}</div>"
        for text in generate_texts(rng.randint(0, 4), 5, 60)
    )
    article = f"<h1>{title}</h1><p>{'<p>'.join(body)}"
    page = f"<ul>{menu}</ul><div><div>{article}</div><div>{comments}</div></div><div>{generate_texts(1, 3, 20)[0]}</div>"
    return page, "\n\n".join([title, *body])


def make_pages_df(spark, rows):
    return spark.createDataFrame(rows, "html string, text string").repartition(3)


def make_random_crf(seed, length):
    rng = np.random.default_rng(seed)
    model = ChainCRFModel(
        rng.normal(size=4),
        rng.normal(size=(3, 2, 2)) * np.array([0, 2, 2])[:, None, None],
    )
    links = np.append(0, rng.integers(3, size=length - 1))
    patterns = rng.integers(2, size=(5, 4)).astype(float)
    return model, LabelledSequences(
        patterns, rng.integers(5, size=length), links, rng.integers(2, size=length)
    )


def score_label_sequence(model, sequences, labels):
    emission_score = (sequences.patterns @ model.weights)[sequences.rows] @ labels
    return (
        emission_score
        + model.transitions[sequences.links, [0, *labels[:-1]], labels].sum()
    )


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, None),
        (None, "lost"),
        ("<p>a", None),
        ("<p>a<p>b", "b\n\na"),
    ]
    return fit_extractor(
        make_pages_df(spark, [*map(site_page, range(60)), site_page(0), *invalid_rows])
    )


@pytest.mark.parametrize(
    "source, blocks",
    [
        (
            "<p>One <b>bo</b>ld\n\tword.<p>Two<br>lines</P>tail",
            ["One bold word.", "Two lines", "tail"],
        ),
        (
            "<p>&lt;b&gt; &amp;amp; &#x41;&#66;&copy&nbsp;&unknown; a < b",
            ["<b> &amp; AB© &unknown; a < b"],
        ),
        (
            '<title>T</title><script>"</p><p>x"</script ><style>p{}</style>a<!-- <p>no --><!-->b',
            ["ab"],
        ),
        (
            "<div title='a>b' x=\"'\">a<div>b</div>c</span></div></div>d<hr>e",
            ["a", "b", "c", "d", "e"],
        ),
        (
            "<table><tr><td>a<td>b<tr><th>c</table><ul><li>d<ul><li>e</ul><li>f</ul>",
            list("abcdef"),
        ),
        (
            "<p>a<svg><text>no</text></svg>b<select><option>no</select><iframe/>c<video>d",
            ["abcd"],
        ),
        ("<?xml?><![CDATA[x]]><p>a</p><p> &#32; </p><script>never closed <p>b", ["a"]),
        ("<p>a&#" + "9" * 5000 + ";<a href='cut off", ["a�"]),
    ],
    ids=[
        "inline",
        "references",
        "unshown",
        "nesting",
        "implied ends",
        "embedded",
        "declarations",
        "broken",
    ],
)
def test_splits_text_at_block_level_tags(source, blocks):
    assert describe(source).texts == blocks


@pytest.mark.parametrize(
    "unshown",
    [
        "<svg><svg><text>no</text></svg><svg/><text>no</text></svg>",
        "<template><TEMPLATE>no</template><p>no</template>",
        "<template><script>'</template>'</script><!-- </template> -->no</template>",
        "<object><object>no</object>no</object>",
        "<script src=/js/>no()</script>",
        "<script><!-- write('<script>no</script>'); no() --></script>",
        "<script><!-- no() </script>",
        "<script><!--> '<script>' </script>",
        "<span hidden>no<span>no</span>no</span>",
        "<i STYLE='color: red; Display : none'>no</i>",
        "<button>no</button>",
    ],
)
def test_hidden_and_non_content_elements_are_excluded_from_paragraph_text(unshown):
    assert describe(f"<p>a {unshown} b<p>c").texts == ["a b", "c"]


@pytest.mark.parametrize(
    "opening", ["<svg>", "<span hidden>", "<button>", "<span title='a hidden gem'>"]
)
def test_unclosed_element_does_not_drop_subsequent_text(opening):
    assert describe(
        f"<p>a{opening}<p>b<svg></svg><span></span><button></button><p>c"
    ).texts == ["a", "b", "c"]


@pytest.mark.parametrize(
    "source, furniture",
    [
        ('<div class="siteFooter"><p>x', True),
        ("<section ID=comments><article class=content>x", True),
        ('<ins class="adsbygoogle">x</ins>', True),
        ('<p style="display: none">x', True),
        ('<div class="download address">x', False),
        ('<div class="has-sidebar">x', False),
        ('<div class="content-sidebar-wrap"><h1>x', False),
        ("<article><header><h1>x", False),
        ("<nav><p>a</nav>x", False),
        ('<pre><span class="comment">x', False),
        ('<article class="post tag-social category-comments">x', False),
        ('<div class="category-menu">x', True),
        ('<div class="post-comments tag-news">x', True),
        ('<div class="overflow-hidden hidden-xs">x', False),
        ('<div title="a hidden gem with class=ad">x', False),
        ("<div HIDDEN>x", True),
        ('<div aria-hidden="true">x', True),
        ('<h2 id="search-methods">x', False),
    ],
)
def test_detects_boilerplate_from_ancestor_tags_and_attributes(source, furniture):
    assert (
        bool(describe(source).features[-1] & FEATURE_BITS["in furniture"]) == furniture
    )


@FAST_SETTINGS
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_non_empty_normalized_blocks(fragments):
    page = describe("".join(fragments))
    assert len(page.texts) == len(page.features) == len(page.links)
    assert all(text and text == " ".join(text.split()) for text in page.texts)


@pytest.mark.parametrize(
    "piece",
    ["<div>x", "</b>", "<svg>", '<a b="', "<!--", "<", "<div class=" + "a" * 50]
    + [
        "<svg><svg></svg>",
        "<script><!--",
        "<svg><script>",
        "x<b hidden>",
        "x<t{} hidden>",
    ],
)
def test_adversarial_pages_parse_in_linear_time(piece):
    assert len(describe("".join(map(piece.format, range(50_000)))).texts) <= 50_000


@pytest.mark.parametrize("seed, length", list(enumerate([1, 2, 3, 6, 7, 8, 9])))
def test_likelihood_and_viterbi_match_brute_force(seed, length):
    crf, sequences = make_random_crf(seed, length)
    scores = {
        labels: score_label_sequence(crf, sequences, list(labels))
        for labels in product((0, 1), repeat=length)
    }
    assert sequences.loss(crf)[0] == pytest.approx(
        np.logaddexp.reduce(list(scores.values())) - scores[*sequences.labels]
    )
    decoded = crf.decode(
        (sequences.patterns @ crf.weights)[sequences.rows].tolist(), sequences.links
    )
    assert scores[*decoded] == pytest.approx(max(scores.values()), abs=1e-12)


def test_training_converges_to_minimum():
    _, sequences = make_random_crf(1, 400)
    fitted_crf = fit_chain_crf(sequences, 3, penalty=0.5, iterations=200)
    fitted_params = np.append(fitted_crf.weights, fitted_crf.transitions)

    def objective(params):
        return (
            sequences.loss(ChainCRFModel(params[:4], params[4:].reshape(3, 2, 2)))[0]
            + params @ params / 4
        )

    perturbations = np.delete(np.eye(16), range(4, 8), axis=0) * 0.02
    assert all(
        objective(fitted_params + delta) > objective(fitted_params)
        for delta in [*perturbations, *-perturbations]
    )


def test_decode_drops_block_on_tie():
    assert ChainCRFModel(np.zeros(1), np.zeros((2, 2, 2))).decode(
        [0.0, 0.0], [0, 1]
    ) == [False, False]


def test_alignment_prefers_shortest_span_among_duplicate_blocks():
    assert align_blocks(["a", "menu", "a", "b", "footer", "b"], "a\n\n b") == [
        False,
        False,
        True,
        True,
        False,
        False,
    ]
    assert (
        align_blocks(["a"], "") == [False]
        and align_blocks(["a", "b"], "b\n\na") is None
    )


def test_extracts_held_out_pages_by_structure_alone(spark, model):
    held_out = [*map(site_page, range(100, 200)), site_page(200, paragraphs=20_000)]
    results = extract_main_text(
        make_pages_df(spark, held_out), model, output="found"
    ).collect()
    assert len(results) == 101 and all(row.found == row.text for row in results)


def test_preserves_rows_and_extra_columns_for_edge_case_and_duplicate_pages(
    spark, model
):
    pages_df = make_pages_df(
        spark,
        [
            *((text, "mine") for text in EDGE_CASE_TEXTS),
            *[(site_page(300)[0], None)] * 2,
        ],
    )
    results = extract_main_text(
        pages_df.withColumns(dict.fromkeys(["_result", "main", "draw"], F.lit("mine"))),
        model,
    ).collect()
    assert len(results) == len(EDGE_CASE_TEXTS) + 2 and {
        row["_result"] + row.main + row.draw for row in results
    } == {"mine" * 3}
    assert [row.text for row in results if not (row.html or "").strip()] == [""] * 4
    assert [row.text for row in results].count(site_page(300)[1]) == 2


def test_warns_when_there_are_no_labelled_pages(spark, caplog):
    empty_df = make_pages_df(spark, [])
    assert (
        extract_main_text(empty_df, fit_extractor(label_by_markup(empty_df))).collect()
        == []
        and "nothing" in caplog.text
    )


def test_labels_only_pages_with_semantic_markup(spark):
    semantic_html = (
        "<main>a<article><h1>b</h1><aside>c</aside>d</article></main><footer><article>e"
    )
    labelled_df = label_by_markup(
        make_pages_df(
            spark,
            [
                (source, None)
                for source in (semantic_html, "<main>f</main>g", "<p>h", None)
            ],
        )
    )
    assert sorted(row.text for row in labelled_df.collect()) == ["b\n\nd", "f"]


def test_sample_is_bounded_and_deduplicated(spark):
    pages_df = spark.range(3000).selectExpr("string(IF(id % 3 = 0, 0, id)) AS html")
    first_sample, second_sample = (
        sorted(sample_pages(pages_df.repartition(num_partitions), 50).collect())
        for num_partitions in (2, 5)
    )
    assert first_sample == second_sample and len(set(first_sample)) == 50
