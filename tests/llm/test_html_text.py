import html
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from plyworks.llm import html_text, queries
from plyworks.llm.bilstm import BiLstm, train
from plyworks.llm.block_features import block_vectors, element_flags
from plyworks.llm.html_blocks import parse_page
from plyworks.llm.page_layouts import generate_synthetic_page
from tests.llm.samples import (
    create_documents_df,
    has_clashing_columns,
    sort_rows,
    generate_prose,
    with_conflicting_columns,
)

TITLE, *PARAGRAPHS = (
    generate_prose(seed, num_words, 999)
    for seed, num_words in enumerate([6, 70, 4, 55, 90])
)
ARTICLE = "\n".join([TITLE, *PARAGRAPHS])
TEMPLATE_PARTS = {
    "title": TITLE,
    "start": "".join(f"<p>{text}</p>" for text in PARAGRAPHS[:2]),
    "end": "".join(f"<p>{text}" for text in PARAGRAPHS[2:]),
    "links": "".join(
        f'<li><a href="/{n}">{generate_prose(n, 2)}</a>' for n in range(5)
    ),
    "other": generate_prose(20, 45, 999),
    "short": generate_prose(21, 9),
}

# Synthetic page templates with layouts that differ from the training pages.
LAYOUTS = [
    """<body class="has-sidebar"><header><h1>Site</h1><nav><ul>{links}</ul></nav></header>
    <div id="cookie-bar">{short}<button>OK</button></div><main><article><header><h1>{title}</h1>
    </header>{start}<div class="ad-slot">{other}</div>{end}</article><section id="comments">
    <article><p>{other}</p></article></section></main><aside><p>{other}</aside><footer>{short}""",
    """<div id="top"><ul class="mainMenu">{links}</ul></div><div id="page"><div class="post-body">
    <h2>{title}</h2>{start}{end}</div><div class="comments"><div class="comment"><p>{other}</p>
    </div></div><div id="sidebar"><h3>More</h3><p>{other}</p></div></div>
    <div id="foot">{short}</div>""",
    """<div class="a1"><ul>{links}</ul></div><div class="b2"><div class="c3"><h1>{title}</h1>{start}
    {end}</div><div class="d4"><h3>3 replies</h3><div><div>Kim</div><p>{other}</p></div>
    <div><div>Sam</div><p>{short}</p></div></div></div><div class="e5">&copy; 2001 {short}</div>""",
    """<table><tr><td colspan=2><ul>{links}</ul><tr><td><ul>{links}</ul><td><h1>{title}</h1>{start}
    {end}</table><form><p>{short}</p><input><button>Send</button></form>""",
    """<div class="page has-ads nav-open"><ul>{links}</ul><div class="entry comments-open">
    <h1>{title}</h1><section><div>{start}</div></section><section>{end}</section></div>
    <div role="complementary">{other}</div></div>""",
    """<ul class="flex">{links}</ul><div class="border-top overflow-hidden"><h1>{title}</h1>
    <div class="margin-bottom">{start}{end}</div></div><div>&copy; {short}</div>""",
    """<ul class="topnav">{links}</ul><div class="cookiebar">{short}</div><div class="maincontent">
    <h1>{title}</h1>{start}<div class="adbox">{other}</div>{end}</div><div class="usercomments">
    <p>{other}</p></div><div class="rightsidebar"><p>{other}</p></div>""",
]
LAYOUT_NAMES = [
    "elements",
    "names",
    "nothing",
    "table",
    "states",
    "styles",
    "joined names",
]


@pytest.fixture(scope="module")
def labeller(spark):
    return html_text.train_labeller(create_documents_df(spark, []), html="text")


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (
            "<p>a <b>b</b>c\n\t d<p>&lt;e&gt; &amp;amp; &#233;&nbsp;f",
            ["a bc d", "<e> &amp; é f"],
        ),
        (
            '<script>x="</p>"</script><STYLE>p{}</STYLE>a<!-- <p>b -->c<br/>d',
            ["ac", "d"],
        ),
        (
            '<title>t</title><div title="a>b">1 < 2</span></p></div></div>3',
            ["1 < 2", "3"],
        ),
        ("<svg/>a<script>never closed", ["a"]),
        ("&#" + "9" * 5000 + ";<a " * 50_000, ["�"]),
        ("<![bad]><p> </p>", []),
    ],
    ids=range(6),
)
def test_parses_blocks_from_malformed_html(markup, expected):
    assert [block.text for block in parse_page(markup).blocks] == expected


@pytest.mark.parametrize(
    "name", ["commentary", "research", "platform", "nosidebar", "margintop"]
)
def test_element_flags_ignore_keywords_inside_other_words(name):
    assert element_flags("div", f' class="{name}"') == element_flags("div", "")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 5, 1])
    vectors = rng.normal(size=(9, 4))
    labels = rng.integers(2, size=9)
    model = BiLstm(
        *(rng.normal(size=weights.shape) for weights in BiLstm.untrained(4, 3, rng))
    )

    def compute_loss():
        return np.logaddexp(
            0, model.log_odds(vectors, lengths) * (1 - 2 * labels)
        ).sum()

    for weights, gradient in zip(
        model, model.gradients(vectors, lengths, labels, np.ones(9))
    ):
        for index in np.ndindex(weights.shape):
            base_loss = compute_loss()
            weights[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            weights[index] -= 1e-6


def test_bilstm_learns_labels_that_depend_on_both_sequence_ends():
    endpoint_bits = np.random.default_rng(1).integers(2, size=(200, 2))
    vectors = np.zeros((200, 9, 1), np.float32)
    vectors[:, [0, -1], 0] = 2 * endpoint_bits - 1
    vectors = vectors.reshape(-1, 1)
    lengths = np.full(200, 9)
    labels = np.repeat(endpoint_bits.all(axis=1), 9)
    model = train(vectors, lengths, labels.astype(float), updates=200)
    assert np.array_equal(model.log_odds(vectors, lengths) > 0, labels)


@pytest.mark.parametrize("layout", LAYOUTS, ids=LAYOUT_NAMES)
def test_extracts_article_from_unseen_layouts(labeller, layout):
    page = pa.array([layout.format(**TEMPLATE_PARTS)], pa.binary())
    assert html_text.main_texts(labeller, page).to_pylist() == [ARTICLE]


def test_labeller_is_accurate_on_held_out_synthetic_pages(labeller):
    rng = random.Random(99)
    sentences = [generate_prose(seed, 5 + seed, 999) for seed in range(100)]
    pages, labels = zip(*(generate_synthetic_page(sentences, rng) for _ in range(300)))
    log_odds = labeller.log_odds(block_vectors(pages), np.array(list(map(len, labels))))
    assert np.mean((log_odds > 0) == np.concatenate(labels)) > 0.98


def test_query_extracts_article_from_each_page(spark, server_logs, table):
    def build_expected_row(page):
        blocks = re.split(
            "<p>|</h1>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        return page["page_id"], page["url"], text, len(text)

    actual = queries.page_main_text(spark, server_logs).collect()
    assert sort_rows(actual) == sort_rows(map(build_expected_row, table("pages")))


def test_handles_edge_case_pages(spark, labeller):
    page = LAYOUTS[0].format(**TEMPLATE_PARTS)
    lines = [generate_prose(n, 30) for n in range(5000)]
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, "<html><p> </p>", ""),
        *[(None, page, ARTICLE)] * 2,
    ]
    cases += [(4, "<article><p>" + "<p>".join(lines), "\n".join(lines))]
    cases += [(5, "<div>" * 20_000 + page, ARTICLE)]
    pages_df = create_documents_df(spark, [case[:2] for case in cases], 7).toDF(
        "page_id", "html"
    )
    pages_df = with_conflicting_columns(pages_df).selectExpr("*", "'stale' AS text")
    actual = html_text.extract_main_text(pages_df, labeller).collect()
    assert sort_rows((row.page_id, row.html, row.text) for row in actual) == sort_rows(
        cases
    )
    assert all(map(has_clashing_columns, actual))
    assert html_text.extract_main_text(pages_df.limit(0), labeller).count() == 0
