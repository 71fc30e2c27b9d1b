"""Test main-text extraction on held-out pages. The inline pages are synthetic, and some are deliberately malformed."""

import html
import re
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpora import sort_rows, make_docs_df, stored
from txlens.llm import tables
from txlens.llm.queries import page_texts
from txlens.llm.webpages.blocks import extract_leaf_blocks
from txlens.llm.webpages.crf import ChainCrf
from txlens.llm.webpages.extraction import bootstrap_extractor, extract_main_text
from txlens.llm.webpages.labelled import SyntheticPage

TITLE = "Rivers rise after rain"
LAST = "It fell again."
FIRST_PARAGRAPH = "The river rose by two metres overnight & covered the lower meadows, the town's engineer said on Monday."
LINKED_PARAGRAPH = html.escape(FIRST_PARAGRAPH).replace(
    "two metres", "<a href=/m>two\n <b>metres</b></a>"
)
ARTICLE_HTML = f"<p>{LINKED_PARAGRAPH}</p><p>{LAST}</p>"
MENU_HTML = (
    "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/s>Sport</a></ul>"
)
COMMENT_HTML = "<p>I have lived here for thirty years and have never seen anything like it, which worries me a lot.</p>"
LAYOUTS = [
    f"<header><h1>Daily</h1><nav>{MENU_HTML}</nav></header><main><article><header><h1>{TITLE}</h1></header>{ARTICLE_HTML}"
    f"<div class='share-bar'>Tell a friend</div><section id=comments><h2>Two views</h2>{COMMENT_HTML * 2}</section>"
    f"</article><aside>{COMMENT_HTML}</aside></main><footer>Daily Ltd</footer>",
    f"<body class=has-sidebar><div id=cookieBanner>{COMMENT_HTML}</div><div class=navbar>{MENU_HTML}</div><div class=post>"
    f"<h2>{TITLE}</h2><div class=entry-content>{ARTICLE_HTML}<div class=ad-slot>Buy boots now.</div></div></div>"
    f"<form><label>Your address</label><input><button>Go</button></form><div class=comment-list>{COMMENT_HTML * 3}</div>",
    f"<div class=x1>{MENU_HTML}</div><div class=x2><h1>{TITLE}</h1>{ARTICLE_HTML}</div><div class=x3>{MENU_HTML}</div>"
    "<div class=x4>&copy; Daily. All rights reserved.</div>",
    f"<table><tr><td>{MENU_HTML}<td><h1>{TITLE}</h1>{ARTICLE_HTML}<tr><td>Copyright Daily</table>",
    f"<nav>{MENU_HTML}</nav><main><h1>{TITLE}</h1>{ARTICLE_HTML}<aside>{COMMENT_HTML}</aside></main><footer>{COMMENT_HTML}</footer>",
    f"<nav>{MENU_HTML}</nav><h1>{TITLE}</h1>{ARTICLE_HTML}<footer>{COMMENT_HTML}</footer>",
]


@pytest.fixture(scope="module")
def extract(spark, sample_dir):
    model = bootstrap_extractor(tables.pages(spark, sample_dir))

    def extract_texts(pages):
        pages_df = make_docs_df(
            spark,
            [(doc_id, "replaced", page) for doc_id, page in enumerate(pages)],
            "html string",
        )
        return [
            row.text for row in sorted(extract_main_text(pages_df, model).collect())
        ]

    return extract_texts


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a<br>b&nbsp;&#x1F600;<i>c</i><p>d &amp e &lt", ["a b 😀c", "d & e <"]),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- c --><![odd]>a<svg><p>x</svg>b",
            ["ab"],
        ),
        (
            "</div></p>a<div hidden>x</div><div style='display: none'>y</div>b<a href='cut",
            ["a", "b"],
        ),
        (
            "<div>" * 20_000 + "deep&#" + "9" * 5000 + ";" + "<a " * 20_000,
            ["deep\ufffd"],
        ),
    ],
    ids=["references", "unseen", "broken", "huge"],
)
def test_extract_leaf_blocks_handles_edge_case_markup(page, blocks):
    assert [block.text for block in extract_leaf_blocks(page)] == blocks


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(0)
    model = ChainCrf(
        dict(zip("abcd", range(4))), rng.normal(size=4), rng.normal(size=(2, 2))
    )
    sequences = [
        rng.choice(list("abcd"), (length, 1)).tolist()
        for length in (0, 1, 2, 7, 0, 5, 9)
    ]
    for sequence, decoded in zip(sequences, model.decode(sequences), strict=True):
        weights = [model.weights[model.numbers[feature]] for (feature,) in sequence]
        scores = {
            labels: np.dot(weights, labels)
            + sum(model.transitions[pair] for pair in pairwise(labels))
            for labels in product((0, 1), repeat=len(sequence))
        }
        assert tuple(decoded) == max(scores, key=scores.get)


def test_crf_learns_label_transitions():
    sequence = [["start"]] + [["same"]] * 7
    labels = [True, False] * 4
    assert (
        next(ChainCrf.fit([sequence] * 20, labels * 20).decode([sequence])).tolist()
        == labels
    )


def test_extracts_articles_from_unseen_layouts(extract):
    assert extract(LAYOUTS) == [f"{TITLE}\n{FIRST_PARAGRAPH}\n{LAST}"] * len(LAYOUTS)


def test_exact_match_rate_on_held_out_synthetic_pages(extract):
    pages = [SyntheticPage(seed) for seed in range(10_000, 10_300)]
    assert (
        np.mean(
            [
                text == page.main_text
                for page, text in zip(pages, extract([p.html for p in pages]))
            ]
        )
        > 0.9
    )


def test_handles_empty_duplicate_and_long_pages(extract):
    long_page = f"<nav>{MENU_HTML}</nav><article>{ARTICLE_HTML * 3000}</article>"
    pages = [
        None,
        "",
        "<html></html>",
        f"<nav>{MENU_HTML}</nav><footer>Daily Ltd</footer>",
        "Just text.",
        long_page,
        long_page,
    ]
    assert (
        extract(pages)
        == ["", "", "", "", "Just text."]
        + ["\n".join([FIRST_PARAGRAPH, LAST] * 3000)] * 2
    )
    assert extract([]) == []


def test_page_texts_query_returns_article_text(spark, sample_dir):
    def parse_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    pages = stored(sample_dir, "pages", "page_id", "url", "html")
    assert sort_rows(page_texts(spark, sample_dir)) == sort_rows(
        [(n, url, parse_article(p), len(parse_article(p))) for n, url, p in pages]
    )
