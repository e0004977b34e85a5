"""Test article extraction on pages the decision tree wasn't trained on. All pages are synthetic."""

import random
from collections import Counter

import pytest

from hazeline.llm.extraction.articles import extract_articles, fit_block_tree
from hazeline.llm.extraction.blocks import FEATURES, extract_text_blocks
from hazeline.llm.extraction.examples import generate_labelled_pages
from hazeline.session import create_small_df
from tests.comparing import to_sorted_rows
from tests.llm.made_up import with_extra_columns, words

RNG = random.Random(1)
FIRST, SECOND, CHATTER = (" ".join(words(RNG, count)) for count in (60, 45, 50))
MENU = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About us")
)
BODY = f"<h1>The title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
ARTICLE = f"The title\n{FIRST}\nShort.\n{SECOND}"
LAYOUTS = [
    f"<header><h1>Site</h1></header><nav><ul>{MENU}</ul></nav><article>{BODY}"
    f"<aside>{CHATTER}</aside><article>{CHATTER}</article></article><footer>{CHATTER}</footer>",
    f'<div id="cookieNotice">{CHATTER}</div><div class="page with-sidebar"><div>{BODY}</div>'
    f'<div class="ad-slot">Buy now</div></div>',
    f'<main>{BODY}<form><p>{CHATTER}<button>Go</button></form><ol class="comments"><li>{CHATTER}',
    f'<div><ul>{MENU}</ul></div><div>{BODY}</div><div>&copy; 2024 <a href="/">Site</a></div>',
    f'<ul>{MENU}</ul><div class="text"><h1>The title</h1><p>{FIRST}</div><div class="x1">Buy now'
    f'</div><div class="text"><p>Short.<p>{SECOND}</div>',
    f'<ul>{MENU}</ul>{BODY}<ul>{MENU}</ul><p>&copy; 2024 <a href="/">Site</a>',
    f"<nav>{MENU}</nav>{BODY}<footer>{CHATTER}</footer>",
    f'<article class="has-comments">{BODY}</article><div id="comments">{CHATTER * 9}</div>',
]


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(generate_labelled_pages(spark))


def create_pages_df(spark, html_pages):
    df = create_small_df(
        spark, list(enumerate(html_pages)), "page_id BIGINT, html STRING"
    )
    return with_extra_columns(df, "text", "features")


@pytest.mark.parametrize(
    "html, texts",
    [
        ("a<b>b</b> \n c&nbsp;&amp;&#233;&#x1F32B; &lt;p&gt;", ["ab c &é\N{FOG} <p>"]),
        ("<p><b>one<br><p>two<br>three<br> <br>four", ["one", "two three", "four"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->a',
            ["a"],
        ),
        (
            '<p>a<span hidden>b</span><span class="ad">c</span> d<p style="display:none">e',
            ["a d"],
        ),
        ("</div><![odd]><td>a<td>b</table>", ["a", "b"]),
        pytest.param("<div>" * 5000 + "deep", ["deep"], id="deep nesting"),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"], id="endless numbers"
        ),
        ("", []),
    ],
)
def test_blocks_contain_only_visible_text(html, texts):
    assert [text for text, _ in extract_text_blocks(html)] == texts


def test_block_features_include_neighbour_word_counts_and_link_density():
    _, (_, feature_values), _ = extract_text_blocks(
        '<p><a href="/">a b</a><p>c d e <a href="/">f</a><p>g'
    )
    assert dict(zip(FEATURES[:6], feature_values)) == {
        "words": 4,
        "link_density": 0.25,
        "previous_words": 2,
        "previous_link_density": 1,
        "next_words": 1,
        "next_link_density": 0,
    }


def test_extracts_article_from_every_layout(spark, tree):
    assert to_sorted_rows(
        extract_articles(create_pages_df(spark, LAYOUTS), tree), "page_id", "text"
    ) == [(page_id, ARTICLE) for page_id in range(len(LAYOUTS))]


def test_tree_splits_on_boilerplate_markup_before_shallow_text_features(tree):
    assert (tree.feature, tree.above) == ("in_furniture", False)
    assert "link_density" in str(tree) and "words" in str(tree)


def test_error_rate_is_low_on_held_out_pages(spark, tree):
    """Flat pages offer only word and link features, so short paragraphs resemble comments."""
    held_out_df = generate_labelled_pages(spark, seed=9).selectExpr(
        "*", "html NOT RLIKE 'class|<article' flat"
    )
    true_positives, errors = Counter(), Counter()
    for article, is_flat, text in extract_articles(held_out_df, tree).collect():
        expected_blocks = set(article.split("\n"))
        actual_blocks = set(text.split("\n"))
        true_positives[is_flat] += len(expected_blocks & actual_blocks)
        errors[is_flat] += len(expected_blocks ^ actual_blocks)
    assert (
        errors[False] < 0.03 * true_positives[False]
        and errors[True] < 0.2 * true_positives[True]
    )


def test_handles_edge_case_long_and_duplicate_pages(spark, tree):
    long_html = "<article>" + f"<p>{FIRST}" * 3000
    pages_df = create_pages_df(
        spark, [None, "", f"<nav>{MENU}</nav>", "Just text", long_html]
    )
    expected = enumerate(["", "", "", "Just text", "\n".join([FIRST] * 3000)])
    assert to_sorted_rows(extract_articles(pages_df.union(pages_df), tree)) == [
        (page_id, "extra", text) for page_id, text in expected for _ in range(2)
    ]
    assert extract_articles(create_pages_df(spark, []), tree).isEmpty()


def test_rejects_empty_training_data(spark):
    with pytest.raises(ValueError, match="no text"):
        fit_block_tree(generate_labelled_pages(spark, count=0))
