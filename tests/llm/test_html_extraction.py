"""Tests for leaf block parsing, the CRF (checked against brute force) and extraction from held-out pages.

All pages are synthetic.
"""

import html
import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.corpora import run_sql, table, word
from tillwise.llm.crf import LinearChainCRF, LabelledSequences
from tillwise.llm.html_blocks import parse_page
from tillwise.llm.html_extraction import (
    align_blocks,
    extract_main_text,
    fit_extractor,
    label_by_markup,
    main_text,
)
from tillwise.llm.html_features import describe, find_marked_main_blocks
from tillwise.llm.queries import read_table

HTML_FRAGMENTS = [
    *"<>/&#;\"' x",
    *"<p <li <a <td <svg <div </div </p <! <!-- <![ <? hidden".split(),
]
LAYOUTS = [
    "<header>{menu}</header><main><article>{article}</article>"
    "<section id=comments>{comments}</section></main>"
    "<aside><p>{blurb}</p></aside><footer>&copy; {blurb}</footer>",
    "<div class='page with-sidebar'><div class=cookieNotice>{blurb}</div><div class=menu>{menu}</div>"
    "<div class=post>{article}<div class=ad>{blurb}</div></div>"
    "<div class=comment-list>{comments}</div></div>",
    "<form><div>{menu}</div><div>{article}</div><div>{comments}</div><div>&copy; {blurb}</div></form>",
    "<table><tr><td>{menu}<td>{article}<tr><td>&copy; {blurb}</table>",
    "<body>{article}</body>",
]


def labelled_page(seed: int) -> tuple[str, str]:
    rng = random.Random(seed)

    def random_words(min_words: int, max_words: int) -> str:
        return " ".join(word(rng) for _ in range(rng.randint(min_words, max_words)))

    blocks = [
        ("h1", random_words(2, 8)),
        *[("p", random_words(20, 80) + ".") for _ in range(rng.randint(2, 6))],
    ]
    blocks.insert(2, (rng.choice(["h2", "p", "blockquote"]), random_words(1, 3)))
    page = rng.choice(LAYOUTS).format(
        article="".join(f"<{tag}>{text}</{tag}>" for tag, text in blocks),
        menu="<ul>"
        + "".join(f"<li><a href=/>{random_words(1, 2)}</a>" for _ in range(4))
        + "</ul>",
        comments="".join(
            f"<div><b>{random_words(1, 1)}</b><p>{random_words(5, 40)}.</p></div>"
            for _ in range(2)
        ),
        blurb=random_words(6, 20) + ".",
    )
    return page, " ".join(text for _, text in blocks)


def pages(spark, rows):
    return table(spark, rows, "page_id long, url string, html string")


@pytest.fixture(scope="module")
def model(spark) -> LinearChainCRF:
    invalid_rows = [
        (None, "text"),
        ("<p>text", None),
        ("<p>text", "other text"),
        ("", ""),
    ]
    rows = [*map(labelled_page, range(150)), *invalid_rows]
    return fit_extractor(table(spark, rows, "html string, main_text string"))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>one<p hidden>two<p>three", ["one", "three"]),
        ("<ul><li style='display:none'>one<li>two</ul>", ["two"]),
        ("<div hidden><p>one<p>two</div>three", ["three"]),
        (
            "<p>a <b>b</b>c<br>d<p>\n e&nbsp;&amp;&#x41;&lt;p&gt;&amp;lt; ",
            ["a bc d", "e &A<p>&lt;"],
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>c --><p>seen",
            ["seen"],
        ),
        (
            "<div>one<div>two</div>three</span></div></div>four",
            ["one", "two", "three", "four"],
        ),
        (
            "<p title='a>b'>1 < 2<p hidden>no</p><div style='display: none'><p>no</div>yes",
            ["1 < 2", "yes"],
        ),
        ("<p>a<![odd stuff]>b &#" + "9" * 5000 + ";", ["ab �"]),
        ("<p>kept" + "<a b=" * 100_000, ["kept"]),
    ],
    ids=[
        "hidden paragraph",
        "hidden item",
        "hidden parent",
        "inline",
        "unseen",
        "nested",
        "hidden",
        "odd",
        "unclosed",
    ],
)
def test_parse_page_splits_visible_text_on_block_tags(page, blocks):
    assert [block.text for block in parse_page(page).blocks] == blocks


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    page = parse_page("".join(fragments))
    assert len(describe(page).features) == len(describe(page).steps) == len(page.blocks)


def test_markup_distinguishes_wrappers_and_article_headers_from_boilerplate():
    page = parse_page(
        "<div class=has-sidebar><header>Site</header><article><header><h1>Title</h1></header><p>A longer text"
        "<aside>Aside</aside></article><div id=comments><article><p>Remark</article></div></div>"
    )
    assert [block.text for block in find_marked_main_blocks(page)] == [
        "Title",
        "A longer text",
    ]


def test_alignment_skips_blocks_that_only_share_a_prefix():
    assert align_blocks(["A", "A b", "A b", "c", "c d", "A b"], "A b\nc d") == [
        0,
        0,
        1,
        0,
        1,
        0,
    ]
    assert align_blocks(["A b"], "A") is None


def score_label_sequence(model: LinearChainCRF, features, steps, labels) -> float:
    emission_score = sum(
        model.weights[name]
        for names, label in zip(features, labels)
        if label
        for name in names
    )
    return emission_score + sum(
        model.transitions[step][a][b]
        for step, a, b in zip(steps[1:], labels, labels[1:])
    )


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_gradient_match_brute_force(seed):
    rng = random.Random(seed)
    rows = [
        {
            "features": [rng.sample("abcde", 2) for _ in range(length)],
            "steps": rng.choices(range(3), k=length),
            "labels": rng.choices([False, True], k=length),
        }
        for length in (1, 7, 4)
    ]
    sequences = LabelledSequences(pa.Table.from_pylist(rows), step_kinds=3)
    params = np.random.default_rng(seed).normal(size=sequences.size)

    def score_labellings(theta: np.ndarray, row: dict) -> dict[tuple, float]:
        labellings = product([False, True], repeat=len(row["labels"]))
        model = sequences.model(theta)
        return {
            labels: score_label_sequence(model, row["features"], row["steps"], labels)
            for labels in labellings
        }

    def log_likelihood(theta: np.ndarray) -> float:
        scored = [(score_labellings(theta, row), tuple(row["labels"])) for row in rows]
        return sum(
            scores[true_labels] - np.logaddexp.reduce(list(scores.values()))
            for scores, true_labels in scored
        )

    for row in rows:
        scores = score_labellings(params, row)
        decoded = sequences.model(params).decode(row["features"], row["steps"])
        assert tuple(decoded) == max(scores, key=scores.get)
    deltas = 1e-5 * np.eye(sequences.size)
    numerical_gradient = [
        (log_likelihood(params + delta) - log_likelihood(params - delta)) / 2e-5
        for delta in deltas
    ]
    assert sequences.gradient(params) == pytest.approx(numerical_gradient, abs=1e-6)


def test_exact_match_rate_on_held_out_pages(model):
    held_out = list(map(labelled_page, range(1000, 1300)))
    assert np.mean([main_text(page, model) == text for page, text in held_out]) >= 0.97


def test_model_trained_on_markup_labels_extracts_articles(spark, sample_dir):
    pages_df = read_table(spark, sample_dir, "pages")
    extracted_df = extract_main_text(
        pages_df, fit_extractor(label_by_markup(pages_df, max_pages=60))
    )
    expected = []
    for page_id, url, page in run_sql(sample_dir, "pages", "FROM pages"):
        article = page[page.index("<article>") : page.index("</article>")]
        expected.append(
            (
                page_id,
                url,
                " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split()),
            )
        )
    assert_same_rows(extracted_df, expected)


def test_handles_null_empty_long_deeply_nested_and_duplicate_pages(spark, model):
    sentence = "Quite a few words make up this paragraph of the article, and they go on for some time."
    cases = [
        (1, None, None, ""),
        (None, "u", "", ""),
        (2, "u", "<nav><a href=/>Home</a></nav>", ""),
        (
            3,
            "u",
            "<article>" + f"<p>{sentence}" * 20_000,
            " ".join([sentence] * 20_000),
        ),
        *[(4, "u", "<div>" * 20_000 + f"<article><p>{sentence}", sentence)] * 2,
    ]
    extracted_df = extract_main_text(pages(spark, [case[:3] for case in cases]), model)
    assert_same_rows(
        extracted_df, [(page_id, url, text) for page_id, url, _, text in cases]
    )


def test_empty_input_returns_no_rows_and_untrained_model_extracts_nothing(spark):
    untrained = fit_extractor(label_by_markup(pages(spark, [])))
    assert (
        extract_main_text(pages(spark, []), untrained).isEmpty()
        and main_text("<p>text", untrained) == ""
    )
