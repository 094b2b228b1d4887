"""Tests for splitting HTML pages into blocks and classifying blocks on held-out layouts."""

import html
import re

import pyarrow as pa
import pytest

from shortlist.llm import jobs
from shortlist.llm.html_blocks import extract_leaf_blocks
from shortlist.llm.html_extraction import (
    fit_on_labels,
    fit_on_synthetic_pages,
    extract_main_text,
)
from shortlist.llm.html_layouts import SyntheticPageGenerator
from shortlist.sources.literals import create_local_dataframe
from tests.llm.corpora import generate_text
from tests.support import read_rows, get_sample_dir

# Synthetic page templates in different site styles. The article is the title plus a, b and c.
LAYOUTS = {
    "semantic": """<header><a href=/>Site</a><nav><a>One</a><a>Two</a></nav></header>
        <div id=cookie-notice><p>{x}</p><button>OK</button></div>
        <main><article><h1>{title}</h1><p>{a}<div class="ad-banner">{y}</div><p>{b}<ul><li>{c}</ul>
        </article><section id=comments><h2>2 comments</h2><article><p>{z}</article></section></main>
        <aside><h3>More</h3><p>{y}</aside><form><label>Mail</label><p>{x}</form>
        <footer>{x}</footer>""",
    "named divs": """<div id=topBar><div class=logo>Site</div></div>
        <ul class=mainMenu><li><a>One</a></ul>
        <div class=wrap><div id=leftSidebar><p>{z}</p></div>
        <div class="post hentry"><h2>{title}</h2>
        <div class=postBody>{a}<br><br>{b}<br><br>{c}</div></div><div class=commentList>
        <div class=item><b>Kim</b><p>{z}</p></div></div></div><div id=pageFooter>{x}</div>""",
    "nameless divs": """<div class=q1><a>One</a> <a>Two</a> <a>Three</a></div>
        <div class=q2><div class=q3>
        <h1>{title}</h1><p>{a}</p><p>{b}</p><p>{c}</p></div>
        <div class=q4><ul><li><a>{x}</a><li><a>{y}</a>
        </ul></div></div><div class=q5>&copy; {x}</div>""",
    "table": """<table><tr><td><a>One</a><br><a>Two</a><br><a>Three</a><td><h1>{title}</h1>
        <p>{a}<p>{b}<p>{c}</table><div>Copyright {x}</div>""",
}


@pytest.fixture(scope="module")
def labeller(spark):
    return fit_on_synthetic_pages(
        spark.read.parquet(f"{get_sample_dir('sf0.001')}/pages.parquet")
    )


def extract_block_texts(page):
    return [block.text for block in extract_leaf_blocks(page, lambda terms: 0)]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("", []),
        ("bare <b>te</b>xt, 1 < 2", ["bare text, 1 < 2"]),
        (
            "<P> a &amp;amp;\n&#x42;&nbsp;&copy; <p><b>c<BR>d</p></div>e",
            ["a &amp; B ©", "c", "d", "e"],
        ),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- <p>x -->a',
            ["a"],
        ),
        (
            "<a title='x > y' href=it's>a</a><svg/>b<svg><text>c</svg><p hidden>d<p>e",
            ["ab", "e"],
        ),
        ("<div style='display: none'><p>a</div><select><option>b</select>c", ["c"]),
        (
            "<b><p>a</b> b</p><ul><li>c<li>d<ul><li>e</ul>f</ul>",
            ["a b", "c", "d", "e", "f"],
        ),
        ("a<script>never closed<p>b", ["a"]),
        ("a<p class='cut", ["a"]),
    ],
)
def test_extracts_blocks_from_malformed_html(page, expected):
    assert extract_block_texts(page) == expected


def test_handles_deeply_nested_html():
    assert extract_block_texts(
        "<div><i>" * 20_000 + "a" + "</i>" * 20_000 + "</b>" * 20_000
    ) == ["a"]


def test_extracts_exact_articles_from_sample_data(spark):
    data_dir, expected = get_sample_dir("sf0.01"), []
    for page in read_rows(f"{data_dir}/pages.parquet"):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.S)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(x).split()) for x in fragments))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(jobs.extract_articles(spark, data_dir).collect()) == sorted(expected)


@pytest.mark.parametrize("style", LAYOUTS)
def test_extracts_articles_from_handwritten_layouts(labeller, style):
    sizes = {"title": 6, "a": 60, "b": 35, "c": 20, "x": 12, "y": 15, "z": 50}
    texts = {
        name: generate_text(n, size, size)
        for n, (name, size) in enumerate(sizes.items())
    }
    (actual,) = labeller.extract(pa.array([LAYOUTS[style].format(**texts)])).to_pylist()
    assert actual.split("\n") == [texts[name] for name in ("title", "a", "b", "c")]


def test_generalizes_to_held_out_layouts_in_another_language(labeller):
    generator = SyntheticPageGenerator(
        [generate_text(n, 5 + n) for n in range(150)], seed=7
    )
    pages, articles = zip(*(generator.compose() for _ in range(300)))
    extracted = labeller.extract(pa.array(pages)).to_pylist()
    actual = {
        (n, line) for n, text in enumerate(extracted) for line in text.split("\n")
    }
    expected = {(n, line) for n, lines in enumerate(articles) for line in lines}
    assert len(actual & expected) / len(actual | expected) > 0.97


def test_handles_null_empty_duplicate_and_long_pages(spark, labeller):
    article = generate_text(1, 100_000)
    long_page = (
        f"<nav><a>Home</a></nav><article><p>{article.replace('\n', '<p>')}</article>"
    )
    pages_df = create_local_dataframe(
        spark, zip([None, "", "<br>", long_page, long_page]), "`a.b` string"
    )
    actual = pages_df.select(extract_main_text(labeller, "a.b")).collect()
    assert [text for (text,) in actual] == ["", "", "", article, article]


def test_fit_on_labels_learns_long_range_block_dependencies(spark):
    def make_labelled_page(n):
        final_tag, text = ("<h6>", generate_text(n, 5)) if n % 2 else ("<h5>", None)
        return (
            f"<div>{generate_text(n, 5)}</div>{'<p>filler' * (2 + n % 3)}{final_tag}end",
            text,
        )

    train_df = create_local_dataframe(
        spark, map(make_labelled_page, range(150)), "html string, text string"
    )
    held_out_pages, expected = zip(*map(make_labelled_page, range(200, 220)))
    actual = fit_on_labels(train_df).extract(pa.array(held_out_pages)).to_pylist()
    assert actual == [text or "" for text in expected]
