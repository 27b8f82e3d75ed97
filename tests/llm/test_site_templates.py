"""Tests for site template detection and main text extraction, using synthetic sites and pages."""

import html
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lanetrust.llm import frames, queries
from lanetrust.llm.html_tree import INLINE_TAGS, Page
from lanetrust.llm.main_text import extract_article_text
from lanetrust.llm.site_templates import extract_main_text, find_templates
from lanetrust.session import create_literal_df
from tests.llm.corpus import make_text, read_sample_rows, with_conflicting_columns
from tests.support.compare import records, collect_sorted

PAGES_SCHEMA = "page_id long, url string, html string"


def texts(spark, pages: list[tuple[str | None, str | None]]) -> list[str]:
    pages_df = create_literal_df(
        spark, ((n, *page) for n, page in enumerate(pages)), PAGES_SCHEMA
    )
    return [
        text
        for _, text in collect_sorted(extract_main_text(pages_df), "page_id", "text")
    ]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a <b>b</b>c\n\t d&nbsp;e<p>f<br>g<br> <br>h", "a bc d e\n\nf g\n\nh"),
        (
            "&lt;b&gt; &amp;amp; &#233;&#xE9; 1 < 2 &bogus;",
            "<b> &amp; éé 1 < 2 &bogus;",
        ),
        (
            "<title>t</title><SCRIPT>'</p>'</script ><style>p{}</style><!-- <p>c -->x",
            "x",
        ),
        (
            "<a title='a > b' href=x>link</a> text<img alt=\"<p>\"/><!-- open",
            "link text",
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e</table>",
            "a\n\nb\n\nc\n\nd\n\ne",
        ),
        (
            "<nav>n</nav><header>h</header><p>x<aside>s</aside><form>f</form><footer>f",
            "x",
        ),
        (
            "<p class='cookieNotice'>c<p>x<p hidden>h<p style='display: none'>n<p role=banner>b",
            "x",
        ),
        ("<div class='has-sidebar'><p class='headline'>x</div>", "x"),
        (
            "<body class=nav><form><h1>t</h1><p>long text</p><div id=ad-1>a</div></form>",
            "t\n\nlong text",
        ),
        (
            "<div>out</div><article><header><h1>t</h1></header><p><a>x</a></p><footer>f</footer>"
            "<section id=comments><article>a very long comment</article></section></article>",
            "t\n\nx",
        ),
        (
            "<main><h1>t</h1><p>the main text</p><article>teaser</article></main>o",
            "t\n\nthe main text\n\nteaser",
        ),
        (
            "<div><a>one</a> | <a>two</a></div><div id=a><h1>t</h1>long text</div><div>c</div>",
            "t\n\nlong text",
        ),
        (
            "<section><h1>t</h1>long text</section><section>more</section>",
            "t\n\nlong text\n\nmore",
        ),
        (
            "<body><div><a>a menu that is far longer than the text</a></div><p>x</body>",
            "x",
        ),
        ("<div id=a><h1>t</h1></div><div id=b><p>text</div>", "t\n\ntext"),
        (
            "<div id=a><h2>t</h2><p>text</div><div id=b>" + "<div><p>wow</div>" * 9,
            "t\n\ntext",
        ),
        ("<h1>t</h1><p>x<div><h3>2 Comments</h3><p>a long comment</div>", "t\n\nx"),
        ("<nav>only a menu</nav>", ""),
        (
            "<div class=content-sidebar-wrap><article><h2>t</h2><p>x</article></div>",
            "t\n\nx",
        ),
        ("<div class=sidebar-wrap><article><h2>t</h2><p>x</article></div>", "t\n\nx"),
        ("<form><nav>menu</nav><h2>t</h2><p>x</p></form>", "t\n\nx"),
        (
            "<h1>Site</h1><article class='post comments-open'><h2>t</h2><p>a text",
            "t\n\na text",
        ),
        (
            "<article><h1>t</h1><p>a long text</p><h2 id=related-work>r</h2>"
            "<section id=social-impact><h2>s</h2><p>x</section><p class=share-this>no</article>",
            "t\n\na long text\n\nr\n\ns\n\nx",
        ),
        (
            "<article><h1>a title</h1><div class=social-on><p>x</div></article>o",
            "a title\n\nx",
        ),
        (
            "<pre>x <span class=hljs-comment># a</span> <i class=comment># b</i></pre>",
            "x # a # b",
        ),
        (
            "<article><h1>t</h1><section><h2>4. Responses</h2><p>x</section>"
            "<section><h3>3 comments</h3><article>a long comment</article></section></article>",
            "t\n\n4. Responses\n\nx",
        ),
        (
            "<h1>title</h1><p>a text</p><div class=user-comment><p>a long comment",
            "title\n\na text",
        ),
    ],
)
def test_extracts_article_text_from_markup(page, expected):
    assert extract_article_text(Page(page)) == (expected, 0)


@pytest.mark.parametrize(
    "piece", ["<div>", "<b>", "</i>", "<p><b>", "<article><h1>", "<li>"]
)
def test_handles_deeply_nested_or_malformed_html(piece):
    assert (
        extract_article_text(
            Page(f"{piece * 30_000}&#{'0' * 9000}120;&#{'9' * 9000};")
        )[0]
        == "x\ufffd"
    )


@given(
    st.lists(
        st.sampled_from(
            [*"<>/='\"! -&#;a", "<p>", "</p>", "<h1>", "<main>", "<article>", "<script"]
        )
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(fragments):
    text, _ = extract_article_text(Page("".join(fragments)))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def test_template_without_semantic_markup_is_removed_only_on_its_host(spark):
    def make_page(page_id: int) -> str:
        shared = "<p>A sentence that articles share.</p>" * (page_id % 3 == 0)
        article = f"<div class=s><p>{make_text(3, page_id)}</p><p>Tell a friend!</p>{shared}</div>"
        advert = f"<div class=r>Offer {page_id % 4}</div>"
        return f"<div class=t id=n{page_id}>Welcome to <b>our</b> site</div>{advert}{article}"

    *same_host_texts, other_host_text = texts(
        spark,
        [
            *((f"http://A.test/{n}", make_page(n)) for n in range(12)),
            ("http://b.test/", make_page(1)),
        ],
    )
    assert same_host_texts == [
        make_text(3, n) + "\n\nA sentence that articles share." * (n % 3 == 0)
        for n in range(12)
    ]
    assert (
        other_host_text
        == f"Welcome to our site\n\nOffer 1\n\n{make_text(3, 1)}\n\nTell a friend!"
    )


@pytest.mark.parametrize("box", ["article", "div"])
def test_preserves_headings_and_cells_shared_by_all_articles(spark, box):
    def make_recipe_page(n: int) -> str:
        details = f"<table><tr><td>Serves</td><td>{n}</td></table><div><h2>Ingredients</h2></div>"
        details += f"<div class=time>Ready in {n} hours</div>"
        article = f"<h1>Dish {n}</h1>{details}<ul><li>salt<li>{make_text(1, n)}</ul><p>{make_text(9, n)}</p>"
        return f"<div id=top><h2>Our kitchen</h2></div><{box}>{article}</{box}>"

    assert texts(
        spark, [(f"http://a.test/{n}", make_recipe_page(n)) for n in range(6)]
    ) == [
        f"Dish {n}\n\nServes\n\n{n}\n\nIngredients\n\nReady in {n} hours\n\n"
        f"salt\n\n{make_text(1, n)}\n\n{make_text(9, n)}"
        for n in range(6)
    ]


def test_host_templates_match_reference_implementation(spark, sample):
    articles_by_host = defaultdict(dict)
    for row in read_sample_rows(sample, "pages"):
        page, articles = (
            Page(row["html"]),
            articles_by_host[row["url"].split("/")[2].lower()],
        )
        blocks = [
            element for element in page.elements[1:] if element.tag not in INLINE_TAGS
        ]
        hashes = sorted(
            {block.subtree for block in blocks} | {block.pattern for block in blocks}
        )
        articles[extract_article_text(page)] = min(
            hashes, articles.get(extract_article_text(page), hashes)
        )
    expected = {}
    for host, articles in articles_by_host.items():
        counts = Counter(
            block_hash for hashes in articles.values() for block_hash in hashes
        )
        if recurring := {
            block_hash for block_hash, page_count in counts.items() if page_count >= 3
        }:
            threshold = max(4, 0.8 * len(articles))
            expected[host] = {
                block_hash
                for block_hash in recurring
                if counts[block_hash] >= threshold
            }, recurring
    actual = find_templates(queries.read_table(spark, sample, "pages")).collect()
    assert {
        row.host: ({*row.site_wide}, {*row.recurring}) for row in actual
    } == expected


def test_recurrence_alone_removes_menus_and_footers_on_large_hosts(spark, sample):
    pages_df = queries.read_table(spark, sample, "pages")
    rows = records(extract_main_text(pages_df, by_markup=False))
    pages_per_host = Counter(row["url"].split("/")[2].lower() for row in rows)
    large_host_rows = [
        row for row in rows if pages_per_host[row["url"].split("/")[2].lower()] >= 9
    ]
    assert len(large_host_rows) > 50
    for row in large_host_rows:
        menu = re.findall(r"<li><a [^>]*>([^<]*)</a>", row["html"])
        assert extract_article_text(Page(row["html"]))[0] in row["text"]
        assert "©" not in row["text"] and "\n\n".join(menu) not in row["text"]


def test_duplicate_articles_are_not_treated_as_templates(spark):
    duplicates = [
        ("http://a.test/", f"<nav>{n}</nav><div><p>The story</p></div>")
        for n in range(30)
    ]
    near_duplicates = [
        ("http://b.test/", f"<article><p>The long story</p><p>{n}</p></article>")
        for n in range(9)
    ]
    assert texts(spark, duplicates + near_duplicates) == [
        *["The story"] * 30,
        *(f"The long story\n\n{n}" for n in range(9)),
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, frames.BROADCAST_BYTES])
def test_extracts_articles_from_sample_pages(
    spark, sample, monkeypatch, broadcast_bytes
):
    def extract_expected_text(page: str) -> str:
        parts = re.split("<p>|</h1>", re.search("(?s)<article>(.*)</article>", page)[1])
        blocks = (html.unescape(re.sub("<[^>]*>", "", part)).split() for part in parts)
        return "\n\n".join(" ".join(block) for block in blocks if block)

    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    expected = {
        row["page_id"]: extract_expected_text(row["html"])
        for row in read_sample_rows(sample, "pages")
    }
    actual = records(queries.page_texts(spark, sample))
    assert {row["page_id"]: row["text"] for row in actual} == expected
    assert all(row["n_chars"] == len(row["text"]) for row in actual)


def test_handles_nulls_long_pages_duplicate_rows_and_conflicting_columns(spark):
    long_text = make_text(300_000, 1)
    rows = [
        (None, None, "<p>😀"),
        (1, "", None),
        (2, "x", ""),
        *[(3, "http://a.test", f"<p>{long_text}")] * 2,
    ]
    pages_df = with_conflicting_columns(
        create_literal_df(spark, rows, PAGES_SCHEMA),
        "text",
        "host",
        "site",
        "recurring",
    )
    assert collect_sorted(
        extract_main_text(pages_df), "page_id", "text", "n_chars", "site", "host"
    ) == [
        (page_id, text, len(text), "mine", "mine")
        for page_id, text in [
            (None, "😀"),
            (1, ""),
            (2, ""),
            (3, long_text),
            (3, long_text),
        ]
    ]
    assert texts(spark, []) == []
