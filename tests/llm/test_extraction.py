"""Tests for main text extraction using tag-path ratios. All pages, including malformed ones, are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.llm import queries
from candlemill.llm.extraction import THRESHOLD, extract_main_text
from candlemill.llm.kernels.tag_paths import main_text
from tests.llm.corpus import make_df, generate_text, with_clashing_columns

FIRST, SECOND, THIRD, CHATTER = (
    f"{generate_text(n, 30)} {generate_text(-n, 25)}" for n in range(1, 5)
)
ARTICLE_HTML = f"<p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p>"
HTML_FRAGMENTS = [
    *"< > </ /> <! <![ <? <!-- & &# ; = ' p a li td div h1 svg script br x .".split(),
    " ",
    "\n",
]
NAV_LINKS_HTML = "<a href=/a>Home</a> <a href=/b>World news</a> <a href=/c>Sport</a>"


def blocks(page: str) -> list[str]:
    return main_text(page, THRESHOLD).splitlines()


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><aside><p>{CHATTER}</aside>",
        f"<div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div><p>Read our other titles.</p></div></div><div>All ours.</div>",
        f"<div class=x1>{NAV_LINKS_HTML}</div><div class=kq>{ARTICLE_HTML}</div><div class=zz><p>Made with care, since 1999.</div>",
        f"<table><tr><td>{NAV_LINKS_HTML}<td>{FIRST}<br>{SECOND}<br><br>{THIRD}<tr><td>Write to us, any time.</table>",
        f"<div>{NAV_LINKS_HTML}</div><div><div>{FIRST}</div><div>{SECOND}</div><div>{THIRD}</div></div><div><p>Bye.</div>",
        f"<main>{ARTICLE_HTML}<section id=comments>{f'<article><p>{CHATTER}</p></article>' * 30}</section></main>",
        f"<article><p>{FIRST}<div class='adSlot'>{CHATTER}</div><p>{SECOND}<form>Join, now.</form><p>{THIRD}</article>",
        f"<form><div class=sidebar-layout><main>{ARTICLE_HTML}</main><div class=sidebar>{CHATTER}</div></div></form>",
        f"<article class='post tag-social'>{ARTICLE_HTML}<ul><li>{NAV_LINKS_HTML}<li>{NAV_LINKS_HTML}</ul><footer>Filed.</footer></article>",
        f"<div role=dialog>{CHATTER}</div><p hidden>{CHATTER}</p><script>a='</p>x'</script><style>p{{}}</style>{ARTICLE_HTML}",
    ],
    ids="semantic nameless meaningless table div-paragraphs comments inserts wrapped link-list unseen".split(),
)
def test_extracts_only_article_text(page):
    assert blocks(
        f"<html><head><title>Title</title></head><body>{page}</body></html>"
    ) == [FIRST, SECOND, THIRD]


def test_keeps_short_blocks_within_main_content():
    page = f"<div><h2>Part</h2>{ARTICLE_HTML}<ul><li>one<li>two</ul><table><tr><td>1<td>2</table><p>No.</div><div>Imprint</div>"
    assert blocks(page) == ["Part", FIRST, SECOND, THIRD, "one", "two", "1", "2", "No."]


TITLE = "<h1>Headline</h1>"
SUBTITLE = "<h2>Headline</h2>"
REMARKS = f"<p>{CHATTER}</p>" * 9
REPLIES_HTML = f"<article><h3>A reader</h3><p>{CHATTER}</p></article>" * 9
COMMENT_THREAD_HTML = (
    "<h3>Your views</h3>"
    + f"<div><div><a href=/u>A reader</a> on Monday</div><p>{CHATTER}</p></div>" * 9
)
HEADLINE_CASES = {
    "own-header": f"<header>Site</header><article><header>{TITLE}</header><div>{ARTICLE_HTML}</div></article>",
    "header-in-main": f"<header>{NAV_LINKS_HTML}</header><main><header>{TITLE}</header>{ARTICLE_HTML}</main>",
    "named-header": f"<div class=post><div class=entry-header>{TITLE}</div><div class=entry-text>{ARTICLE_HTML}</div></div>",
    "headline-above": f"<nav>{NAV_LINKS_HTML}</nav>{TITLE}<div class=text>{ARTICLE_HTML}</div><footer>{CHATTER}</footer>",
    "named-after-sidebar": f"<div class=content-sidebar-wrap><article>{SUBTITLE}{ARTICLE_HTML}</article></div>",
    "named-after-comments": f"<article class='post comments-open'>{SUBTITLE}{ARTICLE_HTML}</article>",
    "outweighed-wrapper": f"<div class=sidebar-right><main>{TITLE}{ARTICLE_HTML}</main></div><div id=comments>{REMARKS}</div>",
    "page-in-a-form": f"<form><div class=menu>{NAV_LINKS_HTML}</div><div class=story>{SUBTITLE}{ARTICLE_HTML}</div></form>",
    "articles-beside": f"<main><article>{TITLE}{ARTICLE_HTML}</article><section>{REPLIES_HTML}</section></main>",
    "articles-inside": f"<article>{TITLE}{ARTICLE_HTML}<section>{REPLIES_HTML}</section></article>",
    "story-in-inner-article": f"<article>{TITLE}<article>{ARTICLE_HTML}</article></article>",
    "one-long-comment": f"<article>{SUBTITLE}{ARTICLE_HTML}</article><div id=comments><article><h3>Me</h3>{REMARKS}</div>",
    "main-by-role": f"<div role=main>{SUBTITLE}{ARTICLE_HTML}</div><div class=k>{REMARKS}</div>",
    "microdata": f"<div itemprop=articleBody>{SUBTITLE}{ARTICLE_HTML}</div><div itemprop=comment>{REMARKS * 99}</div>",
    "inline-advert": f"<article>{TITLE}<p>{FIRST}<span class=ad>Buy now.</span><p>{SECOND}<p>{THIRD}</article>",
    "body-named-after-sharing": f"<article>{TITLE}<div class='article-body share-enabled'>{ARTICLE_HTML}</div></article>",
    "nameless-thread-beside": f"<div>{SUBTITLE}{ARTICLE_HTML}</div><div>{COMMENT_THREAD_HTML}</div>",
    "nameless-thread-inside": f"<div>{TITLE}{ARTICLE_HTML}<div>{COMMENT_THREAD_HTML}</div></div>",
    "thread-of-one-class": f"<div>{TITLE}{ARTICLE_HTML}<div>{COMMENT_THREAD_HTML.replace('<div><div>', '<div class=k><div>')}</div></div>",
    "remarks-in-main": f"<main><article>{TITLE}{ARTICLE_HTML}</article><section>{REMARKS * 9}</section></main>",
    "site-name": f"<div><h1><a href=/>Site</a></h1><p>{CHATTER[:90]}</div><div>{SUBTITLE}{ARTICLE_HTML}</div>",
    "flat": f"<div>{NAV_LINKS_HTML}</div><div>We count visits.</div>{TITLE}{ARTICLE_HTML}<div><p>Made with care, since 1999.</div>",
    "one-frame": f"<div><div>We count visits.</div>{TITLE}<div class=kq>{ARTICLE_HTML}</div><div class=zz>Bye.</div></div>",
}


@pytest.mark.parametrize("page", HEADLINE_CASES.values(), ids=HEADLINE_CASES.keys())
def test_extracts_only_headline_and_article(page):
    assert blocks(page) == ["Headline", FIRST, SECOND, THIRD]


@pytest.mark.parametrize(
    "story",
    [
        f"<div>{ARTICLE_HTML}</div><div><p>See <a href=/a>this</a>.</div><div><p>See <a href=/a>this</a>.</div>",
        f"{ARTICLE_HTML}<div class=box>See <a href=/a>this</a>.</div><p>See this.",
        f"{ARTICLE_HTML}<ul>{'<li>See <a href=/a>this</a>.' * 2}</ul>",
    ],
    ids=["sections", "box-between-paragraphs", "list"],
)
def test_keeps_short_trailing_article_blocks_in_page_wrapper(story):
    page = f"<div><div>{NAV_LINKS_HTML}</div>{TITLE}{story}</div>"
    assert blocks(page) == ["Headline", FIRST, SECOND, THIRD, "See this.", "See this."]


def test_bylined_text_without_preceding_article_is_not_treated_as_comment():
    byline = "<div>By <a href=/w>a writer</a></div>"
    page = f"<div class=notice>{CHATTER}</div><div>{byline}{ARTICLE_HTML}</div><div><div>{NAV_LINKS_HTML}</div><p>All ours.</div>"
    assert blocks(page) == ["By a writer", FIRST, SECOND, THIRD]
    assert (
        blocks(f"<div class=post>{byline}<p>{FIRST}</div>" * 2)
        == ["By a writer", FIRST] * 2
    )


def test_normalizes_inline_markup_entities_and_whitespace():
    page = "<p> A &amp;amp; <b>b</b><i>c</i>\n\t<a href=x>d</a>&#x20AC;&nbsp;&lt;p&gt; 1 < 2, <!-- no -->yes. "
    assert blocks(page + "<p><b>Open") == ["A &amp; bc d€ <p> 1 < 2, yes.", "Open"]


def test_boilerplate_only_page_yields_no_text():
    assert (
        blocks(
            f"<nav>{NAV_LINKS_HTML}</nav><div class=ad>{CHATTER}</div><article></article><footer>{FIRST}</footer>"
        )
        == []
    )


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert (
        blocks(f"<article>{ARTICLE_HTML * 5000}</article>")
        == [FIRST, SECOND, THIRD] * 5000
    )
    assert blocks("<div><b>" * 30_000 + ARTICLE_HTML) == [FIRST, SECOND, THIRD]
    assert blocks(f"<p>&#{'9' * 5000};") == ["\N{REPLACEMENT CHARACTER}"]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_non_empty_normalized_lines(fragments):
    assert all(
        line and line == " ".join(line.split()) for line in blocks("".join(fragments))
    )


def test_extracts_articles_from_sample_pages(spark, corpus_dir):
    def extract_article_text(page: str) -> str:
        parts = re.split(
            r"<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )

    expected = {
        row.page_id: extract_article_text(row.html)
        for row in queries.read(spark, corpus_dir, "pages").collect()
    }
    actual = queries.page_texts(spark, corpus_dir).collect()
    assert {row.page_id: (row.text, row.n_chars) for row in actual} == {
        n: (t, len(t)) for n, t in expected.items()
    }


def test_handles_null_and_duplicate_pages_and_column_name_collisions(spark):
    pages_df = make_df(
        spark,
        "pages",
        [(1, None, None), (2, "u", ""), *[(3, "u", "<p>\U0001f600")] * 2],
    )
    actual = extract_main_text(
        with_clashing_columns(pages_df).withColumn("text", pages_df.page_id)
    ).collect()
    assert sorted(
        (row.page_id, row.text, row.n_chars, row.score) for row in actual
    ) == [
        (1, "", 0, "mine"),
        (2, "", 0, "mine"),
        *[(3, "\U0001f600", 1, "mine")] * 2,
    ]
