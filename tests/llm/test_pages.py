"""Tests for main text extraction and URL filtering on synthetic pages and the sample dataset."""

import html
import re

import pytest

from rainshed.llm import queries
from rainshed.llm.main_text import extract_main_text
from rainshed.llm.urls import SOFT_TERMS, STRICT_TERMS, Rule, Vocabulary, judge_urls

LONG_PARAGRAPH = " ".join(
    ["The rain that fell in the hills is now on its way to the lake."] * 4
)
MEDIUM_PARAGRAPH = (
    "It was the first time in a year that the river had come up to the old bridge."
)
KEYWORD_SPAM = " ".join(["cheap flights hotels"] * 12)
NAV_LINKS_HTML = "<div><a href='/'>Home</a> | <a href='/news'>All the news</a></div>"
PAGE_CASES = {
    "null": (None, []),
    "empty": ("", []),
    "only furniture": (f"<nav>{LONG_PARAGRAPH}</nav>{NAV_LINKS_HTML}", []),
    "short between good": (
        f"<p>{LONG_PARAGRAPH}<p>Yes.<p>{LONG_PARAGRAPH}",
        [LONG_PARAGRAPH, "Yes.", LONG_PARAGRAPH],
    ),
    "short between bad": (
        f"{NAV_LINKS_HTML}<p>Sign in</p>{NAV_LINKS_HTML}<p>{LONG_PARAGRAPH}",
        [LONG_PARAGRAPH],
    ),
    "short at the borders": (
        f"{NAV_LINKS_HTML}<p>Print<p>{LONG_PARAGRAPH}<p>Top</p>{NAV_LINKS_HTML}",
        [LONG_PARAGRAPH],
    ),
    "likely moves the border": (
        f"<p>{LONG_PARAGRAPH}<p>So.<p>{MEDIUM_PARAGRAPH}<p>Top</p>{NAV_LINKS_HTML}",
        [LONG_PARAGRAPH, "So.", MEDIUM_PARAGRAPH],
    ),
    "likely between bad": (
        f"<p>{MEDIUM_PARAGRAPH}</p>{NAV_LINKS_HTML}<p>{LONG_PARAGRAPH}",
        [LONG_PARAGRAPH],
    ),
    "title": (
        f"{NAV_LINKS_HTML}<p>Print<h1>Flood</h1><p>Today<p>{LONG_PARAGRAPH}",
        ["Flood", "Today", LONG_PARAGRAPH],
    ),
    "no stop words": (
        f"<p>{LONG_PARAGRAPH}<p>{KEYWORD_SPAM}<p>{LONG_PARAGRAPH}",
        [LONG_PARAGRAPH, LONG_PARAGRAPH],
    ),
    "no good block": (f"{NAV_LINKS_HTML}<p>{MEDIUM_PARAGRAPH}", [MEDIUM_PARAGRAPH]),
    "marked article": (
        f"""<body class="has-sidebar"><header><h1>Site</h1></header><div id=cookie-notice>{LONG_PARAGRAPH}</div><main><p>{LONG_PARAGRAPH}
        <article class="tag-cookies"><header><h1>Flood</h1><p>By Jo</header><p>Hi.<div class="ad">{LONG_PARAGRAPH}</div>
        <ul><li>{KEYWORD_SPAM}<li>日本語</ul>{NAV_LINKS_HTML}<form><label>{LONG_PARAGRAPH}</form>
        <section class="comments"><article><p>{LONG_PARAGRAPH}</article></section></article></main><aside>{LONG_PARAGRAPH}</aside>""",
        [LONG_PARAGRAPH, "Flood", "Hi.", KEYWORD_SPAM, "日本語"],
    ),
    "page within a form": (
        f"<a href=#top>Skip</a><form><nav>{LONG_PARAGRAPH}</nav><h1>Flood</h1><p>{LONG_PARAGRAPH}<div id=comments>{LONG_PARAGRAPH}</div></form>",
        ["Flood", LONG_PARAGRAPH],
    ),
    "page named after its sidebar": (
        f"<div class=sidebar-left><aside>{LONG_PARAGRAPH}</aside><article><h1>Flood</h1><p>Hi.</article></div>",
        ["Flood", "Hi."],
    ),
    "main role within a form": (
        f"<form><p>{MEDIUM_PARAGRAPH}<div role=main><p>Hi.</div></form><footer>{LONG_PARAGRAPH}",
        ["Hi."],
    ),
    "titled furniture only": (
        f"<div class=header><h1>Site</h1><p>{LONG_PARAGRAPH}</div><div class=footer>{LONG_PARAGRAPH}</div>",
        [],
    ),
    "comments only": (
        f"<div class=comments><article><p>{LONG_PARAGRAPH}</article></div>",
        [],
    ),
    "marked teaser": (
        f"<p>{LONG_PARAGRAPH}<p>{LONG_PARAGRAPH}</p>{NAV_LINKS_HTML}<article>Next: frost</article>",
        [LONG_PARAGRAPH, LONG_PARAGRAPH],
    ),
    "short titled article": (
        f"<p>{LONG_PARAGRAPH}<article><h1>Frost</h1></article>",
        [LONG_PARAGRAPH, "Frost"],
    ),
    "story in main beside teasers": (
        f"<main><h1>Flood</h1><p>{LONG_PARAGRAPH}<p>Hi.</main>{NAV_LINKS_HTML}"
        + f"<article>{MEDIUM_PARAGRAPH}</article>" * 2,
        ["Flood", LONG_PARAGRAPH, "Hi.", MEDIUM_PARAGRAPH, MEDIUM_PARAGRAPH],
    ),
    "unmarked story beside teasers": (
        f"<div>{LONG_PARAGRAPH}</div>{NAV_LINKS_HTML}"
        + f"<article>{MEDIUM_PARAGRAPH}</article>" * 2,
        [LONG_PARAGRAPH],
    ),
    "story outweighed by teasers": (
        f"<div>{LONG_PARAGRAPH}</div>{NAV_LINKS_HTML}"
        + f"<article>{MEDIUM_PARAGRAPH}</article>" * 6,
        [LONG_PARAGRAPH, *[MEDIUM_PARAGRAPH] * 6],
    ),
    "article without stop words beside prose": (
        f"<article><h1>洪水</h1><p>日本語</article>{NAV_LINKS_HTML}<p>{LONG_PARAGRAPH}",
        ["洪水", "日本語", LONG_PARAGRAPH],
    ),
    "markup": (
        """<ARTICLE><script>a = "</p><p>no"</SCRIPT><style>p {}</style><!-- <p>no --><svg/><p hidden>no
        <p title="a > b">x<b>y</b> &amp;lt; &eacute;&#x41;&#0000000066; 1 < 2\n\tz<br>w<br> <br>v<button>no</button>""",
        ["xy &lt; éAB 1 < 2 z w", "v"],
    ),
    "cut off": ("<article><p>kept<script>never closed", ["kept"]),
    "very long": (
        "<article>" + "<div><p>Line." * 20_000 + "&#" + "9" * 5000,
        ["Line."] * 19_999 + ["Line.\ufffd"],
    ),
    "endless tags": ("<a x='" * 20_000 + "<!--" * 20_000, []),
}
URL_CASES = {
    None: ("", "", None, "allow"),
    "example.net/de/": ("", "", None, "allow"),
    "HTTP://WWW.Éxample.NET/En/?a=/b#c": ("www.Éxample.net", "/En/", "net/", "block"),
    "http://a.example.net/en/porn": (
        "a.example.net",
        "/en/porn",
        "example.net/en/",
        "allow",
    ),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://example.net?/en/": ("example.net", "", None, "allow"),
    "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
    "x://example.com/de/\ny://org/fr/": (
        "example.com",
        "/de/\ny://org/fr/",
        "example.com/de/",
        "block",
    ),
    "http://internet/": ("internet", "/", None, "allow"),
    "http://a.test/free-%50ORN2": ("a.test", "/free-%50ORN2", None, "block"),
    "http://essex.test/alphabet/sextant": (
        "essex.test",
        "/alphabet/sextant",
        None,
        "allow",
    ),
    "http://poker.test/poker": ("poker.test", "/poker", None, "allow"),
    "http://poker.test/?q=bonus": ("poker.test", "/", None, "block"),
    "http://casino.test/casino": ("casino.test", "/casino", None, "block"),
    "http://casino.test/?q=bonus": ("casino.test", "/", None, "block"),
}


def create_pages_df(spark, rows):
    pages_df = spark.createDataFrame(
        list(rows), "page_id bigint, url string, html string"
    )
    return pages_df.selectExpr(
        "*", "1 AS text", "2 AS blocks", "3 AS host", "4 AS verdict"
    )


@pytest.fixture(scope="module")
def extracted(spark):
    pages_df = create_pages_df(
        spark, ((None, name, page_html) for name, (page_html, _) in PAGE_CASES.items())
    )
    return {row.url: row.text for row in extract_main_text(pages_df).collect()}


@pytest.mark.parametrize("name", PAGE_CASES)
def test_extracts_main_text(extracted, name):
    assert extracted[name] == "\n".join(PAGE_CASES[name][1])


def test_main_text_query_extracts_full_articles(spark, sample_folder):
    expected = {}
    for page in queries.read_table(spark, sample_folder, "pages").collect():
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1],
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<br?>", "", b)).split())
                    for b in blocks
                ),
            )
        )
        expected[page.page_id] = page.url, text, len(text)
    assert {
        row.page_id: row[1:]
        for row in queries.page_main_text(spark, sample_folder).collect()
    } == expected


def test_url_verdicts(spark):
    pages_df = create_pages_df(
        spark, [(i, url, None) for i, url in enumerate(URL_CASES)] * 2
    )
    rows = judge_urls(pages_df, queries.URL_RULES).collect()
    assert sorted(row[:5] for row in rows) == sorted(
        [(i, *fields) for i, fields in enumerate(URL_CASES.values())] * 2
    )


def test_default_vocabulary_blocks_each_spam_category_and_allows_clean_urls(spark):
    # All URLs are synthetic.
    spam_urls = "royal-casino.test a.test/casinos bets.test/win pills.test/cheap viagra.test a.test/ads/tracker"
    spam_urls += " a.test/free-prizes a.test/cracked-torrents a.test/adult-webcams"
    clean_urls = "a.test/adult-education a.test/free-range-farm a.test/cheap-irrigation a.test/storm-track a.test/win"
    clean_urls += " a.test/spam-filter a.test/oil-spills/winter a.test/alphabets/freedom a.test/roads/tracks"
    expected = dict.fromkeys(spam_urls.split(), "block") | dict.fromkeys(
        clean_urls.split(), "allow"
    )
    rows = judge_urls(
        create_pages_df(spark, ((None, f"https://{url}", None) for url in expected))
    ).collect()
    assert {row.host + row.path: row.verdict for row in rows} == expected


def test_custom_rules_and_vocabulary(spark):
    pages_df = create_pages_df(
        spark,
        [
            (1, "x://a.b/", None),
            (2, "x://c/red-green", None),
            (3, "x://c/red/green/blue", None),
        ],
    )
    rules = [Rule("allow", "b", "/"), Rule("block", "b", "/")]
    rows = sorted(
        judge_urls(
            pages_df,
            rules,
            Vocabulary(frozenset(), frozenset({"red", "green", "blue"}), 3),
        ).collect()
    )
    assert [(row.verdict, row.term_weight) for row in rows] == [
        ("block", 0),
        ("allow", 2 / 3),
        ("block", 1),
    ]


def test_url_query_matches_reference(spark, sample_folder):
    expected = {}
    for page in queries.read_table(spark, sample_folder, "pages").collect():
        matching_rules = [
            rule for rule in queries.URL_RULES if f".{rule.host}{rule.path}" in page.url
        ]
        rule = max(
            matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
        )
        words = set(re.findall("[a-z]+", page.url.lower()))
        term_verdict = (
            "block" if words & STRICT_TERMS or len(words & SOFT_TERMS) >= 2 else "allow"
        )
        expected[page.page_id] = (
            (rule.host + rule.path, rule.verdict) if rule else (None, term_verdict)
        )
    assert {(None, "block"), (None, "allow")} <= set(expected.values())
    assert {
        row.page_id: row[3:5]
        for row in queries.url_verdicts(spark, sample_folder).collect()
    } == expected


def test_empty_input(spark):
    assert extract_main_text(create_pages_df(spark, [])).collect() == []
    assert judge_urls(create_pages_df(spark, [])).collect() == []
