"""Tests for main text extraction. All HTML pages defined here are synthetic."""

import html
import random
import re
import time

import pytest

from newsloom.llm import jobs
from newsloom.llm.main_text import extract_main_text, main_text
from tests.llm.support import with_conflicting_columns
from tests.support import rows, run_sql, table, to_sorted_tuples

STOP_WORDS = {"the", "of", "and", "a", "to", "in", "is", "we", "this"}
PROSE = (
    "The council met in the hall and agreed to a plan. " * 3
    + "Work on the bridge is to start in the spring."
)
BOILERPLATE = (
    "We use this and that to improve the site, and we hope the visit is a pleasure to all of the people. "
    * 2
)
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">News</a></ul>'
PAGES_SCHEMA = "page_id bigint, url string, html string"

LAYOUTS = {
    "semantic markup": (
        f"<header><h1>Site</h1>{MENU}</header><main><article><header><h1>Bridge</h1></header><p>{PROSE}"
        f"<aside>{BOILERPLATE}</aside><p>Done.</article><section id=comments><article>{BOILERPLATE}</article></section></main>"
        f"<div>{BOILERPLATE}</div><footer>{BOILERPLATE}</footer>",
        f"Bridge {PROSE} Done.",
    ),
    "class names": (
        f'<body class="has-sidebar"><div class="cookieNotice">{BOILERPLATE}</div><div class="post tag-social"><p>Short.</p>'
        f'<div class="ad-slot">Buy</div><p>Brief.</p><p class=promo>Buy<p>{PROSE}</div><div id=sidebar>{BOILERPLATE}</div>',
        f"Short. Brief. {PROSE}",
    ),
    "no hints at all": (
        f"<div>{MENU}</div><div>Log in</div><div><h2>Bridge</h2><div>First.</div><div>{PROSE}</div><div>Middle.</div>"
        f"<div>{PROSE}</div><div>Last.</div></div><div><h3>More</h3>{MENU}</div><div>All rights reserved</div>",
        f"Bridge First. {PROSE} Middle. {PROSE} Last.",
    ),
    "prose around the article, under names that say nothing": (
        f"<div class=x1>{BOILERPLATE}</div><div class=x2><div class=x3><h1><a href=/>Bridge</a></h1><p>{PROSE}<p>{PROSE}"
        f"</div><div class=x4><div><p>{BOILERPLATE}</div><div><p>{BOILERPLATE}</div><div><p>{BOILERPLATE}</div></div></div>",
        f"Bridge {PROSE} {PROSE}",
    ),
    "comments and teasers as further articles": (
        f"<main><article><h1>Bridge</h1><p>{PROSE}<section><article><p>{BOILERPLATE}</article></section></article>"
        f"<article><h2>Other news</h2><p>{BOILERPLATE}</article><div><p>{BOILERPLATE}</div></main>",
        f"Bridge {PROSE}",
    ),
    "a headline above the article": (
        f"<div><h1>Site</h1>{MENU}</div><div><h1>Bridge</h1><article><p>{PROSE}</article></div><div>{BOILERPLATE}</div>",
        f"Bridge {PROSE}",
    ),
    "a headline deep in the article's header": (
        f"<article><header><div><h1>Bridge</h1></div><p>By Someone</header><p>{PROSE}</article>",
        f"Bridge {PROSE}",
    ),
    "a teaser with a headline of its own": (
        f"<main><article><h1>Other</h1><p>Soon.</article><article><h1>Bridge</h1><p>{PROSE}</article></main>",
        f"Bridge {PROSE}",
    ),
    "comments that only their heading gives away": (
        f"<div id=content><h1>Bridge</h1><p>{PROSE}<div><h3>Related articles</h3><p>{BOILERPLATE}</div><p>{PROSE}"
        f"<h2>Comments on the plan differ</h2><p>{PROSE}<h3>2 Comments:</h3><div><h4>Ann</h4><p>{BOILERPLATE}</div></div>",
        f"Bridge {PROSE} {PROSE} Comments on the plan differ {PROSE}",
    ),
    "a section after such a heading": (
        f"<article><h2>See also</h2><p>{BOILERPLATE}<h2>Bridge</h2><p>{PROSE}</article>",
        f"Bridge {PROSE}",
    ),
    "teasers in the middle of the text": (
        f"<div class=main-header><div><h1>Site</h1></div></div>"
        f"<article><p>{PROSE}<h3>Related stories</h3>{MENU}<p>{PROSE}</article>",
        f"{PROSE} {PROSE}",
    ),
    "a short article in a box with a misleading name": (
        f"<div class=sidebar-layout><article><h1>Bridge</h1><p>Done.</article></div><footer>{BOILERPLATE}</footer>",
        "Bridge Done.",
    ),
    "a layout table": (
        f"<table><tr><td>{MENU}<td><p>{PROSE}<p>End.<tr><td>&copy; 2026 Someone</table>",
        f"{PROSE} End.",
    ),
    "a form around everything": (
        f"<form><nav>{MENU}</nav><div><h1>Bridge</h1><p>{PROSE}</p></div></form><form>Your address <input></form>",
        f"Bridge {PROSE}",
    ),
    "links in and after the text": (
        f'<article><p>{PROSE} See <a href="/x">the plan</a>.</p><h2>Read next</h2>{MENU}</article>',
        f"{PROSE} See the plan.",
    ),
    "lists and tables without stop words": (
        f"{MENU}<article><h1>Scores</h1><ul><li>one<li>two</ul><table><tr><td>3<td>4</table></article>",
        "Scores one two 3 4",
    ),
    "references, white space and inline markup": (
        "<p>  caf&eacute; &amp;&#32;t<b>e</b>a<br>&lt;p&gt;\n\t&#x96EA;&nbsp;x </p>",
        "café & tea <p> 雪 x",
    ),
    "what nobody sees": (
        '<title>T</title><style>p{}</style><script>a="<p>x</p>"</script><!-- <p>c</p> --><p hidden>h</p>'
        '<p style="display: none">n</p><p>Seen<button>Share</button></p>',
        "Seen",
    ),
    "broken markup": (
        "</div></p><p><i>open <b>tags</i> < 3 <![x]> & more</b></u><a href",
        "open tags < 3 & more",
    ),
    "a wrapper named after the sidebar that it makes room for": (
        f"<div class=content-sidebar-wrap><article><h2>Bridge</h2><p>{PROSE}</article><aside>{BOILERPLATE}</aside></div>",
        f"Bridge {PROSE}",
    ),
    "such a wrapper without an article element, and longer comments": (
        f"<div class=content-sidebar-wrap><h2>Bridge</h2><p>{PROSE}</div><div id=comments>{BOILERPLATE * 3}</div>",
        f"Bridge {PROSE}",
    ),
    "a sidebar with more prose than the article": (
        f"<div><h2>Bridge</h2><p>{PROSE}</div><div id=sidebar><p>{BOILERPLATE}<p>{BOILERPLATE}</div>",
        f"Bridge {PROSE}",
    ),
    "bodies and sections whose names have a word for furniture": (
        f'<article><h1>Bridge</h1><div class="article-body ad-free"><p>{PROSE}</div><section id=social-policy>'
        f'<h2>Policy</h2><p>{PROSE}</section><div class="entry-content share-enabled"><p>{PROSE}</div>'
        "<div class=side-by-side><p>It is done.</div><div class=share-this-story>Share this</div></article>",
        f"Bridge {PROSE} Policy {PROSE} {PROSE} It is done.",
    ),
    "a live report": (
        f"<article><h1>Live</h1><p>Follow us here.<section><article><header><h2>10:00</h2></header><p>{PROSE}</article>"
        f"<article><p>{PROSE}</article></section><div class=post-comments><article>{BOILERPLATE}</article></div></article>",
        f"Live Follow us here. 10:00 {PROSE} {PROSE}",
    ),
    "a lead in the article's header": (
        f"<header><p>{BOILERPLATE}</header><article><header><h1>Bridge</h1><p>It is to open.</header><p>{PROSE}</article>",
        f"Bridge It is to open. {PROSE}",
    ),
    "a lead between the headline and a box named like the article": (
        f"<div>{BOILERPLATE}</div><div><h1>Bridge</h1><p>{PROSE}<div class=entry-content><p>{PROSE}</div></div>",
        f"Bridge {PROSE} {PROSE}",
    ),
    "adverts in inline elements, and comments in code": (
        f"<article><p>{PROSE}</p><ins class=adsbygoogle>{BOILERPLATE}</ins><p>Before <span class=advert>Buy</span> after."
        "<pre>x <span class=comment># why</span></pre></article>",
        f"{PROSE} Before after. x # why",
    ),
    "responses": (
        f"<div id=content><h1>Bridge</h1><p>{PROSE}<h3>Responses</h3><p>{PROSE}<h3>3 Responses to “Bridge”</h3>"
        f"<ol class=commentlist><li><p>{BOILERPLATE * 9}</ol></div>",
        f"Bridge {PROSE} Responses {PROSE}",
    ),
    "very long references": (
        f"<p>&#{'0' * 5000}65; &#{'7' * 5000}; &#{'0' * 20};",
        "A \ufffd \ufffd",
    ),
    "an advert beside an empty article": (
        f"<div class=ad>{BOILERPLATE}</div><article></article>",
        "",
    ),
    "only furniture": (f"<nav>{MENU}</nav><footer>{BOILERPLATE}</footer>", ""),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_layout(layout):
    page, expected = LAYOUTS[layout]
    assert main_text(page, STOP_WORDS) == expected


def test_preserves_paragraphs_in_random_wrappers_with_compound_names():
    rng = random.Random(1)
    boilerplate_words = "ad comments cookie footer header menu nav related search share side sidebar social widget".split()
    neutral_words = ["free", "has", "policy", "theme", "x1"]
    containers = [
        "<article>{}</article>",
        "<main>{}</main>",
        "<div class=post>{}</div>",
    ]

    def wrap_randomly(content: str, max_depth: int) -> str:
        for _ in range(rng.randint(0, max_depth)):
            words = rng.sample(
                [rng.choice(boilerplate_words), rng.choice(neutral_words)], 2
            )
            names = rng.choice("-_").join(words) + rng.choice(
                ["", " content", " wrap", " post-body"]
            )
            tag = rng.choice(["div", "section"])
            content = (
                f'<{tag} {rng.choice(["class", "id"])}="{names}">{content}</{tag}>'
            )
        return content

    for _ in range(1500):
        paragraphs = [
            f"{rng.choice([PROSE, 'It is short.'])} Part {i}."
            for i in range(rng.randint(1, 6))
        ]
        title = rng.choice(
            ["<h1>Bridge</h1>", "<h2>Bridge</h2>", "<header><h1>Bridge</h1></header>"]
        )
        body = wrap_randomly(
            "".join(wrap_randomly(f"<p>{text}</p>", 2) for text in paragraphs), 2
        )
        container = rng.choice(containers).format(title + body)
        page = f"<nav>{MENU}</nav>{wrap_randomly(container, 3)}<div class=comments>{BOILERPLATE}</div><footer>{BOILERPLATE}</footer>"
        assert main_text(page, STOP_WORDS) == " ".join(["Bridge", *paragraphs]), page


def test_two_pass_classification_matches_reference_without_markup_hints():
    rng = random.Random(2)
    labels = {
        PROSE: "good",
        "Short note": "open",
        "word " * 40 + "list": "open",
        '<a href="/">Home</a>': "bad",
    }
    for _ in range(500):
        texts = rng.sample([PROSE, *rng.choices(list(labels), k=11)], 12)
        classified = [
            (i, labels[text]) for i, text in enumerate(texts) if labels[text] != "open"
        ]

        def is_kept(i: int) -> bool:
            before = [label for j, label in classified if j <= i]
            after = [label for j, label in classified if j >= i]
            return "good" in before[-1:] + after[:1]

        expected = " ".join(text for i, text in enumerate(texts) if is_kept(i))
        assert (
            main_text("".join(f"<p>{text}</p>" for text in texts), STOP_WORDS)
            == expected
        )


def test_very_deep_and_very_long_pages_take_linear_time():
    start = time.process_time()
    assert main_text(
        "<div>word " * 30_000 + "</span>" * 30_000, STOP_WORDS
    ) == " ".join(["word"] * 30_000)
    assert time.process_time() - start < 20


def test_handles_null_empty_and_duplicate_pages(spark):
    pages_df = with_conflicting_columns(
        table(
            spark,
            PAGES_SCHEMA,
            [(None, None, None), (1, "u", ""), *[(2, "v", f"<p>{PROSE}")] * 2],
        )
    )
    extracted_df = extract_main_text(pages_df.selectExpr("*", "'old' AS Text"))
    assert rows(extracted_df, "page_id", "text") == [
        (None, ""),
        (1, ""),
        (2, PROSE),
        (2, PROSE),
    ]
    assert rows(extracted_df.drop("text")) == rows(pages_df)
    assert rows(extract_main_text(pages_df.limit(0))) == []


def test_job_extracts_exact_article_text_from_sample_pages(spark, data_dir):
    def extract_article_text(page: str) -> str:
        inner_html = re.sub(
            "</?b>", "", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = to_sorted_tuples(run_sql(data_dir, "SELECT page_id, url, html FROM pages"))
    expected = [
        (page_id, url, extract_article_text(page), len(extract_article_text(page)))
        for page_id, url, page in pages
    ]
    assert rows(jobs.html_main_text(spark, data_dir)) == expected
