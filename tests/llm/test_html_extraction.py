"""Main text of small made-up pages."""

from __future__ import annotations

import random
import time
from collections import Counter

from stridelog.llm.html_extraction import extract_main_text, host_paths, main_text

STORY = "<h1>Title &amp; more</h1><p>First\n  <b>para</b>graph.<br>Same.<p class=x>Second one, which is longer than menus &lt;b&gt;.</p>"
TEXT = "Title & more\nFirst paragraph. Same.\nSecond one, which is longer than menus <b>."


def page(story, before="", after=""):
    return (f'<!DOCTYPE html><html><head><title>T</title><script>var a="</p><article>";</script></head><body><nav><ul><li><a href="/">'
            f'Home and many other links</a></ul></nav><!-- <p>ad --><div class="ad">Buy</div>{before}{story}{after}<footer>&copy; me</footer></body></html>')


def test_article_without_what_surrounds_it():
    assert main_text(page(f"<article>{STORY}</article>"), None) == TEXT
    inner = '<form><p>Mail<input></form><aside>See also</aside><section id="comments"><p>' + "A reader wrote this. " * 30 + "</section>"
    assert main_text(page(f"<article>{STORY}{inner}</article>"), None) == TEXT
    assert main_text(page(f'<div class="post has-sidebar">{STORY}</div>', '<div class="cookie-notice"><p>We use them</div>'), None) == TEXT


def test_article_keeps_what_stands_around_its_longest_part():
    title, words = "<h1>The title</h1>", "Words of the story. " * 20
    entry = f'<div class="entry-content"><p>{words}</p></div>'
    want = f"The title\n{words.strip()}"
    teasers = '<div class="more"><p>Another story of the day.</p></div>'
    for story in (f"<article>{title}{entry}</article>", f"<main>{title}{entry}</main>", f"<main>{title}<article>{entry}</article></main>",
                  f'<div class="post">{title}<div><div>{entry}</div></div></div>'):
        assert main_text(page(story), None) == main_text(page(story, after=teasers), None) == want
    assert main_text(page(title + entry), None) == want
    assert main_text(page(f"<main><article>{entry}</article>{teasers}</main>"), None) == words.strip()
    steps = f"<p>{'Before the list. ' * 18}</p><ul>{'<li>One of many steps to take.</li>' * 40}</ul>"
    for story in (f"<article>{steps}</article>", f'<div class="post">{steps}</div>', steps):
        assert main_text(page(story), None).split("\n") == [("Before the list. " * 18).strip()] + ["One of many steps to take."] * 40


def test_layouts_around_the_article():
    body = f"<p>{'Words of the story. ' * 20}</p>"
    want = "The title\n" + ("Words of the story. " * 20).strip()
    article = f"<article><h1>The title</h1>{body}</article>"
    menu = '<div class="sidebar"><p>Read this too.</p></div>'
    for story in (f'<div class="content-sidebar-wrap">{article}{menu}</div>', f'<div class="layout sidebar-right">{article}</div>',
                  f'<form action="/">{article}<input name=q></form>', f'<form><div class="post"><h1>The title</h1>{body}</div></form>',
                  f'<article><div class="entry-header"><h1>The title</h1></div>{body}</article>',
                  f"<article><header><h1>The title</h1></header>{body}</article>",
                  f'<article><h1 id="related-work">The title</h1>{body}</article>'):
        assert main_text(page(story), None) == want, story
    advert = f'<div class="ad"><p>{"Buy this now. " * 50}</div>'
    assert main_text(page("<article><h1>Short</h1></article>", advert), None) == "Short"


def test_broken_markup_takes_little_time():
    start = time.process_time()
    for broken in ("<a" * 500_000, "<a" * 500_000 + ">", '<a "' * 5_000 + ">", "<!" * 100_000):
        main_text(broken, None)
    assert time.process_time() - start < 2


def test_host_vote_against_counting(spark):
    pick = random.Random(1)
    kinds = ["post", "entry", "story"]
    pages = [(i, f"http://h{pick.randrange(4)}.com/{i}", page(f'<div class="{pick.choice(kinds)}">{STORY}</div>')) for i in range(60)]
    votes = {}
    for _, url, text in pages:
        kind = next(k for k in kinds if f'class="{k}"' in text)
        votes.setdefault(url.split("/")[2], Counter())[kind] += 1
    got = {r.host: r.path for r in host_paths(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {h: f"html>body>div.{max(c, key=lambda k: (c[k], k))}" for h, c in votes.items()}


def test_title_stays_on_all_pages_of_a_host(spark):
    story = '<article><h1>Title {0}</h1><div class="entry-content"><p>' + "Words of the story. " * 20 + "</p></div></article>"
    pages = [(i, "http://a.com/x", page(story.format(i))) for i in range(4)]
    texts = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert sorted(r.main_text.split("\n")[0] for r in texts) == [f"Title {i}" for i in range(4)]


def test_odd_pages():
    assert main_text(None, None) == main_text("", "html") == main_text("<p> </p>", None) == ""
    assert main_text("plain &am; a < b", None) == "plain &am; a < b"
    assert main_text("<div><p>cut off &amp", None) == "cut off &"
    assert main_text("<p>" + "word " * 100000, None) == ("word " * 100000).strip()
    assert main_text("<div>" * 3000 + "deep", None) == "deep"


def test_pages_follow_their_host(spark):
    listing = '<div class="teasers"><p>' + "Another story of the day. " * 20 + "</div>"
    pages = [(i, "http://a.com/x", page(f'<div class="story-{i}">{STORY}</div>'), None) for i in range(5)]
    pages += [(9, "http://A.com/y", page(f'<div class="story-9">{STORY}</div>', listing), None),
              (10, None, None, "z"), (11, "http://b.com", f"<p>{'only text ' * 9}", "z"), (11, "http://b.com", f"<p>{'only text ' * 9}", "z")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, path string")
    assert {r.host: r.path for r in host_paths(df).collect()}["a.com"] == "html>body>div.story-#"
    got = sorted((r.page_id, r.main_text) for r in extract_main_text(df).collect())
    assert got == [(i, TEXT) for i in (0, 1, 2, 3, 4, 9)] + [(10, "")] + [(11, ("only text " * 9).strip())] * 2
    assert extract_main_text(df.limit(0)).count() == 0
