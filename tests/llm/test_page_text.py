from __future__ import annotations

import time

import numpy as np
import pytest

from flightlake.llm import page_text as P
from flightlake.llm.page_blocks import blocks
from tests.llm.conftest import prose


def test_blocks():
    html = ("<title>t</title><nav><li>menu</nav><header>top</header><article><header><h1>A &amp;\n B</h1></header>"
            "<p>one<br>two <b>th</b>ree<p>1 < 2<div class='post-comments'>reader</div></article><script>'</p>'</script>"
            "<span class=ad>buy <span>now</span> it</span>loose<footer>end")
    assert [(p, t) for p, t in blocks(html) if p != "frame"] == [
        ("main", "A & B"), ("main", "one two three"), ("main", "1 < 2"), ("open", "loose")]


def test_articles_in_wrappers_that_look_like_frames():
    def kept(html: str) -> list[tuple[str, str]]:
        return [(place, text) for place, text in blocks(html) if place != "frame"]

    for before, after in (("<div class='layout has-sidebar'>", "</div>"), ("<div class='content-sidebar-wrap'>", "</div>"),
                          ("<body><form id=page><div>", "</div></form>"), ("<div id=menu-page><form>", "</form></div>"),
                          ("<main><div class=sidebar-layout>", "</div></main>")):
        for name in ("article", "main"):
            page = f"{before}<{name} class='post cookies'><p>text</p></{name}><aside>more</aside>{after}"
            assert kept(page) == [("main", "text")], page
    assert kept("<body><form action=/><div>the whole page</div></form>") == [("open", "the whole page")]
    for block in ("<div id=comments>", "<div class='sidebar ads'>", "<aside>", "<div class=sidebar hidden>",
                  "<article>text<div class=sidebar>"):
        assert "other" not in str(kept(f"{block}<article>other</article>")), block
    assert kept("<div class=sidebar>links</div>") == []


def test_stray_quotes_in_tags():
    # Made-up tags with a quote too many.
    for tag in ('<a href="x"">', "<img alt=Joe's>", '<img alt=5" title="a > b">', '<p title="a"b">', "<a href=/?q=\">",
                "<a ' href='x'>", '<a = "x>'):
        assert "".join(t for _, t in blocks(f'{tag}text <b class="c">and</b> more <i id=\'d\'>words</i>')) == (
            "text and more words"), tag
    assert list(blocks("""<p id=Joe's class="ad">buy</p><p data-a="x"" class='ad'>buy</p>""")) == [("frame", "buy")] * 2


@pytest.mark.parametrize("page", [
    "<a " * 350_000, "<div>" * 100_000 + "</p>" * 125_000, "<span class=ad>" * 70_000, "<form>" * 170_000,
    "<p><form><i>" * 90_000, '<a x=">" ' * 110_000, "<!" * 500_000, "< " * 500_000, "</div>" * 170_000])
def test_a_megabyte_of_bad_markup_takes_seconds(page):
    start = time.perf_counter()
    list(blocks(f"<p>before</p>{page}"))
    assert time.perf_counter() - start < 10


def test_suffix_ranks_follow_the_words():
    draw = np.random.default_rng(1)
    words, bounds = draw.integers(1, 4, 300).astype(np.uint64), np.array([0, 0, 120, 121, 300])
    ranks = P.suffix_ranks(words, bounds)
    ends = np.repeat(bounds[1:], np.diff(bounds))
    suffixes = [tuple(words[i:min(i + P.RUN_WORDS, end)]) for i, end in enumerate(ends)]
    place = {suffix: rank for rank, suffix in enumerate(sorted(set(suffixes)), 1)}
    assert ranks.tolist() == [place[s] for s in suffixes]


def test_repeated_runs_outside_articles_go(spark):
    notice, unique = prose(1, 12), [prose(i, 30) for i in range(10, 16)]
    pages = [(i, f"https://Host.example/{i}", f"<div>{notice}</div><div>{text}</div>") for i, text in enumerate(unique)]
    pages += [(10, "https://other.example/", f"<div>{notice}</div>"),
              (11, "https://host.example/a", f"<article><p>{notice}</p></article>"),
              (12, "https://other.example/copy", f"<div>{notice}</div>")]
    found = {r.page_id: r.text for r in P.extract_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert [found[i] for i in range(6)] == unique
    # Another host, an article, and a page that is only there twice: nothing is repeated from page to page.
    assert found[10] == found[11] == found[12] == notice


def test_short_repeated_blocks_between_articles_go(spark):
    pages = [(i, f"https://host.example/{i}", f"<article>{prose(i, 20)}</article><div>Share this story</div>"
              f"<article>{prose(i + 50, 20)}</article><div>Only here {i}</div>") for i in range(4)]
    pages.append((9, "https://other.example/", "<article>one</article><div>Share this story</div>"))
    found = {r.page_id: r.text for r in P.extract_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert [found[i] for i in range(4)] == [f"{prose(i, 20)}\n\n{prose(i + 50, 20)}\n\nOnly here {i}" for i in range(4)]
    assert found[9] == "one\n\nShare this story"
