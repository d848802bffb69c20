"""Web pages, URLs and vectors. All pages and addresses are made up for the tests."""

from __future__ import annotations

import time

import numpy as np
import pytest

from agora.llm import html_text, nearest, url_filter


def test_article_text_without_its_surroundings(spark):
    page = """<html><head><title>T</title><script>"</p>"</script></head><body><nav><a href=/>Home</a></nav>
    <div class="ad">Buy now, it is cheap</div><article><header><h1>Tom &amp;
      Jerry</h1></header><p>One <b>bold</b><br>word<p>Two.</p><aside>More to read</aside></article>
    <div id="comments"><p>I liked this text a lot and will read it again soon, thanks for it</p></div><footer>&copy; us</footer>"""
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p"), (5, "u", page), (5, "u", page)]
    found = html_text.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert sorted((r.page_id, r.text) for r in found)[1:4] == [(2, ""), (3, ""), (4, "")][:3]
    assert [r.text for r in found if r.page_id in (1, 5)] == ["Tom & Jerry\nOne bold word\nTwo."] * 3


STORY = "<h1>Night train</h1><p>The night train to the coast runs again from May, after eleven years without one.</p>"
REMARK = "<article class='comment-body'><p>I took it as a child and will surely take it again with my own children.</p></article>"


@pytest.mark.parametrize(
    "page",
    [
        f"<article>{STORY}</article><section id='comments'>{REMARK}{REMARK}</section>",
        f"<main><article>{STORY}<div class='comment-list'><div>{REMARK}</div></div></article></main>",
        f"<aside>{REMARK}</aside><article>{STORY}</article><footer>{REMARK}</footer>",
        f"<form id='page'><article>{STORY}</article><div id='comments'><form>{REMARK}</form></div></form>",
        f"<div class='content-sidebar-wrap'><main><article>{STORY}</article></main><aside>{REMARK}</aside></div>",
        f"<body class='search'><div class='has-sidebar'><article>{STORY}</article><div class='sidebar'>{REMARK}</div></div></body>",
    ],
)
def test_articles_in_side_parts_are_no_article_text(page):
    text = html_text.main_text(page, html_text.block_classifier())
    assert text == "Night train\nThe night train to the coast runs again from May, after eleven years without one."


@pytest.mark.parametrize("menu", ["<div><a href=/>Start</a> <a href=/x>Travel</a></div>", "<ul><li><a href=/>Start</a><li><a href=/x>Travel</a></ul>"])
def test_pages_of_plain_blocks_keep_headline_and_last_paragraph(menu):
    body = STORY.replace("p>", "div>") + "<div>It leaves at nine in the evening and takes ten hours, with four stops on the way.</div><div>Tickets cost more.</div>"
    page = f"<div>{menu}</div><div>{body}</div><div><a href=/i>Imprint</a></div>"
    lines = html_text.main_text(page, html_text.block_classifier()).split("\n")
    assert (lines[0], len(lines), lines[-1]) == ("Night train", 4, "Tickets cost more.")


def test_markup_that_never_closes_takes_linear_time():
    started = time.process_time()
    for page in ("<a " * 300_000, "<a \"" * 250_001 + ">", "<!" * 400_000, "<a<" * 300_000, "<div>" * 90_000 + "</nav>" * 90_000, "<script></script" * 60_000):
        html_text.main_text(page, html_text.block_classifier())
    assert time.process_time() - started < 30


def test_the_tree_knows_its_labelled_pages():
    tree = html_text.block_classifier()
    for pieces in html_text.LABELLED_PAGES:
        expected = [b[0] for markup, label in pieces if label for b in html_text.text_blocks(markup)]
        assert html_text.main_text("".join(m for m, _ in pieces), tree).split("\n") == expected


@pytest.mark.parametrize(
    ("url", "host", "path", "rule", "verdict"),
    [
        ("http://A.Example.ORG/es/1?x#y", "a.example.org", "/es/1", "example.org/es/", "block"),
        ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
        ("http://other.org", "other.org", "", None, "allow"),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("x?u=http://b.net/listed/", "b.net", "/listed/", None, "block"),
        ("https://www.b.net/listed", "www.b.net", "/listed", None, "block"),
        ("https://b.net/listed2", "b.net", "/listed2", None, "allow"),
        ("no address", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ],
)
def test_url_verdicts(spark, url, host, path, rule, verdict):
    rules = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"))
    listed = spark.createDataFrame([("http://b.net/listed",), ("http://b.net/listed",), (None,), ("http://other.org/x",)], "url string")
    pages = spark.createDataFrame([(1, url), (1, url)], "page_id bigint, url string")
    assert [tuple(r) for r in url_filter.judge_urls(pages, listed, rules).collect()] == [(1, host, path, rule, verdict)] * 2


def test_a_full_filter_changes_no_verdict(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "MOST_BLOCKS", 2)
    pages = spark.range(2000).selectExpr("id AS page_id", "concat('http://h.net/', id) AS url")
    judged = url_filter.judge_urls(pages, pages.where("page_id % 3 = 0"))
    assert judged.where("(verdict = 'block') <> (page_id % 3 = 0)").count() == 0 and judged.count() == 2000


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(6000, 48)).astype(np.float32)
    rows[3000:] = rows[:3000] + rng.normal(size=(3000, 48)).astype(np.float32) * 0.4
    rows[:900] = rows[0]  # one vector in many rows
    odd = [(9001, None), (9002, []), (9003, [0.0] * 48), (9004, [float("nan")] * 48), (9005, [None] * 48), (9006, [1.0] * 3), (None, [1.0] * 48)]
    vectors = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)] + odd, "vec_id bigint, embedding array<float>").repartition(8)
    found: dict[int, list] = {}
    for r in nearest.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0")).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    exact = rows.astype(np.float64)
    norms, hits = np.linalg.norm(exact, axis=1), 0
    for query in range(0, 6000, 50):
        scores = exact @ exact[query] / norms / norms[query]
        scores[query] = -2
        best = np.lexsort((np.arange(6000), -scores.round(12)))[:5]
        ranked = sorted(found[query])
        assert [r[0] for r in ranked] == [1, 2, 3, 4, 5]
        assert all(abs(scores[i] - s) < 1e-12 for _, i, s in ranked)
        hits += len({i for _, i, _ in ranked} & set(best.tolist()))
        if 0 < query < 900:
            assert [i for _, i, _ in ranked] == [0, 1, 2, 3, 4]
    assert len(found) == 120 and hits / 600 >= 0.95
    assert nearest.nearest_neighbours(vectors.limit(0), vectors).count() == 0
