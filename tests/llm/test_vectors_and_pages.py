"""Embedding links against brute force, page extraction, and the corpus pipeline."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from postwatch.llm import pages, vectors
from postwatch.llm.fmindex import FMIndex
from postwatch.llm.html_blocks import ARTICLE, text_blocks
from postwatch.llm.components import components


def test_near_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE", 50)
    r = np.random.default_rng(4)
    centre = r.normal(size=32)
    rows = [centre + r.normal(size=32) * 0.14 for _ in range(150)] + [r.normal(size=32) for _ in range(150)] + [centre] * 5 + [centre * 3]
    data = [(i, v.astype(np.float32).tolist(), i % 2) for i, v in enumerate(rows)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [float("inf")] * 32, centre[:16].tolist()]
    data += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, centre.tolist(), None)]
    got = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame(data, "vec_id long, embedding array<float>, label int")).collect()}
    assert len(got) == len(data)
    links = {i: set() for i, *_ in data}
    for label in (0, 1):
        part = [(i, np.array(v, np.float64)) for i, v, k in data[: len(rows)] if k == label]
        unit = np.stack([v / np.linalg.norm(v) for _, v in part])
        for a, b in zip(*np.nonzero(unit @ unit.T >= 0.98)):
            if a != b:
                links[part[a][0]].add(part[b][0])
    found = sum(r.n_links for r in got.values())
    assert sum(map(len, links.values())) > 1000 and 0.99 * sum(map(len, links.values())) <= found <= sum(map(len, links.values()))
    for i, near in links.items():
        reach, new = {i}, {i}
        while new:
            new = set().union(*(links[x] for x in new)) - reach
            reach |= new
        assert got[i].component_id == min(reach) and got[i].kept == (i == min(reach)) and got[i].n_links <= len(near)


def test_no_vectors(spark):
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(200).selectExpr("id + 1 as a", "id as b").union(spark.createDataFrame([(900, 901), (901, 901)], "a long, b long"))
    assert {(r.node, r.component) for r in components(links).collect()} == {(i, 0) for i in range(201)} | {(900, 900), (901, 900)}


def test_index_finds_every_place():
    text = np.append(np.random.default_rng(1).integers(1, 6, 400), 0)
    index = FMIndex(text, 4)
    for begin in range(390):
        run = text[begin : begin + 4]
        low, high = index.whole(run[3:])
        for code in run[2::-1]:
            low, high = index.extend(low, high, np.array([code]))
        assert set(index.order[low[0] : high[0]]) == {i for i in range(397) if (text[i : i + 4] == run).all()}


PAGE = """<html><head><title>t</title><script>var a="</p><article>";</script></head><body class="has-comments"><header><h1>Site</h1></header>
<nav><ul><li><a>A</a></ul></nav><div class="cookie-notice"><p>We use cookies</div><article><h1>T&eacute;a &amp; x</h1><p class=x>One <b>two</b>three<br>four&nbsp;five
 six<p>Un<i>closed <a href='x>y'>link</a><div class="ad">BUY</div><ul><li>i1<li>i2</ul><section id="comments"><p>rude</p></section><form>q</form></article>
<aside>side</aside><footer>f</footer>"""


def test_blocks_of_a_careless_page():
    assert [t for k, t in text_blocks(PAGE) if k == ARTICLE] == ["Téa & x", "One twothree four five six", "Unclosed link", "i1", "i2"]
    assert text_blocks(None) == text_blocks("<script>x") == []
    assert text_blocks("a < b" + "<" * 20000 + "<a \"" * 2000)


def test_pages_without_an_article_lose_repeated_runs(spark):
    menu, notice = "Home News Sport Weather Travel Money Future Culture", "Read our privacy policy and terms of use before going on"
    body = lambda i: " ".join(f"p{i}w{j}" for j in range(30))
    rows = [(i, f"http://h.example.com/{i}", f"<div>{menu}</div><div>{body(i)}</div><div>{notice}</div>") for i in range(6)]
    rows += [(10, "http://h.example.com/copy", rows[0][2]), (11, "http://other.example.com/", f"<p>{notice}</p>"), (12, None, None), (13, "no address", PAGE)]
    got = {r.page_id: r for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i].text == body(i) for i in range(6)) and got[10].text == body(0)
    assert got[11].text == notice and got[12].text == "" and got[13].n_chars == len(got[13].text) > 0
    assert pages.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_near_copies_and_quotations_without_an_article_keep_their_text(spark):
    menu, quote = "Home News Sport Weather Travel Money Future Culture", "we will never again sell the old mill to anyone"
    body = lambda i: " ".join(f"p{i}w{j}" for j in range(40))
    page = lambda *blocks: "".join(f"<div>{b}</div>" for b in blocks)
    # Host a has two near copies only; host b has five of them, two pages with a quotation and three others.
    rows = [(i, f"http://a.example.com/{i}", page(f"Printed on day {i}", body(0))) for i in range(2)]
    rows += [(i, f"http://b.example.com/{i}", page(menu, f"Printed on day {i}", body(0))) for i in range(10, 15)]
    rows += [(i, f"http://b.example.com/{i}", page(menu, body(i), quote)) for i in (20, 21)]
    rows += [(i, f"http://b.example.com/{i}", page(menu, body(i), f"{body(i)} again")) for i in (30, 31, 32)]
    # The menu around articles counts for a page that has nothing else.
    rows += [(i, f"http://c.example.com/{i}", f"<div>{menu}</div><article>{body(i)}</article>") for i in range(40, 44)]
    rows += [(50, "http://c.example.com/50", page(menu))]
    got = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"Printed on day {i}\n{body(0)}" for i in (0, 1, *range(10, 15)))
    assert all(got[i] == f"{body(i)}\n{quote}" for i in (20, 21))
    assert all(got[i] == f"{body(i)}\n{body(i)} again" for i in (30, 31, 32))
    assert all(got[i] == body(i) for i in range(40, 44)) and got[50] == ""


def test_pipeline(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns and 0 < kept.count()
    out = corpus_pipeline.run(spark, small_dir)
    assert out.join(docs, "doc_id", "left_anti").count() == 0 and out.where(F.size("ids") != F.col("n_tokens")).count() == 0
    assert out.count() > 0.5 * docs.count()


def test_article_paragraphs_keep_their_text_whatever_their_class():
    html = ("<article><p class='share-price'>Up 3%.</p><p id=notice-period>One month.</p><div class='share-bar'>Share</div>"
            "<p class='advert'>Buy</p></article>")
    assert [t for k, t in text_blocks(html) if k == ARTICLE] == ["Up 3%.", "One month."]


def test_broken_markup_takes_linear_time():
    begin = time.process_time()
    for piece in ("</i>", "<b></i>", "</p>", "<div></p>", '<a title="x>', "<a '", '<i x="'):
        text_blocks("<div>" + piece * (1_000_000 // len(piece)))
    assert time.process_time() - begin < 40
