"""Text of small pages, with expected layouts written by hand."""

from __future__ import annotations

import os
import re
import time
from collections import Counter
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from sellwise.llm.html_text import page_text, visible_text


def test_layout():
    assert page_text("<title>x</title><h1>A &amp; B</h1><p>one\n two<p>three<br>four<script>var t='</p>';</script>") == "A & B\n\none two\n\nthree\nfour"
    assert page_text("<ul><li>a<li>b<ol><li>c</ol></ul>") == "- a\n- b\n\n  1. c"
    assert page_text("<table><tr><th>name<th>n<tr><td>long name<td>7</table>") == "name       n\nlong name  7"
    assert page_text("a<div hidden>b</div><span style='display: none'>c</span><!-- d -->e") == "ae"


def test_tables_keep_all_visible_text():
    assert page_text("<table><tr>loose<td>a</td></tr></table>") == "loose  a"
    assert page_text("<table><tr><form><td>a</td><td>b</td></form></tr></table>") == "a  b"
    assert page_text("<table><form><tr><td>a</td></tr><tr><td>b</td></tr></form></table>") == "a\nb"
    assert page_text("<table><tr><td>a<br>b <b> c</b><td>d</table>") == "a b c  d"
    page = "<table><tr><td><h1>Title</h1><p>one</p><ul><li>x<li>y</ul></td><td>side</td></tr><tr><td>a<td>b</table>"
    assert page_text(page) == "Title\n\none\n\n- x\n- y\n\nside\n\na  b"


def test_odd_pages(spark):
    pages = [None, "", "<", "</p></div>x", "<p", "<b>" * 5000 + "deep", "<td>cell", "a < b > c", "<!-- open"]
    found = spark.createDataFrame([(p,) for p in pages], "html string").select(visible_text("html").alias("t")).collect()
    assert [r.t for r in found][:4] == ["", "", "<", "x"] and found[5].t == "deep" and found[6].t == "cell"


def test_implied_ends():
    assert page_text("<html><head><title>T</title><body><p>Hello world</p></body></html>") == "Hello world"
    assert page_text("<head><meta charset=utf-8><style>p{}</style>Hello") == "Hello"
    assert page_text("<head><title>T</title><link rel=x><h1>A</h1>") == "A"
    assert page_text("<table><caption>c<tr><td>a</div><td>b</table>") == "c\na  b"
    assert page_text("<div/>one</div><br/>two") == "one\n\ntwo"


def test_visibility():
    assert page_text("a<span aria-hidden='true'>b</span>") == "ab"
    assert page_text("a<div style='visibility: hidden'>b<p style='visibility:visible'>c<b>d</b></p>e</div>f") == "a\n\ncd\n\nf"
    assert page_text("<ul><li style='visibility:hidden'>a<li>b</ul>") == "- b"
    assert page_text("<svg><title>t</title><path d='x'/><text>label</text></svg>") == "label"


def test_quotes_and_broken_tags():
    assert page_text("<a title=\"x > y\" href='>'>a</a>") == "a"
    assert page_text("it's <b>a</b> \"<i>b</i>") == "it's a \"b"
    assert page_text("<a title=\"x>a <b>b</b>") == "a b"
    assert page_text("a <b") == "a <b"


@pytest.mark.parametrize("piece", ["<a ", "<a x=\"", "<a '\">", "<!", "<script", "</script", "<p>", "<table><td>", " ", "<pre> ", "<li>", "&", "<!-"])
def test_time_grows_with_length_only(piece):
    began = time.perf_counter()
    page_text(piece * (1_000_000 // len(piece)))
    page_text("<script>" + piece * (1_000_000 // len(piece)))
    assert time.perf_counter() - began < 30


class _Words(HTMLParser):
    """Words outside elements that are never shown, by another parser."""

    def __init__(self):
        super().__init__()
        self.words, self.inside = [], 0

    def handle_starttag(self, tag, attrs):
        self.inside += tag in ("head", "script", "style", "noscript")

    def handle_endtag(self, tag):
        self.inside -= tag in ("head", "script", "style", "noscript")

    def handle_data(self, data):
        if not self.inside:
            self.words.append(data)


def test_given_pages_keep_the_words_of_another_parser(data_root):
    pages = pq.read_table(os.path.join(data_root, "sf0.01", "pages.parquet"), columns=["html"]).column("html").to_pylist()
    for page in filter(None, pages):
        other = _Words()
        other.feed(page)
        other.close()
        found = Counter(re.findall(r"\w{3,}", page_text(page)))
        assert not Counter(re.findall(r"\w{3,}", " ".join(other.words))) - found, page[:500]
