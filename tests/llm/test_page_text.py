"""Pages laid out by hand; all of them are made up."""

import time

import pytest

from sapwood.llm.page_text import page_text


@pytest.mark.parametrize("html, text", [
    # blocks and lists inside cells
    ("<table><tr><td><p>One</p><p>Two</p><ul><li>a<li>b</ul></td></table>", "One\n\nTwo\n\n- a\n- b"),
    ("<table><tr><td>x<br>y<td>1<br>2<tr><td>long<td>3</table>", "x     1\ny     2\nlong  3"),
    ("<table><tr><td>menu<td><p>" + "word " * 20 + "<p>end</table>", "menu\n" + ("word " * 20).strip() + "\n\nend"),
    # cells over several columns and rows
    ("<table><tr><td colspan=2>both<td>c<tr><td>a1<td>b1<td>c1</table>", "both    c\na1  b1  c1"),
    ("<table><tr><td rowspan=2>ab<td>1<tr><td>2<tr><td>c<td>3</table>", "ab  1\n    2\nc   3"),
    ("<table><thead><tr><td rowspan=0>ab<td>1<tbody><tr><td>c<td>2</table>", "ab  1\nc   2"),
    ("<table><tr><td><table><tr><td>in<td>ner</table><td>out</table>after", "in  ner  out\n\nafter"),
    ("<table><caption>Title</caption><tr><td>a<tr><td></td><tr><td>b</table>", "Title\na\nb"),
    # what shows and what doesn't
    ("<div style='visibility:hidden'>no<b style='visibility: visible'>yes</b>no</div>", "yes"),
    ("<div style='display:none'>no<b style='display:block'>no</b></div>yes", "yes"),
    ("<span hidden>no<span>no</span>no</span>yes", "yes"),
    # lists
    ("<ol><li>a<li value=7>b<li hidden>no<li>c</ol>", "1. a\n7. b\n8. c"),
    ("<ul><li><p>a</p><p>b</p><li><ul><li>c</ul></ul>", "- a\n\n  b\n- - c"),
    ("<li>alone", "- alone"),
    ("<td>alone<tr><td colspan=x rowspan=-3>too", "alone\ntoo"),
])
def test_layout(html, text):
    assert page_text(html) == text


@pytest.mark.parametrize("html", [
    "<table>" + "<tr><td>a<td>b" * 20000 + "<tr><td>" + "long " * 20000 + "<td>b</table>",
    "<ul><li>a" * 20000,
    "<b>x" * 40000 + "</i>" * 40000,
    "<table><tr><td>" + "<b>" * 30000 + "</table></b>" * 10000,
    "<table><tr><td>a<td>" * 10000,
    "<table><tr>" + "<td rowspan=60000>a" * 2000 + "<tr><td>x" * 20000,
    "<table><tr>" + "<td>a" * 1000 + "<tr><td colspan=1000>x<td>y" * 10000,
    "<table>" + "<tr><td rowspan=9000>x" * 10000,
    "<table><tr><td>a<td>" + "x<br>" * 30000 + "<td>y" * 10000,
])
def test_text_and_time_follow_the_page(html):
    start = time.process_time()
    text = page_text(html)
    assert len(text) < 12 * len(html)
    assert time.process_time() - start < 5
